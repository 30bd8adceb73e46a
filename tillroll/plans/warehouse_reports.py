"""Reports over the typed warehouse table of invoice lines.

All reports are aggregations, joins and windows over ``invoice_lines``.
Skew notes: totals per key use partial aggregation, so a key holding a large
share of all rows (a best-selling item, a wholesale customer) sends one row
per task to the shuffle.  Windows only run over already aggregated rows
(days, months or items per key), whose number does not grow with the table.

Each report has a DuckDB SQL text stating the same result over the same
tables; tests compare the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.calendar import (iso_weekday, month_index, utc_date, utc_hour,
                                         utc_timestamp, whole_days_between, year_month)
from tillroll.functions.retail import (country_key, is_cancellation, is_purchase, line_value,
                                       normalized_code)
from tillroll.functions.text import TRACKED_ITEM_CODES
from tillroll.operators.relational import sum_by_key
from tillroll.plans.item_totals import KEPT_ROWS_CTE, item_totals_frame, landing_data_lines
from tillroll.sources.tables import INVOICE_LINES, read_table

# Instant recency is measured from: the start of 2025, UTC.
RFM_AS_OF = "2025-01-01 00:00:00"
# Outlier rule: more than this many median absolute deviations from the median price.
OUTLIER_MADS = 5.0
# Codes with fewer priced rows than this are not checked for outliers.
OUTLIER_MIN_ROWS = 5
# Rows loaded this many days or more after the invoice count as late.
LATE_LOAD_DAYS = 3
# Trailing window and threshold of the daily sales anomaly check.
ANOMALY_WINDOW_DAYS = 28
ANOMALY_Z = 3.0
TOP_ITEMS_PER_COUNTRY = 10

# DuckDB: UTC calendar date of a TIMESTAMPTZ column, whatever the session zone.
_D = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"


def _utc_date_sql(c: str) -> str:
    return _D.format(c=c)


def invoice_summary(lines: DataFrame) -> DataFrame:
    """One row per invoice: lines, units, value, time, customer, cancellation flag."""
    return lines.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum(line_value()).alias("total_value"),
        F.min("invoice_ts").alias("invoice_ts"),
        F.min("customer_id").alias("customer_id"),
    ).withColumn("is_cancellation", is_cancellation())


INVOICE_SUMMARY_SQL = """
SELECT invoice_no, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       sum(quantity * unit_price) AS total_value, min(invoice_ts) AS invoice_ts,
       min(customer_id) AS customer_id, starts_with(invoice_no, 'C') AS is_cancellation
FROM invoice_lines GROUP BY invoice_no
"""


def country_daily_sales(lines: DataFrame) -> DataFrame:
    """Lines, invoices, units and value per UTC day and normalised country."""
    keyed = lines.select(utc_date("invoice_ts").alias("invoice_date"), country_key().alias("country_key"),
                         "invoice_no", "quantity", line_value().alias("value"))
    return keyed.groupBy("invoice_date", "country_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("value").alias("total_value"))


COUNTRY_DAILY_SALES_SQL = f"""
SELECT {_utc_date_sql('invoice_ts')} AS invoice_date, upper(trim(country)) AS country_key,
       count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, sum(quantity * unit_price) AS total_value
FROM invoice_lines GROUP BY 1, 2
"""


def top_items_by_country(lines: DataFrame, k: int = TOP_ITEMS_PER_COUNTRY) -> DataFrame:
    """The ``k`` stock codes with most net units per country."""
    net = (lines.select(country_key().alias("country_key"), "stock_code", "quantity")
           .groupBy("country_key", "stock_code").agg(F.sum("quantity").cast("bigint").alias("net_quantity")))
    w = Window.partitionBy("country_key").orderBy(F.col("net_quantity").desc(), F.col("stock_code"))
    return (net.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("country_key", "rank", "stock_code", "net_quantity"))


TOP_ITEMS_BY_COUNTRY_SQL = """
SELECT country_key, CAST(rank AS INTEGER) AS rank, stock_code, net_quantity FROM (
  SELECT country_key, stock_code, net_quantity,
         row_number() OVER (PARTITION BY country_key ORDER BY net_quantity DESC, stock_code) AS rank
  FROM (SELECT upper(trim(country)) AS country_key, stock_code, CAST(sum(quantity) AS BIGINT) AS net_quantity
        FROM invoice_lines GROUP BY 1, 2))
WHERE rank <= 10
"""


def customer_rfm(lines: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per known customer."""
    known = lines.where(F.col("customer_id").isNotNull())
    purchase = is_purchase()
    agg = known.groupBy("customer_id").agg(
        F.max(F.when(purchase, F.col("invoice_ts"))).alias("last_purchase"),
        F.count_distinct(F.when(purchase, F.col("invoice_no"))).alias("frequency"),
        F.coalesce(F.sum(line_value()), F.lit(0.0)).alias("monetary"))
    return agg.select("customer_id", "last_purchase",
                      whole_days_between(utc_timestamp(as_of), F.col("last_purchase")).alias("recency_days"),
                      "frequency", "monetary")


CUSTOMER_RFM_SQL = """
SELECT customer_id, last_purchase,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(last_purchase)) / 86400000000) AS INTEGER)
         AS recency_days,
       frequency, monetary
FROM (SELECT customer_id,
             max(invoice_ts) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS last_purchase,
             count(DISTINCT invoice_no) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS frequency,
             coalesce(sum(quantity * unit_price), 0.0) AS monetary
      FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id)
"""


def monthly_cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers of each first-purchase month cohort in each later month."""
    active = (lines.where(F.col("customer_id").isNotNull() & is_purchase())
              .select("customer_id", month_index(utc_date("invoice_ts")).alias("m"))
              .distinct())
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort_m"))
    sizes = first.groupBy("cohort_m").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(first, "customer_id")
              .groupBy("cohort_m", (F.col("m") - F.col("cohort_m")).cast("int").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort_m") / 12).cast("int"),
                            (F.pmod(F.col("cohort_m"), F.lit(12)) + 1).cast("int"))
    return counts.join(sizes, "cohort_m").select(label.alias("cohort_month"), "month_offset",
                                                 "active_customers", "cohort_size")


MONTHLY_COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id,
         year({_utc_date_sql('invoice_ts')}) * 12 + month({_utc_date_sql('invoice_ts')}) - 1 AS m
  FROM invoice_lines WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C')),
first AS (SELECT customer_id, min(m) AS cohort_m FROM active GROUP BY 1),
sizes AS (SELECT cohort_m, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT printf('%04d-%02d', CAST(f.cohort_m // 12 AS INTEGER), CAST(f.cohort_m % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(a.m - f.cohort_m AS INTEGER) AS month_offset, count(*) AS active_customers,
       any_value(s.cohort_size) AS cohort_size
FROM active a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort_m = f.cohort_m
GROUP BY f.cohort_m, a.m - f.cohort_m
"""


def cancellation_rate_by_item(lines: DataFrame) -> DataFrame:
    """Units sold, units cancelled and their ratio per stock code."""
    cancel = is_cancellation()
    agg = lines.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(~cancel, F.col("quantity"))), F.lit(0)).cast("bigint").alias("sold_quantity"),
        F.coalesce(-F.sum(F.when(cancel, F.col("quantity"))), F.lit(0)).cast("bigint").alias("cancelled_quantity"))
    return agg.withColumn("cancel_rate", F.when(F.col("sold_quantity") != 0,
                                                F.col("cancelled_quantity") / F.col("sold_quantity")))


CANCELLATION_RATE_BY_ITEM_SQL = """
SELECT stock_code, sold_quantity, cancelled_quantity,
       CASE WHEN sold_quantity <> 0 THEN cancelled_quantity / sold_quantity END AS cancel_rate
FROM (SELECT stock_code,
             CAST(coalesce(sum(quantity) FILTER (WHERE NOT starts_with(invoice_no, 'C')), 0) AS BIGINT) AS sold_quantity,
             CAST(coalesce(-sum(quantity) FILTER (WHERE starts_with(invoice_no, 'C')), 0) AS BIGINT) AS cancelled_quantity
      FROM invoice_lines GROUP BY stock_code)
"""


def net_quantity_by_customer_item(lines: DataFrame) -> DataFrame:
    """Units bought, returned and kept per known customer and item."""
    q = F.col("quantity")
    agg = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "stock_code").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("bought"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("bigint").alias("returned"),
        F.count(F.lit(1)).alias("lines"))
    return agg.select("customer_id", "stock_code", "bought", "returned",
                      (F.col("bought") - F.col("returned")).alias("net_quantity"), "lines")


NET_QUANTITY_BY_CUSTOMER_ITEM_SQL = """
SELECT customer_id, stock_code, bought, returned, bought - returned AS net_quantity, lines
FROM (SELECT customer_id, stock_code,
             CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS bought,
             CAST(coalesce(-sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) AS returned,
             count(*) AS lines
      FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY 1, 2)
"""


def price_history(lines: DataFrame) -> DataFrame:
    """Intervals of sold days over which each code's usual daily price stayed the same.

    The usual price of a day is its most frequent price, ties to the lower.
    Consecutive sold days with the same usual price form one interval.
    """
    daily = (lines.where(F.col("unit_price").isNotNull())
             .select("stock_code", utc_date("invoice_ts").alias("day"), "unit_price")
             .groupBy("stock_code", "day", "unit_price").agg(F.count(F.lit(1)).alias("n")))
    # Most frequent price per day; ties to the lower price.
    day_price = daily.groupBy("stock_code", "day").agg(
        F.max(F.struct(F.col("n"), (-F.col("unit_price")).alias("neg"))).alias("best"))
    day_price = day_price.select("stock_code", "day", (-F.col("best.neg")).alias("unit_price"))
    w = Window.partitionBy("stock_code").orderBy("day")
    starts = (day_price.withColumn("prev", F.lag("unit_price").over(w))
              .where(F.col("prev").isNull() | (F.col("prev") != F.col("unit_price"))))
    return starts.select("stock_code", F.col("day").alias("valid_from"),
                         F.lead("day").over(w).alias("valid_to"), "unit_price")


PRICE_HISTORY_SQL = f"""
WITH daily AS (
  SELECT stock_code, {_utc_date_sql('invoice_ts')} AS day, unit_price, count(*) AS n
  FROM invoice_lines WHERE unit_price IS NOT NULL GROUP BY 1, 2, 3),
best AS (
  SELECT stock_code, day, unit_price FROM (
    SELECT *, row_number() OVER (PARTITION BY stock_code, day ORDER BY n DESC, unit_price) AS r FROM daily)
  WHERE r = 1),
starts AS (
  SELECT stock_code, day, unit_price FROM (
    SELECT *, lag(unit_price) OVER (PARTITION BY stock_code ORDER BY day) AS prev FROM best)
  WHERE prev IS NULL OR prev <> unit_price)
SELECT stock_code, day AS valid_from, lead(day) OVER (PARTITION BY stock_code ORDER BY day) AS valid_to, unit_price
FROM starts
"""


def item_description_mode(lines: DataFrame) -> DataFrame:
    """Most frequent description per code (ties to the smallest) and the number of variants."""
    counts = (lines.where(F.col("description").isNotNull())
              .groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("stock_code").orderBy(F.col("n").desc(), F.col("description"))
    best = (counts.withColumn("r", F.row_number().over(w))
            .groupBy("stock_code").agg(F.max(F.when(F.col("r") == 1, F.col("description"))).alias("description"),
                                       F.count(F.lit(1)).alias("variants")))
    codes = lines.select("stock_code").distinct()
    return (codes.join(best, "stock_code", "left")
            .select("stock_code", "description", F.coalesce("variants", F.lit(0)).alias("variants")))


ITEM_DESCRIPTION_MODE_SQL = """
WITH counts AS (SELECT stock_code, description, count(*) AS n FROM invoice_lines
                WHERE description IS NOT NULL GROUP BY 1, 2),
best AS (SELECT stock_code, description, cnt AS variants FROM (
           SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description) AS r,
                  count(*) OVER (PARTITION BY stock_code) AS cnt FROM counts) WHERE r = 1)
SELECT c.stock_code, b.description, coalesce(b.variants, 0) AS variants
FROM (SELECT DISTINCT stock_code FROM invoice_lines) c LEFT JOIN best b USING (stock_code)
"""


def customer_country_conflicts(lines: DataFrame) -> DataFrame:
    """Known customers recorded under two or more normalised countries."""
    pairs = (lines.where(F.col("customer_id").isNotNull())
             .select("customer_id", country_key().alias("country_key")).distinct())
    agg = pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("countries"),
                                           F.array_sort(F.collect_list("country_key")).alias("country_keys"))
    return agg.where(F.col("countries") >= 2)


CUSTOMER_COUNTRY_CONFLICTS_SQL = """
SELECT customer_id, count(*) AS countries, list_sort(list(country_key)) AS country_keys
FROM (SELECT DISTINCT customer_id, upper(trim(country)) AS country_key FROM invoice_lines
      WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING count(*) >= 2
"""


def hourly_weekday_sales(lines: DataFrame) -> DataFrame:
    """Lines, invoices and value per UTC weekday and hour."""
    keyed = lines.select(iso_weekday(utc_date("invoice_ts")).alias("weekday"),
                         utc_hour("invoice_ts").alias("hour"), "invoice_no", line_value().alias("value"))
    return keyed.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("invoice_no").alias("invoices"),
        F.sum("value").alias("total_value"))


HOURLY_WEEKDAY_SALES_SQL = f"""
SELECT CAST(isodow({_utc_date_sql('invoice_ts')}) AS INTEGER) AS weekday,
       CAST((epoch_us(invoice_ts) // 3600000000) % 24 AS INTEGER) AS hour,
       count(*) AS lines, count(DISTINCT invoice_no) AS invoices, sum(quantity * unit_price) AS total_value
FROM invoice_lines GROUP BY 1, 2
"""


def running_item_totals(lines: DataFrame, codes=TRACKED_ITEM_CODES) -> DataFrame:
    """Daily and cumulative unit-price totals of the tracked codes."""
    daily = (lines.where(F.col("stock_code").isin(list(codes)))
             .groupBy(F.col("stock_code").alias("item_code"), utc_date("invoice_ts").alias("invoice_date"))
             .agg(F.coalesce(F.sum("unit_price"), F.lit(0.0)).alias("day_amount")))
    w = Window.partitionBy("item_code").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_amount", F.sum("day_amount").over(w))


RUNNING_ITEM_TOTALS_SQL = f"""
SELECT item_code, invoice_date, day_amount,
       sum(day_amount) OVER (PARTITION BY item_code ORDER BY invoice_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_amount
FROM (SELECT stock_code AS item_code, {_utc_date_sql('invoice_ts')} AS invoice_date,
             coalesce(sum(unit_price), 0.0) AS day_amount
      FROM invoice_lines WHERE stock_code IN ('85123A', '71053', '84406B', '84029G') GROUP BY 1, 2)
"""


def month_over_month_growth(lines: DataFrame) -> DataFrame:
    """Monthly value per code against the immediately preceding calendar month."""
    d = utc_date("invoice_ts")
    monthly = (lines.groupBy("stock_code", month_index(d).alias("m"))
               .agg(F.coalesce(F.sum(line_value()), F.lit(0.0)).alias("value")))
    w = Window.partitionBy("stock_code").orderBy("m")
    prev_m, prev_v = F.lag("m").over(w), F.lag("value").over(w)
    withprev = monthly.select("stock_code", "m", "value",
                              F.when(prev_m == F.col("m") - 1, prev_v).alias("prev_value"))
    label = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"),
                            (F.pmod(F.col("m"), F.lit(12)) + 1).cast("int"))
    growth = F.when(F.col("prev_value") != 0, (F.col("value") - F.col("prev_value")) / F.col("prev_value"))
    return withprev.select("stock_code", label.alias("month"), "value", "prev_value", growth.alias("growth"))


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH monthly AS (
  SELECT stock_code, year({_utc_date_sql('invoice_ts')}) * 12 + month({_utc_date_sql('invoice_ts')}) - 1 AS m,
         coalesce(sum(quantity * unit_price), 0.0) AS value
  FROM invoice_lines GROUP BY 1, 2)
SELECT a.stock_code, printf('%04d-%02d', CAST(a.m // 12 AS INTEGER), CAST(a.m % 12 + 1 AS INTEGER)) AS month,
       a.value, b.value AS prev_value,
       CASE WHEN b.value <> 0 THEN (a.value - b.value) / b.value END AS growth
FROM monthly a LEFT JOIN monthly b ON a.stock_code = b.stock_code AND b.m = a.m - 1
"""


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Number of purchase invoices per count of distinct items on them."""
    sizes = (lines.where(is_purchase()).groupBy("invoice_no")
             .agg(F.count_distinct("stock_code").cast("int").alias("basket_size")))
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("invoices"))


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT CAST(basket_size AS INTEGER) AS basket_size, count(*) AS invoices
FROM (SELECT invoice_no, count(DISTINCT stock_code) AS basket_size FROM invoice_lines
      WHERE NOT starts_with(invoice_no, 'C') GROUP BY 1)
GROUP BY 1
"""


def price_outliers(lines: DataFrame, mads: float = OUTLIER_MADS,
                   min_rows: int = OUTLIER_MIN_ROWS) -> DataFrame:
    """Lines priced more than ``mads`` median absolute deviations from their code's median.

    Lines are first counted per code and price.  Both medians and the prices
    that stand out come from these counts, so a best-selling code is as cheap
    as any; the lines are read again only to pick those with such a price.
    """
    priced = lines.where(F.col("unit_price").isNotNull())
    prices = priced.groupBy("stock_code", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    med = (prices.groupBy("stock_code")
           .agg(F.sum("n").alias("lines"), F.percentile("unit_price", 0.5, F.col("n")).alias("median_price"))
           .where(F.col("lines") >= min_rows))
    dev = prices.join(med, "stock_code").withColumn("dev", F.abs(F.col("unit_price") - F.col("median_price")))
    mad = dev.groupBy("stock_code").agg(F.percentile("dev", 0.5, F.col("n")).alias("mad"))
    far = (dev.join(mad, "stock_code")
           .where((F.col("mad") > 0) & (F.col("dev") > F.lit(mads) * F.col("mad")))
           .select("stock_code", "unit_price", "median_price", "mad"))
    return (priced.join(far, ["stock_code", "unit_price"])
            .select("invoice_no", "stock_code", "invoice_ts", "unit_price", "median_price", "mad"))


PRICE_OUTLIERS_SQL = """
WITH priced AS (SELECT * FROM invoice_lines WHERE unit_price IS NOT NULL),
med AS (SELECT stock_code, median(unit_price) AS median_price FROM priced GROUP BY 1 HAVING count(*) >= 5),
dev AS (SELECT p.*, m.median_price, abs(p.unit_price - m.median_price) AS dev FROM priced p JOIN med m USING (stock_code)),
mad AS (SELECT stock_code, median(dev) AS mad FROM dev GROUP BY 1)
SELECT invoice_no, stock_code, invoice_ts, unit_price, median_price, mad
FROM dev JOIN mad USING (stock_code) WHERE mad > 0 AND dev > 5 * mad
"""


def code_totals_all(lines: DataFrame) -> DataFrame:
    """Lines and summed unit price per stock code, for every code."""
    return sum_by_key(lines, "stock_code", "unit_price", out="total_amount", count_as="lines")


CODE_TOTALS_ALL_SQL = """
SELECT stock_code, count(*) AS lines, sum(unit_price) AS total_amount FROM invoice_lines GROUP BY 1
"""


def daily_item_totals(lines: DataFrame, codes=TRACKED_ITEM_CODES) -> DataFrame:
    """Lines, unit-price total and net units per UTC day of the tracked codes."""
    return (lines.where(F.col("stock_code").isin(list(codes)))
            .groupBy(utc_date("invoice_ts").alias("invoice_date"), F.col("stock_code").alias("item_code"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("unit_price").alias("total_amount"),
                 F.sum("quantity").cast("bigint").alias("total_quantity")))


DAILY_ITEM_TOTALS_SQL = f"""
SELECT {_utc_date_sql('invoice_ts')} AS invoice_date, stock_code AS item_code, count(*) AS lines,
       sum(unit_price) AS total_amount, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM invoice_lines WHERE stock_code IN ('85123A', '71053', '84406B', '84029G') GROUP BY 1, 2
"""


def stock_code_variants(lines: DataFrame) -> DataFrame:
    """Stock codes spelled differently that normalise to one code."""
    codes = lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines"))
    codes = codes.withColumn("normalized_code", normalized_code())
    w = Window.partitionBy("normalized_code")
    return (codes.withColumn("spellings", F.count(F.lit(1)).over(w)).where(F.col("spellings") >= 2)
            .select("stock_code", "normalized_code", "lines"))


STOCK_CODE_VARIANTS_SQL = """
WITH codes AS (
  SELECT stock_code, count(*) AS lines,
         CASE WHEN ltrim(upper(trim(stock_code)), '0') = '' AND trim(stock_code) <> '' THEN '0'
              ELSE ltrim(upper(trim(stock_code)), '0') END AS normalized_code
  FROM invoice_lines GROUP BY 1)
SELECT stock_code, normalized_code, lines FROM codes
WHERE normalized_code IN (SELECT normalized_code FROM codes GROUP BY 1 HAVING count(*) >= 2)
"""


def late_loaded_rows(lines: DataFrame, late_days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Per source file: rows, rows loaded ``late_days`` or more after the invoice, worst delay."""
    delay = whole_days_between(F.col("loaded_at"), F.col("invoice_ts"))
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(delay >= late_days).alias("late_lines"),
        F.max(delay).alias("max_delay_days"))


LATE_LOADED_ROWS_SQL = """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE floor((epoch_us(loaded_at) - epoch_us(invoice_ts)) / 86400000000) >= 3) AS late_lines,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(invoice_ts)) / 86400000000)) AS INTEGER) AS max_delay_days
FROM invoice_lines GROUP BY 1
"""


def daily_sales_anomalies(lines: DataFrame, window_days: int = ANOMALY_WINDOW_DAYS,
                          z_limit: float = ANOMALY_Z) -> DataFrame:
    """Days whose sales value is more than ``z_limit`` deviations from the trailing window.

    Days without rows between the first and last sold day count as 0.  The
    calendar of days is generated from the two ends and joined to the
    daily totals; the window runs over one row per day.
    """
    daily = (lines.groupBy(utc_date("invoice_ts").alias("invoice_date"))
             .agg(F.coalesce(F.sum(line_value()), F.lit(0.0)).alias("value")))
    bounds = daily.agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("invoice_date"), "lo")
    full = (calendar.join(daily, "invoice_date", "left")
            .select("invoice_date", "lo", F.coalesce("value", F.lit(0.0)).alias("value")))
    w = Window.orderBy("invoice_date").rowsBetween(-window_days, -1)
    stats = full.select("invoice_date", "lo", "value",
                        F.avg("value").over(w).alias("trailing_mean"),
                        F.stddev_samp("value").over(w).alias("trailing_std"))
    z = (F.col("value") - F.col("trailing_mean")) / F.col("trailing_std")
    return (stats.where((F.datediff("invoice_date", "lo") >= window_days) & (F.col("trailing_std") > 0))
            .select("invoice_date", "value", "trailing_mean", "trailing_std", z.alias("z"))
            .where(F.abs(F.col("z")) > z_limit))


DAILY_SALES_ANOMALIES_SQL = f"""
WITH daily AS (SELECT {_utc_date_sql('invoice_ts')} AS d, coalesce(sum(quantity * unit_price), 0.0) AS value
               FROM invoice_lines GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d, min(d) AS lo FROM daily),
full_days AS (SELECT cal.d, cal.lo, coalesce(daily.value, 0.0) AS value FROM cal LEFT JOIN daily USING (d)),
stats AS (SELECT d, lo, value,
                 avg(value) OVER w AS trailing_mean, stddev_samp(value) OVER w AS trailing_std
          FROM full_days WINDOW w AS (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT d AS invoice_date, value, trailing_mean, trailing_std, (value - trailing_mean) / trailing_std AS z
FROM stats WHERE d - lo >= 28 AND trailing_std > 0 AND abs((value - trailing_mean) / trailing_std) > 3
"""


WAREHOUSE_VS_LANDING_TOTALS_SQL = "WITH " + KEPT_ROWS_CTE + """,
landing AS (SELECT item_code, sum(total_amount) AS landing_total FROM kept GROUP BY 1),
warehouse AS (SELECT stock_code AS item_code, coalesce(sum(unit_price), 0.0) AS warehouse_total FROM invoice_lines
              WHERE stock_code IN ('85123A', '71053', '84406B', '84029G') GROUP BY 1)
SELECT item_code, coalesce(landing_total, 0.0) AS landing_total, coalesce(warehouse_total, 0.0) AS warehouse_total,
       coalesce(landing_total, 0.0) - coalesce(warehouse_total, 0.0) AS difference
FROM landing FULL OUTER JOIN warehouse USING (item_code)"""


def dedup_invoice_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct warehouse row (all columns compared, nulls equal)."""
    return lines.dropDuplicates()


DEDUP_INVOICE_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"


def landing_vs_warehouse(landing_totals: DataFrame, lines: DataFrame, codes=TRACKED_ITEM_CODES) -> DataFrame:
    """Tracked totals from the landing files against the warehouse, per code on either side."""
    warehouse = (lines.where(F.col("stock_code").isin(list(codes)))
                 .groupBy(F.col("stock_code").alias("item_code"))
                 .agg(F.coalesce(F.sum("unit_price"), F.lit(0.0)).alias("warehouse_total")))
    landing = landing_totals.select("item_code", F.col("total_amount").alias("landing_total"))
    both = landing.join(warehouse, "item_code", "full")
    lt = F.coalesce(F.col("landing_total"), F.lit(0.0))
    wt = F.coalesce(F.col("warehouse_total"), F.lit(0.0))
    return both.select("item_code", lt.alias("landing_total"), wt.alias("warehouse_total"),
                       (lt - wt).alias("difference"))


# Jobs over a folder of named tables.

def _wh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INVOICE_LINES)


def invoice_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per invoice."""
    return invoice_summary(_wh(spark, tables_dir))


def country_daily_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales per normalised country."""
    return country_daily_sales(_wh(spark, tables_dir))


def top_items_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-selling codes by net units per country."""
    return top_items_by_country(_wh(spark, tables_dir))


def customer_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per known customer at the start of 2025."""
    return customer_rfm(_wh(spark, tables_dir))


def monthly_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention by first-purchase month."""
    return monthly_cohort_retention(_wh(spark, tables_dir))


def cancellation_rate_by_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of units cancelled per code."""
    return cancellation_rate_by_item(_wh(spark, tables_dir))


def net_quantity_by_customer_item_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units per known customer and item."""
    return net_quantity_by_customer_item(_wh(spark, tables_dir))


def price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual-price intervals per code."""
    return price_history(_wh(spark, tables_dir))


def item_description_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical description per code."""
    return item_description_mode(_wh(spark, tables_dir))


def customer_country_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers under several countries."""
    return customer_country_conflicts(_wh(spark, tables_dir))


def hourly_weekday_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by weekday and hour."""
    return hourly_weekday_sales(_wh(spark, tables_dir))


def running_item_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date unit-price totals of the tracked codes."""
    return running_item_totals(_wh(spark, tables_dir))


def month_over_month_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly value per code with month-over-month change."""
    return month_over_month_growth(_wh(spark, tables_dir))


def basket_size_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of distinct items per purchase invoice."""
    return basket_size_distribution(_wh(spark, tables_dir))


def price_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines priced far from their code's median."""
    return price_outliers(_wh(spark, tables_dir))


def code_totals_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed unit price per stock code."""
    return code_totals_all(_wh(spark, tables_dir))


def daily_item_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of the tracked codes in the warehouse."""
    return daily_item_totals(_wh(spark, tables_dir))


def stock_code_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes keyed in several spellings."""
    return stock_code_variants(_wh(spark, tables_dir))


def late_loaded_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delays per source file."""
    return late_loaded_rows(_wh(spark, tables_dir))


def daily_sales_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with unusual sales value."""
    return daily_sales_anomalies(_wh(spark, tables_dir))


def warehouse_vs_landing_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracked item totals of the landing files reconciled with the warehouse."""
    return landing_vs_warehouse(item_totals_frame(landing_data_lines(spark, tables_dir)), _wh(spark, tables_dir))


def dedup_invoice_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table without repeated rows."""
    return dedup_invoice_lines(_wh(spark, tables_dir))


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Each cancelled item of a known customer with their latest purchase of it up to then.

    Purchases and cancellations of a customer and code are put in one order in
    time, and every cancellation takes the last purchase before it.  That is one
    shuffle and a running value, where a join on times would pair up all of them.
    """
    known = lines.where(F.col("customer_id").isNotNull())
    item = ["customer_id", "stock_code"]
    cancelled = (known.where(is_cancellation()).groupBy(*item, "invoice_no")
                 .agg(F.min("invoice_ts").alias("at"), (-F.sum("quantity")).alias("cancelled_quantity")))
    bought = (known.where(is_purchase() & (F.col("quantity") > 0)).groupBy(*item, F.col("invoice_ts").alias("at"))
              .agg(F.min("invoice_no").alias("purchase_invoice")))
    events = (bought.withColumn("purchase", F.struct("purchase_invoice", F.col("at").alias("purchased_at")))
              .drop("purchase_invoice").unionByName(cancelled, allowMissingColumns=True))
    # At equal times the purchase comes first.
    order = (Window.partitionBy(*item).orderBy("at", F.col("invoice_no").isNotNull())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("latest", F.last("purchase", ignorenulls=True).over(order))
            .where(F.col("invoice_no").isNotNull())
            .select("invoice_no", *item, F.col("at").alias("cancelled_at"), "cancelled_quantity",
                    "latest.purchase_invoice", "latest.purchased_at"))


MATCH_CANCELLATIONS_SQL = """
WITH cancelled AS (
  SELECT invoice_no, customer_id, stock_code, min(invoice_ts) AS cancelled_at,
         CAST(-sum(quantity) AS BIGINT) AS cancelled_quantity
  FROM invoice_lines WHERE customer_id IS NOT NULL AND starts_with(invoice_no, 'C') GROUP BY ALL),
bought AS (
  SELECT customer_id, stock_code, invoice_ts AS purchased_at, min(invoice_no) AS purchase_invoice
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND NOT starts_with(invoice_no, 'C') AND quantity > 0 GROUP BY ALL)
SELECT c.*, b.purchase_invoice, b.purchased_at
FROM cancelled c ASOF LEFT JOIN bought b
  ON c.customer_id = b.customer_id AND c.stock_code = b.stock_code AND c.cancelled_at >= b.purchased_at
"""


def match_cancellations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was returned, and how soon after it was bought."""
    return match_cancellations(read_table(spark, tables_dir, INVOICE_LINES))


def _distinct_by_level(rows: DataFrame, keys: list[str], column: str, name: str) -> DataFrame:
    """Distinct values of ``column`` for each group of the first n ``keys``, for every n down to 0.

    The distinct pairs of a level come from those of the finer one, so lines are read once.
    """
    seen, levels = rows.where(F.col(column).isNotNull()), []
    for n in range(len(keys), -1, -1):
        seen = seen.select(*keys[:n], column).distinct()
        levels.append(seen.select(F.lit(n).alias("level"), *keys[:n], *[F.lit(None).cast("string").alias(k) for k in keys[n:]],
                                  F.lit(1).alias(name)))
    return reduce(DataFrame.unionAll, levels).groupBy("level", *keys).agg(F.sum(name).alias(name))


def sales_subtotals(lines: DataFrame) -> DataFrame:
    """Sales by country, month and item, with subtotals by month, by country and over everything.

    ``level`` says how many of the three columns a row is for; the others are null.
    Only the sums of the finest groups are rolled up, not the lines.
    """
    keys = ["country_key", "month", "stock_code"]
    keyed = lines.select(country_key().alias("country_key"), year_month(utc_date("invoice_ts")).alias("month"),
                         "stock_code", "invoice_no", "customer_id", "quantity", line_value().alias("value"))
    finest = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("total_quantity"),
                                      F.sum("value").alias("total_value"))
    sums = finest.rollup(*keys).agg((F.lit(len(keys)) - F.bit_count(F.grouping_id())).alias("level"),
                                    *[F.sum(c).alias(c) for c in ("lines", "total_quantity", "total_value")])
    parts = [sums, _distinct_by_level(keyed, keys, "invoice_no", "invoices"),
             _distinct_by_level(keyed, keys, "customer_id", "customers")]
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("level", *keys)
            .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
                 F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"), F.sum("total_quantity").alias("total_quantity"),
                 F.round(F.sum("total_value"), 2).alias("total_value")))


SALES_SUBTOTALS_SQL = f"""
SELECT CAST(3 - bit_count(CAST(grouping(country_key, month, stock_code) AS BIGINT)) AS INTEGER) AS level,
       country_key, month, stock_code, count(*) AS lines, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       round(sum(quantity * unit_price), 2) AS total_value
FROM (SELECT upper(trim(country)) AS country_key, strftime({_utc_date_sql("invoice_ts")}, '%Y-%m') AS month,
             stock_code, invoice_no, customer_id, quantity, unit_price FROM invoice_lines)
GROUP BY ROLLUP (country_key, month, stock_code)
HAVING count(*) > 0
"""


def sales_subtotals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales report with its subtotals."""
    return sales_subtotals(read_table(spark, tables_dir, INVOICE_LINES))


def item_abc_classes(lines: DataFrame) -> DataFrame:
    """Rank items by sales value and class them: A up to 80 percent of all sales, B up to 95, C the rest.

    Items are ranked after they are summed, so the one ordered window holds a row per
    stock code however many lines there are.
    """
    value = F.coalesce(F.round(F.sum(line_value()), 2), F.lit(0.0))
    items = lines.groupBy("stock_code").agg(value.alias("value"))
    order = Window.orderBy(F.desc("value"), "stock_code")
    # Cents are added as decimals, so shares do not depend on the order of addition.
    sold = F.greatest(F.col("value"), F.lit(0.0)).cast("decimal(28,2)")
    before = F.coalesce(F.sum(sold).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("double")
    everything = F.sum(sold).over(Window.partitionBy()).cast("double")
    ranked = items.select("stock_code", "value", F.row_number().over(order).cast("bigint").alias("sales_rank"),
                          F.when(everything > 0, before / everything).alias("share_before"))
    share = F.col("share_before")
    return ranked.withColumn("abc_class", F.when(share < 0.80, "A").when(share < 0.95, "B").otherwise("C"))


ITEM_ABC_CLASSES_SQL = """
WITH items AS (
  SELECT stock_code, coalesce(round(sum(quantity * unit_price), 2), 0) AS value
  FROM invoice_lines GROUP BY stock_code),
ranked AS (
  SELECT stock_code, value, row_number() OVER (ORDER BY value DESC, stock_code) AS sales_rank,
         coalesce(sum(CAST(greatest(value, 0) AS DECIMAL(28, 2))) OVER (
           ORDER BY value DESC, stock_code ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DOUBLE
         / nullif(sum(CAST(greatest(value, 0) AS DECIMAL(28, 2))) OVER ()::DOUBLE, 0) AS share_before
  FROM items)
SELECT *, CASE WHEN share_before < 0.80 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""


def item_abc_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which items make most of the sales."""
    return item_abc_classes(read_table(spark, tables_dir, INVOICE_LINES))
