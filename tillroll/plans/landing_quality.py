"""Checks and loads of the delivered landing files.

Everything here works on the line table ``(file_name, line_no, line)``
together with the delivery manifest ``landing_files``.  Lines are parsed
as quote-aware CSV by one JVM expression (``functions.csvline``); per-file
figures are partial aggregates, so a file with a huge share of all lines
still reaches the shuffle as one row per task.
"""

from __future__ import annotations

import gzip

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.calendar import hours_between, utc_date, utc_midnight_after
from tillroll.functions.csvline import with_parsed_invoice
from tillroll.functions.text import (LANDING_CHARSET, TRACKED_ITEM_CODES, field, field_count, nth_field,
                                     split_fields)
from tillroll.operators.sinks import export_parquet
from tillroll.plans.item_totals import KEPT_ROWS_CTE, kept_lines
from tillroll.session import scratch_path
from tillroll.sources.landing import LANDING_LINES_CTE, data_lines, decoded_lines
from tillroll.sources.tables import LANDING_FILES, RETAIL_LINES, read_table

# Columns of a parsed landing line, in output order.
PARSED_COLUMNS = ("file_name", "line_no", "invoice_no", "stock_code", "description", "quantity",
                  "invoice_ts", "unit_price", "customer_id", "country")

# A delivery is late when it arrives this many hours after its trading day ends.
LATE_AFTER_HOURS = 48.0


# DuckDB statement of the strict quote-aware parse of the data lines, as
# CTEs ending in ``checked`` (v holds the unquoted fields, reason the first
# failing check or null).
PARSED_LINES_CTE = LANDING_LINES_CTE + r""",
tokens AS (
  SELECT file_name, line_no, text,
         regexp_full_match(',' || text, '(?:,(?:"(?:[^"]|"")*"|[^,"]*))+') AS syntax_ok,
         regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS toks
  FROM data),
fields AS (
  SELECT *, list_transform(toks, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
                                              ELSE x END) AS v
  FROM tokens),
typed AS (
  SELECT *,
         syntax_ok AND (len(v) = 8 OR (len(v) = 9 AND v[9] = '')) AS well_formed,
         CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]+') THEN TRY_CAST(v[4] AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(v[5], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(v[5], '%m/%d/%Y %H:%M') END AS invoice_ts,
         CASE WHEN regexp_full_match(v[6], '[\t\n\x0B\f\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t\n\x0B\f\r ]*')
              THEN TRY_CAST(trim(v[6], chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ') AS DOUBLE) END
           AS unit_price,
         CASE WHEN v[7] <> '' AND regexp_full_match(v[7], '[0-9]+') THEN TRY_CAST(v[7] AS BIGINT) END AS customer_id,
         v[7] = '' OR (regexp_full_match(v[7], '[0-9]+') AND TRY_CAST(v[7] AS BIGINT) IS NOT NULL) AS customer_ok
  FROM fields),
checked AS (
  SELECT *,
         CASE WHEN NOT well_formed THEN 'field_count'
              WHEN quantity IS NULL THEN 'quantity'
              WHEN invoice_ts IS NULL THEN 'invoice_date'
              WHEN unit_price IS NULL OR NOT isfinite(unit_price) THEN 'unit_price'
              WHEN NOT customer_ok THEN 'customer_id' END AS reason
  FROM typed)"""

QUARANTINE_BAD_LINES_SQL = ("WITH " + PARSED_LINES_CTE +
                            "\nSELECT file_name, line_no, reason, text FROM checked WHERE reason IS NOT NULL")

PARSE_LANDING_LINES_SQL = ("WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, v[1] AS invoice_no, v[2] AS stock_code, v[3] AS description, quantity,
       timezone('UTC', invoice_ts) AS invoice_ts, unit_price, customer_id, v[8] AS country
FROM checked WHERE reason IS NULL""")

LATE_LINES_SQL = ("WITH " + PARSED_LINES_CTE + """
SELECT c.file_name, c.line_no, CAST(c.invoice_ts AS DATE) AS invoice_date, f.business_date,
       CAST(f.business_date - CAST(c.invoice_ts AS DATE) AS INTEGER) AS days_early
FROM checked c JOIN landing_files f USING (file_name)
WHERE c.well_formed AND c.invoice_ts IS NOT NULL AND CAST(c.invoice_ts AS DATE) < f.business_date""")

FILE_VALIDATION_REPORT_SQL = ("WITH " + PARSED_LINES_CTE + """,
per_file AS (
  SELECT l.file_name, count(*) AS total_lines,
         count(*) FILTER (WHERE l.line_no > 0 AND l.text <> '') AS data_lines,
         count(*) FILTER (WHERE l.line_no > 0 AND l.text = '') AS blank_lines,
         bool_or(suffix(CAST(r.line AS VARCHAR), '\\x0D')) AS crlf
  FROM lines l JOIN retail_lines r ON r.file_name = l.file_name AND r.line_no = l.line_no
  GROUP BY 1),
bad AS (SELECT file_name, count(*) AS bad_lines FROM checked WHERE reason IS NOT NULL GROUP BY 1)
SELECT f.file_name, coalesce(p.total_lines, 0) AS total_lines, coalesce(p.data_lines, 0) AS data_lines,
       coalesce(p.blank_lines, 0) AS blank_lines, coalesce(b.bad_lines, 0) AS bad_lines,
       coalesce(p.crlf, false) AS crlf
FROM landing_files f LEFT JOIN per_file p USING (file_name) LEFT JOIN bad b USING (file_name)""")

LANDING_TEXT_SCAN_SQL = "WITH " + LANDING_LINES_CTE + "\nSELECT file_name, line_no, text FROM data"

DECODED_LINES_SQL = "WITH " + LANDING_LINES_CTE + "\nSELECT file_name, line_no, text FROM lines"

SPLIT_FIELDS_SQL = ("WITH " + LANDING_LINES_CTE + "\nSELECT file_name, line_no, "
                    "CAST(len(string_split(text, ',')) AS INTEGER) AS n_fields, string_split(text, ',') AS fields "
                    "FROM data")

PROJECT_FIELDS_SQL = ("WITH " + LANDING_LINES_CTE + "\nSELECT file_name, line_no, string_split(text, ',')[2] AS "
                      "item_code, string_split(text, ',')[6] AS amount_text FROM data")

DUPLICATE_LINES_SQL = ("WITH " + LANDING_LINES_CTE + "\nSELECT text, count(*) AS occurrences, "
                       "count(DISTINCT file_name) AS files FROM data GROUP BY text HAVING count(*) > 1")

FILTER_IN_SQL = "WITH " + KEPT_ROWS_CTE + "\nSELECT file_name, line_no, invoice_no, item_code FROM kept"

REDELIVERED_FILES_SQL = """
WITH content AS (
  SELECT file_name, string_agg(CAST(line AS VARCHAR), chr(10) ORDER BY line_no) AS body
  FROM retail_lines WHERE line_no > 0 GROUP BY file_name),
ranked AS (
  SELECT c.file_name, f.delivered_at,
         first(c.file_name ORDER BY f.delivered_at, c.file_name) OVER (PARTITION BY c.body) AS original_file
  FROM content c JOIN landing_files f USING (file_name))
SELECT file_name, original_file, delivered_at FROM ranked WHERE file_name <> original_file"""


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their parse: ``file_name, line_no, text, p`` (``p`` a struct)."""
    return with_parsed_invoice(data_lines(lines))


def good_lines(parsed: DataFrame) -> DataFrame:
    """Typed invoice records of the lines that pass every check."""
    return parsed.where(F.col("p.reason").isNull()).select(
        "file_name", "line_no", *[F.col(f"p.{c}").alias(c) for c in PARSED_COLUMNS[2:]])


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with the first reason: ``file_name, line_no, reason, text``."""
    return parsed.where(F.col("p.reason").isNotNull()).select(
        "file_name", "line_no", F.col("p.reason").alias("reason"), "text")


def load_parsed_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and write good and rejected lines side by side in one pass.

    Returns the good records and the quarantine, as read back; either may be
    empty.  Bad lines never fail the job; they land in the quarantine with
    file, line number, text and reason.
    """
    parsed = parsed_lines(lines)
    outcome = F.when(F.col("p.reason").isNull(), F.lit("good")).otherwise(F.lit("quarantine"))
    flat = parsed.select(
        "file_name", "line_no", *[F.col(f"p.{c}").alias(c) for c in PARSED_COLUMNS[2:]],
        F.col("p.reason").alias("reason"), "text", outcome.alias("outcome"))
    export_parquet(flat, path, partition_by=["outcome"])
    written = lines.sparkSession.read.schema(flat.schema).parquet(path)
    good, bad = (written.where(F.col("outcome") == x).drop("outcome") for x in ("good", "quarantine"))
    return good.select(*PARSED_COLUMNS), bad


def file_validation(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per delivered file: total, data, blank and bad line counts and whether it uses CRLF."""
    decoded = with_parsed_invoice(decoded_lines(lines))
    is_data = (F.col("line_no") > 0) & (F.col("text") != "")
    is_bad = is_data & F.col("p.reason").isNotNull()
    stats = decoded.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if((F.col("line_no") > 0) & (F.col("text") == "")).alias("blank_lines"),
        F.count_if(is_bad).alias("bad_lines"),
        F.bool_or("has_cr").alias("crlf"))
    return (files.select("file_name").join(stats, "file_name", "left")
            .select("file_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("total_lines", "data_lines", "blank_lines", "bad_lines")],
                    F.coalesce(F.col("crlf"), F.lit(False)).alias("crlf")))


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per file with lines after the header: an order-aware content fingerprint.

    Each line hashes together with its position; XOR-combining the hashes
    needs no ordering and no gathering of a file's lines in one place.  Two
    independent 64-bit hashes, the line count and the byte count must all
    agree for two files to be grouped.
    """
    body = lines.where(F.col("line_no") > 0)
    return body.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.length("line")).alias("n_bytes"),
        F.bit_xor(F.xxhash64(F.lit("a"), "line_no", "line")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("b"), "line", "line_no")).alias("h2"))


def redelivered(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier delivered file exactly.

    Files group by content fingerprint; the original of a group is the
    earliest delivered (ties to the smaller name).  Each copy is then checked
    line by line against its original only, so hashing never decides alone
    and no group is expanded into all its pairs.
    """
    fp = content_fingerprints(lines).join(files.select("file_name", "delivered_at"), "file_name")
    group = ["n_lines", "n_bytes", "h1", "h2"]
    first = F.min(F.struct("delivered_at", "file_name")).over(Window.partitionBy(*group))
    ranked = fp.withColumn("original_file", first.getField("file_name"))
    copies = ranked.where(F.col("file_name") != F.col("original_file")).select(
        "file_name", "original_file", "delivered_at", "n_lines")
    compared = copies.select(F.explode(F.array("file_name", "original_file")).alias("file_name")).distinct()
    # Only lines of copies and their originals are shuffled to be compared.
    body = (lines.where(F.col("line_no") > 0).select("file_name", "line_no", "line")
            .join(compared, "file_name", "left_semi"))
    copy_lines = body.join(copies.select("file_name", "original_file"), "file_name")
    orig_lines = body.select(F.col("file_name").alias("original_file"), "line_no",
                             F.col("line").alias("original_line"))
    matched = (copy_lines.join(orig_lines, ["original_file", "line_no"])
               .where(F.col("line") == F.col("original_line"))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("matched")))
    return (copies.join(matched, "file_name")
            .where(F.col("matched") == F.col("n_lines"))
            .select("file_name", "original_file", "delivered_at"))


def late_files(files: DataFrame, limit_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Files delivered more than ``limit_hours`` after the end of their trading day."""
    hours_late = hours_between(F.col("delivered_at"), utc_midnight_after("business_date"))
    return (files.select("file_name", "feed", "business_date", hours_late.alias("hours_late"))
            .where(F.col("hours_late") > F.lit(limit_hours)))


LATE_FILES_SQL = """
SELECT file_name, feed, business_date,
       (epoch_us(delivered_at) - epoch_us(CAST(business_date + 1 AS TIMESTAMP))) / 3600000000.0 AS hours_late
FROM landing_files
WHERE (epoch_us(delivered_at) - epoch_us(CAST(business_date + 1 AS TIMESTAMP))) / 3600000000.0 > 48
"""


def delivery_gaps(files: DataFrame) -> DataFrame:
    """Trading days with no delivered file, per store feed, between its first and last delivery.

    Each feed's calendar is generated from its own first and last business
    date (one row per day, so its size follows the calendar, not the data)
    and anti-joined with the days that have a file.
    """
    spans = files.groupBy("feed").agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi"))
    days = spans.select("feed", F.explode(F.sequence("lo", "hi")).alias("missing_date"))
    delivered = files.select("feed", F.col("business_date").alias("missing_date"))
    return days.join(delivered, ["feed", "missing_date"], "left_anti")


STORE_DELIVERY_GAPS_SQL = """
WITH spans AS (SELECT feed, min(business_date) AS lo, max(business_date) AS hi FROM landing_files GROUP BY 1),
days AS (SELECT feed, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans)
SELECT d.feed, d.missing_date FROM days d
ANTI JOIN landing_files f ON f.feed = d.feed AND f.business_date = d.missing_date
"""


def late_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Well-formed lines dated before the trading day of the file carrying them."""
    parsed = parsed_lines(lines)
    dated = (parsed.where(F.col("p.well_formed") & F.col("p.invoice_ts").isNotNull())
             .select("file_name", "line_no", utc_date("p.invoice_ts").alias("invoice_date")))
    return (dated.join(files.select("file_name", "business_date"), "file_name")
            .where(F.col("invoice_date") < F.col("business_date"))
            .select("file_name", "line_no", "invoice_date", "business_date",
                    F.datediff("business_date", "invoice_date").alias("days_early")))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts that occur more than once, with occurrences and distinct files."""
    data = data_lines(lines)
    return (data.groupBy("text")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("file_name").alias("files"))
            .where(F.col("occurrences") > 1))


# Jobs over a folder of named tables.

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RETAIL_LINES)


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDING_FILES)


def landing_text_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every landing file as Latin-1 text."""
    return data_lines(_lines(spark, tables_dir))


def decoded_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every physical landing line, header and blank lines included, decoded."""
    return decoded_lines(_lines(spark, tables_dir)).select("file_name", "line_no", "text")


def split_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line split at every comma, with its field count."""
    data = data_lines(_lines(spark, tables_dir))
    fields = split_fields("text")
    return data.select("file_name", "line_no", field_count(fields).alias("n_fields"), fields.alias("fields"))


def project_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 1 (item code) and field 5 (amount text) of each data line."""
    data = data_lines(_lines(spark, tables_dir)).select("file_name", "line_no",
                                                        split_fields("text").alias("f"))
    return data.select("file_name", "line_no", field("f", 1).alias("item_code"),
                       field("f", 5).alias("amount_text"))


def filter_in_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field 1 is a tracked code, with invoice number and code."""
    kept = kept_lines(data_lines(_lines(spark, tables_dir)), TRACKED_ITEM_CODES)
    return kept.select("file_name", "line_no", nth_field("text", 0).alias("invoice_no"), "item_code")


def parse_landing_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good landing lines as typed records; bad ones written to a quarantine folder."""
    good, _ = load_parsed_lines(_lines(spark, tables_dir), scratch_path(spark, "parsed_landing"))
    return good


def quarantine_bad_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines the strict parse rejects, with the first failing check."""
    return bad_lines(parsed_lines(_lines(spark, tables_dir)))


def file_validation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts by kind for every delivered file."""
    return file_validation(_lines(spark, tables_dir), _files(spark, tables_dir))


def redelivered_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files that repeat an earlier delivery line for line."""
    return redelivered(_lines(spark, tables_dir), _files(spark, tables_dir))


def late_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than 48 hours after their trading day."""
    return late_files(_files(spark, tables_dir))


def store_delivery_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days each store feed delivered nothing for."""
    return delivery_gaps(_files(spark, tables_dir))


def late_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dated before their file's trading day."""
    return late_lines(_lines(spark, tables_dir), _files(spark, tables_dir))


def duplicate_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts found more than once across landing files."""
    return duplicate_lines(_lines(spark, tables_dir))


def _undecodable_lines(path: str, content: bytes) -> list[tuple[int, str]]:
    """Number and text of the lines of a whole delivered file that are no well-formed UTF-8."""
    data = gzip.decompress(content) if path.endswith(".gz") and content else content
    return [(i, line.removesuffix(b"\r").decode(LANDING_CHARSET)) for i, line in enumerate(data.split(b"\n"))
            if not line.isascii() and not _is_utf8(line)]


def _is_utf8(line: bytes) -> bool:
    try:
        line.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def non_utf8_lines(delivered: DataFrame, files: DataFrame) -> DataFrame:
    """Lines that are not valid UTF-8, with the store and trading day of their file.

    ``delivered`` has a row per file with its bytes, gzipped if the path says so.
    Stores that change their encoding stop showing up here.
    """
    # Arrow would hand over thousands of whole files at once; a plain function gets them in small batches.
    lines_of = F.udf(_undecodable_lines, "array<struct<line_no: bigint, text: string>>", useArrow=False)
    found = (delivered.select("path", F.inline(lines_of("path", "content")))
             .withColumn("file_name", F.regexp_replace("path", r"\.gz\z", "")))
    return (found.join(files.select("file_name", "feed", "business_date"), "file_name", "left")
            .select("path", "line_no", "feed", "business_date", "text"))


def non_utf8_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undecodable lines of all delivered files."""
    return non_utf8_lines(read_table(spark, tables_dir, "delivered_files"), read_table(spark, tables_dir, LANDING_FILES))
