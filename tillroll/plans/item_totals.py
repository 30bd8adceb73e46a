"""The daily item-totals load and its variants.

From landing lines: split each data line at every comma (quotes mean
nothing), keep the lines whose field 1 is one of the tracked item codes,
read field 5 as a number and sum it per code.  Quantity is not used, so the
total is a sum of unit prices.  Zero, negative and NaN amounts count as they
are and nothing is rounded.

A line that cannot be read fails the run: any non-empty line with fewer than
two fields, and a kept line with fewer than six fields or an unreadable
field 5.  The key check runs on every line; the amount check only on kept
lines, so a bad amount on a discarded line is harmless.

The plan is: scan (header lines filtered in the Parquet reader), cut field
1 out of each line without splitting it, keep the tracked codes, split only
the kept lines, read the amount, partial sum, one shuffle of at most one
row per code per task, final sum, write.  For a line table the work runs on
the raw bytes (``sources.landing.data_line_bytes``): in ISO-8859-1 a comma
is one byte and the codes and amounts are ASCII, so no line is decoded.
No row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.numbers import require_number
from tillroll.functions.text import (AMOUNT_FIELD, ITEM_CODE_FIELD, TRACKED_ITEM_CODES, field,
                                     field_count, has_field, nth_field, split_fields)
from tillroll.operators.relational import filter_in, sum_by_key
from tillroll.operators.sinks import append_to_table, conform, export_csv, export_parquet, read_csv_export
from tillroll.session import scratch_path, unique_table_name
from tillroll.sources.landing import (LANDING_LINES_CTE, data_line_bytes, read_landing_files,
                                     require_files)
from tillroll.sources.tables import RETAIL_LINES, read_table, table_path

# Declared schema of the item totals table: both columns required.
ITEM_TOTALS_SCHEMA = T.StructType([
    T.StructField("item_code", T.StringType(), False),
    T.StructField("total_amount", T.DoubleType(), False),
])


# DuckDB statements of the same results, over the decoded lines of
# ``sources.landing.LANDING_LINES_CTE``.
KEPT_ROWS_CTE = LANDING_LINES_CTE + """,
split AS (SELECT file_name, line_no, string_split(text, ',') AS f FROM data),
kept AS (SELECT file_name, line_no, f[1] AS invoice_no, f[2] AS item_code, CAST(f[6] AS DOUBLE) AS total_amount
         FROM split WHERE f[2] IN ('85123A', '71053', '84406B', '84029G'))"""

ITEM_ROWS_SQL = "WITH " + KEPT_ROWS_CTE + "\nSELECT item_code, total_amount FROM kept"

ITEM_TOTALS_SQL = ("WITH " + KEPT_ROWS_CTE +
                   "\nSELECT item_code, sum(total_amount) AS total_amount FROM kept GROUP BY item_code")

RECURRING_LOAD_SQL = ("WITH " + KEPT_ROWS_CTE + ",\ntotals AS (SELECT item_code, sum(total_amount) AS total_amount "
                      "FROM kept GROUP BY item_code)\nSELECT * FROM totals UNION ALL SELECT * FROM totals")


# Item totals tables also read the files of nested run folders, so that a
# restart can write its totals to a folder named after its run and replace
# that folder when the restart is retried.
ITEM_TOTALS_TABLE_OPTIONS = {"recursiveFileLookup": "true"}


def _where(df: DataFrame) -> F.Column:
    """'file:line' of a row, for error messages."""
    return F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))


def kept_lines(lines: DataFrame, codes: Sequence[str] = TRACKED_ITEM_CODES,
               key_field: int = ITEM_CODE_FIELD, sep: str = ",", carry: Sequence[str] = ()) -> DataFrame:
    """Lines whose key field is one of ``codes``: ``file_name, line_no, item_code, text``.

    The key is cut out of the text without splitting the whole line, so
    discarded lines cost one scan up to their key.  Columns named in
    ``carry`` are passed through.  Fails on a line too short to have the key.
    """
    key = F.when(has_field("text", key_field, sep), nth_field("text", key_field, sep)).otherwise(
        F.raise_error(F.concat(F.lit(f"landing line has no field {key_field}: "), _where(lines))))
    keyed = lines.select("file_name", "line_no", *carry, key.alias("item_code"), "text")
    return filter_in(keyed, "item_code", codes)


def item_rows(lines: DataFrame, codes: Sequence[str] = TRACKED_ITEM_CODES,
              key_field: int = ITEM_CODE_FIELD, amount_field: int = AMOUNT_FIELD,
              sep: str = ",", carry: Sequence[str] = ()) -> DataFrame:
    """One ``item_code, total_amount`` row per kept line, without summing.

    Only kept lines are split.  Columns named in ``carry`` come first.
    Fails on a kept line with no readable amount field.
    """
    kept = kept_lines(lines, codes, key_field, sep, carry)
    fields = split_fields("text", sep)
    amount_text = F.when(field_count(fields) > amount_field, field(fields, amount_field)).otherwise(
        F.raise_error(F.concat(F.lit(f"kept landing line has no field {amount_field}: "), _where(kept))))
    amount = require_number(amount_text, F.concat(
        F.lit(f"field {amount_field} is not a number: "), _where(kept)))
    return kept.select(*carry, "item_code", amount.alias("total_amount"))


def item_totals_frame(lines: DataFrame, codes: Sequence[str] = TRACKED_ITEM_CODES,
                      key_field: int = ITEM_CODE_FIELD, amount_field: int = AMOUNT_FIELD,
                      sep: str = ",") -> DataFrame:
    """Total amount per kept code, one row per code that has kept lines."""
    return sum_by_key(item_rows(lines, codes, key_field, amount_field, sep), "item_code", "total_amount")


def item_totals_with_lines(lines: DataFrame, codes: Sequence[str] = TRACKED_ITEM_CODES) -> DataFrame:
    """Totals with the number of kept lines: ``item_code, total_amount, lines``."""
    rows = item_rows(lines, codes)
    return rows.groupBy("item_code").agg(F.sum("total_amount").alias("total_amount"),
                                         F.count(F.lit(1)).alias("lines"))


def load_item_totals(lines: DataFrame, table: str, location: str | None = None,
                     codes: Sequence[str] = TRACKED_ITEM_CODES) -> None:
    """Compute the totals and append them to ``table`` (created if missing).

    Both columns are required; a failed run appends nothing.
    """
    append_to_table(item_totals_frame(lines, codes), table, ITEM_TOTALS_SCHEMA, location,
                    options=ITEM_TOTALS_TABLE_OPTIONS)


def recurring_load(lines: DataFrame, table: str, runs: int, location: str | None = None,
                   codes: Sequence[str] = TRACKED_ITEM_CODES) -> None:
    """Run the daily load ``runs`` times on the same input.

    Each run re-reads the whole input and appends one full set of totals;
    nothing tells the runs apart.  Scheduling is left to the caller.
    """
    for _ in range(runs):
        load_item_totals(lines, table, location, codes)


def read_input_lines(spark: SparkSession, input_path: str, input_format: str = "lines") -> DataFrame:
    """Data lines from a location: ``lines`` is a Parquet line table, ``text`` raw files."""
    if input_format == "text":
        return read_landing_files(spark, input_path)
    if input_format != "lines":
        raise ValueError(f"unknown input format {input_format!r}")
    require_files(spark, input_path)
    return data_line_bytes(spark.read.parquet(input_path))


def file_to_file(spark: SparkSession, input_path: str, output_path: str,
                 input_format: str = "lines", codes: Sequence[str] = TRACKED_ITEM_CODES,
                 mode: str = "errorifexists", output_format: str = "parquet") -> DataFrame:
    """Compute the totals of an input location and write them to a folder as ``parquet`` or ``csv``.

    Returns the rows read back from the output folder.  The output becomes
    visible only when the whole job commits.
    """
    if output_format not in ("parquet", "csv"):
        raise ValueError(f"unknown output format {output_format!r}")
    totals = conform(item_totals_frame(read_input_lines(spark, input_path, input_format), codes),
                     ITEM_TOTALS_SCHEMA)
    if output_format == "csv":
        export_csv(totals, output_path, mode=mode)
        return read_csv_export(spark, output_path, ITEM_TOTALS_SCHEMA)
    export_parquet(totals, output_path, mode=mode)
    return spark.read.parquet(output_path)


# Jobs over a folder of named tables.

def landing_data_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the landing line table, undecoded: the totals only read ASCII fields."""
    return data_line_bytes(read_table(spark, tables_dir, RETAIL_LINES))


def daily_item_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: total the landing lines into a new item totals table; return what it holds."""
    table = unique_table_name("item_totals")
    load_item_totals(landing_data_lines(spark, tables_dir), table, scratch_path(spark, table))
    return spark.table(table)


def file_to_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of every landing file, written as Parquet to a new output folder."""
    return file_to_file(spark, table_path(tables_dir, RETAIL_LINES),
                        scratch_path(spark, "item_totals_export"))


def recurring_load_job(spark: SparkSession, tables_dir: str, runs: int = 2) -> DataFrame:
    """Two daily runs over unchanged input into a table that did not exist before."""
    table = unique_table_name("item_totals")
    recurring_load(landing_data_lines(spark, tables_dir), table, runs, scratch_path(spark, table))
    return spark.table(table)


def item_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept landing line."""
    return item_rows(landing_data_lines(spark, tables_dir))


def item_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named totals computed from the landing lines, without writing them."""
    return item_totals_frame(landing_data_lines(spark, tables_dir))


def item_rows_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept landing lines appended, one row each, to a table with both columns required."""
    table = unique_table_name("item_rows")
    append_to_table(item_rows(landing_data_lines(spark, tables_dir)), table, ITEM_TOTALS_SCHEMA,
                    scratch_path(spark, table))
    return spark.table(table)
