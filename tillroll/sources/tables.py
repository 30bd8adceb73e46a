"""Named tables stored as Parquet under one folder.

A folder holds one ``<name>.parquet`` per table.  Reading is lazy: Catalyst
prunes columns and pushes filters into the Parquet scan of whatever the job
finally uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read.
RETAIL_LINES = "retail_lines"
LANDING_FILES = "landing_files"
INVOICE_LINES = "invoice_lines"
LOAD_RUNS = "load_runs"

# Columns of the typed warehouse table, in table order.
INVOICE_COLUMNS = ("invoice_no", "stock_code", "description", "quantity", "invoice_ts",
                   "unit_price", "customer_id", "country", "source_file", "loaded_at")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All columns of a named table (a full scan until the plan prunes it)."""
    return spark.read.parquet(table_path(tables_dir, name))


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Make DataFrames visible to SQL under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
