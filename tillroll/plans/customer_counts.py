"""Distinct customers per item, kept current from newly loaded lines only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.sinks import create_table_if_needed, switch_table

#: Columns of the stored counts; ``customers`` is a sketch, ``through`` the end of the last load in it.
COUNTS_SCHEMA = "stock_code string, customers binary, lines bigint, through timestamp"
#: 2^14 registers: an error of about 0.8 percent, and none for a few hundred customers.
SKETCH_BITS = 14


def add_load(spark: SparkSession, lines: DataFrame, through: dt.datetime, table: str, folder: str) -> bool:
    """Bring the counts of ``table`` up to date with the lines of one load; returns whether they were added.

    ``through`` is the end of the load.  Loads come in time order, so one that
    isn't later than the last is a retry and changes nothing.  Sketches of the new lines are
    merged with the stored ones; no line of an earlier load is read again.
    The new counts go to the new folder ``folder``, to which the table is then switched in one change.
    """
    if create_table_if_needed(spark, table, spark.createDataFrame([], COUNTS_SCHEMA).schema, f"{folder}-first"):
        last = None
    else:
        last = spark.table(table).agg(F.max(F.unix_micros("through"))).first()[0]
    end = F.timestamp_micros(F.lit(int(through.timestamp()) * 1_000_000 + through.microsecond))
    if last is not None and not spark.range(1).where(F.unix_micros(end) > last).count():
        return False
    new = lines.groupBy("stock_code").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"), F.count("*").alias("lines"))
    merged = (spark.table(table).select("stock_code", "customers", "lines").union(new).groupBy("stock_code")
              .agg(F.hll_union_agg("customers").alias("customers"), F.sum("lines").alias("lines")).withColumn("through", end))
    merged.write.parquet(folder)
    switch_table(spark, table, folder)
    return True


def customer_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current counts: ``stock_code, approx_customers, lines``."""
    return spark.table(table).select("stock_code", F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"), "lines")
