"""Versions of a table: compacting its files, storing snapshots and comparing them."""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import utc_date
from tillroll.operators.sinks import switch_table

#: Size of the files that compaction aims at.
TARGET_FILE_BYTES = 128 << 20


class ConcurrentChange(RuntimeError):
    """The table's files changed while a job rewrote them."""


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _stored_bytes(rows: DataFrame) -> tuple[int, int]:
    """Number and total size of the data files behind ``rows``; reads no column."""
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct()
    found = files.agg(F.count("*"), F.coalesce(F.sum("file_size"), F.lit(0))).first()
    return found[0], found[1]


def compact_table(spark: SparkSession, table: str, folder: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite an unpartitioned Parquet table into files of about ``target_bytes``; returns their number.

    The rows go to the new folder ``folder``, and then the catalog points the
    table there in one change, so a reader sees the old files or the new ones.
    The old files stay for readers that are still using them.  No row is
    shuffled: the reader packs small files into tasks by size, and each task writes one file.
    A table that changes meanwhile is left as it is.
    """
    if spark.catalog.listColumns(table) and any(c.isPartition for c in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is partitioned; compact its partitions one by one")
    spark.catalog.refreshTable(table)
    before = set(spark.table(table).inputFiles())
    packing = {"spark.sql.files.maxPartitionBytes": str(target_bytes), "spark.sql.files.openCostInBytes": "0",
               "spark.sql.files.minPartitionNum": "1"}
    source, written, attempt = spark.table(table), folder, 0
    with _settings(spark, packing):
        while True:
            source.write.parquet(written)
            source = spark.read.schema(source.schema).parquet(written)
            files, size = _stored_bytes(source)
            # Large files compress better than small ones, so their number may come out too high at first.
            if files <= 1 + 2 * size / target_bytes:
                break
            attempt += 1
            written = f"{folder}-{attempt}"
    spark.catalog.refreshTable(table)
    if set(spark.table(table).inputFiles()) != before:
        raise ConcurrentChange(f"{table} changed while it was compacted")
    switch_table(spark, table, written)
    return files


def _line_hash(columns: list[str], types: dict[str, str], seed: int) -> F.Column:
    # A negative zero equals zero, and nulls leave their mark.
    values = [F.col(c) + F.lit(0.0) if types[c] in ("double", "float") else F.col(c) for c in columns]
    return F.xxhash64(F.lit(seed), *(x for v in values for x in (v.isNull(), v))).cast("decimal(20,0)")


def store_version(rows: DataFrame, table: str, folder: str, day_of: str = "loaded_at") -> None:
    """Store ``rows`` as ``table``, one partition per UTC day of ``day_of``, with a digest of each day.

    The digests go to the table ``<table>_digests``.  They are sums over the
    stored rows, so the order of rows doesn't matter.  A null day is a day of its own.
    """
    spark, columns = rows.sparkSession, rows.columns
    day = F.coalesce(utc_date(day_of).cast("string"), F.lit("none")).alias("day_stored")
    rows.select("*", day).hint("rebalance", "day_stored").write.partitionBy("day_stored").option("path", f"{folder}/rows").saveAsTable(table)
    types = dict(rows.dtypes)
    (spark.table(table).groupBy("day_stored").agg(F.count("*").alias("n"), F.sum(_line_hash(columns, types, 1)).alias("one"),
                                                  F.sum(_line_hash(columns, types, 2)).alias("two"))
     .write.option("path", f"{folder}/digests").saveAsTable(f"{table}_digests"))


def changed_rows(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Rows that one of two stored versions holds more often than the other, with ``old_copies`` and ``new_copies``.

    Only days whose digests differ are read.  Nulls equal nulls, text is
    compared exactly and numbers by value.
    """
    a, b = spark.table(f"{old}_digests"), spark.table(f"{new}_digests")
    # One row per day of loads reaches the driver.
    days = [r[0] for r in a.exceptAll(b).union(b.exceptAll(a)).select("day_stored").distinct().collect()]
    columns = [c for c in spark.table(old).columns if c != "day_stored"]

    def version(table: str, own: int) -> DataFrame:
        return spark.table(table).where(F.col("day_stored").isin(days)).select(
            *columns, F.lit(1 - own).cast("long").alias("old_copies"), F.lit(own).cast("long").alias("new_copies"))

    both = version(old, 0).union(version(new, 1))
    return (both.groupBy(*columns).agg(F.sum("old_copies").alias("old_copies"), F.sum("new_copies").alias("new_copies"))
            .where("old_copies <> new_copies"))
