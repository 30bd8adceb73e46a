"""Positional projections, keyed filters, keyed sums, counts and previews.

Each step is one DataFrame operation, so a chain of them is one logical plan
that Catalyst fuses into whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import col_of
from tillroll.session import checkpoint_root


def filter_in(df: DataFrame, key: Column | str, values: Iterable[str]) -> DataFrame:
    """Rows whose key equals one of ``values`` exactly (no trimming, case kept)."""
    return df.where(col_of(key).isin(list(values)))


def project_fields(df: DataFrame, fields: Column | str, positions: dict[str, int]) -> DataFrame:
    """Pick fields of an array column by position, naming each result column."""
    arr = col_of(fields)
    return df.select(*[F.get(arr, pos).alias(name) for name, pos in positions.items()])


def name_columns(df: DataFrame, *names: str) -> DataFrame:
    """Give positional columns their record names."""
    return df.toDF(*names)


def sum_by_key(df: DataFrame, key: str, value: str, out: str | None = None,
               count_as: str | None = None) -> DataFrame:
    """Sum ``value`` per ``key`` (partial sums per task, then one shuffle of the partials).

    Nulls are skipped; a key whose values are all null sums to null.  With
    ``count_as`` the number of rows per key is added.
    """
    aggs = [F.sum(value).alias(out or value)]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return df.groupBy(key).agg(*aggs)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows; reads no column of the input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def limit_preview(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` arbitrary rows.

    With no ordering, Spark fetches partitions one batch at a time until it
    has ``n`` rows, so a preview of a huge table reads only a little of it.
    """
    return df.limit(n)


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's shared checkpoint folder and cut its lineage.

    Used for intermediate results that several later steps read, and for
    sets a job must see as they were before it changes the tables behind them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_total_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """Add the row count of the whole of ``df`` to every row, as a scalar subquery."""
    return df.select("*", row_count(df, name).scalar().alias(name))
