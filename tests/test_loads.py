"""Loads that change tables: restart, backfill, daily partitions, append and merge."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tillroll.operators.sinks import append_to_table, create_table_if_needed
from tillroll.plans.item_totals import ITEM_TOTALS_SCHEMA
from tillroll.sources.tables import read_table


def _copy(spark, tables_dir, name, schema, table, folder):
    append_to_table(read_table(spark, tables_dir, name), table, schema, os.path.join(folder, table))
    return table


def test_delivery_gaps_match_brute_force(spark):
    import datetime as dt

    from tillroll.plans.landing_quality import delivery_gaps
    d = dt.date(2024, 3, 1)
    # Made-up manifest: feed a delivers on days 0, 1, 4 (twice on day 4); feed b only once.
    rows = [("a1", "a", d), ("a2", "a", d + dt.timedelta(1)), ("a3", "a", d + dt.timedelta(4)),
            ("a3r", "a", d + dt.timedelta(4)), ("b1", "b", d + dt.timedelta(2))]
    files = spark.createDataFrame(rows, "file_name string, feed string, business_date date")
    got = sorted((r.feed, r.missing_date) for r in delivery_gaps(files).collect())
    assert got == [("a", d + dt.timedelta(2)), ("a", d + dt.timedelta(3))]


GOOD, BAD = "536365,71053,LANTERN,6,3/5/2024 8:26,3.39,17850,France", "536365,71053,LANTERN"
