"""Previews, extracts, counts, ad-hoc SQL and CSV export."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators.sinks import export_csv, read_csv_export


def _multiset(rows):
    return Counter(tuple(r) for r in rows)


def test_csv_round_trip_is_exact(spark, tmp_folder):
    # Made-up rows with the characters CSV writers tend to damage.
    rows = [("  lead", 'say "hi", ok', None, 1.0e7, "2024-01-01 00:00:00.123456"),
            ("", "trail  ", "é£½", -0.0, "2024-06-30 23:59:59.999999"),
            (None, "a\\b", ",", float("nan"), "2024-02-29 12:00:00"),
            ("two\nlines", "cr\r\nlf", "tab\there", 1.5, "2024-03-01 00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d double, t string").withColumn(
        "t", F.to_timestamp("t"))
    path = os.path.join(tmp_folder, "csv")
    export_csv(df, path)
    back = read_csv_export(spark, path, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    with open(os.path.join(path, [n for n in os.listdir(path) if n.endswith(".csv")][0]), encoding="utf-8") as f:
        assert f.readline().strip() == "a,b,c,d,t"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_is_pruned_and_filtered(spark, small_dir):
    from tillroll.plans import item_totals as it
    plan = _plan(it.item_totals_job(spark, small_dir))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,0)]" in plan
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:binary>" in plan


def test_csv_files_stay_small_however_many_rows_a_task_writes(spark, tmp_folder):
    rows = spark.range(1000).selectExpr("id", "concat('a\\n', id) AS text").coalesce(1)
    export_csv(rows, f"{tmp_folder}/out", file_rows=100)
    read = read_csv_export(spark, f"{tmp_folder}/out", rows.schema)
    assert sorted(map(tuple, read.collect())) == [(i, f"a\n{i}") for i in range(1000)]
    assert {r.n for r in read.groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()} == {100}
