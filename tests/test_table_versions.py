"""Compaction, stored versions and counts that are kept current."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import data_dir
from tillroll.operators import sinks
from tillroll.plans import customer_counts, table_versions
from tillroll.plans.table_versions import changed_rows, compact_table, store_version

UTC = dt.timezone.utc


def _table_of_small_files(spark, folder, name):
    spark.range(3000).selectExpr("id", "cast(id as string) as text").repartition(40).write.parquet(os.path.join(folder, "first"))
    sinks.create_table_if_needed(spark, name, spark.read.parquet(os.path.join(folder, "first")).schema, os.path.join(folder, "first"))
    return name


def test_compaction_keeps_rows_in_few_files(spark, tmp_folder):
    table = _table_of_small_files(spark, tmp_folder, "many_small_files")
    assert len(spark.table(table).inputFiles()) == 40
    for i in range(2):
        compact_table(spark, table, os.path.join(tmp_folder, f"c{i}"), target_bytes=20_000)
        files = spark.table(table).inputFiles()
        size = sum(os.path.getsize(f.removeprefix("file://")) for f in files)
        assert len(files) <= 1 + 2 * size / 20_000
        assert sorted(r.id for r in spark.table(table).collect()) == list(range(3000))


def test_a_table_that_changes_meanwhile_is_left_alone(spark, tmp_folder, monkeypatch):
    table = _table_of_small_files(spark, tmp_folder, "changing_files")
    stored_bytes = table_versions._stored_bytes

    def append_first(rows):
        spark.range(1).selectExpr("id", "'late' as text").write.insertInto(table)
        return stored_bytes(rows)

    monkeypatch.setattr(table_versions, "_stored_bytes", append_first)
    with pytest.raises(table_versions.ConcurrentChange):
        compact_table(spark, table, os.path.join(tmp_folder, "c"))
    assert spark.table(table).count() == 3001


def test_versions_differ_both_ways_and_not_from_themselves(spark, tmp_folder):
    when = [dt.datetime(2024, 5, d, tzinfo=UTC) for d in (1, 2, 3)]
    schema = "name string, price double, loaded_at timestamp"
    old = spark.createDataFrame([("a", 1.0, when[0]), ("a", 1.0, when[0]), ("b", None, when[1]), ("c", 0.0, when[2])], schema)
    new = spark.createDataFrame([("a", 1.0, when[0]), ("b", 2.0, when[1]), ("c", -0.0, when[2]), (None, None, None)], schema)
    for name, rows in (("v_old", old), ("v_new", new)):
        store_version(rows, name, os.path.join(tmp_folder, name))
    got = {tuple(r) for r in changed_rows(spark, "v_old", "v_new").selectExpr("name", "price", "old_copies", "new_copies").collect()}
    assert got == {("a", 1.0, 2, 1), ("b", None, 1, 0), ("b", 2.0, 0, 1), (None, None, 0, 1)}
    back = {tuple(r) for r in changed_rows(spark, "v_new", "v_old").selectExpr("name", "price", "new_copies", "old_copies").collect()}
    assert back == got
    assert changed_rows(spark, "v_old", "v_old").count() == 0


def test_equal_days_are_not_read_again(spark, tmp_folder):
    rows = spark.createDataFrame([(i, dt.datetime(2024, 5, 1 + i % 3, tzinfo=UTC)) for i in range(30)], "id int, loaded_at timestamp")
    store_version(rows, "d_old", os.path.join(tmp_folder, "o"))
    store_version(rows.where("id <> 4"), "d_new", os.path.join(tmp_folder, "n"))
    changes = changed_rows(spark, "d_old", "d_new")
    assert [r.id for r in changes.collect()] == [4]
    assert {f.split("day_stored=")[1][:10] for f in changes.inputFiles()} >= {"2024-05-02"}
    plan = changes._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-05-01" not in plan


def test_replaced_partitions_are_never_missing(spark, tmp_folder, monkeypatch):
    schema = sinks.T.StructType().add("id", "long", False).add("day", "integer", False)
    rows = spark.range(6).selectExpr("id", "cast(id % 3 as int) as day")
    sinks.replace_partitions(rows, "days_replaced", schema, "day", [0, 1, 2], os.path.join(tmp_folder, "t"))
    changes, sql = [], spark.sql

    def watched(statement, *args, **kwargs):
        done = sql(statement, *args, **kwargs)
        if "ALTER TABLE" in statement:
            changes.append({r.day for r in sql("SELECT DISTINCT day FROM days_replaced").collect()})
        return done

    monkeypatch.setattr(spark, "sql", watched)
    sinks.replace_partitions(rows.where("day < 2"), "days_replaced", schema, "day", [0, 1, 2])
    assert changes == [{0, 1, 2}, {0, 1, 2}, {0, 1}]
    assert spark.table("days_replaced").count() == 4


def test_customer_counts_of_two_loads(spark, tmp_folder):
    lines = spark.read.parquet(data_dir("sf0.001") + "/invoice_lines.parquet")
    cut = "loaded_at < timestamp '2024-06-01 00:00:00'"
    loads = [(lines.where(cut), dt.datetime(2024, 6, 1, tzinfo=UTC)), (lines.where(f"not {cut}"), dt.datetime(2025, 6, 1, tzinfo=UTC))]
    for i, (part, end) in enumerate([loads[0], loads[0], loads[1]]):
        assert customer_counts.add_load(spark, part, end, "counts_of_loads", os.path.join(tmp_folder, str(i))) == (i != 1)
    exact = {r.stock_code: (r.c, r.n) for r in lines.groupBy("stock_code").agg(
        sinks.F.count_distinct("customer_id").alias("c"), sinks.F.count("*").alias("n")).collect()}
    got = customer_counts.customer_counts(spark, "counts_of_loads").collect()
    assert len(got) == len(exact)
    for r in got:
        c, n = exact[r.stock_code]
        assert r.lines == n and (r.approx_customers == c if c < 100 else abs(r.approx_customers / c - 1) < .05)
