"""The nightly load of made-up deliveries: encodings, copies, bad lines and retries."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from tests.lines import HEADER
from tillroll.plans import nightly_load
from tillroll.plans.nightly_load import Tables, load_new_files

FIRST = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def delivery(*lines: str, charset: str = "latin-1") -> bytes:
    return "\n".join([HEADER, *lines]).encode(charset)


def deliveries(spark):
    line = "1,71053,{},6,1/5/2024 9:00,1.5,17,UK"
    files = [("a.csv", delivery(line.format("CAFÉ"), "", "2,x")), ("b.csv.gz", gzip.compress(delivery(line.format("CAFÉ\r"), charset="utf-8"))),
             ("c.csv", delivery(line.format('"A ""B"", C"') + "\r", line.format("x") + ",")), ("copy.csv.gz", gzip.compress(delivery(line.format("CAFÉ"), "", "2,x"))),
             ("empty.csv", b""), ("unlisted.csv", delivery(line.format("no")))]
    manifest = [(p.removesuffix(".gz"), FIRST + dt.timedelta(days=i)) for i, (p, _) in enumerate(files[:-1])]
    return (spark.createDataFrame([(p, bytearray(c)) for p, c in files], "path string, content binary"),
            spark.createDataFrame(manifest, "file_name string, delivered_at timestamp"))


@pytest.mark.parametrize("cuts", [[None], [0, 2, None], [0, 1, 2, 3, 4]])
def test_runs_share_the_files_in_any_way(spark, tmp_folder, cuts):
    name = f"nightly_{len(cuts)}"
    tables = Tables(name, f"{name}_bad", f"{name}_log", tmp_folder)
    delivered, manifest = deliveries(spark)
    loaded = [load_new_files(spark, delivered, manifest, tables, None if c is None else FIRST + dt.timedelta(days=c)) for c in cuts]
    assert sum(loaded) == 5 and load_new_files(spark, delivered, manifest, tables) == 0
    rows = {(r.path, r.line_no, r.description) for r in spark.table(tables.warehouse).collect()}
    assert rows == {("a.csv", 1, "CAFÉ"), ("b.csv.gz", 1, "CAFÉ\r"), ("c.csv", 1, 'A "B", C'), ("c.csv", 2, "x")}
    assert [tuple(r)[:4] for r in spark.table(tables.quarantine).collect()] == [("a.csv", 3, "2,x", "field_count")]
    assert {r.path for r in spark.table(tables.file_log).where("is_copy").collect()} == {"copy.csv.gz"}


def test_a_run_that_stops_before_its_log_entry_is_replaced(spark, tmp_folder, monkeypatch):
    tables = Tables("nightly_stopped", "nightly_stopped_bad", "nightly_stopped_log", tmp_folder)
    delivered, manifest = deliveries(spark)
    with monkeypatch.context() as m:
        m.setattr(nightly_load, "append_to_table", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_new_files(spark, delivered, manifest, tables)
    assert load_new_files(spark, delivered, manifest, tables) == 5
    assert spark.table(tables.warehouse).count() == 4 and spark.table(tables.quarantine).count() == 1
