"""Jobs on delivered text files: totals from the command line, and lines in another encoding."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from tests.lines import HEADER
from tillroll.plans.item_totals import ITEM_TOTALS_SCHEMA
from tillroll.plans.landing_quality import non_utf8_lines


def _deliver(folder: str) -> str:
    """Two made-up deliveries, one of them gzipped; returns their pattern."""
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write(f"{HEADER}\r\n1,71053,CAF\u00c9,6,d,0.1,5,UK\r\n2,OTHER,B,1,d,n/a,5,UK".encode("latin-1"))
    with gzip.open(os.path.join(folder, "b.csv.gz"), "wb") as f:
        f.write(f"{HEADER}\n3,71053,A,6,d,0.2,5,UK\n4,85123A,B,1,d, 1e1 ,5,UK\n".encode("latin-1"))
    return os.path.join(folder, "*.csv*")


def test_lines_that_are_not_utf8(spark):
    day = dt.date(2024, 3, 5)
    # Made-up bytes: Latin-1, correct UTF-8, an overlong form, a surrogate and a cut-off sequence.
    lines = [b"head", b"caf\xe9\r", "caf\u00e9".encode(), b"\xc0\xaf", b"\xed\xa0\x80", b"x\xe2\x82"]
    delivered = spark.createDataFrame(
        [("a.csv", bytearray(b"\n".join(lines))), ("b.csv.gz", bytearray(gzip.compress(b"\xff\n"))),
         ("empty.csv.gz", bytearray()), ("plain.csv", bytearray(b"a\nb\n"))], "path string, content binary")
    files = spark.createDataFrame([("b.csv", "s1", day)], "file_name string, feed string, business_date date")
    got = sorted(tuple(r) for r in non_utf8_lines(delivered, files).collect())
    assert got == [("a.csv", i, None, None, lines[i].rstrip(b"\r").decode("latin-1")) for i in (1, 3, 4, 5)] + [
        ("b.csv.gz", 0, "s1", day, "\u00ff")]


def test_files_with_other_encodings_reach_python_in_small_batches(spark):
    delivered = spark.createDataFrame([("a.csv", bytearray(b"\xff"))], "path string, content binary")
    files = spark.createDataFrame([], "file_name string, feed string, business_date date")
    plan = non_utf8_lines(delivered, files)._jdf.queryExecution().toString()
    # An Arrow batch holds up to 10,000 rows, each of them a whole file.
    assert "BatchEvalPython" in plan and "Arrow" not in plan
