"""The daily item totals: golden file, edge cases, file reading and the table sink."""

from __future__ import annotations

import gzip
import math
import os

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows, duck_rows
from tests.lines import HEADER, line_table
from tillroll.operators.sinks import SchemaMismatch
from tillroll.plans import item_totals as it
from tillroll.functions.text import encode_charset
from tillroll.sources.landing import data_lines, read_landing_files

# A made-up delivery in the shape of the real files, with the expected totals
# worked out by hand: duplicates and cancellations add, quantity is ignored,
# '85123a' and '071053' are other codes, and the unreadable 'n/a' price sits
# on a line that is not kept.
GOLDEN = [
    HEADER,
    "1001,85123A,RED LAMP,6,1/5/2024 9:00,2.50,501,France",
    "1001,71053,CAFÉ SIGN,2,1/5/2024 9:00,3.25,501,France",
    "1002,85123A,RED LAMP,1,1/5/2024 9:30,2.75,,Spain",
    "C1003,85123A,RED LAMP,-1,1/6/2024 10:00,2.50,501,France",
    "1004,84406B,£5 HOOK,8,1/6/2024 11:00,0,502,Norway",
    "1005,84029G,WOOL COVER,3,1/7/2024 12:00,4.00,503,Italy",
    "1005,84029G,WOOL COVER,3,1/7/2024 12:00,4.00,503,Italy",
    "1006,85123a,RED LAMP,1,1/7/2024 13:00,9.00,504,Italy",
    "1007,071053,OTHER SIGN,1,1/7/2024 14:00,9.00,504,Italy",
    "1008,POST,POSTAGE,1,1/7/2024 15:00,n/a,504,Italy",
]
GOLDEN_TOTALS = {"71053": 3.25, "84029G": 8.0, "84406B": 0.0, "85123A": 7.75}


def totals_of(df):
    return {r.item_code: r.total_amount for r in df.collect()}


def test_golden_file(spark):
    lines = data_lines(line_table(spark, {"f.csv": GOLDEN}))
    assert totals_of(it.item_totals_frame(lines)) == GOLDEN_TOTALS


def test_header_skipped_by_position_and_repeated_header_is_data(spark):
    files = {"a.csv": [HEADER, "1,71053,A,6,d,1.5,5,UK"], "b.csv": ["1,71053,A,6,d,100,5,UK", "1,71053,A,6,d,2,5,UK"]}
    assert totals_of(it.item_totals_frame(data_lines(line_table(spark, files)))) == {"71053": 3.5}
    # A header text on a later line is data: here it has no field 5 number but is not kept.
    files = {"a.csv": [HEADER, HEADER, "1,71053,A,6,d,1.5,5,UK"]}
    assert totals_of(it.item_totals_frame(data_lines(line_table(spark, files)))) == {"71053": 1.5}


def test_crlf_and_blank_lines(spark):
    files = {"a.csv": [HEADER + "\r", "1,71053,A,6,d,1.5,5,UK\r", "\r", "", "1,71053,A,6,d,2.5\r"]}
    assert totals_of(it.item_totals_frame(data_lines(line_table(spark, files)))) == {"71053": 4.0}


# Made-up single lines after a header, each showing one reading rule.
@pytest.mark.parametrize("line,expected", [
    ('1,71053,"A, B, C",6,1/5/2024 9:00,2.50,5,UK', 6.0),      # quotes mean nothing: field 5 is the quantity
    ('1,"71053",A,6,d,2.50,5,UK', None),                      # the quoted code is another code
    ("1, 71053,A,6,d,2.50,5,UK", None),                       # a leading space makes another code
    ("1,OTHER", None),                                        # not kept, so no field 5 is needed
    ("1,71053,A,6,d,2.50", 2.5),                              # six fields are enough
    ("1,71053,A,6,d, 2.5 ,5,UK", 2.5),                        # spaces around the number
    ("1,71053,A,6,d,-1e1,5,UK", -10.0),                       # exponent and sign
    ("1,71053,A,6,d,nan,5,UK", float("nan")),                 # NaN is a number
])
def test_edge_lines(spark, line, expected):
    got = totals_of(it.item_totals_frame(data_lines(line_table(spark, {"f.csv": [HEADER, line]}))))
    if expected is None:
        assert got == {}
    elif math.isnan(expected):
        assert math.isnan(got["71053"])
    else:
        assert got == {"71053": expected}


@pytest.mark.parametrize("line", [
    '1,71053,"A, B",6,1/5/2024 9:00,2.50,5,UK',   # field 5 is the date
    "solo",                                       # no field 1
    "1,71053,A",                                  # kept line without field 5
    "1,71053,A,6,d,,5,UK",                        # empty amount
    "1,71053,A,6,d,1d,5,UK",                      # Java-style suffix is not a decimal number
    "1,71053,A,6,d,0x1p3,5,UK",                   # hexadecimal float
    "   ",                                        # white space only has one field
])
def test_bad_lines_fail_the_run(spark, line):
    lines = data_lines(line_table(spark, {"f.csv": [HEADER, "1,85123A,A,1,d,1.0,5,UK", line]}))
    with pytest.raises(Exception):
        it.item_totals_frame(lines).collect()


def test_totals_do_not_depend_on_partitioning(spark):
    lines = data_lines(line_table(spark, {"f.csv": GOLDEN, "g.csv": GOLDEN}))
    a = totals_of(it.item_totals_frame(lines.repartition(1)))
    b = totals_of(it.item_totals_frame(lines.repartition(7, "line_no")))
    assert a == b == {k: 2 * v for k, v in GOLDEN_TOTALS.items()}


def test_plan_has_one_exchange_and_no_python(spark, small_dir):
    plan = it.item_totals_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    # Every check works on the raw bytes: no line is decoded.
    assert "StringDecode" not in plan


def _write(path, lines, newline=b"\n", opener=open):
    with opener(path, "wb") as f:
        f.write(newline.join(l.encode("latin-1") for l in lines) + newline)


def test_reads_files_with_latin1_crlf_gzip_and_header_only(spark, tmp_folder):
    _write(os.path.join(tmp_folder, "a.csv"), GOLDEN)
    _write(os.path.join(tmp_folder, "b.csv"), GOLDEN, newline=b"\r\n")
    _write(os.path.join(tmp_folder, "c.csv.gz"), GOLDEN, opener=gzip.open)
    _write(os.path.join(tmp_folder, "d.csv"), [HEADER])
    with open(os.path.join(tmp_folder, "e.csv"), "wb") as f:
        f.write("\n".join(l for l in GOLDEN).encode("latin-1"))  # no final newline
    lines = read_landing_files(spark, os.path.join(tmp_folder, "*.csv*"))
    assert totals_of(it.item_totals_frame(lines)) == {k: 4 * v for k, v in GOLDEN_TOTALS.items()}
    texts = {r.text for r in lines.collect()}
    assert "1001,71053,CAFÉ SIGN,2,1/5/2024 9:00,3.25,501,France" in texts
    assert HEADER not in texts


@pytest.mark.parametrize("opener", [open, gzip.open])
def test_first_line_is_the_header_and_only_lf_ends_lines(spark, tmp_folder, opener):
    # Made-up files: a blank header, a header of spaces, a CR inside a line, a line of spaces, no lines at all.
    deliveries = ["\n1,71053,A,6,d,1,5,UK\n2,71053,B,6,d,2,5,UK\n", "  \n3,71053,C\rD,6,d,4,5,UK\r\n\r\n\n", f"{HEADER}\n   ", "", "\n"]
    for i, text in enumerate(deliveries):
        with opener(os.path.join(tmp_folder, f"{i}.csv" + (".gz" if opener is gzip.open else "")), "wb") as f:
            f.write(text.encode())
    lines = read_landing_files(spark, os.path.join(tmp_folder, "*.csv*"))
    assert sorted(r.text for r in lines.collect()) == ["   ", "1,71053,A,6,d,1,5,UK", "2,71053,B,6,d,2,5,UK", "3,71053,C\rD,6,d,4,5,UK"]
    assert totals_of(it.item_totals_frame(lines.where("text <> '   '"))) == {"71053": 7.0}
    with pytest.raises(Exception, match="has no field 1"):
        it.item_totals_frame(lines).collect()


def test_large_files_are_split_without_losing_lines(spark, tmp_folder):
    with open(os.path.join(tmp_folder, "a.csv"), "w") as f:
        f.write(HEADER + "\n" + "".join(f"{i},71053,A,6,d,1,5,UK\n" for i in range(5000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = read_landing_files(spark, os.path.join(tmp_folder, "a.csv"))
        assert lines.rdd.getNumPartitions() > 4
        assert sorted(int(r.text.split(",")[0]) for r in lines.collect()) == list(range(5000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_all_256_bytes_survive(spark, tmp_folder):
    # A made-up line holding every byte except the line ends and the separator.
    body = bytes(b for b in range(256) if b not in (10, 13, 44))
    lines = line_table(spark, {"f.csv": [HEADER, b"1,71053," + body + b",6,d,1,5,UK"]})
    text = data_lines(lines).select(encode_charset("text").alias("b")).collect()[0].b
    assert bytes(text) == b"1,71053," + body + b",6,d,1,5,UK"


def test_missing_input_is_an_error(spark, tmp_folder):
    with pytest.raises((AnalysisException, FileNotFoundError)):
        read_landing_files(spark, os.path.join(tmp_folder, "nothing-*.csv")).collect()
    os.makedirs(os.path.join(tmp_folder, "empty"))
    with pytest.raises(FileNotFoundError):
        read_landing_files(spark, os.path.join(tmp_folder, "empty"))


def test_table_created_then_appended(spark, tmp_folder):
    lines = data_lines(line_table(spark, {"f.csv": GOLDEN}))
    table = "totals_created_then_appended"
    it.load_item_totals(lines, table, os.path.join(tmp_folder, "t"))
    it.load_item_totals(lines, table, os.path.join(tmp_folder, "t"))
    rows = spark.table(table).collect()
    assert len(rows) == 8
    assert sorted((r.item_code, r.total_amount) for r in rows) == sorted(
        [(k, v) for k, v in GOLDEN_TOTALS.items()] * 2)


def test_failed_run_leaves_table_unchanged(spark, tmp_folder):
    table = "totals_failed_run"
    good = data_lines(line_table(spark, {"f.csv": GOLDEN}))
    it.load_item_totals(good, table, os.path.join(tmp_folder, "t"))
    bad = data_lines(line_table(spark, {"f.csv": [HEADER, "1,71053,A,6,d,oops,5,UK"]}))
    with pytest.raises(Exception):
        it.load_item_totals(bad, table, os.path.join(tmp_folder, "t"))
    assert spark.table(table).count() == 4


def test_failed_first_run_creates_no_table(spark, tmp_folder):
    table = "totals_never_created"
    bad = data_lines(line_table(spark, {"f.csv": [HEADER, "1,71053,A,6,d,oops,5,UK"]}))
    with pytest.raises(Exception):
        it.load_item_totals(bad, table, os.path.join(tmp_folder, "t"))
    assert not spark.catalog.tableExists(table)


def test_required_columns_refuse_null_and_schema_is_checked(spark, tmp_folder):
    from tillroll.operators.sinks import append_to_table
    table = "totals_required"
    with_null = spark.createDataFrame([("71053", None)], "item_code string, total_amount double")
    with pytest.raises(Exception):
        append_to_table(with_null, table, it.ITEM_TOTALS_SCHEMA, os.path.join(tmp_folder, "t"))
    wrong = spark.createDataFrame([("71053", "1.0")], "item_code string, total_amount string")
    with pytest.raises(SchemaMismatch):
        append_to_table(wrong, table, it.ITEM_TOTALS_SCHEMA, os.path.join(tmp_folder, "t"))
    empty = spark.createDataFrame([], "item_code string, total_amount double")
    append_to_table(empty, table, it.ITEM_TOTALS_SCHEMA, os.path.join(tmp_folder, "t"))
    assert spark.table(table).count() == 0


def test_file_to_file_writes_parquet_and_refuses_missing_input(spark, small_dir, tmp_folder):
    out = os.path.join(tmp_folder, "out")
    got = it.file_to_file(spark, os.path.join(small_dir, "retail_lines.parquet"), out)
    names, rows = duck_rows(small_dir, it.ITEM_TOTALS_SQL)
    assert_same_rows(got, names, rows)
    assert any(n.endswith(".parquet") for n in os.listdir(out))
    with pytest.raises(Exception):
        it.file_to_file(spark, os.path.join(tmp_folder, "no-such-input"), os.path.join(tmp_folder, "o2"))


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_sql_statement(spark, which):
    from tests.conftest import data_dir
    d = data_dir(which)
    for fn, sql in [(it.item_totals_job, it.ITEM_TOTALS_SQL), (it.item_rows_job, it.ITEM_ROWS_SQL),
                    (it.recurring_load_job, it.RECURRING_LOAD_SQL)]:
        names, rows = duck_rows(d, sql)
        assert_same_rows(fn(spark, d), names, rows)
