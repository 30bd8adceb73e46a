"""The nightly load of delivered files into the warehouse.

Each run takes the files that no run has loaded, leaves out re-sent copies, reads
each file in its own encoding and adds the good lines to the warehouse and the
others to a quarantine.  A run's rows form a partition of their own, and its files are logged last.
A run that stops before that is repeated under its number and replaces what it left, so no file is loaded twice.
"""

from __future__ import annotations

import datetime as dt
import gzip
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.functions.csvline import with_parsed_invoice
from tillroll.functions.text import LANDING_CHARSET
from tillroll.operators.relational import freeze
from tillroll.operators.sinks import append_to_table, create_table_if_needed, replace_partitions
from tillroll.session import scratch_path, unique_table_name
from tillroll.sources.tables import LANDING_FILES, read_table


def _schema(required: str, optional: str = "") -> T.StructType:
    fields = [(c, False) for c in required.split(", ")] + [(c, True) for c in optional.split(", ") if c]
    return T.StructType([T.StructField(c.split()[0], T._parse_datatype_string(c.split()[1]), null) for c, null in fields])


class Tables(NamedTuple):
    """Names of the tables that a load keeps, all in one folder."""

    warehouse: str
    quarantine: str
    file_log: str
    folder: str


_COLUMNS = ("path", "line_no", "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price",
            "customer_id", "country")


def unpacked_lines(delivered: DataFrame) -> DataFrame:
    """``path, digest, line_no, text`` of every line of whole files, decoded; files without bytes have one empty line.

    ``delivered`` has ``path`` and ``content``, gzipped where the path says so.  A file that is
    UTF-8 throughout is read as such, any other as ISO-8859-1.  One final CR is
    dropped from a line.  ``digest`` is that of the unpacked file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(column.to_pylist() for column in batch.columns)):
                data = gzip.decompress(content) if path.endswith(".gz") and content else content
                try:
                    text = data.decode("utf-8")
                except UnicodeDecodeError:
                    text = data.decode(LANDING_CHARSET)
                lines = [line.removesuffix("\r") for line in text.removesuffix("\n").split("\n")]
                n, digest = len(lines), sha256(data).hexdigest()
                yield pa.RecordBatch.from_arrays([pa.array([path] * n), pa.array([digest] * n), pa.array(range(n), pa.int64()),
                                                  pa.array(lines)], ["path", "digest", "line_no", "text"])

    return delivered.select("path", "content").mapInArrow(read, "path string, digest string, line_no long, text string")


def load_new_files(spark: SparkSession, delivered: DataFrame, manifest: DataFrame, tables: Tables,
                   until: dt.datetime | None = None) -> int:
    """Load the files delivered up to ``until`` that no earlier run has loaded; returns their number, copies included.

    ``manifest`` has ``file_name`` (the path without ``.gz``) and ``delivered_at``; a
    file that it lacks is not loaded.  Of files with equal bytes only the one delivered
    first is read, at equal times the one with the smaller name.
    """
    log_schema = _schema("run_id int, path string, digest string, is_copy boolean, loaded_at timestamp")
    create_table_if_needed(spark, tables.file_log, log_schema, f"{tables.folder}/file_log")
    log = spark.table(tables.file_log)
    known = manifest.select("file_name", "delivered_at")
    if until is not None:
        known = known.where(F.col("delivered_at") <= F.lit(until))
    new = (delivered.withColumn("file_name", F.regexp_replace("path", r"\.gz\z", "")).join(known, "file_name")
           .join(log.select("path"), "path", "left_anti"))
    lines = freeze(unpacked_lines(new))
    # Every file has a line 0.
    files = lines.where("line_no = 0").select("path", "digest", F.regexp_replace("path", r"\.gz\z", "").alias("file_name")).join(known, "file_name")
    order = Window.partitionBy("digest").orderBy("delivered_at", "file_name")
    seen = log.select("digest").distinct().withColumn("seen", F.lit(True))
    files = freeze(files.withColumn("n", F.row_number().over(order)).join(seen, "digest", "left")
                   .select("path", "digest", (F.coalesce("seen", F.lit(False)) | (F.col("n") > 1)).alias("is_copy")))
    n = files.count()
    if not n:
        return 0
    run_id = (log.agg(F.max("run_id")).first()[0] or 0) + 1
    data = lines.where("line_no > 0 AND text <> ''").join(files.where("NOT is_copy").select("path"), "path")
    parsed = freeze(with_parsed_invoice(data).select("path", "line_no", "text", "p.*", F.lit(run_id).alias("run_id")))
    good = _schema("path string, line_no long, invoice_no string, stock_code string, quantity int, invoice_ts timestamp, "
                   "unit_price double, country string, run_id int", "description string, customer_id long")
    bad = _schema("path string, line_no long, text string, reason string, run_id int")
    for table, schema, rows in ((tables.quarantine, bad, parsed.where("reason IS NOT NULL")),
                                (tables.warehouse, good, parsed.where("reason IS NULL"))):
        replace_partitions(rows.select(*schema.fieldNames()), table, schema, "run_id", [run_id], f"{tables.folder}/{table}")
    append_to_table(files.select(F.lit(run_id).alias("run_id"), "*", F.current_timestamp().alias("loaded_at")), tables.file_log, log_schema)
    spark.catalog.refreshTable(tables.file_log)
    return n


def nightly_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all delivered files in two runs, by time of delivery, into a new warehouse; return its rows."""
    name = unique_table_name("nightly")
    tables = Tables(f"{name}_lines", f"{name}_quarantine", f"{name}_files", scratch_path(spark, name))
    delivered, manifest = read_table(spark, tables_dir, "delivered_files"), read_table(spark, tables_dir, LANDING_FILES)
    middle = manifest.agg(F.timestamp_micros(F.percentile_approx(F.unix_micros("delivered_at"), 0.5))).first()[0]
    for until in (middle, None):
        load_new_files(spark, delivered, manifest, tables, until)
    return spark.table(tables.warehouse).select(*_COLUMNS)
