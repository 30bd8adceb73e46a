"""Writing results: schema-checked table appends and file exports.

Writes go through Spark's output commit protocol: tasks write to a staging
area that the job commits at the end, so a run that fails in any task adds
nothing to the target.  Checks that must fail the whole run (a null in a
required column) are placed inside the written projection; they then stop
the write itself rather than a separate pass over the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A batch or table does not have the declared columns and types."""


def ddl_of(schema: T.StructType) -> str:
    """Column list for CREATE TABLE, NOT NULL where a field is required."""
    parts = []
    for f in schema.fields:
        parts.append(f"`{f.name}` {f.dataType.simpleString()}{'' if f.nullable else ' NOT NULL'}")
    return ", ".join(parts)


def check_columns(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise unless ``actual`` has exactly the declared names and types (any order)."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    # Types compare without nullability, which Parquet tables do not keep.
    missing = [n for n in want if n not in have]
    extra = [n for n in have if n not in want]
    wrong = [f"{n}: {have[n].simpleString()} instead of {want[n].simpleString()}"
             for n in want if n in have and have[n].simpleString() != want[n].simpleString()]
    if missing or extra or wrong:
        raise SchemaMismatch(f"{what} does not match the declared schema; missing={missing} "
                             f"extra={extra} wrong={wrong}")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Check names and types, order the columns, and refuse nulls in required columns.

    A null in a column declared not nullable fails the task that meets it,
    which fails the write that consumes the result.
    """
    check_columns(df.schema, schema, "batch")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if not f.nullable:
            c = F.coalesce(c, F.raise_error(F.lit(f"null in required column {f.name}")))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table_if_needed(spark: SparkSession, table: str, schema: T.StructType,
                           location: str | None = None, partition_by: list[str] | None = None,
                           fmt: str = "parquet", options: dict[str, str] | None = None) -> bool:
    """Create a missing table from the declared schema; keep an existing one.

    Returns True when the table was created.  An existing table must have the
    declared columns and types.  ``options`` become the table's data source
    options (for example ``recursiveFileLookup``).
    """
    if spark.catalog.tableExists(table):
        check_columns(spark.table(table).schema, schema, f"table {table}")
        return False
    partition = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    opts = (" OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")") if options else ""
    where = f" LOCATION {_quote_path(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) ({ddl_of(schema)}) USING {fmt}"
              f"{opts}{partition}{where}", args={"t": table})
    return True


def table_property(spark: SparkSession, table: str, name: str) -> str | None:
    """A row of ``DESCRIBE TABLE EXTENDED`` (for example 'Location'), or None."""
    for row in spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table}).collect():
        if row[0] == name:
            return row[1]
    return None


def _holds_rows(spark: SparkSession, location: str, schema: T.StructType) -> bool:
    try:
        return not spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(location).isEmpty()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def append_to_table(df: DataFrame, table: str, schema: T.StructType,
                    location: str | None = None, partition_by: list[str] | None = None,
                    options: dict[str, str] | None = None) -> None:
    """Append rows to ``table``, creating it when missing.

    Never merges or removes duplicates.  The batch is checked against the
    declared schema before anything is written.  A missing table is declared
    first and then filled by one commit, so a stopped run leaves at most an
    empty table, and a retry adds the rows once.  A failed run leaves no new
    table.  A new table refuses a location that already holds rows.
    """
    spark = df.sparkSession
    batch = conform(df, schema)
    if location and not spark.catalog.tableExists(table) and _holds_rows(spark, location, schema):
        raise ValueError(f"{location} already holds rows; declare the table over them or choose another folder")
    new = create_table_if_needed(spark, table, schema, location, partition_by, options=options)
    try:
        # The table keeps partition columns last; insert by the table's own column order.
        batch.select(*spark.table(table).columns).write.insertInto(table)
    except Exception:
        if new:
            spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})
        raise


def replace_partitions(df: DataFrame, table: str, schema: T.StructType, partition: str, values: Iterable[object],
                       location: str | None = None) -> None:
    """Make the partitions of ``values`` hold exactly the rows of ``df``; keep all others.

    A value without rows ends up without a partition, so a re-run replaces a
    day's load even if nothing is left of it.  Rows go to a new folder, and the
    catalog then points each partition there in one change, so a reader or a
    stopped run finds the old rows of a value or the new ones, never none.
    """
    spark = df.sparkSession
    batch = conform(df, schema)
    create_table_if_needed(spark, table, schema, location, [partition])
    folder = f"{table_property(spark, table, 'Location').rstrip('/')}/load-{uuid.uuid4().hex}"
    batch.write.partitionBy(partition).parquet(folder)
    written = {str(r[0]) for r in spark.read.schema(schema).parquet(folder).select(partition).distinct().collect()}
    present = {r[0].split("=", 1)[1] for r in spark.sql("SHOW PARTITIONS IDENTIFIER(:t)", args={"t": table}).collect()}
    for v in sorted({str(v) for v in values} | written):
        spec, where = f"PARTITION (`{partition}` = '{v}')", f"LOCATION {_quote_path(f'{folder}/{partition}={v}')}"
        if v in written:
            change = f"{spec} SET {where}" if v in present else f"ADD {spec} {where}"
        elif v in present:
            change = f"DROP {spec}"
        else:
            continue
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) {change}", args={"t": table})
    spark.catalog.refreshTable(table)


def switch_table(spark: SparkSession, table: str, folder: str) -> None:
    """Make an unpartitioned table read the files of ``folder`` from now on, by one catalog change."""
    spark.sql(f"ALTER TABLE IDENTIFIER(:t) SET LOCATION {_quote_path(folder)}", args={"t": table})
    spark.catalog.refreshTable(table)


# CSV options that make text written by Spark read back to the same values:
# quotes are doubled rather than backslash-escaped, white space is kept,
# nulls are written as nothing and empty strings as "", and timestamps carry
# microseconds and their offset.
CSV_ROUND_TRIP_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# Rows of one CSV file.  A reader can't split files whose values hold line
# breaks, so a task that writes more rows starts another file.
CSV_FILE_ROWS = 500_000


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = CSV_FILE_ROWS) -> None:
    """Write a folder of UTF-8 CSV part files, each with a header line and no index column.

    A file holds at most ``file_rows`` rows; all rows are written.
    """
    df.write.mode(mode).options(**CSV_ROUND_TRIP_OPTIONS).option("maxRecordsPerFile", file_rows).csv(path)


# When reading, an unquoted empty field (a null) is reported as this marker,
# which no real value equals, and mapped back to null; a quoted empty field
# ("") then stays an empty string instead of colliding with the null text.
_NULL_MARKER = "\u0000null\u0000"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType,
                    multi_line: bool = True) -> DataFrame:
    """Read a folder written by :func:`export_csv` back with the table's schema.

    Quoted values may hold line breaks, so records may span lines; each part
    file is then read by one task; the export bounds their rows.
    """
    opts = dict(CSV_ROUND_TRIP_OPTIONS)
    opts.update({"nullValue": _NULL_MARKER, "emptyValue": "", "mode": "FAILFAST",
                 "multiLine": str(multi_line).lower()})
    return spark.read.schema(schema).options(**opts).csv(path)


def export_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "errorifexists") -> None:
    """Write Parquet files, optionally one folder per value of the partition columns.

    With ``mode='overwrite'`` and partition columns, only the partition
    folders the data holds are replaced.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
