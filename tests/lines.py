"""Build small landing line tables in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_name string, line_no bigint, line binary"
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def line_table(spark: SparkSession, files: dict[str, list[str | bytes]], charset: str = "latin-1") -> DataFrame:
    """A line table from texts per file; element 0 of each list is the header line."""
    rows = []
    for name, lines in files.items():
        for i, text in enumerate(lines):
            raw = text if isinstance(text, (bytes, bytearray)) else text.encode(charset)
            rows.append((name, i, bytearray(raw)))
    return spark.createDataFrame(rows, LINE_SCHEMA)
