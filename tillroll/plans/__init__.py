"""End-to-end batch jobs.

Functions named ``*_job`` or taking ``(spark, tables_dir)`` read the named
Parquet tables under ``tables_dir`` and return the result as a DataFrame;
the rest take and return DataFrames so that callers can plug in any source.
"""
