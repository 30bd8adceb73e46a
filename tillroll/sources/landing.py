"""Landing lines: the raw text of delivered files.

Two ways in, one shape out.

* :func:`read_landing_files` reads the delivered files themselves, plain or
  gzipped, with Spark's text reader.  Only LF ends a line, whatever else a line
  holds, and the first line of a file is its header, even a blank one.  Large
  plain files are split between tasks; the task that reads a file's beginning drops its header.
* :func:`data_lines` works on a line table ``(file_name, line_no, line)``
  with the raw bytes of every physical line, as the landing load keeps it.

Both give ``file_name, line_no, text`` for the data lines: header skipped,
text decoded, one final CR dropped and empty lines left out.  A file read
from disk has no line numbers, so ``line_no`` is null there.
:func:`data_line_bytes` gives the same lines undecoded, for work that only
reads ASCII fields; :func:`read_landing_file_stream` is the streaming reader.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import LANDING_CHARSET

_TEXT_OPTIONS = {"lineSep": "\n"}


def require_files(spark: SparkSession, paths: str | list[str]) -> None:
    """Raise ``FileNotFoundError`` unless the location holds at least one file.

    Only file paths are listed (no content is read) and the check stops at
    the first file, so it stays cheap on a landing area with millions of
    files.  Empty and header-only files count as files.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    try:
        found = not spark.read.format("binaryFile").load(paths).select("path").isEmpty()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            found = False
        else:
            raise
    if not found:
        raise FileNotFoundError(f"no landing file matches {paths}")


def _without_headers(files: DataFrame, charset: str) -> DataFrame:
    """Data lines of what the text reader gives: the first line of each file skipped, the rest decoded."""
    def drop_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # file and block of the line read last
        for batch in batches:
            if not batch.num_rows:
                continue
            file, block = batch.column("file_name"), batch.column("block")
            new = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1])).to_pylist()
            first = [i for i, starts in enumerate([before != (file[0], block[0]), *new]) if starts]
            before = file[-1], block[-1]
            headers = {i for i in first if block[i].as_py() == 0}
            if headers:
                batch = batch.filter(pa.array([i not in headers for i in range(batch.num_rows)]))
            yield batch.select(["file_name", "line"])

    lines = files.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                         F.col("value").cast("binary").alias("line"))
    data = lines.mapInArrow(drop_headers, "file_name string, line binary").where(has_text())
    return data.select("file_name", F.lit(None).cast("bigint").alias("line_no"), F.decode(line_bytes(), charset).alias("text"))


def read_landing_files(spark: SparkSession, path: str | list[str],
                       charset: str = LANDING_CHARSET) -> DataFrame:
    """Data lines of delivered text files (globs and compressed files allowed).

    Raises ``FileNotFoundError`` when the location holds no file.
    """
    paths = [path] if isinstance(path, str) else list(path)
    require_files(spark, paths)
    return _without_headers(spark.read.format("text").options(**_TEXT_OPTIONS).load(paths), charset)


_CR = bytearray(b"\r")


def line_bytes(line: str = "line") -> F.Column:
    """Bytes of a raw line with one final CR removed."""
    b = F.col(line)
    return F.when(F.substring(b, -1, 1) == F.lit(_CR), F.substring(b, F.lit(1), F.length(b) - 1)).otherwise(b)


def has_text(line: str = "line") -> F.Column:
    """Whether a raw line is not empty once one final CR is removed (checked on the bytes)."""
    b = F.col(line)
    return (F.length(b) > 1) | ((F.length(b) == 1) & (b != F.lit(_CR)))


def is_data_line(line_no: str = "line_no", line: str = "line") -> F.Column:
    """After the header, and not empty."""
    return (F.col(line_no) > 0) & has_text(line)


def read_landing_file_stream(spark: SparkSession, folder: str, charset: str = LANDING_CHARSET,
                             files_per_batch: int = 1) -> DataFrame:
    """Data lines of text files arriving in ``folder``, as a streaming DataFrame.

    Same reading rules as :func:`read_landing_files`; new files are picked up
    once, oldest first, at most ``files_per_batch`` per micro-batch.
    """
    files = (spark.readStream.format("text").options(**_TEXT_OPTIONS)
             .option("maxFilesPerTrigger", files_per_batch).load(folder))
    return _without_headers(files, charset)


def data_lines(lines: DataFrame, charset: str = LANDING_CHARSET) -> DataFrame:
    """Data lines of a line table: line_no 0 skipped, decoded, CR dropped, non-empty."""
    return lines.where(is_data_line()).select("file_name", "line_no", F.decode(line_bytes(), charset).alias("text"))


def data_line_bytes(lines: DataFrame) -> DataFrame:
    """Data lines as undecoded byte strings: ``file_name, line_no, text``.

    For work that only looks at ASCII separators and ASCII values (item
    codes, amounts) this gives the same results as :func:`data_lines`
    without decoding every line: in ISO-8859-1 a comma is the single byte
    0x2C, and comparisons and ``substring_index`` work on the bytes.  Text
    that leaves the job should come from :func:`data_lines`.
    """
    return lines.where(is_data_line()).select("file_name", "line_no", line_bytes().cast("string").alias("text"))


def decoded_lines(lines: DataFrame, charset: str = LANDING_CHARSET) -> DataFrame:
    """Every line of a line table with its text and whether it ended in CR."""
    return lines.select("file_name", "line_no",
                        F.decode(line_bytes(), charset).alias("text"),
                        F.coalesce(F.substring("line", -1, 1) == F.lit(_CR), F.lit(False)).alias("has_cr"))


# DuckDB statement of the decoded line table, as a CTE named ``lines``
# (file_name, line_no, text): every line of retail_lines decoded from
# ISO-8859-1 with one final CR dropped.  DuckDB shows blob bytes outside
# printable ASCII as \xHH escapes (a backslash too), which the expression
# turns back into the code point of the byte.
LANDING_LINES_CTE = r"""
lines AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(t, chr(13)) THEN t[1:length(t) - 1] ELSE t END AS text
  FROM (SELECT file_name, line_no,
               array_to_string(list_transform(string_split(CAST(line AS VARCHAR), '\x'),
                 lambda p, i: CASE WHEN i = 1 THEN p ELSE chr(('0x' || p[1:2])::INTEGER) || p[3:] END), '') AS t
        FROM retail_lines)),
data AS (SELECT file_name, line_no, text FROM lines WHERE line_no > 0 AND text <> '')"""
