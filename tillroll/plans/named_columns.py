"""Item totals of deliveries whose columns stand in any order, found by their names in the header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csvline import csv_tokens, unquote
from tillroll.functions.numbers import require_number
from tillroll.functions.text import LANDING_CHARSET, TRACKED_ITEM_CODES
from tillroll.sources.landing import line_bytes

#: Names under which stores head the item code and the price.
CODE_NAMES = ("StockCode", "stock_code", "CODE")
PRICE_NAMES = ("UnitPrice", "unit_price", "PRICE")


def column_places(lines: DataFrame) -> DataFrame:
    """``file_name`` and the places (from 0) of the item code and the price in each file; one row per file.

    Fails on a file whose header lacks one of them.
    """
    names = F.transform(csv_tokens(F.decode(line_bytes(), LANDING_CHARSET)), unquote)

    def place(wanted: Sequence[str], what: str) -> F.Column:
        at = F.array_min(F.filter(F.transform(F.array(*map(F.lit, wanted)), lambda n: F.array_position("names", n)), lambda p: p > 0))
        return F.coalesce(at - 1, F.raise_error(F.concat(F.lit(f"no {what} in the header of "), F.col("file_name")))).cast("int")

    headers = lines.where("line_no = 0").select("file_name", names.alias("names"))
    return headers.select("file_name", place(CODE_NAMES, "item code").alias("code_at"), place(PRICE_NAMES, "price").alias("price_at"))


def totals_by_name(lines: DataFrame, codes: Sequence[str] = TRACKED_ITEM_CODES) -> DataFrame:
    """Total price per file and tracked item code: ``file_name, item_code, total_amount``.

    ``lines`` has the raw bytes of every line.  Lines with other than eight fields (or nine with
    an empty last one) are skipped; a tracked line without a readable price fails the run.
    Only lines that hold a tracked code somewhere are taken apart.
    """
    text = F.decode(line_bytes(), LANDING_CHARSET)
    some_code = F.lit(False)
    for code in codes:
        some_code = some_code | F.contains(F.col("line"), F.lit(code).cast("binary"))
    data = (lines.where((F.col("line_no") > 0) & some_code)
            .select("file_name", "line_no", F.inline(F.array(F.struct(csv_tokens(text).alias("fields"))))))
    n = F.size("fields")
    whole = F.col("fields").isNotNull() & ((n == 8) | ((n == 9) & (unquote(F.get("fields", F.lit(8))) == "")))
    placed = (data.where(whole).join(column_places(lines), "file_name")
              .withColumn("item_code", unquote(F.get("fields", F.col("code_at")))).where(F.col("item_code").isin(*codes)))
    where = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    price = require_number(unquote(F.get("fields", F.col("price_at"))), F.concat(F.lit("price is not a number: "), where))
    return placed.select("file_name", "item_code", price.alias("price")).groupBy("file_name", "item_code").agg(
        F.sum("price").alias("total_amount"))
