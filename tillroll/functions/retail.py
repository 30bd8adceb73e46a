"""Retail meanings of warehouse columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of


def is_cancellation(invoice_no: Column | str = "invoice_no") -> Column:
    """Cancellation invoices are numbered with an upper-case 'C' prefix."""
    return col_of(invoice_no).startswith("C")


def is_purchase(invoice_no: Column | str = "invoice_no") -> Column:
    return ~is_cancellation(invoice_no)


def line_value(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Sales value of a line; null when the price is unknown."""
    return col_of(quantity) * col_of(unit_price)


def country_key(country: Column | str = "country") -> Column:
    """Country with surrounding spaces removed and letters upper-cased."""
    return F.upper(F.trim(col_of(country)))


def normalized_code(stock_code: Column | str = "stock_code") -> Column:
    """Stock code trimmed, ASCII letters upper-cased and leading zeros stripped ('0' if only zeros)."""
    up = F.translate(F.trim(col_of(stock_code)), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    stripped = F.regexp_replace(up, "^0+", "")
    return F.when((stripped == "") & (up != ""), F.lit("0")).otherwise(stripped)
