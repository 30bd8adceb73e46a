"""Strict text-to-number conversion.

Spark's own cast accepts things a plain decimal reading should refuse
(``1d``, ``1f``, hexadecimal floats) and, outside ANSI mode, turns bad text
into null without a word.  These helpers accept exactly the decimal grammar
and make the outcome explicit: either a null to test, or a task failure with
a message naming the offending value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of

# Patterns end in \\z, because $ also matches before a final line end.

# A decimal number with optional sign, fraction and exponent, or NaN / inf /
# infinity in any case, with ASCII white space around it.
NUMBER_PATTERN = (r"^[\t\n\x0B\f\r ]*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                  r"|(?i:nan|inf|infinity)))[\t\n\x0B\f\r ]*\z")

# Finite decimal numbers only: no NaN or infinity spelled out.
DECIMAL_PATTERN = (r"^[\t\n\x0B\f\r ]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
                   r"[\t\n\x0B\f\r ]*\z")

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def parse_number(text: Column | str) -> Column:
    """Double value of a number written as text, or null when it is not one.

    Surrounding white space and an exponent are allowed, as are NaN and
    infinities.  Bad text gives null rather than failing.
    """
    token = F.regexp_extract(col_of(text), NUMBER_PATTERN, 1)
    return F.when(token != "", token.try_cast("double"))


def parse_finite_decimal(text: Column | str) -> Column:
    """Double value of a finite decimal number, null for anything else."""
    token = F.regexp_extract(col_of(text), DECIMAL_PATTERN, 1)
    value = F.when(token != "", token.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_integer(text: Column | str, type_name: str = "int") -> Column:
    """Integer value of an optional sign and digits; null otherwise or on overflow."""
    t = col_of(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def require_number(text: Column | str, message: Column) -> Column:
    """Like :func:`parse_number`, but fails the task on bad text with ``message``."""
    value = parse_number(text)
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(message))
