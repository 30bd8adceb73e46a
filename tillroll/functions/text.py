"""Decoding and splitting of delivered text lines.

Landing files are ISO-8859-1 text.  That charset maps byte ``n`` to code point
``n``, so decoding never fails and encoding the text back gives the original
bytes.  Fields are taken by position after splitting at every separator;
quotes carry no meaning at this level (quote-aware parsing lives in
``functions.csvline``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Charset of the delivered files (Java's canonical name; Spark rejects "latin1").
LANDING_CHARSET = "ISO-8859-1"

# The item codes the daily load totals, exactly as keyed in field 1.
TRACKED_ITEM_CODES = ("85123A", "71053", "84406B", "84029G")

# Positions, counted from 0, of the item code and the amount in a landing line.
ITEM_CODE_FIELD = 1
AMOUNT_FIELD = 5


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_charset(c: Column | str, charset: str = LANDING_CHARSET) -> Column:
    """Bytes to text in the given charset (Latin-1 by default)."""
    return F.decode(col_of(c), charset)


def split_fields(text: Column | str, sep: str = ",") -> Column:
    """Split at every separator, keeping empty fields (including trailing ones)."""
    return F.split(col_of(text), re.escape(sep), -1)


def has_field(text: Column | str, index: int, sep: str = ",") -> Column:
    """Whether a line split at every ``sep`` has a field ``index`` (counted from 0)."""
    t = col_of(text)
    if index == 0:
        return t.isNotNull()
    # Bytes, not characters: undecoded Latin-1 isn't valid UTF-8, whose characters can't be counted.
    return F.octet_length(F.substring_index(t, sep, index)) < F.octet_length(t)


def nth_field(text: Column | str, index: int, sep: str = ",") -> Column:
    """Field ``index`` of a line without splitting the whole line; meaningful when :func:`has_field`."""
    t = col_of(text)
    return F.substring_index(F.substring_index(t, sep, index + 1), sep, -1) if index else F.substring_index(t, sep, 1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (from 0) of a split line, null when the line is shorter."""
    return F.get(col_of(fields), index)


def field_count(fields: Column | str) -> Column:
    return F.size(col_of(fields))


def encode_charset(text: Column | str, charset: str = LANDING_CHARSET) -> Column:
    """Text back to bytes in the given charset."""
    return F.encode(col_of(text), charset)
