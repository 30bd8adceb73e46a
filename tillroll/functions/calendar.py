"""Calendar fields of timestamps, always in UTC.

Spark formats and truncates timestamps in the session time zone.  The
reports here are defined on UTC days and hours whatever the session says, so
these helpers work from the epoch value (``unix_micros``) instead.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import col_of

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.pmod(F.floor(F.unix_micros(col_of(ts)) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def iso_weekday(date: Column | str) -> Column:
    """Weekday of a date, 1 for Monday to 7 for Sunday."""
    return (F.pmod(F.dayofweek(col_of(date)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")


def year_month(date: Column | str) -> Column:
    """'YYYY-MM' text of a date."""
    d = col_of(date)
    return F.format_string("%04d-%02d", F.year(d), F.month(d))


def month_index(date: Column | str) -> Column:
    """Months since year 0, so that differences count calendar months."""
    d = col_of(date)
    return F.year(d) * F.lit(12) + F.month(d) - F.lit(1)


def utc_midnight_after(date: Column | str) -> Column:
    """The instant at which a UTC calendar day ends."""
    return F.timestamp_micros((F.unix_date(col_of(date)) + F.lit(1)).cast("long") * F.lit(MICROS_PER_DAY))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1e6)


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_timestamp(text: str) -> Column:
    """A literal instant written as 'YYYY-MM-DD HH:MM:SS' and meant as UTC."""
    instant = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    return F.timestamp_micros(F.lit(micros))
