"""Date and time arithmetic in the session time zone, which is UTC."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_REFERENCE_MONDAY = date(1970, 1, 5)


def in_date_range(day: Column, start: date, end: date) -> Column:
    """Check if a date is in an inclusive range. Use ``date.min`` or ``date.max`` for no bound."""
    return day.between(
        *(F.lit(bound.isoformat()).cast("date") for bound in (start, end))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds between two timestamps, negative if ``end`` is earlier."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return (_weekdays_before(end) - _weekdays_before(F.date_add(start, 1))).cast("int")


def _weekdays_before(day: Column) -> Column:
    days = F.datediff(day, F.lit(_REFERENCE_MONDAY))
    return F.floor(days / 7) * 5 + F.least(F.pmod(days, 7), F.lit(5))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)
