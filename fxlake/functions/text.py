"""Parse rates, timestamps and currency codes from raw feed text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-sensitive placeholders that providers send for a missing rate.
MISSING_RATE_MARKERS = ("", "na")


def trim_text(text: Column) -> Column:
    """Cast the value to a string and trim surrounding spaces."""
    return F.trim(text.cast("string"))


def is_missing(rate: Column) -> Column:
    """Check if the rate is null or a missing-rate marker. Never returns null."""
    return rate.isNull() | trim_text(rate).isin(*MISSING_RATE_MARKERS)


def to_number(text: Column) -> Column:
    """Parse text as a double, or null if invalid. Ignores padding and accepts NaN and infinity."""
    return text.try_cast("double")


def to_instant(text: Column) -> Column:
    """Parse an ISO timestamp, or null if invalid. Time defaults to midnight and zone to UTC.

    The text must start with a year, or Spark would fill in today's date for a time-only value.
    """
    return F.when(
        text.cast("string").rlike(r"^\s*(?!0000)\d{4}-"), F.try_to_timestamp(text)
    )


def is_finite(number: Column) -> Column:
    """Check that the number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_usable_rate(rate: Column) -> Column:
    """Check that the rate is positive and finite, and therefore valid for conversions."""
    return (rate > 0) & is_finite(rate)


def strip_to_null(text: Column) -> Column:
    """Strip surrounding ASCII whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(string.whitespace)), F.lit(""))


def canonical_code(text: Column) -> Column:
    """Normalise a currency code by trimming spaces and uppercasing ASCII letters."""
    return F.translate(F.trim(text), string.ascii_lowercase, string.ascii_uppercase)


def safe_file_name(text: Column) -> Column:
    """Return the text if it is a portable, non-hidden file name, otherwise its SHA-256 hash."""
    is_safe = text.rlike(r"^[\p{Alnum}-]([\w.-]{0,200}\p{Alnum})?\z")
    return F.when(is_safe, text).otherwise(F.sha2(text, 256))
