"""Clean long-format quotes and account for every rejected row.

These operators require ``date`` and ``rate`` columns; any others pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.text import (
    is_finite,
    is_missing,
    is_usable_rate,
    to_instant,
    to_number,
)
from fxlake.operators.grouping import count_copies, repeat_rows
from fxlake.schemas import FEED_RUN_KEY, PAIR_KEY


def drop_missing_rates(quotes: DataFrame) -> DataFrame:
    """Drop quotes whose rate is null, blank or ``na``."""
    return quotes.filter(~is_missing(F.col("rate")))


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Drop duplicate rows, comparing all columns."""
    return quotes.distinct()


def parse_rate(quotes: DataFrame) -> DataFrame:
    """Parse ``rate`` as a double, or null if it is not numeric."""
    return quotes.withColumn("rate", to_number(F.col("rate")))


def filter_positive_rates(quotes: DataFrame) -> DataFrame:
    """Keep quotes whose string or numeric rate is positive. NaN and infinity pass."""
    return quotes.filter(to_number(F.col("rate")) > 0)


def parse_quote_time(quotes: DataFrame) -> DataFrame:
    """Parse ``date`` as a timestamp, or null if it cannot be parsed."""
    return quotes.withColumn("date", to_instant(F.col("date")))


def cast_quote_types(quotes: DataFrame) -> DataFrame:
    """Cast ``rate`` to a double and ``date`` to a timestamp."""
    return parse_quote_time(parse_rate(quotes))


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Return typed, deduplicated quotes with a positive rate.

    Deduplication compares the raw strings, so ``2.5`` and ``2.50`` are both kept. A missing rate
    is never a positive number, so one filter before the shuffle removes all invalid rates.
    """
    return cast_quote_types(deduplicate_quotes(filter_positive_rates(quotes)))


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with both currency codes, a usable rate and a valid ``date`` (as ``quoted_at``)."""
    parsed_fields = F.struct(
        to_instant(F.col("date")).alias("quoted_at"),
        to_number(F.col("rate")).alias("rate"),
    )
    passthrough_cols = [name for name in quotes.columns if name not in ("date", "rate")]
    # The generator blocks predicate pushdown, so each string is parsed once rather than per use.
    parsed = quotes.dropna(subset=PAIR_KEY).select(
        *passthrough_cols, F.inline(F.array(parsed_fields))
    )
    return parsed.filter(F.col("quoted_at").isNotNull() & is_usable_rate(F.col("rate")))


def classify_quotes(quotes: DataFrame) -> DataFrame:
    """Return each distinct quote with its row count (``copies``) and its first copy's ``verdict``."""
    parsed_rate = to_number(F.col("rate"))
    verdict = (
        F.when(is_missing(F.col("rate")), "missing")
        .when(parsed_rate > 0, "kept")
        .when(parsed_rate.isNull(), "not_a_number")
        .otherwise("not_positive")
    )
    return count_copies(quotes).withColumn("verdict", verdict)


def _duplicate_count() -> Column:
    """Count the copies dropped as duplicates. Missing rates are dropped before deduplication."""
    return F.when(F.col("verdict") == "missing", 0).otherwise(F.col("copies") - 1)


def get_accepted_quotes(classified: DataFrame) -> DataFrame:
    """Return the classified quotes that pass cleaning, with typed rate and date."""
    return cast_quote_types(
        classified.filter(F.col("verdict") == "kept").drop("copies", "verdict")
    )


def get_rejected_quotes(classified: DataFrame) -> DataFrame:
    """Return every row dropped by cleaning, with its raw values and rejection ``reason``."""
    invalid_count = F.when(
        F.col("verdict") != "kept", F.col("copies") - _duplicate_count()
    )
    reason_counts = F.create_map(
        F.lit("duplicate"), _duplicate_count(), F.col("verdict"), invalid_count
    )
    rejected = classified.filter((F.col("copies") > 1) | (F.col("verdict") != "kept"))
    exploded = rejected.select("*", F.explode(reason_counts).alias("reason", "times"))
    return repeat_rows(exploded.drop("copies", "verdict"), "times")


def compute_cleaning_funnel(quotes: DataFrame) -> DataFrame:
    """Count, per run and feed, the quotes each rule drops and the undated or non-finite ones kept."""
    verdict = F.col("verdict")
    is_accepted = verdict == "kept"
    return (
        classify_quotes(quotes)
        .groupBy(*FEED_RUN_KEY)
        .agg(
            F.sum("copies").alias("received"),
            F.sum(F.when(verdict == "missing", F.col("copies")).otherwise(0)).alias(
                "missing"
            ),
            F.sum(_duplicate_count()).alias("duplicates"),
            F.count_if(verdict == "not_a_number").alias("not_a_number"),
            F.count_if(verdict == "not_positive").alias("not_positive"),
            F.count_if(is_accepted).alias("kept"),
            F.count_if(is_accepted & to_instant(F.col("date")).isNull()).alias(
                "kept_undated"
            ),
            F.count_if(is_accepted & ~is_finite(to_number(F.col("rate")))).alias(
                "kept_non_finite"
            ),
        )
    )
