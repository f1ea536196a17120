"""Reconcile two warehouse tables without primary keys, handling duplicates, nulls and NaN.

Drift typically affects only a few dates. Dates are therefore compared by checksum, which shuffles
only aggregates, and only those that differ are compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.operators.grouping import null_safe_join
from fxlake.schemas import DAILY_KEY, PAIR_KEY


def _union_with_side(primary: DataFrame, mirror: DataFrame) -> DataFrame:
    return primary.withColumn("side", F.lit(1)).unionByName(
        mirror.withColumn("side", F.lit(-1))
    )


def _row_counts() -> tuple[Column, Column]:
    side = F.col("side")
    return F.count_if(side > 0).alias("primary_rows"), F.count_if(side < 0).alias(
        "mirror_rows"
    )


def compare_days(primary: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return each table's row count and a ``differs`` flag per date, including the null date.

    The checksum is the exact sum of 64-bit row hashes, so it ignores order but detects duplicates.
    The probability of missing a mismatched date is about one in 10^19.
    """
    value_cols = [F.col(name) for name in (*PAIR_KEY, "rate")]
    # xxhash64 skips nulls, so hash each column's null indicator too.
    row_hash = F.xxhash64(*value_cols, *(column.isNull() for column in value_cols))
    # Sum the hashes in 16-bit chunks so that trillions of rows do not overflow a bigint.
    hash_chunks = [
        F.shiftright("hash", shift).bitwiseAND(0xFFFF) for shift in range(0, 64, 16)
    ]
    differs = F.greatest(*(F.sum(F.col("side") * chunk) != 0 for chunk in hash_chunks))
    by_date = (
        _union_with_side(primary, mirror).withColumn("hash", row_hash).groupBy("date")
    )
    return by_date.agg(*_row_counts(), differs.alias("differs"))


def find_pair_differences(primary: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return the mismatched dates and pairs, with the type of mismatch in ``difference``."""
    primary_rows = F.col("primary_rows")
    mirror_rows = F.col("mirror_rows")
    mismatched_dates = compare_days(primary, mirror).filter("differs").select("date")
    rows = null_safe_join(
        _union_with_side(primary, mirror),
        F.broadcast(mismatched_dates),
        ["date"],
        "left_semi",
    )
    rate_counts = rows.groupBy(*DAILY_KEY, "rate").agg(*_row_counts())
    difference = (
        F.when(F.sum(mirror_rows) == 0, "missing_in_mirror")
        .when(F.sum(primary_rows) == 0, "only_in_mirror")
        .when(F.bool_or(F.least(primary_rows, mirror_rows) == 0), "rates_differ")
        .when(F.bool_or(primary_rows != mirror_rows), "copies_differ")
    )
    pairs = rate_counts.groupBy(*DAILY_KEY).agg(
        F.sum(primary_rows).alias("primary_rows"),
        F.sum(mirror_rows).alias("mirror_rows"),
        difference.alias("difference"),
    )
    return pairs.filter(F.col("difference").isNotNull())


def plan_repair_actions(primary: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return the ``action`` that syncs the mirror to the primary for each date in either table."""
    action = (
        F.when(F.col("mirror_rows") == 0, "copied")
        .when(F.col("primary_rows") == 0, "deleted")
        .when(F.col("differs"), "replaced")
        .otherwise("untouched")
    )
    comparison = compare_days(primary, mirror).filter(F.col("date").isNotNull())
    return comparison.select("date", action.alias("action"), "mirror_rows")
