"""Mergeable quantile sketches stored as plain ``(keys, bucket, count)`` tables.

Buckets grow geometrically, so quantile estimates have at most 1% relative error, and sketches merge
exactly by adding their counts. The result does not depend on how rows were partitioned. See Masson
et al., "DDSketch" (2019).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Sorts below the bucket of any positive double; its representative value underflows to zero.
_ZERO_BUCKET = -50_000


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch of ``value_col`` per key. Values must be non-negative; nulls are ignored."""
    bucket = F.coalesce(
        F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)), F.lit(_ZERO_BUCKET)
    )
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``count`` and one quantile column per named probability in [0, 1]."""
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_value = F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") * (
        2 / (1 + _BUCKET_GROWTH_FACTOR)
    )
    quantile_columns = [
        F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
        for name, probability in probabilities.items()
    ]
    sketches_with_cdf = sketches.withColumn("reached", cdf)
    return sketches_with_cdf.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_columns
    )
