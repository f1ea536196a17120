"""Skew-resistant grouping and join operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.dates import time_bucket
from fxlake.session import estimate_task_count


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the last row per key by ``order_by``, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    )
    return latest.select(*keys, "_last.*").select(*df.columns)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping only the left side's key columns.

    Spark can only split a skewed key when both sides are shuffled for the join itself. A plain
    join reuses the partitioning of a table that was just aggregated by the same keys, and so sends
    the skewed key to one task. Null-safe join keys never match that partitioning.
    """
    right = right.withColumnsRenamed({key: f"_{key}_key" for key in keys})
    conditions = [F.col(key).eqNullSafe(F.col(f"_{key}_key")) for key in keys]
    return left.join(right, conditions, how).drop(*(f"_{key}_key" for key in keys))


def upsert(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``stored`` with matching keys replaced by ``updates`` and new keys inserted."""
    return null_safe_join(stored, updates.select(*keys), keys, "left_anti").unionByName(
        updates
    )


def count_copies(df: DataFrame, num_buckets: int = 4096) -> DataFrame:
    """Count each distinct row's occurrences as ``copies``. Intended for mostly unique rows.

    A plain aggregate would hold all rows of an input split at once, so rows are first shuffled into
    bounded partitions. Only skewed hash buckets, which contain any hot rows, are pre-aggregated.
    """
    columns = df.columns
    bucket = F.pmod(F.xxhash64(*columns), num_buckets)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    expected_size = max(total_rows / num_buckets, 8)
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > 2 * expected_size
        ]
    )
    skewed_counts = (
        df.filter(is_skewed).groupBy(*columns).agg(F.count("*").alias("copies"))
    )
    partial_counts = skewed_counts.union(
        df.filter(~is_skewed).withColumn("copies", F.lit(1))
    )
    repartitioned = partial_counts.repartition(
        estimate_task_count(df.sparkSession, total_rows), *columns
    )
    return repartitioned.groupBy(*columns).agg(F.sum("copies").alias("copies"))


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large repeat counts are split into chunks and distributed across tasks.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk)))
    chunks = df.filter(F.col(count_col) > 0).withColumn("_start", offsets)
    chunks = chunks.repartition(estimate_task_count(df.sparkSession), *chunks.columns)
    size = F.least(F.col(count_col) - F.col("_start"), F.lit(chunk)).cast("int")
    repeated = chunks.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), size)))
    return repeated.drop(count_col, "_start", "_copy")


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute the ``count`` and exact order statistics of each key's finite values.

    ``rank_fns`` maps each output column to a function from the value count to a 1-based ascending
    rank. Distinct values are sorted within narrow log-scale buckets. Only the last value of each
    bucket enters the per-key window that computes the buckets' rank offsets.
    """
    value = F.col(value_col)
    # Adding 750 makes the logarithm of any double positive, so buckets sort in value order.
    bucket = F.floor(F.signum(value) * (F.log(F.abs(value)) + 750) * 2**16)
    bucketed = df.filter(value.isNotNull()).select(
        *keys, value_col, F.coalesce(bucket, F.lit(0)).alias("_cell")
    )
    bucket_window = Window.partitionBy(*keys, "_cell")
    ordered_window = bucket_window.orderBy(value_col)
    value_counts = (
        bucketed.groupBy(*bucketed.columns)
        .count()
        .withColumn("_reached", F.sum("count").over(ordered_window))
        .withColumn("_last", F.lead(value_col).over(ordered_window).isNull())
    )
    is_last = F.col("_last")
    running_count = F.col("_reached")
    histogram_window = Window.partitionBy(*keys, F.when(~is_last, F.col("_cell")))
    total = F.sum(running_count).over(histogram_window)
    offset = (
        F.sum(running_count).over(histogram_window.orderBy("_cell")) - running_count
    )
    with_offsets = value_counts.withColumn(
        "_place",
        F.when(is_last, F.struct(total.alias("total"), offset.alias("before"))),
    )
    ranked = with_offsets.withColumn("_place", F.max("_place").over(bucket_window))
    rank_info = F.col("_place")
    return ranked.groupBy(*keys).agg(
        F.max(rank_info.total).alias("count"),
        *(
            F.min(
                F.when(
                    rank_info.before + running_count >= rank_fn(rank_info.total), value
                )
            ).alias(name)
            for name, rank_fn in rank_fns.items()
        ),
    )


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each key's value ``count`` and exact ``median``, averaging the two middle values."""
    rank_fns = {
        "lower": lambda n: F.floor((n + 1) / 2),
        "upper": lambda n: F.floor(n / 2) + 1,
    }
    median = F.col("lower") + (F.col("upper") - F.col("lower")) / 2
    order_stats = compute_order_statistics(df, keys, value_col, rank_fns)
    return order_stats.select(*keys, "count", median.alias("median"))


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Add ``next``, the lead of ``value`` per key, ordered by ``time_col``.

    ``value`` must be non-null and ``time_col`` unique per key. The lead is computed within time
    buckets. Only each bucket's first and last rows enter the per-key window that links them.
    """
    df = df.withColumn("_slice", time_bucket(F.col(time_col), bucket_seconds))
    bucket_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    df = df.withColumns(
        {
            "next": F.lead(value).over(bucket_window),
            "_before": F.lag(time_col).over(bucket_window),
        }
    )
    is_interior = F.col("next").isNotNull() & F.col("_before").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, F.when(is_interior, F.col("_slice"))
    ).orderBy(time_col)
    linked = df.withColumn(
        "next", F.coalesce("next", F.lead(value).over(boundary_window))
    )
    return linked.drop("_slice", "_before")
