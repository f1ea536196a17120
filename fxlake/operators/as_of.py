"""As-of joins: look up the latest value at or before a date or timestamp without a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxlake.functions.dates import time_bucket
from fxlake.operators.grouping import null_safe_join


def get_values_as_of_days(
    dates_df: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the history values in effect for each distinct key and ``date`` in ``dates_df``.

    ``history`` must be unique by key and ``date``. Both sides then have at most one row per key
    and day, so the number of dates bounds each window partition. Keys absent from ``dates_df``
    are filtered out before the sort.
    """
    value_cols = [name for name in history.columns if name not in (*keys, "date")]
    lookups = dates_df.select(*keys, "date").distinct()
    matched_history = null_safe_join(
        history, lookups.select(*keys).distinct(), keys, "left_semi"
    )
    history_values = matched_history.select(
        *keys, "date", F.struct(*value_cols).alias("_known")
    )
    timeline = history_values.unionByName(lookups, allowMissingColumns=True)
    is_lookup = F.col("_known").isNull()
    key_window = Window.partitionBy(*keys).orderBy("date", is_lookup)
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    filled = timeline.withColumn(
        "_found", F.last("_known", ignorenulls=True).over(running_window)
    )
    return filled.filter(is_lookup).select(*keys, "date", "_found.*")


def join_as_of_date(
    df: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the latest history row for its key on or before its ``date``."""
    return null_safe_join(df, get_values_as_of_days(df, history, keys), [*keys, "date"])


def join_as_of_timestamp(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_seconds: int = 600,
) -> DataFrame:
    """Join each row to the latest history row for its key at or before its ``time_col``.

    Timestamp ties go to the history row with the greatest values, compared in column order.
    Each key's timeline is split into time buckets that are forward-filled independently. Only the
    last row of each bucket enters the key-wide window, to look up that bucket's opening value.
    """
    value_cols = [name for name in history.columns if name not in (*keys, time_col)]
    history_values = history.select(
        *keys, time_col, F.struct(*value_cols).alias("_known")
    )
    lookups = df.select(*keys, time_col, F.lit(True).alias("_asked")).filter(
        F.col(time_col).isNotNull()
    )
    timeline = (
        history_values.unionByName(lookups, allowMissingColumns=True)
        .groupBy(*keys, time_col)
        .agg(F.max("_known").alias("_known"), F.max("_asked").alias("_asked"))
        .withColumn("_slice", time_bucket(F.col(time_col), bucket_seconds))
    )

    bucket_window = Window.partitionBy(*keys, "_slice")
    running_window = bucket_window.orderBy(time_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled = timeline.withColumns(
        {
            "_known": F.last("_known", ignorenulls=True).over(running_window),
            "_needed": F.max("_asked").over(running_window),
            "_closes": F.lead(time_col).over(bucket_window.orderBy(time_col)).isNull(),
        }
    ).filter(F.col("_asked") | F.col("_closes"))

    bucket_end_window = Window.partitionBy(
        *keys, F.when(~F.col("_closes"), F.col("_slice"))
    ).orderBy(time_col)
    preceding_window = bucket_end_window.rowsBetween(Window.unboundedPreceding, -1)
    opening_value = F.when(
        F.col("_closes"), F.last("_known", ignorenulls=True).over(preceding_window)
    )
    as_of_values = (
        filled.withColumn("_opening", opening_value)
        .filter("_needed")
        .withColumn(
            "_known", F.coalesce("_known", F.max("_opening").over(bucket_window))
        )
        .filter("_asked")
    )
    return null_safe_join(
        df, as_of_values.select(*keys, time_col, "_known.*"), [*keys, time_col]
    )
