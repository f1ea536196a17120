"""Global row numbers and cumulative offsets without a single-partition sort.

Rows are range-partitioned and checkpointed. Only one total per partition is collected to the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxlake.llm.steps import CheckpointManager
from fxlake.workspace import create_local_df

# monotonically_increasing_id stores the row number within a partition in its low bits.
_ROW_BITS = 33


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column], n_partitions: int | None = None
) -> DataFrame:
    """Sort rows globally. Only duplicate rows may tie, and ties can span several partitions."""
    # Sort before assigning the tiebreaker so that a retried task sends rows to the same partitions.
    df = df.sortWithinPartitions(*order_by).withColumn(
        "_tie", F.monotonically_increasing_id()
    )
    partitioned = df.repartitionByRange(
        *([n_partitions] if n_partitions else []), *order_by, "_tie"
    )
    return partitioned.sortWithinPartitions(*order_by).drop("_tie")


def _with_partition_offsets(
    partitioned: DataFrame, weight: Column
) -> tuple[DataFrame, int]:
    totals = dict(sorted(partitioned.groupBy("_range").agg(F.sum(weight)).collect()))
    offset_rows = zip(totals, accumulate(totals.values(), initial=0), strict=False)
    offsets = create_local_df(
        partitioned.sparkSession, offset_rows, "_range int, _earlier bigint"
    )
    return partitioned.join(F.broadcast(offsets), "_range"), sum(totals.values())


def with_position(
    df: DataFrame, order_by: Sequence[str | Column], checkpoints: CheckpointManager
) -> tuple[DataFrame, int]:
    """Add ``position``, a consecutive zero-based row number. Also return the row count."""
    local_position = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    position_columns = {"_range": F.spark_partition_id(), "position": local_position}
    partitioned = checkpoints.save(
        range_partition_and_sort(df, order_by).withColumns(position_columns)
    )
    partitioned, total = _with_partition_offsets(partitioned, F.lit(1))
    numbered = partitioned.withColumn("position", F.col("_earlier") + F.col("position"))
    return numbered.drop("_range", "_earlier"), total


def with_start_offset(
    df: DataFrame,
    order_by: Sequence[str],
    weight_col: str,
    checkpoints: CheckpointManager,
) -> tuple[DataFrame, int]:
    """Add ``start``, the cumulative weight of all preceding rows. Also return the total weight."""
    partitioned = checkpoints.save(
        range_partition_and_sort(df, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned, total = _with_partition_offsets(partitioned, F.col(weight_col))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        F.col("_earlier") + F.sum(weight_col).over(running_window) - F.col(weight_col)
    )
    return partitioned.withColumn("start", start).drop("_range", "_earlier"), total
