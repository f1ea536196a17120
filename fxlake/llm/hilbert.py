"""Hilbert curve clustering of shards, enabling data skipping for filters on any dimension.

Points that are close on the curve are close in every dimension. A run of consecutive rows therefore
has a small bounding box, and readers only scan the runs whose boxes overlap the filter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.ordering import with_position, with_start_offset
from fxlake.llm.steps import CheckpointManager, write_table
from fxlake.sources.folders import Folder

_PLACEMENT_COLUMNS = ("slot", "shard", "run")


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be below ``2 ** bits``.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = coords.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = axis >> level & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleave the bits and decode the resulting Gray code to get the index.
    index = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _quantise_by_rank(
    value: Column, counts: DataFrame, bits: int, checkpoints: CheckpointManager
) -> Column:
    """Map a value to its quantile bucket, given ``(value, count)`` rows. Null maps to bucket 0."""
    ranked, n_rows = with_start_offset(counts, ["value"], "count", checkpoints)
    bucket = F.floor((F.col("start") + F.col("count") / 2) / max(n_rows, 1) * 2**bits)
    bucket_minima = sorted(
        ranked.dropna(subset="value").groupBy(bucket).agg(F.min("value")).collect()
    )
    if not bucket_minima:
        return F.lit(0)
    buckets, lower_bounds = (
        F.lit(list(column)) for column in zip(*bucket_minima, strict=True)
    )

    def bisect_step(idx: Column, step: Column) -> Column:
        return F.when(F.get(lower_bounds, idx + step) <= value, idx + step).otherwise(
            idx
        )

    bucket_idx = F.aggregate(
        F.lit([2**level for level in reversed(range(bits))]), F.lit(0), bisect_step
    )
    return F.when(value.isNull(), 0).otherwise(buckets[bucket_idx])


def write_shards(
    documents: DataFrame,
    folder: Folder,
    dimensions: Sequence[str],
    shards: int,
    run_rows: int = 10_000,
    bits: int = 8,
) -> Shards:
    """Sort rows by Hilbert index over ``dimensions`` and write them partitioned by shard and run.

    Each dimension is quantised by rank, which handles any orderable type and any skew. Shard sizes
    differ by at most one row, and ``slot`` is a row's zero-based position in its ``shard``. Ties
    are broken by ``doc_id``; dense cells and duplicate rows can be split across shards and runs.
    Nulls sort first. All columns are preserved, except that ``slot``, ``shard`` and ``run`` are
    overwritten.
    """
    if shards < 1 or run_rows < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError("shards and runs need rows, and the curve 1 to 63 bits in all")

    @F.arrow_udf("bigint")
    def hilbert_index_udf(coords: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(coords.flatten().to_numpy().reshape(len(coords), -1), bits)
        )

    row = F.col("row")
    rows = documents.drop(*_PLACEMENT_COLUMNS).select(F.struct("*").alias("row"))
    with CheckpointManager(documents.sparkSession) as checkpoints:
        coords = [
            _quantise_by_rank(
                row[name],
                rows.groupBy(row[name].alias("value")).count(),
                bits,
                checkpoints,
            )
            for name in dimensions
        ]
        indexed = rows.withColumn("curve", hilbert_index_udf(F.array(*coords)))
        indexed = indexed.withColumn("content", F.xxhash64(row.cast("string")))
        ordered, n_rows = with_position(
            indexed, ["curve", row.doc_id, "content"], checkpoints
        )
        runs_per_shard = n_rows // (shards * run_rows) + 1
        sharded = (
            ordered.withColumn(
                "shard", F.expr(f"position * {shards} div {max(n_rows, 1)}")
            )
            .withColumn(
                "slot",
                F.expr(f"position - (shard * {n_rows} + {shards - 1}) div {shards}"),
            )
            .withColumn(
                "run", F.expr(f"shard * {runs_per_shard} + slot div {run_rows}")
            )
            .select(
                "row.*", "slot", F.col("shard").cast("int"), F.col("run").cast("int")
            )
            .sortWithinPartitions("shard", "run", "slot")
        )
        # Write empty input unpartitioned, since an empty partitioned write loses the schema.
        written = write_table(
            sharded, folder / "rows", *(("shard", "run") if n_rows else ())
        )
        low, high = (
            F.struct(*(agg(name).alias(name) for name in dimensions))
            for agg in (F.min, F.max)
        )
        bounding_boxes = written.groupBy("run").agg(
            low.alias("low"), high.alias("high")
        )
        write_table(bounding_boxes, folder / "boxes")
    return Shards(folder)


@dataclass(frozen=True)
class Shards:
    """Reader for the rows and per-run bounding boxes written by ``write_shards``."""

    folder: Folder

    def runs_within(self, bounds: Mapping[str, tuple]) -> list[int]:
        """Return the runs that may have rows in inclusive per-dimension ``(low, high)`` bounds."""
        bounding_boxes = self.folder.spark.read.parquet((self.folder / "boxes").path)
        for name, (low, high) in bounds.items():
            bounding_boxes = bounding_boxes.filter(
                (F.col("high")[name] >= low) & (F.col("low")[name] <= high)
            )
        return sorted(box.run for box in bounding_boxes.select("run").collect())

    def read(self, bounds: Mapping[str, tuple] | None = None) -> DataFrame:
        """Read the rows within ``bounds`` (all by default), pruning non-overlapping partitions."""
        rows = self.folder.spark.read.parquet((self.folder / "rows").path)
        if not bounds:
            return rows
        for name, (low, high) in bounds.items():
            rows = rows.filter(F.col(name).between(low, high))
        return rows.filter(F.col("run").isin(self.runs_within(bounds)))
