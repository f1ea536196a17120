"""Return profiles: a distributed matrix with one row per pair and one column per date."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.operators.series import compute_daily_returns
from fxlake.schemas import PAIR_KEY
from fxlake.workspace import materialize


@dataclass(frozen=True)
class ReturnProfiles:
    """A sparse return matrix: ``rows`` holds one profile per pair and ``days`` labels the columns.

    The row count is unbounded, but the column count is limited to the number of distinct dates.
    """

    rows: DataFrame
    days: np.ndarray

    @classmethod
    def of(cls, stored_rates: DataFrame, min_returns: int = 20) -> ReturnProfiles:
        """Build profiles for pairs with at least ``min_returns`` returns, not all of them zero."""
        returns = compute_daily_returns(stored_rates).filter(
            F.col("log_return").isNotNull()
        )
        points = F.collect_list(
            F.struct(F.unix_date("date").alias("day"), "log_return")
        )
        pairs = returns.groupBy(*PAIR_KEY).agg(
            F.sort_array(points).alias("points"),
            F.bool_or(F.col("log_return") != 0).alias("moves"),
        )
        profiles_df = materialize(
            pairs.filter(F.col("moves") & (F.size("points") >= min_returns)).select(
                *PAIR_KEY,
                F.col("points.day").alias("days"),
                F.col("points.log_return").alias("returns"),
            )
        )
        days = profiles_df.select(F.explode("days")).distinct().collect()
        return cls(profiles_df, np.array(sorted(day for (day,) in days), dtype=int))

    def total(self, block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``block_fn`` to each block of rows and return the flattened element-wise sum.

        Each output cell has its own aggregation key.
        """
        days = self.days

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cells = sum(
                block_fn(to_dense_matrix(batch, days)).ravel() for batch in batches
            )
            if np.ndim(cells):
                yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

        partial_sums = self.rows.drop(*PAIR_KEY).mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value"))
        return totals.toArrow().sort_by("cell")["value"].to_numpy()


def to_dense_matrix(batch: pa.RecordBatch | pa.Table, days: np.ndarray) -> np.ndarray:
    """Convert sparse profiles to dense, L2-normalised rows, filling missing returns with 0."""
    matrix = np.zeros((batch.num_rows, len(days)))
    columns = np.searchsorted(days, pc.list_flatten(batch["days"]))
    matrix[pc.list_parent_indices(batch["days"]), columns] = pc.list_flatten(
        batch["returns"]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
