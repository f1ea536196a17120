"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.operators.grouping import null_safe_join
from fxlake.workspace import IterationCheckpoint


def connected_components(
    edges: DataFrame, endpoint_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest node reachable from it.

    The smallest node itself has no output row. ``endpoint_cols`` names an edge's two columns, and
    rows that differ in ``group_cols`` belong to separate graphs. Large-star and small-star steps
    alternate, so the iteration count is logarithmic in path length and the edge count never grows.
    See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    node = F.col("node")
    lower = F.col("lower")
    least = F.col("least")

    def get_min_neighbours(edges: DataFrame) -> DataFrame:
        return edges.groupBy(*group_cols, "node").agg(F.min("lower").alias("least"))

    def has_converged(edges: DataFrame) -> bool:
        endpoints = edges.select(
            *group_cols, F.posexplode(F.array(node, lower)).alias("side", "node")
        )
        degrees = endpoints.groupBy(*group_cols, "node").agg(
            F.min("side").alias("side"), F.count("*").alias("links")
        )
        return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).count() == 0

    checkpoint = IterationCheckpoint()
    edges = edges.select(
        *group_cols,
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("lower"),
    )
    edges = edges.filter(node != lower)
    while True:
        min_neighbours = get_min_neighbours(edges).withColumnRenamed("node", "lower")
        edges = null_safe_join(edges, min_neighbours, [*group_cols, "lower"])
        edges = checkpoint.save(
            edges.select(*group_cols, node, F.least(lower, least).alias("lower"))
        )
        edges = null_safe_join(edges, get_min_neighbours(edges), [*group_cols, "node"])
        relinked_node = F.when(lower == least, node).otherwise(lower).alias("node")
        edges = checkpoint.save(
            edges.select(*group_cols, relinked_node, least.alias("lower")).distinct()
        )
        if has_converged(edges):
            return edges.withColumnRenamed("lower", "component")
