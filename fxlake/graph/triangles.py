"""Detect direct rates that differ from the cross rate implied by a third currency."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.analytics.quality import get_bidirectional_rates
from fxlake.operators.grouping import null_safe_join
from fxlake.schemas import PAIR_KEY
from fxlake.workspace import materialize

_EDGE_SCHEMA = "struct<tail: string, head: string, onward: double, back: double>"


def find_triangle_mismatches(
    rates: DataFrame, bounds: tuple[float, float] = (0.99, 1.01)
) -> DataFrame:
    """Return quoted triangles whose ratio of implied to direct rate is outside ``bounds``.

    Each edge is only traversed towards its higher-degree endpoint. Hubs then have few outgoing
    edges, so the work is bounded by edges ** 1.5 instead of the hub's degree squared.
    """
    edges = _orient_edges_by_degree(materialize(get_bidirectional_rates(rates)))

    def alias_edges(src: str, dst: str) -> DataFrame:
        return edges.toDF("date", src, dst, src + dst, dst + src)

    paths = alias_edges("a", "b").join(alias_edges("b", "c"), ["date", "b"])
    triangles = paths.join(alias_edges("a", "c"), ["date", "a", "c"])
    comparisons = [
        F.struct(
            F.col(base).alias("base"),
            F.col(via).alias("via"),
            F.col(currency).alias("currency"),
            F.col(base + currency).alias("direct_rate"),
            (F.col(base + via) * F.col(via + currency)).alias("implied_rate"),
        )
        for base, via, currency in permutations("abc")
    ]
    cross_rates = triangles.select("date", F.inline(F.array(*comparisons)))
    ratios = cross_rates.withColumn(
        "ratio", F.col("implied_rate") / F.col("direct_rate")
    )
    return ratios.filter(~F.col("ratio").between(*bounds))


def _orient_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Orient each edge from ``tail`` to the higher-degree ``head``, keeping both of its rates."""
    degrees = (
        edges.select("date", F.explode(F.array(*PAIR_KEY)))
        .groupBy("date", "col")
        .count()
    )
    for endpoint in PAIR_KEY:
        edges = null_safe_join(
            edges,
            degrees.toDF("date", endpoint, f"{endpoint}_degree"),
            ["date", endpoint],
        )
    forward = F.struct("base", "currency", "rate", "inverse_rate").cast(_EDGE_SCHEMA)
    reverse = F.struct("currency", "base", "inverse_rate", "rate").cast(_EDGE_SCHEMA)
    edge = F.when(F.col("base_degree") <= F.col("currency_degree"), forward).otherwise(
        reverse
    )
    return materialize(
        edges.select("date", edge.alias("link")).select("date", "link.*")
    )
