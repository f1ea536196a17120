"""Cross rates for currencies that are only indirectly connected to the reserve currency."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.graph.contraction import LINK, NODE, Ways, contract
from fxlake.operators.grouping import null_safe_join
from fxlake.operators.series import compute_daily_rates
from fxlake.schemas import DAILY_KEY
from fxlake.workspace import IterationCheckpoint, materialize

_STEP_SCHEMA = "struct<via: string, code: string, inverted: boolean, step: double>"
_HOP_COUNT_OPS = Ways(reverse=lambda hops: hops, series=add, parallel=F.min)
# Switch to graph contraction once this many BFS iterations fail to halve the remaining steps.
_SLOW_PASSES = 3


def find_shortest_routes(rates: DataFrame, start: str) -> DataFrame:
    """Return each reachable currency's rate against ``start`` per date, using the fewest hops.

    Each step uses the quoted rate, falling back to the inverse of the opposite pair. Ties are
    broken by the smallest predecessor code (``via``).

    Breadth-first search (BFS) visits the nodes near the start and drops all steps into visited
    nodes. Only the remaining steps, from long chains and disconnected components, go through
    graph contraction, which takes many iterations.
    """
    edges = materialize(
        compute_daily_rates(rates.filter(F.col("base") != F.col("currency")))
    )
    both_directions = F.array(
        F.struct(F.col("base"), F.col("currency"), F.lit(False), F.col("rate")).cast(
            _STEP_SCHEMA
        ),
        F.struct(F.col("currency"), F.col("base"), F.lit(True), 1 / F.col("rate")).cast(
            _STEP_SCHEMA
        ),
    )
    steps = edges.select("date", F.inline(both_directions)).filter(
        F.col("code") != start
    )
    candidates = steps.filter(F.col("via") == start).withColumn("rate", F.lit(1.0))
    checkpoint = IterationCheckpoint()
    levels = []
    remaining = 2 * edges.count()
    slow_passes = 0
    while True:
        levels.append(materialize(_expand_frontier(candidates, len(levels) + 1)))
        steps = checkpoint.save(
            null_safe_join(steps, levels[-1].select(*NODE), NODE, "left_anti")
        )
        frontier = levels[-1].select("date", F.col("code").alias("via"), "rate")
        remaining, prev_remaining = steps.count(), remaining
        slow_passes += 2 * remaining > prev_remaining
        if not remaining or slow_passes == _SLOW_PASSES:
            break
        candidates = null_safe_join(steps, frontier, ["date", "via"], "inner")
    if remaining:
        levels.append(
            _find_distant_routes(
                null_safe_join(steps, frontier, ["date", "via"]), start, len(levels)
            )
        )
    return reduce(DataFrame.union, levels)


def _expand_frontier(candidates: DataFrame, hops: int) -> DataFrame:
    """Select the best route per node from candidate steps carrying their predecessor's ``rate``."""
    rate = (F.col("rate") * F.col("step")).alias("rate")
    best = candidates.groupBy(*NODE).agg(
        F.min(F.struct("via", "inverted", rate)).alias("best")
    )
    return best.select(*NODE, F.lit(hops).alias("hops"), "best.via", "best.rate")


def _find_distant_routes(steps: DataFrame, start: str, hops: int) -> DataFrame:
    """Find routes beyond the BFS frontier: the ``via`` nodes with a ``rate``, at depth ``hops``."""
    predecessor = F.when(F.col("rate").isNull(), F.col("via")).otherwise(start)
    rebased_columns = {
        "since": predecessor,
        "step": F.coalesce(F.col("rate") * F.col("step"), "step"),
    }
    steps = materialize(steps.withColumns(rebased_columns).drop("rate"))
    edges = steps.select("date", "since", "code").toDF(*DAILY_KEY)
    distances = _distances(edges, start).withColumnRenamed("code", "since")
    total_hops = (F.col("value") + 1 + hops).alias("hops")
    best = F.min(F.struct(total_hops, "via", "inverted", "step", "since"))
    last_steps = (
        null_safe_join(steps, distances, ["date", "since"], "inner")
        .groupBy(*NODE)
        .agg(best.alias("best"))
    )
    routes = _reconstruct_paths(last_steps.select(*NODE, "best.*"), start)
    rate = F.aggregate("steps", F.lit(1.0), lambda acc, step: acc * step)
    return routes.select(*NODE, "hops", "via", rate.alias("rate"))


def _distances(edges: DataFrame, start: str) -> DataFrame:
    """Return each reachable node's hop count from ``start`` as ``value``.

    In the core graph, only nodes whose distance just improved relax their edges, which
    guarantees termination.
    """
    links = edges.select(*DAILY_KEY, F.lit(1)).toDF(*LINK)
    graph = contract(links, _HOP_COUNT_OPS, start)
    next_distance = F.col("value") + F.col("way")
    start_nodes = edges.select("date", F.lit(start), F.lit(0), F.lit(True)).distinct()
    checkpoint = IterationCheckpoint()
    distances = start_nodes.toDF(*NODE, "value", "nearer")
    while not (frontier := distances.filter("nearer")).isEmpty():
        candidates = null_safe_join(graph.core, frontier, NODE, "inner")
        current = distances.withColumn("nearer", F.lit(False))
        combined = current.union(
            candidates.select("date", "neighbour", next_distance, "nearer")
        )
        best = combined.groupBy(*NODE).agg(
            F.min(F.struct("value", "nearer")).alias("best")
        )
        distances = checkpoint.save(best.select(*NODE, "best.*"))
    return graph.expand(distances.drop("nearer"), F.min(next_distance))


def _reconstruct_paths(last_steps: DataFrame, start: str) -> DataFrame:
    """Build each route's ``steps`` by pointer jumping, doubling the known path per iteration."""
    checkpoint = IterationCheckpoint()
    routes = checkpoint.save(
        last_steps.withColumn("steps", F.array("step")).drop("inverted", "step")
    )
    while not routes.filter(F.col("since") != start).isEmpty():
        prefix = F.struct("since", "steps").alias("before")
        ancestors = routes.select("date", F.col("code").alias("since"), prefix)
        extended_columns = {
            "since": F.coalesce("before.since", "since"),
            "steps": F.coalesce(F.concat("before.steps", "steps"), "steps"),
        }
        joined = null_safe_join(routes, ancestors, ["date", "since"])
        routes = checkpoint.save(joined.withColumns(extended_columns).drop("before"))
    return routes


def find_best_conversions(
    rates: DataFrame, start: str, max_conversions: int = 4
) -> DataFrame:
    """Return the highest rate from ``start`` to each currency per date, chaining quoted rates.

    Only the best rate per currency is carried forward, so each iteration costs one join with
    the rates regardless of the number of routes.
    """
    edges = materialize(
        compute_daily_rates(rates.filter(F.col("base") != F.col("currency")))
    )
    direct = edges.filter(F.col("base") == start).select(
        "date",
        "currency",
        F.col("rate").alias("best_rate"),
        F.col("rate").alias("direct_rate"),
    )
    best = direct
    for _ in range(max_conversions - 1):
        current = best.select("date", F.col("currency").alias("base"), "best_rate")
        indirect = null_safe_join(edges, current, ["date", "base"], "inner").select(
            "date", "currency", (F.col("best_rate") * F.col("rate")).alias("best_rate")
        )
        candidates = direct.unionByName(indirect, allowMissingColumns=True).groupBy(
            "date", "currency"
        )
        best = candidates.agg(
            *(F.max(name).alias(name) for name in ("best_rate", "direct_rate"))
        )
    return best.filter(F.col("currency") != start)
