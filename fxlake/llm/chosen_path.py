"""Candidate generation using the Chosen Path algorithm.

For each of its branches, a tree node samples a few MinHash tokens and partitions its sets into
children that match on those tokens. Similar sets are likely to collide along some path, while
dissimilar sets separate early.
See Christiani et al., "Scalable and Robust Set Similarity Join" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.batches import (
    Batches,
    map_batches,
    unpack_binary_array,
    align_batches_to_runs,
)
from fxlake.llm.shingles import SIGNATURE_SIZE, merge_labels
from fxlake.llm.steps import CheckpointManager
from fxlake.operators.grouping import null_safe_join

TOKENS_PER_STEP = 3
# Path depth assumed when sizing the initial forest. Deeper paths require more trees.
PLANNED_STEPS = 4
_MAX_TREES = 1000


@dataclass(frozen=True)
class ForestConfig:
    """Tree count, branching factor and minimum number of matching tokens for a candidate pair."""

    trees: int
    branches: int
    min_agreement: int
    leaf_size: int
    threshold: float
    recall: float

    @classmethod
    def plan(
        cls, threshold: float, recall: float, leaf_size: int, depth: int = PLANNED_STEPS
    ) -> ForestConfig:
        """Return the smallest forest that achieves ``recall`` for pairs exactly at the threshold.

        The recall guarantee holds for paths of up to ``depth`` steps.
        """
        branches = math.ceil(1.5 / threshold**TOKENS_PER_STEP)
        match_counts = np.arange(SIGNATURE_SIZE + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SIGNATURE_SIZE, n)) for n in match_counts]
        )
        match_pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** match_counts[::-1]
        )
        # Allow the signature comparison to use a tenth of the false-negative budget.
        min_agreement = int(
            np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 10, "right")
        )
        collision_prob = 1.0 * (match_counts >= min_agreement)
        for _ in range(depth):
            branch_prob = (
                match_counts / SIGNATURE_SIZE
            ) ** TOKENS_PER_STEP * collision_prob
            collision_prob = 1 - (1 - branch_prob) ** branches
        for n_trees in range(1, _MAX_TREES):
            if match_pmf @ (1 - collision_prob) ** n_trees <= 1 - recall:
                return cls(
                    n_trees, branches, min_agreement, leaf_size, threshold, recall
                )
        raise ValueError(f"a recall of {recall} is out of reach")

    def trees_for(self, depth: int) -> int:
        """Return the number of trees needed to maintain recall on paths of ``depth`` steps."""
        return self.plan(self.threshold, self.recall, self.leaf_size, depth).trees


def _children(members: DataFrame, branches: int) -> DataFrame:
    """Assign each ``(node, set_id, signature)`` row to one child node per branch."""

    def child_id(branch: int) -> Column:
        sample_hashes = (
            F.xxhash64("node", F.lit(branch), F.lit(n)) for n in range(TOKENS_PER_STEP)
        )
        tokens = (F.col("signature")[F.pmod(h, SIGNATURE_SIZE)] for h in sample_hashes)
        return F.xxhash64("node", F.lit(branch), *tokens)

    nodes = F.explode(F.array(*map(child_id, range(branches))))
    return members.select(nodes.alias("node"), "set_id")


def _mean_similarity() -> Column:
    """Estimate a node's mean pairwise similarity from one bit of each of 32 MinHash tokens."""
    bit_means = F.array(
        *(F.avg(F.getbit(F.col("signature")[n], F.lit(7))) for n in range(32))
    )
    return (
        F.aggregate(bit_means, F.lit(0.0), lambda acc, p: acc + (2 * p - 1) ** 2) / 32
    )


def _compare_leaves(leaves: DataFrame, min_agreement: int) -> DataFrame:
    """Compare sketches pairwise within each leaf and return the connected components of matches."""

    def find_leaf_starts(batch: pa.RecordBatch) -> np.ndarray:
        nodes = batch["node"].to_numpy()
        return np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))

    def compare_sketches(batches: Batches) -> Iterator[list]:
        for batch, offsets in align_batches_to_runs(batches, find_leaf_starts):
            sketches = unpack_binary_array(batch["sketch"])[0].reshape(
                -1, SIGNATURE_SIZE
            )
            rows = np.arange(len(batch))
            labels = np.arange(len(batch))
            remaining_in_leaf = np.repeat(offsets[1:], np.diff(offsets)) - rows - 1
            for gap in range(1, remaining_in_leaf.max() + 1):
                rows = rows[remaining_in_leaf[rows] >= gap]
                unmerged = rows[labels[rows] != labels[rows + gap]]
                agreement = (sketches[unmerged] == sketches[unmerged + gap]).sum(
                    axis=1, dtype=np.uint8
                )
                matched = unmerged[agreement >= min_agreement]
                labels = merge_labels(labels, matched, matched + gap)
            # Derive group IDs from member hashes to deduplicate groups found in multiple leaves.
            group_ids = np.zeros(len(batch), np.int64)
            np.add.at(group_ids, labels, batch["name"].to_numpy())
            sizes = np.bincount(labels)[labels]
            is_linked = sizes > 1
            yield [
                group_ids[labels][is_linked],
                batch["set_id"].filter(is_linked),
                sizes[is_linked],
            ]

    sorted_leaves = leaves.repartition("node").sortWithinPartitions("node")
    hashed = sorted_leaves.withColumn("name", F.xxhash64("set_id"))
    return map_batches(
        hashed, compare_sketches, "group bigint, set_id bigint, size bigint"
    ).distinct()


def _grow_trees(
    sets: DataFrame, roots: range, forest: ForestConfig, steps: CheckpointManager
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Grow a tree from each root. Return the leaves (one DataFrame per level) and dense groups.

    Nodes are split until they fit in a leaf. A large node is dense if its children are expected to
    retain at least half of its pairs; it stops splitting early and becomes a candidate group.
    """
    size = F.col("size")
    signatures = sets.select("set_id", "signature")
    members = signatures.withColumn("node", F.explode(F.lit(list(roots))))
    leaves, dense_groups = [], []
    while True:
        children = _children(members, forest.branches)
        sizes = (
            children.groupBy("node").agg(F.count("*").alias("size")).filter(size > 1)
        )
        level = steps.save(null_safe_join(children, sizes, ["node"], "inner"))
        leaves.append(level.filter(size <= forest.leaf_size).drop("size"))
        oversized = level.filter(size > forest.leaf_size)
        if oversized.isEmpty():
            break
        members = oversized.join(signatures, "set_id")
        is_dense = forest.branches * _mean_similarity() ** TOKENS_PER_STEP >= 0.5
        nodes = steps.save(members.groupBy("node").agg(is_dense.alias("is_crowd")))
        dense_members = oversized.join(nodes.filter("is_crowd"), "node", "left_semi")
        dense_groups.append(dense_members.withColumnRenamed("node", "group"))
        nodes_to_split = nodes.filter(~F.col("is_crowd"))
        if nodes_to_split.isEmpty():
            break
        members = oversized.join(nodes_to_split, "node", "left_semi").join(
            signatures, "set_id"
        )
    return leaves, dense_groups


def find_candidate_groups(
    sets: DataFrame, forest: ForestConfig, steps: CheckpointManager
) -> DataFrame:
    """Return ``(group, set_id, size)`` candidates from ``(set_id, signature, sketch)`` rows.

    Each split can separate a similar pair, and tree depth depends on the data. Trees are therefore
    added until the target recall holds for the longest path in any of them.
    """
    leaves, dense_groups = [], []
    roots = range(forest.trees)
    while roots:
        leaves_by_level, new_dense_groups = _grow_trees(sets, roots, forest, steps)
        leaves += leaves_by_level
        dense_groups += new_dense_groups
        roots = range(roots.stop, forest.trees_for(len(leaves_by_level)))
    leaf_sketches = reduce(DataFrame.union, leaves).join(
        sets.select("set_id", "sketch"), "set_id"
    )
    return reduce(
        DataFrame.unionByName,
        dense_groups,
        _compare_leaves(leaf_sketches, forest.min_agreement),
    )
