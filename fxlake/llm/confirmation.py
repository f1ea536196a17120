"""Exact Jaccard verification of candidate groups, in tasks of bounded size.

Candidate groups overlap heavily, so each set is assigned a ``home``: the highest-degree set in any
of its groups. Sets with the same home are compared with each other and with the home, one block at
a time, which resolves most groups in a single pass over the texts. Unresolved groups need
cross-block comparisons. A pair of blocks is pruned if both are already linked to the group's hub,
or both have too many unshared shingles to match. Large clusters of duplicates or of texts
generated from one template therefore take linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.batches import map_groups
from fxlake.llm.shingles import (
    merge_labels,
    compute_intersection_sizes,
    build_shingle_sets,
)
from fxlake.llm.steps import CheckpointManager
from fxlake.llm.text import ROW_KEY, with_texts
from fxlake.operators.grouping import null_safe_join

# A set uses one unit of block capacity per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 1024


@dataclass(frozen=True)
class ComparisonConfig:
    """Shingle width, Jaccard threshold and approximate number of sets per block."""

    shingle_words: int
    threshold: Fraction
    block_size: int

    def in_blocks(self, sets: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        """Hash-partition each key's sets into blocks and store the block ID in ``output_col``."""
        total_weight = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE))
        block_counts = sets.groupBy(*keys).agg(
            F.ceil(total_weight / self.block_size).alias("parts")
        )
        block_id = F.xxhash64(*keys, F.pmod(F.xxhash64("set_id"), "parts"))
        return (
            null_safe_join(sets, block_counts, keys)
            .withColumn(output_col, block_id)
            .drop("parts")
        )

    def links(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare the ``left`` and ``right`` sets within each comparison task (``meeting``).

        Return each linked set with ``root``, the smallest set ID in its connected component
        within that task.
        """
        shingle_words = self.shingle_words
        threshold = self.threshold

        def compare_sets(batch: pa.RecordBatch) -> Iterator[list]:
            batch = batch.sort_by("set_id")
            sets = build_shingle_sets(batch["text"], shingle_words)
            left, right = (
                batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
            )
            sizes = np.array([len(s) for s in sets])
            overlaps = compute_intersection_sizes(sets, left, right)
            union_sizes = sizes[left, None] + sizes[right] - overlaps
            left_idx, right_idx = np.nonzero(
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            )
            rows = np.arange(len(sets))
            labels = merge_labels(
                rows.copy(), rows[left][left_idx], rows[right][right_idx]
            )
            is_linked = np.bincount(labels)[labels] > 1
            ids = batch["set_id"].to_numpy()
            yield [
                batch["meeting"].to_numpy()[is_linked],
                ids[is_linked],
                ids[labels][is_linked],
            ]

        task_texts = assignments.join(texts, "set_id")
        schema = "meeting bigint, set_id bigint, root bigint"
        return map_groups(task_texts, ["meeting"], compare_sets, schema)

    def linkable(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune sets that cannot meet the similarity threshold, and add a ``loose`` flag.

        If p of a set's n shingles occur in no other set, its similarity is at most (n - p) / n with
        any other set, and at most (n - p) / (n + p) with one that has p or more unshared shingles.
        A set is ``loose`` if the latter bound is below the threshold, so two such sets never match.
        """
        size = F.col("n_shingles")
        n_unshared = F.coalesce("private", F.lit(0))

        def can_meet_threshold(union_size: Column) -> Column:
            n_shared = size - n_unshared
            return (
                n_shared * self.threshold.denominator
                >= union_size * self.threshold.numerator
            )

        task_texts = sets.select("meeting", "set_id").join(texts, "set_id")
        with_counts = sets.join(
            _count_unshared_shingles(task_texts, self.shingle_words), "set_id", "left"
        )
        is_loose = ~can_meet_threshold(size + n_unshared)
        return with_counts.filter(can_meet_threshold(size)).select(
            *sets.columns, is_loose.alias("loose")
        )


def _count_unshared_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles unique to each set, pre-aggregating per task to reduce the shuffle."""

    def count_shingles(batch: pa.RecordBatch) -> Iterator[list]:
        sets = build_shingle_sets(batch["text"], shingle_words)
        ids = np.repeat(batch["set_id"].to_numpy(), [len(s) for s in sets])
        shingles = np.concatenate(sets).view(np.int64)
        distinct, first_idx, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        yield [distinct, ids[first_idx], counts]

    partial_counts = map_groups(
        texts,
        ["meeting"],
        count_shingles,
        "shingle bigint, set_id bigint, holders bigint",
    )
    sole_set_id = F.when(F.sum("holders") == 1, F.min("set_id")).alias("set_id")
    unshared = partial_counts.groupBy("shingle").agg(sole_set_id).dropna()
    return unshared.groupBy("set_id").agg(F.count("*").alias("private"))


def _with_hubs(groups: DataFrame) -> DataFrame:
    """Add ``hub``, the degree and ID of each group's highest-degree set.

    A set's degree (``reach``) is the total size of the groups that contain it.
    """
    degrees = groups.groupBy("set_id").agg(F.sum("size").alias("reach"))
    hubs = groups.join(degrees, "set_id").groupBy("group")
    hubs = hubs.agg(F.max(F.struct("reach", "set_id")).alias("hub"))
    return null_safe_join(groups.drop("size"), hubs, ["group"])


def _assign_home_comparisons(home_blocks: DataFrame) -> DataFrame:
    set_and_home_ids = F.explode(F.array("set_id", "home")).alias("set_id")
    assignments = home_blocks.select("meeting", set_and_home_ids).distinct()
    return assignments.withColumns({"left": F.lit(True), "right": F.lit(True)})


def _flag_linked_to_home(home_blocks: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``settled``: whether the first comparison pass linked the set to its home."""
    home_roots = links.toDF("meeting", "home", "home_root")
    with_root = home_blocks.join(links, ["meeting", "set_id"], "left")
    with_home_root = with_root.join(home_roots, ["meeting", "home"], "left")
    linked_to_home = F.coalesce(F.col("root") == F.col("home_root"), F.lit(False))
    return with_home_root.select(*home_blocks.columns, linked_to_home.alias("settled"))


def _find_unresolved_groups(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the members of groups that may still contain undetected links.

    ``inside`` flags members that are already linked to the group's hub.
    """
    linked_to_hub = F.col("settled") & (F.col("home") == F.col("hub.set_id"))
    members = members.join(sets, "set_id").withColumn("inside", linked_to_hub)
    is_unresolved = (F.min("meeting") != F.max("meeting")) & ~F.bool_and("inside")
    groups = (
        members.groupBy("group").agg(is_unresolved.alias("is_open")).filter("is_open")
    )
    return null_safe_join(members, groups, ["group"], "left_semi").select(
        "group", "set_id", "inside"
    )


def _assign_cross_block_comparisons(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each set to a comparison with every block in its groups that may yield a new link."""
    members = members.join(blocks, "set_id").withColumn(
        "kind", F.struct("inside", "loose")
    )
    kind = F.col("kind")

    def needs_comparison(candidate: Column) -> Column:
        return ~(kind.inside & candidate.kind.inside) & ~(
            kind.loose & candidate.kind.loose
        )

    groups = members.groupBy("group").agg(
        F.collect_set(F.struct("kind", "block")).alias("all")
    )
    kinds = groups.withColumn("kind", F.explode(F.array_distinct("all.kind")))
    candidates = kinds.select(
        "group", kind, F.filter("all", needs_comparison).block.alias("others")
    )
    other_blocks = F.array_distinct(
        F.flatten(F.collect_set(F.sort_array("others")))
    ).alias("others")
    assignments = members.join(
        candidates.filter(F.size("others") > 0), ["group", "kind"]
    )
    assignments = assignments.groupBy("set_id", "block").agg(other_blocks)
    block = F.col("block")
    other_block = F.col("other")
    return assignments.withColumn("other", F.explode("others")).select(
        F.xxhash64(F.least(block, other_block), F.greatest(block, other_block)).alias(
            "meeting"
        ),
        "set_id",
        (block <= other_block).alias("left"),
        (block >= other_block).alias("right"),
    )


def confirm_candidate_links(
    documents: DataFrame,
    sets: DataFrame,
    groups: DataFrame,
    comparison: ComparisonConfig,
    checkpoints: CheckpointManager,
) -> DataFrame:
    """Return ``(set_id, root)`` edges that connect every similar pair in each candidate group."""
    members = checkpoints.save(_with_hubs(groups))
    homes = members.groupBy("set_id").agg(F.max("hub").set_id.alias("home"))
    homes = homes.join(sets.select("set_id", "n_shingles", *ROW_KEY), "set_id")
    home_blocks = checkpoints.save(comparison.in_blocks(homes, ["home"], "meeting"))
    texts = with_texts(home_blocks.select(*ROW_KEY, "set_id"), documents)
    texts = checkpoints.save(texts.select("set_id", "text").dropDuplicates(["set_id"]))

    home_links = checkpoints.save(
        comparison.links(_assign_home_comparisons(home_blocks), texts)
    )
    flagged_sets = checkpoints.save(
        _flag_linked_to_home(home_blocks.drop(*ROW_KEY), home_links)
    )
    members = checkpoints.save(_find_unresolved_groups(members, flagged_sets))
    pending_sets = checkpoints.save(
        comparison.linkable(flagged_sets.join(members, "set_id", "left_semi"), texts)
    )
    blocks = checkpoints.save(
        comparison.in_blocks(pending_sets, ["home", "settled", "loose"], "block")
    )
    cross_block_links = checkpoints.save(
        comparison.links(_assign_cross_block_comparisons(members, blocks), texts)
    )
    return home_links.union(cross_block_links).drop("meeting")
