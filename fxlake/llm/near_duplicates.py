"""Near-duplicate detection: Chosen Path candidates, exact verification, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.batches import Batches, map_batches, pack_binary_array
from fxlake.llm.chosen_path import ForestConfig, find_candidate_groups
from fxlake.llm.confirmation import ComparisonConfig, confirm_candidate_links
from fxlake.llm.shingles import SIGNATURE_SIZE, build_shingle_sets, signature
from fxlake.llm.steps import CheckpointManager, keep
from fxlake.llm.text import ROW_KEY, semi_join_documents, anti_join_documents, text_hash
from fxlake.operators.components import connected_components
from fxlake.operators.grouping import null_safe_join

_SIGNATURE_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, "
    "signature array<int>, sketch binary"
)


def _compute_signatures(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute a 128-bit digest, MinHash signature and 8-bit MinHash sketch of each shingle set."""

    def hash_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            minhashes = np.concatenate(
                [signature(shingles) for shingles in shingle_sets]
            )
            offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * SIGNATURE_SIZE
            yield [
                batch["doc_id"],
                batch["text_hash"],
                [len(shingles) for shingles in shingle_sets],
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.ListArray.from_arrays(offsets, minhashes.view(np.int32)),
                pack_binary_array(minhashes.astype(np.uint8), offsets),
            ]

    return map_batches(
        documents.select("doc_id", text_hash(), "text"),
        hash_partition,
        _SIGNATURE_SCHEMA,
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Keep the row with the smallest id per non-empty shingle set and assign it a ``set_id``.

    This avoids processing exact duplicates in later stages.
    """
    row = F.struct(
        F.isnull("doc_id").alias("unnamed"), *signatures.drop("digest").columns
    )
    representatives = (
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(row).alias("row"))
    )
    return representatives.select(
        F.monotonically_increasing_id().alias("set_id"), "digest", "row.*"
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    leaf_size: int = 256,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``(doc_id, text)`` row.

    Texts are linked when the Jaccard similarity of their sets of lowercased word shingles is at
    least ``threshold``. Every link is verified on the full sets. A pair exactly at the threshold
    is found with probability ``recall``, and a more similar pair almost certainly. Each connected
    component is identified by its smallest ``doc_id``, and that document is the one kept.

    A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts without
    words are never linked. Duplicate rows get the same result. A row with a null id can still
    link other rows, but is kept only if every id in its component is null.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "shingles need words, and threshold and recall lie between 0 and 1"
        )
    forest_config = ForestConfig.plan(threshold, recall, leaf_size)
    comparison_config = ComparisonConfig(
        shingle_words, Fraction(threshold).limit_denominator(), block_size
    )
    with CheckpointManager(documents.sparkSession) as checkpoints:
        signatures = checkpoints.save(_compute_signatures(documents, shingle_words))
        distinct_sets = checkpoints.save(_deduplicate_sets(signatures))
        candidate_groups = checkpoints.save(
            find_candidate_groups(distinct_sets, forest_config, checkpoints)
        )
        links = confirm_candidate_links(
            documents, distinct_sets, candidate_groups, comparison_config, checkpoints
        )

        roots = connected_components(links, ["set_id", "root"]).toDF("set_id", "root")
        sets_with_root = distinct_sets.join(roots, "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id")
        )
        min_doc_ids = sets_with_root.groupBy("root").agg(
            F.min("doc_id").alias("smallest")
        )
        components = null_safe_join(
            sets_with_root.select("digest", "root"), min_doc_ids, ["root"]
        )
        component_id = F.coalesce("smallest", "doc_id")
        return keep(
            signatures.join(components, "digest", "left").select(
                *ROW_KEY,
                "n_shingles",
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component, with all its columns. Duplicate rows are reduced to one copy."""
    results = find_near_duplicates(documents, shingle_words, threshold)
    key_counts = results.groupBy(*ROW_KEY, "kept").count()
    duplicates = keep(key_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = anti_join_documents(documents, duplicates.select(*ROW_KEY))
    keys_to_deduplicate = duplicates.filter("kept").select(*ROW_KEY)
    if keys_to_deduplicate.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_documents(documents, keys_to_deduplicate).dropDuplicates(
            ["doc_id", "text"]
        )
    )
