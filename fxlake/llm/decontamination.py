"""Benchmark contamination detection in training text, using winnowing.

Only the k-gram with the smallest hash is kept from each window of words. The selection depends
only on the window's contents, so a window shared by two texts yields the same fingerprint at the
same offset in both, with no false negatives. Fingerprint matches are then extended to full windows
and verified word for word. See Schleimer et al., "Winnowing" (2003).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.arrays import indices, let
from fxlake.llm.steps import CheckpointManager, keep
from fxlake.llm.text import (
    ROW_KEY,
    hash_ngrams,
    extract_plain_words,
    anti_join_documents,
    text_hash,
    text_or_empty,
    with_texts,
)
from fxlake.operators.grouping import null_safe_join

# A packed hash stores a k-gram's hash in the high bits and its position in the low bits, so the
# minimum is the leftmost smallest hash. No word array is long enough to overflow the position bits.
_POSITION_BITS = 28
_BROADCAST_WINDOWS = 500_000


def _fingerprint(packed_hash: Column) -> Column:
    return F.shiftright(packed_hash, _POSITION_BITS)


def _position(packed_hash: Column) -> Column:
    return packed_hash.bitwiseAND(2**_POSITION_BITS - 1).cast("int")


def winnow(words: Column, window_words: int, gram_words: int) -> Column:
    """Return the minimum packed hash of each window of ``window_words`` words, deduplicated."""
    gram_words = min(gram_words, window_words)
    grams_per_window = window_words - gram_words + 1

    def sliding_min(packed_hashes: Column) -> Column:
        starts = indices(F.size(packed_hashes) - (grams_per_window - 1))
        return F.transform(
            starts,
            lambda start: F.array_min(
                F.slice(packed_hashes, start + 1, grams_per_window)
            ),
        )

    hashes = hash_ngrams(words, gram_words)
    packed_hashes = F.transform(
        hashes, lambda value, pos: value.bitwiseAND(-(2**_POSITION_BITS)) + pos
    )
    return F.array_distinct(let(packed_hashes, sliding_min))


def _words() -> Column:
    # Use a generator so that predicate pushdown does not re-tokenize the text in later filters.
    return F.explode(F.array(extract_plain_words(text_or_empty()))).alias("words")


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _words()).filter(F.size("words") > 0)
    starts = indices(F.greatest(F.size("words") - (window_words - 1), F.lit(1)))
    windows = F.transform(
        starts, lambda start: F.slice("words", start + 1, window_words)
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _build_fingerprint_index(
    windows: DataFrame, lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Map each fingerprint to ``reaches``, a small set of (offset in window, window length) pairs."""
    window, length = F.col("window"), F.size("window")
    packed_hash = F.coalesce(
        *(F.when(length == n, winnow(window, n, gram_words)[0]) for n in lengths)
    )
    extent = F.struct(_position(F.col("mark")).alias("before"), length.alias("length"))
    hashed = windows.select("window", F.explode(F.array(packed_hash)).alias("mark"))
    fingerprints = hashed.groupBy(_fingerprint(F.col("mark")).alias("fingerprint"))
    return fingerprints.agg(F.collect_set(extent).alias("reaches"))


def _probe_index(
    documents: DataFrame, index: DataFrame, lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Look up document fingerprints in the index and return candidate spans as ``places``.

    Each document's first row is flagged as ``first`` and retained even if it has no match.
    """
    packed_hash = F.col("mark")
    packed_hashes = F.concat(*(winnow(F.col("words"), n, gram_words) for n in lengths))
    tokenized = documents.select("doc_id", text_hash(), "text").select(
        *ROW_KEY, _words()
    )
    with_counts = tokenized.withColumn("n_words", F.size("words").cast("bigint"))
    hashed = with_counts.select(
        *ROW_KEY, "n_words", F.posexplode_outer(packed_hashes).alias("nth", "mark")
    )

    def to_span(extent: Column) -> Column:
        return F.struct(
            (_position(packed_hash) - extent.before).alias("at"),
            extent.length.alias("length"),
        )

    probed = hashed.join(
        index, _fingerprint(packed_hash) == F.col("fingerprint"), "left"
    ).select(
        *ROW_KEY,
        "n_words",
        (F.coalesce("nth", F.lit(0)) == 0).alias("first"),
        "mark",
        "reaches",
    )
    first_or_matched = probed.filter(F.col("first") | F.col("reaches").isNotNull())
    return first_or_matched.withColumn("places", F.transform("reaches", to_span)).drop(
        "mark", "reaches"
    )


def _extend_matches(
    documents: DataFrame, probed: DataFrame, windows: DataFrame
) -> DataFrame:
    """Verify candidate spans and return each document's ``hit`` positions and ``item_ids``."""
    span = F.col("place")
    spans = probed.select(*ROW_KEY, "n_words", F.explode("places").alias("place"))
    spans = spans.filter((span.at >= 0) & (span.at + span.length <= F.col("n_words")))
    candidates = spans.groupBy(*ROW_KEY).agg(F.collect_set(span).alias("places"))

    def extract_passage(span: Column) -> Column:
        passage = F.array_join(F.slice("words", span.at + 1, span.length), " ")
        return F.struct(span.alias("place"), passage.alias("passage"))

    passages = with_texts(candidates, documents).select(*ROW_KEY, "places", _words())
    passages = passages.select(
        *ROW_KEY, F.inline(F.transform("places", extract_passage))
    )
    benchmark_passages = windows.select(
        F.array_join("window", " ").alias("passage"), "item_id"
    )
    hit_positions = F.transform(
        F.collect_set(span), lambda s: F.sequence(s.at, s.at + s.length - 1)
    )
    matches = passages.join(benchmark_passages, "passage").groupBy(*ROW_KEY)
    return matches.agg(
        F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )


def _hits_to_spans(hits: Column) -> Column:
    def boundaries(step: int) -> Column:
        return F.filter(
            hits, lambda pos, i: ~F.get(hits, i + step).eqNullSafe(pos + step)
        )

    return F.zip_with(
        boundaries(-1),
        boundaries(1),
        lambda a, b: F.struct(a.alias("first"), b.alias("last")),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
) -> DataFrame:
    """Report each ``(doc_id, text)`` row's overlap with a benchmark of ``(item_id, text)`` rows.

    A word is a hit if it is part of a match with ``window_words`` consecutive words of an item, or
    with an entire shorter item. Returns ``n_words``, ``n_hit``, the zero-based ``spans`` of hits,
    and the matching ``item_ids``. ``gram_words`` only affects performance.

    Null and empty texts have no words and never match. Duplicate documents each produce a row, and
    duplicate items count once. Items with a null ID produce hits but are omitted from ``item_ids``.
    """
    with CheckpointManager(documents.sparkSession) as checkpoints:
        windows = checkpoints.save(_extract_benchmark_windows(benchmark, window_words))
        counts_by_length = dict(windows.groupBy(F.size("window")).count().collect())
        lengths = sorted(counts_by_length) or [window_words]
        index = _build_fingerprint_index(windows, lengths, gram_words)
        if sum(counts_by_length.values()) <= _BROADCAST_WINDOWS:
            index = F.broadcast(index)
        probed = checkpoints.save(_probe_index(documents, index, lengths, gram_words))
        results = null_safe_join(
            probed.filter("first"), _extend_matches(documents, probed, windows), ROW_KEY
        )
        hits = F.coalesce("hit", F.array())
        return keep(
            results.select(
                *ROW_KEY,
                "n_words",
                F.size(hits).cast("bigint").alias("n_hit"),
                _hits_to_spans(hits).alias("spans"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents with any ``find_contamination`` hit, preserving all columns."""
    contaminated = find_contamination(documents, benchmark, window_words).filter(
        F.col("n_hit") > 0
    )
    return anti_join_documents(
        documents, keep(contaminated.select(*ROW_KEY).distinct())
    )
