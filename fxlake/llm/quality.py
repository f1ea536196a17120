"""Quality filters with adaptive limits per language and source.

Words are longer in German than in English, and a forum uses more symbols than a newspaper, so no
fixed cutoff suits them all. Each metric gets a quantile sketch per language and source, and a
document is rejected when it falls far outside its group's interquartile range (IQR).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.functions.arrays import indices, let
from fxlake.llm import quantiles
from fxlake.llm.steps import CheckpointManager, keep
from fxlake.llm.text import (
    ROW_KEY,
    NON_WHITESPACE_PATTERN,
    hash_ngrams,
    anti_join_documents,
    split_on_whitespace,
    text_hash,
    text_or_empty,
)
from fxlake.operators.grouping import null_safe_join

GROUP = ("lang", "source")
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityMetric:
    """A quality metric defined as the ratio of two count columns.

    ``least_spread`` is a floor on the IQR. Most documents have no symbols at all, and a single
    symbol must not make a document an outlier.
    """

    count: str
    per: str
    least_spread: float
    may_be_low: bool = False
    may_be_high: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


QUALITY_METRICS = {
    "word_length": QualityMetric("word_chars", "n_words", 0.4),
    "letters": QualityMetric("n_letters", "word_chars", 0.06, may_be_high=True),
    "symbols": QualityMetric("n_symbols", "n_words", 0.025, may_be_low=True),
    "repeated_lines": QualityMetric("n_dup_lines", "n_lines", 0.12, may_be_low=True),
    "repeated_words": QualityMetric("n_repeat_words", "n_words", 0.12, may_be_low=True),
}


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text."""

    def build_ngram(pos: Column) -> Column:
        phrase = F.concat_ws(" ", *(words[pos + i] for i in range(_REPEAT_NGRAM_SIZE)))
        return F.struct(phrase.alias("phrase"), pos.alias("at"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.phrase.isin(
                F.get(sorted_ngrams, i - 1).phrase, F.get(sorted_ngrams, i + 1).phrase
            )

        duplicates = F.filter(sorted_ngrams, is_duplicate)
        positions = F.transform(
            duplicates,
            lambda ngram: F.sequence(ngram.at, ngram.at + _REPEAT_NGRAM_SIZE - 1),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    # If all hashes are distinct, no n-gram repeats, so most texts can skip the sort.
    n_ngrams = F.size(words) - (_REPEAT_NGRAM_SIZE - 1)
    may_repeat = (
        F.size(F.array_distinct(hash_ngrams(words, _REPEAT_NGRAM_SIZE))) < n_ngrams
    )
    sorted_ngrams = F.sort_array(F.transform(indices(n_ngrams), build_ngram))
    return F.when(may_repeat, let(sorted_ngrams, count_covered_words)).otherwise(0)


def compute_document_metrics(documents: DataFrame) -> DataFrame:
    """Compute the counts used by all rules and ``base_failed`` (too short or too repetitive)."""
    text = text_or_empty()
    words = F.col("words")
    lines = F.col("lines")
    joined_words = F.col("joined")
    tokenized = documents.select(
        "doc_id",
        text_hash(),
        *GROUP,
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        ).alias("lines"),
        # Use explode to block predicate pushdown, which would make later filters re-split the text.
        F.explode(F.array(split_on_whitespace(text))).alias("words"),
    ).withColumn("joined", F.array_join(words, ""))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(joined_words),
        "n_symbols": F.regexp_count(joined_words, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_letters": F.length(F.regexp_replace(joined_words, r"[^\p{L}\p{M}]+", "")),
    }
    doc_metrics = tokenized.select(
        *ROW_KEY,
        *GROUP,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    return doc_metrics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def build_metric_sketches(doc_metrics: DataFrame) -> DataFrame:
    """Build a sketch per language, source and metric from documents that pass the base rules."""
    stack_args = [
        arg
        for name, metric in QUALITY_METRICS.items()
        for arg in (F.lit(name), metric.value())
    ]
    unpivoted = F.stack(F.lit(len(QUALITY_METRICS)), *stack_args).alias(
        "measure", "value"
    )
    valid_metrics = doc_metrics.filter(~F.col("base_failed")).select(*GROUP, unpivoted)
    return quantiles.sketch(valid_metrics, [*GROUP, "measure"], "value")


def compute_adaptive_limits(
    sketches: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 30
) -> DataFrame:
    """Compute ``limits`` per language and source: a map from metric to lower and upper limit.

    The limits lie ``iqr_multiplier`` IQRs outside the quartiles. A source with fewer than
    ``min_documents`` falls back to its language's limits, and a language with too few falls back
    to the corpus limits. A source's quartiles are clamped to its language's limits, so a
    low-quality source cannot set its own baseline. ``sketches`` may be a union of sketches from
    several crawls.
    """
    min_iqr = F.create_map(
        *(
            F.lit(arg)
            for name, metric in QUALITY_METRICS.items()
            for arg in (name, metric.least_spread)
        )
    )[F.col("measure")]

    def estimate_quartiles(*keys: str) -> DataFrame:
        merged = quantiles.merge(sketches, [*keys, "measure"])
        return quantiles.estimate_quantiles(
            merged, [*keys, "measure"], {"low": 0.25, "high": 0.75}
        )

    def compute_limits(q1: Column, q3: Column) -> Column:
        margin = iqr_multiplier * F.greatest(q3 - q1, min_iqr)
        return F.struct((q1 - margin).alias("lower"), (q3 + margin).alias("upper"))

    def apply_fallback(group_limits: Column) -> Column:
        return F.when(F.col("count") >= min_documents, group_limits).otherwise(
            parent_limits
        )

    q1 = F.col("low")
    q3 = F.col("high")
    parent_limits = F.col("wider")
    corpus_limits = estimate_quartiles().select(
        "measure", compute_limits(q1, q3).alias("wider")
    )
    language_stats = null_safe_join(
        estimate_quartiles("lang"), corpus_limits, ["measure"]
    )
    language_stats = language_stats.select(
        "lang", "measure", apply_fallback(compute_limits(q1, q3)).alias("wider")
    )
    source_stats = null_safe_join(
        estimate_quartiles(*GROUP), language_stats, ["lang", "measure"]
    )
    clamped_quartiles = (
        F.least(F.greatest(quartile, parent_limits.lower), parent_limits.upper)
        for quartile in (q1, q3)
    )
    entries = F.collect_list(
        F.struct("measure", apply_fallback(compute_limits(*clamped_quartiles)))
    )
    return source_stats.groupBy(*GROUP).agg(F.map_from_entries(entries).alias("limits"))


def apply_limits(doc_metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``outliers``, the names of the metrics outside their limits, and the ``kept`` flag."""

    def flag_outlier(name: str, metric: QualityMetric) -> Column:
        value = metric.value()
        metric_limits = F.col("limits")[name]
        too_low = F.lit(not metric.may_be_low) & (value < metric_limits.lower)
        too_high = F.lit(not metric.may_be_high) & (value > metric_limits.upper)
        return F.when(too_low | too_high, name)

    outliers = F.array_compact(
        F.array(*(flag_outlier(*item) for item in QUALITY_METRICS.items()))
    )
    evaluated = (
        null_safe_join(doc_metrics, limits, GROUP)
        .withColumn("outliers", outliers)
        .drop("limits")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def evaluate_quality(
    documents: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 30
) -> DataFrame:
    """Evaluate ``(doc_id, text, lang, source)`` rows against limits fitted on the same corpus.

    Every row gets a result, and duplicate rows count once per occurrence. A null or empty text has
    no words and fails the base rules. A null language or source forms its own group. Limits are
    inclusive.
    """
    doc_metrics = keep(compute_document_metrics(documents))
    with CheckpointManager(documents.sparkSession) as checkpoints:
        sketches = checkpoints.save(build_metric_sketches(doc_metrics))
        return apply_limits(
            doc_metrics,
            keep(compute_adaptive_limits(sketches, iqr_multiplier, min_documents)),
        )


def drop_low_quality(
    documents: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 30
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns."""
    rejected = evaluate_quality(documents, iqr_multiplier, min_documents).filter(
        ~F.col("kept")
    )
    return anti_join_documents(
        documents, keep(rejected.select(*ROW_KEY, *GROUP).distinct())
    )
