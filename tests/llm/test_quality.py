import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from fxlake.llm import quantiles, queries
from fxlake.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.support import (
    make_edge_case_rows,
    generate_words,
    sample,
    split_on_whitespace,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_dataset_path, table

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_corpus(rows):
    return with_conflicting_columns(
        table("doc_id bigint, text string, lang string, source string", rows)
    )


def counted(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 50 or 2 * n_repeat_words > len(words)


def test_merged_sketches_estimate_quantiles_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(500))
    rows = [(i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    sketches_df = quantiles.sketch(
        table("part int, value double", rows), ["part"], "value"
    )
    probabilities = {"low": 0.1, "median": 0.5, "high": 0.99, "top": 1.0}
    count, *estimates = quantiles.estimate_quantiles(
        quantiles.merge(sketches_df, []), [], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == len(values) and estimates == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_base_metrics_match_reference_on_edge_case_rows(spark):
    rng = Random(3)
    half_repeated = generate_words(1, 13) * 2 + generate_words(2, 26)
    texts = [
        " ".join(words)
        for words in (
            half_repeated,
            half_repeated[:-1],
            generate_words(3, 50),
            generate_words(3, 49),
        )
    ]
    texts += ["a\n\n \na\na \n \na\r\na", "x " * 50_000, "#*$%&|<>@ 😀"]
    texts += ["".join(rng.choices("ab \n\x0b", k=200)) for _ in range(100)]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    quality_df = evaluate_quality(make_corpus((*row, None, None) for row in rows))
    assert_rows(quality_df.select(*BASE_COLUMNS), [counted(*row) for row in rows])
    assert [counted(0, text)[-1] for text in texts[:4]] == [False, True, False, True]
    assert quality_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_thresholds_adapt_to_language_and_source(spark):
    def make_text(seed, suffix="", symbols=0):
        words = enumerate(generate_words(seed, 100))
        return " ".join(word + suffix + "#" * (i < symbols) for i, word in words)

    clean_rows = [(n, make_text(n), "en", "news") for n in range(300)]
    clean_rows += [(300 + n, make_text(n, "ungen"), None, "news") for n in range(40)]
    clean_rows += [(400 + n, make_text(n, symbols=8), "en", "forum") for n in range(40)]
    clean_rows += [
        (500, make_text(1, symbols=15), "en", "forum"),
        (501, make_text(2), "rare", None),
    ] * 2
    low_quality_rows = [
        (600 + n, make_text(n, symbols=90), "en", "spam") for n in range(40)
    ]
    low_quality_rows += [
        (700, make_text(1, "ungen"), "en", "news"),
        (701, make_text(1), None, "news"),
    ]
    low_quality_rows += [
        (500, make_text(1, symbols=15), "en", "news"),
        (None, None, None, None),
    ]
    corpus_df = make_corpus(clean_rows + low_quality_rows)
    filtered_df = drop_low_quality(corpus_df)
    assert filtered_df.columns == corpus_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang", "source"), clean_rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(make_corpus([])).collect() == []


def test_quality_results_match_sample_data_labels(spark):
    quality_df = queries.quality_verdicts(spark, get_dataset_path("sf0.01"))
    expected = [counted(row["doc_id"], row["text"]) for row in sample("documents")]
    assert_rows(quality_df.select(*BASE_COLUMNS), expected)
    predictions = {
        row.doc_id: row.kept for row in quality_df.filter("NOT base_failed").collect()
    }
    labels = {row["doc_id"]: bool(row["quality"]) for row in sample("labels")}
    assert (
        np.mean(
            [
                predictions[doc_id] == labels[doc_id]
                for doc_id in predictions.keys() & labels.keys()
            ]
        )
        > 0.99
    )
