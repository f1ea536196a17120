import math
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxlake.llm import queries
from fxlake.llm.attention import AttentionModel, ModelShape
from fxlake.llm.language_model import score_documents
from fxlake.llm.subwords import SubwordTokenizer
from tests.llm.support import (
    documents,
    encode_with_reference_tokenizer,
    lower,
    make_edge_case_rows,
    sample,
    split_on_whitespace,
)
from tests.support import get_dataset_path

EOS_TOKEN_ID = 9


def make_small_model(noise=0.5):
    counts = np.full(EOS_TOKEN_ID + 1, 100)
    shape = ModelShape(width=8, window=6, classes=10, embedded=10)
    model = AttentionModel.untrained(counts, np.zeros(EOS_TOKEN_ID, bool), shape)
    rng = np.random.default_rng(0)
    return replace(
        model, weights=model.weights + rng.normal(0, noise, len(model.weights))
    )


def score_texts(model, *texts):
    token_ids = np.array([token for text in texts for token in text], np.uint16)
    return model.log10_probabilities(token_ids, np.array([len(text) for text in texts]))


def next_token_probabilities(model, context):
    """Compute the reference next-token distribution without batching or masking."""
    layers = model._layers(model.weights)
    embeddings = layers.embedding[model.input_of[context]]
    attention = np.exp(
        embeddings @ (embeddings[-1] @ layers.query_key)
        + layers.distance[: len(embeddings)][::-1]
    )
    hidden = np.tanh(
        embeddings[-1] + attention @ embeddings / attention.sum() @ layers.value
    )
    class_scores = np.exp(np.append(hidden[:-1], 1) @ layers.output)
    return (class_scores / class_scores.sum())[model.class_of] * np.exp(model.log_share)


def test_each_token_is_scored_once_from_its_context_window():
    model = make_small_model()
    rng = np.random.default_rng(1)
    texts = [
        rng.integers(EOS_TOKEN_ID, size=n).tolist() for n in (0, 1, 2, 3, 5, 6, 7, 3000)
    ]

    def compute_reference_score(text):
        inputs = [EOS_TOKEN_ID, *text]
        contexts = (
            inputs[max(pos // 3 * 3 - 3, 0) : pos + 1] for pos in range(len(inputs))
        )
        pairs = zip(contexts, [*text, EOS_TOKEN_ID])
        return sum(
            math.log10(next_token_probabilities(model, context)[token])
            for context, token in pairs
        )

    assert score_texts(model, *texts) == pytest.approx(
        [compute_reference_score(text) for text in texts]
    )


@pytest.mark.parametrize(
    "counts", [np.zeros(300, int), 10**6 // np.arange(1, 301) ** 2]
)
def test_next_token_probabilities_sum_to_one(counts):
    model = AttentionModel.untrained(counts, np.arange(299) % 2 == 0, ModelShape())
    assert next_token_probabilities(model, [299, 4, 200]).sum() == pytest.approx(
        1, 1e-5
    )


def test_gradient_matches_finite_differences():
    model, text = make_small_model(), [3, 1, 4, 1, 5]
    inputs = np.array([[EOS_TOKEN_ID, *text]])
    targets = np.array([[*text, EOS_TOKEN_ID]])

    def loss(weights):
        perturbed_model = replace(model, weights=weights)
        probabilities = [
            next_token_probabilities(perturbed_model, inputs[0, : pos + 1])[text[pos]]
            for pos in range(5)
        ]
        return -np.mean(np.log(probabilities))

    steps = 1e-6 * np.eye(len(model.weights))
    numerical_gradient = [
        (loss(model.weights + step) - loss(model.weights - step)) / 2e-6
        for step in steps
    ]
    assert model.gradient(inputs, targets, targets != EOS_TOKEN_ID) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(2)
    texts = np.tile(rng.integers(EOS_TOKEN_ID, size=(20_000, 2), dtype=np.uint16), 30)
    model = make_small_model(noise=0).trained(
        texts[100:].ravel(), np.full(19_900, 60), 0.05
    )
    assert score_texts(model, *texts[:100]).mean() / 61 > -0.4 * math.log10(
        EOS_TOKEN_ID
    )


def assert_base_scores(actual, rows, is_held_out):
    tokenized_docs = [[*split_on_whitespace(lower(text)), None] for _, text in rows]
    counts = Counter(
        t
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for t in tokens
    )
    smoothed_total, expected = counts.total() + len(counts) + 1, []
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        token_stats = len(tokens), sum(counts[t] > 0 for t in tokens), counts.total()
        base_score = sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens)
        expected.append((doc_id, is_held_out(doc_id), *token_stats, base_score))
    actual, expected = (
        sorted(records, key=str) for records in ([row[:6] for row in actual], expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx([row[5] for row in expected])


def test_scores_edge_case_rows_with_multiple_training_partitions(spark):
    rows = make_edge_case_rows()
    is_held_out = F.col("doc_id").isin(0, 3, 4)
    actual = score_documents(
        documents(rows), is_held_out, SubwordTokenizer(), lane_tokens=10
    ).collect()
    assert_base_scores(actual, rows, lambda doc_id: doc_id in (0, 3, 4))
    assert all(-math.inf < row.score < 0 for row in actual)


@pytest.mark.parametrize("rows", [[], [(1, "held out"), (2, None)]])
def test_scores_documents_without_training_rows(spark, rows):
    actual = score_documents(documents(rows), F.lit(True), SubwordTokenizer()).collect()
    assert_base_scores(actual, rows, lambda _: True)


def test_model_beats_unigram_baseline_on_held_out_sample_data(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    actual = queries.language_model_scores(spark, get_dataset_path("sf0.01")).collect()
    assert_base_scores(actual, rows, held_out_ids.__contains__)

    tokens_by_doc = {
        doc_id: [
            *encode_with_reference_tokenizer(
                "".join(f" {w}" for w in split_on_whitespace(lower(text)))
            ),
            None,
        ]
        for doc_id, text in rows
    }
    assert {row.doc_id: row.n_subwords for row in actual} == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    unigram_score = sum(
        math.log10((counts[t] + 0.1) / total)
        for doc_id in held_out_ids
        for t in tokens_by_doc[doc_id]
    )
    assert sum(row.score for row in actual if row.held_out) > 0.92 * unigram_score
