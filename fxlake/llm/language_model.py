"""Score a corpus with a self-attention model and a unigram baseline, both trained on that corpus.

Training runs for one epoch over every token of every training document, in phases of increasing
size. In each phase, tasks train model replicas on disjoint shards of documents (lanes), and Spark
averages their weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.attention import AttentionModel, ModelShape
from fxlake.llm.batches import (
    Batches,
    lowered_words,
    map_batches,
    map_groups,
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)
from fxlake.llm.bpe import with_word_ids
from fxlake.llm.steps import CheckpointManager, keep
from fxlake.llm.subwords import SubwordTokenizer
from fxlake.llm.word_index import WordIndex
from fxlake.workspace import create_scratch_folder

# Learning rate per phase. Each phase has twice as many documents as the previous one.
_LEARNING_RATES = (0.02, 0.012, 0.007, 0.004)
_ENCODED_SCHEMA = (
    "doc_id bigint, training boolean, n_words bigint, n_known bigint, log_counts double, "
    "n_subwords bigint, ids binary"
)


@dataclass(frozen=True)
class _Corpus:
    """Encoded documents (``_ENCODED_SCHEMA``) and the training ``count`` of each ``word``."""

    documents: DataFrame
    words: DataFrame
    subwords: SubwordTokenizer


def _ids_and_lengths(
    batch: pa.RecordBatch, id_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_binary_array(batch["ids"])
    return data.view(id_type), np.diff(offsets) // id_type.itemsize


def _encode_corpus(
    documents: DataFrame,
    held_out: Column,
    tokenizer: SubwordTokenizer,
    checkpoints: CheckpointManager,
) -> _Corpus:
    bytes_per_id = tokenizer.id_type.itemsize

    def encode_batch(
        batch: pa.RecordBatch, words: pa.RecordBatch, offsets: np.ndarray
    ) -> list:
        counts = words["count"].to_numpy()
        lengths = np.diff(offsets)
        log_counts = np.add.reduceat(np.append(np.log10(counts + 1.0), 0), offsets[:-1])
        n_known = np.diff(lengths_to_offsets(counts > 0)[offsets])
        data, byte_offsets = unpack_binary_array(words["ids"])
        stats = [
            lengths,
            n_known,
            log_counts * (lengths > 0),
            np.diff(byte_offsets[offsets]) // bytes_per_id + 1,
        ]
        return [*batch.columns, *stats, pack_binary_array(data, byte_offsets[offsets])]

    texts = documents.select(
        "doc_id", (~held_out.eqNullSafe(True)).alias("training"), "text"
    )
    with create_scratch_folder(documents.sparkSession, "blocks") as folder:
        index = WordIndex.build(
            texts, lowered_words, folder, checkpoints, counted="training"
        )
        counts = index.entries.groupBy("word").agg(F.sum("count").alias("count"))
        words = checkpoints.save(
            with_word_ids(counts, tokenizer, F.concat(F.lit(" "), "word"))
        )
        encoded = index.join_back(words, encode_batch, _ENCODED_SCHEMA)
        encoded = encoded.withColumn("draw", F.xxhash64("doc_id", "ids"))
        bucket_midpoint = (
            F.pmod(F.xxhash64("draw"), 2 ** len(_LEARNING_RATES) - 1) + 1.5
        )
        phase = F.when(F.col("training"), F.floor(F.log2(bucket_midpoint))).otherwise(
            -1
        )
        encoded = checkpoints.save(
            encoded.withColumn("phase", phase.cast("int")), "phase"
        )
    return _Corpus(encoded, words, tokenizer)


def _count_subwords(corpus: _Corpus) -> np.ndarray:
    """Return the training frequency of each vocabulary entry, indexed by subword id."""
    vocab_size = corpus.subwords.size
    id_type = corpus.subwords.id_type

    def count_partition(batches: Batches) -> Iterator[list]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            ids, lengths = _ids_and_lengths(batch, id_type)
            np.add.at(counts, ids, np.repeat(batch["count"].to_numpy(), lengths))
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batches(
        corpus.words.select("ids", "count"), count_partition, "id bigint, count bigint"
    )
    counts = np.zeros(vocab_size, np.int64)
    for subword_id, total in partial_counts.groupBy("id").sum("count").collect():
        counts[subword_id] = total
    return counts


def _train_phase(
    model: AttentionModel,
    documents: DataFrame,
    n_lanes: int,
    learning_rate: float,
    id_type: np.dtype,
) -> AttentionModel:
    def train_replica(batch: pa.RecordBatch) -> Iterator[list]:
        ids, lengths = _ids_and_lengths(batch.sort_by("draw"), id_type)
        yield [
            [len(ids) + len(lengths)],
            [model.trained(ids, lengths, learning_rate).weights],
        ]

    # Salt the hash with the checkpoint's row index so that duplicate rows also spread across lanes.
    lane = F.pmod(F.xxhash64("draw", "_metadata.row_index"), n_lanes).alias("lane")
    schema = "tokens bigint, weights array<float>"
    replicas = map_groups(
        documents.select(lane, "draw", "ids"), ["lane"], train_replica, schema
    )
    weights = replicas.select("tokens", F.posexplode("weights").alias("at", "weight"))
    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    averaged = (
        weights.groupBy("at").agg(weighted_mean.alias("weight")).toArrow().sort_by("at")
    )
    return replace(model, weights=averaged["weight"].to_numpy().astype(np.float32))


def _train(
    corpus: _Corpus, shape: ModelShape, lane_tokens: int
) -> tuple[AttentionModel, int]:
    """Train the model and return it along with the number of training documents."""
    by_phase = corpus.documents.filter("training").groupBy("phase")
    phase_stats = sorted(
        by_phase.agg(F.sum("n_subwords"), F.count("*").alias("texts")).collect()
    )
    n_train_docs = sum(row.texts for row in phase_stats)
    starts_word = np.array(
        [piece.startswith(b" ") for piece in corpus.subwords.pieces()]
    )
    model = AttentionModel.untrained(
        np.append(_count_subwords(corpus), n_train_docs), starts_word, shape
    )
    for phase, n_tokens, _ in phase_stats:
        phase_docs = corpus.documents.filter(F.col("phase") == phase)
        n_lanes = math.ceil(n_tokens / lane_tokens)
        model = _train_phase(
            model, phase_docs, n_lanes, _LEARNING_RATES[phase], corpus.subwords.id_type
        )
    return model, n_train_docs


def score_documents(
    documents: DataFrame,
    held_out: Column,
    tokenizer: SubwordTokenizer,
    shape: ModelShape = ModelShape(),
    lane_tokens: int = 1 << 22,
) -> DataFrame:
    """Train on the ``(doc_id, text)`` rows that are not ``held_out``, then score all rows.

    Each text is tokenized into lowercased, space-prefixed words plus an end-of-text token;
    ``n_tokens`` counts these. ``score`` is the model's log10 probability of their ``n_subwords``
    ids. ``base_score`` is the log10 probability of the same tokens under a unigram model with
    add-one smoothing, fitted on ``train_tokens`` tokens. ``n_known`` counts the tokens seen in
    training.

    A null or empty text has only the end-of-text token. Rows where ``held_out`` is null are used
    for training, and duplicate rows are trained on and scored once per occurrence. With no
    training rows, ``base_score`` is 0 and ``score`` comes from the untrained model.
    """
    id_type = tokenizer.id_type
    with CheckpointManager(documents.sparkSession) as checkpoints:
        corpus = _encode_corpus(documents, held_out, tokenizer, checkpoints)
        model, n_train_docs = _train(corpus, shape, lane_tokens)
        n_train_words, vocab_size = corpus.words.agg(
            F.sum("count"), F.count_if(F.col("count") > 0)
        ).first()
        n_train_tokens, vocab_size = (n_train_words or 0) + n_train_docs, vocab_size + (
            n_train_docs > 0
        )

        def score_partition(batches: Batches) -> Iterator[list]:
            for batch in batches:
                scores = model.log10_probabilities(*_ids_and_lengths(batch, id_type))
                yield [*batch.columns[:-1], scores]

        schema = _ENCODED_SCHEMA.replace("ids binary", "score double")
        scored = map_batches(
            corpus.documents.drop("draw", "phase"), score_partition, schema
        )
        n_tokens = F.col("n_words") + 1
        log_numerator = F.col("log_counts") + math.log10(n_train_docs + 1)
        return keep(
            scored.select(
                "doc_id",
                (~F.col("training")).alias("held_out"),
                n_tokens.alias("n_tokens"),
                (F.col("n_known") + int(n_train_docs > 0)).alias("n_known"),
                F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
                (
                    log_numerator
                    - n_tokens * math.log10(n_train_tokens + vocab_size + 1)
                ).alias("base_score"),
                "score",
                "n_subwords",
            )
        )
