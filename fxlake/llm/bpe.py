"""BPE encoding via a table of distinct words, and decoding via a join with the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxlake.llm.batches import (
    Batches,
    chunk_by_size,
    map_batches,
    pack_binary_array,
    split_ranges,
    unpack_binary_array,
)
from fxlake.llm.steps import CheckpointManager
from fxlake.llm.subwords import SubwordTokenizer
from fxlake.llm.text import text_or_empty
from fxlake.llm.word_index import BLOCK_WORDS, WordIndex
from fxlake.workspace import create_local_df, create_temp_folder

_IDS_PER_BATCH = 1 << 18


def with_word_ids(
    words: DataFrame, subwords: SubwordTokenizer, spelling: Column
) -> DataFrame:
    """Add an ``ids`` column with the packed token IDs of each row's ``spelling``."""

    def encode_batches(batches: Batches) -> Iterator[list]:
        for chunk in chunk_by_size(batches, lambda batch: batch.nbytes, 4 << 20):
            encoded = subwords.encode([batch["spelling"] for batch in chunk])
            for batch, ids in zip(chunk, encoded, strict=True):
                yield [*batch.columns[:-1], ids]

    schema = ", ".join(
        [*(f"{name} {dtype}" for name, dtype in words.dtypes), "ids binary"]
    )
    return map_batches(words.withColumn("spelling", spelling), encode_batches, schema)


def encode(
    documents: DataFrame, subwords: SubwordTokenizer, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Encode ``(doc_id, text)`` rows as ``(doc_id, ids)``, matching full-text tokenization.

    Each distinct word in the corpus is encoded once. Special tokens are recognised in the text but
    never added. Null and empty texts produce no IDs, and duplicate rows are preserved.
    """
    spark = documents.sparkSession
    id_type = subwords.id_type

    def concat_token_ids(
        rows: pa.RecordBatch, words: pa.RecordBatch, offsets: np.ndarray
    ) -> list:
        data, byte_offsets = unpack_binary_array(words["ids"])
        ids = data.view(id_type).astype(np.int32)
        return [
            rows["doc_id"],
            pa.ListArray.from_arrays(byte_offsets[offsets] // id_type.itemsize, ids),
        ]

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    with CheckpointManager(spark) as checkpoints:
        folder = create_temp_folder(spark, "blocks")
        index = WordIndex.build(
            texts, subwords.words, folder, checkpoints, block_words=block_words
        )
        distinct_words = index.by_word(index.entries.select("word")).distinct()
        encoded_words = checkpoints.save(
            with_word_ids(distinct_words, subwords, F.col("word"))
        )
        return index.join_back(
            encoded_words, concat_token_ids, "doc_id bigint, ids array<int>", passes=2
        )


def decode(encoded: DataFrame, subwords: SubwordTokenizer) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows into ``(doc_id, ids, text)``.

    Each partition emits one lookup row per distinct token ID, ahead of the first document that
    uses it. The vocabulary is small enough for a broadcast join, which preserves that row order.
    Special tokens are decoded literally, unknown IDs produce no text, null IDs are returned as -1,
    and invalid UTF-8 becomes U+FFFD. A null or empty array yields an empty array and empty text.
    """
    vocab_size = subwords.size

    def to_lookup_indices(ids: np.ndarray) -> np.ndarray:
        """Replace out-of-vocabulary IDs with the sentinel index ``vocab_size``."""
        return np.minimum(ids.view(np.uint32), vocab_size)

    def add_lookup_rows(batches: Batches) -> Iterator[list]:
        seen = np.zeros(vocab_size + 1, bool)
        for batch in batches:
            ids = batch["ids"].values.fill_null(-1).to_numpy()
            indices = to_lookup_indices(ids)
            if len(new_ids := np.unique(indices[~seen[indices]])):
                seen[new_ids] = True
                yield [new_ids, pa.nulls(len(new_ids)), pa.nulls(len(new_ids))]
            doc_columns = batch["doc_id"], pack_binary_array(
                ids, batch["ids"].offsets.to_numpy()
            )
            yield [pa.nulls(len(batch)), *doc_columns]

    def decode_batches(batches: Batches) -> Iterator[list]:
        piece_cache = np.full(vocab_size + 1, None)
        pieces = pa.array(piece_cache, pa.binary())
        for batch in batches:
            if len(lookup_rows := batch.filter(batch["id"].is_valid())):
                piece_cache[lookup_rows["id"].to_numpy()] = lookup_rows[
                    "piece"
                ].fill_null(b"")
                pieces = pa.array(piece_cache, pa.binary())
            doc_rows = batch.filter(batch["id"].is_null())
            data, offsets = unpack_binary_array(doc_rows["ids"])
            for start, stop in split_ranges(offsets, 4 * _IDS_PER_BATCH):
                ids = data[offsets[start] : offsets[stop]].view(np.int32)
                tokens = pieces.take(to_lookup_indices(ids))
                id_offsets = offsets[start : stop + 1] // 4
                if tokens.null_count:
                    raise RuntimeError(
                        "the join with the pieces changed the order of its rows"
                    )
                text, starts = unpack_binary_array(tokens)
                id_lists = pa.ListArray.from_arrays(id_offsets - id_offsets[0], ids)
                yield [
                    doc_rows["doc_id"][start:stop],
                    id_lists,
                    pack_binary_array(text, starts[id_offsets - id_offsets[0]]),
                ]

    vocabulary = create_local_df(
        encoded.sparkSession, enumerate(subwords.pieces()), "id int, piece binary"
    )
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    with_lookups = map_batches(
        encoded.select("doc_id", ids),
        add_lookup_rows,
        "id int, doc_id bigint, ids binary",
    )
    with_pieces = with_lookups.join(F.broadcast(vocabulary), "id", "left")
    decoded = map_batches(
        with_pieces, decode_batches, "doc_id bigint, ids array<int>, text binary"
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
