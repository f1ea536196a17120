"""Join per-word values back to every word position without shuffling the positions.

Rows are grouped into blocks. Each block dictionary-encodes its words as integer slots and writes
the slot for each position to a compressed file in the shared folder. Only one entry per block and
word is shuffled, so the most frequent word skews the join no more than any word found in every
block. Every shuffle has one task per block, so a larger corpus increases task count, not task size.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.batches import (
    Batches,
    chunk_by_size,
    map_batches,
    map_numbered_groups,
    lengths_to_offsets,
    split_ranges,
)
from fxlake.llm.steps import CheckpointManager, keep
from fxlake.sources.folders import Folder
from fxlake.sources.task_folder import SerializableFolder
from fxlake.workspace import create_local_df

BLOCK_WORDS = 1 << 23
_WORDS_PER_BATCH = 1 << 18
_COMPRESSION_OPTIONS = {"compression": "zstd", "use_threads": False}


def _encode_planes(slots: np.ndarray) -> list[bytes]:
    """Varint-encode slots as 7-bit planes. Frequent words have low slots that fit in one plane."""
    planes = []
    while len(slots):
        has_more = slots > 127
        planes.append(
            (slots.astype(np.uint8) & 127 | has_more.view(np.uint8) * 128).tobytes()
        )
        slots = slots.compress(has_more) >> 7
    return planes


def _decode_planes(planes: Sequence[bytes]) -> np.ndarray:
    slots = np.zeros(0, np.int32)
    for plane in reversed(planes):
        plane_bytes = np.frombuffer(plane, np.uint8)
        high_bits = slots
        slots = (plane_bytes & 127).astype(np.int32)
        slots[np.flatnonzero(plane_bytes > 127)] |= high_bits << 7
    return slots


def _write_block(
    parts: Sequence[tuple[pa.RecordBatch, pa.ListArray]],
    folder: SerializableFolder,
    counted: str | None,
) -> Iterator[list]:
    """Write one block's rows and slots to a file, and yield its index entries."""
    # Append an empty word so that a block with no words still has an entry to join its rows back.
    encoded = pa.chunked_array(
        [*(words.flatten() for _, words in parts), [""]]
    ).dictionary_encode()
    vocab = encoded.chunk(0).dictionary
    codes = pa.chunked_array([chunk.indices for chunk in encoded.chunks])
    lengths = [words.value_lengths().to_numpy() for _, words in parts]
    offsets = lengths_to_offsets([row_lengths.sum() for row_lengths in lengths])
    codes = [
        codes[start:stop].to_numpy()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]

    counts = np.zeros(len(vocab), np.int64)
    for (rows, _), part_codes, row_lengths in zip(parts, codes, lengths, strict=True):
        if counted:
            part_codes = part_codes[
                np.repeat(rows[counted].to_numpy(zero_copy_only=False), row_lengths)
            ]
        counts += np.bincount(part_codes, minlength=len(vocab))
    sort_keys = [("count", "descending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.record_batch({"count": counts, "word": vocab}), sort_keys
    ).to_numpy()
    code_to_slot = np.empty(len(order), np.int32)
    code_to_slot[order] = np.arange(len(order))

    # A retried task generates new block IDs, so entries always reference their own attempt's file.
    block_id = secrets.randbits(63)
    batches = [
        pa.record_batch(
            {
                "rows": pa.ListArray.from_arrays(
                    [0, len(rows)], rows.to_struct_array()
                ),
                "lengths": pa.ListArray.from_arrays([0, len(rows)], row_lengths),
                "planes": pa.array(
                    [_encode_planes(code_to_slot[part_codes])], pa.list_(pa.binary())
                ),
            }
        )
        for (rows, _), part_codes, row_lengths in zip(
            parts, codes, lengths, strict=True
        )
    ]
    options = pa.ipc.IpcWriteOptions(**_COMPRESSION_OPTIONS)
    with folder.open_new(str(block_id)) as stream:
        with pa.ipc.new_stream(stream, batches[0].schema, options=options) as writer:
            writer.write_table(pa.Table.from_batches(batches))
    for start in range(0, len(order), _WORDS_PER_BATCH):
        indices = order[start : start + _WORDS_PER_BATCH]
        yield [
            np.full(len(indices), block_id),
            code_to_slot[indices],
            vocab.take(indices),
            counts[indices],
        ]


@dataclass(frozen=True)
class WordIndex:
    """A corpus's ``(block, slot, word, count)`` entries, plus its block folder and file names."""

    entries: DataFrame
    blocks: SerializableFolder
    names: Sequence[int]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        tokenize: Callable[[pa.Array], pa.ListArray],
        folder: Folder,
        checkpoints: CheckpointManager,
        counted: str | None = None,
        block_words: int = BLOCK_WORDS,
    ) -> WordIndex:
        """Tokenize the last column and index its words, storing the other columns in the blocks.

        If ``counted`` names a boolean column, word counts include only rows where it is true.
        """
        blocks = SerializableFolder.created(folder)
        *passthrough_cols, text_col = df.columns

        def index_partition(batches: Batches) -> Iterator[list]:
            # take() copies the rows, so the buffer backing the whole batch can be freed.
            parts = (
                (
                    batch.select(passthrough_cols).take(np.arange(len(batch))),
                    tokenize(batch[text_col]),
                )
                for batch in batches
            )
            for block in chunk_by_size(
                parts, lambda p: len(p[0]) + len(p[1].values), block_words
            ):
                yield from _write_block(block, blocks, counted)

        schema = "block bigint, slot int, word string, count bigint"
        entries = checkpoints.save(map_batches(df, index_partition, schema))
        block_ids = entries.filter(F.col("slot") == 0).select("block")
        return cls(entries, blocks, [row.block for row in block_ids.collect()])

    def by_word(self, df: DataFrame) -> DataFrame:
        """Repartition by ``word`` into at least as many partitions as there are blocks.

        Expects each word at most once per block, so a task gets up to about one block's entries.
        """
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(max(len(self.names), parallelism), "word")

    def join_back(
        self,
        words: DataFrame,
        combine: Callable[[pa.RecordBatch, pa.RecordBatch, np.ndarray], Sequence],
        schema: str,
        passes: int = 1,
    ) -> DataFrame:
        """Join a table of all distinct words, keyed by ``word``, back to every word position.

        ``combine`` builds the output columns from a batch of indexed rows, the joined values for
        all their positions in order, and each row's start offset. The join runs in ``passes`` hash
        buckets of words, and retains shuffle files for only one bucket at a time.
        """
        blocks, block_ids = self.blocks, self.names

        def decode_block(entries: pa.RecordBatch) -> Iterator[Sequence]:
            by_slot = entries.drop_columns(["task", "slot"]).take(
                pc.sort_indices(entries["slot"])
            )
            with blocks.open(str(block_ids[entries["task"][0].as_py()])) as stream:
                for batch in pa.ipc.open_stream(stream):
                    rows = pa.RecordBatch.from_struct_array(batch["rows"].values)
                    slots = _decode_planes(batch["planes"].values.to_pylist())
                    offsets = lengths_to_offsets(batch["lengths"].values.to_numpy())
                    for start, stop in split_ranges(offsets, _WORDS_PER_BATCH):
                        chunk_offsets = offsets[start : stop + 1]
                        values = by_slot.take(
                            slots[chunk_offsets[0] : chunk_offsets[-1]]
                        )
                        yield combine(
                            rows[start:stop], values, chunk_offsets - chunk_offsets[0]
                        )

        # Each partition of words is small enough for a hash join, which avoids sorting both sides.
        build_side = self.by_word(words).hint("shuffle_hash")
        task_lookup = create_local_df(
            words.sparkSession, enumerate(self.names), "task int, block bigint"
        )
        joined = self.by_word(self.entries.drop("count")).join(build_side, "word")
        joined = joined.join(F.broadcast(task_lookup), "block").drop("block")
        bucket = F.pmod(F.xxhash64("word"), passes)
        bucket_dfs = [
            keep(joined.filter(bucket == i).drop("word")) for i in range(passes)
        ]
        return map_numbered_groups(
            reduce(DataFrame.union, bucket_dfs),
            "task",
            len(block_ids),
            decode_block,
            schema,
        )
