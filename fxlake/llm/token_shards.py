"""A tokenized corpus stored as compressed shards that can be queried without full decompression."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxlake.llm.batches import (
    Batches,
    chunk_by_size,
    map_batches,
    lengths_to_offsets,
    pack_binary_array,
    split_ranges,
    unpack_binary_array,
)
from fxlake.llm.ordering import range_partition_and_sort, with_start_offset
from fxlake.llm.steps import CheckpointManager, write_table
from fxlake.llm.subwords import SubwordTokenizer
from fxlake.llm.text import text_or_empty
from fxlake.llm.wavelet import WaveletMatrix, write_matrix
from fxlake.session import estimate_task_count
from fxlake.sources.folders import Folder
from fxlake.sources.task_folder import SerializableFolder

_MANIFEST_SCHEMA = "name string, start bigint, n_tokens bigint, n_documents bigint"
_OCCURRENCE_SCHEMA = "token int, position bigint, doc_id bigint, offset bigint"
_IDS_PER_BATCH = 1 << 20


def write_token_shards(
    documents: DataFrame,
    folder: Folder,
    tokenizer: SubwordTokenizer,
    eos_id: int = 0,
    shard_bytes: int = 32 << 20,
) -> TokenShards:
    """Tokenize ``(doc_id, text)`` rows into a new folder, appending ``eos_id`` to each document.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by the CRC-32 of
    the text. A null or empty text produces only ``eos_id``. Each shard holds whole documents,
    about ``shard_bytes`` of text. The manifest is written last and lists only files from
    successful tasks.
    """
    if any(folder.names()):
        raise FileExistsError(f"{folder.path} is not empty")
    shard_folder = SerializableFolder.created(folder / "shards")

    def write_partition(batches: Batches) -> Iterator[list]:
        for shard_index, shard in enumerate(
            chunk_by_size(batches, lambda batch: batch.nbytes, shard_bytes)
        ):
            ids, lengths = [], []
            for encoded in tokenizer.encode([batch["text"] for batch in shard]):
                data, offsets = unpack_binary_array(encoded)
                offsets = offsets // tokenizer.id_type.itemsize
                ids.append(np.insert(data.view(tokenizer.id_type), offsets[1:], eos_id))
                lengths.append(np.diff(offsets) + 1)
            doc_ids = pa.chunked_array([batch["doc_id"] for batch in shard])
            doc_starts = lengths_to_offsets(np.concatenate(lengths))
            filename = f"{uuid.uuid4().hex}.wavelet"
            with shard_folder.open_new(filename) as stream:
                write_matrix(
                    stream,
                    np.concatenate(ids),
                    starts=doc_starts,
                    doc_ids=doc_ids.fill_null(0).to_numpy(),
                    unnamed=doc_ids.is_null().to_numpy(),
                )
            yield [
                [TaskContext.get().partitionId()],
                [shard_index],
                [filename],
                doc_starts[-1:],
                [len(doc_ids)],
            ]

    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    sorted_texts = range_partition_and_sort(
        texts, ["doc_id", F.crc32("text")], estimate_task_count(spark)
    )
    schema = "task int, nth int, name string, n_tokens bigint, n_documents bigint"
    with CheckpointManager(spark) as checkpoints:
        shard_metadata = checkpoints.save(
            map_batches(sorted_texts, write_partition, schema)
        )
        manifest, _ = with_start_offset(
            shard_metadata, ["task", "nth"], "n_tokens", checkpoints
        )
        write_table(manifest.drop("task", "nth"), folder / "manifest")
    return TokenShards(folder)


def _doc_ids(matrix: WaveletMatrix) -> pa.Array:
    return pa.array(matrix.directory["doc_ids"], mask=matrix.directory["unnamed"])


def _resolve_positions(
    matrix: WaveletMatrix, shard_start: int, positions: np.ndarray
) -> list:
    """Map shard-local positions to corpus positions, document ids and in-document offsets."""
    doc_starts = matrix.directory["starts"]
    doc_indices = np.searchsorted(doc_starts, positions, "right") - 1
    return [
        shard_start + positions,
        _doc_ids(matrix).take(doc_indices),
        positions - doc_starts[doc_indices],
    ]


@dataclass(frozen=True)
class TokenShards:
    """Reader for the shards in a folder. A ``position`` is a token offset in the whole corpus."""

    folder: Folder

    def manifest(self) -> DataFrame:
        return self.folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (self.folder / "manifest").path
        )

    def _per_shard(
        self,
        read_shard: Callable[[WaveletMatrix, int], Iterable[list]],
        schema: str,
        shards: DataFrame,
    ) -> DataFrame:
        shard_folder = SerializableFolder.of(self.folder / "shards")

        def read_partition(batches: Batches) -> Iterator[list]:
            for batch in batches:
                for shard in batch.to_pylist():
                    with shard_folder.open(shard["name"]) as file:
                        yield from read_shard(WaveletMatrix(file), shard["start"])

        return map_batches(
            shards.repartition(estimate_task_count(self.folder.spark)),
            read_partition,
            schema,
        )

    def documents(self) -> DataFrame:
        """Return each document's ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""

        def read_shard(matrix: WaveletMatrix, shard_start: int) -> Iterator[list]:
            ids = matrix.read_all()
            doc_ids = _doc_ids(matrix)
            doc_starts = matrix.directory["starts"]
            for start, stop in split_ranges(doc_starts, _IDS_PER_BATCH):
                offsets = doc_starts[start : stop + 1]
                packed_ids = pack_binary_array(
                    ids[offsets[0] : offsets[-1]].astype("<u4"), offsets - offsets[0]
                )
                yield [
                    doc_ids[start:stop],
                    shard_start + offsets[:-1],
                    np.diff(offsets),
                    packed_ids,
                ]

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._per_shard(read_shard, schema, self.manifest())

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` and document at each position, skipping out-of-range positions."""
        corpus_positions = np.array(positions, np.int64)

        def read_shard(matrix: WaveletMatrix, shard_start: int) -> Iterator[list]:
            local_positions = (
                corpus_positions[
                    (corpus_positions >= shard_start)
                    & (corpus_positions < shard_start + matrix.length)
                ]
                - shard_start
            )
            yield [
                matrix.access(local_positions),
                *_resolve_positions(matrix, shard_start, local_positions),
            ]

        first_pos = F.col("start")
        last_pos = F.col("start") + F.col("n_tokens") - 1
        shards = self.manifest().filter(
            F.exists(
                F.lit(corpus_positions), lambda pos: pos.between(first_pos, last_pos)
            )
        )
        return self._per_shard(read_shard, _OCCURRENCE_SCHEMA, shards)

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count each given token in the corpus, using two rank queries per bit plane and shard."""
        tokens = sorted(set(tokens))

        def read_shard(matrix: WaveletMatrix, shard_start: int) -> Iterator[list]:
            yield [tokens, [matrix.count(token) for token in tokens]]

        counts = self._per_shard(read_shard, "token int, count bigint", self.manifest())
        return counts.groupBy("token").agg(F.sum("count").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its document and in-document ``offset``."""

        def read_shard(matrix: WaveletMatrix, shard_start: int) -> Iterator[list]:
            local_positions = matrix.occurrences(token)
            yield [
                np.full(len(local_positions), token),
                *_resolve_positions(matrix, shard_start, local_positions),
            ]

        return self._per_shard(read_shard, _OCCURRENCE_SCHEMA, self.manifest())
