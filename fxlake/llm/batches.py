"""Run NumPy and Arrow code in Spark tasks on batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fxlake.session import estimate_task_count

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_arrow_schema(df: DataFrame, schema: str) -> pa.Schema:
    # The default of 10,000 rows per batch is too large when each row is a whole document.
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF, 4 << 20)
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Pass each partition's batches to a function that yields lists of result columns."""
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but with one batch per group. Callers must limit the group size."""
    repartitioned = df.repartition(estimate_task_count(df.sparkSession), *keys)
    return _apply_to_groups(repartitioned, keys, func, schema)


def map_numbered_groups(
    df: DataFrame,
    group_id_col: str,
    num_groups: int,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for zero-based group ids, with one task per group."""
    repartitioned = df.repartitionById(max(num_groups, 1), group_id_col)
    return _apply_to_groups(repartitioned, [group_id_col], func, schema)


def _apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    arrow_schema = _prepare_arrow_schema(df, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(pa.concat_batches(list(batches))):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def split_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split items into ranges of at most ``max_size``. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = np.searchsorted(offsets, int(offsets[start]) + max_size, "right") - 1
        stop = max(int(max_stop), start + 1)
        yield start, stop
        start = stop


def chunk_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each once it reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += get_size(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def align_batches_to_runs(
    batches: Batches, find_run_starts: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch so that no run of rows spans two batches. Yields each batch with its run offsets."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        starts = find_run_starts(batch)
        remainder = batch.slice(starts[-1])
        if len(starts) > 1:
            yield batch.slice(0, starts[-1]), starts
    if remainder is not None:
        yield remainder, np.array([0, remainder.num_rows])


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its value offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by slicing ``data`` at ``offsets``, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lowered_words(texts: pa.Array) -> pa.ListArray:
    """Lowercase the ASCII letters of each text and split it into words on ASCII whitespace."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_nonempty = np.diff(unpack_binary_array(words.values)[1]) > 0
    offsets = words.offsets.to_numpy()
    offsets = offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), words.values.filter(is_nonempty)
    )
