"""The wavelet matrix file format used for token shards.

Token ids are renumbered by frequency and stored one bit plane at a time, most significant first.
After each plane the sequence is stably partitioned by that bit, so rank and select queries map a
position to its id and an id to its positions. See Claude et al., "The Wavelet Matrix" (2012).

    blocks      each plane in blocks of 65,536 bits, compressed independently with Zstandard
    directory   a NumPy archive: length, alphabet, block offsets, set bits before each block, extras
    footer      the directory's size as a little-endian 64-bit integer, then MAGIC

A lookup reads only the blocks that it needs.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from fxlake.llm.batches import lengths_to_offsets

MAGIC = b"FXWAVE01"
BLOCK_BITS = 1 << 16


def write_matrix(stream: pa.NativeFile, ids: np.ndarray, **extras: np.ndarray) -> None:
    """Write a non-empty id sequence as a wavelet matrix, storing ``extras`` in its directory."""
    block_starts = range(0, len(ids), BLOCK_BITS)
    vocab_size = int(ids.max()) + 1
    counts = sum(
        np.bincount(ids[start : start + BLOCK_BITS], minlength=vocab_size)
        for start in block_starts
    )
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(vocab_size, np.min_scalar_type(len(alphabet)))
    id_to_code[alphabet] = np.arange(len(alphabet))

    codes = id_to_code[ids]
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    block_sizes, block_ranks = [], []
    for shift in reversed(range(max((len(alphabet) - 1).bit_length(), 1))):
        zero_codes, one_codes = [], []
        for start in block_starts:
            block = codes[start : start + BLOCK_BITS]
            bits = block & (1 << shift) != 0
            block_sizes.append(stream.write(compressor.compress(np.packbits(bits))))
            zero_codes.append(block.compress(~bits))
            one_codes.append(block.compress(bits))
        block_ranks.append(lengths_to_offsets([len(block) for block in one_codes]))
        codes = np.concatenate(zero_codes + one_codes)

    directory = io.BytesIO()
    layout = {
        "length": len(ids),
        "alphabet": alphabet,
        "offsets": lengths_to_offsets(block_sizes),
        "ones": block_ranks,
    }
    np.savez_compressed(directory, **layout, **extras)
    stream.write(directory.getvalue() + directory.tell().to_bytes(8, "little") + MAGIC)


class WaveletMatrix:
    """Random access, counting and occurrence lookup on an open shard file."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - 8 - len(MAGIC)
        footer = file.read_at(8 + len(MAGIC), max(footer_offset, 0))
        if footer[8:] != MAGIC:
            raise ValueError("not a token shard, or one that was cut short")
        directory_size = int.from_bytes(footer[:8], "little")
        self.directory = dict(
            np.load(
                io.BytesIO(file.read_at(directory_size, footer_offset - directory_size))
            )
        )
        self.length = int(self.directory["length"])
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._ones = self.directory["ones"]
        self._zeros = self.length - self._ones[:, -1]
        self._levels = range(len(self._ones))
        alphabet = self.directory["alphabet"]
        self._alphabet = alphabet.astype(np.min_scalar_type(alphabet.max()))

    def _bits(self, level: int, block: int) -> np.ndarray:
        flat_index = level * (self._ones.shape[1] - 1) + block
        start, stop = self.directory["offsets"][flat_index : flat_index + 2].tolist()
        data = self._decompressor.decompress(self._file.read_at(stop - start, start))
        bit_count = min(BLOCK_BITS, self.length - block * BLOCK_BITS)
        return np.unpackbits(np.frombuffer(data, np.uint8), count=bit_count).view(bool)

    def _visit(self, level: int, blocks: np.ndarray) -> Iterator[tuple]:
        """Yield each distinct block, its bits and the indices where it appears in ``blocks``."""
        order = np.argsort(blocks, kind="stable")
        unique_blocks, group_starts = np.unique(blocks[order], return_index=True)
        for block, query_indices in zip(
            unique_blocks.tolist(), np.split(order, group_starts[1:]), strict=False
        ):
            yield block, self._bits(level, block), query_indices

    def _rank(self, level: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position in a bit plane."""
        ranks = np.empty_like(positions)
        for block, bits, query_indices in self._visit(
            level, np.maximum(positions - 1, 0) // BLOCK_BITS
        ):
            local_ranks = lengths_to_offsets(bits)[
                positions[query_indices] - block * BLOCK_BITS
            ]
            ranks[query_indices] = self._ones[level, block] + local_ranks
        return ranks

    def _select(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th ``bit`` in a bit plane for each zero-based rank n."""
        ones = self._ones[level, :-1]
        block_ranks = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        positions = np.empty_like(ranks)
        for block, bits, query_indices in self._visit(
            level, np.searchsorted(block_ranks, ranks, "right") - 1
        ):
            local_positions = np.flatnonzero(bits == bit)[
                ranks[query_indices] - block_ranks[block]
            ]
            positions[query_indices] = block * BLOCK_BITS + local_positions
        return positions

    def _descend(
        self, token: int, start: int, stop: int
    ) -> tuple[list[int], np.ndarray]:
        """Return a token's bit path and the leaf range of its occurrences in ``[start, stop)``."""
        codes = np.flatnonzero(self._alphabet == token)
        if not len(codes):
            return [], np.zeros(2, np.int64)
        path = [int(codes[0]) >> shift & 1 for shift in reversed(self._levels)]
        bounds = np.array([start, stop], np.int64)
        for level, bit in enumerate(path):
            ranks = self._rank(level, bounds)
            bounds = self._zeros[level] + ranks if bit else bounds - ranks
        return path, bounds

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        positions = np.asarray(positions, np.int64)
        codes = np.zeros_like(positions)
        for level in self._levels:
            ranks, next_ranks = np.split(
                self._rank(level, np.append(positions, positions + 1)), 2
            )
            codes = codes * 2 + (next_ranks - ranks)
            positions = np.where(
                next_ranks > ranks, self._zeros[level] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``."""
        _, (leaf_start, leaf_stop) = self._descend(
            token, start, self.length if stop is None else stop
        )
        return int(leaf_stop - leaf_start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        path, bounds = self._descend(token, 0, self.length)
        positions = np.arange(*bounds)
        for level, bit in reversed(list(enumerate(path))):
            positions = self._select(level, bit, positions - bit * self._zeros[level])
        return positions

    def read_all(self) -> np.ndarray:
        """Decode the full sequence by undoing the partitioning, from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self._alphabet)))
        for shift, level in enumerate(reversed(self._levels)):
            zero_codes, one_codes = np.split(codes, [self._zeros[level]])
            one_codes |= 1 << shift
            codes = np.empty_like(codes)
            for block, block_rank in enumerate(self._ones[level, :-1].tolist()):
                bits = self._bits(level, block)
                start = block * BLOCK_BITS
                zero_indices = np.flatnonzero(~bits)
                one_indices = np.flatnonzero(bits)
                codes[start:][zero_indices] = zero_codes[start - block_rank :][
                    : len(zero_indices)
                ]
                codes[start:][one_indices] = one_codes[block_rank:][: len(one_indices)]
        return self._alphabet[codes]
