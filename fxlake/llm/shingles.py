"""Word shingle sets, MinHash signatures and set intersections for a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from fxlake.llm.batches import lowered_words, lengths_to_offsets

SIGNATURE_SIZE = 128
_CHUNK_SIZE = 2048


def _generate_odd_multipliers(count: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % n) | 1 for n in range(count)], np.uint64
    )


_PERMUTATIONS = _generate_odd_multipliers(SIGNATURE_SIZE).astype(np.uint32)[:, None]


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    A text with fewer than ``width`` words has a single shingle, or none if it has no words.
    """
    words = lowered_words(texts)
    lengths = words.value_lengths().to_numpy()
    encoded = words.values.view(pa.binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    # Zero-pad each text so that a short text fills one shingle without running into the next text.
    pad_indices = np.repeat(words.offsets.to_numpy()[1:], width)
    padded = np.insert(hashes[encoded.indices.to_numpy()], pad_indices, 0)
    shingles = np.zeros(len(padded) - width, np.uint64)
    for shift, multiplier in enumerate(_generate_odd_multipliers(width)):
        shingles += padded[shift : shift + len(shingles)] * multiplier
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingle_sets = []
    for start, count in zip(
        lengths_to_offsets(lengths + width).tolist(), counts.tolist(), strict=False
    ):
        text_shingles = np.sort(shingles[start : start + count])
        is_duplicate = text_shingles[1:] == text_shingles[:-1]
        shingle_sets.append(
            np.delete(text_shingles, np.flatnonzero(is_duplicate))
            if is_duplicate.any()
            else text_shingles
        )
    return shingle_sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set: its minimum under each permutation."""
    elements = (shingles >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(SIGNATURE_SIZE, 2**32 - 1, np.uint32)
    for start in range(0, len(elements), _CHUNK_SIZE):
        np.minimum(
            min_hashes,
            (_PERMUTATIONS * elements[start : start + _CHUNK_SIZE]).min(axis=1),
            out=min_hashes,
        )
    return min_hashes


def compute_intersection_sizes(
    shingle_sets: Sequence[np.ndarray], left_mask: np.ndarray, right_mask: np.ndarray
) -> np.ndarray:
    """Return exact pairwise intersection sizes between the sets selected by the two masks."""
    elements = np.concatenate(shingle_sets)
    order = np.argsort(elements)
    elements = elements[order]
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )[order]
    element_ids = lengths_to_offsets(elements[1:] != elements[:-1])
    in_left, in_right = (
        np.bincount(element_ids, mask[set_ids]) > 0 for mask in (left_mask, right_mask)
    )
    # Only elements shared by two sets, one on each side, need a column in the incidence matrix.
    is_shared = in_left & in_right & (np.bincount(element_ids) > 1)
    set_ids, columns = (
        set_ids[is_shared[element_ids]],
        lengths_to_offsets(is_shared)[element_ids[is_shared[element_ids]]],
    )
    sizes = np.zeros((left_mask.sum(), right_mask.sum()))
    for start in range(0, is_shared.sum(), _CHUNK_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _CHUNK_SIZE]))
        incidence = np.zeros(
            (len(shingle_sets), columns[chunk][-1] - start + 1), np.float32
        )
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        sizes += incidence[left_mask] @ incidence[right_mask].T
    return sizes.astype(np.int64)


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the connected components of a batch along the edges from ``src`` to ``dst``.

    This lets the task emit a spanning forest instead of every edge. ``labels`` maps each row to
    the lowest row index in its component so far, initially its own.
    """
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels
