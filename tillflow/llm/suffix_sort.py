"""Per-shard suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tillflow.llm import arrays

GRAM_BYTES = 8
_CHUNK_SIZE = 2**14


def encode_grams(data: np.ndarray, length: int = GRAM_BYTES) -> np.ndarray:
    """Encode each suffix's first ``length`` bytes (up to eight) as an order-preserving integer."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    keys = np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
    return (
        keys if length >= GRAM_BYTES else keys >> np.uint64(8 * (GRAM_BYTES - length))
    )


def gram_offsets(length: int) -> list[int]:
    """Return the offsets of ``encode_grams`` keys that together cover exactly ``length`` bytes."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), max(length - GRAM_BYTES, 0)]


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array of ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are bucketed by their first eight bytes, and each stores a pointer to its bucket. Each
    bucket is then sorted by the pointers eight bytes ahead, and the process repeats on the
    resulting sub-buckets. Pointers are updated in place, so later buckets sort by already refined
    pointers and need fewer iterations. ``data`` is treated as zero-padded.
    """
    keys = encode_grams(data)
    suffix_array = np.argsort(keys)
    pointers = np.zeros(len(data) + depth, np.int64)
    tied_slots = _update_bucket_pointers(
        pointers, suffix_array, np.arange(len(data)), keys[suffix_array]
    )
    bucket_offsets = arrays.run_offsets(pointers[suffix_array[tied_slots]])
    for start, end in pairwise(
        arrays.coarsen_offsets(bucket_offsets, bucket_offsets, _CHUNK_SIZE)
    ):
        _refine_buckets(
            suffix_array, pointers, tied_slots[start:end], GRAM_BYTES, depth
        )
    return suffix_array


def find_equal_prefix_runs(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return the offsets of runs in ``positions`` whose suffixes share a ``length``-byte prefix."""
    keys = encode_grams(data, length)
    matches = np.arange(1, len(positions))
    for offset in reversed(gram_offsets(length)):
        matches = matches[
            keys[positions[matches] + offset] == keys[positions[matches - 1] + offset]
        ]
    return np.delete(np.arange(len(positions) + 1), matches)


def _refine_buckets(
    suffix_array: np.ndarray,
    pointers: np.ndarray,
    slots: np.ndarray,
    offset: int,
    depth: int,
) -> None:
    """Sort the buckets at ``slots`` in place. Each has a common prefix of ``offset`` bytes."""
    while len(slots) and offset < depth:
        suffixes = suffix_array[slots]
        keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
        order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[order]
        slots = _update_bucket_pointers(pointers, suffixes, slots, keys[order])
        offset += GRAM_BYTES


def _update_bucket_pointers(
    pointers: np.ndarray, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Update the bucket pointers of sorted ``suffixes`` by key and return the slots still tied."""
    is_run_start = arrays.run_starts(keys)
    pointers[suffixes] = np.maximum.accumulate(slots * is_run_start) + 1
    return slots[~(is_run_start & np.append(is_run_start[1:], True))]
