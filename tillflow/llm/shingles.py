"""Sets of word shingles and their bottom-k sketches, as sorted 64-bit hashes."""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillflow.llm import arrays, words

_SENTINEL_HASH = np.iinfo(np.uint64).max
_VALUE_BATCH_SIZE = 2**12
_PAIR_BATCH_SIZE = 2**11


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingle hashes as a flat array with per-text offsets.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``shingle_size`` words produces a single shingle containing all of them.
    """
    data, offsets = arrays.byte_view(pc.ascii_lower(texts))
    tokens = words.split(data, offsets, ~words.WHITESPACE[data])
    vocabulary = tokens.vocabulary.view(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        tokens.codes
    ]
    rows = arrays.offsets_to_segment_ids(tokens.offsets)
    positions = np.arange(len(word_hashes))
    words_left = tokens.offsets[rows + 1] - positions
    hashes = np.zeros(len(word_hashes), np.uint64)
    for shift in range(shingle_size):
        hashes = arrays.mix_hashes(
            hashes + np.roll(word_hashes, -shift) * (words_left > shift)
        )
    is_shingle = (words_left >= shingle_size) | (positions == tokens.offsets[rows])
    hashes = hashes[is_shingle]
    rows = rows[is_shingle]
    for start, end in pairwise(arrays.run_offsets(rows).tolist()):
        hashes[start:end].sort()
    is_run_start = arrays.run_starts(rows, hashes)
    return hashes[is_run_start], rows[is_run_start].searchsorted(
        np.arange(len(texts) + 1)
    )


def min_shared_hashes(
    sketch_size: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the shared-hash threshold that meets ``false_negative_rate`` at this ``similarity``.

    Each hash in the union's sketch is in both sets with probability equal to their Jaccard
    similarity. The binomial tail is conservative, since hashes are sampled without replacement.
    """
    pmf = (
        math.comb(sketch_size, num_shared)
        * similarity**num_shared
        * (1 - similarity) ** (sketch_size - num_shared)
        for num_shared in range(sketch_size)
    )
    return sum(cdf <= false_negative_rate for cdf in accumulate(pmf))


def count_pairwise_overlaps(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of the sets at ``offsets``. The diagonal is unused."""
    num_sets = len(offsets) - 1
    values = values[offsets[0] : offsets[-1]]
    order = np.argsort(values)
    is_run_start = arrays.run_starts(values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = arrays.offsets_to_segment_ids(offsets)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((num_sets, num_sets), np.int64)
    for start, end in pairwise(arrays.run_offsets(columns // _VALUE_BATCH_SIZE)):
        batch_columns = columns[start:end] - columns[start]
        membership = np.zeros((num_sets, batch_columns[-1] + 1), np.float32)
        membership[rows[start:end], batch_columns] = 1
        counts += (membership @ membership.T).astype(np.int64)
    return counts


def count_shared_hashes(
    values: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    sketch_size: int,
) -> np.ndarray:
    """For each sketch pair, count the hashes in the union's bottom-k sketch that occur in both."""
    lengths = np.diff(offsets)
    sketches = np.full((len(lengths), sketch_size), _SENTINEL_HASH)
    sketches[np.arange(sketch_size) < lengths[:, None]] = values[
        offsets[0] : offsets[-1]
    ]
    counts = np.zeros(len(left), np.int64)
    for start in range(0, len(left), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        merged = np.sort(np.hstack([sketches[left[batch]], sketches[right[batch]]]))
        is_duplicate = (merged[:, 1:] == merged[:, :-1]) & (
            merged[:, 1:] != _SENTINEL_HASH
        )
        in_union_sketch = np.cumsum(~is_duplicate, axis=1, dtype=np.int32) < sketch_size
        counts[batch] = (is_duplicate & in_union_sketch).sum(axis=1)
    return counts
