"""Maximal-scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def find_maximal_segments(
    sums_before: Sequence[float], sums_after: Sequence[float]
) -> list[tuple[int, int]]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``sums_before`` and ``sums_after`` are the cumulative sums before and after each positive score.
    Segments are returned as inclusive index pairs into them. Ties prefer the shorter segment.
    """
    starts: list[int] = []
    ends: list[int] = []
    # For each segment, the index of the nearest earlier one with a lower starting cumulative sum.
    predecessors: list[int] = []
    for end in range(len(sums_before)):
        start, prev = end, len(starts) - 1
        while prev >= 0:
            if sums_before[starts[prev]] >= sums_before[start]:
                prev = predecessors[prev]
            elif sums_after[ends[prev]] < sums_after[end]:
                start = starts[prev]
                merge_from = prev
                prev = predecessors[prev]
                del starts[merge_from:], ends[merge_from:], predecessors[merge_from:]
            else:
                break
        starts.append(start)
        ends.append(end)
        predecessors.append(prev)
    return list(zip(starts, ends, strict=True))


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores (Karlin and Altschul, 1990).

    A sequence of ``n`` items is expected to have ``n * exp(log_density - decay * s)`` segments
    that score ``s`` or more, so its maximum score follows a Gumbel distribution.
    """

    decay: float
    log_density: float

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-values of ``scores`` for sequences of the given ``lengths``."""
        log_expected = np.log(lengths) + self.log_density - self.decay * scores
        # Clamp to avoid underflow in exp. Below this bound, the p-value equals the expected count.
        clamped = np.maximum(log_expected, -30)
        return clamped - log_expected - np.log(-np.expm1(-np.exp(clamped)))


def fit_isotonic_regression(
    values: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of ``labels`` on ``values`` and return its (x, y) breakpoints."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    blocks: list[tuple[float, float, int, float]] = []
    for high, count, positives in zip(
        unique_values, np.bincount(inverse), np.bincount(inverse, labels)
    ):
        low = high
        while blocks and blocks[-1][3] * count >= positives * blocks[-1][2]:
            low, _, prev_count, prev_positives = blocks.pop()
            count = count + prev_count
            positives = positives + prev_positives
        blocks.append((low, high, count, positives))
    lows, highs, counts, positive_counts = np.transpose(blocks)
    return np.column_stack([lows, highs]).ravel(), np.repeat(
        positive_counts / counts, 2
    )
