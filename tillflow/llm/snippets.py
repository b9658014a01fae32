"""Split texts into snippets so that identical byte windows are partitioned to the same shard.

A window's *anchor* is its minimizer: the smallest hash among its half-width substrings. It depends
only on the window's bytes, so identical windows have the same anchor regardless of position.
Adjacent windows usually share an anchor, so each such run is shuffled as one *snippet* instead of
as individual windows. Every window belongs to exactly one snippet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tillflow.llm import arrays, suffix_sort

HEADER_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<u4"),
        ("start", "<u4"),
        ("length", "<u4"),
        ("anchor", "<u4"),
    ]
)

_WINDOWS_PER_CACHE_BLOCK = 2**15
_WINDOW_BATCH_SIZE = 5 * 2**20
_SNIPPET_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class Snippets:
    """A batch of snippets, each with its source location (``HEADER_DTYPE``) and its bytes."""

    heads: np.ndarray
    texts: pa.Array

    def __len__(self) -> int:
        return len(self.heads)

    def take(self, rows: np.ndarray) -> Snippets:
        return Snippets(self.heads.take(rows), self.texts.take(rows))

    def is_later_copy(self) -> np.ndarray:
        """Return a mask of snippets that have an exact duplicate with a smaller ``doc_id``."""
        codes = self.texts.dictionary_encode().indices.to_numpy()
        doc_ids = np.ascontiguousarray(self.heads["doc_id"])
        min_doc_ids = np.full(len(self), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        return doc_ids > min_doc_ids[codes]

    def as_windows(self, width: int) -> tuple[Snippets, np.ndarray]:
        """Explode into one snippet per window, using the full window's hash as its anchor."""
        data, offsets = arrays.byte_view(self.texts)
        counts = np.diff(offsets) - width + 1
        starts = arrays.concat_ranges(offsets[:-1], counts)
        headers = np.repeat(self.heads, counts)
        headers["start"] = arrays.concat_ranges(self.heads["start"], counts)
        headers["length"] = width
        headers["anchor"] = anchors = _substring_hashes(data, width)[starts]
        return (
            Snippets(headers, _gather_slices(data, starts, headers["length"])),
            anchors,
        )


def concat_snippets(batches: Iterable[Snippets]) -> Snippets:
    """Concatenate snippet batches. Requires at least one batch."""
    headers, texts = zip(
        *((batch.heads, batch.texts) for batch in batches), strict=True
    )
    return Snippets(np.concatenate(headers), pa.concat_arrays(texts))


def extract_snippets(
    docs: pa.RecordBatch, width: int, pass_index: int = 0, num_passes: int = 1
) -> Iterator[tuple[Snippets, np.ndarray]]:
    """Yield (snippets, anchors) batches for one of ``num_passes``, partitioned by anchor hash."""
    data, offsets = arrays.byte_view(docs["content"])
    for batch_start in range(0, len(data) - width + 1, _WINDOW_BATCH_SIZE):
        batch = data[batch_start : batch_start + _WINDOW_BATCH_SIZE + width - 1]
        bounds, anchors = _find_anchor_runs(batch, offsets - batch_start, width)
        selected = np.flatnonzero(
            arrays.mix_hashes(anchors) % np.uint64(num_passes) == pass_index
        )
        starts = bounds[selected] + batch_start
        ends = bounds[selected + 1] + batch_start + width - 1
        rows = offsets.searchsorted(starts, "right") - 1
        in_bounds = ends <= offsets[rows + 1]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        rows = rows[in_bounds]
        anchors = anchors[selected[in_bounds]]
        headers = np.empty(len(rows), HEADER_DTYPE)
        headers["doc_id"] = docs["doc_id"].to_numpy()[rows]
        headers["version"] = docs["version"].to_numpy()[rows]
        headers["start"] = starts - offsets[rows]
        headers["length"] = ends - starts
        headers["anchor"] = anchors
        yield Snippets(headers, _gather_slices(data, starts, ends - starts)), anchors


def pack_snippets(snippets: Snippets, shards: np.ndarray) -> pa.RecordBatch:
    """Serialize to one compressed row per shard, far cheaper to shuffle than a row per snippet."""
    order = np.argsort(shards, kind="stable")
    snippets = snippets.take(order)
    shards = shards[order]
    data, offsets = arrays.byte_view(snippets.texts)
    byte_planes = snippets.heads.view(np.uint8).reshape(-1, HEADER_DTYPE.itemsize).T
    bounds = arrays.run_offsets(shards)
    compress = zstandard.ZstdCompressor(level=1).compress
    headers = [
        compress(byte_planes[:, start:end].tobytes()) for start, end in pairwise(bounds)
    ]
    texts = [compress(data[start:end]) for start, end in pairwise(offsets[bounds])]
    columns = [
        shards[bounds[:-1]],
        pa.array(headers, pa.binary()),
        pa.array(texts, pa.binary()),
    ]
    return pa.record_batch(columns, ["shard", "heads", "texts"])


def unpacked(rows: pa.RecordBatch) -> Snippets:
    """Deserialize the rows produced by ``pack_snippets``."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(headers), np.uint8).reshape(HEADER_DTYPE.itemsize, -1)
        for headers in rows["heads"].to_pylist()
    ]
    headers = np.frombuffer(np.hstack(byte_planes).T.tobytes(), HEADER_DTYPE)
    data = np.frombuffer(b"".join(map(decompress, rows["texts"].to_pylist())), np.uint8)
    return Snippets(
        headers,
        arrays.to_binary_array(data, arrays.lengths_to_offsets(headers["length"])),
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window run offsets and anchors. Windows that cross texts form separate runs."""
    num_windows = len(data) - width + 1
    is_run_start = np.zeros(num_windows, bool)
    boundaries = np.concatenate([offsets, offsets - width + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < num_windows)]] = True
    anchors = []
    for start in range(0, num_windows, _WINDOWS_PER_CACHE_BLOCK):
        block_anchors = _window_anchors(
            data[start : start + _WINDOWS_PER_CACHE_BLOCK + width - 1], width
        )
        block_mask = is_run_start[start : start + _WINDOWS_PER_CACHE_BLOCK]
        block_mask |= arrays.run_starts(block_anchors)
        anchors.append(block_anchors[np.flatnonzero(block_mask)])
    return np.append(np.flatnonzero(is_run_start), num_windows), arrays.mix_hashes(
        np.concatenate(anchors)
    )


def _window_anchors(data: np.ndarray, width: int) -> np.ndarray:
    length = max(1, (width - 1) // 2)
    min_hashes = _substring_hashes(data, length)
    covered = 1
    while step := min(covered, width - length + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    keys = suffix_sort.encode_grams(data, length)
    count = max(len(data) - length + 1, 0)
    hashes = np.zeros(count, np.uint64)
    for offset in suffix_sort.gram_offsets(length):
        hashes ^= keys[offset : offset + count]
        hashes = arrays.mix_hashes(hashes)
    return hashes


def _gather_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    offsets = arrays.lengths_to_offsets(lengths)
    buffer = np.empty(offsets[-1], np.uint8)
    for batch_start in range(0, len(starts), _SNIPPET_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SNIPPET_BATCH_SIZE)
        indices = arrays.concat_ranges(starts[batch], lengths[batch])
        buffer[offsets[batch_start] : offsets[batch_start] + len(indices)] = data.take(
            indices
        )
    return arrays.to_binary_array(buffer, offsets)
