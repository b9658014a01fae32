"""Batch tokenization that encodes each distinct word only once.

Byte-level tokenizers pre-tokenize text with ``SPLIT_PATTERN`` and never merge across those splits.
Some split points can be detected from two adjacent bytes. Texts are split there into *chunks*,
mostly single words, whose token ids are independent of context and can be cached.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from tillflow.llm import arrays, words

# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID = np.dtype("<u4")

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_MAX_CACHED_CHUNK_BYTES = 48


def _build_split_table() -> np.ndarray:
    """Build a lookup table of guaranteed splits between (1) or before (2) each pair of bytes."""
    byte = np.arange(256)
    is_letter = words.byte_lookup_table(string.ascii_letters)
    split_between = np.outer(is_letter, ~is_letter & (byte < 0x80))
    split_before = np.outer(
        byte == ord(" "), (byte > ord(" ")) & ~np.isin(byte, _WHITESPACE_LEAD_BYTES)
    )
    return (split_between + 2 * split_before).astype(np.uint8).ravel()


_SPLIT_TABLE = _build_split_table()


def chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the chunk boundaries for the texts delimited by ``offsets``."""
    splits = _SPLIT_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = splits == 1
    is_boundary[: len(splits)] |= splits == 2
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Caching text encoder. ``encode`` converts chunks to packed ``TOKEN_ID`` bytes.

    Up to ``capacity`` short chunks are cached across batches.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], capacity: int = 340_000
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        data, offsets = arrays.byte_view(texts)
        boundaries = chunk_offsets(data, offsets)
        chunks = arrays.to_binary_array(data, boundaries).dictionary_encode()
        encodings = self._encoded(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = arrays.number_view(encodings.take(chunks.indices), TOKEN_ID)
        return ids, id_offsets[boundaries.searchsorted(offsets)]

    def _encoded(self, chunks: list[bytes]) -> pa.Array:
        encodings = list(map(self._known.get, chunks))
        misses = [index for index, ids in enumerate(encodings) if ids is None]
        for index, ids in zip(
            misses, self._encode([chunks[i].decode() for i in misses]), strict=True
        ):
            encodings[index] = ids
            if len(chunks[index]) <= _MAX_CACHED_CHUNK_BYTES:
                if len(self._known) >= self._capacity:
                    self._forget_newest()
                self._known[chunks[index]] = ids
        return pa.array(encodings, pa.large_binary())

    def _forget_newest(self) -> None:
        """Evict the newest cache entries, since frequent words tend to be cached first."""
        for _ in range(1 + self._capacity // 8):
            self._known.popitem()
