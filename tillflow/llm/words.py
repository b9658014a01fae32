"""Vectorized word tokenization for batches of text, with no per-word Python loop."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillflow.llm import arrays


def byte_lookup_table(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


WHITESPACE = byte_lookup_table(" \t\n\v\f\r")
_WORD_BYTES = byte_lookup_table(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)

# UTF-8 prefixes and byte lengths of Latin-1 symbols, general symbols, CJK punctuation and emoji.
_SYMBOL_BLOCKS = ((b"\xc2", 2), (b"\xe2", 3), (b"\xe3\x80", 3), (b"\xf0\x9f", 4))


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Word ``i`` is ``vocabulary[codes[i]]`` and spans bytes ``starts[i]:ends[i]`` of the batch.
    Text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of letters and digits in any script. ``data`` must be valid UTF-8."""
    mask = _WORD_BYTES[data]
    lead_positions = np.flatnonzero(data >= 0xC2)
    for prefix, length in _SYMBOL_BLOCKS:
        symbol_starts = lead_positions
        for offset, byte in enumerate(prefix):
            symbol_starts = symbol_starts[data[symbol_starts + offset] == byte]
        mask[symbol_starts[:, None] + np.arange(length)] = False
    return mask


def split(
    data: np.ndarray,
    offsets: np.ndarray,
    word_mask: np.ndarray,
    standalone_mask: np.ndarray | None = None,
) -> Words:
    """Tokenize each text into runs of ``word_mask`` bytes and single ``standalone_mask`` bytes."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    token_mask = word_mask if standalone_mask is None else word_mask | standalone_mask
    starts = np.flatnonzero(token_mask & ~continues_word[:-1])
    ends = np.flatnonzero(token_mask & ~continues_word[1:]) + 1
    tokens_and_gaps = arrays.to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = tokens_and_gaps.take(
        np.arange(0, len(tokens_and_gaps), 2)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_string())
    return Words(
        vocabulary,
        encoded.indices.to_numpy(),
        starts,
        ends,
        starts.searchsorted(offsets),
    )


def to_code_point_offsets(
    data: np.ndarray, origins: np.ndarray, *positions: np.ndarray
) -> list[np.ndarray]:
    """Convert byte ``positions`` in ``data`` to code point offsets relative to ``origins``."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    base_offsets = origins - continuations.searchsorted(origins)
    return [
        (pos - continuations.searchsorted(pos) - base_offsets).astype(np.int32)
        for pos in positions
    ]
