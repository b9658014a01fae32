"""Token features for the secret tagger: word shape, context words and file type."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillflow.llm import arrays, words
from tillflow.llm.words import Words

_HASH_BUCKETS = 2**20
_SHAPE_OFFSETS = range(-2, 3)
_WORD_OFFSETS = range(-4, 2)
_CONTEXT_RADIUS = 4

# A feature's weight index is the hash of its value plus its feature id, which is below 16.
TABLE_SIZE = _HASH_BUCKETS + 16

_PUNCTUATION = words.byte_lookup_table(string.punctuation)
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_NOT_HEX = 8
_FOREIGN = 16
_CHAR_CLASSES = (
    words.byte_lookup_table(string.ascii_lowercase) * _LOWER
    + words.byte_lookup_table(string.ascii_uppercase) * _UPPER
    + words.byte_lookup_table(string.digits) * _DIGIT
    + ~words.byte_lookup_table(string.hexdigits) * _NOT_HEX
    + (np.arange(256) >= 0x80) * _FOREIGN
).astype(np.uint8)

_LENGTH_BINS = (2, 4, 8, 12, 16, 24)
_TRANSITION_BINS = (1, 2, 4, 8)


@dataclass(frozen=True)
class Tokens:
    """A batch of texts tokenised into alphanumeric runs and single ASCII punctuation marks."""

    data: np.ndarray
    byte_offsets: np.ndarray
    words: Words
    shapes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        data, offsets = arrays.byte_view(texts)
        tokens = words.split(
            data, offsets, words.alphanumeric_mask(data), _PUNCTUATION[data]
        )
        return cls(data, offsets, tokens, _word_shapes(tokens.vocabulary)[tokens.codes])

    def has_digit(self) -> np.ndarray:
        return self.shapes & _DIGIT > 0

    def file_kinds(self) -> np.ndarray:
        """Classify each text by token count and its share of code syntax and tokens with digits."""
        offsets = self.words.offsets
        token_counts = np.diff(offsets)
        is_syntax = words.byte_lookup_table("={};")[self.data[self.words.starts]]
        syntax_ratio, digit_ratio = (
            np.diff(np.flatnonzero(mask).searchsorted(offsets)) / token_counts.clip(1)
            for mask in (is_syntax, self.has_digit())
        )
        syntax_bins = np.digitize(syntax_ratio, (0.005, 0.05))
        digit_bins = np.digitize(digit_ratio, (0.02, 0.2))
        return np.ravel_multi_index(
            [syntax_bins, digit_bins, token_counts > 100], (3, 3, 2)
        )

    def features(self, file_kinds: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per feature, holding each token's index into the weight table."""
        tokens = self.words
        row_ids = arrays.offsets_to_segment_ids(tokens.offsets)
        is_first = arrays.run_starts(row_ids)
        is_adjacent = (tokens.starts == np.roll(tokens.ends, 1)) & ~is_first
        shape_hashes = _hash_features(self.shapes * 2 + is_adjacent)
        lowercase_vocab = (
            pc.ascii_lower(tokens.vocabulary).view(pa.large_binary()).to_numpy(False)
        )
        word_hashes = _hash_features(
            np.fromiter(map(xxhash.xxh3_64_intdigest, lowercase_vocab), np.uint64)
        )[tokens.codes]
        # Zero-pad between texts so that context windows never cross a text boundary.
        positions = np.arange(len(row_ids)) + _CONTEXT_RADIUS * (row_ids + 1)
        for hashes, context_offsets in (
            (shape_hashes, _SHAPE_OFFSETS),
            (word_hashes, _WORD_OFFSETS),
        ):
            padded = np.zeros(
                len(row_ids) + _CONTEXT_RADIUS * len(tokens.offsets), np.int32
            )
            padded[positions] = hashes
            for feature_id, offset in enumerate(
                context_offsets, 0 if hashes is shape_hashes else len(_SHAPE_OFFSETS)
            ):
                yield padded.take(positions + offset) + feature_id
        is_word = self.shapes & (_LOWER | _UPPER | _DIGIT | _FOREIGN) > 0
        last_word_indices = np.maximum.accumulate(
            np.arange(len(row_ids)) * (is_word | is_first)
        )
        yield np.roll(word_hashes[last_word_indices], 1) * ~is_first + 14
        yield _hash_features(self.shapes + (file_kinds[row_ids] + 1 << 16)) + 15


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Bit-pack each word's character classes, length bin and case/digit transition count bin."""
    data, offsets = arrays.byte_view(vocabulary)
    char_classes = _CHAR_CLASSES[data]
    transitions = np.cumsum(arrays.run_starts(char_classes & (_UPPER | _DIGIT)))
    transitions = np.digitize(
        transitions[offsets[1:] - 1] - transitions[offsets[:-1]], _TRANSITION_BINS
    )
    length_bins = np.digitize(np.diff(offsets), _LENGTH_BINS)
    class_flags = np.bitwise_or.reduceat(char_classes, offsets[:-1])
    return (class_flags | length_bins << 5 | transitions << 8).astype(np.int32)


def _hash_features(values: np.ndarray) -> np.ndarray:
    return (
        arrays.mix_hashes(values.astype(np.uint64)) & np.uint64(_HASH_BUCKETS - 1)
    ).astype(np.int32)
