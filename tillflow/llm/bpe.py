"""Linear-time byte-level BPE that uses backtracking to match the output of rank-based merging.

Two tokens are *compatible* if applying BPE to their concatenated bytes yields the same two tokens.
A token sequence is a valid encoding if and only if all adjacent pairs are compatible. The encoder
takes the longest match at each position, falls back to shorter tokens if it is incompatible with
the previous token, and backtracks if none is compatible. Dead-end positions are never retried.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillflow.llm import arrays, cluster, frames
from tillflow.llm.chunks import SPLIT_PATTERN, ChunkEncoder

_NO_RANK = 2**32
_PAIR_CACHE_SIZE = 340_000
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


class BytePairCodec:
    """BPE encoder and decoder. ``ranks`` must cover all 256 bytes; ranks are used as token ids."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        # The automaton requires strings, and Latin-1 maps each byte to one character.
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._shorter = {
            token: self._longest_prefix(token[:-1]) for token in self._ranks
        }
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (token, len(token) - 1))
        self._automaton.make_automaton()
        self._pairs: dict[tuple[str, str], bool] = {}
        # Other regex engines use different Unicode versions and classify letters differently.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._encode_texts = ChunkEncoder(self._encode_chunks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        decode_table = [
            tokens_by_rank.get(rank, _REPLACEMENT_BYTES)
            for rank in range(max(tokens_by_rank) + 2)
        ]
        self._bytes_by_id = pa.array(decode_table, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids, offsets = self._encode_texts(texts)
        return arrays.to_list_array(ids.view(np.int32), offsets)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        unknown_id = len(self._bytes_by_id) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._bytes_by_id.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, byte_offsets = arrays.byte_view(tokens)
        row_offsets = arrays.lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        return arrays.to_binary_array(data, byte_offsets[row_offsets]).cast(pa.binary())

    def encode_piece(self, content: bytes) -> list[int]:
        """Encode one split-pattern match. A match found in the vocabulary yields a single id."""
        piece = content.decode("latin-1")
        ranks = self._ranks
        pair_cache = self._pairs
        if piece in ranks:
            return [ranks[piece]]
        size = len(piece)
        longest_match = [""] * (size + 1)
        for end, (token, end_offset) in self._automaton.iter(piece):
            longest_match[end - end_offset] = token
        is_viable = [True] * (size + 1)
        tokens, position, token = [""], 0, longest_match[0]
        while position < size:
            end = position + len(token)
            if not token:
                is_viable[position] = False
                position -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
                continue
            is_valid = is_viable[end] and pair_cache.get((tokens[-1], token))
            if is_valid or is_valid is None and self._compatible(tokens[-1], token):
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = self._shorter[token]
        return [ranks[token] for token in tokens[1:]]

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        for chunk in chunks:
            ids = []
            for piece, _ in self._split(chunk):
                ids += self.encode_piece(piece.encode())
            yield struct.pack(f"<{len(ids)}I", *ids)

    def _longest_prefix(self, text: str) -> str:
        while text and text not in self._ranks:
            text = text[:-1]
        return text

    def _compatible(self, left: str, right: str) -> bool:
        """Check whether ``right`` can follow ``left`` (possibly empty) and cache the result."""
        if len(self._pairs) >= _PAIR_CACHE_SIZE:
            self._pairs.clear()
        is_compatible = self._merged(left + right) == (
            [left, right] if left else [right]
        )
        self._pairs[left, right] = is_compatible
        return is_compatible

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges by rank, leftmost first. Quadratic, but only run on token pairs."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, _NO_RANK)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == _NO_RANK:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ranks file containing one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, filter(None, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``token_ids`` column by tokenizing each text with the ranks file at ``ranks_path``.

    Null or empty text yields an empty list, and special tokens are treated as plain text. Rows are
    encoded independently, without a shuffle. Only the driver needs access to the file.
    """
    encode_udf = _make_codec_udf(docs, ranks_path, BytePairCodec.encode, "array<int>")
    return docs.withColumn("token_ids", encode_udf(frames.text()))


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a binary ``decoded`` column by decoding ``token_ids``.

    Null lists decode to empty bytes; null or unknown ids decode to the replacement character.
    """
    decode_udf = _make_codec_udf(df, ranks_path, BytePairCodec.decode, "binary")
    return df.withColumn("decoded", decode_udf(col("token_ids")))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python workers."""

    def encode_and_decode(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
        token_ids = codec.encode(texts)
        return arrays.to_struct_array(
            token_ids=token_ids, decoded=codec.decode(token_ids)
        )

    round_trip_udf = _make_codec_udf(
        docs, ranks_path, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return frames.with_struct_fields(docs, round_trip_udf(frames.text()))


def _make_codec_udf(
    df: DataFrame,
    ranks_path: str,
    codec_fn: Callable[[BytePairCodec, pa.Array], pa.Array],
    return_type: str,
) -> Callable[[Column], Column]:
    cluster.prepare_session(df.sparkSession)
    get_codec = cluster.cache_per_worker(
        df.sparkSession, _build_codec, Path(ranks_path).read_bytes()
    )
    return frames.batch_udf(lambda column: codec_fn(get_codec(), column), return_type)


def _build_codec(content: bytes) -> BytePairCodec:
    return BytePairCodec(parse_ranks(content))
