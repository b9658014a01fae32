"""Streaming, bounded-memory packing of tokenised documents into training sequences.

Each partition runs best-fit bin packing over a fixed number of open windows. A piece goes to the
window with the least free space that can hold it; if none can, the fullest is evicted. Only windows
still open at the end are shuffled, to be merged with those of neighbouring partitions.
"""

from __future__ import annotations

import json
import struct
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, count, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from tillflow.llm import arrays, cluster, frames
from tillflow.llm.chunks import TOKEN_ID, ChunkEncoder

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = (
    ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS)
    + ", token_ids binary, is_open boolean"
)
_PIECE_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())
    | {"token_ids": pa.binary(), "is_open": pa.bool_()}
)

# Sequence id layout, from high to low bits: partition id, a one-bit merged flag, counter.
_COUNTER_BITS = 32
_WINDOWS_PER_BATCH = 256
_FREE_SPACE_KEY = attrgetter("free")

# Byte-level vocabularies map space and non-printable Latin-1 bytes to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_PRINTABLE = dict(zip(_NON_PRINTABLE_BYTES, count(256)))


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of at most ``capacity`` tokens.

    ``separator`` is the token id appended to each document. A partition keeps ``open_windows``
    windows, and the open windows of ``merge_fan_in`` partitions are merged in one task. A window
    that would be emitted with more than ``max_padding`` tokens free is first filled by splitting a
    document; set it to ``capacity`` to split only documents that are too long for one sequence.
    """

    separator: int
    capacity: int = 2048
    open_windows: int = 128
    max_padding: int = 16
    merge_fan_in: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.open_windows, self.merge_fan_in) < 1
            or self.max_padding < 0
        ):
            raise ValueError(
                "sizes must be positive, and max_padding cannot be negative"
            )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class Window:
    """A sequence that is being filled."""

    free: int
    pieces: list[Piece] = field(default_factory=list)

    def take(self, piece: Piece) -> Piece:
        """Add as much of ``piece`` as fits, and return the remainder."""
        head, remainder = piece.split(self.free)
        # A view would keep its whole batch of ids in memory while the window is open.
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.free -= len(head.ids)
        return remainder


class BestFitPacker:
    """Best-fit bin packer that keeps one task's open windows sorted by ascending free space."""

    def __init__(self, settings: PackingConfig) -> None:
        self._settings = settings
        self.open: list[Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[Window]:
        """Pack ``pieces`` in order, yielding windows as they fill up or are evicted."""
        settings = self._settings
        for piece in pieces:
            while length := len(piece.ids):
                best_fit_index = bisect_left(self.open, length, key=_FREE_SPACE_KEY)
                if best_fit_index < len(self.open):
                    window = self.open.pop(best_fit_index)
                elif (
                    length >= settings.capacity
                    or len(self.open) < settings.open_windows
                ):
                    window = Window(settings.capacity)
                elif (window := self.open.pop(0)).free <= settings.max_padding:
                    yield window
                    continue
                piece = window.take(piece)
                if window.free:
                    insort(self.open, window, key=_FREE_SPACE_KEY)
                else:
                    yield window

    def close(self) -> Iterator[Window]:
        """Flush all open windows, filling excess padding with pieces from the emptiest."""
        while self.open:
            window = self.open.pop(0)
            while window.free > self._settings.max_padding and self.open:
                source_pieces = self.open[-1].pieces
                if len((remainder := window.take(source_pieces.pop())).ids):
                    source_pieces.append(remainder)
                elif not source_pieces:
                    self.open.pop()
            yield window


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingConfig
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per document piece.

    ``start`` and ``length`` locate the piece among the ``doc_tokens`` ids of ``doc_id``, and
    ``offset`` locates it within ``sequence_id``, whose pieces are contiguous. ``token_ids``
    holds its ids as little-endian uint32 values. All sequences but one per merge task
    have at most ``max_padding`` tokens free.

    Null or empty text encodes to just the separator, and special tokens are treated as plain text.
    Every row is packed, including duplicates and rows with a null id. Sequence assignment
    depends on row order, so it is checkpointed before use to keep it stable after executor
    loss. Only the driver needs the tokenizer's JSON file.
    """
    cluster.prepare_session(docs.sparkSession)
    get_encoder = cluster.cache_per_worker(
        docs.sparkSession, _build_encoder, Path(tokenizer_path).read_text("utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(settings)
        sequence_ids = count(2 * TaskContext.get().partitionId() << _COUNTER_BITS)
        pieces = _tokenize_batches(batches, get_encoder(), settings.separator)
        yield from _to_record_batches(packer.place(pieces), sequence_ids)
        yield from _to_record_batches(packer.open, sequence_ids, is_open=True)

    def merge_open_windows(open_pieces: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _merged(open_pieces, settings), _PIECE_ARROW_SCHEMA
        )

    texts = docs.select(frames.doc_id(), frames.text().alias("text"))
    packed = cluster.checkpoint_table(
        texts.mapInArrow(pack_partition, _PIECE_SCHEMA), "packed"
    )
    merge_group = expr(f"sequence_id div {2 * settings.merge_fan_in << _COUNTER_BITS}")
    merged = (
        packed.filter("is_open")
        .groupBy(merge_group)
        .applyInArrow(merge_open_windows, _PIECE_SCHEMA)
    )
    return packed.filter(~col("is_open")).union(merged).drop("is_open")


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encode: Callable, separator: int
) -> Iterator[Piece]:
    for batch in batches:
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], separator)
        bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
        for doc_id, (start, end) in zip(
            batch["doc_id"].to_pylist(), bounds, strict=True
        ):
            yield Piece(doc_id, end - start, 0, ids[start:end])


def _merged(open_pieces: pa.Table, settings: PackingConfig) -> Iterator[pa.RecordBatch]:
    """Repack the pieces of open windows, longest first (best-fit decreasing)."""
    sort_keys = [
        ("length", "descending"),
        ("sequence_id", "ascending"),
        ("offset", "ascending"),
    ]
    rows = (
        row
        for batch in open_pieces.sort_by(sort_keys).to_batches(1024)
        for row in batch.to_pylist()
    )
    pieces = (
        Piece(
            row["doc_id"],
            row["doc_tokens"],
            row["start"],
            np.frombuffer(row["token_ids"], TOKEN_ID),
        )
        for row in rows
    )
    min_id_prefix = int(np.min(open_pieces["sequence_id"])) >> _COUNTER_BITS
    sequence_ids = count(min_id_prefix + 1 << _COUNTER_BITS)
    packer = BestFitPacker(replace(settings, open_windows=len(open_pieces)))
    yield from _to_record_batches(packer.place(pieces), sequence_ids)
    yield from _to_record_batches(packer.close(), sequence_ids)


def _to_record_batches(
    windows: Iterable[Window], sequence_ids: Iterator[int], is_open: bool = False
) -> Iterator[pa.RecordBatch]:
    for window_batch in batched(windows, _WINDOWS_PER_BATCH):
        rows = []
        for window, sequence_id in zip(window_batch, sequence_ids):
            offset = 0
            for doc_id, doc_tokens, start, ids in window.pieces:
                numeric_values = (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                )
                rows.append((*numeric_values, ids.tobytes(), is_open))
                offset += len(ids)
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=_PIECE_ARROW_SCHEMA)


def _build_encoder(
    definition: str,
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Build a function that encodes texts into flat token ids and per-text offsets."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    if _uses_default_split_pattern(json.loads(definition)):
        return ChunkEncoder(partial(_encode_chunks, tokenizer))
    return partial(_encode_texts, tokenizer)


def _uses_default_split_pattern(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


def _encode_chunks(tokenizer: Tokenizer, chunks: list[str]) -> Iterator[bytes]:
    """Yield each chunk's packed token ids. Single words need no pre-tokenisation and skip it."""
    tokenize_word = tokenizer.model.tokenize
    for chunk in chunks:
        if chunk.removeprefix(" ").isalpha():
            byte_level_word = (
                chunk.encode().decode("latin-1").translate(_BYTE_TO_PRINTABLE)
            )
            ids = [token.id for token in tokenize_word(byte_level_word)]
        else:
            ids = tokenizer.encode(chunk, add_special_tokens=False).ids
        yield struct.pack(f"<{len(ids)}I", *ids)


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids_per_text = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    ids = pa.array(ids_per_text, pa.list_(pa.uint32()))
    return ids.values.to_numpy(), ids.offsets.to_numpy()
