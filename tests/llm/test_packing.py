import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    create_docs_from_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import assert_rows_equal
from tillflow.llm import packing
from tillflow.llm.packing import BestFitPacker, PackingConfig, Piece, pack_documents
from tillflow.llm.queries import vocabulary_file

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


@cache
def library(name):
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def make_pieces(lengths):
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def assert_packed(pieces, texts_by_id, name=BYTE_LEVEL_TOKENIZER, capacity=2048):
    """Assert each token is packed exactly once with no gaps; return the sorted sequence lengths."""
    tokens_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, 4 * piece.length) == (
            len(tokens_by_doc[piece.doc_id]),
            len(piece.token_ids),
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*library(name)(text), 1] for doc_id, text in texts_by_id.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sorted(sequence_lengths.values())


def test_selects_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(
        PackingConfig(1, capacity=10, open_windows=2, max_padding=10)
    )
    emitted = [*packer.place(make_pieces([5, 7, 2, 6, 4, 23])), *packer.close()]
    lengths = [[len(piece.ids) for piece in window.pieces] for window in emitted]
    assert lengths == [[7, 2], [6, 4], [10], [10], [5, 3]]


@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 32))
def test_respects_window_and_padding_limits_without_losing_tokens(
    lengths, max_open_windows, max_padding
):
    packer, emitted = (
        BestFitPacker(PackingConfig(1, 32, max_open_windows, max_padding)),
        [],
    )
    for piece in make_pieces(lengths):
        emitted += packer.place([piece])
        assert len(packer.open) <= max_open_windows
    emitted += packer.close()
    sizes = [sum(len(piece.ids) for piece in window.pieces) for window in emitted]
    assert all(0 < size <= 32 for size in sizes)
    assert all(32 - size <= max_padding for size in sizes[:-1])
    packed_tokens = [
        (p.doc_id, p.start + n, i)
        for w in emitted
        for p in w.pieces
        for n, i in enumerate(p.ids)
    ]
    assert sorted(packed_tokens) == [
        (doc_id, i, i) for doc_id, length in enumerate(lengths) for i in range(length)
    ]


@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
@settings(deadline=None, max_examples=200)
def test_cached_chunk_encoding_matches_reference_tokenizer(texts):
    encode = packing._build_encoder(
        Path(vocabulary_file(BYTE_LEVEL_TOKENIZER)).read_text("utf-8")
    )
    token_ids, offsets = encode(pa.array(texts, pa.string()))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == list(map(library(BYTE_LEVEL_TOKENIZER), texts))


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_packs_all_tokens_with_bounded_padding(spark, name):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(120)) for _ in range(300)),
    ]
    config = PackingConfig(
        1, capacity=256, open_windows=8, max_padding=4, merge_fan_in=2
    )
    pieces = pack_documents(
        create_docs_from_texts(spark, texts), vocabulary_file(name), config
    ).collect()
    lengths = assert_packed(pieces, dict(enumerate(texts)), name, 256)
    assert lengths[2] >= 252


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_table(spark):
    docs = with_extra_columns(
        create_docs_from_rows(spark, [(1, "a"), (1, "a"), (None, None)]),
        "start",
        "is_open",
    )
    pieces_df = pack_documents(
        docs, vocabulary_file(BYTE_LEVEL_TOKENIZER), PackingConfig(1)
    )
    assert_rows_equal(
        pieces_df.select("doc_id", "length", "offset"),
        [(1, 2, 0), (1, 2, 2), (None, 1, 4)],
    )
    assert pack_documents(
        create_docs_from_texts(spark, []),
        vocabulary_file(BYTE_LEVEL_TOKENIZER),
        PackingConfig(1),
    ).isEmpty()
