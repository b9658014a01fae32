import random
import time
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXT_STRATEGY,
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    create_docs_from_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, get_physical_plan
from tillflow.llm import bpe
from tillflow.llm.chunks import SPLIT_PATTERN, ChunkEncoder
from tillflow.llm.queries import vocabulary_file

VOCABULARIES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def build_codec_and_reference(ranks):
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.BytePairCodec(ranks), reference


@cache
def loaded(name):
    return build_codec_and_reference(
        bpe.parse_ranks(Path(vocabulary_file(name)).read_bytes())
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
@settings(deadline=None, max_examples=300)
def test_encoding_matches_tiktoken_and_round_trips(name, texts):
    codec, reference = loaded(name)
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_tiktoken():
    codec, reference = loaded(VOCABULARIES[0])
    texts = [
        f"{chr(code_point)}'s"
        for code_point in [*range(0xD800), *range(0xE000, 0x34000)]
    ]
    actual = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, token_ids in zip(texts, actual)
        if token_ids != reference.encode_ordinary(text)
    ] == []


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", min_size=1, max_size=60),
)
@settings(deadline=None, max_examples=200)
def test_matches_tiktoken_with_arbitrary_ranks_and_unreachable_tokens(tokens, text):
    ranks = {bytes([byte]): byte for byte in range(256)}
    codec, reference = build_codec_and_reference(
        ranks | {t.encode(): rank for rank, t in enumerate(tokens, 256)}
    )
    assert codec.encode_piece(text.encode()) == reference.encode_ordinary(text)


def test_encodes_very_long_word_in_linear_time():
    codec, reference = loaded(VOCABULARIES[0])
    word = generate_text(random.Random(1), 100_000).replace(" ", "")
    start_time = time.process_time()
    token_ids = codec.encode_piece(word.encode())
    assert time.process_time() - start_time < 20
    assert reference.decode(token_ids) == word
    assert token_ids[:1000] == reference.encode_ordinary(word[:5000])[:1000]


def test_full_chunk_cache_does_not_affect_output():
    length_encoder = ChunkEncoder(
        lambda chunks: [len(c).to_bytes(4, "little") for c in chunks], capacity=2
    )
    for _ in range(2):
        token_ids, offsets = length_encoder(pa.array(["a bb ccc, a", "", "dddd bb"]))
        assert (token_ids.tolist(), offsets.tolist()) == (
            [1, 3, 4, 1, 2, 4, 3],
            [0, 5, 5, 7],
        )


def test_edge_case_rows_round_trip_without_shuffle(spark):
    path, (_, reference) = vocabulary_file(VOCABULARIES[0]), loaded(VOCABULARIES[0])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, generate_text(random.Random(2), 200_000)),
    ]
    docs = with_extra_columns(
        create_docs_from_rows(spark, rows), "token_ids", "decoded", "_record"
    )
    for result in (
        bpe.decode(bpe.encode(docs, path), path),
        bpe.round_trip(docs, path),
    ):
        assert get_physical_plan(result).count("Exchange") == get_physical_plan(
            docs
        ).count("Exchange")
        actual = result.collect()
        assert len(actual) == len(rows)
        for row in actual:
            assert row.token_ids == reference.encode_ordinary(row.text or "")
            assert (row.decoded.decode(), row["_record"]) == (row.text or "", "_record")
    assert bpe.round_trip(create_docs_from_texts(spark, []), path).collect() == []


def test_unknown_ids_decode_to_replacement_character(spark):
    df = create_df(
        spark, [(None,), ([64, None, -1, 10**6],)], "token_ids array<int>"
    ).coalesce(1)
    actual = bpe.decode(df, vocabulary_file(VOCABULARIES[0])).collect()
    assert [row.decoded.decode() for row in actual] == [
        "",
        "a" + "\N{REPLACEMENT CHARACTER}" * 3,
    ]
