import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    apply_random_edits,
    create_docs_from_rows,
    generate_text,
    with_extra_columns,
)
from tests.support import to_multiset
from tillflow.llm import repeats, snippets, suffix_sort
from tillflow.llm.repeats import remove_repeats

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=300).map(bytes)


def brute_force_repeated_spans(rows, width):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for start in range(len(content) - width + 1):
            first_doc_by_window.setdefault(content[start : start + width], doc_id)
    for doc_id, content in contents:
        repeat_mask = bytearray(len(content))
        for start in range(len(content) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[content[start : start + width]] < doc_id
            ):
                repeat_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_repeated in zip(content, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(spark, rows, width=50, **kwargs):
    result = remove_repeats(
        create_docs_from_rows(spark, rows), width, **kwargs
    ).collect()
    actual = [
        (r.doc_id, tuple(map(tuple, r.repeated_spans)), bytes(r.kept_bytes))
        for r in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force_repeated_spans(rows, width))


@given(SMALL_ALPHABET_BYTES, st.integers(1, 4), st.integers(1, 60))
@settings(deadline=None)
def test_suffix_array_is_sorted_to_requested_depth(pattern, num_repeats, depth):
    content = pattern * num_repeats
    suffix_array = suffix_sort.build_suffix_array(
        np.frombuffer(content, np.uint8), depth
    )
    prefixes = [
        content[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(content)))
    assert prefixes == sorted(prefixes)


def test_pointer_reuse_across_blocks_preserves_sort_order():
    rng = random.Random(1)
    base_text = generate_text(rng, 300)
    content = " ".join(
        apply_random_edits(rng, base_text, 9) for _ in range(60)
    ).encode()
    suffix_array = suffix_sort.build_suffix_array(np.frombuffer(content, np.uint8), 50)
    prefixes = [content[start : start + 50] for start in suffix_array]
    assert prefixes == sorted(prefixes)


@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5), st.integers(1, 50))
@settings(deadline=None)
def test_each_window_maps_to_exactly_one_snippet_and_anchor(contents, width):
    doc_ids = list(range(len(contents)))
    batch = pa.record_batch(
        {"doc_id": doc_ids, "version": doc_ids, "content": contents}
    )
    positions, anchor_by_window = [], {}
    for pass_index in range(2):
        for snippet_batch, anchors in snippets.extract_snippets(
            batch, width, pass_index, 2
        ):
            for header, text, anchor in zip(
                snippet_batch.heads, snippet_batch.texts.to_pylist(), anchors
            ):
                assert (
                    text
                    == contents[header["doc_id"]][header["start"] :][: header["length"]]
                )
                for offset in range(len(text) - width + 1):
                    positions.append((header["doc_id"], header["start"] + offset))
                    assert (
                        anchor_by_window.setdefault(
                            text[offset : offset + width], anchor
                        )
                        == anchor
                    )
    assert sorted(positions) == [
        (i, s) for i in doc_ids for s in range(len(contents[i]) - width + 1)
    ]


def test_removes_50_byte_repeats_and_keeps_49_byte_repeats(spark):
    shared = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    texts = [
        f"<{shared}>{shared}",
        f"({shared})",
        f"[{shared[:49]}]",
        shared[:25],
        shared[25:],
    ]
    rows = (
        remove_repeats(create_docs_from_texts(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.kept_bytes.decode() for row in rows] == [texts[0], "()", *texts[2:]]
    assert [tuple(span) for span in rows[1].repeated_spans] == [(1, 51)]


@pytest.mark.parametrize(
    "layout", [{}, {"width": 7, "waves": 1}, {"shard_bytes": 30_000, "waves": 1}]
)
def test_matches_brute_force_on_edge_case_rows(spark, layout):
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    passage = generate_text(rng, 40)
    texts = [apply_random_edits(rng, base_text, rng.randrange(12)) for _ in range(60)]
    texts += [
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 9)}"
        for _ in range(140)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 400,
        "ba" * 90,
        "é" * 60,
        "ééè" + "é" * 30,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    rows += [
        rows[0],
        rows[70],
        (70, base_text),
        (None, base_text),
        (None, None),
        (2**62, passage),
    ]
    assert_matches_brute_force(spark, rows, **layout)


def test_text_longer_than_batch_is_not_truncated(spark):
    long_text = (
        np.random.default_rng(3)
        .integers(97, 123, 6_000_000, np.uint8)
        .tobytes()
        .decode()
    )
    boundary = 5 * 2**20 - 160
    excerpts = [long_text[boundary : boundary + 200], long_text[-60:]]
    result = remove_repeats(
        create_docs_from_texts(spark, [*excerpts, long_text]).coalesce(1), waves=1
    )
    spans = result.filter("doc_id = 2").first().repeated_spans
    assert list(map(tuple, spans)) == [
        (boundary, boundary + 200),
        (len(long_text) - 60, len(long_text)),
    ]


def test_common_phrase_in_distinct_contexts_does_not_skew_shards(spark):
    rng = random.Random(4)
    texts = [
        f"{rng.getrandbits(32):08x}|a phrase that all of them share, and more|{n:08}"
        for n in range(4000)
    ]
    docs = create_docs_from_texts(spark, texts).selectExpr(
        "doc_id", "0L version", "binary(text) content"
    )
    hot_slots = spark.sparkContext.broadcast(
        repeats._find_hot_anchor_slots(docs, 50, 20_000)
    )
    batches = (
        repeats._shard_snippets(docs, 50, 0, 1, 16, hot_slots).toArrow().to_batches(1)
    )
    shard_sizes = np.zeros(16)
    for batch in batches:
        shard_sizes[batch["shard"][0].as_py()] += len(snippets.unpacked(batch))
    assert shard_sizes.max() < 2 * shard_sizes.mean()


def test_handles_empty_table_and_column_collisions(spark):
    assert remove_repeats(create_docs_from_texts(spark, []), waves=1).collect() == []
    docs = with_extra_columns(
        create_docs_from_texts(spark, ["x" * 60] * 2),
        "kept_bytes",
        "_key",
        "_spans",
        "content",
    )
    rows = remove_repeats(docs, waves=1).orderBy("doc_id").collect()
    assert [len(row.kept_bytes) for row in rows] == [60, 0]
    assert {(r["_key"], r["_spans"], r.content) for r in rows} == {
        ("_key", "_spans", "content")
    }
