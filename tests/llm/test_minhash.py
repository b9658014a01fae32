import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_from_texts,
    apply_random_edits,
    create_docs_from_rows,
    generate_text,
    reference_connected_components,
    with_extra_columns,
)
from tests.support import assert_rows_equal, create_df
from tillflow.llm import cluster, minhash, shingles
from tillflow.llm.components import connected_components
from tillflow.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates


def shingle_set(text, shingle_size):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    return {tuple(words[start : start + shingle_size]) for start in starts}


def brute_force_near_duplicates(texts, shingle_size, threshold):
    shingle_sets = [shingle_set(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= Fraction(str(threshold)) * len(left | right)
    ]
    component_ids = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), component_ids[i], component_ids[i] == i)
        for i in range(len(texts))
    ]


@pytest.mark.parametrize(
    "settings",
    [
        MinHashConfig(),
        MinHashConfig(3, 0.85),
        MinHashConfig(3, 0.85, block_size=8, block_shingles=900),
    ],
)
def test_matches_brute_force_near_threshold(spark, settings):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "One\tTwo",
        "one two three",
        "É",
        "é",
    ]
    for length in (8, 25, 60, 130, 600):
        base_text = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 1 + length // 25))
            for _ in range(40)
        ]
    edited_text = generate_text(rng, 200)
    texts += [edited_text := apply_random_edits(rng, edited_text, 3) for _ in range(40)]
    boilerplate = generate_text(rng, 80)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 40))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    expected = brute_force_near_duplicates(
        texts, settings.shingle_words, settings.threshold
    )
    assert_rows_equal(
        near_duplicates(create_docs_from_texts(spark, texts), settings), expected
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{number}" for number in range(60_000)]
    at_threshold = [words[:22], words[:19]]
    below_threshold = [words[100:202], words[100:186]]
    shared_prefix = [words[1000:30_000], words[1000:20_000] + words[40_000:]]
    docs = create_docs_from_texts(
        spark, map(" ".join, [*at_threshold, *below_threshold, *shared_prefix])
    )
    result = near_duplicates(docs, MinHashConfig(3, 0.85)).select(
        "doc_id", "n_shingles", "component_id"
    )
    expected = [
        (0, 20, 0),
        (1, 17, 0),
        (2, 100, 2),
        (3, 84, 3),
        (4, 28_998, 4),
        (5, 38_998, 5),
    ]
    assert_rows_equal(result, expected)


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    template = generate_text(rng, 200)
    texts = [f"{template} {generate_text(rng, 30)}" for _ in range(120)]
    member_counts = []
    original_tiling_fn = minhash._stray_tiles

    def tiling_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_tiling_fn(members_df, *args)

    monkeypatch.setattr(minhash, "_stray_tiles", tiling_spy)
    result = near_duplicates(
        create_docs_from_texts(spark, texts), MinHashConfig(block_size=8)
    )
    assert_rows_equal(result, brute_force_near_duplicates(texts, 5, 0.8))
    assert member_counts == [0]


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A b"),
        (7, "c"),
        (None, "a b"),
        (None, "d"),
        (9, None),
    ]
    docs = with_extra_columns(
        create_docs_from_rows(spark, rows), "key", "_key", "node", "kept"
    )
    assert_rows_equal(
        near_duplicates(docs),
        [(5, 1, 5, True)] * 2
        + [
            (7, 1, 5, False),
            (7, 1, 7, True),
            (None, 1, 5, False),
            (None, 1, None, True),
        ]
        + [(9, 0, 9, True)],
    )
    extra_columns = ("key", "_key", "node", "kept")
    expected = [(5, "a b"), (7, "c"), (None, "d"), (9, None)]
    assert_rows_equal(
        drop_near_duplicates(docs), [(*row, *extra_columns) for row in expected]
    )


def test_empty_table(spark):
    result = near_duplicates(create_docs_from_texts(spark, []))
    assert result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert result.collect() == []


def test_union_sketch_counts_only_bottom_k_hashes():
    hashes = np.array([1, 2, 5, 9, 2, 3, 5, 9, 2], np.uint64)
    offsets = np.array([0, 4, 8, 9])
    left, right = np.array([0, 0]), np.array([1, 2])
    assert shingles.count_pairwise_overlaps(hashes, offsets)[left, right].tolist() == [
        3,
        1,
    ]
    assert shingles.count_shared_hashes(hashes, offsets, left, right, 4).tolist() == [
        2,
        1,
    ]


def test_shingles_respect_word_order_and_document_boundaries():
    hashes, offsets = shingles.build_shingle_sets(
        pa.array(["a b", "b a", "", "a", "b", "a b a b a"]), 2
    )
    assert np.diff(offsets).tolist() == [1, 1, 0, 1, 1, 2]
    assert len(set(hashes)) == 4


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="too small"):
        MinHashConfig(threshold=0.1, sketch_size=8)


def test_connected_components_labels_path_and_star_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(900, n) for n in range(700, 800)]
        + [(5000, 5000)]
    )
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(90)]
    cluster.prepare_session(spark)
    with cluster.scratch_tables(spark) as checkpoint:
        edges_df = create_df(spark, edges, "node long, other long")
        labels = dict(
            connected_components(edges_df, checkpoint, task_links=40).collect()
        )
    nodes = {node for edge in edges for node in edge if edge[0] != edge[1]}
    expected = reference_connected_components(
        nodes, [edge for edge in edges if edge[0] != edge[1]]
    )
    assert labels.keys() == nodes
    assert all(expected[labels[node]] == expected[node] for node in nodes)
    assert len(set(labels.values())) == len(set(expected.values()))
