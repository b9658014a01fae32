import math
import random

import pytest

from tests.llm.corpus import with_extra_columns
from tests.support import assert_rows_equal, create_df, get_physical_plan
from tillflow.llm.top_k import quantize, top_k_search

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % 50 == 0):
        dot_products = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        scores = {
            i: max(-(2**63), min(s, 2**63 - 1))
            for i, s in dot_products.items()
            if i != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda i: (-scores[i], i))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def run_top_k_search(spark, rows, k=5, **layout):
    vectors = quantize(
        with_extra_columns(
            create_df(spark, rows, EMBEDDING_SCHEMA), "vector", "shard", "score"
        )
    )
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k, **layout)


@pytest.mark.parametrize("layout", [{}, {"task_rows": 5, "fan_in": 4}])
def test_matches_brute_force_with_ties_and_edge_case_vectors(spark, layout):
    rng = random.Random(1)
    rows = [
        (n * 10, [rng.choice([-0.501, 0.0, 0.25]) for _ in range(3)])
        for n in range(-10, 30)
    ]
    edge_cases = [
        None,
        [],
        [0.5],
        [1.0] * 5,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
    ]
    rows += [(1000 + 25 * n, vector) for n, vector in enumerate(edge_cases)] + [
        rows[0],
        (None, [9.0] * 3),
    ]
    result = run_top_k_search(spark, rows, **layout)
    assert_rows_equal(result, brute_force_top_k(rows, 5))
    assert "Broadcast" not in get_physical_plan(result)


def test_shards_larger_than_a_tile(spark):
    rng = random.Random(2)
    rows = [
        (50 * n + (n > 3), [rng.randint(-9, 9) / 256 for _ in range(2)])
        for n in range(80_000)
    ]
    assert_rows_equal(run_top_k_search(spark, rows, k=7), brute_force_top_k(rows, 7))


@pytest.mark.parametrize("size", [20.0, 1e6, 1e12])
def test_large_components_do_not_lose_precision(spark, size):
    rows = [
        (25 * n, [size + n / 256, size - n % 3 / 256, (-1) ** n * size])
        for n in range(4)
    ]
    assert_rows_equal(run_top_k_search(spark, rows), brute_force_top_k(rows, 5))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert run_top_k_search(spark, rows).collect() == []
