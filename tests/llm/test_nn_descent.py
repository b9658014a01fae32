import math

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, with_extra_columns
from tests.support import assert_rows_equal, create_df
from tillflow.llm import cluster, nn_descent
from tillflow.llm.neighbours import NEIGHBOUR_LIST_SCHEMA, NNDescentConfig
from tillflow.llm.nn_descent import near_duplicate_vectors

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clustered_vectors(seed):
    """Generate singletons, pairs, clusters that overflow neighbour lists, a chain and duplicates."""
    rng = np.random.default_rng(seed)
    base_vectors = rng.standard_normal((900, 24))
    clusters = [base_vectors[:60] + 0.12 * rng.standard_normal((60, 24))]
    for centre, size, noise in (
        (70, 12, 0.05),
        (71, 150, 0.1),
        (72, 120, 0.13),
        (73, 40, 0),
    ):
        clusters.append(base_vectors[centre] + noise * rng.standard_normal((size, 24)))
    chain = base_vectors[80] + np.cumsum(0.11 * rng.standard_normal((25, 24)), axis=0)
    vectors = rng.permutation(
        np.vstack([base_vectors, *clusters, clusters[2][:9], chain])
    )
    return vectors, (rng.random(len(vectors)) < 0.15).astype(int)


def table(spark, vectors, labels):
    return create_df(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )


def brute_force_near_duplicates(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_connected_components(
        range(len(labels)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_matches_brute_force(spark):
    vectors, labels = generate_clustered_vectors(1)
    config = NNDescentConfig(
        neighbours=4, max_neighbours=16, trees=6, leaf_size=64, target_recall=1.0
    )
    result = near_duplicate_vectors(table(spark, vectors, labels), config)
    assert_rows_equal(
        result, [(*row, 1.0) for row in brute_force_near_duplicates(vectors, labels)]
    )


def test_warns_on_low_recall_when_search_stops_early(spark):
    vectors, labels = generate_clustered_vectors(2)
    with pytest.warns(UserWarning, match="audited recall"):
        config = NNDescentConfig(trees=1, leaf_size=2, max_rounds=1)
        actual = sorted(
            near_duplicate_vectors(table(spark, vectors, labels), config).collect()
        )
    assert actual[0].audited_recall < 0.5
    assert all(
        row.n_links <= expected[1]
        for row, expected in zip(actual, brute_force_near_duplicates(vectors, labels))
    )


def test_local_join_compares_neighbours_of_neighbours(spark):
    cluster.prepare_session(spark)
    point_rows = [
        (n, 0, 1, [math.cos(angle), math.sin(angle)])
        for n, angle in enumerate([0.0, 1.0, 0.1])
    ]
    points_df = create_df(
        spark, point_rows, "node long, space long, copies long, unit array<double>"
    )
    graph_df = create_df(
        spark,
        [(0, 0, [(1, 0.54, 1)], []), (1, 0, [(2, 0.62, 1)], [])],
        NEIGHBOUR_LIST_SCHEMA,
    )
    candidates_df = nn_descent._generate_local_join_candidates(
        graph_df, points_df, NNDescentConfig()
    ).filter("links > 0")
    assert_rows_equal(
        candidates_df.selectExpr("node", "neighbours[0].other"), [(0, 2), (2, 0)]
    )


def test_links_original_to_all_near_duplicates_beyond_leaf_capacity(spark):
    rng = np.random.default_rng(3)
    original = rng.standard_normal(256)
    original *= 16 / np.linalg.norm(original)
    near_duplicates = original + 0.175 * rng.standard_normal((1500, 256))
    vectors = np.vstack(
        [
            near_duplicates,
            original,
            near_duplicates[:5],
            rng.standard_normal((100, 256)),
        ]
    )
    labels = (np.arange(len(vectors)) % 100 == 99).astype(int)
    config = NNDescentConfig(
        neighbours=2, max_neighbours=4, trees=2, leaf_size=32, max_rounds=2
    )
    result = near_duplicate_vectors(table(spark, vectors, labels), config)
    assert_rows_equal(
        result, [(*row, 1.0) for row in brute_force_near_duplicates(vectors, labels)]
    )


def test_single_edge_merges_two_dense_clusters(spark):
    rng = np.random.default_rng(4)
    angles = np.array([0.0] * 300 + [0.35] * 300 + [0.08, 0.27])
    vectors = 0.0005 * rng.standard_normal((len(angles), 24))
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    labels = np.zeros(len(vectors), int)
    config = NNDescentConfig(
        neighbours=2, max_neighbours=4, trees=1, leaf_size=16, max_rounds=1
    )
    result = near_duplicate_vectors(table(spark, vectors, labels), config)
    assert_rows_equal(
        result, [(*row, 1.0) for row in brute_force_near_duplicates(vectors, labels)]
    )


def test_dense_cluster_does_not_stop_search_for_isolated_pairs(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((1000, 64))
    dense_cluster = base_vectors[-1] + 0.01 * rng.standard_normal((1000, 64))
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            base_vectors[:20] + 0.15 * rng.standard_normal((20, 64)),
        ]
    )
    labels = np.zeros(len(vectors), int)
    config = NNDescentConfig(
        neighbours=2, max_neighbours=8, trees=1, leaf_size=32, audit_size=3000
    )
    result = near_duplicate_vectors(table(spark, vectors, labels), config)
    assert_rows_equal(
        result, [(*row, 1.0) for row in brute_force_near_duplicates(vectors, labels)]
    )


def test_local_join_propagates_hub_through_all_reverse_neighbours(spark):
    cluster.prepare_session(spark)
    point_rows = [(n, 0, 1, [1.0, 0.0]) for n in range(21)]
    points_df = create_df(
        spark, point_rows, "node long, space long, copies long, unit array<double>"
    )
    neighbour_lists = [
        (n, 0, [(0, 0.9, 1), (n + 10, 0.8, 1)], []) for n in range(1, 11)
    ]
    config = NNDescentConfig(neighbours=2, max_neighbours=2)
    candidates_df = nn_descent._generate_local_join_candidates(
        create_df(spark, neighbour_lists, NEIGHBOUR_LIST_SCHEMA), points_df, config
    )
    hub_candidates_df = (
        candidates_df.filter("array_contains(neighbours.other, 0)")
        .select("node")
        .distinct()
    )
    assert_rows_equal(hub_candidates_df, [(n,) for n in range(11, 21)])


def test_neighbour_list_capacity_doubles_when_full():
    edge_counts = np.array([0, 7, 8, 15, 16, 63, 64, 900])
    assert NNDescentConfig().places(edge_counts).tolist() == [
        8,
        8,
        16,
        16,
        32,
        64,
        64,
        64,
    ]


def test_handles_edge_case_rows(spark):
    connected_rows = [
        (1, [3.0, 4.0], 0),
        (2, [3e300, 4e300], 0),
        (3, [3e-300, 4e-300], 0),
        (4, [3.0, 4.0], 0),
    ]
    vectors = [
        None,
        [],
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        [3.0, None],
        [math.nan, 4.0],
        [3.0, 4.0, 0.0],
    ]
    isolated_rows = [
        (n, vector, 0) for n, vector in enumerate([*vectors, [math.inf, 4.0]], 10)
    ]
    isolated_rows += [
        (20, [3.0, 4.0], None),
        (21, [3.0, 4.0], None),
        (22, [3.0, 4.0], 1),
    ]
    df = create_df(
        spark,
        [*connected_rows, *isolated_rows, connected_rows[0], (None, [3.0, 4.0], 0)],
        EMBEDDING_SCHEMA,
    )
    result = near_duplicate_vectors(
        with_extra_columns(df, "vector", "node", "kept")
    ).drop("audited_recall")
    assert_rows_equal(
        result,
        [(n, 3, 1, n == 1) for n, *_ in connected_rows]
        + [(n, 0, n, True) for n, *_ in isolated_rows],
    )


def test_empty_table(spark):
    assert (
        near_duplicate_vectors(create_df(spark, [], EMBEDDING_SCHEMA)).collect() == []
    )
