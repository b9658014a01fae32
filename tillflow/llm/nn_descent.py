"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

NN-descent assumes that a neighbour of a neighbour is likely also a neighbour. Each vector keeps a
list of its nearest known neighbours, and each round runs a local join that compares them pairwise.
Random-projection trees initialise the lists and add new candidates every round. Without them, an
isolated pair in a region with no local structure would never be compared.
"""

from __future__ import annotations

import math
import warnings
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    desc,
    exists,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pi,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillflow.llm import cluster, frames, neighbours, vectors
from tillflow.llm.cluster import Materializer
from tillflow.llm.components import connected_components, with_component
from tillflow.llm.neighbours import NEIGHBOUR_LIST_SCHEMA, NNDescentConfig

_ROUNDING_MARGIN = 1e-9
_EDGE_COLUMNS = ("node", "other")
_POOL_MEMBER_COLUMNS = ("pool", "node", "copies", "unit")


def near_duplicate_vectors(
    embeddings: DataFrame, settings: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id``, ``kept`` and ``audited_recall`` for each ``vec_id``.

    Only vectors with the same ``label`` and dimension are compared, using double-precision cosine
    similarity. False negatives are possible, but false positives are not. ``component_id`` is the
    minimum id in the connected component and identifies the vector to keep. ``audited_recall`` is
    the mean recall of the audited vectors, or 1 if they have no true matches. A warning is issued
    if recall stays below the target for either low-degree or high-degree vectors.

    A vector matches nothing if its label is null, or if it is null, empty, zero or has a null or
    non-finite element. For null and duplicate ids, see ``vectors.deduplicate_embeddings``.
    Identical vectors collapse into one node. A node that overflows a neighbour list or a local join
    is matched exactly against all vectors with its label. These matches are only counted, so a
    duplicate cluster is never materialized as pairs.
    """
    cluster.prepare_session(embeddings.sparkSession)
    with cluster.scratch_tables(embeddings.sparkSession) as materialize:
        fingerprinted = materialize(_fingerprint_embeddings(embeddings))
        points = materialize(_distinct_unit_vectors(fingerprinted))
        ground_truth = broadcast(
            materialize(_compute_ground_truth(points.drop("digest"), settings))
        )
        graphs = _run_nn_descent(
            points.drop("digest"), ground_truth, settings, materialize
        )
        match_counts = materialize(
            _finalize_components(graphs, points.drop("digest"), settings, materialize)
        )
        recall = _compute_audited_recall(match_counts, ground_truth, settings)
        nodes = frames.with_group_aggregates(
            match_counts, "component", materialize, leader=F.min("node")
        )
        nodes = nodes.join(points.select("node", "digest", "copies"), "node")
        n_links = col("linked") + col("copies") - 1
        component_id = coalesce("leader", "vec_id")
        nodes = nodes.select("digest", "leader", n_links.alias("n_links"))
        result = fingerprinted.join(nodes, "digest", "left").select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == col("vec_id")).alias("kept"),
            lit(recall).alias("audited_recall"),
        )
        return cluster.checkpoint_table(result, "near-vectors")


def _fingerprint_embeddings(embeddings: DataFrame) -> DataFrame:
    """Assign each id a blocking key (``space``) and a ``digest``, which is null for invalid rows."""
    deduplicated = vectors.deduplicate_embeddings(embeddings, "label")
    is_valid = col("label").isNotNull() & exists("vector", lambda value: value != 0)
    digest = array(*(xxhash64(lit(seed), "label", "vector") for seed in range(2)))
    space = xxhash64("label", size("vector")).alias("space")
    return deduplicated.select(
        "vec_id", "vector", space, when(is_valid, digest).alias("digest")
    )


def _distinct_unit_vectors(fingerprinted: DataFrame) -> DataFrame:
    distinct = fingerprinted.dropna(subset="digest").groupBy("digest", "space")
    distinct = distinct.agg(
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("vector").alias("unit"),
    )
    normalise_udf = frames.batch_udf(neighbours.unit_vectors, "array<double>")
    return distinct.withColumn("unit", normalise_udf("unit"))


def _run_nn_descent(
    points: DataFrame,
    ground_truth: DataFrame,
    settings: NNDescentConfig,
    materialize: Materializer,
) -> list[DataFrame]:
    """Run NN-descent and return the neighbour graph from each round.

    Low-degree nodes are evaluated separately so that the full neighbour lists of a dense cluster
    do not mask their false negatives.
    """
    degree = col("links")
    node_recall = degree / least("true_links", lit(settings.max_neighbours))
    has_capacity = degree < settings.max_neighbours
    metrics = (
        _min_group_mean(node_recall, settings),
        zeroifnull(F.sum(degree)),
        count_if(degree > 0),
        zeroifnull(F.sum(when(has_capacity, degree))),
        count_if(has_capacity & (degree > 0)),
    )
    merge = partial(neighbours.merge, settings)
    graphs, graph, previous_counts = [], None, None
    for round_number in range(settings.max_rounds):
        candidates = _generate_tree_candidates(points, settings, round_number)
        if graph is not None:
            candidates = candidates.union(
                _generate_local_join_candidates(graph, points, settings)
            ).union(graph)
        graph = materialize(
            frames.map_groups(candidates, ["node"], merge, NEIGHBOUR_LIST_SCHEMA)
        )
        graphs.append(graph)
        recall, *counts = graph.join(ground_truth, "node", "left").agg(*metrics).first()
        has_converged = previous_counts and all(
            old >= settings.target_recall * new
            for old, new in zip(previous_counts, counts)
        )
        if has_converged and recall >= settings.target_recall:
            break
        previous_counts = counts
    return graphs


def _compute_audited_recall(
    match_counts: DataFrame, ground_truth: DataFrame, settings: NNDescentConfig
) -> float:
    """Compute the mean recall of the audited nodes from their final match counts."""
    node_recall = least(col("linked") / col("true_linked"), lit(1.0))
    audited = match_counts.join(ground_truth, "node")
    recall, min_recall = audited.agg(
        avg(node_recall), _min_group_mean(node_recall, settings)
    ).first()
    if min_recall < settings.target_recall:
        warnings.warn(
            f"the audited recall is as low as {min_recall:.3f}; raise max_rounds or trees",
            stacklevel=3,
        )
    return 1.0 if recall is None else recall


def _min_group_mean(recall: Column, settings: NNDescentConfig) -> Column:
    """Average ``recall`` separately for low- and high-degree audited nodes and return the minimum."""
    is_low_degree = col("true_links") < settings.max_neighbours
    return least(
        avg(when(is_low_degree, recall)), avg(when(~is_low_degree, recall)), lit(1.0)
    )


def _compute_ground_truth(points: DataFrame, settings: NNDescentConfig) -> DataFrame:
    """Count matches by brute force for a sample of at most ``audit_size`` nodes.

    ``true_links`` counts the matching nodes, and ``true_linked`` the vectors they represent.
    """
    sample = frames.bounded_sample(points, xxhash64("node"), settings.audit_size)
    broadcast_sample = points.sparkSession.sparkContext.broadcast(sample.toArrow())
    count_matches = partial(neighbours.count_for_audit, settings.threshold)
    counts = points.mapInArrow(
        lambda batches: (
            count_matches(broadcast_sample.value, batch) for batch in batches
        ),
        "node long, true_links long, true_linked long",
    )
    return counts.groupBy("node").sum("true_links", "true_linked").toDF(*counts.columns)


def _generate_tree_candidates(
    points: DataFrame, settings: NNDescentConfig, seed: int
) -> DataFrame:
    """Generate candidates from tree leaves, sliced from sorted paths to avoid skew in dense regions."""
    paths_udf = frames.batch_udf(
        partial(neighbours.tree_paths, settings.trees, seed), "array<long>"
    )
    with_paths = points.select("*", posexplode(paths_udf("unit")).alias("tree", "path"))
    sort_keys = ["space", "tree", "path", xxhash64("node", "tree", lit(seed))]
    sorted_points = with_paths.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_points.mapInArrow(
        partial(neighbours.compare_leaves, settings), NEIGHBOUR_LIST_SCHEMA
    )


def _generate_local_join_candidates(
    graph: DataFrame, points: DataFrame, settings: NNDescentConfig
) -> DataFrame:
    """Generate candidates by comparing each node's forward and reverse neighbours pairwise."""
    edges = _explode_edges(graph, settings)
    forward_edges = edges.select("node", "other").toDF("pivot", "node")
    reverse_edges = _nearest_incoming_edges(edges, settings).select("other", "node")
    members = forward_edges.union(reverse_edges).repartition("node").distinct()
    members = members.join(points.drop("space"), "node")
    return frames.map_groups(
        members, ["pivot"], partial(neighbours.compare, settings), NEIGHBOUR_LIST_SCHEMA
    )


def _explode_edges(
    graph: DataFrame, settings: NNDescentConfig, *extra_cols: str
) -> DataFrame:
    # Nodes with full lists get exact counts later, so only their nearest neighbours need comparing.
    is_full = col("links") >= settings.max_neighbours
    truncated = when(is_full, F.slice("neighbours", 1, settings.neighbours))
    return graph.select(
        *extra_cols, "node", inline(truncated.otherwise(col("neighbours")))
    )


def _nearest_incoming_edges(
    edges: DataFrame, settings: NNDescentConfig, *partition_cols: str
) -> DataFrame:
    """Return each node's top ``max_neighbours`` incoming edges for its local join.

    ``_find_saturated_nodes`` reports the endpoints of the dropped edges.
    """
    window = Window.partitionBy(*partition_cols, "other").orderBy(
        desc("cosine"), "node"
    )
    ranked = edges.withColumn("rank", row_number().over(window))
    return ranked.filter(col("rank") <= settings.max_neighbours)


def _find_saturated_nodes(
    graphs: list[DataFrame], settings: NNDescentConfig
) -> DataFrame:
    """Return nodes with a full neighbour list and endpoints of edges dropped from a local join."""
    numbered_graphs = (
        graph.withColumn("step", lit(step)) for step, graph in enumerate(graphs)
    )
    edges = _explode_edges(reduce(DataFrame.union, numbered_graphs), settings, "step")
    dropped_edges = edges.join(
        _nearest_incoming_edges(edges, settings, "step"),
        ["step", *_EDGE_COLUMNS],
        "anti",
    )
    full_nodes = (
        graphs[-1].filter(col("links") >= settings.max_neighbours).select("node")
    )
    return full_nodes.union(
        dropped_edges.select(explode(array(*_EDGE_COLUMNS)))
    ).distinct()


def _finalize_components(
    graphs: list[DataFrame],
    points: DataFrame,
    settings: NNDescentConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return each ``node`` with its ``component`` and its count of matching vectors (``linked``).

    A component containing a saturated node becomes a ``pool``. Pool members get exact match counts,
    both inside and outside the pool, and components connected by those matches are merged.
    """
    root_edges = graphs[-1].select("node", explode("roots").alias("other"))
    match_copies = F.slice("neighbours.copies", 1, col("links"))
    match_count = aggregate(
        match_copies, lit(0).cast("long"), lambda acc, copies: acc + copies
    )
    nodes = graphs[-1].select("node", match_count.alias("linked"))
    nodes = materialize(
        with_component(nodes, connected_components(root_edges, materialize))
    )
    pools = materialize(
        nodes.join(_find_saturated_nodes(graphs, settings), "node")
        .select("component")
        .distinct()
    )
    if pools.isEmpty():
        return nodes
    nodes = nodes.join(pools.withColumn("pool", col("component")), "component", "left")
    nodes = materialize(nodes.join(points, "node"))
    members, centres = _compute_pool_centres(nodes.dropna(subset="pool"), materialize)
    cross_counts = materialize(
        _count_cross_pool_edges(
            members,
            _find_external_candidates(nodes, centres, settings, materialize),
            settings,
            materialize,
        )
    )
    counts = (
        nodes.select("node", when(col("pool").isNull(), col("linked")).alias("linked"))
        .union(_count_intra_pool_edges(members, settings, materialize))
        .union(cross_counts.select("node", "linked"))
    )
    counts = counts.groupBy("node").agg(zeroifnull(F.sum("linked")).alias("linked"))
    components = nodes.select("node", "component")
    component_edges = (
        cross_counts.join(components, "node")
        .select("component", "pool")
        .toDF(*_EDGE_COLUMNS)
    )
    merged_components = connected_components(component_edges, materialize).toDF(
        "component", "joined"
    )
    components = components.join(merged_components, "component", "left")
    component = coalesce("joined", "component").alias("component")
    return counts.join(components.select("node", component), "node")


def _compute_pool_centres(
    members: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return members with their ``cosine`` to the pool centre, and centres with the pool's minimum."""
    coordinates = members.select("pool", "space", posexplode("unit"))
    sums = coordinates.groupBy("pool", "space", "pos").agg(F.sum("col").alias("sum"))
    sum_vector = sort_array(collect_list(struct("pos", "sum")))["sum"].alias("centre")
    normalise_udf = frames.batch_udf(neighbours.unit_vectors, "array<double>")
    centres = sums.groupBy("pool", "space").agg(sum_vector)
    centres = materialize(centres.withColumn("centre", normalise_udf("centre")))
    cosine = _dot("unit", "centre").alias("cosine")
    members = materialize(
        members.join(centres, "pool").select(*_POOL_MEMBER_COLUMNS, cosine)
    )
    min_cosines = members.groupBy("pool").agg(F.min("cosine").alias("cosine"))
    return members, centres.join(min_cosines, "pool")


def _find_external_candidates(
    nodes: DataFrame,
    centres: DataFrame,
    settings: NNDescentConfig,
    materialize: Materializer,
) -> DataFrame:
    """Find the ``nodes`` outside each pool that could match one of its members.

    Every node in the same space is compared with the pool centre. By the triangle inequality, a
    node cannot match any member if its angle to the centre exceeds the pool's angular radius plus
    the threshold angle.
    """
    radius = acos(greatest(col("cosine") - _ROUNDING_MARGIN, lit(-1.0)))
    max_angle = least(radius + math.acos(settings.threshold - _ROUNDING_MARGIN), pi())
    pool_bounds = centres.select(
        "space", "pool", "centre", "pool", cos(max_angle) - _ROUNDING_MARGIN
    )
    rows = pool_bounds.toDF("pool", "node", "unit", "home", "reach")
    rows = materialize(rows).union(
        nodes.select("space", "node", "unit", "pool", lit(None))
    )
    tiles = frames.tile_cross_pairs(
        rows, col("reach").isNotNull(), partial(_count_blocks, settings), materialize
    )
    candidates = frames.map_groups(
        tiles, frames.TILE_KEY_COLUMNS, neighbours.within_reach, "pool long, node long"
    )
    return materialize(
        candidates.join(nodes.drop("pool"), "node").select(*_POOL_MEMBER_COLUMNS)
    )


def _count_intra_pool_edges(
    members: DataFrame, settings: NNDescentConfig, materialize: Materializer
) -> DataFrame:
    """Return partial counts of each node's matching vectors within its own pool.

    Nodes within half the threshold angle of the centre all match each other, so they are counted
    without pairwise comparison. The rest are compared against the pool in tiles.
    """
    is_core = col("cosine") > math.sqrt((1 + settings.threshold) / 2) + _ROUNDING_MARGIN
    core = frames.with_group_aggregates(
        members.filter(is_core), "pool", materialize, total=F.sum("copies")
    )
    core_counts = core.select("node", col("total") - col("copies"))
    tiles = frames.tile_outlier_pairs(
        members, ~is_core, partial(_count_blocks, settings), materialize
    )
    return _count_tile_edges(tiles, settings).drop("pool").union(core_counts)


def _count_cross_pool_edges(
    members: DataFrame,
    external_candidates: DataFrame,
    settings: NNDescentConfig,
    materialize: Materializer,
) -> DataFrame:
    """Count matches between each pool's members and its external candidates, in both directions."""
    rows = members.select(*_POOL_MEMBER_COLUMNS, lit(True).alias("is_member"))
    rows = rows.union(external_candidates.select(*_POOL_MEMBER_COLUMNS, lit(False)))
    tiles = frames.tile_cross_pairs(
        rows, col("is_member"), partial(_count_blocks, settings), materialize
    )
    return (
        _count_tile_edges(tiles, settings)
        .groupBy("pool", "node")
        .agg(F.sum("linked").alias("linked"))
    )


def _count_tile_edges(tiles: DataFrame, settings: NNDescentConfig) -> DataFrame:
    count_matches = partial(neighbours.count_in_tiles, settings.threshold)
    counts = frames.map_groups(
        tiles,
        frames.TILE_KEY_COLUMNS,
        count_matches,
        "pool long, node long, linked long",
    )
    return counts.filter(col("linked") > 0)


def _count_blocks(settings: NNDescentConfig, among: Column) -> Column:
    return ceil(count_if(among) / settings.leaf_size)


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
