"""Exact top-k search by inner product, for query sets too large to broadcast.

Queries are hash-partitioned into blocks and candidates into shards. Each task runs a tiled matrix
multiplication of one block and one shard, keeping the top k per query. Per-shard results are then
merged by tree aggregation, so no stage holds more than a few lists per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from tillflow.llm import arrays, cluster, vectors

# Sized so that one tile's scores fit in the CPU cache.
_TILE_QUERIES, _TILE_CANDIDATES = 128, 2048

# The bitwise complement sorts scores in descending order and, unlike negation, cannot overflow.
_SHARD_TOP_K_SCHEMA = (
    "query_id long, shard long, best array<struct<complement: long, vec_id: long>>"
)


def quantize(embeddings: DataFrame, scale: float = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantized to ``floor(scale * x)`` for exact scoring.

    Drops rows with a null id, a null vector, or a null or non-finite component. Rows are
    deduplicated by id; see ``vectors.deduplicate_embeddings``.
    """
    valid_df = vectors.deduplicate_embeddings(embeddings).dropna(subset="vector")
    return valid_df.withColumn(
        "vector", transform("vector", lambda value: floor(value * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    task_rows: int = 2**15,
    fan_in: int = 8,
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Self-matches are excluded, and ties
    are broken by ascending id. If there are fewer than ``k`` candidates, all are returned. Shorter
    vectors are zero-padded, and scores are clamped to the int64 range.

    Each task holds about ``task_rows`` vectors per side, and ``fan_in`` lists are merged at a
    time. Neither parameter affects the result.
    """
    if k < 1 or task_rows < 1 or fan_in < 2:
        raise ValueError("k and task_rows must be positive, and fan_in at least 2")
    spark = queries.sparkSession
    cluster.prepare_session(spark)
    num_blocks = max(1, math.ceil(queries.count() / task_rows))
    min_tasks = 2 * spark.sparkContext.defaultParallelism
    num_shards = math.ceil(max(candidates.count() / task_rows, min_tasks / num_blocks))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _shard_top_k(block, shard.sort_by("vec_id"), k)

    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    )
    candidate_groups = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    )
    top_k_df = query_groups.cogroup(candidate_groups).applyInArrow(
        search_shard, _SHARD_TOP_K_SCHEMA
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        merged_col = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
            "best"
        )
        top_k_df = top_k_df.groupBy(
            "query_id", (col("shard") % num_shards).alias("shard")
        ).agg(merged_col)
    ranked_df = top_k_df.select("query_id", posexplode("best").alias("place", "hit"))
    return ranked_df.select(
        "query_id",
        (col("place") + 1).alias("rank"),
        "hit.vec_id",
        bitwise_not("hit.complement").alias("score"),
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> GroupedData:
    """Hash-partition into ``partition_col``, replicate over ``replica_col`` and group by both."""
    df = df.select(
        # Without new aliases, Spark prunes one side's columns when both come from one table.
        col("vec_id").alias("vec_id"),
        col("vector").alias("vector"),
        pmod(xxhash64("vec_id"), lit(num_partitions)).alias(partition_col),
        explode(sequence(lit(0).cast("long"), lit(num_replicas - 1))).alias(
            replica_col
        ),
    )
    return df.repartition(num_partitions * num_replicas, "block", "shard").groupBy(
        "block", "shard"
    )


def _shard_top_k(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Find each query's top ``k`` candidates in ``shard``, which must be sorted by id."""
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_to_exact_dtype(
        vectors.to_padded_matrix(block["vector"]),
        vectors.to_padded_matrix(shard["vector"]),
    )
    # Fetch one extra candidate to allow for a self-match.
    fetch_k = min(k + 1, len(candidate_ids))
    scores, top_ids = np.zeros((2, len(queries), fetch_k), np.int64)
    for start in range(0, len(queries), _TILE_QUERIES):
        batch = slice(start, start + _TILE_QUERIES)
        scores[batch], top_ids[batch] = _tiled_top_k(
            queries[batch], candidates, candidate_ids, fetch_k
        )
    is_not_self = top_ids != query_ids[:, None]
    hits = arrays.to_struct_array(
        complement=~scores[is_not_self], vec_id=top_ids[is_not_self]
    )
    hits_by_query = arrays.to_list_array(
        hits, arrays.lengths_to_offsets(is_not_self.sum(axis=1))
    )
    return pa.table(
        {"query_id": query_ids, "shard": block["shard"], "best": hits_by_query}
    )


def _cast_to_exact_dtype(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that represents their inner products exactly."""
    dim = min(left.shape[1], right.shape[1])
    score_bound = dim * math.prod(
        np.abs(matrix.astype(float)).max(initial=0) for matrix in (left, right)
    )
    dtype_limits = (
        (2**24, np.float32),
        (2**53, np.float64),
        (2**62, np.int64),
        (math.inf, object),
    )
    dtype = next(dtype for limit, dtype in dtype_limits if score_bound < limit)
    return left[:, :dim].astype(dtype), right[:, :dim].astype(dtype)


def _tiled_top_k(
    queries: np.ndarray, candidates: np.ndarray, candidate_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    scores, top_ids = np.zeros((2, len(queries), 0), np.int64)
    for start in range(0, len(candidates), _TILE_CANDIDATES):
        batch = slice(start, start + _TILE_CANDIDATES)
        tile = queries @ candidates[batch].T
        if tile.dtype == object:
            tile = tile.clip(-(2**63), 2**63 - 1)
        scores = np.hstack([scores, tile.astype(np.int64)])
        top_ids = np.hstack(
            [top_ids, np.broadcast_to(candidate_ids[batch], tile.shape)]
        )
        if scores.shape[1] > k:
            is_top_k = _top_k_mask(scores, k)
            scores = scores[is_top_k].reshape(-1, k)
            top_ids = top_ids[is_top_k].reshape(-1, k)
    return scores, top_ids


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties prefer lower indices."""
    cutoff = np.partition(scores, -k)[:, -k, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return is_above | is_tied & (
        is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots
    )
