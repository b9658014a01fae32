"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillflow.llm import arrays
from tillflow.llm.cluster import Materializer


def connected_components(
    edges: DataFrame, materialize: Materializer, task_links: int = 500_000
) -> DataFrame:
    """Label each node in ``edges`` (``node``, ``other``) with its ``component`` representative.

    Each iteration merges every node into the neighbour with the lowest random priority, which
    shrinks both paths and stars by a constant factor (local contraction; Łącki, Mirrokni and
    Włodarczyk, 2018). An iteration uses one aggregation plus equi-joins, so high-degree nodes are
    combined before the shuffle and split in the joins. Once at most ``task_links`` edges remain,
    a single task labels them. Nodes with only self-loops are excluded.
    """
    merge_history = []
    while (edges := materialize(_normalize_edges(edges))).count() > task_links:
        merge_targets = materialize(
            _select_merge_targets(edges, seed=len(merge_history))
        )
        merge_history.append(merge_targets)
        edges = (
            edges.join(merge_targets.toDF("node", "left"), "node")
            .join(merge_targets.toDF("other", "right"), "other")
            .select(col("left").alias("node"), col("right").alias("other"))
        )
    labels = materialize(
        edges.coalesce(1).mapInArrow(
            _label_local_components, "node long, component long"
        )
    )
    for merge_targets in reversed(merge_history):
        joined = merge_targets.join(
            labels.toDF("target", "component"), "target", "left"
        )
        labels = materialize(
            joined.select("node", coalesce("component", "target").alias("component"))
        )
    return labels


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``component`` column from ``labels``, defaulting to ``node`` for unlabelled nodes."""
    labelled = df.join(labels, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.filter(col("node") != col("other")).select(*endpoints).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(
            xxhash64(endpoint, lit(seed)).alias("priority"),
            col(endpoint).alias("target"),
        )
        for endpoint in ("node", "other")
    ]
    candidates = edges.select(
        least(*ranked_endpoints).alias("offer"),
        explode(array("node", "other")).alias("end"),
    )
    return candidates.groupBy(col("end").alias("node")).agg(
        F.min("offer")["target"].alias("target")
    )


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["node"], batch["other"]]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoint_indices = np.unique(
            np.concatenate(edge_arrays), return_inverse=True
        )
        roots = arrays.label_components(len(nodes), *endpoint_indices.reshape(-1, 2).T)
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})
