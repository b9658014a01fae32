"""Identity resolution: group devices that are linked through shared logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    when,
)

from tillflow.functions.numbers import total
from tillflow.operators.skew import join_aggregates
from tillflow.session import materialize


def resolve_device_identities(pages: DataFrame) -> DataFrame:
    """Map each device to its group's lowest device ID, with the group's device and user counts."""
    uid = nullif(col("common.uid"), lit("")).alias("uid")
    device_users = materialize(pages.select("mid", uid).distinct(), "logins")
    logins = device_users.filter(col("uid").isNotNull())

    # Represent each user by their lowest device ID so that the graph contains only devices.
    min_devices = logins.groupBy("uid").agg(F.min("mid").alias("low"))
    edges = join_aggregates(logins, min_devices, ["uid"], "inner").select(
        col("mid").alias("high"), "low"
    )
    roots = connected_components(edges).select(col("high").alias("mid"), "low")

    users = min_devices.select(col("low").alias("mid"), lit(1).alias("users"))
    devices = (
        device_users.select("mid", lit(0).alias("users"))
        .unionByName(users)
        .groupBy("mid")
        .agg(F.sum("users").alias("users"))
        .join(roots, "mid", "left")
        .select("mid", coalesce("low", "mid").alias("identity_mid"), "users")
    )
    group_counts = devices.groupBy("identity_mid").agg(
        count("*").alias("device_ct"), total("users").alias("user_ct")
    )
    return join_aggregates(
        devices.drop("users"), group_counts, ["identity_mid"], "inner"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``high``-to-``low`` edges to one from each non-root node to its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count, and each iteration halves
    a chain. Neighbours of high-degree nodes are only aggregated or joined, never collected.
    """
    edges = edges.filter(col("high") != col("low"))
    while True:
        edges = materialize(edges.distinct(), "edges")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_aggregates(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    joined = join_aggregates(edges, _min_neighbours(edges), ["high"], "inner")
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(node.alias("high"), col("lowest").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
