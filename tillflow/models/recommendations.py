"""Personalized SKU recommendations from orders, carts and favourites.

Users are clustered by embeddings learned from the full interaction history. A user's score for a
SKU is its share of their cluster's histories plus its global share, and the top SKUs are found
without scoring the whole catalogue. No SKU-SKU or user-user pairs are generated, so the cost is
linear in the history size, even for a user who has interacted with every SKU.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    rint,
    sequence,
    sqrt,
    transform,
    unix_seconds,
    when,
    xxhash64,
)

from tillflow.functions.numbers import coalesce_zero
from tillflow.functions.times import parse_time, shop_date
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.sequences import Sequences
from tillflow.operators.skew import find_hot_key_boundaries, join_aggregates
from tillflow.session import materialize
from tillflow.sources.snapshots import replace_snapshot

_USER_SKU_KEY = ["user_id", "sku_id"]

# Cap the number of clusters because the centroids are broadcast to every task.
_MAX_CLUSTERS = 2_000

_MAX_QUANTIZED_VALUE = 2**15 - 1


def build_interactions(
    orders: DataFrame, details: DataFrame, actions: DataFrame
) -> DataFrame:
    """Combine order, cart and favourite events into timestamped user-SKU interactions."""
    columns = [*_USER_SKU_KEY, parse_time("create_time").alias("time")]
    order_lines = details.select("order_id", "sku_id").join(
        orders, col("order_id") == col("id")
    )
    action_events = actions.filter(col("kind").isin("cart", "favor")).select(
        *columns, "kind"
    )
    return action_events.unionByName(
        order_lines.select(*columns, lit("order").alias("kind"))
    ).dropna()


def build_user_histories(interactions: DataFrame) -> DataFrame:
    """Return each user's distinct SKUs, numbered by ``step`` in order of first interaction."""
    first_seen = interactions.groupBy(*_USER_SKU_KEY).agg(
        unix_seconds(F.min("time")).alias("first")
    )
    return _with_row_number(first_seen, ["user_id"], ["first", "sku_id"], "step").drop(
        "first"
    )


def compute_sku_popularity(histories: DataFrame) -> DataFrame:
    """Compute each SKU's user count, history ``share`` and ``rank``; ties go to the lowest id."""
    user_counts = histories.groupBy("sku_id").agg(count("*").alias("user_ct"))
    share = col("user_ct") / histories.agg(count("*")).scalar()
    with_sort_key = user_counts.withColumns(
        {"share": share, "fewest_last": -col("user_ct")}
    )
    return _with_row_number(with_sort_key, [], ["fewest_last", "sku_id"], "rank").drop(
        "fewest_last"
    )


def compute_user_embeddings(
    histories: DataFrame, popularity: DataFrame, num_dims: int = 64, steps: int = 4
) -> DataFrame:
    """Compute a ``taste`` embedding per user, such that similar histories give similar vectors.

    SKU embeddings are initialized randomly. Each of the ``steps`` power iterations sets users to
    the mean of their SKUs and SKUs to the mean of their users, approaching the dominant directions.
    Every update shuffles one vector per history row, so vectors are quantized to 16-bit components.
    """
    hot_keys = {
        key: list(find_hot_key_boundaries(histories, key)) for key in _USER_SKU_KEY
    }
    vector_sum = array(
        *(F.sum(col("units")[dim] * col("unit")) for dim in range(num_dims))
    )

    def average_by(key: str, embeddings: DataFrame, join_key: str) -> DataFrame:
        joined = join_aggregates(histories, embeddings, [join_key], "inner")
        is_hot = col(key).isin(hot_keys[key]).eqNullSafe(True)
        # A partial sum is 4x the size of a quantized vector, so only aggregate hot keys map-side.
        hot_sums, cold_sums = (
            df.groupBy(key).agg(vector_sum.alias("point"), count("*").alias("point_ct"))
            for df in (joined.filter(is_hot), joined.filter(~is_hot).repartition(key))
        )
        scale = (col("unit") / col("point_ct")).alias("unit")
        return materialize(
            _quantize_points(hot_sums.union(cold_sums)).select(key, "units", scale),
            "points",
        )

    initial_vector = transform(
        sequence(lit(1), lit(num_dims)),
        lambda dim: xxhash64("sku_id", dim) / 2.0**63 / sqrt("user_ct"),
    )
    sku_embeddings = _quantize_points(
        popularity.select("sku_id", initial_vector.alias("point"))
    )
    for _ in range(steps):
        sku_embeddings = average_by(
            "sku_id", average_by("user_id", sku_embeddings, "sku_id"), "user_id"
        )
    user_embeddings = average_by("user_id", sku_embeddings, "sku_id").repartition(
        "user_id"
    )
    dequantized = array_to_vector(transform("units", lambda value: value * col("unit")))
    ordered = user_embeddings.sortWithinPartitions("user_id").select(
        "user_id", dequantized.alias("taste")
    )
    return materialize(ordered, "tastes")


def cluster_users(histories: DataFrame, popularity: DataFrame) -> DataFrame:
    """Assign each user a k-means cluster, ``group``; k grows as the square root of the SKU count."""
    if not (num_skus := popularity.count()):
        return histories.select("user_id", lit(0).alias("group"))
    num_clusters = min(2 * math.isqrt(num_skus), _MAX_CLUSTERS)
    stages = [
        StandardScaler(
            inputCol="taste", outputCol="centred", withMean=True, withStd=False
        ),
        Normalizer(inputCol="centred", outputCol="features"),
        KMeans(
            k=num_clusters, predictionCol="group", initMode="random", maxIter=8, seed=0
        ),
    ]
    embeddings = compute_user_embeddings(histories, popularity)
    return (
        Pipeline(stages=stages)
        .fit(embeddings)
        .transform(embeddings)
        .select("user_id", "group")
    )


def recommend(
    histories: DataFrame,
    popularity: DataFrame,
    groups: DataFrame | None,
    top_n: int = 10,
) -> DataFrame:
    """Return each user's ``top_n`` unseen SKUs, by global popularity if ``groups`` is None."""
    # For a user with m SKUs, the first m + top_n ranks contain enough unseen candidates. Each
    # history row looks up one of those ranks, and the first row also looks up ranks 1 to top_n.
    step = col("step")
    ranks = explode(sequence(when(step == 1, 1).otherwise(step + top_n), step + top_n))
    candidates = histories.select("user_id", ranks.alias("rank")).join(
        popularity, "rank"
    )
    candidates = candidates.select(*_USER_SKU_KEY, col("share").alias("score"))
    if groups is not None:
        clustered = materialize(histories.join(groups, "user_id"), "grouped")
        probes = clustered.select("user_id", "group", ranks.alias("rank"))
        cluster_candidates = probes.join(
            _rank_skus_per_cluster(clustered, popularity), ["group", "rank"]
        )
        candidates = candidates.union(
            cluster_candidates.select(*_USER_SKU_KEY, "score")
        )

    scored = candidates.groupBy(*_USER_SKU_KEY).agg(F.max("score").alias("score"))
    unseen = scored.join(histories, _USER_SKU_KEY, "left_anti")
    top_skus = top_n_per_group(unseen, ["user_id"], [desc("score"), "sku_id"], top_n)
    return top_skus.select("user_id", "place", "sku_id", "score")


def evaluate_hits(
    histories: DataFrame,
    test_orders: DataFrame,
    personalized: DataFrame,
    baseline: DataFrame,
) -> DataFrame:
    """Count known users who ordered an unseen SKU, and those with a hit from each recommender."""
    ground_truth = (
        test_orders.select(*_USER_SKU_KEY)
        .join(histories, _USER_SKU_KEY, "left_anti")
        .join(histories.filter(col("step") == 1), "user_id", "left_semi")
    )
    recs_by_metric = {"personal_hits": personalized, "popular_hits": baseline}
    for name, recs in recs_by_metric.items():
        ground_truth = ground_truth.join(
            recs.select(*_USER_SKU_KEY, col("place").alias(name)), _USER_SKU_KEY, "left"
        )
    user_hits = ground_truth.groupBy("user_id").agg(
        *(F.min(name).alias(name) for name in recs_by_metric)
    )
    return user_hits.agg(
        count("*").alias("test_users"), *(count(n).alias(n) for n in recs_by_metric)
    )


def train_and_recommend(
    interactions: DataFrame, test_start: date, output_dir: str
) -> DataFrame:
    """Train on ``interactions`` before ``test_start`` and evaluate on orders from that date on.

    Writes ``recommendations`` and ``hits`` under ``output_dir`` and returns the recommendations.
    """
    is_train = shop_date("time") < test_start
    histories = build_user_histories(interactions.filter(is_train))
    popularity = compute_sku_popularity(histories)
    personalized = recommend(
        histories, popularity, cluster_users(histories, popularity)
    )
    snapshot = replace_snapshot(personalized, f"{output_dir}/recommendations")

    test_orders = interactions.filter(~is_train & (col("kind") == "order"))
    baseline = recommend(histories, popularity, groups=None)
    replace_snapshot(
        evaluate_hits(histories, test_orders, snapshot, baseline), f"{output_dir}/hits"
    )
    return snapshot


def _quantize_points(points: DataFrame) -> DataFrame:
    """Quantize ``point`` to 16-bit ``units`` with a per-vector absmax scale factor, ``unit``."""
    max_abs = greatest(array_max("point"), -array_min("point"))
    scaled = points.withColumn(
        "unit", when(max_abs > 0, max_abs / _MAX_QUANTIZED_VALUE).otherwise(1.0)
    )
    quantized = transform(
        "point", lambda value: rint(value / col("unit")).cast("smallint")
    )
    return scaled.withColumn("units", quantized).drop("point")


def _rank_skus_per_cluster(clustered: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the ``score`` and ``rank`` of every SKU in each cluster's histories."""
    sizes = clustered.groupBy("group").agg(count("*").alias("size"))
    counts = join_aggregates(
        clustered.groupBy("group", "sku_id").count(), sizes, ["group"], "inner"
    )
    score = col("count") / col("size") + col("share")
    scored = counts.join(popularity, "sku_id").select(
        "group", "sku_id", score.alias("score")
    )
    with_sort_key = scored.withColumn("worst_last", -col("score"))
    return _with_row_number(with_sort_key, ["group"], ["worst_last", "sku_id"], "rank")


def _with_row_number(
    df: DataFrame, partition_by: list[str], order_by: list[str], output_col: str
) -> DataFrame:
    df = materialize(df, "unnumbered")
    numbered = Sequences(df, partition_by, order_by).with_running_sum(
        df, **{output_col: lit(1)}
    )
    return materialize(
        numbered.withColumn(output_col, coalesce_zero(output_col) + 1), output_col
    )
