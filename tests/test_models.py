"""Evaluate the models on held-out days, using independently computed metrics."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.support import assert_matches_sql, data_dir, connect_duckdb, create_df
from tillflow.models import propensity, recommendations, segments
from tillflow.models.store import load_model
from tillflow.plans import models, models_sql
from tillflow.sources.snapshots import read_snapshot


def roc_area(y_true, scores):
    positives = scores[y_true][:, None]
    negatives = scores[~y_true][None, :]
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


@pytest.mark.parametrize(
    ("plan", "labels", "least_area"),
    [
        (models.bounce_model, models_sql.BOUNCE_LABELS, 0.58),
        (models.payment_model, models_sql.PAYMENT_LABELS, 0.62),
    ],
    ids=["bounce", "payment"],
)
def test_scores_meet_min_auc_and_are_calibrated(
    spark, tmp_path, plan, labels, least_area
):
    scored_df = plan(spark, data_dir("sf0.01"), str(tmp_path))
    assert_matches_sql(scored_df.drop("score"), labels, data_dir("sf0.01"))

    _, _, y_true, scores = map(
        np.array, zip(*scored_df.filter("is_test").collect(), strict=True)
    )
    assert roc_area(y_true, scores) >= least_area
    assert abs(scores.mean() - y_true.mean()) <= 0.08
    metrics = read_snapshot(spark, f"{tmp_path}/quality").filter("is_test").first()
    assert metrics.example_ct == len(scores)
    assert metrics.roc_area == pytest.approx(roc_area(y_true, scores), abs=0.002)


@pytest.mark.parametrize(
    ("plan", "labels"),
    [
        (models.bounce_model, models_sql.BOUNCE_LABELS),
        (models.payment_model, models_sql.PAYMENT_LABELS),
    ],
    ids=["bounce", "payment"],
)
def test_edge_case_rows_get_valid_probabilities(spark, odd_dir, plan, labels):
    scored_df = plan(spark, odd_dir)
    assert_matches_sql(
        scored_df.filter("score BETWEEN 0 AND 1").drop("score"), labels, odd_dir
    )


def test_empty_training_set_predicts_probability_of_one_half(spark):
    schema = "outcome boolean, ch string"
    model = propensity.train(create_df(spark, [], schema), ["ch"])
    scored_df = propensity.score(
        model, create_df(spark, [(True, "unseen"), (True, None)], schema)
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([0.5, 0.5])


def validate_recommendations(spark, input_dir, output_dir):
    """Validate each user's top-10 list.

    Return three dicts keyed by user: recommended SKUs, purchase history, and SKUs first
    ordered in the test period.
    """
    histories = defaultdict(set)
    held_out = defaultdict(set)
    with connect_duckdb(input_dir) as connection:
        for user, sku, is_history in connection.sql(
            models_sql.USER_SKU_INTERACTIONS
        ).fetchall():
            (histories if is_history else held_out)[user].add(sku)
    catalogue = set().union(*histories.values())

    rows_by_user = defaultdict(list)
    for row in sorted(
        models.sku_recommendations(spark, input_dir, output_dir).collect()
    ):
        rows_by_user[row.user_id].append(row)
    assert rows_by_user.keys() <= histories.keys()
    for user, history in histories.items():
        rows, eligible = rows_by_user[user], catalogue - history
        assert [row.place for row in rows] == list(range(1, min(10, len(eligible)) + 1))
        assert len({row.sku_id for row in rows} & eligible) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )

    recommended = {
        user: {row.sku_id for row in rows} for user, rows in rows_by_user.items()
    }
    new_skus = {user: held_out[user] - history for user, history in histories.items()}
    return (
        recommended,
        histories,
        {user: skus for user, skus in new_skus.items() if skus},
    )


def test_recommendations_outperform_popularity_baseline(spark, tmp_path):
    recommended, histories, new_skus = validate_recommendations(
        spark, data_dir("sf0.01"), str(tmp_path)
    )
    sku_counts = Counter(sku for history in histories.values() for sku in history)
    ranked_skus = sorted(sku_counts, key=lambda sku: (-sku_counts[sku], sku))

    def recommend_popular(user):
        return set(
            islice((sku for sku in ranked_skus if sku not in histories[user]), 10)
        )

    hits = sum(bool(skus & recommended[user]) for user, skus in new_skus.items())
    baseline_hits = sum(
        bool(skus & recommend_popular(user)) for user, skus in new_skus.items()
    )
    assert hits > baseline_hits
    assert read_snapshot(spark, f"{tmp_path}/hits").first() == (
        len(new_skus),
        hits,
        baseline_hits,
    )


def test_user_with_few_eligible_skus_is_recommended_all_of_them(
    spark, odd_dir, tmp_path
):
    validate_recommendations(spark, odd_dir, str(tmp_path))


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_user_embeddings_match_iterated_means_with_bounded_shuffle(spark, tmp_path):
    num_users, num_skus, steps = 4_000, 3_000, 2
    sampled_skus = (
        np.random.default_rng(0).integers(num_skus, size=(num_users, 5)).tolist()
    )
    pairs = [
        (user, sku) for user in range(num_users) for sku in {0, *sampled_skus[user]}
    ]
    pairs_df = spark.createDataFrame(pairs, "user_id long, sku_id long")
    pairs_df.repartition(8).write.parquet(f"{tmp_path}/histories")
    history_df = spark.read.parquet(f"{tmp_path}/histories")
    popularity_df = recommendations.compute_sku_popularity(history_df)

    bytes_before = get_shuffle_write_bytes(spark)
    actual = sorted(
        recommendations.compute_user_embeddings(
            history_df, popularity_df, steps=steps
        ).collect()
    )
    assert get_shuffle_write_bytes(spark) - bytes_before < 200 * len(pairs) * (
        2 * steps + 1
    )

    def average_by_key(keys, vectors):
        sums = np.zeros((keys.max() + 1, vectors.shape[1]))
        np.add.at(sums, keys, vectors)
        return sums / np.bincount(keys).clip(1)[:, None]

    user, sku = np.array(pairs).T
    hashes_df = spark.range(num_skus).select(
        *(xxhash64("id", lit(dim + 1)) for dim in range(64))
    )
    initial_vectors = (
        np.array(hashes_df.collect())[sku]
        / 2.0**63
        / np.sqrt(np.bincount(sku))[sku, None]
    )
    expected = average_by_key(user, initial_vectors)
    for _ in range(steps):
        expected = average_by_key(user, average_by_key(sku, expected[user])[sku])
    error = np.array([row.taste.toArray() for row in actual]) - expected
    assert abs(error).max() < 1e-4 * abs(expected).max()


def test_segments_are_compact_and_reproducible_from_saved_model(spark, tmp_path):
    buyers_df = models.buyer_segments(spark, data_dir("sf0.01"), str(tmp_path))
    assert_matches_sql(
        buyers_df.drop("segment"), models_sql.BUYER_RFM, data_dir("sf0.01")
    )

    data = np.array(
        buyers_df.select(*segments.RFM_COLUMNS, "segment").collect(), dtype=float
    )
    features, labels = np.log1p(data[:, :3].clip(min=0)), data[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.45 * (features**2).sum()

    features_df = segments.with_feature_vector(
        buyers_df.withColumnRenamed("segment", "before")
    )
    saved_model = load_model(spark, f"{tmp_path}/model")
    assert saved_model.transform(features_df).filter("segment != before").isEmpty()


def test_edge_case_buyers_get_valid_segments(spark, odd_dir):
    buyers_df = models.buyer_segments(spark, odd_dir).filter("segment BETWEEN 0 AND 4")
    assert_matches_sql(buyers_df.drop("segment"), models_sql.BUYER_RFM, odd_dir)
