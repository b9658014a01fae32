"""Propensity models for visit bounces and on-time order payment.

Both are logistic regressions over hashed features, so nulls and values unseen in training need no
special handling. Examples have a boolean label ``outcome`` and a date ``dt``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, substring, try_divide

from tillflow.functions.numbers import log_size, coalesce_zero
from tillflow.functions.pages import page_day
from tillflow.functions.times import from_epoch_ms, format_time
from tillflow.models.store import load_model, save_model
from tillflow.operators.orders import PAYMENT_BOUNDS, parse_orders, parse_payments
from tillflow.operators.sales import order_day
from tillflow.operators.visits import classify_bounces, select_page_fields
from tillflow.session import cached, materialize
from tillflow.sources.snapshots import replace_snapshot

BOUNCE_FEATURES = (
    "ch",
    "vc",
    "os",
    "ba",
    "is_new",
    "is_guest",
    "page_id",
    "item_type",
    "hour",
)
PAYMENT_FEATURES = ("size", "freight", "has_coupon", "has_activity", "province", "hour")

_HASH_BUCKETS = 2**12

# L2 prior strength. It is divided by the example count, so regularization weakens as data grows.
_PRIOR_STRENGTH = 10.0

# Number of score histogram bins used to approximate ROC AUC.
_SCORE_BINS = 10_000


def build_bounce_examples(pages: DataFrame) -> DataFrame:
    """Build one example per entry page, keyed by ``seq``, from features known at page load."""
    feature_cols = [f"common.{name}" for name in ("ch", "vc", "os", "ba", "is_new")]
    feature_cols += ["page.page_id", "page.item_type"]
    return classify_bounces(
        select_page_fields(pages, *feature_cols, "common.uid")
    ).select(
        "seq",
        page_day().alias("dt"),
        col("reason").isNotNull().alias("outcome"),
        *feature_cols,
        col("common.uid").isNull().alias("is_guest"),
        substring(format_time(from_epoch_ms("ts")), 12, 2).alias("hour"),
    )


def build_payment_examples(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one example per ``order_id``, using only features known at order time."""
    parsed_orders = parse_orders(orders)
    order_times = parsed_orders.select("order_id", "order_time").distinct()
    order_payments = parse_payments(payments).join(order_times, "order_id")
    on_time_payments = order_payments.filter(PAYMENT_BOUNDS.admit("payment_time"))
    examples = parsed_orders.select(
        "order_id",
        order_day(),
        F.round(log_size("total_amount"), 1).alias("size"),
        F.round(log_size("feight_fee"), 1).alias("freight"),
        (coalesce_zero("coupon_reduce_amount") > 0).alias("has_coupon"),
        (coalesce_zero("activity_reduce_amount") > 0).alias("has_activity"),
        col("province_id").cast("string").alias("province"),
        col("create_hour").alias("hour"),
    )
    joined = examples.distinct().join(
        on_time_payments.groupBy("order_id").count(), "order_id", "left"
    )
    return joined.withColumn("outcome", col("count").isNotNull()).drop("count")


def train(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression that predicts ``outcome`` from ``features``.

    Identical examples are aggregated into one weighted row, so iterations scan only distinct rows.
    """
    # Laplace smoothing: one all-null example per class keeps the probability defined without data.
    pseudo_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        (col("id") == 1).alias("outcome")
    )
    label = col("outcome").cast("double").alias("label")
    grouped = examples.unionByName(pseudo_examples, allowMissingColumns=True).groupBy(
        label, *features
    )
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=_HASH_BUCKETS
    )
    with cached(grouped.count()) as weighted:
        regression = LogisticRegression(
            weightCol="count",
            regParam=_PRIOR_STRENGTH / weighted.agg(F.sum("count")).first()[0],
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        return Pipeline(stages=[hasher, regression]).fit(weighted)


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the predicted probability as ``score``. Also supports streaming DataFrames."""
    probability = vector_to_array("probability")[1].alias("score")
    return model.transform(examples).select(*examples.columns, probability)


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Compute the example count, positive rate, mean score and ROC AUC per train/test split."""
    bins = scored.groupBy(
        "is_test", floor(col("score") * _SCORE_BINS).alias("bin")
    ).agg(
        count_if("outcome").cast("double").alias("yes"),
        count_if(~col("outcome")).cast("double").alias("no"),
        F.sum("score").alias("scores"),
    )
    negatives_below = (
        F.sum("no").over(Window.partitionBy("is_test").orderBy("bin")) - col("no") / 2
    )
    positives, negatives = F.sum("yes"), F.sum("no")
    return (
        bins.withColumn("outranked", negatives_below)
        .groupBy("is_test")
        .agg(
            (positives + negatives).cast("bigint").alias("example_ct"),
            (positives / (positives + negatives)).alias("outcome_share"),
            (F.sum("scores") / (positives + negatives)).alias("mean_score"),
            try_divide(
                F.sum(col("yes") * col("outranked")), positives * negatives
            ).alias("roc_area"),
        )
    )


def train_and_score(
    examples: DataFrame, features: Sequence[str], test_start: date, output_dir: str
) -> DataFrame:
    """Train on dates before ``test_start`` and score all examples with the saved model.

    Writes the ``model`` and its ``quality`` metrics under ``output_dir``.
    """
    spark = examples.sparkSession
    examples = materialize(
        examples.withColumn("is_test", col("dt") >= test_start), "examples"
    )
    save_model(
        spark, train(examples.filter(~col("is_test")), features), f"{output_dir}/model"
    )
    scored = score(load_model(spark, f"{output_dir}/model"), examples)
    replace_snapshot(evaluate_scores(scored), f"{output_dir}/quality")
    return scored
