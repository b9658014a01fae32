"""Plans that train a model, save it with an evaluation report, and return its predictions.

Each writes its outputs to ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.models import propensity, recommendations, segments
from tillflow.plans.calendar import AS_OF, TEST_FROM
from tillflow.session import scratch_folder
from tillflow.sources.shop_tables import ShopTables


def bounce_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the bounce label and predicted bounce probability for each entry page view."""
    examples = propensity.build_bounce_examples(
        ShopTables(spark, data_dir).read("page_log")
    )
    folder = folder or scratch_folder(spark, "bounce-model")
    scored = propensity.train_and_score(
        examples, propensity.BOUNCE_FEATURES, TEST_FROM, folder
    )
    return scored.select("seq", "is_test", col("outcome").alias("bounced"), "score")


def payment_model(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the on-time payment label and predicted probability for each order."""
    tables = ShopTables(spark, data_dir)
    examples = propensity.build_payment_examples(
        tables.read("order_info"), tables.read("payment_info")
    )
    folder = folder or scratch_folder(spark, "payment-model")
    scored = propensity.train_and_score(
        examples, propensity.PAYMENT_FEATURES, TEST_FROM, folder
    )
    return scored.select("order_id", "is_test", col("outcome").alias("paid"), "score")


def sku_recommendations(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Recommend ten SKUs per user, excluding those already ordered, added to cart or favourited."""
    tables = ShopTables(spark, data_dir)
    fact_tables = map(tables.read, ("order_info", "order_detail", "sku_actions"))
    folder = folder or scratch_folder(spark, "recommendations")
    interactions = recommendations.build_interactions(*fact_tables)
    return recommendations.train_and_recommend(interactions, TEST_FROM, folder)


def buyer_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value (RFM) and assign one of five segments."""
    rfm = segments.compute_rfm(ShopTables(spark, data_dir).read("order_info"), AS_OF)
    return segments.segment_buyers(
        rfm, f"{folder or scratch_folder(spark, 'segments')}/model"
    )
