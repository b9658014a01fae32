"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit

from tillflow.functions.numbers import log_size, sum_money
from tillflow.functions.times import shop_date
from tillflow.models.store import save_model
from tillflow.operators.orders import parse_orders
from tillflow.session import materialize

RFM_COLUMNS = ("recency_days", "order_ct", "order_amount")


def compute_rfm(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each user's days from last order to ``as_of``, order count and total amount."""
    parsed_orders = parse_orders(orders).select(
        "order_id", "user_id", "order_time", "total_amount"
    )
    return (
        parsed_orders.filter(col("user_id").isNotNull())
        .distinct()
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), shop_date(F.max("order_time"))).alias("recency_days"),
            count("*").alias("order_ct"),
            sum_money("total_amount").alias("order_amount"),
        )
    )


def with_feature_vector(rfm: DataFrame) -> DataFrame:
    """Add the feature vector ``point``, log-scaled so that outliers do not dominate the model."""
    return rfm.withColumn("point", array_to_vector(array(*map(log_size, RFM_COLUMNS))))


def segment_buyers(rfm: DataFrame, model_path: str, num_segments: int = 5) -> DataFrame:
    """Assign each buyer a ``segment`` with k-means, and save the fitted scaler and centroids."""
    rfm = materialize(rfm, "buyers")
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=0
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(with_feature_vector(rfm))
    save_model(rfm.sparkSession, model, model_path)
    return model.transform(with_feature_vector(rfm)).select(*rfm.columns, "segment")
