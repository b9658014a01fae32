"""Trade data quality checks: rows dropped by interval joins, and order total reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillflow.functions.numbers import coalesce_zero
from tillflow.functions.times import event_time, parse_time
from tillflow.operators.orders import LINE_BOUNDS, PAYMENT_BOUNDS, Bounds
from tillflow.operators.products import LINE_AMOUNT_COLUMN
from tillflow.operators.skew import join_aggregates
from tillflow.schemas import MONEY_TOTAL


def find_join_losses(
    orders: DataFrame,
    details: DataFrame,
    payments: DataFrame,
    line_bounds: Bounds = LINE_BOUNDS,
    payment_bounds: Bounds = PAYMENT_BOUNDS,
) -> DataFrame:
    """Return distinct lines and payments dropped from the wide tables, with the first reason."""
    order_times = orders.select(
        col("id").alias("order_id"),
        parse_time("create_time").alias("order_time"),
        lit(True).alias("known"),
    ).distinct()

    def with_drop_reason(
        df: DataFrame, kind: str, amount_col: str, timestamp: Column, bounds: Bounds
    ) -> DataFrame:
        records = df.select(
            "id", "order_id", col(amount_col).alias("amount"), timestamp.alias("time")
        )
        reason = (
            when(col("known").isNull(), "no_order")
            .when(col("order_time").isNull() | col("time").isNull(), "bad_time")
            .when(col("time") < bounds.earliest(), "too_early")
            .when(col("time") > bounds.latest(), "too_late")
        )
        joined = (
            records.distinct()
            .join(order_times, "order_id", "left")
            .withColumn("reason", reason)
        )
        return joined.select(
            lit(kind).alias("kind"), "id", "order_id", "amount", "reason"
        )

    line_audit = with_drop_reason(
        details, "line", LINE_AMOUNT_COLUMN, parse_time("create_time"), line_bounds
    )
    paid_at = event_time("create_time", "received_at")
    payment_audit = with_drop_reason(
        payments, "payment", "total_amount", paid_at, payment_bounds
    )

    valid_line_counts = (
        line_audit.filter(col("reason").isNull()).groupBy("order_id").count()
    )
    reason = coalesce("reason", when(col("count").isNull(), "no_lines"))
    payment_audit = join_aggregates(
        payment_audit, valid_line_counts, ["order_id"], "left"
    ).withColumn("reason", reason)
    return line_audit.unionByName(payment_audit.drop("count")).filter(
        col("reason").isNotNull()
    )


def find_unreconciled_orders(
    orders: DataFrame, details: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders whose total differs from line amounts plus freight, or from payments, if any."""

    def aggregate_by_order(
        df: DataFrame, amount_col: str, count_alias: str, sum_alias: str
    ) -> DataFrame:
        deduplicated = df.select("id", "order_id", amount_col).distinct()
        return deduplicated.groupBy("order_id").agg(
            count("*").alias(count_alias), F.sum(amount_col).alias(sum_alias)
        )

    metric_cols = ["line_ct", "payment_ct", "line_amount", "paid_amount"]
    order_totals = (
        orders.select(col("id").alias("order_id"), "total_amount", "feight_fee")
        .distinct()
        .join(
            aggregate_by_order(details, LINE_AMOUNT_COLUMN, "line_ct", "line_amount"),
            "order_id",
            "left",
        )
        .join(
            aggregate_by_order(payments, "total_amount", "payment_ct", "paid_amount"),
            "order_id",
            "left",
        )
        .withColumns({name: coalesce_zero(name) for name in metric_cols})
    )
    line_gap = (
        coalesce_zero("total_amount") - coalesce_zero("feight_fee") - col("line_amount")
    )
    payment_gap = when(
        col("payment_ct") > 0, coalesce_zero("total_amount") - col("paid_amount")
    )
    reconciliation = order_totals.select(
        "order_id",
        "total_amount",
        *metric_cols,
        line_gap.cast(MONEY_TOTAL).alias("line_gap"),
        coalesce_zero(payment_gap).cast(MONEY_TOTAL).alias("payment_gap"),
    )
    return reconciliation.filter((col("line_gap") != 0) | (col("payment_gap") != 0))
