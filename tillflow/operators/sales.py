"""Sales reports over joined order lines and product events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    lit,
    unix_seconds,
    when,
)

from tillflow.codes import POSITIVE_REVIEW
from tillflow.functions.numbers import sum_money, percent, total
from tillflow.functions.times import age_years, parse_date, parse_time, shop_date
from tillflow.operators.lookups import (
    Dimensions,
    Lookup,
    lookup_dim,
    with_sku,
    with_trademark,
)
from tillflow.operators.orders import (
    PAYMENT_BOUNDS,
    parse_orders,
    parse_payments,
    payment_wide,
)
from tillflow.operators.products import LINE_AMOUNT_COLUMN
from tillflow.operators.ranking import first_per_key, top_n_per_group
from tillflow.operators.skew import join_aggregates
from tillflow.operators.summaries import product_totals, product_totals_by_order
from tillflow.session import materialize


def order_day() -> Column:
    """Return the order date in the shop's time zone, aliased as ``dt``."""
    return shop_date("order_time").alias("dt")


def compare_amount_bases(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare daily sums of line amounts, order totals per line, and order totals counted once.

    The second basis overcounts multi-line orders; this report shows by how much.
    """
    order_totals = lines.groupBy(order_day(), "order_id", "total_amount").agg(
        F.sum(LINE_AMOUNT_COLUMN).alias("line_amount"),
        F.sum("total_amount").alias("total_per_line"),
    )
    paid_lines = payment_wide(lines, parse_payments(payments)).select(
        order_day(),
        col(LINE_AMOUNT_COLUMN).alias("paid_line_amount"),
        col("total_amount").alias("paid_total_per_line"),
    )
    amount_cols = [
        "line_amount",
        "total_per_line",
        "total_per_order",
        *paid_lines.columns[1:],
    ]
    return (
        order_totals.withColumnRenamed("total_amount", "total_per_order")
        .unionByName(paid_lines, allowMissingColumns=True)
        .groupBy("dt")
        .agg(*(sum_money(name).alias(name) for name in amount_cols))
    )


def sku_conversion(events: DataFrame) -> DataFrame:
    """Compute each SKU's funnel from impression to payment, with conversion rates per step."""
    sku_events = events.filter(col("sku_id").isNotNull())
    return product_totals(
        product_totals_by_order(sku_events, "sku_id"), "sku_id"
    ).select(
        "sku_id",
        "display_ct",
        "click_ct",
        "favor_ct",
        "cart_ct",
        "order_ct",
        "paid_order_ct",
        "refund_order_ct",
        percent("click_ct", "display_ct").alias("click_pct"),
        percent("order_ct", "click_ct").alias("order_pct"),
        percent("paid_order_ct", "order_ct").alias("paid_pct"),
    )


def sales_by_age_and_gender(
    lines: DataFrame, dimensions: Dimensions, as_of: date
) -> DataFrame:
    """Aggregate buyers, orders and sales by ten-year age band on ``as_of``, gender and category."""
    age = when(
        parse_date("dim.birthday") <= lit(as_of), age_years("dim.birthday", as_of)
    )
    outputs = {"age_band": age - age % 10, "user_gender": "dim.gender"}
    enriched = lookup_dim(lines, Lookup(dimensions.users, "user_id", outputs))
    return (
        with_sku(enriched, dimensions.skus)
        .groupBy("age_band", "user_gender", "category3_id")
        .agg(
            count_distinct("user_id").alias("buyer_ct"),
            count_distinct("order_id").alias("order_ct"),
            sum_money(LINE_AMOUNT_COLUMN).alias("order_amount"),
        )
    )


def brand_refunds_and_reviews(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compute each brand's refund rate (by amount) and positive review rate from product events."""
    kind, amount = col("kind"), col("amount")
    by_sku = events.groupBy("sku_id").agg(
        F.sum(when(kind == "order", amount)).alias("order_amount"),
        F.sum(when(kind == "refund", amount)).alias("refund_amount"),
        count_if(kind == "comment").alias("comment_ct"),
        count_if(col("appraise") == POSITIVE_REVIEW).alias("good_comment_ct"),
    )
    amount_cols = ["order_amount", "refund_amount"]
    count_cols = ["comment_ct", "good_comment_ct"]
    by_brand = (
        with_sku(by_sku, dimensions.skus)
        .groupBy("tm_id")
        .agg(
            *(sum_money(c).alias(c) for c in amount_cols),
            *(total(c).alias(c) for c in count_cols),
        )
    )
    return with_trademark(by_brand, dimensions.trademarks).select(
        "tm_id",
        "tm_name",
        *amount_cols,
        *count_cols,
        percent("refund_amount", "order_amount").alias("refund_pct"),
        percent("good_comment_ct", "comment_ct").alias("good_pct"),
    )


def top_skus_per_category(
    lines: DataFrame, skus: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the best-selling SKUs per day and category, with their share of category sales."""
    keys = ["dt", "category3_id"]
    sku_sales = (
        lines.filter(col("sku_id").isNotNull())
        .groupBy(order_day(), "sku_id")
        .agg(
            total("sku_num").alias("order_sku_num"),
            sum_money(LINE_AMOUNT_COLUMN).alias("order_amount"),
        )
        .filter(col("order_amount") > 0)
        .transform(with_sku, skus)
        .select(*keys, "sku_id", "order_sku_num", "order_amount")
        .transform(materialize, "sold")
    )
    top_skus = top_n_per_group(sku_sales, keys, [desc("order_amount"), "sku_id"], limit)
    totals = sku_sales.groupBy(*keys).agg(
        sum_money("order_amount").alias("category_amount")
    )
    share = percent("order_amount", "category_amount").alias("share_pct")
    return join_aggregates(top_skus, totals, keys, "inner").select(
        *keys, "place", "sku_id", "order_sku_num", "order_amount", share
    )


def payment_delay_percentiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute exact percentiles of seconds from order to first payment, by day and payment type.

    Percentiles come from a histogram with one-second bins, so no task sorts a full day of orders.
    """
    paid_at = parse_time("create_time").alias("paid_at")
    delay = unix_seconds("paid_at") - unix_seconds("order_time")
    delays = (
        parse_orders(orders.select("id", "create_time").distinct())
        .join(payments.select("id", "order_id", "payment_type", paid_at), "order_id")
        .select("order_id", "id", order_day(), "payment_type", delay.alias("delay"))
        .filter(col("delay") >= 0)
    )
    keys = ["dt", "payment_type"]
    histogram = (
        first_per_key(delays, ["order_id"], ["delay", "id"])
        .groupBy(*keys, "delay")
        .count()
    )

    window = Window.partitionBy(*keys)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("delay")),
            "all": F.sum("count").over(window),
        }
    )

    def percentile(pct: int) -> Column:
        meets_threshold = col("reached") * 100 >= col("all") * pct
        return F.min(when(meets_threshold, col("delay"))).alias(f"p{pct}_s")

    is_over_limit = col("delay") > PAYMENT_BOUNDS.upper.total_seconds()
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("order_ct"),
        total(when(is_over_limit, col("count"))).alias("over_limit_ct"),
        *map(percentile, (50, 90, 99)),
    )
