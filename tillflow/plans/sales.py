"""Plans for sales reporting and auditing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow.operators import audits, baskets, journeys, lateness, products, sales
from tillflow.operators.lookups import Lookup, enrich
from tillflow.plans.calendar import AS_OF
from tillflow.sources.shop_tables import ShopTables

_TRADE_TABLES = ("order_info", "order_detail", "payment_info")


def order_amount_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily sales and payment totals across methods of aggregating order amounts."""
    tables = ShopTables(spark, data_dir)
    return sales.compare_amount_bases(tables.order_lines(), tables.read("payment_info"))


def order_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute sales to the traffic source and channel of the buyer's last click on the SKU."""
    tables = ShopTables(spark, data_dir)
    return journeys.click_attribution(tables.read("page_log"), tables.order_lines())


def sku_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's conversion funnel: impression, click, order and payment."""
    return sales.sku_conversion(ShopTables(spark, data_dir).product_events())


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines and payments dropped by the interval joins, with the reason for each."""
    return audits.find_join_losses(
        *map(ShopTables(spark, data_dir).read, _TRADE_TABLES)
    )


def live_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales and payments dropped by streaming joins with 0, 10 and 60-second watermark delays."""
    return lateness.streaming_join_losses(
        *map(ShopTables(spark, data_dir).read, _TRADE_TABLES)
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total does not reconcile with their order lines or payments."""
    return audits.find_unreconciled_orders(
        *map(ShopTables(spark, data_dir).read, _TRADE_TABLES)
    )


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-to-payment delay percentiles by day and payment type."""
    tables = ShopTables(spark, data_dir)
    return sales.payment_delay_percentiles(
        tables.read("order_info"), tables.read("payment_info")
    )


def sales_by_age_and_gender(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate sales by buyer age band, gender and product category."""
    tables = ShopTables(spark, data_dir)
    dimensions = tables.dimensions("users", "skus")
    return sales.sales_by_age_and_gender(tables.order_lines(), dimensions, as_of)


def brand_refunds_and_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's refund rate (by amount) and positive review rate."""
    tables = ShopTables(spark, data_dir)
    events = products.union_measures(
        products.product_orders(tables.order_lines()),
        products.product_actions(
            tables.read("sku_actions"), kinds=["refund", "comment"]
        ),
    )
    return sales.brand_refunds_and_reviews(
        events, tables.dimensions("skus", "trademarks")
    )


def top_skus_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three SKUs by sales amount for each category and day."""
    tables = ShopTables(spark, data_dir)
    return sales.top_skus_per_category(
        tables.order_lines(), tables.read("dim_sku_info")
    )


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased SKUs for each SKU."""
    return baskets.find_co_purchases(ShopTables(spark, data_dir).read("order_detail"))


def sku_action_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cart, favourite, refund and review events with user gender, SKU attributes and list value."""
    tables = ShopTables(spark, data_dir)
    dimensions = tables.dimensions("users", "skus", "trademarks", "categories")
    sku_columns = {
        "sku_price": "dim.price",
        "list_value": (col("sku_num") * col("dim.price")).cast("decimal(38,2)"),
        "tm_id": "dim.tm_id",
        "category3_id": "dim.category3_id",
    }
    lookups = [
        Lookup(dimensions.users, "user_id", {"user_gender": "dim.gender"}),
        Lookup(dimensions.skus, "sku_id", sku_columns),
        Lookup(dimensions.trademarks, "tm_id", {"tm_name": "dim.tm_name"}),
        Lookup(dimensions.categories, "category3_id", {"category3_name": "dim.name"}),
    ]
    actions = tables.read("sku_actions").select(
        "id", "kind", "user_id", "sku_id", "sku_num"
    )
    return enrich(actions, lookups).drop("sku_num")
