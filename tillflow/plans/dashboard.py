"""Plans that write one day's summary table and then run a dashboard query against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow import backfills, dashboard
from tillflow.functions.days import Days
from tillflow.functions.times import resolve_day
from tillflow.operators.lookups import Dimensions
from tillflow.operators.products import product_orders
from tillflow.operators.summaries import enrich_product_stats, product_stats
from tillflow.plans.calendar import REPORT_DAY
from tillflow.session import scratch_folder
from tillflow.sources.day_table import DayTable, replace_stats
from tillflow.sources.shop_tables import ShopTables


def gmv(spark: SparkSession, data_dir: str, day: int = REPORT_DAY) -> DataFrame:
    """Return the day's total order amount (GMV)."""
    return dashboard.gmv(_build_product_order_stats(spark, data_dir, day), day)


def province_amounts(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY
) -> DataFrame:
    """Return the day's order amount by province."""
    tables = ShopTables(spark, data_dir)
    scratch_dir = scratch_folder(spark, "province-stats")
    stats = backfills.store_province_stats(
        tables, scratch_dir, days=_single_day_range(day)
    )
    return dashboard.province_amounts(stats, day)


def top_brands(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY, limit: int = 10
) -> DataFrame:
    """Return the day's best-selling brands."""
    stats = _build_product_order_stats(spark, data_dir, day, "skus", "trademarks")
    return dashboard.top_trademarks(stats, day, limit)


def top_categories(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY, limit: int = 10
) -> DataFrame:
    """Return the day's best-selling categories."""
    stats = _build_product_order_stats(spark, data_dir, day, "skus", "categories")
    return dashboard.top_categories(stats, day, limit)


def top_products(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY, limit: int = 10
) -> DataFrame:
    """Return the day's best-selling products with their order counts."""
    return dashboard.top_spus(
        _build_product_order_stats(spark, data_dir, day, "skus", "spus"), day, limit
    )


def top_keywords(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY, limit: int = 20
) -> DataFrame:
    """Return the day's top search keywords with their weighted counts."""
    tables = ShopTables(spark, data_dir)
    scratch_dir = scratch_folder(spark, "keyword-stats")
    stats = backfills.store_keyword_stats(tables, scratch_dir, _single_day_range(day))
    return dashboard.top_keywords(stats, day, limit)


def visitors_by_flag(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY
) -> DataFrame:
    """Return the day's visitor measures by new-visitor flag."""
    return dashboard.visitors_by_new_flag(
        _build_visitor_stats(spark, data_dir, day), day
    )


def visitor_comparison(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY
) -> DataFrame:
    """Compare the day's new and returning visitors."""
    return dashboard.visitor_comparison(_build_visitor_stats(spark, data_dir, day), day)


def visitors_by_hour(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY
) -> DataFrame:
    """Return the day's hourly traffic, omitting hours with no traffic."""
    return dashboard.visitors_by_hour(_build_visitor_stats(spark, data_dir, day), day)


def hourly_series(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY
) -> DataFrame:
    """Return the day's traffic as a zero-filled 24-hour series."""
    return dashboard.hourly_series(_build_visitor_stats(spark, data_dir, day), day)


def _build_product_order_stats(
    spark: SparkSession, data_dir: str, day: int, *kinds: str
) -> DayTable:
    """Build a product stats table from order events, enriched with the dimensions in ``kinds``."""
    tables = ShopTables(spark, data_dir).around(_single_day_range(day))
    dimensions = tables.dimensions(*kinds) if kinds else Dimensions()
    stats = enrich_product_stats(
        product_stats(product_orders(tables.order_lines())), dimensions
    )
    return replace_stats(stats, scratch_folder(spark, "product-stats"))


def _build_visitor_stats(spark: SparkSession, data_dir: str, day: int) -> DayTable:
    tables = ShopTables(spark, data_dir)
    scratch_dir = scratch_folder(spark, "visitor-stats")
    return backfills.store_visitor_stats(tables, scratch_dir, _single_day_range(day))


def _single_day_range(day: int) -> Days:
    return Days(resolve_day(day), resolve_day(day))
