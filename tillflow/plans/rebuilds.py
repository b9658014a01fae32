"""Plans that backfill a layer in one batch, e.g. after a logic change or a lost checkpoint.

Each returns the same rows as the streaming job that normally writes the layer, without using its state.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow import backfills
from tillflow.plans.calendar import AS_OF
from tillflow.session import scratch_folder
from tillflow.sources.day_table import DayTable
from tillflow.sources.shop_tables import ShopTables


def order_wide_backfill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill enriched order lines, partitioned by date."""
    return _run_backfill(backfills.store_wide_orders, spark, data_dir, as_of=as_of)


def payment_wide_backfill(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill payments joined to their enriched order lines, partitioned by date."""
    return _run_backfill(backfills.store_wide_payments, spark, data_dir, as_of=as_of)


def visitor_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the visitor summary, partitioned by date."""
    return _run_backfill(backfills.store_visitor_stats, spark, data_dir)


def keyword_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the keyword summary, partitioned by date."""
    return _run_backfill(backfills.store_keyword_stats, spark, data_dir)


def product_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the product summary, partitioned by date."""
    return _run_backfill(backfills.store_product_stats, spark, data_dir)


def province_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the province summary, partitioned by date."""
    return _run_backfill(backfills.store_province_stats, spark, data_dir)


def province_stats_by_order_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the province summary, counting the full order total once per order line.

    This overstates sales and is intended for comparison with figures recorded the same way.
    """
    return _run_backfill(
        backfills.store_province_stats, spark, data_dir, amount="total_amount"
    )


def _run_backfill(
    backfill: Callable[..., DayTable],
    spark: SparkSession,
    data_dir: str,
    **options: object,
) -> DataFrame:
    table = backfill(
        ShopTables(spark, data_dir), scratch_folder(spark, "rebuilt"), **options
    )
    return table.read().drop("dt")
