"""Plans that run the trade, product and full warehouse pipelines end to end."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillflow.functions.numbers import sum_money, total
from tillflow.operators.lookups import with_sku, with_trademark
from tillflow.operators.products import union_measures
from tillflow.operators.summaries import PRODUCT_AMOUNTS, PRODUCT_COUNTS
from tillflow.operators.visits import VISITOR_MEASURES
from tillflow.plans.replay import Replay
from tillflow.session import concurrently
from tillflow.sources.day_table import DayTable
from tillflow.sources.dimension_store import DimensionStore
from tillflow.sources.shop_tables import PRODUCT_DIMENSIONS
from tillflow.sources.topics import write_topic
from tillflow.streaming.runtime import Mode, end_input
from tillflow.streaming.warehouse import (
    Warehouse,
    run_product_pipeline,
    run_trade_pipeline,
    run_warehouse_pipeline,
)

_SUMMARY_MEASURES = {
    "visitor_stats": VISITOR_MEASURES,
    "keyword_stats": ("ct",),
    "province_stats": ("order_amount", "order_count"),
    "product_stats": (*PRODUCT_COUNTS, *PRODUCT_AMOUNTS),
}

_TRIGGER_INTERVAL = timedelta(milliseconds=500)

# Jobs that buffer rows until the watermark advances.
_WATERMARK_DELAYED_JOBS = {"bounces", *_SUMMARY_MEASURES}


def trade_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trade pipeline on the CDC feed and return daily sales and payments by province."""
    replay = Replay(spark, data_dir, "db_changes")
    warehouse = _with_stored_dimensions(replay, "provinces")
    cdc_feed = replay.source("db_changes")
    rules = replay.source("route_rules")
    run_trade_pipeline(spark, cdc_feed, rules, warehouse, replay.run())
    measures = ("order_amount", "payment_amount", "order_ct", "paid_order_ct")
    sales_df = DayTable(spark, warehouse.summary("daily_sales")).read()
    return sales_df.select("dt", "province_id", "province_name", *measures)


def product_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product pipeline on the log and CDC feeds and return daily SKU metrics with brands."""
    replay = Replay(spark, data_dir, "log_lines", "db_changes")
    warehouse = _with_stored_dimensions(replay, *PRODUCT_DIMENSIONS)
    inputs = map(replay.source, ("log_lines", "db_changes", "route_rules"))
    run_product_pipeline(spark, *inputs, warehouse, replay.run())
    stats_df = DayTable(spark, warehouse.summary("product_stats")).read()
    daily_df = stats_df.groupBy("dt", "sku_id").agg(
        *(total(name).alias(name) for name in PRODUCT_COUNTS),
        *(sum_money(name).alias(name) for name in PRODUCT_AMOUNTS),
    )
    dimensions = DimensionStore(spark, warehouse.dimension_store).dimensions(
        "skus", "trademarks"
    )
    enriched_df = with_trademark(
        with_sku(daily_df, dimensions.skus), dimensions.trademarks
    )
    return enriched_df.select(
        "dt", "sku_id", "tm_id", "tm_name", *PRODUCT_COUNTS, *PRODUCT_AMOUNTS
    )


def warehouse_live_run(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 2,
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Run all jobs concurrently with their live watermark delays while input is published.

    The stored log and CDC feed are published in arrival order, in ``deliveries`` batches. ``grace``
    extends every delay. Returns the daily total of every measure in the four summary tables.
    """
    replay = Replay(spark, data_dir, "log_lines", "db_changes")
    warehouse = _with_stored_dimensions(replay)
    raw_log = warehouse.topic("ods_base_log")
    cdc_feed = warehouse.topic("captured_changes")
    run = replace(
        replay.run(), mode=Mode.LIVE, trigger=_TRIGGER_INTERVAL, batch_limit=None
    )
    run = replace(run, keep_late=False, grace=grace)
    dictionary = replay.source("search_words")
    rules = replay.source("route_rules")
    log_batches, cdc_batches = (
        replay.deliveries(table, deliveries) for table in ("log_lines", "db_changes")
    )

    def publish_next_batch() -> None:
        write_topic(next(log_batches), raw_log)
        write_topic(next(cdc_batches), cdc_feed)

    def drain_and_stop(name: str) -> None:
        jobs[name].processAllAvailable()
        if name in _WATERMARK_DELAYED_JOBS:
            end_input(spark, run.child(name).checkpoint)
            jobs[name].processAllAvailable()
        jobs[name].stop()

    publish_next_batch()
    jobs = run_warehouse_pipeline(
        spark, raw_log, dictionary, cdc_feed, rules, warehouse, run
    )
    try:
        for _ in range(deliveries - 1):
            jobs["split_logs"].processAllAvailable()
            jobs["capture"].processAllAvailable()
            publish_next_batch()
        # Jobs are in topological order, so each has all of its input by the time it is drained.
        for name in jobs:
            if name not in _SUMMARY_MEASURES:
                drain_and_stop(name)
        concurrently(
            spark, *(partial(drain_and_stop, name) for name in _SUMMARY_MEASURES)
        )
    finally:
        jobs.stop()
    return union_measures(
        *(_daily_totals(spark, warehouse, name) for name in _SUMMARY_MEASURES)
    )


def _with_stored_dimensions(replay: Replay, *kinds: str) -> Warehouse:
    warehouse = Warehouse(replay.path("warehouse"))
    store = DimensionStore(replay.spark, warehouse.dimension_store)
    store.load_dimensions(replay.tables.dimensions(*kinds))
    return warehouse


def _daily_totals(spark: SparkSession, warehouse: Warehouse, summary: str) -> DataFrame:
    measures = list(_SUMMARY_MEASURES[summary])
    stats_df = DayTable(spark, warehouse.summary(summary)).read()
    daily_df = stats_df.groupBy(lit(summary).alias("summary"), "dt").agg(
        count("*").alias("row_ct"), *(sum_money(name).alias(name) for name in measures)
    )
    return daily_df.unpivot(["summary", "dt", "row_ct"], measures, "measure", "total")
