"""Plans for visitor traffic and user journey analytics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow import backfills, schemas
from tillflow.functions.pages import page_day
from tillflow.operators import identity, journeys, lateness, sketches, summaries, visits
from tillflow.plans.replay import Replay
from tillflow.session import concurrently, scratch_folder
from tillflow.sources.day_table import DayTable
from tillflow.sources.shop_tables import ShopTables
from tillflow.sources.topics import read_topic
from tillflow.streaming.logs import find_bounces, find_unique_visits
from tillflow.streaming.summaries import summarize_visitors
from tillflow.streaming.warehouse import Warehouse, run_traffic_pipeline

_PAGE_COLUMNS = ("page.page_id", "common.ar", "common.ch", "common.vc", "common.is_new")

# Bounce latency doesn't matter in a replay, and longer slots mean fewer pages are buffered twice.
_REPLAY_SLOT = timedelta(minutes=10)


def unique_visit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first entry page per device and day, and return the unique-visit records."""
    replay = Replay(spark, data_dir, "page_log")
    _start_unique_visits(replay).awaitTermination()
    visits_df = read_topic(spark, replay.path("visits"), schemas.PAGE_VIEW)
    return visits_df.select(
        "mid", page_day().alias("dt"), "seq", "ts", *_PAGE_COLUMNS, "common.uid"
    )


def bounce_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions that ended on their entry page and return the bounce records."""
    replay = Replay(spark, data_dir, "page_log")
    _start_bounces(replay).awaitTermination()
    schema = schemas.struct(schemas.PAGE_VIEW, reason=schemas.TEXT)
    bounces_df = read_topic(spark, replay.path("bounces"), schema)
    return bounces_df.select("seq", "mid", "ts", *_PAGE_COLUMNS, "reason")


def visitor_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page views, unique visits and bounces, and return the visitor summary."""
    replay = Replay(spark, data_dir, "page_log")
    # Starting a sliced job blocks until its input is processed, so each job needs its own thread.
    concurrently(
        spark,
        lambda: _start_unique_visits(replay).awaitTermination(),
        lambda: _start_bounces(replay).awaitTermination(),
    )
    inputs = replay.source("page_log"), replay.path("visits"), replay.path("bounces")
    table_path = replay.path("visitor_stats")
    summarize_visitors(spark, *inputs, table_path, replay.run()).awaitTermination()
    return DayTable(spark, table_path).read().drop("dt")


def traffic_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traffic pipeline on the raw log and return daily metrics by channel and ``is_new``."""
    replay = Replay(spark, data_dir, "log_lines")
    warehouse = Warehouse(replay.path("warehouse"))
    run_traffic_pipeline(spark, replay.source("log_lines"), warehouse, replay.run())
    stats_df = DayTable(spark, warehouse.summary("visitor_stats")).read()
    return stats_df.groupBy("dt", "ch", "is_new").agg(*summaries.visitor_sums())


def late_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily page views that watermark delays of 1, 2 and 10 seconds would drop."""
    return lateness.audit_late_pages(_read_pages(spark, data_dir))


def page_stats_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views by window and channel, simulating a live job with a 10-second watermark."""
    tables = ShopTables(spark, data_dir)
    output_dir = scratch_folder(spark, "late-pages")
    return backfills.replay_page_windows(tables, output_dir)


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize page views and return each session's length, landing page and exit page."""
    return visits.sessionize_pages(_read_pages(spark, data_dir))


def landing_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounce rate by landing page and channel."""
    return visits.landing_page_bounces(_read_pages(spark, data_dir))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily device retention for cohorts defined by first visit date."""
    return visits.device_retention(_read_pages(spark, data_dir))


def traffic_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visitor metrics by area, channel and version, with all cube subtotals."""
    return summaries.traffic_drilldown(
        summaries.all_visitor_measures(_read_pages(spark, data_dir))
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per day at each funnel step from product page to payment."""
    return journeys.purchase_funnel(_read_pages(spark, data_dir))


def impression_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate of SKU impressions by page, placement and position."""
    return journeys.impression_click_through(_read_pages(spark, data_dir))


def page_purchase_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching payment within ten steps from each page and product."""
    return journeys.purchase_probability(_read_pages(spark, data_dir))


def device_user_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each device to an identity: the group of devices connected by shared logins."""
    identities_df = identity.resolve_device_identities(_read_pages(spark, data_dir))
    return identities_df.select("mid", "identity_mid", "device_ct", "user_ct")


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day active devices per channel from stored sketches."""
    tables = ShopTables(spark, data_dir)
    output_dir = scratch_folder(spark, "devices")
    return sketches.estimate_active_devices(
        backfills.store_device_sketches(tables, output_dir).read()
    )


def approx_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time percentiles by page and app version."""
    return sketches.estimate_dwell_percentiles(_read_pages(spark, data_dir))


def approx_most_shown_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for SKUs with at least 0.2 percent of all impressions."""
    return sketches.find_heavy_hitter_skus(_read_pages(spark, data_dir))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).read("page_log")


def _start_unique_visits(replay: Replay) -> StreamingQuery:
    page_source = replay.source("page_log")
    output_path = replay.path("visits")
    return find_unique_visits(
        replay.spark, page_source, output_path, replay.run("visits")
    )


def _start_bounces(replay: Replay) -> StreamingQuery:
    page_source = replay.source("page_log")
    output_path = replay.path("bounces")
    return find_bounces(
        replay.spark, page_source, output_path, replay.run("bounces"), slot=_REPLAY_SLOT
    )
