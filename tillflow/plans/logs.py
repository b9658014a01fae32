"""Plans that process the raw clickstream log."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillflow import backfills, schemas
from tillflow.functions.times import format_time
from tillflow.operators import logs, summaries
from tillflow.plans.replay import Replay
from tillflow.schemas import TIMESTAMP, INT, LONG, TEXT, struct
from tillflow.session import materialize, scratch_folder
from tillflow.sources.day_table import DayTable
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.shop_tables import ShopTables
from tillflow.sources.topics import LINES_PREFIX, read_topic
from tillflow.streaming.logs import archive_logs, count_tokens, split_logs
from tillflow.streaming.views import sql_job

_LOG_SCHEMA = struct(common=struct(mid=TEXT), page=struct(page_id=TEXT), ts=TEXT)
_LOG_TIME_EXPR = r"CASE WHEN ts RLIKE r'\A[0-9]{1,13}\z' THEN timestamp_millis(CAST(ts AS BIGINT)) END"

# Structured Streaming does not support COUNT(DISTINCT), so count devices with a two-stage aggregation.
_PAGES_PER_WINDOW_SQL = """
    SELECT window.start, window.end, page_id, sum(pv_ct) AS pv_ct, count(mid) AS device_ct
    FROM (SELECT window, page.page_id, common.mid, count(*) AS pv_ct
          FROM click_log
          WHERE page IS NOT NULL
          GROUP BY window(event_time, '10 seconds'), page.page_id, common.mid)
    GROUP BY window, page_id
"""
_PAGE_WINDOW_SCHEMA = struct(
    start=TIMESTAMP, end=TIMESTAMP, page_id=TEXT, pv_ct=LONG, device_ct=LONG
)


def log_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive raw log lines, forward them to a topic and return the archived rows."""
    replay = Replay(spark, data_dir, "log_lines")
    archive_path = replay.path("archive")
    topic = replay.json_topic("raw_log")
    archive_logs(
        spark, replay.source("log_lines"), archive_path, topic, replay.run()
    ).awaitTermination()
    return DayTable(spark, archive_path).read().select("seq", "dt", "line")


def log_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw log into four topics and return their union with a ``route`` column."""
    replay = Replay(spark, data_dir, "log_lines")
    topics = {
        route: replay.path(route) for route in ("start", "page", "display", "dirty")
    }
    split_logs(
        spark, replay.source("log_lines"), *topics.values(), replay.run()
    ).awaitTermination()

    common_columns = ["mid", "ts", "common.is_new"]
    columns_by_route = {
        "display": ["pos", *common_columns, "page_id", "item"],
        "page": [*common_columns, "page.page_id", "page.item"],
        "start": common_columns,
        "dirty": [],
    }
    schema = struct(schemas.PAGE_VIEW, pos=INT, page_id=TEXT, item=TEXT)
    outputs = [
        read_topic(spark, topics[route], schema).select(
            "seq", lit(route).alias("route"), *columns
        )
        for route, columns in columns_by_route.items()
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outputs)
    return combined.fillna({"pos": 0}).select(
        "seq", "pos", "route", "mid", "ts", "is_new", "page_id", "item"
    )


def token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the SKUs listed on checkout pages and return the running counts."""
    replay = Replay(spark, data_dir, "page_log")
    table_path = replay.path("token_counts")
    count_tokens(
        spark, replay.source("page_log"), table_path, replay.run()
    ).awaitTermination()
    return KeyedTable(spark, table_path).read()


def log_topic_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and distinct devices per page and 10-second window using SQL on the raw log topic."""
    replay = Replay(spark, data_dir, "log_lines")
    topic = LINES_PREFIX + replay.source("log_lines")
    output = replay.path("page_windows")
    sql_job(
        spark,
        topic,
        output,
        replay.run(),
        _LOG_SCHEMA,
        _LOG_TIME_EXPR,
        _PAGES_PER_WINDOW_SQL,
        "click_log",
    ).awaitTermination()
    bounds = [format_time("start").alias("stt"), format_time("end").alias("edt")]
    return read_topic(spark, output, _PAGE_WINDOW_SCHEMA).select(
        *bounds, "page_id", "pv_ct", "device_ct"
    )


def log_parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid log lines to a flat table of app launches and page views, and return it."""
    tables = ShopTables(spark, data_dir)
    folder = scratch_folder(spark, "typed-log")
    return backfills.store_typed_log(
        tables, f"{folder}/records", f"{folder}/quarantine"
    )


def log_dirty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log lines and return them with their rejection reasons."""
    tables = ShopTables(spark, data_dir)
    folder = scratch_folder(spark, "quarantine")
    return backfills.quarantine_lines(tables, folder).drop("received_at")


def impression_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode page views into one row per impression."""
    impressions = logs.extract_display_logs(
        ShopTables(spark, data_dir).read("page_log")
    )
    display_columns = schemas.DISPLAYS.elementType.names
    return impressions.select(
        "seq", "pos", "mid", "ts", "page_id", "common.ch", *display_columns
    )


def new_flag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid record's reported new-visitor flag with the results of both repair methods."""
    lines = ShopTables(spark, data_dir).read_to_parse("log_lines")
    records = logs.get_clean_records(logs.classify_lines(lines, logs.CLAIM_FIELDS))
    materialized_records = materialize(
        records.select("seq", "mid", "common", "start"), "claims"
    )
    return logs.compare_flag_repairs(materialized_records)


def launch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate app launches, load times and skipped splash ads by day, version and entry point."""
    valid_records, _ = logs.parse_logs(
        ShopTables(spark, data_dir).read_to_parse("log_lines")
    )
    return summaries.launch_stats(logs.extract_start_logs(valid_records))
