"""Plans for the change data capture (CDC) feed, its routing rules and the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, nullif, when

from tillflow import backfills, schemas
from tillflow.functions.json import format_map_fields
from tillflow.operators import history, routing
from tillflow.operators.changes import (
    UPSERTS,
    StartupMode,
    changelog_to_table,
    with_change_key,
    snapshot_changes,
    filter_table_changes,
)
from tillflow.operators.upserts import INITIAL_SEQ, version_of
from tillflow.plans.replay import Replay
from tillflow.session import scratch_folder
from tillflow.sources.dimension_store import DimensionStore
from tillflow.sources.shop_tables import ShopTables
from tillflow.sources.topics import read_topic
from tillflow.streaming import changes as jobs


def change_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the shop's row changes, skipping the snapshot, and return the raw change topic."""
    replay = Replay(spark, data_dir, "db_changes")
    topic = replay.json_topic("raw_changes")
    jobs.capture_changes(
        spark, replay.source("db_changes"), topic, replay.run()
    ).awaitTermination()
    return read_topic(spark, topic, schemas.CHANGE_ENVELOPE, trusted=True).select(
        "seq",
        col("database").alias("database_name"),
        col("tableName").alias("table_name"),
        col("type").alias("change_type"),
        format_map_fields("data").alias("data_fields"),
        format_map_fields("before").alias("before_fields"),
    )


def snapshot_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the brand table's snapshot and changes across a restart and return the topic."""
    replay = Replay(spark, data_dir, "db_changes")
    topic = replay.json_topic("brand_changes")
    replay.with_restart(
        "db_changes",
        lambda feed, run: jobs.capture_changes(
            spark,
            feed,
            topic,
            run,
            tables=["base_trademark"],
            startup=StartupMode.INITIAL,
        ),
    )
    row_image = when(col("type") == "delete", col("before")).otherwise(col("data"))
    return read_topic(spark, topic, schemas.CHANGE_ENVELOPE, trusted=True).select(
        "seq",
        when(col("snapshot"), "snapshot").otherwise("change").alias("phase"),
        col("type").alias("change_type"),
        *(row_image[name].alias(name) for name in ("id", "tm_name", "logo_url")),
        col("before")["tm_name"].alias("old_tm_name"),
    )


def brand_changelog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the brand table from its changelog and query the replica with SQL."""
    replay = Replay(spark, data_dir, "db_changes")
    feed = replay.source("db_changes")
    table_path = replay.path("brands")
    brand_schema = schemas.struct(schemas.TRADEMARK, logo_url=schemas.TEXT)
    jobs.mirror_table(
        spark,
        feed,
        table_path,
        replay.run(),
        "base_trademark",
        brand_schema,
        view="current_brands",
    ).awaitTermination()
    return spark.sql("SELECT id, tm_name, logo_url, last_seq FROM current_brands")


def change_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each change using the rule active at the time and return the routing journal."""
    replay = Replay(spark, data_dir, "db_changes")
    _run_routing_job(replay, journal=replay.path("journal"))
    return read_topic(spark, replay.path("journal"), jobs.JOURNAL_ENTRY_SCHEMA).select(
        "seq",
        col("tableName").alias("table_name"),
        col("type").alias("change_type"),
        "route",
        "sink_table",
        when(col("route") != "unrouted", format_map_fields("data")).alias(
            "data_fields"
        ),
    )


def dimension_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the dimension tables from the feed and return every stored value."""
    replay = Replay(spark, data_dir, "db_changes")
    _run_routing_job(replay, journal=None)
    return DimensionStore(spark, replay.path("dimensions")).cells()


def user_dimension_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a copy of the user dimension across a restart and return the stored table."""
    replay = Replay(spark, data_dir, "db_changes")
    table_path = replay.path("users")
    rejected_path = replay.path("rejected")
    user_dim = backfills.seed_dimension(replay.tables, "dim_user_info", table_path)
    replay.with_restart(
        "db_changes",
        lambda feed, run: jobs.sync_dimension(
            spark, feed, table_path, rejected_path, run, "user_info"
        ),
    )
    return user_dim.read_versions().select(
        *schemas.USER.names, version_of("id").alias("last_seq")
    )


def order_lines_live_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new order line with its SKU's point-in-time name, price and brand."""
    replay = Replay(spark, data_dir, "db_changes")
    feed = replay.source("db_changes")
    sku_path = replay.path("skus")
    output_path = replay.path("lines")
    backfills.seed_dimension(replay.tables, "dim_sku_info", sku_path)
    jobs.price_order_lines(
        spark, feed, sku_path, output_path, replay.run()
    ).awaitTermination()
    return read_topic(spark, output_path, jobs.PRICED_LINE_SCHEMA)


def sku_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the SKU dimension and return it with per-SKU change counts."""
    tables = ShopTables(spark, data_dir)
    scratch_dir = scratch_folder(spark, "sku-dimension")
    sku_dim = backfills.seed_dimension(tables, "dim_sku_info", f"{scratch_dir}/skus")
    changes = filter_table_changes(
        tables.read_to_parse("db_changes"), "sku_info", UPSERTS
    )
    jobs.merge_changes(changes, sku_dim, f"{scratch_dir}/rejected")
    change_counts = (
        with_change_key(changes).groupBy("id").agg(count("*").alias("change_ct"))
    )
    return sku_dim.read().join(change_counts, "id", "left").fillna({"change_ct": 0})


def current_route_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently active routing rules."""
    return routing.get_current_rules(ShopTables(spark, data_dir).read("route_rules"))


def dimension_table_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the dimension tables defined by inserted rules and return their columns."""
    store = DimensionStore(spark, scratch_folder(spark, "dimensions"))
    return backfills.create_dimension_tables(ShopTables(spark, data_dir), store)


def routing_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed with the current rules and return the routing outcomes."""
    return backfills.replay_routing(
        ShopTables(spark, data_dir), scratch_folder(spark, "routed")
    )


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the current order table from its inserts, updates and deletes."""
    fields = ["id", "user_id", "province_id", "order_status", "total_amount"]
    changes = filter_table_changes(_read_change_feed(spark, data_dir), "order_info")
    return changelog_to_table(
        changes, schemas.pick(schemas.ORDER, *fields, "create_time", "operate_time")
    )


def sku_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current SKUs by applying later inserts, updates and deletes to the snapshot."""
    snapshot = snapshot_changes(
        ShopTables(spark, data_dir).read("dim_sku_info"), "sku_info"
    )
    changes = filter_table_changes(
        snapshot.unionByName(_read_change_feed(spark, data_dir)), "sku_info"
    )
    last_seq = nullif(col("last_seq"), lit(INITIAL_SEQ))
    return changelog_to_table(changes, schemas.SKU).withColumn("last_seq", last_seq)


def order_facts_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's new orders to a typed table with event time, date and hour, and return it."""
    tables = ShopTables(spark, data_dir)
    scratch_dir = scratch_folder(spark, "typed-orders")
    return backfills.store_typed_orders(
        tables, f"{scratch_dir}/orders", f"{scratch_dir}/quarantine"
    )


def sku_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's price history, with one row per price period."""
    return history.build_price_periods(_read_change_feed(spark, data_dir))


def order_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and the time elapsed since order creation."""
    return history.summarize_status_transitions(_read_change_feed(spark, data_dir))


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that are malformed, replayed or inconsistent with their row's history."""
    tables = ShopTables(spark, data_dir)
    scratch_dir = scratch_folder(spark, "unreadable-changes")
    return backfills.audit_change_feed(tables, scratch_dir)


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).read_to_parse("db_changes")


def _run_routing_job(replay: Replay, journal: str | None) -> None:
    jobs.route_change_stream(
        replay.spark,
        changes=replay.source("db_changes"),
        rules=replay.source("route_rules"),
        facts=replay.path("facts"),
        store=replay.path("dimensions"),
        unrouted=replay.path("unrouted"),
        rejected=replay.path("rejected"),
        run=replay.run(),
        journal=journal,
        uncaptured=True,
    ).awaitTermination()
