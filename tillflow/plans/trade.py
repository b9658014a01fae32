"""Plans that build the order, payment, product and province layers."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, json_object_keys, unix_millis

from tillflow import backfills, schemas
from tillflow.functions.json import expand_json_column
from tillflow.functions.numbers import sum_money, total
from tillflow.functions.times import SHOP_ZONE, event_time, parse_time, resolve_day
from tillflow.operators.skew import Spread
from tillflow.plans.calendar import AS_OF, REPORT_DAY
from tillflow.plans.replay import Replay
from tillflow.session import scratch_folder
from tillflow.sources.day_table import DayTable
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.shop_tables import PRODUCT_DIMENSIONS, ShopTables
from tillflow.sources.topics import read_messages, read_topic, write_topic
from tillflow.streaming import orders, summaries

_RANKING_SCHEMA = schemas.struct(
    stt=schemas.TEXT,
    edt=schemas.TEXT,
    place=schemas.INT,
    sku_id=schemas.LONG,
    click_ct=schemas.LONG,
)


class _TradeReplay(Replay):
    """A replay of orders and order lines that salts joins on skewed order IDs.

    The wide topics store JSON messages by default. If ``typed`` is set, they store typed columns
    instead, which lets readers use column pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        *also_streamed: str,
        typed: bool = False,
    ) -> None:
        super().__init__(spark, data_dir, "order_info", "order_detail", *also_streamed)
        self._topic = self.path if typed else self.json_topic
        self.inputs = self.source("order_info"), self.source("order_detail")
        self.line_spread = Spread.measured(self.tables.read("order_detail"), "order_id")
        self.order_spread = Spread.measured(self.tables.read("order_info"), "id")

    def wide_orders(self, *dimensions: str, as_of: date = AS_OF) -> str:
        """Build the order-wide topic, enriched with the given dimensions, and return its address."""
        topic = self._topic("order_wide")
        orders.widen_orders(
            self.spark,
            *self.inputs,
            self.dimensions(*dimensions),
            topic,
            self.run("order_wide"),
            as_of=as_of,
            spread=self.line_spread,
            order_spread=self.order_spread,
        ).awaitTermination()
        return topic

    def wide_payments(self, wide_orders: str) -> str:
        """Build the payment-wide topic and return its address."""
        topic = self._topic("payment_wide")
        orders.widen_payments(
            self.spark,
            self.source("payment_info"),
            wide_orders,
            topic,
            self.run("payment_wide"),
            spread=self.line_spread | self.order_spread,
            payment_spread=Spread.measured(
                self.tables.read("payment_info"), "order_id"
            ),
        ).awaitTermination()
        return topic


def order_wide_job(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Join orders to order lines and dimensions, and return the order-wide records."""
    topic = _TradeReplay(spark, data_dir).wide_orders(as_of=as_of)
    return read_topic(spark, topic, schemas.ORDER_WIDE, trusted=True)


def payment_wide_job(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the order-wide topic, join payments to it, and return the payment-wide records."""
    replay = _TradeReplay(spark, data_dir, "payment_info")
    topic = replay.wide_payments(replay.wide_orders(as_of=as_of))
    return read_topic(spark, topic, schemas.PAYMENT_WIDE, trusted=True)


def province_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order-wide topic, aggregate it by province, and return the province summary."""
    replay = _TradeReplay(spark, data_dir)
    topic = replay.wide_orders("provinces")
    table_path = replay.path("province_stats")
    summaries.summarize_provinces(
        spark, topic, table_path, replay.run()
    ).awaitTermination()
    return DayTable(spark, table_path).read().drop("dt")


def product_stats_job(
    spark: SparkSession, data_dir: str, window_by: str | None = None
) -> DataFrame:
    """Build both wide topics, aggregate all SKU events, and return the product summary."""
    # Other windowing modes may need a wide row's arrival time, which only JSON topics record.
    typed = window_by in (None, summaries.WALL_CLOCK)
    replay = _TradeReplay(
        spark, data_dir, "page_log", "payment_info", "sku_actions", typed=typed
    )
    wide_orders = replay.wide_orders("skus")
    table_path = replay.path("product_stats")
    summaries.summarize_products(
        spark,
        replay.source("page_log"),
        replay.source("sku_actions"),
        table_path,
        replay.run(),
        wide_orders=wide_orders,
        wide_payments=replay.wide_payments(wide_orders),
        dimensions=replay.dimensions(*PRODUCT_DIMENSIONS),
        window_by=window_by,
    ).awaitTermination()
    return DayTable(spark, table_path).read().drop("dt")


def product_stats_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product summary computed over processing-time windows."""
    return product_stats_job(spark, data_dir, window_by=summaries.WALL_CLOCK)


def product_stats_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page and action events per SKU in arrival-time windows, so no row is ever late."""
    replay = Replay(spark, data_dir, "page_log", "sku_actions")
    inputs = map(replay.source, ("page_log", "sku_actions"))
    table_path = replay.path("product_stats")
    summaries.summarize_products(
        spark, *inputs, table_path, replay.run(), window_by="received_at"
    ).awaitTermination()
    metrics = (
        "display",
        "click",
        "cart",
        "favor",
        "comment",
        "good_comment",
        "refund_order",
    )
    stats_df = DayTable(spark, table_path).read()
    return stats_df.select(
        "stt", "edt", "sku_id", *(f"{name}_ct" for name in metrics), "refund_amount"
    )


def trending_skus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five SKUs by clicks for each one-hour window, sliding every ten minutes."""
    replay = Replay(spark, data_dir, "page_log")
    page_source = replay.source("page_log")
    topic = replay.path("rankings")
    summaries.rank_trending_skus(
        spark, page_source, topic, replay.run()
    ).awaitTermination()
    return read_topic(spark, topic, _RANKING_SCHEMA)


def unpaid_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect orders with no payment within fifteen minutes and return the alerts."""
    replay = Replay(spark, data_dir, "order_info", "payment_info")
    inputs = map(replay.source, ("order_info", "payment_info"))
    alert_topic = replay.path("alerts")
    orders.alert_unpaid_orders(
        spark, *inputs, alert_topic, replay.run()
    ).awaitTermination()
    return read_topic(spark, alert_topic, orders.UNPAID_ORDER_SCHEMA)


def live_sales_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by minute with daily running totals and return the stored table."""
    replay = _TradeReplay(spark, data_dir)
    table_path = replay.path("minutes")
    salting_kwargs = {"spread": replay.line_spread, "order_spread": replay.order_spread}
    orders.aggregate_sales_by_minute(
        spark, *replay.inputs, table_path, replay.run(), **salting_kwargs
    ).awaitTermination()
    return KeyedTable(spark, table_path).read()


def payment_topic_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish payments as JSON and stream them back as typed rows with an event time."""
    replay = Replay(spark, data_dir, "payment_info")
    topic = replay.json_topic("payments")
    output_path = replay.path("typed_payments")
    write_topic(replay.tables.read("payment_info"), topic)

    payload_schema = schemas.omit(schemas.PAYMENT, "received_at")
    run = replace(replay.run(), parsers=replay.tables.parsers("payment_info"))
    messages_df = read_messages(spark, topic, run.intake)
    field_count_df = messages_df.withColumn(
        "field_ct", array_size(json_object_keys("value"))
    )
    parsed_df = expand_json_column(
        field_count_df, "value", payload_schema, trusted=True
    ).select(
        *payload_schema.names,
        "field_ct",
        unix_millis(event_time("create_time", "received_at")).alias("event_ms"),
        parse_time("create_time").isNull().alias("used_fallback"),
    )
    run.forward(parsed_df, output_path).awaitTermination()
    return read_topic(spark, output_path, parsed_df.schema)


def order_line_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the joined order lines, partitioned by order date, and return the stored rows."""
    tables = ShopTables(spark, data_dir)
    output_dir = scratch_folder(spark, "order-lines")
    return backfills.store_order_lines(tables, output_dir).read().drop("dt")


def product_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all SKU events, from impressions to refunds and reviews."""
    event_ms = unix_millis("event_time").alias("event_ms")
    events_df = ShopTables(spark, data_dir).product_events()
    return events_df.select(
        "kind", "sku_id", event_ms, "order_id", "sku_num", "amount", "appraise"
    )


def summary_late_data_repair(
    spark: SparkSession, data_dir: str, day: int = REPORT_DAY
) -> DataFrame:
    """Write the province summary as of the start of ``day``, then backfill late-arriving data.

    Returns metrics per date and province, both before and after the repair.
    """
    tables = ShopTables(spark, data_dir)
    table_path = scratch_folder(spark, "province-stats")
    cutoff = datetime.combine(resolve_day(day), time(), SHOP_ZONE)

    table = backfills.store_province_stats(tables, table_path, until=cutoff)
    # A repair keeps the files of replaced partitions, so this DataFrame still reads the first run.
    column_mapping = {"order_amount": "first_amount", "order_count": "first_count"}
    initial_df = table.read().withColumnsRenamed(column_mapping)
    backfills.repair_province_stats(tables, table_path, since=cutoff)

    combined_df = initial_df.unionByName(table.read(), allowMissingColumns=True)
    return combined_df.groupBy("dt", "province_id").agg(
        *(sum_money(name).alias(name) for name in ("first_amount", "order_amount")),
        *(total(name).alias(name) for name in ("first_count", "order_count")),
    )
