"""Streaming pipelines from the raw log and the CDC feed to the summary tables.

Jobs communicate only through topics and each has its own checkpoint location, so any job can stop
and resume while the others keep running.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cache, partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.codes import ACTION_TOPICS
from tillflow.operators.changes import StartupMode
from tillflow.operators.orders import LINE_BOUNDS
from tillflow.operators.skew import NO_SALTING, Spread
from tillflow.session import concurrently
from tillflow.sources.dimensions import DimensionSource
from tillflow.sources.topics import KAFKA, create_topics, read_topic, topic_address
from tillflow.streaming import changes, logs, orders, summaries
from tillflow.streaming.runtime import Mode, Run

# Mutually independent jobs, keyed by name. Each callable still takes ``spark`` and ``run``.
Layer = Mapping[str, Callable[..., StreamingQuery]]

_TRADE_FACTS = (
    "dwd_order_info",
    "dwd_order_detail",
    "dwd_payment_info",
    *ACTION_TOPICS.values(),
)

# A wide row carries its order's event time but is only emitted once the order line arrives. The
# watermark allows for that delay so the row is not treated as late.
_WIDE_ROW_LATENESS = LINE_BOUNDS.upper + timedelta(seconds=2)


@dataclass(frozen=True)
class Warehouse:
    """Storage locations: tables under ``folder``, and topics there too unless ``brokers`` is set."""

    folder: str
    brokers: str | None = None

    @property
    def topics(self) -> str:
        return self.brokers or f"{self.folder}/topics"

    @property
    def dimension_store(self) -> str:
        return f"{self.folder}/dimensions"

    def topic(self, name: str) -> str:
        return topic_address(self.topics, name)

    def json_topic(self, name: str) -> str:
        return topic_address(self.topics, name, json=True)

    def summary(self, name: str) -> str:
        return f"{self.folder}/summaries/{name}"


class Jobs(dict[str, StreamingQuery]):
    """Started streaming queries keyed by job name, in dependency order."""

    def await_all(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.values()]
            ):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.values():
            query.stop()


def run_traffic_pipeline(
    spark: SparkSession, raw_log: str, warehouse: Warehouse, run: Run
) -> Jobs:
    """Run the jobs that build the ``visitor_stats`` summary from the raw log."""
    return _start_layers(
        spark, [_split(raw_log, warehouse), *_build_visitor_layers(warehouse)], run
    )


def run_search_pipeline(
    spark: SparkSession, raw_log: str, dictionary: str, warehouse: Warehouse, run: Run
) -> Jobs:
    """Run the jobs that build the ``keyword_stats`` summary from the raw log."""
    return _start_layers(
        spark,
        [_split(raw_log, warehouse), _build_keyword_layer(dictionary, warehouse)],
        run,
    )


def run_trade_pipeline(
    spark: SparkSession, feed: str, rules: str, warehouse: Warehouse, run: Run
) -> Jobs:
    """Run the jobs that build the ``daily_sales`` summary from the CDC feed."""
    create_topics(spark, *map(warehouse.json_topic, _TRADE_FACTS))
    return _start_layers(
        spark,
        [
            *_build_wide_table_layers(feed, rules, warehouse),
            _build_daily_sales_layer(warehouse),
        ],
        run,
    )


def run_product_pipeline(
    spark: SparkSession,
    raw_log: str,
    feed: str,
    rules: str,
    warehouse: Warehouse,
    run: Run,
) -> Jobs:
    """Run the jobs that build the ``product_stats`` summary from the raw log and the CDC feed."""
    create_topics(spark, *map(warehouse.json_topic, _TRADE_FACTS))
    queries = Jobs()

    def start(*layers: Layer) -> None:
        queries.update(_start_layers(spark, layers, run))

    try:
        # The two sources are only combined in the summary, so the log job can run concurrently on
        # cores that the trade jobs leave idle.
        concurrently(
            spark,
            partial(start, _split(raw_log, warehouse)),
            partial(start, *_build_wide_table_layers(feed, rules, warehouse)),
        )
        start(_build_product_layer(warehouse))
    except BaseException:
        queries.stop()
        raise
    return queries


def run_warehouse_pipeline(
    spark: SparkSession,
    raw_log: str,
    dictionary: str,
    feed: str,
    rules: str,
    warehouse: Warehouse,
    run: Run,
) -> Jobs:
    """Run all jobs that feed the visitor, keyword, province and product summaries."""
    create_topics(spark, *map(warehouse.json_topic, _TRADE_FACTS))
    capture, route, wide_orders, wide_payments = _build_wide_table_layers(
        feed, rules, warehouse
    )
    visits, visitor_stats = _build_visitor_layers(warehouse)
    layers = [
        {**_split(raw_log, warehouse), **capture},
        {**visits, **_build_keyword_layer(dictionary, warehouse), **route},
        {**visitor_stats, **wide_orders},
        {**_build_province_layer(warehouse), **wide_payments},
        _build_product_layer(warehouse),
    ]
    return _start_layers(spark, layers, run)


def _start_layers(spark: SparkSession, layers: Sequence[Layer], run: Run) -> Jobs:
    """Start all jobs at once in live mode; otherwise run each layer to completion in order."""
    queries = Jobs()
    try:
        for layer in layers:
            for name, job in layer.items():
                queries[name] = job(spark, run=run.child(name))
            if run.mode is not Mode.LIVE:
                for name in layer:
                    queries[name].awaitTermination()
    except BaseException:
        queries.stop()
        raise
    return queries


def _split(raw_log: str, warehouse: Warehouse) -> Layer:
    job = partial(
        logs.split_logs,
        raw_log=raw_log,
        starts=warehouse.topic("dwd_start_log"),
        pages=warehouse.topic("dwd_page_log"),
        displays=warehouse.topic("dwd_display_log"),
        dirty=warehouse.topic("dirty_log"),
    )
    return {"split_logs": job}


def _build_visitor_layers(warehouse: Warehouse) -> list[Layer]:
    pages = warehouse.topic("dwd_page_log")
    visits = warehouse.topic("dwm_unique_visit")
    bounces = warehouse.topic("dwm_user_jump_detail")
    detail_layer = {
        "unique_visits": partial(logs.find_unique_visits, pages=pages, visits=visits),
        "bounces": partial(logs.find_bounces, pages=pages, bounces=bounces),
    }
    summary_job = partial(
        summaries.summarize_visitors,
        pages=pages,
        visits=visits,
        bounces=bounces,
        table=warehouse.summary("visitor_stats"),
    )
    return [detail_layer, {"visitor_stats": summary_job}]


def _build_keyword_layer(dictionary: str, warehouse: Warehouse) -> Layer:
    job = partial(
        summaries.summarize_keywords,
        pages=warehouse.topic("dwd_page_log"),
        dictionary=dictionary,
        table=warehouse.summary("keyword_stats"),
    )
    return {"keyword_stats": job}


def _build_wide_table_layers(
    feed: str, rules: str, warehouse: Warehouse
) -> list[Layer]:
    cdc_topic = warehouse.json_topic("ods_base_db")
    wide_orders_topic = warehouse.json_topic("dwm_order_wide")
    capture_job = partial(
        changes.capture_changes,
        feed=feed,
        envelopes=cdc_topic,
        startup=StartupMode.INITIAL,
        unreadable=warehouse.topic("unreadable_changes"),
    )
    routing_job = partial(
        changes.route_change_stream,
        changes=cdc_topic,
        rules=rules,
        facts=warehouse.topics,
        store=warehouse.dimension_store,
        unrouted=warehouse.json_topic("unrouted_changes"),
        rejected=warehouse.json_topic("rejected_changes"),
        rules_by_seq=not feed.startswith(KAFKA),
    )
    orders_topic, lines_topic, payments_topic = map(
        warehouse.json_topic, _TRADE_FACTS[:3]
    )

    @cache
    def get_salting(
        spark: SparkSession, is_complete: bool
    ) -> tuple[Spread, Spread, Spread]:
        """Return the salting for orders, order lines and payments.

        Hot order keys can only be detected when the input is complete.
        """
        if not is_complete:
            return NO_SALTING, orders.LIVE_SALTING, NO_SALTING
        return tuple(
            Spread.measured(
                read_topic(spark, topic, schemas.struct(**{key: schemas.LONG})), key
            )
            for topic, key in (
                (orders_topic, "id"),
                (lines_topic, "order_id"),
                (payments_topic, "order_id"),
            )
        )

    def join_order_lines(spark: SparkSession, run: Run) -> StreamingQuery:
        order_salting, line_salting, _ = get_salting(spark, run.mode is Mode.FINAL)
        locations = (
            orders_topic,
            lines_topic,
            DimensionSource(warehouse.dimension_store),
            wide_orders_topic,
        )
        return orders.widen_orders(
            spark, *locations, run, spread=line_salting, order_spread=order_salting
        )

    def join_payments(spark: SparkSession, run: Run) -> StreamingQuery:
        order_salting, line_salting, payment_salting = get_salting(
            spark, run.mode is Mode.FINAL
        )
        locations = (
            payments_topic,
            wide_orders_topic,
            warehouse.json_topic("dwm_payment_wide"),
        )
        return orders.widen_payments(
            spark,
            *locations,
            run,
            spread=line_salting | order_salting,
            payment_spread=payment_salting,
        )

    return [
        {"capture": capture_job},
        {"routing": routing_job},
        {"order_wide": join_order_lines},
        {"payment_wide": join_payments},
    ]


def _build_daily_sales_layer(warehouse: Warehouse) -> Layer:
    job = partial(
        summaries.summarize_daily_sales,
        wide_orders=warehouse.json_topic("dwm_order_wide"),
        wide_payments=warehouse.json_topic("dwm_payment_wide"),
        dimensions=DimensionSource(warehouse.dimension_store, kinds=("provinces",)),
        table=warehouse.summary("daily_sales"),
    )
    return {"daily_sales": job}


def _build_province_layer(warehouse: Warehouse) -> Layer:
    job = partial(
        summaries.summarize_provinces,
        wide_orders=warehouse.json_topic("dwm_order_wide"),
        table=warehouse.summary("province_stats"),
        lateness=_WIDE_ROW_LATENESS,
    )
    return {"province_stats": job}


def _build_product_layer(warehouse: Warehouse) -> Layer:
    job = partial(
        summaries.summarize_products,
        pages=warehouse.topic("dwd_page_log"),
        actions={
            action: warehouse.json_topic(name) for action, name in ACTION_TOPICS.items()
        },
        wide_orders=warehouse.json_topic("dwm_order_wide"),
        wide_payments=warehouse.json_topic("dwm_payment_wide"),
        dimensions=DimensionSource(warehouse.dimension_store),
        table=warehouse.summary("product_stats"),
        lateness=_WIDE_ROW_LATENESS,
    )
    return {"product_stats": job}
