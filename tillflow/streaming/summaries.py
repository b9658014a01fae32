"""Jobs that aggregate the detail layers into summary tables, writing each window once it closes.

Each window is written only once. A job with several inputs gives each its own watermark, so a slow
or idle input keeps windows open instead of losing rows. Use ``runtime.advance_clock`` to advance a
stalled watermark.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.times import from_epoch_ms, parse_time
from tillflow.operators import products, summaries
from tillflow.operators.keywords import register_split_words
from tillflow.operators.lookups import with_province
from tillflow.operators.orders import LINE_BOUNDS, PAYMENT_BOUNDS
from tillflow.operators.products import LINE_AMOUNT_COLUMN, union_measures
from tillflow.operators.summaries import PROVINCE_KEYS, WINDOW_SIZE
from tillflow.operators.visits import visitor_measures
from tillflow.sources.day_table import DayTable, write_stats
from tillflow.sources.dimensions import DimensionSource
from tillflow.sources.files import spooled
from tillflow.sources.topics import create_topics, read_topic, write_topic
from tillflow.streaming.orders import PAYMENT_WIDE_MESSAGE_SCHEMA
from tillflow.streaming.runtime import MicroBatch, Run
from tillflow.streaming.views import query_topic

# Pass as ``window_by`` to window by processing time.
WALL_CLOCK = "current_timestamp()"

_SEARCHES_SQL = "SELECT event_time, page.item AS phrase FROM page_view WHERE page.item_type = 'keyword'"
_WORD_COUNTS_SQL = """
    SELECT window, word AS keyword, 'SEARCH' AS source, sum(ct) AS ct
    FROM {{phrases}}, LATERAL {split_words}(phrase)
    GROUP BY window, word
"""


def summarize_visitors(
    spark: SparkSession,
    pages: str,
    visits: str,
    bounces: str,
    table: str,
    run: Run,
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = timedelta(seconds=10),
) -> StreamingQuery:
    """Aggregate page views, daily visits and bounces into the visitor summary."""
    read_schema = schemas.pick(schemas.PAGE_VIEW, "common", "page", "ts", "received_at")
    streams = [
        run.read(spark, topic, read_schema) for topic in (pages, visits, bounces)
    ]
    inputs = dict(
        zip(("pages", "visits", "bounces"), visitor_measures(*streams), strict=True)
    )
    measures_df = _union_with_watermarks(inputs, lateness, run)
    stats_df = summaries.visitor_stats(measures_df, size, run.phase(spark, size))
    return run.start(
        stats_df, lambda batch_df, batch: write_stats(batch_df, table, batch.name)
    )


def summarize_keywords(
    spark: SparkSession,
    pages: str,
    dictionary: str,
    table: str,
    run: Run,
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = timedelta(seconds=1),
) -> StreamingQuery:
    """Tokenize search phrases and write word counts to the keyword summary.

    The job counts whole phrases and tokenizes them when their window closes, so a frequent phrase
    is tokenized once per window. It uses a snapshot of the dictionary taken at job start.
    """
    split_words = f"split_words_{uuid4().hex}"
    register_split_words(
        read_topic(spark, dictionary, schemas.SEARCH_WORD), split_words
    )
    page_schema = schemas.pick(schemas.PAGE, "item", "item_type")
    read_schema = schemas.struct(
        page=page_schema, ts=schemas.LONG, received_at=schemas.TIMESTAMP
    )
    event_time = from_epoch_ms("ts")
    searches_df = query_topic(
        spark,
        _SEARCHES_SQL,
        "page_view",
        pages,
        read_schema,
        event_time,
        lateness,
        run,
        as_given=False,
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with spooled(batch_df) as phrases_df:
            query = _WORD_COUNTS_SQL.format(split_words=split_words)
            word_counts_df = batch_df.sparkSession.sql(query, phrases=phrases_df)
            write_stats(summaries.with_window_bounds(word_counts_df), table, batch.name)

    return run.start(
        summaries.phrase_counts(searches_df, size, run.phase(spark, size)), write_batch
    )


def summarize_provinces(
    spark: SparkSession,
    wide_orders: str,
    table: str,
    run: Run,
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = timedelta(seconds=1),
    amount: str = LINE_AMOUNT_COLUMN,
) -> StreamingQuery:
    """Aggregate wide order lines into the province summary."""
    read_schema = schemas.pick(
        schemas.ORDER_WIDE, *PROVINCE_KEYS, "order_id", amount, "create_time"
    )
    query = "SELECT * EXCEPT (event_time), event_time AS order_time FROM order_wide"
    event_time = parse_time("create_time")
    lines_df = query_topic(
        spark,
        query,
        "order_wide",
        wide_orders,
        read_schema,
        event_time,
        lateness,
        run,
        as_given=False,
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        write_stats(summaries.province_totals(batch_df), table, batch.name)

    order_totals_df = summaries.province_totals_by_order(
        lines_df, size, amount, run.phase(spark, size)
    )
    return run.start(order_totals_df, write_batch)


def summarize_products(
    spark: SparkSession,
    pages: str,
    actions: str | Mapping[str, str],
    table: str,
    run: Run,
    wide_orders: str | None = None,
    wide_payments: str | None = None,
    dimensions: DimensionSource | None = None,
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = timedelta(seconds=2),
    window_by: str | None = None,
    amount: str = LINE_AMOUNT_COLUMN,
) -> StreamingQuery:
    """Aggregate all SKU events into the product summary.

    ``actions`` is one topic with a ``kind`` column, or one topic per kind. These topics form a
    single input and share a watermark, so a rare kind such as refunds does not stall it. Windows
    use event time unless ``window_by`` gives a SQL expression, such as ``received_at``. With
    ``WALL_CLOCK`` they close on processing time, even if inputs are idle.
    """
    window_time = expr(window_by) if window_by else None
    page_views_df = run.read(
        spark, pages, schemas.omit(schemas.PAGE_VIEW, "common", "actions", "err")
    )
    page_measures = products.product_displays(
        page_views_df, window_time
    ), products.product_clicks(page_views_df, window_time)
    action_measures = (
        products.product_actions(df, window_time)
        for df in _read_actions(spark, actions, run)
    )
    inputs = {
        "pages": union_measures(*page_measures),
        "actions": union_measures(*action_measures),
    }
    if wide_orders:
        lines_df = _read_wide_orders(
            spark, wide_orders, run, "sku_id", "sku_num", amount
        )
        inputs["orders"] = products.product_orders(lines_df, window_time, amount)
    if wide_payments:
        payments_df = _read_wide_payments(spark, wide_payments, run, "sku_id", amount)
        inputs["payments"] = products.product_payments(payments_df, window_time, amount)
    events_df = _union_with_watermarks(
        inputs, lateness, run, by_wall_clock=window_by == WALL_CLOCK
    )

    # All rows of a window are emitted in one batch, so the second aggregation needs no state.
    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        stats_df = summaries.with_window_bounds(
            summaries.product_totals(batch_df, "window", "sku_id")
        )
        if dimensions is None:
            write_stats(stats_df, table, batch.name)
            return
        with dimensions.serving(stats_df) as (facts_df, dims):
            write_stats(
                summaries.enrich_product_stats(facts_df, dims), table, batch.name
            )

    window = summaries.tumbling_window(size, run.phase(spark, size))
    order_totals_df = summaries.product_totals_by_order(events_df, window, "sku_id")
    return run.start(order_totals_df, write_batch)


def summarize_daily_sales(
    spark: SparkSession,
    wide_orders: str,
    wide_payments: str,
    dimensions: DimensionSource,
    table: str,
    run: Run,
    lateness: timedelta = timedelta(seconds=1),
) -> StreamingQuery:
    """Sum sales and payments by order date and province, after the day's last payment deadline."""
    lines_df = _read_wide_orders(
        spark, wide_orders, run, "province_id", LINE_AMOUNT_COLUMN
    )
    payments_df = _read_wide_payments(
        spark, wide_payments, run, "province_id", LINE_AMOUNT_COLUMN
    )
    sales_df = summaries.daily_province_sales(
        run.watermarked(lines_df, "order_time", lateness + LINE_BOUNDS.upper, "orders"),
        run.watermarked(
            payments_df, "order_time", lateness + PAYMENT_BOUNDS.upper, "payments"
        ),
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with dimensions.serving(batch_df) as (facts_df, dims):
            DayTable(spark, table).append(
                with_province(facts_df, dims.provinces), batch.name
            )

    return run.start(sales_df, write_batch)


def rank_trending_skus(
    spark: SparkSession,
    pages: str,
    rankings: str,
    run: Run,
    size: timedelta = timedelta(hours=1),
    step: timedelta = timedelta(minutes=10),
    limit: int = 5,
    lateness: timedelta = timedelta(seconds=2),
) -> StreamingQuery:
    """Publish the most clicked SKUs for each window of length ``size``, sliding by ``step``."""
    create_topics(spark, rankings)
    page_views_df = run.read(
        spark, pages, schemas.pick(schemas.PAGE_VIEW, "page", "ts", "received_at")
    )
    clicks_df = run.watermarked(
        products.product_clicks(page_views_df), "event_time", lateness
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        write_topic(summaries.trending_skus(batch_df, limit), rankings, batch.name)

    click_counts_df = summaries.sliding_click_counts(
        clicks_df, size, step, run.phase(spark, step)
    )
    return run.start(click_counts_df, write_batch)


def _union_with_watermarks(
    inputs: Mapping[str, DataFrame],
    lateness: timedelta,
    run: Run,
    by_wall_clock: bool = False,
) -> DataFrame:
    return union_measures(
        *(
            run.watermarked(
                df, "event_time", lateness, name, by_wall_clock=by_wall_clock
            )
            for name, df in inputs.items()
        )
    )


def _read_actions(
    spark: SparkSession, actions: str | Mapping[str, str], run: Run
) -> list[DataFrame]:
    read_options = replace(run.intake, identities=True)
    if isinstance(actions, str):
        return [read_topic(spark, actions, schemas.SKU_ACTION, read_options)]
    return [
        read_topic(spark, topic, schemas.SKU_ACTION, read_options).withColumn(
            "kind", lit(kind)
        )
        for kind, topic in actions.items()
    ]


def _read_wide_orders(
    spark: SparkSession, topic: str, run: Run, *columns: str
) -> DataFrame:
    read_schema = _pick_with_received_at(
        schemas.ORDER_WIDE, "order_id", "create_time", *columns
    )
    lines_df = run.read(spark, topic, read_schema, trusted=True)
    return lines_df.withColumn("order_time", parse_time("create_time"))


def _read_wide_payments(
    spark: SparkSession, topic: str, run: Run, *columns: str
) -> DataFrame:
    read_schema = _pick_with_received_at(
        PAYMENT_WIDE_MESSAGE_SCHEMA,
        "order_id",
        "order_create_time",
        "payment_ts",
        *columns,
    )
    time_cols = {
        "order_time": parse_time("order_create_time"),
        "payment_time": from_epoch_ms("payment_ts"),
    }
    return run.read(spark, topic, read_schema, trusted=True).withColumns(time_cols)


def _pick_with_received_at(schema: StructType, *field_names: str) -> StructType:
    return schemas.struct(
        schemas.pick(schema, *field_names), received_at=schemas.TIMESTAMP
    )
