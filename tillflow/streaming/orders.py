"""Streaming order jobs: wide orders and payments, unpaid order alerts, and cumulative sales."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    session_window,
    stack,
    struct,
    substring,
    timestamp_seconds,
    unix_millis,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.times import format_duration, format_time, undo_time_shift
from tillflow.operators.orders import (
    LINE_BOUNDS,
    PAYMENT_BOUNDS,
    Bounds,
    join_order_details,
    order_wide,
    parse_details,
    parse_orders,
    parse_payments,
    payment_wide,
)
from tillflow.operators.products import LINE_AMOUNT_COLUMN
from tillflow.operators.skew import NO_SALTING, Spread
from tillflow.operators.summaries import cumulative_daily_sales
from tillflow.sources.dimensions import DimensionSource
from tillflow.sources.files import spooled
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.topics import create_topics, read_topic, write_topic
from tillflow.streaming.runtime import MicroBatch, Run

# Spark drops rows exactly at the watermark, and order times have second precision, so a join that
# allows no lateness still needs a 1 ms watermark delay.
JOIN_LATENESS = timedelta(milliseconds=1)

# A live job cannot identify hot keys (bulk orders) in advance, so it lightly salts every order.
LIVE_SALTING = Spread(salts=4)

# ``payment_ts`` is the event time used by the join, which the row's string fields may not capture.
PAYMENT_WIDE_MESSAGE_SCHEMA = schemas.struct(
    schemas.PAYMENT_WIDE, payment_ts=schemas.LONG
)

UNPAID_ORDER_SCHEMA = schemas.struct(
    schemas.pick(
        schemas.ORDER_WIDE, "order_id", "user_id", "total_amount", "create_time"
    ),
    deadline=schemas.TEXT,
)

SALES_MINUTE_SCHEMA = schemas.struct(
    stt=schemas.TEXT,
    order_amount=schemas.MONEY_TOTAL,
    day_amount=schemas.MONEY_TOTAL,
    order_ct=schemas.LONG,
    day_order_ct=schemas.LONG,
)


def widen_orders(
    spark: SparkSession,
    orders: str,
    details: str,
    dimensions: DimensionSource,
    wide_orders: str,
    run: Run,
    bounds: Bounds = LINE_BOUNDS,
    lateness: timedelta = JOIN_LATENESS,
    as_of: date | None = None,
    spread: Spread = LIVE_SALTING,
    order_spread: Spread = NO_SALTING,
) -> StreamingQuery:
    """Join orders to their lines and enrich each micro-batch with the current dimensions."""
    create_topics(spark, wide_orders)
    orders_df = parse_orders(_read_join_input(spark, orders, schemas.ORDER, run))
    details_df = parse_details(
        _read_join_input(spark, details, schemas.ORDER_DETAIL, run)
    )
    lines_df = join_order_details(
        run.expiring(orders_df, "order_time", lateness),
        run.expiring(details_df, "detail_time", lateness),
        bounds,
        *_pin_salt_configs(spark, run, spread, order_spread),
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with dimensions.serving(batch_df) as (facts_df, dims):
            write_topic(
                order_wide(facts_df, dims, as_of), wide_orders, batch.name, "order_id"
            )

    return run.start(lines_df, write_batch)


def widen_payments(
    spark: SparkSession,
    payments: str,
    wide_orders: str,
    wide_payments: str,
    run: Run,
    bounds: Bounds = PAYMENT_BOUNDS,
    lateness: timedelta = JOIN_LATENESS,
    spread: Spread = LIVE_SALTING,
    payment_spread: Spread = NO_SALTING,
) -> StreamingQuery:
    """Join each payment to the wide lines of its order."""
    lines_df = parse_orders(
        _read_join_input(spark, wide_orders, schemas.ORDER_WIDE, run, trusted=True)
    )
    payments_df = parse_payments(
        _read_join_input(spark, payments, schemas.PAYMENT, run)
    )
    joined_df = payment_wide(
        # A wide row is emitted when its line arrives, up to LINE_BOUNDS.upper after the order time.
        run.expiring(lines_df, "order_time", lateness + LINE_BOUNDS.upper),
        run.expiring(payments_df, "payment_time", lateness),
        bounds,
        *_pin_salt_configs(spark, run, spread, payment_spread),
    )
    payment_ts = unix_millis(undo_time_shift("payment_time")).alias("payment_ts")
    messages_df = joined_df.select(*schemas.PAYMENT_WIDE.names, payment_ts)
    return run.forward(messages_df, wide_payments, key="order_id")


def alert_unpaid_orders(
    spark: SparkSession,
    orders: str,
    payments: str,
    alerts: str,
    run: Run,
    limit: timedelta = PAYMENT_BOUNDS.upper,
    lateness: timedelta = timedelta(seconds=1),
) -> StreamingQuery:
    """Emit one alert for each order that receives no payment within ``limit``.

    Each order opens a session window of that length, which payments join without extending it.
    State holds one row per pending order, regardless of how many duplicates or payments it has.
    """
    orders_df = parse_orders(run.read(spark, orders, schemas.ORDER)).select(
        "order_id",
        col("order_time").alias("event_time"),
        struct("order_time", "user_id", "total_amount", "create_time").alias("order"),
    )
    payments_df = parse_payments(run.read(spark, payments, schemas.PAYMENT)).select(
        "order_id", col("payment_time").alias("event_time"), "payment_time"
    )
    events_df = run.watermarked(
        orders_df, "event_time", lateness, "orders"
    ).unionByName(
        run.watermarked(
            payments_df.dropna(subset="order_id"), "event_time", lateness, "payments"
        ),
        allowMissingColumns=True,
    )
    session_gap = when(col("order").isNotNull(), format_duration(limit)).otherwise(
        "1 microsecond"
    )
    sessions_df = events_df.groupBy(
        "order_id", session_window("event_time", session_gap)
    ).agg(F.max("order").alias("order"), F.max("payment_time").alias("last_paid"))
    due_orders_df = sessions_df.select("order_id", "order.*", "last_paid").dropna(
        subset="order_time"
    )
    unpaid_df = due_orders_df.filter(
        col("last_paid").isNull() | (col("last_paid") < col("order_time"))
    )
    deadline = format_time(Bounds(timedelta(0), limit).latest())
    alerts_df = unpaid_df.withColumn("deadline", deadline).select(
        *UNPAID_ORDER_SCHEMA.names
    )
    return run.forward(alerts_df, alerts, key="order_id")


def aggregate_sales_by_minute(
    spark: SparkSession,
    orders: str,
    details: str,
    table: str,
    run: Run,
    bounds: Bounds = LINE_BOUNDS,
    lateness: timedelta = timedelta(days=2),
    spread: Spread = LIVE_SALTING,
    order_spread: Spread = NO_SALTING,
) -> StreamingQuery:
    """Upsert per-minute sales and daily running totals into ``table``.

    Redelivered rows are never double-counted: they are deduplicated within ``lateness`` and dropped
    as late data after that.
    """
    KeyedTable(spark, table).ensure(SALES_MINUTE_SCHEMA, "stt")
    spread, order_spread = _pin_salt_configs(spark, run, spread, order_spread)
    detail_schema = schemas.pick(
        schemas.ORDER_DETAIL, "id", "order_id", LINE_AMOUNT_COLUMN, "create_time"
    )
    orders_df = parse_orders(_read_join_input(spark, orders, schemas.ORDER, run))
    details_df = parse_details(_read_join_input(spark, details, detail_schema, run))
    deduped_orders_df = order_spread.distinct(
        run.expiring(orders_df, "order_time", lateness),
        "order_id",
        ["order_id", "order_time"],
    )
    lines_df = join_order_details(
        deduped_orders_df,
        run.expiring(details_df, "detail_time", lateness),
        bounds,
        spread,
    )

    # Unpivot each joined row into a line amount and an order count, then deduplicate both.
    line_measures = [col("detail_id"), col(LINE_AMOUNT_COLUMN), lit(0)]
    order_measures = [col("order_id"), lit(None), lit(1)]
    measure_cols = ["id", "order_amount", "order_ct"]
    unpivoted = stack(lit(2), *line_measures, *order_measures).alias(*measure_cols)
    measures_df = spread.distinct(
        lines_df.select("*", unpivoted), "order_id", ["order_time", *measure_cols]
    )
    epoch_seconds = unix_seconds(undo_time_shift("order_time"))
    minute_start = format_time(
        timestamp_seconds(epoch_seconds - pmod(epoch_seconds, 60))
    )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        sales_table = KeyedTable(batch_df.sparkSession, table)
        day = substring("stt", 1, 10)
        same_day = day == col("day")
        with spooled(cumulative_daily_sales(batch_df)) as new_sales_df:
            affected_days_df = new_sales_df.groupBy(day.alias("day")).agg(
                F.min("stt").alias("since")
            )
            existing_df = sales_table.read(without_batch=batch.name).join(
                affected_days_df, same_day, "semi"
            )
            updates_df = cumulative_daily_sales(
                existing_df.unionByName(new_sales_df)
            ).join(affected_days_df, same_day & (col("stt") >= col("since")), "semi")
            sales_table.upsert_rows(updates_df, batch.number, batch.name)

    return run.start(measures_df.withColumn("stt", minute_start), upsert_batch)


def _read_join_input(
    spark: SparkSession, topic: str, schema: StructType, run: Run, trusted: bool = False
) -> DataFrame:
    """Read a topic with record positions, so that even identical rows can get different salts.

    Fact inputs, unlike ``trusted`` wide rows, also get a deduplication key for dropping redelivered
    records.
    """
    read_options = replace(run.intake, positions=True, identities=not trusted)
    return read_topic(spark, topic, schema, read_options, trusted)


def _pin_salt_configs(spark: SparkSession, run: Run, *spreads: Spread) -> list[Spread]:
    """Return the first run's salt configs, since rows in state would never match new salts."""
    saved_configs = run.pinned(
        spark, "spreads", [[spread.salts, spread.keys] for spread in spreads]
    )
    return [
        Spread(salts, None if keys is None else tuple(keys))
        for salts, keys in saved_configs
    ]
