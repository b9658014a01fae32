"""Interval joins between orders, order lines and payments, for batch and streaming."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, substring

from tillflow import schemas
from tillflow.functions.times import event_time, interval, parse_time
from tillflow.operators.lookups import (
    Dimensions,
    with_product,
    with_province,
    with_user,
)
from tillflow.operators.skew import NO_SALTING, Spread

# Columns whose nulls are filled by ``merge_order_wide``.
MERGED_COLUMNS = (
    "user_id",
    "sku_id",
    "sku_num",
    "order_status",
    "create_time",
    "create_date",
    "sku_name",
    "order_price",
    "total_amount",
    "original_total_amount",
    "activity_reduce_amount",
    "coupon_reduce_amount",
    "feight_fee",
)


@dataclass(frozen=True)
class Bounds:
    """Inclusive join bounds as offsets from ``order_time``; negative offsets precede the order."""

    lower: timedelta
    upper: timedelta

    def earliest(self) -> Column:
        return col("order_time") + interval(self.lower)

    def latest(self) -> Column:
        return col("order_time") + interval(self.upper)

    def admit(self, time_col: str) -> Column:
        """Check whether ``time_col`` is within the bounds relative to ``order_time``."""
        return col(time_col).between(self.earliest(), self.latest())


LINE_BOUNDS = Bounds(timedelta(seconds=-5), timedelta(seconds=5))
PAYMENT_BOUNDS = Bounds(timedelta(0), timedelta(minutes=15))


def with_order_time(orders: DataFrame) -> DataFrame:
    """Add the ``order_time`` timestamp (null if invalid), ``create_date`` and ``create_hour``."""
    return orders.withColumns(
        {
            "order_time": parse_time("create_time"),
            "create_date": substring("create_time", 1, 10),
            "create_hour": substring("create_time", 12, 2),
        }
    )


def parse_orders(orders: DataFrame) -> DataFrame:
    """Return orders with a valid ``order_time``, ready to join on ``order_id``."""
    valid_orders = with_order_time(orders).filter(col("order_time").isNotNull())
    return valid_orders.withColumnRenamed("id", "order_id").drop("received_at")


def with_detail_time(details: DataFrame) -> DataFrame:
    """Add the ``detail_time`` timestamp (null if invalid) and rename ``id`` to ``detail_id``."""
    parsed = details.withColumn("detail_time", parse_time("create_time"))
    return parsed.withColumnRenamed("id", "detail_id").drop(
        "create_time", "received_at"
    )


def parse_details(details: DataFrame) -> DataFrame:
    """Return order lines with a valid ``detail_time``."""
    return with_detail_time(details).filter(col("detail_time").isNotNull())


def parse_payments(payments: DataFrame) -> DataFrame:
    """Add ``payment_time``, falling back to ``received_at`` if ``create_time`` is invalid."""
    parsed = payments.withColumn(
        "payment_time", event_time("create_time", "received_at")
    )
    renames = {"id": "payment_id", "create_time": "payment_create_time"}
    return parsed.withColumnsRenamed(renames).drop("received_at")


def interval_join(
    lines: DataFrame,
    other_df: DataFrame,
    time_condition: Column,
    spread: Spread = NO_SALTING,
    other_spread: Spread = NO_SALTING,
) -> DataFrame:
    """Inner join order lines to ``other_df`` on ``order_id`` and ``time_condition``.

    On watermarked streams, the time condition also tells Spark when to evict rows from state.
    ``spread`` salts order IDs that are skewed in ``lines``, and ``other_spread`` salts those that
    are skewed in ``other_df``.
    """
    join_keys = ["order_id"]
    if spread.salts > 1:
        join_keys.append("_line_salt")
        lines = spread.scatter(lines, "order_id", "_line_salt")
        other_df = spread.copy(other_df, "order_id", "_line_salt")
    if other_spread.salts > 1:
        join_keys.append("_row_salt")
        lines = other_spread.copy(lines, "order_id", "_row_salt")
        other_df = other_spread.scatter(other_df, "order_id", "_row_salt")
    other_df = other_df.drop(schemas.POSITION_COLUMN)
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    other_df = other_df.withColumnsRenamed(key_aliases)
    # A streaming join keeps all left rows in state, but only right rows a later batch can match.
    left, right = (other_df, lines) if lines.isStreaming else (lines, other_df)
    joined = left.join(right, [*key_conditions, time_condition]).select(
        lines["*"], other_df["*"]
    )
    return joined.drop(*join_keys[1:], *key_aliases.values())


def join_order_details(
    orders: DataFrame,
    details: DataFrame,
    bounds: Bounds = LINE_BOUNDS,
    spread: Spread = NO_SALTING,
    order_spread: Spread = NO_SALTING,
) -> DataFrame:
    """Join parsed order lines to parsed orders where ``detail_time`` is within ``bounds``."""
    return interval_join(
        details, orders, bounds.admit("detail_time"), spread, order_spread
    )


def order_lines(
    orders: DataFrame, details: DataFrame, bounds: Bounds = LINE_BOUNDS
) -> DataFrame:
    """Parse the raw order and order line tables and join them with ``join_order_details``."""
    return join_order_details(parse_orders(orders), parse_details(details), bounds)


def order_wide(
    lines: DataFrame, dimensions: Dimensions, as_of: date | None = None
) -> DataFrame:
    """Enrich joined order lines with all six dimensions, computing user age on ``as_of``."""
    return (
        with_user(lines, dimensions.users, as_of)
        .transform(with_province, dimensions.provinces)
        .transform(with_product, dimensions)
        .withColumn("split_feight_fee", lit(None).cast(schemas.MONEY))
        .select(*schemas.ORDER_WIDE.names)
    )


def payment_wide(
    lines: DataFrame,
    payments: DataFrame,
    bounds: Bounds = PAYMENT_BOUNDS,
    spread: Spread = NO_SALTING,
    payment_spread: Spread = NO_SALTING,
) -> DataFrame:
    """Join each parsed payment to all lines of its order if ``payment_time`` is within ``bounds``.

    ``user_id`` and ``total_amount`` in the result come from the payment.
    """
    pruned = lines.drop("user_id", "total_amount", "expire_time", "operate_time")
    renamed = pruned.withColumnRenamed("create_time", "order_create_time")
    return interval_join(
        renamed, payments, bounds.admit("payment_time"), spread, payment_spread
    )


def merge_order_wide(left: DataFrame, right: DataFrame) -> DataFrame:
    """Fill nulls in the ``MERGED_COLUMNS`` of ``left`` from ``right``, joining on ``detail_id``."""
    fallbacks = right.select("detail_id", struct(*MERGED_COLUMNS).alias("_filler"))
    coalesced = {name: coalesce(name, col("_filler")[name]) for name in MERGED_COLUMNS}
    return (
        left.join(fallbacks, "detail_id", "left")
        .withColumns(coalesced)
        .select(*left.columns)
    )
