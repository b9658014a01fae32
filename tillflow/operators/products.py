"""Normalize SKU activity into a common event schema.

Every event has ``kind``, ``sku_id`` and ``event_time``, plus ``order_id``, ``sku_num``, ``amount``
and ``appraise`` where applicable. Each function uses the source timestamp unless ``time`` overrides
it, for example with the ingestion time. Rows with a null event time are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, explode, lit, when

from tillflow.codes import ACTION_TOPICS
from tillflow.functions.columns import (
    ColumnOrName,
    as_column,
    get_delivery_metadata_columns,
)
from tillflow.functions.numbers import parse_digits
from tillflow.functions.pages import is_product_click
from tillflow.functions.times import from_epoch_ms, parse_time
from tillflow.operators.orders import parse_payments, payment_wide
from tillflow.schemas import LONG, MONEY, TEXT, struct

# Sales use each line's allocated amount. ``"total_amount"`` repeats the order total on every line.
LINE_AMOUNT_COLUMN = "split_total_amount"

_EVENT_DETAILS_SCHEMA = struct(order_id=LONG, sku_num=LONG, amount=MONEY, appraise=TEXT)


def product_clicks(pages: DataFrame, time: ColumnOrName | None = None) -> DataFrame:
    """Return a ``click`` event for each view of a SKU's detail page."""
    clicks = pages.filter(is_product_click())
    return _build_events(
        clicks, lit("click"), parse_digits("page.item"), time, from_epoch_ms("ts")
    )


def product_displays(pages: DataFrame, time: ColumnOrName | None = None) -> DataFrame:
    """Return a ``display`` event for each SKU impression, using the page view timestamp."""
    sku_id = parse_digits("shown.item")
    return _build_events(
        explode_sku_impressions(pages),
        lit("display"),
        sku_id,
        time,
        from_epoch_ms("ts"),
    )


def explode_sku_impressions(pages: DataFrame, *fields: str) -> DataFrame:
    """Return one row per SKU impression, with ``item`` and ``fields`` in the ``shown`` struct."""
    # Exploding ``displays`` directly would prevent nested column pruning in the scan.
    field_arrays = [
        col("displays")[name].alias(name) for name in ("item", "item_type", *fields)
    ]
    impressions = pages.withColumn("shown", explode(arrays_zip(*field_arrays)))
    return impressions.filter(col("shown.item_type") == "sku_id")


def product_actions(
    actions: DataFrame,
    time: ColumnOrName | None = None,
    kinds: Sequence[str] = tuple(ACTION_TOPICS),
) -> DataFrame:
    """Return a ``cart``, ``favor``, ``refund`` or ``comment`` event per action, ignoring quantity."""
    kind = col("kind")
    return _build_events(
        actions.filter(kind.isin(list(kinds))),
        kind,
        col("sku_id"),
        time,
        parse_time("create_time"),
        order_id=when(kind == "refund", col("order_id")),
        amount=when(kind == "refund", col("refund_amount")),
        appraise=when(kind == "comment", col("appraise")),
    )


def product_orders(
    lines: DataFrame, time: ColumnOrName | None = None, amount: str = LINE_AMOUNT_COLUMN
) -> DataFrame:
    """Return an ``order`` event for each joined order line, using the order timestamp."""
    details = {
        "order_id": col("order_id"),
        "sku_num": col("sku_num"),
        "amount": col(amount),
    }
    return _build_events(
        lines, lit("order"), col("sku_id"), time, col("order_time"), **details
    )


def product_payments(
    paid_lines: DataFrame,
    time: ColumnOrName | None = None,
    amount: str = LINE_AMOUNT_COLUMN,
) -> DataFrame:
    """Return a ``payment`` event for each paid order line, using the payment timestamp."""
    details = {"order_id": col("order_id"), "amount": col(amount)}
    paid_at = col("payment_time")
    return _build_events(
        paid_lines, lit("payment"), col("sku_id"), time, paid_at, **details
    )


def union_measures(*dfs: DataFrame) -> DataFrame:
    """Union event or measure DataFrames by column name, without deduplicating."""
    return reduce(DataFrame.unionByName, dfs)


def product_events(
    pages: DataFrame,
    actions: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    amount: str = LINE_AMOUNT_COLUMN,
) -> DataFrame:
    """Build all eight event types from page views, actions, joined order lines and payments."""
    return union_measures(
        product_displays(pages),
        product_clicks(pages),
        product_actions(actions),
        product_orders(lines, amount=amount),
        product_payments(payment_wide(lines, parse_payments(payments)), amount=amount),
    )


def _build_events(
    rows: DataFrame,
    kind: Column,
    sku_id: Column,
    time: ColumnOrName | None,
    default_time: Column,
    **details: Column,
) -> DataFrame:
    events = rows.select(
        kind.alias("kind"),
        sku_id.alias("sku_id"),
        (default_time if time is None else as_column(time)).alias("event_time"),
        *(
            lit(details.get(f.name)).cast(f.dataType).alias(f.name)
            for f in _EVENT_DETAILS_SCHEMA
        ),
        *get_delivery_metadata_columns(rows),
    )
    return events.filter(col("event_time").isNotNull())
