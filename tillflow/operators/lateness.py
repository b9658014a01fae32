"""Late data analysis: the page views and sales that a watermarked streaming job would drop.

The event-time clock is the maximum event time seen so far, and the watermark is that clock minus
the allowed lateness. A row is late if its window ended at or before the watermark. These functions
use the stored arrival order, so the results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    timestamp_millis,
    unix_micros,
    when,
)

from tillflow.functions.numbers import sum_money
from tillflow.functions.pages import has_event_time, is_entry, page_day
from tillflow.functions.times import format_time, shop_date
from tillflow.operators import orders
from tillflow.operators.orders import LINE_BOUNDS, PAYMENT_BOUNDS, Bounds
from tillflow.operators.products import LINE_AMOUNT_COLUMN
from tillflow.operators.sequences import Sequences
from tillflow.operators.skew import join_aggregates
from tillflow.operators.summaries import WINDOW_SIZE
from tillflow.session import materialize

_MS = timedelta(milliseconds=1)
_ARRIVAL_COLUMNS = ("delay_s", "arrived", "lost", "order_id")


def arrival_clock(pages: DataFrame) -> DataFrame:
    """Return ``seq``, ``ts`` and the event-time ``clock`` at arrival for each timestamped page."""
    arrivals = pages.filter(has_event_time()).select("seq", "ts")
    return Sequences(arrivals, [], ["seq"]).with_running_max(arrivals, clock=col("ts"))


def audit_late_pages(
    pages: DataFrame,
    delays_s: Sequence[int] = (1, 2, 10),
    window_size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """Count late page views and report their maximum lag, per allowed lateness and day."""
    scenarios = arrival_clock(pages).withColumn("delay_s", explode(lit(list(delays_s))))
    is_late = _is_window_closed(col("clock") - col("delay_s") * 1000, window_size)
    return scenarios.groupBy("delay_s", page_day().alias("dt")).agg(
        count("*").alias("page_ct"),
        count_if(is_late).alias("late_ct"),
        F.max(when(is_late, col("clock") - col("ts"))).alias("max_behind_ms"),
    )


def find_late_pages(
    pages: DataFrame, lateness: timedelta, window_size: timedelta = WINDOW_SIZE
) -> DataFrame:
    """Return the full rows of page views that arrived after their window closed."""
    late = arrival_clock(pages).filter(
        _is_window_closed(col("clock") - lateness // _MS, window_size)
    )
    # Materialise the keys so their size is known: a small set can be broadcast, which avoids
    # shuffling the full rows.
    return pages.join(materialize(late.select("seq"), "late"), "seq", "left_semi")


def on_time_page_stats(
    pages: DataFrame,
    late_pages: DataFrame,
    lateness: timedelta,
    window_size: timedelta = WINDOW_SIZE,
) -> DataFrame:
    """Count on-time page views and visits per window and channel, and ``late_pages`` separately.

    ``closed`` is true if a streaming job would have emitted the window by the end of the input.
    """
    timestamped = pages.filter(has_event_time())
    columns = [
        _window_start(window_size).alias("ts"),
        "common.ch",
        is_entry().cast("int").alias("entry"),
    ]
    sign = col("sign")
    signed = timestamped.select(*columns, lit(1).alias("sign")).unionByName(
        late_pages.select(*columns, lit(-1).alias("sign"))
    )
    windows = signed.groupBy("ts", "ch").agg(
        F.sum(sign).alias("pv_ct"),
        F.sum(sign * col("entry")).alias("sv_ct"),
        count_if(sign < 0).alias("late_ct"),
    )
    max_event_time = timestamped.agg(F.max("ts")).scalar()
    return windows.select(
        format_time(timestamp_millis("ts")).alias("stt"),
        "ch",
        "pv_ct",
        "sv_ct",
        "late_ct",
        _is_window_closed(max_event_time - lateness // _MS, window_size).alias(
            "closed"
        ),
    )


def streaming_join_losses(
    raw_orders: DataFrame,
    raw_details: DataFrame,
    raw_payments: DataFrame,
    delays_s: Sequence[int] = (0, 10, 60),
    line_bounds: Bounds = LINE_BOUNDS,
    payment_bounds: Bounds = PAYMENT_BOUNDS,
) -> DataFrame:
    """Report the sales and payments the streaming joins drop, per allowed lateness and order day.

    A join's watermark follows its slower input. A joined order line reaches the payment join at
    the later of its two sides' arrival times, and a joined row is lost if either side was late or
    already lost.
    """

    def with_arrival_columns(df: DataFrame) -> DataFrame:
        scenarios = df.withColumn("delay_s", explode(lit(list(delays_s))))
        return scenarios.withColumns(
            {"arrived": unix_micros("received_at"), "lost": lit(False)}
        )

    order_lines = _replay_interval_join(
        orders.parse_orders(with_arrival_columns(raw_orders)).select(
            *_ARRIVAL_COLUMNS, "order_time"
        ),
        orders.parse_details(with_arrival_columns(raw_details)).select(
            *_ARRIVAL_COLUMNS, "detail_time", LINE_AMOUNT_COLUMN
        ),
        "detail_time",
        line_bounds,
    )
    order_lines = materialize(order_lines, "replayed-lines")
    payments = orders.parse_payments(with_arrival_columns(raw_payments)).select(
        *_ARRIVAL_COLUMNS, "payment_time"
    )
    paid_lines = _replay_interval_join(
        order_lines, payments, "payment_time", payment_bounds
    )

    combined = order_lines.withColumn("is_paid", lit(False)).unionByName(
        paid_lines.withColumn("is_paid", lit(True))
    )
    is_paid, is_lost = col("is_paid"), col("lost")
    return combined.groupBy("delay_s", shop_date("order_time").alias("dt")).agg(
        count_if(~is_paid).alias("line_ct"),
        count_if(~is_paid & is_lost).alias("lost_line_ct"),
        count_if(is_paid).alias("paid_line_ct"),
        count_if(is_paid & is_lost).alias("lost_paid_line_ct"),
        sum_money(when(~is_paid & is_lost, col(LINE_AMOUNT_COLUMN))).alias(
            "lost_order_amount"
        ),
        sum_money(when(is_paid & is_lost, col(LINE_AMOUNT_COLUMN))).alias(
            "lost_payment_amount"
        ),
    )


def _replay_interval_join(
    left_df: DataFrame, right_df: DataFrame, right_time_col: str, bounds: Bounds
) -> DataFrame:
    """Simulate a streaming interval join, setting each row's ``arrived`` time and ``lost`` flag."""
    arrivals = left_df.unionByName(right_df, allowMissingColumns=True).filter(
        ~col("lost")
    )
    max_event_times = arrivals.groupBy("delay_s", "arrived").agg(
        F.max("order_time").alias("left"), F.max(right_time_col).alias("right")
    )
    max_event_times = materialize(max_event_times, "arrivals")
    left, right = col("left"), col("right")
    clocks = Sequences(max_event_times, ["delay_s"], ["arrived"]).with_running_max(
        max_event_times, left=left, right=right
    )
    min_clock = when(left.isNotNull() & right.isNotNull(), least(left, right))
    watermark = (unix_micros(min_clock) - col("delay_s").cast("long") * 10**6).alias(
        "watermark"
    )
    watermarks = clocks.select("delay_s", "arrived", watermark)

    def flag_late_rows(df: DataFrame, time_col: str) -> DataFrame:
        df = join_aggregates(df, watermarks, ["delay_s", "arrived"], "left")
        is_late = coalesce(unix_micros(time_col) < col("watermark"), lit(False))
        return df.withColumn("lost", col("lost") | is_late).drop("watermark")

    right_df = flag_late_rows(right_df, right_time_col).withColumnsRenamed(
        {"arrived": "followed", "lost": "other_lost"}
    )
    joined = flag_late_rows(left_df, "order_time").join(
        right_df, ["delay_s", "order_id"]
    )
    merged_cols = {
        "arrived": greatest("arrived", "followed"),
        "lost": expr("lost OR other_lost"),
    }
    within_bounds = joined.filter(bounds.admit(right_time_col))
    return within_bounds.withColumns(merged_cols).drop(
        right_time_col, "followed", "other_lost"
    )


def _window_start(window_size: timedelta) -> Column:
    return col("ts") - pmod("ts", window_size // _MS)


def _is_window_closed(watermark_ms: Column, window_size: timedelta) -> Column:
    return _window_start(window_size) + window_size // _MS <= watermark_ms
