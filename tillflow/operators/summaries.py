"""Windowed aggregations of visitors, keywords, products and provinces.

The same code runs on batch and watermarked streaming DataFrames. Each row has its window bounds
``stt`` and ``edt`` in shop time and a version ``ts``, the window end in epoch milliseconds.

Distinct orders are counted with a two-stage aggregation, first with the order id and then without.
This is exact, works on streams, and never collects a hot SKU's or province's order ids into a
single value.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    substring,
    unix_millis,
    when,
)

from tillflow.codes import POSITIVE_REVIEW
from tillflow.functions.columns import ColumnOrName
from tillflow.functions.numbers import (
    bounce_rate,
    sum_money,
    pages_per_visit,
    ratio,
    seconds_per_visit,
    total,
)
from tillflow.functions.pages import has_event_time, page_day
from tillflow.functions.times import (
    format_duration,
    from_epoch_ms,
    format_time,
    shop_date,
    shop_day_window,
    undo_time_shift,
)
from tillflow.operators.keywords import extract_searches, split_keywords
from tillflow.operators.lookups import Dimensions, with_product
from tillflow.operators.products import LINE_AMOUNT_COLUMN, union_measures
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.visits import (
    VISITOR_KEYS,
    VISITOR_MEASURES,
    find_bounces,
    select_page_fields,
    unique_visits,
    visitor_measures,
)

WINDOW_SIZE = timedelta(seconds=10)
NO_WINDOW_OFFSET = timedelta(0)

PROVINCE_KEYS = (
    "province_id",
    "province_name",
    "province_area_code",
    "province_iso_code",
    "province_3166_2_code",
)
PRODUCT_ATTRIBUTES = (
    "sku_name",
    "sku_price",
    "spu_id",
    "tm_id",
    "category3_id",
    "spu_name",
    "tm_name",
    "category3_name",
)
PRODUCT_COUNTS = (
    "display_ct",
    "click_ct",
    "favor_ct",
    "cart_ct",
    "order_sku_num",
    "order_ct",
    "paid_order_ct",
    "refund_order_ct",
    "comment_ct",
    "good_comment_ct",
)
PRODUCT_AMOUNTS = ("order_amount", "payment_amount", "refund_amount")


def tumbling_window(
    size: timedelta = WINDOW_SIZE,
    offset: timedelta = NO_WINDOW_OFFSET,
    time_col: ColumnOrName = "event_time",
) -> Column:
    """Return the start-inclusive ``window`` of ``time_col``, aligned to the epoch plus ``offset``."""
    return F.window(time_col, format_duration(size), startTime=format_duration(offset))


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the ``window`` column with ``stt``, ``edt`` and ``ts``."""
    start = undo_time_shift("window.start")
    end = undo_time_shift("window.end")
    return df.select(
        format_time(start).alias("stt"),
        format_time(end).alias("edt"),
        *(name for name in df.columns if name != "window"),
        unix_millis(end).alias("ts"),
    )


def all_visitor_measures(pages: DataFrame) -> DataFrame:
    """Derive page view, unique visit and bounce measures from stored page views."""
    pruned_pages = select_page_fields(pages, *(f"common.{key}" for key in VISITOR_KEYS))
    return union_measures(
        *visitor_measures(
            pages, unique_visits(pruned_pages), find_bounces(pruned_pages)
        )
    )


def visitor_sums() -> list[Column]:
    """Return a sum expression for each visitor measure, aliased to the measure name."""
    return [total(name).alias(name) for name in VISITOR_MEASURES]


def visitor_ratios() -> dict[str, Column]:
    """Compute bounce rate, pages per visit and seconds per visit from summed visitor measures."""
    return {
        "bounce_rate": bounce_rate("uj_ct", "sv_ct", "uv_ct"),
        "pages_per_visit": pages_per_visit("pv_ct", "sv_ct", "uv_ct"),
        "seconds_per_visit": seconds_per_visit("dur_sum", "sv_ct", "uv_ct"),
    }


def visitor_stats(
    measures: DataFrame,
    size: timedelta = WINDOW_SIZE,
    offset: timedelta = NO_WINDOW_OFFSET,
) -> DataFrame:
    """Sum visitor measures by window, app version, channel, area and new-visitor flag."""
    grouped = measures.groupBy(tumbling_window(size, offset), *VISITOR_KEYS)
    return with_window_bounds(grouped.agg(*visitor_sums()))


def traffic_drilldown(measures: DataFrame) -> DataFrame:
    """Aggregate daily visitor measures over every grouping set of area, channel and version.

    ``rolled_up`` is a bitmask of the omitted keys (area 4, channel 2, version 1), which
    distinguishes subtotals from null keys.
    """
    keys = ["ar", "ch", "vc"]
    # Pre-aggregate so the 8x expansion applies to a few key combinations, not to every page view.
    daily = measures.groupBy(shop_date("event_time").alias("dt"), *keys).agg(
        *visitor_sums()
    )
    grouping_sets = [
        ["dt", *(k for bit, k in enumerate(keys) if mask >> bit & 1)]
        for mask in range(8)
    ]
    rolled_up = grouping_id().cast("int").alias("rolled_up")
    totals = daily.groupingSets(grouping_sets, "dt", *keys).agg(
        rolled_up, *visitor_sums()
    )
    return totals.select("dt", "rolled_up", *keys, *VISITOR_MEASURES).withColumns(
        visitor_ratios()
    )


def launch_stats(launches: DataFrame) -> DataFrame:
    """Aggregate launches, devices, load times and splash ads by day, app version and entry point."""
    loading_ms = when(col("start.loading_time") >= 0, col("start.loading_time"))
    ad_shown = col("start.open_ad_id").isNotNull()
    return launches.groupBy(page_day().alias("dt"), "common.vc", "start.entry").agg(
        count("*").alias("launch_ct"),
        count_distinct("mid").alias("device_ct"),
        ratio(F.sum(loading_ms), count(loading_ms), places=1).alias("mean_loading_ms"),
        F.max(loading_ms).alias("max_loading_ms"),
        count_if(ad_shown).alias("ad_ct"),
        count_if(ad_shown & (col("start.open_ad_skip_ms") > 0)).alias("skipped_ad_ct"),
    )


def extract_search_words(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Tokenize timestamped searches into one row per ``word``, with its ``event_time``."""
    searches = extract_searches(pages.filter(has_event_time())).withColumn(
        "event_time", from_epoch_ms("ts")
    )
    return split_keywords(searches, "phrase", dictionary).select("event_time", "word")


def keyword_stats(
    words: DataFrame, size: timedelta = WINDOW_SIZE, source: str = "SEARCH"
) -> DataFrame:
    """Count occurrences of each word per window and label the rows with ``source``."""
    grouped = words.groupBy(tumbling_window(size), col("word").alias("keyword"))
    return with_window_bounds(
        grouped.agg(lit(source).alias("source"), count("*").alias("ct"))
    )


def phrase_counts(
    searches: DataFrame,
    size: timedelta = WINDOW_SIZE,
    offset: timedelta = NO_WINDOW_OFFSET,
) -> DataFrame:
    """Count searches for each full ``phrase`` per window."""
    return searches.groupBy(tumbling_window(size, offset), "phrase").agg(
        count("*").alias("ct")
    )


def product_totals_by_order(events: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate product events by ``keys``, kind and order (first stage).

    A stream keeps these rows as state, so they hold four aggregates rather than all thirteen.
    """
    return events.groupBy(*keys, "kind", "order_id").agg(
        count("*").alias("events"),
        count_if(col("appraise") == POSITIVE_REVIEW).alias("good_reviews"),
        F.sum("sku_num").alias("sku_num"),
        F.sum("amount").alias("amount"),
    )


def product_totals(by_order: DataFrame, *keys: str) -> DataFrame:
    """Aggregate all product measures by ``keys`` (second stage). Missing measures default to 0."""

    def when_kind(kind: str, column: str) -> Column:
        return when(col("kind") == kind, col(column))

    return by_order.groupBy(*keys).agg(
        total(when_kind("display", "events")).alias("display_ct"),
        total(when_kind("click", "events")).alias("click_ct"),
        total(when_kind("favor", "events")).alias("favor_ct"),
        total(when_kind("cart", "events")).alias("cart_ct"),
        total("sku_num").alias("order_sku_num"),
        count(when_kind("order", "order_id")).alias("order_ct"),
        count(when_kind("payment", "order_id")).alias("paid_order_ct"),
        count(when_kind("refund", "order_id")).alias("refund_order_ct"),
        total(when_kind("comment", "events")).alias("comment_ct"),
        total("good_reviews").alias("good_comment_ct"),
        sum_money(when_kind("order", "amount")).alias("order_amount"),
        sum_money(when_kind("payment", "amount")).alias("payment_amount"),
        sum_money(when_kind("refund", "amount")).alias("refund_amount"),
    )


def product_stats(events: DataFrame, size: timedelta = WINDOW_SIZE) -> DataFrame:
    """Aggregate all product measures by window and SKU."""
    by_order = product_totals_by_order(events, tumbling_window(size), "sku_id")
    return with_window_bounds(product_totals(by_order, "window", "sku_id"))


def enrich_product_stats(stats: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the SKU attributes. Joining after the aggregation looks up far fewer rows."""
    return with_product(stats, dimensions).select(
        "stt",
        "edt",
        "sku_id",
        *PRODUCT_ATTRIBUTES,
        *PRODUCT_COUNTS,
        *PRODUCT_AMOUNTS,
        "ts",
    )


def province_stats(
    lines: DataFrame, size: timedelta = WINDOW_SIZE, amount: str = LINE_AMOUNT_COLUMN
) -> DataFrame:
    """Aggregate order amount and distinct order count by ``order_time`` window and province."""
    return province_totals(province_totals_by_order(lines, size, amount))


def province_totals_by_order(
    lines: DataFrame, size: timedelta, amount: str, offset: timedelta = NO_WINDOW_OFFSET
) -> DataFrame:
    """Sum ``amount`` by window, province and order (first stage of ``province_stats``)."""
    by_order = lines.groupBy(
        tumbling_window(size, offset, "order_time"), *PROVINCE_KEYS, "order_id"
    )
    return by_order.agg(F.sum(amount).alias("amount"))


def province_totals(by_order: DataFrame) -> DataFrame:
    """Aggregate per-order totals by window and province (second stage of ``province_stats``)."""
    by_province = by_order.groupBy("window", *PROVINCE_KEYS)
    return with_window_bounds(
        by_province.agg(
            sum_money("amount").alias("order_amount"),
            count("order_id").alias("order_count"),
        )
    )


def daily_province_sales(order_lines: DataFrame, paid_lines: DataFrame) -> DataFrame:
    """Aggregate ordered and paid amounts and distinct orders by ``order_time`` day and province."""
    columns = ["order_time", "province_id", "order_id", LINE_AMOUNT_COLUMN]
    lines = union_measures(
        order_lines.select(*columns, lit(False).alias("paid")),
        paid_lines.select(*columns, lit(True).alias("paid")),
    )
    is_paid = col("paid")
    line_amount = col(LINE_AMOUNT_COLUMN)
    by_order = lines.groupBy(
        shop_day_window("order_time"), "province_id", "order_id"
    ).agg(
        F.sum(when(~is_paid, line_amount)).alias("order_amount"),
        F.sum(when(is_paid, line_amount)).alias("payment_amount"),
        bool_or(~is_paid).alias("was_ordered"),
        bool_or(is_paid).alias("was_paid"),
    )
    by_province = by_order.groupBy("window", "province_id").agg(
        sum_money("order_amount").alias("order_amount"),
        sum_money("payment_amount").alias("payment_amount"),
        count_if("was_ordered").alias("order_ct"),
        count_if("was_paid").alias("paid_order_ct"),
    )
    return by_province.withColumn(
        "dt", shop_date(undo_time_shift("window.start"))
    ).drop("window")


def sliding_click_counts(
    clicks: DataFrame,
    size: timedelta,
    slide: timedelta,
    offset: timedelta = NO_WINDOW_OFFSET,
) -> DataFrame:
    """Count clicks per SKU in sliding windows of length ``size`` that advance by ``slide``."""
    window = F.window(
        "event_time",
        format_duration(size),
        format_duration(slide),
        format_duration(offset),
    )
    sku_clicks = clicks.filter(col("sku_id").isNotNull())
    return sku_clicks.groupBy(window, "sku_id").agg(count("*").alias("click_ct"))


def trending_skus(click_counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` SKUs by click count in each window."""
    ranked = top_n_per_group(
        click_counts, ["window"], [desc("click_ct"), "sku_id"], limit
    )
    return with_window_bounds(ranked).select(
        "stt", "edt", "place", "sku_id", "click_ct"
    )


def cumulative_daily_sales(minute_stats: DataFrame) -> DataFrame:
    """Sum ``order_amount`` and ``order_ct`` by minute ``stt`` and add daily running totals."""
    minute_totals = minute_stats.groupBy("stt").agg(
        sum_money("order_amount").alias("order_amount"),
        total("order_ct").alias("order_ct"),
    )
    running_window = Window.partitionBy(substring("stt", 1, 10)).orderBy("stt")
    running_totals = {
        "day_amount": F.sum("order_amount"),
        "day_order_ct": F.sum("order_ct"),
    }
    return minute_totals.withColumns(
        {name: expr.over(running_window) for name, expr in running_totals.items()}
    )
