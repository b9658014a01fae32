"""Dashboard queries, each reading one date partition of a summary table.

``day`` is a ``yyyyMMdd`` integer; 0 means today. Ranking ties are broken by ascending id or keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    format_string,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DecimalType

from tillflow.functions.numbers import sum_money, coalesce_zero, total
from tillflow.functions.times import resolve_day
from tillflow.operators.keywords import top_daily_keywords
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.summaries import visitor_ratios, visitor_sums
from tillflow.sources.day_table import DayTable


def gmv(product_stats: DayTable, day: int = 0) -> DataFrame:
    """Return the day's total order amount, or 0 if there are no orders."""
    dt = resolve_day(day)
    return product_stats.read([dt]).agg(lit(dt).alias("dt"), _sum_order_amount())


def province_amounts(province_stats: DayTable, day: int = 0) -> DataFrame:
    """Return the day's order amount by province."""
    return (
        province_stats.on_day(day)
        .groupBy("province_id", "province_name")
        .agg(_sum_order_amount())
    )


def top_trademarks(product_stats: DayTable, day: int = 0, limit: int = 10) -> DataFrame:
    """Return the day's top brands by order amount."""
    return _rank_by_sales(product_stats.on_day(day), "tm_id", "tm_name", limit)


def top_categories(product_stats: DayTable, day: int = 0, limit: int = 10) -> DataFrame:
    """Return the day's top categories by order amount."""
    return _rank_by_sales(
        product_stats.on_day(day), "category3_id", "category3_name", limit
    )


def top_spus(product_stats: DayTable, day: int = 0, limit: int = 10) -> DataFrame:
    """Return the day's top products by order amount. An order is counted once per SKU it contains."""
    order_count = total("order_ct").alias("order_ct")
    return _rank_by_sales(
        product_stats.on_day(day), "spu_id", "spu_name", limit, order_count
    )


def top_keywords(keyword_stats: DayTable, day: int = 0, limit: int = 20) -> DataFrame:
    """Return the day's top keywords, with their source-weighted count as ``ct``."""
    ranked_df = top_daily_keywords(keyword_stats.on_day(day), limit)
    return ranked_df.select("place", "keyword", col("score").alias("ct"))


def visitors_by_new_flag(visitor_stats: DayTable, day: int = 0) -> DataFrame:
    """Return the day's visitor metrics grouped by the new-visitor flag."""
    return visitor_stats.on_day(day).groupBy("is_new").agg(*visitor_sums())


def visitor_comparison(visitor_stats: DayTable, day: int = 0) -> DataFrame:
    """Compare five metrics between new visitors and all others. A missing segment defaults to 0."""
    metrics = {"uv": col("uv_ct"), "pv": col("pv_ct"), **visitor_ratios()}
    is_new = col("is_new").eqNullSafe("1").alias("is_new")
    segments_df = visitor_stats.on_day(day).groupBy(is_new).agg(*visitor_sums())

    def get_segment_value(value: Column, new_flag: bool) -> Column:
        return coalesce_zero(F.max(when(col("is_new") == new_flag, value))).cast(
            DecimalType(22, 2)
        )

    metric_structs = [
        struct(
            lit(metric), get_segment_value(value, True), get_segment_value(value, False)
        )
        for metric, value in metrics.items()
    ]
    comparison_df = segments_df.agg(array(*metric_structs).alias("rows"))
    return comparison_df.select(
        inline("rows").alias("metric", "new_value", "old_value")
    )


def visitors_by_hour(visitor_stats: DayTable, day: int = 0) -> DataFrame:
    """Return visitors, new visitors, page views and bounces for each hour of the day with traffic."""
    return _aggregate_by_hour(visitor_stats, day).orderBy("hr")


def hourly_series(visitor_stats: DayTable, day: int = 0) -> DataFrame:
    """Return visitors, page views and new visitors for all 24 hours, filling gaps with 0."""
    metrics = ["uv_ct", "pv_ct", "new_uv"]
    metrics_by_hour = map_from_entries(collect_list(struct("hr", struct(*metrics))))
    hourly_map_df = _aggregate_by_hour(visitor_stats, day).agg(
        metrics_by_hour.alias("by_hour")
    )
    all_hours_df = hourly_map_df.withColumn("hour", explode(sequence(lit(0), lit(23))))
    return all_hours_df.select(
        format_string("%02d", "hour").alias("hr"),
        *(
            coalesce_zero(col("by_hour")[col("hour")][name]).alias(name)
            for name in metrics
        ),
    )


def _aggregate_by_hour(visitor_stats: DayTable, day: int) -> DataFrame:
    hour = substring("stt", 12, 2).cast("int").alias("hr")
    return (
        visitor_stats.on_day(day)
        .groupBy(hour)
        .agg(
            total("uv_ct").alias("uv_ct"),
            total(when(col("is_new") == "1", col("uv_ct"))).alias("new_uv"),
            total("pv_ct").alias("pv_ct"),
            total("uj_ct").alias("uj_ct"),
        )
    )


def _sum_order_amount() -> Column:
    return sum_money("order_amount").alias("order_amount")


def _rank_by_sales(
    stats_df: DataFrame, key: str, name: str, limit: int, *extra_aggs: Column
) -> DataFrame:
    totals_df = stats_df.groupBy("dt", key, name).agg(_sum_order_amount(), *extra_aggs)
    sales_df = totals_df.filter(col("order_amount") > 0)
    ranked_df = top_n_per_group(
        sales_df, ["dt"], [desc("order_amount"), asc_nulls_last(key)], limit
    )
    return ranked_df.select("place", *sales_df.columns[1:])
