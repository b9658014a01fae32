"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from tillflow.functions.numbers import coalesce_zero, parse_digits
from tillflow.functions.pages import has_event_time, page_day
from tillflow.operators.products import explode_sku_impressions

# 2^14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8 percent.
_HLL_BITS = 14

# Approximate quantiles have a relative rank error of at most 1 / 2000.
_QUANTILE_ACCURACY = 2000

# Partial sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 64


def build_daily_device_sketches(pages: DataFrame) -> DataFrame:
    """Compute the page view count and an HLL sketch of device IDs per day and channel."""
    grouped = pages.filter(has_event_time()).groupBy(
        page_day().alias("dt"), "common.ch"
    )
    device_sketch = hll_sketch_agg("mid", _HLL_BITS).alias("devices")
    return grouped.agg(count("*").alias("pv_ct"), device_sketch)


def estimate_active_devices(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct devices per channel, daily and over a trailing window of ``days`` days."""
    day_offset = explode(sequence(lit(0), lit(days - 1)))
    is_same_day = col("back") == 0
    rolling_stats = (
        sketches.withColumn("back", day_offset)
        .groupBy(date_add("dt", "back").alias("dt"), "ch")
        .agg(
            F.max(when(is_same_day, col("pv_ct"))).alias("pv_ct"),
            F.max(when(is_same_day, hll_sketch_estimate("devices"))).alias(
                "day_devices"
            ),
            hll_sketch_estimate(hll_union_agg("devices")).alias("week_devices"),
        )
    )
    week_devices = greatest("week_devices", coalesce_zero("day_devices"))
    return rolling_stats.filter(col("pv_ct").isNotNull()).withColumn(
        "week_devices", week_devices
    )


def estimate_dwell_percentiles(pages: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per page and app version."""
    percentiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = percentile_approx(
        "page.during_time", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        pages.filter(col("page.during_time") >= 0)
        .groupBy("page.page_id", "common.vc")
        .agg(
            count("*").alias("page_ct"),
            *(estimates[i].alias(c) for i, c in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_skus(pages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all SKUs with at least ``min_share`` of impressions, and none with under half that.

    A frequent-items sketch with ``16 / min_share`` counters has an error below ``min_share / 4``,
    so a threshold of ``0.75 * min_share`` on its estimates satisfies both guarantees.
    """
    num_counters = math.ceil(16 / min_share)
    num_candidates = math.ceil(2 / min_share)
    impressions = (
        explode_sku_impressions(pages)
        .select(parse_digits("shown.item").alias("sku_id"))
        .dropna()
    )
    with_group = impressions.withColumn(
        "merge_group", pmod(spark_partition_id(), _MERGE_GROUPS)
    )
    partial_sketches = with_group.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(sku_id, {num_counters})").alias("sketch"),
        count("*").alias("total_ct"),
    )
    # Group by a constant so that empty input returns no rows; a global aggregate would return one.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("total_ct").alias("total_ct"),
    )
    estimates = expr(f"approx_top_k_estimate(sketch, {num_candidates})")
    candidates = merged.select(
        inline(estimates).alias("sku_id", "display_ct"), "total_ct"
    )
    return candidates.filter(col("display_ct") >= 0.75 * min_share * col("total_ct"))
