"""Reconcile output totals with the input for jobs whose windows depend on execution timing."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, unix_seconds

from tests.support import data_dir, connect_duckdb
from tillflow.functions.times import parse_time
from tillflow.plans import trade, trade_sql, traffic_sql, warehouse, warehouse_sql


def query_column_sums(input_dir, sql, *columns):
    sum_exprs = ", ".join(f"sum({name})" for name in columns)
    with connect_duckdb(input_dir) as connection:
        (values,) = connection.sql(f"SELECT {sum_exprs} FROM ({sql})").fetchall()
    return dict(zip(columns, values, strict=True))


def test_processing_time_windows_include_all_events(spark):
    input_dir = data_dir("sf0.001")
    stats_df = trade.product_stats_wall_clock(spark, input_dir)
    window_age_s = unix_seconds(current_timestamp()) - unix_seconds(parse_time("stt"))
    assert stats_df.filter(~window_age_s.between(0, 600)).isEmpty()

    # As in arrival-time windows, page views and actions count even without a valid event time.
    order_measures = ["order_sku_num", "order_amount", "payment_amount", "order_ct"]
    engagement_measures = [
        "display_ct",
        "click_ct",
        "favor_ct",
        "cart_ct",
        "comment_ct",
        "good_comment_ct",
    ]
    expected = query_column_sums(input_dir, trade_sql.PRODUCT_STATS, *order_measures)
    expected |= query_column_sums(
        input_dir,
        trade_sql.PRODUCT_STATS_BY_ARRIVAL,
        *engagement_measures,
        "refund_amount",
    )
    assert (
        stats_df.agg(*(F.sum(name).alias(name) for name in expected)).first().asDict()
        == expected
    )


def test_streaming_warehouse_counts_on_time_rows_exactly_once(spark):
    input_dir = data_dir("sf0.001")
    daily_totals_df = warehouse.warehouse_live_run(
        spark, input_dir, grace=timedelta(days=60)
    )
    totals = {
        row[:2]: row[2]
        for row in daily_totals_df.groupBy("summary", "measure").sum("total").collect()
    }
    assert not spark.streams.active

    visitor_totals = query_column_sums(
        input_dir, traffic_sql.DAILY_TRAFFIC, "pv_ct", "uv_ct", "uj_ct"
    )
    sales_totals = query_column_sums(
        input_dir, warehouse_sql.DAILY_PROVINCE_SALES, "order_amount", "payment_amount"
    )
    expected = {
        **{("visitor_stats", name): value for name, value in visitor_totals.items()},
        **{("product_stats", name): value for name, value in sales_totals.items()},
        ("province_stats", "order_amount"): sales_totals["order_amount"],
    }
    assert {key: totals[key] for key in expected} == expected
    assert totals["keyword_stats", "ct"] > 0 and totals["product_stats", "cart_ct"] > 0
