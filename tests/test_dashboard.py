from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, create_df, local_time_string
from tillflow import dashboard
from tillflow.functions.times import today
from tillflow.sources.day_table import replace_stats

BUSY, EMPTY = 20240308, 20240101


@pytest.fixture(scope="module")
def visitors(spark, tmp_path_factory):
    measures = "uv_ct long, pv_ct long, sv_ct long, uj_ct long, dur_sum long"
    schema = f"stt string, is_new string, {measures}"
    seven_am = local_time_string(7 * 3600)
    stats_df = create_df(
        spark,
        [(seven_am, None, 1, 2, 1, 1, 899), (seven_am, "0", 0, 3, 1, 0, 2000)],
        schema,
    )
    return replace_stats(stats_df, str(tmp_path_factory.mktemp("visitors")))


@pytest.fixture(scope="module")
def products(spark, tmp_path_factory):
    sales = [
        (2, "twin", 5),
        (1, "twin", 5),
        (None, None, 5),
        (3, "best", 9),
        (4, "refunded", 0),
    ]
    rows = [
        (local_time_string(0), tm_id, tm_name, Decimal(amount))
        for tm_id, tm_name, amount in sales
    ]
    rows.append((f"{today()} 12:00:00", 1, "twin", Decimal(70)))
    stats_df = create_df(
        spark,
        rows,
        "stt string, tm_id long, tm_name string, order_amount decimal(26,2)",
    )
    return replace_stats(stats_df, str(tmp_path_factory.mktemp("products")))


def test_gmv_defaults_to_today_and_is_zero_for_empty_day(products):
    assert_rows_equal(dashboard.gmv(products), [(today(), 70)])
    assert_rows_equal(dashboard.gmv(products, EMPTY), [(date(2024, 1, 1), 0)])


def test_top_trademarks_breaks_ties_by_ascending_id_nulls_last(products):
    ranked_df = dashboard.top_trademarks(products, BUSY).select("place", "tm_id")
    assert_rows_equal(ranked_df, [(1, 3), (2, 1), (3, 2), (4, None)])
    assert dashboard.top_trademarks(products, BUSY, limit=2).count() == 2


def test_hourly_series_always_has_24_hours(visitors):
    zero_rows = [(f"{hour:02d}", 0, 0, 0) for hour in range(24)]
    assert_rows_equal(dashboard.hourly_series(visitors, EMPTY), zero_rows)
    assert_rows_equal(
        dashboard.hourly_series(visitors, BUSY),
        [*zero_rows[:7], ("07", 1, 5, 0), *zero_rows[8:]],
    )


def test_non_new_visitors_count_as_returning_and_missing_segments_are_zero(visitors):
    returning_metrics = {
        "uv": 1,
        "pv": 5,
        "bounce_rate": 50,
        "pages_per_visit": 2.5,
        "seconds_per_visit": 1.5,
    }
    comparison_df = dashboard.visitor_comparison(visitors, BUSY)
    assert_rows_equal(
        comparison_df,
        [(metric, 0, value) for metric, value in returning_metrics.items()],
    )
    assert_rows_equal(
        dashboard.visitor_comparison(visitors, EMPTY),
        [(metric, 0, 0) for metric in returning_metrics],
    )
