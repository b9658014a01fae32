"""Sketch estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import data_dir, connect_duckdb
from tillflow.plans import traffic
from tillflow.plans.shared_sql import PAGES, digits


@pytest.fixture(params=["sf0.1", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def run_reference_query(input_dir, sql):
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).fetchall()


def test_active_devices(spark, folder):
    sql = f"""
        WITH {PAGES}
        SELECT d.dt, d.ch, count(*) FILTER (WHERE p.dt = d.dt),
               count(DISTINCT mid) FILTER (WHERE p.dt = d.dt), count(DISTINCT mid)
        FROM (SELECT DISTINCT dt, ch FROM pages) d
        JOIN pages p ON p.ch IS NOT DISTINCT FROM d.ch AND d.dt - p.dt BETWEEN 0 AND 6
        GROUP BY d.dt, d.ch"""
    exact_counts = {row[:2]: row[2:] for row in run_reference_query(folder, sql)}
    estimates = {
        row[:2]: row[2:]
        for row in traffic.approx_active_devices(spark, folder).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for key, (page_count, *device_counts) in exact_counts.items():
        assert estimates[key][0] == page_count
        assert list(estimates[key][1:]) == pytest.approx(device_counts, rel=0.05, abs=2)


def test_dwell_percentiles(spark, folder):
    sql = """
        SELECT page.page_id, common.vc, list_sort(list(page.during_time))
        FROM page_log WHERE page.during_time >= 0 GROUP BY ALL"""
    dwell_times = {
        (page_id, vc): times for page_id, vc, times in run_reference_query(folder, sql)
    }
    estimates = traffic.approx_dwell_percentiles(spark, folder).collect()
    assert len(estimates) == len(dwell_times)
    for page_id, vc, count, *quantiles in estimates:
        times = dwell_times[page_id, vc]
        assert count == len(times) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in times
            assert bisect_right(times, value) >= (probability - 0.005) * count - 1
            assert bisect_left(times, value) <= (probability + 0.005) * count + 1


def test_most_shown_skus(spark, folder):
    sql = f"""
        SELECT {digits("shown.item")} AS sku_id, count(*)
        FROM (SELECT unnest(displays) AS shown FROM page_log)
        WHERE shown.item_type = 'sku_id' AND sku_id IS NOT NULL GROUP BY sku_id"""
    exact_counts = dict(run_reference_query(folder, sql))
    total = sum(exact_counts.values())
    estimates = {
        row.sku_id: row
        for row in traffic.approx_most_shown_skus(spark, folder).collect()
    }
    assert {
        sku for sku, count in exact_counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for sku, row in estimates.items():
        assert row.total_ct == total and exact_counts[sku] >= 0.001 * total
        assert abs(row.display_ct - exact_counts[sku]) <= 0.001 * total
