"""Test state size and the handling of very old timestamps when replaying stored input."""

from dataclasses import replace
from datetime import timedelta
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_shop
from tests.stated import REFERENCE_SQL
from tests.support import (
    START_MS,
    assert_matches_sql,
    assert_rows_equal,
    make_fact,
    log_line,
    page,
    get_physical_plan,
)
from tillflow import schemas
from tillflow.operators.skew import NO_SALTING
from tillflow.plans import traffic, warehouse
from tillflow.plans.replay import Replay
from tillflow.session import overridden
from tillflow.sources.day_table import DayTable
from tillflow.sources.shop_tables import ShopTables
from tillflow.sources.topics import read_topic, write_topic
from tillflow.streaming import logs, orders, pacing, summaries

ROWS_PER_DAY = 40


def start_bounces(replay, output, run):
    return logs.find_bounces(replay.spark, replay.source("page_log"), output, run)


def start_wide_orders(replay, output, run):
    inputs = replay.source("order_info"), replay.source("order_detail")
    return orders.widen_orders(
        replay.spark, *inputs, replay.dimensions("provinces"), output, run
    )


@pytest.mark.parametrize("start", [start_bounces, start_wide_orders])
def test_state_size_stays_bounded_as_days_are_added(spark, tmp_path, start):
    def measure_peak_state_rows(days):
        ids = range(days * ROWS_PER_DAY)
        interval_s = odd_shop.DAY_S // ROWS_PER_DAY
        for part in range(days):
            tables = {
                "page_log": [page(n, "a", n * interval_s) for n in ids[part::days]],
                "order_info": [make_fact(n, n * interval_s) for n in ids[part::days]],
                "order_detail": [
                    make_fact(n, n * interval_s + 3, order_id=n)
                    for n in ids[part::days]
                ],
                "dim_lookup": [],
            }
            odd_shop.write_tables(tables, tmp_path / str(days), part)
        replay = Replay(spark, str(tmp_path / str(days)))
        output = replay.path("output")
        query = start(
            replay, output, replace(replay.run(), batch_limit=1, state_partitions=1)
        )
        query.awaitTermination()
        assert read_topic(spark, output, schemas.struct()).count() == len(ids)
        return max(
            state.numRowsTotal
            for batch in query.recentProgress
            for state in batch.stateOperators
        )

    assert measure_peak_state_rows(days=8) <= 1.1 * measure_peak_state_rows(days=3)


@pytest.mark.parametrize("ts", [-1_000, 199_999_999_000])
def test_next_page_view_prevents_bounce_at_very_old_timestamps(spark, tmp_path, ts):
    pages = [
        page(1, "a", 0) | {"ts": ts},
        page(2, "a", 0, last="home") | {"ts": ts + 2_000},
    ]
    odd_shop.write_tables(
        {"page_log": [*pages, page(3, "b", 0) | {"ts": ts}]}, tmp_path
    )
    assert_rows_equal(
        traffic.bounce_job(spark, str(tmp_path)).select("seq", "ts"), [(3, ts)]
    )


def test_windows_of_any_size_are_aligned_to_the_epoch(spark, tmp_path):
    search_event = page(1, "a", 0, item_type="keyword", item="x")
    odd_shop.write_tables({"page_log": [search_event], "search_words": []}, tmp_path)
    replay = Replay(spark, str(tmp_path))
    io_args = (
        replay.source("page_log"),
        replay.source("search_words"),
        replay.path("summary"),
    )
    summaries.summarize_keywords(
        spark, *io_args, replay.run(), timedelta(seconds=17)
    ).awaitTermination()
    assert (
        DayTable(spark, io_args[-1]).read().first().ts
        == (START_MS // 17_000 + 1) * 17_000
    )


def test_wall_clock_replay_terminates_with_batch_limit(spark, tmp_path):
    cart_events = [make_fact(n, n, kind="cart", sku_id=7) for n in range(3)]
    odd_shop.write_tables({"page_log": [], "sku_actions": cart_events}, tmp_path)
    replay = Replay(spark, str(tmp_path))
    io_args = (
        replay.source("page_log"),
        replay.source("sku_actions"),
        replay.path("summary"),
    )
    run = replace(replay.run(), batch_limit=1)
    query = summaries.summarize_products(
        spark, *io_args, run, window_by=summaries.WALL_CLOCK
    )
    query.awaitTermination()
    assert_rows_equal(
        DayTable(spark, io_args[-1]).read().select("sku_id", "cart_ct"), [(7, 3)]
    )


def test_rate_limited_replay_resumes_after_crash_in_later_batch(
    spark, tmp_path, monkeypatch
):
    for part in range(4):
        pages = [
            page(n, f"device {n // 2}", n * 6, last="home" if n % 4 == 1 else None)
            for n in range(part, 40, 4)
        ]
        odd_shop.write_tables({"page_log": pages}, tmp_path, part)
    replay = Replay(spark, str(tmp_path))
    output = replay.path("output")
    run = replace(replay.run(), batch_limit=1, state_partitions=1)

    def write_and_crash(df, address, batch, key):
        write_topic(df, address, batch, key)
        if not read_topic(spark, address, schemas.PAGE_VIEW).isEmpty():
            raise RuntimeError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(logs, "write_topic", write_and_crash)
        start_bounces(replay, output, run)
    start_bounces(replay, output, run).awaitTermination()
    bounces_df = read_topic(spark, output, schemas.PAGE_VIEW).select("seq")
    assert_rows_equal(bounces_df, [(n,) for n in range(40) if n % 4 >= 2])


def test_state_partition_count_is_capped_but_covers_all_cores(
    spark, tmp_path, monkeypatch
):
    def get_state_partitions(input_bytes):
        monkeypatch.setattr(ShopTables, "size", lambda tables, name: input_bytes)
        return Replay(spark, str(tmp_path), "page_log").run().state_partitions

    with overridden(spark, {"spark.sql.shuffle.partitions": "10000"}):
        assert (
            get_state_partitions(2**36)
            == get_state_partitions(2**30)
            >= spark.sparkContext.defaultParallelism
        )


def test_large_file_is_split_into_batches_without_dictionary_encoding(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pacing, "_MOST_ROWS_PER_FILE", 10)
    odd_shop.write_tables(
        {"page_log": [page(n, "a", n * 60) for n in range(30)]}, tmp_path
    )
    replay = Replay(spark, str(tmp_path))
    run = replace(
        replay.run(), checkpoint=f"{tmp_path}/job", batch_limit=1, state_partitions=1
    )
    start_bounces(replay, replay.path("output"), run).awaitTermination()
    bounces_df = read_topic(spark, replay.path("output"), schemas.PAGE_VIEW).select(
        "seq"
    )
    assert_rows_equal(bounces_df, [(n,) for n in range(30)])
    files = list(tmp_path.glob("job/inputs/*/released/*/*/*.parquet"))
    assert len({file.parent for file in files}) == 3
    columns = pq.read_metadata(files[0]).row_group(0).to_dict()["columns"]
    assert not any(column["has_dictionary_page"] for column in columns)


def test_rate_limited_join_runs_no_empty_batches(spark, tmp_path):
    for part in range(3):
        ids = range(part, 30, 3)
        tables = {
            "order_info": [make_fact(n, n * 60) for n in ids],
            "order_detail": [make_fact(n, n * 60 + 3, order_id=n) for n in ids],
            "dim_lookup": [],
        }
        odd_shop.write_tables(tables, tmp_path, part)
    replay = Replay(spark, str(tmp_path))
    output = replay.path("output")
    run = replace(replay.run(), batch_limit=1, state_partitions=1)
    query = start_wide_orders(replay, output, run)
    query.awaitTermination()
    joined_df = read_topic(spark, output, schemas.ORDER_WIDE).select("detail_id")
    assert_rows_equal(joined_df, [(n,) for n in range(30)])
    input_counts = [
        batch.numInputRows
        for batch in query.recentProgress
        if "addBatch" in batch.durationMs
    ]
    assert min(input_counts) > 0


def test_bounce_job_stages_full_payload_only_for_entry_pages(spark, tmp_path):
    payload = {"ch": "web", "displays": [{"item": "7", "item_type": "sku_id"}]}
    pages = [
        page(1, "a", 0, **payload),
        page(2, "a", 1, last="home", **payload),
        page(3, "b", 0, **payload),
    ]
    odd_shop.write_tables({"page_log": pages}, tmp_path)
    replay = Replay(spark, str(tmp_path))
    run = replace(
        replay.run(), checkpoint=f"{tmp_path}/job", batch_limit=1, state_partitions=1
    )
    start_bounces(replay, replay.path("output"), run).awaitTermination()

    def read_payload(topic):
        df = read_topic(spark, topic, schemas.PAGE_VIEW)
        return df.selectExpr("seq", "common.ch", "displays[0].item")

    staged_df = read_payload(f"{tmp_path}/job/inputs/rows/released")
    assert_rows_equal(staged_df, [(1, "web", "7"), (2, None, None), (3, "web", "7")])
    assert_rows_equal(read_payload(replay.path("output")), [(3, "web", "7")])


@pytest.fixture
def sliced_join(spark, tmp_path, monkeypatch):
    """Return a callable that joins 30 orders to 150 lines in three batches into topic ``wide``."""
    monkeypatch.setattr(pacing, "_MOST_ROWS_PER_FILE", 50)
    tables = {
        "order_info": [make_fact(n, n * 60) for n in range(30)],
        "order_detail": [
            make_fact(n, n // 5 * 60 + n % 5 - 2, order_id=n // 5) for n in range(150)
        ],
        "dim_lookup": [],
    }
    odd_shop.write_tables(tables, tmp_path)
    replay = Replay(spark, str(tmp_path))
    inputs = replay.source("order_info"), replay.source("order_detail")
    io_args = *inputs, replay.dimensions("provinces"), f"{tmp_path}/wide"
    run = replace(replay.run(), batch_limit=1, state_partitions=1)
    return lambda: orders.widen_orders(spark, *io_args, run, spread=NO_SALTING)


def test_rate_limited_join_buffers_only_lines_near_batch_boundaries(
    spark, tmp_path, sliced_join
):
    batches = [
        batch
        for batch in sliced_join().recentProgress
        if "addBatch" in batch.durationMs
    ]
    joined_df = read_topic(spark, f"{tmp_path}/wide", schemas.ORDER_WIDE)
    assert_rows_equal(
        joined_df.select("detail_id", "order_id"), [(n, n // 5) for n in range(150)]
    )
    assert (
        sum(batch.stateOperators[0].numRowsUpdated for batch in batches) <= 30 + 2 * 5
    )
    assert len(batches) == 1 + 3


def test_rate_limited_join_resumes_with_event_time_one_batch_ahead(
    spark, tmp_path, monkeypatch, sliced_join
):
    crash_schedule = iter([True, False, True])

    def write_and_crash(*args):
        write_topic(*args)
        if next(crash_schedule, False):
            raise RuntimeError("planned crash")

    monkeypatch.setattr(orders, "write_topic", write_and_crash)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="planned"):
            sliced_join()
    sliced_join()
    joined_df = read_topic(spark, f"{tmp_path}/wide", schemas.ORDER_WIDE)
    assert_rows_equal(
        joined_df.select("detail_id", "order_id"), [(n, n // 5) for n in range(150)]
    )


def test_product_pipeline_stages_raw_feeds_once_and_concurrently(
    spark, odd_dir, monkeypatch
):
    original_run = Replay.run
    original_spool = pacing.spooled
    original_split = logs.split_logs
    original_join = orders.widen_orders
    spooled_columns, join_started = [], Event()

    def make_rate_limited_run(replay, name="job"):
        return replace(original_run(replay, name), batch_limit=1, state_partitions=1)

    def record_columns_and_spool(df):
        spooled_columns.append(df.columns)
        return original_spool(df)

    def split_after_join_starts(*args, **kwargs):
        assert join_started.wait(300)
        return original_split(*args, **kwargs)

    def signal_and_join(*args, **kwargs):
        join_started.set()
        return original_join(*args, **kwargs)

    monkeypatch.setattr(Replay, "run", make_rate_limited_run)
    monkeypatch.setattr(pacing, "spooled", record_columns_and_spool)
    monkeypatch.setattr(logs, "split_logs", split_after_join_starts)
    monkeypatch.setattr(orders, "widen_orders", signal_and_join)
    daily_df = warehouse.product_end_to_end(spark, odd_dir)
    assert_matches_sql(daily_df, REFERENCE_SQL[warehouse.product_end_to_end], odd_dir)
    assert spooled_columns.count(["seq"]) == 3


def test_large_log_batch_uses_broadcast_join_for_new_visitor_flags(
    spark, tmp_path, monkeypatch
):
    lines = [
        {"seq": n, "line": log_line(f"device {n % 3}", "1")} for n in range(10_000)
    ]
    odd_shop.write_tables({"log_lines": lines}, tmp_path)
    replay, plans = Replay(spark, str(tmp_path)), []
    topics = [replay.path(name) for name in ("starts", "pages", "displays", "dirty")]

    def explain_and_write(df, *args):
        plans.append(get_physical_plan(df))
        write_topic(df, *args)

    monkeypatch.setattr(logs, "write_topic", explain_and_write)
    monkeypatch.setattr(
        logs, "concurrently", lambda _, *writes: [write() for write in writes]
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        logs.split_logs(
            spark, replay.source("log_lines"), *topics, replay.run()
        ).awaitTermination()
    flags_df = read_topic(spark, topics[1], schemas.PAGE_VIEW).select(
        "seq", "common.is_new"
    )
    assert_rows_equal(flags_df, [(n, "1" if n < 3 else "0") for n in range(10_000)])
    assert ["BroadcastHashJoin" in plan for plan in plans] == [False, True, True, True]
