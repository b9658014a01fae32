"""Test streaming jobs with their production watermark delays, one input batch at a time."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_cdc_record,
    make_fact,
    create_df,
    page,
    rule,
    local_time_string,
)
from tillflow import schemas
from tillflow.sources.day_table import DayTable
from tillflow.sources.dimension_store import DimensionStore
from tillflow.sources.dimensions import DimensionSource
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.topics import (
    MESSAGE_SCHEMA,
    create_topics,
    read_topic,
    topic_address,
    write_routed,
    write_topic,
)
from tillflow.streaming import changes, logs, orders, summaries
from tillflow.streaming.runtime import Mode, advance_clock

DAY_S = 86_400
CLICK = {"page_id": "good_detail", "item_type": "sku_id", "item": "7"}


class Topic:
    """A file-backed topic in the test directory, for writing input rows or reading output."""

    def __init__(self, spark, folder, name, schema):
        self.spark = spark
        self.schema = schema
        self.address = f"{folder}/{name}"
        create_topics(spark, self.address)

    def send(self, *rows):
        write_topic(create_df(self.spark, rows, self.schema).coalesce(1), self.address)

    def read(self, *columns):
        return read_topic(self.spark, self.address, self.schema).select(*columns)


@pytest.fixture
def topic(spark, tmp_path):
    return partial(Topic, spark, tmp_path)


@pytest.fixture
def live(spark, run):
    yield replace(run, mode=Mode.LIVE, trigger=timedelta(milliseconds=100))
    for query in spark.streams.active:
        query.stop()


def test_window_is_emitted_once_and_late_rows_are_dropped(spark, topic, run, tmp_path):
    pages = topic("pages", schemas.PAGE_VIEW)
    words = topic("words", schemas.SEARCH_WORD)
    path = f"{tmp_path}/summary"
    start_job = partial(
        summaries.summarize_keywords, spark, pages.address, words.address, path
    )
    for seq, seconds in enumerate([101, 110.5, 102, 125, 103]):
        pages.send(page(seq, "a", seconds, item_type="keyword", item="x"))
        start_job(run).awaitTermination()
    assert_rows_equal(
        DayTable(spark, path).read().select("stt", "ct"),
        [(local_time_string(100), 2), (local_time_string(110), 1)],
    )

    start_job(replace(run, mode=Mode.FINAL)).awaitTermination()
    assert DayTable(spark, path).read().count() == 3
    with pytest.raises(ValueError, match="declared complete"):
        start_job(run)


def test_idle_input_keeps_windows_open_until_clock_advances(
    spark, topic, live, tmp_path
):
    pages = topic("pages", schemas.PAGE_VIEW)
    actions = topic("actions", schemas.SKU_ACTION)
    pages.send(page(1, "a", 1, **CLICK), page(2, "a", 500, **CLICK))
    path = f"{tmp_path}/summary"
    query = summaries.summarize_products(
        spark, pages.address, actions.address, path, live
    )
    query.processAllAvailable()

    actions.send(make_fact(1, 2, kind="cart", sku_id=7))
    query.processAllAvailable()
    assert DayTable(spark, path).read().isEmpty()

    advance_clock(spark, live.checkpoint, timestamp_at(60))
    query.processAllAvailable()
    stats_df = DayTable(spark, path).read().select("stt", "click_ct", "cart_ct")
    assert_rows_equal(stats_df, [(local_time_string(0), 1, 1)])


def test_unique_visits_are_emitted_immediately_and_daily_state_is_evicted(
    spark, topic, run
):
    pages = topic("pages", schemas.PAGE_VIEW)
    visits = topic("visits", schemas.PAGE_VIEW)

    def process_and_count_state_rows(*rows):
        pages.send(*rows)
        query = logs.find_unique_visits(spark, pages.address, visits.address, run)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    process_and_count_state_rows(page(2, "a", 50), page(1, "a", 60))
    assert_rows_equal(visits.read("seq"), [(1,)])
    assert (
        process_and_count_state_rows(
            page(3, "a", 10), page(4, "a", -10), page(5, "a", -20)
        )
        == 2
    )
    assert process_and_count_state_rows(page(6, "a", 3 * DAY_S)) == 1
    assert_rows_equal(visits.read("seq"), [(1,), (4,), (6,)])


@pytest.mark.parametrize(("grace_days", "kept"), [(0, [1]), (9, [1, 2])])
def test_grace_period_extends_allowed_lateness(spark, topic, run, grace_days, kept):
    pages = topic("pages", schemas.PAGE_VIEW)
    visits = topic("visits", schemas.PAGE_VIEW)
    run_with_grace = replace(run, grace=timedelta(days=grace_days))
    for row in (page(1, "a", 5 * DAY_S), page(2, "a", 0)):
        pages.send(row)
        logs.find_unique_visits(
            spark, pages.address, visits.address, run_with_grace
        ).awaitTermination()
    assert_rows_equal(visits.read("seq"), [(seq,) for seq in kept])


@pytest.mark.parametrize(
    ("timed", "arrived"), [(70_000 * DAY_S, 70_000 * DAY_S), (9 * DAY_S, 0)]
)
def test_clock_skew_does_not_drop_on_time_rows(spark, topic, run, timed, arrived):
    pages = topic("pages", schemas.PAGE_VIEW)
    visits = topic("visits", schemas.PAGE_VIEW)
    for row in (
        page(1, "ahead", timed) | {"received_at": timestamp_at(arrived)},
        page(2, "right", 0),
    ):
        pages.send(row)
        logs.find_unique_visits(
            spark, pages.address, visits.address, run
        ).awaitTermination()
    assert_rows_equal(visits.read("mid"), [("ahead",), ("right",)])


def test_future_dated_row_is_counted_in_its_event_time_window(
    spark, topic, run, tmp_path
):
    pages = topic("pages", schemas.PAGE_VIEW)
    words = topic("words", schemas.SEARCH_WORD)
    path = f"{tmp_path}/summary"
    for seq, (event_time, arrival_time) in enumerate([(500, 0), (1, 1), (600, 600)]):
        pages.send(
            page(seq, "a", event_time, item_type="keyword", item="x")
            | {"received_at": timestamp_at(arrival_time)}
        )
        summaries.summarize_keywords(
            spark, pages.address, words.address, path, run
        ).awaitTermination()
    stats_df = DayTable(spark, path).read().select("stt", "ct")
    assert_rows_equal(
        stats_df, [(local_time_string(0), 1), (local_time_string(500), 1)]
    )


def test_empty_action_topic_does_not_stall_watermark(spark, topic, run, tmp_path):
    pages = topic("pages", schemas.PAGE_VIEW)
    carts = topic("carts", schemas.SKU_ACTION)
    action_addresses = {
        "cart": carts.address,
        "refund": topic("refunds", schemas.SKU_ACTION).address,
    }
    pages.send(page(1, "a", 1, **CLICK), page(2, "a", 60, **CLICK))
    carts.send(make_fact(1, 2, sku_id=7), make_fact(2, 60, sku_id=7))
    path = f"{tmp_path}/summary"
    summaries.summarize_products(
        spark, pages.address, action_addresses, path, run
    ).awaitTermination()
    stats_df = DayTable(spark, path).read().select("stt", "click_ct", "cart_ct")
    assert_rows_equal(stats_df, [(local_time_string(0), 1, 1)])


def test_routed_batch_written_twice_is_deduplicated(spark, topic, run, tmp_path):
    cart_json = json.dumps({"id": 1, "sku_id": 7, "create_time": local_time_string(0)})
    schema = schemas.struct(schemas.struct(topic=schemas.TEXT), MESSAGE_SCHEMA)
    for _ in range(2):
        write_routed(
            create_df(
                spark,
                [("carts", seq, cart_json, timestamp_at(0)) for seq in (1, 2)],
                schema,
            ),
            str(tmp_path),
        )
    action_addresses = {"cart": topic_address(str(tmp_path), "carts", json=True)}
    locations = (
        topic("pages", schemas.PAGE_VIEW).address,
        action_addresses,
        f"{tmp_path}/summary",
    )
    summaries.summarize_products(
        spark, *locations, replace(run, mode=Mode.FINAL)
    ).awaitTermination()
    assert_rows_equal(
        DayTable(spark, locations[-1]).read().select("sku_id", "cart_ct"), [(7, 2)]
    )


def test_processing_time_windows_close_despite_idle_topic(spark, topic, live, tmp_path):
    pages = topic("pages", schemas.PAGE_VIEW)
    actions = topic("actions", schemas.SKU_ACTION)
    pages.send(page(1, "a", 1, **CLICK))
    window_options = {"size": timedelta(seconds=1), "window_by": summaries.WALL_CLOCK}
    path = f"{tmp_path}/summary"
    query = summaries.summarize_products(
        spark, pages.address, actions.address, path, live, **window_options
    )
    for _ in range(90):
        if query.awaitTermination(1) or any(tmp_path.glob("summary/dt=*/*/batch=*")):
            break
    assert_rows_equal(
        DayTable(spark, path).read().select("sku_id", "click_ct"), [(7, 1)]
    )


def test_job_resumes_in_live_mode_after_rate_limited_backfill(spark, topic, run, live):
    pages = topic("pages", schemas.PAGE_VIEW)
    visits = topic("visits", schemas.PAGE_VIEW)
    start_job = partial(logs.find_unique_visits, spark, pages.address, visits.address)
    pages.send(page(2, "a", 9 * DAY_S))
    pages.send(page(1, "a", 0))
    start_job(replace(run, batch_limit=1)).awaitTermination()
    query = start_job(live)
    pages.send(page(3, "a", 9 * DAY_S), page(4, "b", 9 * DAY_S))
    query.processAllAvailable()
    query.stop()
    assert not spark.streams.active
    assert_rows_equal(visits.read("seq"), [(1,), (2,), (4,)])


def test_order_line_arriving_after_newer_price_update_raises(
    spark, topic, run, tmp_path
):
    cdc_feed = topic("feed", schemas.CAPTURED_CHANGE)
    priced_lines = topic("lines", changes.PRICED_LINE_SCHEMA)
    KeyedTable(spark, f"{tmp_path}/skus").ensure(schemas.SKU, "id")
    start_job = partial(
        changes.price_order_lines,
        spark,
        cdc_feed.address,
        f"{tmp_path}/skus",
        priced_lines.address,
        run,
    )
    cdc_feed.send(make_cdc_record(5, "sku_info", "u", '{"id":7,"price":"2.00"}'))
    start_job().awaitTermination()
    cdc_feed.send(make_cdc_record(4, "order_detail", "c", '{"id":1,"sku_id":7}'))
    with pytest.raises(StreamingQueryException, match="went back from seq 5 to 4"):
        start_job().awaitTermination()


def test_bounce_detection_waits_for_next_page_view_across_batches(spark, topic, run):
    pages = topic("pages", schemas.PAGE_VIEW)
    bounces = topic("bounces", schemas.struct(schemas.PAGE_VIEW, reason=schemas.TEXT))
    batches = [
        [page(1, "a", 9), page(2, "b", 9, item="whole"), page(3, "c", 9)],
        [
            page(4, "a", 18.999, last="home"),
            page(5, "b", 19, last="home"),
            page(6, "c", 12),
        ],
        [page(7, "d", 21)],
    ]
    for rows in batches:
        assert bounces.read("seq").isEmpty()
        pages.send(*rows)
        logs.find_bounces(spark, pages.address, bounces.address, run).awaitTermination()
    bounces_df = bounces.read("seq", "reason", "page.item")
    assert_rows_equal(bounces_df, [(2, "timeout", "whole"), (3, "next_entry", None)])


def test_widen_orders_uses_latest_dimensions_and_evicts_join_state(
    spark, topic, live, tmp_path
):
    order_headers = topic("orders", schemas.ORDER)
    order_details = topic("details", schemas.ORDER_DETAIL)
    wide_orders = topic("wide", schemas.ORDER_WIDE)
    store_path = f"{tmp_path}/dimensions"
    sku_table = DimensionStore(spark, store_path).ensure(
        "dim_sku_info", ["id", "sku_name"]
    )
    query = orders.widen_orders(
        spark,
        order_headers.address,
        order_details.address,
        DimensionSource(store_path),
        wide_orders.address,
        live,
    )
    for order_id, seconds in [(1, 0), (2, 0), (3, 100)]:
        sku_table.upsert_rows(
            create_df(
                spark, [("7", f"v{order_id}")], "row_key string, sku_name string"
            ),
            order_id,
        )
        order_details.send(make_fact(order_id, seconds, order_id=order_id, sku_id=7))
        order_headers.send(make_fact(order_id, seconds))
        query.processAllAvailable()

    assert_rows_equal(
        wide_orders.read("order_id", "sku_name"), [(1, "v1"), (2, "v2"), (3, "v3")]
    )
    progress_updates = [
        progress for progress in query.recentProgress if progress["stateOperators"]
    ]
    assert (
        progress_updates[-1]["stateOperators"][0]["numRowsTotal"]
        == 1 + orders.LIVE_SALTING.salts
    )


def test_join_state_from_backfill_is_available_to_live_run(spark, topic, run):
    wide_orders = topic("wide", schemas.ORDER_WIDE)
    payments = topic("payments", schemas.PAYMENT)
    wide_payments = topic("paid", schemas.PAYMENT_WIDE)
    start_job = partial(
        orders.widen_payments,
        spark,
        payments.address,
        wide_orders.address,
        wide_payments.address,
    )

    wide_orders.send(
        {"order_id": 1, "detail_id": 1, "create_time": local_time_string(0)}
    )
    start_job(replace(run, keep_late=True)).awaitTermination()
    payments.send(make_fact(7, 60, order_id=1))
    start_job(run).awaitTermination()
    assert_rows_equal(wide_payments.read("payment_id"), [(7,)])


def test_delayed_order_line_still_joins_to_payment(spark, topic, run):
    wide_orders = topic("wide", schemas.ORDER_WIDE)
    payments = topic("payments", schemas.PAYMENT)
    wide_payments = topic("paid", schemas.PAYMENT_WIDE)
    for order_id, order_time, payment_time in [(1, 104, 104), (2, 100, 105)]:
        wide_orders.send(
            {
                "order_id": order_id,
                "detail_id": order_id,
                "create_time": local_time_string(order_time),
            }
        )
        payments.send(make_fact(order_id, payment_time, order_id=order_id))
        query = orders.widen_payments(
            spark, payments.address, wide_orders.address, wide_payments.address, run
        )
        query.awaitTermination()
    assert_rows_equal(wide_payments.read("payment_id"), [(1,), (2,)])


def test_unpaid_order_alert_is_emitted_after_deadline(spark, topic, run):
    order_headers = topic("orders", schemas.ORDER)
    payments = topic("payments", schemas.PAYMENT)
    alerts = topic("alerts", orders.UNPAID_ORDER_SCHEMA)
    start_job = partial(
        orders.alert_unpaid_orders,
        spark,
        order_headers.address,
        payments.address,
        alerts.address,
    )

    order_headers.send(
        make_fact(1, 0), make_fact(1, 0), make_fact(2, 0), make_fact(3, 899)
    )
    payments.send(make_fact(1, -1, order_id=1), make_fact(2, 899, order_id=9))
    start_job(run).awaitTermination()
    assert alerts.read("order_id").isEmpty()

    order_headers.send(make_fact(4, 902))
    payments.send(make_fact(3, 900, order_id=2), make_fact(4, 902, order_id=1))
    start_job(run).awaitTermination()
    assert_rows_equal(
        alerts.read("order_id", "deadline"), [(1, local_time_string(900))]
    )


def test_sales_ticker_ignores_duplicates_even_after_state_eviction(
    spark, topic, run, tmp_path
):
    order_headers = topic("orders", schemas.ORDER)
    order_details = topic("details", schemas.ORDER_DETAIL)
    path = f"{tmp_path}/minutes"
    for batch in ([(1, 130)], [(1, 130), (2, 5), (3, 9 * DAY_S)], [(1, 130)]):
        order_headers.send(
            *(make_fact(order_id, seconds) for order_id, seconds in batch)
        )
        order_details.send(
            *(
                make_fact(n, seconds, order_id=n, split_total_amount=n)
                for n, seconds in batch
            )
        )
        query = orders.aggregate_sales_by_minute(
            spark, order_headers.address, order_details.address, path, run
        )
        query.awaitTermination()

    minute_sales_df = (
        KeyedTable(spark, path).read().select("stt", "day_amount", "day_order_ct")
    )
    assert_rows_equal(
        minute_sales_df,
        [
            (local_time_string(0), 2, 1),
            (local_time_string(120), 3, 2),
            (local_time_string(9 * DAY_S), 3, 1),
        ],
    )
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


@pytest.mark.parametrize(("by_seq", "edit"), [(True, 2), (False, 900)])
def test_routing_rule_changes_apply_without_restart(
    spark, topic, live, tmp_path, by_seq, edit
):
    cdc_feed = topic("feed", schemas.CAPTURED_CHANGE)
    rules = topic("rules", schemas.RULE_CHANGE)
    unrouted, rejected = (
        topic(name, changes.JOURNAL_ENTRY_SCHEMA) for name in ("unrouted", "rejected")
    )
    facts_path = f"{tmp_path}/facts"
    store_path = f"{tmp_path}/dimensions"
    outputs = facts_path, store_path, unrouted.address, rejected.address
    query = changes.route_change_stream(
        spark,
        cdc_feed.address,
        rules.address,
        *outputs,
        live,
        uncaptured=True,
        rules_by_seq=by_seq,
    )
    cdc_feed.send(make_cdc_record(1, "spu_info", "c", '{"id":1}'))
    query.processAllAvailable()

    rules.send(
        rule(edit, "c", "spu_info", "hbase", "dim_spu_info", "id,spu_name"),
        rule(edit + 1, "c", "user_info", "kafka", "dwd_users", "id,gender"),
    )
    cdc_feed.send(
        make_cdc_record(4, "spu_info", "c", '{"id":2,"spu_name":"it\'s"}'),
        make_cdc_record(5, "spu_info", "c", '{"spu_name":"keyless"}'),
        make_cdc_record(6, "user_info", "c", '{"id":3,"gender":"F","birthday":"cut"}'),
    )
    query.processAllAvailable()

    assert_rows_equal(unrouted.read("seq"), [(1,)])
    assert_rows_equal(rejected.read("seq"), [(5,)])
    assert_rows_equal(
        DimensionStore(spark, store_path).dimensions().spus, [(2, "it's")]
    )
    routed_df = read_topic(
        spark, topic_address(facts_path, "dwd_users", json=True), schemas.USER
    )
    assert_rows_equal(routed_df, [(3, "F", None)])


def test_mirror_table_view_reflects_cdc_changes(spark, topic, live, tmp_path):
    cdc_feed = topic("feed", schemas.CAPTURED_CHANGE)
    query = changes.mirror_table(
        spark,
        cdc_feed.address,
        f"{tmp_path}/mirror",
        live,
        "spu_info",
        schemas.SPU,
        view="spus",
    )
    assert spark.table("spus").isEmpty()
    cdc_feed.send(
        make_cdc_record(1, "spu_info", "r", '{"id":1}'),
        make_cdc_record(2, "spu_info", "c", '{"id":2}'),
    )
    query.processAllAvailable()
    cdc_feed.send(make_cdc_record(3, "spu_info", "d", None, before='{"id":1}'))
    query.processAllAvailable()
    assert_rows_equal(spark.sql("SELECT id, last_seq FROM spus"), [(2, 2)])


def test_archive_and_topic_receive_same_lines_with_batch_limit(
    spark, topic, run, tmp_path
):
    collected_log = topic("collected", schemas.LOG_LINE)
    raw_log = topic("raw", schemas.LOG_LINE)
    for row in [
        (1, "", timestamp_at(-1)),
        (2, None, timestamp_at(0)),
        (3, "two\nlines", timestamp_at(0)),
    ]:
        collected_log.send(row)
    archive_path = f"{tmp_path}/archive"
    query = logs.archive_logs(
        spark,
        collected_log.address,
        archive_path,
        raw_log.address,
        replace(run, batch_limit=1),
    )
    query.awaitTermination()

    assert query.lastProgress["batchId"] == 2
    assert_rows_equal(raw_log.read("seq", "line"), [(1, ""), (3, "two\nlines")])
    assert_rows_equal(
        DayTable(spark, archive_path).on_day(20240307).select("seq", "line"), [(1, "")]
    )


def test_starting_job_leaves_session_config_unchanged(spark, topic, run):
    pages = topic("pages", schemas.PAGE_VIEW)
    visits = topic("visits", schemas.PAGE_VIEW)
    original_conf = spark.conf.getAll
    run_with_disk_state = replace(run, state_on_disk=True)
    logs.find_unique_visits(
        spark, pages.address, visits.address, run_with_disk_state
    ).awaitTermination()
    assert spark.conf.getAll == original_conf
