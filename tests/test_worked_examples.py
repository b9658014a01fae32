"""Test plans on small synthetic datasets against hand-computed results."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests import odd_shop
from tests.odd_shop import DAY_S
from tests.support import (
    START_MS,
    assert_rows_equal,
    timestamp_at,
    make_cdc_record,
    make_fact,
    log_line,
    page,
    rule,
    local_time_string,
)
from tillflow import backfills
from tillflow.plans import changes, logs, sales, search, trade, traffic
from tillflow.sources.shop_tables import ShopTables

FRIDAY = date(2024, 3, 8)
SATURDAY = date(2024, 3, 9)


@pytest.fixture
def result(spark, tmp_path):
    def run_plan(plan, **tables):
        odd_shop.write_tables(tables, tmp_path)
        return plan(spark, str(tmp_path))

    return run_plan


def make_click_event(seq, mid, seconds, item, last="home", **fields):
    detail_page_fields = {"page_id": "good_detail", "item_type": "sku_id", "item": item}
    return page(seq, mid, seconds, last, **detail_page_fields, **fields)


def make_search_event(seq, mid, seconds, phrase):
    return page(seq, mid, seconds, "home", item_type="keyword", item=phrase)


def make_row_change(seq, table, before=None, op="u", **after):
    return make_cdc_record(
        seq, table, op, json.dumps(after), before and json.dumps(before)
    )


def test_visit_sessions(result):
    pages = [
        page(1, "a", 0, last="x", page_id="basket", ch="web", during_time=5),
        page(3, "a", 1, ch="app"),
        page(2, "a", 2 * DAY_S, last="", page_id="pay", during_time=7),
        page(4, "a", None),
    ]
    expected = [
        (1, "a", START_MS, START_MS, "basket", "basket", "web", False, 1, 5),
        (
            3,
            "a",
            START_MS + 1000,
            START_MS + 2000 * DAY_S,
            "home",
            "pay",
            "app",
            True,
            2,
            7,
        ),
    ]
    assert_rows_equal(result(traffic.visit_sessions, page_log=pages), expected)


def test_device_retention(result):
    device_days = [("a", 0), ("b", 0), ("c", 0), ("a", 2), ("a", 2), ("b", 2), ("d", 1)]
    pages = [page(seq, mid, day * DAY_S) for seq, (mid, day) in enumerate(device_days)]
    assert_rows_equal(
        result(
            traffic.device_retention,
            page_log=[*pages, page(9, "c", DAY_S, last="home")],
        ),
        [
            (FRIDAY, 0, 3, 3, 100),
            (FRIDAY, 2, 3, 2, Decimal("66.67")),
            (SATURDAY, 0, 1, 1, 100),
        ],
    )


def test_traffic_drilldown(result):
    pages = [
        page(1, "a", 0, ch="web", during_time=1000),
        page(2, "a", 5, last="home", ch="web", during_time=1500),
        page(3, "b", 0, during_time=399),
    ]
    channel_measures = {
        "web": (1, 2, 1, 0, 2500, 0, 2, Decimal("2.5")),
        None: (1, 1, 1, 1, 399, 100, 1, Decimal("0.4")),
    }
    total_measures = (2, 3, 2, 1, 2899, 50, Decimal("1.5"), Decimal("1.5"))
    expected = [
        (FRIDAY, grouping_id, None, ch, None, *channel_measures[ch])
        for grouping_id in (0, 1, 4, 5)
        for ch in channel_measures
    ]
    expected += [
        (FRIDAY, grouping_id, None, None, None, *total_measures)
        for grouping_id in (2, 3, 6, 7)
    ]
    assert_rows_equal(result(traffic.traffic_drilldown, page_log=pages), expected)


def test_impression_click_through(result):
    ad = {"display_type": "ad", "item_type": "sku_id"}
    impressions = [
        ad | {"item": "7", "display_order": 1},
        ad | {"item": "8", "display_order": 2},
    ]
    pages = [page(seq, mid, 0, displays=impressions) for seq, mid in enumerate("abc")]
    pages += [
        make_click_event(5, "a", 900, "7"),
        make_click_event(6, "a", 901, "8"),
        make_click_event(7, "b", 1, "7", last=None),
    ]
    assert_rows_equal(
        result(traffic.impression_click_through, page_log=pages),
        [("home", "ad", 1, 3, 1, Decimal("33.33")), ("home", "ad", 2, 3, 0, 0)],
    )


def test_search_word_outcomes(result):
    pages = [
        make_search_event(1, "a", 0, "TV tv"),
        make_search_event(2, "a", 1, "tv耳机"),
        make_click_event(3, "a", 2, "7"),
    ]
    pages += [
        make_search_event(4, "b", 0, "耳机"),
        make_click_event(5, "b", 1, "7", last=None),
    ]
    assert_rows_equal(
        result(
            search.search_word_outcomes, page_log=pages, search_words=[{"word": "耳机"}]
        ),
        [("tv", 2, 1, 1, 1), ("耳机", 2, 2, 1, 0)],
    )


def test_order_click_attribution(result):
    clicks = [
        make_click_event(1, "a", -60, "7", uid="5", source_type="ad", ch="web"),
        make_click_event(2, "b", 0, "7", uid="5", source_type="query", ch="app"),
        make_click_event(3, "a", -DAY_S, "8", uid="5", source_type="ad", ch="web"),
        make_click_event(4, "a", -DAY_S - 1, "9", uid="5"),
        make_click_event(5, "a", 1, "9", uid="5"),
        make_click_event(6, "a", -1, "9", uid="6"),
    ]
    lines = [
        make_fact(sku, 2, order_id=1, sku_id=sku, split_total_amount=sku)
        for sku in (7, 8, 9)
    ]
    tables = {
        "page_log": clicks,
        "order_info": [make_fact(1, 0, user_id=5)],
        "order_detail": lines,
    }
    assert_rows_equal(
        result(sales.order_click_attribution, **tables),
        [
            (True, "query", "app", 1, 1, 7),
            (True, "ad", "web", 1, 1, 8),
            (False, None, None, 1, 1, 9),
        ],
    )


def test_sku_price_history(result):
    prices = enumerate(["5.00", "4.995", "6", "free", None], start=1)
    cdc_records = [
        make_row_change(seq, "sku_info", id=7, price=price) for seq, price in prices
    ]
    assert_rows_equal(
        result(
            changes.sku_price_history,
            db_changes=[*cdc_records, make_row_change(0, "sku_info", id=7)],
        ),
        [(7, 1, 3, 5, None), (7, 3, 4, 6, 5), (7, 4, None, None, 6)],
    )


def test_order_status_flow(result):
    def make_status_change(seq, order_id, before, after, operate_time):
        times = {"create_time": local_time_string(0), "operate_time": operate_time}
        return make_row_change(
            seq,
            "order_info",
            {"order_status": before},
            id=order_id,
            order_status=after,
            **times,
        )

    cdc_records = [
        make_status_change(1, 1, "1001", "1002", local_time_string(10)),
        make_status_change(2, 1, "1001", "1002", local_time_string(99)),
        make_status_change(3, 2, "1001", "1002", local_time_string(-5)),
        make_status_change(4, 2, "1002", "1002", local_time_string(20)),
        make_status_change(5, 2, "1002", "1004", "soon"),
    ]
    assert_rows_equal(
        result(changes.order_status_flow, db_changes=cdc_records),
        [("1001", "1002", 2, 2.5, 10), ("1002", "1004", 1, None, None)],
    )


def test_join_loss_audit(result):
    lines = [(1, 1, 5), (2, 1, -6), (3, 2, 6), (3, 2, 6), (4, 9, 0), (5, 1, "soon")]
    payments = [(1, 1, 900), (2, 1, 901), (3, 1, -1), (4, 2, 0), (5, 1, "soon")]
    unmatched_df = result(
        sales.join_loss_audit,
        order_info=[make_fact(1, 0), make_fact(2, 0)],
        order_detail=[
            make_fact(detail_id, time, order_id=order_id)
            for detail_id, order_id, time in lines
        ],
        payment_info=[
            make_fact(payment_id, time, order_id=order_id)
            for payment_id, order_id, time in payments
        ],
    )
    unmatched_lines = [
        (2, "too_early"),
        (3, "too_late"),
        (4, "no_order"),
        (5, "bad_time"),
    ]
    unmatched_payments = [(2, "too_late"), (3, "too_early"), (4, "no_lines")]
    assert_rows_equal(
        unmatched_df.select("kind", "id", "reason"),
        [("line", *row) for row in unmatched_lines]
        + [("payment", *row) for row in unmatched_payments],
    )


def test_order_total_reconciliation(result):
    orders = [
        make_fact(order_id, 0, total_amount=10, feight_fee=Decimal(1))
        for order_id in (1, 2, 3)
    ]
    lines = [
        make_fact(order_id, 0, order_id=order_id, split_total_amount=9)
        for order_id in (1, 1, 2)
    ]
    payments = [
        make_fact(payment_id, 0, order_id=min(payment_id, 2), total_amount=10)
        for payment_id in (1, 2, 3)
    ]
    tables = {"order_info": orders, "order_detail": lines, "payment_info": payments}
    assert_rows_equal(
        result(sales.order_total_reconciliation, **tables),
        [(2, 10, 1, 2, 9, 20, 0, -10), (3, 10, 0, 0, 0, 0, 9, 0)],
    )


def test_payment_delay_percentiles(result):
    delays = [(1, -1), (1, 10), (1, 20), (2, 900), (3, 901), (4, 30)]
    payments = [
        make_fact(payment_id, delay, order_id=order_id, payment_type="1101")
        for payment_id, (order_id, delay) in enumerate(delays)
    ]
    orders = [make_fact(order_id, 0) for order_id in range(1, 6)]
    assert_rows_equal(
        result(
            sales.payment_delay_percentiles, order_info=orders, payment_info=payments
        ),
        [(FRIDAY, "1101", 4, 1, 30, 901, 901)],
    )


def test_routing_replay(result):
    rules = [
        rule(50, "c", "a", "kafka", "facts", "id"),
        rule(51, "c", "b", "hbase", "dims", "id"),
        rule(52, "c", "c", "KAFKA", "facts", "id"),
    ]
    cdc_records = [
        make_cdc_record(seq, table, op, '{"id":1}')
        for seq, (table, op) in enumerate(zip("aabcaaa", "ccccudt"))
    ]
    cdc_records += [
        cdc_records[0] | {"seq": 7, "topic": "server.shop"},
        cdc_records[0] | {"seq": 8, "topic": "s.depot.a"},
    ]
    outcomes = [
        "bad_rule",
        "no_rule",
        "delete",
        "unknown_op",
        "bad_topic",
        "other_database",
    ]
    assert_rows_equal(
        result(changes.routing_replay, db_changes=cdc_records, route_rules=rules).drop(
            "topic", "op"
        ),
        [("fact", "facts", 2, 0, 1), ("dimension", "dims", 1, 2, 2)]
        + [
            (outcome, None, 1, seq, seq)
            for seq, outcome in enumerate(outcomes, start=3)
        ],
    )


def test_trending_skus(result):
    clicks = [make_click_event(seq, "a", 0, item) for seq, item in enumerate("6543216")]
    ranked_df = result(
        trade.trending_skus_stream,
        page_log=[*clicks, make_click_event(9, "a", 3600, "9")],
    )
    top_skus = [(1, 6, 2), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 4, 1)]
    assert_rows_equal(
        ranked_df,
        [
            (local_time_string(start), local_time_string(start + 3600), *row)
            for start in range(-3000, 3601, 600)
            for row in (top_skus if start <= 0 else [(1, 9, 1)])
        ],
    )


def test_order_lines_live_lookup(result):
    cdc_records = [
        make_row_change(1, "order_detail", op="c", id=1, sku_id=7, order_price="4.00"),
        make_row_change(2, "sku_info", id=7, price="6.00", tm_id=None),
        make_row_change(3, "order_detail", op="c", id=2, sku_id="7"),
        make_row_change(4, "order_detail", op="c", id=3, sku_id=8),
    ]
    skus = [{"id": 7, "sku_name": "lamp", "price": Decimal(5), "tm_id": 3}]
    assert_rows_equal(
        result(
            changes.order_lines_live_lookup, db_changes=cdc_records, dim_sku_info=skus
        ),
        [
            (1, 1, 7, 4, "lamp", 5, 3),
            (3, 2, 7, None, "lamp", 6, None),
            (4, 3, 8, *[None] * 4),
        ],
    )


def test_launch_stats(result):
    launches = [
        ("a", {"loading_time": 100, "open_ad_id": 1, "open_ad_skip_ms": 30}),
        ("a", {"loading_time": 205, "open_ad_id": 2, "open_ad_skip_ms": 0}),
        ("b", {"loading_time": -1}),
    ]
    payloads = [
        log_line(mid, start={"entry": "icon", **start}) for mid, start in launches
    ]
    lines = [
        {"seq": seq, "line": payload, "received_at": timestamp_at(0)}
        for seq, payload in enumerate(payloads)
    ]
    assert_rows_equal(
        result(
            logs.launch_stats,
            log_lines=[*lines, lines[0] | {"seq": 9, "line": log_line("c")}],
        ),
        [(FRIDAY, None, "icon", 3, 2, Decimal("152.5"), 205, 2, 1)],
    )


def test_change_feed_audit(result):
    cdc_records = [
        make_row_change(1, "t", op="c", id=1, stock=5),
        make_row_change(2, "t", op="c", id=1, stock=5),
        make_row_change(3, "t", {"stock": "5", "extra": 1}, id="1", stock=None),
        make_row_change(4, "t", {"stock": 4}, id=1, stock=3),
        make_row_change(5, "t", op="c", id=1),
        make_cdc_record(6, "t", "d", None, '{"id":1}'),
        make_row_change(7, "t", id=1),
        make_cdc_record(8, "t", "c", "{"),
        make_row_change(9, "pickup_point", op="c", id=1),
    ]
    continuity_errors = [
        (2, "replay"),
        (4, "gap"),
        (5, "double_insert"),
        (7, "after_delete"),
    ]
    assert_rows_equal(
        result(changes.change_feed_audit, db_changes=cdc_records),
        [(seq, "t", "1", reason, seq - 1) for seq, reason in continuity_errors]
        + [
            (8, "t", None, "unreadable", None),
            (9, "pickup_point", None, "no_key", None),
        ],
    )


def test_streaming_join_losses(result):
    # Event time on both streams is 10 seconds ahead when order 2 arrives, and 30 for payment 3.
    event_times = {1: 100, 2: 90, 3: 60}
    orders = [
        make_fact(1, 100),
        make_fact(2, 90, received_at=timestamp_at(101)),
        make_fact(3, 60),
    ]
    lines = [
        make_fact(n, time, order_id=n, split_total_amount=n)
        for n, time in event_times.items()
    ]
    payments = [make_fact(1, 100, order_id=1), make_fact(2, 95, order_id=2)]
    payments.append(make_fact(3, 70, order_id=3, received_at=timestamp_at(102)))
    assert_rows_equal(
        result(
            sales.live_join_losses,
            order_info=orders,
            order_detail=lines,
            payment_info=payments,
        ),
        [
            (0, FRIDAY, 3, 1, 3, 2, 2, 5),
            (10, FRIDAY, 3, 0, 3, 1, 0, 3),
            (60, FRIDAY, 3, 0, 3, 0, 0, 0),
        ],
    )


def test_catalog_search(result):
    sku_names = ["蓝色耳机 Pro", "蓝色耳机 Pro", "耳机", None]
    phrases = ["耳机", "PRO 蓝色", "蓝色pro 蓝色", "耳机 max", "!"]
    search_results_df = result(
        lambda spark, input_dir: backfills.search_catalog(
            ShopTables(spark, input_dir), f"{input_dir}/index"
        ),
        dim_sku_info=[
            {"id": sku_id, "sku_name": name} for sku_id, name in enumerate(sku_names)
        ],
        page_log=[
            make_search_event(seq, "a", None, phrase)
            for seq, phrase in enumerate(phrases)
        ],
        search_words=[{"word": word} for word in ("蓝色", "耳机", "蓝色耳机")],
    )
    assert_rows_equal(
        search_results_df,
        [("耳机", 1, 3, 0), ("pro 蓝色", 2, 2, 0), ("max 耳机", 1, 0, 1)],
    )
