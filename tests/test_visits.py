from datetime import date, timedelta

import pytest

from tests.support import assert_rows_equal, create_df, page
from tillflow import schemas
from tillflow.operators import journeys, lateness, summaries, visits
from tillflow.operators.identity import connected_components, resolve_device_identities
from tillflow.sources.shop_tables import ShopTables


def create_page_views_df(spark, *rows):
    return create_df(spark, rows, schemas.PAGE_VIEW)


def test_unique_visits_keeps_first_arriving_entry_page_per_device_and_day(spark):
    pages_df = create_page_views_df(
        spark,
        page(1, "a", -1),
        page(2, "a", -2),
        page(3, "a", 0),
        page(4, "b", 0, last=""),
        page(5, "c", None),
        page(6, "d", 0) | {"page": None},
    )
    assert_rows_equal(visits.unique_visits(pages_df).select("seq"), [(1,), (3,), (6,)])


def test_entry_is_bounce_when_next_page_is_exactly_at_timeout(spark):
    pages_df = create_page_views_df(
        spark,
        *(page(1, "a", 0), page(2, "a", 9.999, last="home")),
        *(page(3, "b", 0), page(4, "b", 10, last="home")),
        *(page(5, "c", 0), page(6, "c", 0), page(7, "c", 0, last="home")),
        *(page(9, "d", 0), page(8, "d", 0, last="home")),
    )
    bounces_df = visits.find_bounces(pages_df).select("seq", "reason")
    assert_rows_equal(bounces_df, [(3, "timeout"), (5, "next_entry"), (9, "timeout")])
    assert_rows_equal(
        visits.find_bounces(pages_df, timedelta(minutes=1)).select("seq"), [(5,), (9,)]
    )


def test_visitor_measures_are_consistent_in_every_window(spark, odd_dir):
    measures_df = summaries.all_visitor_measures(
        ShopTables(spark, odd_dir).read("page_log")
    )
    stats_df = summaries.visitor_stats(measures_df, timedelta(minutes=1))
    assert stats_df.filter(
        "NOT (uv_ct <= sv_ct AND sv_ct <= pv_ct AND uj_ct <= sv_ct)"
    ).isEmpty()


def test_funnel_steps_must_come_in_order(spark):
    paths = {
        "all": "basket good_detail checkout basket home checkout pay checkout",
        "paid_too_soon": "good_detail basket pay checkout",
        "backwards": "pay checkout basket good_detail",
        "no_product": "basket checkout pay",
    }
    steps = [(mid, page_id) for mid, path in paths.items() for page_id in path.split()]
    pages_df = create_page_views_df(
        spark,
        *(
            page(seq, mid, 0, page_id=page_id)
            for seq, (mid, page_id) in enumerate(steps)
        ),
    )
    assert_rows_equal(
        journeys.purchase_funnel(pages_df), [(date(2024, 3, 8), 4, 3, 2, 2, 1)]
    )


@pytest.mark.parametrize("moves", [1, 12])
def test_purchase_probability_increases_with_max_transitions(spark, moves):
    pages_df = create_page_views_df(
        spark,
        page(1, "a", 0),
        page(2, "a", 1, last="home"),
        page(3, "a", 2, last="home", page_id="pay"),
    )
    probabilities_df = journeys.purchase_probability(pages_df, moves)
    assert_rows_equal(
        probabilities_df, [("page:home", 2, 1 - 0.5**moves), ("page:pay", 1, 1.0)]
    )


def test_page_view_is_late_after_window_closes(spark):
    pages_df = create_page_views_df(
        spark, page(1, "a", 12), page(2, "b", 9), page(3, "a", 20), page(4, "b", 0)
    )
    audit_df = lateness.audit_late_pages(pages_df, delays_s=(2, 3, 11)).drop("dt")
    assert_rows_equal(
        audit_df, [(2, 4, 2, 20_000), (3, 4, 1, 20_000), (11, 4, 0, None)]
    )


def test_connected_components_merges_long_chain(spark):
    nodes = [number * 37 % 101 for number in range(101)]
    edges = [sorted(pair, reverse=True) for pair in zip(nodes, nodes[1:], strict=False)]
    components_df = connected_components(
        create_df(spark, [*edges, (501, 500)], "high int, low int")
    )
    assert_rows_equal(
        components_df, [*((node, 0) for node in range(1, 101)), (501, 500)]
    )


def test_identity_resolution_distinguishes_device_ids_from_user_ids(spark):
    logins = [("1", "2"), ("2", "3"), ("3", "3"), ("4", ""), ("5", ""), ("5", None)]
    pages_df = create_page_views_df(
        spark, *(page(seq, mid, None, uid=uid) for seq, (mid, uid) in enumerate(logins))
    )
    assert_rows_equal(
        resolve_device_identities(pages_df),
        [
            ("1", "1", 1, 1),
            ("2", "2", 2, 1),
            ("3", "2", 2, 1),
            ("4", "4", 1, 0),
            ("5", "5", 1, 0),
        ],
    )
