"""Check physical plan properties that matter at scale but do not show up in small test results."""

import re

import pytest

from tests.support import get_physical_plan
from tillflow.plans import changes, logs, sales, search, trade, traffic
from tillflow.session import overridden

LAZY_PLANS = [
    logs.impression_records,
    traffic.visit_sessions,
    traffic.traffic_drilldown,
    traffic.purchase_funnel,
    traffic.impression_click_through,
    search.search_phrase_words,
    search.keyword_scores_all_sources,
    changes.order_current_state,
    trade.product_measures,
    sales.sku_conversion,
    sales.join_loss_audit,
    sales.top_skus_per_category,
    sales.bought_together,
]


@pytest.mark.parametrize("plan", LAZY_PLANS, ids=lambda plan: plan.__name__)
def test_no_cross_join_and_no_python_worker(spark, odd_dir, plan):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", get_physical_plan(plan(spark, odd_dir))
    )


def test_dimension_joins_do_not_force_broadcast(spark, odd_dir):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(
            sales.sku_action_enrichment(spark, odd_dir)
        )


@pytest.mark.parametrize(
    ("plan", "fields"),
    [
        (
            traffic.landing_page_bounces,
            {"seq", "mid", "ts", "ch", "page_id", "last_page_id"},
        ),
        (traffic.approx_most_shown_skus, {"item", "item_type"}),
    ],
)
def test_page_scan_prunes_unused_fields(spark, odd_dir, plan, fields):
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_physical_plan(plan(spark, odd_dir))
    )
    assert set(re.findall(r"(\w+):(?!struct|array)", " ".join(read_schemas))) == fields


def test_cdc_plan_pushes_down_filter_parses_once_and_limits_before_shuffle(
    spark, odd_dir
):
    plan = get_physical_plan(changes.order_current_state(spark, odd_dir))
    assert re.search(r"PushedFilters: .*StringContains\(topic,.shop.order_info\)", plan)
    assert plan.count("from_json(") == 1
    assert "row_number(), 1, Partial" in plan
