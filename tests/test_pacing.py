"""Jobs return the same rows when a backlog of out-of-order data is processed in micro-batches."""

from dataclasses import replace
from random import Random

import pytest

from tests import odd_shop
from tests.stated import REFERENCE_SQL
from tests.support import assert_matches_sql, side_by_side
from tillflow.plans import changes, logs, trade, traffic, warehouse
from tillflow.plans.replay import Replay

NUM_FILES = 3
PLANS = [
    warehouse.trade_end_to_end,
    traffic.traffic_end_to_end,
    trade.product_stats_job,
    trade.payment_wide_job,
    trade.province_stats_job,
    trade.live_sales_ticker,
    trade.product_stats_by_arrival,
    trade.unpaid_orders_stream,
    trade.trending_skus_stream,
    traffic.unique_visit_job,
    traffic.bounce_job,
    logs.log_split_job,
    changes.order_lines_live_lookup,
]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("shuffled")
    tables = odd_shop.generate_tables()
    for rows in tables.values():
        Random(1).shuffle(rows)
    for part in range(NUM_FILES):
        odd_shop.write_tables(
            {name: rows[part::NUM_FILES] for name, rows in tables.items()},
            input_dir,
            part,
        )
    original_run = Replay.run

    def make_rate_limited_run(replay, name="job"):
        return replace(original_run(replay, name), batch_limit=1, state_partitions=2)

    def check_plan(plan):
        assert_matches_sql(
            plan(spark, str(input_dir)), REFERENCE_SQL[plan], str(input_dir)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Replay, "run", make_rate_limited_run)
        with side_by_side(request, check_plan) as futures:
            yield futures


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_rate_limited_replay_matches_reference_sql(request, outcomes, plan):
    outcomes[request.node.nodeid].result()
