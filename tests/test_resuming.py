"""Streaming jobs give the same result when input comes in parts and they crash on the way."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_shop
from tests.stated import REFERENCE_SQL
from tests.support import assert_matches_sql, side_by_side
from tillflow.plans import changes, logs, search, trade, traffic, warehouse
from tillflow.plans.replay import Replay
from tillflow.streaming.runtime import Mode, Run

PLANS = [
    warehouse.trade_end_to_end,
    traffic.traffic_end_to_end,
    trade.product_stats_job,
    trade.payment_wide_job,
    trade.province_stats_job,
    trade.live_sales_ticker,
    trade.unpaid_orders_stream,
    trade.trending_skus_stream,
    traffic.unique_visit_job,
    traffic.bounce_job,
    search.keyword_stats_job,
    logs.log_archive_job,
    logs.log_split_job,
    logs.token_count_job,
    changes.brand_changelog_job,
    changes.dimension_sync_job,
    changes.order_lines_live_lookup,
]


class CrashingRun(Run):
    """Fails at the worst moment: a batch's output is published, but the batch is not committed."""

    def start(self, rows, write, output_mode="append"):
        def write_and_crash(batch_rows, batch):
            has_rows = batch_rows.persist().count() > 0
            write(batch_rows, batch)
            if has_rows:
                raise RuntimeError("planned crash")

        return super().start(rows, write_and_crash, output_mode)


def split_into_two_batches(tables):
    """The tables as two deliveries in arrival order, with the dimensions in the first."""
    first, second = dict(tables), {}
    for name, rows in tables.items():
        if "received_at" in rows[0]:
            ordered = sorted(rows, key=lambda row: row.get("seq") or row["received_at"])
            first[name], second[name] = (
                ordered[: len(rows) // 2],
                ordered[len(rows) // 2 :],
            )
    return first, second


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("resuming")
    first, second = split_into_two_batches(odd_shop.generate_tables())
    next_run = {}

    def path(replay, name):
        return f"{replay.tables.folder}/work/{name}"

    def run(replay, name="job"):
        return next_run[replay.tables.folder].child(name)

    def check(plan):
        folder = root / plan.__name__
        final = Run(
            f"{folder}/checkpoints", Mode.FINAL, keep_late=True, state_partitions=2
        )

        odd_shop.write_tables(first, folder, part=0)
        next_run[str(folder)] = replace(final, mode=Mode.CATCH_UP)
        plan(spark, str(folder))

        odd_shop.write_tables(second, folder, part=1)
        next_run[str(folder)] = CrashingRun(**vars(final))
        with pytest.raises(StreamingQueryException, match="planned crash"):
            plan(spark, str(folder))

        next_run[str(folder)] = final
        assert_matches_sql(plan(spark, str(folder)), REFERENCE_SQL[plan], str(folder))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Replay, "path", path)
        patch.setattr(Replay, "run", run)
        with side_by_side(request, check) as futures:
            yield futures


@pytest.mark.parametrize("plan", PLANS, ids=lambda plan: plan.__name__)
def test_stop_and_crash_change_nothing(request, outcomes, plan):
    outcomes[request.node.nodeid].result()
