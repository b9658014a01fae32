"""Test that stream joins stay correct and spread across tasks when duplicates or bulk orders skew a key."""

import json

import pytest

from tests import odd_shop
from tests.stated import REFERENCE_SQL
from tests.support import assert_matches_sql, make_cdc_record, make_fact
from tillflow.plans import replay, trade, warehouse
from tillflow.streaming.orders import LIVE_SALTING
from tillflow.streaming.warehouse import Warehouse

NUM_DUPLICATES = 5_000


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the ``odd_shop`` tables plus three orders with duplicated order, detail or payment rows."""
    tables = odd_shop.generate_tables()
    for order_id, skewed_table in enumerate(
        ("order_info", "order_detail", "payment_info"), start=50_000
    ):
        for table in ("order_info", "order_detail", "payment_info"):
            row = make_fact(order_id, 0, order_id=order_id, split_total_amount=3)
            tables[table] += [row] * (NUM_DUPLICATES if table == skewed_table else 1)
    path = tmp_path_factory.mktemp("hot-copies")
    odd_shop.write_tables(tables, path)
    return str(path)


def test_duplicates_fan_out_in_wide_joins_and_span_multiple_tasks(spark, folder):
    wide_payments_df = trade.payment_wide_job(spark, folder)
    assert_matches_sql(wide_payments_df, REFERENCE_SQL[trade.payment_wide_job], folder)

    messages_df = spark.read.parquet(*wide_payments_df.inputFiles()).selectExpr(
        "get_json_object(value, '$.order_id')::bigint AS order_id",
        "_metadata.file_name",
    )
    counts_by_task_df = (
        messages_df.filter("order_id >= 50000").groupBy("order_id", "file_name").count()
    )
    assert max(row["count"] for row in counts_by_task_df.collect()) < NUM_DUPLICATES


def test_sales_ticker_deduplicates_rows(spark, folder):
    minute_sales_df = trade.live_sales_ticker(spark, folder)
    assert_matches_sql(minute_sales_df, REFERENCE_SQL[trade.live_sales_ticker], folder)


def test_trade_pipeline_distributes_bulk_order_across_tasks(
    spark, tmp_path, monkeypatch
):
    # Raise the minimum partition count, since an input this small would get only four tasks.
    monkeypatch.setattr(replay, "_LEAST_STATE_PARTITIONS", 8)
    tables = odd_shop.generate_tables()
    order_id = 50_000
    rows = [("order_info", make_fact(order_id, 0, province_id=1))] + [
        (
            "order_detail",
            make_fact(
                order_id + line_index, 0, order_id=order_id, split_total_amount=3
            ),
        )
        for line_index in range(20_000)
    ]
    tables["db_changes"] += [
        make_cdc_record(seq, table, "c", json.dumps(row, default=str))
        for seq, (table, row) in enumerate(rows, start=10_000)
    ]
    odd_shop.write_tables(tables, tmp_path)
    sales_df = warehouse.trade_end_to_end(spark, str(tmp_path))
    assert_matches_sql(
        sales_df, REFERENCE_SQL[warehouse.trade_end_to_end], str(tmp_path)
    )

    root, _, _ = sales_df.inputFiles()[0].partition("/summaries/")
    wide_orders_df = spark.read.parquet(Warehouse(root).topic("dwm_order_wide"))
    bulk_order_df = wide_orders_df.filter(
        f"get_json_object(value, '$.order_id') = '{order_id}'"
    )
    assert (
        bulk_order_df.select("_metadata.file_name").distinct().count()
        > LIVE_SALTING.salts
    )
