from decimal import Decimal

import pytest
from pyspark.sql.functions import concat, lower

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    timestamp_at,
    make_fact,
    create_df,
    local_time_string,
)
from tillflow import schemas
from tillflow.operators import orders, products, summaries
from tillflow.operators.baskets import find_co_purchases
from tillflow.operators.lookups import Dimensions, Lookup, enrich
from tillflow.operators.skew import Spread
from tillflow.plans.sales_sql import CO_PURCHASED_SKUS
from tillflow.sources.shop_tables import ShopTables


def build_order_lines(spark, order, *details):
    orders_df = create_df(spark, [order], schemas.ORDER)
    details_df = create_df(spark, details, schemas.ORDER_DETAIL)
    return orders.order_lines(orders_df, details_df)


def test_details_join_within_five_seconds_before_or_after_order(spark):
    details = [make_fact(lag, lag, order_id=1) for lag in (-6, -5, 0, 5, 6)]
    joined_df = build_order_lines(
        spark,
        make_fact(1, 0),
        *details,
        make_fact(7, "soon", order_id=1),
        make_fact(8, 0)
    )
    assert_rows_equal(
        joined_df.select("detail_id", "create_time"),
        [(n, local_time_string(0)) for n in (-5, 0, 5)],
    )


def test_payments_join_within_fifteen_minutes_and_keep_payment_user_id(spark):
    lines_df = build_order_lines(
        spark, make_fact(1, 0, user_id=5), make_fact(1, 0, order_id=1)
    )
    payments = [make_fact(delay, delay, order_id=1) for delay in (-1, 0, 900, 901)]
    payments += [
        make_fact(n, "", order_id=1, received_at=timestamp_at(s))
        for n, s in [(7, 900), (8, 900.001)]
    ]
    paid_df = orders.payment_wide(
        lines_df, orders.parse_payments(create_df(spark, payments, schemas.PAYMENT))
    )
    assert_rows_equal(
        paid_df.select("payment_id", "user_id"), [(0, None), (900, None), (7, None)]
    )


@pytest.mark.parametrize("spread", [Spread(3), Spread(5, keys=(1, 7))])
def test_salted_joins_match_unsalted_joins(spark, odd_dir, spread):
    tables = ShopTables(spark, odd_dir)
    orders_df = orders.parse_orders(tables.read("order_info"))
    details_df = orders.parse_details(tables.read("order_detail"))
    salted_df = orders.join_order_details(orders_df, details_df, spread=spread)
    assert_rows_equal(salted_df, tables.order_lines().collect())

    payments_df = orders.parse_payments(tables.read("payment_info"))
    both_salted_df = orders.payment_wide(
        salted_df, payments_df, spread=spread, payment_spread=spread
    )
    assert_rows_equal(
        both_salted_df, orders.payment_wide(salted_df, payments_df).collect()
    )


def test_sku_name_falls_back_to_order_line_only_for_unmatched_skus(spark):
    details = [
        make_fact(n, 0, order_id=1, sku_id=n or None, sku_name="own") for n in range(4)
    ]
    skus_df = create_df(
        spark, [{"id": 1, "sku_name": "listed", "tm_id": 4}, {"id": 2}], schemas.SKU
    )
    brands_df = create_df(spark, [(4, "brand")], schemas.TRADEMARK)
    wide_df = orders.order_wide(
        build_order_lines(spark, make_fact(1, 0), *details),
        Dimensions(skus=skus_df, trademarks=brands_df),
    )
    assert_rows_equal(
        wide_df.select("sku_id", "sku_name", "tm_name"),
        [
            (None, "own", None),
            (1, "listed", "brand"),
            (2, None, None),
            (3, "own", None),
        ],
    )


def test_chained_lookup_can_use_previous_lookup_output(spark):
    parents_df = create_df(
        spark, [("a", "b"), ("b", "c")], "code string, parent string"
    )
    lookups = [
        Lookup(parents_df, lower("code"), {"parent": "dim.parent"}, table_key="code"),
        Lookup(
            parents_df,
            "parent",
            {"path": concat("code", "dim.parent")},
            table_key="code",
        ),
    ]
    enriched_df = enrich(
        create_df(spark, [("A",), ("B",), (None,)], "code string"), lookups
    )
    assert_rows_equal(
        enriched_df, [("A", "b", "Ac"), ("B", "c", None), (None, None, None)]
    )


@pytest.mark.parametrize(
    ("amount", "expected"), [("split_total_amount", 30), ("total_amount", 60)]
)
def test_unpaid_two_line_order_stats_use_selected_amount_column(
    spark, amount, expected
):
    details = [
        make_fact(n, 0, order_id=1, sku_id=3, split_total_amount=10 * n) for n in (1, 2)
    ]
    lines_df = build_order_lines(spark, make_fact(1, 0, total_amount=30), *details)
    sku_stats_df = summaries.product_stats(
        products.product_orders(lines_df, amount=amount)
    )
    assert_rows_equal(
        sku_stats_df.select("order_amount", "order_ct", "paid_order_ct"),
        [(expected, 1, 0)],
    )

    wide_df = orders.with_order_time(orders.order_wide(lines_df, Dimensions()))
    province_stats_df = summaries.province_stats(wide_df, amount=amount)
    assert_rows_equal(
        province_stats_df.select("order_amount", "order_count"), [(expected, 1)]
    )


def test_merge_fills_nulls_except_split_amounts(spark):
    left = [{"detail_id": 1, "sku_name": ""}, {"detail_id": 2}]
    right = [
        {
            "detail_id": 1,
            "sku_name": "x",
            "user_id": 5,
            "split_total_amount": Decimal(1),
        }
    ]
    merged_df = orders.merge_order_wide(
        *(create_df(spark, r, schemas.ORDER_WIDE) for r in (left, right))
    )
    assert_rows_equal(
        merged_df.select("detail_id", "sku_name", "user_id", "split_total_amount"),
        [(1, "", 5, None), (2, None, None, None)],
    )


@pytest.mark.parametrize("bulk_size", [0, 2, 3, 1000])
def test_co_purchases_are_independent_of_bulk_order_threshold(
    spark, odd_dir, bulk_size
):
    details_df = ShopTables(spark, odd_dir).read("order_detail")
    assert_matches_sql(
        find_co_purchases(details_df, bulk_size=bulk_size), CO_PURCHASED_SKUS, odd_dir
    )
