from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import unix_millis

from tests.support import START_MS, assert_rows_equal, create_df
from tillflow import schemas
from tillflow.functions import numbers, times
from tillflow.functions.json import (
    format_map_fields,
    expand_json_column,
    parse_json_object,
    to_json_object,
)


def assert_expression_results(spark, expression, cases, input_type="string"):
    """Assert that ``expression`` over column ``x`` maps each key of ``cases`` to its value."""
    df = create_df(spark, [(input_value,) for input_value in cases], f"x {input_type}")
    assert dict(df.select("x", expression).collect()) == cases


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    invalid = [
        "2024-02-30 10:00:00",
        "2024-03-08 24:00:00",
        "2024-03-08 00:00:60",
        "2024-03-08",
    ]
    invalid += [
        "2024-3-8 0:00:00",
        " 2024-03-08 00:00:00",
        "2024-03-08 00:00:00\n",
        "",
        None,
    ]
    cases = {"2024-03-08 00:00:01": START_MS + 1000, **dict.fromkeys(invalid)}
    assert_expression_results(spark, unix_millis(times.parse_time("x")), cases)


def test_timestamps_round_trip_across_session_timezone_dst_transitions(spark):
    texts = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "1969-12-31 23:59:59"]
    assert_expression_results(
        spark, times.format_time(times.parse_time("x")), {text: text for text in texts}
    )


def test_shop_date_rolls_over_at_local_midnight(spark):
    cases = {
        START_MS - 1: date(2024, 3, 7),
        START_MS: date(2024, 3, 8),
        2**62: None,
        None: None,
    }
    assert_expression_results(
        spark, times.shop_date(times.from_epoch_ms("x")), cases, "bigint"
    )


def test_resolve_day_treats_zero_as_today():
    assert times.resolve_day(20240308) == date(2024, 3, 8)
    assert abs(times.resolve_day(0) - date.today()) <= timedelta(days=1)
    with pytest.raises(ValueError):
        times.resolve_day(20240230)


def test_age_uses_365_day_years(spark):
    cases = {"2023-03-12": 1, "2023-03-13": 0, "2024-09-01": 0, "2026-03-12": -2}
    cases |= dict.fromkeys(["2023-02-29", "17/05/1988", None])
    assert_expression_results(spark, times.age_years("x", date(2024, 3, 11)), cases)


def test_parse_digits_accepts_up_to_18_ascii_digits(spark):
    invalid = ["9" * 19, "-1", "+1", " 1", "1\n", "1.0", "4,6", "٣", "", None]
    cases = {"007": 7, "9" * 18: 10**18 - 1, **dict.fromkeys(invalid)}
    assert_expression_results(spark, numbers.parse_digits("x"), cases)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**15)), max_size=200
    )
)
def test_ratio_rounds_half_away_from_zero(spark, pairs):
    pairs = [*pairs, (1, 8), (-1, 8), (1, -8), (5 * 10**12 - 1, 10**15)]
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        expected = [
            (a, b, (Decimal(a) / b).quantize(Decimal("0.01"))) for a, b in pairs
        ]
    df = create_df(spark, pairs, "a bigint, b bigint")
    assert_rows_equal(df.select("a", "b", numbers.ratio("a", "b", places=2)), expected)


def test_visit_ratios_round_twice_and_are_zero_without_visitors(spark):
    totals = [(1, 2, 1, 5, 2899), (0, 2, 1, 5, 2899), (1, 0, 0, 5, 2899)]
    ratios_df = create_df(
        spark, totals, "uv bigint, sv bigint, uj bigint, pv bigint, ms bigint"
    ).select(
        numbers.bounce_rate("uj", "sv", "uv"),
        numbers.seconds_per_visit("ms", "sv", "uv"),
        numbers.pages_per_visit("pv", "sv", "uv"),
    )
    assert_rows_equal(
        ratios_df, [(50, Decimal("1.5"), Decimal("2.5")), (0, 0, 0), (0, 0, 0)]
    )


def test_json_must_be_exactly_one_object(spark):
    # These inputs are intentionally malformed.
    invalid = [
        '{"a":1}x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        '{"a":1} {"a":2}',
        '[{"a":1}]',
    ]
    invalid += ["{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":01}', '{"a":1.}', '{"a":']
    invalid += ["null", "7", "", None]
    cases = {' {"a": 1}\n': {"a": "1"}, "{}": {}, **dict.fromkeys(invalid)}
    assert_expression_results(spark, parse_json_object("x"), cases)


def test_json_parsing_preserves_numeric_precision(spark):
    cases = {
        '{"a":12345678901234567.890,"b": -0.10}': "a=12345678901234567.890|b=-0.10",
        '{"t":"x\\":1.50","n":null,"e":1e3}': 'e=1e3|n|t=x":1.50',
        f'{{"a":{"9" * 45},"B":""}}': f"B=|a={'9' * 45}",
    }
    assert_expression_results(spark, format_map_fields(parse_json_object("x")), cases)


def test_invalid_json_value_nulls_only_that_field(spark):
    texts = [
        '{"id":"7","price":"1.005"}',
        '{"id":1.5,"price":"1,5","sku_name":3}',
        "[]",
    ]
    schema = schemas.pick(schemas.SKU, "id", "price", "sku_name")
    parsed_df = expand_json_column(
        create_df(spark, [(text,) for text in texts], "x string"), "x", schema
    )
    assert_rows_equal(parsed_df, [(7, Decimal("1.01"), None), (None, None, "3")])


@pytest.mark.parametrize("trusted", [False, True])
def test_rows_round_trip_through_json(spark, trusted):
    schema = schemas.pick(schemas.SKU, "id", "price", "sku_name")
    rows = [
        (2**63 - 1, Decimal("99999999999999.99"), '"耳机"\n😀'),
        (-1, None, ""),
        (None, None, None),
    ]
    messages_df = create_df(spark, rows, schema).select(
        to_json_object(*schema.names).alias("value")
    )
    assert_rows_equal(expand_json_column(messages_df, "value", schema, trusted), rows)
