"""Test clickstream log parsing, repair and splitting. All lines, including malformed ones, are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, timestamp_at, create_df, log_line
from tillflow import schemas
from tillflow.operators import logs


def lines(spark, *texts):
    return create_df(
        spark,
        [(seq, text, timestamp_at(0)) for seq, text in enumerate(texts)],
        schemas.LOG_LINE,
    )


def test_dirty_lines_keep_raw_text_and_report_first_failure_reason(spark):
    expected_reasons = {
        None: "blank",
        " \t\r\n": "blank",
        "{bad": "not_object",
        "null": "not_object",
        "[1]": "not_object",
        log_line("a") * 2: "not_object",
        log_line("a") + '],"x":[1': "not_object",
        log_line("a") + '],"closed":true} junk': "not_object",
        log_line("a") + ',{"_seal":"1"}]} junk': "not_object",
        '{}],"values":[{"_seal":"1"},'
        + log_line("a")
        + ',{"_seal":"1"}]} junk': "not_object",
        "{}": "no_mid",
        '{"common":"a","ts":1}': "no_mid",
        '{"common":{"mid":null},"ts":1}': "no_mid",
        '{"common":{"mid":"a"}}': "no_ts",
        '{"common":{"mid":"a"},"ts":1.0}': "no_ts",
        '{"common":{"mid":"a"},"ts":12345678901234}': "no_ts",
    }
    clean_df, dirty_df = logs.parse_logs(lines(spark, *expected_reasons))
    assert clean_df.isEmpty()
    assert_rows_equal(dirty_df.select("line", "reason"), expected_reasons.items())


def test_parse_logs_tolerates_non_critical_schema_violations(spark):
    clean_df, _ = logs.parse_logs(
        lines(
            spark,
            '{"ts":"12","common":{"mid":7},"page":{"during_time":"5","item":9}}',
            '{"ts":1,"common":{"mid":""},"page":{"during_time":[5]},"displays":[3,null,{}]}',
            '{"ts":1,"ts":1,"common":{"\\u006did":"a"},"displays":null,"unknown":{"x":[]}}',
            '{"ts":1,"common":{"mid":"a"},"page":"home","displays":{},"start":7}',
        )
    )
    flattened_df = logs.flatten_records(clean_df)
    assert_rows_equal(
        flattened_df.select(
            "ts", "mid", "is_launch", "item", "during_time", "display_ct"
        ),
        [
            (12, "7", False, "9", 5, 0),
            (1, "", False, None, None, 3),
            (1, "a", False, None, None, 0),
            (1, "a", False, None, None, 0),
        ],
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 70), st.text('{}[]",:\\ 1a', max_size=3)), max_size=150
    )
)
def test_json_object_detection_matches_python_parser_on_corrupted_lines(spark, edits):
    valid_line = log_line("a", displays=[{}])
    texts = [
        valid_line[:index] + replacement + valid_line[index + 1 :]
        for index, replacement in edits
    ]

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    actual_df = logs.classify_lines(lines(spark, *texts)).selectExpr(
        "seq", "reason <=> 'not_object'"
    )
    assert_rows_equal(
        actual_df, [(seq, not is_json_object(text)) for seq, text in enumerate(texts)]
    )


def test_launch_event_produces_no_page_view_or_impression(spark):
    displays = [{"item": "4", "order": 9}, None]
    texts = log_line("a", start={}, displays=displays), log_line(
        "a", start=None, displays=displays
    )
    clean_df, _ = logs.parse_logs(lines(spark, *texts))
    pages_df = logs.extract_page_logs(clean_df)
    assert_rows_equal(logs.extract_start_logs(clean_df).select("seq"), [(0,)])
    assert_rows_equal(pages_df.select("seq"), [(1,)])
    assert_rows_equal(
        logs.extract_display_logs(pages_df).select(
            "seq", "pos", "item", "display_order"
        ),
        [(1, 1, "4", 9), (1, 2, None, None)],
    )


def test_only_first_new_visitor_flag_per_device_is_kept(spark):
    flags = [("a", "0"), ("a", "1"), ("a", "1"), ("b", "true"), ("b", None), ("b", "1")]
    clean_df, _ = logs.parse_logs(
        lines(spark, *(log_line(mid, is_new=flag) for mid, flag in flags))
    )
    repaired_df = logs.repair_new_flag(clean_df).select("seq", "common.is_new")
    assert_rows_equal(repaired_df, enumerate(["0", "1", "0", "true", None, "1"]))


def test_new_visitor_flag_is_detected_across_json_encodings(spark):
    variants = [
        '"is_new":"1"',
        '"is_new" :\n1',
        '"is_new":"\\u0031"',
        '"\\u0069s_new":"1"',
    ]
    variants += ['"is_new":"10"', '"is_new":"0"']
    texts = [f'{{"ts":1,"common":{{"mid":"a",{variant}}}}}' for variant in variants]
    assert_rows_equal(
        logs.parse_records_flagged_new(lines(spark, *texts)).select("seq"),
        [(0,), (1,), (2,), (3,)],
    )


def test_empty_tokens_are_counted_unless_trailing(spark):
    counts_df = logs.running_token_counts(
        lines(spark, ",a,,b,,", ",,", "", "a, a,A", "b,\n")
    )
    assert_rows_equal(
        counts_df, [("", 3), ("a", 2), ("b", 2), (" a", 1), ("A", 1), ("\n", 1)]
    )
    assert_rows_equal(
        logs.running_token_counts(lines(spark, "a.b|a.b||"), "|"), [("a.b", 2)]
    )
