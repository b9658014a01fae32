"""All hosts and lists in these tests are synthetic."""

import random

from tests.llm.corpus import with_extra_columns
from tests.support import assert_rows_equal, timestamp_at, create_df, get_physical_plan
from tillflow.llm import url_lists
from tillflow.llm.url_lists import filter_captures, build_validity_intervals

URL_LIST_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
DAY_S = 86_400


def moment(seconds):
    return None if seconds is None else timestamp_at(seconds)


def entries(spark, rows):
    return create_df(
        spark,
        [(*row[:3], moment(row[3]), moment(row[4])) for row in rows],
        URL_LIST_SCHEMA,
    )


def create_captures_df(spark, rows):
    indexed_rows = [
        (index, url, moment(time)) for index, (url, time) in enumerate(rows)
    ]
    return create_df(
        spark, indexed_rows, "number long, url string, fetched_at timestamp"
    )


def test_builds_validity_intervals_from_entries(spark):
    rows = [
        ("a", "x.test", "block", 0, None),
        ("a", "X.test/", "remove", 10, None),
        ("a", "x.test", "allow", 3 * DAY_S, None),
        ("a", "x.test", "block", 3 * DAY_S, 4 * DAY_S),
        ("a", "x.test", "block", 3 * DAY_S, 4 * DAY_S),
        ("a", "x.test", "ALLOW", 9 * DAY_S, None),
        (None, "x.test", "block", 5, 5),
        (None, "x.test", "block", 7, None),
        ("a", None, "block", 1, None),
        ("a", "x.test", None, 1, None),
        ("a", "x.test", "allow", None, None),
    ]
    start = int(timestamp_at(0).timestamp())
    intervals = build_validity_intervals(entries(spark, rows)).selectExpr(
        "list_name",
        "action",
        f"bigint(valid_from) - {start}",
        f"bigint(valid_to) - {start}",
    )
    expected = [
        ("a", "block", 0, 10),
        ("a", "block", 3 * DAY_S, 4 * DAY_S),
        ("a", "allow", 9 * DAY_S, None),
    ]
    assert_rows_equal(intervals, [*expected, (None, "block", 7, None)])


def test_applies_most_specific_rule_as_of_fetch_time(spark):
    rules = [
        ("spam", "bad.test", "block", 10, 20),
        ("appeals", "ok.bad.test", "allow", 0, None),
        ("appeals", "bad.test", "allow", 15, None),
        ("adult", "https://mixed.test/a b/x", "block", 0, None),
        ("spam", "0.1", "block", 0, None),
        ("spam", "[::1]", "block", 0, None),
    ]
    cases = [
        ("http://bad.test", 9.999999, "unlisted", None),
        ("http://bad.test", 10, "block", "bad.test"),
        ("http://bad.test", 10, "block", "bad.test"),
        (" HTTPS://ok.test@WWW.Bad.Test.:8080?q=1", 19, "block", "bad.test"),
        ("bad.test/" + "deep/" * 20_000, 12, "block", "bad.test"),
        ("http://bad.test", 20, "allow", "bad.test"),
        ("http://a.ok.bad.test/", 12, "allow", "ok.bad.test"),
        ("http://notbad.test/bad.test", 12, "unlisted", None),
        ("http://mixed.test//a%20b/./y/../x/1#top", 1, "block", "mixed.test/a b/x"),
        ("http://mixed.test/a%20b/xy%", 1, "unlisted", None),
        ("http://10.0.0.1/", 1, "unlisted", None),
        ("http://[::1]:80/", 1, "block", "[::1]"),
        ("http://bad.test", None, "undated", None),
        *[
            (url, 12, "invalid", None)
            for url in (None, "", "http://", "not a url", "a" * 300)
        ],
    ]
    captures = with_extra_columns(
        create_captures_df(spark, [case[:2] for case in cases]),
        "verdict",
        "host",
        "_fetch",
    )
    result = filter_captures(
        captures, with_extra_columns(entries(spark, rules), "url", "start")
    )
    assert_rows_equal(
        result.select("number", "verdict", "pattern", "kept", "host", "_fetch"),
        [
            (n, *case[2:], case[2] in ("allow", "unlisted"), "host", "_fetch")
            for n, case in enumerate(cases)
        ],
    )
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_long_history_matches_reference_with_bounded_bin_sizes(spark):
    rng = random.Random(1)
    times = sorted(
        {round(rng.choice([-1, 1]) * 10 ** rng.uniform(0, 9.4)) for _ in range(1500)}
    )
    history = [
        (
            "l",
            "hot.test",
            rng.choice(["block", "allow", "remove"]),
            time,
            rng.choice([None, time + 50]),
        )
        for time in times
    ]
    captures = [
        ("http://hot.test/", rng.choice(times) + rng.choice([-1, 0, 49, 50]))
        for _ in range(800)
    ]

    def get_expected_verdict(time):
        _, _, action, _, expiry = [
            ("", "", "remove", 0, 0),
            *(e for e in history if e[3] <= time),
        ][-1]
        return (
            action
            if action != "remove" and (expiry is None or time < expiry)
            else "unlisted"
        )

    result = filter_captures(
        create_captures_df(spark, captures), entries(spark, history)
    )
    assert_rows_equal(
        result.select("number", "verdict"),
        enumerate(get_expected_verdict(time) for _, time in captures),
    )
    binned = url_lists._bin_intervals(build_validity_intervals(entries(spark, history)))
    assert binned.groupBy("scale", "bin").count().filter("count > 17").isEmpty()


def test_empty_tables(spark):
    rule = ("l", "x.test", "block", 0, None)
    capture = ("http://x.test", 1)
    assert (
        filter_captures(create_captures_df(spark, []), entries(spark, [rule])).collect()
        == []
    )
    without_lists = filter_captures(
        create_captures_df(spark, [capture]), entries(spark, [])
    )
    assert without_lists.first().verdict == "unlisted"
