import pytest
from pyspark.sql.functions import substring

from tests.llm.corpus import with_extra_columns
from tests.support import assert_rows_equal, create_df, get_physical_plan
from tillflow.llm.lines import remove_boilerplate

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    cases = [
        ((1, "Accept cookies\nours\n\nours", "a"), ("ours\n\nours", 4, 1)),
        ((2, "ours\n  Accept cookies\r\n\nAccept cookies", "b"), ("ours\n", 4, 2)),
        ((3, "Accept cookies", "c"), ("", 1, 1)),
        ((3, "Accept cookies", "c"), ("", 1, 1)),
        ((3, "accept cookies\n\n", "c"), ("accept cookies\n\n", 3, 0)),
        ((None, "ours\nAccept cookies", None), ("ours", 2, 1)),
        ((5, None, "d"), (None, 0, 0)),
        ((6, "", "d"), ("", 0, 0)),
    ]
    extra_columns = ("line", "key", "_lines", "_numbers")
    docs = with_extra_columns(
        create_df(spark, [row for row, _ in cases], DOCUMENT_SCHEMA),
        "n_lines",
        *extra_columns,
    )
    result = remove_boilerplate(docs, min_sites=3)
    assert_rows_equal(
        result.select("doc_id", "text", "n_lines", "n_removed_lines", *extra_columns),
        [(row[0], *expected, *extra_columns) for row, expected in cases],
    )
    assert "Python" not in get_physical_plan(result)


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [20, *range(190, 211), 600]
    rows = [
        (n, "\n".join(f"on {count}" for count in site_counts if n < count), f"site {n}")
        for n in range(600)
    ]
    result = remove_boilerplate(
        create_df(spark, rows, DOCUMENT_SCHEMA), min_sites=200, precision=6
    )
    assert result.filter("doc_id = 0").first().text == "\n".join(
        f"on {count}" for count in site_counts if count < 200
    )


def test_handles_long_text_and_custom_site_expression(spark):
    lines = [f"line {number}" for number in range(60_000)]
    rows = [
        (1, "\n".join(lines), "a.x"),
        (2, "\n".join(lines[1::2]), "b.x"),
        (3, lines[0], "a.y"),
    ]
    result = remove_boilerplate(
        create_df(spark, rows, DOCUMENT_SCHEMA), 2, substring("source", 1, 1)
    )
    assert_rows_equal(
        result.select("text"), [("\n".join(lines[::2]),), ("",), (lines[0],)]
    )
    filtered_df = result.filter("text LIKE '%line 4%'")
    assert (
        get_physical_plan(filtered_df).count("split(") == 1 and filtered_df.count() == 1
    )


def test_spare_originals_keeps_first_occurrence_of_duplicated_text(spark):
    story = "A long story\nthat everyone copies"
    memo = "A memo without an id"
    cases = [
        ((1, "Our own long page\nShare", "a"), "Our own long page"),
        ((2, f"{story}\nShare", "b"), story),
        ((2, f"{story}\nShare", "b"), story),
        ((3, f"Share\n{story}\nOur remark", "c"), "Our remark"),
        ((4, story, "d"), ""),
        ((5, "half\nour", "a"), "our"),
        ((6, "half", "b"), ""),
        ((7, "half", "c"), ""),
        ((None, memo, "a"), memo),
        ((8, memo, "b"), ""),
        ((9, memo, "c"), ""),
        ((10, None, None), None),
    ]
    docs = with_extra_columns(
        create_df(spark, [row for row, _ in cases], DOCUMENT_SCHEMA),
        "first",
        "text_bytes",
    )
    result = remove_boilerplate(docs, min_sites=3, spare_originals=True)
    assert_rows_equal(
        result.select("doc_id", "text"), [(row[0], text) for row, text in cases]
    )


@pytest.mark.parametrize("spare_originals", [False, True])
def test_empty_table(spark, spare_originals):
    docs = create_df(spark, [], DOCUMENT_SCHEMA)
    assert remove_boilerplate(docs, spare_originals=spare_originals).collect() == []
