import re
from datetime import date
from random import Random

import pytest

from tests import odd_shop
from tests.stated import REFERENCE_SQL
from tests.support import assert_matches_sql, assert_rows_equal, create_df, page
from tillflow.operators import keywords
from tillflow.plans import search

HAN_CHARS = [chr(code) for code in (0x4E00, 0x9FFF, *range(0x5000, 0x5000 + 28))]
NON_HAN_CHARS = [
    "a",
    "B",
    "7",
    " ",
    "-",
    "Ａ",
    "😀",
    "\N{KELVIN SIGN}",
    "İ",
    chr(0x4DFF),
    chr(0xA000),
]


def reference_tokenize(text, entries, smart):
    for segment in re.findall("[A-Za-z0-9]+|[一-鿿]+", text):
        if segment.isascii():
            yield segment.lower()
        elif smart:
            while segment:
                word = max([segment[0], *filter(segment.startswith, entries)], key=len)
                yield word
                segment = segment[len(word) :]
        else:
            matches = [
                (i, word)
                for i in range(len(segment))
                for word in entries
                if segment.startswith(word, i)
            ]
            matched_positions = {
                i + offset for i, word in matches for offset in range(len(word))
            }
            yield from (word for _, word in matches)
            yield from (
                char for i, char in enumerate(segment) if i not in matched_positions
            )


def create_dictionary_df(spark, *entries):
    return create_df(spark, [(entry,) for entry in entries], "word string")


@pytest.mark.parametrize("smart", [True, False], ids=["coarse", "fine"])
@pytest.mark.parametrize("most_compiled", [1000, 3], ids=["compiled", "joined"])
def test_split_keywords_matches_reference_tokenizer(spark, smart, most_compiled):
    rng = Random(1)
    entries = {
        "".join(rng.choices(HAN_CHARS, k=rng.choice([1, 2, 2, 2, 3])))
        for _ in range(70)
    }
    entries |= {"".join(rng.choices(sorted(entries), k=2)) for _ in range(40)}
    fragments = sorted(entries) + HAN_CHARS + NON_HAN_CHARS
    texts = ["".join(rng.choices(fragments, k=size)) for size in [*range(60), 900]]

    phrases_df = create_df(
        spark, [*enumerate(texts), (-1, None)], "id int, phrase string"
    )
    dictionary_df = create_dictionary_df(
        spark, *entries, *sorted(entries)[:9], "", "aB", f"{HAN_CHARS[0]} a", ".*"
    )
    assert_rows_equal(
        keywords.split_keywords(
            phrases_df, "phrase", dictionary_df, smart, most_compiled
        ).drop("phrase"),
        [
            (i, word)
            for i, text in enumerate(texts)
            for word in reference_tokenize(text, entries, smart)
        ],
    )


@pytest.mark.parametrize("smart", [True, False])
def test_empty_dictionary_splits_han_chars_and_no_dictionary_keeps_segments(
    spark, smart
):
    phrases_df = create_df(spark, [("Red 5G耳机",)], "phrase string")
    char_tokens_df = keywords.split_keywords(
        phrases_df, "phrase", create_dictionary_df(spark), smart
    )
    segment_tokens_df = keywords.split_keywords(phrases_df, "phrase", None, smart)
    assert_rows_equal(
        char_tokens_df.select("word"), [("red",), ("5g",), ("耳",), ("机",)]
    )
    assert_rows_equal(segment_tokens_df.select("word"), [("red",), ("5g",), ("耳机",)])


@pytest.mark.parametrize("most_compiled", [1000, 1], ids=["compiled", "joined"])
def test_tokenizer_registers_as_sql_table_function(spark, most_compiled):
    keywords.register_split_words(
        create_dictionary_df(spark, "蓝色", "耳机"), "shop_words", True, most_compiled
    )
    words_df = spark.sql(
        "SELECT word FROM VALUES ('Red 5G蓝色耳机') t (p), LATERAL shop_words(p)"
    )
    assert_rows_equal(words_df, [("red",), ("5g",), ("蓝色",), ("耳机",)])


@pytest.mark.parametrize(
    ("copies", "added"), [(60, 0), (1, 100_000)], ids=["repeated", "large"]
)
def test_search_plans_handle_large_and_duplicated_dictionaries(
    spark, tmp_path, copies, added
):
    tables = odd_shop.generate_tables()
    synthetic_words = [
        chr(0x5000 + i // 400) + chr(0x8000 + i % 400) for i in range(added or 430)
    ]
    entries = tables["search_words"] + [{"word": word} for word in synthetic_words]
    search_event = page(
        10**9,
        "a",
        0,
        item_type="keyword",
        item=synthetic_words[-1] + synthetic_words[0],
    )
    tables["page_log"].append(search_event)
    odd_shop.write_tables(
        tables | {"search_words": entries * copies}, tmp_path / "whole"
    )
    # Omit unsearched entries for the reference SQL: they slow it down without affecting the result.
    tables["search_words"] += [
        {"word": synthetic_words[0]},
        {"word": synthetic_words[-1]},
    ]
    odd_shop.write_tables(tables, tmp_path / "used")
    for plan in (search.search_phrase_words, search.keyword_stats_job):
        assert_matches_sql(
            plan(spark, f"{tmp_path}/whole"), REFERENCE_SQL[plan], f"{tmp_path}/used"
        )


def test_keywords_are_ranked_by_count_and_scored_by_source_weight(spark):
    day = date(2024, 3, 8)
    counts = [
        ("a", "CLICK", 5),
        ("b", "SEARCH", 2),
        ("c", "CART", 1),
        ("c", "ORDER", 1),
    ]
    counts += [("c", "OTHER", 1), ("d", "CLICK", 0)]
    stats_df = create_df(
        spark,
        [(day, *row) for row in counts],
        "dt date, keyword string, source string, ct bigint",
    )
    ranked_df = keywords.top_daily_keywords(stats_df, limit=9).select(
        "place", "keyword", "score"
    )
    assert_rows_equal(ranked_df, [(1, "a", 5), (2, "c", 5), (3, "b", 20)])
