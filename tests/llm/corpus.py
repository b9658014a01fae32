"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = "ka lo mi tu ren sa vi on el dra po né üs zi go ba".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "\0\0\0",
    "Ünïcödé 漢字 😀 text with odd\u0085spaces\r\nand\x1cseparators",
    "it's  they'll   we've\n\n\nDON'T 12345 3.14 <|endoftext|> ",
    "z" * 5000,
]

_EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\v\x1c\x85\xa0\u1680\u2003\u3000'.,!0٣aZsé漢я😀\u0301",
    "'ll",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=30
).map("".join) | st.text(max_size=30)


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def create_docs_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return create_docs_from_rows(spark, enumerate(texts))


def create_docs_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").repartition(3)


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add a literal column for each name, using the column name as its value."""
    return df.withColumns({name: lit(name) for name in column_names})


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted([find_root(left), find_root(right)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
