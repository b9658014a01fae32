"""Search phrase tokenisation and keyword statistics."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, length, when

from tillflow.codes import KEYWORD_WEIGHTS
from tillflow.functions.numbers import total
from tillflow.functions.pages import is_search
from tillflow.functions.words import (
    HAN_CHAR_PATTERN,
    coarse_words_sql,
    fine_words_sql,
    tokenize_by_join_sql,
    runs_sql,
)
from tillflow.operators.ranking import top_n_per_group
from tillflow.session import materialize

# Maximum dictionary size to compile into a pattern sent to the tasks. Above it, a join is faster.
MAX_COMPILED_ENTRIES = 20_000


def extract_searches(pages: DataFrame) -> DataFrame:
    """Filter page views to searches and add the search ``phrase``."""
    return pages.filter(is_search()).withColumn("phrase", col("page.item"))


def split_keywords(
    df: DataFrame,
    column: str,
    dictionary: DataFrame | None,
    smart: bool = True,
    max_compiled_entries: int = MAX_COMPILED_ENTRIES,
) -> DataFrame:
    """Tokenise the text in ``column`` and explode it into one row per ``word``.

    With ``smart``, runs of Han characters are segmented by longest match against ``dictionary``;
    otherwise every matching entry is emitted. Without a dictionary, runs are not split. A
    dictionary larger than ``max_compiled_entries`` is joined instead of compiled, which requires
    ``df`` to be a batch DataFrame.
    """
    quoted_col = f"`{column}`"
    if dictionary is None:
        return df.withColumn("word", explode(expr(runs_sql(quoted_col))))
    entries = _collect_entries_if_small(dictionary, max_compiled_entries)
    if entries is None:
        subquery = _dictionary_join_sql(dictionary, smart, f"given.{quoted_col}")
        return df.sparkSession.sql(
            f"SELECT * FROM {{rows}} given, LATERAL ({subquery})", rows=df
        )
    words_sql = coarse_words_sql if smart else fine_words_sql
    return df.withColumn("word", explode(expr(words_sql(quoted_col, entries))))


def register_split_words(
    dictionary: DataFrame,
    name: str = "split_words",
    smart: bool = True,
    max_compiled_entries: int = MAX_COMPILED_ENTRIES,
) -> None:
    """Register the SQL table function ``name(phrase)``, which returns one row per ``word``.

    For example ``SELECT word FROM searches, LATERAL split_words(phrase)``. The function uses a
    snapshot of the dictionary taken at registration, regardless of its size, and produces the same
    tokens as ``split_keywords``.
    """
    entries = _collect_entries_if_small(dictionary, max_compiled_entries)
    if entries is None:
        body = _dictionary_join_sql(dictionary, smart, "phrase")
    else:
        words_sql = coarse_words_sql if smart else fine_words_sql
        body = f"SELECT explode({words_sql('phrase', entries)})"
    dictionary.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION `{name}`(phrase STRING) "
        f"RETURNS TABLE (word STRING) RETURN {body}"
    )


def product_name_keywords(product_stats: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attribute daily click, cart and order counts to the keywords in product names.

    ``product_stats`` must include ``dt``. The result has the same layout as keyword statistics.
    """
    measures = {"CLICK": "click_ct", "CART": "cart_ct", "ORDER": "order_ct"}
    by_name = product_stats.groupBy("dt", "spu_name").agg(
        *(F.sum(measure).alias(source) for source, measure in measures.items())
    )
    words = split_keywords(by_name, "spu_name", dictionary).withColumnRenamed(
        "word", "keyword"
    )
    return words.unpivot(["dt", "keyword"], list(measures), "source", "ct")


def top_daily_keywords(keyword_stats: DataFrame, limit: int) -> DataFrame:
    """Return each day's most frequent keywords, with per-source counts and a weighted ``score``.

    Ranking uses the unweighted count, so a lower-ranked keyword may have a higher score.
    """
    count_cols = {source: f"{source.lower()}_ct" for source in KEYWORD_WEIGHTS}
    daily_counts = keyword_stats.groupBy("dt", "keyword").agg(
        F.sum("ct").alias("ct"),
        *(
            total(when(col("source") == s, col("ct"))).alias(n)
            for s, n in count_cols.items()
        ),
    )
    score = sum(
        col(count_cols[source]) * weight for source, weight in KEYWORD_WEIGHTS.items()
    )
    scored = daily_counts.filter(col("ct") != 0).withColumn("score", score)
    return top_n_per_group(scored, ["dt"], [desc("ct"), "keyword"], limit)


def _usable_entries(dictionary: DataFrame) -> DataFrame:
    """Return the distinct entries that consist only of Han characters."""
    return (
        dictionary.select("word")
        .filter(col("word").rlike(rf"\A{HAN_CHAR_PATTERN}+\z"))
        .distinct()
    )


def _collect_entries_if_small(
    dictionary: DataFrame, max_entries: int
) -> set[str] | None:
    """Collect the usable entries, or return ``None`` if there are more than ``max_entries``."""
    rows = _usable_entries(dictionary).take(max_entries + 1)
    return {row.word for row in rows} if len(rows) <= max_entries else None


def _dictionary_join_sql(dictionary: DataFrame, smart: bool, text_expr: str) -> str:
    """Build a query that tokenises ``text_expr`` by joining a materialised ``dictionary``."""
    entries = materialize(_usable_entries(dictionary), "dictionary")
    view = f"dictionary_{uuid4().hex}"
    entries.createTempView(view)
    max_word_length = entries.agg(F.max(length("word"))).first()[0]
    return tokenize_by_join_sql(text_expr, view, max_word_length, smart)
