"""Catalogue search: build an inverted index of SKU names and count the results of each query."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    size,
    sort_array,
    struct,
    when,
)

from tillflow.functions.numbers import coalesce_zero
from tillflow.operators.keywords import register_split_words, extract_searches
from tillflow.operators.skew import join_aggregates
from tillflow.session import materialize


def build_inverted_index(skus: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Index SKU names as distinct (``word``, ``sku_id``) pairs, with nested and overlapping words."""
    names = skus.select(col("id").alias("sku_id"), col("sku_name").alias("phrase"))
    return (
        _with_words(names, dictionary, smart=False).select("word", "sku_id").distinct()
    )


def count_search_results(
    pages: DataFrame, index: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """For each distinct set of query terms, count its searches and the SKUs matching all terms.

    ``unknown_word_ct`` counts terms missing from the index, the main cause of zero-result searches.
    """
    phrase_counts = extract_searches(pages).groupBy("phrase").count()
    tokenized = _with_words(phrase_counts, dictionary, smart=True).groupBy(
        "phrase", "count"
    )
    tokenized = tokenized.agg(sort_array(collect_set("word")).alias("words"))
    searches = tokenized.groupBy("words").agg(F.sum("count").alias("search_ct"))
    query_terms = materialize(searches, "searches").withColumn("word", explode("words"))
    doc_frequencies = index.groupBy("word").agg(count("*").alias("holders"))
    rarest_term = F.min(
        struct(coalesce_zero("holders").alias("holders"), "word")
    ).alias("rarest")
    unknown_count = (
        count_if(col("holders").isNull()).cast("int").alias("unknown_word_ct")
    )
    by_search = join_aggregates(query_terms, doc_frequencies, ["word"], "left").groupBy(
        "words", "search_ct"
    )
    searches = materialize(by_search.agg(rarest_term, unknown_count), "looked-up")

    can_skip_matching = (size("words") == 1) | (col("unknown_word_ct") > 0)
    matches = _match_searches(searches.filter(~can_skip_matching), index)
    return searches.join(matches, "words", "left").select(
        array_join("words", " ").alias("terms"),
        "search_ct",
        when(can_skip_matching, col("rarest.holders"))
        .otherwise(coalesce_zero("sku_ct"))
        .alias("sku_ct"),
        "unknown_word_ct",
    )


def _match_searches(searches: DataFrame, index: DataFrame) -> DataFrame:
    """Count matching SKUs per search, checking only candidates that contain its rarest term.

    SKUs containing the same set of query terms are grouped and checked once.
    """
    query_terms = searches.select(explode("words").alias("word"))
    by_sku = index.join(query_terms, "word", "left_semi").groupBy("sku_id")
    term_sets = (
        by_sku.agg(sort_array(collect_list("word")).alias("has")).groupBy("has").count()
    )
    probes = searches.select("words", "rarest.word")
    candidates = probes.join(term_sets.withColumn("word", explode("has")), "word")
    matches = candidates.filter(size(array_except("words", "has")) == 0)
    return matches.groupBy("words").agg(F.sum("count").alias("sku_ct"))


def _with_words(df: DataFrame, dictionary: DataFrame, smart: bool) -> DataFrame:
    udtf_name = f"catalog_words_{uuid4().hex}"
    register_split_words(dictionary, udtf_name, smart)
    return df.sparkSession.sql(
        f"SELECT * FROM {{rows}}, LATERAL {udtf_name}(phrase)", rows=df
    )
