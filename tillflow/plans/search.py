"""Plans for search keyword analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow.functions.times import shop_date
from tillflow.operators import journeys, keywords, products, summaries
from tillflow.operators.lookups import with_product
from tillflow.plans.replay import Replay
from tillflow.sources.day_table import DayTable
from tillflow.sources.shop_tables import ShopTables
from tillflow.streaming.summaries import summarize_keywords
from tillflow.streaming.warehouse import Warehouse, run_search_pipeline

_WORDS_IN_BOTH_MODES = """
    SELECT seq, split_mode, word, count(*) AS ct
    FROM (SELECT seq, 'coarse' AS split_mode, word FROM {searches}, LATERAL coarse_words(phrase)
          UNION ALL
          SELECT seq, 'fine' AS split_mode, word FROM {searches}, LATERAL fine_words(phrase))
    GROUP BY seq, split_mode, word
"""


def keyword_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search keywords per 10-second window and return the keyword summary."""
    replay = Replay(spark, data_dir, "page_log")
    inputs = replay.source("page_log"), replay.source("search_words")
    table_path = replay.path("keyword_stats")
    summarize_keywords(spark, *inputs, table_path, replay.run()).awaitTermination()
    return DayTable(spark, table_path).read().drop("dt")


def search_end_to_end(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Run the full search pipeline from the raw log and return the top search keywords per day."""
    replay = Replay(spark, data_dir, "log_lines")
    warehouse = Warehouse(replay.path("warehouse"))
    inputs = replay.source("log_lines"), replay.source("search_words")
    run_search_pipeline(spark, *inputs, warehouse, replay.run())
    stats = DayTable(spark, warehouse.summary("keyword_stats")).read()
    ranked = keywords.top_daily_keywords(stats, limit)
    return ranked.select("dt", "place", "keyword", "search_ct", "score")


def search_phrase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each search phrase in coarse and fine modes and count the tokens."""
    tables = ShopTables(spark, data_dir)
    keywords.register_split_words(
        tables.read("search_words"), "coarse_words", smart=True
    )
    keywords.register_split_words(
        tables.read("search_words"), "fine_words", smart=False
    )
    return spark.sql(
        _WORDS_IN_BOTH_MODES,
        searches=keywords.extract_searches(tables.read("page_log")),
    )


def keyword_scores_all_sources(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top daily keywords from searches and the names of clicked, carted or ordered products."""
    tables = ShopTables(spark, data_dir)
    pages = tables.read("page_log")
    dictionary = tables.read("search_words")
    event_date = shop_date("event_time").alias("dt")
    events = products.union_measures(
        products.product_clicks(pages),
        products.product_actions(tables.read("sku_actions"), kinds=["cart"]),
        products.product_orders(tables.order_lines()),
    )
    totals_by_order = summaries.product_totals_by_order(events, event_date, "sku_id")
    totals_by_sku = with_product(
        summaries.product_totals(totals_by_order, "dt", "sku_id"),
        tables.dimensions("skus", "spus"),
    )
    search_keywords = summaries.extract_search_words(pages, dictionary).select(
        event_date,
        col("word").alias("keyword"),
        lit("SEARCH").alias("source"),
        lit(1).alias("ct"),
    )
    all_keywords = search_keywords.unionByName(
        keywords.product_name_keywords(totals_by_sku, dictionary)
    )
    return keywords.top_daily_keywords(all_keywords, limit).select(
        "dt",
        "place",
        "keyword",
        "search_ct",
        "click_ct",
        "cart_ct",
        "order_ct",
        "score",
    )


def search_word_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often searches for each keyword are followed by a product click or another search."""
    tables = ShopTables(spark, data_dir)
    return journeys.search_word_outcomes(
        tables.read("page_log"), tables.read("search_words")
    )
