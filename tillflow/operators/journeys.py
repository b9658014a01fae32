"""Customer journey analytics: funnels, click-through, purchase probability and attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    struct,
    unix_millis,
    when,
)

from tillflow.functions.numbers import sum_money, coalesce_zero, parse_digits, percent
from tillflow.functions.pages import (
    has_event_time,
    is_entry,
    is_product_click,
    is_search,
    page_day,
)
from tillflow.operators.keywords import extract_searches, split_keywords
from tillflow.operators.products import LINE_AMOUNT_COLUMN, explode_sku_impressions
from tillflow.operators.sequences import Sequences
from tillflow.operators.skew import join_aggregates
from tillflow.operators.visits import PAGE_ORDER, select_page_fields, with_next_page
from tillflow.session import materialize

PAY_STATE = "page:pay"

_PAGE_CONTENT_FIELDS = ("page.page_id", "page.item", "page.item_type")

# Iterations between lineage truncations, which keep query plans small for any number of steps.
_STEPS_PER_PLAN = 10


def purchase_funnel(pages: DataFrame) -> DataFrame:
    """Count daily devices and how many reached product, basket, checkout and pay in that order.

    No sort is needed. It is enough to compare a device's first basket after its first product page
    with its last checkout before its last pay page, and these are all min/max aggregates.
    """
    keys = ["mid", "dt"]
    page_id, sort_key = col("page_id"), col("at")
    steps = pages.filter(has_event_time()).select(
        "mid", page_day().alias("dt"), "page.page_id", struct(*PAGE_ORDER).alias("at")
    )
    bounds = steps.groupBy(*keys).agg(
        F.min(when(page_id == "good_detail", sort_key)).alias("detail"),
        F.max(when(page_id == "pay", sort_key)).alias("pay"),
    )
    middle_steps = (
        join_aggregates(
            steps.filter(page_id.isin("basket", "checkout")), bounds, keys, "inner"
        )
        .groupBy(*keys)
        .agg(
            F.min(
                when((page_id == "basket") & (sort_key > col("detail")), sort_key)
            ).alias("basket"),
            F.max(when(page_id == "checkout", sort_key)).alias("checkout"),
            F.max(
                when((page_id == "checkout") & (sort_key < col("pay")), sort_key)
            ).alias("paid_checkout"),
        )
    )
    upper_funnel = bounds.groupBy("dt").agg(
        count("*").alias("device_ct"), count("detail").alias("detail_ct")
    )
    lower_funnel = middle_steps.groupBy("dt").agg(
        count("basket").alias("basket_ct"),
        count_if(col("basket") < col("checkout")).alias("checkout_ct"),
        count_if(col("basket") < col("paid_checkout")).alias("pay_ct"),
    )
    return upper_funnel.join(lower_funnel, "dt", "left").fillna(0)


def impression_click_through(pages: DataFrame) -> DataFrame:
    """Compute the click-through rate of SKU impressions by page, placement and position.

    An impression counts as clicked if the visit's next page is that SKU's product page.
    """
    clicked_sku = when(is_product_click() & ~is_entry(), col("page.item")).alias(
        "opened"
    )
    pages_with_next = with_next_page(
        select_page_fields(pages, *_PAGE_CONTENT_FIELDS, "displays"), clicked_sku
    )
    counts = (
        explode_sku_impressions(pages_with_next, "display_type", "display_order")
        .groupBy("page.page_id", "shown.display_type", "shown.display_order")
        .agg(
            count("*").alias("display_ct"),
            count_if(col("shown.item") == col("next.opened")).alias("click_ct"),
        )
    )
    return counts.withColumn("click_pct", percent("click_ct", "display_ct"))


def search_word_outcomes(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count searches per keyword, and those followed by a product click or another search."""
    clicked = (~is_entry() & is_product_click()).alias("clicked")
    retried = (~is_entry() & (is_search() | (col("page.page_id") == "search"))).alias(
        "retried"
    )
    searches = extract_searches(
        with_next_page(
            select_page_fields(pages, *_PAGE_CONTENT_FIELDS), clicked, retried
        )
    )
    words = split_keywords(searches, "phrase", dictionary).select(
        "seq", "mid", "word", "next.*"
    )
    return (
        words.distinct()
        .groupBy(col("word").alias("keyword"))
        .agg(
            count("*").alias("search_ct"),
            count_distinct("mid").alias("device_ct"),
            count_if("clicked").alias("click_ct"),
            count_if("retried").alias("retry_ct"),
        )
    )


def purchase_probability(pages: DataFrame, max_steps: int = 10) -> DataFrame:
    """Compute each page or product's probability of reaching the pay page within ``max_steps``.

    Observed transitions form a Markov chain whose state space grows with the catalogue, so each
    value iteration step is a join and an aggregation rather than a single-process matrix product.
    """
    item = col("page.item")
    state = when(
        is_product_click() & item.isNotNull(), concat(lit("sku:"), item)
    ).otherwise(concat_ws("", lit("page:"), "page.page_id"))
    target = when(~is_entry(), state).alias("target")
    pages_with_next = with_next_page(
        select_page_fields(pages, *_PAGE_CONTENT_FIELDS), target
    )
    counts = materialize(
        pages_with_next.groupBy(state.alias("state"), "next.target").count(), "moves"
    )
    states = counts.groupBy("state").agg(F.sum("count").alias("page_ct"))

    # The pay page is an absorbing state, which keeps its probability at 1.
    is_goal = col("state") == PAY_STATE
    transition_probs = join_aggregates(counts, states, ["state"], "inner").select(
        "state",
        when(is_goal, PAY_STATE).otherwise(col("target")).alias("target"),
        (col("count") / col("page_ct")).alias("share"),
    )
    transition_probs = materialize(
        transition_probs.filter(col("target").isNotNull()), "shares"
    )

    pay_probs = (
        counts.filter(is_goal).select("state", lit(1.0).alias("chance")).distinct()
    )
    for step in range(max_steps):
        if step and step % _STEPS_PER_PLAN == 0:
            pay_probs = materialize(pay_probs, "chances")
        target_probs = pay_probs.withColumnRenamed("state", "target")
        joined = join_aggregates(transition_probs, target_probs, ["target"], "inner")
        probability = when(is_goal, 1.0).otherwise(F.sum(col("share") * col("chance")))
        pay_probs = joined.groupBy("state").agg(
            least(probability, lit(1.0)).alias("chance")
        )
    return states.join(pay_probs, "state", "left").withColumn(
        "chance", coalesce_zero("chance")
    )


def click_attribution(
    pages: DataFrame, order_lines: DataFrame, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Aggregate sales by source and channel using last-click attribution.

    Each purchase is attributed to the buyer's last click on the SKU within ``lookback``. Clicks
    and purchases are unioned into one sequence per user and SKU, so a highly active buyer does not
    fan out to clicks times order lines.
    """
    keys = ["user_id", "sku_id"]
    order_by = ["ts", "is_purchase", "seq"]
    clicks = pages.filter(has_event_time() & is_product_click()).select(
        parse_digits("common.uid").alias("user_id"),
        parse_digits("page.item").alias("sku_id"),
        "ts",
        lit(0).alias("is_purchase"),
        "seq",
        struct("ts", "page.source_type", "common.ch").alias("click"),
    )
    purchases = (
        order_lines.groupBy(*keys, "order_id", unix_millis("order_time").alias("ts"))
        .agg(count("*").alias("line_ct"), F.sum(LINE_AMOUNT_COLUMN).alias("amount"))
        .withColumns({"is_purchase": lit(1), "seq": col("order_id")})
    )
    events = clicks.dropna(subset=keys).unionByName(purchases, allowMissingColumns=True)
    events = materialize(events, "touches")
    with_last_click = Sequences(events, keys, order_by).with_previous(
        events, click=col("click")
    )

    within_lookback = col("ts") - col("click.ts") <= lookback // timedelta(
        milliseconds=1
    )
    return (
        with_last_click.filter(col("is_purchase") == 1)
        .withColumn("click", when(within_lookback, col("click")))
        .groupBy(
            col("click").isNotNull().alias("attributed"),
            "click.source_type",
            "click.ch",
        )
        .agg(
            F.sum("line_ct").alias("line_ct"),
            count_distinct("order_id").alias("order_ct"),
            sum_money("amount").alias("order_amount"),
        )
    )
