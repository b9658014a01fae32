"""Market basket analysis: find SKUs that are frequently bought together.

Regular orders are small, so their SKU pairs are counted directly. Doing so for bulk orders would be
quadratic. Instead, SKUs that appear in exactly the same bulk orders form an equivalence class, and
co-occurrences are counted between classes. Each class's largest order is only probed, never
expanded into pairs, and the counts are ranked without being materialized. Both paths give exact
results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    xxhash64,
)

from tillflow.functions.numbers import coalesce_zero
from tillflow.operators.ranking import first_per_key, top_n_per_group
from tillflow.operators.skew import join_aggregates
from tillflow.session import materialize

_CLASS_PAIR_KEY = ("class", "other_class")


def find_co_purchases(
    details: DataFrame, top_n: int = 5, bulk_size: int = 64
) -> DataFrame:
    """Return the ``top_n`` most frequently co-purchased SKUs for each SKU, with their lift.

    Orders with more than ``bulk_size`` distinct SKUs are treated as bulk orders.
    """
    items = details.select("order_id", "sku_id").dropna().distinct()
    bulk_flags = items.groupBy("order_id").agg(
        (count("*") > bulk_size).alias("is_bulk")
    )
    items = materialize(
        join_aggregates(items, bulk_flags, ["order_id"], "inner"), "baskets"
    )

    pair_counts = _count_co_purchases(items.filter(~col("is_bulk")))
    bulk_items = items.filter("is_bulk")
    if not bulk_items.isEmpty():
        pair_counts = _add_bulk_orders(pair_counts, bulk_items, top_n)
    top_pairs = top_n_per_group(
        pair_counts, ["sku_id"], [desc("together_ct"), "other_sku_id"], top_n
    )

    popularity = items.groupBy("sku_id").agg(
        count("*").cast("double").alias("order_ct")
    )
    other_popularity = _with_other_prefix(popularity)
    enriched = join_aggregates(
        top_pairs.join(popularity, "sku_id"),
        other_popularity,
        ["other_sku_id"],
        "inner",
    )
    total_orders = items.agg(count_distinct("order_id").cast("double")).scalar()
    lift = col("together_ct") * total_orders / (col("order_ct") * col("other_order_ct"))
    return enriched.select(
        "sku_id", "place", "other_sku_id", "together_ct", lift.alias("lift")
    )


def _count_co_purchases(items: DataFrame) -> DataFrame:
    baskets = items.groupBy("order_id").agg(collect_list("sku_id").alias("basket"))
    return (
        baskets.withColumn("sku_id", explode("basket"))
        .withColumn("other_sku_id", explode(array_remove("basket", col("sku_id"))))
        .groupBy("sku_id", "other_sku_id")
        .agg(count("*").alias("together_ct"))
    )


def _add_bulk_orders(
    pair_counts: DataFrame, bulk_items: DataFrame, top_n: int
) -> DataFrame:
    """Add bulk order counts to ``pair_counts``, plus candidate pairs found only in bulk orders."""
    # A 128-bit fingerprint identifies a SKU's set of bulk orders without collecting it.
    fingerprint = array(*(bit_xor(xxhash64(lit(seed), "order_id")) for seed in (1, 2)))
    classes = materialize(
        bulk_items.groupBy("sku_id").agg(fingerprint.alias("class")), "classes"
    )
    members = bulk_items.join(classes, "sku_id")
    overlap = _ClassOverlap(members)
    regular_pairs = overlap.with_shared_orders(
        pair_counts.join(classes, "sku_id", "left").join(
            _with_other_prefix(classes), "other_sku_id", "left"
        )
    )

    # A bulk-only pair can reach the overall top N only if it is in the top N by bulk count. Ties
    # go to the lowest id, and one extra candidate is kept because self-pairs are dropped later.
    def get_lowest_sku_ids(skus: DataFrame, group_col: str) -> DataFrame:
        return _with_other_prefix(
            top_n_per_group(skus, [group_col], ["sku_id"], top_n + 1)
        )

    candidate_cols = ["class", "other_sku_id", "shared_ct"]
    representatives = _with_other_prefix(
        classes.groupBy("class").agg(F.min("sku_id").alias("sku_id"))
    )
    top_classes = top_n_per_group(
        overlap.listed().join(representatives, "other_class"),
        ["class"],
        [desc("shared_ct"), "other_sku_id"],
        top_n + 1,
    )
    top_class_skus = top_classes.drop("other_sku_id").join(
        get_lowest_sku_ids(classes, "class"), "other_class"
    )
    largest_order_skus = join_aggregates(
        overlap.largest, get_lowest_sku_ids(members, "order_id"), ["order_id"], "inner"
    )
    largest_order_skus = overlap.with_shared_orders(largest_order_skus.drop("order_id"))
    candidates = (
        top_class_skus.select(*candidate_cols)
        .union(largest_order_skus.select(*candidate_cols))
        .distinct()
    )
    top_candidates = top_n_per_group(
        candidates, ["class"], [desc("shared_ct"), "other_sku_id"], top_n + 1
    )
    bulk_pairs = join_aggregates(classes, top_candidates, ["class"], "inner").filter(
        "sku_id != other_sku_id"
    )

    total_count = coalesce_zero("together_ct") + col("shared_ct")
    all_pairs = regular_pairs.unionByName(bulk_pairs, allowMissingColumns=True)
    return all_pairs.groupBy("sku_id", "other_sku_id").agg(
        F.max(total_count).alias("together_ct")
    )


class _ClassOverlap:
    """Counts the bulk orders shared by pairs of SKU equivalence classes.

    Attributes:
        largest: Each class's largest order, measured by the number of classes it contains.
    """

    def __init__(self, members: DataFrame) -> None:
        order_classes = materialize(
            members.select("order_id", "class").distinct(), "present"
        )
        with_order_size = join_aggregates(
            order_classes,
            order_classes.groupBy("order_id").count(),
            ["order_id"],
            "inner",
        )
        largest = first_per_key(
            with_order_size, ["class"], [desc("count"), "order_id"]
        ).drop("count")
        self.largest = materialize(largest, "largest")
        self._others = _with_other_prefix(order_classes)
        self._smaller = order_classes.join(
            self.largest, ["order_id", "class"], "left_anti"
        )

    def listed(self) -> DataFrame:
        """Pair each class with the classes in all but its largest order, and add ``shared_ct``."""
        by_pair = self._smaller.join(self._others, "order_id").groupBy(*_CLASS_PAIR_KEY)
        return self._with_largest(by_pair.agg(count("*").alias("in_smaller")))

    def with_shared_orders(self, pairs: DataFrame) -> DataFrame:
        """Add ``shared_ct`` for each (``class``, ``other_class``) pair. Either may be null."""
        probes = (
            pairs.select(*_CLASS_PAIR_KEY)
            .dropna()
            .distinct()
            .join(self._smaller, "class")
        )
        by_pair = probes.join(self._others, ["order_id", "other_class"]).groupBy(
            *_CLASS_PAIR_KEY
        )
        counts = by_pair.agg(count("*").alias("in_smaller"))
        return self._with_largest(
            join_aggregates(pairs, counts, _CLASS_PAIR_KEY, "left")
        )

    def _with_largest(self, partial_counts: DataFrame) -> DataFrame:
        in_largest = self._others.withColumn("in_largest", lit(1))
        return (
            partial_counts.join(self.largest, "class", "left")
            .join(in_largest, ["order_id", "other_class"], "left")
            .withColumn(
                "shared_ct", coalesce_zero("in_smaller") + coalesce_zero("in_largest")
            )
            .drop("order_id", "in_smaller", "in_largest")
        )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {n: f"other_{n}" for n in ("sku_id", "class", "order_ct")}
    )
