"""Route CDC records to fact topics or dimension tables based on a rules table.

Rules are joined without a hint. Spark broadcasts them while they are small, which also avoids
shuffle skew from the few high-volume source tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    desc,
    find_in_set,
    lead,
    lit,
    map_filter,
    posexplode,
    split,
    struct,
    to_json,
    when,
)

from tillflow.codes import DIMENSION_SINK, FACT_SINK, SHOP_DATABASE
from tillflow.operators.changes import label_changes, with_image
from tillflow.operators.ranking import first_per_key

RULE_KEY = ("source_table", "operate_type")
DEFAULT_KEY_COLUMN = "id"

_SINK_FIELDS = ("sink_type", "sink_table", "sink_columns", "sink_pk", "sink_extend")
_DEFAULTS = {"sink_pk": DEFAULT_KEY_COLUMN, "sink_extend": ""}


def get_current_rules(rule_changes: DataFrame) -> DataFrame:
    """Return the latest version of each rule, excluding deleted rules."""
    latest = first_per_key(rule_changes, RULE_KEY, [desc("seq")])
    return (
        latest.filter(col("op") != "d")
        .select(*RULE_KEY, "seq", *_SINK_FIELDS)
        .fillna(_DEFAULTS)
    )


def build_rule_periods(rule_changes: DataFrame) -> DataFrame:
    """Return each rule version, valid from ``from_seq`` (exclusive) to ``to_seq`` (inclusive)."""
    next_seq = lead("seq").over(Window.partitionBy(*RULE_KEY).orderBy("seq"))
    versions = rule_changes.withColumn("to_seq", next_seq).filter(col("op") != "d")
    from_seq = col("seq").alias("from_seq")
    return versions.select(*RULE_KEY, from_seq, "to_seq", *_SINK_FIELDS).fillna(
        _DEFAULTS
    )


def route_changes(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each change to its rule from ``get_current_rules`` and add ``route``."""
    return _with_route(changes.join(rules.drop("seq"), _rule_join_condition(), "left"))


def route_changes_as_of(changes: DataFrame, rule_changes: DataFrame) -> DataFrame:
    """Join each change to the rule version that was active at its ``seq`` and add ``route``."""
    seq, to_seq = col("seq"), col("to_seq")
    is_active = (col("from_seq") < seq) & (to_seq.isNull() | (seq <= to_seq))
    joined = changes.join(
        build_rule_periods(rule_changes), _rule_join_condition() & is_active, "left"
    )
    return _with_route(joined.drop("from_seq", "to_seq"))


def prune_columns(routed: DataFrame) -> DataFrame:
    """Filter each routed row image to the fields in ``sink_columns``, matching names exactly."""
    pruned = map_filter(
        "data", lambda field, _: find_in_set(field, col("sink_columns")) > 0
    )
    data = when(col("route") == "unrouted", col("data")).otherwise(pruned)
    return routed.withColumn("data", data)


def split_routes(routed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split into facts, dimension changes with ``row_key`` (null if missing), and unrouted rows."""
    facts, dimensions, unrouted = (
        routed.filter(col("route") == route)
        for route in ("fact", "dimension", "unrouted")
    )
    return (
        facts,
        dimensions.withColumn("row_key", col("data")[col("sink_pk")]),
        unrouted,
    )


def to_fact_messages(facts: DataFrame) -> DataFrame:
    """Serialize facts as JSON messages, using the rule's ``sink_table`` as the ``topic``."""
    topic = col("sink_table").alias("topic")
    value = to_json("data").alias("value")
    return facts.select(topic, "seq", value, "received_at")


def dimension_layouts(rule_changes: DataFrame, follow_edits: bool) -> DataFrame:
    """Return the schemas (``fields`` and ``sink_pk``) that rules specify for each ``sink_table``.

    A table is defined by the first rule inserted for it, which has the lowest ``rank``. Later rules
    and updates are included only if ``follow_edits`` is set.
    """
    dimension_rules = rule_changes.filter(
        (col("op") != "d") & (_route_column() == "dimension")
    )
    layouts = dimension_rules.fillna(_DEFAULTS).select(
        "sink_table",
        array_distinct(array_remove(split("sink_columns", ","), "")).alias("fields"),
        "sink_pk",
        struct((~col("op").isin("r", "c")).alias("is_edit"), "seq").alias("rank"),
    )
    if not follow_edits:
        return first_per_key(
            layouts.filter(~col("rank.is_edit")), ["sink_table"], ["rank"]
        )
    return layouts.groupBy("sink_table", "fields", "sink_pk").agg(
        F.min("rank").alias("rank")
    )


def dimension_columns(rule_changes: DataFrame) -> DataFrame:
    """Return one row per ``sink_table`` and column, based on the table's first inserted rule."""
    fields = dimension_layouts(rule_changes, follow_edits=False).select(
        "sink_table", "sink_pk", posexplode("fields").alias("pos", "column_name")
    )
    return fields.select(
        "sink_table",
        "column_name",
        (col("pos") + 1).alias("pos"),
        lit("string").alias("column_type"),
        (col("column_name") == col("sink_pk")).alias("is_key"),
    )


def replay_routes(raw_changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Replay CDC records against ``rules``, returning each one's ``outcome`` and retained fields."""
    routed = route_changes(with_image(label_changes(raw_changes)), rules)
    outcome = (
        when(col("tableName").isNull(), "bad_topic")
        .when(col("database") != SHOP_DATABASE, "other_database")
        .when(col("type") == "delete", "delete")
        .when(col("type").isNull(), "unknown_op")
        .when(col("source_table").isNull(), "no_rule")
        .when(col("route") == "unrouted", "bad_rule")
        .otherwise(col("route"))
    )
    is_routed = outcome.isin("fact", "dimension")
    return prune_columns(routed).select(
        "seq",
        "topic",
        "op",
        outcome.alias("outcome"),
        *(when(is_routed, col(name)).alias(name) for name in ("sink_table", "data")),
        *(
            when(~is_routed, col(name)).alias(name)
            for name in ("before_json", "after_json")
        ),
        "received_at",
    )


def count_change_outcomes(replayed: DataFrame) -> DataFrame:
    """Count changes by topic, operation, outcome and sink table."""
    return replayed.groupBy("topic", "op", "outcome", "sink_table").agg(
        count("*").alias("change_ct"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def _rule_join_condition() -> Column:
    return (col("tableName") == col("source_table")) & (
        col("type") == col("operate_type")
    )


def _route_column() -> Column:
    has_sink = col("sink_table").isNotNull() & col("sink_columns").isNotNull()
    return (
        when(has_sink & (col("sink_type") == FACT_SINK), "fact")
        .when(has_sink & (col("sink_type") == DIMENSION_SINK), "dimension")
        .otherwise("unrouted")
    )


def _with_route(df: DataFrame) -> DataFrame:
    sink_table = when(_route_column() != "unrouted", col("sink_table"))
    return df.withColumns({"route": _route_column(), "sink_table": sink_table})
