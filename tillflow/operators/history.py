"""History derived from the CDC feed: price periods, status transitions and as-of lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    map_contains_key,
    map_filter,
    size,
    struct,
    unix_millis,
    unix_seconds,
    when,
)

from tillflow import schemas
from tillflow.functions.json import cast_from_strings, parse_json_object, cast_fields
from tillflow.functions.times import parse_time
from tillflow.operators.changes import (
    INSERTS,
    UPSERTS,
    with_change_key,
    read_changes,
    filter_table_changes,
    with_image,
)
from tillflow.operators.lookups import Lookup, lookup_dim
from tillflow.operators.orders import with_order_time
from tillflow.operators.ranking import first_per_key
from tillflow.operators.sequences import Sequences
from tillflow.session import materialize

# Reasons why a change cannot be assigned to any row's change history.
UNCHAINED_REASONS = ("unreadable", "no_key")


def parse_order_inserts(cdc_events: DataFrame) -> DataFrame:
    """Parse order inserts into typed rows. ``usable`` requires an id and a valid order time."""
    inserts = with_change_key(filter_table_changes(cdc_events, "order_info", INSERTS))
    fields = cast_fields("data", schemas.omit(schemas.ORDER, "id", "received_at"))
    orders = with_order_time(
        inserts.select(*schemas.CAPTURED_CHANGE.names, "id", *fields)
    )
    is_usable = col("id").isNotNull() & col("order_time").isNotNull()
    return orders.withColumns(
        {"create_ts": unix_millis("order_time"), "usable": is_usable}
    )


def build_price_periods(cdc_events: DataFrame) -> DataFrame:
    """Return the ``seq`` ranges over which each SKU's price was constant (SCD Type 2)."""
    changes = with_change_key(filter_table_changes(cdc_events, "sku_info", UPSERTS))
    price_events = changes.filter(
        col("id").isNotNull() & map_contains_key("data", "price")
    )
    price = cast_from_strings(col("data")["price"], schemas.MONEY).alias("price")
    prices = materialize(price_events.select("id", "seq", price), "prices")

    by_sku = Sequences(prices, ["id"], ["seq"])
    lagged_prices = by_sku.with_previous(prices, before=struct("price"))
    period_starts = lagged_prices.filter(~col("before").eqNullSafe(struct("price")))
    return by_sku.with_next(period_starts, to_seq=col("seq")).select(
        col("id").alias("sku_id"),
        col("seq").alias("from_seq"),
        "to_seq",
        "price",
        col("before.price").alias("previous_price"),
    )


def summarize_status_transitions(cdc_events: DataFrame) -> DataFrame:
    """Count orders per status transition, with the mean and max seconds since order creation."""
    updates = with_change_key(filter_table_changes(cdc_events, "order_info", ["u"]))
    after = col("data")
    created_s, updated_s = (
        unix_seconds(parse_time(after[n])) for n in ("create_time", "operate_time")
    )
    statuses = with_image(updates, "before", "before_json").select(
        "id",
        "seq",
        col("before")["order_status"].alias("from_status"),
        after["order_status"].alias("to_status"),
        (updated_s - created_s).alias("seconds"),
    )
    transitions = statuses.filter(
        col("id").isNotNull() & (col("from_status") != col("to_status"))
    )
    return (
        first_per_key(transitions, ["id", "from_status", "to_status"], ["seq"])
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("order_ct"),
            avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def find_broken_chains(
    cdc_events: DataFrame, database: str, key_fields: Mapping[str, str]
) -> DataFrame:
    """Return changes inconsistent with the previous change to the same row, with a ``reason``.

    Changes without a row key get one of ``UNCHAINED_REASONS``. Otherwise the reason is the first
    match of: ``replay`` (a duplicate of the previous change), ``double_insert``, ``after_delete``
    and ``gap`` (the before image differs from the previous after image). A table's primary key is
    ``id`` unless overridden in ``key_fields``.
    """
    op = col("op")
    before = col("before")
    after = col("after")
    image = when(op == "d", before).otherwise(after)
    key_field = lit("id")
    for table, field in key_fields.items():
        key_field = when(col("table_name") == table, field).otherwise(key_field)
    changes = read_changes(cdc_events, [database]).select(
        *schemas.CAPTURED_CHANGE.names,
        col("tableName").alias("table_name"),
        parse_json_object("before_json").alias("before"),
        parse_json_object("after_json").alias("after"),
    )
    changes = materialize(changes, "images").withColumn("row_key", image[key_field])
    unkeyed = changes.filter(col("row_key").isNull())
    unkeyed = unkeyed.withColumn(
        "reason", when(image.isNull(), "unreadable").otherwise("no_key")
    )

    keyed = changes.dropna(subset="row_key")
    payload = struct("op", "before_json", "after_json")
    previous = col("last")
    lagged = Sequences(keyed, ["table_name", "row_key"], ["seq"]).with_previous(
        keyed, last=struct("seq", payload.alias("text"), after)
    )
    prev_after = previous.after
    mismatched_fields = map_filter(
        before,
        lambda k, v: map_contains_key(prev_after, k) & ~v.eqNullSafe(prev_after[k]),
    )
    reason = (
        when(payload == previous.text, "replay")
        .when((op == "c") & (previous.text.op != "d"), "double_insert")
        .when(op.isin("u", "d") & (previous.text.op == "d"), "after_delete")
        .when(op.isin("u", "d") & (size(mismatched_fields) > 0), "gap")
    )
    classified = lagged.withColumns({"reason": reason, "previous_seq": previous.seq})
    violations = classified.dropna(subset="reason")
    return violations.unionByName(unkeyed, allowMissingColumns=True).drop(
        "before", "after", "last"
    )


def lookup_as_of(
    facts: DataFrame,
    join_key: str,
    table: DataFrame,
    changes: DataFrame,
    outputs: Mapping[str, str],
) -> DataFrame:
    """Add dimension columns as of each fact's ``seq`` (a point-in-time join).

    ``table`` is the dimension snapshot before ``changes`` (``id``, ``seq``, ``data``), and
    ``outputs`` maps output column names to dimension columns. Facts and changes are unioned into
    one sequence per key, so a frequently updated key does not fan out to facts times changes.
    """
    data = col("data")
    update_exprs = {
        name: when(
            map_contains_key(data, field),
            struct(
                cast_from_strings(data[field], table.schema[field].dataType).alias(
                    "value"
                )
            ),
        )
        for name, field in outputs.items()
    }
    updates = changes.filter(col("id").isNotNull()).select(
        "id", "seq", *(expr.alias(name) for name, expr in update_exprs.items())
    )
    fact_structs = facts.select(
        col(join_key).alias("id"), "seq", struct("*").alias("fact")
    )
    merged = fact_structs.unionByName(updates, allowMissingColumns=True)
    by_key = Sequences(merged, ["id"], ["seq"])
    forward_filled = by_key.with_previous(
        merged, **{name: col(name) for name in outputs}
    )
    enriched_facts = forward_filled.filter(col("fact").isNotNull()).select(
        "fact.*", *outputs
    )
    output_exprs = {
        name: when(col(name).isNull(), col("dim")[field]).otherwise(col(name)["value"])
        for name, field in outputs.items()
    }
    return lookup_dim(enriched_facts, Lookup(table, join_key, output_exprs))
