"""Change data capture (CDC): filter and normalise change events, and apply them to build tables."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    current_timestamp,
    desc,
    get,
    lit,
    split,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tillflow.codes import SHOP_DATABASE
from tillflow.functions.columns import with_column_evaluated_once
from tillflow.functions.json import parse_json_object, cast_fields
from tillflow.functions.numbers import parse_digits
from tillflow.operators.ranking import first_per_key
from tillflow.operators.upserts import INITIAL_SEQ
from tillflow.schemas import ROW_IMAGE, TEXT, omit, struct

# Change type for each Debezium op code. ``r`` is a row read during the initial snapshot.
CHANGE_TYPES = {"r": "insert", "c": "insert", "u": "update", "d": "delete"}

INSERTS = ("r", "c")
UPSERTS = ("r", "c", "u")

_DEBEZIUM_SCHEMA = struct(op=TEXT, source=ROW_IMAGE, before=ROW_IMAGE, after=ROW_IMAGE)


class StartupMode(Enum):
    """Whether a consumer reads the initial snapshot followed by changes, or changes only."""

    INITIAL = "initial"
    LATEST = "latest"


def from_debezium(messages: DataFrame) -> DataFrame:
    """Parse Debezium JSON messages, with or without the ``payload`` wrapper, into CDC events.

    A message missing its operation or table gets a null ``op`` and keeps its raw text in ``line``.
    Tombstones (the null messages that follow deletes) are dropped.
    """
    message_schema = struct(_DEBEZIUM_SCHEMA, payload=_DEBEZIUM_SCHEMA)
    parsed = with_column_evaluated_once(
        messages.dropna(subset="value"),
        "sent",
        parse_json_object("value", message_schema),
    )
    change = coalesce("sent.payload", col("sent").dropFields("payload"))
    topic = concat(
        lit("debezium."), change.source["db"], lit("."), change.source["table"]
    )
    op = when(topic.isNotNull(), change.op)
    return parsed.select(
        "seq",
        topic.alias("topic"),
        op.alias("op"),
        to_json(change.before).alias("before_json"),
        to_json(change.after).alias("after_json"),
        "received_at",
        when(op.isNull(), col("value")).alias("line"),
    )


def snapshot_changes(
    df: DataFrame, table: str, seq: int = INITIAL_SEQ, database: str = SHOP_DATABASE
) -> DataFrame:
    """Convert a table's rows to snapshot events at ``seq``, for a feed that has no snapshot."""
    return df.select(
        lit(seq).cast("bigint").alias("seq"),
        lit(f"snapshot.{database}.{table}").alias("topic"),
        lit("r").alias("op"),
        lit(None).cast("string").alias("before_json"),
        to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("after_json"),
        current_timestamp().alias("received_at"),
    )


def label_changes(cdc_events: DataFrame) -> DataFrame:
    """Add ``database``, ``tableName`` and ``type`` from the topic and op, or null if unknown."""
    topic_parts = split("topic", r"\.")
    types = create_map(*(lit(value) for pair in CHANGE_TYPES.items() for value in pair))
    return cdc_events.withColumns(
        {
            "database": get(topic_parts, 1),
            "tableName": get(topic_parts, 2),
            "type": types[col("op")],
        }
    )


def read_changes(
    cdc_events: DataFrame,
    databases: Sequence[str] = (SHOP_DATABASE,),
    tables: Sequence[str] | None = None,
    startup: StartupMode = StartupMode.INITIAL,
) -> DataFrame:
    """Return labelled row changes for the given databases and tables (all tables by default)."""
    ops = [op for op in CHANGE_TYPES if op != "r" or startup is StartupMode.INITIAL]
    table = col("tableName")
    return label_changes(cdc_events).filter(
        col("op").isin(ops)
        & col("database").isin(list(databases))
        & (table.isNotNull() if tables is None else table.isin(list(tables)))
    )


def filter_table_changes(
    cdc_events: DataFrame,
    table: str,
    ops: Sequence[str] = tuple(CHANGE_TYPES),
    database: str = SHOP_DATABASE,
) -> DataFrame:
    """Return one table's changes for ``ops``. The topic predicate is pushed down to the scan."""
    prefilter = col("topic").contains(f".{database}.{table}") & col("op").isin(
        list(ops)
    )
    return read_changes(cdc_events.filter(prefilter), [database], [table])


def with_image(
    changes: DataFrame, output_col: str = "data", text: Column | str = "after_json"
) -> DataFrame:
    """Add a row image as a map of strings, or null if it is missing or not a JSON object."""
    return with_column_evaluated_once(changes, output_col, parse_json_object(text))


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Convert labelled changes to uniform envelopes, replacing missing images with empty maps."""
    empty_image = create_map().cast(ROW_IMAGE)
    return with_image(changes).select(
        "database",
        "tableName",
        coalesce("data", empty_image).alias("data"),
        coalesce(parse_json_object("before_json"), empty_image).alias("before"),
        "type",
        when(col("op") == "r", True).alias("snapshot"),
        "seq",
        "received_at",
    )


def drop_deletes(envelopes: DataFrame) -> DataFrame:
    """Drop delete events: the warehouse retains fact and dimension rows deleted at the source."""
    return envelopes.filter(~col("type").eqNullSafe("delete"))


def with_change_key(changes: DataFrame, key: str = "id") -> DataFrame:
    """Add ``data`` (the after image, or the before image for deletes) and its numeric ``key``.

    The key is null if the image cannot be parsed or has no valid key.
    """
    image_json = when(col("op") == "d", col("before_json")).otherwise(col("after_json"))
    return with_image(changes, text=image_json).withColumn(
        key, parse_digits(col("data")[key])
    )


def get_latest_row_changes(
    changes: DataFrame, schema: StructType, key: str = "id"
) -> DataFrame:
    """Return the latest change per key as a full typed row, with ``deleted`` and ``last_seq``."""
    keyed = with_change_key(changes, key).filter(col(key).isNotNull())
    typed_rows = keyed.select(
        key,
        *cast_fields("data", omit(schema, key)),
        (col("op") == "d").alias("deleted"),
        col("seq").alias("last_seq"),
    )
    return first_per_key(typed_rows, [key], [desc("last_seq")])


def changelog_to_table(
    changes: DataFrame, schema: StructType, key: str = "id"
) -> DataFrame:
    """Apply one table's changelog and return its current typed rows, with ``last_seq``."""
    return (
        get_latest_row_changes(changes, schema, key)
        .filter(~col("deleted"))
        .drop("deleted")
    )
