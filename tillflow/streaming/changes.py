"""Change data capture (CDC) jobs that ingest, route and apply database changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.codes import SHOP_DATABASE
from tillflow.functions.json import cast_fields
from tillflow.operators import routing
from tillflow.operators.changes import (
    UPSERTS,
    StartupMode,
    drop_deletes,
    from_debezium,
    with_change_key,
    get_latest_row_changes,
    normalize_changes,
    read_changes,
    filter_table_changes,
    with_image,
)
from tillflow.operators.history import lookup_as_of
from tillflow.operators.upserts import version_of
from tillflow.session import cached, concurrently
from tillflow.sources.dimension_store import ROW_KEY, DimensionStore
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.topics import (
    create_topics,
    decode_messages,
    is_message_topic,
    read_messages,
    read_topic,
    write_lines,
    write_routed,
    write_topic,
)
from tillflow.streaming.runtime import MicroBatch, Run

# Fields recorded in the routing audit log for each change.
JOURNAL_ENTRY_SCHEMA = schemas.struct(
    schemas.pick(schemas.CHANGE_ENVELOPE, "seq", "tableName", "type", "data"),
    route=schemas.TEXT,
    sink_table=schemas.TEXT,
)

PRICED_LINE_SCHEMA = schemas.struct(
    seq=schemas.LONG,
    detail_id=schemas.LONG,
    sku_id=schemas.LONG,
    order_price=schemas.MONEY,
    sku_name=schemas.TEXT,
    sku_price=schemas.MONEY,
    tm_id=schemas.LONG,
)


def capture_changes(
    spark: SparkSession,
    feed: str,
    envelopes: str,
    run: Run,
    databases: Sequence[str] = (SHOP_DATABASE,),
    tables: Sequence[str] | None = None,
    startup: StartupMode = StartupMode.LATEST,
    unreadable: str | None = None,
) -> StreamingQuery:
    """Normalize CDC events from the given databases and tables into change envelopes.

    Messages that cannot be parsed are written verbatim to the dead-letter topic ``unreadable``,
    which defaults to a directory of that name under the job's checkpoint location.
    """
    unreadable = unreadable or f"{run.checkpoint}/unreadable"
    create_topics(spark, envelopes, unreadable)

    def normalize(cdc_df: DataFrame) -> DataFrame:
        return normalize_changes(read_changes(cdc_df, databases, tables, startup))

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df):
            write_lines(
                batch_df.filter(col("line").isNotNull()), unreadable, batch.name
            )
            write_topic(normalize(batch_df), envelopes, batch.name)

    if is_message_topic(feed):
        return run.start(_read_feed(spark, feed, run), write_batch)
    return run.forward(normalize(_read_feed(spark, feed, run)), envelopes)


def route_change_stream(
    spark: SparkSession,
    changes: str,
    rules: str,
    facts: str,
    store: str,
    unrouted: str,
    rejected: str,
    run: Run,
    journal: str | None = None,
    uncaptured: bool = False,
    rules_by_seq: bool = True,
) -> StreamingQuery:
    """Route each insert and update to the fact topic or dimension table specified by its rule.

    ``changes`` holds envelopes, or the raw CDC feed if ``uncaptured`` is set. The rule changelog
    is reloaded for every batch, and each change uses the rule in effect as of its ``seq``. If their
    ``seq`` values are not comparable, disable ``rules_by_seq`` to use the current rules.

    Fact topics are written under ``facts``. Changes without a valid rule go to ``unrouted``, and
    dimension changes without a key go to ``rejected``. ``journal`` is an optional audit log of
    every routing decision.
    """
    create_topics(spark, unrouted, rejected, *([journal] if journal else []))
    if uncaptured:
        envelopes_df = normalize_changes(read_changes(_read_feed(spark, changes, run)))
    else:
        envelopes_df = _read_envelopes(spark, changes, run)
    dim_store = DimensionStore(spark, store).create()

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        def publish(df: DataFrame, schema: StructType, address: str) -> None:
            write_topic(df.select(*schema.names), address, batch.name)

        rule_changes_df = read_topic(batch_df.sparkSession, rules, schemas.RULE_CHANGE)
        if rules_by_seq:
            with_rules_df = routing.route_changes_as_of(batch_df, rule_changes_df)
        else:
            with_rules_df = routing.route_changes(
                batch_df, routing.get_current_rules(rule_changes_df)
            )
        with cached(routing.prune_columns(with_rules_df)) as routed_df:
            dim_store.ensure_tables(rule_changes_df, follow_edits=True)
            fact_df, dim_df, unrouted_df = routing.split_routes(routed_df)
            has_key = col(ROW_KEY).isNotNull()
            concurrently(
                batch_df.sparkSession,
                partial(dim_store.upsert, dim_df.filter(has_key), batch.name),
                partial(
                    publish, dim_df.filter(~has_key), JOURNAL_ENTRY_SCHEMA, rejected
                ),
                partial(publish, unrouted_df, schemas.CHANGE_ENVELOPE, unrouted),
                *(
                    [partial(publish, routed_df, JOURNAL_ENTRY_SCHEMA, journal)]
                    if journal
                    else []
                ),
            )
            # Write facts last so that consumers can find the dimension rows from the same batch.
            write_routed(routing.to_fact_messages(fact_df), facts, batch.name)

    return run.start(drop_deletes(envelopes_df), write_batch)


def mirror_table(
    spark: SparkSession,
    feed: str,
    table: str,
    run: Run,
    source_table: str,
    schema: StructType,
    key: str = "id",
    view: str | None = None,
) -> StreamingQuery:
    """Maintain a typed replica of a source table by applying its inserts, updates and deletes.

    ``view`` optionally names a SQL view of the replica, which is refreshed after every batch.
    """
    mirror_schema = schemas.struct(
        schema, deleted=schemas.BOOLEAN, last_seq=schemas.LONG
    )
    mirror = KeyedTable(spark, table).ensure(mirror_schema, key)

    def refresh_view() -> None:
        if view:
            read_mirror(spark, table).createOrReplaceTempView(view)

    def write_batch(changes: DataFrame, batch: MicroBatch) -> None:
        mirror.upsert_rows(
            get_latest_row_changes(changes, schema, key), col("last_seq"), batch.name
        )
        refresh_view()

    refresh_view()
    cdc_df = _read_feed(spark, feed, run)
    return run.start(filter_table_changes(cdc_df, source_table), write_batch)


def read_mirror(spark: SparkSession, table: str) -> DataFrame:
    """Read a table maintained by ``mirror_table``, excluding soft-deleted rows."""
    return KeyedTable(spark, table).read().filter(~col("deleted")).drop("deleted")


def sync_dimension(
    spark: SparkSession,
    feed: str,
    table: str,
    rejected: str,
    run: Run,
    source_table: str,
) -> StreamingQuery:
    """Upsert one source table's inserts and updates into an existing typed dimension table."""
    create_topics(spark, rejected)
    dim_table = KeyedTable(spark, table)
    changes_df = filter_table_changes(
        _read_feed(spark, feed, run), source_table, UPSERTS
    )
    return run.start(
        changes_df,
        lambda batch_df, batch: merge_changes(
            batch_df, dim_table, rejected, batch.name
        ),
    )


def merge_changes(
    changes: DataFrame, table: KeyedTable, rejected: str, batch: str | None = None
) -> None:
    """Upsert a batch of one table's changes, writing those without a valid key to ``rejected``."""
    key = table.definition().key
    with cached(with_change_key(changes, key)) as keyed_df:
        null_key_df = keyed_df.filter(col(key).isNull()).select(
            *schemas.CAPTURED_CHANGE.names
        )
        concurrently(
            changes.sparkSession,
            partial(table.upsert_images, keyed_df.filter(col(key).isNotNull()), batch),
            partial(write_topic, null_key_df, rejected, batch),
        )


def price_order_lines(
    spark: SparkSession, feed: str, skus: str, priced_lines: str, run: Run
) -> StreamingQuery:
    """Enrich each new order line with its SKU's name, price and brand as of the line's ``seq``.

    The job updates the keyed table ``skus`` from the same feed. That table holds only the latest
    values, so the job fails if a line arrives after a later change to its SKU has been stored.
    """
    create_topics(spark, priced_lines)
    cdc_df = _read_feed(spark, feed, run)
    is_order_line = col("tableName") == "order_detail"
    changes_df = read_changes(cdc_df, tables=["order_detail", "sku_info"]).filter(
        (col("type") == "insert") | (~is_order_line & (col("type") == "update"))
    )
    row_images_df = (
        with_image(changes_df)
        .filter(col("data").isNotNull())
        .select("tableName", "seq", "data")
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        sku_table = KeyedTable(batch_df.sparkSession, skus)
        row_id, sku_id, price = cast_fields(
            "data", schemas.pick(schemas.ORDER_DETAIL, "id", "sku_id", "order_price")
        )
        with cached(batch_df):
            lines_df = batch_df.filter(is_order_line).select(
                "seq", row_id.alias("detail_id"), sku_id, price
            )
            sku_changes_df = (
                batch_df.filter(~is_order_line)
                .select(row_id, "seq", "data")
                .dropna(subset="id")
            )
            stored_skus_df = sku_table.read_versions(
                lines_df.select("sku_id"), without_batch=batch.name
            )
            sku_versions_df = stored_skus_df.select(
                col("id").alias("sku_id"), version_of("id").alias("changed")
            )
            if (
                late_line := lines_df.join(sku_versions_df, "sku_id")
                .filter("changed > seq")
                .first()
            ):
                raise ValueError(
                    f"the feed went back from seq {late_line.changed} to {late_line.seq}"
                )
            snapshot_df = stored_skus_df.select(*sku_table.definition().schema.names)
            output_columns = {
                "sku_name": "sku_name",
                "sku_price": "price",
                "tm_id": "tm_id",
            }
            priced_df = lookup_as_of(
                lines_df, "sku_id", snapshot_df, sku_changes_df, output_columns
            )
            write_topic(priced_df, priced_lines, batch.name)
            sku_table.upsert_images(sku_changes_df, batch.name)

    return run.start(row_images_df, write_batch)


def _read_feed(spark: SparkSession, feed: str, run: Run) -> DataFrame:
    """Read the CDC feed from a topic of Debezium messages or a stored table of captured changes."""
    if is_message_topic(feed):
        return from_debezium(run.in_order(read_messages(spark, feed, run.intake)))
    return run.intake.dealt_out(
        run.in_order(run.read(spark, feed, schemas.CAPTURED_CHANGE))
    )


def _read_envelopes(spark: SparkSession, topic: str, run: Run) -> DataFrame:
    """Read change envelopes, ordering messages before decoding because maps are slow to copy."""
    if not is_message_topic(topic):
        return run.in_order(run.read(spark, topic, schemas.CHANGE_ENVELOPE))
    messages_df = run.in_order(read_messages(spark, topic, run.intake))
    return decode_messages(messages_df, schemas.CHANGE_ENVELOPE, trusted=True)
