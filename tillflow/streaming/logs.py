"""Clickstream jobs that archive and split logs, and detect daily unique visitors and bounces."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow import schemas
from tillflow.functions.pages import is_entry
from tillflow.functions.times import (
    from_epoch_ms,
    shop_date,
    shop_day_window,
    shop_midnight,
)
from tillflow.operators import logs
from tillflow.operators.visits import BOUNCE_TIMEOUT
from tillflow.session import cached, concurrently
from tillflow.sources.day_table import DayTable
from tillflow.sources.files import spooled
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.topics import create_topics, read_lines, write_lines, write_topic
from tillflow.streaming.runtime import MicroBatch, Run
from tillflow.streaming.state import (
    detect_buffered_bounces,
    keep_first_per_key,
    buffer_bounce_candidates,
    prune_non_entry_payloads,
)

TOKEN_COUNT_SCHEMA = schemas.struct(token=schemas.TEXT, ct=schemas.LONG)


def archive_logs(
    spark: SparkSession, collected: str, archive: str, raw_log: str, run: Run
) -> StreamingQuery:
    """Archive collected lines by ingestion date and forward them to the raw log topic."""
    create_topics(spark, raw_log)
    archive_table = DayTable(spark, archive)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        concurrently(
            batch_df.sparkSession,
            partial(
                archive_table.append,
                batch_df.withColumn("dt", shop_date("received_at")),
                batch.name,
            ),
            partial(write_lines, batch_df, raw_log, batch.name),
        )

    lines_df = run.in_order(
        read_lines(spark, collected, replace(run.intake, parsers=None))
    )
    return run.start(lines_df.filter(col("line").isNotNull()), write_batch)


def split_logs(
    spark: SparkSession,
    raw_log: str,
    starts: str,
    pages: str,
    displays: str,
    dirty: str,
    run: Run,
) -> StreamingQuery:
    """Parse the raw log, repair the new-visitor flag, and split the log into four topics.

    The state store holds one ``seq`` for each device that has ever been flagged as new.
    """
    create_topics(spark, starts, pages, displays, dirty)
    lines_df = run.in_order(read_lines(spark, raw_log, run.intake))
    flagged_new_df = logs.parse_records_flagged_new(lines_df)
    confirmed_new_df = keep_first_per_key(flagged_new_df, ["mid"], ["seq"]).withColumn(
        "honoured", lit(True)
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Materialize the confirmed new-visitor rows so that Spark knows their size. Within a large
        # batch it would be overestimated, and each topic's records would be shuffled for the join.
        with cached(batch_df), spooled(
            batch_df.filter("honoured").select("seq")
        ) as confirmed_seqs_df:
            classified_df = batch_df.filter(col("honoured").isNull()).drop("honoured")
            records_df = logs.repair_new_flag(
                logs.get_clean_records(classified_df), confirmed_seqs_df
            )
            page_views_df = logs.extract_page_logs(records_df)
            concurrently(
                batch_df.sparkSession,
                partial(
                    write_topic, logs.get_dirty_lines(classified_df), dirty, batch.name
                ),
                partial(
                    write_topic,
                    logs.extract_start_logs(records_df),
                    starts,
                    batch.name,
                    "mid",
                ),
                partial(write_topic, page_views_df, pages, batch.name, "mid"),
                partial(
                    write_topic,
                    logs.extract_display_logs(page_views_df),
                    displays,
                    batch.name,
                    "mid",
                ),
            )

    # Union the confirmations in as extra rows so they share a micro-batch with their log lines.
    combined_df = logs.classify_lines(lines_df).unionByName(
        confirmed_new_df, allowMissingColumns=True
    )
    return run.start(combined_df, write_batch, output_mode="update")


def find_unique_visits(
    spark: SparkSession,
    pages: str,
    visits: str,
    run: Run,
    memory: timedelta = timedelta(hours=24),
) -> StreamingQuery:
    """Emit the first entry page view per device per day, as soon as it arrives.

    Deduplication state is retained for ``memory`` after each day ends. Page views for that day
    that arrive later are dropped.
    """
    entries_df = _read_pages_with_event_time(spark, pages, run).filter(is_entry())
    entries_df = run.expiring(
        entries_df, "event_time", memory, together=shop_midnight("event_time")
    )
    dedup_keys = ["mid", shop_day_window("event_time")]
    first_visits_df = keep_first_per_key(
        entries_df, dedup_keys, schemas.PAGE_VIEW.names
    )
    return run.forward(first_visits_df, visits, key="mid", output_mode="update")


def find_bounces(
    spark: SparkSession,
    pages: str,
    bounces: str,
    run: Run,
    timeout: timedelta = BOUNCE_TIMEOUT,
    lateness: timedelta = timedelta(seconds=1),
    slot: timedelta = timedelta(seconds=10),
) -> StreamingQuery:
    """Emit the entry page views on which a visit ended, with the bounce reason.

    Bounces are emitted per event-time window of length ``slot``. Longer windows need less state
    per page view.
    """
    create_topics(spark, bounces)
    page_views_df = prune_non_entry_payloads(
        _read_pages_with_event_time(spark, pages, run)
    )
    watermarked_df = run.watermarked(page_views_df, "event_time", lateness)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with spooled(batch_df) as candidates_df:
            write_topic(
                detect_buffered_bounces(candidates_df, timeout),
                bounces,
                batch.name,
                "mid",
            )

    return run.start(
        buffer_bounce_candidates(watermarked_df, timeout, slot), write_batch
    )


def count_tokens(
    spark: SparkSession,
    pages: str,
    table: str,
    run: Run,
    item_type: str = "sku_ids",
    separator: str = ",",
) -> StreamingQuery:
    """Maintain running token counts for page items, by default the SKUs on checkout pages."""
    counts_table = KeyedTable(spark, table).ensure(TOKEN_COUNT_SCHEMA, "token")
    page_views_df = run.in_order(
        run.read(spark, pages, schemas.pick(schemas.PAGE_VIEW, "seq", "page"))
    )
    lines_df = (
        page_views_df.filter(col("page.item_type") == item_type)
        .select("page.item")
        .toDF("line")
    )
    return run.start(
        logs.running_token_counts(lines_df, separator),
        lambda batch_df, batch: counts_table.upsert_rows(
            batch_df, batch.number, batch.name
        ),
        output_mode="update",
    )


def _read_pages_with_event_time(spark: SparkSession, pages: str, run: Run) -> DataFrame:
    return run.read(spark, pages, schemas.PAGE_VIEW).withColumn(
        "event_time", from_epoch_ms("ts")
    )
