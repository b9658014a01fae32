"""Order-dependent streaming logic, implemented with aggregations.

A per-key state function would send all rows of a high-volume device to one Python worker. An
aggregation stays in the JVM and combines rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, min_by, struct, when

from tillflow.functions.columns import ColumnOrName
from tillflow.functions.pages import is_entry
from tillflow.functions.times import format_duration, interval
from tillflow.operators.visits import find_bounces


def keep_first_per_key(
    df: DataFrame, keys: Sequence[ColumnOrName], columns: Sequence[str]
) -> DataFrame:
    """Emit ``columns`` of each key's lowest-``seq`` row once, in the first batch with that key.

    Requires update output mode. State is retained indefinitely unless one of ``keys`` is a
    watermarked window.
    """
    # The current timestamp is fixed per micro-batch, and is the same when the batch is retried.
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    first_per_key_df = timestamped_df.groupBy(*keys).agg(
        min_by(struct(*columns), "seq").alias("first"),
        (F.min("_batch_time") == F.max("_batch_time")).alias("in_one_batch"),
    )
    return first_per_key_df.filter("in_one_batch").select("first.*")


def prune_non_entry_payloads(pages: DataFrame) -> DataFrame:
    """Null out large columns of non-entry pages, which only serve to classify the previous page."""
    payload_cols = ("common", "displays", "actions", "err")
    return pages.withColumns(
        {name: when(is_entry(), col(name)) for name in payload_cols}
    )


def buffer_bounce_candidates(
    pages: DataFrame, timeout: timedelta, slide: timedelta
) -> DataFrame:
    """Buffer watermarked pages in state until all bounces in their ``slide`` interval are known.

    Each interval is emitted in one batch, together with the pages in the following ``timeout``.
    State is keyed by page rather than by device, and only the interval's own entry pages keep their
    full record, in the ``whole`` column.
    """
    columns = [name for name in pages.columns if name != "event_time"]
    window = F.window(
        "event_time", format_duration(slide + timeout), format_duration(slide)
    )
    is_candidate = is_entry() & (
        col("event_time") < col("window.start") + interval(slide)
    )
    grouped_pages = pages.withColumn("window", window).groupBy(
        "window",
        "seq",
        "mid",
        "ts",
        struct("page.last_page_id").alias("page"),
        when(is_candidate, struct(*columns)).alias("whole"),
    )
    return grouped_pages.count()


def detect_buffered_bounces(batch_df: DataFrame, timeout: timedelta) -> DataFrame:
    """Return full bounced pages and their ``reason`` from a ``buffer_bounce_candidates`` batch."""
    bounces_df = find_bounces(batch_df, timeout, within=["window"])
    return bounces_df.filter(col("whole").isNotNull()).select("whole.*", "reason")
