"""Daily unique visitors, bounce detection and sessionization of page views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    when,
)

from tillflow.functions.columns import get_delivery_metadata_columns
from tillflow.functions.numbers import coalesce_zero, percent, total
from tillflow.functions.pages import has_event_time, is_entry, page_day
from tillflow.functions.times import from_epoch_ms
from tillflow.operators.ranking import first_per_key
from tillflow.operators.sequences import Sequences

BOUNCE_TIMEOUT = timedelta(seconds=10)

VISITOR_KEYS = ("vc", "ch", "ar", "is_new")
VISITOR_MEASURES = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")

# Some clients send the same timestamp for a whole visit, so arrival order breaks ties.
PAGE_ORDER = ("ts", "seq")


def select_page_fields(pages: DataFrame, *fields: str) -> DataFrame:
    """Select only the fields needed for sessionization plus ``fields``, such as ``common.ch``.

    Spark does not prune nested struct fields across a window, so without this every field would
    be scanned and shuffled.
    """
    required_fields = dict.fromkeys(["seq", "mid", "ts", "page.last_page_id", *fields])
    columns = []
    for name in dict.fromkeys(field.partition(".")[0] for field in required_fields):
        nested_fields = [
            field for field in required_fields if field.startswith(f"{name}.")
        ]
        columns.append(
            struct(*nested_fields).alias(name) if nested_fields else col(name)
        )
    return pages.select(*columns)


def with_next_page(
    pages: DataFrame, *fields: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``next`` struct with ``fields`` of the device's next page, or null if there is none.

    Pages without an event time are dropped.
    """
    valid_pages = pages.filter(has_event_time())
    return Sequences(valid_pages, ["mid", *within], PAGE_ORDER).with_next(
        valid_pages, next=struct(*fields)
    )


def unique_visits(pages: DataFrame) -> DataFrame:
    """Deduplicate entry pages by device and day ``dt``, keeping the first to arrive."""
    entries = pages.filter(has_event_time() & is_entry()).withColumn("dt", page_day())
    return first_per_key(entries, ["mid", "dt"], ["seq"])


def classify_bounces(
    pages: DataFrame, timeout: timedelta = BOUNCE_TIMEOUT, within: Sequence[str] = ()
) -> DataFrame:
    """Return entry pages with a bounce ``reason``, which is null if the visit continued.

    The reason is ``timeout`` if no page followed in less than ``timeout``, and ``next_entry`` if
    one did but started a new visit.
    """
    pages_with_next = with_next_page(
        pages, col("ts"), is_entry().alias("is_entry"), within=within
    )
    gap_ms = col("next.ts") - col("ts")
    timed_out = gap_ms.isNull() | (gap_ms >= timeout // timedelta(milliseconds=1))
    reason = when(timed_out, "timeout").when(col("next.is_entry"), "next_entry")
    return pages_with_next.filter(is_entry()).withColumn("reason", reason).drop("next")


def find_bounces(
    pages: DataFrame, timeout: timedelta = BOUNCE_TIMEOUT, within: Sequence[str] = ()
) -> DataFrame:
    """Return the entry pages of bounced visits, with their ``reason``."""
    return classify_bounces(pages, timeout, within).filter(col("reason").isNotNull())


def visitor_measures(
    pages: DataFrame, visits: DataFrame, bounces: DataFrame
) -> list[DataFrame]:
    """Convert page views, daily visits and bounces to three DataFrames with the same measures.

    They are returned separately so a stream can give each its own watermark before the union.
    """
    page_measures = {
        "pv_ct": 1,
        "sv_ct": is_entry(),
        "dur_sum": coalesce_zero("page.during_time"),
    }
    return [
        df.filter(has_event_time()).select(
            from_epoch_ms("ts").alias("event_time"),
            *(f"common.{key}" for key in VISITOR_KEYS),
            *(
                lit(measures.get(name, 0)).cast("bigint").alias(name)
                for name in VISITOR_MEASURES
            ),
            *get_delivery_metadata_columns(df),
        )
        for df, measures in [
            (pages, page_measures),
            (visits, {"uv_ct": 1}),
            (bounces, {"uj_ct": 1}),
        ]
    ]


def sessionize_pages(pages: DataFrame) -> DataFrame:
    """Aggregate page views into one row per visit.

    A visit starts at an entry page, or a device's first page, and ends before the next entry page.
    """
    valid_pages = select_page_fields(
        pages, "page.page_id", "page.during_time", "common.ch"
    ).filter(has_event_time())
    entry_seq = when(is_entry(), col("seq"))
    pages_with_entry = Sequences(valid_pages, ["mid"], PAGE_ORDER).with_previous(
        valid_pages, entered_at=entry_seq
    )
    page_struct = struct(
        *PAGE_ORDER, "page.page_id", "common.ch", is_entry().alias("is_entry")
    )
    visits = pages_with_entry.groupBy("mid", coalesce(entry_seq, "entered_at")).agg(
        F.min(page_struct).alias("first"),
        F.max(struct(*PAGE_ORDER, "page.page_id")).alias("last"),
        count("*").alias("page_ct"),
        total("page.during_time").alias("dur_sum"),
    )
    return visits.select(
        col("first.seq").alias("first_seq"),
        "mid",
        col("first.ts").alias("start_ts"),
        col("last.ts").alias("end_ts"),
        col("first.page_id").alias("landing_page_id"),
        col("last.page_id").alias("exit_page_id"),
        "first.ch",
        col("first.is_entry").alias("has_entry"),
        "page_ct",
        "dur_sum",
    )


def landing_page_bounces(
    pages: DataFrame, timeout: timedelta = BOUNCE_TIMEOUT
) -> DataFrame:
    """Compute visits, bounces by reason and bounce rate for each landing page and channel."""
    counts = (
        classify_bounces(
            select_page_fields(pages, "page.page_id", "common.ch"), timeout
        )
        .groupBy("page.page_id", "common.ch")
        .agg(
            count("*").alias("sv_ct"),
            count_if(col("reason") == "timeout").alias("timeout_ct"),
            count_if(col("reason") == "next_entry").alias("next_entry_ct"),
        )
    )
    bounce_count = col("timeout_ct") + col("next_entry_ct")
    return counts.withColumn("bounce_rate", percent(bounce_count, "sv_ct"))


def device_retention(pages: DataFrame) -> DataFrame:
    """Compute day-N retention for each cohort of devices first seen on the same day."""
    # In both windows, each partition has at most one row per calendar day.
    active_days = (
        pages.filter(has_event_time() & is_entry())
        .select("mid", page_day().alias("dt"))
        .distinct()
    )
    cohort_counts = (
        active_days.withColumn("cohort_dt", F.min("dt").over(Window.partitionBy("mid")))
        .groupBy("cohort_dt", datediff("dt", "cohort_dt").alias("day_offset"))
        .agg(count("*").alias("device_ct"))
        .withColumn(
            "cohort_ct", F.max("device_ct").over(Window.partitionBy("cohort_dt"))
        )
    )
    retention_pct = percent("device_ct", "cohort_ct").alias("retention_pct")
    return cohort_counts.select(
        "cohort_dt", "day_offset", "cohort_ct", "device_ct", retention_pct
    )
