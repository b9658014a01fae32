"""Parse raw clickstream log lines into typed launches, page views and impressions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillflow import schemas
from tillflow.functions.columns import with_column_evaluated_once
from tillflow.functions.json import cast_from_strings, parse_json_object, cast_fields
from tillflow.functions.numbers import parse_digits

# Minimal schema needed to determine whether a line is valid, is a launch, and is flagged as new.
CLAIM_FIELDS = schemas.struct(
    common=schemas.struct(mid=schemas.TEXT, is_new=schemas.TEXT),
    start=schemas.pick(schemas.LAUNCH, "entry"),
    ts=schemas.TEXT,
)


def classify_lines(
    lines: DataFrame, schema: StructType = schemas.CLIENT_RECORD
) -> DataFrame:
    """Parse each line once. Invalid lines get a ``reason`` and keep their raw text.

    The reason is the first match of ``blank``, ``not_object``, ``no_mid`` and ``no_ts``.
    Other parse errors only set the affected field to null.
    """
    line, record = col("line"), col("record")
    ts = parse_digits(record["ts"], most=13)
    reason = (
        when(record.isNull() & (line.isNull() | line.rlike(r"\A[ \t\r\n]*\z")), "blank")
        .when(record.isNull(), "not_object")
        .when(record["common"]["mid"].isNull(), "no_mid")
        .when(ts.isNull(), "no_ts")
    )
    typed_cols = cast_fields(record, schemas.omit(schema, "common", "displays", "ts"))
    if "displays" in schema.names:
        # The cast renames the client field ``order`` to its warehouse name.
        displays = cast_from_strings(record["displays"], schema["displays"].dataType)
        typed_cols.append(displays.cast(schemas.DISPLAYS).alias("displays"))
    return with_column_evaluated_once(
        lines, "record", parse_json_object(line, schema)
    ).select(
        "seq",
        record["common"]["mid"].alias("mid"),
        record["common"].dropFields("mid").alias("common"),
        *typed_cols,
        ts.alias("ts"),
        "received_at",
        reason.alias("reason"),
        when(reason.isNotNull(), line).alias("line"),
    )


def get_clean_records(classified: DataFrame) -> DataFrame:
    """Return the valid, typed records from classified lines."""
    return classified.filter(col("reason").isNull()).drop("reason", "line")


def get_dirty_lines(classified: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text and rejection reason."""
    dirty = classified.filter(col("reason").isNotNull())
    return dirty.select("seq", "line", "reason", "received_at")


def parse_logs(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into clean records and dirty lines; each line is in exactly one output."""
    classified = classify_lines(lines)
    return get_clean_records(classified), get_dirty_lines(classified)


def is_flagged_new() -> Column:
    """Return a predicate for records that have the new-visitor flag set."""
    return col("common.is_new") == "1"


def parse_records_flagged_new(lines: DataFrame) -> DataFrame:
    """Return clean records flagged as new, prefiltering on raw text to avoid parsing every line."""
    line = col("line")
    candidates = lines.filter(
        line.contains(r"\u00") | line.rlike(r'"is_new"\s*:\s*"?1')
    )
    return get_clean_records(classify_lines(candidates, CLAIM_FIELDS)).filter(
        is_flagged_new()
    )


def get_first_new_claims(records: DataFrame) -> DataFrame:
    """Return the ``seq`` of each device's first record flagged as new."""
    return (
        records.filter(is_flagged_new())
        .groupBy("mid")
        .agg(F.min("seq").alias("seq"))
        .select("seq")
    )


def with_repaired_flag(
    records: DataFrame, first_new_seqs: DataFrame, output_col: str
) -> DataFrame:
    """Add the corrected new-visitor flag as ``output_col``.

    A set flag is reset to "0" unless the record's ``seq`` is in ``first_new_seqs``. Joining on
    ``seq`` rather than the device ID avoids skew from devices with many records.
    """
    joined = records.join(
        first_new_seqs.select("seq", lit(True).alias("_honoured")), "seq", "left"
    )
    should_reset = is_flagged_new() & col("_honoured").isNull()
    flag = when(should_reset, "0").otherwise(col("common.is_new"))
    return joined.withColumn(output_col, flag).drop("_honoured")


def repair_new_flag(
    records: DataFrame, first_new_seqs: DataFrame | None = None
) -> DataFrame:
    """Keep only each device's first new-visitor flag, as clients set it again on every reinstall.

    Streaming callers pass the first occurrences tracked in their state as ``first_new_seqs``.
    """
    first_new_seqs = (
        get_first_new_claims(records) if first_new_seqs is None else first_new_seqs
    )
    repaired = with_repaired_flag(records, first_new_seqs, "_flag")
    common = col("common").withField("is_new", col("_flag"))
    return repaired.withColumn("common", common).drop("_flag")


def compare_flag_repairs(records: DataFrame) -> DataFrame:
    """Compare the flag as reported, repaired over all records, and repaired over page views only.

    A device's first flagged record is usually a launch, so only the page-view repair keeps new
    visitors' page views flagged.
    """
    is_launch = col("start").isNotNull()
    repaired_all = with_repaired_flag(
        records, get_first_new_claims(records), "repaired"
    )
    repaired_both = with_repaired_flag(
        repaired_all, get_first_new_claims(extract_page_logs(records)), "repaired_pages"
    )
    return repaired_both.select(
        "seq",
        "mid",
        is_launch.alias("is_launch"),
        col("common.is_new").alias("claimed"),
        "repaired",
        when(~is_launch, col("repaired_pages")).alias("repaired_pages"),
    )


def extract_start_logs(records: DataFrame) -> DataFrame:
    """Return app launch records with their device and timestamp."""
    launches = records.filter(col("start").isNotNull())
    return launches.select("seq", "mid", "common", "start", "err", "ts", "received_at")


def extract_page_logs(records: DataFrame) -> DataFrame:
    """Return all non-launch records, keeping every column except ``start``."""
    return records.filter(col("start").isNull()).drop("start")


def extract_display_logs(pages: DataFrame) -> DataFrame:
    """Return one row per impression, with its page and 1-based position ``pos`` on that page."""
    page_cols = ["mid", "common", "ts", "received_at"]
    exploded_displays = posexplode("displays").alias("at", "shown")
    impressions = pages.select("seq", *page_cols, "page.page_id", exploded_displays)
    return impressions.select(
        "seq", (col("at") + 1).alias("pos"), *page_cols, "page_id", "shown.*"
    )


def flatten_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten launches and page views into scalar columns, followed by ``passthrough_cols``."""
    common_fields = ["uid", "ar", "ba", "ch", "md", "os", "vc", "is_new"]
    page_fields = [
        "page_id",
        "last_page_id",
        "item",
        "item_type",
        "source_type",
        "during_time",
    ]
    return records.select(
        "seq",
        "ts",
        col("start").isNotNull().alias("is_launch"),
        "mid",
        *(f"common.{name}" for name in common_fields),
        "start.*",
        *(f"page.{name}" for name in page_fields),
        zeroifnull(array_size("displays")).alias("display_ct"),
        zeroifnull(array_size("actions")).alias("action_ct"),
        *passthrough_cols,
    )


def running_token_counts(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Count occurrences of each token in the ``line`` column. On a stream, counts are cumulative.

    Empty tokens are counted unless they are trailing; an empty line counts as one empty token.
    """
    line = col("line")
    sep_pattern = re.escape(separator)
    trimmed = regexp_replace(line, rf"(?<!{sep_pattern})(?:{sep_pattern})++\z", "")
    tokens = when((line == "") | (trimmed != ""), split(trimmed, sep_pattern))
    exploded = lines.select(explode(tokens).alias("token"))
    return exploded.groupBy("token").agg(count("*").alias("ct"))
