"""Filter web captures against the blocklist and allowlist rules in effect at fetch time.

Domains change owners and lists get corrected, so the current list would misclassify older crawls.
Timestamped entries are converted to validity intervals, which are point-in-time joined to captures.
Only DataFrame expressions and equi-joins are used, so no list needs to fit in memory.

An entry has a ``list_name``, a ``pattern``, an ``action`` and the timestamps ``effective_at`` and
``expires_at``. A pattern is a domain with an optional path, and also matches subdomains and
subpaths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    floor,
    greatest,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    rtrim,
    sequence,
    size,
    split,
    struct,
    timestamp_micros,
    transform,
    trim,
    try_url_decode,
    unix_micros,
    when,
    zeroifnull,
)

from tillflow.functions.columns import with_column_evaluated_once
from tillflow.llm import cluster, frames
from tillflow.session import apply_planner_defaults

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"
_ACTION_PRECEDENCE = [REMOVE, ALLOW, BLOCK]

# An optional scheme and user, the host, an optional port, and the path before query and fragment.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#\s]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^/?#:@\[\]\s]++)(?::[0-9]*+)?+(?:(/[^?#]*+)|(?=[?#]|\s*+\z))"
)
_MAX_HOST_LENGTH = 253
_RULE_KEY = ("list_name", "domain", "path")
_NO_EXPIRY = 2**58


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to half-open validity intervals ``[valid_from, valid_to)``.

    A block or allow entry is valid until it expires or is superseded by the list's next entry for
    the same pattern; ``valid_to`` is null if neither happens. Timestamp ties are broken by action
    (block, then allow, then remove) and then by latest expiry. Entries without a valid pattern,
    action or ``effective_at`` are dropped. A null list name is treated as its own list.
    """
    precedence = array_position(lit(_ACTION_PRECEDENCE), lower(trim("action")))
    parsed = entries.select(
        "list_name",
        col("pattern").alias("url"),
        precedence.alias("strength"),
        unix_micros("effective_at").alias("start"),
        coalesce(unix_micros("expires_at"), lit(_NO_EXPIRY)).alias("expiry"),
    )
    parsed = _parse_urls(
        parsed.filter((col("strength") > 0) & col("start").isNotNull())
    )
    changes = parsed.groupBy(
        "list_name", col("host").alias("domain"), col("segments").alias("path"), "start"
    ).agg(F.max(struct("strength", "expiry")).alias("entry"))
    end = least("next_start", "entry.expiry")
    action = element_at(lit(_ACTION_PRECEDENCE), col("entry.strength").cast("int"))
    intervals = _with_next_start(changes).filter(
        (action != REMOVE) & (col("start") < end)
    )
    return intervals.select(
        *_RULE_KEY,
        action.alias("action"),
        timestamp_micros("start").alias("valid_from"),
        timestamp_micros(nullif(end, lit(_NO_EXPIRY))).alias("valid_to"),
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate ``captures`` (``url``, ``fetched_at``) using the list ``entries`` as of fetch time.

    ``verdict`` is ``block`` or ``allow`` according to the most specific active rule: longest
    domain, then longest path, with block winning ties. ``list_name`` and ``pattern`` identify that
    rule, and ``n_rules`` counts all matching rules. Otherwise the verdict is ``unlisted`` (no
    match), ``invalid`` (null URL or no host) or ``undated`` (null fetch time). ``kept`` is true for
    allowed and unlisted captures. Duplicate captures are preserved.

    Matching ignores the scheme, user, port, query and host case. Paths are percent-decoded and
    have their dot segments resolved.
    """
    apply_planner_defaults(captures.sparkSession)
    intervals = cluster.checkpoint_table(
        _bin_intervals(build_validity_intervals(entries)), "url-rules"
    )
    fetch_key = struct("url", unix_micros("fetched_at").alias("time"))
    fetches = (
        captures.select(fetch_key.alias("fetch"))
        .distinct()
        .select("fetch", "fetch.url")
    )
    pattern = concat_ws("/", "domain", "path").alias("pattern")
    rule = struct(
        length("domain").alias("letters"),
        size("path").alias("depth"),
        "action",
        "list_name",
        pattern,
    )
    matches = _join_rules_as_of(_parse_urls(fetches), intervals).groupBy("fetch")
    matches = matches.agg(
        struct(F.max(rule).alias("rule"), F.count("*").alias("rules")).alias("found")
    )
    matches = cluster.checkpoint_table(matches, "url-findings")

    key_col = frames.unique_column_name(captures, "_fetch")
    match_col = frames.unique_column_name(captures, "_found")
    joined = captures.withColumn(key_col, fetch_key).join(
        matches.toDF(key_col, match_col), key_col, "left"
    )
    verdict = (
        when(_extract_host(col("url")).isNull(), "invalid")
        .when(col("fetched_at").isNull(), "undated")
        .otherwise(coalesce(col(match_col).rule.action, lit("unlisted")))
    )
    output_columns = {
        "verdict": verdict,
        "kept": verdict.isin(ALLOW, "unlisted"),
        "list_name": col(match_col).rule.list_name,
        "pattern": col(match_col).rule.pattern,
        "n_rules": zeroifnull(col(match_col).rules),
    }
    return joined.withColumns(output_columns).drop(key_col, match_col)


def _extract_host(url: Column) -> Column:
    host = btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))
    return when(length(host).between(1, _MAX_HOST_LENGTH), host)


def _parse_urls(df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host`` and normalized path ``segments``; drop rows without a host."""

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    path = rtrim(regexp_extract("url", _URL_PATTERN, 2))
    decoded = coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    segments = F.filter(split(decoded, "/"), lambda segment: ~segment.isin("", "."))
    df = with_column_evaluated_once(df, "host", _extract_host(col("url"))).dropna(
        subset="host"
    )
    df = with_column_evaluated_once(df, "segments", segments)
    resolved = aggregate("segments", array().cast("array<string>"), resolve_segment)
    has_parent_ref = array_contains("segments", "..")
    return df.withColumn(
        "segments", when(has_parent_ref, resolved).otherwise(col("segments"))
    )


def _with_next_start(changes: DataFrame) -> DataFrame:
    """Add ``next_start`` per rule, partitioning by day to avoid one large sort of its history."""
    changes = changes.withColumn("day", floor(col("start") / 86_400e6))
    days = changes.groupBy(struct(*_RULE_KEY).alias("rule"), "day").agg(
        F.min("start").alias("first")
    )
    next_day_start = (
        lead("first").over(Window.partitionBy("rule").orderBy("day")).alias("next_day")
    )
    same_day_start = lead("start").over(
        Window.partitionBy("rule", "day").orderBy("start")
    )
    changes = changes.withColumn("rule", struct(*_RULE_KEY))
    changes = changes.join(days.select("rule", "day", next_day_start), ["rule", "day"])
    return changes.withColumn("next_start", coalesce(same_day_start, "next_day"))


def _bin_intervals(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the one or two time bins it overlaps at its own ``scale``.

    The bin width is ``2 ** scale`` microseconds, the smallest power of 16 that covers the duration.
    A rule's intervals do not overlap, so at most 17 share a bin regardless of history length.
    """
    start = unix_micros("valid_from")
    end = coalesce(unix_micros("valid_to"), lit(_NO_EXPIRY))
    scale = 4 * length(F.hex(end - start - 1))
    scaled = intervals.select(
        *_RULE_KEY,
        "action",
        start.alias("start"),
        end.alias("end"),
        scale.alias("scale"),
    )
    return scaled.withColumn(
        "bin", explode(sequence(_time_bin(col("start")), _time_bin(col("end") - 1)))
    )


def _time_bin(epoch_micros: Column) -> Column:
    return call_function("shiftright", epoch_micros, col("scale"))


def _join_rules_as_of(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to every rule that matches its URL and is valid at fetch time.

    The first join finds the path depths and time scales at which a domain has rules, so only those
    are probed. In both joins, skew from hot domains is on the fetch side, which Spark can split.
    """
    num_labels = size(split("host", r"\."))
    min_labels = when(col("host").rlike(r"^[0-9.]+$|^\["), num_labels).otherwise(1)
    domains = transform(
        sequence(min_labels, num_labels),
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    layouts = intervals.select(
        "domain", size("path").alias("depth"), "scale"
    ).distinct()
    probes = fetches.select("fetch", "segments", explode(domains).alias("domain"))
    probes = probes.join(layouts, "domain").filter(col("depth") <= size("segments"))
    fetch_time = col("fetch.time")
    path = F.slice("segments", 1, col("depth"))
    probes = probes.select(
        "fetch",
        "domain",
        path.alias("path"),
        "scale",
        _time_bin(fetch_time).alias("bin"),
    )
    candidates = probes.join(intervals, ["domain", "path", "scale", "bin"])
    return candidates.filter((col("start") <= fetch_time) & (fetch_time < col("end")))
