"""Remove boilerplate lines that appear across many different sites.

Raw line frequency is a weak signal, since a single site can repeat its own text any number of times.
Boilerplate such as cookie notices and share buttons is identified by its distinct site count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tillflow.functions.columns import (
    ColumnOrName,
    as_column,
    with_column_evaluated_once,
)
from tillflow.llm import cluster, frames
from tillflow.llm.cluster import Materializer
from tillflow.session import apply_planner_defaults

MIN_SITES = 10

_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: ColumnOrName = "source",
    precision: int = 11,
    spare_originals: bool = False,
) -> DataFrame:
    """Remove lines of ``text`` that occur in at least ``min_sites`` distinct ``site`` values.

    Adds ``n_lines`` (counted before removal) and ``n_removed_lines``. Lines are split on line feeds,
    trimmed and compared by 64-bit hash. Blank lines and line order are preserved. Null text stays
    null and has zero lines; other text may become empty. Documents with a null site are cleaned
    but do not contribute to site counts. Duplicate rows are each cleaned.

    Distinct sites per line are estimated with a HyperLogLog sketch of at most ``2 ** precision``
    registers, then counted exactly if the estimate is within six standard errors of ``min_sites``.

    An article copied by many sites would be removed from the corpus entirely. With
    ``spare_originals``, a document retains the boilerplate lines that occur in it first, provided
    they make up more than half of its bytes. Documents are ordered by ascending ``doc_id``, nulls
    first, with ties broken by a hash of the text.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    apply_planner_defaults(docs.sparkSession)
    with cluster.scratch_tables(docs.sparkSession) as materialize:
        occurrences = materialize(_explode_lines(docs, as_column(site)))
        boilerplate = _find_boilerplate_hashes(
            occurrences, min_sites, precision, materialize
        )
        matches = occurrences.join(boilerplate, "line", "left_semi")
        if spare_originals:
            removals_by_doc = _exclude_original_occurrences(
                materialize(matches.drop("site")), materialize
            )
        else:
            removals_by_doc = matches.groupBy("key").agg(
                collect_set("number").alias("numbers")
            )
        removals = cluster.checkpoint_table(removals_by_doc, "lines")

    removals_col = frames.unique_column_name(docs, "_numbers")
    lines_col = frames.unique_column_name(docs, "_lines")
    docs = with_column_evaluated_once(
        frames.join_by_row_key(docs, removals, removals_col), lines_col, _lines()
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), removals_col)
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get(lines_col, index)), "\n"
    )
    output_columns = {
        "text": when(col(removals_col).isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": when(col("text") != "", size(lines_col)).otherwise(0),
        "n_removed_lines": coalesce(array_size(removals_col), lit(0)),
    }
    return docs.withColumns(output_columns).drop(removals_col, lines_col)


def _lines() -> Column:
    return split("text", "\n")


def _explode_lines(docs: DataFrame, site: Column) -> DataFrame:
    """Return one narrow row per non-blank line: document key, site, line number, hash and size."""
    site_hash = when(site.isNotNull(), xxhash64(site)).alias("site")
    text_bytes = octet_length("text").alias("text_bytes")
    keyed_docs = docs.select(
        frames.row_key().alias("key"), site_hash, text_bytes, "text"
    )
    numbered_lines = posexplode(_lines()).alias("number", "line")
    trimmed = btrim("line", lit(" \t\r"))
    lines = keyed_docs.select("key", "site", "text_bytes", numbered_lines).filter(
        trimmed != ""
    )
    return lines.withColumns(
        {"line": xxhash64(trimmed), "line_bytes": octet_length("line")}
    )


def _find_boilerplate_hashes(
    occurrences: DataFrame, min_sites: int, precision: int, materialize: Materializer
) -> DataFrame:
    """Return the hashes of lines that appear on at least ``min_sites`` distinct sites."""
    margin = math.ceil(min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**precision))
    line_sites = occurrences.filter(col("site").isNotNull()).select("line", "site")
    estimate = hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("sites")
    candidates = materialize(
        line_sites.groupBy("line")
        .agg(estimate)
        .filter(col("sites") >= min_sites - margin)
    )
    is_above_margin = col("sites") > min_sites + margin
    borderline = line_sites.join(
        cluster.broadcast_if_small(candidates.filter(~is_above_margin)),
        "line",
        "left_semi",
    )
    exact_counts = borderline.groupBy("line").agg(count_distinct("site").alias("sites"))
    return (
        candidates.filter(is_above_margin)
        .union(exact_counts.filter(col("sites") >= min_sites))
        .select("line")
    )


def _exclude_original_occurrences(
    matches: DataFrame, materialize: Materializer
) -> DataFrame:
    """Collect each document's boilerplate line ``numbers``, excluding lines it originated."""
    is_first = col("key") == col("first")
    line_number = col("number")
    is_original = 2 * F.sum(when(is_first, col("line_bytes"))) > F.max("text_bytes")
    copied_lines = collect_set(when(~is_first, line_number))
    lines_to_remove = when(is_original, copied_lines).otherwise(
        collect_set(line_number)
    )
    matches = frames.with_group_aggregates(
        matches, "line", materialize, first=F.min("key")
    )
    return matches.groupBy("key").agg(lines_to_remove.alias("numbers"))
