"""Skew-tolerant window functions: lag, lead and running aggregates per key.

A window partitioned only by key sorts each hot key in a single task. This module splits hot keys
into contiguous slices and windows each slice separately. The carry-over from preceding slices is
aggregated into one small row per slice and joined back.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    last,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillflow.operators.skew import find_hot_key_boundaries

_SLICE = "_slice"


class Sequences:
    """Window operations partitioned by ``keys`` and sorted ascending by ``order``.

    The ``order`` columns must be non-null integers. Hot keys are detected from ``rows`` at
    construction, and the instance can then be used with any DataFrame that has the same key and
    order columns. If ``keys`` is empty, the whole table is a single sequence.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order)
        self._key_hash = xxhash64(lit(0), *keys)
        self._cuts = find_hot_key_boundaries(rows, self._key_hash, order)

    def with_previous(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the previous non-null value of each expression (lag, ignoring nulls)."""
        return self._nearest(rows, values, asc, max_by)

    def with_next(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the next non-null value of each expression (lead, ignoring nulls)."""
        return self._nearest(rows, values, desc, min_by)

    def with_running_max(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the running maximum of each expression, excluding the current row."""
        return self._scan(
            rows, values, asc, fold=F.max, of_slice=F.max, combine=greatest
        )

    def with_running_sum(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add the running sum of each expression, excluding the current row."""

        def add_null_safe(left: Column, right: Column) -> Column:
            return coalesce(left + right, left, right)

        return self._scan(
            rows, values, asc, fold=F.sum, of_slice=F.sum, combine=add_null_safe
        )

    def _nearest(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        direction: Callable[[str], Column],
        boundary_agg: Callable[[str, Column], Column],
    ) -> DataFrame:
        sort_key = struct(*self._order)
        return self._scan(
            rows,
            values,
            direction,
            fold=lambda name: last(name, ignorenulls=True),
            of_slice=lambda name: boundary_agg(
                name, when(col(name).isNotNull(), sort_key)
            ),
            combine=coalesce,
        )

    def _scan(
        self,
        rows: DataFrame,
        values: Mapping[str, Column],
        direction: Callable[[str], Column],
        fold: Callable[[str], Column],
        of_slice: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Aggregate each value over the preceding rows, first within slices, then across them."""
        rows = rows.withColumns(dict(values))
        order = [direction(name) for name in self._order]
        if not self._cuts:
            return rows.withColumns(
                {
                    c: fold(c).over(_preceding_rows_window(self._keys, order))
                    for c in values
                }
            )

        sliced = rows.withColumn(_SLICE, self._slice_number())
        slice_keys = [*self._keys, _SLICE]
        windowed = sliced.withColumns(
            {c: fold(c).over(_preceding_rows_window(slice_keys, order)) for c in values}
        )

        prior_slices = _preceding_rows_window(self._keys, [direction(_SLICE)])
        carryover = (
            sliced.filter(self._key_hash.isin(*self._cuts))
            .groupBy(*slice_keys)
            .agg(*(of_slice(name).alias(name) for name in values))
            .select(
                struct(*slice_keys).alias("_into"),
                struct(*(fold(c).over(prior_slices).alias(c) for c in values)).alias(
                    "_carried"
                ),
            )
        )
        # Safe to broadcast: there is one row per hot key slice, and ``find_hot_key_boundaries``
        # produces at most a few thousand slices.
        joined = windowed.join(
            broadcast(carryover), struct(*slice_keys) == col("_into"), "left"
        )
        combined = {name: combine(col(name), col("_carried")[name]) for name in values}
        return joined.withColumns(combined).drop(_SLICE, "_into", "_carried")

    def _slice_number(self) -> Column:
        """Count the key's boundaries at or before the row by binary search; 0 for non-hot keys."""
        hashes = from_json(lit(json.dumps(list(self._cuts))), "array<bigint>")
        all_boundaries = from_json(
            lit(json.dumps(list(self._cuts.values()))), "array<array<array<bigint>>>"
        )
        boundaries = map_from_arrays(hashes, all_boundaries)[self._key_hash]
        sort_key = array(*(col(name).cast("bigint") for name in self._order))
        max_boundaries = max(map(len, self._cuts.values()))
        steps = lit(
            [2**power for power in reversed(range(max_boundaries.bit_length()))]
        )

        def advance(idx: Column, step: Column) -> Column:
            return when(
                get(boundaries, idx + step - 1) <= sort_key, idx + step
            ).otherwise(idx)

        slice_number = aggregate(steps, lit(0), advance)
        return when(self._key_hash.isin(*self._cuts), slice_number).otherwise(0)


def _preceding_rows_window(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
