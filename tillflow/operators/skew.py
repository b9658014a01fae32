"""Detect hot keys and mitigate data skew.

A placeholder device ID, a best-selling SKU or a bulk order can account for a large share of a
table. Hot keys are detected from a small sample, which affects only partitioning, never results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct, when

from tillflow.functions.columns import ColumnOrName
from tillflow.schemas import POSITION_COLUMN
from tillflow.session import shuffle_partitions

# A table is logically divided into equal slices, a few per shuffle partition. A key is hot if it
# exceeds one slice. The sample has at most about ``_MAX_SLICES * _SAMPLES_PER_SLICE`` narrow rows.
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 4096
_MIN_SLICE_ROWS = 1000
_SAMPLES_PER_SLICE = 32


def find_hot_key_boundaries(
    df: DataFrame, key: ColumnOrName, order_by: Sequence[str] = ()
) -> dict[object, list[tuple]]:
    """Map each hot value of ``key`` to its slice boundaries, as ascending ``order_by`` values."""
    keys_df = df.select(key, *order_by).dropna()
    row_count = keys_df.count()
    num_slices = min(
        _MAX_SLICES, _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    rows_per_slice = max(row_count / num_slices, _MIN_SLICE_ROWS)
    if row_count <= rows_per_slice:
        return {}
    sample = sorted(
        keys_df.sample(_SAMPLES_PER_SLICE / rows_per_slice, seed=0).collect()
    )
    boundaries_by_key = {
        value: [row[1:] for row in sampled_rows][_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
        for value, sampled_rows in groupby(sample, key=lambda row: row[0])
    }
    return {
        value: boundaries
        for value, boundaries in boundaries_by_key.items()
        if boundaries
    }


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join ``df`` to aggregates grouped by ``keys``, using null-safe key equality.

    Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a
    shuffle, which is not the case for an aggregate already partitioned by the join key. Joining on
    a struct of the keys forces a separate shuffle of the aggregate.
    """
    join_key = struct(*keys)
    aggregates = agg_df.withColumn("_keys", join_key).drop(*keys)
    return df.withColumn("_keys", join_key).join(aggregates, "_keys", how).drop("_keys")


@dataclass(frozen=True)
class Spread:
    """Key salting for stateful streaming operators, which AQE cannot rebalance.

    Each key's rows are distributed over ``salts`` sub-keys. If ``keys`` is given, only those keys
    are salted.
    """

    salts: int = 1
    keys: tuple[int, ...] | None = None

    @classmethod
    def measured(cls, df: DataFrame, key: str) -> Spread:
        """Derive a salting configuration from the hot values of ``key`` in a batch DataFrame."""
        boundaries = find_hot_key_boundaries(df, key)
        return cls(1 + max(map(len, boundaries.values()), default=0), tuple(boundaries))

    def __or__(self, other: Spread) -> Spread:
        """Merge two configurations, using the larger salt count and the keys of both."""
        keys = None if None in (self.keys, other.keys) else self.keys + other.keys
        return Spread(max(self.salts, other.salts), keys)

    def scatter(self, df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Assign each row a salt by hashing its position column if present, or else all columns."""
        hash_cols = [POSITION_COLUMN] if POSITION_COLUMN in df.columns else df.columns
        return df.withColumn(salt_col, pmod(F.hash(*hash_cols), self._salts_of(key)))

    def copy(self, df: DataFrame, key: str, salt_col: str) -> DataFrame:
        """Replicate each row for every salt value, so it joins to all salted rows of its key."""
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self._salts_of(key) - 1))
        )

    def distinct(self, df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
        """Return distinct values of ``columns``, first deduplicating the listed keys per salt."""
        if self.keys:
            df = self.scatter(df, key, "_salt").select(*columns, "_salt").distinct()
        return df.select(*columns).distinct()

    def _salts_of(self, key: str) -> Column:
        is_salted = lit(True) if self.keys is None else col(key).isin(*self.keys)
        return when(is_salted, self.salts).otherwise(1)


NO_SALTING = Spread()
