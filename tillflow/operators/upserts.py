"""Column-level upserts of changes into keyed rows.

Each column has a version column holding the ``seq`` of the change that set its value, or null if
the change did not include the column. The value with the highest ``seq`` is kept, so merging is a
plain aggregation: hot keys are partially aggregated before the shuffle, and applying changes is
idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_contains_key, max_by, nullif, when
from pyspark.sql.types import StructField, StructType

from tillflow.functions.columns import named
from tillflow.functions.json import cast_from_strings
from tillflow.schemas import LONG, omit

# The version of values that were loaded before the first change.
INITIAL_SEQ = -(2**63)

_VERSION_SUFFIX = "@seq"


def version_of(column: str) -> Column:
    """Return the ``seq`` of the change that set ``column``, or null if no change has set it."""
    return nullif(named(column + _VERSION_SUFFIX), lit(INITIAL_SEQ))


def versioned_schema(schema: StructType) -> StructType:
    """Extend ``schema`` with a version column for each column."""
    return StructType(
        [*schema, *(StructField(n + _VERSION_SUFFIX, LONG) for n in schema.names)]
    )


def source_field(column: StructField) -> str:
    """Return the row image field for ``column``: its ``field`` metadata if set, else its name."""
    return column.metadata.get("field", column.name)


def to_versioned_rows(
    df: DataFrame, schema: StructType, seq: Column | int
) -> DataFrame:
    """Convert ``df`` to versioned rows, with version ``seq`` for each ``schema`` column present."""
    input_cols = set(df.columns)
    values = [
        (named(f.name) if f.name in input_cols else lit(None)).cast(f.dataType)
        for f in schema
    ]
    versions = [
        lit(seq if name in input_cols else None).cast(LONG) for name in schema.names
    ]
    return df.select(*values, *versions).toDF(*versioned_schema(schema).names)


def changes_to_versioned_rows(
    changes: DataFrame, schema: StructType, key: str
) -> DataFrame:
    """Convert changes (``key``, ``seq``, ``data``) to versioned rows.

    Each row sets only the fields present in its row image.
    """
    data, seq = col("data"), col("seq")
    columns = [named(key), seq.alias(key + _VERSION_SUFFIX)]
    for column in omit(schema, key):
        field = source_field(column)
        columns += [
            cast_from_strings(data[field], column.dataType).alias(column.name),
            when(map_contains_key(data, field), seq).alias(
                column.name + _VERSION_SUFFIX
            ),
        ]
    return changes.select(*columns)


def merge_versions(df: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Return one row per key with the latest version of each column."""
    latest_values = [
        max_by(named(name), named(name + _VERSION_SUFFIX)).alias(name)
        for name in omit(schema, key).names
    ]
    version_cols = [name + _VERSION_SUFFIX for name in schema.names]
    return df.groupBy(named(key)).agg(
        *latest_values, *(F.max(named(n)).alias(n) for n in version_cols)
    )


def merge_into(
    target: DataFrame, changes: DataFrame, schema: StructType, key: str
) -> DataFrame:
    """Merge versioned ``changes`` into a large ``target`` that already has one row per key.

    Only changed keys go through ``merge_versions``. As long as they are few enough to broadcast,
    unchanged rows are never shuffled.
    """
    changed_keys = changes.select(named(key)).distinct()
    merged = merge_versions(
        target.join(changed_keys, key, "left_semi").unionByName(changes), schema, key
    )
    return target.join(changed_keys, key, "left_anti").unionByName(merged)


def upsert_dim(dim_df: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``changes`` into ``dim_df``. A missing field keeps its value; a null clears it."""
    schema = dim_df.schema
    target = to_versioned_rows(dim_df, schema, INITIAL_SEQ)
    merged = merge_into(
        target, changes_to_versioned_rows(changes, schema, key), schema, key
    )
    return merged.select(*map(named, schema.names))
