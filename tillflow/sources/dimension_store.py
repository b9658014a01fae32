"""The dimension store: keyed tables of string columns, with schemas defined by routing rules."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import partial, reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct
from pyspark.sql.types import StructField, StructType

from tillflow import schemas
from tillflow.functions.columns import named
from tillflow.functions.json import cast_from_strings
from tillflow.operators.lookups import Dimensions
from tillflow.operators.routing import dimension_columns, dimension_layouts
from tillflow.operators.upserts import source_field, version_of
from tillflow.session import concurrently
from tillflow.sources.files import Location, VersionedDirectory
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.snapshots import read_snapshot, replace_snapshot

ROW_KEY = "row_key"

# Table name and schema for each of the six dimensions used to enrich facts.
DIMENSION_TABLES = {
    "users": ("dim_user_info", schemas.USER),
    "provinces": ("dim_base_province", schemas.PROVINCE),
    "skus": ("dim_sku_info", schemas.SKU),
    "spus": ("dim_spu_info", schemas.SPU),
    "trademarks": ("dim_base_trademark", schemas.TRADEMARK),
    "categories": ("dim_base_category3", schemas.CATEGORY),
}

_TABLE_PREFIX = "table="
_CATALOG_DIR = "catalogue"
_CATALOG_SCHEMA = (
    "sink_table string, column_name string, pos int, column_type string, is_key boolean"
)
_CELL_SCHEMA = "sink_table string, row_key string, column_name string, cell_value string, last_seq bigint"


class DimensionStore:
    """A directory of dimension tables.

    Each table is keyed by ``row_key``, the source row's primary key as a string, so rows remain
    distinct even if a rule later changes the key column.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Location(spark, path)

    def create(self) -> DimensionStore:
        """Create an empty store if it does not exist."""
        self._folder.create()
        return self

    def names(self) -> list[str]:
        """List the table names in the store."""
        table_names = (
            unquote(name.removeprefix(_TABLE_PREFIX))
            for name in self._folder.names(_TABLE_PREFIX)
        )
        return [name for name in table_names if self.table(name).exists()]

    def table(self, table_name: str) -> KeyedTable:
        """Return the named table. Names come from rules and are escaped to prevent path traversal."""
        return KeyedTable(
            self._spark,
            f"{self._folder.path}/{_TABLE_PREFIX}{quote(table_name, safe='')}",
        )

    def ensure(
        self, table_name: str, fields: Iterable[str], primary_key: str = "id"
    ) -> KeyedTable:
        """Create the table if it does not exist, and add a column for each missing field."""
        table = self.table(table_name)
        is_new = not table.exists()
        columns = [] if is_new else _get_data_fields(table)
        for field in fields:
            if field not in map(source_field, columns):
                metadata = {"field": field, "is_key": is_new and field == primary_key}
                column = StructField(
                    _make_unique_column_name(field, columns),
                    schemas.TEXT,
                    metadata=metadata,
                )
                columns.append(column)
        return table.ensure(
            StructType([StructField(ROW_KEY, schemas.TEXT), *columns]), ROW_KEY
        )

    def ensure_tables(
        self, rule_changes: DataFrame, follow_edits: bool = False
    ) -> None:
        """Create any missing tables required by inserted rules.

        With ``follow_edits``, also evolve table schemas to include columns added by later rules.
        """
        # Safe to collect: one row per distinct table layout, which does not grow with the data.
        layouts = dimension_layouts(rule_changes, follow_edits).collect()
        for layout in sorted(layouts, key=lambda layout: layout["rank"]):
            if follow_edits or not self.table(layout.sink_table).exists():
                self.ensure(layout.sink_table, layout.fields, layout.sink_pk)

    def define_tables(self, rule_changes: DataFrame) -> DataFrame:
        """Run ``ensure_tables`` and return the updated catalog, with one row per table and column.

        Catalog entries for new tables come directly from the rules. Entries are rebuilt from a
        table's definition only if it was created or gained columns elsewhere since the last call.
        """
        catalog_dir = self._folder / _CATALOG_DIR
        sink_table = col("sink_table")
        if VersionedDirectory(catalog_dir).current():
            catalog_df = read_snapshot(self._spark, catalog_dir.path)
        else:
            catalog_df = self._defined_columns([])
        existing_tables = set(self.names())
        registered_tables = {
            name for name in existing_tables if self._record_mark(name).exists()
        }
        updated_df = (
            catalog_df.filter(sink_table.isin(registered_tables))
            .unionByName(self._defined_columns(existing_tables - registered_tables))
            .unionByName(
                dimension_columns(rule_changes).filter(
                    ~sink_table.isin(existing_tables)
                )
            )
        )
        if (
            not updated_df.subtract(catalog_df)
            .union(catalog_df.subtract(updated_df))
            .isEmpty()
        ):
            catalog_df = replace_snapshot(updated_df, catalog_dir.path)
        self.ensure_tables(rule_changes)
        for name in set(self.names()) - registered_tables:
            self._record_mark(name).create()
        return catalog_df

    def load(self, table_name: str, df: DataFrame, primary_key: str = "id") -> None:
        """Load a table's initial data as strings. ``df`` must have one row per key."""
        table = self.ensure(table_name, df.columns, primary_key)
        table.load(df.withColumn(ROW_KEY, named(primary_key).cast("string")))

    def load_dimensions(self, dimensions: Dimensions) -> None:
        """Run the initial load for each of the given dimensions."""
        dfs_by_table = {
            table: getattr(dimensions, kind)
            for kind, (table, _) in DIMENSION_TABLES.items()
        }
        loads = [
            partial(self.load, name, df)
            for name, df in dfs_by_table.items()
            if df is not None
        ]
        concurrently(self._spark, *loads)

    def upsert(self, changes: DataFrame, batch_name: str | None = None) -> None:
        """Upsert each change (``row_key``, ``seq``, ``data``) into its ``sink_table``."""
        target_tables = [
            row.sink_table for row in changes.select("sink_table").distinct().collect()
        ]

        def upsert_table(table_name: str) -> None:
            self.table(table_name).upsert_images(
                changes.filter(col("sink_table") == table_name), batch_name
            )

        concurrently(
            changes.sparkSession,
            *(partial(upsert_table, name) for name in target_tables),
        )

    def read(self, table_name: str) -> DataFrame:
        """Read the current rows of a table, with all columns as strings."""
        return self.table(table_name).read().drop(ROW_KEY)

    def is_larger_than(self, table_name: str, size_bytes: int) -> bool:
        return self.table(table_name).is_larger_than(size_bytes)

    def dimensions(self, *kinds: str, **ids: DataFrame) -> Dimensions:
        """Read the requested dimensions (default: all six) with typed columns, skipping missing ones.

        If ``ids`` are given for a dimension, filter it to those keys and scan only their buckets.
        """
        if not self._folder.exists():
            raise FileNotFoundError(f"no dimension store at {self._folder.path}")
        return Dimensions(
            **{
                kind: _read_typed_rows(self.table(name), schema, ids.get(kind))
                for kind, (name, schema) in DIMENSION_TABLES.items()
                if kind in (kinds or DIMENSION_TABLES) and self.table(name).exists()
            }
        )

    def cells(self) -> DataFrame:
        """Unpivot all tables to one row per cell set by a change, with that change's ``seq``."""
        empty_df = self._spark.read.schema(_CELL_SCHEMA).parquet()
        tables_with_fields = [
            name for name in self.names() if _get_data_fields(self.table(name))
        ]
        return reduce(
            DataFrame.unionByName, map(self._cells_of, tables_with_fields), empty_df
        )

    def _record_mark(self, table_name: str) -> Location:
        """Return the marker directory that exists once the catalog has all of a table's columns.

        Columns are only ever added, so the column count identifies the schema version.
        """
        num_columns = len(_get_data_fields(self.table(table_name)))
        return (
            self._folder
            / f"{_CATALOG_DIR}/recorded/{quote(table_name, safe='')}={num_columns}"
        )

    def _defined_columns(self, table_names: Iterable[str]) -> DataFrame:
        catalog_entries = [
            {
                "sink_table": name,
                "column_name": source_field(column),
                "pos": pos,
                "column_type": column.dataType.simpleString(),
                "is_key": column.metadata["is_key"],
            }
            for name in table_names
            for pos, column in enumerate(_get_data_fields(self.table(name)), start=1)
        ]
        entries_array = from_json(
            lit(json.dumps(catalog_entries)), f"array<struct<{_CATALOG_SCHEMA}>>"
        )
        return self._spark.tvf.inline(entries_array)

    def _cells_of(self, table_name: str) -> DataFrame:
        table = self.table(table_name)
        cells = [
            struct(
                lit(source_field(column)).alias("column_name"),
                named(column.name).alias("cell_value"),
                version_of(column.name).alias("last_seq"),
            )
            for column in _get_data_fields(table)
        ]
        return (
            table.read_versions()
            .select(lit(table_name).alias("sink_table"), ROW_KEY, inline(array(*cells)))
            .filter(col("last_seq").isNotNull())
        )


def _get_data_fields(table: KeyedTable) -> list[StructField]:
    return list(schemas.omit(table.definition().schema, ROW_KEY))


def _make_unique_column_name(field: str, columns: list[StructField]) -> str:
    """Return a unique column name for ``field``. Fields are case-sensitive; Spark columns are not."""
    used_names = {ROW_KEY, *(column.name.lower() for column in columns)}
    name = field
    while name.lower() in used_names:
        name += "_"
    return name


def _read_typed_rows(
    table: KeyedTable, schema: StructType, ids: DataFrame | None
) -> DataFrame:
    columns_by_field = {
        source_field(column): named(column.name) for column in _get_data_fields(table)
    }
    null_string = lit(None).cast("string")
    attributes = [
        cast_from_strings(
            columns_by_field.get(field.name, null_string), field.dataType
        ).alias(field.name)
        for field in schemas.omit(schema, "id")
    ]
    # Keep only canonical integer keys: "7" and "07" are distinct rows but both cast to id 7.
    row_id = col(ROW_KEY).try_cast("bigint")
    df = table.read(ids).filter(row_id.cast("string") == col(ROW_KEY))
    return df.select(row_id.alias("id"), *attributes)
