"""Parquet tables with one current row per key, kept up to date by upserts."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillflow.functions.columns import named
from tillflow.operators.upserts import (
    INITIAL_SEQ,
    merge_into,
    merge_versions,
    changes_to_versioned_rows,
    to_versioned_rows,
    versioned_schema,
)
from tillflow.sources.files import Location, VersionedDirectory, new_batch_name, staged

_DEFINITION_PREFIX = "_definition-"
_BUCKET_COUNT_FILE = "_buckets.txt"
_BUCKET_COLUMN = "@bucket"
_CHANGES, _BASE = "changes", "base"

# Rewrite a bucket's base files once its change files exceed this fraction of their size.
_REWRITE_RATIO = 1 / 8


@dataclass(frozen=True)
class TableDefinition:
    """The schema and key column of a keyed table."""

    schema: StructType
    key: str


class KeyedTable:
    """A merge-on-read table with a single writer and concurrent readers.

    Each upsert appends a batch containing only the changed keys. Every ``compact_after`` batches,
    these are compacted into Parquet directories bucketed by key hash, each with a base tier and a
    changes tier. Compaction touches only buckets with changed keys, and rewrites a base only once
    enough changes have accumulated. A lookup reads the recent batches and the buckets of its keys.

    The first compaction fixes the bucket count: at least ``buckets``, and enough for each to hold
    about ``large_bytes``. When reading a base larger than that, only the changed keys are shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int = 30,
        large_bytes: int = 2**26,
        buckets: int = 32,
    ) -> None:
        self._spark = spark
        self._folder = Location(spark, path)
        self._recent = VersionedDirectory(self._folder)
        self._compact_after = compact_after
        self._large_bytes = large_bytes
        self._least_buckets = buckets

    def exists(self) -> bool:
        return bool(self._folder.names(_DEFINITION_PREFIX))

    def is_larger_than(self, size_bytes: int) -> bool:
        """Return whether a full table scan reads more than ``size_bytes``."""
        tier_dirs = (self._stored(tier, self._buckets()) for tier in (_BASE, _CHANGES))
        sizes = map(Location.size, chain(self._batches().values(), *tier_dirs))
        return any(total > size_bytes for total in accumulate(sizes))

    def definition(self) -> TableDefinition:
        """Return the latest table definition."""
        file_names = self._folder.names(_DEFINITION_PREFIX)
        if not file_names:
            raise FileNotFoundError(f"no keyed table at {self._folder.path}")
        metadata = json.loads((self._folder / file_names[-1]).read_text())
        return TableDefinition(StructType.fromJson(metadata["schema"]), metadata["key"])

    def ensure(self, schema: StructType, key: str) -> KeyedTable:
        """Create the table if it does not exist, or add any missing columns from ``schema``."""
        next_version = len(self._folder.names(_DEFINITION_PREFIX))
        if next_version:
            existing = self.definition()
            if existing.key != key:
                raise ValueError(
                    f"{self._folder.path} is keyed by {existing.key}, not by {key}"
                )
            new_fields = [
                field for field in schema if field.name not in existing.schema.names
            ]
            if not new_fields:
                return self
            schema = StructType([*existing.schema, *new_fields])
        definition_json = json.dumps({"key": key, "schema": schema.jsonValue()})
        (self._folder / f"{_DEFINITION_PREFIX}{next_version:06d}.json").publish_text(
            definition_json
        )
        return self

    def load(self, df: DataFrame) -> KeyedTable:
        """Load the initial snapshot, one row per key. Any earlier or later upsert overrides it."""
        self._add(
            to_versioned_rows(df, self.definition().schema, INITIAL_SEQ), "initial"
        )
        if self._recent.current().size() > self._large_bytes:
            self.compact()
        return self

    def upsert_images(self, changes: DataFrame, batch: str | None = None) -> None:
        """Upsert changes (key, ``seq``, ``data``), updating only the columns present in each."""
        table = self.definition()
        self._upsert(
            changes_to_versioned_rows(changes, table.schema, table.key), table, batch
        )

    def upsert_rows(
        self, df: DataFrame, seq: Column | int, batch: str | None = None
    ) -> None:
        """Upsert typed rows at version ``seq``."""
        table = self.definition()
        self._upsert(to_versioned_rows(df, table.schema, seq), table, batch)

    def read(
        self, keys: DataFrame | None = None, without_batch: str | None = None
    ) -> DataFrame:
        """Return the current rows. See ``read_versions`` for the arguments."""
        columns = map(named, self.definition().schema.names)
        return self.read_versions(keys, without_batch).select(*columns)

    def read_versions(
        self, keys: DataFrame | None = None, without_batch: str | None = None
    ) -> DataFrame:
        """Return the current rows with the version columns used by ``upserts.version_of``.

        ``keys`` filters the result to those keys and prunes the scan to their buckets.
        ``without_batch`` excludes a micro-batch, so its retry sees what the first attempt saw.
        """
        table = self.definition()
        if keys is not None:
            typed_key = named(table.key).cast(table.schema[table.key].dataType)
            keys = keys.toDF(table.key).select(typed_key)
        # Compaction moves rows from recent batches to changes to bases. List them in the same
        # order so that no rows are missed.
        recent_dirs = [
            folder for name, folder in self._batches().items() if name != without_batch
        ]
        buckets = self._buckets(keys, table.key)
        change_dirs = [*recent_dirs, *self._stored(_CHANGES, buckets)]
        base_dirs = list(self._stored(_BASE, buckets))

        def scan(folders: list[Location]) -> DataFrame:
            df = self._scan(folders, table)
            return (
                df if keys is None else df.join(keys.distinct(), table.key, "left_semi")
            )

        if len(change_dirs) + bool(base_dirs) < 2:
            return scan(change_dirs + base_dirs)
        if any(
            total > self._large_bytes
            for total in accumulate(map(Location.size, base_dirs))
        ):
            return merge_into(
                scan(base_dirs), scan(change_dirs), table.schema, table.key
            )
        return merge_versions(scan(change_dirs + base_dirs), table.schema, table.key)

    def compact(self) -> None:
        """Compact recent batches into their buckets. Files that readers have listed stay readable.

        Rows stored in two places are deduplicated, so an interrupted compaction is safe to retry.
        """
        table = self.definition()
        recent_dirs = list(self._batches().values())
        required_buckets = math.ceil(
            sum(map(Location.size, recent_dirs)) / max(self._large_bytes, 2**20)
        )
        (self._folder / _BUCKET_COUNT_FILE).publish_text(
            str(max(self._least_buckets, required_buckets))
        )
        affected_buckets = self._buckets(self._scan(recent_dirs, table), table.key)

        def should_rewrite_base(bucket: int, changes: Location) -> bool:
            base = self._tier(_BASE, bucket).current()
            return base is not None and changes.size() > _REWRITE_RATIO * base.size()

        buckets_to_rewrite = []
        for bucket, merged_dir in self._by_bucket(
            [*recent_dirs, *self._stored(_CHANGES, affected_buckets)], table
        ):
            buckets_to_rewrite += (
                [bucket] if should_rewrite_base(bucket, merged_dir) else []
            )
            has_base = self._tier(_BASE, bucket).current() is not None
            self._tier(_CHANGES if has_base else _BASE, bucket).replace(merged_dir)
        dirs_to_merge = [
            *self._stored(_CHANGES, buckets_to_rewrite),
            *self._stored(_BASE, buckets_to_rewrite),
        ]
        for bucket, merged_dir in self._by_bucket(dirs_to_merge, table):
            self._tier(_BASE, bucket).replace(merged_dir)
            self._tier(_CHANGES, bucket).clear()
        self._recent.clear()

    def superseded(self) -> list[str]:
        """List the directories made obsolete by compaction, for a retention policy to delete."""
        tiers = [
            self._tier(tier, bucket)
            for bucket in self._buckets()
            for tier in (_CHANGES, _BASE)
        ]
        return [
            path
            for directory in (self._recent, *tiers)
            for path in directory.superseded()
        ]

    def _upsert(
        self, versioned_df: DataFrame, table: TableDefinition, batch: str | None
    ) -> None:
        batch = batch or new_batch_name()
        batches = self._batches()
        # Leave the latest batch uncompacted so that a retry can distinguish it from earlier data.
        is_retry = batch in batches
        if len(batches) > self._compact_after and not is_retry:
            self.compact()
        self._add(merge_versions(versioned_df, table.schema, table.key), batch)

    def _add(self, versioned_df: DataFrame, batch: str) -> None:
        with staged(versioned_df, self._folder) as staging_dir:
            self._recent.add(staging_dir, batch)

    def _batches(self) -> dict[str, Location]:
        revision = self._recent.current()
        names = revision.names("batch=") if revision else []
        return {name.removeprefix("batch="): revision / name for name in names}

    def _bucket_count(self) -> int:
        count_file = self._folder / _BUCKET_COUNT_FILE
        return int(count_file.read_text()) if count_file.exists() else 0

    def _bucket_of(self, key: str) -> Column:
        return pmod(xxhash64(named(key)), lit(self._bucket_count()))

    def _buckets(self, df: DataFrame | None = None, key: str = "") -> list[int]:
        """Return the bucket IDs for the keys in ``df``, or all bucket IDs by default."""
        num_buckets = self._bucket_count()
        if df is None or not num_buckets:
            return list(range(num_buckets))
        return [
            bucket for (bucket,) in df.select(self._bucket_of(key)).distinct().collect()
        ]

    def _tier(self, tier: str, bucket: int) -> VersionedDirectory:
        return VersionedDirectory(self._folder / f"bucket={bucket}/{tier}")

    def _stored(self, tier: str, buckets: Iterable[int]) -> Iterator[Location]:
        """Return the data directories in ``tier`` for the given buckets."""
        revisions = filter(
            None, (self._tier(tier, bucket).current() for bucket in buckets)
        )
        return (
            revision / name
            for revision in revisions
            for name in revision.names("batch=")
        )

    def _scan(self, folders: list[Location], table: TableDefinition) -> DataFrame:
        reader = self._spark.read.schema(versioned_schema(table.schema))
        return reader.parquet(*(folder.path for folder in folders))

    def _by_bucket(
        self, folders: list[Location], table: TableDefinition
    ) -> Iterator[tuple[int, Location]]:
        """Merge the rows in ``folders`` and yield each bucket ID with its staged partition."""
        if not folders:
            return
        merged_df = merge_versions(self._scan(folders, table), table.schema, table.key)
        bucketed_df = merged_df.withColumn(_BUCKET_COLUMN, self._bucket_of(table.key))
        with staged(
            bucketed_df.hint("rebalance", named(_BUCKET_COLUMN)),
            self._folder,
            _BUCKET_COLUMN,
        ) as staging_dir:
            for name in staging_dir.names(_BUCKET_COLUMN):
                yield int(name.partition("=")[2]), staging_dir / name
