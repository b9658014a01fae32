"""Parquet tables for summaries and archives, partitioned by the shop's local date."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, regexp_extract
from pyspark.sql.types import StructType

from tillflow.functions.times import resolve_day
from tillflow.session import concurrently
from tillflow.sources.files import Location, VersionedDirectory, new_batch_name, staged
from tillflow.sources.sql_tables import JDBC_PREFIX, export_rows

TARGET_FILE_BYTES = 2**27

_SCHEMA_FILE = "_schema.json"
_COMPACTED_BATCH_PREFIX = "batch=merged-"
_REPLACED_BATCHES_FILE = "_replaces.txt"


class DayTable:
    """A table partitioned by the date column ``dt``.

    Streaming jobs append and backfills overwrite whole partitions; both are atomic per partition.
    Reads list and open only the requested partitions. Once appends have advanced to a later date,
    the preceding partition is compacted if it has more than ``compact_after`` batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = 100
    ) -> None:
        self._spark = spark
        self._compact_after = compact_after
        self._folder = Location(spark, path)

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Append ``df``, skipping any partition that already contains ``batch_name``."""
        batch_name = batch_name or new_batch_name()
        self._declare(df)
        with staged(df, self._folder, "dt") as staging_dir:
            partitions = staging_dir.names("dt=")
            for partition in partitions:
                if f"batch={batch_name}" not in self._merged_away(partition):
                    VersionedDirectory(self._folder / partition).add(
                        staging_dir / partition, batch_name
                    )
        older_partitions = (
            [name for name in self._folder.names("dt=") if name < partitions[0]]
            if partitions
            else []
        )
        if (
            older_partitions
            and len(self._batches(older_partitions[-1])) > self._compact_after
        ):
            self._compact(older_partitions[-1], TARGET_FILE_BYTES)

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``days``."""
        self._declare(df)
        # Rebalance so a small partition gets one file and a large one is split across many tasks.
        with staged(df.hint("rebalance", "dt"), self._folder, "dt") as staging_dir:
            for day in days:
                (staging_dir / f"dt={day}").create()
            for partition in staging_dir.names("dt="):
                VersionedDirectory(self._folder / partition).replace(
                    staging_dir / partition
                )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``days``, or all partitions by default."""
        partitions = (
            self._folder.names("dt=") if days is None else {f"dt={day}" for day in days}
        )
        return self._scan(self._content(partitions)).select(*self._schema().names)

    def layout(self) -> DataFrame:
        """Return the current number of non-empty batches and files in each partition."""
        df = self._scan(self._content(self._folder.names("dt=")))
        files_df = df.select("dt", "_metadata.file_path").distinct()
        batch_name = regexp_extract("file_path", "/batch=([^/]*)/[^/]*$", 1)
        return files_df.groupBy("dt").agg(
            count_distinct(batch_name).alias("piece_ct"), count("*").alias("file_ct")
        )

    def on_day(self, day: int = 0) -> DataFrame:
        """Read the partition for one ``yyyyMMdd`` date; 0 means today."""
        return self.read([resolve_day(day)])

    def compact(self, before: date, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact partitions older than ``before`` into files of about ``target_file_bytes``.

        The compacted batch and the manifest of batches it replaces are committed in one atomic
        rename, so a job can keep appending and replayed batches are still detected.
        """
        partitions = [
            name for name in self._folder.names("dt=") if name < f"dt={before}"
        ]
        concurrently(
            self._spark,
            *(partial(self._compact, name, target_file_bytes) for name in partitions),
        )

    def superseded(self) -> list[str]:
        """Return paths of old revisions and batches replaced by compaction, for retention cleanup."""
        paths = []
        for partition in self._folder.names("dt="):
            versioned_dir = VersionedDirectory(self._folder / partition)
            replaced = (
                versioned_dir.current() / name
                for name in sorted(self._merged_away(partition))
            )
            paths += [
                *versioned_dir.superseded(),
                *(batch.path for batch in replaced if batch.exists()),
            ]
        return paths

    def _compact(self, partition: str, target_file_bytes: int) -> None:
        revision = VersionedDirectory(self._folder / partition).current()
        batch_names = revision.names("batch=") if revision else []
        replaced = _get_replaced_batches(revision, batch_names)
        batches = [revision / name for name in batch_names if name not in replaced]
        num_files = max(
            1, math.ceil(sum(map(Location.size, batches)) / target_file_bytes)
        )
        if sum(len(batch.names("part-")) for batch in batches) <= num_files:
            return
        compaction_ids = [
            int(name.removeprefix(_COMPACTED_BATCH_PREFIX))
            for name in batch_names
            if name.startswith(_COMPACTED_BATCH_PREFIX)
        ]
        df = self._scan(batches).select(*self._schema().names).drop("dt")
        with staged(df.repartition(num_files), self._folder) as staging_dir:
            (staging_dir / _REPLACED_BATCHES_FILE).publish_text(
                "\n".join(sorted(replaced.union(batch_names)))
            )
            staging_dir.move_to(
                revision
                / f"{_COMPACTED_BATCH_PREFIX}{max(compaction_ids, default=0) + 1:09d}"
            )

    def _merged_away(self, partition: str) -> set[str]:
        revision = VersionedDirectory(self._folder / partition).current()
        return _get_replaced_batches(
            revision, revision.names(_COMPACTED_BATCH_PREFIX) if revision else []
        )

    def _batches(self, partition: str) -> list[Location]:
        revision = VersionedDirectory(self._folder / partition).current()
        batch_names = revision.names("batch=") if revision else []
        replaced = _get_replaced_batches(revision, batch_names)
        return [revision / name for name in batch_names if name not in replaced]

    def _content(self, days: Iterable[str]) -> list[Location]:
        return [batch for day in days for batch in self._batches(day)]

    def _scan(self, batches: list[Location]) -> DataFrame:
        reader = self._spark.read.schema(self._schema()).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*(batch.path for batch in batches))

    def _declare(self, df: DataFrame) -> None:
        """Save the schema on the first write, and enforce it on later writes."""
        (self._folder / _SCHEMA_FILE).publish_text(df.schema.json())
        expected = self._schema().simpleString()
        actual = df.schema.simpleString()
        if expected != actual:
            raise ValueError(f"{self._folder.path} holds {expected}, not {actual}")

    def _schema(self) -> StructType:
        schema_file = self._folder / _SCHEMA_FILE
        if not schema_file.exists():
            raise FileNotFoundError(f"nothing has been stored at {self._folder.path}")
        return StructType.fromJson(json.loads(schema_file.read_text()))


def write_stats(
    stats_df: DataFrame,
    table: str,
    batch_name: str | None = None,
    exclude: Iterable[str] = (),
) -> None:
    """Append windowed aggregates to ``table``, dropping the ``exclude`` columns.

    ``table`` is the path of a ``DayTable``, or ``jdbc:URL#NAME`` for a table in a
    serving database. JDBC writes are at-least-once, so that table should deduplicate by key.
    """
    if table.startswith(JDBC_PREFIX):
        export_rows(stats_df.drop(*exclude), table)
    else:
        DayTable(stats_df.sparkSession, table).append(
            _with_partition_date(stats_df.drop(*exclude), "stt"), batch_name
        )


def replace_stats(
    stats_df: DataFrame, path: str, days: Iterable[date] = (), time: str = "stt"
) -> DayTable:
    """Overwrite partitions with recomputed rows, deriving ``dt`` from the string column ``time``."""
    table = DayTable(stats_df.sparkSession, path)
    table.replace_days(_with_partition_date(stats_df, time), days)
    return table


def _get_replaced_batches(
    revision: Location | None, batch_names: list[str]
) -> set[str]:
    """Return the batches replaced by the latest compaction. ``batch_names`` must be sorted."""
    compacted = [
        name for name in batch_names if name.startswith(_COMPACTED_BATCH_PREFIX)
    ]
    return (
        set(
            (revision / compacted[-1] / _REPLACED_BATCHES_FILE).read_text().splitlines()
        )
        if compacted
        else set()
    )


def _with_partition_date(df: DataFrame, time: str) -> DataFrame:
    return df.withColumn("dt", col(time).cast("date"))
