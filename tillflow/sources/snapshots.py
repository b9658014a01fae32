"""Batch job outputs that are fully overwritten on each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.sources.files import BASE_BATCH, Location, VersionedDirectory, staged


def replace_snapshot(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Atomically replace the snapshot at ``path`` with ``df`` and return the stored rows."""
    folder = Location(df.sparkSession, path)
    with staged(df, folder, *partition_by) as staging_dir:
        VersionedDirectory(folder).replace(staging_dir)
    return read_snapshot(df.sparkSession, path, df.schema)


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest snapshot at ``path``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(snapshot_path(spark, path))


def snapshot_path(spark: SparkSession, path: str) -> str:
    """Return the data directory of the latest snapshot at ``path``."""
    revision = VersionedDirectory(Location(spark, path)).current()
    if revision is None:
        raise FileNotFoundError(f"nothing has been stored at {path}")
    return f"{revision.path}/{BASE_BATCH}"
