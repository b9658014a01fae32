"""Spark session helpers for shipping code to executors and managing scratch tables."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

import tillflow
from tillflow.session import (
    overridden,
    scratch_folder,
    scratch_root,
    apply_planner_defaults,
)
from tillflow.sources.files import Location

Materializer = Callable[[DataFrame], DataFrame]

_CODE_ARCHIVE_NAME = "tillflow-code.zip"
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Shuffle files are not read again once a table is written, so they can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_MAX_BROADCAST_KEYS = 250_000

_worker_cache: WeakKeyDictionary[Broadcast, object] = WeakKeyDictionary()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size.

    A batch size already configured on the session is preserved.
    """
    apply_planner_defaults(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")
    package_dir = Path(tillflow.__file__).parent
    if package_dir.is_dir() and not any(
        _CODE_ARCHIVE_NAME in name for name in spark.sparkContext.listFiles
    ):
        archive = Location(spark, scratch_folder(spark, "code")) / _CODE_ARCHIVE_NAME
        archive.publish_bytes(_zip_package(package_dir))
        spark.sparkContext.addPyFile(archive.path)


def checkpoint_table(df: DataFrame, label: str) -> DataFrame:
    """``rows`` as a table under ``spark.checkpoint.dir``, which outlives any executor."""
    return _materialize_parquet(df, scratch_folder(df.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``checkpoint_table`` whose tables are deleted on exit."""
    with Location(spark, scratch_root(spark)).staging() as staging_dir:
        yield lambda df: _materialize_parquet(df, (staging_dir / uuid4().hex).path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width keys if its row count is low."""
    return broadcast(keys) if keys.count() <= _MAX_BROADCAST_KEYS else keys


def cache_per_worker[S, T](
    spark: SparkSession, build: Callable[[S], T], source: S
) -> Callable[[], T]:
    """Return a getter that computes ``build(source)`` once per Python worker and caches it.

    Later tasks reuse the object and its internal state. It is released along with the broadcast
    of ``source`` as soon as the worker runs a task that does not use it.
    """
    return partial(_get_or_build, build, spark.sparkContext.broadcast(source))


def _get_or_build(build: Callable, source: Broadcast) -> object:
    if source not in _worker_cache:
        _worker_cache[source] = build(source.value)
    return _worker_cache[source]


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", 2**25).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
