"""Spark session utilities and the shared scratch directory for intermediate results."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_CONCURRENT_WRITES = 8

_PLANNER_DEFAULTS = {
    # Otherwise a skewed join key stays in one task whenever the next step reuses the partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Otherwise a few megabytes of Parquet, which can be a million rows, are scanned by one task.
    "spark.sql.files.openCostInBytes": "512k",
}

_STARTUP_DEFAULTS = {
    # Jobs build expressions for every micro-batch; recording each call site triples that cost.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A dozen jobs in one session would otherwise keep evicting each other's generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "tillflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the Spark session. Cluster size and memory are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=_STARTUP_DEFAULTS)
    builder = builder.config(map=dict(settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_planner_defaults(spark)
    return spark


def apply_planner_defaults(spark: SparkSession) -> None:
    """Apply the planner settings that the jobs expect, without overriding existing values."""
    for key, value in _PLANNER_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def local_heap_bytes(spark: SparkSession) -> int:
    """Return the maximum JVM heap size shared by all tasks in local mode, or 0 on a cluster."""
    return spark._jvm.Runtime.getRuntime().maxMemory() if _is_local(spark) else 0


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_root(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, which every executor can reach. Local mode can do without it."""
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None:
        if not _is_local(spark):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``scratch_root``."""
    return f"{scratch_root(spark)}/tillflow-{label}-{uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to Parquet, which survives executor loss."""
    path = scratch_folder(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache all of ``rows`` for reuse across actions, and unpersist on exit."""
    rows.persist()
    try:
        rows.select(lit(True)).write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
