"""Run streaming jobs to completion by replaying stored tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.session import local_heap_bytes, scratch_folder, shuffle_partitions
from tillflow.sources.dimensions import DimensionSource
from tillflow.sources.shop_tables import ShopTables
from tillflow.sources.topics import JSON_PREFIX, write_topic
from tillflow.streaming.runtime import Mode, Run

_JSON_TABLES = {"log_lines", "db_changes"}

# Each state partition adds files and a task per micro-batch, so small inputs use fewer. Large inputs
# are capped at one per core: batch count also grows with input, so overhead would otherwise be quadratic.
_INPUT_BYTES_PER_CORE = 2**19
_LEAST_STATE_PARTITIONS = 4

# On-heap state is faster, so use it when the heap is at least this multiple of the compressed input size.
_HEAP_PER_INPUT_BYTE = 128

# Above this threshold, limit each micro-batch to one file per core to keep state bounded.
_SLICE_BYTES_PER_CORE = 2**24


class Replay:
    """A replay of the ``streamed`` tables, with a new scratch directory for outputs and checkpoints."""

    def __init__(self, spark: SparkSession, data_dir: str, *streamed: str) -> None:
        self.spark = spark
        self.tables = ShopTables(spark, data_dir)
        self._folder = scratch_folder(spark, "replay")
        self._input_bytes = sum(map(self.tables.size, streamed))
        self._parsers = self.tables.parsers(*_JSON_TABLES.intersection(streamed))

    def source(self, table: str) -> str:
        """Return the path used to read a stored table as a topic."""
        return self.tables.path(table)

    def dimensions(self, *kinds: str) -> DimensionSource:
        """Return a source for the given dimension tables (all six by default)."""
        return DimensionSource(self.tables.folder, is_store=False, kinds=kinds)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def json_topic(self, name: str) -> str:
        return JSON_PREFIX + self.path(name)

    def run(self, name: str = "job") -> Run:
        """Return settings that make a job process all stored rows, including late data, and then stop."""
        cores = self.spark.sparkContext.defaultParallelism
        return Run(
            self.path(f"checkpoints/{name}"),
            Mode.FINAL,
            keep_late=True,
            batch_limit=(
                cores if self._input_bytes > cores * _SLICE_BYTES_PER_CORE else None
            ),
            parsers=self._parsers,
            state_partitions=self._state_partitions(),
            state_on_disk=self._input_bytes * _HEAP_PER_INPUT_BYTE
            > local_heap_bytes(self.spark),
        )

    def deliveries(self, table: str, num_batches: int) -> Iterator[DataFrame]:
        """Split a stored table into ``num_batches`` batches of roughly equal size, in arrival order."""
        df = self.tables.read(table)
        probabilities = [i / num_batches for i in range(1, num_batches)]
        boundaries = (
            df.approxQuantile("seq", probabilities, 0.01) if probabilities else []
        )
        batch_index = sum(
            ((col("seq") > boundary).cast("int") for boundary in boundaries), lit(0)
        )
        return (df.filter(batch_index == i) for i in range(num_batches))

    def with_restart(
        self, table: str, job: Callable[[str, Run], StreamingQuery]
    ) -> None:
        """Run ``job(topic, run)`` on half of a table, then restart from its checkpoint for the rest."""
        topic = self.path(f"delivered/{table}")
        run = self.run()
        for batch, mode in zip(
            self.deliveries(table, 2), (Mode.CATCH_UP, Mode.FINAL), strict=True
        ):
            write_topic(batch, topic)
            job(topic, replace(run, mode=mode)).awaitTermination()

    def _state_partitions(self) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        target_partitions = max(
            _LEAST_STATE_PARTITIONS,
            min(cores, math.ceil(self._input_bytes / _INPUT_BYTES_PER_CORE)),
        )
        return min(target_partitions, shuffle_partitions(self.spark))
