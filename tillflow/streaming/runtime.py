"""Shared runtime for streaming jobs: checkpoints, triggers, rate limiting and watermarks."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from enum import Enum
from functools import cached_property, partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    least,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillflow.functions.columns import named
from tillflow.functions.times import TIME_SHIFT, format_duration, interval, shifted
from tillflow.schemas import DEDUP_KEY_COLUMN
from tillflow.session import concurrently, overridden
from tillflow.sources.files import Location
from tillflow.sources.topics import ReadOptions, create_topics, read_topic, write_topic
from tillflow.streaming.pacing import QueryGroup, PacedInput, release_in_order

# A watermark delay so long that no row is ever late, and a timestamp that still closes all windows.
_UNBOUNDED_LATENESS = timedelta(days=5_000_000)
_END_OF_TIME_MS = 10**15

_CLOCK_DIR = "clock"
_FINAL_HEARTBEAT = "end"
_HEARTBEAT_COLUMN = "_clock_reading"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A mounted filesystem has atomic renames and is already checksummed by Hadoop. Spark's defaults
# would spawn several subprocesses for every state file on it.
_MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
# When slices run back to back, each slice's batch also evicts its state. This requires filtering
# late rows by the previous batch's watermark, and makes no-data micro-batches unnecessary.
_CHAINED_STATEFUL_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# A query copies the session config on startup, so queries must start one at a time.
_query_start_lock = threading.Lock()


class Mode(Enum):
    """``LIVE`` runs indefinitely. ``CATCH_UP`` processes the backlog and stops, ready to resume.

    ``FINAL`` is like ``CATCH_UP`` but marks the input complete: all timeouts fire and the remaining
    windows are written.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    FINAL = "final"


class MicroBatch(NamedTuple):
    """A micro-batch identifier. Its ``name`` is stable across retries and unique across jobs."""

    number: int
    name: str


@dataclass(frozen=True)
class Run:
    """Settings shared by all streaming jobs.

    Attributes:
        checkpoint: Checkpoint location for source offsets and state, from which the job resumes.
        mode: Whether to keep running, catch up, or finish.
        trigger: Interval at which a live job reads new input and checkpoints its progress.
        grace: Extra watermark delay for the job, or for every job in a chain.
        keep_late: Ignore the job's lateness limit, as required to replay stored input. Windows then
            stay open until a ``FINAL`` run.
        most_ahead: Maximum clock skew. A row whose event time is further ahead of its arrival does
            not advance the watermark, which would close all earlier windows. It stays in state
            until its own window closes.
        batch_limit: Process the backlog in ordered slices of about this many files per input; see
            ``pacing``. Does not affect the output. Must be set on the job's first run.
        parsers: Number of JSON parsing tasks, for inputs with few files or partitions.
        state_partitions: Fixed on the first run; defaults to the session's shuffle partitions.
        state_on_disk: Keep state in RocksDB, so that it can exceed the executor heap.
    """

    checkpoint: str
    mode: Mode = Mode.LIVE
    trigger: timedelta = timedelta(seconds=5)
    grace: timedelta = timedelta(0)
    keep_late: bool = False
    most_ahead: timedelta = timedelta(seconds=1)
    batch_limit: int | None = None
    parsers: int | None = None
    state_partitions: int | None = None
    state_on_disk: bool = True

    def child(self, name: str) -> Run:
        """Return a copy with its own checkpoint subdirectory, for one job in a chain."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    @property
    def intake(self) -> ReadOptions:
        return ReadOptions(streaming=True, parsers=self.parsers)

    def read(
        self, spark: SparkSession, topic: str, schema: StructType, trusted: bool = False
    ) -> DataFrame:
        """Read a topic as a streaming DataFrame with the given schema."""
        return read_topic(spark, topic, schema, self.intake, trusted)

    def pinned(self, spark: SparkSession, name: str, value: Any) -> Any:
        """Return ``value`` as saved to JSON on the first run, for config that state depends on."""
        config_file = Location(spark, f"{self.checkpoint}/{name}.json")
        config_file.publish_text(json.dumps(value))
        return json.loads(config_file.read_text())

    def in_order(self, df: DataFrame) -> DataFrame:
        """Register a job's only input, to be paced by ``seq`` instead of event time."""
        return self._paced(df, col("seq"), "rows", timed=False)

    def expiring(
        self,
        df: DataFrame,
        time_col: str,
        lateness: timedelta,
        together: Column | None = None,
    ) -> DataFrame:
        """Apply a watermark used only to evict old state, if eviction is allowed.

        Each such input of a job needs a distinct ``time_col`` name, and that column may be returned
        ``shifted``. Rows with the same ``together`` value, a timestamp no later than their event
        time, share a slice.
        """
        if self._layout(df.sparkSession)["paced"]:
            return self.watermarked(
                df, time_col, lateness, name=time_col, together=together
            )
        if not self.keep_late:
            watermark_time = when(self._is_plausible(df, time_col), col(time_col))
            df = df.filter(col(time_col).isNotNull()).withColumn(
                _HEARTBEAT_COLUMN, watermark_time
            )
            df = _with_event_time(
                df.withWatermark(
                    _HEARTBEAT_COLUMN, format_duration(lateness + self.grace)
                ),
                time_col,
            )
        return _deduplicate_within_watermark(df, time_col)

    def watermarked(
        self,
        df: DataFrame,
        time_col: str,
        lateness: timedelta,
        name: str = "rows",
        together: Column | None = None,
        as_given: bool = False,
        by_wall_clock: bool = False,
    ) -> DataFrame:
        """Drop rows with a null ``time_col`` and apply a watermark delayed by ``lateness``.

        The watermark also follows heartbeats from ``advance_clock`` and ``end_input`` and,
        optionally, the wall clock, so windows can close while the input is idle. Each input of a
        job has its own ``name``, and the slowest one determines the global watermark. If the job
        first ran with ``keep_late``, the time is returned ``shifted`` unless ``as_given`` is set.
        """
        spark = df.sparkSession
        df = df.filter(col(time_col).isNotNull())
        # All rows in a backlog share one processing time, so there is nothing to slice it by.
        if not by_wall_clock:
            df = self._paced(
                df, unix_millis(time_col if together is None else together), name
            )
        adjust_time = (
            shifted if self._layout(spark)["shifted"] and not as_given else col
        )
        payload = struct(
            *(
                adjust_time(time_col).alias(time_col) if c == time_col else named(c)
                for c in df.columns
            )
        )
        watermark_time = when(self._is_plausible(df, time_col), adjust_time(time_col))
        heartbeats_df = self._ticks(spark, by_wall_clock).select(
            adjust_time("tick").alias(_HEARTBEAT_COLUMN)
        )
        delay = _UNBOUNDED_LATENESS if self.keep_late else lateness + self.grace
        watermarked_df = (
            df.select(watermark_time.alias(_HEARTBEAT_COLUMN), payload.alias("_row"))
            .unionByName(heartbeats_df, allowMissingColumns=True)
            .withWatermark(_HEARTBEAT_COLUMN, format_duration(delay))
        )
        # Drop heartbeats with a generator, as a filter would be pushed down below the watermark.
        unpacked = inline(when(col("_row").isNotNull(), array("_row")))
        return _deduplicate_within_watermark(
            _with_event_time(
                watermarked_df.select(_HEARTBEAT_COLUMN, unpacked), time_col
            ),
            time_col,
        )

    def phase(self, spark: SparkSession, period: timedelta) -> timedelta:
        """Return the offset in ``period`` that epoch-aligns windows over ``watermarked`` time."""
        return TIME_SHIFT % period if self._layout(spark)["shifted"] else timedelta(0)

    def forward(
        self,
        df: DataFrame,
        topic: str,
        key: str | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that appends ``df`` to a topic."""
        create_topics(df.sparkSession, topic)
        return self.start(
            df,
            lambda batch_df, batch: write_topic(batch_df, topic, batch.name, key),
            output_mode,
        )

    def start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, MicroBatch], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``df`` to ``write_batch``.

        A batch may be retried, so ``write_batch`` must publish it under ``MicroBatch.name`` to be
        idempotent. It must also evaluate the entire batch, since that is what commits the state.
        """
        spark = df.sparkSession
        end_marker = Location(
            spark, f"{self.checkpoint}/{_CLOCK_DIR}/{_FINAL_HEARTBEAT}"
        )
        if self.mode is not Mode.FINAL and end_marker.exists():
            raise ValueError(
                f"the input of the job at {self.checkpoint} was declared complete"
            )

        writer_id = self.pinned(spark, "writer-id", uuid4().hex[:12])
        inputs = list(self._paced_inputs.values())
        self._paced_inputs.clear()
        use_heartbeats = self.mode is Mode.FINAL and any(
            source.timed for source in inputs
        )
        release_steps = (
            _release_with_heartbeats(spark, self.checkpoint, inputs)
            if use_heartbeats
            else iter(())
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for stateful streams; re-enable it, as the write is a batch query.
            with overridden(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_batch(
                    batch_df, MicroBatch(batch_id, f"{batch_id:09d}-by-{writer_id}")
                )
            # Sources are not polled until this returns, so the next batch sees a complete step.
            next(release_steps, None)

        # A process's first ``foreachBatch`` starts the Py4J callback server and is not thread-safe.
        with _query_start_lock:
            writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        writer.option("checkpointLocation", self.checkpoint)
        self._cut(spark, inputs)
        if use_heartbeats:
            next(release_steps)
            return self._finish(spark, writer)
        if inputs:
            return self._start_paced(spark, writer, inputs)
        if self.mode is Mode.FINAL:
            end_input(spark, self.checkpoint)
        return self._launch(
            spark, writer, self.trigger if self.mode is Mode.LIVE else None
        )

    def _cut(self, spark: SparkSession, inputs: list[PacedInput]) -> None:
        """Stage the backlog in slices and release those that the latest heartbeat has reached."""

        def slice_backlog(source: PacedInput) -> None:
            self._launch(
                spark, source.slicer(self.batch_limit), every=None
            ).awaitTermination()
            if source.timed and (
                heartbeats := _read_heartbeats(spark, self.checkpoint)
            ):
                source.release_until(max(heartbeats))

        concurrently(spark, *(partial(slice_backlog, source) for source in inputs))

    def _finish(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Run a query in which each batch releases the next batch's input, until none is left."""
        query = self._launch(spark, writer, timedelta(0), back_to_back=True)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query

    def _start_paced(
        self, spark: SparkSession, writer: DataStreamWriter, inputs: list[PacedInput]
    ) -> StreamingQuery:
        """Block until the backlog is processed, then stop the query or continue in live mode."""
        trigger_interval = self.trigger if self.mode is Mode.LIVE else timedelta(0)
        query = self._launch(
            spark, writer, trigger_interval, back_to_back=self.mode is Mode.FINAL
        )
        try:
            for _ in release_in_order(inputs):
                query.processAllAvailable()
            query.processAllAvailable()
            if self.mode is Mode.LIVE:
                upstream_queries = [
                    self._launch(spark, source.forwarder(), self.trigger)
                    for source in inputs
                ]
                return QueryGroup(query, upstream_queries)
            if self.mode is Mode.FINAL:
                end_input(spark, self.checkpoint)
        except BaseException:
            query.stop()
            raise
        query.stop()
        return query

    def _launch(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        every: timedelta | None,
        back_to_back: bool = False,
    ) -> StreamingQuery:
        if every is None:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=format_duration(every))
        conf = self._settings(Location(spark, self.checkpoint))
        with _query_start_lock, overridden(
            spark, conf | (_CHAINED_STATEFUL_CONF if back_to_back else {})
        ):
            return writer.start()

    @cached_property
    def _paced_inputs(self) -> dict[str, PacedInput]:
        """Paced inputs registered for the job being defined. Cleared when it starts."""
        return {}

    def _paced(
        self, df: DataFrame, order: Column, name: str, timed: bool = True
    ) -> DataFrame:
        if not self._layout(df.sparkSession)["paced"]:
            return df
        staging_dir = Location(df.sparkSession, f"{self.checkpoint}/inputs/{name}")
        self._paced_inputs[name] = PacedInput(df, order, staging_dir, timed)
        return self._paced_inputs[name].released()

    def _layout(self, spark: SparkSession) -> dict[str, bool]:
        requested_layout = {
            "paced": self.batch_limit is not None,
            "shifted": self.keep_late,
        }
        layout = self.pinned(spark, "layout", requested_layout)
        if requested_layout["paced"] and not layout["paced"]:
            raise ValueError(
                f"the job at {self.checkpoint} was first started without a batch limit"
            )
        return layout

    def _ticks(self, spark: SparkSession, by_wall_clock: bool) -> DataFrame:
        """Return a stream of heartbeat timestamps that advance the watermark."""
        heartbeat_dir = Location(spark, self.checkpoint) / _CLOCK_DIR
        heartbeat_dir.create()
        offset_ms = (
            _UNBOUNDED_LATENESS // timedelta(milliseconds=1) if self.keep_late else 0
        )
        heartbeat_time = timestamp_millis(col("value").cast("bigint") + offset_ms)
        heartbeats_df = spark.readStream.text(heartbeat_dir.path).select(
            heartbeat_time.alias("tick")
        )
        if not by_wall_clock:
            return heartbeats_df
        rate_df = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        return heartbeats_df.union(rate_df.select(current_timestamp()))

    def _is_plausible(self, df: DataFrame, time_col: str) -> Column:
        now = current_timestamp()
        arrival_time = least("received_at", now) if "received_at" in df.columns else now
        return col(time_col) <= arrival_time + interval(self.most_ahead)

    def _settings(self, checkpoint: Location) -> dict[str, str]:
        conf = dict(_ROCKSDB_STATE_CONF) if self.state_on_disk else {}
        if checkpoint.is_mounted():
            conf |= _MOUNTED_CHECKPOINT_CONF
        if self.state_partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return conf


def advance_clock(spark: SparkSession, checkpoint: str, instant: datetime) -> None:
    """Write a heartbeat that advances all of a job's inputs, even idle ones, to ``instant``."""
    _write_heartbeat(spark, checkpoint, int(instant.timestamp() * 1000))


def end_input(spark: SparkSession, checkpoint: str) -> None:
    """Mark the input of the job at ``checkpoint`` as complete."""
    Location(spark, f"{checkpoint}/{_CLOCK_DIR}/{_FINAL_HEARTBEAT}").publish_text(
        str(_END_OF_TIME_MS)
    )


def _write_heartbeat(
    spark: SparkSession, checkpoint: str, epoch_ms: int, name: str | None = None
) -> None:
    Location(spark, f"{checkpoint}/{_CLOCK_DIR}/{name or epoch_ms}").publish_text(
        str(epoch_ms)
    )


def _read_heartbeats(spark: SparkSession, checkpoint: str) -> list[int]:
    heartbeat_dir = Location(spark, checkpoint) / _CLOCK_DIR
    return [
        int((heartbeat_dir / name).read_text())
        for name in heartbeat_dir.names()
        if name[0] not in "._"
    ]


def _release_with_heartbeats(
    spark: SparkSession, checkpoint: str, inputs: list[PacedInput]
) -> Iterator[None]:
    """Release bounded input one step per batch, sending each step's end heartbeat one batch early.

    A heartbeat closes windows and evicts state in the next batch, but only makes rows late in the
    batch after that. Each step is therefore finalized in its own batch, and a join buffers only the
    right-side rows that a later step can match. Every heartbeat gets a unique file name so that it
    triggers a batch.
    """
    for next_start in release_in_order(inputs):
        if next_start is None:
            end_input(spark, checkpoint)
        step_end_ms = _END_OF_TIME_MS if next_start is None else next_start - 1
        _write_heartbeat(spark, checkpoint, step_end_ms, uuid4().hex)
        yield
    _write_heartbeat(spark, checkpoint, _END_OF_TIME_MS, uuid4().hex)


def _with_event_time(df: DataFrame, time_col: str) -> DataFrame:
    """Mark ``time_col`` as the event time; only the heartbeat column advances the watermark."""
    return df.withMetadata(time_col, df.schema[_HEARTBEAT_COLUMN].metadata).drop(
        _HEARTBEAT_COLUMN
    )


def _deduplicate_within_watermark(df: DataFrame, time_col: str) -> DataFrame:
    """Drop duplicates caused by producer retries. The watermark bounds the deduplication state."""
    if DEDUP_KEY_COLUMN not in df.columns:
        return df
    return df.dropDuplicates([DEDUP_KEY_COLUMN, time_col]).drop(DEDUP_KEY_COLUMN)
