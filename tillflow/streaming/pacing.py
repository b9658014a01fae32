"""Rate-limit a job's backlog by releasing it in ordered slices.

Spark can cap the number of files per micro-batch, but does not read them in a useful order, so rows
would arrive late and changes out of sequence. A paced job reads its own staging directory instead.
The backlog is copied there once, partitioned into slices by time or ``seq``, and released one slice
at a time. This bounds state to a few slices and limits reprocessing after a failure to one. The
output does not depend on the slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillflow.sources.files import Location, spooled, staged

_SLICE_START_COLUMN = "slice_from"

# A file with more rows counts as several files, so that state size does not depend on file size.
_MOST_ROWS_PER_FILE = 2**19


@dataclass(frozen=True)
class PacedInput:
    """A stateless stream of ``rows``, staged in ``folder`` and released in ascending ``order``.

    ``order`` is a time in epoch milliseconds if the input is ``timed``, and ``seq`` otherwise.
    """

    rows: DataFrame
    order: Column
    folder: Location
    timed: bool

    def released(self) -> DataFrame:
        """Return the stream of released rows for the job to read."""
        (self.folder / "released").create()
        reader = self.rows.sparkSession.readStream.option("recursiveFileLookup", "true")
        return reader.schema(self.rows.schema).parquet(f"{self.folder.path}/released")

    def slicer(self, files_per_slice: int | None) -> DataStreamWriter:
        """Return a writer that stages new rows in slices of about ``files_per_slice`` files."""

        def stage_batch(rows: DataFrame, batch_id: int) -> None:
            # Timed rows are already decoded, whereas raw rows are cheaper to rescan than to copy.
            with spooled(rows if self.timed else rows.select(self.order)) as spooled_df:
                effective_files = max(
                    len(spooled_df.inputFiles()),
                    spooled_df.count() / _MOST_ROWS_PER_FILE,
                )
                num_slices = (
                    math.ceil(effective_files / files_per_slice)
                    if files_per_slice
                    else 1
                )
                source_df = spooled_df if self.timed else rows
                sliced_df = source_df.withColumn(
                    _SLICE_START_COLUMN,
                    _slice_start(spooled_df, self.order, num_slices),
                )
                with staged(
                    sliced_df, self.folder, _SLICE_START_COLUMN, transient=True
                ) as staging_dir:
                    staging_dir.move_to(self.folder / f"held/batch={batch_id}")

        return self._writer(stage_batch)

    def forwarder(self) -> DataStreamWriter:
        """Return a writer that resumes from the ``slicer`` checkpoint and releases rows at once."""

        def release_batch(rows: DataFrame, batch_id: int) -> None:
            with staged(rows, self.folder) as staging_dir:
                staging_dir.move_to(self.folder / f"released/batch={batch_id}")

        return self._writer(release_batch)

    def held(self) -> Iterator[tuple[int, Location, Location]]:
        """Yield the start value, current directory and release directory of each pending slice."""
        for batch_name in (self.folder / "held").names("batch="):
            for slice_name in (self.folder / f"held/{batch_name}").names(
                _SLICE_START_COLUMN
            ):
                slice_dirs = (
                    self.folder / f"{stage}/{batch_name}/{slice_name}"
                    for stage in ("held", "released")
                )
                yield int(slice_name.partition("=")[2]), *slice_dirs

    def release_until(self, cutoff: int) -> None:
        """Release every slice that starts at or before ``cutoff``."""
        for start, pending_dir, released_dir in self.held():
            if start <= cutoff:
                pending_dir.move_to(released_dir)

    def _writer(
        self, write_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def write_if_absent(rows: DataFrame, batch_id: int) -> None:
            batch_dirs = (
                self.folder / f"{stage}/batch={batch_id}"
                for stage in ("held", "released")
            )
            if not any(map(Location.exists, batch_dirs)):
                write_batch(rows, batch_id)

        writer = self.rows.writeStream.foreachBatch(write_if_absent)
        return writer.option("checkpointLocation", f"{self.folder.path}/checkpoint")


class QueryGroup(StreamingQuery):
    """A live job and its upstream queries, which run, fail and stop together."""

    def __init__(
        self, job: StreamingQuery, upstream_queries: Sequence[StreamingQuery]
    ) -> None:
        super().__init__(job._jsq)
        self._feeders = upstream_queries

    def processAllAvailable(self) -> None:
        for query in self._feeders:
            query.processAllAvailable()
        super().processAllAvailable()

    def awaitTermination(self, timeout: int | None = None) -> bool | None:
        try:
            while not super().awaitTermination(timeout or 1):
                for error in filter(
                    None, (query.exception() for query in self._feeders)
                ):
                    raise error
                if timeout:
                    return False
        except BaseException:
            self.stop()
            raise
        return True if timeout else None

    def stop(self) -> None:
        for query in self._feeders:
            query.stop()
        super().stop()


def release_in_order(inputs: Iterable[PacedInput]) -> Iterator[int | None]:
    """Release pending slices in steps of at most one per input, yielding before each step.

    The yielded value is a lower bound for the rows of all later steps. It is ``None`` before the
    last step, which is empty if no slices are pending.
    """
    slices = (
        (input_index, *slice_info)
        for input_index, source in enumerate(inputs)
        for slice_info in source.held()
    )
    steps, next_starts = [{}], []
    for input_index, start, pending_dir, released_dir in sorted(
        slices, key=lambda entry: entry[1]
    ):
        if input_index in steps[-1]:
            steps.append({})
            next_starts.append(start)
        steps[-1][input_index] = pending_dir, released_dir
    for step, next_start in zip_longest(steps, next_starts):
        yield next_start
        for pending_dir, released_dir in step.values():
            pending_dir.move_to(released_dir)


def _slice_start(rows: DataFrame, order: Column, num_slices: int) -> Column:
    """Split ``order`` into roughly equal slices and return the lower bound of each row's slice."""
    quantiles = [i / max(num_slices, 1) for i in range(max(num_slices, 1))]
    min_value, boundaries = rows.agg(
        F.min(order), percentile_approx(order, quantiles)
    ).first()

    def build_binary_search(starts: list[int]) -> Column:
        if len(starts) == 1:
            return lit(starts[0]).cast("bigint")
        middle = len(starts) // 2
        lower = build_binary_search(starts[:middle])
        upper = build_binary_search(starts[middle:])
        return when(order >= starts[middle], upper).otherwise(lower)

    return build_binary_search(
        sorted({min_value or 0, *(boundary + 1 for boundary in (boundaries or [])[1:])})
    )
