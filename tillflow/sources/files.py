"""Atomic, idempotent writes of Parquet directories.

Rows are written to a hidden staging directory, which is then renamed to its batch name. Retrying a
batch is a no-op because the target already exists. Like Spark's own checkpoints, this requires a
file system with atomic renames. Committed data is never deleted or overwritten.
"""

from __future__ import annotations

import copy
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import scratch_root

BASE_BATCH = "batch=base"

# Dictionary encoding takes much of the write time and is not worth it for files read only once.
_TRANSIENT_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._hadoop_path(self.path)
        self._fs = self._hadoop.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return self._on_same_file_system(f"{self.path}/{name}")

    @property
    def parent(self) -> Location:
        return self._on_same_file_system(posixpath.dirname(self.path))

    def is_mounted(self) -> bool:
        """Return whether this path is on a local or network mount rather than distributed storage."""
        return self._fs.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop)

    def create(self) -> None:
        """Create this directory if it does not exist."""
        if not self.exists():
            self._fs.mkdirs(self._hadoop)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._fs.getContentSummary(self._hadoop).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of this directory's entries that start with ``prefix``."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName() for entry in self._fs.listStatus(self._hadoop)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, unless ``target`` already exists."""
        if target.exists():
            return
        target.parent.create()
        if not self._fs.rename(self._hadoop, target._hadoop):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a unique hidden staging path in this directory, and delete it on exit."""
        staging_path = self / f"_staging-{uuid4().hex}"
        try:
            yield staging_path
        finally:
            self._fs.delete(staging_path._hadoop, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically write ``text`` to this file, unless it already exists."""
        self.publish_bytes(text.encode())

    def publish_bytes(self, content: bytes) -> None:
        """Atomically write ``content`` to this file, unless it already exists."""
        if self.exists():
            return
        with self.parent.staging() as staging_file:
            stream = self._fs.create(staging_file._hadoop, False)
            try:
                stream.write(content)
            finally:
                stream.close()
            staging_file.move_to(self)

    def _on_same_file_system(self, path: str) -> Location:
        location = copy.copy(self)
        location.path, location._hadoop = path, self._hadoop_path(path)
        return location


class VersionedDirectory:
    """A directory that can be appended to or overwritten without disrupting concurrent readers.

    The layout is ``revision=N/batch=NAME/*.parquet`` and the highest revision is the current one.
    Only one writer is supported at a time.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder

    def current(self) -> Location | None:
        """Return the latest revision directory, or ``None`` if nothing has been committed."""
        revisions = self._folder.names("revision=")
        return self._folder / revisions[-1] if revisions else None

    def superseded(self) -> list[str]:
        """Return paths of old revisions that new readers no longer open, for retention cleanup."""
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.names("revision=")[:-1]
        ]

    def add(self, staging_dir: Location, batch_name: str) -> None:
        """Append the staged files to the current revision, unless it already has ``batch_name``."""
        staging_dir.move_to(
            (self.current() or self._revision(0)) / f"batch={batch_name}"
        )

    def replace(self, staging_dir: Location) -> None:
        """Commit a new revision containing only the staged files."""
        with self._folder.staging() as revision:
            staging_dir.move_to(revision / BASE_BATCH)
            revision.move_to(self._next())

    def clear(self) -> None:
        """Commit a new, empty revision."""
        self._next().create()

    def _next(self) -> Location:
        current = self.current()
        return self._revision(
            int(current.path.rpartition("=")[2]) + 1 if current else 0
        )

    def _revision(self, number: int) -> Location:
        return self._folder / f"revision={number:09d}"


def new_batch_name() -> str:
    """Generate a unique batch name for a write that is not a retry."""
    return f"once-{uuid4().hex}"


@contextmanager
def staged(
    rows: DataFrame, folder: Location, *partition_by: str, transient: bool = False
) -> Iterator[Location]:
    """Write ``rows`` to a staging directory in ``folder``, and yield it for the caller to commit.

    Set ``transient`` for intermediate data, to favor write speed over file size.
    """
    with folder.staging() as staging_dir:
        _write(rows, staging_dir, *partition_by, transient=transient)
        yield staging_dir


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as temporary Parquet, for joining with a DataFrame derived from them.

    A micro-batch that appears twice in one plan misses Spark's cache, so its stateful operators
    would run again.
    """
    spark = rows.sparkSession
    with Location(spark, scratch_root(spark)).staging() as staging_dir:
        table_dir = staging_dir / "rows"
        _write(rows, table_dir, transient=True)
        yield spark.read.schema(rows.schema).parquet(table_dir.path)


def _write(
    rows: DataFrame, folder: Location, *partition_by: str, transient: bool
) -> None:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    if transient:
        writer.options(**_TRANSIENT_WRITE_OPTIONS)
    writer.partitionBy(list(partition_by)).parquet(folder.path)
