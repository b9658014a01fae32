"""Append-only topics, identified by an address.

``kafka://host:port[,host:port]/name[?option=value&...]``
    A Kafka topic of JSON messages. Accepts any Spark Kafka connector option, such as
    ``startingOffsets=latest`` or ``maxOffsetsPerTrigger=100000``. Writes are at-least-once.
    ``seq`` and ``received_at`` are sent as headers to preserve order and time across partitions.
``json:PATH``
    A directory of JSON messages, stored in Parquet files with their sequence numbers and
    timestamps, as on a broker. Writes are exactly-once.
``lines:PATH``
    A stored table of raw lines, read as a topic of JSON messages.
``PATH``
    A Parquet file or directory of typed rows, which supports column pruning.
    Writes are exactly-once.

``received_at`` is never part of the JSON payload: it is carried as the message timestamp. If a
message has no ``seq``, its position in the topic is used instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    get,
    lit,
    shiftleft,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillflow.functions.json import expand_json_column, to_json_object
from tillflow.schemas import (
    DEDUP_KEY_COLUMN,
    TIMESTAMP,
    LOG_LINE,
    LONG,
    POSITION_COLUMN,
    TEXT,
    omit,
    struct,
)
from tillflow.sources.files import Location, new_batch_name, staged

KAFKA = "kafka://"
JSON_PREFIX = "json:"
LINES_PREFIX = "lines:"

MESSAGE_SCHEMA = struct(seq=LONG, value=TEXT, received_at=TIMESTAMP)

# Kafka offsets are only unique within a partition, so the low bits of ``seq`` hold the partition.
_PARTITION_BITS = 16

# Upper bound on the size of an empty (footer-only) Parquet file.
_EMPTY_FILE_BYTES = 4096


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a topic.

    Attributes:
        streaming: Read the topic as a stream instead of as a batch of its current contents.
        parsers: Repartition text across this many tasks before parsing. This costs a shuffle, but
            helps when the topic has too few files or partitions to use all cores.
        positions: Add the column ``schemas.POSITION_COLUMN``.
        identities: Add the column ``schemas.DEDUP_KEY_COLUMN``. Use this for topics in which a
            repeated ``seq`` indicates a redelivered message, such as routed facts.
    """

    streaming: bool = False
    parsers: int | None = None
    positions: bool = False
    identities: bool = False

    def dealt_out(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into ``parsers`` partitions, if set."""
        return rows.repartition(self.parsers) if self.parsers else rows


BATCH_READ_OPTIONS = ReadOptions()


def read_topic(
    spark: SparkSession,
    address: str,
    schema: StructType,
    read_options: ReadOptions = BATCH_READ_OPTIONS,
    trusted: bool = False,
) -> DataFrame:
    """Read a topic with the given schema, skipping messages that are not JSON objects.

    Set ``trusted`` for faster decoding if ``write_topic`` wrote every message with this schema.
    """
    if not is_message_topic(address):
        return _read_files(spark, address, schema, read_options)
    return decode_messages(read_messages(spark, address, read_options), schema, trusted)


def decode_messages(
    messages: DataFrame, schema: StructType, trusted: bool = False
) -> DataFrame:
    """Decode the output of ``read_messages`` into typed rows, as returned by ``read_topic``."""
    messages = messages.withColumnRenamed("seq", "_message_seq")
    rows = expand_json_column(messages, "value", omit(schema, "received_at"), trusted)
    if "seq" in schema.names:
        rows = rows.withColumn("seq", coalesce("seq", "_message_seq"))
    return rows.select(
        *schema.names,
        *(n for n in (POSITION_COLUMN, DEDUP_KEY_COLUMN) if n in rows.columns),
    )


def read_lines(
    spark: SparkSession, address: str, read_options: ReadOptions = BATCH_READ_OPTIONS
) -> DataFrame:
    """Read a raw text topic as the columns ``seq``, ``line`` and ``received_at``."""
    if not is_message_topic(address):
        return read_options.dealt_out(
            _read_files(spark, address, LOG_LINE, read_options)
        )
    return read_messages(spark, address, read_options).withColumnRenamed(
        "value", "line"
    )


def read_messages(
    spark: SparkSession, address: str, read_options: ReadOptions = BATCH_READ_OPTIONS
) -> DataFrame:
    """Read a topic's messages without decoding them. Topics of typed rows are not supported."""
    if address.startswith(LINES_PREFIX):
        lines = read_lines(spark, address.removeprefix(LINES_PREFIX), read_options)
        return lines.withColumnRenamed("line", "value")
    if not address.startswith(KAFKA):
        return read_options.dealt_out(
            _read_files(
                spark, address.removeprefix(JSON_PREFIX), MESSAGE_SCHEMA, read_options
            )
        )
    topic, kafka_options = _parse_kafka_address(address)
    reader = (spark.readStream if read_options.streaming else spark.read).format(
        "kafka"
    )
    reader.options(
        **{"subscribe": topic, "startingOffsets": "earliest", **kafka_options}
    )
    reader.option("includeHeaders", "true")
    if read_options.parsers:
        reader.option("minPartitions", read_options.parsers)
    offset_seq = shiftleft("offset", _PARTITION_BITS) + col("partition")
    dedup_key = coalesce(_get_kafka_header("seq"), -1 - offset_seq)
    return reader.load().select(
        coalesce(_get_kafka_header("seq"), offset_seq).alias("seq"),
        col("value").cast("string"),
        coalesce(timestamp_micros(_get_kafka_header("received_at")), "timestamp").alias(
            "received_at"
        ),
        *([dedup_key.alias(DEDUP_KEY_COLUMN)] if read_options.identities else []),
        *([col("offset").alias(POSITION_COLUMN)] if read_options.positions else []),
    )


def write_topic(
    rows: DataFrame, address: str, batch: str | None = None, key: str | None = None
) -> None:
    """Append ``rows`` to a topic. File-based topics skip a ``batch`` name that already exists.

    For Kafka, rows with the same value in the ``key`` column go to the same partition.
    """
    if is_message_topic(address):
        value = to_json_object(
            *[name for name in rows.columns if name != "received_at"]
        )
        _write_messages(rows, value, address, batch, key)
    else:
        _write_files(rows, address, batch)


def write_lines(lines: DataFrame, address: str, batch: str | None = None) -> None:
    """Append the ``line`` column to a raw text topic, unchanged."""
    if is_message_topic(address):
        _write_messages(lines, col("line"), address, batch, key=None)
    else:
        _write_files(lines.select(*LOG_LINE.names), address, batch)


def write_routed(messages: DataFrame, root: str, batch: str | None = None) -> None:
    """Append each message's ``value`` to the JSON topic under ``root`` given by its ``topic``."""
    if root.startswith(KAFKA):
        _send(messages.select("topic", "value", *_build_kafka_headers(messages)), root)
        return
    folder = Location(messages.sparkSession, root.removeprefix(JSON_PREFIX))
    batch = batch or new_batch_name()
    with staged(
        messages.select("topic", *MESSAGE_SCHEMA.names), folder, "topic"
    ) as staging_dir:
        for topic in staging_dir.names("topic="):
            (staging_dir / topic).move_to(folder / f"{topic}/batch={batch}")


def topic_address(root: str, name: str, json: bool = False) -> str:
    """Build the address of topic ``name`` under ``root``, a Kafka URL or a directory."""
    if root.startswith(KAFKA):
        return urlsplit(root)._replace(path=name).geturl()
    prefix = JSON_PREFIX if json and not root.startswith(JSON_PREFIX) else ""
    return f"{prefix}{root.rstrip('/')}/topic={name}"


def create_topics(spark: SparkSession, *addresses: str) -> None:
    """Create topic directories so that readers can start before the first row is written."""
    for address in addresses:
        if not address.startswith((KAFKA, LINES_PREFIX)):
            Location(spark, address.removeprefix(JSON_PREFIX)).create()


def is_message_topic(address: str) -> bool:
    """Return whether the topic holds text messages rather than typed rows."""
    return address.startswith((KAFKA, JSON_PREFIX, LINES_PREFIX))


def _parse_kafka_address(address: str) -> tuple[str, dict[str, str]]:
    """Parse a Kafka address into the topic name and connector options."""
    url = urlsplit(address)
    options = {"kafka.bootstrap.servers": url.netloc, **dict(parse_qsl(url.query))}
    return url.path.strip("/"), options


def _read_files(
    spark: SparkSession, path: str, schema: StructType, read_options: ReadOptions
) -> DataFrame:
    reader = (spark.readStream if read_options.streaming else spark.read).schema(schema)
    rows = reader.option("recursiveFileLookup", "true").parquet(path)
    if read_options.identities and schema is MESSAGE_SCHEMA:
        position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        rows = rows.withColumn(DEDUP_KEY_COLUMN, coalesce("seq", position_hash))
    return (
        rows.withColumn(POSITION_COLUMN, col("_metadata.row_index"))
        if read_options.positions
        else rows
    )


def _write_files(rows: DataFrame, path: str, batch: str | None) -> None:
    folder = Location(rows.sparkSession, path)
    with staged(rows, folder) as staging_dir:
        # Skip empty batches to avoid triggering downstream jobs unnecessarily.
        if staging_dir.size() > _EMPTY_FILE_BYTES or _has_rows(staging_dir, rows):
            staging_dir.move_to(folder / f"batch={batch or new_batch_name()}")


def _has_rows(staging_dir: Location, source_df: DataFrame) -> bool:
    files = [f"{staging_dir.path}/{name}" for name in staging_dir.names("part-")]
    return (
        not source_df.sparkSession.read.schema(source_df.schema)
        .parquet(*files)
        .isEmpty()
    )


def _write_messages(
    rows: DataFrame, value: Column, address: str, batch: str | None, key: str | None
) -> None:
    if address.startswith(KAFKA):
        key_columns = [col(key).cast("string").alias("key")] if key else []
        topic = lit(_parse_kafka_address(address)[0]).alias("topic")
        _send(
            rows.select(
                topic, *key_columns, value.alias("value"), *_build_kafka_headers(rows)
            ),
            address,
        )
        return
    if address.startswith(LINES_PREFIX):
        raise ValueError(f"{address} can only be read")
    seq_columns = ["seq"] if "seq" in rows.columns else []
    received_at = (
        col("received_at") if "received_at" in rows.columns else current_timestamp()
    )
    messages = rows.select(
        *seq_columns, value.alias("value"), received_at.alias("received_at")
    )
    _write_files(messages, address.removeprefix(JSON_PREFIX), batch)


def _build_kafka_headers(rows: DataFrame) -> list[Column]:
    """Build the Kafka headers column from ``seq`` and ``received_at``, where present."""
    header_values = {"seq": col("seq"), "received_at": unix_micros("received_at")}
    headers = [
        F.struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
        if name in rows.columns
    ]
    return [array(*headers).alias("headers")] if headers else []


def _get_kafka_header(name: str) -> Column:
    first_match = get(F.filter("headers", lambda header: header["key"] == name), 0)
    return first_match["value"].cast("string").try_cast("bigint")


def _send(records: DataFrame, address: str) -> None:
    _, options = _parse_kafka_address(address)
    records.write.format("kafka").options(**options).mode("append").save()
