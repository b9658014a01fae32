"""Test the options and rows passed to Spark's Kafka and JDBC connectors, without a broker or database."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tests.support import assert_rows_equal, timestamp_at, create_df
from tillflow import schemas
from tillflow.sources import topics
from tillflow.sources.day_table import write_stats
from tillflow.sources.sql_tables import read_table

BROKERS = "kafka://a.invalid:9092,b.invalid:9092"
KAFKA_RECORD_SCHEMA = (
    "value binary, partition int, offset bigint, timestamp timestamp, "
    "headers array<struct<key: string, value: binary>>"
)


@pytest.fixture
def connector(monkeypatch):
    """Mock Spark I/O to capture options and written rows and return ``connector.source`` on load."""
    mock_connector = SimpleNamespace(options={}, written=None, source=None)

    def mock_options(self, **kwargs):
        mock_connector.options.update(kwargs)
        return self

    def mock_save(self):
        mock_connector.written = [row.asDict() for row in self._df.collect()]

    monkeypatch.setattr(DataFrameReader, "options", mock_options)
    monkeypatch.setattr(DataFrameWriter, "options", mock_options)
    monkeypatch.setattr(DataFrameReader, "load", lambda self: mock_connector.source)
    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    return mock_connector


def test_rows_are_written_as_keyed_json_messages(spark, connector):
    address = topics.topic_address(f"{BROKERS}?kafka.acks=all", "users")
    topics.write_topic(
        create_df(spark, [(7, "F", None)], schemas.USER), address, key="id"
    )
    assert connector.written == [
        {"topic": "users", "key": "7", "value": '{"id":7,"gender":"F"}'}
    ]
    assert connector.options == {
        "kafka.bootstrap.servers": "a.invalid:9092,b.invalid:9092",
        "kafka.acks": "all",
    }


def test_routed_facts_keep_seq_and_timestamp_and_are_deduplicated(
    spark, connector, run, tmp_path
):
    facts = [("orders", seq, '{"id":1}', timestamp_at(seq)) for seq in (7, 8)]
    routed_df = create_df(
        spark,
        facts,
        schemas.struct(schemas.struct(topic=schemas.TEXT), topics.MESSAGE_SCHEMA),
    )
    topics.write_routed(routed_df, BROKERS)
    assert {record["topic"] for record in connector.written} == {"orders"}

    # Simulate a batch retry: the duplicates get new partitions, offsets and broker timestamps.
    records = [
        (
            record["value"].encode(),
            offset % 3,
            offset,
            timestamp_at(500),
            record["headers"],
        )
        for offset, record in enumerate(connector.written * 2)
    ]
    spark.createDataFrame(records, KAFKA_RECORD_SCHEMA).write.parquet(
        f"{tmp_path}/broker"
    )
    connector.source = spark.readStream.schema(KAFKA_RECORD_SCHEMA).parquet(
        f"{tmp_path}/broker"
    )
    fact_schema = schemas.struct(
        id=schemas.LONG, seq=schemas.LONG, received_at=schemas.TIMESTAMP
    )
    stream_df = topics.read_topic(
        spark, f"{BROKERS}/orders", fact_schema, topics.ReadOptions(identities=True)
    )
    run.forward(
        run.expiring(stream_df, "received_at", timedelta(0)), f"{tmp_path}/read"
    ).awaitTermination()
    actual_df = topics.read_topic(spark, f"{tmp_path}/read", fact_schema).select(
        "seq", "received_at"
    )
    assert_rows_equal(actual_df, routed_df.select("seq", "received_at").collect())


def test_partition_and_offset_map_to_unique_seq(spark, connector):
    records = [
        (b"x", partition, offset, timestamp_at(0), None)
        for offset in (0, 1)
        for partition in (0, 1)
    ]
    connector.source = create_df(spark, records, KAFKA_RECORD_SCHEMA)
    lines_df = topics.read_lines(spark, f"{BROKERS}/raw?endingOffsets=latest")
    assert_rows_equal(
        lines_df.select("seq", "line"), [(0, "x"), (1, "x"), (65536, "x"), (65537, "x")]
    )
    assert (
        connector.options.items()
        >= {"subscribe": "raw", "endingOffsets": "latest"}.items()
    )


def test_write_stats_supports_jdbc_sink(spark, connector):
    stats_df = create_df(spark, [("t", 1, 0)], "stt string, ct int, aid int")
    write_stats(
        stats_df, "jdbc:some://serving.invalid/db#keyword_stats", exclude=["aid"]
    )
    assert connector.written == [{"stt": "t", "ct": 1}]
    assert connector.options == {
        "url": "jdbc:some://serving.invalid/db",
        "dbtable": "keyword_stats",
    }


def test_jdbc_query_supports_partitioned_reads(spark, connector):
    connector.source = spark.range(1)
    read_table(spark, "SELECT id FROM t", jdbc={"partitionColumn": "id"})
    assert connector.options == {
        "partitionColumn": "id",
        "dbtable": "(SELECT id FROM t) selected",
    }
