"""Helpers for running streaming SQL queries over topics."""

from __future__ import annotations

import threading
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillflow.streaming.runtime import Run

# Temp view names are session-scoped, so only one job at a time may register and resolve a view.
_view_lock = threading.Lock()


def create_topic_view(
    spark: SparkSession,
    view_name: str,
    topic: str,
    schema: StructType,
    time: Column,
    lateness: timedelta,
    run: Run,
    as_given: bool = True,
) -> None:
    """Register a topic as a streaming temp view, with ``time`` as its ``event_time`` column.

    Malformed messages and rows where ``time`` is null are dropped. See ``Run.watermarked`` for
    the meaning of ``as_given``.
    """
    df = run.read(spark, topic, schema).withColumn("event_time", time)
    run.watermarked(
        df, "event_time", lateness, as_given=as_given
    ).createOrReplaceTempView(view_name)


def query_topic(
    spark: SparkSession,
    query: str,
    view_name: str,
    topic: str,
    schema: StructType,
    time: Column,
    lateness: timedelta,
    run: Run,
    as_given: bool = True,
) -> DataFrame:
    """Return the streaming DataFrame for a SQL ``query`` over a topic.

    The view is registered with ``create_topic_view`` and dropped once the query is resolved.
    """
    with _view_lock:
        create_topic_view(
            spark, view_name, topic, schema, time, lateness, run, as_given
        )
        try:
            return spark.sql(query)
        finally:
            spark.catalog.dropTempView(view_name)


def sql_job(
    spark: SparkSession,
    topic: str,
    output: str,
    run: Run,
    schema: StructType,
    time: str,
    query: str,
    view: str = "topic",
    lateness: timedelta = timedelta(seconds=1),
) -> StreamingQuery:
    """Run a SQL query over ``topic`` and append the result to the ``output`` topic.

    The input is registered as the temp view ``view``, with ``event_time`` computed from the SQL
    expression ``time``. Queries that group by ``window(event_time, ...)`` emit each row once, when
    its window closes.
    """
    result_df = query_topic(
        spark, query, view, topic, schema, expr(time), lateness, run
    )
    return run.forward(result_df, output)
