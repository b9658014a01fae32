"""Typed reads from catalog or JDBC tables, and summary exports to a serving database."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillflow.functions.columns import named

JDBC_PREFIX = "jdbc:"


def camel_case(name: str) -> str:
    """Convert a snake_case name to camelCase, e.g. ``SKU_NAME`` to ``skuName``."""
    first, *rest = name.lower().split("_")
    return first + "".join(word.capitalize() for word in rest)


def read_table(
    spark: SparkSession,
    table_or_query: str,
    schema: StructType | None = None,
    rename: Callable[[str], str] | None = None,
    jdbc: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table or SQL query into a typed DataFrame.

    Columns are renamed first and then cast to ``schema``; values that fail to cast become null.
    Pass Spark's JDBC options as ``jdbc`` to read from an external database. Include the
    ``partitionColumn`` options there to read a large table in parallel.
    """
    is_query = re.match(r"\s*(select|with)\b", table_or_query, re.IGNORECASE)
    if jdbc:
        relation = f"({table_or_query}) selected" if is_query else table_or_query
        df = spark.read.format("jdbc").options(**jdbc, dbtable=relation).load()
    else:
        df = spark.sql(table_or_query) if is_query else spark.table(table_or_query)
    if rename:
        df = df.toDF(*map(rename, df.columns))
    if schema:
        df = df.select(
            *(named(f.name).try_cast(f.dataType).alias(f.name) for f in schema)
        )
    return df


def export_rows(df: DataFrame, address: str) -> None:
    """Append ``df`` to the database table at ``jdbc:URL#NAME``, matching columns by name."""
    url, _, table_name = address.rpartition("#")
    if not url:
        raise ValueError("a database address ends in #NAME, the name of the table")
    df.write.format("jdbc").options(url=url, dbtable=table_name).mode("append").save()
