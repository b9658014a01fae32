"""Helpers for referencing and adding columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tillflow.schemas import DEDUP_KEY_COLUMN

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    The optimizer inlines a plain projection into every downstream filter that uses it, which would
    reparse a JSON document for each predicate. It never inlines a generator such as ``explode``.
    """
    return df.withColumn(name, explode(array(expr)))


def get_delivery_metadata_columns(df: DataFrame) -> list[str]:
    """Return the stream's columns used to detect future timestamps and duplicate deliveries."""
    return [
        name
        for name in ("received_at", DEDUP_KEY_COLUMN)
        if df.isStreaming and name in df.columns
    ]
