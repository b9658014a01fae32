"""Shared helpers for building test data and comparing results."""

from __future__ import annotations

import io
import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow.functions.times import SHOP_ZONE
from tillflow.schemas import RULE_CHANGE

# Test timestamps are offsets in seconds from this time, midnight in the shop's time zone.
START = datetime(2024, 3, 8, tzinfo=SHOP_ZONE)
START_MS = int(START.timestamp()) * 1000

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def assert_rows_equal(actual: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = to_multiset(actual.collect())
    expected_counts = to_multiset(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {list(extra)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(actual: DataFrame, sql: str, input_dir: str) -> None:
    """Assert that the schema and rows match ``sql`` run on the tables in ``input_dir``."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        spark_types = [_SPARK_TYPE_NAMES.get(name, name) for name in duckdb_types]
        assert actual.dtypes == list(zip(expected.columns, spark_types, strict=True))
        assert_rows_equal(actual, expected.fetchall())


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Fields missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def local_time_string(seconds: float) -> str:
    return timestamp_at(seconds).strftime("%Y-%m-%d %H:%M:%S")


def page(
    seq: int, mid: str, seconds: float | None, last: str | None = None, **fields
) -> dict:
    """Build a page view. ``last`` is the previous page ID, or None for an entry page."""
    common = {
        name: fields.pop(name)
        for name in ("ch", "is_new", "uid", "vc")
        if name in fields
    }
    return {
        "seq": seq,
        "mid": mid,
        "common": common,
        "displays": fields.pop("displays", None),
        "page": {"page_id": "home", "last_page_id": last, **fields},
        "ts": None if seconds is None else START_MS + round(seconds * 1000),
        "received_at": timestamp_at(seconds or 0),
    }


def make_fact(row_id: int, event_time: float | str | None, **fields) -> dict:
    """Build an order, line, payment or action; ``event_time`` is seconds from START or a string."""
    is_offset = isinstance(event_time, int | float)
    amounts = {
        name: Decimal(v)
        for name, v in fields.items()
        if "amount" in name and v is not None
    }
    return {
        "id": row_id,
        "create_time": local_time_string(event_time) if is_offset else event_time,
        "received_at": timestamp_at(event_time if is_offset else 0),
        **fields,
        **amounts,
    }


def make_cdc_record(
    seq: int, table: str, op: str, after: str | None, before: str | None = None
) -> dict:
    """Build a CDC record for a table in the shop database."""
    return {
        "seq": seq,
        "topic": f"server.shop.{table}",
        "op": op,
        "before_json": before,
        "after_json": after,
        "received_at": timestamp_at(seq),
    }


def rule(seq: int, op: str, table: str, *sink: str) -> dict:
    """Build a routing rule version for inserts into ``table``.

    ``sink`` holds the sink type, table, columns and key, in that order.
    """
    return dict(zip(RULE_CHANGE.names, (seq, op, table, "insert", *sink), strict=False))


def log_line(mid: str, is_new: str | None = None, **fields) -> str:
    """Build a valid clickstream log line."""
    return json.dumps(
        {"common": {"mid": mid, "is_new": is_new}, "ts": START_MS, **fields}
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the executed plan once ``df`` is collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict]:
    """Run ``check`` in a thread pool for every selected test case in the requesting module.

    Small Spark jobs spend most of their time planning on one core, so running them concurrently
    is faster. Yields futures keyed by pytest node ID, so each test waits only for its own result.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            case.nodeid: pool.submit(check, **case.callspec.params) for case in cases
        }
        pool.shutdown(cancel_futures=True)
