"""Warehouse source tables, stored as one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow import schemas
from tillflow.functions.days import Days
from tillflow.operators.lookups import Dimensions
from tillflow.operators.orders import LINE_BOUNDS, Bounds, order_lines
from tillflow.operators.products import LINE_AMOUNT_COLUMN, product_events
from tillflow.session import apply_planner_defaults
from tillflow.sources.files import Location
from tillflow.sources.topics import ReadOptions

TABLE_SCHEMAS = {
    "log_lines": schemas.LOG_LINE,
    "page_log": schemas.PAGE_VIEW,
    "db_changes": schemas.CAPTURED_CHANGE,
    "route_rules": schemas.RULE_CHANGE,
    "order_info": schemas.ORDER,
    "order_detail": schemas.ORDER_DETAIL,
    "payment_info": schemas.PAYMENT,
    "sku_actions": schemas.SKU_ACTION,
    "dim_user_info": schemas.USER,
    "dim_sku_info": schemas.SKU,
    "dim_lookup": schemas.LOOKUP,
    "search_words": schemas.SEARCH_WORD,
}

PRODUCT_DIMENSIONS = ("skus", "spus", "trademarks", "categories")

# Compressed JSON is slow to parse for its size, and a scan has at most one task per row group.
_MIN_BYTES_PER_PARSE_TASK = 2**18
_BYTES_PER_ROW_GROUP = 2**23


class ShopTables:
    """Reader for the ``NAME.parquet`` tables in a directory, using their declared schemas."""

    def __init__(
        self, spark: SparkSession, folder: str, days: Days | None = None
    ) -> None:
        apply_planner_defaults(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._days = days

    def around(self, days: Days | None) -> ShopTables:
        """Return a reader that filters page views and facts to those relevant to ``days``."""
        return ShopTables(self.spark, self.folder, days)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def size(self, table: str) -> int:
        """Return the table's storage size in bytes."""
        return Location(self.spark, self.path(table)).size()

    def is_larger_than(self, table: str, size_bytes: int) -> bool:
        return self.size(table) > size_bytes

    def read(self, table: str) -> DataFrame:
        df = self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))
        if self._days and table == "page_log":
            return df.filter(self._days.near_epoch_ms("ts"))
        if self._days and table == "payment_info":
            # Payments without a valid event time fall back to their ingestion time.
            return df.filter(
                self._days.near_text("create_time")
                | self._days.near_instant("received_at")
            )
        if self._days and "create_time" in df.columns:
            return df.filter(self._days.near_text("create_time"))
        return df

    def parsers(self, *tables: str) -> int | None:
        """Return the number of parse tasks to use if scanning the tables would leave cores idle."""
        total_bytes = sum(map(self.size, tables))
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = min(cores, total_bytes // _MIN_BYTES_PER_PARSE_TASK)
        return (
            num_tasks
            if num_tasks > 1 and total_bytes < cores * _BYTES_PER_ROW_GROUP
            else None
        )

    def read_to_parse(self, table: str) -> DataFrame:
        """Read a table of JSON text, repartitioning it if needed for parallel parsing."""
        return ReadOptions(parsers=self.parsers(table)).dealt_out(self.read(table))

    def order_lines(self, bounds: Bounds = LINE_BOUNDS) -> DataFrame:
        """Join the stored orders to their order lines."""
        return order_lines(self.read("order_info"), self.read("order_detail"), bounds)

    def product_events(self, amount_column: str = LINE_AMOUNT_COLUMN) -> DataFrame:
        """Return all SKU-level events from the stored tables."""
        pages, actions, payments = map(
            self.read, ("page_log", "sku_actions", "payment_info")
        )
        return product_events(
            pages, actions, self.order_lines(), payments, amount_column
        )

    def dimensions(self, *kinds: str, **ids: DataFrame) -> Dimensions:
        """Read the current snapshot of the given dimensions, or of all six by default.

        Each dimension named in ``ids`` is filtered to the given IDs.
        """
        readers = {
            "users": lambda: self.read("dim_user_info"),
            "provinces": lambda: self._lookup("province", "name"),
            "skus": lambda: self.read("dim_sku_info"),
            "spus": lambda: self._lookup("spu", "spu_name"),
            "trademarks": lambda: self._lookup("trademark", "tm_name"),
            "categories": lambda: self._lookup("category3", "name"),
        }
        dim_dfs = {kind: readers[kind]() for kind in kinds or readers}
        for kind, ids_df in ids.items():
            dim_dfs[kind] = dim_dfs[kind].join(ids_df.distinct(), "id", "left_semi")
        return Dimensions(**dim_dfs)

    def _lookup(self, dim: str, name_column: str) -> DataFrame:
        return (
            self.read("dim_lookup")
            .filter(col("dim") == dim)
            .withColumnRenamed("name", name_column)
        )
