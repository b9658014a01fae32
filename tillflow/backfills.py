"""Batch jobs that backfill or repair warehouse layers from the shop's source tables.

All jobs are idempotent: each overwrites its output, or the date partitions that the input covers.
Jobs that accept ``days`` read and overwrite only that range; by default they rebuild all dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import MAXYEAR, MINYEAR, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    substring,
    unix_seconds,
    year,
)

from tillflow import schemas
from tillflow.codes import SHOP_DATABASE
from tillflow.functions.days import Days
from tillflow.functions.times import DAY, interval, shop_date
from tillflow.operators import (
    catalog,
    lateness,
    logs,
    orders,
    routing,
    sketches,
    summaries,
)
from tillflow.operators.history import (
    UNCHAINED_REASONS,
    find_broken_chains,
    parse_order_inserts,
)
from tillflow.operators.lookups import with_province
from tillflow.operators.orders import LINE_BOUNDS, Bounds
from tillflow.operators.products import LINE_AMOUNT_COLUMN
from tillflow.session import cached
from tillflow.sources.day_table import TARGET_FILE_BYTES, DayTable, replace_stats
from tillflow.sources.dimension_store import DimensionStore
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.shop_tables import PRODUCT_DIMENSIONS, TABLE_SCHEMAS, ShopTables
from tillflow.sources.snapshots import replace_snapshot
from tillflow.sources.topics import read_topic


def quarantine_lines(tables: ShopTables, quarantine_path: str) -> DataFrame:
    """Quarantine invalid log lines with their rejection reasons, and return them."""
    classified_df = logs.classify_lines(
        tables.read_to_parse("log_lines"), logs.CLAIM_FIELDS
    )
    return replace_snapshot(logs.get_dirty_lines(classified_df), quarantine_path)


def store_typed_log(tables: ShopTables, table: str, quarantine_path: str) -> DataFrame:
    """Write valid log lines to a flattened, typed table and return it. Quarantine the rest."""
    classified_df = logs.classify_lines(tables.read_to_parse("log_lines"))
    with cached(
        logs.flatten_records(classified_df, "line", "reason", "received_at")
    ) as flattened_df:
        replace_snapshot(logs.get_dirty_lines(flattened_df), quarantine_path)
        return replace_snapshot(
            logs.get_clean_records(flattened_df).drop("received_at"), table
        )


def store_typed_orders(
    tables: ShopTables, table: str, quarantine_path: str
) -> DataFrame:
    """Write valid CDC order inserts to a typed table and return it. Quarantine invalid inserts."""
    order_columns = schemas.omit(schemas.ORDER, "received_at").names
    derived_columns = ["create_date", "create_hour", "create_ts"]
    with cached(parse_order_inserts(tables.read_to_parse("db_changes"))) as inserts_df:
        invalid_df = inserts_df.filter(~col("usable")).select(
            *schemas.CAPTURED_CHANGE.names
        )
        replace_snapshot(invalid_df, quarantine_path)
        return replace_snapshot(
            inserts_df.filter("usable").select("seq", *order_columns, *derived_columns),
            table,
        )


def store_order_lines(
    tables: ShopTables,
    table: str,
    bounds: Bounds = LINE_BOUNDS,
    days: Days | None = None,
) -> DayTable:
    """Write orders joined to their lines, partitioned by order date."""
    lag_s = unix_seconds("detail_time") - unix_seconds("order_time")
    scan_range = days and replace(
        days, margin=max(abs(bounds.lower), abs(bounds.upper))
    )
    order_lines_df = (
        tables.around(scan_range)
        .order_lines(bounds)
        .select(
            "detail_id",
            "order_id",
            "sku_id",
            "sku_num",
            "user_id",
            "province_id",
            "split_total_amount",
            "total_amount",
            "create_time",
            lag_s.cast("int").alias("lag_s"),
        )
    )
    return _overwrite_day_partitions(order_lines_df, table, days, "create_time")


def store_wide_orders(
    tables: ShopTables, table: str, as_of: date | None = None, days: Days | None = None
) -> DayTable:
    """Write enriched order lines, partitioned by order date."""
    wide_orders_df = orders.order_wide(
        tables.around(days).order_lines(), tables.dimensions(), as_of
    )
    return _overwrite_day_partitions(wide_orders_df, table, days, "create_time")


def store_wide_payments(
    tables: ShopTables, table: str, as_of: date | None = None, days: Days | None = None
) -> DayTable:
    """Write payments joined to their enriched order lines, partitioned by order date."""
    tables = tables.around(days)
    wide_orders_df = orders.order_wide(tables.order_lines(), tables.dimensions(), as_of)
    payments_df = orders.parse_payments(tables.read("payment_info"))
    wide_payments_df = orders.payment_wide(
        orders.with_order_time(wide_orders_df), payments_df
    )
    return _overwrite_day_partitions(
        wide_payments_df.select(*schemas.PAYMENT_WIDE.names),
        table,
        days,
        "order_create_time",
    )


def store_visitor_stats(
    tables: ShopTables, table: str, days: Days | None = None
) -> DayTable:
    """Rebuild the visitor summary."""
    measures_df = summaries.all_visitor_measures(tables.around(days).read("page_log"))
    return _overwrite_day_partitions(summaries.visitor_stats(measures_df), table, days)


def store_keyword_stats(
    tables: ShopTables, table: str, days: Days | None = None
) -> DayTable:
    """Rebuild the keyword summary."""
    pages_df = tables.around(days).read("page_log")
    keywords_df = summaries.extract_search_words(pages_df, tables.read("search_words"))
    return _overwrite_day_partitions(summaries.keyword_stats(keywords_df), table, days)


def store_product_stats(
    tables: ShopTables,
    table: str,
    amount: str = LINE_AMOUNT_COLUMN,
    days: Days | None = None,
) -> DayTable:
    """Rebuild the product summary."""
    stats_df = summaries.product_stats(tables.around(days).product_events(amount))
    dimensions = tables.dimensions(*PRODUCT_DIMENSIONS)
    return _overwrite_day_partitions(
        summaries.enrich_product_stats(stats_df, dimensions), table, days
    )


def store_province_stats(
    tables: ShopTables,
    table: str,
    amount: str = LINE_AMOUNT_COLUMN,
    until: datetime | None = None,
    days: Days | None = None,
) -> DayTable:
    """Rebuild the province summary, using only rows received before ``until`` if given."""
    tables = tables.around(days)
    cutoff_filter = col("received_at") < until if until else lit(True)
    orders_df, details_df = (
        tables.read(name).filter(cutoff_filter)
        for name in ("order_info", "order_detail")
    )
    return _overwrite_day_partitions(
        _compute_province_stats(tables, orders_df, details_df, amount), table, days
    )


def repair_province_stats(
    tables: ShopTables, table: str, since: datetime, amount: str = LINE_AMOUNT_COLUMN
) -> list[date]:
    """Recompute the province summary partitions that rows received from ``since`` on may affect.

    These partitions are rebuilt from all rows, so new rows still join to rows received earlier.
    Returns the recomputed dates.
    """
    orders_df = tables.read("order_info")
    details_df = tables.read("order_detail")
    is_new = col("received_at") >= since
    affected_dates = _get_affected_order_dates(
        orders_df.filter(is_new), details_df.filter(is_new)
    )
    if affected_dates:
        # Valid timestamps sort lexicographically, so this filter is pushed down to the scans and
        # skips files for other dates.
        start_date = max(affected_dates[0], date.min + DAY) - DAY
        end_date = min(affected_dates[-1], date.max - DAY) + DAY
        in_scan_range = col("create_time").between(
            f"{start_date} 00:00:00", f"{end_date} 23:59:59"
        )
        is_affected_date = substring("create_time", 1, 10).isin(
            [str(day) for day in affected_dates]
        )
        stats_df = _compute_province_stats(
            tables,
            orders_df.filter(in_scan_range & is_affected_date),
            details_df.filter(in_scan_range),
            amount,
        )
        replace_stats(stats_df, table, affected_dates)
    return affected_dates


def compact_closed_days(
    summary_table: DayTable, first_open_day: date, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files that a streaming job wrote to partitions before ``first_open_day``.

    Returns each partition's original segment count, and its file counts before and after.
    """
    before_df = summary_table.layout().withColumnRenamed("file_ct", "files_before")
    summary_table.compact(first_open_day, file_bytes)
    after_df = summary_table.layout().select("dt", col("file_ct").alias("files_after"))
    return before_df.join(after_df, "dt").withColumn(
        "closed", col("dt") < first_open_day
    )


def search_catalog(
    tables: ShopTables, index_path: str, dictionary: str | None = None
) -> DataFrame:
    """Write an inverted index of SKU names, and return the number of SKUs matching each search.

    ``dictionary`` is a table of words that overrides the shop's ``search_words`` table.
    """
    dictionary_df = read_topic(
        tables.spark, dictionary or tables.path("search_words"), schemas.SEARCH_WORD
    )
    index_df = replace_snapshot(
        catalog.build_inverted_index(tables.read("dim_sku_info"), dictionary_df),
        index_path,
    )
    return catalog.count_search_results(
        tables.read("page_log"), index_df, dictionary_df
    )


def audit_change_feed(
    tables: ShopTables,
    quarantine_path: str,
    database: str = SHOP_DATABASE,
    keys: Sequence[str] = ("pickup_point.point_code",),
) -> DataFrame:
    """Return the CDC records that fail per-key continuity checks.

    Records that cannot be parsed or have no key are also quarantined verbatim. ``keys`` lists, as
    ``table.field``, the tables whose primary key is not ``id``.
    """
    key_fields = dict(key.split(".", 1) for key in keys)
    violations_df = find_broken_chains(
        tables.read_to_parse("db_changes"), database, key_fields
    )
    malformed_df = violations_df.filter(col("reason").isin(*UNCHAINED_REASONS))
    replace_snapshot(
        malformed_df.select(*schemas.CAPTURED_CHANGE.names, "reason"), quarantine_path
    )
    return violations_df.select(
        "seq", "table_name", "row_key", "reason", "previous_seq"
    )


def store_device_sketches(tables: ShopTables, table: str) -> DayTable:
    """Write one cardinality sketch of active devices per day and channel."""
    sketch_table = DayTable(tables.spark, table)
    sketch_table.replace_days(
        sketches.build_daily_device_sketches(tables.read("page_log"))
    )
    return sketch_table


def replay_page_windows(
    tables: ShopTables,
    late_rows_path: str,
    allowed_lateness: timedelta = timedelta(seconds=10),
) -> DataFrame:
    """Compute windowed page stats as a streaming job would, saving the late rows it would drop."""
    pages_df = tables.read("page_log")
    late_df = replace_snapshot(
        lateness.find_late_pages(pages_df, allowed_lateness), late_rows_path
    )
    return lateness.on_time_page_stats(pages_df, late_df, allowed_lateness)


def replay_routing(tables: ShopTables, output_path: str) -> DataFrame:
    """Replay the full CDC feed with the current routing rules, and return counts by outcome.

    The output at ``output_path`` is partitioned by outcome, then by sink table.
    """
    rules_df = routing.get_current_rules(tables.read("route_rules"))
    routed_df = routing.replay_routes(tables.read_to_parse("db_changes"), rules_df)
    output_df = routed_df.withColumn("sink", col("sink_table"))
    return routing.count_change_outcomes(
        replace_snapshot(output_df, output_path, "outcome", "sink")
    )


def create_dimension_tables(tables: ShopTables, store: DimensionStore) -> DataFrame:
    """Create missing tables required by inserted rules, and return the store's column catalog."""
    return store.define_tables(tables.read("route_rules"))


def seed_dimension_store(tables: ShopTables, store: DimensionStore) -> None:
    """Run the initial load of the dimension store, which the routing job then keeps up to date."""
    store.load_dimensions(tables.dimensions())


def seed_dimension(tables: ShopTables, name: str, table: str) -> KeyedTable:
    """Load one source dimension into a typed keyed table for subsequent incremental updates."""
    return (
        KeyedTable(tables.spark, table)
        .ensure(TABLE_SCHEMAS[name], "id")
        .load(tables.read(name))
    )


def _overwrite_day_partitions(
    rows: DataFrame, table: str, days: Days | None, time: str = "stt"
) -> DayTable:
    if days is None:
        return replace_stats(rows, table, time=time)
    in_date_range = col(time).between(f"{days.first} 00:00:00", f"{days.last} 23:59:59")
    return replace_stats(rows.filter(in_date_range), table, days.each(), time)


def _get_affected_order_dates(
    orders_df: DataFrame, details_df: DataFrame
) -> list[date]:
    """Return the dates of the given orders and of any order the given lines could join to."""
    order_time_bounds = [
        col("detail_time") - interval(bound)
        for bound in (LINE_BOUNDS.lower, LINE_BOUNDS.upper)
    ]
    candidate_times_df = orders.parse_details(details_df).select(
        explode(array(*order_time_bounds))
    )
    order_times_df = (
        orders.parse_orders(orders_df).select("order_time").union(candidate_times_df)
    )
    dates_df = order_times_df.select(shop_date("order_time").alias("dt")).distinct()
    return sorted(
        row.dt
        for row in dates_df.filter(year("dt").between(MINYEAR, MAXYEAR)).collect()
    )


def _compute_province_stats(
    tables: ShopTables, orders_df: DataFrame, details_df: DataFrame, amount: str
) -> DataFrame:
    provinces_df = tables.dimensions("provinces").provinces
    order_lines_df = with_province(
        orders.order_lines(orders_df, details_df), provinces_df
    )
    return summaries.province_stats(order_lines_df, amount=amount)
