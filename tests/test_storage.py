import json
import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, md5, upper

from tests import odd_shop
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_fact,
    create_df,
    get_physical_plan,
    rule,
    local_time_string,
)
from tillflow import backfills, schemas
from tillflow.functions.days import Days
from tillflow.operators.lookups import Dimensions
from tillflow.session import overridden
from tillflow.sources import topics
from tillflow.sources.day_table import DayTable, write_stats
from tillflow.sources.dimension_store import DimensionStore
from tillflow.sources.dimensions import DimensionSource
from tillflow.sources.keyed_table import KeyedTable
from tillflow.sources.shop_tables import ShopTables
from tillflow.sources.snapshots import read_snapshot, replace_snapshot
from tillflow.sources.sql_tables import camel_case, read_table

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
FRIDAY = date(2024, 3, 8)
DAILY_SCHEMA = "n int, dt date"
ROW_IMAGE_SCHEMA = "id bigint, seq bigint, data map<string, string>"


@pytest.mark.parametrize("kind", ["", topics.JSON_PREFIX])
def test_write_topic_is_idempotent_per_batch(spark, tmp_path, kind):
    address = f"{kind}{tmp_path}/users"
    rows = [(1, "F", None), (1, "F", None), (2, "", "x")]
    for batch_id in ("first", "first", "second"):
        topics.write_topic(create_df(spark, rows, schemas.USER), address, batch_id)
    assert_rows_equal(topics.read_topic(spark, address, schemas.USER), rows * 2)


@pytest.mark.parametrize("kind", ["", topics.JSON_PREFIX])
def test_log_lines_round_trip_through_topic(spark, tmp_path, kind):
    lines_df = create_df(
        spark,
        [(1, "", timestamp_at(0)), (2, " a\r\nb😀 ", timestamp_at(0.001))],
        schemas.LOG_LINE,
    )
    topics.write_lines(lines_df, f"{kind}{tmp_path}/raw")
    assert_rows_equal(
        topics.read_lines(spark, f"{kind}{tmp_path}/raw"), lines_df.collect()
    )


def test_write_routed_routes_by_topic_and_prevents_path_traversal(spark, tmp_path):
    root = tmp_path / "topics"
    messages = [
        (name, n, json.dumps({"id": n}), timestamp_at(0))
        for n, name in enumerate(["a", "b", "../c"])
    ]
    schema = schemas.struct(schemas.struct(topic=schemas.TEXT), topics.MESSAGE_SCHEMA)
    for _ in range(2):
        topics.write_routed(create_df(spark, messages, schema), str(root), "only")
    address = topics.topic_address(str(root), "b", json=True)
    assert_rows_equal(
        topics.read_topic(spark, address, schemas.pick(schemas.USER, "id")), [(1,)]
    )
    assert list(tmp_path.iterdir()) == [root]


def test_failed_write_preserves_existing_snapshot(spark, tmp_path):
    replace_snapshot(spark.range(3), str(tmp_path))
    failing_df = spark.range(0, 8, 1, 4).select(
        (1 / (col("id") - 7)).cast("bigint").alias("id")
    )
    with pytest.raises(PySparkException):
        replace_snapshot(failing_df, str(tmp_path))
    assert_rows_equal(read_snapshot(spark, str(tmp_path)), [(0,), (1,), (2,)])


def test_replace_days_does_not_affect_other_partitions_or_concurrent_readers(
    spark, tmp_path
):
    table = DayTable(spark, str(tmp_path))
    original_rows = [(1, MONDAY), (2, TUESDAY), (3, FRIDAY)]
    table.append(create_df(spark, original_rows, DAILY_SCHEMA), "live")
    table.append(create_df(spark, original_rows, DAILY_SCHEMA), "live")
    snapshot_df = table.read()

    table.replace_days(create_df(spark, [(9, MONDAY)], DAILY_SCHEMA), days=[TUESDAY])
    table.append(create_df(spark, [(10, MONDAY)], DAILY_SCHEMA))

    assert_rows_equal(table.read(), [(9, MONDAY), (10, MONDAY), (3, FRIDAY)])
    assert_rows_equal(snapshot_df, original_rows)
    assert len(table.superseded()) == 2


def test_partition_compacts_and_rejects_schema_mismatch(spark, tmp_path):
    table = DayTable(spark, str(tmp_path))
    for number in range(3):
        table.append(create_df(spark, [(number, MONDAY)], DAILY_SCHEMA))
    table.compact(before=TUESDAY)
    assert len(table.read().inputFiles()) == 1
    assert_rows_equal(table.read(), [(number, MONDAY) for number in range(3)])
    with pytest.raises(ValueError, match="holds struct<n:int"):
        table.append(create_df(spark, [("1", MONDAY)], "n string, dt date"))


def test_compacted_partition_accepts_new_batches_and_skips_replays(spark, tmp_path):
    table = DayTable(spark, str(tmp_path))
    for batch_id in (1, 2):
        table.append(
            create_df(spark, [(batch_id, MONDAY), (batch_id, TUESDAY)], DAILY_SCHEMA),
            str(batch_id),
        )
    snapshot_df = table.read()
    for _ in range(2):
        table.compact(before=TUESDAY)
    for batch_id in (2, 3):
        table.append(
            create_df(spark, [(batch_id, MONDAY)], DAILY_SCHEMA), str(batch_id)
        )

    assert snapshot_df.count() == 4 and len(table.superseded()) == 2
    report_df = backfills.compact_closed_days(table, TUESDAY)
    assert_rows_equal(
        report_df.select("dt", "piece_ct", "files_after"),
        [(MONDAY, 2, 1), (TUESDAY, 2, 2)],
    )
    assert_rows_equal(
        table.read([MONDAY]), [(batch_id, MONDAY) for batch_id in (1, 2, 3)]
    )


def test_write_stats_drops_excluded_columns_and_partitions_by_date(spark, tmp_path):
    stats_df = create_df(
        spark,
        [(local_time_string(-10), 1, 0), (local_time_string(0), 2, 0)],
        "stt string, n int, aid int",
    )
    write_stats(stats_df, str(tmp_path), exclude=["aid"])
    table = DayTable(spark, str(tmp_path))
    assert_rows_equal(table.on_day(20240308), [(local_time_string(0), 2, FRIDAY)])
    assert all("dt=2024-03-08" in path for path in table.on_day(20240308).inputFiles())
    assert table.on_day(20240101).isEmpty()


def test_repair_rewrites_only_partitions_affected_by_late_data(spark, tmp_path):
    day_s = odd_shop.DAY_S
    late_line = make_fact(
        2, 2, order_id=2, split_total_amount=7, received_at=timestamp_at(day_s)
    )
    source_rows = {
        "order_info": [make_fact(1, -3 * day_s), make_fact(2, -2)],
        "order_detail": [
            make_fact(1, -3 * day_s, order_id=1, split_total_amount=5),
            late_line,
        ],
        "dim_lookup": [],
    }
    odd_shop.write_tables(source_rows, tmp_path)
    tables = ShopTables(spark, str(tmp_path))
    path = f"{tmp_path}/summary"
    table = backfills.store_province_stats(tables, path, until=timestamp_at(60))
    original_files = table.read().inputFiles()

    for _ in range(2):
        assert backfills.repair_province_stats(tables, path, timestamp_at(60)) == [
            date(2024, 3, 7),
            FRIDAY,
        ]
        assert_rows_equal(
            table.read().select("dt", "order_amount"),
            [(TUESDAY, 5), (date(2024, 3, 7), 7)],
        )
    assert table.read([TUESDAY]).inputFiles() == original_files


@pytest.mark.parametrize("large_bytes", [0, 2**26])
@pytest.mark.parametrize("compact_after", [1, 30])
def test_upserts_are_commutative_and_idempotent(
    spark, tmp_path, compact_after, large_bytes
):
    table = KeyedTable(spark, str(tmp_path), compact_after, large_bytes).ensure(
        schemas.USER, "id"
    )
    batches = {
        "newer": [(1, 20, {"gender": None}), (3, 21, {})],
        "older": [
            (1, 10, {"gender": "M", "birthday": "new"}),
            (1, 9, {"birthday": "stale"}),
        ],
    }
    table.upsert_images(create_df(spark, batches["newer"], ROW_IMAGE_SCHEMA), "newer")
    table.load(create_df(spark, [(1, "F", "old"), (2, "F", "old")], schemas.USER))
    for batch_id in ("older", "older", "newer"):
        table.upsert_images(
            create_df(spark, batches[batch_id], ROW_IMAGE_SCHEMA), batch_id
        )

    assert_rows_equal(
        table.read(), [(1, None, "new"), (2, "F", "old"), (3, None, None)]
    )
    assert bool(table.superseded()) == (compact_after == 1 or large_bytes == 0)


def test_retried_batch_reads_previous_table_state(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), compact_after=1).ensure(schemas.SPU, "id")
    for batch_id in (1, 2, 3, 3):
        table.upsert_rows(
            create_df(spark, [(1, f"v{batch_id}")], schemas.SPU),
            batch_id,
            str(batch_id),
        )
    assert_rows_equal(table.read(without_batch="3"), [(1, "v2")])
    assert_rows_equal(table.read(), [(1, "v3")])


def test_small_upserts_compactions_and_lookups_skip_unrelated_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), large_bytes=0, buckets=4).ensure(
        schemas.SPU, "id"
    )
    table.load(spark.range(4000).withColumn("spu_name", md5(col("id").cast("string"))))

    def capture_bucket_writes(action):
        files_before = set(tmp_path.glob("bucket=*/**/*.parquet"))
        action()
        new_files = set(tmp_path.glob("bucket=*/**/*.parquet")) - files_before
        return {path.relative_to(tmp_path).parts[:2] for path in new_files}

    assert not capture_bucket_writes(
        lambda: table.upsert_rows(create_df(spark, [(7, "new")], schemas.SPU), 1)
    )
    ((bucket, tier),) = capture_bucket_writes(table.compact)
    assert tier == "changes"
    lookup_df = table.read(keys=create_df(spark, [(7,)], "id int"))
    assert all(f"/{bucket}/" in path for path in lookup_df.inputFiles())
    assert_rows_equal(lookup_df, [(7, "new")])

    table.upsert_rows(table.read().withColumn("spu_name", upper("spu_name")), 2)
    assert sum(tier == "base" for _, tier in capture_bucket_writes(table.compact)) == 4
    assert (
        table.read().count()
        == table.read().filter("spu_name = upper(spu_name)").count()
        == 4000
    )


def test_appending_later_date_compacts_earlier_partition(spark, tmp_path):
    table = DayTable(spark, str(tmp_path), compact_after=2)
    rows = [(1, MONDAY), (2, MONDAY), (3, MONDAY), (4, TUESDAY)]
    for row in [*rows, rows[-1]]:
        table.append(create_df(spark, [row], DAILY_SCHEMA), str(row[0]))
    assert len(table.read([MONDAY]).inputFiles()) == 1
    assert_rows_equal(table.read(), rows)


@pytest.mark.parametrize(
    "store",
    [
        backfills.store_order_lines,
        backfills.store_wide_payments,
        backfills.store_visitor_stats,
        backfills.store_product_stats,
    ],
)
def test_single_day_backfill_matches_full_backfill_partition(
    spark, odd_dir, tmp_path, store
):
    tables = ShopTables(spark, odd_dir)
    full_table = store(tables, f"{tmp_path}/whole")
    for day in (date(2024, 3, 7), FRIDAY):
        expected = full_table.read([day]).collect()
        assert expected
        assert_rows_equal(
            store(tables, f"{tmp_path}/{day}", days=Days(day, day)).read(), expected
        )


def test_date_range_filter_is_pushed_down_to_scans(spark, odd_dir):
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            ShopTables(spark, odd_dir).around(Days(FRIDAY, FRIDAY)).product_events()
        )
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert pushed_filters and all(
        re.search(r"GreaterThanOrEqual\((ts|create_time),", text)
        for text in pushed_filters
    )


def test_keyed_table_rejects_primary_key_change(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path)).ensure(schemas.SPU, "id")
    with pytest.raises(ValueError, match="keyed by id"):
        table.ensure(schemas.SPU, "spu_name")


def test_ensure_tables_creates_missing_tables_and_preserves_existing(spark, tmp_path):
    store = DimensionStore(spark, str(tmp_path))
    store.load("old", create_df(spark, [(1, "kept")], schemas.SPU))
    rule_changes = [
        rule(1, "c", "a", "hbase", "old", "id,extra"),
        rule(2, "c", "b", "hbase", "new", "code,,title,code", "code"),
        rule(3, "u", "b", "hbase", "new", "code,rating"),
    ]
    rules_df = create_df(spark, rule_changes, schemas.RULE_CHANGE)

    store.ensure_tables(rules_df)
    files = sorted(Path(tmp_path).rglob("*"))
    store.ensure_tables(rules_df)
    assert sorted(Path(tmp_path).rglob("*")) == files
    assert store.read("new").dtypes == [("code", "string"), ("title", "string")]
    assert_rows_equal(store.read("old"), [("1", "kept")])

    store.ensure_tables(rules_df, follow_edits=True)
    assert store.read("new").columns == ["code", "title", "rating"]
    assert_rows_equal(store.read("old"), [("1", "kept", None)])


def test_create_dimension_tables_persists_catalog_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    tables = ShopTables(spark, odd_dir)
    store = DimensionStore(spark, str(tmp_path))
    catalog_df = backfills.create_dimension_tables(tables, store)
    assert catalog_df.inputFiles() and all(
        "/catalogue/" in path for path in catalog_df.inputFiles()
    )
    files = sorted(tmp_path.rglob("*"))
    assert_rows_equal(
        backfills.create_dimension_tables(tables, store), catalog_df.collect()
    )
    assert sorted(tmp_path.rglob("*")) == files


def test_catalog_reflects_loaded_tables_and_schema_evolution(spark, tmp_path):
    store = DimensionStore(spark, str(tmp_path))
    store.load("old", create_df(spark, [(1,)], "id long"))
    inserts = [
        rule(1, "c", "a", "hbase", "old", "id,x"),
        rule(2, "c", "b", "hbase", "new", "code"),
    ]
    rules_df = create_df(spark, inserts, schemas.RULE_CHANGE)
    expected = [("old", "id", 1, "string", True), ("new", "code", 1, "string", False)]
    assert_rows_equal(store.define_tables(rules_df), expected)
    store.ensure("new", ["title"])
    assert_rows_equal(
        store.define_tables(rules_df), [*expected, ("new", "title", 2, "string", False)]
    )


def test_missing_dimension_store_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DimensionStore(spark, f"{tmp_path}/elsewhere").dimensions()


def test_large_dimension_is_filtered_to_batch_join_keys(spark, tmp_path):
    users_df = create_df(spark, [(1, "F", None), (2, "M", None)], schemas.USER)
    DimensionStore(spark, str(tmp_path)).load_dimensions(Dimensions(users=users_df))
    facts_df = create_df(spark, [(2,), (2,), (None,)], "user_id bigint")
    with DimensionSource(str(tmp_path), large_bytes=0).serving(facts_df) as (
        _,
        dimensions,
    ):
        assert_rows_equal(dimensions.users, [(2, "M", None)])
        assert dimensions.skus is None
    with DimensionSource(str(tmp_path)).serving(facts_df) as (_, dimensions):
        assert dimensions.users.count() == 2


@pytest.mark.parametrize("source", ["text_skus", " select * from text_skus"])
def test_read_table_casts_string_columns_from_table_or_query(spark, source):
    rows = [("1", "2.50"), ("x", None)]
    create_df(spark, rows, "CATEGORY3_ID string, PRICE string").createOrReplaceTempView(
        "text_skus"
    )
    schema = schemas.struct(price=schemas.MONEY, category3Id=schemas.LONG)
    typed_df = read_table(spark, source, schema, rename=camel_case)
    assert typed_df.columns == ["price", "category3Id"]
    assert_rows_equal(typed_df, [(Decimal("2.5"), 1), (None, None)])
