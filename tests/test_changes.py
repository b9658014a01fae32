from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_cdc_record,
    create_df,
    rule,
)
from tillflow import schemas
from tillflow.functions.json import format_map_fields
from tillflow.operators import changes, routing
from tillflow.operators.upserts import upsert_dim
from tillflow.sources.topics import read_lines, read_topic, write_lines
from tillflow.streaming.changes import capture_changes


def create_cdc_df(spark, *rows):
    return create_df(spark, rows, schemas.CAPTURED_CHANGE)


def test_filters_changes_by_database_table_and_startup_mode(spark):
    cdc_df = create_cdc_df(
        spark,
        make_cdc_record(1, "a", "r", "{}"),
        make_cdc_record(2, "a", "c", "{}"),
        make_cdc_record(3, "b", "u", "{}"),
        make_cdc_record(4, "a", "t", None),
        make_cdc_record(5, "a", "c", "{}") | {"topic": "server.depot.a"},
        make_cdc_record(6, "a", "c", "{}") | {"topic": "server.shop"},
    )

    def read_seqs(**options):
        return sorted(
            row.seq for row in changes.read_changes(cdc_df, **options).collect()
        )

    assert read_seqs() == [1, 2, 3]
    assert read_seqs(startup=changes.StartupMode.LATEST) == [2, 3]
    assert read_seqs(databases=["shop", "depot"], tables=["a"]) == [1, 2, 5]


def test_parses_debezium_messages_and_quarantines_malformed_records(
    spark, run, tmp_path
):
    source = '"source":{"db":"shop","table":"sku_info","pos":4}'
    update = (
        f'{{"op":"u",{source},"before":null,"after":{{"price":1.50,"tm_id":null}}}}'
    )
    wrapped = f'{{"schema":{{"fields":[]}},"payload":{update}}}'
    # The updates are followed by a synthetic tombstone and two intentionally malformed messages.
    values = [update, wrapped, None, "{", '{"op":"c"}']
    lines = create_df(
        spark,
        [(n, value, timestamp_at(0)) for n, value in enumerate(values)],
        schemas.LOG_LINE,
    )
    input_topic = f"json:{tmp_path}/feed"
    output_topic = f"{tmp_path}/envelopes"
    quarantine_topic = f"{tmp_path}/aside"
    write_lines(lines, input_topic)
    capture_changes(
        spark, input_topic, output_topic, run, unreadable=quarantine_topic
    ).awaitTermination()
    envelopes = read_topic(spark, output_topic, schemas.CHANGE_ENVELOPE)
    assert_rows_equal(
        envelopes.select(
            "tableName", "type", format_map_fields("data"), format_map_fields("before")
        ),
        [("sku_info", "update", "price=1.50|tm_id", "")] * 2,
    )
    assert_rows_equal(
        read_lines(spark, quarantine_topic).select("seq", "line"),
        [(3, "{"), (4, '{"op":"c"}')],
    )


def test_drop_deletes_keeps_null_change_type(spark):
    envelopes = create_df(spark, [("delete",), ("insert",), (None,)], "type string")
    assert_rows_equal(changes.drop_deletes(envelopes), [("insert",), (None,)])


def test_dimension_upsert_keeps_deleted_rows_and_omitted_fields_unlike_changelog_table(
    spark,
):
    cdc_df = create_cdc_df(
        spark,
        make_cdc_record(1, "user_info", "c", '{"id":1,"gender":"F","birthday":"x"}'),
        make_cdc_record(2, "user_info", "u", '{"id":"1","birthday":null}'),
        make_cdc_record(3, "user_info", "d", None, before='{"id":1}'),
        make_cdc_record(4, "user_info", "u", '{"id":2,"gender":"M"}'),
    )
    existing_df = create_df(
        spark, [(2, "F", "kept"), (3, None, "untouched")], schemas.USER
    )
    upserts = changes.with_change_key(
        changes.filter_table_changes(cdc_df, "user_info", changes.UPSERTS)
    )
    assert_rows_equal(
        upsert_dim(existing_df, upserts),
        [(1, "F", None), (2, "M", "kept"), (3, None, "untouched")],
    )
    assert_rows_equal(
        changes.changelog_to_table(cdc_df, schemas.USER), [(2, "M", None, 4)]
    )


def test_routes_changes_using_rule_active_at_arrival(spark):
    rules = [
        rule(10, "c", "t", "kafka", "facts", "id, name"),
        rule(20, "u", "t", "hbase", "dims", "name,id"),
        rule(30, "d", "t", "hbase", "dims", "name,id"),
        rule(40, "c", "t", "clickhouse", "elsewhere", "id"),
    ]
    cdc_df = create_cdc_df(
        spark,
        *(
            make_cdc_record(n, "t", "c", '{"id":1,"name":"x"}')
            for n in (10, 20, 21, 31, 41)
        ),
    )
    envelopes = changes.normalize_changes(changes.read_changes(cdc_df))
    routed = routing.route_changes_as_of(
        envelopes, create_df(spark, rules, schemas.RULE_CHANGE)
    )
    facts, dimensions, unrouted = routing.split_routes(routing.prune_columns(routed))

    assert_rows_equal(
        facts.select("seq", "sink_table", format_map_fields("data")),
        [(20, "facts", "id=1")],
    )
    assert_rows_equal(
        dimensions.select("seq", "row_key", format_map_fields("data")),
        [(21, "1", "id=1|name=x")],
    )
    assert_rows_equal(
        unrouted.select("seq", "sink_table"), [(10, None), (31, None), (41, None)]
    )
