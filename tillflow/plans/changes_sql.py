"""DuckDB reference queries for the plans in ``changes``."""

from collections.abc import Callable

from tillflow.plans.shared_sql import (
    ROUTED_CHANGES,
    SHOP_CHANGES,
    digits,
    epoch_ms,
    integer,
    money,
    valid_time,
)


def _select_fields(convert: Callable[[str], str], *names: str) -> str:
    return ", ".join(convert(f"image ->> '{name}'") + f" AS {name}" for name in names)


def _format_image(keys_expr: str, image_col: str) -> str:
    entries_expr = f"list_transform(list_sort({keys_expr}), lambda k: concat_ws('=', k, {image_col} ->> k))"
    return f"coalesce(array_to_string({entries_expr}, '|'), '')"


def _keyed_changes_cte(table: str, ops: str) -> str:
    return f"""{SHOP_CHANGES},
keyed AS (
    SELECT *, {_select_fields(digits, "id")} FROM changes
    WHERE table_name = '{table}' AND contains('{ops}', op) AND id IS NOT NULL)"""


def _latest_field(field: str, convert: Callable[[str], str] = str) -> str:
    """Build SQL for ``field`` from the latest change ``k`` that has it, else from stored row ``d``."""
    field_filter = f"FILTER (WHERE json_exists(k.image, '$.{field}'))"
    latest_value = convert(f"arg_max_null(k.image ->> '{field}', k.seq) {field_filter}")
    return f"CASE WHEN count(*) {field_filter} > 0 THEN {latest_value} ELSE first(d.{field}) END"


ENVELOPES = f"""
WITH {SHOP_CHANGES}
SELECT seq, 'shop' AS database_name, table_name, change_type,
       {_format_image("json_keys(a)", "a")} AS data_fields,
       {_format_image("json_keys(b)", "b")} AS before_fields
FROM changes WHERE op <> 'r'"""

BRAND_CHANGES = f"""
WITH {SHOP_CHANGES}
SELECT seq, if(op = 'r', 'snapshot', 'change') AS phase, change_type,
       {_select_fields(str, "id", "tm_name", "logo_url")}, b ->> 'tm_name' AS old_tm_name
FROM changes WHERE table_name = 'base_trademark'"""

CURRENT_BRANDS = f"""
WITH {_keyed_changes_cte("base_trademark", "rcud")}
SELECT id, {_select_fields(str, "tm_name", "logo_url")}, seq AS last_seq
FROM keyed QUALIFY seq = max(seq) OVER (PARTITION BY id) AND op <> 'd'"""

CURRENT_ORDERS = f"""
WITH {_keyed_changes_cte("order_info", "rcud")}
SELECT id, {_select_fields(integer, "user_id", "province_id")}, {_select_fields(str, "order_status")},
       {_select_fields(money, "total_amount")}, {_select_fields(str, "create_time", "operate_time")},
       seq AS last_seq
FROM keyed QUALIFY seq = max(seq) OVER (PARTITION BY id) AND op <> 'd'"""

ROUTING_JOURNAL = f"""
WITH {ROUTED_CHANGES}
SELECT seq, table_name, change_type, route, if(route = 'unrouted', NULL, sink_table) AS sink_table,
       if(route = 'unrouted', NULL, {_format_image("names", "a")}) AS data_fields
FROM routed"""

DIMENSION_CELLS = f"""
WITH {ROUTED_CHANGES}
SELECT sink_table, kept[sink_pk] AS row_key, column_name,
       arg_max_null(kept[column_name], seq) AS cell_value, max(seq) AS last_seq
FROM (SELECT *, unnest(names) AS column_name FROM routed WHERE route = 'dimension')
WHERE row_key IS NOT NULL GROUP BY ALL"""

CURRENT_USERS = f"""
WITH {_keyed_changes_cte("user_info", "rcu")}
SELECT id, {_latest_field("gender")} AS gender, {_latest_field("birthday")} AS birthday, max(seq) AS last_seq
FROM dim_user_info d FULL JOIN keyed k USING (id) GROUP BY 1"""

CURRENT_SKUS = f"""
WITH {_keyed_changes_cte("sku_info", "rcu")}
SELECT id, {_latest_field("sku_name")} AS sku_name, {_latest_field("price", money)} AS price,
       {_latest_field("spu_id", integer)} AS spu_id, {_latest_field("tm_id", integer)} AS tm_id,
       {_latest_field("category3_id", integer)} AS category3_id, count(seq) AS change_ct
FROM dim_sku_info d FULL JOIN keyed k USING (id) GROUP BY 1"""

PRICED_LINES = f"""
WITH {_keyed_changes_cte("sku_info", "rcu")},
lines AS (
    SELECT seq, {_select_fields(integer, "id", "sku_id")}, {_select_fields(money, "order_price")}
    FROM changes WHERE table_name = 'order_detail' AND change_type = 'insert' AND a IS NOT NULL)
SELECT l.seq, l.id AS detail_id, sku_id, order_price, {_latest_field("sku_name")} AS sku_name,
       {_latest_field("price", money)} AS sku_price, {_latest_field("tm_id", integer)} AS tm_id
FROM lines l
LEFT JOIN dim_sku_info d ON d.id = sku_id
LEFT JOIN keyed k ON k.id = sku_id AND k.seq < l.seq
GROUP BY 1, 2, 3, 4"""

CURRENT_RULES = """
SELECT source_table, operate_type, seq, sink_type, sink_table, sink_columns,
       coalesce(sink_pk, 'id') AS sink_pk, coalesce(sink_extend, '') AS sink_extend
FROM route_rules
QUALIFY seq = max(seq) OVER (PARTITION BY source_table, operate_type) AND op <> 'd'"""

DIMENSION_COLUMNS = """
WITH defining AS (
    SELECT sink_table, coalesce(sink_pk, 'id') AS sink_pk, string_split(sink_columns, ',') AS names
    FROM route_rules
    WHERE op IN ('r', 'c') AND sink_type = 'hbase' AND sink_table IS NOT NULL
      AND sink_columns IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY sink_table))
SELECT sink_table, column_name,
       row_number() OVER (PARTITION BY sink_table ORDER BY list_position(names, column_name))::INT
           AS pos,
       'string' AS column_type, column_name = sink_pk AS is_key
FROM (SELECT DISTINCT *, unnest(names) AS column_name FROM defining) WHERE column_name <> ''"""

ROUTING_OUTCOMES = f"""
WITH rules AS ({CURRENT_RULES}),
outcomes AS (
    SELECT topic, op, c.seq, sink_table,
           CASE WHEN len(names) < 3 THEN 'bad_topic'
                WHEN names[2] <> 'shop' THEN 'other_database'
                WHEN op = 'd' THEN 'delete'
                WHEN op NOT IN ('r', 'c', 'u') THEN 'unknown_op'
                WHEN source_table IS NULL THEN 'no_rule'
                WHEN sink_table IS NULL OR sink_columns IS NULL THEN 'bad_rule'
                WHEN sink_type = 'kafka' THEN 'fact'
                WHEN sink_type = 'hbase' THEN 'dimension' ELSE 'bad_rule' END AS outcome
    FROM (SELECT *, string_split(topic, '.') AS names FROM db_changes) c
    LEFT JOIN rules ON source_table = names[3] AND operate_type = if(op = 'u', 'update', 'insert'))
SELECT topic, op, outcome, if(outcome IN ('fact', 'dimension'), sink_table, NULL) AS sink_table,
       count(*) AS change_ct, min(seq) AS first_seq, max(seq) AS last_seq
FROM outcomes GROUP BY ALL"""

SKUS_ON_SALE = f"""
WITH {_keyed_changes_cte("sku_info", "rcud")}
SELECT *, NULL AS last_seq FROM dim_sku_info ANTI JOIN keyed USING (id)
UNION ALL
SELECT id, {_select_fields(str, "sku_name")}, {_select_fields(money, "price")},
       {_select_fields(integer, "spu_id", "tm_id", "category3_id")}, seq
FROM keyed QUALIFY seq = max(seq) OVER (PARTITION BY id) AND op <> 'd'"""

TYPED_ORDERS = f"""
WITH {_keyed_changes_cte("order_info", "rc")},
typed AS (
    SELECT seq, id, {_select_fields(integer, "province_id", "user_id")}, {_select_fields(str, "order_status")},
           {_select_fields(money, "total_amount", "activity_reduce_amount", "coupon_reduce_amount")},
           {_select_fields(money, "original_total_amount", "feight_fee")},
           {_select_fields(str, "create_time", "expire_time", "operate_time")}
    FROM keyed)
SELECT *, create_time[:10] AS create_date, create_time[12:13] AS create_hour,
       {epoch_ms(valid_time("create_time"))} AS create_ts
FROM typed WHERE create_ts IS NOT NULL"""

PRICE_PERIODS = f"""
WITH {_keyed_changes_cte("sku_info", "rcu")},
starts AS (
    SELECT id, seq, {_select_fields(money, "price")} FROM keyed WHERE json_exists(image, '$.price')
    WINDOW sku AS (PARTITION BY id ORDER BY seq)
    QUALIFY row_number() OVER sku = 1 OR price IS DISTINCT FROM lag(price) OVER sku)
SELECT id AS sku_id, seq AS from_seq, lead(seq) OVER sku AS to_seq, price,
       lag(price) OVER sku AS previous_price
FROM starts WINDOW sku AS (PARTITION BY id ORDER BY seq)"""

STATUS_TRANSITIONS = f"""
WITH {_keyed_changes_cte("order_info", "u")},
moves AS (
    SELECT b ->> 'order_status' AS from_status, a ->> 'order_status' AS to_status,
           {_select_fields(valid_time, "create_time", "operate_time")},
           date_diff('second', create_time, operate_time) AS took
    FROM keyed WHERE from_status <> to_status
    QUALIFY seq = min(seq) OVER (PARTITION BY id, from_status, to_status))
SELECT from_status, to_status, count(*) AS order_ct, avg(took) AS mean_seconds,
       max(took) AS max_seconds
FROM moves GROUP BY ALL"""

BROKEN_CHAINS = f"""
WITH {SHOP_CHANGES},
keyed AS (
    SELECT changes.*, [d.op, before_json, after_json] AS text,
           image ->> if(table_name = 'pickup_point', 'point_code', 'id') AS row_key
    FROM changes JOIN db_changes d USING (seq)),
followed AS (
    SELECT *, lag(seq) OVER chain AS last_seq, lag(op) OVER chain AS last_op,
           lag(text) OVER chain AS last_text, lag(a) OVER chain AS last_a
    FROM keyed WINDOW chain AS (PARTITION BY table_name, row_key ORDER BY seq))
SELECT seq, table_name, row_key,
       CASE WHEN image IS NULL THEN 'unreadable'
            WHEN row_key IS NULL THEN 'no_key'
            WHEN text IS NOT DISTINCT FROM last_text THEN 'replay'
            WHEN op = 'c' AND last_op <> 'd' THEN 'double_insert'
            WHEN op IN ('u', 'd') AND last_op = 'd' THEN 'after_delete'
            WHEN op IN ('u', 'd') AND len(list_filter(
                     list_intersect(json_keys(b), json_keys(last_a)),
                     lambda k: (b ->> k) IS DISTINCT FROM (last_a ->> k))) > 0 THEN 'gap'
       END AS reason,
       if(row_key IS NULL, NULL, last_seq) AS previous_seq
FROM followed WHERE reason IS NOT NULL"""
