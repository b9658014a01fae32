"""DuckDB SQL equivalents of the plans in ``warehouse``."""

from tillflow.operators.summaries import PRODUCT_AMOUNTS, PRODUCT_COUNTS
from tillflow.plans.shared_sql import (
    ARRIVAL_TIME,
    LOG_RECORDS,
    PAID_IN_TIME,
    PRODUCT_AGGREGATES,
    PROVINCES,
    ROUTED_CHANGES,
    digits,
    integer,
    money,
    money_total,
    to_local_time,
    total,
    valid_time,
    window_start,
)

DAILY_PROVINCE_SALES = f"""
WITH {ROUTED_CHANGES}, {PROVINCES},
facts AS (
    SELECT sink_table, received_at, {integer("kept['id']")} AS id,
           {integer("kept['order_id']")} AS order_id,
           {integer("kept['province_id']")} AS province_id,
           {money("kept['split_total_amount']")} AS amount, {valid_time("kept['create_time']")} AS t
    FROM routed WHERE route = 'fact'),
pairs AS (
    SELECT o.id AS order_id, o.province_id, o.t, d.amount
    FROM facts o JOIN facts d ON d.order_id = o.id AND abs(date_diff('second', o.t, d.t)) <= 5
    WHERE o.sink_table = 'dwd_order_info' AND d.sink_table = 'dwd_order_detail'),
payments AS (
    SELECT order_id, coalesce(t, {ARRIVAL_TIME}) AS t FROM facts WHERE sink_table = 'dwd_payment_info'),
lines AS (
    SELECT *, false AS paid FROM pairs
    UNION ALL
    SELECT o.*, true FROM pairs o JOIN payments p ON p.order_id = o.order_id AND {PAID_IN_TIME}),
renamed AS (
    SELECT kept[sink_pk] AS row_key, arg_max_null(kept['name'], seq) AS new_name
    FROM routed WHERE route = 'dimension' AND sink_table = 'dim_base_province' AND 'name' IN names
    GROUP BY row_key)
SELECT t::DATE AS dt, province_id, if(row_key IS NULL, province_name, new_name) AS province_name,
       {money_total("amount", "NOT paid")} AS order_amount,
       {money_total("amount", "paid")} AS payment_amount, count(DISTINCT order_id) AS order_ct,
       count(DISTINCT order_id) FILTER (WHERE paid) AS paid_order_ct
FROM lines LEFT JOIN provinces USING (province_id) LEFT JOIN renamed ON row_key = province_id::TEXT
GROUP BY 1, 2, 3"""


def _latest_dimension_value_sql(table: str, field: str) -> str:
    return f"""
    SELECT kept[sink_pk] AS row_key, arg_max_null(kept['{field}'], seq) AS value
    FROM routed WHERE route = 'dimension' AND sink_table = '{table}' AND '{field}' IN names
    GROUP BY row_key"""


DAILY_PRODUCT_METRICS = f"""
WITH {ROUTED_CHANGES}, {LOG_RECORDS},
facts AS (
    SELECT sink_table, received_at, {integer("kept['id']")} AS id,
           {integer("kept['order_id']")} AS order_id, {integer("kept['sku_id']")} AS sku_id,
           {integer("kept['sku_num']")} AS sku_num, kept['appraise'] AS appraise,
           {money("kept['split_total_amount']")} AS amount,
           {money("kept['refund_amount']")} AS refund, {valid_time("kept['create_time']")} AS t
    FROM routed WHERE route = 'fact'),
pairs AS (
    SELECT o.id AS order_id, o.t, d.sku_id, d.sku_num, d.amount
    FROM facts o JOIN facts d ON d.order_id = o.id AND abs(date_diff('second', o.t, d.t)) <= 5
    WHERE o.sink_table = 'dwd_order_info' AND d.sink_table = 'dwd_order_detail'),
payments AS (
    SELECT order_id, coalesce(t, {ARRIVAL_TIME}) AS t FROM facts WHERE sink_table = 'dwd_payment_info'),
pages AS (SELECT j, {to_local_time("ts")} AS t FROM clean WHERE NOT is_launch),
sku_events AS (
    SELECT 'order' AS kind, * FROM pairs
    UNION ALL BY NAME
    SELECT 'payment' AS kind, sku_id, p.t, order_id, amount
    FROM pairs o JOIN payments p USING (order_id) WHERE {PAID_IN_TIME}
    UNION ALL BY NAME
    SELECT 'click' AS kind, {digits("j ->> '$.page.item'")} AS sku_id, t FROM pages
    WHERE (j ->> '$.page.page_id') = 'good_detail' AND (j ->> '$.page.item_type') = 'sku_id'
    UNION ALL BY NAME
    SELECT 'display' AS kind, {digits("shown ->> 'item'")} AS sku_id, t
    FROM (SELECT t, unnest(j -> '$.displays[*]') AS shown FROM pages)
    WHERE (shown ->> 'item_type') = 'sku_id'
    UNION ALL BY NAME
    SELECT CASE sink_table WHEN 'dwd_cart_info' THEN 'cart' WHEN 'dwd_favor_info' THEN 'favor'
                WHEN 'dwd_order_refund_info' THEN 'refund' WHEN 'dwd_comment_info' THEN 'comment'
           END AS kind,
           sku_id, t, order_id, refund AS amount, appraise
    FROM facts WHERE t IS NOT NULL AND kind IS NOT NULL),
stats AS (
    SELECT {window_start("t")} AS w, sku_id, {PRODUCT_AGGREGATES} FROM sku_events GROUP BY w, sku_id),
branded AS (
    SELECT stats.*, if(row_key IS NULL, stored.tm_id, {integer("value")}) AS tm_id
    FROM stats LEFT JOIN dim_sku_info stored ON id = sku_id
    LEFT JOIN ({_latest_dimension_value_sql("dim_sku_info", "tm_id")}) ON row_key = sku_id::TEXT)
SELECT w::DATE AS dt, sku_id, tm_id, if(row_key IS NULL, name, value) AS tm_name,
       {", ".join(f"{total(name)} AS {name}" for name in PRODUCT_COUNTS)},
       {", ".join(f"{money_total(name)} AS {name}" for name in PRODUCT_AMOUNTS)}
FROM branded LEFT JOIN dim_lookup ON dim = 'trademark' AND id = tm_id
LEFT JOIN ({_latest_dimension_value_sql("dim_base_trademark", "tm_name")}) ON row_key = tm_id::TEXT
GROUP BY 1, 2, 3, 4"""
