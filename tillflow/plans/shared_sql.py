"""Shared SQL expressions and CTEs used to build the plans' DuckDB queries.

The SQL favors clarity over scalability. Timestamps are naive and represent the shop's local
time.
"""


def valid_time(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END"


def valid_date(text: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DATE) END"


def to_local_time(epoch_millis: str) -> str:
    return f"make_timestamp(({epoch_millis} + 28800000) * 1000)"


def epoch_ms(timestamp: str) -> str:
    return f"(epoch_ms({timestamp}) - 28800000)"


def format_time(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def window_start(timestamp: str) -> str:
    return f"time_bucket(INTERVAL 10 SECOND, {timestamp})"


def digits(text: str, most: int = 18) -> str:
    matches = f"regexp_full_match({text}, '[0-9]{{1,{most}}}')"
    return f"CASE WHEN {matches} THEN try_cast({text} AS BIGINT) END"


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def money(text: str) -> str:
    return f"try_cast({text} AS DECIMAL(16, 2))"


def total(value: str, where: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER (WHERE {where}), 0)::BIGINT"


def money_total(value: str, where: str = "true") -> str:
    return f"coalesce(sum({value}) FILTER (WHERE {where}), 0)::DECIMAL(26, 2)"


def ratio(dividend: str, divisor: str, places: int = 2) -> str:
    """Return SQL for a quotient rounded half away from zero, using integer arithmetic."""
    numerator = f"(({dividend}) * 100)::HUGEINT"
    denominator = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    magnitude = f"(2 * abs({numerator}) * {10**places} + abs({denominator})) // (2 * abs({denominator}))"
    signed = (
        f"(sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(22, 0)"
    )
    return f"({signed} * {10**-places:.{places}f})::DECIMAL(22, {places})"


def json_object(text: str) -> str:
    is_object = f"json_valid({text}) AND regexp_matches({text}, '^\\s*\\{{')"
    return f"CASE WHEN {is_object} THEN {text}::JSON END"


# Window columns for summary tables, where ``w`` is the window start.
WINDOW_BOUNDS = (
    f"{format_time('w')} AS stt, {format_time('w + INTERVAL 10 SECOND')} AS edt"
)
WINDOW_END_TS = f"{epoch_ms('w')} + 10000 AS ts"

SALE_DAY = "DATE '2024-03-08'"
AS_OF = "DATE '2024-03-11'"

PAGES = f"""
pages AS (
    SELECT seq, mid, ts, {to_local_time("ts")} AS t, t::DATE AS dt, common.*, page.*, displays,
           page.last_page_id IS NULL AS is_entry
    FROM page_log WHERE ts IS NOT NULL)"""

FLAGGED_PAGES = """
marked AS (
    SELECT *,
           is_entry AND seq = min(seq) OVER (PARTITION BY mid, dt, is_entry) AS is_visitor,
           CASE WHEN NOT is_entry THEN NULL
                WHEN coalesce(lead(ts) OVER device - ts >= 10000, true) THEN 'timeout'
                WHEN lead(is_entry) OVER device THEN 'next_entry' END AS reason
    FROM pages WINDOW device AS (PARTITION BY mid ORDER BY ts, seq))"""

VISITOR_AGGREGATES = f"""
    count(*) FILTER (WHERE is_visitor) AS uv_ct, count(*) AS pv_ct,
    count(*) FILTER (WHERE is_entry) AS sv_ct, count(reason) AS uj_ct,
    {total("during_time")} AS dur_sum"""

VISITOR_RATIOS = f"""
    if(uv_ct * sv_ct = 0, 0, {ratio("100 * uj_ct", "sv_ct")}) AS bounce_rate,
    if(uv_ct * sv_ct = 0, 0, {ratio("pv_ct", "sv_ct")}) AS pages_per_visit,
    if(uv_ct * sv_ct = 0, 0, {ratio(ratio("dur_sum", "sv_ct", 0), "1000", 1)})
        AS seconds_per_visit"""

LOG_RECORDS = f"""
documents AS (
    SELECT seq, line, {json_object("line")} AS j FROM log_lines),
records AS (
    SELECT *, j ->> '$.common.mid' AS mid, j ->> '$.common.is_new' AS claimed,
           {digits("j ->> '$.ts'", 13)} AS ts,
           coalesce(json_type(j, '$.start') = 'OBJECT', false) AS is_launch
    FROM documents),
clean AS (
    SELECT *, if(claimed = '1' AND seq > min(seq) OVER (PARTITION BY mid, claimed), '0', claimed)
                  AS is_new
    FROM records WHERE mid IS NOT NULL AND ts IS NOT NULL)"""

LOGGED_PAGES = f"""
pages AS (
    SELECT seq, mid, ts, {to_local_time("ts")} AS t, t::DATE AS dt, is_new, j ->> '$.common.ch' AS ch,
           (j ->> '$.page.last_page_id') IS NULL AS is_entry, j ->> '$.page.item' AS item,
           j ->> '$.page.item_type' AS item_type,
           {integer("j ->> '$.page.during_time'")} AS during_time
    FROM clean WHERE NOT is_launch)"""

WORD_PATTERN = """
entries AS (SELECT DISTINCT word FROM search_words WHERE regexp_full_match(word, '[一-鿿]+')),
splitter AS (
    SELECT concat_ws('|', '[A-Za-z0-9]+', string_agg(word, '|' ORDER BY length(word) DESC), '[一-鿿]')
               AS pattern
    FROM entries)"""

SEARCHED_WORDS = f"""{WORD_PATTERN},
phrases AS (
    SELECT item, lower(unnest(regexp_extract_all(item, (FROM splitter)))) AS keyword
    FROM (SELECT DISTINCT item FROM pages WHERE item_type = 'keyword')),
searched AS (SELECT * FROM pages JOIN phrases USING (item) WHERE item_type = 'keyword')"""

ORDER_PAIRS = f"""
placed AS (SELECT *, {valid_time("create_time")} AS t FROM order_info),
listed AS (SELECT *, {valid_time("create_time")} AS t FROM order_detail),
pairs AS (
    SELECT d.id AS detail_id, d.* EXCLUDE (id, create_time, received_at, t),
           o.* EXCLUDE (id, received_at), o.t::DATE AS dt, date_diff('second', o.t, d.t) AS lag_s
    FROM placed o JOIN listed d ON o.id = d.order_id
    WHERE date_diff('second', o.t, d.t) BETWEEN -5 AND 5)"""

ARRIVAL_TIME = "make_timestamp(epoch_us(received_at) + 28800000000)"

PAYMENTS = f"""
payments AS (SELECT *, coalesce({valid_time("create_time")}, {ARRIVAL_TIME}) AS t FROM payment_info)"""

PAID_IN_TIME = "p.t BETWEEN o.t AND o.t + INTERVAL 15 MINUTE"

PRODUCT_EVENTS = f"""{PAGES}, {ORDER_PAIRS}, {PAYMENTS},
product_events AS (
    SELECT 'order' AS kind, sku_id, t, order_id, sku_num, split_total_amount AS amount FROM pairs
    UNION ALL BY NAME
    SELECT 'payment' AS kind, sku_id, p.t, order_id, split_total_amount AS amount
    FROM pairs o JOIN payments p USING (order_id) WHERE {PAID_IN_TIME}
    UNION ALL BY NAME
    SELECT 'click' AS kind, {digits("item")} AS sku_id, t
    FROM pages WHERE page_id = 'good_detail' AND item_type = 'sku_id'
    UNION ALL BY NAME
    SELECT 'display' AS kind, {digits("shown.item")} AS sku_id, t
    FROM (SELECT t, unnest(displays) AS shown FROM pages) WHERE shown.item_type = 'sku_id'
    UNION ALL BY NAME
    SELECT kind, sku_id, {valid_time("create_time")} AS t,
           if(kind = 'refund', order_id, NULL) AS order_id,
           if(kind = 'refund', refund_amount, NULL) AS amount,
           if(kind = 'comment', appraise, NULL) AS appraise
    FROM sku_actions WHERE t IS NOT NULL AND kind IN ('cart', 'favor', 'refund', 'comment'))"""

PRODUCT_AGGREGATES = f"""
    count(*) FILTER (WHERE kind = 'display') AS display_ct,
    count(*) FILTER (WHERE kind = 'click') AS click_ct,
    count(*) FILTER (WHERE kind = 'favor') AS favor_ct,
    count(*) FILTER (WHERE kind = 'cart') AS cart_ct,
    {total("sku_num", "kind = 'order'")} AS order_sku_num,
    count(DISTINCT order_id) FILTER (WHERE kind = 'order') AS order_ct,
    count(DISTINCT order_id) FILTER (WHERE kind = 'payment') AS paid_order_ct,
    count(DISTINCT order_id) FILTER (WHERE kind = 'refund') AS refund_order_ct,
    count(*) FILTER (WHERE kind = 'comment') AS comment_ct,
    count(*) FILTER (WHERE kind = 'comment' AND appraise = '1201') AS good_comment_ct,
    {money_total("amount", "kind = 'order'")} AS order_amount,
    {money_total("amount", "kind = 'payment'")} AS payment_amount,
    {money_total("amount", "kind = 'refund'")} AS refund_amount"""

PROVINCES = """
provinces AS (
    SELECT id AS province_id, name AS province_name, area_code AS province_area_code,
           iso_code AS province_iso_code, iso_3166_2 AS province_3166_2_code
    FROM dim_lookup WHERE dim = 'province')"""

SKUS = """
skus AS (
    SELECT s.id AS sku_id, sku_name, price AS sku_price, spu_id, tm_id, category3_id,
           p.name AS spu_name, b.name AS tm_name, c.name AS category3_name
    FROM dim_sku_info s
    LEFT JOIN dim_lookup p ON p.dim = 'spu' AND p.id = spu_id
    LEFT JOIN dim_lookup b ON b.dim = 'trademark' AND b.id = tm_id
    LEFT JOIN dim_lookup c ON c.dim = 'category3' AND c.id = category3_id)"""

SHOP_CHANGES = f"""
changes AS (
    SELECT seq, op, received_at, string_split(topic, '.')[3] AS table_name,
           CASE op WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' ELSE 'insert' END AS change_type,
           {json_object("after_json")} AS a, {json_object("before_json")} AS b,
           if(op = 'd', b, a) AS image
    FROM db_changes
    WHERE string_split(topic, '.')[2] = 'shop' AND table_name IS NOT NULL
      AND op IN ('r', 'c', 'u', 'd'))"""

ROUTED_CHANGES = f"""{SHOP_CHANGES},
ruled AS (
    SELECT c.*, r.sink_table, coalesce(r.sink_pk, 'id') AS sink_pk,
           string_split(r.sink_columns, ',') AS wanted,
           CASE WHEN r.op = 'd' OR r.sink_table IS NULL OR r.sink_columns IS NULL THEN 'unrouted'
                WHEN r.sink_type = 'kafka' THEN 'fact'
                WHEN r.sink_type = 'hbase' THEN 'dimension' ELSE 'unrouted' END AS route
    FROM changes c ASOF LEFT JOIN route_rules r
      ON r.source_table = c.table_name AND r.operate_type = c.change_type AND c.seq > r.seq
    WHERE c.op <> 'd'),
routed AS (
    SELECT *, list_filter(coalesce(json_keys(a), []), lambda k: k IN wanted) AS names,
           map(names, list_transform(names, lambda k: a ->> k)) AS kept
    FROM ruled)"""
