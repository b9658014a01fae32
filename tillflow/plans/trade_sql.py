"""DuckDB reference queries for the plans in ``trade``."""

from tillflow.plans.shared_sql import (
    ARRIVAL_TIME,
    AS_OF,
    WINDOW_BOUNDS,
    ORDER_PAIRS,
    PAGES,
    PAID_IN_TIME,
    PAYMENTS,
    PRODUCT_EVENTS,
    PRODUCT_AGGREGATES,
    PROVINCES,
    SALE_DAY,
    SKUS,
    WINDOW_END_TS,
    format_time,
    digits,
    epoch_ms,
    money_total,
    valid_date,
    valid_time,
    window_start,
)

_WIDE = f"""{ORDER_PAIRS}, {PROVINCES}, {SKUS},
wide AS (
    SELECT detail_id, order_id, o.sku_id, sku_num, province_id, user_id, order_price, total_amount,
           activity_reduce_amount, coupon_reduce_amount, original_total_amount, feight_fee,
           NULL::DECIMAL(16, 2) AS split_feight_fee, split_activity_amount, split_coupon_amount,
           split_total_amount, order_status, create_time, expire_time, operate_time,
           strftime(t, '%Y-%m-%d') AS create_date, strftime(t, '%H') AS create_hour,
           if(s.sku_id IS NULL, o.sku_name, s.sku_name) AS sku_name, gender AS user_gender,
           (({AS_OF} - {valid_date("birthday")}) // 365)::INT AS user_age,
           provinces.* EXCLUDE (province_id), s.* EXCLUDE (sku_id, sku_name, sku_price), t
    FROM pairs o
    LEFT JOIN dim_user_info u ON u.id = user_id
    LEFT JOIN provinces USING (province_id)
    LEFT JOIN skus s ON s.sku_id = o.sku_id)"""

WIDE_ORDERS = f"WITH {_WIDE} SELECT * EXCLUDE (t) FROM wide"

WIDE_PAYMENTS = f"""
WITH {_WIDE}, {PAYMENTS}
SELECT p.id AS payment_id, subject, payment_type, p.create_time AS payment_create_time,
       callback_time,
       o.* EXCLUDE (t, expire_time, operate_time, create_date, create_hour)
           REPLACE (p.user_id AS user_id, p.total_amount AS total_amount)
           RENAME (create_time AS order_create_time)
FROM wide o JOIN payments p ON p.order_id = o.order_id AND {PAID_IN_TIME}"""


def _province_stats(amount_column: str) -> str:
    return f"""
WITH {ORDER_PAIRS}, {PROVINCES},
stats AS (
    SELECT {window_start("t")} AS w, province_id,
           {money_total(amount_column)} AS order_amount, count(DISTINCT order_id) AS order_count
    FROM pairs GROUP BY w, province_id)
SELECT {WINDOW_BOUNDS}, province_id, provinces.* EXCLUDE (province_id), order_amount, order_count, {WINDOW_END_TS}
FROM stats LEFT JOIN provinces USING (province_id)"""


PROVINCE_STATS = _province_stats("split_total_amount")

PROVINCE_STATS_BY_ORDER_TOTAL = _province_stats("total_amount")

PRODUCT_STATS = f"""
WITH {PRODUCT_EVENTS}, {SKUS},
stats AS (
    SELECT {window_start("t")} AS w, sku_id, {PRODUCT_AGGREGATES} FROM product_events GROUP BY w, sku_id)
SELECT {WINDOW_BOUNDS}, sku_id, skus.* EXCLUDE (sku_id), stats.* EXCLUDE (w, sku_id), {WINDOW_END_TS}
FROM stats LEFT JOIN skus USING (sku_id)"""

PRODUCT_STATS_BY_ARRIVAL = f"""
WITH arrived AS (
    SELECT kind, sku_id, received_at, order_id, sku_num, refund_amount AS amount, appraise
    FROM sku_actions WHERE kind IN ('cart', 'favor', 'refund', 'comment')
    UNION ALL BY NAME
    SELECT 'click' AS kind, {digits("page.item")} AS sku_id, received_at
    FROM page_log WHERE page.page_id = 'good_detail' AND page.item_type = 'sku_id'
    UNION ALL BY NAME
    SELECT 'display' AS kind, {digits("shown.item")} AS sku_id, received_at
    FROM (SELECT received_at, unnest(displays) AS shown FROM page_log)
    WHERE shown.item_type = 'sku_id')
SELECT {WINDOW_BOUNDS}, sku_id, display_ct, click_ct, cart_ct, favor_ct, comment_ct, good_comment_ct,
       refund_order_ct, refund_amount
FROM (SELECT {window_start(ARRIVAL_TIME)} AS w, sku_id, {PRODUCT_AGGREGATES}
      FROM arrived GROUP BY w, sku_id)"""

TRENDING_SKUS = f"""
WITH {PAGES},
clicks AS (
    SELECT {digits("item")} AS sku_id,
           time_bucket(INTERVAL 10 MINUTE, t) - to_minutes(unnest(range(0, 60, 10))) AS w
    FROM pages WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND sku_id IS NOT NULL)
SELECT {format_time("w")} AS stt, {format_time("w + INTERVAL 1 HOUR")} AS edt,
       row_number() OVER (PARTITION BY w ORDER BY count(*) DESC, sku_id)::INT AS place, sku_id,
       count(*) AS click_ct
FROM clicks GROUP BY w, sku_id QUALIFY place <= 5"""

UNPAID_ORDERS = f"""
WITH {ORDER_PAIRS}, {PAYMENTS}
SELECT DISTINCT id AS order_id, user_id, total_amount, create_time,
       {format_time("t + INTERVAL 15 MINUTE")} AS deadline
FROM placed o ANTI JOIN payments p ON p.order_id = o.id AND {PAID_IN_TIME}
WHERE t IS NOT NULL"""

SALES_BY_MINUTE = f"""
WITH {ORDER_PAIRS},
minutes AS (
    SELECT dt, date_trunc('minute', t) AS w, {money_total("split_total_amount")} AS order_amount,
           count(DISTINCT order_id) AS order_ct
    FROM (SELECT DISTINCT * FROM pairs) GROUP BY dt, w)
SELECT {format_time("w")} AS stt, order_amount,
       (sum(order_amount) OVER so_far)::DECIMAL(26, 2) AS day_amount, order_ct,
       (sum(order_ct) OVER so_far)::BIGINT AS day_order_ct
FROM minutes WINDOW so_far AS (PARTITION BY dt ORDER BY w)"""

PAYMENT_MESSAGES = f"""
WITH {PAYMENTS}
SELECT * EXCLUDE (received_at, t),
       list_count([id::TEXT, order_id::TEXT, user_id::TEXT, total_amount::TEXT, subject,
                   payment_type, create_time, callback_time])::INT AS field_ct,
       {epoch_ms("date_trunc('millisecond', t)")} AS event_ms,
       {valid_time("create_time")} IS NULL AS used_fallback
FROM payments"""

ORDER_LINES = f"""
WITH {ORDER_PAIRS}
SELECT detail_id, order_id, sku_id, sku_num, user_id, province_id, split_total_amount, total_amount,
       create_time, lag_s::INT AS lag_s
FROM pairs"""

SKU_EVENTS = f"""
WITH {PRODUCT_EVENTS}
SELECT kind, sku_id, {epoch_ms("t")} AS event_ms, order_id, sku_num, amount, appraise
FROM product_events"""

REPAIRED_PROVINCE_DAYS = f"""
WITH {ORDER_PAIRS},
marked AS (
    SELECT *, order_id IN (SELECT id FROM order_info WHERE {ARRIVAL_TIME} < {SALE_DAY})
              AND detail_id IN (SELECT id FROM order_detail WHERE {ARRIVAL_TIME} < {SALE_DAY}) AS early
    FROM pairs)
SELECT dt, province_id, {money_total("split_total_amount", "early")} AS first_amount,
       {money_total("split_total_amount")} AS order_amount,
       count(DISTINCT order_id) FILTER (WHERE early) AS first_count,
       count(DISTINCT order_id) AS order_count
FROM marked GROUP BY dt, province_id"""
