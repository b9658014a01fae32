"""DuckDB reference queries for the plans in ``sales``."""

from tillflow.plans.shared_sql import (
    AS_OF,
    ORDER_PAIRS,
    PAGES,
    PAID_IN_TIME,
    PAYMENTS,
    PRODUCT_EVENTS,
    PRODUCT_AGGREGATES,
    SKUS,
    digits,
    money_total,
    ratio,
    total,
    valid_date,
    valid_time,
)

AMOUNT_BASES = f"""
WITH {ORDER_PAIRS}, {PAYMENTS},
counted AS (
    SELECT 'line' AS basis, dt, split_total_amount AS share, total_amount AS whole FROM pairs
    UNION ALL
    SELECT 'order', dt, NULL, total_amount FROM pairs GROUP BY dt, order_id, total_amount
    UNION ALL
    SELECT 'paid', dt, split_total_amount, p.total_amount
    FROM pairs o JOIN payments p USING (order_id) WHERE {PAID_IN_TIME})
SELECT dt, {money_total("share", "basis = 'line'")} AS line_amount,
       {money_total("whole", "basis = 'line'")} AS total_per_line,
       {money_total("whole", "basis = 'order'")} AS total_per_order,
       {money_total("share", "basis = 'paid'")} AS paid_line_amount,
       {money_total("whole", "basis = 'paid'")} AS paid_total_per_line
FROM counted GROUP BY dt"""

CLICK_ATTRIBUTION = f"""
WITH {PAGES}, {ORDER_PAIRS},
clicks AS (
    SELECT {digits("uid")} AS user_id, {digits("item")} AS sku_id, t, seq, source_type, ch
    FROM pages WHERE page_id = 'good_detail' AND item_type = 'sku_id'),
credited AS (
    SELECT *, (SELECT arg_max(c, (c.t, c.seq)) FROM clicks c
               WHERE c.user_id = o.user_id AND c.sku_id = o.sku_id
                 AND c.t BETWEEN o.t - INTERVAL 24 HOUR AND o.t) AS click
    FROM pairs o)
SELECT click.seq IS NOT NULL AS attributed, click.source_type, click.ch, count(*) AS line_ct,
       count(DISTINCT order_id) AS order_ct, {money_total("split_total_amount")} AS order_amount
FROM credited GROUP BY 1, 2, 3"""

SKU_CONVERSION = f"""
WITH {PRODUCT_EVENTS}
SELECT sku_id, display_ct, click_ct, favor_ct, cart_ct, order_ct, paid_order_ct, refund_order_ct,
       {ratio("100 * click_ct", "display_ct")} AS click_pct,
       {ratio("100 * order_ct", "click_ct")} AS order_pct,
       {ratio("100 * paid_order_ct", "order_ct")} AS paid_pct
FROM (SELECT sku_id, {PRODUCT_AGGREGATES} FROM product_events WHERE sku_id IS NOT NULL GROUP BY sku_id)"""

JOIN_LOSSES = f"""
WITH {ORDER_PAIRS}, {PAYMENTS},
marked AS (
    SELECT 'line' AS kind, d.id, order_id, split_total_amount AS amount,
           CASE WHEN o.id IS NULL THEN 'no_order'
                WHEN o.t IS NULL OR d.t IS NULL THEN 'bad_time'
                WHEN d.t < o.t - INTERVAL 5 SECOND THEN 'too_early'
                WHEN d.t > o.t + INTERVAL 5 SECOND THEN 'too_late' END AS reason
    FROM listed d LEFT JOIN placed o ON o.id = order_id
    UNION
    SELECT 'payment', p.id, order_id, p.total_amount,
           CASE WHEN o.id IS NULL THEN 'no_order'
                WHEN o.t IS NULL THEN 'bad_time'
                WHEN p.t < o.t THEN 'too_early'
                WHEN NOT {PAID_IN_TIME} THEN 'too_late'
                WHEN order_id NOT IN (SELECT order_id FROM pairs) THEN 'no_lines' END
    FROM payments p LEFT JOIN placed o ON o.id = order_id)
SELECT * FROM marked WHERE reason IS NOT NULL"""

UNRECONCILED_ORDERS = f"""
WITH parts AS (
    SELECT DISTINCT true AS is_line, id, order_id, split_total_amount AS amount FROM order_detail
    UNION ALL
    SELECT DISTINCT false, id, order_id, total_amount FROM payment_info),
summed AS (
    SELECT o.id AS order_id, total_amount, feight_fee, count(*) FILTER (WHERE is_line) AS line_ct,
           count(*) FILTER (WHERE NOT is_line) AS payment_ct,
           {money_total("amount", "is_line")} AS line_amount,
           {money_total("amount", "NOT is_line")} AS paid_amount
    FROM (SELECT DISTINCT * FROM order_info) o LEFT JOIN parts ON parts.order_id = o.id
    GROUP BY 1, 2, 3)
SELECT * EXCLUDE (feight_fee),
       (coalesce(total_amount, 0) - coalesce(feight_fee, 0) - line_amount)::DECIMAL(26, 2)
           AS line_gap,
       if(payment_ct = 0, 0, coalesce(total_amount, 0) - paid_amount)::DECIMAL(26, 2) AS payment_gap
FROM summed WHERE line_gap <> 0 OR payment_gap <> 0"""

PAYMENT_DELAYS = f"""
WITH {ORDER_PAIRS},
delays AS (
    SELECT t::DATE AS dt, payment_type,
           date_diff('second', t, {valid_time("p.create_time")}) AS delay
    FROM placed o JOIN payment_info p ON p.order_id = o.id WHERE delay >= 0
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY delay, p.id) = 1)
SELECT dt, payment_type, count(*) AS order_ct, count(*) FILTER (WHERE delay > 900) AS over_limit_ct,
       list(delay ORDER BY delay)[(50 * order_ct + 99) // 100] AS p50_s,
       list(delay ORDER BY delay)[(90 * order_ct + 99) // 100] AS p90_s,
       list(delay ORDER BY delay)[(99 * order_ct + 99) // 100] AS p99_s
FROM delays GROUP BY dt, payment_type"""

SALES_BY_AGE_AND_GENDER = f"""
WITH {ORDER_PAIRS},
users AS (SELECT *, {AS_OF} - {valid_date("birthday")} AS days_old FROM dim_user_info)
SELECT if(days_old >= 0, days_old // 3650 * 10, NULL)::INT AS age_band, gender AS user_gender,
       category3_id, count(DISTINCT user_id) AS buyer_ct, count(DISTINCT order_id) AS order_ct,
       {money_total("split_total_amount")} AS order_amount
FROM pairs LEFT JOIN users ON users.id = user_id LEFT JOIN dim_sku_info s ON s.id = sku_id
GROUP BY 1, 2, 3"""

BRAND_REFUNDS_AND_REVIEWS = f"""
WITH {PRODUCT_EVENTS}, {SKUS}
SELECT tm_id, tm_name, order_amount, refund_amount, comment_ct, good_comment_ct,
       {ratio("100 * refund_amount", "order_amount")} AS refund_pct,
       {ratio("100 * good_comment_ct", "comment_ct")} AS good_pct
FROM (SELECT tm_id, tm_name, {PRODUCT_AGGREGATES}
      FROM product_events LEFT JOIN skus USING (sku_id)
      WHERE kind IN ('order', 'refund', 'comment') GROUP BY tm_id, tm_name)"""

TOP_SKUS_PER_CATEGORY = f"""
WITH {ORDER_PAIRS},
sold AS (
    SELECT dt, category3_id, sku_id, {total("sku_num")} AS order_sku_num,
           {money_total("split_total_amount")} AS order_amount
    FROM pairs LEFT JOIN dim_sku_info s ON s.id = sku_id WHERE sku_id IS NOT NULL
    GROUP BY 1, 2, 3 HAVING order_amount > 0)
SELECT dt, category3_id,
       row_number() OVER (category ORDER BY order_amount DESC, sku_id)::INT AS place, sku_id,
       order_sku_num, order_amount,
       {ratio("100 * order_amount", "sum(order_amount) OVER category")} AS share_pct
FROM sold WINDOW category AS (PARTITION BY dt, category3_id) QUALIFY place <= 3"""

CO_PURCHASED_SKUS = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY sku_id) AS order_ct
    FROM (SELECT DISTINCT order_id, sku_id FROM order_detail
          WHERE order_id IS NOT NULL AND sku_id IS NOT NULL))
SELECT a.sku_id,
       row_number() OVER (PARTITION BY a.sku_id ORDER BY count(*) DESC, b.sku_id)::INT AS place,
       b.sku_id AS other_sku_id, count(*) AS together_ct,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.order_ct * b.order_ct) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
GROUP BY a.sku_id, b.sku_id, a.order_ct, b.order_ct QUALIFY place <= 5"""

ENRICHED_ACTIONS = f"""
WITH {SKUS}
SELECT a.id, kind, user_id, sku_id, gender AS user_gender, sku_price,
       (sku_num * sku_price)::DECIMAL(38, 2) AS list_value, tm_id, category3_id, tm_name,
       category3_name
FROM sku_actions a LEFT JOIN dim_user_info u ON u.id = user_id LEFT JOIN skus USING (sku_id)"""


def _flag_late_rows(input_sql: str) -> str:
    def watermark(side: int) -> str:
        return f"max(t) FILTER (WHERE side = {side} AND NOT lost) OVER earlier - to_seconds(delay_s)"

    return f"""
    SELECT * REPLACE (lost OR coalesce(t < {watermark(0)} AND t < {watermark(1)}, false) AS lost)
    FROM ({input_sql})
    WINDOW earlier AS (PARTITION BY delay_s ORDER BY arrived
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def _join_input_sql(
    side: int, table: str, order_id_col: str, amount_expr: str = "NULL"
) -> str:
    return f"""
    SELECT delay_s, {side} AS side, {order_id_col} AS order_id, t, epoch_us(received_at) AS arrived,
           {amount_expr} AS amount, false AS lost
    FROM {table}, (VALUES (0), (10), (60)) delays (delay_s) WHERE t IS NOT NULL"""


_ORDERS_AND_LINES = (
    f"{_join_input_sql(0, 'placed', 'id')} UNION ALL "
    f"{_join_input_sql(1, 'listed', 'order_id', 'split_total_amount')}"
)

LIVE_JOIN_LOSSES = f"""
WITH {ORDER_PAIRS}, {PAYMENTS},
first_inputs AS ({_flag_late_rows(_ORDERS_AND_LINES)}),
sold AS (
    SELECT delay_s, 0 AS side, order_id, o.t, greatest(o.arrived, d.arrived) AS arrived, d.amount,
           o.lost OR d.lost AS lost
    FROM first_inputs o JOIN first_inputs d USING (delay_s, order_id)
    WHERE o.side = 0 AND d.side = 1 AND abs(date_diff('second', o.t, d.t)) <= 5),
second_inputs AS ({_flag_late_rows("FROM sold UNION ALL " + _join_input_sql(1, "payments", "order_id"))}),
joined AS (
    SELECT delay_s, t, amount, lost, false AS paid FROM sold
    UNION ALL
    SELECT delay_s, o.t, o.amount, o.lost OR p.lost, true
    FROM second_inputs o JOIN second_inputs p USING (delay_s, order_id)
    WHERE o.side = 0 AND p.side = 1 AND {PAID_IN_TIME})
SELECT delay_s, t::DATE AS dt, count(*) FILTER (WHERE NOT paid) AS line_ct,
       count(*) FILTER (WHERE lost AND NOT paid) AS lost_line_ct,
       count(*) FILTER (WHERE paid) AS paid_line_ct,
       count(*) FILTER (WHERE lost AND paid) AS lost_paid_line_ct,
       {money_total("amount", "lost AND NOT paid")} AS lost_order_amount,
       {money_total("amount", "lost AND paid")} AS lost_payment_amount
FROM joined GROUP BY 1, 2"""
