"""DuckDB reference queries for the training inputs in ``models``. Predictions have no SQL equivalent."""

from tillflow.plans.shared_sql import (
    AS_OF,
    FLAGGED_PAGES,
    ORDER_PAIRS,
    PAGES,
    PAID_IN_TIME,
    PAYMENTS,
    money_total,
    valid_time,
)

_TEST_START_DATE = "DATE '2024-03-09'"

BOUNCE_LABELS = f"""
WITH {PAGES}, {FLAGGED_PAGES}
SELECT seq, dt >= {_TEST_START_DATE} AS is_test, reason IS NOT NULL AS bounced
FROM marked WHERE is_entry"""

PAYMENT_LABELS = f"""
WITH {ORDER_PAIRS}, {PAYMENTS}
SELECT DISTINCT id AS order_id, t >= {_TEST_START_DATE} AS is_test,
       EXISTS (FROM payments p WHERE p.order_id = o.id AND {PAID_IN_TIME}) AS paid
FROM placed o WHERE t IS NOT NULL"""

USER_SKU_INTERACTIONS = f"""
WITH {ORDER_PAIRS}
SELECT user_id, sku_id, t < {_TEST_START_DATE} AS is_history
FROM (SELECT user_id, sku_id, t FROM placed o JOIN order_detail ON order_id = o.id
      UNION
      SELECT user_id, sku_id, {valid_time("create_time")} AS t
      FROM sku_actions WHERE kind IN ('cart', 'favor') AND t < {_TEST_START_DATE})
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND t IS NOT NULL"""

BUYER_RFM = f"""
WITH {ORDER_PAIRS}
SELECT user_id, ({AS_OF} - max(t)::DATE)::INT AS recency_days, count(*) AS order_ct,
       {money_total("total_amount")} AS order_amount
FROM (SELECT DISTINCT * FROM placed) WHERE user_id IS NOT NULL AND t IS NOT NULL GROUP BY user_id"""
