"""DuckDB reference queries for the plans in ``dashboard``, computed directly from detail rows."""

from tillflow.plans.shared_sql import (
    FLAGGED_PAGES,
    ORDER_PAIRS,
    PAGES,
    PROVINCES,
    SALE_DAY,
    SEARCHED_WORDS,
    SKUS,
    VISITOR_RATIOS,
    VISITOR_AGGREGATES,
    money_total,
)

_AMOUNT = f"{money_total('split_total_amount')} AS order_amount"


def _best_sellers_sql(key_col: str, name_col: str, *extra_aggs: str) -> str:
    return f"""
WITH {ORDER_PAIRS}, {SKUS}
SELECT row_number() OVER (ORDER BY order_amount DESC, {key_col} NULLS LAST)::INT AS place, *
FROM (SELECT {", ".join([key_col, name_col, _AMOUNT, *extra_aggs])}
      FROM pairs LEFT JOIN skus USING (sku_id) WHERE dt = {SALE_DAY} GROUP BY {key_col}, {name_col})
WHERE order_amount > 0 QUALIFY place <= 10"""


GMV = f"WITH {ORDER_PAIRS} SELECT {SALE_DAY} AS dt, {_AMOUNT} FROM pairs WHERE dt = {SALE_DAY}"

PROVINCE_AMOUNTS = f"""
WITH {ORDER_PAIRS}, {PROVINCES}
SELECT province_id, province_name, {_AMOUNT}
FROM pairs LEFT JOIN provinces USING (province_id) WHERE dt = {SALE_DAY} GROUP BY ALL"""

TOP_BRANDS = _best_sellers_sql("tm_id", "tm_name")

TOP_CATEGORIES = _best_sellers_sql("category3_id", "category3_name")

TOP_PRODUCTS = _best_sellers_sql(
    "spu_id", "spu_name", "count(DISTINCT (order_id, sku_id)) AS order_ct"
)

TOP_KEYWORDS = f"""
WITH {PAGES}, {SEARCHED_WORDS}
SELECT row_number() OVER (ORDER BY count(*) DESC, keyword)::INT AS place, keyword,
       10 * count(*) AS ct
FROM searched WHERE dt = {SALE_DAY} GROUP BY keyword QUALIFY place <= 20"""

VISITORS_BY_FLAG = f"""
WITH {PAGES}, {FLAGGED_PAGES}
SELECT is_new, {VISITOR_AGGREGATES} FROM marked WHERE dt = {SALE_DAY} GROUP BY is_new"""

VISITOR_COMPARISON = f"""
WITH {PAGES}, {FLAGGED_PAGES},
sums AS (
    SELECT 'new' AS side, {VISITOR_AGGREGATES} FROM marked WHERE dt = {SALE_DAY} AND is_new = '1'
    UNION ALL
    SELECT 'old', {VISITOR_AGGREGATES} FROM marked WHERE dt = {SALE_DAY} AND is_new IS DISTINCT FROM '1'),
figures AS (
    UNPIVOT (SELECT side, uv_ct AS uv, pv_ct AS pv, {VISITOR_RATIOS} FROM sums)
    ON COLUMNS(* EXCLUDE (side)) INTO NAME metric VALUE figure)
SELECT metric, (max(figure) FILTER (WHERE side = 'new'))::DECIMAL(22, 2) AS new_value,
       (max(figure) FILTER (WHERE side = 'old'))::DECIMAL(22, 2) AS old_value
FROM figures GROUP BY metric"""

VISITORS_BY_HOUR = f"""
WITH {PAGES}, {FLAGGED_PAGES}
SELECT hour(t)::INT AS hr, count(*) FILTER (WHERE is_visitor) AS uv_ct,
       count(*) FILTER (WHERE is_visitor AND is_new = '1') AS new_uv, count(*) AS pv_ct,
       count(reason) AS uj_ct
FROM marked WHERE dt = {SALE_DAY} GROUP BY hr"""

HOURLY_SERIES = f"""
SELECT lpad(h::TEXT, 2, '0') AS hr, coalesce(uv_ct, 0) AS uv_ct, coalesce(pv_ct, 0) AS pv_ct,
       coalesce(new_uv, 0) AS new_uv
FROM range(24) hours (h) LEFT JOIN ({VISITORS_BY_HOUR}) busy ON busy.hr = h"""
