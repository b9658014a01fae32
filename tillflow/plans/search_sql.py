"""DuckDB reference queries for the plans in ``search``."""

from tillflow.plans.shared_sql import (
    WINDOW_BOUNDS,
    LOGGED_PAGES,
    LOG_RECORDS,
    PAGES,
    PRODUCT_EVENTS,
    PRODUCT_AGGREGATES,
    SEARCHED_WORDS,
    SKUS,
    WINDOW_END_TS,
    WORD_PATTERN,
    total,
    window_start,
)

KEYWORD_STATS = f"""
WITH {PAGES}, {SEARCHED_WORDS}
SELECT {WINDOW_BOUNDS}, keyword, 'SEARCH' AS source, count(*) AS ct, {WINDOW_END_TS}
FROM (SELECT keyword, {window_start("t")} AS w FROM searched) GROUP BY w, keyword"""

DAILY_TOP_WORDS = f"""
WITH {LOG_RECORDS}, {LOGGED_PAGES}, {SEARCHED_WORDS}
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, keyword)::INT AS place,
       keyword, count(*) AS search_ct, 10 * count(*) AS score
FROM searched GROUP BY dt, keyword QUALIFY place <= 20"""

PHRASE_WORDS = f"""
WITH {WORD_PATTERN},
searches AS (SELECT seq, page.item FROM page_log WHERE page.item_type = 'keyword'),
phrases AS (SELECT DISTINCT item FROM searches),
letters AS (SELECT item, unnest(generate_series(1, length(item))) AS i FROM phrases),
found AS (
    SELECT item, i, word
    FROM letters JOIN entries ON word[1] = item[i] AND word = substr(item, i, length(word))),
words AS (
    SELECT item, 'coarse' AS split_mode,
           lower(unnest(regexp_extract_all(item, (FROM splitter)))) AS word
    FROM phrases
    UNION ALL
    SELECT item, 'fine', lower(unnest(regexp_extract_all(item, '[A-Za-z0-9]+'))) FROM phrases
    UNION ALL
    SELECT item, 'fine', word FROM found
    UNION ALL
    SELECT item, 'fine', item[i]
    FROM letters l ANTI JOIN found f ON f.item = l.item AND l.i - f.i BETWEEN 0 AND length(word) - 1
    WHERE unicode(item[i]) BETWEEN 19968 AND 40959)
SELECT seq, split_mode, word, count(*) AS ct FROM searches JOIN words USING (item) GROUP BY ALL"""

WORD_SCORES = f"""
WITH {PRODUCT_EVENTS}, {SEARCHED_WORDS}, {SKUS},
stats AS (
    SELECT {window_start("t")} AS w, sku_id, {PRODUCT_AGGREGATES} FROM product_events GROUP BY w, sku_id),
names AS (
    SELECT spu_name, lower(unnest(regexp_extract_all(spu_name, (FROM splitter)))) AS keyword
    FROM (SELECT DISTINCT spu_name FROM skus)),
seen AS (
    SELECT w::DATE AS dt, keyword, click_ct AS clicks, cart_ct AS carts, order_ct AS orders
    FROM stats JOIN skus USING (sku_id) JOIN names USING (spu_name)
    UNION ALL BY NAME
    SELECT dt, keyword, 1 AS searches FROM searched),
counted AS (
    SELECT dt, keyword, {total("searches")} AS search_ct, {total("clicks")} AS click_ct,
           {total("carts")} AS cart_ct, {total("orders")} AS order_ct,
           search_ct + click_ct + cart_ct + order_ct AS ct
    FROM seen GROUP BY dt, keyword)
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY ct DESC, keyword)::INT AS place, keyword,
       search_ct, click_ct, cart_ct, order_ct,
       10 * search_ct + 3 * order_ct + 2 * cart_ct + click_ct AS score
FROM counted WHERE ct > 0 QUALIFY place <= 20"""

WORD_OUTCOMES = f"""
WITH {PAGES}, {SEARCHED_WORDS},
followed AS (
    SELECT seq,
           lead(NOT is_entry AND page_id = 'good_detail' AND item_type = 'sku_id')
               OVER device AS clicked,
           lead(NOT is_entry AND (page_id = 'search' OR item_type = 'keyword' AND item IS NOT NULL))
               OVER device AS retried
    FROM pages WINDOW device AS (PARTITION BY mid ORDER BY ts, seq))
SELECT keyword, count(DISTINCT seq) AS search_ct, count(DISTINCT mid) AS device_ct,
       count(DISTINCT seq) FILTER (WHERE clicked) AS click_ct,
       count(DISTINCT seq) FILTER (WHERE retried) AS retry_ct
FROM searched JOIN followed USING (seq) GROUP BY keyword"""
