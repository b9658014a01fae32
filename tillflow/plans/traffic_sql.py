"""DuckDB reference queries for the plans in ``traffic``."""

from tillflow.plans.shared_sql import (
    WINDOW_BOUNDS,
    LOGGED_PAGES,
    LOG_RECORDS,
    FLAGGED_PAGES,
    PAGES,
    WINDOW_END_TS,
    VISITOR_RATIOS,
    VISITOR_AGGREGATES,
    format_time,
    epoch_ms,
    ratio,
    total,
    window_start,
)

UNIQUE_VISITS = f"""
WITH {PAGES}, {FLAGGED_PAGES}
SELECT mid, dt, seq, ts, page_id, ar, ch, vc, is_new, uid FROM marked WHERE is_visitor"""

BOUNCES = f"""
WITH {PAGES}, {FLAGGED_PAGES}
SELECT seq, mid, ts, page_id, ar, ch, vc, is_new, reason FROM marked WHERE reason IS NOT NULL"""

VISITOR_STATS = f"""
WITH {PAGES}, {FLAGGED_PAGES}
SELECT {WINDOW_BOUNDS}, vc, ch, ar, is_new, {VISITOR_AGGREGATES}, {WINDOW_END_TS}
FROM (SELECT *, {window_start("t")} AS w FROM marked)
GROUP BY w, vc, ch, ar, is_new"""

DAILY_TRAFFIC = f"""
WITH {LOG_RECORDS}, {LOGGED_PAGES}, {FLAGGED_PAGES}
SELECT dt, ch, is_new, {VISITOR_AGGREGATES} FROM marked GROUP BY dt, ch, is_new"""

_WATERMARKED_PAGES = f"""{PAGES},
clocked AS (
    SELECT *, {window_start("t")} AS w, {epoch_ms("w")} + 10000 AS window_end,
           max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM pages)"""

LATE_PAGES = f"""
WITH {_WATERMARKED_PAGES}
SELECT delay_s, dt, count(*) AS page_ct,
       count(*) FILTER (WHERE window_end <= clock - 1000 * delay_s) AS late_ct,
       max(clock - ts) FILTER (WHERE window_end <= clock - 1000 * delay_s) AS max_behind_ms
FROM (SELECT *, unnest([1, 2, 10]) AS delay_s FROM clocked)
GROUP BY delay_s, dt"""

ON_TIME_PAGE_STATS = f"""
WITH {_WATERMARKED_PAGES}
SELECT {format_time("w")} AS stt, ch, count(*) FILTER (WHERE NOT late) AS pv_ct,
       count(*) FILTER (WHERE is_entry AND NOT late) AS sv_ct,
       count(*) FILTER (WHERE late) AS late_ct,
       window_end <= (SELECT max(ts) FROM pages) - 10000 AS closed
FROM (SELECT *, coalesce(window_end <= clock - 10000, false) AS late FROM clocked)
GROUP BY w, window_end, ch"""

VISITS = f"""
WITH {PAGES}
SELECT first(seq ORDER BY ts, seq) AS first_seq, mid, min(ts) AS start_ts, max(ts) AS end_ts,
       first(page_id ORDER BY ts, seq) AS landing_page_id,
       last(page_id ORDER BY ts, seq) AS exit_page_id, first(ch ORDER BY ts, seq) AS ch,
       visit > 0 AS has_entry, count(*) AS page_ct, {total("during_time")} AS dur_sum
FROM (SELECT *, sum(is_entry::INT) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit FROM pages)
GROUP BY mid, visit"""

LANDING_PAGE_BOUNCES = f"""
WITH {PAGES}, {FLAGGED_PAGES}
SELECT page_id, ch, count(*) AS sv_ct, count(*) FILTER (WHERE reason = 'timeout') AS timeout_ct,
       count(*) FILTER (WHERE reason = 'next_entry') AS next_entry_ct,
       {ratio("100 * count(reason)", "count(*)")} AS bounce_rate
FROM marked WHERE is_entry GROUP BY page_id, ch"""

DEVICE_RETENTION = f"""
WITH {PAGES},
cohorts AS (SELECT mid, min(dt) AS cohort_dt FROM pages WHERE is_entry GROUP BY mid),
sizes AS (SELECT cohort_dt, count(*) AS cohort_ct FROM cohorts GROUP BY cohort_dt)
SELECT cohort_dt, (dt - cohort_dt)::INT AS day_offset, cohort_ct, count(DISTINCT mid) AS device_ct,
       {ratio("100 * device_ct", "cohort_ct")} AS retention_pct
FROM pages JOIN cohorts USING (mid) JOIN sizes USING (cohort_dt)
WHERE is_entry GROUP BY cohort_dt, dt, cohort_ct"""

TRAFFIC_DRILLDOWN = f"""
WITH {PAGES}, {FLAGGED_PAGES}
SELECT *, {VISITOR_RATIOS}
FROM (SELECT dt, grouping(ar, ch, vc)::INT AS rolled_up, ar, ch, vc, {VISITOR_AGGREGATES}
      FROM marked GROUP BY dt, CUBE (ar, ch, vc))"""

PURCHASE_FUNNEL = f"""
WITH {PAGES},
paths AS (
    SELECT dt, string_agg(coalesce(list_position(['good_detail', 'basket', 'checkout', 'pay'],
                                                 page_id), 0), '' ORDER BY ts, seq) AS path
    FROM pages GROUP BY dt, mid)
SELECT dt, count(*) AS device_ct, count(*) FILTER (WHERE path LIKE '%1%') AS detail_ct,
       count(*) FILTER (WHERE path LIKE '%1%2%') AS basket_ct,
       count(*) FILTER (WHERE path LIKE '%1%2%3%') AS checkout_ct,
       count(*) FILTER (WHERE path LIKE '%1%2%3%4%') AS pay_ct
FROM paths GROUP BY dt"""

CLICK_THROUGH = f"""
WITH {PAGES},
followed AS (
    SELECT page_id, displays,
           lead(if(page_id = 'good_detail' AND item_type = 'sku_id' AND NOT is_entry, item, NULL))
               OVER (PARTITION BY mid ORDER BY ts, seq) AS opened
    FROM pages)
SELECT page_id, shown.display_type, shown.display_order, count(*) AS display_ct,
       count(*) FILTER (WHERE shown.item = opened) AS click_ct,
       {ratio("100 * click_ct", "display_ct")} AS click_pct
FROM (SELECT *, unnest(displays) AS shown FROM followed)
WHERE shown.item_type = 'sku_id' GROUP BY 1, 2, 3"""

PURCHASE_PROBABILITY = f"""
WITH RECURSIVE {PAGES},
stated AS (
    SELECT *, if(page_id = 'good_detail' AND item_type = 'sku_id' AND item IS NOT NULL,
                 'sku:' || item, 'page:' || coalesce(page_id, '')) AS state
    FROM pages),
moves AS (
    SELECT state, count(*) OVER (PARTITION BY state) AS page_ct,
           lead(if(is_entry, NULL, state)) OVER (PARTITION BY mid ORDER BY ts, seq) AS target
    FROM stated),
chances AS (
    SELECT DISTINCT 0 AS step, state, 1::DOUBLE AS chance FROM moves WHERE state = 'page:pay'
    UNION ALL
    SELECT step + 1, m.state, if(m.state = 'page:pay', 1, sum(chance / page_ct))
    FROM moves m JOIN chances c ON c.state = if(m.state = 'page:pay', m.state, target)
    WHERE step < 10 GROUP BY step, m.state)
SELECT DISTINCT state, page_ct, coalesce(chance, 0) AS chance
FROM moves LEFT JOIN (FROM chances WHERE step = 10) USING (state)"""

DEVICE_IDENTITIES = """
WITH RECURSIVE
logins AS (SELECT DISTINCT mid, common.uid FROM page_log WHERE common.uid <> ''),
labels (mid, identity_mid) USING KEY (mid) AS (
    SELECT DISTINCT mid, mid FROM page_log
    UNION
    SELECT b.mid, min(offered.identity_mid)
    FROM labels offered
    JOIN logins a ON a.mid = offered.mid
    JOIN logins b ON b.uid = a.uid
    JOIN recurring.labels held ON held.mid = b.mid AND offered.identity_mid < held.identity_mid
    GROUP BY b.mid),
sizes AS (
    SELECT identity_mid, count(DISTINCT mid) AS device_ct, count(DISTINCT uid) AS user_ct
    FROM labels LEFT JOIN logins USING (mid) GROUP BY identity_mid)
SELECT mid, identity_mid, device_ct, user_ct FROM labels JOIN sizes USING (identity_mid)"""
