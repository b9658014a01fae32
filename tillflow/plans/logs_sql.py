"""DuckDB reference queries for the plans in ``logs``."""

from tillflow.plans.shared_sql import (
    ARRIVAL_TIME,
    WINDOW_BOUNDS,
    LOG_RECORDS,
    integer,
    ratio,
    to_local_time,
    window_start,
)


def _json_string_columns(parent: str, *names: str) -> str:
    return ", ".join(f"j ->> '$.{parent}.{name}' AS {name}" for name in names)


def _json_integer_columns(parent: str, *names: str) -> str:
    return ", ".join(
        integer(f"j ->> '$.{parent}.{name}'") + f" AS {name}" for name in names
    )


ARCHIVED_LINES = f"SELECT seq, {ARRIVAL_TIME}::DATE AS dt, line FROM log_lines WHERE line IS NOT NULL"

SPLIT_LOG = f"""
WITH {LOG_RECORDS}
SELECT seq, 0 AS pos, if(is_launch, 'start', 'page') AS route, mid, ts, is_new,
       if(is_launch, NULL, j ->> '$.page.page_id') AS page_id,
       if(is_launch, NULL, j ->> '$.page.item') AS item
FROM clean
UNION ALL
SELECT seq, (i + 1)::INT, 'display', mid, ts, is_new, j ->> '$.page.page_id',
       j ->> ('$.displays[' || i || '].item')
FROM (SELECT *, unnest(range(json_array_length(j, '$.displays')::BIGINT)) AS i
      FROM clean WHERE NOT is_launch)
UNION ALL
SELECT seq, 0, 'dirty', NULL, NULL, NULL, NULL, NULL FROM log_lines ANTI JOIN clean USING (seq)"""

TOKEN_COUNTS = """
SELECT token, count(*) AS ct
FROM (SELECT unnest(string_split(rtrim(page.item, ','), ',')) AS token
      FROM page_log
      WHERE page.item_type = 'sku_ids' AND NOT regexp_full_match(page.item, ',+'))
GROUP BY token"""

PAGE_WINDOWS = f"""
WITH {LOG_RECORDS}
SELECT {WINDOW_BOUNDS}, page_id, count(*) AS pv_ct, count(DISTINCT mid) AS device_ct
FROM (SELECT {window_start(to_local_time("ts"))} AS w, j ->> '$.page.page_id' AS page_id, mid
      FROM records WHERE ts IS NOT NULL AND json_type(j, '$.page') = 'OBJECT')
GROUP BY w, page_id"""

TYPED_RECORDS = f"""
WITH {LOG_RECORDS}
SELECT seq, ts, is_launch, mid, {_json_string_columns("common", "uid", "ar", "ba", "ch", "md", "os", "vc")},
       claimed AS is_new, {_json_string_columns("start", "entry")},
       {_json_integer_columns("start", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms")},
       {_json_string_columns("page", "page_id", "last_page_id", "item", "item_type", "source_type")},
       {_json_integer_columns("page", "during_time")},
       coalesce(json_array_length(j, '$.displays'), 0)::INT AS display_ct,
       coalesce(json_array_length(j, '$.actions'), 0)::INT AS action_ct
FROM clean"""

DIRTY_LINES = rf"""
WITH {LOG_RECORDS}
SELECT seq, line,
       CASE WHEN regexp_full_match(coalesce(line, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN j IS NULL THEN 'not_object'
            WHEN mid IS NULL THEN 'no_mid' ELSE 'no_ts' END AS reason
FROM records WHERE mid IS NULL OR ts IS NULL"""

IMPRESSIONS = """
SELECT seq, pos::INT AS pos, mid, ts, page.page_id, common.ch, shown.*
FROM (SELECT *, generate_subscripts(displays, 1) AS pos, unnest(displays) AS shown FROM page_log)"""

REPAIRED_FLAGS = f"""
WITH {LOG_RECORDS}
SELECT seq, mid, is_launch, claimed, is_new AS repaired,
       CASE WHEN is_launch THEN NULL
            WHEN claimed = '1' AND seq > min(seq) OVER (PARTITION BY mid, claimed, is_launch)
                THEN '0'
            ELSE claimed END AS repaired_pages
FROM clean"""

LAUNCH_STATS = f"""
SELECT {to_local_time("ts")}::DATE AS dt, vc, entry, count(*) AS launch_ct,
       count(DISTINCT mid) AS device_ct, {ratio("sum(ms)", "count(ms)", 1)} AS mean_loading_ms,
       max(ms) AS max_loading_ms, count(open_ad_id) AS ad_ct,
       count(open_ad_id) FILTER (WHERE open_ad_skip_ms > 0) AS skipped_ad_ct
FROM (SELECT *, if(loading_time >= 0, loading_time, NULL) AS ms FROM ({TYPED_RECORDS}))
WHERE is_launch GROUP BY 1, 2, 3"""
