"""DuckDB SQL stating what the jobs in :mod:`logrank.plans.traffic` return, over
views named ``log_lines`` and ``log_files``."""

from logrank.plans.files_sql import PARSED_LOG_LINES

HOURLY = PARSED_LOG_LINES + """
, hourly AS (
  SELECT (ms - ((ms % 3600000) + 3600000) % 3600000) + 3600000 AS window_end, file_name, url
  FROM ev
)
"""

RISING_URLS = HOURLY + """
, counts AS (SELECT window_end, url, count(*) AS n FROM hourly GROUP BY ALL),
compared AS (
  SELECT c.window_end, c.url, c.n, coalesce(p.n, 0) AS previous
  FROM counts c LEFT JOIN counts p ON p.url = c.url AND p.window_end = c.window_end - 86400000
  WHERE c.window_end - 86400000 IN (SELECT window_end FROM counts)
)
SELECT window_end, row_number() OVER (
         PARTITION BY window_end ORDER BY n - previous DESC, encode(url) DESC) AS rank,
       url, n AS "count", previous AS previous_count, n - previous AS increase
FROM compared WHERE n > previous QUALIFY rank <= 10
"""

CLIENT_SESSIONS = PARSED_LOG_LINES + """
, gaps AS (
  SELECT ip, ms, url, ms - lag(ms) OVER (PARTITION BY ip ORDER BY ms) AS gap FROM ev
), numbered AS (
  SELECT *, sum(CASE WHEN gap < 1800000 THEN 0 ELSE 1 END)
              OVER (PARTITION BY ip ORDER BY ms ROWS UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT ip, make_timestamp(min(ms) * 1000) AS session_start,
       make_timestamp(max(ms) * 1000) AS session_end,
       count(*) AS requests, count(DISTINCT url) AS urls
FROM numbered GROUP BY ip, session
"""

ENDPOINT_SUMMARY = PARSED_LOG_LINES + """
, parts AS (SELECT url, ip, string_split(regexp_extract(url, '^[^?#]*'), '/') AS segments FROM ev)
SELECT array_to_string(list_transform(segments, lambda s:
         CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{id}' ELSE s END), '/') AS endpoint,
       count(*) AS requests, count(DISTINCT url) AS urls, count(DISTINCT ip) AS clients
FROM parts GROUP BY endpoint
"""

HOURLY_TOP_URLS_REVISIONS = HOURLY + """
, landed AS (
  SELECT h.window_end, h.url, f.arrived_at IS NULL OR
         epoch_us(f.arrived_at) <= (h.window_end + 900000) * 1000 AS in_time
  FROM hourly h LEFT JOIN log_files f USING (file_name)
), first_report AS (
  SELECT window_end, url, count(*) AS n, row_number() OVER (
    PARTITION BY window_end ORDER BY count(*) DESC, encode(url) DESC) AS rank
  FROM landed WHERE in_time GROUP BY window_end, url QUALIFY rank <= 5
), final_report AS (
  SELECT window_end, url, count(*) AS n, row_number() OVER (
    PARTITION BY window_end ORDER BY count(*) DESC, encode(url) DESC) AS rank
  FROM landed GROUP BY window_end, url QUALIFY rank <= 5
)
SELECT window_end, url, a.rank AS first_rank, a.n AS first_count,
       b.rank AS final_rank, b.n AS final_count
FROM first_report a FULL JOIN final_report b USING (window_end, url)
WHERE a.rank IS DISTINCT FROM b.rank OR a.n IS DISTINCT FROM b.n
"""

PRODUCTION_LINES = PARSED_LOG_LINES + """
, found AS (
  SELECT file_name, line_no, regexp_extract(rtrim(value, ' '),
    '(?s)^([^ ]+) (\\d{4}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d[+-]\\d\\d:\\d\\d) ([^ ]+) ([^ ]+) '
    || '([0-9]{3}) "(.*)"$', ['ip', 'time', 'url', 'host', 'status', 'agent']) AS f
  FROM log_lines
), production AS (
  SELECT file_name, line_no, f.ip AS ip, epoch_ms(TRY_CAST(f.time AS TIMESTAMPTZ)) AS ms,
         f.url AS url, f.host AS host, f.status AS http_status, f.agent AS http_user_agent
  FROM found WHERE TRY_CAST(f.time AS TIMESTAMPTZ) IS NOT NULL
)
"""

PRODUCTION_LOG_EVENTS = PRODUCTION_LINES + """
SELECT file_name, line_no, ip, make_timestamp(ms * 1000) AS event_time, url,
       NULL AS host, NULL AS http_status, NULL AS http_user_agent FROM ev
UNION ALL
SELECT file_name, line_no, ip, make_timestamp(ms * 1000), url, host, http_status, http_user_agent
FROM production
"""

UPSTREAM_ERRORS_HOURLY = PRODUCTION_LINES + """
SELECT ms - ms % 3600000 + 3600000 AS window_end, host, count(*) AS requests,
       count(*) FILTER (WHERE http_status LIKE '5%') AS server_errors,
       count(*) FILTER (WHERE http_status LIKE '5%') / count(*) AS error_rate
FROM production GROUP BY window_end, host
"""
