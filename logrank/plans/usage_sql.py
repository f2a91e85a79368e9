"""DuckDB SQL stating what jobs in :mod:`logrank.plans.usage` return, over views named
``log_lines`` and ``log_files``."""

from logrank.plans.files_sql import PARSED_LOG_LINES

ONCE = PARSED_LOG_LINES + """
, once AS (SELECT DISTINCT ON (file_name, line_no) ip, ms, url FROM ev)
"""

NEXT_ENDPOINTS = ONCE + """
, ends AS (
  SELECT ip, ms, url, array_to_string(list_transform(
           string_split(regexp_extract(url, '^[^?#]*'), '/'), lambda s:
           CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{id}' ELSE s END), '/') AS endpoint
  FROM once
), moves AS (
  SELECT endpoint AS from_endpoint, ms, lead(endpoint) OVER w AS to_endpoint,
         lead(ms) OVER w - ms AS pause
  FROM ends WINDOW w AS (PARTITION BY ip ORDER BY ms, encode(url))
), pairs AS (
  SELECT from_endpoint, to_endpoint, count(*) AS moves FROM moves WHERE pause < 1800000 GROUP BY ALL
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_endpoint) AS share FROM pairs
"""

CLIENT_REQUEST_PEAKS = ONCE + """
, bursts AS (
  SELECT ip, ms, count(*) OVER (PARTITION BY ip ORDER BY ms
                                RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS n
  FROM once
)
SELECT ip, count(*) AS requests, max(n) AS peak_requests,
       make_timestamp(arg_max(ms, (n, -ms)) * 1000) AS peak_start
FROM bursts GROUP BY ip
"""

LOG_DELIVERY_FAULTS = """
WITH lines AS (
  SELECT file_name, line_no, count(*) AS n, count(value) AS whole FROM log_lines
  WHERE line_no >= 1 GROUP BY ALL
), wanted AS (
  SELECT file_name, unnest(range(1, max(line_no) + 1)) AS line_no FROM lines GROUP BY file_name
), faulty AS (
  SELECT file_name, line_no,
         CASE WHEN coalesce(whole, 0) = 0 THEN 'lost' WHEN n > 1 THEN 'repeated' END AS fault
  FROM wanted LEFT JOIN lines USING (file_name, line_no)
), runs AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY file_name, fault ORDER BY line_no) AS run
  FROM faulty WHERE fault IS NOT NULL
)
SELECT file_name, any_value(source_host) AS source_host, min(line_no) AS first_line,
       max(line_no) AS last_line, fault
FROM runs LEFT JOIN log_files USING (file_name) GROUP BY file_name, fault, run
"""
