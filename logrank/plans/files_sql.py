"""DuckDB SQL stating what the log-file jobs in :mod:`logrank.plans.files`
return, over views named after the tables (``log_lines``, ``log_files``).

Each constant is one complete statement; the tests run it and compare it with
the Spark job row for row. The common prefix parses every line exactly as
:func:`logrank.functions.parsing.parse_line` does.
"""

# Parsed lines (`parsed`) and accepted events (`ev`): strip trailing spaces,
# split at single spaces, token 2 as epoch ms when it is a signed run of ASCII
# digits within 64 bits and years 1 to 9999.
PARSED_LOG_LINES = """
WITH tok AS (
  SELECT file_name, line_no, value, string_split(rtrim(value, ' '), ' ') AS t
  FROM log_lines
), raw AS (
  SELECT file_name, line_no, value, t[1] AS ip, t[3] AS url, len(t) AS n,
         CASE WHEN regexp_full_match(t[2], '[+-]?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS ms0
  FROM tok
), parsed AS (
  SELECT file_name, line_no, value, ip, url,
         CASE WHEN ms0 BETWEEN -62135596800000 AND 253402300799999 THEN ms0 END AS ms,
         CASE WHEN value IS NULL OR n < 3 THEN 'missing_field'
              WHEN ms0 IS NULL OR ms0 NOT BETWEEN -62135596800000 AND 253402300799999
                THEN 'bad_timestamp' END AS error
  FROM raw
), ev AS (
  SELECT file_name, line_no, ip, ms, url FROM parsed WHERE error IS NULL
)
"""

PARSE_ACCESS_LOG = PARSED_LOG_LINES + """
SELECT file_name, line_no, ip, make_timestamp(ms * 1000) AS event_time, url, error
FROM parsed
"""

QUARANTINE_BAD_LINES = PARSED_LOG_LINES + """
SELECT file_name, line_no, value, error FROM parsed WHERE error IS NOT NULL
"""

FORMAT_ACCESS_LOG = PARSED_LOG_LINES + """
SELECT file_name, line_no, ip || ' ' || CAST(ms AS VARCHAR) || ' ' || url AS line FROM ev
"""

PARSE_ERROR_SUMMARY = PARSED_LOG_LINES + """
, per_file AS (
  SELECT file_name, count(*) AS lines,
         count(*) FILTER (WHERE error = 'missing_field') AS missing_field,
         count(*) FILTER (WHERE error = 'bad_timestamp') AS bad_timestamp
  FROM parsed GROUP BY file_name
)
SELECT coalesce(p.file_name, f.file_name) AS file_name, f.source_host,
       coalesce(p.lines, 0) AS lines, coalesce(p.missing_field, 0) AS missing_field,
       coalesce(p.bad_timestamp, 0) AS bad_timestamp
FROM per_file p FULL OUTER JOIN log_files f ON p.file_name = f.file_name
"""

URL_COUNTS = PARSED_LOG_LINES + """
SELECT url, count(*) AS "count" FROM ev GROUP BY url
"""

IP_COUNTS = PARSED_LOG_LINES + """
SELECT ip, count(*) AS "count" FROM ev GROUP BY ip
"""

# Each event is in the 12 windows ending at the next 12 multiples of 5 minutes.
SLIDING_URL_COUNTS = PARSED_LOG_LINES + """
SELECT ((ms - ((ms % 300000) + 300000) % 300000) + 300000 * i) AS window_end, url,
       count(*) AS "count"
FROM ev, range(1, 13) AS hops(i)
GROUP BY 1, 2
"""

TUMBLING_URL_COUNTS = PARSED_LOG_LINES + """
SELECT (ms - ((ms % 3600000) + 3600000) % 3600000) + 3600000 AS window_end, url,
       count(*) AS "count"
FROM ev GROUP BY 1, 2
"""

HOURLY_REQUEST_TOTALS = PARSED_LOG_LINES + """
SELECT (ms - ((ms % 3600000) + 3600000) % 3600000) + 3600000 AS window_end,
       count(*) AS requests, count(DISTINCT url) AS urls
FROM ev GROUP BY 1
"""

RANK_URLS_PER_WINDOW = (
    "WITH counts AS (" + SLIDING_URL_COUNTS + ")\n"
    "SELECT window_end,\n"
    "       CAST(row_number() OVER (PARTITION BY window_end ORDER BY \"count\" DESC, url DESC)"
    " AS INTEGER) AS rank,\n"
    "       url, \"count\"\nFROM counts\n"
)

FILE_TRENDING_URLS = "SELECT * FROM (" + RANK_URLS_PER_WINDOW + ") WHERE rank <= 10\n"

TOP_URLS_PER_WINDOW_ARRAY = (
    "SELECT window_end, list({'count': \"count\", 'url': url} ORDER BY rank) AS top\n"
    "FROM (" + FILE_TRENDING_URLS + ") GROUP BY window_end\n"
)

TOP_URLS_OVERALL = (
    "WITH counts AS (" + URL_COUNTS + ")\n"
    "SELECT CAST(row_number() OVER (ORDER BY \"count\" DESC, url DESC) AS INTEGER) AS rank,"
    " url, \"count\"\nFROM counts ORDER BY rank LIMIT 10\n"
)

FILE_HOURLY_TOP_URLS = (
    "WITH counts AS (" + TUMBLING_URL_COUNTS + ")\n"
    "SELECT * FROM (SELECT window_end,\n"
    "       CAST(row_number() OVER (PARTITION BY window_end ORDER BY \"count\" DESC, url DESC)"
    " AS INTEGER) AS rank,\n"
    "       url, \"count\" FROM counts) WHERE rank <= 5\n"
)

# Header with the hour's end in UTC, one line per rank, then 29 '='.
HOURLY_REPORT = (
    "SELECT window_end,\n"
    "  '时间：' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || '.0\n'\n"
    "  || string_agg('NO' || rank || ': URL=' || url || ' 访问量=' || \"count\" || '\n', ''"
    " ORDER BY rank)\n"
    "  || repeat('=', 29) AS report\n"
    "FROM (" + FILE_HOURLY_TOP_URLS + ") GROUP BY window_end\n"
)

HOURLY_TOP_URLS_BY_HOST = (
    PARSED_LOG_LINES
    + """
, counts AS (
  SELECT f.source_host, (e.ms - ((e.ms % 3600000) + 3600000) % 3600000) + 3600000 AS window_end,
         e.url, count(*) AS "count"
  FROM ev e LEFT JOIN log_files f ON e.file_name = f.file_name
  GROUP BY 1, 2, 3
)
SELECT * FROM (
  SELECT source_host, window_end,
         CAST(row_number() OVER (PARTITION BY source_host, window_end
                                 ORDER BY "count" DESC, url DESC) AS INTEGER) AS rank,
         url, "count"
  FROM counts) WHERE rank <= 5
"""
)

# Per listed file: hour end, arrival delay after it, and its number of lines.
FILE_ARRIVAL_DELAY = """
SELECT f.file_name, f.source_host,
       epoch_ms(f.hour_start) + 3600000 AS hour_end,
       f.arrived_at,
       epoch_ms(f.arrived_at) - (epoch_ms(f.hour_start) + 3600000) AS delay_ms,
       coalesce(l.lines, 0) AS lines
FROM log_files f
LEFT JOIN (SELECT file_name, count(*) AS lines FROM log_lines GROUP BY file_name) l
  ON f.file_name = l.file_name
"""
