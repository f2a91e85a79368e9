"""Traffic analysis jobs against their SQL, and small cases worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from logrank.functions.parsing import endpoint_of
from logrank.operators.parsing import with_any_format
from logrank.operators.sessions import sessions
from logrank.plans import traffic, traffic_sql
from tests.helpers import duck_for, duck_rows, rows_of

JOBS = ["rising_urls", "client_sessions", "endpoint_summary", "hourly_top_urls_revisions",
        "production_log_events", "upstream_errors_hourly"]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    expected = duck_rows(duck_for(folder), getattr(traffic_sql, name.upper()))
    got = rows_of(getattr(traffic, name)(spark, folder))
    assert len(got) == len(expected)
    assert got == expected


def test_sessions_end_after_half_an_hour(spark):
    gap = 1_800_000
    events = spark.createDataFrame(
        [("a", 5, "/x"), ("a", gap + 4, "/x"), ("a", 2 * gap + 4, "/y"), ("a", 2 * gap + 4, "/y"),
         ("b", -1, ""), ("b", 1, "/x")], "ip string, event_ms long, url string")
    got = sorted(map(tuple, sessions(events, gap).collect()))
    assert got == [("a", 5, gap + 4, 2, 1), ("a", 2 * gap + 4, 2 * gap + 4, 2, 1),
                   ("b", -1, 1, 2, 2)]


def test_endpoints(spark):
    cases = {"/user/42/orders?page=3": "/user/{id}/orders", "/v2/a-7": "/v2/a-7", "12": "{id}",
             "//7//8/": "//{id}//{id}/", "#top": "", "": "", "/1/2/3#4": "/{id}/{id}/{id}",
             "/a\n7/7": "/a\n7/{id}", "/٣": "/٣"}
    urls = spark.createDataFrame([(u,) for u in cases], "url string")
    assert dict(map(tuple, urls.select("url", endpoint_of("url")).collect())) == cases


def test_production_lines(spark):
    # All lines are made up for the test.
    good = '192.0.2.1 2026-01-02T03:04:05+01:00 /k 10.0.0.1:80 503 "kit "x" 2"  '
    lines = [good, good.replace("503", "5O3"), good.replace("01-02", "02-30"), good.replace('"', ""),
             good.replace("/k", ""), '1 2026-01-02T03:04:05+00:00 /k h 200 "', "1 7 /k h 200", None,
             '1 2026-01-02T03:04:05+00:00 /k h 200 ""']
    rows = with_any_format(spark.createDataFrame(
        [("f", n, line) for n, line in enumerate(lines)],
        "file_name string, line_no long, value string")).where(F.col("event_ms").isNotNull())
    time = datetime.datetime(2026, 1, 2, 2, 4, 5, tzinfo=datetime.timezone.utc)
    got = {r.line_no: (r.event_ms, r.url, r.host, r.http_status, r.http_user_agent)
           for r in rows.collect()}
    assert got == {
        0: (int(time.timestamp() * 1000), "/k", "10.0.0.1:80", "503", 'kit "x" 2'),
        6: (7, "/k", None, None, None),
        8: (int(time.timestamp() * 1000) + 3_600_000, "/k", "h", "200", ""),
    }
