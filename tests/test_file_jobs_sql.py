"""Log-file jobs against the DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from logrank import session
from logrank.plans import files, files_sql
from tests.helpers import duck_for, duck_rows, rows_of

CHECKED = [
    "parse_access_log", "quarantine_bad_lines", "format_access_log", "parse_error_summary",
    "url_counts", "ip_counts", "sliding_url_counts", "tumbling_url_counts",
    "hourly_request_totals", "rank_urls_per_window", "file_trending_urls",
    "top_urls_per_window_array", "top_urls_overall", "file_hourly_top_urls", "hourly_report",
    "hourly_top_urls_by_host", "file_arrival_delay",
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    sql = getattr(files_sql, name.upper())
    expected = duck_rows(duck_for(folder), sql)
    got = rows_of(getattr(files, name)(spark, folder))
    assert len(got) == len(expected)
    assert got == expected


def test_more_windows_and_urls_are_ranked_by_more_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10_000)
    expected = duck_rows(duck_for(sf_small), files_sql.RANK_URLS_PER_WINDOW)
    ranked = files.rank_urls_per_window(spark, sf_small)
    assert ranked.rdd.getNumPartitions() >= len(expected) // 10_000 > 8
    assert rows_of(ranked) == expected
