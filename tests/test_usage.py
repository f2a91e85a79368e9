"""Usage jobs against their SQL or plain Python, and small cases worked out by hand."""

from __future__ import annotations

import pandas as pd
import pytest
from logrank.operators import sequences
from logrank.plans import topic
from tests.brute import parse

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])


def test_cache_misses_across_batches(spark):
    """More rows of one page than an Arrow batch holds."""
    events = spark.range(25_000).selectExpr("'/a' AS url", "id * 10 AS event_ms").unionAll(
        spark.range(3).selectExpr("'/b' AS url", "id * 500 - 700 AS event_ms"))
    got = sorted(map(tuple, sequences.cache_misses(events, 1000).collect()))
    assert got == [("/a", 25_000, 250), ("/b", 3, 2)]


def test_bursts_may_start_anywhere(spark):
    events = spark.createDataFrame(
        [("a", t) for t in (-3, 0, 0, 9, 10, 11, 30)] + [("b", 5), ("b", 16)], "ip string, ms long")
    got = sorted(map(tuple, sequences.busiest_moments(events, "ip", "ms", 10).collect()))
    assert got == [("a", 7, 3, -3), ("b", 2, 1, 5)]
