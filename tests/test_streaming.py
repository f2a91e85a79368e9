"""Streaming jobs: emission once per closed window, late data, restart, and
agreement with the batch jobs."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from logrank.plans import files, topic
from logrank.sources.tables import LOG_LINES_SCHEMA, stream_table

T = 1595491200000  # 2020-07-23 08:00:00 UTC
H = 3600000


class LineFeed:
    """A folder that receives shipped log-line chunks, one per step. The lines
    are made up for the tests."""

    def __init__(self, spark, root: str):
        self.spark, self.folder, self.steps = spark, os.path.join(root, "feed"), 0

    def add(self, events: list[tuple[str, int]]) -> None:
        self.steps += 1
        rows = [(f"logs/h/step-{self.steps}.log", i + 1, f"10.0.0.1 {T + ms} {url}")
                for i, (url, ms) in enumerate(events)]
        self.spark.createDataFrame(rows, LOG_LINES_SCHEMA).coalesce(1).write.mode(
            "append").parquet(self.folder)

    def stream(self):
        return stream_table(self.spark, self.folder, "log_lines", glob="*.parquet")


def _closed(rows: pd.DataFrame, events_ms_max: int) -> pd.DataFrame:
    return rows[rows.window_end <= events_ms_max - 5000]


def test_strict_write_leaves_nothing(spark, sf_small, scratch):
    target = os.path.join(scratch, "strict")
    with pytest.raises(Exception, match="malformed log line"):
        files.validate_log_lines_strict(spark, sf_small).write.parquet(target)
    left = [f for f in os.listdir(target)] if os.path.exists(target) else []
    assert not [f for f in left if f.startswith("part-") or f == "_SUCCESS"]
