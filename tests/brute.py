"""Plain-Python versions of the parsing and window rules, for checking the
Spark jobs on small tables."""

from __future__ import annotations

import re

import pandas as pd

_INTEGER = re.compile(r"[+-]?[0-9]+")
MIN_MS, MAX_MS = -62135596800000, 253402300799999


def parse(line: str | None) -> tuple:
    """(ip, ms, url, error) of one line."""
    if line is None:
        return None, None, None, "missing_field"
    tokens = line.rstrip(" ").split(" ")
    ip = tokens[0]
    url = tokens[2] if len(tokens) > 2 else None
    ms = None
    if len(tokens) > 1 and _INTEGER.fullmatch(tokens[1]):
        value = int(tokens[1])
        if MIN_MS <= value <= MAX_MS:
            ms = value
    if len(tokens) < 3:
        return ip, ms, url, "missing_field"
    if ms is None:
        return ip, ms, url, "bad_timestamp"
    return ip, ms, url, None


def topic_events(records: pd.DataFrame, topic: str = "test-top10") -> pd.DataFrame:
    recs = records[records.topic == topic]
    rows = []
    for r in recs.itertuples():
        line = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        ip, ms, url, error = parse(line)
        if error is None:
            rows.append((r.partition, r.offset, r.timestamp, ms, url))
    return pd.DataFrame(rows, columns=["partition", "offset", "timestamp", "ms", "url"])


def window_end(ms: pd.Series, size: int) -> pd.Series:
    return ms - ms % size + size


def sliding_top(events: pd.DataFrame, n: int, size: int = 3600000,
                slide: int = 300000) -> list[tuple]:
    first = window_end(events.ms, slide)
    parts = [pd.DataFrame({"window_end": first + slide * i, "url": events.url})
             for i in range(size // slide)]
    counts = pd.concat(parts).groupby(["window_end", "url"]).size().rename("count").reset_index()
    return ranked(counts, n)


def ranked(counts: pd.DataFrame, n: int) -> list[tuple]:
    """Rank by count desc, then url desc in UTF-8 byte order; keep n."""
    counts = counts.assign(key=counts.url.map(lambda u: u.encode("utf-8", "surrogatepass")))
    counts = counts.sort_values(["window_end", "count", "key"], ascending=[True, False, False])
    counts["rank"] = counts.groupby("window_end").cumcount() + 1
    kept = counts[counts["rank"] <= n]
    return sorted(zip(kept.window_end, kept["rank"], kept.url, kept["count"]))
