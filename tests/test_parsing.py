"""Line parsing: each documented case, and the round trip with formatting."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from logrank.functions.parsing import format_line, parse_line
from logrank.operators import parsing

# (line, epoch ms, url, error) for lines made up to probe each parsing rule.
CASES = [
    ("10.9.8.7 1767225600123 /shop/tea", 1767225600123, "/shop/tea", None),
    ("10.9.8.7 1767225600123 /shop/tea 304 0 \"x y\"", 1767225600123, "/shop/tea", None),
    ("10.9.8.7 5 /k?x=1#top", 5, "/k?x=1#top", None),
    ("10.9.8.7 +5 /k", 5, "/k", None),
    ("10.9.8.7 -1 /k", -1, "/k", None),
    (" 5 /k", 5, "/k", None),
    ("10.9.8.7 5  /k", 5, "", None),
    ("10.9.8.7 5 /k\r", 5, "/k\r", None),
    ("10.9.8.7 5 /k   ", 5, "/k", None),
    ("10.9.8.7 5 ", 5, None, "missing_field"),
    ("10.9.8.7 5", 5, None, "missing_field"),
    ("", None, None, "missing_field"),
    (None, None, None, "missing_field"),
    ("10.9.8.7\t5\t/k", None, None, "missing_field"),
    ("10.9.8.7  5 /k", None, "5", "bad_timestamp"),
    ("10.9.8.7 1.5 /k", None, "/k", "bad_timestamp"),
    ("10.9.8.7 \t5 /k", None, "/k", "bad_timestamp"),
    ("10.9.8.7 9223372036854775808 /k", None, "/k", "bad_timestamp"),
    ("10.9.8.7 9223372036854775807 /k", None, "/k", "bad_timestamp"),
    ("10.9.8.7 253402300799999 /k", 253402300799999, "/k", None),
    ("10.9.8.7 253402300800000 /k", None, "/k", "bad_timestamp"),
    ("10.9.8.7 -62135596800000 /k", -62135596800000, "/k", None),
    ("10.9.8.7 -62135596800001 /k", None, "/k", "bad_timestamp"),
    ("10.9.8.7 2026-01-01T00:00:00Z /shop", None, "/shop", "bad_timestamp"),
    ("10.9.8.7 ５ /k", None, "/k", "bad_timestamp"),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)],
                               "i INT, value STRING")
    parsed = df.select("i", parse_line("value").alias("p")).select(
        "i", "p.event_ms", "p.url", "p.error",
        (F.unix_millis("p.event_time") == F.col("p.event_ms")).alias("same_time"),
    )
    got = {}
    for r in parsed.collect():
        assert r.same_time in (True, None)
        got[r.i] = (r.event_ms, r.url, r.error)
    for i, (line, ms, url, error) in enumerate(CASES):
        assert got[i] == (ms, url, error), line


def test_parse_access_log_keeps_every_row(spark):
    rows = [("f", 1, "a 1 /x"), ("f", 1, "a 1 /x"), ("f", 2, None), ("g", 1, "bad")]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING")
    out = parsing.parse_access_log(lines)
    assert out.columns == ["file_name", "line_no", "ip", "event_time", "url", "error"]
    assert out.count() == 4
    assert parsing.quarantine_bad_lines(lines).count() == 2


def _random_events(seed: int, n: int) -> list[tuple[str, int, str]]:
    """Events with tokens drawn from printable text and odd characters (tabs,
    carriage returns, non-ASCII), never spaces, and times across the range."""
    rng = random.Random(seed)
    alphabet = "abc/?=&#%.:-_\t\r\u00e9\u00df\u5496\u0301\U0001F600+0123456789"

    def token() -> str:
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12)))

    edges = [-62135596800000, -1, 0, 1, 253402300799999]
    return [(token(), rng.choice(edges + [rng.randint(edges[0], edges[-1])]), token())
            for _ in range(n)]


def test_format_then_parse_round_trip(spark):
    df = spark.createDataFrame(_random_events(7, 2000), "ip STRING, event_ms BIGINT, url STRING")
    back = df.select("ip", "event_ms", "url",
                     parse_line(format_line("ip", "event_ms", "url")).alias("p"))
    mismatched = back.where(
        ~((F.col("p.ip") == F.col("ip")) & (F.col("p.event_ms") == F.col("event_ms"))
          & (F.col("p.url") == F.col("url")) & F.col("p.error").isNull())
    )
    assert mismatched.count() == 0


def test_strict_validation_names_the_line(spark):
    rows = [("logs/a.log", 1, "a 1 /x"), ("logs/a.log", 2, "a x /y")]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING")
    with pytest.raises(Exception, match=r"logs/a.log at line 2"):
        parsing.validate_strict(lines).collect()


def test_strict_validation_passes_clean_lines(spark):
    rows = [("logs/a.log", 1, "a 1 /x"), ("logs/a.log", 1, "a 1 /x")]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING")
    out = parsing.validate_strict(lines)
    assert out.columns == ["file_name", "line_no", "ip", "event_time", "url"]
    assert out.count() == 2


def test_strict_validation_fails_on_shared_data(spark, sf_small):
    from logrank.plans import files

    with pytest.raises(Exception, match="malformed log line"):
        files.validate_log_lines_strict(spark, sf_small).count()


def test_decode_replaces_invalid_bytes(spark):
    raw = [b"ab\xff\xfec", b"\xe2\x82", b"ok \xf0\x9f\x98\x80", b"\xed\xa0\x80x"]
    df = spark.createDataFrame([(bytearray(b),) for b in raw], "v BINARY")
    got = [r.s for r in df.select(parsing.decode_utf8("v").alias("s")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in raw]


def test_parse_kafka_records_filters_topic(spark):
    rows = [("test-top10", 0, 5, b"a 1 /x"), ("other", 0, 6, b"a 1 /y"), ("test-top10", 0, 7, None)]
    recs = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, value BINARY")
    recs = recs.withColumn("timestamp", F.current_timestamp())
    out = parsing.parse_kafka_records(recs, "test-top10")
    got = sorted((r.offset, r.url, r.error) for r in out.collect())
    assert got == [(5, "/x", None), (7, None, "missing_field")]
