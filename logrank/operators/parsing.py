"""Parsing jobs over whole tables of log lines and broker records.

Each function is a narrow transformation (no shuffle) except the per-file
summary, which pre-aggregates on the map side before it shuffles by file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrank.functions.parsing import (
    BAD_TIMESTAMP,
    MISSING_FIELD,
    decode_utf8,
    format_line,
    parse_line,
    parse_production_line,
)
from logrank.operators.joins import join_small

_PARSED = "_parsed"
PARSED_FIELDS = ("ip", "event_ms", "event_time", "url", "error")


def with_parsed_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ip, event_ms, event_time, url, error`` parsed from ``value``.

    The struct built by :func:`parse_line` is unpacked in one projection, so
    Catalyst drops the fields a caller never reads.
    """
    parsed = df.withColumn(_PARSED, parse_line(value))
    return parsed.select(
        *[c for c in df.columns if c not in PARSED_FIELDS],
        *[F.col(f"{_PARSED}.{f}").alias(f) for f in PARSED_FIELDS],
    )


def parse_access_log(lines: DataFrame) -> DataFrame:
    """One row per line: ``file_name, line_no, ip, event_time, url, error``.

    Bad lines are labelled, not dropped, so one malformed line never fails a
    job and its neighbours still count.
    """
    return with_parsed_fields(lines).select(
        "file_name", "line_no", "ip", "event_time", "url", "error"
    )


ACCEPTED = "accepted"


def with_acceptance(df: DataFrame, value: str = "value") -> DataFrame:
    """Parsed fields plus a boolean ``accepted`` column, with no rows removed.

    Counting jobs take this and count only accepted rows inside their
    aggregation. A row filter would be pushed below the parsing projection
    and evaluate the whole parse a second time per row; a conditional count
    evaluates it once.
    """
    parsed = with_parsed_fields(df, value)
    return parsed.withColumn(ACCEPTED, F.col("url").isNotNull() & F.col("event_ms").isNotNull())


def observed(parsed: DataFrame, label: str = "parsed_lines") -> DataFrame:
    """Count the parsed rows and the rejected ones as the data flows past.

    The counts are observed metrics named ``<label>_<id>`` (``lines`` and
    ``rejected``); a streaming query reports them per micro-batch under
    ``observedMetrics``. The observation also marks the parsed rows as
    computed: Catalyst does not push a later row filter below it, so the
    filter tests the parsed columns instead of parsing every line again.
    """
    return parsed.observe(
        f"{label}_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("lines"),
        F.count("error").alias("rejected"),
    )


def keep_accepted(parsed: DataFrame) -> DataFrame:
    """Rows of a parsed frame without an error. A line has no error exactly
    when it has a URL token and a usable time."""
    return observed(parsed).where(F.col("url").isNotNull() & F.col("event_ms").isNotNull())


def accepted_events(df: DataFrame, value: str = "value") -> DataFrame:
    """Parsed rows without an error: the events the row-level jobs use."""
    return keep_accepted(with_parsed_fields(df, value))


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with ``value`` verbatim and the reason."""
    return (
        observed(with_parsed_fields(lines))
        .where(F.col("error").isNotNull())
        .select("file_name", "line_no", "value", "error")
    )


def validate_strict(lines: DataFrame) -> DataFrame:
    """All parsed events, or a failed job when any line is malformed.

    All lines are checked before this returns, so no row can be read from a
    bad input, not even the first few. The error names the file and line number
    of a bad line. The check is a filter next to the scan, which column pruning
    cannot remove, and stays in the result for lines that change later.
    """
    parsed = with_parsed_fields(lines)
    message = F.concat(
        F.lit("malformed log line ("),
        F.col("error"),
        F.lit(") in "),
        F.coalesce(F.col("file_name"), F.lit("<unknown file>")),
        F.lit(" at line "),
        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
    )
    guard = F.when(F.col("error").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    checked = parsed.where(guard.cast("boolean"))
    checked.count()
    return checked.select("file_name", "line_no", "ip", "event_time", "url")


def with_any_format(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` with the fields of canonical and production lines.

    ``host``, ``http_status`` and ``http_user_agent`` are null for canonical lines,
    all fields are null for lines in neither format.
    """
    canonical, production = F.col("_canonical"), F.col("_production")
    parsed = lines.select("file_name", "line_no", "value", parse_line("value").alias("_canonical"),
                          parse_production_line("value").alias("_production"))
    fields = [F.when(canonical["error"].isNull(), canonical[name]).otherwise(production[name])
              .alias(name) for name in ("ip", "event_ms", "url")]
    return observed(parsed.select(
        "file_name", "line_no", "value", *fields,
        *[production[name].alias(name) for name in ("host", "http_status", "http_user_agent")],
        F.when(canonical["error"].isNotNull() & production.isNull(), canonical["error"])
        .alias("error")))


def format_access_log(events: DataFrame) -> DataFrame:
    """Canonical ``ip epoch-ms url`` lines for parsed events."""
    return events.select(
        "file_name", "line_no", format_line("ip", "event_ms", "url").alias("line")
    )


def parse_error_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per log file: total lines and lines per parse error, with the file's host.

    Lines are counted per file before the join (partial aggregation on the map
    side), so a hot file costs one small row per task, not a skewed shuffle.
    Files listed without lines get zeros; lines of unlisted files get a null
    host.
    """
    error = with_parsed_fields(lines).select("file_name", "error")
    per_file = error.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("error") == MISSING_FIELD, 1)).alias("missing_field"),
        F.count(F.when(F.col("error") == BAD_TIMESTAMP, 1)).alias("bad_timestamp"),
    )
    hosts = files.select("file_name", "source_host")
    joined = per_file.join(hosts, "file_name", "full_outer")
    return joined.select(
        "file_name",
        "source_host",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("lines", "missing_field", "bad_timestamp")],
    )


def record_lines(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Broker records of one topic with ``line``: the value decoded as UTF-8."""
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return records.withColumn("line", decode_utf8("value"))


def parse_kafka_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` parsed as log lines, with broker position and time.

    Columns ``partition, offset, broker_time, ip, event_time, url, error`` plus
    ``event_ms``. Keys are ignored; a null value is a bad line.
    """
    lines = record_lines(records, topic).withColumnRenamed("timestamp", "broker_time")
    return with_parsed_fields(lines.select("partition", "offset", "broker_time", "line"),
                              "line").drop("line")


def with_source_host(lines: DataFrame, files: DataFrame,
                     max_files_to_broadcast: int = 200_000) -> DataFrame:
    """Attach each line's ``source_host`` from the file manifest.

    The manifest has one row per file, so it is broadcast when its row count is
    within the bound; otherwise the join shuffles and AQE splits hot files.
    """
    hosts = files.select("file_name", "source_host")
    return join_small(lines, hosts, "file_name", "left", max_files_to_broadcast)
