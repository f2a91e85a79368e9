"""Batch jobs over the access-log topic, read as a table of broker records.

The records table has the columns a Kafka source yields (``topic, partition,
offset, timestamp, timestamp_type, key, value``), so the same jobs run on a
recorded topic dump and on a live ``spark.read.format("kafka")`` read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrank.functions.timeutil import HOUR_MS
from logrank.operators import lateness, offsets, parsing, ranking, windows
from logrank.operators.reports import documents_from_reports, reports_from_ranked
from logrank.sources.tables import read_table

# Topic the live job subscribes to, and the consumer group it resumes as.
LOG_TOPIC = "test-top10"
CONSUMER_GROUP = "consumer-group"
# Search index the live job writes one document per window into.
SEARCH_INDEX = "url_hours_count"
# Job name that, with the window end, identifies a search document.
LIVE_JOB_NAME = "live_trending_urls"
LIVE_SIZE, LIVE_SLIDE, LIVE_TOP = "1 hour", "5 minutes", 10


def records(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded broker records of every topic."""
    return read_table(spark, folder, "log_messages")


def parse_kafka_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the log topic parsed, with its partition, offset and
    broker time; unparsable lines are labelled, not dropped."""
    return parsing.parse_kafka_records(records(spark, folder), LOG_TOPIC).select(
        "partition", "offset", "broker_time", "ip", "event_time", "url", "error"
    )


def topic_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events of the log topic; producer retries count each time."""
    return parsing.keep_accepted(parsing.parse_kafka_records(records(spark, folder), LOG_TOPIC))


def trending_counts(events: DataFrame, accepted: str | None = None) -> DataFrame:
    """Per-URL counts of the live job's windows (1 hour, every 5 minutes)."""
    return windows.sliding_counts(events, LIVE_SIZE, LIVE_SLIDE, accepted=accepted)


def topic_records_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the log topic parsed, with ``accepted`` marking events."""
    parsed = parsing.parse_kafka_records(records(spark, folder), LOG_TOPIC)
    return parsed.withColumn(parsing.ACCEPTED,
                             F.col("url").isNotNull() & F.col("event_ms").isNotNull())


def trending_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 URLs of every sliding hour, every 5 minutes, over the topic."""
    runs = windows.sliding_runs(topic_records_parsed(spark, folder), LIVE_SIZE, LIVE_SLIDE,
                                accepted=parsing.ACCEPTED)
    return ranking.top_n_sliding(runs, LIVE_TOP, LIVE_SLIDE)


def trending_report(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """The live job's printed report for every sliding hour."""
    return reports_from_ranked(trending_urls(spark, folder), tz)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One search document (report text and window end) per sliding hour."""
    return documents_from_reports(trending_report(spark, folder))


def consumer_group_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored consumer position: partition bounds, lag, and whether the
    position is out of range."""
    return offsets.consumer_group_lag(read_table(spark, folder, "group_offsets"),
                                      records(spark, folder))


def resume_from_committed_offsets(spark: SparkSession, folder: str,
                                  group: str = CONSUMER_GROUP,
                                  topic: str = LOG_TOPIC) -> DataFrame:
    """The records ``group`` reads when it restarts on ``topic``: from its
    stored position where usable, else from the latest one."""
    recs = records(spark, folder)
    start = offsets.resume_positions(recs, read_table(spark, folder, "group_offsets"),
                                     group, topic)
    return offsets.records_from(recs, start, topic)


def late_events_hourly(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Topic events that arrived after the watermark had closed their hour."""
    events = topic_records_parsed(spark, folder).select(
        "partition", "offset", "broker_time", "event_ms", "event_time", parsing.ACCEPTED
    )
    late = lateness.late_events(events, ["broker_time", "partition", "offset"], HOUR_MS,
                                delay_ms, accepted=parsing.ACCEPTED)
    return late.select("partition", "offset", "event_time", "window_end", "watermark_ms")


def late_events_per_hour(spark: SparkSession, folder: str, delay_ms: int = 5000) -> DataFrame:
    """Per clock hour of event time: events that arrived after the watermark
    had closed the hour, and the worst and median lateness in ms (how far the
    watermark had passed the hour's end)."""
    late = late_events_hourly(spark, folder, delay_ms)
    behind = F.col("watermark_ms") - F.col("window_end")
    return late.groupBy("window_end").agg(
        F.count(F.lit(1)).alias("late_events"),
        F.max(behind).alias("max_late_ms"),
        F.percentile_approx(behind, 0.5).alias("median_late_ms"),
    )
