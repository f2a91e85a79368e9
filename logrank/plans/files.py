"""Batch jobs over shipped log files (the ``log_lines`` table).

Every function takes a Spark session and the folder holding the data set and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logrank.functions.timeutil import HOUR_MS, duration_ms
from logrank.operators import heavy_hitters, parsing, ranking, windows
from logrank.operators.joins import join_small
from logrank.operators.reports import reports_from_ranked
from logrank.plans.topic import LOG_TOPIC
from logrank.session import new_run_folder, partitions_for, state_root
from logrank.sources.console import print_reports
from logrank.sources import kafka
from logrank.sources.logs import write_log_lines
from logrank.sources.tables import read_table

# The live job's ranking: 1-hour windows every 5 minutes, top 10.
LIVE_SIZE, LIVE_SLIDE, LIVE_TOP = "1 hour", "5 minutes", 10
# The file job's ranking: clock hours, top 5.
FILE_SIZE, FILE_TOP = "1 hour", 5

# Rows of the file manifest that are broadcast at most; more are joined by a shuffle.
MAX_FILES_TO_BROADCAST = 200_000

QUARANTINE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
    StructField("error", StringType()),
])


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The shipped log lines: ``file_name, line_no, value``."""
    return read_table(spark, folder, "log_lines")


def file_events(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted events of the log files; repeated lines count each time."""
    return parsing.accepted_events(log_lines(spark, folder))


def file_lines_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every line parsed, with ``accepted`` marking the events to count."""
    return parsing.with_acceptance(log_lines(spark, folder))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every line parsed into ``ip, event_time, url`` with an ``error`` label
    for lines that cannot be parsed; no line is dropped."""
    return parsing.parse_access_log(log_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the lines that do not parse, with their error, to their own
    Parquet folder (a new one under the state folder unless ``target`` is
    given; an existing ``target`` is an error) and return that folder's
    content."""
    target = target or os.path.join(new_run_folder(spark, "quarantine_bad_lines"), "quarantine")
    parsing.quarantine_bad_lines(log_lines(spark, folder)).write.parquet(target)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(target)


def validate_log_lines_strict(spark: SparkSession, folder: str) -> DataFrame:
    """All lines parsed, or a failed job naming the first malformed line found."""
    return parsing.validate_strict(log_lines(spark, folder))


def parse_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: its host, its lines, and its lines per parse error."""
    return parsing.parse_error_summary(log_lines(spark, folder),
                                       read_table(spark, folder, "log_files"))


def format_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every event's canonical line ``ip epoch-ms url``, by file and line."""
    return parsing.format_access_log(file_events(spark, folder))


def url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL over the whole log."""
    return windows.count_by_key(file_lines_parsed(spark, folder), "url", parsing.ACCEPTED)


def ip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per client address over the whole log."""
    return windows.count_by_key(file_lines_parsed(spark, folder), "ip", parsing.ACCEPTED)


def sliding_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL in 1-hour windows ending every 5 minutes."""
    return windows.sliding_counts(file_lines_parsed(spark, folder), LIVE_SIZE, LIVE_SLIDE,
                                  accepted=parsing.ACCEPTED)


def tumbling_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per URL in each clock hour."""
    return windows.tumbling_counts(file_lines_parsed(spark, folder), FILE_SIZE,
                                   accepted=parsing.ACCEPTED)


def hourly_request_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct URLs per clock hour."""
    return windows.hourly_totals(file_lines_parsed(spark, folder), FILE_SIZE,
                                 accepted=parsing.ACCEPTED)


def rank_urls_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL of every sliding hour, ranked; a busy window is split across
    tasks rather than sorted by one, and a larger table over more tasks."""
    state_root(spark)
    runs = windows.sliding_runs(file_lines_parsed(spark, folder), LIVE_SIZE, LIVE_SLIDE,
                                accepted=parsing.ACCEPTED).checkpoint()
    slide_ms = duration_ms(LIVE_SLIDE)
    rows = runs.agg(F.sum(F.col("past_end") - F.col("first_end"))).first()[0] or 0
    return ranking.rank_per_window_balanced(
        windows.each_window(runs, slide_ms), partitions=partitions_for(spark, rows // slide_ms))


def file_trending_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The live job's top 10 per sliding hour, run on the log files."""
    runs = windows.sliding_runs(file_lines_parsed(spark, folder), LIVE_SIZE, LIVE_SLIDE,
                                accepted=parsing.ACCEPTED)
    return ranking.top_n_sliding(runs, LIVE_TOP, LIVE_SLIDE)


def top_urls_per_window_array(spark: SparkSession, folder: str) -> DataFrame:
    """Each sliding hour's top 10 as one ordered ``array<struct<count, url>>``."""
    return ranking.top_n_array(file_trending_urls(spark, folder))


def top_urls_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 most requested URLs of the whole log."""
    return ranking.top_overall(url_counts(spark, folder), LIVE_TOP)


def hourly_top_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 URLs per clock hour of the log files."""
    return ranking.top_n(tumbling_url_counts(spark, folder), FILE_TOP)


def file_hourly_top_urls(spark: SparkSession, folder: str, console: bool = True,
                         tz: str = "UTC") -> DataFrame:
    """The file job: rank the top 5 URLs of every hour, print each hour's
    report, and return the ranked rows.

    The ranking (at most 5 rows per hour) is checkpointed once, so printing
    and the caller's use of the rows do not compute it twice.
    """
    state_root(spark)
    ranked = hourly_top_urls(spark, folder).checkpoint()
    if console:
        print_reports(reports_from_ranked(ranked, tz, trailer=True))
    return ranked


def hourly_report(spark: SparkSession, folder: str, tz: str = "UTC") -> DataFrame:
    """The file job's printed report per hour, ending with its trailer."""
    return reports_from_ranked(hourly_top_urls(spark, folder), tz, trailer=True)


def mock_log_publish(spark: SparkSession, folder: str, servers: str | None = None) -> DataFrame:
    """Unkeyed topic records carrying every event's canonical line: the live
    job's test feed. They are published to the brokers ``servers`` when given."""
    records = kafka.producer_records(format_access_log(spark, folder), LOG_TOPIC, value="line")
    if servers:
        kafka.write_kafka_lines(records, servers)
    return records


def replay_log_files_to_topic(spark: SparkSession, folder: str,
                              servers: str | None = None) -> DataFrame:
    """Every shipped line, verbatim, as a topic record keyed by the server
    that wrote its file (null when the manifest does not name one). They are
    published to the brokers ``servers`` when given."""
    lines = log_lines(spark, folder).where(F.col("value").isNotNull())
    keyed = parsing.with_source_host(lines, read_table(spark, folder, "log_files"))
    records = kafka.producer_records(keyed, LOG_TOPIC, key="source_host", value="value")
    if servers:
        kafka.write_kafka_lines(records, servers)
    return records


def mock_log_file_write(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every event's canonical line to the text log folder ``target``, replacing
    its content, and return the folder's lines as read back. Without a target, the
    folder is a new one."""
    target = target or os.path.join(new_run_folder(spark, "mock_log_file_write"), "logs")
    write_log_lines(format_access_log(spark, folder), target)
    return spark.read.text(target, lineSep="\n").select(F.col("value").alias("line"))


def approx_hourly_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """URLs above 1% of an hour's requests, counted within 0.1% of the hour."""
    return heavy_hitters.heavy_hitters(file_lines_parsed(spark, folder), HOUR_MS, "url",
                                       support=0.01, error=0.001, accepted=parsing.ACCEPTED)


def counts_per_file(spark: SparkSession, folder: str, about: str) -> DataFrame:
    """``window_end, url, count`` per log file and clock hour, with the manifest's column
    ``about`` (null for files that it does not list).

    Requests are counted before the join, so no raw line is ever shuffled.
    """
    counts = windows.tumbling_counts(file_lines_parsed(spark, folder), FILE_SIZE,
                                     key=["file_name", "url"], accepted=parsing.ACCEPTED)
    manifest = read_table(spark, folder, "log_files").select("file_name", about)
    return join_small(counts, manifest, "file_name", "left", MAX_FILES_TO_BROADCAST)


def hourly_top_urls_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """The file job per server: top 5 URLs per clock hour and source host.

    Lines of files without a manifest row, or without a host, are grouped
    under a null host.
    """
    counts = counts_per_file(spark, folder, "source_host").groupBy(
        "source_host", "window_end", "url").agg(F.sum("count").alias("count"))
    return ranking.top_n_by(counts, FILE_TOP, ["source_host", "window_end"])


def file_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed log file: when its hour ended, how long after that it landed
    (``delay_ms``), and how many lines it holds. Files that land late make the
    file job's counts for their hour incomplete until they arrive.

    Lines are counted per file on the map side first, so the join is between
    two tables of one row per file.
    """
    manifest = read_table(spark, folder, "log_files")
    per_file = log_lines(spark, folder).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines")
    )
    hour_end = F.unix_millis("hour_start") + F.lit(HOUR_MS)
    return manifest.join(per_file, "file_name", "left").select(
        "file_name", "source_host",
        hour_end.alias("hour_end"),
        "arrived_at",
        (F.unix_millis("arrived_at") - hour_end).alias("delay_ms"),
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
    )
