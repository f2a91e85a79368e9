"""Traffic analysis over shipped log files: what rises, who visits, where the load
goes, which published reports need a correction, and which backends fail."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from logrank.functions.parsing import endpoint_of
from logrank.functions.timeutil import HOUR_MS, MINUTE_MS, window_end_ms
from logrank.operators import parsing, ranking, sessions
from logrank.plans.files import (
    FILE_TOP,
    counts_per_file,
    file_events,
    log_lines,
    tumbling_url_counts,
)
from logrank.session import new_run_folder, state_root

DAY_MS = 24 * HOUR_MS
RISING_TOP = 10
SESSION_GAP_MS = 30 * MINUTE_MS
FIRST_REPORT_DELAY_MS = 15 * MINUTE_MS

UNREADABLE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])


def rising_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock hour, the 10 URLs whose requests grew most over the same hour of the
    day before. Hours without any event a day earlier have nothing to compare with.

    Each count goes to its own hour and, as the earlier count, to the hour a day
    later. The counts are needed twice, so they are checkpointed.
    """
    state_root(spark)
    counts = tumbling_url_counts(spark, folder).checkpoint()
    both = F.array(
        F.struct("window_end", F.col("count"), F.lit(0).cast("long").alias("previous_count")),
        F.struct((F.col("window_end") + DAY_MS).alias("window_end"),
                 F.lit(0).cast("long").alias("count"), F.col("count").alias("previous_count")))
    compared = (counts.select("url", F.inline(both)).groupBy("window_end", "url")
                .agg(F.sum("count").alias("count"), F.sum("previous_count").alias("previous_count"))
                .withColumn("increase", F.col("count") - F.col("previous_count")))
    comparable = counts.groupBy("window_end").agg(F.sum("count").alias("requests")).select(
        (F.col("window_end") + DAY_MS).alias("window_end"))
    grown = compared.where("increase > 0").join(comparable, "window_end", "left_semi")
    order = Window.partitionBy("window_end").orderBy(F.desc("increase"), F.desc("url"))
    return (grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= RISING_TOP)
            .select("window_end", "rank", "url", "count", "previous_count", "increase"))


def client_sessions(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each client's visits: requests with less than half an hour between them."""
    found = sessions.sessions(file_events(spark, folder), gap_ms, client="ip", page="url")
    return found.select("ip", F.timestamp_millis("first_ms").alias("session_start"),
                        F.timestamp_millis("last_ms").alias("session_end"), "requests",
                        F.col("pages").alias("urls"))


def endpoint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct URLs and distinct clients per endpoint, which is a URL's path
    with ``{id}`` in place of numeric segments."""
    events = file_events(spark, folder).select(endpoint_of("url").alias("endpoint"), "url", "ip")
    return events.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("url").alias("urls"),
        F.count_distinct("ip").alias("clients"))


def hourly_top_urls_revisions(spark: SparkSession, folder: str,
                              delay_ms: int = FIRST_REPORT_DELAY_MS) -> DataFrame:
    """Entries of each hour's top 5 that change once late files have landed.

    The first report of an hour counts the files that landed within ``delay_ms``
    of its end, and files the manifest does not list; the final one counts all.
    """
    counts = counts_per_file(spark, folder, "arrived_at")
    in_time = F.coalesce(
        F.col("arrived_at") <= F.timestamp_millis(F.col("window_end") + delay_ms), F.lit(True))
    totals = counts.groupBy("window_end", "url").agg(
        F.sum("count").alias("final"),
        F.coalesce(F.sum(F.when(in_time, F.col("count"))), F.lit(0)).alias("first"))
    reports = F.array(*[F.struct(F.lit(name).alias("report"), F.col(name).alias("count"))
                        for name in ("first", "final")])
    entries = ranking.top_n_by(
        totals.select("window_end", "url", F.inline(reports)).where("count > 0"),
        FILE_TOP, ["window_end", "report"])
    changes = entries.groupBy("window_end", "url").agg(*[
        F.max(F.when(F.col("report") == report, F.col(field))).alias(f"{report}_{field}")
        for report in ("first", "final") for field in ("rank", "count")])
    return changes.where("NOT (first_rank <=> final_rank AND first_count <=> final_count)")


def production_log_events(spark: SparkSession, folder: str,
                          quarantine: str | None = None) -> DataFrame:
    """Events of log files that mix canonical lines with the servers' six-field format.

    Lines in neither format are written to ``quarantine`` (a new folder under the
    state folder unless given; an existing one is an error).
    """
    lines = parsing.with_any_format(log_lines(spark, folder))
    quarantine = quarantine or os.path.join(
        new_run_folder(spark, "production_log_events"), "quarantine")
    lines.where("event_ms IS NULL").select(*UNREADABLE_SCHEMA.names).write.parquet(quarantine)
    return lines.where("event_ms IS NOT NULL").select(
        "file_name", "line_no", "ip", F.timestamp_millis("event_ms").alias("event_time"), "url",
        "host", "http_status", "http_user_agent")


def upstream_errors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock hour and upstream host: production requests and their server errors."""
    events = parsing.with_any_format(log_lines(spark, folder)).where("http_status IS NOT NULL")
    failed = F.when(F.col("http_status").startswith("5"), 1)
    return (events.groupBy(window_end_ms(F.col("event_ms"), HOUR_MS).alias("window_end"), "host")
            .agg(F.count(F.lit(1)).alias("requests"), F.count(failed).alias("server_errors"))
            .withColumn("error_rate", F.col("server_errors") / F.col("requests")))
