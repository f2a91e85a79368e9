"""The broker topic as a source and a sink.

Reading yields the same columns as a recorded topic table (``topic,
partition, offset, timestamp, timestamp_type, key, value``), so every job runs
unchanged on a live topic or on a recorded one. Progress is kept in the
streaming checkpoint, not in consumer-group commits, so a restarted job
resumes exactly where its last committed micro-batch ended.

The Kafka connector (``spark-sql-kafka``) must be on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logrank.functions.parsing import decode_utf8

# Producer defaults: wait for every in-sync replica, so an acknowledged line
# is not lost when a broker fails.
DEFAULT_PRODUCER_OPTIONS = {"kafka.acks": "all"}

# The offset by which the connector means a partition's end.
LATEST = -1


def consumer_options(servers: str, topic: str, starting_offsets: str = "latest",
                     **extra: str) -> dict[str, str]:
    """Options of a Kafka read subscribed to ``topic``.

    ``starting_offsets`` is ``"latest"``, ``"earliest"`` or a JSON object of
    per-partition offsets (see :func:`starting_offsets_json`). It only applies
    when the checkpoint holds no position yet.
    """
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        **extra,
    }


def _as_records(df: DataFrame) -> DataFrame:
    return df.select(
        "topic", "partition", "offset", "timestamp",
        F.col("timestampType").alias("timestamp_type"), "key", "value",
    )


def read_kafka_records(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str | None = None, streaming: bool = True,
                       **extra: str) -> DataFrame:
    """Records of ``topic`` as a stream (default) or, with ``streaming=False``,
    as a bounded table up to the latest offsets.

    A stream starts at the latest offsets unless told otherwise, a table at the
    earliest; a table cannot start at the latest.
    """
    if not streaming and starting_offsets == "latest":
        raise ValueError("a bounded read cannot start at the latest offsets")
    starting_offsets = starting_offsets or ("latest" if streaming else "earliest")
    reader = spark.readStream if streaming else spark.read
    options = consumer_options(servers, topic, starting_offsets, **extra)
    return _as_records(reader.format("kafka").options(**options).load())


def read_kafka_lines(spark: SparkSession, servers: str, topic: str,
                     starting_offsets: str = "latest", **extra: str) -> DataFrame:
    """The topic's values as text lines (keys are ignored), as a stream."""
    records = read_kafka_records(spark, servers, topic, starting_offsets, **extra)
    return records.select(decode_utf8("value").alias("value"))


def starting_offsets_json(positions: DataFrame, topic: str) -> str:
    """``{"<topic>": {"<partition>": offset, ...}}`` from ``partition,
    start_offset`` rows (one per topic partition, a bounded set)."""
    offsets = {str(r["partition"]): int(r["start_offset"])
               for r in positions.select("partition", "start_offset").collect()}
    return json.dumps({topic: offsets})


def stored_positions(group_offsets: DataFrame, group: str, topic: str,
                     partitions: int) -> DataFrame:
    """``partition, start_offset`` of every partition of ``topic``: the position that
    ``group`` has stored, or the latest one where it has none."""
    stored = group_offsets.where((F.col("group_id") == group) & (F.col("topic") == topic)).select(
        "partition", "committed_offset")
    every = group_offsets.sparkSession.range(partitions).select(
        F.col("id").cast("int").alias("partition"))
    return every.join(stored, "partition", "left").select(
        "partition", F.coalesce("committed_offset", F.lit(LATEST)).alias("start_offset"))


def producer_records(df: DataFrame, topic: str, key: str | None = None,
                     value: str = "value") -> DataFrame:
    """``topic, key, value`` rows as the Kafka sink takes them."""
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(F.lit(topic).alias("topic"), key_col.alias("key"),
                     F.col(value).cast("string").alias("value"))


def producer_options(servers: str, **extra: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, **DEFAULT_PRODUCER_OPTIONS, **extra}


def write_kafka_lines(records: DataFrame, servers: str, checkpoint: str | None = None,
                      **extra: str):
    """Publish ``topic, key, value`` rows. A streaming frame needs a
    ``checkpoint`` and returns the started query; a table is written at once.

    Delivery is at least once: a retried task or batch may publish a line
    again.
    """
    options = producer_options(servers, **extra)
    if records.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming write needs a checkpoint folder")
        return (records.writeStream.format("kafka").options(**options)
                .option("checkpointLocation", checkpoint).start())
    records.write.format("kafka").options(**options).save()
    return None
