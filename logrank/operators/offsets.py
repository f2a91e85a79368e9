"""Consumer positions on a topic: partition bounds, lag, and where to resume.

Per-partition bounds come from a two-phase aggregation of the records, so the
records are scanned once and only one row per partition is shuffled. The
results have one row per topic partition, a count set by the topic's layout
rather than its volume. They are checkpointed once computed, so their size
can be checked without scanning the records again, and broadcast when the
check passes; a topic with more partitions than the bound is joined by
shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrank.functions.parsing import decode_utf8
from logrank.operators.joins import join_small
from logrank.session import state_root

# Topic partitions are counted in thousands at most; beyond this bound the
# per-partition tables are joined by shuffle instead of broadcast.
MAX_PARTITIONS_TO_BROADCAST = 100_000


def partition_bounds(records: DataFrame) -> DataFrame:
    """``topic, partition, first_offset, end_offset`` (last offset + 1)."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("end_offset"),
    )


def fixed(per_partition: DataFrame) -> DataFrame:
    """Checkpoint a per-partition table, so later size checks and joins read
    its few rows instead of recomputing it from the records."""
    state_root(per_partition.sparkSession)
    return per_partition.checkpoint()


def consumer_group_lag(group_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Per stored position: partition bounds, lag to the end, and whether the
    position lies outside the records that still exist."""
    bounds = fixed(partition_bounds(records))
    joined = join_small(group_offsets, bounds, ["topic", "partition"], "left",
                        MAX_PARTITIONS_TO_BROADCAST)
    c = F.col("committed_offset")
    return joined.select(
        "group_id", "topic", "partition", "committed_offset", "first_offset", "end_offset",
        (F.col("end_offset") - c).alias("lag"),
        F.when(F.col("end_offset").isNotNull(),
               (c < F.col("first_offset")) | (c > F.col("end_offset"))).alias("out_of_range"),
    )


def resume_positions(records: DataFrame, group_offsets: DataFrame, group: str,
                     topic: str) -> DataFrame:
    """``partition, start_offset`` where ``group`` resumes on ``topic``.

    The stored position is used when it lies within ``[first, last + 1]``;
    otherwise, or when nothing is stored, the group starts at the latest
    position (``last + 1``) and reads nothing old.
    """
    bounds = partition_bounds(records.where(F.col("topic") == topic))
    stored = group_offsets.where(
        (F.col("group_id") == group) & (F.col("topic") == topic)
    ).select("partition", "committed_offset")
    joined = join_small(bounds, stored, "partition", "left", MAX_PARTITIONS_TO_BROADCAST)
    c = F.col("committed_offset")
    usable = c.isNotNull() & (c >= F.col("first_offset")) & (c <= F.col("end_offset"))
    return joined.select(
        "partition",
        F.when(usable, c).otherwise(F.col("end_offset")).alias("start_offset"),
    )


def records_at_or_after(records: DataFrame, start: DataFrame, topic: str) -> DataFrame:
    """Records of ``topic`` at or after each partition's ``start_offset``;
    partitions without a start row were added later and are read from their
    first record. ``start`` should be fixed (see :func:`fixed`): its size is
    checked before it is broadcast. Works on a stream too, as a stream-static
    join."""
    recs = records.where(F.col("topic") == topic)
    joined = join_small(recs, start, "partition", "left", MAX_PARTITIONS_TO_BROADCAST)
    reached = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return joined.where(reached).drop("start_offset")


def records_from(records: DataFrame, start: DataFrame, topic: str) -> DataFrame:
    """``partition, offset, line`` of the records at or after each partition's
    start.

    The start table has one row per partition of one topic, so it is
    checkpointed, checked and broadcast, and the records are filtered where
    they are read, without a shuffle.
    """
    return records_at_or_after(records, fixed(start), topic).select(
        "partition", "offset", decode_utf8("value").alias("line")
    )
