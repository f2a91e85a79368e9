"""Events that arrive too late for their window.

In arrival order, the watermark seen by an event is the largest event time of
all events that arrived strictly before it, minus the out-of-order bound. An
event is late for its window when the window ends at or before that watermark.

The running maximum is a prefix scan over a total order, which a plain window
function would compute on one task. Here it is taken in three steps: over the
hours of arrival, over the seconds of each hour, and over the events of each
second. Each step adds the maximum carried in from the step above, so no task
sorts more than one second's events.

A stream that reads its records in rounds has one watermark per round. What it
counts and drops follows from a few sums per round and window
(:func:`kept_and_dropped`), however its batches are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrank.functions.timeutil import SECOND_MS, window_end_ms
from logrank.operators.joins import join_small
from logrank.session import state_root

_HOUR, _SECOND, _CARRY = "_hour", "_second", "_carry"

# Rows of per-second or per-round tables that are broadcast at most.
MAX_TIMES_TO_BROADCAST = 500_000


def _largest_before(value: str, *within: str, order: list[str]) -> Column:
    """The largest ``value`` of the rows before each one, null for the first."""
    window = Window.partitionBy(*within) if within else Window
    return F.max(value).over(window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))


def watermark_before(events: DataFrame, order: list[str], ms: str = "event_ms",
                     delay_ms: int = 5000, accepted: str | None = None) -> DataFrame:
    """Add ``watermark_ms``: max ``ms`` over events strictly earlier in
    ``order``, minus ``delay_ms``; null for the first event.

    ``order`` must be a total order (for records: arrival time, partition,
    offset) and start with the arrival time, a timestamp or epoch milliseconds.
    ``ms`` must not be null on rows that count. With ``accepted``, only rows
    whose boolean column of that name is true count and are returned. The events
    are checkpointed, so what computes them runs once.
    """
    state_root(events.sparkSession)
    arrived = F.col(order[0])
    if events.schema[order[0]].dataType.typeName() == "timestamp":
        arrived = F.unix_millis(arrived)
    second = F.floor(arrived / SECOND_MS)
    rows = events.withColumn(_SECOND, second).checkpoint()
    if accepted is not None:
        rows = rows.where(accepted)
    seconds = rows.groupBy(F.floor(F.col(_SECOND) / 3600).alias(_HOUR), _SECOND).agg(
        F.max(ms).alias("_last")).checkpoint()
    # One row per hour, few enough for one task.
    hours = seconds.groupBy(_HOUR).agg(F.max("_last").alias("_last")).select(
        _HOUR, _largest_before("_last", order=[_HOUR]).alias("_earlier"))
    carried = join_small(seconds, hours, _HOUR, "inner", MAX_TIMES_TO_BROADCAST).select(
        _SECOND, F.greatest("_earlier", _largest_before("_last", _HOUR, order=[_SECOND]))
        .alias(_CARRY))
    marked = join_small(rows, carried, _SECOND, "inner", MAX_TIMES_TO_BROADCAST)
    return marked.withColumn(
        "watermark_ms",
        F.greatest(_CARRY, _largest_before(ms, _SECOND, order=order)) - F.lit(delay_ms),
    ).drop(_SECOND, _CARRY)


def late_events(events: DataFrame, order: list[str], window_ms: int,
                delay_ms: int = 5000, ms: str = "event_ms",
                accepted: str | None = None) -> DataFrame:
    """Events whose window had closed when they arrived, with the watermark
    they met and their window's end."""
    marked = watermark_before(events, order, ms, delay_ms, accepted)
    return marked.withColumn("window_end", window_end_ms(F.col(ms), window_ms)).where(
        F.col("window_end") <= F.col("watermark_ms")
    )


def round_tallies(events: DataFrame, window_ms: int, round_ms: int, arrived_ms: Column,
                  ms: str = "event_ms") -> DataFrame:
    """``round, window_end, events, last_ms``: number and largest time of the events of
    each window that arrived in each round."""
    return events.groupBy(
        window_end_ms(arrived_ms, round_ms).alias("round"),
        window_end_ms(F.col(ms), window_ms).alias("window_end"),
    ).agg(F.count(F.lit(1)).alias("events"), F.max(ms).alias("last_ms"))


def kept_and_dropped(tallies: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """``window_end, counted, dropped`` of every window closed in the end.

    A round's watermark is the largest event time of all earlier rounds minus
    ``delay_ms``. It drops the round's events of windows that end at or before it.
    ``tallies`` may have several rows for a round and window.
    """
    rounds = tallies.groupBy("round").agg(F.max("last_ms").alias("last_ms"))
    # One row per round, few enough for one task.
    marks = rounds.select(
        "round", (_largest_before("last_ms", order=["round"]) - delay_ms).alias("watermark_ms"),
        (F.max("last_ms").over(Window.partitionBy()) - delay_ms).alias("final_ms"))
    late = F.coalesce(F.col("window_end") <= F.col("watermark_ms"), F.lit(False))
    zero = F.lit(0).cast("long")
    return (join_small(tallies, marks, "round", "inner", MAX_TIMES_TO_BROADCAST)
            .where(F.col("window_end") <= F.col("final_ms")).groupBy("window_end")
            .agg(F.sum(F.when(late, zero).otherwise(F.col("events"))).alias("counted"),
                 F.sum(F.when(late, F.col("events")).otherwise(zero)).alias("dropped")))
