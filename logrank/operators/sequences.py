"""Requests in their order in time, without one task per client, URL or file.

What has to be compared with its neighbours is cut into slots of time or of line
numbers. Neighbours within a slot are found there, and one row per slot is enough
to find those across slots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrank.functions.timeutil import window_end_ms


def followed_by(events: DataFrame, client: str, ms: str, tie: str, value: str,
                gap_ms: int) -> DataFrame:
    """``value, next``: each event's ``value`` and that of the client's next event.

    Events are ordered by time, then by ``tie``. One that the client follows up only
    after ``gap_ms`` or more, or never, has no row.
    """
    event = F.struct(F.col(ms).alias("ms"), F.col(tie).alias("tie"), F.col(value).alias("value"))
    slotted = events.select(F.col(client).alias("client"), event.alias("event"),
                            window_end_ms(F.col(ms), gap_ms).alias("slot"))
    order = Window.partitionBy("client", "slot").orderBy("event")
    inside = slotted.select("event", F.lead("event").over(order).alias("next"))
    slots = slotted.groupBy("client", "slot").agg(F.min("event").alias("first"),
                                                  F.max("event").alias("event"))
    across = slots.select("event", F.lead("first").over(
        Window.partitionBy("client").orderBy("slot")).alias("next"))
    return (inside.union(across).where(F.col("next.ms") - F.col("event.ms") < gap_ms)
            .select(F.col("event.value").alias("value"), F.col("next.value").alias("next")))


def busiest_moments(events: DataFrame, client: str, ms: str, length_ms: int) -> DataFrame:
    """``client, events, peak, peak_ms``: per client, its events, the most of them within
    ``length_ms`` from one event on, and when those begin, the earliest if there are several."""
    times = events.groupBy(F.col(client).alias("client"), F.col(ms).alias("ms")).agg(
        F.count(F.lit(1)).alias("n"))
    # What begins in a slot can reach into the next one, so each time is in two slots.
    slot = window_end_ms(F.col("ms"), length_ms)
    twice = times.select("*", F.explode(F.array(slot, slot - length_ms)).alias("slot"),
                         slot.alias("own"))
    ahead = Window.partitionBy("client", "slot").orderBy("ms").rangeBetween(0, length_ms - 1)
    reached = twice.withColumn("peak", F.sum("n").over(ahead)).where("slot = own")
    best = F.max(F.struct("peak", (-F.col("ms")).alias("earliest")))
    return reached.groupBy("client").agg(F.sum("n").alias("events"), best.alias("best")).select(
        "client", "events", "best.peak", (-F.col("best.earliest")).alias("peak_ms"))


def merged_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """``runs`` (``keys``, ``first``, ``last``, ``kind``) after joining those of one kind that
    follow each other without a gap."""
    order = Window.partitionBy(*keys).orderBy("first")
    joins = ((F.lag("last").over(order) + 1 == F.col("first"))
             & (F.lag("kind").over(order) == F.col("kind")))
    starts = runs.withColumn("start", F.when(~F.coalesce(joins, F.lit(False)), F.col("first")))
    return (starts.withColumn("start", F.max("start").over(order)).groupBy(*keys, "start", "kind")
            .agg(F.max("last").alias("last"))
            .withColumnRenamed("start", "first"))


def cache_misses(events: DataFrame, keep_ms: int, page: str = "url",
                 ms: str = "event_ms") -> DataFrame:
    """``page, requests, misses`` of a cache that keeps each page for ``keep_ms`` after a miss.

    Which requests miss depends on all earlier ones of the page, so a page is scanned in
    order by one task. It gets one row per millisecond with requests, however many there are.
    """
    times = events.groupBy(F.col(page).alias("page"), F.col(ms).alias("ms")).agg(
        F.count(F.lit(1)).alias("n"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page, fresh_until = None, 0
        for batch in batches:
            found = []
            pages, ms = batch["page"].to_numpy(), batch["ms"].to_numpy()
            starts = np.flatnonzero(np.concatenate(([True], pages[1:] != pages[:-1])))[:len(pages)]
            for start, end in zip(starts, [*starts[1:], len(pages)]):
                if pages[start] != page:
                    page, fresh_until = pages[start], ms[start]
                misses, at = 0, start + np.searchsorted(ms[start:end], fresh_until)
                while at < end:
                    misses, fresh_until = misses + 1, ms[at] + keep_ms
                    at = start + np.searchsorted(ms[start:end], fresh_until)
                found.append((page, int(batch["n"].iloc[start:end].sum()), misses))
            yield pd.DataFrame(found, columns=["page", "requests", "misses"])

    return (times.repartition("page").sortWithinPartitions("page", "ms")
            .mapInPandas(scan, "page string, requests long, misses long")
            .groupBy("page").agg(F.sum("requests").alias("requests"), F.sum("misses").alias("misses")))
