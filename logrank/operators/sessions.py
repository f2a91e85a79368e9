"""Visits of clients, separated by silence, without one task per client.

Events less than the gap apart belong together, so all of a client's events in
one epoch-aligned slot as long as the gap do. They are pre-aggregated per slot, and only
one row per client and slot is put in order. A client with a large share of all
events costs no more there than the slots it was active in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrank.functions.timeutil import window_end_ms
from logrank.session import state_root


def sessions(events: DataFrame, gap_ms: int, client: str = "ip", page: str = "url",
             ms_col: str = "event_ms") -> DataFrame:
    """``client, first_ms, last_ms, requests, pages`` of every session.

    A session starts at a client's first event and at every event that comes
    ``gap_ms`` or more after the client's previous one. ``pages`` counts
    distinct values of ``page``.
    """
    state_root(events.sparkSession)
    slot = window_end_ms(F.col(ms_col), gap_ms)
    per_page = events.groupBy(client, slot.alias("slot"), page).agg(
        F.min(ms_col).alias("first_ms"), F.max(ms_col).alias("last_ms"),
        F.count(F.lit(1)).alias("n")).checkpoint()
    slots = per_page.groupBy(client, "slot").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    order = Window.partitionBy(client).orderBy("slot")
    silence = F.col("first_ms") - F.lag("last_ms").over(order)
    starts = slots.withColumn("start", F.when(silence.isNull() | (silence >= gap_ms),
                                              F.col("first_ms")))
    # The latest start up to a slot names the slot's session.
    named = starts.select(client, "slot", F.max("start").over(order).alias("session"))
    return (per_page.join(named, [client, "slot"]).groupBy(client, "session", page)
            .agg(F.max("last_ms").alias("last_ms"), F.sum("n").alias("n"))
            .groupBy(client, "session")
            .agg(F.max("last_ms").alias("last_ms"), F.sum("n").alias("requests"),
                 F.count(F.lit(1)).alias("pages"))
            .withColumnRenamed("session", "first_ms"))
