"""Per-key counts over epoch-aligned event-time windows, on tables.

Windows are computed from epoch milliseconds with integer arithmetic and
labelled by their exclusive end. Every count is a two-phase aggregation:
partial counts are combined on the map side before the shuffle, so a hot key
sends one row per task and window, not one row per event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrank.functions.timeutil import duration_ms, window_end_ms

# Every function takes ``accepted``: the name of a boolean column marking the
# rows to count, or None to count every row. Rows that are not accepted are
# left out by the aggregation itself (a conditional count, then dropping
# groups with nothing counted), so the input needs no row filter.


def _count(accepted: str | None, name: str = "count") -> Column:
    if accepted is None:
        return F.count(F.lit(1)).alias(name)
    return F.count(F.when(F.col(accepted), F.lit(1))).alias(name)


def _kept(counts: DataFrame, accepted: str | None, name: str = "count") -> DataFrame:
    return counts if accepted is None else counts.where(F.col(name) > 0)


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _cols(key: str | list[str], accepted: str | None) -> list[str]:
    return _keys(key) if accepted is None else [*_keys(key), accepted]


def count_by_key(events: DataFrame, key: str | list[str] = "url",
                 accepted: str | None = None) -> DataFrame:
    """``key, count``: requests per key (one column or several) over the input."""
    return _kept(events.groupBy(*_keys(key)).agg(_count(accepted)), accepted)


def tumbling_counts(events: DataFrame, size: str | int = "1 hour",
                    key: str | list[str] = "url", ms_col: str = "event_ms",
                    accepted: str | None = None) -> DataFrame:
    """``window_end, key, count`` over windows ``[end - size, end)``; ``key``
    is one column or several."""
    size_ms = duration_ms(size)
    counts = (
        events.select(window_end_ms(F.col(ms_col), size_ms).alias("window_end"),
                      *_cols(key, accepted))
        .groupBy("window_end", *_keys(key))
        .agg(_count(accepted))
    )
    return _kept(counts, accepted)


def pane_counts(events: DataFrame, size_ms: int, slide_ms: int, key: str = "url",
                ms_col: str = "event_ms", accepted: str | None = None) -> DataFrame:
    """``first_end, past_end, key, n``: events per slide-long pane, which count in the windows
    ending from ``first_end`` on and before ``past_end``."""
    per_pane = _kept(
        events.select(window_end_ms(F.col(ms_col), slide_ms).alias("first_end"),
                      *_cols(key, accepted))
        .groupBy("first_end", key)
        .agg(_count(accepted, "n")),
        accepted, "n",
    )
    return per_pane.select("first_end", (F.col("first_end") + F.lit(size_ms)).alias("past_end"),
                           key, "n")


def count_runs(panes: DataFrame, key: str = "url") -> DataFrame:
    """``first_end, past_end, key, count``: the stretches of windows in which a key's count
    stays the same, from the output of :func:`pane_counts`.

    A pane raises the count at its first window and lowers it after its last one, so a task
    sorts two rows per pane, however many windows hold the pane.
    """
    change = F.explode(F.array(
        F.struct(F.col("first_end").alias("end"), F.col("n")),
        F.struct(F.col("past_end").alias("end"), (-F.col("n")).alias("n"))))
    changes = panes.repartition(F.col(key)).select(key, change.alias("change")).select(
        key, "change.end", "change.n")
    order = Window.partitionBy(key).orderBy("end")
    runs = changes.select(F.col("end").alias("first_end"),
                          F.lead("end").over(order).alias("past_end"), key,
                          F.sum("n").over(order).alias("count"))
    return runs.where((F.col("past_end") > F.col("first_end")) & (F.col("count") > 0))


def each_window(runs: DataFrame, slide_ms: int, key: str = "url") -> DataFrame:
    """``window_end, key, count``: one row per window of each run of :func:`count_runs`."""
    ends = F.when(F.col("past_end") > F.col("first_end"), F.sequence(
        F.col("first_end"), F.col("past_end") - F.lit(slide_ms), F.lit(slide_ms)))
    return runs.select(F.explode(ends).alias("window_end"), key, "count")


def sliding_runs(events: DataFrame, size: str | int = "1 hour", slide: str | int = "5 minutes",
                 key: str = "url", ms_col: str = "event_ms",
                 accepted: str | None = None) -> DataFrame:
    """The counts of :func:`sliding_counts` as runs of windows with equal counts; the size has
    to be a multiple of the slide."""
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    if size_ms % slide_ms:
        raise ValueError("panes need a window size that is a multiple of the slide")
    return count_runs(pane_counts(events, size_ms, slide_ms, key, ms_col, accepted), key)


def sliding_counts(events: DataFrame, size: str | int = "1 hour",
                   slide: str | int = "5 minutes", key: str = "url",
                   ms_col: str = "event_ms", panes: bool | None = None,
                   accepted: str | None = None) -> DataFrame:
    """``window_end, key, count`` over windows of ``size`` ending every ``slide``.

    An event at ``t`` is in every window whose end ``e`` is a multiple of the
    slide with ``e - size <= t < e``; windows without events give no row.

    With ``panes`` (the default when the size is a multiple of the slide) the
    events are first counted per slide-long pane. A running sum over the panes
    of a key gives its windows' counts, which are fanned out last, so that no
    task has to hold them. Otherwise each event is expanded to its windows
    before the (map-side combined) count.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    if panes is None:
        panes = size_ms % slide_ms == 0
    if panes:
        return each_window(sliding_runs(events, size, slide, key, ms_col, accepted), slide_ms, key)
    # Windows holding t end at first_end, first_end + slide, ... up to the
    # last multiple of the slide that is <= t + size.
    first_end = window_end_ms(F.col(ms_col), slide_ms)
    reach = F.col(ms_col) + F.lit(size_ms)
    ends = F.sequence(first_end, reach - F.pmod(reach, F.lit(slide_ms)), F.lit(slide_ms))
    counts = (
        events.select(F.explode(ends).alias("window_end"), *_cols(key, accepted))
        .groupBy("window_end", key)
        .agg(_count(accepted))
    )
    return _kept(counts, accepted)


def hourly_totals(events: DataFrame, size: str | int = "1 hour", key: str = "url",
                  ms_col: str = "event_ms", accepted: str | None = None) -> DataFrame:
    """``window_end, requests, urls``: events and distinct keys per window.

    Counting per (window, key) first and then per window keeps both steps
    two-phase, so neither a hot hour nor a hot URL lands on one task.
    """
    return (
        tumbling_counts(events, size, key, ms_col, accepted)
        .groupBy("window_end")
        .agg(F.sum("count").alias("requests"), F.count(F.lit(1)).alias("urls"))
    )
