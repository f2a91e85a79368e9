"""Ranking and top-N within windows.

Order is ``count`` descending, then ``url`` descending in UTF-8 byte order
(Spark's default string order). Ranks start at 1 and ties get distinct ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrank.functions.timeutil import duration_ms
from logrank.operators.joins import join_small
from logrank.operators.windows import each_window
from logrank.session import state_root

# Rows of the (partition, window) offset table that are broadcast; beyond
# this the balanced ranking joins the offsets by shuffle.
MAX_OFFSETS_TO_BROADCAST = 500_000


def _order(count: str, key: str) -> list[Column]:
    return [F.col(count).desc(), F.col(key).desc()]


def rank_per_window(counts: DataFrame, window: str = "window_end", key: str = "url",
                    count: str = "count") -> DataFrame:
    """``window_end, rank, url, count`` for every row of ``counts``, with one
    sort per window after a shuffle by window.

    Right when windows are of similar size: each window is one task's work.
    See :func:`rank_per_window_balanced` when one window may hold a large
    share of all rows.
    """
    spec = Window.partitionBy(window).orderBy(*_order(count, key))
    return counts.select(window, F.row_number().over(spec).alias("rank"), key, count)


def rank_per_window_balanced(counts: DataFrame, window: str = "window_end", key: str = "url",
                             count: str = "count", partitions: int | None = None) -> DataFrame:
    """The same ranks as :func:`rank_per_window`, without giving a whole window
    to one task.

    Rows are range-partitioned on (window, count desc, key desc), so a large
    window spans several partitions of similar size, and are sorted within
    partitions and checkpointed, which fixes each row's partition and
    position. A row's rank is its position in its partition plus the number
    of rows of the same window in earlier partitions. That offset comes from a
    table with one row per (partition, window) pair, at most ``partitions +
    windows`` rows, which is checkpointed and joined back (broadcast when
    within :data:`MAX_OFFSETS_TO_BROADCAST`). Everything stays in the JVM.
    """
    spark = counts.sparkSession
    state_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(window).asc(), *_order(count, key)]
    ranged = (
        counts.select(window, key, count)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .checkpoint()
    )
    # The id is partition index * 2^33 + position in the partition.
    placed = ranged.withColumn("_pos", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_pos"), 33)
    )
    per_part = placed.groupBy("_part", window).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(window).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_part.select(
        "_part", window, "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    ).checkpoint()
    # The offsets are checkpointed, so checking their size reads only them;
    # they are broadcast unless there are too many windows to hold.
    joined = join_small(placed, offsets, ["_part", window], "inner", MAX_OFFSETS_TO_BROADCAST)
    rank = (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.select(window, rank.alias("rank"), key, count)


def top_n(counts: DataFrame, n: int, window: str = "window_end", key: str = "url",
          count: str = "count") -> DataFrame:
    """The first ``n`` ranks of every window; fewer where a window has fewer keys.

    Planned as a window-group limit on both sides of the shuffle: each task
    keeps only its own top ``n`` per window before anything moves, so the
    shuffle carries at most ``n`` rows per window and task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    return rank_per_window(counts, window, key, count).where(F.col("rank") <= n)


def top_runs(runs: DataFrame, n: int, key: str = "url") -> DataFrame:
    """The runs of :func:`windows.count_runs` that can be among a window's first ``n``.

    Of all runs over the same windows, those are the first ``n``. What is left depends on the
    number of windows, not of keys, and can be spread over its windows and ranked there.
    """
    return top_n_by(runs, n, ["first_end", "past_end"], key).drop("rank")


def top_n_sliding(runs: DataFrame, n: int, slide: str | int, key: str = "url") -> DataFrame:
    """:func:`top_n` of sliding windows, from :func:`windows.sliding_runs`."""
    return top_n(each_window(top_runs(runs, n, key), duration_ms(slide), key), n, key=key)


def top_n_by(counts: DataFrame, n: int, groups: list[str], key: str = "url",
             count: str = "count") -> DataFrame:
    """First ``n`` ranks within each combination of ``groups``, columns
    ``*groups, rank, key, count``; a window-group limit like :func:`top_n`."""
    spec = Window.partitionBy(*groups).orderBy(*_order(count, key))
    ranked = counts.select(*groups, F.row_number().over(spec).alias("rank"), key, count)
    return ranked.where(F.col("rank") <= n)


def top_n_array(ranked: DataFrame, window: str = "window_end", key: str = "url",
                count: str = "count") -> DataFrame:
    """``window_end, top``: a window's ranked rows as one ordered
    ``array<struct<count, url>>``.

    Takes the output of :func:`top_n`, so each group holds at most ``n`` rows.
    """
    items = F.sort_array(F.collect_list(F.struct("rank", count, key)))
    return ranked.groupBy(window).agg(
        F.transform(items, lambda x: F.struct(x[count].alias(count), x[key].alias(key)))
        .alias("top")
    )


def top_overall(counts: DataFrame, n: int, key: str = "url",
                count: str = "count") -> DataFrame:
    """``rank, url, count``: the ``n`` largest counts over the whole input.

    ``orderBy().limit()`` is planned as a per-task top ``n`` followed by a
    merge of ``n`` rows per task; only those few rows are ranked.
    """
    top = counts.orderBy(*_order(count, key)).limit(n)
    spec = Window.orderBy(*_order(count, key))
    return top.select(F.row_number().over(spec).alias("rank"), key, count)
