"""Heavy hitters per window with bounded memory, by Spark's frequent-items sketch.

A sketch tracks a fixed number of keys per window and task. Sketches, not
events or keys, are shuffled and merged, so a window with millions of keys costs
no more than one with a few thousand.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrank.functions.timeutil import window_end_ms

# A sketch that tracks k keys is off by at most 3.5 / k of all events. Windows with
# fewer keys than it tracks are counted exactly, which is cheap up to this many.
ERROR_OF_ONE_KEY = 3.5
MIN_TRACKED = 1024


def heavy_hitters(events: DataFrame, window_ms: int, key: str = "url",
                  ms_col: str = "event_ms", support: float = 0.01,
                  error: float = 0.001, accepted: str | None = None) -> DataFrame:
    """``window_end, key, estimate`` for keys holding a large share of a window.

    Every key with more than ``support * n`` events is reported and no key with
    fewer than ``(support - error) * n``; ``estimate`` is within ``error * n`` of
    the key's count. Keys must not be null. With ``accepted``, only rows whose
    boolean column of that name is true are counted; the aggregation picks them
    out, so the input needs no row filter.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    tracked = max(MIN_TRACKED, math.ceil(ERROR_OF_ONE_KEY / error))
    most = min(tracked, math.ceil(1 / (support - error)))  # keys that can be reported
    counted = F.col(accepted) if accepted else F.lit(True)
    rows = events.select(window_end_ms(F.col(ms_col), window_ms).alias("window_end"),
                         F.col(key).alias("key"), counted.alias("counted"))
    sketched = rows.groupBy("window_end").agg(
        F.count_if("counted").alias("n"),
        F.expr(f"approx_top_k(key, {most}, {tracked}) FILTER (WHERE counted)").alias("top"))
    return (sketched.select("window_end", "n", F.inline("top").alias("key", "estimate"))
            .where(F.col("estimate") > F.lit(support) * F.col("n"))
            .select("window_end", F.col("key").alias(key), "estimate"))
