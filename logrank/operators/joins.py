"""Joins against small sides whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    Runs a job that stops reading once ``limit + 1`` rows are found, so a side
    that turns out to be large costs little to rule out.
    """
    return df.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str,
               max_rows: int) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row
    count is proven to be within ``max_rows``.

    Beyond the bound the join is left to the planner: a shuffled join that
    adaptive execution can still turn into a broadcast at run time, or split
    on skewed keys.
    """
    if row_count_at_most(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)
