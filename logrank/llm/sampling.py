"""Bounded training samples and the split between training and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PARTS = 5


def held_out(id_col: str = "doc_id") -> Column:
    """True for the fifth of the rows that no model learns from; null ids are held out."""
    part = F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(HELD_OUT_PARTS))
    return F.coalesce(part == 0, F.lit(True))


def sample_per_class(rows: DataFrame, class_col: str, id_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, all of them where there are fewer.

    Rows are picked by a hash of their id, so the same data give the same
    sample. The number of classes must be small.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(class_col).count().collect() if r[0] is not None}
    if not sizes:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, per_class / n)])
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000)) / 1_000_000
    return rows.filter(place < share[F.col(class_col)])
