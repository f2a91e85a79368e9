"""Embedding columns as matrices, and searches of many vectors among many others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192  # vectors that are searched at once
CHUNK_QUERIES = 2_048  # vectors that search at once


def finite(vector: Column) -> Column:
    """True for a vector with at least one component, none of them null, NaN or infinite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """The vectors of an Arrow list column, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def batches_of(rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches that are not empty, in pieces of at most ``rows`` rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def distinct(table: pa.Table) -> pa.Table:
    """One row of each ``id``, in order."""
    return table.take(pa.array(np.unique(table["id"].to_numpy(), return_index=True)[1]))


def search_in_blocks(rows: DataFrame, queries: DataFrame, key: str,
                     search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                     block_rows: int = BLOCK_ROWS,
                     chunk_queries: int = CHUNK_QUERIES) -> DataFrame:
    """Runs ``search`` on the rows and queries that share a value of ``key``.

    Both sides have an ``id``. A key with many rows or queries is cut into
    blocks and chunks, and each chunk meets each block in a group of its own, so
    no task holds more than one of either. Both reach ``search`` in order of their
    ids, each id once. Keys must be few enough to broadcast a row for each, which
    callers ensure by their parameters.
    """
    def search_distinct(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(distinct(left), distinct(right))

    # New names for the columns, since both sides may come from one table.
    queries = queries.select(*[F.col(name).alias(name) for name in queries.columns])
    blocks = rows.groupBy(key).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    chunks = queries.groupBy(key).agg(F.ceil(F.count("*") / chunk_queries).alias("chunks"))
    sizes = F.broadcast(blocks.join(chunks, key).checkpoint())

    def numbers(upto: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(upto) - 1))

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(of))

    left = (rows.join(sizes, key).withColumn("block", part("blocks"))
            .withColumn("chunk", numbers("chunks")).drop("blocks", "chunks"))
    right = (queries.join(sizes, key).withColumn("chunk", part("chunks"))
             .withColumn("block", numbers("blocks")).drop("blocks", "chunks"))
    return (left.groupBy(key, "block", "chunk").cogroup(right.groupBy(key, "block", "chunk"))
            .applyInArrow(search_distinct, schema))
