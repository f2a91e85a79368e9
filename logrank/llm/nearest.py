"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
turns every vector, and its cell in a hash table is the signed axis it is then
nearest to. Each table turns vectors in its own way. A search looks into the
cells of the axes nearest to the query, in every table, and ranks all vectors
found there by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logrank.llm.vectors import batches_of, finite, matrix, search_in_blocks
from logrank.session import state_root

TABLES = 16
PROBES = 8  # cells looked into per table
TURNED_AT_ONCE = 4_096  # vectors

# Scores of one pair differ by less than this however they are summed up.
ROUNDING = 1e-9

FOUND = "query_id long, vec_id long, score double"


def turned(vectors: np.ndarray, table: int) -> np.ndarray:
    """``vectors`` after the pseudo-rotation of a table, padded to a power of two."""
    rows, size = vectors.shape
    out = np.zeros((rows, 1 << max(0, size - 1).bit_length()))
    out[:, :size] = vectors
    signs = np.random.default_rng(table).choice((-1.0, 1.0), (3, out.shape[1]))
    for flips in signs:
        out *= flips
        half = 1
        while half < out.shape[1]:
            pairs = out.reshape(rows, -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]),
                           axis=2).reshape(rows, -1)
            half *= 2
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The numbers of the ``count`` signed axes nearest to each turned vector."""
    place = turned(vectors, table)
    order = np.argsort(np.concatenate((-place, place), axis=1), axis=1, kind="stable")
    return order[:, :count]


def _with_cells(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """``id``, ``vector`` and one row for each ``cell`` that a vector is in or looks into."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(TURNED_AT_ONCE, batches):
            vectors = matrix(batch["vector"])
            axes = 2 * (1 << max(0, vectors.shape[1] - 1).bit_length())
            cells = np.concatenate([table * axes + nearest_axes(vectors, table, probes)
                                    for table in range(tables)], axis=1)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "vector": batch["vector"],
                "cells": pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32()))})

    schema = rows.select("id", "vector", F.lit([0]).cast("array<int>").alias("cells")).schema
    return rows.mapInArrow(hashed, schema).select("id", "vector", F.explode("cells").alias("cell"))


def _closest(count: int):
    """Finds, among the vectors of a block, the ``count`` nearest to each query."""
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and queries.num_rows:
            ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
            asking, wanted = queries["id"].to_numpy(), matrix(queries["vector"])
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            wanted_lengths = np.sqrt((wanted * wanted).sum(axis=1))
            rough = (wanted / wanted_lengths[:, None]) @ (vectors / lengths[:, None]).T
            rough[asking[:, None] == ids] = -np.inf
            last = max(0, len(ids) - count)
            least = np.partition(rough, last, axis=1)[:, last] - ROUNDING
            for k, query in enumerate(asking):
                near = np.flatnonzero((rough[k] >= least[k]) & (rough[k] > -np.inf))
                exact = (vectors[near] * wanted[k]).sum(axis=1) / (lengths[near] * wanted_lengths[k])
                best = np.lexsort((ids[near], -exact))[:count]
                found.append((np.full(len(best), query), ids[near][best], exact[best]))
        query, near, score = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(near, pa.int64()),
                         "score": pa.array(score, pa.float64())})
    return search


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(rows: DataFrame, queries: DataFrame, count: int = 5,
                       id_col: str = "vec_id", vector_col: str = "embedding",
                       tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``count`` rows found nearest to each query, by cosine.

    Both tables have an id and a vector; all vectors have one length. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first and
    ties by smaller id. A row with the query's own id is never returned. Vectors
    that are null, empty, zero or hold a component that is null or not finite
    take no part, nor do null ids. Rows that share an id count as one, at the
    best of their scores. Other columns are not read.

    Every cell probed is searched in full. The few queries that meet fewer than
    ``count`` rows that way are compared with all rows, so that small tables
    give whole results too.
    """
    state_root(rows.sparkSession)

    def usable(table: DataFrame) -> DataFrame:
        vector = F.col(vector_col)
        return table.filter(finite(vector) & F.exists(vector, lambda x: x != 0)
                            & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), vector.alias("vector"))

    rows, queries = usable(rows), usable(queries)
    search = _closest(count)
    found = _ranked(search_in_blocks(_with_cells(rows, tables, 1), _with_cells(queries, tables, probes),
                                     "cell", search, FOUND), count).checkpoint()
    full = found.filter(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = queries.join(full, "id", "left_anti").withColumn("cell", F.lit(0))
    rest = search_in_blocks(rows.withColumn("cell", F.lit(0)), short.checkpoint(), "cell", search, FOUND)
    return found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").union(
        _ranked(rest, count))
