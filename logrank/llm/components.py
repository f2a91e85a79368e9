"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

EDGES_PER_TASK = 100_000


def _point_to_least(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Links neighbours of each node ``a`` to the least of them and ``a``.

    ``to_larger`` links the neighbours above ``a``; otherwise ``edges`` must
    lead downwards, and all neighbours and ``a`` itself are linked.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn(
        "least", F.least("a", "least"))
    linked = edges.join(least, "a")
    if to_larger:
        links = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        links = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return links.filter("a != b").distinct()


def _forest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links every node in the edges of one task to the least node it is connected to there."""
    above: dict[int, int] = {}

    def least(node: int) -> int:
        while above[node] != node:
            above[node] = node = above[above[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            above.setdefault(a, a)
            above.setdefault(b, b)
            low, high = sorted((least(a), least(b)))
            above[high] = low
    links = [(node, least(node)) for node in above if above[node] != node]
    yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def connected_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``), as ``node``, ``component``.

    A component is named by its smallest node. First every task joins up the edges
    it has, about ``edges_per_task``. Then the nodes of each component are drawn to
    their least neighbour, alternately from above and below, until all point
    straight at the smallest. That takes few rounds even for long chains, and no
    task ever holds a component.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        "a != b").distinct().checkpoint()
    tasks = edges.count() // edges_per_task + 1
    edges = edges.coalesce(tasks).mapInPandas(_forest, "a long, b long").checkpoint()

    def state() -> Row:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now, before = state(), None
    while now != before:
        both = edges.union(edges.select("b", "a"))
        edges = _point_to_least(_point_to_least(both, True), False).coalesce(tasks).checkpoint()
        now, before = state(), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
