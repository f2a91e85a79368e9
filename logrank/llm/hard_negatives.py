"""Hard negatives for contrastive training, found with a tree of split points.

Every vector belongs to the nearest of a few split points, and below that to the
nearest of that point's own split points, so hyperplanes part the leaves. For each
leaf, the smallest and largest distance of its vectors to every sibling split point
on its way are kept. A search for inner products in some range asks for distances
in a ring around the anchor. By the triangle inequality, a leaf whose distances to
any split point don't meet that ring holds nothing of interest and is left out. The
remaining leaves are compared in full, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logrank.llm.vectors import batches_of, distinct, finite, matrix, search_in_blocks
from logrank.session import state_root

WAYS = 8  # split points of each node; two levels give 64 leaves
SAMPLE_ROWS = 4_096  # rows that the split points and first bounds are taken from
AT_ONCE = 2_048  # vectors
ROUNDING = 1e-6  # relative error allowed for in distances

EXACT = float(1 << 53)  # doubles hold every whole number up to this
UNBOUNDED = 1 << 62

QUERY = "id long, label string, vector array<long>"
RANGES = "lows array<long>, highs array<long>"
FOUND = "anchor_id long, place int, vec_id long, score long"


@dataclass
class SplitTree:
    """Split points of both levels, and what is known of each leaf's vectors."""

    upper: np.ndarray  # (WAYS, size)
    lower: np.ndarray  # (WAYS, WAYS, size)
    near: np.ndarray | None = None  # (leaves, 2 * WAYS): smallest distances
    far: np.ndarray | None = None  # largest distances
    shortest: np.ndarray | None = None  # (leaves,): smallest squared length
    longest: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each vector to the upper split points and to all lower ones."""
        upper, lower = self.upper, self.lower.reshape(-1, self.lower.shape[2])
        return tuple(np.sqrt(np.maximum(
            (vectors ** 2).sum(axis=1)[:, None] + (points ** 2).sum(axis=1)
            - 2 * vectors @ points.T, 0)) for points in (upper, lower))

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each vector, and its distances to the split points on the way."""
        upper, lower = self.distances(vectors)
        ways = len(self.upper)
        above = upper.argmin(axis=1)
        siblings = np.take_along_axis(lower.reshape(len(vectors), ways, ways),
                                      above[:, None, None], axis=1)[:, 0]
        return above * ways + siblings.argmin(axis=1), np.concatenate((upper, siblings), axis=1)

    def may_hold(self, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each leaf may hold a vector whose inner product with each of
        ``vectors`` lies between its ``low`` and ``high``."""
        upper, lower = self.distances(vectors)
        ways = len(self.upper)
        lengths = (vectors ** 2).sum(axis=1)
        slack = ROUNDING * (lengths.max(initial=1) + np.max(self.longest, initial=1))
        found = np.zeros((len(vectors), len(self.near)), bool)
        for leaf in range(len(self.near)):
            inner = np.sqrt(np.maximum(lengths + self.shortest[leaf] - 2 * high - slack, 0))
            outer = np.sqrt(np.maximum(lengths + self.longest[leaf] - 2 * low + slack, 0))
            above = leaf // ways * ways
            split = np.concatenate((upper, lower[:, above:above + ways]), axis=1)
            gap = np.maximum(self.near[leaf] - split, split - self.far[leaf]).max(axis=1)
            reach = (split + self.far[leaf]).min(axis=1)
            edge = np.sqrt(slack)
            found[:, leaf] = (gap <= outer + edge) & (reach >= inner - edge) & (low <= high)
        return found


def _spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the vectors, each far from those before it; repeated if there are fewer."""
    chosen = [0]
    apart = ((vectors - vectors[0]) ** 2).sum(axis=1)
    for _ in range(count - 1):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    return vectors[chosen]


def _split_points(sample: np.ndarray, ways: int) -> SplitTree:
    upper = _spread_out(sample, ways)
    nearest = (((sample[:, None] - upper) ** 2).sum(axis=2)).argmin(axis=1)
    lower = [_spread_out(sample[nearest == k] if (nearest == k).any() else upper[k:k + 1], ways)
             for k in range(ways)]
    return SplitTree(upper, np.array(lower))


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers, within 64 bits."""
    size = max(np.abs(queries).max(initial=0), np.abs(rows).max(initial=0))
    if float(size) ** 2 * rows.shape[1] < EXACT:
        return (queries.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return queries @ rows.T


def _in_leaves(rows: DataFrame, tree: SplitTree) -> DataFrame:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(AT_ONCE, batches):
            vectors = matrix(batch["vector"])
            leaves, distances = tree.place(vectors)
            yield pa.RecordBatch.from_pydict({
                **{name: batch[name] for name in ("id", "label", "vector", "asks")},
                "leaf": pa.array(leaves, pa.int32()), "distances": pa.array(list(distances)),
                "length": pa.array((vectors ** 2).sum(axis=1))})

    return rows.mapInArrow(place, QUERY + ", asks boolean, leaf int, distances array<double>, "
                                  "length double")


def _with_ranges(tree: SplitTree, placed: DataFrame) -> SplitTree:
    """``tree`` with the distances and lengths that occur in each leaf."""
    ways = len(tree.upper)
    leaves, splits = ways * ways, 2 * ways
    columns = [F.col("distances")[k] for k in range(splits)] + [F.col("length")]
    ranges = placed.groupBy("leaf").agg(*[f(c).alias(f"{f.__name__}{k}") for f in (F.min, F.max)
                                          for k, c in enumerate(columns)]).collect()
    low, high = np.full((leaves, splits + 1), np.inf), np.full((leaves, splits + 1), -np.inf)
    for leaf, *values in ranges:
        low[leaf], high[leaf] = values[:splits + 1], values[splits + 1:]
    return SplitTree(tree.upper, tree.lower, low[:, :-1], high[:, :-1],
                     np.where(np.isfinite(low[:, -1]), low[:, -1], 0),
                     np.where(np.isfinite(high[:, -1]), high[:, -1], 0))


def _visits(queries: DataFrame, tree: SplitTree) -> DataFrame:
    """One row for each leaf that may hold products in any range of a query (``lows``, ``highs``)."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(AT_ONCE, batches):
            vectors = matrix(batch["vector"])
            lows, highs = matrix(batch["lows"]), matrix(batch["highs"])
            wanted = np.zeros((len(vectors), len(tree.near)), bool)
            for k in range(lows.shape[1]):
                wanted |= tree.may_hold(vectors, lows[:, k], highs[:, k])
            wanted &= np.isfinite(tree.near[:, 0])
            query, leaf = wanted.nonzero()
            yield pa.RecordBatch.from_arrays(
                [column.take(pa.array(query)) for column in batch.columns]
                + [pa.array(leaf, pa.int32())], [*batch.schema.names, "leaf"])

    return queries.select("id", "label", "vector", "lows", "highs").mapInArrow(
        choose, f"{QUERY}, {RANGES}, leaf int")


def _result(found: list[tuple]) -> pa.Table:
    anchor, place, near, score = map(np.concatenate, zip(*found)) if found else ([], [], [], [])
    return pa.table({"anchor_id": pa.array(anchor, pa.int64()), "place": pa.array(place, pa.int32()),
                     "vec_id": pa.array(near, pa.int64()), "score": pa.array(score, pa.int64())})


def _best_positives(count: int):
    """The ``count`` rows of a block with an anchor's label and the largest products."""
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            ids, labels = rows["id"].to_numpy(), np.array(rows["label"].to_pylist())
            vectors, asking = matrix(rows["vector"], np.int64), matrix(queries["vector"], np.int64)
            for label in sorted(set(queries["label"].to_pylist())):
                alike = np.flatnonzero(labels == label)
                of_label = np.flatnonzero(np.array(queries["label"].to_pylist()) == label)
                anchors = queries["id"].to_numpy()[of_label]
                scores = _products(asking[of_label], vectors[alike])
                for anchor, products in zip(anchors, scores):
                    others = alike[ids[alike] != anchor]
                    products = products[ids[alike] != anchor]
                    best = np.lexsort((ids[others], -products))[:count]
                    found.append((np.full(len(best), anchor), np.zeros(len(best), np.int32),
                                  ids[others][best], products[best]))
        return _result(found)
    return search


def _best_negatives(count: int):
    """For each range of an anchor, the ``count`` rows of a block with another label and the
    largest products in the range."""
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            ids, labels = rows["id"].to_numpy(), np.array(rows["label"].to_pylist())
            scores = _products(matrix(queries["vector"], np.int64), matrix(rows["vector"], np.int64))
            for k, anchor in enumerate(queries["id"].to_numpy()):
                lows, highs = queries["lows"][k].as_py(), queries["highs"][k].as_py()
                other = np.flatnonzero((labels != queries["label"][k].as_py())
                                       & (scores[k] >= min(lows)) & (scores[k] <= max(highs)))
                falling = other[np.argsort(-scores[k][other], kind="stable")]
                products = scores[k][falling]
                for place, (low, high) in enumerate(zip(lows, highs)):
                    first = np.searchsorted(-products, -high, "left")
                    last = min(first + count, np.searchsorted(-products, -low, "right"))
                    if first < last:
                        found.append((np.full(last - first, anchor), np.full(last - first, place),
                                      ids[falling[first:last]], products[first:last]))
        return _result(found)
    return search


def _with_bounds(anchors: DataFrame, sample: pa.Table, count: int) -> DataFrame:
    """``anchors`` with a range that holds the products of their ``count`` best positives.

    The rows of the sample can be positives, so these are no worse than the best there.
    """
    ids, labels = sample["id"].to_numpy(), np.array(sample["label"].to_pylist())
    vectors = matrix(sample["vector"], np.int64)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(AT_ONCE, batches):
            scores = _products(matrix(batch["vector"], np.int64), vectors)
            lows = []
            for anchor, label, products in zip(batch["id"].to_numpy(), batch["label"].to_pylist(),
                                               scores):
                alike = np.sort(products[(labels == label) & (ids != anchor)])
                lows.append([int(alike[-count]) if len(alike) >= count else -UNBOUNDED])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lows, pa.list_(pa.int64())),
                 pa.array([[UNBOUNDED]] * len(lows), pa.list_(pa.int64()))],
                [*batch.schema.names, "lows", "highs"])

    return anchors.select("id", "label", "vector").mapInArrow(bound, f"{QUERY}, {RANGES}")


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, asks: Column, positives: int = 5, negatives: int = 3,
                        lowest_percent: int = 50, highest_percent: int = 95,
                        id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "vector") -> DataFrame:
    """Rows of another label that are nearly as close to an anchor as its positives.

    Vectors are of whole numbers and one length; closeness is the inner product,
    ties go to the smaller id. Rows for which ``asks`` holds are the anchors. An
    anchor's positives are the ``positives`` closest other rows of its label. For
    each, the ``negatives`` closest rows of other labels are returned whose product
    is between ``lowest_percent`` and ``highest_percent`` of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows whose id, label or vector is null
    or whose vector is empty take no part. Ids should be unique; rows repeated whole
    count once. Other columns are not read.
    """
    spark = rows.sparkSession
    state_root(spark)
    rows = rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
                       & finite(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<long>").alias("vector"),
        F.coalesce(asks, F.lit(False)).alias("asks"))
    sample = distinct(rows.drop("asks").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow())
    if not sample.num_rows:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, "
                                         "negative_id long, positive_score long, negative_score long")
    tree = _split_points(matrix(sample["vector"]), WAYS)
    placed = _in_leaves(rows, tree).checkpoint()
    tree = _with_ranges(tree, placed)
    leaves, anchors = placed.select("id", "label", "vector", "leaf"), placed.filter("asks")

    near = search_in_blocks(leaves, _visits(_with_bounds(anchors, sample, positives), tree), "leaf",
                            _best_positives(positives), FOUND)
    best = _first(near, ["anchor_id"], positives).select(
        F.col("anchor_id").alias("id"), (F.col("rank") - 1).alias("place"),
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()

    # Whole numbers between the two shares of a product; a negative product has none.
    def share(percent: int, up: int) -> Column:
        return F.expr(f"positive_score div 100 * {percent} "
                      f"+ (positive_score % 100 * {percent} + {up}) div 100")

    low = F.when(F.col("positive_score") < 0, 1).otherwise(share(lowest_percent, 99))
    high = F.when(F.col("positive_score") < 0, 0).otherwise(share(highest_percent, 0))
    by_anchor = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "place", low.cast("long").alias("low"), high.cast("long").alias("high")))).alias("ranges"))

    def padded(name: str, empty: int) -> Column:
        return F.slice(F.concat(F.col(f"ranges.{name}"), F.array_repeat(
            F.lit(empty).cast("long"), positives)), 1, positives)

    windows = by_anchor.select("id", padded("low", 1).alias("lows"), padded("high", 0).alias("highs"))
    hard = search_in_blocks(leaves, _visits(anchors.join(windows, "id"), tree), "leaf",
                            _best_negatives(negatives), FOUND)
    return (_first(hard, ["anchor_id", "place"], negatives).withColumnRenamed("anchor_id", "id")
            .join(best, ["id", "place"])
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank",
                    F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
