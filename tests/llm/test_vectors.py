"""Embedding operators against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logrank.llm import hard_negatives, vectors
from logrank.llm.eigen import leading_eigenpairs
from logrank.llm.nearest import nearest_neighbours
from logrank.llm.whitening import covariance, fit_whitening, whiten
from logrank.session import state_root

NAN, INF = float("nan"), float("inf")
# Vectors that take no part, whatever the operator.
UNUSABLE = [None, [], [1.0, None, 2.0, 0.0], [NAN, 0.0, 0.0, 1.0], [0.0, -INF, 0.0, 1.0]]


def made_up_vectors(count: int, size: int = 4, seed: int = 3) -> np.ndarray:
    """Small whole numbers, so that equal scores occur; the last rows repeat earlier ones."""
    found = np.random.default_rng(seed).integers(-6, 7, (count, size)).astype(float)
    found[~found.any(axis=1), 0] = 1
    found[count - count // 5:] = found[:count // 5]
    return found


def frame(spark, rows):
    """Embeddings with extra columns whose names the operators use themselves."""
    rows = [(k, label, vector, 1, "x", 2, 3) for k, label, vector in rows]
    return spark.createDataFrame(
        rows, "vec_id long, label int, embedding array<double>, id int, cell string, leaf int, "
              "block int")


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_search_in_blocks_meets_every_pair_of_a_key_once(spark, block_rows):
    def pairs(rows, queries):
        left, right = np.meshgrid(rows["id"].to_numpy(), queries["id"].to_numpy())
        return pa.table({"a": left.ravel(), "b": right.ravel()})

    state_root(spark)
    rows = spark.range(50).withColumn("key", F.col("id") % 3)
    found = vectors.search_in_blocks(rows, rows.filter("id % 2 = 0"), "key", pairs, "a long, b long",
                                     block_rows, 4)
    assert sorted(map(tuple, found.collect())) == sorted(
        (a, b) for a in range(50) for b in range(0, 50, 2) if a % 3 == b % 3)


def test_nearest_neighbours(spark):
    embeddings = made_up_vectors(60)
    rows = [(k, 0, v.tolist()) for k, v in enumerate(embeddings)]
    rows += [(100 + k, 0, v) for k, v in enumerate([*UNUSABLE, [0.0] * 4])] + rows[:3]
    table = frame(spark, rows)
    found = nearest_neighbours(table, table.filter("vec_id % 10 = 0"), probes=8).collect()
    unit = embeddings / np.linalg.norm(embeddings, axis=1)[:, None]
    for query in range(0, 60, 10):
        scores = unit @ unit[query]
        order = [k for k in np.lexsort((np.arange(60), -scores.round(12))) if k != query][:5]
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in got] == [1, 2, 3, 4, 5]
        # Eight probes are all cells there are for four dimensions, so nothing is missed.
        assert [r[1] for r in got] == order
        assert np.allclose([r[2] for r in got], scores[order])
    assert len(found) == 30


def test_small_tables_give_all_neighbours(spark):
    table = frame(spark, [(k, 0, v) for k, v in enumerate([[1.0, 0.0], [-1.0, 0.1], [0.0, 1.0]])])
    found = nearest_neighbours(table, table, probes=1)
    assert sorted((r.query_id, r.vec_id) for r in found.collect()) == [
        (a, b) for a in range(3) for b in range(3) if a != b]
    assert nearest_neighbours(table.limit(0), table).count() == 0
    assert nearest_neighbours(table, table.limit(0)).count() == 0


def plain_negatives(rows, anchors):
    """What mining returns, from its definition."""
    found = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        ranked = sorted((-int(np.dot(vector, v)), k, other) for k, other, v in rows if k != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            found += [(anchor, positive, k + 1, r[1], -score, -r[0]) for k, r in enumerate(hard[:3])]
    return sorted(found)


@pytest.mark.parametrize("scale", [1, 1 << 26])
def test_hard_negatives(spark, scale):
    """Also with products too large for doubles."""
    embeddings = made_up_vectors(80, seed=5).astype(int) * scale
    rows = [(k, k * k % 7 % 3, v.tolist()) for k, v in enumerate(embeddings)]
    unusable = [(200, None, [1, 2, 3, 4]), (210, 1, None), (220, 1, [])]
    table = frame(spark, [(k, label, v and [float(x) for x in v]) for k, label, v in
                          rows + unusable + rows[:4]])
    table = table.withColumn("vector", F.col("embedding").cast("array<long>"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, range(0, 80, 10))
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_leaves_left_out_hold_nothing():
    draw = np.random.default_rng(1)
    centres = draw.integers(-200, 200, (12, 6))
    rows = (centres[draw.integers(0, 12, 900)] + draw.integers(-4, 5, (900, 6))).astype(float)
    tree = hard_negatives._split_points(rows[:300], 8)
    leaves, distances = tree.place(rows)
    lengths = (rows ** 2).sum(axis=1)
    held = [leaves == k for k in range(64)]
    tree.near = np.array([distances[h].min(axis=0, initial=np.inf) for h in held])
    tree.far = np.array([distances[h].max(axis=0, initial=-np.inf) for h in held])
    tree.shortest = np.array([lengths[h].min() if h.any() else 0 for h in held])
    tree.longest = np.array([lengths[h].max(initial=0) for h in held])
    products = rows[:50] @ rows.T
    high = np.sort(products, axis=1)[:, -5]
    low = high * 0.9
    kept = tree.may_hold(rows[:50], low, high)
    inside = (products >= low[:, None]) & (products <= high[:, None])
    assert all(kept[query, leaves[row]] for query, row in zip(*inside.nonzero()))
    assert kept[:, np.unique(leaves)].mean() < 0.7


def test_eigenpairs():
    draw = np.random.default_rng(2)
    turned = np.linalg.qr(draw.standard_normal((20, 20)))[0]
    for values in (np.arange(20.0), np.repeat([5.0, 5.0 - 1e-9, 1.0, 0.0], 5), np.zeros(20)):
        matrix = turned * values @ turned.T
        matrix = (matrix + matrix.T) / 2
        found, components = leading_eigenpairs(matrix, 12)
        assert np.allclose(found, np.sort(values)[::-1][:12], atol=1e-12)
        assert np.allclose(components.T @ components, np.eye(12), atol=1e-10)
        assert np.allclose(matrix @ components, components * found, atol=1e-10)
    assert leading_eigenpairs(np.array([[3.0]]), 5)[0].tolist() == [3.0]


def test_whitening(spark):
    embeddings = made_up_vectors(70, 6) + 1e6
    table = frame(spark, [(k, 0, v.tolist()) for k, v in enumerate(embeddings)]
                  + [(100 + k, 0, v) for k, v in enumerate(UNUSABLE)])
    table = table.filter(vectors.finite(F.col("embedding")))
    model = fit_whitening(table, "embedding", 4)
    white = whiten(table, "embedding", model)
    assert white.columns == [*table.columns, "whitened"]
    centred = embeddings - embeddings.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 70)
    expected = (centred @ components)[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in white.orderBy("vec_id").collect()])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(covariance(white, "whitened").matrix, np.eye(4), atol=1e-10)
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())


def test_whitening_without_variance(spark):
    same = frame(spark, [(k, 0, [1.0, 2.0]) for k in range(3)])
    assert whiten(same, "embedding", fit_whitening(same, "embedding")).first().whitened == []
    none = same.limit(0)
    assert whiten(none, "embedding", fit_whitening(none, "embedding")).count() == 0
