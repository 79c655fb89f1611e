"""Both vector searches against all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoal.llm import vector_blocks
from shoal.llm.exact_search import highest_products, top_embeddings
from shoal.llm.permutation_search import _nearest, near_embeddings, nearest_neighbours
from shoal.llm.vector_blocks import usable_vectors


def plain(rows, every, k, score, sign):
    """(query, rank, id, score) of the k best by sign * score, from all pairs."""
    out = []
    for q, x in rows:
        if q % every == 0:
            best = sorted((sign * score(x, y), i) for i, y in rows if i != q and len(x) == len(y))[:k]
            out += [(q, n, i, sign * s) for n, (s, i) in enumerate(best, 1)]
    return sorted(out)


def real_vectors(spark, base):
    rows = spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding").collect()
    return [(r.vec_id, r.embedding) for r in rows]


def steps(x, y):
    return sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(x, y))


@pytest.mark.parametrize("block_rows", [2048, 60])
def test_products_of_real_vectors_are_exact(spark, sf001, monkeypatch, block_rows):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", block_rows)
    want = plain(real_vectors(spark, sf001), 50, 5, steps, -1)
    assert sorted(map(tuple, top_embeddings(spark, sf001).collect())) == want


def test_recall_on_real_vectors(spark, data_root):
    rows = real_vectors(spark, f"{data_root}/sf0.1")
    got = near_embeddings(spark, f"{data_root}/sf0.1").collect()
    vectors = dict(rows)
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    hits = asked = 0
    for q in ids[ids % 100 == 0]:
        far = np.sqrt(((x - np.array(vectors[q])) ** 2).sum(axis=1))
        far[ids == q] = np.inf
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in mine] == sorted((r.score, r.vec_id) for r in mine)
        assert all(r.score == pytest.approx(far[ids == r.vec_id][0], rel=1e-12) for r in mine)
        hits += len({r.vec_id for r in mine} & set(ids[np.argsort(far)[:10]].tolist()))
        asked += 10
    assert hits / asked >= 0.9


def test_all_vectors_measured_is_exact(spark, sf001):
    rows = [(i, v) for i, v in real_vectors(spark, sf001) if any(v)]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = nearest_neighbours(vectors, F.col("id") % 100 == 0, 10, measured=1.0)
    assert [tuple(r)[:3] for r in sorted(got.collect())] == [r[:3] for r in plain(rows, 100, 10, math.dist, 1)]


def test_recall_among_many_equal_vectors():
    rng = np.random.default_rng(1)
    x, ids = rng.normal(size=(2048, 64)), rng.permutation(2048)
    same = np.arange(2048) % 3 == 0
    x[same] = x[0]
    asked = np.nonzero(same)[0][:50]
    rows, found, _ = _nearest(ids[asked], x[asked], ids, x, x[rng.permutation(2048)[:256]], 10)
    for row, q in enumerate(asked):
        assert ids[found[rows == row]].tolist() == sorted(set(ids[same]) - {ids[q]})[:10]


def test_ties_odd_vectors_and_few_rows(spark):
    # Vectors made up for the test: many equal ones, two lengths, and unusable ones.
    rng = random.Random(1)
    good = [(k, [float(rng.randrange(-2, 3)) for _ in range(3)]) for k in range(1, 90)]
    good += [(k, [1.0, 1.0]) for k in range(200, 204)]
    odd = [(300, None), (301, [1.0, None, 2.0]), (302, [float("nan")] * 3), (303, []),
           (304, [float("inf"), 0.0, 0.0]), (None, [1.0, 1.0, 1.0]), good[3], good[3]]
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>")
    vectors = usable_vectors(df.withColumn("score", F.lit(1)))
    product = lambda x, y: sum(a * b for a, b in zip(x, y))
    got = highest_products(vectors, F.col("id") % 10 == 0, 5)
    assert sorted(map(tuple, got.collect())) == plain(good, 10, 5, product, -1)
    got = nearest_neighbours(vectors.filter("id < 30"), F.col("id") % 10 == 0, 10)
    want = plain([r for r in good if r[0] < 30], 10, 10, math.dist, 1)
    assert [tuple(r)[:3] for r in sorted(got.collect())] == [r[:3] for r in want]
    for search in (highest_products, nearest_neighbours):
        assert search(vectors.filter("id = 10"), F.lit(True), 5).count() == 0
        assert search(vectors.limit(0), F.lit(True), 5).count() == 0
