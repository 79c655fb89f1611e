"""Components against a full eigendecomposition, and whitened rows against plain numpy."""

import numpy as np
import pytest

from shoal.llm.whitening import (count_above, fit_whitening, top_components, tridiagonal, whiten,
                                 whitened_embeddings)

RNG = np.random.default_rng(3)
MATRICES = {
    "noise": np.cov(RNG.normal(size=(64, 2000))),
    "equal": np.eye(20),
    "clusters": np.diag(np.repeat([5.0, 3.0, 1.0], 12)),
    "low rank": (lambda a: a @ a.T)(RNG.normal(size=(40, 5))),
    "steep": np.diag(2.0 ** -np.arange(50)),
    "single": np.array([[3.0]]),
    "zero": np.zeros((4, 4)),
}


@pytest.mark.parametrize("matrix", MATRICES.values(), ids=MATRICES)
def test_components_equal_a_full_decomposition(matrix):
    values, axes = top_components(matrix, 32)
    full = np.linalg.eigvalsh(matrix)[::-1]
    scale = 1 + full[0]
    assert np.abs(values - full[:32]).max() < 1e-12 * scale and len(axes) == len(values)
    assert np.abs(axes @ matrix - values[:, None] * axes).max() < 1e-12 * scale
    assert np.abs(axes @ axes.T - np.eye(len(axes))).max() < 1e-12
    if len(matrix) > 1:
        for shift in RNG.uniform(-1, scale, 20):
            assert count_above(*tridiagonal(matrix), shift) == (full > shift).sum()


def test_embeddings_are_white(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    x = np.floor(np.array([r.embedding for r in rows], np.float32).astype(float) * 64) + 1_000_000
    n, sums = len(x), x.astype(np.int64).sum(axis=0)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = (centred @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :32]
    apart = {r.vec_id: int(((n * v.astype(np.int64) - sums) ** 2).sum()) for r, v in zip(rows, x)}
    got = {(r.vec_id, r.component): r for r in whitened_embeddings(spark, sf001).collect()}
    assert len(got) == 32 * n
    found = np.array([[got[r.vec_id, c].whitened for c in range(1, 33)] for r in rows])
    signs = np.sign((found * white).sum(axis=0))
    assert np.abs(found * signs - white).max() < 1e-9
    assert np.abs(found.T @ found / n - np.eye(32)).max() < 1e-9
    for (vec_id, c), r in got.items():
        assert r.n == n and r.deviation == apart[vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-c] / values.sum())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    plain = [[float(k), float(k * k % 7), 5.0] for k in range(20)]
    odd = [None, [], [1.0, nan, 2.0], [inf, 0.0, 0.0], [None, 1.0, 2.0], [1.0, 2.0]]
    rows = [(k, v, "x") for k, v in enumerate(plain + plain[:3] + odd)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>, whitened string").repartition(5)
    model = fit_whitening(vectors, 32)
    assert model.count == 23 and len(model.values) == 2 and model.error < 1e-12  # one dimension is constant
    got = {r.id: r.whitened for r in whiten(vectors, model).collect()}
    assert len(got) == len(rows) and all((got[k] is None) == (k >= 23) for k in got)
    found = np.array([got[k] for k in range(23)])
    assert np.abs(found.T @ found / 23 - np.eye(2)).max() < 1e-12 and got[0] == got[20]
    assert fit_whitening(vectors.limit(0), 32) is None and whiten(vectors.limit(0), model).count() == 0
    alone = fit_whitening(vectors.filter("id = 1"), 32)
    assert len(alone.values) == 0 and whiten(vectors.filter("id = 1"), alone).first().whitened == []


def test_no_embeddings(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path))
    assert got.count() == 0 and got.columns[:3] == ["vec_id", "component", "n"]
