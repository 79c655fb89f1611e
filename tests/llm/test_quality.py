"""Boosted trees against a plain walk, and accuracy on held-out documents."""

import numpy as np
import pytest

from shoal.llm.quality import STATISTICS, document_quality, fit, score_quality, statistics, train


def test_trees_learn_an_interaction_and_walk_as_stored():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 5))
    y = ((x[:, 1] > 0.3) ^ (x[:, 3] < 0)).astype(float)
    model = fit(x[:2000], y[:2000])
    scores = model.scores(x[2000:])
    assert ((scores >= 0.5) == y[2000:]).mean() > 0.97
    for row, score in zip(x[2000:2050], scores):
        odds = model.start
        for features, thresholds, leaves in zip(model.features, model.thresholds, model.leaves):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            odds += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-odds)))


def test_one_label_and_constant_columns():
    model = fit(np.ones((10, 3)), np.ones(10))
    assert (model.scores(np.ones((2, 3))) > 0.9).all() and len(model.scores(np.ones((0, 3)))) == 0


def test_statistics():
    found = dict(zip(STATISTICS, statistics("Go go go é!\n")))
    assert found["upper"] == 1 / 13 and found["accent"] == 2 / 13 and found["repeated words"] == 1 / 4
    assert not statistics(None).any() and not statistics("").any()


def test_held_out_labels_are_predicted(spark, sf001):
    labels = dict(spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality").collect())
    got = document_quality(spark, sf001).collect()
    assert len(got) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held = [r for r in got if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95


def test_odd_rows(spark):
    # Texts made up for the test.
    good, bad = "some words in a row, then more of them.", "$$$ ### $$$ %%% !!!"
    rows = [(k, good if k % 2 else bad) for k in range(40)] + [(None, good), (41, None), (7, good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(None, 1), (50, 0), (3, None)],
                                   "doc_id long, label int")
    model = train(docs, labels)
    got = score_quality(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all((r.score > 0.5) == (r.text == good) for r in got if r.text)
    assert score_quality(docs.limit(0), model).count() == 0
    others = spark.range(1000, 101_000).selectExpr("id AS doc_id", "1 AS label")
    model = train(docs, labels.union(others), max_rows=100)
    assert all((r.score > 0.5) == (r.text == good) for r in score_quality(docs, model).collect() if r.text)
    assert {r.score for r in score_quality(docs, train(docs, labels.limit(0))).collect()} == {0.5}


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_documents_without_labels(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, 1), (1, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    got = document_quality(spark, str(tmp_path)).collect()
    assert [(r.score, r.predicted) for r in got] == [(0.5, 0)] * len(rows)


def test_splits_are_the_best_of_all():
    """One level of a tree against a search of every feature and threshold."""
    rng = np.random.default_rng(4)
    for _ in range(20):
        x = rng.integers(0, 12, (80, 3)).astype(float)
        y = (x[:, rng.integers(3)] + rng.normal(0, 3, 80) > 6).astype(float)
        model = fit(x, y, trees=1, depth=1)
        chance = (y.sum() + 1) / (len(y) + 2)
        slope, curve = y - chance, np.full(len(y), chance * (1 - chance))

        def gain(feature, threshold):
            sides = [x[:, feature] <= threshold, x[:, feature] > threshold]
            return sum(slope[side].sum() ** 2 / (curve[side].sum() + 1) for side in sides)
        best = max(gain(f, t) for f in range(3) for t in range(11))
        assert gain(model.features[0, 0], model.thresholds[0, 0]) == pytest.approx(best)
