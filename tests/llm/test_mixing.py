"""Raking against a plain loop, and the make-up of the drawn sample."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoal.llm.mixing import mixed_documents, rake, sample_to_weights

TARGETS = {"source": {"a": 5.0, "b": 3.0, None: 2.0}, "lang": {"x": 1.0, "y": 1.0}}


def tables(spark):
    return {d: spark.createDataFrame(list(t.items()), "value string, share double")
            for d, t in TARGETS.items()}


def test_weights_equal_a_plain_loop_and_meet_both_marginals(spark):
    cells = {("a", "x"): 50, ("a", "y"): 9, ("b", "x"): 7, ("b", "y"): 80, (None, "x"): 4,
             (None, "y"): 4, ("other", "x"): 30, ("a", None): 10}
    got = {(r.source, r.lang): r.weight for r in rake(spark.createDataFrame(
        [(*k, v) for k, v in cells.items()], "source string, lang string, tokens long"),
        tables(spark), tolerance=1e-9, rounds=200).collect()}
    want = {k: float(v) for k, v in cells.items() if k[0] != "other" and k[1]}
    for _ in range(200):
        for at, d in enumerate(TARGETS):
            totals = defaultdict(float)
            for k, v in want.items():
                totals[k[at]] += v
            want = {k: v * TARGETS[d][k[at]] / sum(TARGETS[d].values()) / totals[k[at]]
                    for k, v in want.items()}
    assert got == pytest.approx(want, rel=1e-6)


@pytest.mark.parametrize("cells, met", [({("a", "x"): 5, ("b", "y"): 5, ("a", "y"): 3, (None, "x"): 1}, True),
                                        ({("a", "x"): 5, ("b", "y"): 5}, False)])   # a cannot have 5/8 and x 1/2
def test_targets_that_contradict_each_other_are_told(spark, cells, met):
    got = rake(spark.createDataFrame([(*k, v) for k, v in cells.items()], "source string, lang string, tokens long"),
               tables(spark), rounds=80)
    assert (got.agg(F.max("off")).first()[0] <= 1e-3) == met


def test_drawn_tokens_follow_the_targets(spark):
    rows = [(k, "word " * (5 + k % 40), ["a", "a", "a", "b", None, "other"][k % 6], "xxxy"[k % 4], "c")
            for k in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, chance string")
    drawn = sample_to_weights(docs, tables(spark)).cache()
    for d, wanted in TARGETS.items():
        totals = {r[0]: r[1] for r in drawn.groupBy(d).agg(F.sum("n_tokens")).collect()}
        shares = {k: v / sum(totals.values()) for k, v in totals.items()}
        assert shares == pytest.approx({k: v / sum(wanted.values()) for k, v in wanted.items()}, abs=0.02)
    assert drawn.select("doc_id").distinct().count() == drawn.count() > 10_000


def test_rare_cells_do_not_shrink_the_sample(spark):
    # Texts made up for the test; all sources but `a` and `b` are scarce.
    rows = [(k, "word " * 20, "ab"[k % 3 == 0]) for k in range(20_000)]
    rows += [(-k, "one rare text " * 10, f"s{k}") for k in range(1, 1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    before = sample_to_weights(docs.filter("doc_id >= 0"), {"source": 0.8}).count()
    drawn = sample_to_weights(docs.filter("doc_id >= -1"), {"source": 0.8}).cache()
    assert drawn.count() == pytest.approx(before, rel=0.02)
    assert drawn.filter("source = 's1'").count() == 1 and drawn.filter("chance > 1").count() == 0
    drawn = sample_to_weights(docs, {"source": 0.8}, kept=0.7).cache()
    assert drawn.agg(F.sum("n_tokens")).first()[0] == pytest.approx(
        0.7 * sample_to_weights(docs, {"source": 1.0}).agg(F.sum("n_tokens")).first()[0], rel=0.03)
    assert drawn.filter("doc_id < 0").count() == 999


def test_odd_rows(spark):
    rows = [(1, None, "a", "x"), (2, "", "a", "x"), (3, "text", "a", "x"), (3, "text", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    assert [r.doc_id for r in sample_to_weights(docs, {"source": 0.5, "lang": 1.0}).collect()] == [3, 3]
    assert sample_to_weights(docs.limit(0), {"source": 0.5}).count() == 0
    assert sample_to_weights(docs.limit(2), {"source": 0.5}).count() == 0


def test_real_documents_run_without_python_on_the_executors(spark, sf001):
    df = mixed_documents(spark, sf001)
    assert 0 < df.count() < 1000
    assert "Python" not in df._jdf.queryExecution().toString()
