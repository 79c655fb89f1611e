"""Counts against a plain reading, the binomial bound against exact sums, and planted strata."""

import random
from fractions import Fraction
from math import comb

import numpy as np
import pytest

from shoal.llm.quality_rules import (COUNTS, RULES, binomial_tail, choose_cutoffs,
                                     count_texts, judged_documents, part_texts, passes, proven_cutoffs,
                                     text_counts)


def plain_counts(text):
    words, word = [], ""
    for c in text + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    runs = [words[i:i + 3] for i in range(len(words) - 2)]
    repeated = {i + d for i, run in enumerate(runs) if runs.count(run) > 1 for d in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_equal_a_plain_reading():
    rng = random.Random(5)
    for size in range(60):
        text = "".join(rng.choice("ab \n\té# 🐟") for _ in range(size * 2))
        assert text_counts(text) == plain_counts(text), text
    assert text_counts(None) == text_counts("") == (0,) * len(COUNTS)
    assert text_counts("x y " * 50_000)[5] == 100_000


@pytest.mark.parametrize("n, p", [(1, 0.5), (10, 0.03), (200, 0.02), (300, 0.4)])
def test_binomial_tail_is_exact(n, p):
    chance, total = Fraction(p), Fraction(0)
    for k in range(n + 1):
        total += comb(n, k) * chance ** k * (1 - chance) ** (n - k)
        assert binomial_tail(k, n, p) == pytest.approx(float(total), rel=1e-9)


def test_proven_cutoffs_keep_their_promise():
    # Good texts lie evenly in steps 0 to 9, so the true share above a cutoff is known.
    rng = np.random.default_rng(1)
    broken = 0
    for _ in range(300):
        proven = proven_cutoffs(np.bincount(rng.integers(0, 10, 400), minlength=20), risk=0.25, error=0.05)
        assert proven and proven.stop == 19
        broken += (9 - proven.start) / 10 > 0.25
    assert broken <= 0.05 * 300
    assert not proven_cutoffs(np.array([20, 0, 0]), 0.03, 0.01)
    assert not proven_cutoffs(np.zeros(3), 0.03, 0.01)
    assert proven_cutoffs(np.array([2000, 0, 0]), 0.03, 0.01) == range(0, 2)


def test_cutoffs_part_texts():
    steps = np.array([[0, 0], [9, 0], [9, 5], [0, 5], [0, 7]])
    label, texts = np.array([1, 0, 0, 1, 0]), np.array([90, 40, 40, 10, 1])
    assert part_texts(steps, label, texts, [range(0, 20), range(0, 20)]) == [8, 6]
    assert part_texts(steps, label, texts, [range(0, 20), range(0, 0)]) == [8, None]
    assert part_texts(steps, np.ones(5), texts, [range(0, 20)] * 2) == [None, None]


def test_strata_have_their_own_cutoffs(spark):
    # Texts made up for the test: in `x`, good texts hold symbols too, and `y` has few labels.
    rows, labels = [], []
    for lang, texts, in_good, in_bad in (("x", 600, 12, 32), (None, 600, 0, 12), ("y", 30, 0, 32)):
        for k in range(texts):
            symbols = in_good if k % 4 else in_bad
            text = " ".join("#" if i < symbols else chr(97 + i % 26) for i in range(40))
            labels.append((len(rows), int(k % 4 > 0)))
            rows.append((len(rows), lang, text, "z"))
    docs = spark.createDataFrame(rows + rows[:5] + [(9999, "new", "# # #", "z"), (None, "x", None, None)],
                                 "doc_id long, lang string, text string, passed string")
    counted = count_texts(docs)
    known = spark.createDataFrame(labels + [(3, None), (None, 1)], "doc_id long, label int")
    cutoffs = {r.lang: r.asDict() for r in choose_cutoffs(counted, known, ["lang"]).collect()}
    assert set(cutoffs) == {"x", None, "y"} and cutoffs["y"]["symbols"] is None
    assert (cutoffs["x"]["symbols"], cutoffs[None]["symbols"]) == (79, 29)
    got = passes(counted, choose_cutoffs(counted, known, ["lang"]), ["lang"]).collect()
    assert len(got) == docs.count()
    good = dict(labels)
    assert all(r.passed == (r.lang == "y" or bool(good.get(r.doc_id, 1))) for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, label int")
    counted = count_texts(docs)
    cutoffs = choose_cutoffs(counted, labels, ["lang"])
    assert cutoffs.columns == ["lang", *RULES] and cutoffs.count() == 0
    assert passes(counted, cutoffs, ["lang"]).count() == 0


def test_good_documents_stay(spark, data_root):
    base = f"{data_root}/sf0.1"
    labels = dict(spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "quality").collect())
    got = [r for r in judged_documents(spark, base).collect() if not r.base_failed and r.doc_id in labels]
    for label, least in ((1, 0.99), (0, 0.95)):
        own = [r.kept == bool(label) for r in got if labels[r.doc_id] == label]
        assert sum(own) >= least * len(own)
