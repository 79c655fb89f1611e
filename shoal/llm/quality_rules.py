"""Quality rules whose cutoffs come with a proven limit on the good texts they reject.

A rule is the share of a text that symbols, repeated lines or repeated words take up. Its cutoff is
chosen per stratum (such as a language) from labelled texts. An exact binomial test shows for a
cutoff that the true share of good texts above it is under the allowed risk. Per rule, cutoffs are
tested from the most lenient one on until a test fails. As the chain stops there, it needs no
correction within itself. The chains of all rules and strata share the chance of error evenly
(Bonferroni), so all limits hold at once. A stratum with too few labels gets no cutoff and loses
nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.session import ship_code
from shoal.steps import Steps

RISK = 0.1         # share of a stratum's good texts that all rules together may reject
CONFIDENCE = 0.95  # with which the limits of all strata hold at once
STEPS = 100        # cutoffs are whole hundredths

BLANK = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
# Each rule is a share: its part and its whole among the counts.
RULES = {"symbols": ("n_symbols", "word_chars"), "lines": ("n_dup_lines", "n_lines"),
         "words": ("n_repeat_words", "n_words")}


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of the whole text; zeros if it is null or empty.

    Words are what ASCII white space separates. Lines count if they hold a word, and as repeated
    if an earlier line is equal. A word is repeated if it stands in a run of three words that the
    text holds twice or more.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        times, covered = Counter(runs), 0
        for at, run in enumerate(runs):
            if times[run] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    chars = len(text or "") - len(raw) + len(raw.translate(None, BLANK))
    return (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_counts(text.as_py()) for text in batch.column("text")]
        kept = batch.drop_columns(["text"])
        for name, column in zip(COUNTS, zip(*found) if found else [()] * len(COUNTS)):
            kept = kept.append_column(name, pa.array(column, pa.int64()))
        yield kept


def count_texts(df: DataFrame) -> DataFrame:
    """Replace `text` by its COUNTS in every row. Other columns of these names are dropped."""
    ship_code(df.sparkSession)
    df = df.drop(*COUNTS)
    schema = StructType([f for f in df.schema if f.name != "text"])
    for name in COUNTS:
        schema = schema.add(name, "long")
    return df.mapInArrow(_count, schema)


def binomial_tail(k: int, n: int, p: float) -> float:
    """The probability of at most `k` hits in `n` trials of chance `p`, 0 < p < 1.

    It is the regularised incomplete beta function of 1 - p at (n - k, k + 1), by its continued
    fraction, so the work does not grow with n.
    """
    if k >= n:
        return 1.0
    a, b, x = n - k, k + 1, 1 - p
    flip = x > (a + 1) / (a + b + 2)   # the fraction converges fast on one side only
    if flip:
        a, b, x = b, a, p
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                     + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    d = 1 / ((1 - (a + b) * x / (a + 1)) or tiny)
    c, value, m = 1.0, d, 0
    while m < 100_000:
        m += 1
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / ((1 + term * d) or tiny)
            c = (1 + term / c) or tiny
            value *= c * d
        if abs(c * d - 1) < 1e-15:
            break
    return 1 - front * value if flip else front * value


def proven_cutoffs(good: np.ndarray, risk: float, error: float) -> range:
    """The cutoffs that reject at most `risk` of the good texts, up to a chance of `error`.

    `good` counts good texts by the step of their share. A cutoff rejects all steps above it. The
    tests go from the most lenient cutoff on and end with the first that fails.
    """
    n, last = int(good.sum()), len(good) - 2
    lowest = last + 1
    while n and lowest and binomial_tail(int(good[lowest:].sum()), n, risk) <= error:
        lowest -= 1
    return range(lowest, last + 1)


def part_texts(steps: np.ndarray, label: np.ndarray, texts: np.ndarray, proven: list[range]) -> list[int | None]:
    """A cutoff for each rule, out of its `proven` ones, such that they part good from bad best.

    `steps` has a row for each kind of text and a column for each rule, `texts` their number. Each
    turn takes the rule and cutoff that reject most of the bad texts still left, less the share of
    good ones, the most lenient of equals. Rules that gain nothing get None.
    """
    weight = np.where(label == 1, -texts / max(1, texts[label == 1].sum()),
                      texts / max(1, texts[label == 0].sum()))
    chosen: list[int | None] = [None] * len(proven)
    left = np.ones(len(steps), bool)
    while True:
        best, gain = None, 1e-12
        for rule, cutoffs in enumerate(proven):
            if chosen[rule] is None and cutoffs:
                held = np.bincount(steps[left, rule], weight[left], cutoffs.stop + 1)
                above = np.cumsum(held[::-1])[::-1][cutoffs.start + 1:]
                at = len(above) - 1 - int(above[::-1].argmax())
                if above[at] > gain:
                    best, gain = (rule, cutoffs[at]), above[at]
        if best is None:
            return chosen
        chosen[best[0]] = best[1]
        left &= steps[:, best[0]] <= best[1]


def choose_cutoffs(counted: DataFrame, labels: DataFrame, strata: Sequence[str], risk: float = RISK,
                   confidence: float = CONFIDENCE) -> DataFrame:
    """One row per stratum with labels: its `strata` values and a cutoff for each rule.

    `counted` has `doc_id`, the `strata` and the COUNTS, `labels` has `doc_id` and `label` (1 is
    good, 0 bad, others teach nothing; of several labels of a text the worst counts). Repeated rows
    count once. A cutoff is in hundredths, or null where no limit can be proven. A task gets one stratum's counts of texts with equal steps, at most 101 x 101 x 101.
    """
    strata = list(strata)
    labels = labels.filter("label IN (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    known = counted.select("doc_id", *strata, *COUNTS).join(labels, "doc_id").distinct()
    steps = {rule: F.when(F.col(whole) > 0, F.ceil(F.col(part) * STEPS / F.col(whole))).otherwise(0).cast("int")
             for rule, (part, whole) in RULES.items()}
    seen = known.select(*strata, "label", F.struct(*[s.alias(r) for r, s in steps.items()]).alias("steps"))
    seen = Steps(counted.sparkSession).save(
        seen.groupBy(*strata, "label", "steps").agg(F.count("*").alias("texts")).select(*strata, "label", "texts", "steps.*"))
    groups = max(1, seen.select(*strata).distinct().count())
    schema = StructType([counted.schema[s] for s in strata])
    for rule in RULES:
        schema = schema.add(rule, "long")
    error = (1 - confidence) / groups / len(RULES)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        label, texts = rows.label.to_numpy(), rows.texts.to_numpy()
        steps, good = rows[list(RULES)].to_numpy(), label == 1
        proven = [proven_cutoffs(np.bincount(s[good], texts[good], STEPS + 1), risk / len(RULES), error)
                  for s in steps.T]
        found = rows[strata].iloc[:1].reset_index(drop=True)
        return found.assign(**{rule: pd.array([cutoff], "Int64") for rule, cutoff in
                               zip(RULES, part_texts(steps, label, texts, proven))})

    return seen.groupBy(*strata).applyInPandas(choose, schema)


def passes(counted: DataFrame, cutoffs: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Add `passed`: false where a share is above the cutoff of the row's stratum.

    Null is a stratum like any other value. Rows of strata without cutoffs pass.
    """
    limits = cutoffs.select(*[F.col(s).alias(f"_{s}") for s in strata], F.struct(*RULES).alias("_cutoffs"))
    same = [F.col(s).eqNullSafe(F.col(f"_{s}")) for s in strata]
    above = [F.col(part) * STEPS > F.col(f"_cutoffs.{rule}") * F.col(whole)
             for rule, (part, whole) in RULES.items()]
    failed = reduce(or_, [F.coalesce(a, F.lit(False)) for a in above])
    return counted.join(limits, same, "left").select(
        *[c for c in counted.columns if c != "passed"], (~failed).alias("passed"))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its counts, whether it fails the fixed rules (too short, or mostly
    repeated), and whether it is kept by these and by the proven cutoffs of its language.

    Cutoffs are learnt from labelled documents that pass the fixed rules, as only those are judged.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "lang", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").withColumnRenamed("quality", "label")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = Steps(spark).save(count_texts(docs).withColumn("base_failed", failed))
    cutoffs = choose_cutoffs(counted.filter("NOT base_failed"), labels, ["lang"])
    judged = passes(counted, cutoffs, ["lang"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.col("passed")).alias("kept"))
