"""Text quality scores from gradient-boosted trees over document statistics.

The trees split on histograms of the statistics, so learning takes one pass over small arrays per
tree level. They are kept as flat arrays of complete binary trees, and a batch of texts walks all
of them level by level in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.llm.splits import held_out
from shoal.session import ship_code
from shoal.steps import Steps

# Byte classes whose share of the text is a statistic.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "blank": b" \t", "line": b"\n\r",
    "stop": b".,", "clause": b";:?", "shout": b"!", "quote": b"'\"()-", "markup": b"<>{}[]|\\/=_~^`",
    "symbol": b"#$%&*+@", "accent": bytes(range(128, 256)),
}
STATISTICS = [*CLASSES, "length", "word length", "distinct words", "repeated words"]

_FOLD = np.zeros((256, len(CLASSES)))
for _column, _bytes in enumerate(CLASSES.values()):
    _FOLD[list(_bytes), _column] = 1


def statistics(text: str | None) -> np.ndarray:
    """Scale-free statistics of the whole text, in the order of STATISTICS; zeros if empty."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    if not raw:
        return np.zeros(len(STATISTICS))
    words = raw.split()
    count = max(1, len(words))
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _FOLD / len(raw)
    return np.append(shares, [
        np.log(len(raw)), sum(map(len, words)) / count,
        # The number of distinct words grows with a power of the length in any prose.
        len(set(words)) / count ** 0.75, sum(map(eq, words, words[1:])) / count])


@dataclass
class BoostedTrees:
    """Trees of one depth; node k has the children 2k + 1 and 2k + 2, leaves follow in order."""

    features: np.ndarray     # (trees, inner nodes)
    thresholds: np.ndarray   # (trees, inner nodes): above goes right
    leaves: np.ndarray       # (trees, leaves): added log odds
    start: float             # log odds before any tree

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        odds = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            odds += leaves[node - inner]
        return 1 / (1 + np.exp(-odds))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        bins: int = 64, ridge: float = 1.0) -> BoostedTrees:
    """Fit trees to labels `y` (0 or 1) by the logistic loss, with second-order leaf values."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    columns = np.arange(x.shape[1])
    inner = 2 ** depth - 1
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    odds = np.full(len(y), model.start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * len(columns) + columns) * bins + binned
            shape = (width, len(columns), bins)
            sums = [np.bincount(cell.ravel(), np.repeat(v, len(columns)), np.prod(shape))
                    .reshape(shape) for v in (slope, curve)]
            left = [s.cumsum(axis=2) for s in sums]
            right = [s[:, :, -1:] - s for s in left]
            gain = sum(g ** 2 / (h + ridge) for g, h in (left, right))
            gain[(left[1] < 1e-3) | (right[1] < 1e-3)] = -1
            best = gain.reshape(width, -1).argmax(axis=1)
            feature, split = best // bins, best % bins
            for k in range(width):
                if gain[k, feature[k], split[k]] > 0 and split[k] < len(edges[feature[k]]):
                    model.features[t, first + k] = feature[k]
                    model.thresholds[t, first + k] = edges[feature[k]][split[k]]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.features[t, node]]
                                   > model.thresholds[t, node])
        leaf = node - inner
        model.leaves[t] = rate * (np.bincount(leaf, slope, inner + 1)
                                  / (np.bincount(leaf, curve, inner + 1) + ridge))
        odds += model.leaves[t, leaf]
    return model


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [statistics(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), pa.array(found, pa.list_(pa.float64()))], ["label", "x"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> BoostedTrees:
    """Learn from the texts of `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label` 0 or 1).

    About `max_rows` labels of these documents are used, chosen by a hash of their id; all of them
    if there are fewer. Labels that are null or have no document teach nothing. If no label is left,
    every text scores 0.5.
    """
    ship_code(docs.sparkSession)
    labels = labels.select("doc_id", F.col("label").cast("int")).dropna()
    labels = Steps(docs.sparkSession).save(labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    share = min(1.0, max_rows / max(1, labels.count()))
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    # The sample has about max_rows narrow rows whatever the input, so it can be broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(labels.filter(draw < share)), "doc_id")
    rows = sample.select("label", "text").mapInArrow(_describe, "label int, x array<double>").toPandas()
    if not len(rows):
        return BoostedTrees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    order = np.lexsort([*np.stack(rows.x).T, rows.label])  # the order of arrival must not matter
    return fit(np.stack(rows.x)[order], rows.label.to_numpy(np.float64)[order])


def _score(batches: Iterator[pa.RecordBatch], model: BoostedTrees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([statistics(text.as_py()) for text in batch.column("text")])
        scores = model.scores(found.reshape(-1, len(STATISTICS)))
        yield batch.append_column("score", pa.array(scores))


def score_quality(df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the probability of good quality, to every row with a `text`.

    Texts are read whole. Null and empty texts have the same statistics, all zero, and get the
    score that the trees give those. A column `score` of `df` is replaced.
    """
    ship_code(df.sparkSession)
    df = df.drop("score")
    return df.mapInArrow(partial(_score, model=model), StructType(list(df.schema)).add("score", "double"))


def document_quality(spark: SparkSession, base_dir: str, accept: float = 0.7) -> DataFrame:
    """The quality score of every document, with trees learnt outside the held-out ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = train(docs, labels.filter(~held_out()).withColumnRenamed("quality", "label"))
    scored = score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.drop("text").withColumn("predicted", (F.col("score") >= accept).cast("int"))
