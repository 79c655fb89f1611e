"""Approximate nearest neighbours with a permutation index.

Each vector is described by its nearest pivots in order of distance. An inverted file per pivot
lists the vectors that have it, with its place in their order. Vectors whose orders have a small
footrule distance to the query's are likely near it; the best of them are measured exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.vector_blocks import distances, sample_vectors, search_blocks, usable_vectors

PIVOTS = 256      # rows sampled as pivots
PLACES = 128      # nearest pivots that describe a vector
MEASURED = 0.1    # share of the vectors that is measured exactly


def _nearest(ids: np.ndarray, queries: np.ndarray, other_ids: np.ndarray, others: np.ndarray,
             pivots: np.ndarray, k: int, measured: float = MEASURED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's `k` nearest vectors among the best-ranked of `others`."""
    if pivots.shape[1:] != queries.shape[1:]:
        pivots = others[:PIVOTS]  # vectors of a length that the sample lacks
    places = min(PLACES, len(pivots))
    order = lambda x: np.argsort(distances(x, pivots), axis=1, kind="stable")[:, :places]
    # Postings, by pivot and then place.
    held = order(others)
    pivot, place = held.ravel(), np.tile(np.arange(places), len(others))
    posted = np.lexsort([place, pivot])
    member, place = posted // places, place[posted]
    starts = np.searchsorted(pivot[posted], np.arange(len(pivots) + 1))
    take = min(len(others), max(4 * k, int(np.ceil(measured * len(others)))) + 1)
    rows, found, scores = [], [], []
    for q, asked in enumerate(order(queries)):
        # With missing pivots placed last, the footrule distance is a constant less twice this.
        gain = np.zeros(len(others), np.int64)
        for at, p in enumerate(asked):
            part = slice(starts[p], starts[p + 1])
            gain[member[part]] += places - np.maximum(place[part], at)
        ranked = np.lexsort([other_ids, -gain])[:take]  # equal vectors tie, and the smaller ids count
        ranked = ranked[other_ids[ranked] != ids[q]]
        far = np.sqrt(((others[ranked] - queries[q]) ** 2).sum(axis=1))
        best = np.lexsort([other_ids[ranked], far])[:k]
        rows += [q] * len(best)
        found += ranked[best].tolist()
        scores += far[best].tolist()
    return np.array(rows, np.int64), np.array(found, np.int64), np.array(scores)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int, measured: float = MEASURED) -> DataFrame:
    """About the `k` nearest rows of each query row: `query_id`, `rank`, `vec_id`, `score`.

    `vectors` has `id` and `vector` (array of doubles), one row per id, and `queries` marks the
    rows that ask; a row is no answer to itself. The score is the exact Euclidean distance; ties
    go to the smaller id. Only the choice of pivots rests on a sample: every vector is indexed.
    With fewer than `k` other vectors, all are returned. `measured` is the share of the vectors, the
    likeliest by their orders, whose distance is taken; with 1 the result is exact.
    """
    _, pivots = sample_vectors(vectors, PIVOTS)
    search = partial(_nearest, pivots=pivots, k=k, measured=measured)
    return search_blocks(vectors, queries, search, k, highest=False)


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each hundredth embedding, its ten nearest found."""
    vectors = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    vectors = vectors.filter(F.exists("vector", lambda x: x != 0))
    return nearest_neighbours(vectors, F.col("id") % 100 == 0, k=10)
