"""Exact search for the vectors with the highest inner product, by pivot elimination.

The distances of every vector to a set of pivots are tabulated. For a query q and a vector x, the
largest difference of their distances to a pivot is a lower bound of their own distance d, and
q.x = (|q|^2 + |x|^2 - d^2) / 2 turns it into an upper bound of their score. Candidates are scored
in the order of this bound, until the next bound is below the k-th best score found.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.vector_blocks import distances, sample_vectors, search_blocks, usable_vectors

PIVOTS = 32
STEP = 128  # candidates scored at once


def _top_products(ids: np.ndarray, queries: np.ndarray, other_ids: np.ndarray, others: np.ndarray,
                  pivot_ids: np.ndarray, pivots: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's `k` highest products among `others`, except those that cannot be in the
    overall top k, because enough pivots score higher."""
    norms = (queries ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1)
    apart = np.zeros(norms.shape)
    floor = np.full(len(ids), -np.inf)
    if pivots.shape[1:] == queries.shape[1:]:
        table, asked = distances(others, pivots), distances(queries, pivots)
        for p in range(len(pivots)):
            np.maximum(apart, np.abs(asked[:, p, None] - table[:, p]), out=apart)
        # The pivots are candidates too, so their k-th best score is reached by k rows.
        known = np.where(ids[:, None] == pivot_ids, -np.inf, queries @ pivots.T)
        if len(pivots) >= k:
            floor = np.sort(known, axis=1)[:, -k]
    # Rounding may lift a lower bound; the allowance keeps every bound on the safe side.
    bounds = (norms - apart ** 2) / 2 + 1e-9 * norms
    rows, found, scores = [], [], []
    for q, bound in enumerate(bounds):
        open_ = np.nonzero((bound >= floor[q]) & (other_ids != ids[q]))[0]
        open_ = open_[np.argsort(-bound[open_])]
        best, score, least = np.empty(0, np.int64), np.empty(0), floor[q]
        for start in range(0, len(open_), STEP):
            part = open_[start:start + STEP]
            if bound[part[0]] < least:
                break
            best = np.append(best, part)
            score = np.append(score, others[part] @ queries[q])
            order = np.lexsort([other_ids[best], -score])[:k]
            best, score = best[order], score[order]
            if len(best) == k:
                least = max(least, score[-1])
        rows += [q] * len(best)
        found += best.tolist()
        scores += score.tolist()
    return np.array(rows, np.int64), np.array(found, np.int64), np.array(scores)


def highest_products(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The exact `k` rows with the highest inner product for each query row.

    `vectors` has `id` and `vector` (array of doubles), one row per id, and `queries` marks the
    rows that ask; a row is no answer to itself. Ties go to the smaller id. Returns `query_id`,
    `rank`, `vec_id` and `score`. With fewer than `k` other vectors, all are returned. Whole
    numbers are scored exactly while products stay under 2^53.
    """
    pivot_ids, pivots = sample_vectors(vectors, PIVOTS)
    search = partial(_top_products, pivot_ids=pivot_ids, pivots=pivots, k=k)
    return search_blocks(vectors, queries, search, k, highest=True)


def top_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each fiftieth embedding, the five with the highest product in steps of 1/256."""
    vectors = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    steps = F.transform("vector", lambda x: F.floor(x * 256).cast("double"))
    found = highest_products(vectors.withColumn("vector", steps), F.col("id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("long"))
