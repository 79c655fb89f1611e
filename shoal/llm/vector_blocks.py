"""Comparing a set of query vectors with all vectors of a table, block by block.

Queries and candidates are dealt into blocks of bounded size, and every pair of blocks forms a
cell. A task holds one cell at a time and returns the few best rows of each query, so neither side
is ever broadcast, and pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.session import ship_code

BLOCK_ROWS = 2048

# (query ids, query vectors, ids, vectors) -> (query rows, rows, scores)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
                  tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(df: DataFrame, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """`id` and `vector` of the rows with an id and only finite components, as doubles.

    An id names one vector: of repeated ids, the smallest vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (df.select(F.col(vector_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
            .groupBy("id").agg(F.min("vector").alias("vector")))


def consecutive(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.nonzero(keys[1:] != keys[:-1])[0] + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and held[-1].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _search_cells(batches: Iterator[pa.RecordBatch], search: Search) -> Iterator[pa.RecordBatch]:
    for cell in consecutive(batches, "cell"):
        ids = cell.column("id").to_numpy()
        vectors = cell.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        asked = cell.column("asked").to_numpy()
        if asked.all() or not asked.any():
            continue
        queries, others = np.nonzero(asked)[0], np.nonzero(~asked)[0]
        rows, found, scores = search(ids[queries], vectors[queries], ids[others], vectors[others])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[queries][rows]), pa.array(ids[others][found]),
             pa.array(scores, pa.float64())], ["query_id", "vec_id", "score"])


def search_blocks(vectors: DataFrame, queries: Column, search: Search, k: int,
                  highest: bool) -> DataFrame:
    """The `k` best rows of each query: `query_id`, `rank` from 1, `vec_id` and `score`.

    `vectors` comes from usable_vectors, and `queries` marks its rows that ask. `search` gets one
    cell and returns each query's best rows there. Vectors meet only others of their length.
    Ties go to the smaller id.
    """
    ship_code(vectors.sparkSession)
    rows, asking = vectors.agg(F.count("*"), F.count_if(queries)).first()
    blocks, query_blocks = (max(1, -(-n // BLOCK_ROWS)) for n in (rows, asking))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = (vectors.withColumns({"asked": F.lit(False), "block": own(blocks)})
             .withColumn("query_block", every(query_blocks))
             .unionByName(vectors.filter(queries)
                          .withColumns({"asked": F.lit(True), "query_block": own(query_blocks)})
                          .withColumn("block", every(blocks))))
    cells = sides.select(F.xxhash64("block", "query_block", F.size("vector")).alias("cell"),
                         "asked", "id", "vector")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        partial(_search_cells, search=search), "query_id long, vec_id long, score double")
    best = F.col("score").desc() if highest else F.col("score").asc()
    ranked = found.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy(best, "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def sample_vectors(vectors: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of `count` rows with the smallest hashes of their id, of one length."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(count).collect()
    rows = [r for r in rows if len(r.vector) == len(rows[0].vector)]
    return np.array([r.id for r in rows], np.int64), np.array([r.vector for r in rows], np.float64)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of `a` to all rows of `b`."""
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))
