"""Whitening of vectors on their strongest components, found by contour integration (FEAST).

The covariance is summed up by Spark; only this square table reaches the driver. Its eigenvalues
are cut into intervals at clear gaps. Around each interval runs a circle in the complex plane, and
the integral of (zI - V)^-1 along it projects a random block of vectors onto the eigenvectors
inside. The integral is a short sum of solves at quadrature points. Rayleigh-Ritz then extracts the
components, and the steps repeat until they are exact. The inertia of V - sI, that is the number of
eigenvalues above s, tells for each interval how many there must be, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from shoal.session import ship_code

GROUP = 16      # components sought in one interval, more only where they can't be told apart
NODES = 8       # quadrature points on half a circle; the other half mirrors them
EXACT = 1e-13   # largest error of an eigenpair, relative to the largest eigenvalue


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a symmetric tridiagonal matrix with the same eigenvalues, by
    Householder reflections."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if size := np.linalg.norm(v):
            v /= size
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shift: float) -> int:
    """How many eigenvalues are above `shift`: the positive pivots of the shifted matrix."""
    least = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) ** 2 + 1e-300
    pivot, above = diagonal[0] - shift, 0
    for d, e in zip([*diagonal[1:].tolist(), 0.0], [*off.tolist(), 0.0]):
        above += pivot > 0
        pivot = d - shift - e * e / (pivot if abs(pivot) > least else -least)
    return above


def _between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The eigenvectors of the `count` eigenvalues between `low` and `high`, as columns."""
    size, scale, middle = len(matrix), np.linalg.norm(matrix), (low + high) / 2
    unit = np.eye(size)
    rng = np.random.default_rng(size)
    at, weights = np.polynomial.legendre.leggauss(NODES)
    turns = (high - low) / 2 * np.exp(1j * np.pi / 2 * (1 - at))
    width = min(size, count + GROUP)
    while True:
        block = rng.normal(size=(size, width))
        for _ in range(12):
            if width < size:
                block = sum(w * (turn * np.linalg.solve((middle + turn) * unit - matrix, block)).real
                            for w, turn in zip(weights, turns))
            base, _ = np.linalg.qr(block)
            values, mix = np.linalg.eigh(base.T @ matrix @ base)
            block = base @ mix
            inside = (values > low) & (values < high)
            found = block[:, inside]
            error = np.linalg.norm(matrix @ found - found * values[inside], axis=0)
            # A block as wide as the matrix spans everything and is as exact as can be.
            if inside.sum() == count and (width == size or (error <= EXACT * scale).all()):
                return found
        if width == size:
            raise ArithmeticError(f"{inside.sum()} components between {low} and {high}, not {count}")
        width = min(size, 2 * width)


def top_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as rows."""
    size = len(matrix)
    scale = np.abs(matrix).sum(axis=1).max()   # no eigenvalue is larger
    if not scale:
        return np.zeros(min(count, size)), np.eye(size)[:count]
    shape = tridiagonal(matrix)

    def largest(k: int) -> float:
        """The k-th largest eigenvalue, to the precision of doubles."""
        low, high = -1.01 * scale, 1.01 * scale
        while high - low > 4e-16 * scale and low < (middle := (low + high) / 2) < high:
            low, high = (middle, high) if count_above(*shape, middle) >= k else (low, middle)
        return low

    vectors, done, top = [], 0, 1.1 * scale
    while done < min(count, size):
        end, low = min(done + GROUP, count, size), -1.1 * scale
        while end < size:
            own, after = largest(end), largest(end + 1)
            if own - after > 1e-9 * scale:  # eigenvalues that can't be told apart stay together
                low = (own + after) / 2
                break
            end += 1
        vectors.append(_between(matrix, low, top, end - done))
        done, top = end, low
    base, _ = np.linalg.qr(np.hstack(vectors))
    values, mix = np.linalg.eigh(base.T @ matrix @ base)
    return values[::-1][:count], (base @ mix).T[::-1][:count]


@dataclass
class Whitening:
    """How to whiten a vector: subtract `centre` and `rest`, project on `axes`, scale by `values`."""

    count: int             # vectors that it was learnt from
    sums: list             # of these, per dimension
    centre: np.ndarray     # the rounded mean
    rest: np.ndarray       # and what it lacks, apart, so that no digits are lost
    axes: np.ndarray       # unit components as rows, the strongest first
    values: np.ndarray     # their variances
    explained: np.ndarray  # and these as shares of all variance
    error: float           # largest difference of the whitened covariance from the identity

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.centre - self.rest) @ (self.axes / np.sqrt(self.values)[:, None]).T


def finite(vector: str) -> Column:
    """Whether an array column holds numbers only: no null, infinity or NaN, and not none at all."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def _matrix(column: pa.ChunkedArray | pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def _products(batches: Iterator[pa.RecordBatch], centre: np.ndarray, rest: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The sum of the products of all pairs of dimensions over the task's centred vectors."""
    total = np.zeros((len(centre), len(centre)))
    for batch in batches:
        x = _matrix(batch.column("vector"), len(centre)) - centre - rest
        total += x.T @ x
    yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))],
                                     ["dimension", "products"])


def fit_whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """Learn the whitening of `vector`, an array of numbers, from all rows of `vectors`.

    Of vectors of several lengths only those of the commonest take part (the longest of equals), and
    none that `finite` rejects. Repeated rows all count. Components without variance are left out, so
    there can be fewer than `components`. Returns None if there is no vector.
    """
    ship_code(vectors.sparkSession)
    used = vectors.select("vector").filter(finite("vector"))
    length = F.size("vector").alias("length")
    first = used.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    if first is None:
        return None
    size = first.length
    used = used.filter(F.size("vector") == size)
    count, *sums = used.agg(F.count("*"), *[F.sum(F.col("vector")[i]) for i in range(size)]).first()
    centre = [round(s / count) for s in sums]
    rest = np.array([(s - count * c) / count for s, c in zip(sums, centre)], np.float64)
    centre = np.array(centre, np.float64)
    parts = used.mapInArrow(partial(_products, centre=centre, rest=rest), "dimension int, products array<double>")
    rows = parts.groupBy("dimension").agg(F.array(*[F.sum(F.col("products")[i]) for i in range(size)]).alias("sums"))
    covariance = np.array([r.sums for r in sorted(rows.collect())], np.float64) / count
    covariance = (covariance + covariance.T) / 2
    values, axes = top_components(covariance, components)
    real = values > 1e-12 * max(1e-300, np.trace(covariance))
    values, axes = values[real], axes[real]
    scaled = axes / np.sqrt(values)[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max(initial=0)
    return Whitening(count, sums, centre, rest, axes, values, values / np.trace(covariance), float(error))


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    size = len(model.centre)
    for batch in batches:
        usable = batch.column("_usable").to_numpy(zero_copy_only=False)
        column = np.full(len(batch), None, object)
        found = model.apply(_matrix(batch.column("vector").filter(pa.array(usable)), size))
        for row, vector in zip(np.nonzero(usable)[0], found):
            column[row] = vector
        yield batch.drop_columns(["_usable"]).append_column("whitened", pa.array(column, pa.list_(pa.float64())))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add `whitened`, the scaled components of `vector`, to every row; a column of that name is replaced.

    It is null for vectors of another length than the model's and for those that `finite` rejects.
    """
    ship_code(vectors.sparkSession)
    vectors = vectors.drop("whitened")
    usable = F.coalesce((F.size("vector") == len(model.centre)) & finite("vector"), F.lit(False))
    return vectors.withColumn("_usable", usable).mapInArrow(
        partial(_whiten, model=model), StructType(list(vectors.schema)).add("whitened", ArrayType(DoubleType())))


def whitened_embeddings(spark: SparkSession, base_dir: str, components: int = 32) -> DataFrame:
    """One row per embedding and component, with entries taken in steps of 1/64.

    `deviation` is the squared distance from the mean times the squared number of vectors, in whole
    numbers; null if it exceeds 64 bits.
    """
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet").filter(finite("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = table.select("vec_id", steps.alias("vector"))
    model = fit_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    n = F.lit(model.count).cast("long")
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])
    apart = F.zip_with("vector", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    rows = whiten(vectors, model).filter("whitened IS NOT NULL").select(
        "vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
                       explained[F.col("at")].alias("explained"), F.lit(model.error).alias("identity_error"))
