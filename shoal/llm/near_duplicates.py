"""Groups of near-duplicate texts: MinHash bands, sequential Bayesian pruning, exact check.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a threshold, and
a group is everything that links connect. The job runs in four steps.

1. Every text is reduced to a name of its shingle set and the hashes of its signature bands.
   Texts with equal sets share a name and count once from here on, however many copies exist.
2. Sets that agree on a band fall into one bucket. Buckets with the same members are kept once.
3. The members of a bucket are compared signature batch by signature batch. A pair is dropped as
   soon as the posterior probability that it reaches the threshold is under `miss`. The exact
   similarity of the surviving pairs is counted on their full sets.
4. A bucket returns just enough confirmed links to connect its members; the links of all
   buckets are joined into components.

A bucket of many sets is compared in cells of two blocks each, so no task holds a whole bucket
and pairs never become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.components import connected_components
from shoal.llm.shingles import WordHashes, set_digest, shingle_set
from shoal.session import checkpoint_dir, ship_code

BAND_ROWS = 5      # most signature values that must agree for two sets to meet
MOST_BANDS = 150   # with more bands, fewer values must agree instead
BATCH = 10         # signature values compared between two prunings
# Sets of one block; a cell holds two blocks. A bucket of n sets is sent n / CELL_SETS times, so
# larger blocks copy less, while smaller ones spread a large bucket over more tasks.
CELL_SETS = 192
LONG_SET = 5000    # shingles; a set that holds k times as many counts as k + 1 sets


def band_shape(threshold: float, miss: float) -> tuple[int, int]:
    """Bands, and values of each, after which two sets at the threshold have stayed apart with
    probability `miss`."""
    for rows in range(BAND_ROWS, 0, -1):
        bands = math.ceil(math.log(miss) / math.log1p(-threshold ** rows))
        if bands <= MOST_BANDS:
            break
    return bands, rows


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """The smallest value of the set under each of `size` random linear hashes modulo 2^32."""
    rng = np.random.default_rng(20_011)
    factor = rng.integers(0, 2 ** 32, (size, 1), dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 2 ** 32, (size, 1), dtype=np.uint32)
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(size, 2 ** 32 - 1, np.uint32)
    for start in range(0, len(keys), 1024):
        np.minimum(least, (keys[start:start + 1024] * factor + shift).min(axis=1), out=least)
    return least


def least_matches(size: int, threshold: float, miss: float) -> np.ndarray:
    """For n compared values, the fewest matches that keep a pair.

    With a uniform prior, the similarity after m of n matches is Beta(m + 1, n - m + 1). The
    probability that it reaches the threshold equals that of at most m successes in n + 1 draws.
    """
    fewest = np.zeros(size + 1, np.int32)
    factorials = np.append(0, np.cumsum(np.log(np.arange(1, size + 2))))  # their logarithms
    for n in range(1, size + 1):
        m = np.arange(n + 1)
        ways = factorials[n + 1] - factorials[m] - factorials[n + 1 - m]
        draws = np.exp(ways + m * math.log(threshold) + (n + 1 - m) * math.log(1 - threshold))
        fewest[n] = int(np.searchsorted(np.cumsum(draws), miss))
    return fewest


def _features(batches: Iterator[pa.RecordBatch], width: int, shape: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    seen = WordHashes()
    for batch in batches:
        names, sizes, keys = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), width, seen)
            sizes.append(len(shingles))
            if not len(shingles):
                names.append(None)
                keys.append(None)
                continue
            names.append(int.from_bytes(set_digest(shingles)[:8], "little", signed=True))
            rows = signature(shingles, math.prod(shape)).reshape(shape)
            mixed = np.arange(1, shape[0] + 1, dtype=np.uint64)
            for value in rows.T.astype(np.uint64):
                mixed = (mixed ^ value) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            keys.append(mixed.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "name", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    seen = WordHashes()
    for batch in batches:
        keep, found = [], []
        for name, text in zip(batch.column("name").to_pylist(), batch.column("text")):
            shingles = shingle_set(text.as_py(), width, seen)
            # Another row with the same id may hold another text; its set has another name.
            keep.append(len(shingles) > 0 and name == int.from_bytes(
                set_digest(shingles)[:8], "little", signed=True))
            found.append(shingles.tobytes())
        rows = pa.RecordBatch.from_arrays(
            [batch.column("name"), pa.array(found, pa.binary())], ["name", "shingles"])
        yield rows.filter(pa.array(keep))


def _similar_pairs(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray, size: int,
                   threshold: float, fewest: np.ndarray) -> np.ndarray:
    """A matrix that marks which of the `first` sets are similar to which of the `second`."""
    sizes = np.array([len(s) for s in sets], np.int64)
    marks = np.array([signature(s, size) for s in sets])
    least, most = (f(sizes[first][:, None], sizes[second][None, :]) for f in (np.minimum, np.maximum))
    x, y = np.nonzero(100 * least >= round(100 * threshold) * most)
    matches = np.zeros(len(x), np.int32)
    for start in range(0, size, BATCH):
        part = marks[:, start:start + BATCH]
        matches += (part[first[x]] == part[second[y]]).sum(axis=1, dtype=np.int32)
        alive = matches >= fewest[min(start + BATCH, size)]
        x, y, matches = x[alive], y[alive], matches[alive]
    similar = np.zeros((len(first), len(second)), bool)
    rows, columns = np.unique(x), np.unique(y)
    if not len(x):
        return similar
    shared = _intersections([sets[i] for i in first[rows]], [sets[i] for i in second[columns]])
    either = sizes[first[rows]][:, None] + sizes[second[columns]][None, :] - shared
    exact = np.zeros_like(similar)
    exact[np.ix_(rows, columns)] = 100 * shared >= round(100 * threshold) * either
    similar[x, y] = exact[x, y]
    return similar


def _intersections(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """Exact intersection sizes of every first set with every second set."""
    if len(first) == len(second) == 1:
        return np.array([[len(np.intersect1d(first[0], second[0], assume_unique=True))]])
    shared = np.intersect1d(np.concatenate(first), np.concatenate(second))
    counts = np.zeros((len(first), len(second)), np.float64)
    for start in range(0, len(shared), 4096):
        part = shared[start:start + 4096]
        held = [np.array([np.isin(part, s, assume_unique=True) for s in side], np.float32)
                for side in (first, second)]
        counts += held[0] @ held[1].T
    return counts.astype(np.int64)


def _spanning(similar: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever the symmetric matrix connects, at most one per node."""
    links, waiting = [], np.ones(len(similar), bool)
    for start in range(len(similar)):
        if not waiting[start]:
            continue
        waiting[start] = False
        front = [start]
        while front:
            node = front.pop()
            near = np.nonzero(similar[node] & waiting)[0]
            waiting[near] = False
            links += [(node, int(k)) for k in near]
            front += near.tolist()
    return links


def _cell_links(names: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], size: int,
                threshold: float, fewest: np.ndarray) -> list[tuple[int, int]]:
    """Confirmed links of one cell: within its block, or between its two blocks."""
    first = np.nonzero(sides == 0)[0]
    second = np.nonzero(sides == 1)[0] if sides.any() else first
    if len(first) == 0 or len(names) < 2:
        return []
    found = _similar_pairs(sets, first, second, size, threshold, fewest)
    similar = np.zeros((len(names), len(names)), bool)
    similar[np.ix_(first, second)] = found
    similar |= similar.T
    np.fill_diagonal(similar, False)
    return [(int(names[a]), int(names[b])) for a, b in _spanning(similar)]


def _links(batches: Iterator[pa.RecordBatch], size: int, threshold: float,
           miss: float) -> Iterator[pa.RecordBatch]:
    """Links of all cells of a partition whose rows are sorted by cell."""
    fewest = least_matches(size, threshold, miss)
    cell, held, links = None, [], []

    def close() -> None:
        if len(held) > 1:
            names, sides, sets = zip(*held)
            links.extend(_cell_links(np.array(names), np.array(sides), list(sets), size,
                                     threshold, fewest))

    for batch in batches:
        for key, name, side, data in zip(*(batch.column(c).to_pylist() for c in
                                           ("cell", "name", "side", "shingles"))):
            if key != cell:
                close()
                cell, held = key, []
            held.append((name, side, np.frombuffer(data, np.uint64)))
        if links:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])
            links.clear()
    close()
    if links:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])


def similar_sets(features: DataFrame, docs: DataFrame, width: int, threshold: float,
                 miss: float) -> DataFrame:
    """Links (a, b) between the names of similar shingle sets."""
    named = features.filter("name IS NOT NULL")
    weight = (F.col("n_shingles") / LONG_SET).cast("int").alias("weight")
    members = named.select(F.explode("bands").alias("band"), "name", weight).distinct()
    buckets = members.groupBy("band").agg(
        F.count("*").alias("sets"), F.sum("weight").alias("more"), F.bit_xor("name").alias("xor"),
        F.bit_xor(F.xxhash64("name")).alias("mark")).filter("sets > 1")
    # Near copies meet in most of their bands. One bucket per distinct membership is enough.
    buckets = buckets.groupBy("sets", "more", "xor", "mark").agg(F.min("band").alias("band"))
    blocks = F.ceil((F.col("sets") + F.col("more")) / CELL_SETS).cast("int")
    block = F.pmod(F.xxhash64("name", "band"), F.col("blocks")).cast("int")
    members = (members.join(buckets.select("band", blocks.alias("blocks")), "band")
               .withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("name", (F.col("block") > F.col("other")).cast("int").alias("side"),
                       F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other"))
                       .alias("cell"))
               .checkpoint())
    # One document stands for all copies of a text before anything is joined.
    wanted = named.groupBy("name").agg(F.min("doc_id").alias("doc_id")).join(
        members.select("name").distinct(), "name", "left_semi")
    sets = (docs.select("doc_id", "text").join(wanted, "doc_id")
            .mapInArrow(partial(_sets, width=width), "name long, shingles binary")
            .dropDuplicates(["name"]))
    cells = members.join(sets, "name").repartition("cell").sortWithinPartitions("cell")
    size = math.prod(band_shape(threshold, miss))
    return cells.mapInArrow(partial(_links, size=size, threshold=threshold, miss=miss),
                            "a long, b long")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, width: int = 5,
                          miss: float = 1e-6) -> DataFrame:
    """For each row of `docs` (`doc_id`, `text`): `doc_id`, `n_shingles`, `component_id`, `kept`.

    `component_id` is the smallest `doc_id` that links reach, the document itself included, and
    `kept` marks the document with that id. Texts that are null or hold no word have no shingle
    and are linked with nothing. Repeated rows are all returned, with equal results. A row
    without an id links nothing: its `component_id` is null and it is `kept`. `threshold` has
    two decimals. `miss` bounds the chance that the bands or the pruning pass over a pair at the
    threshold; links found are always exact. Sets are named by 64 bits of their digest: among a
    billion distinct texts, one false match is expected in fewer than one run out of thirty.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_code(spark)
    docs = docs.select("doc_id", "text")
    features = docs.mapInArrow(
        partial(_features, width=width, shape=band_shape(threshold, miss)),
        "doc_id long, n_shingles long, name long, bands array<long>").checkpoint()
    known = features.filter("doc_id IS NOT NULL")
    roots = connected_components(similar_sets(known, docs, width, threshold, miss))
    # The smallest document id of each set, then of each component of sets.
    first = (known.filter("name IS NOT NULL").groupBy("name")
             .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    grouped = (first.join(roots.withColumnRenamed("node", "name"), "name", "left")
               .withColumn("root", F.coalesce("root", "name")))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"),
                                        F.sum("copies").alias("copies")).filter("copies > 1")
    least = grouped.select("name", "root").join(least, "root").select("name", "component_id")
    rows = features.select("doc_id", "n_shingles", "name").join(least, "name", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (rows.withColumn("component_id", component)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", "kept"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of `docs` with one document of each near-duplicate group.

    The document with the smallest id stays, once if its row is repeated. Documents without an
    id or without words all stay.
    """
    groups = near_duplicate_groups(docs, threshold)
    kept = groups.filter("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    rows = docs.filter("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi")
    copy = F.row_number().over(Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id"))
    rows = rows.select(F.struct("*").alias("row"), copy.alias("copy")).filter("copy = 1")
    return rows.select("row.*").unionByName(docs.filter("doc_id IS NULL"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the document corpus at a similarity of 0.85."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicate_groups(docs, threshold=0.85)
