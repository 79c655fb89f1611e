"""Batches of similar length: bucket boundaries with the least padding, then token budgets.

A batch pads its sequences to the boundary of its length bucket. Dynamic programming over the
histogram of all lengths finds the boundaries with the least padding in total. Inside a bucket,
every batch takes as many sequences as the token budget holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.tokens import estimated_tokens
from shoal.session import checkpoint_dir

FINE = 8              # lengths keep this many bits after the leading one
GROUP_ROWS = 256      # rows numbered together, up to MAX_GROUPS groups a bucket
MAX_GROUPS = 1 << 16


def rounded_up(length: Column) -> Column:
    """The length, rounded up by less than 1/256 so that few distinct values remain.

    Lengths up to 512 stay as they are, and each doubling beyond adds 256 values: a histogram
    has under 15,000 entries whatever the corpus.
    """
    bits = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - FINE, F.lit(0)).cast("int")
    step = F.pow(F.lit(2), bits).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most `buckets` boundaries that pad the lengths of the histogram least.

    With c(j) sequences up to length j, closing a bucket at j after one at i costs
    j * (c(j) - c(i)). For each number of buckets, the best i for rising j follows the lower
    envelope of lines with slope -c(i).
    """
    lengths = sorted(histogram)
    counts = [0]
    for length in lengths:
        counts.append(counts[-1] + histogram[length])
    n = len(lengths)
    cost = [0] + [None] * n            # None: not reachable
    chosen = []
    for _ in range(min(buckets, n)):
        hull: list[int] = []           # positions i whose lines form the envelope
        head, after, back = 0, [None] * (n + 1), [0] * (n + 1)
        for j in range(1, n + 1):
            i = j - 1
            if cost[i] is not None:
                while len(hull) - head >= 2:
                    a, b = hull[-2], hull[-1]
                    # b is never best if i overtakes a before b does.
                    if ((cost[i] - cost[a]) * (counts[b] - counts[a])
                            <= (cost[b] - cost[a]) * (counts[i] - counts[a])):
                        hull.pop()
                    else:
                        break
                hull.append(i)
            if head >= len(hull):
                continue
            value = lambda i: cost[i] - lengths[j - 1] * counts[i]
            while head + 1 < len(hull) and value(hull[head + 1]) <= value(hull[head]):
                head += 1
            back[j] = hull[head]
            after[j] = value(back[j]) + lengths[j - 1] * counts[j]
        chosen.append((after, back))
        cost = after
    if not chosen:
        return []
    best = min(range(len(chosen)), key=lambda k: chosen[k][0][n] if chosen[k][0][n] is not None
               else float("inf"))
    boundaries, j = [], n
    for k in range(best, -1, -1):
        boundaries.append(lengths[j - 1])
        j = chosen[k][1][j]
    return boundaries[::-1]


def numbered(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Add `number`, from 0 without gaps within each `key`, in no particular order.

    A key with very many rows is numbered in groups of about GROUP_ROWS rows, dealt by a hash of
    `order`, and each group starts where the ones before it end.
    """
    groups = max(1, min(MAX_GROUPS, df.count() // GROUP_ROWS))
    df = df.withColumn("group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    before = Window.partitionBy(key).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(key, "group").count()
              .select(key, "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy(key, "group").orderBy(*order)
    return (df.withColumn("row", F.row_number().over(within)).join(starts, [key, "group"])
            .withColumn("number", F.col("start") + F.col("row") - 1).drop("group", "row", "start"))


def pack(df: DataFrame, length: Column, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """`doc_id`, `n_tokens`, `padded_length`, `batch` and `padding` for each row of `df`.

    `padded_length` is the boundary of the row's bucket. Batches are numbered within their
    bucket; all of a bucket but its last hold as many sequences as `batch_tokens` allows, at
    least one. So a sequence longer than the budget forms a batch alone and stays whole. Rows
    whose length is null count as empty; empty rows share the smallest bucket. Repeated rows are
    all packed.
    """
    checkpoint_dir(df.sparkSession)
    sizes = df.select("doc_id", F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    sizes = sizes.withColumn("slot", rounded_up(F.col("n_tokens"))).checkpoint()
    histogram = {r.slot: r["count"] for r in sizes.groupBy("slot").count().collect()}
    boundaries = best_boundaries(histogram, buckets) or [0]
    bucket = F.coalesce(*[F.when(F.col("slot") <= b, F.lit(b).cast("long")) for b in boundaries])
    rows = numbered(sizes.withColumn("padded_length", bucket).drop("slot"), "padded_length",
                    ["doc_id", "n_tokens"])
    fits = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return rows.select("doc_id", "n_tokens", "padded_length",
                       F.floor(F.col("number") / fits).alias("batch"),
                       (F.col("padded_length") - F.col("n_tokens")).alias("padding"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches over the whole document corpus."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return pack(docs, estimated_tokens(F.col("text")))
