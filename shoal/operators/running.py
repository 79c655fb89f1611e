"""Per-key running aggregates that emit one row per input row, and their latest state.

`order` is a list of numeric columns giving a total order within the key (e.g. epoch micros,
input rank, partition, position).
All use `running_aggregates`, so a hot key is spread over many tasks. The `latest_*` forms give
the state after a key's last row with a plain partial aggregation.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.operators.scan import Running, running_aggregates


def _earliest_first(order: Sequence[Column]) -> list[Column]:
    """Order columns negated, so that among equal values max() picks the earliest row."""
    return [(-c).alias(f"_o{i}") for i, c in enumerate(order)]


def running_max(df: DataFrame, key: str, col: str, order: Sequence[Column],
                keep_first: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """Replace `col` by its running maximum per key; `keep_first` columns take the values of
    the key's first row (only the maximised field changes along a key)."""
    aggs = [Running(col, "max", F.col(col))] + [Running(c, "first", F.col(c)) for c in keep_first]
    return running_aggregates(df, [key], order, aggs, blocks)


def running_max_by(df: DataFrame, key: str, col: str, order: Sequence[Column],
                   fields: Sequence[str], blocks: int | None = None) -> DataFrame:
    """Replace `fields` by those of the row with the largest `col` so far in the key; among
    equal largest values the earliest row wins, so a later tie changes nothing."""
    best = F.struct(F.col(col).alias("_v"), *_earliest_first(order),
                    *[F.col(f).alias(f) for f in fields])
    out = running_aggregates(df, [key], order, [Running("_best", "max", best)], blocks)
    for f in fields:
        out = out.withColumn(f, F.col(f"_best.{f}"))
    return out.drop("_best")


def running_fold(df: DataFrame, key: str, order: Sequence[Column], seed_text: str,
                 seed_sums: Mapping[str, int], text: str | None = None,
                 blocks: int | None = None) -> DataFrame:
    """Fold from a seed that is never emitted: each row appends `text` to the seed text and
    adds its `seed_sums` columns. Emits the state after each row.

    The appended text is the key itself, so after k rows it is seed_text + key repeated k times.
    Sums are BIGINT and raise on overflow.
    """
    text = text or key
    aggs = [Running("_k", "sum", F.lit(1).cast("bigint"))] + \
        [Running(f"_sum_{c}", "sum", F.col(c)) for c in seed_sums]
    out = running_aggregates(df, [key], order, aggs, blocks)
    for c, seed in seed_sums.items():
        out = out.withColumn(c, F.lit(seed).cast("bigint") + F.col(f"_sum_{c}"))
    out = out.withColumn(text, F.concat(F.lit(seed_text), F.repeat(F.col(key), F.col("_k").cast("int"))))
    return out.drop("_k", *[f"_sum_{c}" for c in seed_sums])


def latest_max(df: DataFrame, key: str, col: str, order: Sequence[Column],
               keep_first: Sequence[str] = ()) -> DataFrame:
    """State after a key's last row of `running_max`, plus its row count `rows`."""
    first = F.min_by(F.struct(*[F.col(c).alias(c) for c in keep_first]), F.struct(*order))
    out = df.groupBy(key).agg(F.max(col).alias(col), first.alias("_first"),
                              F.count(F.lit(1)).alias("rows"))
    return out.select(key, col, *[F.col(f"_first.{c}").alias(c) for c in keep_first], "rows")


def latest_max_by(df: DataFrame, key: str, col: str, order: Sequence[Column],
                  fields: Sequence[str]) -> DataFrame:
    """State after a key's last row of `running_max_by`: the earliest row with the largest
    `col`, as one row per key with `fields`."""
    best = F.max(F.struct(F.col(col).alias("_v"), *_earliest_first(order),
                          *[F.col(f).alias(f) for f in fields]))
    out = df.groupBy(key).agg(best.alias("_best"))
    return out.select(key, *[F.col(f"_best.{f}").alias(f) for f in fields])


def latest_fold(df: DataFrame, key: str, seed_text: str, seed_sums: Mapping[str, int],
                text: str | None = None) -> DataFrame:
    """State after a key's last row of `running_fold`, plus its row count `rows`."""
    text = text or key
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                              *[F.sum(c).alias(f"_sum_{c}") for c in seed_sums])
    cols = [F.concat(F.lit(seed_text), F.repeat(F.col(key), F.col("rows").cast("int"))).alias(text)]
    if text != key:
        cols.insert(0, F.col(key))
    cols += [(F.lit(seed).cast("bigint") + F.col(f"_sum_{c}")).alias(c) for c, seed in seed_sums.items()]
    return out.select(*cols, "rows")
