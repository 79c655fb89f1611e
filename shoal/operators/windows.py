"""Tumbling-window aggregates and joins: epoch-aligned, half-open [start, end) windows.

Every aggregate here is a `groupBy(window, key)` whose functions have partial forms (sum, count,
min/max of structs), so a hot key is combined map-side before the shuffle. The same code runs on
a stream once the input has a watermark (see `shoal.streaming.time.with_time`).
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.encoding import epoch_millis
from shoal.operators.scan import Running, running_aggregates

CELL_ROWS = 2_000   # rows of a side that meet in one task of a window join


def _window_cols(df: DataFrame, window: str = "window") -> DataFrame:
    return (df.withColumn("window_start", F.col(f"{window}.start"))
            .withColumn("window_end", F.col(f"{window}.end")).drop(window))


def window_aggregate(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                     aggs: Sequence[Column]) -> DataFrame:
    """`aggs` per key and tumbling window of `ts`; empty windows give no rows."""
    grouped = df.groupBy(F.window(ts, size).alias("window"), *keys).agg(*aggs)
    return _window_cols(grouped)


def window_sum(df: DataFrame, keys: Sequence[str], sums: Mapping[str, str], ts: str,
               size: str) -> DataFrame:
    """Sum of each column per key and window: sums maps output name to input column.

    Sums are BIGINT and raise on overflow rather than wrapping.
    """
    return window_aggregate(df, keys, ts, size,
                            [F.sum(c).alias(out) for out, c in sums.items()])


def window_count(df: DataFrame, keys: Sequence[str], ts: str, size: str,
                 out: str = "count") -> DataFrame:
    """Rows per key and window."""
    return window_aggregate(df, keys, ts, size, [F.count(F.lit(1)).alias(out)])


def window_running_total(counts: DataFrame, count: str = "count", total: str = "total",
                         order: str = "window_start") -> DataFrame:
    """Sum `count` per window over all keys, then the running total over fired windows.

    One output row per window in window order. The per-window table has one row per window,
    so the running sum runs on a table bounded by the time span, not by the data.
    """
    per_window = (counts.groupBy("window_start", "window_end")
                  .agg(F.sum(count).alias(count)))
    return running_aggregates(per_window, [], [F.unix_micros(order)], [Running(total, "sum", F.col(count))])


def global_window_sum(df: DataFrame, col: str, ts: str, size: str,
                      name: str = "final") -> DataFrame:
    """Sum of `col` over all keys per window, as a record named `name` stamped with the
    window end in epoch milliseconds."""
    summed = window_aggregate(df, [], ts, size, [F.sum(col).alias("count")])
    return summed.select("window_start", "window_end", F.lit(name).alias("name"), "count",
                         epoch_millis(F.col("window_end")).alias("timestamp"))


def window_reduce(df: DataFrame, key: str, col: str, carry: Column, ts: str, size: str,
                  order: Sequence[Column], doubling: bool = False) -> DataFrame:
    """Per key and window: `count` and `state`, the `carry` record of the window's last row.

    `count` is the sum of `col`. With `doubling` it is the literal form of a reducer that adds
    the running value to itself: the first row's value times 2^(n-1), wrapping in 64 bits, so it
    is 0 once the window holds more than 64 rows of the key.
    """
    order_key = F.struct(*order)
    last_state = F.max_by(carry, order_key).alias("state")
    if doubling:
        first_value = F.min_by(F.col(col), order_key)
        n = F.count(F.lit(1))
        count = F.when(n > 64, F.lit(0).cast("bigint")).otherwise(
            F.call_function("shiftleft", first_value.cast("bigint"), (n - 1).cast("int")))
    else:
        count = F.sum(col)
    out = window_aggregate(df, [key], ts, size, [count.alias("count"), last_state])
    return out.select("window_start", "window_end", key, "count", "state")


def window_cascade(windowed: DataFrame, key: str, col: str = "count",
                   carry: Sequence[str] = ("state",)) -> DataFrame:
    """Second stage over keyed window results: sum `col` across keys within each window.

    Each row stays in its own window. The key and `carry` fields come from the row with the
    smallest key (binary order of UTF-8, which is code-point order).
    """
    smallest = F.min(F.struct(F.col(key), *[F.col(c) for c in carry])).alias("_first")
    out = windowed.groupBy("window_start", "window_end").agg(F.sum(col).alias(col), smallest)
    return out.select("window_start", "window_end", F.col(f"_first.{key}").alias(key), col,
                      *[F.col(f"_first.{c}").alias(c) for c in carry])


def _gridded(side: DataFrame, busy: DataFrame, key: str, own: str, other: str) -> DataFrame:
    """Deal the rows of busy groups into `grid` parts numbered `own`, each copied for all `other`."""
    rows = side.join(busy, [key, "_w"], "left")
    grid = F.coalesce("grid", F.lit(1))
    return rows.withColumns({own: F.pmod(F.xxhash64(*side.columns), grid).cast("int"), other: F.explode(F.sequence(F.lit(0), grid - 1))})


def window_join(left: DataFrame, right: DataFrame, key: str, ts: str, size: str,
                output: Mapping[str, Column], cell_rows: int = CELL_ROWS) -> DataFrame:
    """Inner join of rows with the same key in the same tumbling window.

    Every left row pairs with every right row of its key and window (self-pairs included), so
    n rows give n * n pairs; rows in different windows never match. `output` maps output names
    to expressions over the aliases `l` and `r`.

    Tables with more than `cell_rows` rows of one key and window are joined in a grid: each side is
    dealt into parts, and every pair of parts is a group of its own, so that no task makes all pairs of
    a busy key. Streams are joined by key and window alone.
    """
    lw, rw = (side.withColumn("_w", F.window(ts, size)) for side in (left, right))
    parts = []
    if not (left.isStreaming or right.isStreaming):
        rows = lw.select(key, "_w").unionByName(rw.select(key, "_w")).groupBy(key, "_w").count()
        busy = rows.filter(F.col("count") > 2 * cell_rows).select(
            key, "_w", F.ceil(F.col("count") / (2 * cell_rows)).cast("int").alias("grid"))
        lw, rw = _gridded(lw, busy, key, "_i", "_j"), _gridded(rw, busy, key, "_j", "_i")
        parts = ["_i", "_j"]
    same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in (key, "_w", *parts)]
    joined = lw.alias("l").join(rw.alias("r"), reduce(and_, same), "inner")
    return joined.select(F.col("l._w.start").alias("window_start"),
                         F.col("l._w.end").alias("window_end"),
                         *[expr.alias(name) for name, expr in output.items()])


def window_self_join_counts(df: DataFrame, key: str, ts: str, size: str, col: str) -> DataFrame:
    """Per key and window: how many pairs `window_join` gives for `df` with itself, and their
    total of l.col + r.col.

    n rows make n * n pairs, in which each row's value counts n times on either side, so no pair
    is made. Overflow raises.
    """
    n, total = F.count(F.lit(1)), F.sum(col)
    return window_aggregate(df, [key], ts, size, [(n * n).alias("pairs"), (2 * n * total).alias("count_sum")])
