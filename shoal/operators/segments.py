"""Order-dependent grouping of a feed: fixed-size count groups and marker-closed segments.

These are the batch forms of two stateful stream operators: both become a running aggregate in
arrival order (see `running_aggregates`, safe for hot keys) followed by an ordinary grouping.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.numbers import truncating_div
from shoal.functions.text import join_values
from shoal.operators.scan import Running, running_aggregates


def count_groups(df: DataFrame, key: str, value: str, order: Sequence[Column], n: int = 3,
                 blocks: int | None = None) -> DataFrame:
    """Per key, number rows in order and cut them into consecutive groups of `n`.

    One row per (key, group_no) with `count` (n for a complete group, fewer for the open last
    group) and `sum` of `value` as a decimal, which no group of 64-bit values can overflow.
    """
    numbered = running_aggregates(df, [key], order, [Running("_rn", "sum", F.lit(1).cast("bigint"))],
                                  blocks)
    numbered = numbered.withColumn("group_no", truncating_div(F.col("_rn") - 1, n) + 1)
    return numbered.groupBy(key, "group_no").agg(
        F.count(F.lit(1)).alias("count"), F.sum(F.col(value).cast("decimal(20,0)")).alias("sum"))


def count_window_average(df: DataFrame, key: str, value: str, order: Sequence[Column],
                         n: int = 3, blocks: int | None = None) -> DataFrame:
    """Every complete group of `n` consecutive values of a key emits its average, truncated
    toward zero (-7 over 3 is -2); a last group with fewer rows emits nothing."""
    groups = count_groups(df, key, value, order, n, blocks)
    return (groups.filter(F.col("count") == n)
            .select(key, "group_no", truncating_div(F.col("sum"), n).alias("average")))


def count_window_open_state(df: DataFrame, key: str, value: str, order: Sequence[Column],
                            n: int = 3, blocks: int | None = None) -> DataFrame:
    """The partial group each key still holds after all its rows: `count` (1 to n-1), `sum`."""
    groups = count_groups(df, key, value, order, n, blocks)
    return groups.filter(F.col("count") < n).select(key, "count", F.col("sum").cast("bigint").alias("sum"))


def _with_closer(df: DataFrame, value: str, seq: str, marker: int, keys: Sequence[str],
                 blocks: int | None) -> DataFrame:
    """The values without markers, each with `closed_at`, the seq of the next marker of its key,
    or null behind the last one. Read backwards, it is the smallest marker seq so far."""
    own = F.when(F.col(value) == marker, F.col(seq))
    closed = running_aggregates(df, keys, [-F.col(seq)], [Running("closed_at", "min", own)], blocks)
    return closed.filter(F.col(value) != marker)


def _in_order(value: str, seq: str) -> Column:
    """The values of a group in seq order, as text."""
    held = F.array_sort(F.collect_list(F.struct(F.col(seq), F.col(value))))
    return join_values(F.transform(held, lambda v: v[value]))


def split_on_marker(df: DataFrame, value: str = "value", seq: str = "seq", marker: int = 1,
                    keys: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """Cut each key's values (in `seq` order) into segments closed by `marker`.

    One row per closed segment holding at least one value: the keys, `closed_at` (the seq of the
    closing marker) and `text`, the values each followed by one space. Markers never appear in
    the text, consecutive markers emit nothing and values after the last marker stay open.
    Without keys the whole table is one sequence.
    """
    closed = _with_closer(df, value, seq, marker, keys, blocks).filter("closed_at IS NOT NULL")
    return closed.groupBy(*keys, "closed_at").agg(_in_order(value, seq).alias("text"))


def open_marker_buffer(df: DataFrame, value: str = "value", seq: str = "seq", marker: int = 1,
                       keys: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """Values after each key's last marker (or all, when it has none): `values` as text with a
    space after each, and their `count`. Keys whose last value is a marker have no row."""
    left = _with_closer(df, value, seq, marker, keys, blocks).filter("closed_at IS NULL")
    # With the null among the grouping columns, an empty table without keys still gives no row.
    return left.groupBy(*keys, "closed_at").agg(
        _in_order(value, seq).alias("values"), F.count(F.lit(1)).alias("count")).drop("closed_at")
