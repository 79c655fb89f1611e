"""Running (cumulative) aggregates per key in a fixed order, safe for hot keys.

A plain `Window.partitionBy(key).orderBy(order)` sends every row of a key to one task, so a key
holding a third of the table would be processed by a single task. Here the order is cut into blocks
with nearly equal row counts, and a window holds the rows of one key in one block:

1. A quantile sketch of the order columns gives the limits of the blocks. A row's block is then an
   expression of its own order columns, so nothing is sorted or stored to find it. Where many rows
   share a value of the first column, the next one cuts further.
2. Inside a block, a window per key gives the running aggregates of the block's own rows.
3. One row per key and block summarises the block. A window over the summaries of a key gives what
   the earlier blocks contribute (the carry), which completes each row.

Without a key the whole table is one sequence and is cut the same way. The aggregates supported are
the ones that combine across blocks: sum, max, min and the key's first value in order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import and_, or_
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, TimestampType

_KINDS = ("sum", "max", "min", "first")
LIMITS = 256          # most limits that are looked up; more blocks divide the spans between them evenly
BLOCK_ROWS = 1_000_000


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column `name`, `kind` in sum/max/min/first, over `expr`."""

    name: str
    kind: str
    expr: Column

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unknown running aggregate kind {self.kind!r}")


def _in_block(agg: Running, w) -> Column:
    if agg.kind == "sum":
        return F.sum(agg.expr).over(w)
    if agg.kind == "max":
        return F.max(agg.expr).over(w)
    if agg.kind == "min":
        return F.min(agg.expr).over(w)
    return F.first(F.struct(agg.expr.alias("v"))).over(w)


def _summary(agg: Running, order: Sequence[Column]) -> Column:
    if agg.kind == "sum":
        return F.sum(agg.expr)
    if agg.kind == "max":
        return F.max(agg.expr)
    if agg.kind == "min":
        return F.min(agg.expr)
    return F.min_by(F.struct(agg.expr.alias("v")), F.struct(*order))


def _carry(agg: Running, col: Column, before, whole) -> Column:
    if agg.kind == "sum":
        return F.sum(col).over(before)
    if agg.kind == "max":
        return F.max(col).over(before)
    if agg.kind == "min":
        return F.min(col).over(before)
    return F.first(col).over(whole)


def _combine(agg: Running, carry: Column, inner: Column) -> Column:
    if agg.kind == "sum":
        return F.when(carry.isNull(), inner).otherwise(carry + F.coalesce(inner, F.lit(0)))
    if agg.kind == "max":
        return F.greatest(carry, inner)
    if agg.kind == "min":
        return F.least(carry, inner)
    return F.coalesce(carry, inner).getField("v")


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _cuts(rows: DataFrame, order: Sequence[str], blocks: int) -> tuple[int, list[tuple], list]:
    """The row count, the first order values of all blocks but the first, and the extreme values
    of the first order column. A cut names only as many columns as it takes."""
    shares = [i / LIMITS for i in range(LIMITS + 1)]

    def sketch(column: str) -> list[Column]:
        return [F.count(F.lit(1)).alias("rows"), F.percentile_approx(column, shares).alias("limits")]

    def refine(found: dict[tuple, list], parts: dict[tuple, int], depth: int) -> list[tuple]:
        cuts, ties = [], {}
        for prefix, limits in found.items():
            n = parts[prefix]
            inner = [limits[round(i * LIMITS / n)] for i in range(1, n)]
            for value in sorted(set(inner)):
                cuts.append((*prefix, value))
                if inner.count(value) > 1 and depth + 1 < len(order):
                    ties[(*prefix, value)] = inner.count(value)
        if ties:
            names = list(order[:depth + 1])
            held = reduce(or_, [reduce(and_, [F.col(c) == v for c, v in zip(names, tie)]) for tie in ties])
            rest = rows.filter(held).groupBy(*names).agg(*sketch(order[depth + 1])).collect()
            cuts += refine({tuple(r[c] for c in names): r.limits for r in rest}, ties, depth + 1)
        return cuts

    count, limits = rows.agg(*sketch(order[0])).first()
    if not limits:
        return count, [], []
    cuts = refine({(): limits}, {(): min(max(1, blocks, -(-count // BLOCK_ROWS)), LIMITS)}, 0)
    return count, sorted(cuts), [limits[0], limits[-1]]


def block_of(rows: DataFrame, order: Sequence[str], blocks: int) -> Column | None:
    """The number of a row's block by its `order` columns, which are numbers: at least `blocks` of
    them if there are as many rows, and more once they would exceed BLOCK_ROWS. None if one does."""
    count, cuts, ends = _cuts(rows, order, blocks)
    if not cuts:
        return None

    def reached(cut: tuple) -> Column:
        *firsts, last = zip(order, cut)
        found = F.col(last[0]) >= last[1]
        for name, value in reversed(firsts):
            found = (F.col(name) > value) | ((F.col(name) == value) & found)
        return found

    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(reached(cuts[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    block = search(0, len(cuts))
    finer = -(-max(blocks, -(-count // BLOCK_ROWS)) // LIMITS)
    if finer <= 1:
        return block
    starts = [ends[0], *[cut[0] for cut in cuts], ends[1]]
    bounds = F.array(*[F.struct(F.lit(a).cast("double").alias("start"), F.lit(max(1, b - a)).cast("double").alias("span"))
                       for a, b in zip(starts, starts[1:])])
    within = F.floor((F.col(order[0]) - bounds[block]["start"]) * finer / bounds[block]["span"])
    return (block * finer + F.greatest(F.lit(0), F.least(within, F.lit(finer - 1)))).cast("long")


def running_aggregates(df: DataFrame, keys: Sequence[str], order: Sequence, aggs: Sequence[Running],
                       blocks: int | None = None) -> DataFrame:
    """Add one column per `aggs` entry holding its value over the key's rows up to this row.

    `order` must be a total order within a key (it ends with a unique column). It starts with a number,
    time or truth value; blocks are cut by such columns, up to the first of another type. `blocks`
    sets the least number of blocks. By default, a table without keys has as many as Spark has shuffle
    partitions, and one with keys has one for every BLOCK_ROWS rows, since its keys spread it already.
    """
    keys = list(keys)
    # Order expressions become columns once, so every window function shares one window
    # specification: one sort and one Window operator per pass.
    order_names = [f"_ord{i}" for i in range(len(order))]
    rows = df.withColumns(dict(zip(order_names, _as_cols(order))))
    for name in order_names:
        if isinstance(rows.schema[name].dataType, TimestampType):
            rows = rows.withColumn(name, F.unix_micros(name))
        elif isinstance(rows.schema[name].dataType, BooleanType):
            rows = rows.withColumn(name, F.col(name).cast("int"))
    numbers = list(takewhile(lambda name: isinstance(rows.schema[name].dataType, NumericType), order_names))
    blocks = blocks or (1 if keys else int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    block = block_of(rows, numbers, blocks)
    order_cols = [F.col(c) for c in order_names]
    if block is None:
        whole = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        found = {a.name: _in_block(a, whole) for a in aggs}
        names = {a.name: F.col(f"_i_{a.name}.v" if a.kind == "first" else f"_i_{a.name}") for a in aggs}
        out = rows.withColumns({f"_i_{name}": column for name, column in found.items()}).withColumns(names)
        return out.drop(*order_names, *[f"_i_{name}" for name in names])
    rows = rows.withColumn("_block", block)

    part = keys + ["_block"]
    summary = rows.groupBy(*part).agg(*[_summary(a, order_cols).alias(f"_s_{a.name}") for a in aggs])
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = by_key.orderBy("_block").rowsBetween(Window.unboundedPreceding,
                                                  Window.unboundedFollowing)
    # Only rows behind the first block of their key need a carry.
    carry = summary.select(*part, F.min("_block").over(whole).alias("_first"), *[
        _carry(a, F.col(f"_s_{a.name}"), before, whole).alias(f"_c_{a.name}") for a in aggs])
    carry = carry.filter(F.col("_block") > F.col("_first")).drop("_first")

    within = (Window.partitionBy(*part).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = rows.withColumns({f"_i_{a.name}": _in_block(a, within) for a in aggs})
    same = [out[k].eqNullSafe(carry[k]) for k in keys] + [out["_block"] == carry["_block"]]
    out = out.join(carry, reduce(and_, same), "left").select(
        out["*"], *[carry[f"_c_{a.name}"] for a in aggs])
    for a in aggs:
        out = out.withColumn(a.name, _combine(a, F.col(f"_c_{a.name}"), F.col(f"_i_{a.name}")))
    return out.drop("_block", *order_names, *[f"_{x}_{a.name}" for a in aggs for x in "ic"])
