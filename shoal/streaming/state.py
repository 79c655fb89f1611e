"""Per-key stateful stream operators (Arrow-batched Python with Spark-managed state).

Streams cannot use analytic windows, so order-dependent operators keep their state per key in
the state store. Within a micro-batch a key's rows are taken in `seq` order; across micro-batches
arrival order rules, which equals the table order when input arrives in order. State is saved
with each checkpoint and restored after a restart, so every emitted row is emitted once.
"""

from __future__ import annotations

from bisect import bisect_right
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from shoal.session import ship_code


def _ordered(frames: Iterator[pd.DataFrame], order) -> pd.DataFrame:
    """A key's rows of this micro-batch in order (`order` is a column or a list of them)."""
    return pd.concat(list(frames), ignore_index=True).sort_values(order, kind="stable")


def _truncating(total: int, n: int) -> int:
    q = abs(total) // n
    return q if total >= 0 else -q


SPAN = 100_000    # numbers whose arrivals are remembered together


def new_numbers(numbers: list[int], starts: list[int], ends: list[int]) -> tuple[list[bool], list[int], list[int]]:
    """Which numbers are not in the closed intervals `starts` to `ends`, nor earlier in the list, and
    the intervals with them. Neighbouring intervals become one."""
    starts, ends, fresh = list(starts), list(ends), []
    for number in numbers:
        at = bisect_right(starts, number)
        fresh.append(at == 0 or ends[at - 1] < number)
        if not fresh[-1]:
            continue
        after, before = at < len(starts) and starts[at] == number + 1, at > 0 and ends[at - 1] == number - 1
        if before and after:
            ends[at - 1] = ends.pop(at)
            starts.pop(at)
        elif before:
            ends[at - 1] = number
        elif after:
            starts[at] = number
        else:
            starts.insert(at, number)
            ends.insert(at, number)
    return fresh, starts, ends


def first_arrivals(df: DataFrame, keys: Sequence[str], number: str, order: str | None = None) -> DataFrame:
    """Each row of a stream whose `number` has not arrived before for its `keys`, however long ago.

    Of rows with one number in a micro-batch, the one with the smallest `order` counts. The numbers
    seen are kept as intervals, so a feed that counts up without gaps takes a few bytes, and no stored
    row is read again. Busy keys are spread by spans of the number.
    """
    # Pandas has no whole numbers with nulls, so others than those compared travel as text.
    whole = [f.name for f in df.schema if isinstance(f.dataType, IntegralType)]
    packed = df.select(*[F.col(c).cast("string").alias(c) if c in whole else F.col(c) for c in df.columns],
                       F.col(number).cast("long").alias("_number"), F.floor(F.col(number) / SPAN).alias("_span"),
                       *([F.col(order).alias("_order")] if order else []))
    by = ["_number"] + ["_order"] * bool(order)

    def step(k, frames, state: GroupState):
        rows = _ordered(frames, by)
        fresh, starts, ends = new_numbers(rows["_number"].tolist(), *(state.get if state.exists else ([], [])))
        state.update((starts, ends))
        yield rows.loc[fresh, columns]

    columns = df.columns
    ship_code(df.sparkSession)
    schema = StructType([StructField(f.name, StringType() if f.name in whole else f.dataType) for f in df.schema])
    out = packed.groupBy(*keys, "_span").applyInPandasWithState(
        step, schema, "starts array<long>, ends array<long>", "append", GroupStateTimeout.NoTimeout)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema])


def quiet_window_counts(df: DataFrame, col: str, ts: str, size: str, quiet: str, parts: int = 16) -> DataFrame:
    """Count the values of `col` per tumbling window of `ts`, and emit a window when none of its rows
    has come for the time `quiet`: its `window_start`, `window_end`, `col` and `count`.

    A clock decides, so a window needs no newer rows to close. Rows that come after that are counted
    anew and emitted in the same way. A window is split into `parts` by value.
    """
    pause = int(df.sparkSession.sql(f"SELECT unix_millis(timestamp '1970-01-01 00:00:00Z' + interval {quiet})").first()[0])

    def step(k, frames, state: GroupState):
        held = dict(zip(*state.get)) if state.exists else {}
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"window_start": k[0], "window_end": k[1], col: list(held), "count": list(held.values())})
            return
        for frame in frames:
            for value, count in frame[col].value_counts(sort=False).items():
                held[value] = held.get(value, 0) + count
        state.update((list(held), [int(n) for n in held.values()]))
        state.setTimeoutDuration(pause)

    ship_code(df.sparkSession)
    rows = df.select(F.window(ts, size).alias("_w"), col).select(
        F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
        F.pmod(F.xxhash64(col), F.lit(parts)).alias("_part"), col)
    return rows.groupBy("window_start", "window_end", "_part").applyInPandasWithState(
        step, f"window_start timestamp, window_end timestamp, {col} string, count long",
        "seen array<string>, counts array<long>", "update", GroupStateTimeout.ProcessingTimeTimeout)


def stream_count_window_average(df: DataFrame, key: str = "key", value: str = "value",
                                seq: str = "seq", n: int = 3) -> DataFrame:
    """Every complete group of `n` consecutive values of a key emits (key, group_no, average),
    the average truncated toward zero. State per key: the open group's count and sum (as text,
    since it can exceed 64 bits) and the number of groups emitted."""

    def step(k, frames, state: GroupState):
        count, held, groups = state.get if state.exists else (0, "0", 0)
        total, out = int(held), []
        for v in _ordered(frames, seq)[value].tolist():
            count, total = count + 1, total + int(v)
            if count == n:
                groups += 1
                out.append((k[0], groups, _truncating(total, n)))
                count, total = 0, 0
        state.update((count, str(total), groups))
        yield pd.DataFrame(out, columns=[key, "group_no", "average"])

    ship_code(df.sparkSession)
    return df.groupBy(key).applyInPandasWithState(
        step, f"{key} long, group_no long, average long", "count long, sum string, groups long",
        "append", GroupStateTimeout.NoTimeout)


class _Segments(StatefulProcessor):
    """Holds the values of an open segment as a list, so that a micro-batch adds only its own."""

    def __init__(self, names: list[str], value: str, seq: str, marker: int):
        self.names, self.value, self.seq, self.marker = names, value, seq, marker

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.held = handle.getListState("held", "value long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived = _ordered(rows, self.seq)
        new, out = [], []
        for seq, value in zip(arrived[self.seq].tolist(), arrived[self.value].tolist()):
            if value != self.marker:
                new.append((int(value),))
                continue
            values = [*self.held.get(), *new]
            if values:
                out.append((key[0], seq, "".join(f"{v[0]} " for v in values)))
            self.held.clear()
            new = []
        if new:
            self.held.appendList(new)
        yield pd.DataFrame(out, columns=self.names)

    def close(self) -> None:
        pass


def stream_split_on_marker(df: DataFrame, value: str = "value", seq: str = "seq",
                           marker: int = 1, key: str | None = None) -> DataFrame:
    """Buffer values per key and, on `marker`, emit the buffer as text (a space after each
    value) with the marker's seq, then clear it. The buffer is the state, so an open segment
    survives a restart. Without a key the feed is one sequence and runs in one task, which is
    its nature; give a key to spread it."""
    group = key or "_all"
    src = df if key else df.withColumn("_all", F.lit(0))
    ship_code(df.sparkSession)
    out = src.groupBy(group).transformWithStateInPandas(
        _Segments([group, "closed_at", "text"], value, seq, marker),
        f"{group} long, closed_at long, text string", "append", "none")
    return out if key else out.drop("_all")


def saved_buffers(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The open segments of a stopped `stream_split_on_marker`, from its checkpoint: `key` (0 without
    a key) and the values in order."""
    state = (spark.read.format("statestore").option("stateVarName", "held")
             .option("flattenCollectionTypes", False).load(checkpoint))
    key = state.schema["key"].dataType.fieldNames()[0]
    return state.select(F.col(f"key.{key}").cast("long").alias("key"),
                        F.col("list_value.value").alias("values")).filter(F.size("values") > 0)


def saved_groups(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The open groups of a stopped `stream_count_window_average`, from its checkpoint: `key`, `count`
    and `sum`."""
    state = spark.read.format("statestore").load(checkpoint)
    key = state.schema["key"].dataType.fieldNames()[0]
    held = state.select(F.col(f"key.{key}").alias("key"), "value.groupState.*").filter("count > 0")
    return held.select("key", "count", F.col("sum").cast("long").alias("sum"))


def stream_running_fold(df: DataFrame, key: str, seq: str, seed_text: str, seed_a: int,
                        seed_b: int, ids=("input", "partition", "position")) -> DataFrame:
    """Running fold per key (text += key, a += a, b += b from the seed), one row per input row.
    State per key: the number of rows and the two sums."""

    def step(k, frames, state: GroupState):
        rows, sum_a, sum_b = state.get if state.exists else (0, seed_a, seed_b)
        out = []
        for r in _ordered(frames, seq).itertuples(index=False):
            rows, sum_a, sum_b = rows + 1, sum_a + int(r.a), sum_b + int(r.b)
            out.append(tuple(getattr(r, i) for i in ids) + (seed_text + k[0] * rows, sum_a, sum_b))
        state.update((rows, sum_a, sum_b))
        yield pd.DataFrame(out, columns=list(ids) + ["name", "a", "b"])

    ship_code(df.sparkSession)
    return df.groupBy(key).applyInPandasWithState(
        step, "input string, partition int, position long, name string, a long, b long",
        "rows long, a long, b long", "append", GroupStateTimeout.NoTimeout)


def stream_running_max(df: DataFrame, key: str, seq: str, col: str, keep: str,
                       ids=("input", "partition", "position")) -> DataFrame:
    """Running max of `col` per key; `keep` stays the value of the key's first row."""

    def step(k, frames, state: GroupState):
        best, first = state.get if state.exists else (None, None)
        out = []
        for r in _ordered(frames, seq).itertuples(index=False):
            v = int(getattr(r, col))
            best = v if best is None else max(best, v)
            first = int(getattr(r, keep)) if first is None else first
            out.append(tuple(getattr(r, i) for i in ids) + (k[0], best, first))
        state.update((best, first))
        yield pd.DataFrame(out, columns=list(ids) + [key, col, keep])

    ship_code(df.sparkSession)
    return df.groupBy(key).applyInPandasWithState(
        step, f"input string, partition int, position long, {key} string, {col} long, "
              f"{keep} long", f"best long, first long", "append", GroupStateTimeout.NoTimeout)


def stream_running_max_by(df: DataFrame, key: str, seq: str, col: str, other: str,
                          ids=("input", "partition", "position")) -> DataFrame:
    """Per key, the row with the largest `col` so far (earliest on ties): its `other` and
    `col` values on every input row."""

    def step(k, frames, state: GroupState):
        best, best_other = state.get if state.exists else (None, None)
        out = []
        for r in _ordered(frames, seq).itertuples(index=False):
            v = int(getattr(r, col))
            if best is None or v > best:
                best, best_other = v, int(getattr(r, other))
            out.append(tuple(getattr(r, i) for i in ids) + (k[0], best_other, best))
        state.update((best, best_other))
        yield pd.DataFrame(out, columns=list(ids) + [key, other, col])

    ship_code(df.sparkSession)
    return df.groupBy(key).applyInPandasWithState(
        step, f"input string, partition int, position long, {key} string, {other} long, "
              f"{col} long", "best long, other long", "append", GroupStateTimeout.NoTimeout)
