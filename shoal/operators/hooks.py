"""Hooks for user logic that is not a Column expression. Each runs Python on Arrow batches
inside Spark tasks; prefer the built-in operators where they fit."""

from __future__ import annotations

from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from shoal.session import ship_code


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Zero or more output rows per input row: `fn` maps a batch of rows to a batch of results
    with `schema`. Works on tables and streams."""
    ship_code(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def window_apply(df: DataFrame, keys: Sequence[str], ts: str, size: str, order: str,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """All rows of a key and tumbling window, in `order`, handed to `fn` at once.

    `fn` receives the window's rows with `window_start` and `window_end` added and returns its
    results with `schema`. One window of a key is one group, so use it where a window's rows
    are bounded; aggregates with partial forms belong in `shoal.operators.windows`.

    On a stream (which needs a watermark on `ts`) each window's rows are gathered once the
    window closes and then handed to `fn`.
    """
    ship_code(df.sparkSession)
    windowed = (df.withColumn("_w", F.window(ts, size))
                .withColumn("window_start", F.col("_w.start"))
                .withColumn("window_end", F.col("_w.end")).drop("_w"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return fn(rows.sort_values(order, kind="stable"))

    if not df.isStreaming:
        return windowed.groupBy(*keys, "window_start", "window_end").applyInPandas(run, schema)

    columns = [c for c in windowed.columns if c not in ("window_start", "window_end")]
    gathered = (df.groupBy(F.window(ts, size).alias("_w"), *keys)
                .agg(F.collect_list(F.struct(*columns)).alias("_rows")))

    def each_window(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for w, rows in zip(batch["_w"], batch["_rows"]):
                frame = pd.DataFrame([dict(r) for r in rows], columns=columns)
                frame["window_start"], frame["window_end"] = w["start"], w["end"]
                yield run(frame)

    return gathered.mapInPandas(each_window, schema)


def stateful_flat_map(df: DataFrame, key: str, order: str, seed: tuple,
                      fn: Callable[[tuple, dict], tuple[tuple, list]], output_schema: str,
                      state_schema: str) -> DataFrame:
    """Per key in `order`: `fn(state, row) -> (state, rows)` starting from `seed`.

    On a table each key's rows form one group (`applyInPandas`); on a stream the state lives in
    the state store between micro-batches (`applyInPandasWithState`), so it survives restarts.
    A key's rows (of a table, or of one micro-batch) are held by one task: this hook is for keys of
    bounded size. Where the step is a running sum, maximum or the like, `running_aggregates` has no
    such limit.
    """
    ship_code(df.sparkSession)
    columns = StructType.fromDDL(output_schema).fieldNames()

    def fold(rows: pd.DataFrame, state: tuple) -> tuple[tuple, list]:
        out = []
        for row in rows.sort_values(order, kind="stable").to_dict("records"):
            state, emitted = fn(state, row)
            out.extend(emitted)
        return state, out

    if df.isStreaming:
        def step(k, frames, group_state: GroupState):
            state = group_state.get if group_state.exists else seed
            state, out = fold(pd.concat(list(frames), ignore_index=True), state)
            group_state.update(state)
            yield pd.DataFrame(out, columns=columns)
        return df.groupBy(key).applyInPandasWithState(
            step, output_schema, state_schema, "append", GroupStateTimeout.NoTimeout)

    def batch(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(fold(rows, seed)[1], columns=columns)
    return df.groupBy(key).applyInPandas(batch, output_schema)
