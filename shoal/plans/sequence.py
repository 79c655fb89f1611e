"""The counting source job: generated events counted per key and 60 s window, each generated
row once even when a source restart sends its last rows again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.windows import window_count, window_running_total
from shoal.tables import read_table

WINDOW = "60 seconds"


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per generated label at the time of its first arrival (replays dropped)."""
    return events.groupBy("label").agg(F.min("ts").alias("ts"), F.min("key").alias("key"))


def sequence_window_counts_of(events: DataFrame) -> DataFrame:
    counts = window_count(first_deliveries(events), ["key"], "ts", WINDOW)
    return counts.select("key", "window_start", "window_end", "count")


def sequence_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labels per key and 60 s window."""
    return sequence_window_counts_of(read_table(spark, base_dir, "generated_events"))


def sequence_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window, the count over all keys and the running total over all fired windows."""
    counts = sequence_window_counts_of(read_table(spark, base_dir, "generated_events"))
    out = window_running_total(counts, "count", "total")
    return out.select("window_start", "window_end", "count", "total")


def sequence_replay_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels delivered more than once, with delivery count and first and last arrival."""
    events = read_table(spark, base_dir, "generated_events")
    out = events.groupBy("label").agg(F.min("key").alias("key"),
                                      F.count(F.lit(1)).alias("deliveries"),
                                      F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return out.filter(F.col("deliveries") > 1)


# ---- reference SQL over the input tables (DuckDB dialect), used by the tests --------------

_FIRST = """
WITH f AS (SELECT label, min(ts) AS ts, min(key) AS key FROM generated_events GROUP BY label),
c AS (SELECT key, to_timestamp(floor(epoch_us(ts) / 60000000) * 60) AS window_start,
             to_timestamp(floor(epoch_us(ts) / 60000000) * 60 + 60) AS window_end,
             count(*)::BIGINT AS count
      FROM f GROUP BY ALL)
"""

SEQUENCE_WINDOW_COUNTS_SQL = _FIRST + "SELECT key, window_start, window_end, count FROM c"

SEQUENCE_RUNNING_TOTAL_SQL = _FIRST + """,
w AS (SELECT window_start, window_end, CAST(sum(count) AS BIGINT) AS count FROM c GROUP BY ALL)
SELECT window_start, window_end, count,
       CAST(sum(count) OVER (ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM w
"""

SEQUENCE_REPLAY_AUDIT_SQL = """
SELECT label, min(key) AS key, count(*)::BIGINT AS deliveries, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM generated_events GROUP BY label HAVING count(*) > 1
"""
