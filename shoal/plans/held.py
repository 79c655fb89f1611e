"""What the keyed-average and marker jobs hold when they are stopped: values that arrived but are not
part of a result yet. A restart without the saved state would lose them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.text import join_values
from shoal.plans import keyed, markers
from shoal.streaming.state import saved_buffers, saved_groups


def _held(rows: DataFrame, job: str, key: Column | None, total: Column | None = None,
          values: Column | None = None) -> DataFrame:
    columns = {"key": (key, "long"), "count": (F.col("count"), "long"), "sum": (total, "long"), "values": (values, "string")}
    return rows.select(F.lit(job).alias("job"), *[
        (F.lit(None) if column is None else column).cast(kind).alias(name) for name, (column, kind) in columns.items()])


def stopped_job_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per job and key, what is left after the whole feed: the number of values, and their sum or
    the values themselves."""
    return reduce(DataFrame.unionByName, [
        _held(keyed.keyed_averages_open_state(spark, base_dir), "keyed_averages", F.col("key"), F.col("sum")),
        _held(markers.marker_open_buffer(spark, base_dir), "marker_segments", None, values=F.col("values")),
        _held(markers.channel_marker_open_buffers(spark, base_dir), "channel_marker_segments", F.col("channel"),
              values=F.col("values")),
    ])


def saved_job_state(spark: SparkSession, averages: str, segments: str, channel_segments: str) -> DataFrame:
    """The same for stopped streams, read from their three checkpoint folders without starting them."""
    buffers = [saved_buffers(spark, c).withColumn("count", F.size("values")) for c in (segments, channel_segments)]
    return reduce(DataFrame.unionByName, [
        _held(saved_groups(spark, averages), "keyed_averages", F.col("key"), F.col("sum")),
        _held(buffers[0], "marker_segments", None, values=join_values(F.col("values"))),
        _held(buffers[1], "channel_marker_segments", F.col("key"), values=join_values(F.col("values"))),
    ])


# ---- reference SQL over the input tables (DuckDB dialect), used by the tests --------------

STOPPED_JOB_STATE_SQL = f"""
SELECT 'keyed_averages' AS job, key, count, CAST(sum AS BIGINT) AS sum, NULL::VARCHAR AS values
FROM ({keyed.KEYED_AVERAGES_OPEN_STATE_SQL})
UNION ALL
SELECT 'marker_segments', NULL, count, NULL, values FROM ({markers.MARKER_OPEN_BUFFER_SQL})
UNION ALL
SELECT 'channel_marker_segments', channel, count, NULL, values FROM ({markers.CHANNEL_MARKER_OPEN_BUFFERS_SQL})
"""
