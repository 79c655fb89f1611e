"""The marker feed: single integers; the marker 1 closes a segment, which is emitted as its
values each followed by one space. Unkeyed (one sequence) or per sending channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.parse import parse_single
from shoal.operators.segments import open_marker_buffer, split_on_marker
from shoal.tables import read_table

MARKER = 1


def validate_markers(marker_lines: DataFrame) -> DataFrame:
    """Parse each whole line as a 64-bit integer."""
    return parse_single(marker_lines, "line").select("seq", "ts", "channel", "value",
                                                    "accepted", "line")


def accepted_markers(marker_lines: DataFrame) -> DataFrame:
    return validate_markers(marker_lines).filter("accepted").select("seq", "channel", "value")


def marker_line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_markers(read_table(spark, base_dir, "marker_lines")).drop("line")


def marker_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed non-empty segments of the whole feed in seq order."""
    rows = accepted_markers(read_table(spark, base_dir, "marker_lines"))
    return split_on_marker(rows, "value", "seq", MARKER)


def marker_open_buffer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values after the last marker of the whole feed."""
    rows = accepted_markers(read_table(spark, base_dir, "marker_lines"))
    return open_marker_buffer(rows, "value", "seq", MARKER)


def _by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = accepted_markers(read_table(spark, base_dir, "marker_lines"))
    return rows.filter(F.col("channel").isNotNull())


def channel_marker_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed non-empty segments per channel (rows without a channel are left out)."""
    return split_on_marker(_by_channel(spark, base_dir), "value", "seq", MARKER, keys=["channel"])


def channel_marker_open_buffers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel, the values after its last marker."""
    return open_marker_buffer(_by_channel(spark, base_dir), "value", "seq", MARKER,
                              keys=["channel"])


def run_marker_validation(spark: SparkSession, base_dir: str, quarantine_path: str) -> DataFrame:
    """Write rejected lines with raw text to a quarantine table; return the accepted rows."""
    checked = validate_markers(read_table(spark, base_dir, "marker_lines"))
    (checked.filter(~F.col("accepted")).select("seq", "ts", "channel", "line")
     .write.mode("overwrite").parquet(quarantine_path))
    return checked.filter("accepted").select("seq", "ts", "channel", "value")


# ---- reference SQL over the input tables (DuckDB dialect), used by the tests --------------

MARKER_LINE_VALIDATION_SQL = """
SELECT seq, ts, channel,
       CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS value,
       regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL
         AS accepted
FROM marker_lines
"""

_SEGMENTS = """
WITH v AS (SELECT seq, channel, CAST(line AS BIGINT) AS value FROM marker_lines
           WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL
           {filter}),
m AS (SELECT seq, channel, value,
             sum(CASE WHEN value = 1 THEN 1 ELSE 0 END)
               OVER ({part} ORDER BY seq ROWS UNBOUNDED PRECEDING)
             - CASE WHEN value = 1 THEN 1 ELSE 0 END AS seg
      FROM v),
closers AS (SELECT {keys} seg, seq AS closed_at FROM m WHERE value = 1),
segs AS (SELECT {keys} seg, string_agg(CAST(value AS VARCHAR) || ' ', '' ORDER BY seq) AS text,
                count(*)::BIGINT AS count
         FROM m WHERE value <> 1 GROUP BY {keys} seg)
"""

MARKER_SEGMENTS_SQL = _SEGMENTS.format(filter="", part="", keys="") + """
SELECT closed_at, text FROM segs JOIN closers USING (seg)
"""

MARKER_OPEN_BUFFER_SQL = _SEGMENTS.format(filter="", part="", keys="") + """
SELECT text AS values, count FROM segs ANTI JOIN closers USING (seg)
"""

CHANNEL_MARKER_SEGMENTS_SQL = _SEGMENTS.format(
    filter="AND channel IS NOT NULL", part="PARTITION BY channel", keys="channel,") + """
SELECT channel, closed_at, text FROM segs JOIN closers USING (channel, seg)
"""

CHANNEL_MARKER_OPEN_BUFFERS_SQL = _SEGMENTS.format(
    filter="AND channel IS NOT NULL", part="PARTITION BY channel", keys="channel,") + """
SELECT channel, text AS values, count FROM segs ANTI JOIN closers USING (channel, seg)
"""
