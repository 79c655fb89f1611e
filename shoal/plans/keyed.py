"""The keyed feed: `key,value` lines; every complete group of three consecutive values of a
key emits its average, truncated toward zero, and partial groups stay in state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.parse import parse_pair
from shoal.operators.segments import count_window_average, count_window_open_state
from shoal.tables import read_table

GROUP_SIZE = 3


def validate_pairs(keyed_lines: DataFrame) -> DataFrame:
    """Parse each line into key and value, or give the reason it is set aside."""
    parsed = parse_pair(keyed_lines, "line")
    return parsed.select("seq", "ts", "key", "value", "accepted", "reason", "line")


def accepted_pairs(keyed_lines: DataFrame) -> DataFrame:
    return validate_pairs(keyed_lines).filter("accepted").select("seq", "ts", "key", "value")


def keyed_line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_pairs(read_table(spark, base_dir, "keyed_lines")).drop("line")


def keyed_averages_of(keyed_lines: DataFrame, n: int = GROUP_SIZE) -> DataFrame:
    rows = accepted_pairs(keyed_lines)
    return count_window_average(rows, "key", "value", [F.col("seq")], n)


def keyed_averages(spark: SparkSession, base_dir: str, n: int = GROUP_SIZE) -> DataFrame:
    """Per key, one average per complete group of n consecutive values."""
    return keyed_averages_of(read_table(spark, base_dir, "keyed_lines"), n)


def keyed_averages_open_state(spark: SparkSession, base_dir: str,
                              n: int = GROUP_SIZE) -> DataFrame:
    """Per key, the count and sum of the group still open after the whole feed."""
    rows = accepted_pairs(read_table(spark, base_dir, "keyed_lines"))
    return count_window_open_state(rows, "key", "value", [F.col("seq")], n)


def run_keyed_validation(spark: SparkSession, base_dir: str, quarantine_path: str) -> DataFrame:
    """Write rejected lines with raw text and reason to a quarantine table; return the
    accepted rows."""
    checked = validate_pairs(read_table(spark, base_dir, "keyed_lines"))
    (checked.filter(~F.col("accepted")).select("seq", "ts", "line", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    return checked.filter("accepted").select("seq", "ts", "key", "value")


# ---- reference SQL over the input tables (DuckDB dialect), used by the tests --------------

_PAIRS = """
WITH f AS (SELECT seq, ts, line,
                  string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM keyed_lines),
v AS (
  SELECT seq, ts, line,
         CASE WHEN line = '' OR regexp_replace(line, ',+$', '') = '' OR len(parts) < 2
              THEN 'fields'
              WHEN NOT (regexp_full_match(parts[1], '[+-]?[0-9]+')
                        AND regexp_full_match(parts[2], '[+-]?[0-9]+')
                        AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL
                        AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL) THEN 'number'
         END AS reason,
         parts
  FROM f)
"""

KEYED_LINE_VALIDATION_SQL = _PAIRS + """
SELECT seq, ts,
       CASE WHEN reason IS NULL THEN CAST(parts[1] AS BIGINT) END AS key,
       CASE WHEN reason IS NULL THEN CAST(parts[2] AS BIGINT) END AS value,
       reason IS NULL AS accepted, reason
FROM v
"""

_GROUPS = _PAIRS + """,
acc AS (SELECT seq, CAST(parts[1] AS BIGINT) AS key, CAST(parts[2] AS BIGINT) AS value
        FROM v WHERE reason IS NULL),
g AS (SELECT key, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 3 + 1 AS group_no,
             value FROM acc),
s AS (SELECT key, group_no, count(*) AS n, CAST(sum(value) AS BIGINT) AS total
      FROM g GROUP BY key, group_no)
"""

KEYED_AVERAGES_SQL = _GROUPS + """
SELECT key, CAST(group_no AS BIGINT) AS group_no,
       CASE WHEN total >= 0 THEN total // 3 ELSE -((-total) // 3) END AS average
FROM s WHERE n = 3
"""

KEYED_AVERAGES_OPEN_STATE_SQL = _GROUPS + """
SELECT key, CAST(n AS BIGINT) AS count, total AS sum FROM s WHERE n < 3
"""
