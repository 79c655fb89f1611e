"""The multi-stream fish job: one socket line feed and two fish topics, merged and routed.

    lines, topic a, topic b -> parse -> union -> drop "test" -> route by name length mod 3
      first          -> global 20 s sum, stamped with the window end
      second         -> record lines; running max of a (other fields from the first row)
      third          -> running fold; running max of b; running max-by b
      third          -> keyed 20 s reduce -> global 20 s cascade
      second + third -> 20 s window join with third

Every branch reads the same routed rows (`routed_fish`). In batch each query here recomputes
them from the raw tables; the streaming job (`shoal.streaming.jobs`) writes them once to a
staged table that every branch stream reads.

The merged order used by all order-dependent branches is: event time, then input (socket,
fish-feed-a, fish-feed-b), then partition, then position (seq or offset).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.encoding import format_record, utf8_text
from shoal.operators.parse import parse_triple
from shoal.operators.routing import exclude_values, fish_route, fish_state, union_all
from shoal.operators.scan import Running, running_aggregates
from shoal.operators.running import (latest_fold, latest_max, latest_max_by, running_fold,
                                     running_max, running_max_by)
from shoal.operators.windows import (global_window_sum, window_aggregate, window_cascade,
                                     window_count, window_join, window_self_join_counts,
                                     window_reduce, window_sum)
from shoal.sources.topics import distinct_messages
from shoal.steps import Steps
from shoal.tables import read_table

# Inputs in merged order: the socket feed first, then the two fish topics.
FISH_INPUTS = ("socket", "fish-feed-a", "fish-feed-b")
FISH_TOPICS = ("fish-feed-a", "fish-feed-b")
SOCKET = "socket"
EXCLUDED_NAME = "test"
WINDOW = "20 seconds"
# Seed of the running fold: text, a, b.
FOLD_SEED = ("test", 1000, 2000)

ROUTED_COLUMNS = ["input", "partition", "position", "ts", "name", "a", "b", "route"]


# ---- inputs -------------------------------------------------------------------------------

def socket_lines(fish_lines: DataFrame) -> DataFrame:
    """Socket feed rows as (input, partition, position, ts, line); partition 0, position seq."""
    return fish_lines.select(F.lit(SOCKET).alias("input"), F.lit(0).alias("partition"),
                             F.col("seq").alias("position"), "ts", "line")


def topic_lines(topic_messages: DataFrame, topics=FISH_TOPICS) -> DataFrame:
    """Fish topic messages as (input, partition, position, ts, line), values read as UTF-8."""
    return message_lines(distinct_messages(
        topic_messages.select("topic", "partition", "offset", "timestamp", "value"), topics))


def message_lines(messages: DataFrame) -> DataFrame:
    """Messages as (input, partition, position, ts, line), values read as UTF-8."""
    return messages.select(F.col("topic").alias("input"), "partition",
                       F.col("offset").alias("position"), F.col("timestamp").alias("ts"),
                       utf8_text(F.col("value")).alias("line"))


def input_rank(input_col: Column) -> Column:
    """Position of the input in the merged order (socket, fish-feed-a, fish-feed-b)."""
    return F.array_position(F.array(*[F.lit(i) for i in FISH_INPUTS]), input_col)


def merged_order() -> list[Column]:
    """The merged order as numeric columns: event time, input, partition, position."""
    return [F.unix_micros(F.col("ts")), input_rank(F.col("input")),
            F.col("partition").cast("bigint"), F.col("position")]


# ---- validation and routing ---------------------------------------------------------------

def validate_fish(lines: DataFrame) -> DataFrame:
    """Parse (input, partition, position, ts, line) rows into name, a, b with a reason."""
    parsed = parse_triple(lines, "line")
    return parsed.select("input", "partition", "position", "ts", "name", "a", "b",
                         "accepted", "reason", "line")


def fish_validation_of(fish_lines: DataFrame, topic_messages: DataFrame) -> DataFrame:
    """Validation of the socket feed and both fish topics together (raw line kept)."""
    return validate_fish(union_all(socket_lines(fish_lines), topic_lines(topic_messages)))


def route_fish(validated: DataFrame) -> DataFrame:
    """Accepted rows without the name `test` (exact), each tagged with its route."""
    kept = exclude_values(validated.filter(F.col("accepted")), "name", [EXCLUDED_NAME])
    return kept.withColumn("route", fish_route(F.col("name"))).select(*ROUTED_COLUMNS)


def routed_fish(fish_lines: DataFrame, topic_messages: DataFrame) -> DataFrame:
    """The merged, filtered and routed fish rows every branch reads."""
    return route_fish(fish_validation_of(fish_lines, topic_messages))


def _routed(spark: SparkSession, base_dir: str) -> DataFrame:
    return routed_fish(read_table(spark, base_dir, "fish_lines"),
                       read_table(spark, base_dir, "topic_messages"))


def _route(df: DataFrame, *routes: str) -> DataFrame:
    return df.filter(F.col("route").isin(list(routes)))


# ---- branches over routed rows ------------------------------------------------------------

def first_route_sum(routed: DataFrame) -> DataFrame:
    """Per 20 s window, the sum of a over all first-route rows, named `final`."""
    return global_window_sum(_route(routed, "first"), "a", "ts", WINDOW)


def second_route_record_lines(routed: DataFrame) -> DataFrame:
    """Second-route rows as fish state record lines."""
    second = _route(routed, "second")
    return second.select("input", "partition", "position",
                         format_record(F.col("name"), F.col("a"), F.col("b")).alias("text"))


def second_route_max(routed: DataFrame, blocks: int | None = None) -> DataFrame:
    """Running max of a per name; timestamp stays the b of the name's first row."""
    rows = _route(routed, "second").select("input", "partition", "position", "ts", "name",
                                           F.col("a").alias("count"), F.col("b").alias("timestamp"))
    out = running_max(rows, "name", "count", merged_order(), keep_first=["timestamp"], blocks=blocks)
    return out.select("input", "partition", "position", "name", "count", "timestamp")


def second_route_latest(routed: DataFrame) -> DataFrame:
    """Latest state per name of `second_route_max`, with its row count."""
    rows = _route(routed, "second").select("input", "partition", "position", "ts", "name",
                                           F.col("a").alias("count"), F.col("b").alias("timestamp"))
    return latest_max(rows, "name", "count", merged_order(), keep_first=["timestamp"])


def third_route_fold(routed: DataFrame, blocks: int | None = None) -> DataFrame:
    """Running fold per name from the seed (test, 1000, 2000)."""
    text, a0, b0 = FOLD_SEED
    out = running_fold(_route(routed, "third"), "name", merged_order(), text,
                       {"a": a0, "b": b0}, text="folded", blocks=blocks)
    return out.select("input", "partition", "position", F.col("folded").alias("name"), "a", "b")


def third_route_fold_states(routed: DataFrame) -> DataFrame:
    """Fold state per name (`key`) after its last row, with the row count."""
    text, a0, b0 = FOLD_SEED
    out = latest_fold(_route(routed, "third"), "name", text, {"a": a0, "b": b0}, text="folded")
    return out.select(F.col("name").alias("key"), F.col("folded").alias("name"), "a", "b", "rows")


def third_route_latest_fold_of(routed: DataFrame) -> DataFrame:
    """The fold states as records; the name of each starts with the seed's."""
    return third_route_fold_states(routed).drop("key")


def third_route_max(routed: DataFrame, blocks: int | None = None) -> DataFrame:
    """Running max of b per name; a stays that of the name's first row."""
    out = running_max(_route(routed, "third"), "name", "b", merged_order(), keep_first=["a"], blocks=blocks)
    return out.select("input", "partition", "position", "name", "a", "b")


def third_route_max_by(routed: DataFrame, blocks: int | None = None) -> DataFrame:
    """Per name, the row with the largest b so far (earliest on ties)."""
    out = running_max_by(_route(routed, "third"), "name", "b", merged_order(), ["a", "b"], blocks=blocks)
    return out.select("input", "partition", "position", "name", "a", "b")


def third_route_latest_max_by_of(routed: DataFrame) -> DataFrame:
    """Per name, the earliest row with the largest b, with its identifiers."""
    return latest_max_by(_route(routed, "third"), "name", "b", merged_order(),
                         ["input", "partition", "position", "a", "b"])


def third_route_reduce(routed: DataFrame, doubling: bool = False) -> DataFrame:
    """Per name and 20 s window: sum of a (or the literal doubling count) and the nested
    record of the window's last row."""
    third = _route(routed, "third")
    state = fish_state(F.col("name"), F.col("a"), F.col("b"))
    return window_reduce(third, "name", "a", state, "ts", WINDOW, merged_order(), doubling)


def third_route_cascade(routed: DataFrame, doubling: bool = False) -> DataFrame:
    """Per 20 s window, the keyed reduce's counts summed across names."""
    out = window_cascade(third_route_reduce(routed, doubling), "name", "count", ["state"])
    return out.select("window_start", "window_end", "name", "count", "state")


def route_join(routed: DataFrame) -> DataFrame:
    """Window join of second+third rows with third rows on name: one row per pair.

    The route is a function of the name, so a second-route row can never meet a third-route name:
    the join is that of the third-route rows with themselves.
    """
    third = _route(routed, "third")
    out = window_join(third, third, "name", "ts", WINDOW, {
        "name": F.col("l.name"),
        "count": F.col("l.a") + F.col("r.a"),
        "timestamp": F.col("r.b"),
    })
    return out.select("window_start", "window_end", "name", "count", "timestamp")


def route_join_pair_counts(routed: DataFrame) -> DataFrame:
    """Per name and window, the number of join pairs and their count total."""
    out = window_self_join_counts(_route(routed, "third"), "name", "ts", WINDOW, "a")
    return out.select("name", "window_start", "window_end", "pairs", "count_sum")


def delay_profile(routed: DataFrame) -> DataFrame:
    """Rows per input and minutes that they came behind the newest earlier row of their input and
    partition, rounded up; 0 is not late."""
    micros = F.unix_micros("ts")
    seen = running_aggregates(routed.select("input", "partition", "position", "ts"), ["input", "partition"],
                              [F.col("position")], [Running("newest", "max", micros)])
    minutes = F.ceil((F.col("newest") - micros) / 60_000_000).cast("bigint")
    return seen.groupBy("input", minutes.alias("minutes")).agg(F.count(F.lit(1)).alias("count"))


def printed_line(branch: str) -> Column:
    """The line that a printing branch of the job shows for a row of its result."""
    record = lambda prefix="": format_record(*[F.col(prefix + c) for c in ("name", "count", "timestamp")])
    plain = lambda *cols: F.concat_ws(", ", *[F.col(c).cast("string") for c in cols])
    return {
        "first_route_window_sum": record,
        "dozens_window_join": record,
        "second_route_running_max": lambda: plain("name", "count", "timestamp"),
        "third_route_running_max": lambda: plain("name", "a", "b"),
        "third_route_running_max_by": lambda: plain("name", "a", "b"),
        "third_route_window_cascade": lambda: F.concat(plain("name", "count"), F.lit(", "), record("state.")),
    }[branch]()


def printed_results(routed: DataFrame) -> DataFrame:
    """Every line that the printing branches of the job show, with the branch it comes from."""
    results = {
        "first_route_window_sum": first_route_sum(routed),
        "dozens_window_join": route_join(routed),
        "second_route_running_max": second_route_max(routed),
        "third_route_running_max": third_route_max(routed),
        "third_route_running_max_by": third_route_max_by(routed),
        "third_route_window_cascade": third_route_cascade(routed),
    }
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(branch).alias("branch"), printed_line(branch).alias("text")) for branch, df in results.items()])


def name_window_counts(routed: DataFrame) -> DataFrame:
    """Rows per name and 20 s window over all routes."""
    return window_count(routed, ["name"], "ts", WINDOW).select(
        "name", "window_start", "window_end", "count")


def name_window_sums(routed: DataFrame) -> DataFrame:
    """Sums of a and b per name and 20 s window over all routes."""
    return window_sum(routed, ["name"], {"sum_a": "a", "sum_b": "b"}, "ts", WINDOW).select(
        "name", "window_start", "window_end", "sum_a", "sum_b")


def route_input_window_counts(routed: DataFrame) -> DataFrame:
    """Rows and distinct names per route, input and 20 s window."""
    out = window_aggregate(routed, ["route", "input"], "ts", WINDOW,
                           [F.count(F.lit(1)).alias("count"),
                            F.count_distinct("name").alias("names")])
    return out.select("route", "input", "window_start", "window_end", "count", "names")


# ---- queries over the input tables --------------------------------------------------------

def fish_line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every socket line and fish topic message, parsed or set aside with a reason."""
    out = fish_validation_of(read_table(spark, base_dir, "fish_lines"),
                             read_table(spark, base_dir, "topic_messages"))
    return out.drop("line")


def fish_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected lines of all inputs with their raw text and the reason."""
    checked = fish_validation_of(read_table(spark, base_dir, "fish_lines"),
                                 read_table(spark, base_dir, "topic_messages"))
    return checked.filter(~F.col("accepted")).select(
        "input", "partition", "position", "ts", F.col("line").alias("raw"), "reason")


def fish_delay_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far fish rows come behind newer ones, to choose the delay that windows wait."""
    return delay_profile(_routed(spark, base_dir))


def multi_stream_printed_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lines of all printing branches, from one stored copy of the routed rows."""
    return printed_results(Steps(spark).save(_routed(spark, base_dir)))


def fish_rejection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per input (socket or fish topic) and reason, how many lines were set aside: a
    data-quality view of the validation step. Inputs with no rejected line have no row."""
    checked = fish_line_validation(spark, base_dir).filter(~F.col("accepted"))
    return checked.groupBy("input", "reason").agg(F.count(F.lit(1)).alias("lines"))


def multi_stream_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged fish rows without `test`, tagged with their route."""
    return _routed(spark, base_dir)


def first_route_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_route_sum(_routed(spark, base_dir))


def fish_state_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return second_route_record_lines(_routed(spark, base_dir))


def second_route_running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return second_route_max(_routed(spark, base_dir))


def second_route_latest_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return second_route_latest(_routed(spark, base_dir))


def third_route_running_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return third_route_fold(_routed(spark, base_dir))


def third_route_latest_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    return third_route_latest_fold_of(_routed(spark, base_dir))


def third_route_running_max(spark: SparkSession, base_dir: str) -> DataFrame:
    return third_route_max(_routed(spark, base_dir))


def third_route_running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return third_route_max_by(_routed(spark, base_dir))


def third_route_latest_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return third_route_latest_max_by_of(_routed(spark, base_dir))


def third_route_window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return third_route_reduce(_routed(spark, base_dir))


def third_route_window_reduce_doubling(spark: SparkSession, base_dir: str) -> DataFrame:
    return third_route_reduce(_routed(spark, base_dir), doubling=True)


def third_route_window_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    return third_route_cascade(_routed(spark, base_dir))


def third_route_window_cascade_doubling(spark: SparkSession, base_dir: str) -> DataFrame:
    return third_route_cascade(_routed(spark, base_dir), doubling=True)


def dozens_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_join(_routed(spark, base_dir))


def dozens_join_pair_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_join_pair_counts(_routed(spark, base_dir))


def fish_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_window_counts(_routed(spark, base_dir))


def fish_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_window_sums(_routed(spark, base_dir))


def route_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_input_window_counts(_routed(spark, base_dir))


# ---- jobs with sinks ----------------------------------------------------------------------

def run_fish_validation(spark: SparkSession, base_dir: str, accepted_path: str,
                        quarantine_path: str) -> None:
    """Write accepted rows to one table and rejected rows, with raw text and reason, to a
    quarantine table (both Parquet, overwritten)."""
    checked = fish_validation_of(read_table(spark, base_dir, "fish_lines"),
                                 read_table(spark, base_dir, "topic_messages"))
    (checked.filter("accepted").drop("accepted", "reason", "line")
     .write.mode("overwrite").parquet(accepted_path))
    (checked.filter(~F.col("accepted"))
     .select("input", "partition", "position", "ts", "line", "reason")
     .write.mode("overwrite").parquet(quarantine_path))


def write_fish_state_lines(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the second-route record lines to a text folder, one line per record."""
    fish_state_lines(spark, base_dir).select("text").write.mode("overwrite").text(path)


# ---- event time with a watermark ----------------------------------------------------------

LATE_DELAY_SECONDS = 60


def flag_late_rows(rows: DataFrame, delay_seconds: int = LATE_DELAY_SECONDS,
                   size: str = WINDOW, newest: int | None = None) -> DataFrame:
    """Add the row's window and `late`: whether a streaming watermark would drop it.

    `newest` is the largest ts before these rows in microseconds, where they continue a feed.

    Taken in `seq` order, the watermark before a row is the largest ts among earlier rows minus
    the delay, and a row is late when its window ends at or before that watermark. The running
    maximum that includes the row itself gives the same answer: when the row raises the maximum
    it equals the row's own ts, which is before its window end. The maximum runs on the
    hot-key-safe scan over the whole feed, blocked by seq.
    """
    micros = F.unix_micros(F.col("ts"))
    run = running_aggregates(rows, [], [F.col("seq")], [Running("_max_ts", "max", micros)])
    run = run.withColumn("_w", F.window("ts", size))
    seen = F.greatest("_max_ts", F.lit(newest).cast("long"))
    late = F.unix_micros(F.col("_w.end")) <= seen - F.lit(delay_seconds * 1_000_000)
    return (run.withColumn("late", late)
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end")).drop("_w", "_max_ts"))


def timed_fish(fish_lines: DataFrame) -> DataFrame:
    """Accepted socket fish rows without `test`."""
    checked = validate_fish(socket_lines(fish_lines)).filter("accepted")
    return exclude_values(checked, "name", [EXCLUDED_NAME]).select(
        F.col("position").alias("seq"), "ts", "name", "a", "b", "line")


def late_flagged_fish(fish_lines: DataFrame, delay_seconds: int = LATE_DELAY_SECONDS) -> DataFrame:
    """Accepted socket fish rows without `test`, with window and late flag."""
    return flag_late_rows(timed_fish(fish_lines), delay_seconds)


def late_fish_window_counts_of(fish_lines: DataFrame, delay_seconds: int = LATE_DELAY_SECONDS) -> DataFrame:
    flagged = late_flagged_fish(fish_lines, delay_seconds).filter(~F.col("late"))
    return flagged.groupBy("name", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"))


def late_fish_window_counts(spark: SparkSession, base_dir: str,
                            delay_seconds: int = LATE_DELAY_SECONDS) -> DataFrame:
    """Per name and 20 s window, counts of socket fish rows kept by the watermark."""
    return late_fish_window_counts_of(read_table(spark, base_dir, "fish_lines"), delay_seconds)


def late_fish_rows(spark: SparkSession, base_dir: str,
                   delay_seconds: int = LATE_DELAY_SECONDS) -> DataFrame:
    """The socket fish rows that `late_fish_window_counts` drops, with the window each missed."""
    late = late_flagged_fish(read_table(spark, base_dir, "fish_lines"), delay_seconds).filter("late")
    return late.select("seq", "ts", "name", "a", "b", "window_start", "window_end")


def run_late_fish_counts(spark: SparkSession, base_dir: str, late_path: str,
                         delay_seconds: int = LATE_DELAY_SECONDS) -> DataFrame:
    """Write the dropped late rows to a side table and return the window counts."""
    flagged = late_flagged_fish(read_table(spark, base_dir, "fish_lines"), delay_seconds)
    flagged.filter("late").write.mode("overwrite").parquet(late_path)
    return late_fish_window_counts_of(read_table(spark, base_dir, "fish_lines"), delay_seconds)


# ---- reference SQL over the input tables (DuckDB dialect), used by the tests --------------
# DuckDB has no lenient UTF-8 decoder: an invalid value is read as escaped text instead. Its
# ASCII bytes (separators, signs, digits) are unchanged, so accept/reject decisions and numbers
# are the same; only a name holding invalid bytes would be spelt differently.

_FISH_PARSED = """
WITH lines AS (
  SELECT 'socket' AS input, 0 AS partition, seq AS position, ts, line FROM fish_lines
  UNION ALL
  SELECT topic, partition, "offset", timestamp,
         CASE WHEN value IS NULL THEN NULL
              WHEN try(decode(value)) IS NULL THEN CAST(value AS VARCHAR)
              ELSE decode(value) END
  FROM (SELECT DISTINCT topic, partition, "offset", timestamp, value FROM topic_messages
        WHERE topic IN ('fish-feed-a', 'fish-feed-b'))),
s AS (SELECT *, regexp_replace(line, '[ \\t\\n\\v\\f\\r]+$', '') AS stripped FROM lines),
f AS (SELECT *, CASE WHEN line = '' THEN ['']
                     WHEN stripped = '' THEN []::VARCHAR[]
                     ELSE string_split_regex(stripped, '[ \\t\\n\\v\\f\\r]') END AS parts FROM s),
v AS (
  SELECT input, partition, position, ts, parts,
         CASE WHEN line IS NULL THEN 'null_value'
              WHEN len(parts) < 3 THEN 'fields'
              WHEN NOT (regexp_full_match(parts[2], '[+-]?[0-9]+')
                        AND regexp_full_match(parts[3], '[+-]?[0-9]+')
                        AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL
                        AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL) THEN 'number'
         END AS reason
  FROM f),
checked AS (
  SELECT input, CAST(partition AS INTEGER) AS partition, position, ts,
         CASE WHEN reason IS NULL THEN parts[1] END AS name,
         CASE WHEN reason IS NULL THEN CAST(parts[2] AS BIGINT) END AS a,
         CASE WHEN reason IS NULL THEN CAST(parts[3] AS BIGINT) END AS b,
         reason IS NULL AS accepted, reason
  FROM v),
routed AS (
  SELECT input, partition, position, ts, name, a, b,
         ['first', 'second', 'third'][
           (length(name) + length(regexp_replace(name, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) % 3
           + 1] AS route,
         CASE input WHEN 'socket' THEN 1 WHEN 'fish-feed-a' THEN 2 ELSE 3 END AS input_rank,
         floor(epoch_us(ts) / 20000000) AS w
  FROM checked WHERE accepted AND name <> 'test')
"""

_WINDOW = """to_timestamp(w * 20) AS window_start, to_timestamp(w * 20 + 20) AS window_end"""
_MERGED = "ORDER BY ts, input_rank, partition, position ROWS UNBOUNDED PRECEDING"

FISH_LINE_VALIDATION_SQL = _FISH_PARSED + "SELECT * FROM checked"

FISH_REJECTION_SUMMARY_SQL = _FISH_PARSED + """
SELECT input, reason, count(*)::BIGINT AS lines FROM checked WHERE NOT accepted
GROUP BY input, reason"""

MULTI_STREAM_ROUTES_SQL = _FISH_PARSED + """
SELECT input, partition, position, ts, name, a, b, route FROM routed"""

FISH_WINDOW_COUNT_SQL = _FISH_PARSED + f"""
SELECT name, {_WINDOW}, count(*)::BIGINT AS count FROM routed GROUP BY name, w"""

FISH_WINDOW_SUM_SQL = _FISH_PARSED + f"""
SELECT name, {_WINDOW}, CAST(sum(a) AS BIGINT) AS sum_a, CAST(sum(b) AS BIGINT) AS sum_b
FROM routed GROUP BY name, w"""

ROUTE_WINDOW_COUNTS_SQL = _FISH_PARSED + f"""
SELECT route, input, {_WINDOW}, count(*)::BIGINT AS count,
       count(DISTINCT name)::BIGINT AS names
FROM routed GROUP BY route, input, w"""

FIRST_ROUTE_WINDOW_SUM_SQL = _FISH_PARSED + f"""
SELECT {_WINDOW}, 'final' AS name, CAST(sum(a) AS BIGINT) AS count,
       CAST((w * 20 + 20) * 1000 AS BIGINT) AS timestamp
FROM routed WHERE route = 'first' GROUP BY w"""

FISH_STATE_LINES_SQL = _FISH_PARSED + """
SELECT input, partition, position,
       'name: ' || name || ', count: ' || CAST(a AS VARCHAR) || ', timestamp: '
         || CAST(b AS VARCHAR) AS text
FROM routed WHERE route = 'second'"""

SECOND_ROUTE_RUNNING_MAX_SQL = _FISH_PARSED + f"""
SELECT input, partition, position, name,
       max(a) OVER (PARTITION BY name {_MERGED}) AS count,
       first_value(b) OVER (PARTITION BY name {_MERGED}) AS timestamp
FROM routed WHERE route = 'second'"""

SECOND_ROUTE_LATEST_MAX_SQL = _FISH_PARSED + """
SELECT name, max(a) AS count, arg_min(b, (ts, input_rank, partition, position)) AS timestamp,
       count(*)::BIGINT AS rows
FROM routed WHERE route = 'second' GROUP BY name"""

THIRD_ROUTE_RUNNING_FOLD_SQL = _FISH_PARSED + f"""
SELECT input, partition, position,
       'test' || repeat(name, CAST(count(*) OVER (PARTITION BY name {_MERGED}) AS INTEGER))
         AS name,
       CAST(1000 + sum(a) OVER (PARTITION BY name {_MERGED}) AS BIGINT) AS a,
       CAST(2000 + sum(b) OVER (PARTITION BY name {_MERGED}) AS BIGINT) AS b
FROM routed WHERE route = 'third'"""

THIRD_ROUTE_LATEST_FOLD_SQL = _FISH_PARSED + """
SELECT 'test' || repeat(name, CAST(count(*) AS INTEGER)) AS name,
       CAST(1000 + sum(a) AS BIGINT) AS a, CAST(2000 + sum(b) AS BIGINT) AS b,
       count(*)::BIGINT AS rows
FROM routed WHERE route = 'third' GROUP BY name"""

THIRD_ROUTE_RUNNING_MAX_SQL = _FISH_PARSED + f"""
SELECT input, partition, position, name,
       first_value(a) OVER (PARTITION BY name {_MERGED}) AS a,
       max(b) OVER (PARTITION BY name {_MERGED}) AS b
FROM routed WHERE route = 'third'"""

THIRD_ROUTE_RUNNING_MAX_BY_SQL = _FISH_PARSED + f""",
best AS (
  SELECT input, partition, position, name,
         max((b, -epoch_us(ts), -input_rank, -partition, -position, a))
           OVER (PARTITION BY name {_MERGED}) AS top
  FROM routed WHERE route = 'third')
SELECT input, partition, position, name, top[6] AS a, top[1] AS b FROM best"""

THIRD_ROUTE_LATEST_MAX_BY_SQL = _FISH_PARSED + """,
best AS (
  SELECT name, max((b, -epoch_us(ts), -input_rank, -partition, -position, a, input)) AS top
  FROM routed WHERE route = 'third' GROUP BY name)
SELECT name, top[7] AS input, CAST(-top[4] AS INTEGER) AS partition, -top[5] AS position,
       top[6] AS a, top[1] AS b
FROM best"""

THIRD_ROUTE_WINDOW_REDUCE_SQL = _FISH_PARSED + f"""
SELECT {_WINDOW}, name, CAST(sum(a) AS BIGINT) AS count,
       arg_max({{'name': name, 'count': a, 'timestamp': b}},
               (ts, input_rank, partition, position)) AS state
FROM routed WHERE route = 'third' GROUP BY name, w"""

THIRD_ROUTE_WINDOW_CASCADE_SQL = _FISH_PARSED + f""",
r AS (
  SELECT w, name, CAST(sum(a) AS BIGINT) AS count,
         arg_max({{'name': name, 'count': a, 'timestamp': b}},
                 (ts, input_rank, partition, position)) AS state
  FROM routed WHERE route = 'third' GROUP BY name, w)
SELECT {_WINDOW}, arg_min(name, name) AS name, CAST(sum(count) AS BIGINT) AS count,
       arg_min(state, name) AS state
FROM r GROUP BY w"""

DOZENS_JOIN_PAIR_COUNTS_SQL = _FISH_PARSED + f""",
side AS (SELECT name, w, count(*) AS n, sum(a) AS s FROM routed WHERE route = 'third'
         GROUP BY name, w)
SELECT name, {_WINDOW}, CAST(n * n AS BIGINT) AS pairs, CAST(2 * n * s AS BIGINT) AS count_sum
FROM side"""

DOZENS_WINDOW_JOIN_SQL = _FISH_PARSED + f""",
t AS (SELECT name, w, a, b FROM routed WHERE route = 'third')
SELECT {_WINDOW}, l.name, l.a + r.a AS count, r.b AS timestamp
FROM t AS l JOIN t AS r USING (name, w)"""

_LATE_FISH = _FISH_PARSED + """,
socket AS (
  SELECT position AS seq, ts, name, a, b, w,
         max(epoch_us(ts)) OVER (ORDER BY position ROWS UNBOUNDED PRECEDING) AS top
  FROM checked JOIN (SELECT input, position, floor(epoch_us(ts) / 20000000) AS w FROM checked)
       USING (input, position)
  WHERE input = 'socket' AND accepted AND name <> 'test')
"""

LATE_FISH_ROWS_SQL = _LATE_FISH + """
SELECT seq, ts, name, a, b, to_timestamp(w * 20) AS window_start, to_timestamp(w * 20 + 20) AS window_end
FROM socket WHERE (w * 20 + 20) * 1000000 <= top - 60000000"""

LATE_FISH_WINDOW_COUNTS_SQL = _LATE_FISH + """
SELECT name, to_timestamp(w * 20) AS window_start, to_timestamp(w * 20 + 20) AS window_end,
       count(*)::BIGINT AS count
FROM socket WHERE (w * 20 + 20) * 1000000 > top - 60000000
GROUP BY name, w"""
