"""The stream forms of the jobs.

Inputs arrive as new files in folders (the replayable stand-in for a socket feed) or as topic
rows with the Kafka schema (`shoal.sources.topics.topic_stream` for a live cluster, or a
folder of captured messages). Every job reuses the batch operators where Spark allows them on
streams, and the per-key state operators of `shoal.streaming.state` where order matters.
Run them with `shoal.streaming.run.run_resumable` and a checkpoint folder.

No row is lost for being late. Of sources that can deliver a row twice, `first_arrivals` keeps the
first, however late the other comes. Counts per window run in update mode into a `keyed_table_sink`,
where a late row corrects its window. To get each window once instead, when it closes, give the
source a watermark (`delay`): that drops the rows which come later still.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoal.plans import fish, keyed, markers
from shoal.plans.topics import latest_values_of
from shoal.plans.words import STREAM_WINDOW, pair_line, whitespace_pairs_of, word_window_counts_of
from shoal.sources.files import read_line_stream
from shoal.sources.topics import record_texts
from shoal.streaming.run import run_resumable
from shoal.streaming.tables import (Sink, keyed_table_sink, latest_mark, prepare, printing_sink,
                                    read_new_rows, rows_sink)
from shoal.streaming.state import (first_arrivals, quiet_window_counts, stream_count_window_average,
                                   stream_running_fold, stream_running_max, stream_running_max_by,
                                   stream_split_on_marker)
from shoal.streaming.time import with_time
from shoal.functions.encoding import utf8_text
from shoal.operators.routing import fish_state
from shoal.operators.windows import window_aggregate, window_join

FISH_LINE_SCHEMA = "seq BIGINT, ts TIMESTAMP, line STRING"
TOPIC_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                "timestamp TIMESTAMP, timestampType INT")
TEXT_LINE_SCHEMA = "line_id BIGINT, file STRING, line_no INT, ts TIMESTAMP, line STRING"
KEYED_LINE_SCHEMA = "seq BIGINT, ts TIMESTAMP, line STRING"
MARKER_LINE_SCHEMA = "seq BIGINT, ts TIMESTAMP, channel BIGINT, line STRING"
GENERATED_SCHEMA = "key BIGINT, label STRING, payload STRING, one INT, ts TIMESTAMP"
ROUTED_SCHEMA = ("input STRING, partition INT, position BIGINT, ts TIMESTAMP, name STRING, "
                 "a BIGINT, b BIGINT, route STRING")


def topic_rows(spark: SparkSession, path: str) -> DataFrame:
    """Captured topic messages in a folder, read as a stream of Kafka-schema rows."""
    return read_line_stream(spark, path, TOPIC_SCHEMA)


def new_messages(messages: DataFrame) -> DataFrame:
    """Each message once, however late a copy comes."""
    return first_arrivals(messages, ["topic", "partition"], "offset")


def _watched(df: DataFrame, ts: str, delay: str | None) -> DataFrame:
    return with_time(df, delay, ts, ts) if delay else df


# ---- the multi-stream fish job ------------------------------------------------------------

def _all_fish_lines(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Socket lines (seq, ts, line) and topic messages, each once, as rows of one form."""
    topic = new_messages(messages.filter(F.col("topic").isin(list(fish.FISH_TOPICS))))
    return fish.socket_lines(lines).unionByName(fish.message_lines(topic))


def stage_routed_fish(spark: SparkSession, lines_dir: str, topics_dir: str) -> DataFrame:
    """The merged, parsed, filtered and routed stream that every branch reads once a
    `rows_sink` has stored it."""
    lines = read_line_stream(spark, lines_dir, FISH_LINE_SCHEMA)
    return fish.route_fish(fish.validate_fish(_all_fish_lines(lines, topic_rows(spark, topics_dir))))


def staged_fish(spark: SparkSession, staged_dir: str, delay: str | None = None) -> DataFrame:
    """The stored routed rows as a stream; with `delay`, windows close that long after the newest
    row, and later rows are dropped."""
    return _watched(read_new_rows(spark, staged_dir, ROUTED_SCHEMA), "ts", delay)


def fish_window_count_stream(staged: DataFrame) -> DataFrame:
    """Rows per name and 20 s window."""
    return fish.name_window_counts(staged)


def fish_window_sum_stream(staged: DataFrame) -> DataFrame:
    return fish.name_window_sums(staged)


def first_route_sum_stream(staged: DataFrame) -> DataFrame:
    """Per 20 s window, the sum of a over first-route rows."""
    return fish.first_route_sum(staged)


def third_route_reduce_stream(staged: DataFrame, doubling: bool = False) -> DataFrame:
    return fish.third_route_reduce(staged, doubling)


def route_join_stream(staged_left: DataFrame, staged_right: DataFrame) -> DataFrame:
    """Window join of two reads of the staged rows. Without watermarks, both stay in state."""
    left = staged_left.filter(F.col("route") == "third")
    right = staged_right.filter(F.col("route") == "third")
    out = window_join(left, right, "name", "ts", fish.WINDOW, {
        "name": F.col("l.name"), "count": F.col("l.a") + F.col("r.a"),
        "timestamp": F.col("r.b")})
    return out


MERGED_ORDER = ["_t", "_input", "partition", "position"]


def _in_merged_order(staged: DataFrame, route: str) -> DataFrame:
    rows = staged.filter(F.col("route") == route)
    return (rows.withColumn("_t", F.unix_micros("ts"))
            .withColumn("_input", fish.input_rank(F.col("input"))))


def second_route_max_stream(staged: DataFrame) -> DataFrame:
    """Running max of a per name, timestamp from the name's first row."""
    out = stream_running_max(_in_merged_order(staged, "second"), "name", MERGED_ORDER, "a", "b")
    return out.withColumnRenamed("a", "count").withColumnRenamed("b", "timestamp")


def third_route_fold_stream(staged: DataFrame) -> DataFrame:
    """Running fold per name from the seed, one row per input row."""
    text, a0, b0 = fish.FOLD_SEED
    return stream_running_fold(_in_merged_order(staged, "third"), "name", MERGED_ORDER,
                               text, a0, b0)


def third_route_max_stream(staged: DataFrame) -> DataFrame:
    """Running max of b per name, a from the name's first row."""
    return stream_running_max(_in_merged_order(staged, "third"), "name", MERGED_ORDER, "b", "a").select(
        "input", "partition", "position", "name", "a", "b")


def third_route_max_by_stream(staged: DataFrame) -> DataFrame:
    """Per name, the earliest row with the largest b so far."""
    return stream_running_max_by(_in_merged_order(staged, "third"), "name", MERGED_ORDER,
                                 "b", "a")


# ---- keyed and marker feeds ---------------------------------------------------------------

def keyed_average_stream(spark: SparkSession, lines_dir: str, n: int = keyed.GROUP_SIZE
                         ) -> DataFrame:
    """Averages of complete groups of n values per key, each emitted once when it completes."""
    lines = read_line_stream(spark, lines_dir, KEYED_LINE_SCHEMA)
    pairs = keyed.validate_pairs(lines).filter("accepted").select("seq", "key", "value")
    return stream_count_window_average(pairs, "key", "value", "seq", n)


def marker_segment_stream(spark: SparkSession, lines_dir: str, by_channel: bool = False
                          ) -> DataFrame:
    """Closed marker segments; the open buffer is state and survives restarts."""
    lines = read_line_stream(spark, lines_dir, MARKER_LINE_SCHEMA)
    values = markers.validate_markers(lines).filter("accepted").select("seq", "channel", "value")
    if by_channel:
        values = values.filter(F.col("channel").isNotNull())
        return stream_split_on_marker(values, "value", "seq", markers.MARKER, key="channel")
    return stream_split_on_marker(values.drop("channel"), "value", "seq", markers.MARKER)


def result_line(*cols: str) -> Column:
    """A printed result, `sink result: <value>`, with `: ` between several values."""
    return F.concat(F.lit("sink result: "), F.concat_ws(": ", *[F.col(c).cast("string") for c in cols]))


def run_keyed_averages(spark: SparkSession, lines_dir: str, root: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Store every average in `<root>/averages` and print it to `<root>/printed`."""
    sink = printing_sink(rows_sink(f"{root}/averages"), f"{root}/printed", result_line("key", "average"))
    return run_resumable(keyed_average_stream(spark, lines_dir), checkpoint, sink, trigger=trigger)


def run_marker_segments(spark: SparkSession, lines_dir: str, root: str, checkpoint: str,
                        by_channel: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Store every closed segment in `<root>/segments` and print it to `<root>/printed`."""
    sink = printing_sink(rows_sink(f"{root}/segments"), f"{root}/printed", result_line("text"))
    return run_resumable(marker_segment_stream(spark, lines_dir, by_channel), checkpoint, sink, trigger=trigger)


# ---- text streams -------------------------------------------------------------------------

def text_line_stream(spark: SparkSession, lines_dir: str) -> DataFrame:
    return read_line_stream(spark, lines_dir, TEXT_LINE_SCHEMA)


def word_pair_stream(lines: DataFrame) -> DataFrame:
    """(word, 1) pairs of every line, and the printed form `(word,1)` in `value`."""
    pairs = whitespace_pairs_of(lines)
    return pairs.withColumn("value", pair_line(F.col("word")))


def word_total_stream(lines: DataFrame) -> DataFrame:
    """All-time count per word; run in update mode into `keyed_table_sink`."""
    pairs = whitespace_pairs_of(lines, keep=())
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_window_stream(lines: DataFrame, delay: str | None = None) -> DataFrame:
    """Word counts per 30 s window."""
    return word_window_counts_of(_watched(lines, "ts", delay))


# ---- topics and the counting source -------------------------------------------------------

def message_count_stream(messages: DataFrame, topic: str = "tank-notes",
                         delay: str | None = None) -> DataFrame:
    """Each distinct message text per 60 s window of message time. `messages` holds each message
    once, as a stored table of `new_messages` does."""
    msgs = _watched(messages, "timestamp", delay).filter(F.col("topic") == topic)
    msgs = msgs.filter(F.col("value").isNotNull()).withColumn("message", utf8_text(F.col("value")))
    out = window_aggregate(msgs, ["message"], "timestamp", "60 seconds",
                           [F.count(F.lit(1)).alias("count")])
    return out.select("window_start", "window_end", "message", "count")


def topic_record_stream(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Each message once, with metadata and text key and value."""
    return record_texts(new_messages(messages if topic is None else messages.filter(F.col("topic") == topic)))


def latest_value_stream(messages: DataFrame) -> DataFrame:
    """The latest value per topic, partition and key, where null tells that the key is gone."""
    return latest_values_of(messages)


def run_latest_values(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep keyed topics as the table `path` (`read_keyed_table`): each update replaces the row of its
    key, and a message without a value deletes it."""
    sink = keyed_table_sink(path, ["topic", "partition", "key"], removed="value IS NULL")
    return run_resumable(latest_value_stream(messages), checkpoint, sink, output_mode="update", trigger=trigger)


def new_labels(events: DataFrame) -> DataFrame:
    """Each generated row once, at its first arrival: a source that restarts sends its last rows again.

    Labels count up, so they are remembered as intervals of the number that they end with.
    """
    parts = [F.regexp_extract("label", r"(?s)\A(.*?)((?:0|[1-9][0-9]{0,17})?)\z", k) for k in (1, 2)]
    number = F.coalesce(parts[1].try_cast("long"), F.lit(-1))
    return first_arrivals(events.withColumns({"_stem": parts[0], "_at": number}), ["_stem"], "_at", "ts").drop("_stem", "_at")


def sequence_count_stream(events: DataFrame, delay: str | None = None) -> DataFrame:
    """Labels per key and 60 s window; `events` holds each label once."""
    out = window_aggregate(_watched(events, "ts", delay), ["key"], "ts", "60 seconds",
                           [F.count(F.lit(1)).alias("count")])
    return out.select("key", "window_start", "window_end", "count")


def sequence_total_stream(events: DataFrame) -> DataFrame:
    """The running total of labels over the whole job (complete output mode)."""
    return events.groupBy().agg(F.count(F.lit(1)).alias("total"))


def _stored_first(spark: SparkSession, rows: DataFrame, checkpoint: str, path: str,
                  trigger: dict | None) -> StreamingQuery:
    """Start storing `rows` at `path`, from where other queries read them. A run that ends with
    the available rows is awaited, so that the others find all of them."""
    prepare(spark, path)
    query = run_resumable(rows, checkpoint, rows_sink(path), trigger=trigger)
    if trigger and trigger.get("availableNow"):
        query.awaitTermination()
    return query


def run_message_counts(spark: SparkSession, messages: DataFrame, root: str, checkpoint_root: str,
                       topic: str = "tank-notes", trigger: dict | None = None) -> dict:
    """Store the messages of a topic once each in `<root>/messages`, keep their counts per window and
    text in the table `<root>/counts`, and print each count to `<root>/printed` whenever it changes."""
    own = new_messages(messages.filter(F.col("topic") == topic))
    stored = _stored_first(spark, own, f"{checkpoint_root}/messages", f"{root}/messages", trigger)
    counts = message_count_stream(read_new_rows(spark, f"{root}/messages", TOPIC_SCHEMA), topic)
    sink = printing_sink(keyed_table_sink(f"{root}/counts", ["window_start", "message"]),
                         f"{root}/printed", result_line("message", "count"))
    return {"messages": stored, "counts": run_resumable(
        counts, f"{checkpoint_root}/counts", sink, output_mode="update", trigger=trigger)}


def run_sequence_counts(spark: SparkSession, events: DataFrame, root: str, checkpoint_root: str,
                        trigger: dict | None = None) -> dict:
    """The counting job from its source to its counts: `events` (such as `sequence_stream`) are
    stored once each, counted per key and 60 s window in the table `<root>/counts`, and each count is
    printed to `<root>/printed` whenever it changes.

    Progress is saved with every micro-batch, by default every 6 seconds. Returns both queries.
    """
    trigger = trigger or {"processingTime": "6 seconds"}
    stored = _stored_first(spark, new_labels(events), f"{checkpoint_root}/events", f"{root}/events", trigger)
    counts = sequence_count_stream(read_new_rows(spark, f"{root}/events", GENERATED_SCHEMA))
    sink = printing_sink(keyed_table_sink(f"{root}/counts", ["key", "window_start"]),
                         f"{root}/printed", result_line("key", "count"))
    return {"events": stored, "counts": run_resumable(
        counts, f"{checkpoint_root}/counts", sink, output_mode="update", trigger=trigger)}


def run_word_table(lines: DataFrame, checkpoint: str, sink: Sink, quiet: str = "1 minute",
                   trigger: dict | None = None) -> StreamingQuery:
    """Append the word counts of each 30 s window to a database table with the columns `word` and
    `count`, once no line of the window has come for the time `quiet`. `sink` is a `jdbc_batch_sink`.

    No newer lines are needed, so the last windows reach the table too. A line that comes later still
    is not lost: its words are added as further rows.
    """
    pairs = whitespace_pairs_of(lines, keep=("ts",))
    counts = quiet_window_counts(pairs, "word", "ts", STREAM_WINDOW, quiet)
    return run_resumable(counts.select("word", "count"), checkpoint, sink, output_mode="update",
                         trigger=trigger or {"processingTime": "10 seconds"})


# ---- late rows and the whole multi-stream job ---------------------------------------------

def late_rows_sink(kept_path: str, late_path: str, delay_seconds: int = fish.LATE_DELAY_SECONDS) -> Sink:
    """Part socket fish rows into those that a watermark keeps and those that it drops, both with
    their window. The watermark moves row by row, in seq order within a micro-batch."""
    kept, late = rows_sink(kept_path), rows_sink(late_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        newest = latest_mark(batch.sparkSession, late_path, batch_id)
        flagged = fish.flag_late_rows(batch, delay_seconds, newest=newest).persist()
        late(flagged.filter("late").drop("late"), batch_id)
        kept(flagged.filter("NOT late").drop("late"), batch_id)
        own = flagged.agg(F.max(F.unix_micros("ts"))).first()[0]
        newest = max((t for t in (own, newest) if t is not None), default=None)
        latest_mark(batch.sparkSession, late_path, batch_id + 1, newest)
        flagged.unpersist()

    return write


def run_late_fish_counts(spark: SparkSession, lines_dir: str, root: str, checkpoint_root: str,
                         delay_seconds: int = fish.LATE_DELAY_SECONDS, trigger: dict | None = None) -> dict:
    """Count socket fish rows per name and 20 s window in the table `<root>/counts`, while the rows
    that come behind the watermark go to the side table `<root>/late`."""
    prepare(spark, f"{root}/kept")
    rows = fish.timed_fish(read_line_stream(spark, lines_dir, FISH_LINE_SCHEMA))
    split = run_resumable(rows, f"{checkpoint_root}/split",
                          late_rows_sink(f"{root}/kept", f"{root}/late", delay_seconds), trigger=trigger)
    if trigger and trigger.get("availableNow"):
        split.awaitTermination()
    kept = read_new_rows(spark, f"{root}/kept", "name STRING, window_start TIMESTAMP, window_end TIMESTAMP")
    counts = kept.groupBy("name", "window_start", "window_end").agg(F.count("*").alias("count"))
    return {"split": split, "counts": run_resumable(
        counts, f"{checkpoint_root}/counts", keyed_table_sink(f"{root}/counts", ["name", "window_start"]),
        output_mode="update", trigger=trigger)}


PRINTED = ("first_route_window_sum", "dozens_window_join", "second_route_running_max", "third_route_running_max",
           "third_route_running_max_by", "third_route_window_cascade")


def run_multi_stream(spark: SparkSession, lines_dir: str, topics_dir: str, out_root: str,
                     checkpoint_root: str, trigger: dict | None = None) -> dict:
    """Start the whole fish job: one query stores the routed rows, and each branch is its own
    query reading them. Returns the started queries by branch name.

    Windows and latest states are tables with one row per key (`read_keyed_table`), so late rows
    correct them; the other branches add rows. The lines of the printing branches go to
    `<out_root>/printed/<branch>`, where a window is printed again whenever it changes. Each query has its own checkpoint under
    `checkpoint_root`, so every branch resumes on its own after a stop.
    """
    root, ckpt = out_root.rstrip("/"), checkpoint_root.rstrip("/")
    staged = f"{root}/staged"
    queries = {"staged": _stored_first(spark, stage_routed_fish(spark, lines_dir, topics_dir),
                                       f"{ckpt}/staged", staged, trigger)}
    rows = lambda: staged_fish(spark, staged)

    def shown(name: str, sink: Sink) -> Sink:
        return printing_sink(sink, f"{root}/printed/{name}", fish.printed_line(name)) if name in PRINTED else sink

    tables = {
        "first_route_window_sum": (first_route_sum_stream(rows()), ["window_start"]),
        "fish_window_count": (fish_window_count_stream(rows()), ["name", "window_start"]),
        "fish_window_sum": (fish_window_sum_stream(rows()), ["name", "window_start"]),
        "third_route_window_reduce": (third_route_reduce_stream(rows()), ["name", "window_start"]),
        "third_route_window_cascade": (third_route_cascade_stream(rows()), ["window_start"]),
        "second_route_latest_max": (fish.second_route_latest(rows()), ["name"]),
        "third_route_latest_fold": (fish.third_route_fold_states(rows()), ["key"]),
        "third_route_latest_max_by": (fish.third_route_latest_max_by_of(rows()), ["name"]),
    }
    for name, (df, keys) in tables.items():
        queries[name] = run_resumable(df, f"{ckpt}/{name}", shown(name, keyed_table_sink(f"{root}/{name}", keys)),
                                      output_mode="update", trigger=trigger)
    added = {
        "dozens_window_join": route_join_stream(rows(), rows()),
        "second_route_running_max": second_route_max_stream(rows()),
        "third_route_running_fold": third_route_fold_stream(rows()),
        "third_route_running_max": third_route_max_stream(rows()),
        "third_route_running_max_by": third_route_max_by_stream(rows()),
        "fish_state_lines": fish.second_route_record_lines(rows()),
    }
    for name, df in added.items():
        queries[name] = run_resumable(df, f"{ckpt}/{name}", shown(name, rows_sink(f"{root}/{name}")), trigger=trigger)
    return queries


def fish_validation_stream(spark: SparkSession, lines_dir: str, topics_dir: str) -> DataFrame:
    """Every socket line and fish topic message, parsed or set aside with a reason. Store it with
    `run.split_sink` in separate tables."""
    lines = read_line_stream(spark, lines_dir, FISH_LINE_SCHEMA)
    return fish.validate_fish(_all_fish_lines(lines, topic_rows(spark, topics_dir)))


def third_route_cascade_stream(staged: DataFrame) -> DataFrame:
    """Per 20 s window, the counts of the keyed reduce summed across names, with the state of the
    smallest name. The sums of all names make up the sum of all rows, so one aggregation does."""
    third = staged.filter(F.col("route") == "third")
    # Smallest name first, then its last row: negated order columns turn the latest to the front.
    front = F.struct("name", *[(-c).alias(f"o{i}") for i, c in enumerate(fish.merged_order())])
    first = F.min_by(fish_state(F.col("name"), F.col("a"), F.col("b")), front)
    out = window_aggregate(third, [], "ts", fish.WINDOW, [
        F.min("name").alias("name"), F.sum("a").alias("count"), first.alias("state")])
    return out.select("window_start", "window_end", "name", "count", "state")
