"""Partitioned topic logs: readers, a bounded partition fetch and a writer.

Rows follow the Kafka source schema: key BINARY, value BINARY, topic STRING, partition INT,
offset BIGINT, timestamp TIMESTAMP, timestampType INT. The readers below build Kafka sources
(they need the Kafka connector on the classpath); every transform takes a DataFrame of that
schema, so a captured log stored as Parquet works the same way as a live topic.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.encoding import utf8_bytes, utf8_text
from shoal.functions.hashing import hash_partition, string_hash
from shoal.operators.scan import Running, running_aggregates


FETCH_SPAN = 10_000   # offsets that a bounded fetch looks at first


def topic_stream(spark: SparkSession, bootstrap: str, topics: str | list[str],
                 starting: str = "earliest") -> DataFrame:
    """Subscribe to topics as a stream; with no saved position, start at the earliest offset.

    The query checkpoint stores the offsets read, so a restart neither skips nor repeats.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("subscribe", names)
            .option("startingOffsets", starting)
            .load())


def read_topic_values(spark: SparkSession, bootstrap: str, topics: str | list[str],
                      starting: str = "earliest") -> DataFrame:
    """A topic stream reduced to its message values as text (`value`), the form the line jobs
    take."""
    msgs = topic_stream(spark, bootstrap, topics, starting)
    return msgs.select(utf8_text(F.col("value")).alias("value"), "timestamp")


def topic_batch(spark: SparkSession, bootstrap: str, topic: str,
                start_offsets: Mapping[int, int]) -> DataFrame:
    """One bounded read of chosen partitions of a topic from given offsets to the end."""
    import json
    assign = json.dumps({topic: sorted(start_offsets)})
    starting = json.dumps({topic: {str(p): o for p, o in start_offsets.items()}})
    ending = json.dumps({topic: {str(p): -1 for p in start_offsets}})
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("assign", assign)
            .option("startingOffsets", starting)
            .option("endingOffsets", ending)
            .load())


def distinct_messages(messages: DataFrame, topics=None) -> DataFrame:
    """Each (topic, partition, offset) once; a message delivered twice is one message.

    Copies are identical rows, so a distinct is the same as one row per position.
    """
    msgs = messages if topics is None else messages.filter(F.col("topic").isin(list(topics)))
    return msgs.distinct()


def message_bytes() -> Column:
    """Key plus value bytes of a message, a null counting 0."""
    return (F.coalesce(F.octet_length("key"), F.lit(0)) +
            F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint")


def read_records(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages with metadata and key and value as text (invalid UTF-8 becomes U+FFFD)."""
    return record_texts(distinct_messages(messages, None if topic is None else [topic]))


def record_texts(messages: DataFrame) -> DataFrame:
    """Metadata, key and value as text of messages that are each there once."""
    return messages.select("topic", "partition", "offset", utf8_text(F.col("key")).alias("key"),
                       utf8_text(F.col("value")).alias("value"), "timestamp")


def fetch_windows(messages: DataFrame, fetches: Mapping[int, tuple[int, int]], span: int = FETCH_SPAN) -> dict[int, int]:
    """Per partition, an offset behind which a fetch needs no message: what lies between its start and
    there exceeds the budget, or is all there is.

    Windows of offsets grow fourfold until they hold enough bytes. So about as much is read as the
    budgets allow, and not what the partitions hold.
    """
    last = {r.partition: r.last for r in messages.filter(F.col("partition").isin(list(fetches)))
            .groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    ends: dict[int, int] = {p: 0 for p in fetches if last.get(p, -1) < fetches[p][0]}
    while still := [p for p in fetches if p not in ends]:
        until = {p: fetches[p][0] + span for p in still}
        held = _between(messages, {p: fetches[p][0] for p in still}, until)
        sizes = held.select("partition", "offset", message_bytes().alias("bytes")).distinct()
        total = {r.partition: r.total for r in sizes.groupBy("partition").agg(F.sum("bytes").alias("total")).collect()}
        ends |= {p: until[p] for p in still if until[p] > last[p] or total.get(p, 0) > fetches[p][1]}
        span *= 4
    return ends


def _between(messages: DataFrame, starts: Mapping[int, int], ends: Mapping[int, int]) -> DataFrame:
    # Plain comparisons reach the scan, so it can skip what lies outside the offsets.
    return messages.filter(reduce(or_, [
        (F.col("partition") == p) & (F.col("offset") >= start) & (F.col("offset") < ends[p])
        for p, start in starts.items()], F.lit(False)))


def fetch_partitions(messages: DataFrame, topic: str, fetches: Mapping[int, tuple[int, int]]) -> DataFrame:
    """One bounded read: per partition p in `fetches` = {p: (start_offset, max_bytes)}, the
    distinct messages from the start offset in offset order, keeping the longest prefix whose
    running key+value byte total fits the budget.
    """
    budget = F.element_at(F.create_map(*[x for p in fetches for x in (F.lit(p), F.lit(fetches[p][1]))]),
                          F.col("partition"))
    own = messages.filter(F.col("topic") == topic)
    msgs = distinct_messages(_between(own, {p: start for p, (start, _) in fetches.items()}, fetch_windows(own, fetches)))
    msgs = msgs.withColumn("_bytes", message_bytes())
    run = running_aggregates(msgs, ["partition"], [F.col("offset")],
                             [Running("_total", "sum", F.col("_bytes"))])
    kept = run.filter(F.col("_total") <= budget)
    return kept.select("partition", "offset", utf8_text(F.col("value")).alias("value"))


def keyed_messages(df: DataFrame, topic: str, key: Column, value: Column,
                   partitions: int) -> DataFrame:
    """Add message columns for a topic: key and value as UTF-8 bytes, partition by the key's string hash
    (equal keys always land in the same partition)."""
    return df.select("*", F.lit(topic).alias("topic"), utf8_bytes(key).alias("key"),
                     utf8_bytes(value).alias("value"),
                     hash_partition(string_hash(key), partitions).alias("partition"))


def write_topic(df: DataFrame, bootstrap: str | None = None, path: str | None = None) -> None:
    """Publish rows of (topic, key, value, partition): to a Kafka cluster when `bootstrap` is
    given, else as a Parquet log folder partitioned by topic and partition."""
    if bootstrap:
        (df.select("topic", "key", "value", "partition").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap).save())
    elif path:
        df.write.mode("append").partitionBy("topic", "partition").parquet(path)
    else:
        raise ValueError("give a bootstrap server list or a path")
