"""Topic log jobs: message counts per window, consumer views of the log, a bounded fetch,
publishing fish lines by key, and checks of partition placement."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.encoding import utf8_text
from shoal.functions.hashing import hash_partition, string_hash
from shoal.operators.scan import Running, running_aggregates
from shoal.operators.windows import window_aggregate
from shoal.plans.fish import fish_validation_of, socket_lines, validate_fish
from shoal.sources.topics import (distinct_messages, fetch_partitions, keyed_messages,
                                  message_bytes, read_records, write_topic)
from shoal.tables import read_table

NOTES_TOPIC = "tank-notes"
COUNTER_TOPIC = "counter-demo"
PUBLISH_TOPIC = "fish-feed-a"
PARTITIONS = 3
MESSAGE_WINDOW = "60 seconds"
# Default bounded fetch: partition -> (start offset, byte budget).
DEFAULT_FETCHES = {0: (0, 1_000_000), 1: (0, 500), 2: (0, 1_000_000)}


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "topic_messages")


def message_counts_of(messages: DataFrame, topic: str = NOTES_TOPIC) -> DataFrame:
    """Count each distinct message text per 60 s window of the message time."""
    msgs = distinct_messages(messages.filter(F.col("topic") == topic)
                             .select("topic", "partition", "offset", "timestamp", "value"))
    msgs = msgs.filter(F.col("value").isNotNull()).withColumn("message", utf8_text(F.col("value")))
    out = window_aggregate(msgs, ["message"], "timestamp", MESSAGE_WINDOW,
                           [F.count(F.lit(1)).alias("count")])
    return out.select("window_start", "window_end", "message", "count")


def message_counts(spark: SparkSession, base_dir: str, topic: str = NOTES_TOPIC) -> DataFrame:
    return message_counts_of(_messages(spark, base_dir), topic)


def topic_record_scan(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    """Every message of a topic (all topics when none is given) once, with its metadata."""
    msgs = _messages(spark, base_dir).select("topic", "partition", "offset", "key", "value",
                                             "timestamp")
    return read_records(msgs, topic)


def partition_fetch(spark: SparkSession, base_dir: str, topic: str = COUNTER_TOPIC,
                    fetches: Mapping[int, tuple[int, int]] | None = None) -> DataFrame:
    """Bounded read of chosen partitions, each limited by a byte budget."""
    msgs = _messages(spark, base_dir).select("topic", "partition", "offset", "key", "value")
    return fetch_partitions(msgs, topic, fetches or DEFAULT_FETCHES)


def topic_publish(spark: SparkSession, base_dir: str, topic: str = PUBLISH_TOPIC,
                  partitions: int = PARTITIONS) -> DataFrame:
    """Accepted socket fish lines as messages keyed by name, placed by the name's hash."""
    checked = validate_fish(socket_lines(read_table(spark, base_dir, "fish_lines")))
    checked = checked.filter("accepted")
    msgs = checked.select(F.col("position").alias("seq"), "name", "line")
    published = keyed_messages(msgs, topic, F.col("name"), F.col("line"), partitions)
    return published.select("seq", "topic", "key", "value", "partition")


def partition_placement_audit(spark: SparkSession, base_dir: str,
                              partitions: int = PARTITIONS) -> DataFrame:
    """Keyed messages stored in another partition than their key's hash places them."""
    msgs = distinct_messages(_messages(spark, base_dir)
                             .select("topic", "partition", "offset", "key")
                             .filter(F.col("key").isNotNull()))
    msgs = msgs.withColumn("key", utf8_text(F.col("key")))
    msgs = msgs.withColumn("expected", hash_partition(string_hash(F.col("key")), partitions))
    return msgs.filter(F.col("partition") != F.col("expected")).select(
        "topic", "partition", "offset", "key", "expected")


def name_string_hash(spark: SparkSession, base_dir: str, partitions: int = PARTITIONS
                     ) -> DataFrame:
    """Per distinct accepted fish name, its 32-bit string hash and partition."""
    checked = fish_validation_of(read_table(spark, base_dir, "fish_lines"),
                                 _messages(spark, base_dir))
    names = checked.filter("accepted").select("name").distinct()
    hashed = names.select("name", string_hash(F.col("name")).alias("hash"))
    return hashed.withColumn("partition", hash_partition(F.col("hash"), partitions))


def repartitioned(messages: DataFrame, partitions: int) -> DataFrame:
    """Every message once, in a partition of `partitions`, with new offsets that count up from 0.

    Keyed messages go where their key's hash places them, others to their old partition modulo the new
    number. Within a new partition, messages keep the order of their old offsets.
    """
    own = F.when(F.col("key").isNull(), F.col("partition") % partitions).otherwise(
        hash_partition(string_hash(utf8_text(F.col("key"))), partitions))
    moved = distinct_messages(messages).select(
        "topic", own.cast("int").alias("partition"), "key", "value", "timestamp",
        F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"))
    numbered = running_aggregates(moved, ["topic", "partition"], [F.col("old_offset"), F.col("old_partition")],
                                  [Running("_number", "sum", F.lit(1).cast("bigint"))])
    return numbered.select("topic", "partition", (F.col("_number") - 1).alias("offset"), "key", "value", "timestamp",
                           "old_partition", "old_offset")


def topic_repartition(spark: SparkSession, base_dir: str, partitions: int = 5) -> DataFrame:
    """The captured topics, moved to another number of partitions."""
    msgs = _messages(spark, base_dir).select("topic", "partition", "offset", "key", "value", "timestamp")
    return repartitioned(msgs, partitions)


def run_topic_repartition(spark: SparkSession, base_dir: str, path: str, partitions: int = 5) -> None:
    """Write the moved topics as a log folder, the messages of each new partition in offset order."""
    moved = topic_repartition(spark, base_dir, partitions)
    ordered = moved.repartitionByRange("topic", "partition", "offset").sortWithinPartitions("topic", "partition", "offset")
    write_topic(ordered, path=path)


def topic_consumer_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: first offset, next offset to read, messages and deliveries."""
    msgs = _messages(spark, base_dir).select("topic", "partition", "offset")
    per_offset = msgs.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"))
    return per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset"),
        F.count(F.lit(1)).alias("messages"), F.sum("_copies").alias("deliveries"))


def topic_duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages delivered more than once: topic, partition, offset and the number of copies.
    A consumer that counts these once is exactly-once; one that counts rows is not."""
    msgs = _messages(spark, base_dir).select("topic", "partition", "offset")
    copies = msgs.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return copies.filter(F.col("copies") > 1)


def latest_values_of(messages: DataFrame) -> DataFrame:
    """Per topic, partition and key, the value at the largest offset, unless that is null.

    The largest offset decides whatever the order of arrival, so repeats change nothing. It runs
    on streams too, in update mode, where a null value tells the table to drop the key.
    """
    last = F.max_by(F.struct("value", "offset", "timestamp"), "offset")
    keyed = messages.filter(F.col("key").isNotNull())
    return keyed.groupBy("topic", "partition", "key").agg(last.alias("last")).select(
        "topic", "partition", "key", "last.value", "last.offset", "last.timestamp")


def topic_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed topics as a table: each key's latest value per partition; a null value deletes it."""
    msgs = _messages(spark, base_dir).select("topic", "partition", "offset", "timestamp", "key", "value")
    return latest_values_of(msgs).filter(F.col("value").isNotNull())


def topic_partition_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and key+value bytes per topic, partition and 60 s window, each message once."""
    msgs = distinct_messages(_messages(spark, base_dir).select(
        "topic", "partition", "offset", "timestamp", "key", "value"))
    msgs = msgs.withColumn("_bytes", message_bytes())
    out = window_aggregate(msgs, ["topic", "partition"], "timestamp", MESSAGE_WINDOW,
                           [F.count(F.lit(1)).alias("count"), F.sum("_bytes").alias("bytes")])
    return out.select("topic", "partition", "window_start", "window_end", "count", "bytes")


# ---- reference SQL over the input tables (DuckDB dialect), used by the tests --------------

TOPIC_CONSUMER_POSITIONS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset")::BIGINT AS messages, count(*)::BIGINT AS deliveries
FROM topic_messages GROUP BY topic, partition
"""

TOPIC_DUPLICATE_DELIVERIES_SQL = """
SELECT topic, partition, "offset", count(*)::BIGINT AS copies
FROM topic_messages GROUP BY topic, partition, "offset" HAVING count(*) > 1
"""

TOPIC_PARTITION_WINDOW_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp, key, value FROM topic_messages)
SELECT topic, partition, to_timestamp(floor(epoch_us(timestamp) / 60000000) * 60) AS window_start,
       to_timestamp(floor(epoch_us(timestamp) / 60000000) * 60 + 60) AS window_end,
       count(*)::BIGINT AS count,
       CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT)
         AS bytes
FROM m GROUP BY ALL
"""
