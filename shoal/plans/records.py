"""Binary record file jobs: decode files of fish records, audit them, encode fish rows as
records and check that decoding then encoding gives back each file's bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators.scan import Running, running_aggregates
from shoal.plans.fish import multi_stream_routes, socket_lines, validate_fish
from shoal.sources.records import (FISH_RECORD, audit_files, decode_files, encode_records,
                                   write_record_files)
from shoal.tables import read_table



def decoded_records(files: DataFrame, with_raw: bool = False) -> DataFrame:
    """Fish records of every whole file: path, record_no, seq, event_time, name, reading."""
    out = decode_files(files, FISH_RECORD, with_raw=with_raw)
    out = out.withColumn("event_time", F.timestamp_millis(F.col("millis")))
    cols = ["path", "record_no", "seq", "event_time", "name", "reading"]
    return out.select(*cols, "raw") if with_raw else out.select(*cols)


def record_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    return decoded_records(read_table(spark, base_dir, "record_files"))


def record_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: length, whole records, leftover bytes and status."""
    return audit_files(read_table(spark, base_dir, "record_files")).select(
        "path", "length", "records", "leftover", "status")


def record_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean non-empty file: record count and whether re-encoding gives the same bytes."""
    recs = decoded_records(read_table(spark, base_dir, "record_files"), with_raw=True)
    again = encode_records([F.col("seq"), F.unix_millis("event_time"), F.col("name"),
                            F.col("reading")])
    recs = recs.withColumn("_same", again == F.col("raw"))
    return recs.groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("records"),
                                    F.bool_and("_same").alias("same"))


def encoded_fish(fish_lines: DataFrame) -> DataFrame:
    """Accepted socket fish rows as records: seq, millis (rounded down), name, a as reading."""
    rows = validate_fish(socket_lines(fish_lines)).filter("accepted")
    millis = F.floor(F.unix_micros("ts") / F.lit(1000)).cast("bigint")
    record = encode_records([F.col("position"), millis, F.col("name"),
                             F.col("a").cast("double")])
    out = rows.select(F.col("position").alias("seq"), record.alias("record"))
    return out.withColumn("length", F.octet_length("record"))


def record_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    return encoded_fish(read_table(spark, base_dir, "fish_lines"))


def with_latest_reading(rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Add to each row (`name`, `ts`) the latest reading of its name at that time: `event_time` and
    `reading`, null if there is none that early.

    Both tables form one sequence per name, readings before rows of the same time, and each row takes
    the running maximum of the readings before it. So a busy name is spread like any other. Of several
    readings at one time the one with the largest path and then record number counts.
    """
    taken = F.struct("event_time", "path", "record_no", "reading")
    both = readings.select("name", F.col("event_time").alias("_at"), taken.alias("_taken"), F.lit(None).alias("_row")).unionByName(
        rows.select("name", F.col("ts").alias("_at"), F.lit(None).alias("_taken"), F.struct("*").alias("_row")))
    order = [F.unix_micros("_at"), F.col("_row").isNotNull().cast("int")]
    found = running_aggregates(both, ["name"], order, [Running("_latest", "max", F.col("_taken"))])
    return found.filter("_row IS NOT NULL").select("_row.*", "_latest.event_time", "_latest.reading")


def fish_latest_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each row of the merged fish stream with the latest instrument reading of its name."""
    rows = multi_stream_routes(spark, base_dir).drop("route")
    return with_latest_reading(rows, record_decode(spark, base_dir))


def run_record_decode(spark: SparkSession, files: DataFrame, records_path: str,
                      quarantine_path: str) -> None:
    """Decode a file listing (path, modificationTime, length, content, as the binaryFile source
    gives it), write the records, and quarantine each bad file with its path and reason."""
    decoded_records(files).write.mode("overwrite").parquet(records_path)
    (audit_files(files).filter(F.col("status") == "truncated")
     .select("path", "length", "reason").write.mode("overwrite").parquet(quarantine_path))


def read_record_listing(spark: SparkSession, path: str) -> DataFrame:
    """Binary record files under `path`, each read whole with path, time, length, content."""
    return spark.read.format("binaryFile").load(path)


def run_record_encode(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the encoded fish records back to back into binary files, in seq order."""
    recs = record_encode(spark, base_dir)
    write_record_files(recs.sortWithinPartitions("seq"), path)
