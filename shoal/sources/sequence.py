"""The counting source: rows (key, label, payload, one) numbered from 0.

The key is a seeded 64-bit hash of the row number, so a replay after a restart produces exactly
the same rows, and the number itself is the stream's source offset, so the count continues
where it stopped instead of starting again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABEL_PREFIX = "hello-"
PAYLOAD = "generated payload row; constant filler text for the window counter job"


def _rows(numbers: DataFrame, n: str, seed: int) -> DataFrame:
    return numbers.select(F.xxhash64(F.col(n), F.lit(seed)).alias("key"),
                          F.concat(F.lit(LABEL_PREFIX), F.col(n).cast("string")).alias("label"),
                          F.lit(PAYLOAD).alias("payload"), F.lit(1).alias("one"))


def sequence_rows(spark: SparkSession, rows: int, seed: int = 0, start: int = 0) -> DataFrame:
    """A bounded run of the source: rows start .. start + rows - 1, spread over the cluster."""
    return _rows(spark.range(start, start + rows), "id", seed)


def sequence_stream(spark: SparkSession, rows_per_batch: int, seed: int = 0) -> DataFrame:
    """The unbounded source: `rows_per_batch` rows per micro-batch, numbered on from the last
    checkpointed offset, stamped with the micro-batch time as `ts`."""
    numbers = (spark.readStream.format("rate-micro-batch")
               .option("rowsPerBatch", rows_per_batch).load())
    return _rows(numbers, "value", seed).withColumn("ts", F.current_timestamp())
