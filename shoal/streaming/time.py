"""Event time and processing time for streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_time(df: DataFrame, delay: str, ts: str | None = None, out: str = "ts") -> DataFrame:
    """Give a stream a time column and a watermark.

    With `ts` None the time is the processing time (`current_timestamp()` when the row is
    read). Otherwise `ts` is event time. The watermark trails the largest time seen by `delay`;
    windows close, and rows behind it are dropped, once the watermark passes them. Spark needs
    the watermark to emit windowed aggregates in append mode.
    """
    time_col = F.current_timestamp() if ts is None else F.col(ts).cast("timestamp")
    return df.withColumn(out, time_col).withWatermark(out, delay)
