"""Running stream queries that resume after a stop, and sinks that stay exactly-once."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_resumable(df: DataFrame, checkpoint: str, sink: str | Callable = "parquet",
                  path: str | None = None, output_mode: str = "append",
                  trigger: dict | None = None, name: str | None = None,
                  options: dict | None = None) -> StreamingQuery:
    """Start a stream whose progress, source offsets and operator state live in `checkpoint`.

    Stopping and starting again with the same checkpoint resumes where it stopped: the file
    and Kafka sources replay from their saved offsets, state stores restore open windows and
    per-key state, and the file sink's log keeps each micro-batch once. `sink` is a format name
    or a `foreachBatch` function; `trigger` is passed to `trigger(...)`, for example
    {"processingTime": "60 seconds"} or {"availableNow": True}.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer = writer.trigger(**(trigger or {"processingTime": "60 seconds"}))
    if callable(sink):
        return writer.foreachBatch(sink).start()
    writer = writer.format(sink)
    return writer.start(path) if path else writer.start()


def split_sink(accepted_path: str, quarantine_path: str, flag: str = "accepted",
               quarantine_columns: Sequence[str] | None = None
               ) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` sink writing accepted rows and set-aside rows to two tables.

    Each micro-batch goes to its own `batch=<id>` folder in both tables, so a batch replayed
    after a restart overwrites its own output instead of adding rows twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.filter(F.col(flag)).drop(flag)
        bad = batch.filter(~F.col(flag))
        if quarantine_columns:
            bad = bad.select(*quarantine_columns)
        good.write.mode("overwrite").parquet(f"{accepted_path.rstrip('/')}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch={batch_id}")
        batch.unpersist()
    return write
