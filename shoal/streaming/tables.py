"""Stored tables that streams write exactly once, whatever is stopped or repeated on the way.

Both sinks are `foreachBatch` functions. A micro-batch that Spark hands over again after a crash
changes nothing, because its finished output is found and kept. A table belongs to the stream that
wrote its first batch: batch numbers mean nothing to another stream, so one with a new checkpoint is
refused. Files are only removed if the running process wrote them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Sink = Callable[[DataFrame, int], None]


def _path(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    hadoop, store = _path(spark, path)
    return store.exists(hadoop)


def prepare(spark: SparkSession, path: str) -> None:
    """Make the folder of a table, so that streams can start to read it before its first row."""
    hadoop, store = _path(spark, path)
    store.mkdirs(hadoop)


def _names(spark: SparkSession, path: str) -> list[str]:
    hadoop, store = _path(spark, path)
    return [part.getPath().getName() for part in store.listStatus(hadoop)] if store.exists(hadoop) else []


def _claim(spark: SparkSession, path: str) -> None:
    """Note which stream writes the table, or fail if it is another one than before."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"
    owners = [name.removeprefix("_query-") for name in _names(spark, path) if name.startswith("_query-")]
    if not owners:
        prepare(spark, f"{path}/_query-{query}")
    elif query not in owners:
        raise ValueError(f"{path} was written by a stream with another checkpoint. Go on with that "
                         "checkpoint, or write a new table.")


def latest_mark(spark: SparkSession, path: str, batch_id: int, value: int | None = None) -> int | None:
    """A number that a stream hands from batch to batch, kept in the name of a folder at `path`.

    With `value`, sets what `batch_id` will find; otherwise returns what was set for it or the last
    batch before it.
    """
    if value is not None:
        prepare(spark, f"{path}/_mark/{batch_id}={value}")
        return value
    marks = [tuple(map(int, name.split("="))) for name in _names(spark, f"{path}/_mark")]
    return max((m for m in marks if m[0] <= batch_id), default=(0, None))[1]


def rows_sink(path: str, file_format: str = "parquet") -> Sink:
    """Append the rows of each batch to the table at `path`, or its lines with the format `text`.

    A batch becomes the folder `batch=<id>` in one rename, so streams reading the table see it as a
    whole and once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _claim(spark, path)
        done, ready = f"{path}/batch={batch_id}", f"{path}/_ready/{batch_id}-{uuid4().hex}"
        if exists(spark, done):
            return
        batch.write.format(file_format).save(ready)
        source, store = _path(spark, ready)
        target, _ = _path(spark, done)
        if not store.rename(source, target):
            raise OSError(f"could not move {ready} to {done}")

    return write


def printing_sink(sink: Sink, path: str, line: Column) -> Sink:
    """Hand each batch to `sink`, and append the text `line` of each row to the text table `path`."""
    lines = rows_sink(path, "text")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sink(batch, batch_id)
        lines(batch.select(line.alias("value")), batch_id)
        batch.unpersist()

    return write


def read_new_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table of a `rows_sink` as a stream of its rows, each batch as it is added."""
    # The batch number is in the folder names. Named here, it is known before the first batch.
    return spark.readStream.schema(f"{schema}, batch INT").parquet(path).drop("batch")


@dataclass(frozen=True)
class Part:
    """A folder of a keyed table: the latest row of each key that its batches changed."""

    name: str
    first: int
    last: int


def _parts(spark: SparkSession, path: str) -> list[Part]:
    """The finished parts that make up the table, in the order of their batches. A part that holds
    the batches of others stands for them."""
    found = [Part(name, *map(int, name.split("-")[1:3])) for name in _names(spark, path)
             if name.startswith("part-") and exists(spark, f"{path}/{name}/_SUCCESS")]
    chosen: list[Part] = []
    for part in sorted(found, key=lambda p: (p.first, -p.last, p.name)):
        if not chosen or part.first > chosen[-1].last:
            chosen.append(part)
    return chosen


def _latest(spark: SparkSession, path: str, parts: Sequence[Part]) -> DataFrame:
    """The latest row of each key in these parts, removed keys included."""
    rows = spark.read.parquet(*[f"{path}/{part.name}" for part in parts])
    if len(parts) == 1:
        return rows
    keys = [f.name for f in rows.schema if f.metadata.get("key")]
    fields = {f.name: f.metadata for f in rows.schema}
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), "_batch").alias("_last"))
    last = last.select(*keys, "_last.*")
    return last.select(*[F.col(c).alias(c, metadata=fields[c]) for c in rows.columns])


def keyed_table_sink(path: str, keys: Sequence[str], removed: str = "false") -> Sink:
    """Keep the latest row of each key: rows of a batch replace those with equal `keys`.

    A row for which the condition `removed` holds takes its key out of the table. A batch is written
    as a part of its own, so it costs what its own rows cost. When the parts behind a part have
    grown to its size, they are merged, so a table has few parts and each row is written again only
    when the table doubles. Merged parts go one batch later, so that readers can finish. Read the
    table with `read_keyed_table`. Give the sink streams in update mode, with one row per key.
    """
    keys = list(keys)
    written: set[str] = set()
    outdated: set[str] = set()

    def save(spark: SparkSession, rows: DataFrame, first: int, last: int) -> Part:
        part = Part(f"part-{first}-{last}-{uuid4().hex}", first, last)
        rows.write.parquet(f"{path}/{part.name}")
        written.add(part.name)
        return part

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _claim(spark, path)
        size = lambda part: (lambda hadoop, store: store.getContentSummary(hadoop).getLength())(
            *_path(spark, f"{path}/{part.name}"))
        for name in outdated:
            hadoop, store = _path(spark, f"{path}/{name}")
            store.delete(hadoop, True)
        outdated.clear()
        parts = _parts(spark, path)
        if parts and parts[-1].last >= batch_id:
            return
        rows = batch.select(*[F.col(c).alias(c, metadata={"key": c in keys}) for c in batch.columns],
                            F.coalesce(F.expr(removed), F.lit(False)).alias("_removed"), F.lit(batch_id).cast("long").alias("_batch"))
        parts.append(save(spark, rows, batch_id, batch_id))
        merged, total = 1, size(parts[-1])
        while merged < len(parts) and size(parts[-merged - 1]) <= total:
            total += size(parts[-merged - 1])
            merged += 1
        if merged > 1:
            old = parts[-merged:]
            rows = _latest(spark, path, old)
            # Behind the first part, a removed key must still hide an older row.
            rows = rows.filter("NOT _removed") if merged == len(parts) else rows
            save(spark, rows, old[0].first, batch_id)
            outdated.update(written.intersection(part.name for part in old))

    return write


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table kept by `keyed_table_sink`: one for each key that was not removed."""
    return _latest(spark, path, _parts(spark, path)).filter("NOT _removed").drop("_removed", "_batch")
