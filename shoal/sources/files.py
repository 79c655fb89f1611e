"""File sources and sinks: text lines, headerless CSV, space-separated output, line streams
and database tables."""

from __future__ import annotations

from typing import Any, Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under `path`, column `value` (newline removed)."""
    return spark.read.text(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Headerless comma-separated rows with a fixed schema; a malformed row fails the read."""
    return spark.read.schema(schema).csv(path, header=False, mode="FAILFAST")


def write_csv(df: DataFrame, path: str, sep: str = " ", line_sep: str = "\n",
              mode: str = "overwrite") -> None:
    """Write rows as `sep`-separated text lines ending in `line_sep`, no header."""
    df.write.mode(mode).csv(path, sep=sep, lineSep=line_sep, header=False)


def format_lines(df: DataFrame, template: str, *cols: str | Column) -> DataFrame:
    """One formatted text line per row, e.g. format_lines(df, "sink result: %s", "text")."""
    args = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.format_string(template, *args).alias("value"))


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column table of text lines to a text folder."""
    df.write.mode(mode).text(path)


def read_line_stream(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder as an unbounded stream of rows.

    With a schema the files are read as Parquet rows (for example `seq, ts, line`); without
    one each line of a new text file is a row with column `value`. The file source is
    replayable and records its progress in the query checkpoint, so a restarted query neither
    loses nor repeats lines.
    """
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if schema is None:
        return reader.text(path, lineSep="\n")
    return reader.schema(schema).parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append") -> None:
    """Append rows to a database table through JDBC."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})


def jdbc_batch_sink(connect: Callable[[], Any], url: str, table: str,
                    properties: dict[str, str] | None = None) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` sink that appends each micro-batch to a database table exactly once.

    The executors write a batch to the staging table `<table>_staging`. Then one transaction over
    the connection that `connect` opens (Python DB API) moves the rows to `table` and records the
    batch id in `<table>_batches` (one column, `batch_id`). A batch whose id is recorded is
    skipped; one that failed before left nothing in `table`. Any database error fails the batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        connection = connect()
        try:
            cursor = connection.cursor()
            cursor.execute(f"SELECT count(*) FROM {table}_batches WHERE batch_id = {int(batch_id)}")
            if cursor.fetchone()[0]:
                return
            write_jdbc(batch, url, f"{table}_staging", properties, mode="overwrite")
            names = ", ".join(f'"{c}"' for c in batch.columns)
            cursor.execute(f"INSERT INTO {table} ({names}) SELECT {names} FROM {table}_staging")
            cursor.execute(f"INSERT INTO {table}_batches (batch_id) VALUES ({int(batch_id)})")
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    return write
