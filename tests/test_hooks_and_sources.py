"""User hooks, grouped sums and the counting source."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoal.operators.aggregate import grouped_sum
from shoal.operators.hooks import flat_map, stateful_flat_map, window_apply
from shoal.plans.words import run_word_count
from shoal.sources.files import read_csv, write_csv
from shoal.sources.sequence import sequence_rows


def test_grouped_sum(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "k string, v int")
    assert sorted(tuple(r) for r in grouped_sum(df, "k", "v").collect()) == [("a", 4), ("b", 2)]


def test_flat_map_emits_zero_or_more_rows(spark):
    df = spark.createDataFrame([("a b",), ("",), ("c",)], "line string")

    def words(batch: pd.DataFrame) -> pd.DataFrame:
        out = [(w, 1) for line in batch["line"] for w in line.split()]
        return pd.DataFrame(out, columns=["word", "n"])

    got = sorted(tuple(r) for r in flat_map(df, words, "word string, n int").collect())
    assert got == [("a", 1), ("b", 1), ("c", 1)]


def test_window_apply_sees_whole_windows(spark):
    df = spark.createDataFrame([(1, "k", 5), (2, "k", 7), (25, "k", 1)],
                               "t long, k string, v long").withColumn("ts", F.col("t").cast("timestamp"))

    def last_minus_first(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [rows["k"].iloc[0]],
                             "d": [int(rows["v"].iloc[-1] - rows["v"].iloc[0])]})

    got = sorted(tuple(r) for r in window_apply(df, ["k"], "ts", "20 seconds", "t",
                                                last_minus_first, "k string, d long").collect())
    assert got == [("k", 0), ("k", 2)]


def test_stateful_flat_map_counts_to_three(spark):
    df = spark.createDataFrame([(i, 1, v) for i, v in enumerate([3, 5, 8, 4])],
                               "seq long, key long, value long")

    def step(state, row):
        count, total = state
        count, total = count + 1, total + row["value"]
        if count == 3:
            return (0, 0), [(row["key"], total // 3)]
        return (count, total), []

    out = stateful_flat_map(df, "key", "seq", (0, 0), step, "key long, average long",
                            "count long, total long")
    assert [tuple(r) for r in out.collect()] == [(1, 5)]


def test_sequence_rows_are_replayable(spark):
    first = sequence_rows(spark, 5, seed=42).collect()
    again = sequence_rows(spark, 5, seed=42).collect()
    assert first == again
    assert [r.label for r in first] == [f"hello-{i}" for i in range(5)]
    assert {r.one for r in first} == {1}
    more = sequence_rows(spark, 2, seed=42, start=5).collect()
    assert [r.label for r in more] == ["hello-5", "hello-6"]


def test_word_count_job_writes_space_separated_lines(spark, tmp_path):
    src = tmp_path / "text"
    src.mkdir()
    (src / "a.txt").write_text("Hello, hello TEST test_1\ndon't café 陈画\n\n")
    out = tmp_path / "out"
    run_word_count(spark, str(src), str(out))
    lines = sorted(line for f in out.glob("part-*") for line in f.read_text().splitlines())
    assert lines == ["caf 1", "don 1", "hello 2", "t 1", "test_1 1"]


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, 0.5), (2, 0.25)], "page_id bigint, rank double")
    write_csv(df, str(tmp_path / "r"), sep=",")
    back = read_csv(spark, str(tmp_path / "r"), "page_id BIGINT, rank DOUBLE")
    assert sorted(tuple(r) for r in back.collect()) == [(1, 0.5), (2, 0.25)]


def test_line_formats(spark, tmp_path):
    from shoal.sources.files import format_lines, write_lines
    from shoal.plans.fish import printed_line
    from shoal.streaming.jobs import result_line
    df = spark.createDataFrame([("2 3 4 ", "cod", 5, 100)], "text string, name string, a long, b long")
    assert format_lines(df, "sink result: %s", "text").first().value == "sink result: 2 3 4 "
    assert df.select(result_line("name", "a")).first()[0] == "sink result: cod: 5"
    assert df.select(printed_line("third_route_running_max")).first()[0] == "cod, 5, 100"
    assert df.select(result_line("text")).first()[0] == "sink result: 2 3 4 "
    write_lines(format_lines(df, "%s", "name"), str(tmp_path / "lines"))
    assert spark.read.text(str(tmp_path / "lines")).first().value == "cod"


def test_batches_reach_a_database_table_once(spark, tmp_path, monkeypatch):
    """A file database stands in for the real one; Spark's write to it is replaced."""
    import sqlite3
    from shoal.sources import files
    path = str(tmp_path / "words.db")
    with sqlite3.connect(path) as db:
        db.execute("CREATE TABLE words (word TEXT, count INT)")
        db.execute("CREATE TABLE words_batches (batch_id INT)")

    def stage(batch, url, table, properties, mode):
        with sqlite3.connect(path) as db:
            db.execute(f"DROP TABLE IF EXISTS {table}")
            db.execute(f"CREATE TABLE {table} (word TEXT, count INT)")
            db.executemany(f"INSERT INTO {table} VALUES (?, ?)", [tuple(r) for r in batch.collect()])

    class Breaking(sqlite3.Connection):
        """Fails where the batch is recorded, after its rows were moved."""
        def commit(self):
            raise OSError("made up")

    monkeypatch.setattr(files, "write_jdbc", stage)
    df = spark.createDataFrame([("cod", 5), ("eel", 1)], "word string, count long")
    broken = files.jdbc_batch_sink(lambda: sqlite3.connect(path, factory=Breaking), "", "words")
    with pytest.raises(OSError):
        broken(df, 0)
    sink = files.jdbc_batch_sink(lambda: sqlite3.connect(path), "", "words")
    for batch_id in (0, 0, 1, 1):
        sink(df, batch_id)
    with sqlite3.connect(path) as db:
        assert db.execute("SELECT word, sum(count) FROM words GROUP BY word").fetchall() == [("cod", 10), ("eel", 2)]


def test_stateful_flat_map_with_structured_output_on_table_and_stream(spark, tmp_path):
    from decimal import Decimal
    from shoal.streaming.run import run_resumable
    step = lambda state, row: ((state[0] + 1,), [(row["k"], Decimal(row["v"]) / 4, {"n": state[0] + 1})])
    schema = "k string, quarter decimal(10,2), at struct<n:int>"
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("b", 3, 1)], "k string, seq long, v long")
    want = [("a", Decimal("1.25"), (1,)), ("a", Decimal("1.75"), (2,)), ("b", Decimal("0.25"), (1,))]
    got = stateful_flat_map(df, "k", "seq", (0,), step, schema, "n long")
    assert sorted(map(tuple, got.collect())) == want
    df.write.parquet(str(tmp_path / "in"))
    stream = stateful_flat_map(spark.readStream.schema(df.schema).parquet(str(tmp_path / "in")), "k", "seq",
                               (0,), step, schema, "n long")
    run_resumable(stream, str(tmp_path / "ckpt"), path=str(tmp_path / "out"),
                  trigger={"availableNow": True}).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == want
