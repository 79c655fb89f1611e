"""Stream jobs equal their batch forms and resume after a stop without losing or repeating
rows. Input arrives as Parquet files in a folder, several micro-batches per run."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoal.plans import fish, markers, words
from shoal.sources.files import read_line_stream
from shoal.streaming import jobs
from shoal.streaming.run import run_resumable
from shoal.streaming.state import new_numbers, stream_split_on_marker
from shoal.streaming.tables import keyed_table_sink, read_keyed_table, read_new_rows, rows_sink

UTC = dt.timezone.utc


def _write_chunks(table: pa.Table, folder: str, bounds, column: str, start: int = 0):
    os.makedirs(folder, exist_ok=True)
    values = table.column(column)
    for i, (lo, hi) in enumerate(bounds):
        mask = pc.and_(pc.greater_equal(values, lo), pc.less(values, hi))
        pq.write_table(table.filter(mask), os.path.join(folder, f"part-{start + i:04d}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _drain(df, out, ckpt, mode="append", sink="parquet"):
    q = run_resumable(df, ckpt, sink=sink, path=out if isinstance(sink, str) else None,
                      output_mode=mode, trigger={"availableNow": True})
    q.awaitTermination()
    return q


def test_keyed_averages_resume_exactly_once(spark, tmp_path):
    src, out, ckpt = (str(tmp_path / d) for d in ("in", "out", "ckpt"))
    base = dt.datetime(2026, 6, 1, tzinfo=UTC)

    def chunk(name, rows):
        os.makedirs(src, exist_ok=True)
        table = pa.table({"seq": [r[0] for r in rows],
                          "ts": pa.array([base] * len(rows), pa.timestamp("us", tz="UTC")),
                          "line": [r[1] for r in rows]})
        pq.write_table(table, os.path.join(src, name))

    chunk("a.parquet", [(1, "1,3"), (2, "1,5"), (3, "2,-1"), (4, "2,-2"), (5, "bad")])
    _drain(jobs.keyed_average_stream(spark, src), out, ckpt)
    # Stopped after key 1's second value; the rest arrives after the restart.
    chunk("b.parquet", [(6, "2,-4"), (7, "1,8"), (8, "1,4"), (9, "3,9"), (10, "3,9")]
          + [(10 + i, f"4,{i}") for i in range(1, 7)])
    _drain(jobs.keyed_average_stream(spark, src), out, ckpt)
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1, 5), (2, 1, -2), (4, 1, 2), (4, 2, 5)]


def test_marker_segments_stream_equals_batch(spark, tiny, tmp_path):
    table = pq.read_table(f"{tiny}/marker_lines.parquet").sort_by("seq")
    seqs = table.column("seq").to_pylist()
    cut = [seqs[0], seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3], seqs[-1] + 1]
    src = str(tmp_path / "in")
    _write_chunks(table, src, list(zip(cut, cut[1:]))[:2], "seq")
    for by_channel in (False, True):
        out, ckpt = str(tmp_path / f"out{by_channel}"), str(tmp_path / f"ckpt{by_channel}")
        lines = read_line_stream(spark, src, jobs.MARKER_LINE_SCHEMA, files_per_trigger=1)
        values = markers.validate_markers(lines).filter("accepted")
        if by_channel:
            stream = stream_split_on_marker(values.filter("channel IS NOT NULL"), key="channel")
        else:
            stream = stream_split_on_marker(values.drop("channel"))
        _drain(stream, out, ckpt)
        if not by_channel:
            _write_chunks(table, src, list(zip(cut, cut[1:]))[2:], "seq", start=2)
        _drain(stream, out, ckpt)
    batch = markers.marker_segments(spark, tiny)
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "outFalse")).collect()) == \
        sorted(tuple(r) for r in batch.collect())
    batch = markers.channel_marker_segments(spark, tiny)
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "outTrue")).collect()) == \
        sorted(tuple(r) for r in batch.collect())


def test_staged_fish_branches_equal_batch(spark, tiny, tmp_path):
    lines = pq.read_table(f"{tiny}/fish_lines.parquet")
    msgs = pq.read_table(f"{tiny}/topic_messages.parquet")
    lo = min(pc.min(lines.column("ts")).as_py(), pc.min(msgs.column("timestamp")).as_py())
    hi = max(pc.max(lines.column("ts")).as_py(), pc.max(msgs.column("timestamp")).as_py())
    mid = lo + (hi - lo) / 2
    end = hi + dt.timedelta(seconds=1)
    lines_dir, msgs_dir = str(tmp_path / "lines"), str(tmp_path / "msgs")
    staged, ckpt = str(tmp_path / "staged"), str(tmp_path / "ckpt")
    fold_out, fold_ckpt = str(tmp_path / "fold"), str(tmp_path / "ckpt_fold")
    for start, bounds in ((0, [(lo, mid)]), (1, [(mid, end)])):
        _write_chunks(lines, lines_dir, bounds, "ts", start)
        _write_chunks(msgs, msgs_dir, bounds, "timestamp", start)
        _drain(jobs.stage_routed_fish(spark, lines_dir, msgs_dir), staged, ckpt,
               sink=rows_sink(staged))
        # The fold reads each staged time slice as one micro-batch, so arrival is in order
        # and its state carries across the restart.
        _drain(jobs.third_route_fold_stream(read_new_rows(spark, staged, jobs.ROUTED_SCHEMA)),
               fold_out, fold_ckpt)
        for name, branch in (("max", jobs.second_route_max_stream),
                             ("max_by", jobs.third_route_max_by_stream)):
            _drain(branch(read_new_rows(spark, staged, jobs.ROUTED_SCHEMA)),
                   str(tmp_path / name), str(tmp_path / f"ckpt_{name}"))
    assert _rows(spark.read.parquet(staged).drop("batch")) == _rows(fish.multi_stream_routes(spark, tiny))

    # With a delay, the stream emits each window once, when the watermark passes its end.
    q = _drain(jobs.fish_window_count_stream(jobs.staged_fish(spark, staged, "10 minutes")),
               str(tmp_path / "counts"), str(tmp_path / "ckpt_counts"))
    watermark = q.lastProgress["eventTime"].get("watermark")
    closed = fish.fish_window_count(spark, tiny).filter(
        F.col("window_end") <= F.lit(watermark).cast("timestamp"))
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "counts")).collect())
    assert got and got == sorted(tuple(r) for r in closed.collect())

    # Running operators over in-order arrivals equal their batch forms in merged order.
    got = sorted(tuple(r) for r in spark.read.parquet(fold_out).collect())
    assert got == sorted(tuple(r) for r in fish.third_route_running_fold(spark, tiny).collect())
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "max")).collect())
    assert got == sorted(tuple(r) for r in fish.second_route_running_max(spark, tiny).collect())
    got = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "max_by")).collect())
    assert got == sorted(tuple(r) for r in fish.third_route_running_max_by(spark, tiny).collect())


def test_word_totals_upserted(spark, tiny, tmp_path):
    table = pq.read_table(f"{tiny}/text_lines.parquet")
    ids = sorted(table.column("line_id").to_pylist())
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    half = ids[len(ids) // 2]
    _write_chunks(table, src, [(ids[0], half)], "line_id")
    stream = jobs.word_total_stream(jobs.text_line_stream(spark, src))
    _drain(stream, out, ckpt, mode="update", sink=keyed_table_sink(out, ["word"]))
    _write_chunks(table, src, [(half, ids[-1] + 1)], "line_id", start=1)
    _drain(stream, out, ckpt, mode="update", sink=keyed_table_sink(out, ["word"]))
    assert _rows(read_keyed_table(spark, out)) == _rows(words.stream_word_totals(spark, tiny))


def _late_halves(table, column, folder):
    """Two files, the newer half of the rows first: all others then arrive late."""
    lo, hi = pc.min(table.column(column)).as_py(), pc.max(table.column(column)).as_py()
    mid, end = lo + (hi - lo) / 2, hi + dt.timedelta(seconds=1)
    for start, bounds in ((0, (mid, end)), (1, (lo, mid))):
        _write_chunks(table, folder, [bounds], column, start)
        yield


def test_counts_keep_rows_that_come_half_the_feed_late(spark, tiny, tmp_path):
    from shoal.plans import sequence, topics
    cases = [
        ("topic_messages", "timestamp", jobs.TOPIC_SCHEMA, jobs.new_messages, jobs.message_count_stream,
         ["message", "window_start"], topics.message_counts),
        ("generated_events", "ts", jobs.GENERATED_SCHEMA, jobs.new_labels, jobs.sequence_count_stream,
         ["key", "window_start"], None)]
    for name, column, schema, once, count, keys, batch in cases:
        src, stored, out = (str(tmp_path / f"{name}_{d}") for d in ("in", "stored", "out"))
        for _ in _late_halves(pq.read_table(f"{tiny}/{name}.parquet"), column, src):
            _drain(once(read_line_stream(spark, src, schema)), None, f"{stored}_ckpt", sink=rows_sink(stored))
            _drain(count(read_new_rows(spark, stored, schema)), None, f"{out}_ckpt", "update",
                   keyed_table_sink(out, keys))
        got = read_keyed_table(spark, out)
        if batch:
            assert _rows(got) == _rows(batch(spark, tiny))
        else:  # of a label sent twice, the first arrival counts: here, the row in the newer half
            events = spark.read.parquet(f"{tiny}/{name}.parquet")
            lo, hi = events.agg(F.min("ts"), F.max("ts")).first()
            arrival = F.struct((F.col("ts") < lo + (hi - lo) / 2).alias("second"), "ts")
            first = events.groupBy("label").agg(F.min("key").alias("key"), F.min(arrival).alias("at")).select("key", "at.ts")
            assert _rows(got) == _rows(first.groupBy("key", F.window("ts", "60 seconds")).count().select(
                "key", "window.start", "window.end", "count"))


def test_whole_multi_stream_job_equals_batch(spark, tiny, tmp_path):
    lines_dir, msgs_dir = str(tmp_path / "lines"), str(tmp_path / "msgs")
    out = str(tmp_path / "out")
    halves = zip(_late_halves(pq.read_table(f"{tiny}/fish_lines.parquet"), "ts", lines_dir),
                 _late_halves(pq.read_table(f"{tiny}/topic_messages.parquet"), "timestamp", msgs_dir))
    for _ in halves:
        queries = jobs.run_multi_stream(spark, lines_dir, msgs_dir, out, str(tmp_path / "ckpt"),
                                        trigger={"availableNow": True})
        for q in queries.values():
            q.awaitTermination()
    staged = spark.read.parquet(f"{out}/staged").drop("batch")
    assert _rows(staged) == _rows(fish.multi_stream_routes(spark, tiny))
    for name in ("first_route_window_sum", "fish_window_count", "fish_window_sum",
                 "third_route_window_reduce", "third_route_window_cascade", "second_route_latest_max",
                 "third_route_latest_fold", "third_route_latest_max_by"):
        assert _rows(read_keyed_table(spark, f"{out}/{name}").drop("key")) == \
            _rows(getattr(fish, name)(spark, tiny)), name
    for name in ("dozens_window_join", "fish_state_lines"):
        assert _rows(spark.read.parquet(f"{out}/{name}").drop("batch")) == _rows(getattr(fish, name)(spark, tiny)), name
    printed = fish.multi_stream_printed_results(spark, tiny)
    for name in jobs.PRINTED:
        got = {r.value for r in spark.read.text(f"{out}/printed/{name}").select("value").collect()}
        want = {r.text for r in printed.filter(F.col("branch") == name).collect()}
        # Running values follow the order of arrival, and windows are printed at every change.
        assert len(got) > 0 and (want <= got or "running" in name), name
    ids = ["input", "partition", "position"]
    for name in ("second_route_running_max", "third_route_running_max", "third_route_running_fold",
                 "third_route_running_max_by"):  # values follow the order of arrival, rows are the same
        assert _rows(spark.read.parquet(f"{out}/{name}").select(*ids)) == \
            _rows(getattr(fish, name)(spark, tiny).select(*ids)), name


def test_word_window_and_topic_record_streams(spark, tiny, tmp_path):
    from shoal.plans import topics
    src, out, pairs_out = (str(tmp_path / d) for d in ("text", "windows", "pairs"))
    for _ in _late_halves(pq.read_table(f"{tiny}/text_lines.parquet"), "ts", src):
        _drain(jobs.word_window_stream(jobs.text_line_stream(spark, src)), None, f"{out}_ckpt", "update",
               keyed_table_sink(out, ["window_start", "word"]))
        _drain(jobs.word_pair_stream(jobs.text_line_stream(spark, src)).select("value"),
               pairs_out, f"{pairs_out}_ckpt", sink="text")
    assert _rows(read_keyed_table(spark, out)) == _rows(words.stream_word_window_counts(spark, tiny))
    pairs = words.stream_word_pairs(spark, tiny)
    assert _rows(spark.read.text(pairs_out)) == _rows(pairs.select(F.format_string("(%s,1)", "word")))

    msg_dir, rec_out = str(tmp_path / "msgs"), str(tmp_path / "records")
    for _ in _late_halves(pq.read_table(f"{tiny}/topic_messages.parquet"), "timestamp", msg_dir):
        _drain(jobs.topic_record_stream(jobs.topic_rows(spark, msg_dir)), None, f"{rec_out}_ckpt",
               sink=rows_sink(rec_out))
    assert _rows(spark.read.parquet(rec_out).drop("batch")) == _rows(topics.topic_record_scan(spark, tiny))


def test_rows_of_a_repeated_batch_are_stored_once(spark, tmp_path):
    rows = lambda data: spark.createDataFrame(data, "k string, n long")
    out = str(tmp_path / "new")
    sink = rows_sink(out)
    for batch_id, data in ((0, [("a", 1), ("a", 1)]), (1, [("b", 7)]), (1, [("b", 7)])):
        sink(rows(data), batch_id)
    assert _rows(spark.read.parquet(out).drop("batch")) == [("a", 1), ("a", 1), ("b", 7)]


def _stored_rows(folder):
    return sum(pq.read_metadata(str(f)).num_rows for f in folder.rglob("*.parquet"))


def test_keyed_table_neither_grows_nor_loses_rows(spark, tmp_path):
    rng, out, model = random.Random(3), tmp_path / "keyed", {}
    schema = "k string, n long, v string"
    for batch_id in range(24):
        if batch_id % 7 == 0:
            sink = keyed_table_sink(str(out), ["k"], removed="v IS NULL")  # as after a restart
        keys = range(200) if batch_id == 0 else rng.sample(range(220), 6)
        rows = [(None if k == 3 else f"k{k}", batch_id, rng.choice(["x", "y", None])) for k in keys]
        sink(spark.createDataFrame(rows, schema), batch_id)
        sink(spark.createDataFrame([("k1", -1, "again")], schema), batch_id)  # handed over again
        model |= {k: (k, n, v) for k, n, v in rows}
    assert _rows(read_keyed_table(spark, str(out))) == sorted((r for r in model.values() if r[2]), key=str)
    # At most the table, its changes, and what one merge of each run has left behind.
    assert _stored_rows(out) < 2 * 220 + 4 * 6 * 24


def test_small_batches_leave_a_large_table_alone(spark, tmp_path):
    sink = keyed_table_sink(str(tmp_path), ["k"])
    sink(spark.range(200_000).selectExpr("id AS k", "id AS v"), 0)
    first = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    for batch_id in range(1, 21):
        sink(spark.range(3).selectExpr("id * 1000 AS k", f"{batch_id}L AS v"), batch_id)
    assert first.items() <= {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}.items()
    assert len(list(tmp_path.glob("part-*"))) < 10
    got = read_keyed_table(spark, str(tmp_path))
    assert got.count() == 200_000 and got.filter("k IN (0, 1000, 2000) AND v = 20").count() == 3


def test_another_checkpoint_is_refused(spark, tmp_path):
    src = str(tmp_path / "in")
    spark.range(5).selectExpr("id AS seq", "current_timestamp() AS ts", "'1,2' AS line").write.parquet(src)
    lines = read_line_stream(spark, src, jobs.KEYED_LINE_SCHEMA)
    for name, sink, mode in (("rows", rows_sink, "append"), ("keyed", lambda p: keyed_table_sink(p, ["seq"]), "update")):
        out = str(tmp_path / name)
        _drain(lines, None, f"{out}_ckpt", mode, sink(out))
        _drain(lines, None, f"{out}_ckpt", mode, sink(out))
        with pytest.raises(Exception, match="another checkpoint"):
            _drain(lines, None, f"{out}_other", mode, sink(out))


def test_intervals_of_seen_numbers():
    rng = random.Random(8)
    seen, starts, ends = set(), [], []
    for _ in range(300):
        numbers = [rng.randrange(80) for _ in range(rng.randrange(4))]
        fresh, starts, ends = new_numbers(numbers, starts, ends)
        for number, is_new in zip(numbers, fresh):
            assert is_new == (number not in seen)
            seen.add(number)
        held = [n for a, b in zip(starts, ends) for n in range(a, b + 1)]
        assert held == sorted(seen) and all(b + 1 < a for b, a in zip(ends, starts[1:]))


def test_latest_values_follow_updates_and_removals(spark, tiny, tmp_path):
    from shoal.plans import topics
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    for _ in _late_halves(pq.read_table(f"{tiny}/topic_messages.parquet"), "timestamp", src):
        jobs.run_latest_values(jobs.topic_rows(spark, src), out, f"{out}_ckpt", {"availableNow": True}).awaitTermination()
    assert _rows(read_keyed_table(spark, out)) == _rows(topics.topic_latest_values(spark, tiny))


def test_late_rows_go_to_a_side_table(spark, tiny, tmp_path):
    table = pq.read_table(f"{tiny}/fish_lines.parquet").sort_by("seq")
    seqs = table.column("seq").to_pylist()
    cuts = [seqs[0], seqs[len(seqs) // 3], seqs[len(seqs) // 2], seqs[-1] + 1]
    src, root = str(tmp_path / "in"), str(tmp_path / "out")
    for start, bounds in enumerate(zip(cuts, cuts[1:])):
        _write_chunks(table, src, [bounds], "seq", start)
        for query in jobs.run_late_fish_counts(spark, src, root, f"{root}_ckpt", 5, {"availableNow": True}).values():
            query.awaitTermination()
    late = fish.late_fish_rows(spark, tiny, delay_seconds=5)
    assert late.count() > 0
    assert _rows(spark.read.parquet(f"{root}/late").select(*late.columns)) == _rows(late)
    assert _rows(read_keyed_table(spark, f"{root}/counts").select("name", "window_start", "window_end", "count")) == \
        _rows(fish.late_fish_window_counts(spark, tiny, delay_seconds=5))


def test_word_table_gets_its_last_windows(spark, tiny, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    for _ in _late_halves(pq.read_table(f"{tiny}/text_lines.parquet"), "ts", src):
        pass
    query = jobs.run_word_table(jobs.text_line_stream(spark, src), f"{out}_ckpt", rows_sink(out), "5 seconds",
                                {"processingTime": "1 second"})
    want = _rows(words.word_count_table_sink(spark, tiny))
    for _ in range(60):
        query.awaitTermination(2)
        if os.path.exists(out) and spark.read.schema("word string, count long").parquet(out).count() >= len(want):
            break
    query.stop()
    assert _rows(spark.read.parquet(out).drop("batch")) == want


def test_jobs_print_their_results(spark, tiny, tmp_path):
    from shoal.plans import keyed, topics
    now = {"availableNow": True}
    lines = lambda name: spark.read.text(str(tmp_path / name / "printed")).select("value")
    for name, column, run in (
            ("keyed_lines", "seq", jobs.run_keyed_averages), ("marker_lines", "seq", jobs.run_marker_segments)):
        src = str(tmp_path / f"{name}_in")
        table = pq.read_table(f"{tiny}/{name}.parquet")
        _write_chunks(table, src, [(0, 2 ** 62)], column)
        run(spark, src, str(tmp_path / name), str(tmp_path / f"{name}_ckpt"), trigger=now).awaitTermination()
    averages = keyed.keyed_averages(spark, tiny).select(F.format_string("sink result: %d: %d", "key", "average"))
    assert _rows(lines("keyed_lines")) == _rows(averages)
    segments = markers.marker_segments(spark, tiny).select(F.concat(F.lit("sink result: "), "text"))
    assert _rows(lines("marker_lines")) == _rows(segments)
    src = str(tmp_path / "msgs")
    _write_chunks(pq.read_table(f"{tiny}/topic_messages.parquet"), src, [(-1, 99)], "partition")
    for query in jobs.run_message_counts(spark, jobs.topic_rows(spark, src), str(tmp_path / "counts"),
                                         str(tmp_path / "counts_ckpt"), trigger=now).values():
        query.awaitTermination()
    counts = topics.message_counts(spark, tiny)
    assert _rows(lines("counts")) == _rows(counts.select(F.format_string("sink result: %s: %d", "message", "count")))
    assert _rows(read_keyed_table(spark, str(tmp_path / "counts/counts"))) == _rows(counts)


def test_generator_counted_from_its_source(spark, tmp_path):
    from shoal.sources.sequence import sequence_stream
    root = str(tmp_path / "out")
    queries = jobs.run_sequence_counts(spark, sequence_stream(spark, 5, seed=7), root, str(tmp_path / "ckpt"),
                                       trigger={"processingTime": "1 second"})
    queries["events"].awaitTermination(6)
    queries["events"].stop()
    queries["counts"].processAllAvailable()
    queries["counts"].stop()
    stored = spark.read.parquet(f"{root}/events").count()
    assert stored >= 5
    assert read_keyed_table(spark, f"{root}/counts").agg(F.sum("count")).first()[0] == stored


def test_sequence_source_continues_after_restart(spark, tmp_path):
    import time
    from shoal.sources.sequence import sequence_rows, sequence_stream
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for seconds in (4, 3):
        q = run_resumable(sequence_stream(spark, 5, seed=7), ckpt, "parquet", out,
                          trigger={"processingTime": "1 second"})
        time.sleep(seconds)
        q.stop()
    rows = spark.read.parquet(out).collect()
    numbers = sorted(int(r.label.split("-")[1]) for r in rows)
    # Numbering continues from the saved offset: no gap and no repeat across the restart.
    assert numbers == list(range(len(numbers))) and len(numbers) >= 10
    batch = {r.label: r.key for r in sequence_rows(spark, len(numbers), seed=7).collect()}
    assert {r.label: r.key for r in rows} == batch


def test_keyed_averages_stream_equals_batch(spark, tiny, tmp_path):
    table = pq.read_table(f"{tiny}/keyed_lines.parquet").sort_by("seq")
    seqs = table.column("seq").to_pylist()
    cut = [seqs[0], seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3], seqs[-1] + 1]
    src, out, ckpt = (str(tmp_path / d) for d in ("in", "out", "ckpt"))
    for i, bounds in enumerate(zip(cut, cut[1:])):
        _write_chunks(table, src, [bounds], "seq", start=i)
        _drain(jobs.keyed_average_stream(spark, src), out, ckpt)
    from shoal.plans import keyed
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in keyed.keyed_averages(spark, tiny).collect())


def test_sequence_total_across_restart(spark, tiny, tmp_path):
    events = pq.read_table(f"{tiny}/generated_events.parquet")
    lo, hi = pc.min(events.column("ts")).as_py(), pc.max(events.column("ts")).as_py()
    mid, end = lo + (hi - lo) / 2, hi + dt.timedelta(seconds=1)
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "total"), str(tmp_path / "ckpt")

    def keep_latest(batch, batch_id):
        batch.write.mode("overwrite").parquet(out)

    for start, bounds in ((0, [(lo, mid)]), (1, [(mid, end)])):
        _write_chunks(events, src, bounds, "ts", start)
        stored = str(tmp_path / "stored")
        _drain(jobs.new_labels(read_line_stream(spark, src, jobs.GENERATED_SCHEMA)), None, f"{stored}_ckpt",
               sink=rows_sink(stored))
        stream = jobs.sequence_total_stream(read_new_rows(spark, stored, jobs.GENERATED_SCHEMA))
        _drain(stream, None, ckpt, mode="complete", sink=keep_latest)
    total = spark.read.parquet(out).first()["total"]
    assert total == len(set(events.column("label").to_pylist()))


def test_window_apply_on_a_stream_equals_batch(spark, tmp_path):
    import pandas as pd
    from shoal.operators.hooks import window_apply
    src = tmp_path / "in"
    os.makedirs(src)
    base = dt.datetime(2026, 6, 1, tzinfo=UTC)
    rows = [(i, base + dt.timedelta(seconds=s), k, v) for i, (s, k, v) in
            enumerate([(1, "a", 5), (2, "a", 7), (3, "b", 1), (25, "a", 2), (200, "a", 0)])]
    pq.write_table(pa.table({"seq": [r[0] for r in rows],
                             "ts": pa.array([r[1] for r in rows], pa.timestamp("us", tz="UTC")),
                             "k": [r[2] for r in rows], "v": [r[3] for r in rows]}),
                   str(src / "part-0.parquet"))

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [rows["k"].iloc[0]],
                             "d": [int(rows["v"].iloc[-1] - rows["v"].iloc[0])]})

    schema = "seq BIGINT, ts TIMESTAMP, k STRING, v BIGINT"
    stream = read_line_stream(spark, str(src), schema).withWatermark("ts", "10 seconds")
    out = str(tmp_path / "out")
    _drain(window_apply(stream, ["k"], "ts", "20 seconds", "seq", spread, "k string, d long"),
           out, str(tmp_path / "ckpt"))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    # The last window stays open behind the watermark; the three closed ones are emitted.
    assert got == [("a", 0), ("a", 2), ("b", 0)]


def test_fish_validation_stream_splits_into_two_tables(spark, tiny, tmp_path):
    from shoal.streaming.run import split_sink
    lines_dir, msgs_dir = tmp_path / "lines", tmp_path / "msgs"
    os.makedirs(lines_dir)
    os.makedirs(msgs_dir)
    pq.write_table(pq.read_table(f"{tiny}/fish_lines.parquet"), str(lines_dir / "p.parquet"))
    pq.write_table(pq.read_table(f"{tiny}/topic_messages.parquet"), str(msgs_dir / "p.parquet"))
    good, bad = str(tmp_path / "good"), str(tmp_path / "bad")
    sink = split_sink(good, bad, quarantine_columns=["input", "partition", "position", "line",
                                                     "reason"])
    stream = jobs.fish_validation_stream(spark, str(lines_dir), str(msgs_dir))
    stored = str(tmp_path / "stored")
    _drain(stream, None, str(tmp_path / "c0"), sink=rows_sink(stored))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stream.schema)
    _drain(read_new_rows(spark, stored, schema), None, str(tmp_path / "c1"), sink=sink)
    checked = fish.fish_line_validation(spark, tiny)
    assert spark.read.parquet(good).count() == checked.filter("accepted").count()
    assert spark.read.parquet(bad).count() == checked.filter("NOT accepted").count()


def test_state_of_stopped_jobs(spark, tiny, tmp_path):
    from shoal.plans import held
    checkpoints = []
    for name, start in (("keyed_lines", jobs.keyed_average_stream), ("marker_lines", jobs.marker_segment_stream),
                        ("marker_lines", lambda s, d: jobs.marker_segment_stream(s, d, by_channel=True))):
        table = pq.read_table(f"{tiny}/{name}.parquet").sort_by("seq")
        seqs = table.column("seq").to_pylist()
        src, ckpt = (str(tmp_path / f"{len(checkpoints)}_{d}") for d in ("in", "ckpt"))
        for k, bounds in enumerate(((0, seqs[len(seqs) // 2]), (seqs[len(seqs) // 2], 2 ** 62))):
            _write_chunks(table, src, [bounds], "seq", k)   # stopped and resumed on the way
            _drain(start(spark, src), f"{src}_out", ckpt)
        checkpoints.append(ckpt)
    assert _rows(held.saved_job_state(spark, *checkpoints)) == _rows(held.stopped_job_state(spark, tiny))
