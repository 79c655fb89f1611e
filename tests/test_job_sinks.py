"""Jobs that write their results: accepted and quarantined rows, late rows, text lines and
binary record files."""

import os

from pyspark.sql import functions as F

from shoal.plans import fish, keyed, markers, records


def test_validation_jobs_split_accepted_and_quarantined(spark, tiny, tmp_path):
    accepted, quarantine = str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    fish.run_fish_validation(spark, tiny, accepted, quarantine)
    checked = fish.fish_line_validation(spark, tiny)
    assert spark.read.parquet(accepted).count() == checked.filter("accepted").count()
    bad = spark.read.parquet(quarantine)
    assert bad.count() == checked.filter("NOT accepted").count()
    assert set(bad.columns) >= {"line", "reason"}
    assert bad.filter(F.col("reason").isNull()).count() == 0

    kept = keyed.run_keyed_validation(spark, tiny, str(tmp_path / "keyed_quarantine"))
    total = keyed.keyed_line_validation(spark, tiny).count()
    assert kept.count() + spark.read.parquet(str(tmp_path / "keyed_quarantine")).count() == total

    kept = markers.run_marker_validation(spark, tiny, str(tmp_path / "marker_quarantine"))
    total = markers.marker_line_validation(spark, tiny).count()
    assert kept.count() + spark.read.parquet(str(tmp_path / "marker_quarantine")).count() == total


def test_late_rows_side_table(spark, tiny, tmp_path):
    counts = fish.run_late_fish_counts(spark, tiny, str(tmp_path / "late"), delay_seconds=5)
    late = spark.read.parquet(str(tmp_path / "late")).count()
    kept = counts.agg(F.sum("count")).first()[0]
    everything = fish.late_fish_window_counts(spark, tiny, delay_seconds=10**9)
    all_rows = everything.agg(F.sum("count")).first()[0]
    assert late + kept == all_rows


def test_state_lines_written_as_text(spark, tiny, tmp_path):
    out = str(tmp_path / "lines")
    fish.write_fish_state_lines(spark, tiny, out)
    lines = spark.read.text(out)
    assert lines.count() == fish.fish_state_lines(spark, tiny).count()
    assert lines.filter(~F.col("value").startswith("name: ")).count() == 0


def test_published_messages_read_back_by_partition(spark, tiny, tmp_path):
    from shoal.plans import topics
    from shoal.sources.topics import write_topic
    published = topics.topic_publish(spark, tiny)
    log = str(tmp_path / "log")
    write_topic(published.drop("seq"), path=log)
    back = spark.read.parquet(log)
    assert back.count() == published.count()
    got = sorted((r.topic, r.partition, r.key, r.value) for r in back.collect())
    want = sorted((r.topic, r.partition, r.key, r.value) for r in published.collect())
    assert got == want
    per_name = back.groupBy("key").agg(F.countDistinct("partition").alias("n"))
    assert per_name.filter("n > 1").count() == 0
