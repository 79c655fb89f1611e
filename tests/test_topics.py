"""Topic log queries against small sequential models over the captured log."""

import pyarrow.parquet as pq
import pytest

from shoal.plans import topics
from shoal.sources.topics import fetch_partitions, fetch_windows


def java_hash(text):
    h = 0
    data = text.encode("utf-16-be", "surrogatepass")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def placement(text, n=3):
    h = java_hash(text)
    # The remainder keeps the sign of h, as integer division truncates toward zero.
    return abs(h - n * int(h / n))


@pytest.fixture(scope="module")
def messages(sf001):
    rows = pq.read_table(f"{sf001}/topic_messages.parquet").to_pylist()
    unique = {}
    for r in rows:
        unique.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return rows, unique


def _text(b):
    return None if b is None else b.decode("utf-8", "replace")


def test_record_scan(spark, sf001, messages):
    _, unique = messages
    got = {(r.topic, r.partition, r.offset): (r.key, r.value)
           for r in topics.topic_record_scan(spark, sf001).collect()}
    assert got == {k: (_text(m["key"]), _text(m["value"])) for k, m in unique.items()}
    one = topics.topic_record_scan(spark, sf001, "tank-notes")
    assert one.count() == sum(1 for k in unique if k[0] == "tank-notes")


def test_message_counts(spark, sf001, messages):
    _, unique = messages
    expected = {}
    for (topic, _, _), m in unique.items():
        if topic == "tank-notes" and m["value"] is not None:
            w = int(m["timestamp"].timestamp() * 1_000_000) // 60_000_000
            key = (w, _text(m["value"]))
            expected[key] = expected.get(key, 0) + 1
    got = {(int(r.window_start.timestamp()) // 60, r.message): r["count"]
           for r in topics.message_counts(spark, sf001).collect()}
    assert got == expected


def test_partition_fetch(spark, sf001, messages):
    _, unique = messages
    fetches = topics.DEFAULT_FETCHES
    expected = []
    for p, (start, budget) in fetches.items():
        msgs = sorted((k[2], m) for k, m in unique.items()
                      if k[0] == "counter-demo" and k[1] == p and k[2] >= start)
        total = 0
        for off, m in msgs:
            total += len(m["key"] or b"") + len(m["value"] or b"")
            if total > budget:
                break
            expected.append((p, off, _text(m["value"])))
    got = sorted(tuple(r) for r in topics.partition_fetch(spark, sf001).collect())
    assert got == sorted(expected)
    small = topics.partition_fetch(spark, sf001, fetches={1: (0, 10)}).collect()
    assert all(r.partition == 1 for r in small)


def test_placement_audit_and_name_hash(spark, sf001, messages):
    _, unique = messages
    expected = sorted((k[0], k[1], k[2], _text(m["key"]), placement(_text(m["key"])))
                      for k, m in unique.items()
                      if m["key"] is not None and placement(_text(m["key"])) != k[1])
    got = sorted(tuple(r) for r in topics.partition_placement_audit(spark, sf001).collect())
    assert got == expected
    for r in topics.name_string_hash(spark, sf001).limit(2000).collect():
        assert r.hash == java_hash(r.name) and r.partition == placement(r.name)


def test_publish_places_equal_names_together(spark, sf001):
    rows = topics.topic_publish(spark, sf001).collect()
    seen = {}
    for r in rows:
        name = r.key.decode("utf-8")
        assert r.partition == placement(name)
        assert seen.setdefault(name, r.partition) == r.partition


def test_repartition(spark, sf001, messages):
    _, unique = messages
    want, numbers = {}, {}
    for (topic, partition, offset), m in sorted(unique.items(), key=lambda x: (x[0][0], x[0][2], x[0][1])):
        new = partition % 5 if m["key"] is None else placement(_text(m["key"]), 5)
        number = numbers[topic, new] = numbers.get((topic, new), -1) + 1
        want[topic, new, number] = (m["key"], m["value"], partition, offset)
    got = {(r.topic, r.partition, r.offset): (r.key, r.value, r.old_partition, r.old_offset)
           for r in topics.topic_repartition(spark, sf001).collect()}
    assert got == want


def test_fetch_reads_only_the_windows_it_needs(spark):
    # Messages of 10 bytes made up for the test; partition 1 has a gap behind its start.
    rows = spark.range(100_000).selectExpr("'t' AS topic", "CAST(id % 2 AS INT) AS partition",
                                           "IF(id % 2 = 1 AND id > 10, id + 500000, id) AS offset",
                                           "CAST(null AS BINARY) AS key", "CAST('0123456789' AS BINARY) AS value")
    ends = fetch_windows(rows, {0: (1000, 500), 1: (0, 100), 2: (0, 5)}, span=200)
    assert ends[0] == 1200 and 500_000 < ends[1] < 2_500_000 and ends[2] == 0
    got = fetch_partitions(rows.union(rows), "t", {0: (1000, 500), 1: (0, 100)}).collect()
    assert sorted(r.offset for r in got if r.partition == 0) == list(range(1000, 1100, 2))
    assert sorted(r.offset for r in got if r.partition == 1) == [1, 3, 5, 7, 9, 500_011, 500_013, 500_015, 500_017, 500_019]


def test_moved_topics_are_written_in_offset_order(spark, tiny, tmp_path):
    topics.run_topic_repartition(spark, tiny, str(tmp_path / "log"))
    assert spark.read.parquet(str(tmp_path / "log")).count() == topics.topic_repartition(spark, tiny).count()
    for folder in (tmp_path / "log").glob("topic=*/partition=*"):
        offsets = [pq.read_table(str(f), partitioning=None).column("offset").to_pylist() for f in sorted(folder.glob("*.parquet"))]
        assert sum(offsets, []) == list(range(sum(map(len, offsets))))
