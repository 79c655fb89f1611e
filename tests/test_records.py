"""Binary records: the codec on a known record, round trips, and the file jobs against a
sequential reader."""

import struct

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from shoal.plans import fish, records

FULL_LAYOUT = [("r1", "raw:1"), ("r3", "raw:3"), ("r5", "raw:5"), ("flag", "boolean"),
               ("b", "byte"), ("s", "short"), ("c", "char"), ("i", "int"), ("f", "float"),
               ("d", "double"), ("u1", "utf"), ("u2", "utf"), ("l", "long")]
FULL_VALUES = [b"a", b"abc", b"abcde", False, 97, 32766, "c", 214783647,
               struct.unpack(">f", struct.pack(">f", 5.12))[0], 55.55, "e", "a陈画b", 1]
FULL_HEX = ("61" "616263" "6162636465" "00" "61" "7ffe" "0063" "0ccd569f" "40a3d70a"
            "404bc66666666666" "000165" "000861e99988e794bb62" "0000000000000001")


def _read_plainly(content):
    """Whole records of a file and the bytes left over, read field by field."""
    found, at = [], 0
    while at + 18 <= len(content):
        seq, millis, size = struct.unpack_from(">qqH", content, at)
        if at + 26 + size > len(content):
            break
        name = content[at + 18:at + 18 + size].replace(b"\xc0\x80", b"\x00").decode("utf-8", "surrogatepass")
        name = name.encode("utf-16", "surrogatepass").decode("utf-16")
        found.append((seq, millis, name, struct.unpack_from(">d", content, at + 18 + size)[0]))
        at += 26 + size
    return found, len(content) - at


def test_decode_audit_and_round_trip(spark, sf001):
    files = pq.read_table(f"{sf001}/record_files.parquet").to_pylist()
    audit = {r.path: (r.length, r.records, r.leftover, r.status)
             for r in records.record_file_audit(spark, sf001).collect()}
    decoded = {}
    for r in records.record_decode(spark, sf001).withColumn("millis", F.unix_millis("event_time")).collect():
        decoded.setdefault(r.path, []).append((r.record_no, r.seq, r.millis, r.name, repr(r.reading)))
    trips = {r.path: (r.records, r.same) for r in records.record_round_trip(spark, sf001).collect()}
    statuses = set()
    for f in files:
        found, left = _read_plainly(f["content"])
        status = "truncated" if left else "ok" if found else "empty"
        statuses.add(status)
        assert audit[f["path"]] == (len(f["content"]), len(found), left, status)
        want = [(k, *v[:3], repr(v[3])) for k, v in enumerate(found)] if status == "ok" else []
        assert sorted(decoded.get(f["path"], [])) == want
        assert trips.get(f["path"]) == ((len(found), True) if want else None)
    assert {"ok", "empty"} <= statuses


def test_encode_fish_rows(spark, sf001):
    out = records.record_encode(spark, sf001).limit(500).collect()
    rows = {r.position: r for r in fish.validate_fish(fish.socket_lines(
        spark.read.parquet(f"{sf001}/fish_lines.parquet"))).withColumn("micros", F.unix_micros("ts")).collect()}
    for r in out:
        source = rows[r.seq]
        assert r.length == len(r.record)
        assert _read_plainly(bytes(r.record)) == (
            [(r.seq, source.micros // 1000, source["name"], float(source.a))], 0)


def test_latest_reading_of_each_fish_row(spark, tiny):
    readings = {}
    for r in records.record_decode(spark, tiny).collect():
        readings.setdefault(r.name, []).append((r.event_time, r.path, r.record_no, r.reading))
    rows = fish.multi_stream_routes(spark, tiny).collect()
    got = {tuple(r[:3]): r for r in records.fish_latest_reading(spark, tiny).collect()}
    assert len(got) == len(rows)
    found = 0
    for row in rows:
        earlier = [r for r in readings.get(row.name, ()) if r[0] <= row.ts]
        best = max(earlier, key=lambda r: r[:3], default=(None, None, None, None))
        r = got[tuple(row[:3])]
        assert (r.ts, r.name, r.a, r.b, r.event_time) == (row.ts, row.name, row.a, row.b, best[0])
        assert str(r.reading) == str(best[3])
        found += best[0] is not None
    assert found > 0
