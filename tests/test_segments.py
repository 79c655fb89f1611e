"""Count groups and marker segments, with the hot-key block path forced by a tiny block size."""

import pytest
from pyspark.sql import functions as F

from shoal.operators.segments import (count_window_average, count_window_open_state,
                                      open_marker_buffer, split_on_marker)


def _keyed(spark, groups):
    rows, seq = [], 0
    for key, values in groups:
        for v in values:
            seq += 1
            rows.append((seq, key, v))
    return spark.createDataFrame(rows, "seq bigint, key bigint, value bigint")


@pytest.mark.parametrize("blocks", [None, 3])
def test_count_window_average_examples(spark, blocks):
    df = _keyed(spark, [(1, [3, 5, 8, 4]), (2, [-1, -2, -4]), (3, [9, 9]), (4, [1, 2, 3, 4, 5, 6])])
    got = sorted((r.key, r.group_no, r.average) for r in
                 count_window_average(df, "key", "value", [F.col("seq")], 3, blocks).collect())
    assert got == [(1, 1, 5), (2, 1, -2), (4, 1, 2), (4, 2, 5)]
    state = sorted(tuple(r) for r in
                   count_window_open_state(df, "key", "value", [F.col("seq")], 3, blocks)
                   .collect())
    assert state == [(1, 1, 4), (3, 2, 18)]


def _values(spark, values, channel=None):
    return spark.createDataFrame([(i + 1, channel, v) for i, v in enumerate(values)],
                                 "seq bigint, channel bigint, value bigint")


@pytest.mark.parametrize("blocks", [None, 3])
def test_marker_segments_examples(spark, blocks):
    def texts(values):
        out = split_on_marker(_values(spark, values), blocks=blocks)
        return [r.text for r in out.orderBy("closed_at").collect()]
    assert texts([1, 2, 3, 4, 1]) == ["2 3 4 "]
    assert texts([1, 2, 3, 4, 1, 10, 6, 4, 1, 3, 2, 1]) == ["2 3 4 ", "10 6 4 ", "3 2 "]
    assert texts([5, 1, 1, 7]) == ["5 "]
    buffer = open_marker_buffer(_values(spark, [5, 1, 1, 7]), blocks=blocks).collect()
    assert [(r["values"], r["count"]) for r in buffer] == [("7 ", 1)]
    assert open_marker_buffer(_values(spark, [5, 1]), blocks=blocks).count() == 0


def test_marker_segments_per_key_equal_single_sequence(spark):
    values = [4, 1, 7, 7, 1, 1, 9, 2, 1, 3]
    single = split_on_marker(_values(spark, values))
    keyed = split_on_marker(_values(spark, values, channel=3), keys=["channel"])
    assert sorted(tuple(r) for r in single.collect()) == \
        sorted((r.closed_at, r.text) for r in keyed.collect())


def test_segments_match_sequential_model(spark):
    import random
    rng = random.Random(7)
    rows = [(s, rng.choice([1, 2]), rng.choice([1, 1, 5, -3, 0, 12])) for s in range(1, 400)]
    df = spark.createDataFrame(rows, "seq bigint, channel bigint, value bigint")
    expected, buffers = set(), {}
    for seq, ch, v in rows:
        buf = buffers.setdefault(ch, [])
        if v == 1:
            if buf:
                expected.add((ch, seq, "".join(f"{x} " for x in buf)))
            buf.clear()
        else:
            buf.append(v)
    for blocks in (None, 17):
        got = {tuple(r) for r in split_on_marker(df, keys=["channel"], blocks=blocks)
               .collect()}
        assert got == expected
