"""The running scan equals a sequential model for random keys, orders and block sizes."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoal.operators.scan import Running, running_aggregates

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30),
                          st.integers(-50, 50)), min_size=1, max_size=40)


def _model(rows):
    """Per key in (t, seq) order: running sum, max, min and first of v, and max-by (v, earliest)."""
    out, state = {}, {}
    for seq, (k, t, v) in sorted(enumerate(rows), key=lambda x: (x[1][0], x[1][1], x[0])):
        s = state.get(k)
        if s is None:
            s = {"sum": 0, "max": v, "min": v, "first": v, "best": (v, -t, -seq)}
        s = {"sum": s["sum"] + v, "max": max(s["max"], v), "min": min(s["min"], v),
             "first": s["first"], "best": max(s["best"], (v, -t, -seq))}
        state[k] = s
        out[seq] = (s["sum"], s["max"], s["min"], s["first"], -s["best"][2])
    return out


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, blocks=st.sampled_from([1, 2, 7]))
def test_scan_matches_model(spark, rows, blocks):
    df = spark.createDataFrame([(k, t, v, i) for i, (k, t, v) in enumerate(rows)],
                               "k string, t bigint, v bigint, seq bigint")
    best = F.struct(F.col("v"), (-F.col("t")).alias("nt"), (-F.col("seq")).alias("ns"))
    out = running_aggregates(df, ["k"], [F.col("t"), F.col("seq")], [
        Running("s", "sum", F.col("v")), Running("mx", "max", F.col("v")),
        Running("mn", "min", F.col("v")), Running("f", "first", F.col("v")),
        Running("b", "max", best)], blocks=blocks)
    got = {r.seq: (r.s, r.mx, r.mn, r.f, -r.b.ns) for r in out.collect()}
    assert got == _model(rows)


@settings(max_examples=8, deadline=None)
@given(rows=ROWS, blocks=st.sampled_from([1, 4]))
def test_unkeyed_scan_matches_model(spark, rows, blocks):
    one = [("all", t, v) for _, t, v in rows]
    df = spark.createDataFrame([(t, v, i) for i, (_, t, v) in enumerate(one)],
                               "t bigint, v bigint, seq bigint")
    out = running_aggregates(df, [], [F.col("t"), F.col("seq")], [
        Running("s", "sum", F.col("v")), Running("mx", "max", F.col("v")),
        Running("f", "first", F.col("v"))], blocks=blocks)
    want = {seq: (s, mx, f) for seq, (s, mx, _, f, _) in _model(one).items()}
    assert {r.seq: (r.s, r.mx, r.f) for r in out.collect()} == want
