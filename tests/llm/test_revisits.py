"""Resolved captures against a plain search, on captures made up for the test."""

import random
from datetime import datetime, timedelta

from shoal.llm.revisits import KEPT_HEADERS, canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, last int"


def plain(rows):
    """Each 304 row against all earlier full rows of its URL."""
    out = []
    for rid, url, at, status, headers, _ in rows:
        if status != 304:
            continue
        own = {k.lower(): v for k, v in (headers or {}).items()}
        before = [r for r in rows if r[3] == 200 and r[1] == url and r[2] and at and url and r[2] < at]
        if not before:
            out.append((rid, "missing", None, own))
            continue
        last = max(before, key=lambda r: (r[2], r[0]))
        old = {k.lower(): v for k, v in (last[4] or {}).items()}
        tags = [x.get("etag", "").removeprefix("W/") for x in (old, own)]
        times = [x.get("last-modified") for x in (old, own)]
        differ = tags[0] != tags[1] if all(tags) else all(times) and times[0] != times[1]
        merged = own if differ else old | {k: v for k, v in own.items() if k not in KEPT_HEADERS}
        out.append((rid, "changed" if differ else "resolved", last[0], merged))
    return sorted(out, key=str)


def test_random_captures_equal_a_plain_search(spark):
    rng = random.Random(4)
    start = datetime(2024, 1, 1)
    rows = []
    for k in range(400):
        headers = {"Content-Type": f"t{k}", "Date": str(k)}
        if rng.random() < 0.7:
            headers["ETag"] = rng.choice(['"a"', 'W/"a"', '"b"'])
        if rng.random() < 0.7:
            headers["Last-Modified"] = rng.choice("xy")
        # One URL has half of all captures.
        url = rng.choice(["http://a.b/hot"] * 5 + [f"http://a.b/{k % 9}"] * 5 + [None])
        rows.append((k, url, rng.choice([start + timedelta(hours=rng.randrange(40))] * 9 + [None]),
                     rng.choice([200, 304, 304, 404]), rng.choice([headers] * 9 + [None]), 1))
    rows += rows[:5]
    got = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted([(r.record_id, r.outcome, r.response_id, r.headers) for r in got], key=str) == plain(rows)


def test_no_captures(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_canonical_urls(spark):
    urls = {"HTTP://A.b:80": "http://a.b/", " https://a.b:443/X?#f": "https://a.b/X", "http://a.b?Q=1": "http://a.b/?Q=1",
            "https://a.b:80/": "https://a.b:80/", "no url": "no url", "": "", "http://a.b/c?u=http://D.e#x": "http://a.b/c?u=http://D.e"}
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(canonical_url(df.u)).collect()] == list(urls.values())
