"""URL rules against a plain loop over all rules, with odd URLs made up for the test."""

import pytest

from shoal.llm.url_filter import RULES_SQL, judge_pages, judge_urls

URLS = [
    "https://www.example.net/en/1?x=1", "http://EXAMPLE.net/de/1", "http://example.net", None, "",
    "no scheme", "https://a.b.example.com/de/", "https://example.com/de", "ftp://x.org/fr/a#b",
    "https://org/fr/", "https://badexample.com/de/x", "http://x.net?u=http://y.org/fr/",
    "http://h.org/f\nr/", "http://" + "a." * 5000 + "net/" + "p" * 20000, "://", "x://.net/",
]


def plain(url, rules, default="allow"):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, tail = rest[:cut], rest[cut:]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = tail[:min([tail.find(c) for c in "?#" if c in tail], default=len(tail))]
    fits = [(len(h + p), h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, default))
    return host, path, best[1], best[2]


def test_every_url_gets_the_longest_fitting_rule(spark):
    rules = [tuple(r) for r in spark.sql(RULES_SQL).collect()]
    rules += [("block", "b.example.com", "/de"), ("allow", "example.net", "/d")]
    df = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(URLS + URLS[:3])],
                               "page_id long, url string, verdict string")
    got = judge_urls(df, spark.createDataFrame(rules, "verdict string, host string, path string"))
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert rows == {i: plain(u, rules) for i, u in enumerate(URLS + URLS[:3])}


def test_no_rules_and_no_rows(spark):
    df = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    none = spark.createDataFrame([], "verdict string, host string, path string")
    assert judge_urls(df, none, default="block").first().verdict == "block"
    assert judge_urls(df.limit(0), spark.sql(RULES_SQL)).count() == 0


@pytest.mark.parametrize("table", ["sf0.01"])
def test_pages_of_a_real_table(spark, data_root, table):
    base = f"{data_root}/{table}"
    rules = [tuple(r) for r in spark.sql(RULES_SQL).collect()]
    urls = dict(spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url").collect())
    got = judge_pages(spark, base).collect()
    assert len(got) == len(urls)
    assert all(tuple(r[1:]) == plain(urls[r.page_id], rules) for r in got)
