"""Page ranks: the worked example, a dense model at scale 0.01 and the converged fixed point."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoal.operators.graph import link_traps, page_rank
from shoal.plans import ranking


def _model(pages, links, rounds=None, tol=None, d=0.85):
    ids = sorted(pages)
    index = {p: i for i, p in enumerate(ids)}
    n = len(ids)
    edges = sorted({(s, t) for s, t in links if s in index and t in index})
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    r = np.array([pages[p] for p in ids], dtype=float)
    for k in range(rounds if rounds is not None else 200):
        inflow = np.zeros(n)
        for s, t in edges:
            inflow[index[t]] += r[index[s]] / out[index[s]]
        new = (1 - d) / n + d * (inflow + r[out == 0].sum() / n)
        change, r = np.abs(new - r).max(), new
        if tol is not None and change <= tol:
            break
    return dict(zip(ids, r))


def test_three_page_example(spark):
    pages = spark.createDataFrame([(1, 1 / 3), (2, 1 / 3), (3, 1 / 3)], "page_id bigint, rank double")
    links = spark.createDataFrame([(1, 2), (1, 3), (2, 3), (3, 1), (2, 3), (3, 99)],
                                  "src bigint, dst bigint")
    got = {r.page_id: round(r.rank, 6) for r in page_rank(pages, links, 1).collect()}
    assert got == {1: 0.333333, 2: 0.191667, 3: 0.475}


@pytest.fixture(scope="module")
def graph(sf001):
    pages = {r["page_id"]: r["rank"] for r in pq.read_table(f"{sf001}/page_ranks.parquet").to_pylist()}
    links = [(r["src"], r["dst"]) for r in pq.read_table(f"{sf001}/page_links.parquet").to_pylist()]
    return pages, links


def test_fixed_rounds_match_model(spark, sf001, graph):
    want = _model(*graph, rounds=3)
    got = {r.page_id: r.rank for r in ranking.page_rank(spark, sf001).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[p] - want[p]) for p in want) < 1e-12


def test_converged_ranks(spark, sf001, graph):
    want = _model(*graph, tol=1e-12)
    got = {r.page_id: r.rank for r in ranking.page_rank_converged(spark, sf001).collect()}
    assert max(abs(got[p] - want[p]) / want[p] for p in want) < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-6


def test_ranks_from_csv_fail_on_bad_row(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text("1,0.5\n2,0.5\n")
    links = spark.createDataFrame([(1, 2), (2, 1)], "src bigint, dst bigint")
    got = {r.page_id: round(r.rank, 6) for r in
           ranking.page_rank_from_csv(spark, str(good), links, 1).collect()}
    assert got == {1: 0.5, 2: 0.5}
    bad = tmp_path / "bad.csv"
    bad.write_text("1,0.5\nx,y\n")
    with pytest.raises(Exception):
        ranking.page_rank_from_csv(spark, str(bad), links, 1).collect()


def test_only_the_last_ranks_stay_on_disk(spark, tiny):
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.glob("steps-*/*"))
    ranking.page_rank(spark, tiny, iterations=4)
    assert len(set(folder.glob("steps-*/*")) - before) == 1


def test_traps(spark, sf001, graph):
    pages = spark.createDataFrame([(k, 1.0) for k in range(1, 8)], "page_id bigint, rank double")
    links = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 4), (4, 3), (6, 6), (7, 99), (4, 3)], "src bigint, dst bigint")
    got = sorted(map(tuple, link_traps(pages, links).collect()))
    assert got == [(1, 1, 2, False), (2, 1, 2, False), (3, 3, 2, True), (4, 3, 2, True), (5, 5, 1, False),
                   (6, 6, 1, True), (7, 7, 1, False)]
    ids, edges = graph[0], [e for e in set(graph[1]) if e[0] in graph[0] and e[1] in graph[0]]
    out = {p: [t for s, t in edges if s == p] for p in {s for s, _ in edges}}
    got = {r.page_id: r for r in ranking.page_rank_traps(spark, sf001).collect()}
    assert got.keys() == ids.keys()

    def reached(start):
        seen, front = {start}, [start]
        while front:
            new = [t for t in out.get(front.pop(), ()) if t not in seen]
            seen.update(new)
            front += new
        return seen
    members = {}
    for r in got.values():
        members.setdefault(r.group_id, set()).add(r.page_id)
    for group, held in sorted(members.items(), key=lambda x: -len(x[1]))[:60]:
        ahead = reached(group)
        assert held == {p for p in ahead if p in held or group in reached(p)} and group == min(held)
        assert got[group].trap == (ahead == held and any(p in out for p in held)) and got[group].pages == len(held)
