"""Near-duplicate groups against a comparison of all pairs, on texts made up for the test."""

import random

from shoal.llm import near_duplicates
from shoal.llm.components import connected_components
from shoal.llm.near_duplicates import document_groups, near_duplicate_groups


def plain_groups(rows, threshold):
    """Compare all pairs and merge what they link."""
    sets = []
    for _, text in rows:
        words = bytes(text or "", "utf-8").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    held = {}
    for k, s in enumerate(sets):
        for shingle in s:
            held.setdefault(shingle, []).append(k)
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, s in enumerate(sets):
        for b in {k for shingle in s for k in held[shingle] if k < a}:
            both = len(s & sets[b])
            if 100 * both >= threshold * (len(s) + len(sets[b]) - both):
                root[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), doc_id), doc_id)
    return sorted((d, len(sets[k]), least[find(k)], d == least[find(k)])
                  for k, (d, _) in enumerate(rows))


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdef", k=5))
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "ONE  two"), (905, "É x"),
            (906, "é x"), (907, "one"), (908, "nbsp inside one word"), (909, "long " * 30_000)]
    for group in range(12):
        base = [word() for _ in range(rng.randint(40, 400))]
        for copy in range(rng.choice([2, 5, 30])):
            words = list(base)
            for _ in range(copy % 7 * len(base) // 150):
                words[rng.randrange(len(words))] = word()
            rows.append((rng.randrange(10 ** 6) * 1000 + len(rows), " ".join(words)))
    rng.shuffle(rows)
    return rows


def test_groups_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_SETS", 8)  # several cells for a bucket
    monkeypatch.setattr(near_duplicates, "LONG_SET", 100)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int")
    for threshold in (30, 55, 80, 85):
        got = near_duplicate_groups(docs, threshold / 100).collect()
        assert sorted(map(tuple, got)) == plain_groups(rows, threshold)


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(3, text), (3, text), (2, text), (None, text), (3, "other words")],
                                 "doc_id long, text string")
    got = sorted(map(str, near_duplicate_groups(docs).collect()))
    want = [(3, 3, 2, False)] * 2 + [(2, 3, 2, True), (None, 3, None, True), (3, 1, 3, True)]
    assert got == sorted(f"Row(doc_id={a}, n_shingles={b}, component_id={c}, kept={d})"
                         for a, b, c, d in want)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_real_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = document_groups(spark, sf001).collect()
    assert sorted(map(tuple, got)) == plain_groups([tuple(r) for r in docs], 85)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(5, 5)]
    got = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    want = {k: 100 for k in range(100, 161)} | {k: 7 for k in [7, *range(200, 260)]}
    assert len(got) == len(want) and {r.node: r.root for r in got} == want
