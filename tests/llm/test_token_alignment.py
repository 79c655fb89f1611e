"""Alignments against a plain comparison of all token pairs, and whole tables against it."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoal.llm.token_alignment import (B_IDS, BYTE_LEVEL, PIECES, align, align_tokens, aligned_documents,
                                       judge_links, overlaps)


def plain_groups(a_ends, b_ends):
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        after = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((i, j, *after))
        i, j = after
    return groups


def plain_links(a_ends, b_ends):
    spans = [list(zip([0, *ends], ends)) for ends in (a_ends, b_ends)]
    return [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (s2, e2) in enumerate(spans[1]) if s < e2 and s2 < e]


def test_random_ends():
    rng = random.Random(2)
    for _ in range(500):
        size = rng.randrange(1, 120)
        share = rng.choice([0.2, 0.6, 0.95])
        a, b = ([k for k in range(1, size) if rng.random() < share] + [size] for _ in range(2))
        if rng.random() < 0.5:
            b = sorted({*a[:-1], *(k for k in b if rng.random() < 0.1), size})
        groups, links = [], []
        for i, j, i_end, j_end in align(a, b):
            if a[i] == b[j]:
                assert i_end - i == j_end - j
                groups += [(i + k, j + k, i + k + 1, j + k + 1) for k in range(i_end - i)]
                links += [(i + k, j + k) for k in range(i_end - i)]
            else:
                groups.append((i, j, i_end, j_end))
                links += overlaps(a, b, i, j)
        assert groups == plain_groups(a, b) and links == plain_links(a, b)
    assert list(align([], [])) == []


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in (BYTE_LEVEL, PIECES)]


def plain_rows(texts, vocabularies):
    """Groups and links of each text, from single tokens decoded by the libraries themselves."""
    a, b = Tokenizer.from_str(vocabularies[0].decode()), SentencePieceProcessor(model_proto=vocabularies[1])
    a.encode_special_tokens = True
    letters = {chr(c): bytes([c]) for c in range(256)}
    rows = []
    for text in texts:
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        # Offsets of A from the letters of its tokens: one for each byte.
        a_sizes = [len(a.id_to_token(k)) for k in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()
                   for k in b_ids]
        if not text or b"".join(b_bytes) != b" " + text.encode():
            rows.append((0, 0, [], []))
            continue
        ends = [[sum(sizes[:k + 1]) for k in range(len(sizes))] for sizes in (a_sizes, [len(p) for p in b_bytes])]
        groups = [",".join(map(str, a_ids[i:x])) + "|" + ",".join(map(str, b_ids[j:y])) for i, j, x, y in plain_groups(*ends)]
        rows.append((len(a_ids), len(b_ids), groups, [(a_ids[i], b_ids[j]) for i, j in plain_links(*ends)]))
    return rows


TEXTS = ["The quick brown fox, the end.", "the the the the", "Größe über «straße»  \n\n\ttabs", "日本語 🐟🐟 é",
         "<|endoftext|> <s> </s> <0x41>", "low▁line", "a\x00b", "", None, " ", "the quick brown fox", "the quick brown fox"]


def test_texts_and_counts(spark, vocabularies):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)] + [(None, "the end", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    expected = plain_rows([r[1] for r in rows], vocabularies)
    got = {r.doc_id: r for r in align_tokens(docs, *vocabularies).collect()}
    held = Counter(link for *_, links in expected for link in set(links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(best.get(a, 0), n)
    judged = {r.doc_id: r for r in judge_links(align_tokens(docs, *vocabularies)).collect()}
    assert len(judged) == len(rows)
    for (doc_id, *_), (n_a, n_b, groups, links) in zip(rows, expected):
        row = got[doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (n_a, n_b, len(groups), ";".join(groups))
        assert dict(zip(row.links, row.times)) == Counter(a * B_IDS + b for a, b in links) and row.n_links == len(links)
        row = judged[doc_id]
        assert row.count_sum == sum(held[link] for link in links)
        assert row.n_best == sum(held[link] == best[link[0]] for link in links)
    assert got[4].n_a > 10 and got[5].n_a == 0
    assert judge_links(align_tokens(docs.limit(0), *vocabularies)).count() == 0


def test_small_blocks_and_documents(spark, tiny, vocabularies, monkeypatch):
    whole = {tuple(r) for r in aligned_documents(spark, tiny).collect()}
    monkeypatch.setattr("shoal.llm.token_alignment.BLOCK_LINKS", 1000)
    assert {tuple(r) for r in aligned_documents(spark, tiny).collect()} == whole
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    assert len(whole) == len(texts)
    short = [r for r in whole if texts[r[0]] and len(texts[r[0]]) < 400]
    for row, (n_a, n_b, groups, links) in zip(short, plain_rows([texts[r[0]] for r in short], vocabularies)):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert row[1:5] == (n_a, n_b, len(groups), len(links)) and row[7] == digest
