"""Alignment of the tokens that two tokenizers make of the same texts.

Each side is reduced to the byte offsets where its tokens end. Where both sides end a token, the text
is cut, and the tokens between two cuts form a group. Mostly a token of one side equals one of the
other for long stretches. Then their end offsets agree at a constant shift of the index, and probes
of doubling length skip the stretch. Only between stretches are tokens compared one by one, which
also gives the next shift.

On top of the groups, every pair of overlapping tokens is a link, and links are judged by the number
of documents that hold the same pair of ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shoal.session import ship_code
from shoal.steps import Steps

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
FIRST_PROBE = 8            # tokens compared at once at the start of a stretch
BATCH_CHARS = 2_000_000    # characters encoded at once
BLOCK_LINKS = 1_000_000    # links of the documents that are judged at once
B_IDS = 1 << 32            # a link is the id of A times this, plus the id of B

ALIGNED = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
           "groups": pa.string(), "links": pa.list_(pa.int64()), "times": pa.list_(pa.int32())}


def align(a_ends: list[int], b_ends: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Stretches of groups: their first tokens on both sides, and the first ones behind them.

    A stretch holds either pairs of equal tokens, as many on both sides, or a single other group. Both
    lists rise strictly and end with the same offset.
    """
    i, shift, count = 0, 0, len(a_ends)
    while i < count:
        start, step, grows = i, FIRST_PROBE, True
        while step and i < count:
            run = a_ends[i:i + step]
            if run == b_ends[i + shift:i + shift + step]:
                i += len(run)
            else:
                grows = False
            step = 2 * step if grows else step // 2
        if i > start:
            yield start, start + shift, i, i + shift
        if i < count:
            start, j = i, i + shift
            while a_ends[i] != b_ends[j]:
                if a_ends[i] < b_ends[j]:
                    i += 1
                else:
                    j += 1
            yield start, start + shift, i + 1, j + 1
            i, shift = i + 1, j - i


def overlaps(a_ends: list[int], b_ends: list[int], i: int, j: int) -> Iterator[tuple[int, int]]:
    """All pairs of overlapping tokens of the group that starts with tokens `i` and `j`."""
    yield i, j
    while a_ends[i] != b_ends[j]:
        if a_ends[i] < b_ends[j]:
            i += 1
        else:
            j += 1
        yield i, j


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for
    themselves, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Tokens:
    """The bytes of each token id, their number, and the id as text."""

    def __init__(self, parts: list[bytes]):
        self.parts, self.names = parts, [str(k) for k in range(len(parts))]
        self.lengths = [len(p) for p in parts]

    def text(self, ids: list[int]) -> bytes:
        return b"".join([self.parts[k] for k in ids])

    def ends(self, ids: list[int]) -> list[int]:
        return list(accumulate([self.lengths[k] for k in ids]))


class ByteLevel:
    """A byte-level vocabulary, from the content of its JSON file. Its merges rank as its ids."""

    # Contractions, then runs of letters, numbers or other marks with a space before, then white space.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, data: bytes):
        from tiktoken import Encoding
        held, letters = json.loads(data), _byte_letters()
        special = {token["content"] for token in held["added_tokens"] if token["special"]}
        ranks = {bytes(letters[c] for c in token): k for token, k in held["model"]["vocab"].items() if token not in special}
        # Without special tokens, their strings are plain text.
        self.encoding = Encoding("byte level", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={})
        parts = {k: part for part, k in ranks.items()}
        self.tokens = Tokens([parts.get(k, b"") for k in range(max(parts) + 1)])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A vocabulary of text pieces with single bytes for all else, from the content of its file."""

    def __init__(self, data: bytes):
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_proto=data)
        self.tokens = Tokens([
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def _loaded(kind: type, data: bytes):
    return kind(data)


def _aligned(text: str | None, a_ids: list[int], b_ids: list[int], a: Tokens, b: Tokens) -> tuple:
    """The ALIGNED values of one text; zeros and empty values where there is nothing to align."""
    if not text or not a.text(a_ids) == b.text(b_ids) == b" " + text.encode():
        return 0, 0, 0, 0, "", [], []
    a_ends, b_ends = a.ends(a_ids), b.ends(b_ids)
    a_names, b_names = [a.names[k] for k in a_ids], [b.names[k] for k in b_ids]
    groups, a_linked, b_linked = [], [], []   # names of groups, and ids of overlapping tokens
    for i, j, i_end, j_end in align(a_ends, b_ends):
        if a_ends[i] == b_ends[j]:
            groups += map("|".join, zip(a_names[i:i_end], b_names[j:j_end]))
            a_linked += a_ids[i:i_end]
            b_linked += b_ids[j:j_end]
        else:
            groups.append(",".join(a_names[i:i_end]) + "|" + ",".join(b_names[j:j_end]))
            for x, y in overlaps(a_ends, b_ends, i, j):
                a_linked.append(a_ids[x])
                b_linked.append(b_ids[y])
    links, times = np.unique(np.array(a_linked) * B_IDS + np.array(b_linked), return_counts=True)
    return len(a_ids), len(b_ids), len(groups), len(a_linked), ";".join(groups), links, times


def _align(batches: Iterator[pa.RecordBatch], a: bytes, b: bytes) -> Iterator[pa.RecordBatch]:
    a, b = _loaded(ByteLevel, a), _loaded(Pieces, b)
    for batch in batches:
        start = 0
        while start < len(batch):
            texts, chars = [], 0
            while start + len(texts) < len(batch) and (not texts or chars < BATCH_CHARS):
                texts.append(batch.column("text")[start + len(texts)].as_py())
                chars += len(texts[-1] or "")
            filled = [t or "" for t in texts]
            found = [_aligned(*row, a.tokens, b.tokens) for row in zip(texts, a.encode(filled), b.encode(filled))]
            part = batch.slice(start, len(texts))
            start += len(texts)
            for (name, kind), column in zip(ALIGNED.items(), zip(*found)):
                part = part.append_column(name, pa.array(column, kind))
            yield part


def align_tokens(df: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """Add to every row with a `text` how its tokens in two vocabularies fit together.

    `a` is the content of a byte-level vocabulary file and `b` that of a piece vocabulary. A space is
    put before the text, as `b` does by itself. Added are the numbers of tokens `n_a` and `n_b`, of
    groups `n_groups` and of overlapping pairs of tokens `n_links`, `groups` as text in the form
    `a1,a2|b1;a3|b2,b3`, and `links`, the different pairs of ids that overlap, each as id of A times
    2^32 plus id of B, with the number of `times` that they do. Null and empty texts, and those that a vocabulary does
    not give back byte for byte, have zeros and empty values. Columns of these names are replaced.
    """
    ship_code(df.sparkSession)
    df = df.drop(*ALIGNED)
    schema = StructType(list(df.schema))
    for field in from_arrow_schema(pa.schema(ALIGNED.items())):
        schema = schema.add(field)
    return df.mapInArrow(partial(_align, a=a, b=b), schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of linked ids, `link`: the `count` of rows that hold it, and whether no pair
    with the same id of A has a higher one (`best`)."""
    held = aligned.select(F.explode("links").alias("link"))
    counts = held.groupBy("link").agg(F.count("*").alias("count"))
    # One id of A meets at most as many pairs as B has ids.
    own = Window.partitionBy(F.shiftright("link", 32))
    return counts.withColumn("best", F.col("count") == F.max("count").over(own))


def _judge(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up the counts of each document's links, from the counts of all pairs of its block."""
    links = docs.column("links").combine_chunks()
    times = docs.column("times").combine_chunks().flatten().to_numpy()
    link, count, best = (counts.column(c).to_numpy() for c in ("link", "count", "best"))
    order = np.argsort(link)
    at = order[np.searchsorted(link, links.flatten().to_numpy(), sorter=order)]
    ends = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
    docs = docs.drop_columns(["links", "times", "_block"])
    for name, values in (("n_best", best), ("count_sum", count)):
        sums = np.append(0, np.cumsum(values[at] * times.astype(np.int64)))[ends]
        docs = docs.append_column(name, pa.array(np.diff(sums)))
    return docs


def judge_links(aligned: DataFrame) -> DataFrame:
    """Replace `links` and `times` in every row by `n_best`, how many of them are the commonest of their id of A,
    and `count_sum`, the sum of their counts over all rows.

    Rows are dealt into blocks of about a million links. A block gets the counts of just the pairs it
    holds, each once, so neither the counts nor the links of a common pair come together anywhere.
    """
    ship_code(aligned.sparkSession)
    aligned = aligned.drop("n_best", "count_sum")
    saved = Steps(aligned.sparkSession).save(aligned.withColumn("_place", F.xxhash64(F.monotonically_increasing_id())))
    links = saved.agg(F.sum(F.size("links"))).first()[0] or 0
    block = F.pmod("_place", F.lit(links // BLOCK_LINKS + 1)).alias("_block")
    docs = saved.select(*aligned.columns, block)
    pairs = saved.select(block, F.explode("links").alias("link")).distinct()
    counts = pairs.join(link_counts(saved), "link")
    schema = StructType([f for f in aligned.schema if f.name not in ("links", "times")]).add("n_best", "long").add("count_sum", "long")
    return docs.groupBy("_block").cogroup(counts.groupBy("_block")).applyInArrow(_judge, schema)


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies fit together in every document.

    `tokenizer_dir` holds the vocabulary files, by default the folder that TOKENIZER_DIR names. Only
    the driver reads it.
    """
    a, b = (open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb").read()
            for name in (BYTE_LEVEL, PIECES))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, a, b).withColumn(
        "groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)))
    return judge_links(aligned.drop("text", "groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
