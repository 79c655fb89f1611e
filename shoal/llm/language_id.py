"""Language identification by character models with interpolated Kneser-Ney smoothing.

Texts are read as lower-cased letters with one separator for every run of other characters.
A model holds, for every n-gram seen in any language, its smoothed log probability in each
language, in arrays sorted by the n-gram's hash. A text gets the language with the lowest
cross-entropy per character. Texts that no language explains are marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.llm.splits import held_out
from shoal.session import ship_code

UNKNOWN = "und"
ORDER = 3
HELD_OUT = 0.2       # share of the sampled texts that sets the limits instead of being counted
RANGE_TEXTS = 100    # texts of a language that set the limit of one range of lengths
USUAL = 0.95         # share of them that the limit is drawn from; the rest may be mislabelled
_HASH = np.uint64(0x9E3779B97F4A7C15)
_CODE = np.uint64(16)        # bits of a character in an n-gram
_CHUNK = 1 << 18             # characters scored at once


@cache
def _letters() -> np.ndarray:
    """The lower-cased code of every letter, 0 for any other character; 16 bits each."""
    table = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = (ord(char.lower()[0]) & 0xFFFF) or 1
    return table


def _codes(text: str) -> np.ndarray:
    """Letters of the text, with one 0 after each run of letters."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint16)
    return codes[1:][(codes[1:] != 0) | (codes[:-1] != 0)]


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """For each character, the packed n-gram that ends there; 0s stand before the first."""
    codes = codes.astype(np.uint64)
    packed = codes.copy()
    for back in range(1, order):
        packed[back:] |= codes[:-back] << (_CODE * np.uint64(back))
    return packed


def _tail(grams: np.ndarray, size: int) -> np.ndarray:
    """The last `size` characters of each packed n-gram."""
    return grams & np.uint64((1 << (16 * size)) - 1)


@dataclass
class Level:
    """Sorted hashes of n-grams or contexts, with one value per language."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, values: np.ndarray) -> Level:
        hashes = grams * _HASH
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which n-grams are known, and where."""
        hashes = grams * _HASH
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        return self.hashes[at] == hashes, at


@dataclass
class Limits:
    """The highest cross-entropy of texts in one language, by ranges of length."""

    starts: np.ndarray    # the shortest text of each range, ascending
    highest: np.ndarray

    @classmethod
    def of(cls, entropy: np.ndarray, chars: np.ndarray, slack: float) -> Limits:
        """`slack` times what the USUAL share of the texts in each range needs."""
        order = np.argsort(chars, kind="stable")
        ranges = np.array_split(order, max(1, len(order) // RANGE_TEXTS))
        usual = [np.quantile(entropy[part], USUAL, method="lower") for part in ranges]
        return cls(chars[[part[0] for part in ranges]], slack * np.array(usual))

    def at(self, chars: int) -> float:
        """The limit for a text of this length, with three standard errors of its mean cost."""
        found = max(0, np.searchsorted(self.starts, chars, side="right") - 1)
        # The costs of single characters spread about as far as their mean.
        return self.highest[found] * (1 + 3 / np.sqrt(max(chars, 1)))


@dataclass
class LanguageModel:
    """Smoothed character models of all languages.

    `limits` has one Limits per language, up to which a text in it is accepted.
    """

    languages: list[str]
    grams: list[Level]       # by n - 1: log probability of the last character
    contexts: list[Level]    # by n - 1: log weight of the shorter model after this context
    floor: float             # log probability of a character that no language has
    limits: list[Limits] | None = None
    sharpness: float = 1.0

    def cost(self, codes: np.ndarray) -> np.ndarray:
        """Negative log probability of each character, by language."""
        order = len(self.grams)
        grams = _grams(codes, order)
        cost = np.zeros((len(grams), len(self.languages)), np.float32)
        open_ = np.arange(len(grams))
        for n in range(order, 0, -1):
            known, at = self.grams[n - 1].find(_tail(grams[open_], n))
            if known.all() and n == order:
                return -self.grams[n - 1].values[at]
            cost[open_[known]] -= self.grams[n - 1].values[at[known]]
            open_ = open_[~known]
            if not len(open_):
                return cost
            if n > 1:
                context = _tail(grams[open_] >> _CODE, n - 1)
                known, at = self.contexts[n - 1].find(context)
                cost[open_[known]] -= self.contexts[n - 1].values[at[known]]
        cost[open_] -= self.floor
        return cost

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text by language, and its number of characters.

        Texts are scored together in chunks, each behind separators that keep its n-grams apart.
        """
        total = np.zeros((len(texts), len(self.languages)))
        chars = np.zeros(len(texts), np.int64)
        gap = np.zeros(len(self.grams) - 1, np.uint16)
        rows, held, size = [], [], 0

        def score() -> None:
            ends = np.cumsum([len(codes) + len(gap) for codes in held])
            starts = np.append(0, ends[:-1]) + len(gap)
            cost = self.cost(np.concatenate([x for codes in held for x in (gap, codes)] + [[0]]))
            sums = np.add.reduceat(cost, np.column_stack([starts, ends]).ravel(), dtype=np.float64)
            np.add.at(total, rows, sums[::2])
            np.add.at(chars, rows, ends - starts)

        for row, text in enumerate(texts):
            for start in range(0, len(text or ""), _CHUNK):
                codes = _codes(text[start:start + _CHUNK])
                if len(codes):
                    rows.append(row)
                    held.append(codes)
                    size += len(codes)
                if size >= _CHUNK:
                    score()
                    rows, held, size = [], [], 0
        if held:
            score()
        return total / np.maximum(chars, 1)[:, None], chars

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: language, score, cross-entropy, and whether the language explains it."""
        if not self.languages:
            none = np.zeros(len(texts))
            return [UNKNOWN] * len(texts), none, none, none.astype(bool)
        entropy, chars = self.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy[np.arange(len(texts)), best]
        odds = np.exp(-self.sharpness * (entropy - least[:, None])).sum(axis=1)
        blank = chars == 0
        names = [UNKNOWN if b else self.languages[k] for b, k in zip(blank, best)]
        most = np.array([self.limits[k].at(n) for k, n in zip(best, chars)])
        accepted = ~blank & (least <= most)
        return names, np.where(blank, 0.0, 1 / odds), np.where(blank, 0.0, least), accepted


def smoothed(counts: dict[str, tuple[np.ndarray, np.ndarray]], order: int = ORDER) -> LanguageModel:
    """The model of each language from its n-grams of the highest order and their counts.

    Shorter n-grams count the distinct characters seen before them (Kneser-Ney). The discount of
    a level is n1 / (n1 + 2 n2), from how many of its n-grams count 1 and 2.
    """
    languages = sorted(counts)
    alphabet = len(np.unique(np.concatenate([_tail(g, 1) for g, _ in counts.values()]))) + 1
    levels: list[dict[str, tuple[np.ndarray, np.ndarray]]] = [counts]
    for n in range(order - 1, 0, -1):
        levels.insert(0, {lang: np.unique(_tail(grams, n), return_counts=True)
                          for lang, (grams, _) in levels[0].items()})
    grams, contexts = [], []
    for n, level in enumerate(levels, 1):
        known = np.unique(np.concatenate([g for g, _ in level.values()]))
        seen = np.unique(known >> _CODE)
        chance = np.zeros((len(known), len(languages)))
        weight = np.ones((len(seen), len(languages)))
        for k, lang in enumerate(languages):
            own, count = level[lang]
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            history = np.searchsorted(seen, own >> _CODE)
            total = np.bincount(history, count, len(seen))
            kinds = np.bincount(history, minlength=len(seen))
            has = total > 0
            weight[has, k] = discount * kinds[has] / total[has]
            at = np.searchsorted(known, own)
            chance[at, k] = (count - discount) / total[history]
            if n == 1:
                shorter = np.full(len(known), 1 / alphabet)
            else:
                # Every shorter n-gram is known, as it ends one that was counted.
                level_below = grams[n - 2]
                at_below = level_below.find(_tail(known, n - 1))[1]
                shorter = np.exp(level_below.values[at_below, k])
            chance[:, k] += weight[np.searchsorted(seen, known >> _CODE), k] * shorter
        grams.append(Level.of(known, np.log(chance)))
        contexts.append(Level.of(seen, np.log(weight)))
    floor = float(np.log(1 / alphabet) + contexts[0].values.mean())
    return LanguageModel(languages, grams, contexts, floor)


def _count(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each batch by language."""
    for batch in batches:
        pieces: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            for start in range(0, len(text), _CHUNK):
                found = np.unique(_grams(_codes(text[start:start + _CHUNK]), order),
                                  return_counts=True)
                pieces.setdefault(lang, []).append(found)
        for lang, found in pieces.items():
            grams, index = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            count = np.bincount(index, np.concatenate([c for _, c in found])).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(count)],
                ["lang", "gram", "n"])


def _entropies(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, chars = model.entropies(batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(list(found), pa.list_(pa.float64())), pa.array(chars)],
            ["lang", "entropy", "chars"])


def train(labelled: DataFrame, per_language: int = 2000, order: int = ORDER,
          slack: float = 2.0) -> LanguageModel:
    """Learn the models from `labelled` rows (`doc_id`, `lang`, `text`).

    About `per_language` documents of each language are counted, chosen by a hash of their id;
    languages with fewer use them all. Others, kept out of the counts, calibrate the scores and the
    limit up to which a text is accepted: `slack` times the cross-entropy that nearly all texts of
    about its length stay below, so single odd texts do not lift it. A language with too few
    texts to spare any is calibrated on the counted ones. Rows without text or language teach
    nothing. If none teaches anything, the model has no languages and finds none.
    """
    rows = labelled.select("doc_id", "lang", "text").filter("lang IS NOT NULL AND text != ''")
    found = rows.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct("doc_id").alias("ids"))
    found = found.collect()
    sizes = {r.lang: r.rows for r in found}
    # Repeated rows share their id and so their hash. Few different ones can all miss the sample.
    small = [r.lang for r in found if r.ids * HELD_OUT < RANGE_TEXTS]
    unknown = LanguageModel([], [], [], 0.0, [])
    if not sizes:
        return unknown
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (
        lang, 1.0 if lang in small else min(1.0, per_language / (1 - HELD_OUT) / n))])
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = rows.filter(draw < share[F.col("lang")])
    spare = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("limits")), F.lit(1_000)) < 1_000 * HELD_OUT
    few = F.col("lang").isin(small)
    spare = F.coalesce(spare, F.lit(False))
    table = (sample.filter(few | ~spare).mapInArrow(partial(_count, order=order), "lang string, gram long, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    counts = {}
    for lang, part in table.groupby("lang"):
        part = part.sort_values("gram")
        grams = part.gram.to_numpy().view(np.uint64)
        up = np.argsort(grams)
        counts[lang] = grams[up], part.n.to_numpy()[up]
    if not counts:
        return unknown
    model = smoothed(counts, order)
    seen = sample.filter(few | spare).mapInArrow(partial(_entropies, model=model),
                             "lang string, entropy array<double>, chars long").toPandas()
    seen = seen[seen.chars > 0]
    entropy = np.stack(seen.entropy)
    true = np.array([model.languages.index(x) for x in seen.lang])
    own = entropy[np.arange(len(true)), true]
    chars = seen.chars.to_numpy()
    model.limits = [Limits.of(own[true == k], chars[true == k], slack)
                    for k in range(len(model.languages))]

    def loss(sharpness: float) -> float:
        odds = np.exp(np.clip(-sharpness * (entropy - own[:, None]), -50, 50)).sum(axis=1)
        return float(np.log(odds).mean())

    model.sharpness = min((2.0 ** k for k in range(-2, 8)), key=loss)
    return model


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, score, entropy, accepted = model.predict(batch.column("text").to_pylist())
        for name, column in (("lang_pred", pa.array(names, pa.string())), ("score", pa.array(score)),
                             ("cross_entropy", pa.array(entropy)), ("accepted", pa.array(accepted))):
            batch = batch.append_column(name, column)
        yield batch


def identify(df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score`, `cross_entropy` and `accepted` to every row with a `text`.

    A text that is null or has no letter gets `und`, a score of 0 and is not accepted, and so does
    every text if the model has no languages. Texts of
    any length are read whole. Columns of `df` with the names of the added ones are replaced.
    """
    ship_code(df.sparkSession)
    df = df.drop("lang_pred", "score", "cross_entropy", "accepted")
    schema = (StructType(list(df.schema)).add("lang_pred", "string").add("score", "double")
              .add("cross_entropy", "double").add("accepted", "boolean"))
    return df.mapInArrow(partial(_predict, model=model), schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, with models learnt outside the held-out ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs.filter(~held_out()))
    found = identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.drop("text")
