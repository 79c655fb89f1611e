"""Mixing a corpus to target weights: rake token weights to several marginals, then sample.

Documents fall into cells by the values of all dimensions (source, language, topic). Iterative
proportional fitting scales the token weight of the cells until the totals of every dimension
agree with its targets. The ratio of a cell's fitted to its actual tokens is the relative chance
of its documents; cells too small for their weight are kept whole. Everything is plain DataFrame
code, and only cells take part in the fitting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.tokens import estimated_tokens
from shoal.steps import Steps

# A text has the first topic of which it holds a mark, or else `prose`.
TOPIC_MARKS = {
    "licensed": ["License", "license", "Copyright", "copyright"],
    "contact": ["@", "+1 ("],
    "listing": [" | ", "\n- ", "\n* "],
}
# How far the shares of each dimension are evened out: 1 keeps them, 0 makes them equal.
POWERS = {"source": 0.8, "lang": 0.8, "topic": 0.9}
RARE = 0.01       # share of the tokens, in the scarcest cells, that does not limit the sample
KEPT = 0.5        # least share of a corpus's tokens that is drawn
BROADCAST_CELLS = 50_000


def topic(text: Column) -> Column:
    """The topic of a text by TOPIC_MARKS; `prose` for a null or empty one."""
    found = [F.when(reduce(lambda a, b: a | b, [F.contains(text, F.lit(m)) for m in marks]), name)
             for name, marks in TOPIC_MARKS.items()]
    return F.coalesce(*found, F.lit("prose"))


def tempered(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Targets (`value`, `share`) that even out the actual tokens of a dimension by `power`."""
    totals = cells.groupBy(F.col(dimension).alias("value")).agg(F.sum("tokens").alias("tokens"))
    return totals.select("value", F.pow("tokens", F.lit(power)).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3,
         rounds: int = 50) -> DataFrame:
    """The cells that can get weight, with `weight`, their fitted share of all tokens, and `off`.

    `cells` holds one row per combination of the dimensions with its `tokens`; `targets` gives
    the `share` of each `value` of each dimension, to any scale. A cell without tokens, or with a
    value that has no positive target, gets no weight and is left out; the shares of the other
    values then make up the whole. Fitting ends when every total is within `tolerance` of its
    target, or after `rounds` rounds, since marginals can contradict each other. `off` tells how far:
    it is the largest relative change that the last round still made to a total of the cell, so the
    targets are met if none exceeds `tolerance`. Nulls are a value like any other.
    """
    steps = Steps(cells.sparkSession)
    cells = cells.filter("tokens > 0").select(*targets, "tokens")
    for d, wanted in targets.items():
        wanted = wanted.filter("share > 0").select(F.col("value").alias("key"),
                                                   F.col("share").alias(f"{d} share"))
        cells = cells.join(wanted, F.col(d).eqNullSafe(F.col("key"))).drop("key")
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    cells = steps.save(cells)
    whole = {d: cells.groupBy(d).agg(F.first(f"{d} share").alias("share")).agg(F.sum("share"))
             .first()[0] for d in targets}
    for _ in range(rounds):
        off = F.lit(0.0)
        for d in targets:
            totals = cells.groupBy(F.col(d).alias("key")).agg(F.sum("weight").alias("total"))
            ratio = F.col(f"{d} share") / F.lit(whole[d]) / F.col("total")
            cells = (cells.join(totals, F.col(d).eqNullSafe(F.col("key")))
                     .withColumns({"weight": F.col("weight") * ratio, f"{d} off": F.abs(ratio - 1)})
                     .drop("key", "total"))
            off = F.greatest(off, F.col(f"{d} off"))
        cells = steps.save(cells.withColumn("off", off).drop(*[f"{d} off" for d in targets]))
        if (cells.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return cells.select(*targets, "tokens", "weight", "off")


def _scale(cells: DataFrame, kept: float) -> float:
    """The chance of a document per ratio of weight to tokens; chances above 1 count as 1.

    The scarcest cells with up to RARE of the tokens do not lower it, and it is high enough to
    draw the share `kept` of all tokens.
    """
    ratio = F.col("weight") / F.col("tokens")
    scarce, tokens = cells.agg(F.percentile(ratio, 1 - RARE, F.col("tokens")), F.sum("tokens")).first()
    if not tokens:
        return 1.0
    scale = 1 / scarce
    while True:  # each step only rises to a scale that the cells used up so far ask for
        used_up = F.col("weight") * F.lit(scale) >= F.col("tokens")
        whole, weight = cells.agg(F.sum(F.when(used_up, F.col("tokens"))),
                                  F.sum(F.when(~used_up, F.col("weight")))).first()
        wanted = (kept * tokens - (whole or 0)) / weight if weight else 0.0
        if wanted <= scale * (1 + 1e-9):
            return scale
        scale = wanted


def sample_to_weights(docs: DataFrame, targets: dict[str, DataFrame] | dict[str, float],
                      seed: int = 0, kept: float = 0.0) -> DataFrame:
    """Draw documents so that their tokens follow the targets; adds `n_tokens`, `chance` and `off`.

    `docs` has `doc_id`, `text` and a column for each dimension in `targets`. A target is a table
    (`value`, `share`), or a power that evens out the actual shares. The chance of a document is
    the fitted over the actual weight of its cell, scaled to draw as much as the targets allow.
    Nothing is repeated: cells that hold less than their weight asks for are kept whole. These are
    the scarcest ones, with up to RARE of the tokens, and more only if less than the share `kept`
    of the tokens were drawn otherwise; apart from them, the drawn tokens meet the targets in
    expectation. `off` is how far the fitted weights of the row's cell still were from the targets.
    The draw is a hash of id and text, so a rerun draws the same rows and repeated
    rows go or stay together. Rows whose values have no target are not drawn; nulls are a value
    like any other. Texts without tokens are not drawn either.
    """
    docs = docs.withColumn("n_tokens", estimated_tokens(F.col("text")))
    cells = docs.groupBy(*targets).agg(F.sum("n_tokens").alias("tokens"))
    cells = Steps(docs.sparkSession).save(cells)
    tables = {d: t if isinstance(t, DataFrame) else tempered(cells, d, t) for d, t in targets.items()}
    cells = rake(cells, tables)
    chance = F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * F.lit(_scale(cells, kept)))
    chances = cells.select(*[F.col(d).alias(f"cell {d}") for d in targets], chance.alias("chance"), "off")
    if cells.count() <= BROADCAST_CELLS:  # else Spark shuffles both sides
        chances = F.broadcast(chances)
    same = reduce(lambda a, b: a & b,
                  [F.col(d).eqNullSafe(F.col(f"cell {d}")) for d in targets])
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(2.0 ** 53)
    return (docs.drop("chance", "off").join(chances, same).filter((draw < F.col("chance")) & (F.col("n_tokens") > 0))
            .drop(*[f"cell {d}" for d in targets]))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sample of the corpus with evened-out shares of sources, languages and topics."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    docs = docs.select("doc_id", "text", "source", "lang", topic(F.col("text")).alias("topic"))
    return sample_to_weights(docs, POWERS, kept=KEPT).drop("text")
