"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoal.steps import Steps


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest of them and the node.

    `links` holds (a, b) with a > b. The larger step moves a node's larger neighbours, the
    smaller step its smaller neighbours and the node itself.
    """
    if larger:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), "least")
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), "least")
        moved = moved.unionByName(least)
    return moved.filter("a > least").select("a", F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node: columns `node` and `root`.

    `links` has two columns of one orderable type; order, repeats, self-links and nulls do not
    matter. Nodes without a link to another node are not listed. Alternating star steps need
    about log(n) passes; each pass is saved, so a lost executor costs one pass at most.
    No node's neighbours are ever gathered: they meet their minimum in a join, which Spark
    splits where a node has very many.
    """
    steps = Steps(links.sparkSession)
    x, y = (F.col(c) for c in links.columns)
    links = links.filter(x.isNotNull() & y.isNotNull() & (x != y))
    links = steps.save(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())
    known = None
    while True:
        links = steps.save(_stars(_stars(links, larger=True), larger=False))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                        F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == known:
            break
        known = now
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root"))
                             .distinct())
