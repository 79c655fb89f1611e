"""Damped rank propagation over a link graph (PageRank, after Brin and Page, 1998).

Each round sets every page's rank to (1 - d)/N + d * (inflow + D/N): inflow is the sum over
pages linking to it of their rank divided by their out-degree, D the total rank of pages with
no out-link, N the number of pages. A round is one join of the links with the ranks, one
aggregation by destination (combined map-side, so a popular page is not a hot task) and one
join back to the pages. The rank table is saved in the shared checkpoint folder after every
round and the one before it deleted, so lineage stays one round long, a lost executor only repeats
that round, and the folder never holds more than two rank tables. The saved tables have known
sizes: small ones are broadcast, and where both sides are large Spark splits the links of a page
that has very many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoal.steps import Steps

DAMPING = 0.85
LIST_LINKS = 10_000    # links of a page that travel in one row
ROUNDS_PER_STEP = 5    # rounds between two saved tables
HOPS_PER_STEP = 4      # links that a colour or mark passes between two saved tables


def link_weights(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Counted links with their weight 1/out-degree: both ends must be pages, a repeated
    link counts once and self-links count."""
    ids = pages.select(F.col("page_id").alias("_id"))
    counted = (links.select("src", "dst").distinct()
               .join(ids.withColumnRenamed("_id", "src"), "src", "left_semi")
               .join(ids.withColumnRenamed("_id", "dst"), "dst", "left_semi"))
    degree = counted.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return counted.join(degree, "src").select(
        "src", "dst", (F.lit(1.0) / F.col("out_degree")).alias("weight"))


def _round(ranks: DataFrame, weights: DataFrame, n: int, damping: float,
           dangling_total: float) -> DataFrame:
    inflow = (weights.join(ranks.select(F.col("page_id").alias("src"), "rank"), "src")
              .groupBy("dst").agg(F.sum(F.col("rank") * F.col("weight")).alias("inflow")))
    new_rank = (F.lit((1.0 - damping) / n) +
                F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) +
                                  F.lit(dangling_total / n)))
    return (ranks.join(inflow.withColumnRenamed("dst", "page_id"), "page_id", "left")
            .select("page_id", new_rank.alias("rank"), "dangling"))


def _save_with_stats(steps: Steps, ranks: DataFrame) -> tuple[DataFrame, int, float]:
    """Save the ranks and, in the same job, observe the page count and the total rank of dangling
    pages."""
    obs = Observation()
    observed = ranks.observe(
        obs, F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(F.lit(0.0))).alias("d"))
    saved = steps.save(observed)
    m = obs.get
    return saved, int(m["n"]), float(m["d"] or 0.0)


def page_rank(pages: DataFrame, links: DataFrame, iterations: int = 3,
              damping: float = DAMPING) -> DataFrame:
    """Rank pages from their start ranks (`page_id`, `rank`) by `iterations` damped rounds."""
    steps = Steps(pages.sparkSession)
    weights = link_weights(pages, links).persist(StorageLevel.MEMORY_AND_DISK)
    has_out = weights.select(F.col("src").alias("page_id")).distinct()
    ranks = (pages.select("page_id", F.col("rank").cast("double").alias("rank"))
             .join(has_out.withColumn("_out", F.lit(True)), "page_id", "left")
             .select("page_id", "rank", F.col("_out").isNull().alias("dangling")))
    ranks, n, dangling_total = _save_with_stats(steps, ranks)
    for _ in range(iterations):
        ranks, _, dangling_total = _save_with_stats(
            steps, _round(ranks, weights, n, damping, dangling_total))
    weights.unpersist()
    return ranks.select("page_id", "rank")


def _link_lists(pages: DataFrame, links: DataFrame) -> DataFrame:
    """`page_id` with the pages it links to, `targets`, in lists of at most LIST_LINKS, and its
    number of links, `degree`. Every page has a list 0, which may be empty."""
    linked = links.select("src", "dst").distinct()
    for end in ("src", "dst"):
        linked = linked.join(pages.select(F.col("page_id").alias(end)), end, "left_semi")
    degrees = linked.groupBy("src").agg(F.count("*").alias("degree"))
    # A hash deals the links of a page into lists without bringing them together first.
    dealt = linked.join(degrees, "src").withColumn(
        "list", F.pmod(F.xxhash64("dst"), F.ceil(F.col("degree") / LIST_LINKS)))
    lists = dealt.groupBy("src", "list", "degree").agg(F.collect_list("dst").alias("targets"))
    first = pages.select(F.col("page_id").alias("src"), F.lit(0).cast("long").alias("list"))
    filled = lists.join(first, ["src", "list"], "full")
    return filled.select(F.col("src").alias("page_id"), "list", F.coalesce("degree", F.lit(1)).alias("degree"),
                         F.coalesce("targets", F.array().cast("array<bigint>")).alias("targets"))


def settled_page_rank(pages: DataFrame, links: DataFrame, damping: float = DAMPING,
                      precision: float = 1e-8) -> DataFrame:
    """The ranks at which a damped round changes nothing more, whatever the start.

    Only changes travel (Andersen, Chung and Lang, 2006, push them the same way). Every page starts
    with one unit to pass on. In a round it adds that to its rank and sends the damped unit on, in
    equal parts along its links. A page whose unit is under `precision` of its rank keeps it until
    more arrives. Pages without links send nothing: what they would spread evenly scales all ranks
    alike, so it comes back when the ranks are scaled to the sum 1 at the end.

    A round is one join and one aggregation. It needs no number from the round before, so
    ROUNDS_PER_STEP of them run as one job, whose result is saved.
    """
    spark = pages.sparkSession
    steps = Steps(spark)
    pages = pages.select("page_id").distinct()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = _link_lists(pages, links).repartition(parts, "page_id").persist(StorageLevel.MEMORY_AND_DISK)
    none = F.array().cast("array<bigint>")
    moves = F.col("unit") > precision * F.col("rank")
    own = F.struct("page_id", (F.col("rank") + F.when(moves, F.col("unit")).otherwise(0.0)).alias("rank"),
                   F.when(moves, 0.0).otherwise(F.col("unit")).alias("unit"))
    to = F.transform(F.when(moves, F.col("targets")).otherwise(none), lambda page: F.struct(
        page.alias("page_id"), F.lit(0.0).alias("rank"), (F.col("unit") * damping / F.col("degree")).alias("unit")))
    sent = F.inline(F.when(F.col("list") == 0, F.concat(F.array(own), to)).otherwise(to))
    sums = [F.sum("rank").alias("rank"), F.sum("unit").alias("unit")]
    state = steps.save(pages.select("page_id", F.lit(0.0).alias("rank"), F.lit(1.0).alias("unit")))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # All rounds have the same known shape. Planning each anew while it runs takes longer than the round.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        active = True
        while active:
            for _ in range(ROUNDS_PER_STEP):
                state = state.join(lists, "page_id").select(sent).groupBy("page_id").agg(*sums)
            seen = Observation()
            state = steps.save(state.observe(seen, F.count_if(moves).alias("active"),
                                             F.sum(F.col("rank") + F.col("unit")).alias("total")))
            active = seen.get["active"] > 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    lists.unpersist()
    return state.select("page_id", ((F.col("rank") + F.col("unit")) / (seen.get["total"] or 1.0)).alias("rank"))


def _until_still(steps: Steps, state: DataFrame, step: Callable[[DataFrame], DataFrame], progress: Column) -> DataFrame:
    """Repeat `step`, several times a job, until the sum of `progress` stays the same."""
    known = None
    while True:
        seen = Observation()
        state = steps.save(state.observe(seen, F.sum(progress).alias("progress")))
        if seen.get["progress"] == known:
            return state
        known = seen.get["progress"]
        for _ in range(HOPS_PER_STEP):
            state = step(state)


def strong_groups(pages: DataFrame, links: DataFrame) -> DataFrame:
    """`page_id` and `group_id`: pages that reach each other share a group, named by its smallest page.

    In every turn (Orzan, 2004), each page learns the smallest page that reaches it, its colour. A page
    with its own colour leads a group: all pages of the colour that reach it in turn. These are done.
    What is left goes on with the links inside a colour, as no group spans two.
    """
    spark = pages.sparkSession
    left, trail, colours, marks, done = (Steps(spark) for _ in range(5))
    open_pages = left.save(pages.select("page_id").distinct())
    ends = [open_pages.select(F.col("page_id").alias(end)) for end in ("src", "dst")]
    active = trail.save(links.select("src", "dst").distinct().filter("src != dst")
                        .join(ends[0], "src", "left_semi").join(ends[1], "dst", "left_semi"))
    groups = done.save(open_pages.select("page_id", F.col("page_id").alias("group_id")).limit(0))
    while not open_pages.isEmpty():
        ahead = _link_lists(open_pages, active).persist(StorageLevel.MEMORY_AND_DISK)
        back = _link_lists(open_pages, active.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        back = back.persist(StorageLevel.MEMORY_AND_DISK)

        def colour(state: DataFrame) -> DataFrame:
            reached = F.explode(F.concat(F.array("page_id"), "targets")).alias("page_id")
            return state.join(ahead, "page_id").select(reached, "colour").groupBy("page_id").agg(F.min("colour").alias("colour"))

        def mark(state: DataFrame) -> DataFrame:
            own = F.struct("page_id", F.lit(True).alias("own"), "marked")
            to = F.transform(F.when(F.col("marked"), F.col("targets")).otherwise(F.array().cast("array<bigint>")),
                             lambda page: F.struct(page.alias("page_id"), F.lit(False).alias("own"), F.lit(True).alias("marked")))
            # A mark that comes with another colour finds no page of its own there.
            return (state.join(back, "page_id").select("colour", F.inline(F.concat(F.array(own), to)))
                    .groupBy("page_id", "colour").agg(F.max("own").alias("own"), F.max("marked").alias("marked"))
                    .filter("own").drop("own"))

        coloured = _until_still(colours, open_pages.select("page_id", F.col("page_id").alias("colour")), colour,
                                F.col("colour").cast("decimal(38,0)"))
        marked = _until_still(marks, coloured.withColumn("marked", F.col("page_id") == F.col("colour")), mark,
                              F.col("marked").cast("int"))
        groups = done.save(groups.unionByName(marked.filter("marked").select("page_id", F.col("colour").alias("group_id"))))
        rest = marked.filter("NOT marked")
        ends = [rest.select(F.col("page_id").alias(end), F.col("colour").alias(f"{end}_colour")) for end in ("src", "dst")]
        active = trail.save(active.join(ends[0], "src").join(ends[1], "dst").filter("src_colour = dst_colour").select("src", "dst"))
        open_pages = left.save(rest.select("page_id"))
        ahead.unpersist()
        back.unpersist()
    return groups


def link_traps(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Each page with its group of `strong_groups`, the number of its `pages`, and whether it is a
    `trap`: links start in it, and none leads out."""
    groups = strong_groups(pages, links)
    ends = [groups.select(F.col("page_id").alias(end), F.col("group_id").alias(f"{end}_group")) for end in ("src", "dst")]
    counted = links.select("src", "dst").join(ends[0], "src").join(ends[1], "dst")
    closed = counted.groupBy(F.col("src_group").alias("group_id")).agg(
        F.bool_and(F.col("src_group") == F.col("dst_group")).alias("trap"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("pages"))
    return (groups.join(sizes, "group_id").join(closed, "group_id", "left")
            .select("page_id", "group_id", "pages", F.coalesce("trap", F.lit(False)).alias("trap")))
