"""Page ranking jobs over the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoal.operators.graph import page_rank as rank_pages
from shoal.operators.graph import link_traps, settled_page_rank
from shoal.sources.files import read_csv
from shoal.tables import read_table

RANK_SCHEMA = "page_id BIGINT, rank DOUBLE"
ROUNDS = 3


def page_rank(spark: SparkSession, base_dir: str, iterations: int = ROUNDS) -> DataFrame:
    """Ranks after a fixed number of rounds from the given start ranks."""
    return rank_pages(read_table(spark, base_dir, "page_ranks"),
                      read_table(spark, base_dir, "page_links"), iterations)


def page_rank_converged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranks that a further round would not change."""
    return settled_page_rank(read_table(spark, base_dir, "page_ranks"),
                             read_table(spark, base_dir, "page_links"))


def page_rank_traps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of pages that link among themselves, and which of them never link out: there, rank
    gathers."""
    return link_traps(read_table(spark, base_dir, "page_ranks"), read_table(spark, base_dir, "page_links"))


def page_rank_from_csv(spark: SparkSession, ranks_csv: str, links: DataFrame,
                       iterations: int = ROUNDS) -> DataFrame:
    """Ranks from start ranks given as a headerless `page_id,rank` CSV; a bad row fails."""
    return rank_pages(read_csv(spark, ranks_csv, RANK_SCHEMA), links, iterations)
