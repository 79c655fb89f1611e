"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and a path. It fits a URL whose host is the rule's host or one of its
subdomains and whose path starts with the rule's path. The longest fitting rule decides.

Every URL is expanded into the (host suffix, path prefix) expressions that some rule could hold.
The expressions meet the rules in an equi-join on four bytes of their SHA-256 digest, so that the
rule side stays narrow even for long rule lists. The full digest then confirms each match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES_SQL = """
SELECT * FROM VALUES
  ('block', 'net', '/'),
  ('allow', 'example.net', '/en/'),
  ('block', 'example.com', '/de/'),
  ('allow', 'org', '/fr/')
AS rules(verdict, host, path)
"""

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The text between the first `://` and the next `/`, `?` or `#`, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The text between the host and the next `?`, `#` or end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    # Hosts hold no slash and rule paths start with one, so joining them keeps pairs apart.
    return F.sha2(F.concat(host, path), 256)


def _prefix(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `df`.

    `rules` has the columns `verdict` (allow or block), `host` and `path`; rule paths start with
    `/`. Rules with a null in any of them are ignored. Among rules of equal text, block wins.
    `rule` is the host and path of the deciding rule, or null where none fits; `verdict` is then
    `default`. A null URL, or one without `://`, has an empty host and path and fits no rule.
    Repeated rows are judged alike and all kept. Columns of `df` with the names of the added
    ones are replaced.
    """
    rules = (rules.select("verdict", F.translate("host", _UPPER, _LOWER).alias("host"), "path")
             .dropna().filter(F.col("path").startswith("/")).distinct())
    # The label counts and path lengths that occur in rules: a few numbers, however many rules.
    # A host has at most 127 labels and a path some thousand characters.
    labels, lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    df = df.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    df = df.drop("rule", "verdict")
    if not labels:
        return df.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    dots = F.length("host") - F.length(F.translate("host", ".", ""))
    suffixes = F.array_compact(F.array(*[
        F.when(dots >= n - 1, F.substring_index("host", ".", -n)) for n in sorted(labels)]))
    prefixes = F.array_compact(F.array(*[
        F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)]))
    digests = (df.select("host", "path").distinct()
               .withColumn("suffix", F.explode(suffixes))
               .withColumn("digest", F.explode(F.transform(
                   prefixes, lambda p: _digest(F.col("suffix"), p))))
               .select("host", "path", "digest", _prefix(F.col("digest")).alias("prefix")))
    known = rules.select(
        F.concat("host", "path").alias("rule"), "verdict",
        _digest(F.col("host"), F.col("path")).alias("rule_digest"))
    known = known.withColumn("prefix", _prefix(F.col("rule_digest")))
    # Longest first; a tie keeps the longer host, then block before allow.
    order = F.struct(F.length("rule"), -F.instr("rule", "/"), F.col("verdict"), F.col("rule"))
    decided = (digests.join(known, "prefix").filter(F.col("digest") == F.col("rule_digest"))
               .groupBy("host", "path").agg(F.max(order).alias("best"))
               .select("host", "path", F.col("best.rule").alias("rule"),
                       F.col("best.verdict").alias("verdict")))
    return df.join(decided, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default)))


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the URL of every page by the standing rules."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages, spark.sql(RULES_SQL))
    return judged.select("page_id", "host", "path", "rule", "verdict")
