"""Resolving not-modified captures of a web archive to the responses they repeat.

A crawler that asks for a page it already has may get a 304 answer without content. Such a capture
stands for the latest full response to the same URL before it, as long as their validators agree.
Its headers update those of the response, except the ones that describe the content.

The search is an as-of join written as a running aggregate: in the order of URL and time, every
capture carries the latest full response so far. So a URL with very many captures is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.operators.scan import Running, running_aggregates

# Headers of a stored response that a 304 answer must not replace: they describe the stored
# content or a single connection.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-md5", "content-range",
                "content-type", "keep-alive", "proxy-connection", "te", "trailer",
                "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One form for equal URLs: lower-case scheme and host, no default port, fragment, white space
    around it or empty query, and `/` for an empty path. Text without `://` is only trimmed."""
    url = F.regexp_replace(F.trim(url), r"(?s)#.*$", "")
    front = F.lower(F.regexp_extract(url, r"(?s)^([^/?]*://[^/?]*)", 1))
    rest = F.regexp_replace(F.substr(url, F.length(front) + 1), r"\?$", "")
    front = F.regexp_replace(F.regexp_replace(front, r"^(http://.*):80$", "$1"),
                             r"^(https://.*):443$", "$1")
    return F.when(front == "", url).otherwise(
        F.concat(front, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest))))


def _lower_names(headers: Column) -> Column:
    """Headers with lower-case names; of names that then agree, the last stays."""
    return F.aggregate(
        F.coalesce(F.map_entries(headers), F.array()), F.map_from_arrays(*[F.array().cast("array<string>")] * 2),
        lambda held, h: _updated(held, F.create_map(F.lower(h["key"]), h["value"])))


def _updated(old: Column, new: Column) -> Column:
    return F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(new, name)), new)


def _tag(headers: Column) -> Column:
    return F.regexp_replace(headers["etag"], "^W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """For each 304 capture: `record_id`, `url`, `captured_at`, `outcome`, `response_id`, `headers`.

    `captures` has `record_id`, `url`, `captured_at`, `status` and `headers` (a map). `url` comes
    back in its canonical form. The outcome is

    - `resolved`: `response_id` names the latest full response (status 200) strictly before the
      capture, and `headers` are its headers as updated by the capture;
    - `changed`: there is one, but the entity tags differ, or, where one side has none, the times
      of last modification; its id is given, and the headers are the capture's own;
    - `missing`: there is no earlier full response, or the capture has no URL or time.

    Two captures without a validator in common count as unchanged, as the server said so. Of
    responses at one moment, the largest id counts. Repeated rows are all resolved.
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at",
        (F.col("status") == 200).alias("full"), _lower_names(F.col("headers")).alias("headers")
    ).filter(F.col("full") | (F.col("status") == 304))
    response = F.when(F.col("full") & F.col("captured_at").isNotNull() & F.col("url").isNotNull(), F.struct(
        "captured_at", "record_id", F.map_entries("headers").alias("headers")))
    # At one moment, not-modified captures come first, so they see earlier responses only.
    order = [F.col("captured_at"), F.col("full"), F.col("record_id")]
    rows = running_aggregates(rows, ["url"], order, [Running("last", "max", response)]).filter("NOT full")
    old, own = F.map_from_entries("last.headers"), F.col("headers")
    tags = _tag(old) != _tag(own)
    changed = F.coalesce(tags, old["last-modified"] != own["last-modified"], F.lit(False))
    outcome = F.when(F.col("last").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    update = F.map_filter(own, lambda name, _: ~name.isin(KEPT_HEADERS))
    return rows.select("record_id", "url", "captured_at", outcome.alias("outcome"),
                       F.col("last.record_id").alias("response_id"),
                       F.when(outcome == "resolved", _updated(old, update)).otherwise(own).alias("headers"))
