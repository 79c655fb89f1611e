"""The main text of web pages, from the template that the pages of a host share.

Every element and every text outside articles is a token. Its occurrence vector says how often
each page of the host holds it; tokens with equal vectors form a class. Tokens name their path from
the root, so the classes nest as their elements do. The template of a host is made of the classes that
many of its pages hold. What it repeats is no main text:

- elements that sound like a frame, such as `<div class="sidebar">`, also inside articles,
- elements that hold mostly links, outside articles,
- texts outside articles that come once a page together with elements of the template.

All else is a slot of the template. Where a page has articles, only their slots are main text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoal.llm.markup import FRAME, MAIN, MAIN_ELEMENTS, PLAIN, Block, Element, read_blocks
from shoal.llm.url_filter import url_host
from shoal.session import ship_code
from shoal.steps import Steps

MIN_PAGES = 2        # distinct pages that hold a class of the template
MIN_SHARE = 0.05     # and their share of the host's pages, so a template has at most 20 pages' tokens
TEXT_SHARE = 0.2     # share of the pages with an element that hold the same text in it
LINK_SHARE = 0.6     # an element with more of its text in links is a menu

TOKEN_COLUMNS = ("host string, page long, token long, text boolean, named boolean, times long, "
                 "chars long, linked long, parent long")
PARTS = ["frames", "menus", "fixed"]


def _signed(token: int) -> int:
    return token - (1 << 64) if token >> 63 else token


def _text_token(block: Block) -> int:
    return xxhash.xxh3_64_intdigest(block.text.encode("utf-8", "surrogatepass"), block.element.token)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct tokens of each page with their counts and the text they hold directly."""
    for batch in batches:
        rows = []
        for host, page, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page", "html"))):
            found: dict[int, list] = {}
            for item in read_blocks(html):
                if isinstance(item, Element):
                    around = item.parent and _signed(item.parent.token)
                    found.setdefault(item.token, [False, item.named, 0, 0, 0, around])[2] += 1
                    continue
                if item.element.part == PLAIN:
                    if held := found.get(item.element.token):
                        held[3] += len(item.text)
                        held[4] += min(item.linked, len(item.text))
                    around = _signed(item.element.token)
                    found.setdefault(_text_token(item), [True, False, 0, 0, 0, around])[2] += 1
            rows += [(host, page, _signed(token), *held) for token, held in found.items()]
        if rows:
            columns = [pa.array(c) for c in zip(*rows)]
            columns[8] = columns[8].cast(pa.int64())
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in TOKEN_COLUMNS.split(", ")])


def template_classes(pages: DataFrame) -> DataFrame:
    """The tokens that hosts repeat: per host and token, its `class` (a hash of its occurrence
    vector), the number of `pages` that hold it and the `most` times that one does.

    `pages` has `host`, `page` (a hash that names the page's content) and `html`. Pages with the
    same content count once: copies of a page share every token, but prove no template.
    """
    tokens = pages.mapInArrow(_tokens, TOKEN_COLUMNS).dropDuplicates(["host", "page", "token"])
    tokens = tokens.groupBy("host", "token").agg(
        F.max("text").alias("text"), F.max("named").alias("named"), F.count("*").alias("pages"),
        F.max("times").alias("most"), F.bit_xor(F.xxhash64("page", "times")).alias("class"),
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked"), F.max("parent").alias("parent"))
    return tokens.filter(F.col("pages") >= MIN_PAGES)


def host_templates(pages: DataFrame) -> DataFrame:
    """For each host with several distinct pages, what its template holds besides slots, as arrays of
    tokens: `frames` and `menus` are elements, `fixed` are texts. `pages` is as in template_classes."""
    tokens = Steps(pages.sparkSession).save(template_classes(pages))
    # The root element is on every page, so the commonest token counts the host's pages.
    sizes = tokens.groupBy("host").agg(F.max("pages").alias("all"))
    common = tokens.join(sizes, "host").filter(F.col("pages") >= MIN_SHARE * F.col("all"))
    structural = common.filter("NOT text").select("host", "class").distinct().withColumn("structural", F.lit(True))
    around = common.filter("NOT text").select("host", F.col("token").alias("parent"), F.col("pages").alias("around"))
    members = common.join(structural, ["host", "class"], "left").join(around, ["host", "parent"], "left")
    repeated = F.coalesce("structural", F.col("pages") >= TEXT_SHARE * F.coalesce("around", "all"))
    pick = lambda condition, name: F.collect_list(F.when(condition, F.col("token"))).alias(name)
    return members.groupBy("host").agg(
        pick(F.col("named"), "frames"),
        pick(~F.col("text") & (F.col("linked") > LINK_SHARE * F.col("chars")), "menus"),
        pick(F.col("text") & (F.col("most") == 1) & repeated, "fixed"))


def main_text(html: str | None, frames: set[int] | None = None, menus: set[int] = frozenset(),
              fixed: set[int] = frozenset()) -> str:
    """The main text of one page: its blocks in order, with an empty line between them.

    The sets hold the tokens of the host's template. Without `frames`, every element that sounds like
    a frame counts as one. One around the page's first main element, or without such an element
    around most of its text, is only a wrapper that is named after what it also holds.
    """
    items = list(read_blocks(html or ""))
    elements = [item for item in items if isinstance(item, Element)]
    blocks = [item for item in items if isinstance(item, Block) and item.element.part != FRAME]
    framing = {id(e) for e in elements if e.named and (frames is None or _signed(e.token) in frames)}
    if framing:
        framing -= _wrappers(elements, blocks, framing)
    dropped: set[int] = set()
    for e in elements:   # parents come before their children
        if id(e) in framing or id(e.parent) in dropped or e.part == PLAIN and _signed(e.token) in menus:
            dropped.add(id(e))
    blocks = [block for block in blocks if id(block.element) not in dropped]
    articles = [block for block in blocks if block.element.part == MAIN]
    return "\n\n".join(block.text for block in articles or blocks
                       if articles or _signed(_text_token(block)) not in fixed)


def _wrappers(elements: list[Element], blocks: list[Block], framing: set[int]) -> set[int]:
    """Elements around the main element: the one with the fewest frames around it, the first of
    these, since reader comments and teasers can be articles too. Without one, the elements around
    most of the text that is no link."""
    depth = {id(None): 0}
    for e in elements:
        depth[id(e)] = depth[id(e.parent)] + (id(e) in framing)
    if mains := [e for e in elements if e.part == MAIN and e.name in MAIN_ELEMENTS]:
        at, around = min(mains, key=lambda e: depth[id(e)]), set()
        while at is not None:
            around.add(id(at))
            at = at.parent
        return around
    held = dict.fromkeys(depth, 0)
    for block in blocks:
        plain = max(0, len(block.text) - block.linked)
        held[id(block.element) if id(block.element) in held else id(None)] += plain
    for e in reversed(elements):
        held[id(e.parent)] += held[id(e)]
    return {key for key, chars in held.items() if 2 * chars > held[id(None)]}


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, tuple] = {}
    for batch in batches:
        hosts, pages = (batch.column(c) for c in ("host", "html"))
        texts = []
        for row in range(len(batch)):
            host = hosts[row].as_py()
            if host not in known:
                if len(known) >= 1000:
                    known.clear()
                parts = [batch.column(c)[row].as_py() for c in PARTS]
                known[host] = () if parts[0] is None else tuple(map(set, parts))
            texts.append(main_text(pages[row].as_py(), *known[host]))
        kept = batch.drop_columns(["host", "html", *PARTS])
        yield kept.append_column("text", pa.array(texts, pa.string()))


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace `html` by `text`, the main text, in every row of `pages` (`url`, `html`).

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by an empty line. A null or empty page has an empty text. Pages without a usable
    URL share the host with the empty name. Where a host has only one distinct page, nothing shows
    what it repeats, and names alone tell its frames. Repeated rows are all kept. Columns named
    `host`, `text`, `frames`, `menus` or `fixed` are dropped.
    """
    ship_code(pages.sparkSession)
    pages = pages.drop("text", *PARTS).withColumn("host", url_host(F.col("url")))
    read = pages.filter("html != ''").select("host", F.xxhash64("html").alias("page"), "html")
    templates = Steps(pages.sparkSession).save(host_templates(read))
    joined = pages.join(templates, "host", "left")
    schema = StructType([f for f in pages.schema if f.name not in ("host", "html")])
    return joined.select(*pages.columns, *PARTS).mapInArrow(_extract, schema.add("text", "string"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))
