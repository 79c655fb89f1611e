"""Main text of pages made up for the test, and of real pages against a plain cut."""

import re
import time
from html import unescape

from shoal.llm.markup import Block, Element, read_blocks
from shoal.llm.page_text import (MIN_PAGES, extract_text, host_templates, main_text, page_texts,
                                 template_classes)


def alone(html):
    return main_text(html)


def texts(html):
    return alone(html).split("\n\n")


def test_blocks_of_untidy_markup():
    assert texts("<p>a <b>b</b>c<p>d<br>e&nbsp; f") == ["a bc", "d e f"]
    assert texts("<table><tr><td>1<td>2<tr><th>3</table>x") == ["1 2", "3", "x"]
    assert texts('<p>a <span class="ad">buy</span> b') == ["a", "b"]
    assert texts('<ul><li>x<li class="menu-item">y<li>z</ul>1 < 2 &amp;lt; <b') == ["x", "z", "1 < 2 &lt;"]
    assert texts('<div title="a>b">x</div><!-- <p>no --><script>"</p>"</script>y') == ["x", "y"]
    assert texts("<a href=x class='ad'><div>no</div></a><div>yes</div>") == ["yes"]
    assert texts("</p></div>text</b>") == ["text"]
    assert texts("<p>" * 20_000 + "deep" + "<i>" * 20_000 + "er") == ["deeper"]


def test_words_that_only_sound_like_frames():
    page = """<article data-title="The hidden valley of trees"><header><h1>Head</h1></header><section
    id="search-algorithms">One</section><section id="related-work">Two</section><p class="market-share">Three</p>
    <div hidden>Four</div><div class="comments">No</div><div id="sidebar">No</div></article>"""
    assert alone(page) == "Head\n\nOne\n\nTwo\n\nThree\n\nFour"


def test_time_grows_with_the_page():
    for tags in ("<div>" * 100_000 + "</i>" * 100_000, "<li><ul>" * 50_000 + "</li>" * 50_000, "<p><i>" * 100_000,
                 "<div class=menu>" * 50_000 + "<li>" * 50_000):
        start = time.process_time()
        assert alone(tags + "text").endswith("text") or "menu" in tags
        # A second on an ordinary machine, with room for a slow one. Quadratic work takes minutes.
        assert time.process_time() - start < 10


def test_page_judged_by_itself():
    page = """<body class="has-sidebar"><nav>Home</nav><div id="x">Aside</div><article><h1>Head</h1>
    <p>One</p><aside>Related</aside><form>Ask</form><section class="user-comments"><p>First!</p></section>
    <p>Two</p></article><div class="cookie-notice">We use cookies</div><footer>End</footer>"""
    assert alone(page) == "Head\n\nOne\n\nTwo"
    assert alone("<div>One</div><footer>End</footer>") == "One"
    assert alone(None) == alone("") == alone("<nav>Home</nav>") == ""


def test_wrappers_named_after_their_frames():
    page = """<div class="page has-sidebar"><div class="sidebar">Aside</div><div class="content-with-sidebar">
    <{0}><p>One</p></{0}></div><div class="comments"><article>First! And much more than that</article></div></div>"""
    assert alone(page.format("article")) == alone(page.format("main")) == "One"
    page = '<div class="with-menu"><p>A long text about fish</p><div class="menu">Home</div></div><p>End</p>'
    assert alone(page) == "A long text about fish\n\nEnd"


def test_template_of_a_host_without_named_parts(spark):
    page = """<html><body><div class="a1"><a href=1>Home {k}</a><a href=2>News</a></div><div class="b2"><p>Text {k}
    of this page</p><p>Same words</p></div><div class="c3">All rights reserved</div></body></html>"""
    rows = [(k, f"http://host.org/{k}", page.format(k=k), "x") for k in range(12)]
    rows += [(90, "http://other.org/", page.format(k=90), "x"), (91, None, None, "x"), (92, "", "", "x"),
             (3, rows[3][1], rows[3][2], "x"), (93, "http://host.org/z", "<p>Another kind of page</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert extract_text(pages).count() == len(rows)
    assert got[5] == "Text 5 of this page"
    assert got[90] == "Home 90News\n\nText 90 of this page\n\nSame words\n\nAll rights reserved"
    assert got[91] == got[92] == "" and got[93] == "Another kind of page"
    assert extract_text(pages.limit(0)).count() == 0


def test_classes_equal_a_plain_grouping(spark):
    layouts = ["<div class=a><p>Same</p><ul><li>{k}<li>x</ul></div>", "<div class=b><p>Same</p><p>{k}</p></div><i>End</i>",
               "<div class=a><p>Same</p></div><article>{k}</article>"]
    pages = [(f"h{k % 2}", k, layouts[k % 3].format(k=k // 4)) for k in range(24)]
    vectors = {}
    for host, page, html in pages:
        for item in read_blocks(html):
            if isinstance(item, Element) or item.element.part == 1:
                path, at = [item.text] if isinstance(item, Block) else [], item.element if isinstance(item, Block) else item
                while at is not None:
                    path, at = [*path, at.name, html.split(">")[0] if at.name == "div" else ""], at.parent
                held = vectors.setdefault((host, *path), {})
                held[page] = held.get(page, 0) + 1
    plain = {}
    for (host, *_), vector in vectors.items():
        if len(vector) >= MIN_PAGES:
            key = host, len(vector), tuple(sorted(vector.items()))
            plain[key] = plain.get(key, 0) + 1
    table = spark.createDataFrame(pages, "host string, page long, html string")
    got = template_classes(table).groupBy("host", "pages", "class").count().collect()
    assert sorted((r.host, r.pages, r["count"]) for r in got) == sorted((h, n, c) for (h, n, _), c in plain.items())


def test_templates_do_not_grow_with_the_host(spark):
    page = "<body><div class=k{a}><div class=menu>M</div><p>{k}</p></div><div class=foot>End</div>"
    sizes = []
    for pages in (60, 1200):
        rows = [("h", k, page.format(a="abcdefghijklmnopqrstuvwxyz"[k // 6 % 26] + "xyz"[k // 156 % 3] + "uvw"[k // 468 % 3], k=k))
                for k in range(pages)]
        found = host_templates(spark.createDataFrame(rows, "host string, page long, html string")).first()
        sizes.append(len(found.frames) + len(found.menus) + len(found.fixed))
    assert sizes[1] <= sizes[0]


def test_rare_names_in_articles_stay(spark):
    page = "<article><p>{k}</p><div class={c}>More</div></article>"
    rows = [(f"http://a.b/{k}", page.format(k=k, c="related" if k else "sidebar")) for k in range(30)]
    got = {r.url: r.text for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert got["http://a.b/0"] == "0\n\nMore" and got["http://a.b/7"] == "7"


def test_articles_of_hosts_with_many_layouts(spark):
    page = """<html><body class="{0}"><div class="a1">Box {1}</div><article class="{0}"><p>Text {1}</p></article>
    <div class="c3">Foot {1}</div></body></html>"""
    rows = [("http://one.org/", page.format(f"post-{k}", k)) for k in range(12)]
    rows += [("http://two.org/", page.format(f"kind-{k % 10}", k)) for k in range(60)]
    got = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r.text for r in got) == sorted(f"Text {k}" for k in [*range(12), *range(60)])


def test_articles_keep_what_pages_share(spark):
    page = "<html><body><nav>Home</nav><article><h1>Same</h1><p>Same text</p><p>{k}</p></article></body></html>"
    pages = spark.createDataFrame([(f"http://a.b/{k}", page.format(k=k % 7)) for k in range(30)],
                                  "url string, html string")
    assert {r.text for r in extract_text(pages).collect()} == {f"Same\n\nSame text\n\n{k}" for k in range(7)}


def test_real_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    got = {r.page_id: r for r in page_texts(spark, sf001).collect()}
    assert len(got) == len(pages)
    for page in pages:
        article = re.search(r"<article>(.*?)</article>", page.html or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", article[1].replace("<br>", " ")))
        blocks = [" ".join(unescape(b).split()) for b in blocks]
        row = got[page.page_id]
        assert row.text == "\n\n".join(b for b in blocks if b)
        assert row.n_chars == len(row.text) and row.url == page.url
