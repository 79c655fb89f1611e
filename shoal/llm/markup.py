"""A forgiving reader of HTML that yields blocks of text with the elements around them.

It closes what pages leave open (paragraphs, list items, table cells), skips comments and raw
content such as scripts, and marks elements that frame a page by their name, such as menus and
forms. Others only have a class, role or id that sounds like a frame. These are `named`: whether they
are one, a reader of many pages can tell better.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import xxhash

# Elements that never hold main text. A header inside an article holds its title.
FRAME_ELEMENTS = frozenset("""head nav header footer aside form script style noscript template iframe
object svg canvas audio video map button select textarea input dialog menu""".split())
# Classes, roles and ids of such a part. In longer names, such as `sidebar-left` or `user-comments`,
# they count too, but not behind a word that they qualify (QUALIFIED), as in `market-share`.
FRAME_WORDS = frozenset("""ad ads advert advertisement advertising advertorial adsense sponsor sponsored
promo promotion banner nav navbar navigation menu submenu breadcrumb breadcrumbs header masthead footer
sidebar aside complementary contentinfo cookie cookies consent gdpr notice notices notification alert
popup modal overlay newsletter subscribe signup login search share sharing social comment comments
respond disqus replies related recommended pagination pager toolbar widget skip""".split())
QUALIFIED = frozenset("""share sharing search related notice alert skip social respond replies widget map
login recommended ad header""".split())
MAIN_ELEMENTS = frozenset(["article", "main"])
# Their class often describes the page, such as `has-sidebar`.
UNNAMED = frozenset(["html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"])
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark
nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br td th""".split())
VOID = frozenset("""area base br col embed hr img input link meta param source track wbr""".split())
TITLED = frozenset(["section", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"])  # ids from headings
# An element that starts while one of the first is open, inside none of the second, closes it.
CLOSES = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)),
          "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
          "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")),
          "option": (("option",), ("select",)), "body": (("head",), ())}

FRAME, PLAIN, MAIN = 0, 1, 2

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*+>.*?(?:</(?P=raw)\b[^>]*+>|\Z)
  | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>
  | <(?P<end2>/?)(?P<name2>[a-z][^\s/>]*+)(?P<attributes2>[^>]*+)(?:>|\Z)
  | <[!?][^>]*+(?:>|\Z)""", re.X | re.S | re.I)
_NAMES = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NUMBER = re.compile(r"[0-9]+")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


@dataclass(slots=True, eq=False)
class Element:
    """An open element; `token` names its path from the root with its classes."""

    name: str
    token: int
    part: int      # FRAME, PLAIN or MAIN
    parent: Element | None
    named: bool    # sounds like a frame, which only the pages of a host can prove
    owner: Element | None = None   # the nearest element that makes blocks of its own, or itself


@dataclass(slots=True)
class Block:
    """Decoded text without surrounding or double white space, and its nearest block element."""

    text: str
    linked: int    # characters inside links
    element: Element


def sounds_like_frame(names: str) -> bool:
    """Whether a class, role or id marks a frame: by its first word, or by a later one that is no
    mere qualified noun."""
    for name in names.split():
        words = [w.lower() for w in _WORDS.findall(name)]
        if words and (words[0] in FRAME_WORDS or any(w in FRAME_WORDS and w not in QUALIFIED for w in words)):
            return True
    return False


def _opened(name: str, attributes: str, parent: Element | None) -> Element:
    part = parent.part if parent else PLAIN
    classes, named = "", False
    if attributes:
        found = [(m[1].lower(), m[2] or m[3] or m[4] or "") for m in _NAMES.finditer(attributes)]
        classes = " ".join(value for kind, value in found if kind != "id")
        named = name not in UNNAMED and (sounds_like_frame(classes) or name not in TITLED and any(
            kind == "id" and value.lower() in FRAME_WORDS for kind, value in found))
    # Numbers in a class mostly name the page, such as `post-12`.
    kind = name if name in UNNAMED or not classes else f"{name} {_NUMBER.sub('0', classes)}"
    token = xxhash.xxh3_64_intdigest(kind, parent.token if parent else 0)
    if name in FRAME_ELEMENTS and not (name == "header" and part == MAIN) or named and name in INLINE:
        part = FRAME
    elif name in MAIN_ELEMENTS and part != FRAME:
        part = MAIN
    element = Element(name, token, part, parent, named and part != FRAME)
    same = parent is not None and part == parent.part or parent is None and part == PLAIN
    element.owner = parent.owner if parent and name in INLINE and same else None if name in INLINE and same else element
    return element


class _Open:
    """The open elements, with the places of each name, so that closing one never walks them all."""

    def __init__(self):
        self.stack: list[Element] = []
        self.places: dict[str, list[int]] = {}
        self.blocks: list[int] = []   # places of elements that are not inline

    @property
    def top(self) -> Element | None:
        return self.stack[-1] if self.stack else None

    def last(self, *names: str) -> int:
        """The place of the innermost open element of these names, or -1."""
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def push(self, element: Element) -> None:
        self.places.setdefault(element.name, []).append(len(self.stack))
        if element.name not in INLINE:
            self.blocks.append(len(self.stack))
        self.stack.append(element)

    def cut(self, place: int) -> None:
        """Close the element at `place` and all inside it."""
        while len(self.stack) > place:
            element = self.stack.pop()
            self.places[element.name].pop()
            if element.name not in INLINE:
                self.blocks.pop()

    def close(self, names: tuple[str, ...], within: tuple[str, ...] = ()) -> bool:
        """Close the innermost of `names`, unless one of `within` is open inside it."""
        place = self.last(*names)
        if place < 0 or within and self.last(*within) > place:
            return False
        self.cut(place)
        return True

    def close_paragraph(self) -> None:
        if self.blocks and self.stack[self.blocks[-1]].name == "p":
            self.cut(self.blocks[-1])


def read_blocks(html: str) -> Iterator[Block | Element]:
    """All elements as they open and all blocks of text as they end, in page order."""
    held = _Open()
    pieces: list[str] = []
    linked = links = 0
    owner: Element | None = None   # the block element of the pieces
    root = Element("", 0, PLAIN, None, False)

    def block() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            yield Block(text, linked, owner or root)
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked, owner
        if not pieces:
            owner = held.top and held.top.owner
        text = unescape(raw) if "&" in raw else raw
        pieces.append(text)
        linked += len(text) if links else 0

    part = lambda: held.top.part if held.top else PLAIN
    at = 0
    for tag in _TOKEN.finditer(html):
        if tag.start() > at:
            add(html[at:tag.start()])
        at = tag.end()
        name = tag["name"] or tag["name2"]
        if not name:
            continue
        name = name.lower()
        if tag["end"] or tag["end2"]:
            place = held.last(name)
            if place >= 0:
                # Leaving an inline element of another part also ends a block.
                around = held.stack[place - 1].part if place else PLAIN
                if name not in INLINE or around != part():
                    yield from block()
                held.cut(place)
            links = max(0, links - 1) if name == "a" else links
            continue
        if name in ("br", "td", "th") and pieces:
            pieces.append(" ")
        if name in VOID:
            if name == "hr":
                yield from block()
            continue
        if name in CLOSES:
            held.close(*CLOSES[name])
        if name not in INLINE:
            yield from block()
            links = 0 if name in MAIN_ELEMENTS else links
            held.close_paragraph()
        element = _opened(name, tag["attributes"] or tag["attributes2"] or "", held.top)
        if name in INLINE and element.part != part():
            yield from block()
        links += name == "a"
        held.push(element)
        yield element
    if at < len(html):
        add(html[at:])
    yield from block()
