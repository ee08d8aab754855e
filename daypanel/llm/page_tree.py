"""The block elements of an HTML page as a tree, with the text each one holds."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

TAG_GROUPS = {
    "article": "article main",
    "section": "body div section center details hgroup",
    "text": "p blockquote pre h1 h2 h3 h4 h5 h6 address figcaption summary",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure",
    "nav": "nav",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form fieldset legend label button select option textarea",
}
GROUP_OF = {tag: group for group, tags in TAG_GROUPS.items() for tag in tags.split()}
UNSEEN = {"script", "style", "title", "noscript", "template", "iframe", "svg", "object"}
VOID = {"br", "img", "hr", "input", "meta", "link", "area", "base", "col", "embed", "source", "wbr"}
ENDS_OPEN = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
"""Elements that a start tag ends, as authors leave their end tags out."""

NAMES = {
    "advert": "ad ads advert advertisement adsense banner sponsor sponsored promo promoted",
    "menu": "nav navbar menu breadcrumb breadcrumbs sidebar side related share social widget "
    "toolbar pagination pager tags header footer masthead copyright recommended more links",
    "notice": "cookie cookies consent notice gdpr newsletter popup modal overlay subscribe "
    "signup login alert message disclaimer privacy",
    "comments": "comment comments reply replies discussion disqus respond reviews feedback",
    "content": "content article post story entry main text body page",
}
NAME_GROUP = {word: group for group, words in NAMES.items() for word in words.split()}

_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    # A quote opens a value only straight after the equals sign, as in browsers.
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z)|[^\s>]*+))*+)(>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S,
)
_NAMES_OF = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    """A stretch of text without a block boundary, and the element it lies in."""

    node: int
    text: str


class Tree:
    """Parents, features and texts of a page's block elements, in page order."""

    def __init__(self, html: str):
        self.parents = [-1]
        self.groups = ["section"]
        self.names: list[set[str]] = [set()]
        self.letters = [0]
        self.linked = [0]
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int]] = []
        self._parts: list[str] = []
        self._links = 0
        self._read(html)

    def _node(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _end_block(self) -> None:
        text = " ".join(unescape("".join(self._parts)).split())
        self._parts = []
        if text:
            self.blocks.append(Block(self._node(), text))

    def _read(self, html: str) -> None:
        at = 0
        while match := _MARKUP.search(html, at):
            self._add_text(html[at : match.start()])
            at = match.end()
            closing, tag = match[1], (match[2] or "").lower()
            if not tag:
                continue
            if tag in UNSEEN and not closing:
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif match[4]:
                self._tag(tag, bool(closing), match[3])
        self._add_text(html[at:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            self._parts.append(text)
            size = len(text.strip())
            self.letters[self._node()] += size
            if self._links:
                self.linked[self._node()] += size

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag == "a":
            self._links = 0 if closing else 1
        elif tag in VOID:
            self._parts.append(" ")
        elif tag in GROUP_OF:
            self._end_block()
            self._links = 0
            if closing:
                self._close({tag}, set())
                return
            self._close({"p"}, {"button"})
            if tag in ENDS_OPEN:
                self._close(ENDS_OPEN[tag], {"ul", "ol", "dl", "table", "select"})
            self.parents.append(self._node())
            self.groups.append(GROUP_OF[tag])
            found = " ".join(a or b or c for a, b, c in _NAMES_OF.findall(attributes)).lower()
            self.names.append({NAME_GROUP[w] for w in _WORDS.findall(found) if w in NAME_GROUP})
            self.letters.append(0)
            self.linked.append(0)
            self._open.append((tag, len(self.parents) - 1))

    def _close(self, tags: set[str], walls: set[str]) -> None:
        """End the innermost open element of these tags, unless a wall lies inside it."""
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] in tags:
                del self._open[depth:]
                return
            if self._open[depth][0] in walls:
                return
