"""Labelled pages to train the page model on: common layouts filled with random words.

A layout is drawn block by block.  Semantic tags and telling class names are each
left out at random, so that the model learns to do without them.
"""

from __future__ import annotations

import random

SURROUNDINGS = [
    ("nav", "nav menu", "links"),
    ("header", "header masthead", "links"),
    ("header", "banner header", "line"),
    ("aside", "sidebar widget", "links"),
    ("aside", "related links", "links"),
    ("div", "ad", "line"),
    ("div", "advert sponsored", "prose"),
    ("div", "cookie consent notice", "line"),
    ("div", "newsletter subscribe", "form"),
    ("form", "search", "form"),
    ("form", "login", "form"),
    ("section", "comments", "comments"),
    ("div", "comments discussion", "comments"),
    ("footer", "footer copyright", "line"),
    ("footer", "footer", "links"),
]
"""Parts of a page that aren't main text: tag, class names, and what fills them."""


def _words(draw: random.Random, least: int, most: int) -> str:
    letters = "etaoinshrdlu"
    return " ".join(
        "".join(draw.choices(letters, k=draw.randint(1, 9)))
        for _ in range(draw.randint(least, most))
    )


def _filling(draw: random.Random, kind: str) -> str:
    if kind == "links":
        items = (f'<li><a href="/x">{_words(draw, 1, 4)}</a></li>' for _ in range(draw.randint(2, 9)))
        return f"<ul>{''.join(items)}</ul>"
    if kind == "form":
        return f"<label>{_words(draw, 1, 4)}</label><input><button>{_words(draw, 1, 2)}</button>"
    if kind == "comments":
        texts = (_words(draw, 3, 50) for _ in range(draw.randint(1, 6)))
        return "".join(f'<div class="comment"><p>{text}</p></div>' for text in texts)
    line = _words(draw, 3, 60 if kind == "prose" else 20)
    return draw.choice([line, f"<p>{line}</p>"])


def _surrounding(draw: random.Random) -> str:
    tag, names, kind = draw.choice(SURROUNDINGS)
    plain = draw.random() < 0.3 and tag != "div"
    tag = "div" if draw.random() < 0.3 else tag
    named = "" if plain and tag != "div" else f' class="{names}"'
    return f"<{tag}{named}>{_filling(draw, kind)}</{tag}>"


def _linked(draw: random.Random, text: str) -> str:
    """The text with links on some of its words, or on all of them."""
    if draw.random() < 0.2:
        return f'<a href="/x">{text}</a>'
    return " ".join(f"<a href='/x'>{w}</a>" if draw.random() < 0.3 else w for w in text.split())


def _sources(draw: random.Random) -> tuple[str, list[str]]:
    """A list of links that belongs to the main text."""
    items = [_words(draw, 1, 12) for _ in range(draw.randint(1, 9))]
    tag = draw.choice(["ul", "ol"])
    return f"<{tag}>{''.join(f'<li><a href=/x>{item}</a></li>' for item in items)}</{tag}>", items


def _main_part(draw: random.Random) -> tuple[str, list[str]]:
    blocks, html = [], []
    for number in range(draw.randint(1, 14)):
        text = _words(draw, 1, draw.choice([4, 30, 150]))
        tag = "h1" if number == 0 and draw.random() < 0.8 else draw.choice(["p"] * 12 + ["h2", "blockquote", "pre", "li", "td"])
        wrap = {"li": "<ul>{}</ul>", "td": "<table><tr>{}</tr></table>", "h1": draw.choice(["{}", "{}", "<header>{}</header>"])}
        shown = _linked(draw, text) if draw.random() < 0.15 else text
        html.append(wrap.get(tag, "{}").format(f"<{tag}>{shown}</{tag}>"))
        blocks.append(text)
        if draw.random() < 0.06:
            listed, items = _sources(draw)
            html.append(listed)
            blocks += items
        if draw.random() < 0.08:
            html.append(_surrounding(draw))
    return "".join(html), blocks


def labelled_pages(count: int = 400, seed: int = 1) -> list[tuple[str, str]]:
    """Pairs of a page and its main text, the same for the same seed."""
    draw = random.Random(seed)
    pages = []
    for _ in range(count):
        html, blocks = _main_part(draw)
        tag, names = draw.choice(
            [("article", ""), ("article", ""), ("main", ""), ("div", "content"), ("div", "post entry"), ("section", "article")]
        )
        named = f' class="{names}"' if names else ""
        html = f"<{tag}{named}>{html}</{tag}>"
        before = "".join(_surrounding(draw) for _ in range(draw.randint(0, 4)))
        after = "".join(_surrounding(draw) for _ in range(draw.randint(0, 4)))
        if draw.random() < 0.3:
            html = f'<div class="page">{before}{html}{after}</div>'
        else:
            html = before + html + after
        pages.append((f"<html><head><title>x</title></head><body>{html}</body></html>", "\n".join(blocks)))
    return pages
