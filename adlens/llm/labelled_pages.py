"""Labelled web pages for the main-text model.

The pages are made up from the layouts in common use: their frames, menus,
adverts and comments stand in different places and under different names,
and the attribute ``data-main-text`` marks what is main text.
"""

from __future__ import annotations

import re

import numpy as np

LABEL = "data-main-text"

PAGES = 480

#: No element around the text: its blocks stand in the page itself.
PLAIN = "{1}"

_TEXT_FRAMES = [
    "<article {0}>{1}</article>",
    "<main><article class='post' {0}>{1}</article></main>",
    "<main id='main' {0}>{1}</main>",
    "<div class='entry-content' {0}>{1}</div>",
    "<div id='content'><div class='story-body' {0}>{1}</div></div>",
    "<section class='article-text' {0}>{1}</section>",
    "<div><div {0}>{1}</div></div>",
    "<div {0}>{1}</div>",
    "<div class='hentry' {0}>{1}</div>",
    PLAIN,
    PLAIN,
]
_OPENING = re.compile("<(?:p|h1|h2|ul|table|blockquote)\\b")
_BEFORE = [
    "<nav><ul>{links}</ul></nav>",
    "<div class='menu'><ul>{links}</ul></div>",
    "<header><p>{line}</p><nav>{links}</nav></header>",
    "<div id='header'><h2>{line}</h2></div>",
    "<div class='cookie-notice'><p>{line}</p><a href='#'>ok</a></div>",
    "<div class='ad'>{line}</div>",
    "<dialog class='cookie-consent'><p>{line}</p></dialog>",
    "<div class='breadcrumb'><a href='/'>{word}</a> <a href='/a'>{word}</a></div>",
]
_AFTER = [
    "<aside><h3>{word}</h3><p>{line}</p></aside>",
    "<div class='sidebar'><h3>{word}</h3><ul>{links}</ul><p>{line}</p></div>",
    "<section id='comments'><h3>{word}</h3><div class='comment'><p>{line}</p></div><div class='comment'><p>{text}</p></div></section>",
    "<form action='/s'><label>{word}</label><p>{line}</p><input name='q'></form>",
    "<div class='related'><ul>{links}</ul></div>",
    "<div class='advertisement'><p>{line}</p></div>",
    "<div class='newsletter'><p>{line}</p></div>",
]
_FOOTERS = ["<footer>&copy; {word}</footer>", "<footer><p>{word}</p></footer>", "<footer><a href='/i'>{word}</a> {word}</footer>", "<footer>&copy; {line}</footer>", "<div id='footer'><p>{line}</p></div>", "<footer><ul>{links}</ul><p>{line}</p></footer>"]
_INSIDE = ["<div class='post-ad-slot' {0}-not>{line}</div>", "<div class='article-promo' {0}-not><p>{line}</p></div>", "<div class='ad' {0}-not>{line}</div>", "<aside {0}-not><p>{line}</p></aside>", "<div class='share' {0}-not>{links}</div>", "<header {0}-not><p>{word}</p></header>"]


def labelled_pages(seed: int = 5) -> list[str]:
    """``PAGES`` pages; the same seed gives the same ones."""
    random = np.random.default_rng(seed)

    def words(low: int, high: int) -> str:
        letters = random.choice(list("aeiounrstlmd"), (random.integers(low, high), 7))
        return " ".join("".join(w[: random.integers(2, 8)]) for w in letters)

    def filled(template: str) -> str:
        links = "".join(f"<li><a href='/{i}'>{words(1, 4)}</a></li>" for i in range(random.integers(2, 8)))
        return (
            template.replace("{0}", LABEL).replace("{links}", links).replace("{word}", words(1, 3))
            .replace("{line}", words(4, 25) + ".").replace("{text}", words(30, 90) + ".")
        )

    def some(templates: list[str], most: int) -> str:
        return "".join(filled(t) for t in random.permutation(templates)[: random.integers(0, most + 1)])

    def paragraph() -> str:
        kind = random.random()
        if kind < 0.1:
            return f"<h2>{words(2, 8)}</h2>"
        if kind < 0.13:
            return f"<h2><a href='/h'>{words(2, 8)}</a></h2>"
        if kind < 0.15:
            return f"<ul><li><a href='/l'>{words(2, 9)}</a></li><li><a href='/m'>{words(2, 9)}</a> {words(1, 9)}</li></ul>"
        if kind < 0.2:
            return f"<ul><li>{words(3, 20)}</li><li>{words(3, 20)}</li></ul>"
        if kind < 0.23:
            return f"<table><tr><td>{words(1, 5)}</td><td>{words(1, 5)}</td></tr></table>"
        if kind < 0.27:
            return f"<blockquote>{words(8, 40)}.</blockquote>"
        return f"<p>{words(1, 12) if kind < 0.5 else words(20, 120)}.</p>"

    pages = []
    for _ in range(PAGES):
        body = "".join(paragraph() for _ in range(random.integers(1, 12)))
        inside = some(_INSIDE, 2)
        heading = f"<h1>{words(2, 10)}</h1>" if random.random() < 0.8 else ""
        frame = str(random.choice(_TEXT_FRAMES))
        if frame == PLAIN:
            heading, body = (_OPENING.sub(rf"\g<0> {LABEL}", part) for part in (heading, body))
        text = frame.format(LABEL, heading + (inside + body if random.random() < 0.5 else body + inside))
        pages.append(f"<html><body>{some(_BEFORE, 4)}{text}{some(_AFTER, 4)}{filled(str(random.choice(_FOOTERS)))}</body></html>")
    return pages
