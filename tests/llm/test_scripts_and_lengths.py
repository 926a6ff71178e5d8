"""Clean texts in other scripts and of great length, among ordinary ones.
All texts are made up of syllables for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from adlens.llm import page_text

SYLLABLES = {
    "hindi": "कि की कु में है नी से पा रो दे लि या तु".split(),
    "thai": "ที่ นี้ ก็ ไม่ มี ให้ ได้ เป็น ว่า".split(),
    "arabic": "كَ تَ بُ مِ نْ لَا فِي هُ وَ".split(),
}


def written(syllables: list[str], seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    words = ["".join(random.choice(syllables, random.integers(2, 5))) for _ in range(n)]
    return " ".join(w + ("." if i % 12 == 11 else "") for i, w in enumerate(words))


PARAGRAPHS = [
    "A heading here", "First sentence of it. More text follows here, quite long enough.",
    "Second one is here. It goes on for a while too.", "Third and last one.",
]
ARTICLE = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p>".format(*PARAGRAPHS)
MENU = "<nav><ul><li><a href='/'>Home</a><li><a href='/b'>Blog</a></ul></nav>"


@pytest.mark.parametrize("page", [
    f"<html><body>{ARTICLE}</body></html>",
    f"<html><body><div>{ARTICLE}</div></body></html>",
    f"<body><div class='hentry'>{ARTICLE}</div>",
    f"<body>{MENU}{ARTICLE}<footer>&copy; me 2020</footer>",
    f"<dialog class='cookie-consent'><p>We use cookies. Accept them all.</p></dialog><article>{ARTICLE}</article>",
    f"<article>{ARTICLE}<div class='post-ad-slot'>Buy this now. It is cheap.</div></article>",
])
def test_plain_pages_keep_their_article_and_nothing_else(page):
    assert page_text.default_model().main_text(page).split("\n") == PARAGRAPHS


def test_linked_parts_of_an_article_stay():
    page = f"<article>{ARTICLE}<h2><a href='/x'>Linked heading</a></h2><ul><li><a href='/y'>Linked item</a></li><li>Plain item</li></ul></article>"
    assert page_text.default_model().main_text(page).split("\n") == [*PARAGRAPHS, "Linked heading", "Linked item", "Plain item"]


def test_table_of_pages(spark):
    rows = spark.createDataFrame([(1, "u", f"<div>{ARTICLE}</div>", "x"), (2, None, None, "x"), (2, None, "", "x")], "page_id long, url string, html string, text string")
    found = page_text.extract_text(rows).sort("page_id").collect()
    assert [(r["page_id"], r["text"], r["n_chars"]) for r in found] == [(1, "\n".join(PARAGRAPHS), len("\n".join(PARAGRAPHS))), (2, "", 0), (2, "", 0)]
    assert page_text.extract_text(rows.limit(0)).count() == 0


def test_messages_equal_enumeration():
    """On a small tree, against the sum over all states of all blocks."""
    model, page = page_text.default_model(), page_text.read_page("<div><p>One. Two.</p><ul><li>a</li></ul></div><footer>b</footer>")
    odds = [sum(model.weights[i] for i in page_text._features(b)) for b in page.blocks]
    total = np.zeros(len(odds))
    mass = 0.0
    for states in np.ndindex(*[2] * len(odds)):
        weight = np.exp(sum(o for o, s in zip(odds, states) if s))
        weight *= np.prod([model.joint[states[b.parent]][states[i]] for i, b in enumerate(page.blocks) if i])
        total += weight * np.array(states)
        mass += weight
    assert np.allclose(model.marginals(page), total / mass)
