"""The main text of web pages from a tree-structured graphical model.

Each block element of a page is a variable: main text or not. What its tag,
its class names, its links and its length say is one factor; how often a
block is main text given that its parent is, is another between the two.
As the elements form a tree, one pass of messages from the leaves up and
one back down give every block's exact probability. Both factors are
learnt from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.labelled_pages import LABEL, labelled_pages
from adlens.sources.tables import read_table

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "select", "textarea", "button"}
#: What may stand in <head>, whose end tag may be missing; anything else ends it.
HEAD_CONTENT = {"title", "meta", "link", "base", "basefont", "bgsound", "script", "style", "template", "noscript", "noframes"}
BLOCKS = set(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure "
    "figcaption nav aside header footer form fieldset address details summary dialog hr".split()
)
VOID = {"hr"}
#: A new block of the first kind ends an open one of the second.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "dl", "table"}

#: On the stack of hidden elements: one without an end tag, which the next block ends.
_UNCLOSED = "unclosed"
#: Comments and scripts, whose content is no markup, or the tag of a hidden element.
_HIDDEN_TAGS = re.compile(
    r"<!--(?:.*?-->|.*)|<(?:script|style)\b[^>]*(?<!/)>(?:.*?</(?:script|style)\b|.*)"
    rf"|<(?P<end>/?)(?P<tag>{'|'.join(sorted(HIDDEN - {'head', 'script', 'style'}))})(?=[\s/>])[^>]*",
    re.IGNORECASE | re.DOTALL,
)

#: End of a sentence in the scripts that mark one.
_SENTENCE = re.compile(r"[.!?…](?=\s|$)|[。！？।۔]")

_WORDS = {
    "text": "article content post entry main body story text prose",
    "menu": "nav menu navigation breadcrumb breadcrumbs pagination tabs toolbar skip",
    "frame": "header footer masthead banner colophon copyright legal",
    "side": "sidebar aside related widget promo recommended trending share social tags",
    "advert": "ad ads advert advertisement sponsored sponsor",
    "notice": "cookie cookies consent notice alert newsletter subscribe popup modal signup login",
    "talk": "comment comments reply replies discussion respond disqus",
}
_HINTS = {word: kind for kind, words in _WORDS.items() for word in words.split()}
_TAGS = {
    "article": "article", "main": "article", "p": "p", "blockquote": "p", "pre": "p", "nav": "nav", "aside": "aside",
    "header": "header", "footer": "footer", "form": "form", "fieldset": "form", "li": "list", "ul": "list", "ol": "list",
} | {f"h{i}": "heading" for i in range(1, 7)}
FEATURES = [
    "always", *dict.fromkeys(_TAGS.values()), "other", *_WORDS, *(f"inside_{k}" for k in _WORDS),
    "inside_article", "inside_nav", "inside_aside", "inside_header", "inside_footer", "inside_form", "linked", "short", "long",
    "prose", "holds_prose", "among_prose", "among_links",
]
_PLACE = {name: i for i, name in enumerate(FEATURES)}


@dataclass
class Block:
    """An element, its parent's place in the list, and its features."""

    tag: str
    parent: int
    own: set[str]
    inherited: set[str]
    label: bool = False
    chars: int = 0
    linked: int = 0
    sentences: int = 0
    around: Block | None = None
    prose_children: int = 0


@dataclass
class Page:
    """The blocks of a page, parents first, and its pieces of text in order."""

    blocks: list[Block] = field(default_factory=list)
    pieces: list[tuple[int, str]] = field(default_factory=list)


def _unclosed(html: str) -> set[tuple[int, int]]:
    """Line and column of the hidden elements that have no end tag."""
    waiting: dict[str, list[int]] = {}
    for m in _HIDDEN_TAGS.finditer(html):
        if not m["tag"] or m[0].endswith("/"):
            continue
        same = waiting.setdefault(m["tag"].lower(), [])
        if not m["end"]:
            same.append(m.start())
        elif same:
            same.pop()
    places, line, column, at = set(), 1, 0, 0
    for start in sorted(start for same in waiting.values() for start in same):
        breaks = html.count("\n", at, start)
        column = start - html.rfind("\n", at, start) - 1 if breaks else column + start - at
        line, at = line + breaks, start
        places.add((line, column))
    return places


class _Reader(HTMLParser):
    """Builds the tree; inline elements belong to the block around them."""

    def __init__(self, unclosed: set[tuple[int, int]]):
        super().__init__(convert_charrefs=True)
        self.unclosed = unclosed
        self.page, self.open, self.text = Page(), [], []
        self.hidden, self.links = [], 0
        self._enter("html", {})

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.open[-1] if self.open else -1
        names = " ".join(attributes.get(k) or "" for k in ("class", "id", "role")).lower()
        own = {_TAGS.get(tag, "other")} | {_HINTS[w] for w in re.split(r"[^a-z]+", names) if w in _HINTS}
        above = self.page.blocks[parent] if self.open else None
        inherited = above.inherited | {f"inside_{k}" for k in above.own} if above else set()
        label = LABEL in attributes or bool(above and above.label and f"{LABEL}-not" not in attributes)
        self.open.append(len(self.page.blocks))
        self.page.blocks.append(Block(tag, parent, own, inherited, label, around=above))

    def flush(self) -> None:
        """End the current piece of text."""
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.page.pieces.append((self.open[-1], text))

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            around = self.hidden[-1]
            if tag == "body" or (around == "head" and tag not in HEAD_CONTENT) or (around == _UNCLOSED and tag in BLOCKS):
                self.hidden.clear()
            elif tag != around and (around not in ("head", _UNCLOSED) or tag not in HIDDEN):
                return
        if tag in HIDDEN:
            self.hidden.append(_UNCLOSED if self.getpos() in self.unclosed else tag)
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.text.append(" ")
        elif tag in BLOCKS and tag not in ("html", "body"):
            self.flush()
            closes = CLOSES.get(tag, {"p"})
            while len(self.open) > 1 and self.page.blocks[self.open[-1]].tag in closes:
                self.open.pop()
            if tag not in VOID:
                self._enter(tag, dict(attrs))

    def handle_startendtag(self, tag, attrs):
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.hidden and self.hidden[-1] == _UNCLOSED and (tag in BLOCKS or tag == "head"):
            self.hidden.clear()
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.flush()
            for depth in range(len(self.open) - 1, 0, -1):
                found = self.page.blocks[self.open[depth]].tag
                if found == tag:
                    del self.open[depth:]
                    break
                if found in LISTS and tag not in LISTS | {"div", "article", "section", "main"}:
                    break

    def handle_data(self, data):
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.text.append(data)
            block, size = self.page.blocks[self.open[-1]], len(data.strip())
            block.chars += size
            block.linked += size * self.links
            block.sentences += len(_SENTENCE.findall(data))


def read_page(html: str) -> Page:
    """Parse a page of any quality; unclosed and stray tags do no harm."""
    reader = _Reader(_unclosed(html))
    reader.feed(html)
    reader.close()
    reader.flush()
    blocks = reader.page.blocks
    for block in blocks:
        if block.around and _is_prose(block):
            block.around.prose_children += 1
    for block in reversed(blocks):
        if block.parent >= 0:
            blocks[block.parent].chars += block.chars
            blocks[block.parent].linked += block.linked
    return reader.page


def _is_prose(block: Block) -> bool:
    """Whether the block itself holds a sentence that is no link."""
    return block.sentences > 0 and block.linked * 2 <= block.chars


def _features(block: Block) -> list[int]:
    """Names say most where a page has them; on a plain page the text and its neighbours must do."""
    names = {"always"} | block.own | block.inherited
    around = block.around
    if block.linked * 2 > block.chars:
        names.add("linked")
    if around and around.linked * 2 > around.chars:
        names.add("among_links")
    if _is_prose(block):
        names.add("prose")
    if block.prose_children > 1:
        names.add("holds_prose")
    if around and around.prose_children > 1:
        names.add("among_prose")
    names.add("short" if block.chars < 40 else "long" if block.chars > 200 else "always")
    return [_PLACE[n] for n in names if n in _PLACE]


@dataclass(frozen=True)
class PageModel:
    """Feature weights (log-odds) and the parent-child factor [parent][child]."""

    weights: list[float]
    joint: list[list[float]]

    def marginals(self, page: Page) -> list[float]:
        """Each block's probability of being main text, by sum-product."""
        blocks, joint = page.blocks, self.joint
        odds = [sum(self.weights[i] for i in _features(b)) for b in blocks]
        belief = [[1 / (1 + math.exp(min(o, 30))), 1 / (1 + math.exp(-max(o, -30)))] for o in odds]
        upward = [[1.0, 1.0] for _ in blocks]
        for i in range(len(blocks) - 1, 0, -1):
            own, up = belief[i], upward[i]
            for state in (0, 1):
                up[state] = joint[state][0] * own[0] + joint[state][1] * own[1]
            above = belief[blocks[i].parent]
            above[0], above[1] = above[0] * up[0], above[1] * up[1]
            total = above[0] + above[1]
            above[0], above[1] = above[0] / total, above[1] / total
        for i in range(1, len(blocks)):
            above, up, own = belief[blocks[i].parent], upward[i], belief[i]
            rest = [above[0] / up[0], above[1] / up[1]]
            for state in (0, 1):
                own[state] *= rest[0] * joint[0][state] + rest[1] * joint[1][state]
            total = own[0] + own[1]
            own[0], own[1] = own[0] / total, own[1] / total
        return [b[1] for b in belief]

    def main_text(self, html: str) -> str:
        """Text of the blocks that are probably main text, one line each."""
        page = read_page(html)
        main = self.marginals(page)
        return "\n".join(text for block, text in page.pieces if main[block] >= 0.5)


def train(pages: list[str], rounds: int = 1200) -> PageModel:
    """Learn both factors from pages whose main text is marked.

    The parent-child factor holds how much more often two states meet than
    they would by chance; the weights are a logistic regression.
    """
    read = [read_page(html).blocks for html in pages]
    labels = np.array([b.label for blocks in read for b in blocks], float)
    x = np.zeros((len(labels), len(FEATURES)))
    for row, block in zip(x, (b for blocks in read for b in blocks)):
        row[_features(block)] = 1
    meets = np.ones((2, 2))
    for blocks in read:
        for block in blocks[1:]:
            meets[int(blocks[block.parent].label), int(block.label)] += 1
    joint = meets / meets.sum()
    joint = np.sqrt(joint / np.outer(joint.sum(axis=1), joint.sum(axis=0)))
    weights = np.zeros(len(FEATURES))
    for _ in range(rounds):
        miss = labels - 1 / (1 + np.exp(-x @ weights))
        weights += 3.0 * (x.T @ miss / len(labels) - 0.0001 * weights)
    return PageModel(weights.tolist(), joint.tolist())


@cache
def default_model() -> PageModel:
    """The model learnt from the package's own labelled pages."""
    return train(labelled_pages())


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Per page its main text and the number of its code points.

    A NULL or empty page, or one without main text, gives an empty text.
    Repeated rows are treated alike.
    """
    model = model or default_model()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [model.main_text(html) for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    columns = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return columns.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))
