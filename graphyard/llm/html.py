"""The main text of web pages by minimum-cut labelling.

A page is cut into blocks of text. A classifier scores each block by its place in the page and its
text. The scores become capacities from a source, for content, and to a sink, for boilerplate.
Neighbouring blocks are tied by edges, the stronger the closer they are in the document tree.
The minimum cut is then the labelling with the least total cost of blocks against their score and
of neighbours torn apart.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphyard.llm.text import read

# Elements without text for readers.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas", "math", "audio", "video"}
# Elements that can stand in a head; all others end it, as its end tag may be left out.
IN_HEAD = {"head", "base", "basefont", "bgsound", "link", "meta", "title", "noscript", "noframes", "style", "script", "template"}
# Elements that never have an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that stand within a line; all others begin a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements whose start ends an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that such an ending doesn't reach out of.
SCOPES = {"html", "body", "table", "ul", "ol", "dl", "div", "article", "section", "main", "aside", "nav", "header", "footer", "form", "blockquote", "td", "th", "li", "select", "button"}
# Parts of a page beside the article, by element and role.
BESIDE = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "select", "textarea", "fieldset", "navigation", "banner", "contentinfo",
          "complementary", "search", "alert", "alertdialog", "toolbar", "menubar", "advertisement"}
# The same, by words in class and id.
BESIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "nav", "navbar",
                "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "aside", "widget", "footer", "masthead", "header", "topbar", "toolbar", "cookie",
                "cookies", "consent", "gdpr", "notification", "popup", "modal", "overlay", "newsletter", "subscribe", "signup",
                "login", "comment", "comments", "disqus", "respond", "replies", "recommended", "recommendations", "share", "sharing",
                "copyright", "disclaimer", "pagination", "pager", "skip"}
# Words that name such a part alone or with a word for its form, as in "social-links", but may also name a subject, as in "social-issues".
SUBJECTS = {"social", "legal", "notice", "alert", "related", "search", "subscription", "promotion"}
FORMS = {"area", "articles", "bar", "block", "box", "button", "buttons", "container", "field", "follow", "form", "icon", "icons", "info", "links", "list",
         "media", "message", "news", "posts", "section", "site", "stories", "text", "top", "wrap", "wrapper"}
# Parts that readers write. They may hold more text than the article, and articles of their own.
REPLIES = {"comment", "comments", "disqus", "respond", "replies"}
# Where articles stand.
ARTICLE = {"article", "main"}
ARTICLE_WORDS = {"article", "content", "entry", "post", "story", "main", "body", "text", "articlebody"}
LEAST_TEXT = 200  # characters that an article has where nothing marks it as one
_NAME = re.compile(r"[A-Za-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass
class Element:
    """An open or closed element that isn't within a line. ``parent`` comes before it in the list of all."""

    parent: int
    kind: int  # 1 leans to content, -1 to boilerplate
    replies: bool = False
    text: int = 0  # characters in it
    heading: bool = False  # whether it holds a main heading or the main element
    article: bool = False  # whether it holds an article element


@dataclass
class Block:
    """A run of text in one element, at some depth; ``shared`` elements also hold the block before it."""

    element: int
    depth: int
    shared: int
    text: list[str] = field(default_factory=list)
    linked: int = 0


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element(0, 0)]
        self.open: list[tuple[str, int, bool]] = []  # tag, its or the surrounding element, whether it leans to content
        self.opened: Counter[str] = Counter()
        self.hidden = self.good = self.depth = self.common = 0
        self.blocks: list[Block] = []
        self.fresh = True

    def push(self, tag: str, kind: int, replies: bool) -> None:
        at = self.open[-1][1] if self.open else 0
        if tag not in INLINE:
            self.elements.append(Element(at, kind, replies, heading=tag in ("h1", "main"), article=tag == "article"))
            at = len(self.elements) - 1
            self.depth += 1
        self.open.append((tag, at, kind > 0))
        self.opened[tag] += 1
        self.hidden += tag in HIDDEN
        self.good += kind > 0

    def cut(self, to: int) -> None:
        """End all elements from place ``to`` on."""
        while len(self.open) > to:
            tag, _, good = self.open.pop()
            self.opened[tag] -= 1
            self.hidden -= tag in HIDDEN
            self.good -= good
            self.depth -= tag not in INLINE
        self.common = min(self.common, self.depth)

    def end(self, tag: str) -> None:
        if self.opened[tag]:
            self.cut(next(at for at in range(len(self.open) - 1, -1, -1) if self.open[at][0] == tag))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.fresh |= tag not in INLINE
        if tag == "body" or tag not in IN_HEAD and self.open and self.open[-1][0] == "head":
            self.end("head")
        if tag in CLOSES:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in CLOSES[tag]:
                    self.cut(at)
                    break
                if self.open[at][0] in SCOPES:
                    break
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        named = {k: v or "" for k, v in attrs if k in ("class", "id", "role")}
        tokens = [set(_NAME.findall(t.lower())) for t in _CAMEL.sub("-", f"{named.get('class', '')} {named.get('id', '')}").split()] if named else []
        words = set().union(*tokens)
        beside = words & BESIDE_WORDS or any(t & SUBJECTS and t <= SUBJECTS | FORMS for t in tokens)
        if tag in BESIDE or named.get("role", "").lower() in BESIDE or beside and tag not in ("html", "body", *ARTICLE) or tag == "header" and not self.good:
            kind = -1
        else:
            kind = int(tag in ARTICLE or named.get("role") == "main" or bool(words & ARTICLE_WORDS))
        self.push(tag, kind, bool(words & REPLIES))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.fresh |= tag not in INLINE
        self.end(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end("head")
        if self.hidden:
            return
        if self.fresh and data.strip():
            self.blocks.append(Block(self.open[-1][1] if self.open else 0, self.depth, self.common))
            self.fresh, self.common = False, self.depth
        if self.blocks and not self.fresh:
            self.blocks[-1].text.append(data)
            self.blocks[-1].linked += len(data) * (self.opened["a"] > 0)


def surroundings(elements: list[Element], blocks: list[Block]) -> tuple[list[float], list[bool]]:
    """For each element, how far those around it lean to content (0 to 1), and whether one is boilerplate.

    An element that wraps the article is no boilerplate, whatever its name, such as a form around the whole page: it
    holds at least half of the page's text with a main heading or an article, or nearly all of it. Where nothing on the
    page is marked as content, the innermost element with most of the text outside boilerplate counts for it, less.
    """
    for block in blocks:
        elements[block.element].text += sum(map(len, block.text))
    for e in reversed(elements[1:]):
        above = elements[e.parent]
        above.text, above.heading, above.article = above.text + e.text, above.heading or e.heading, above.article or e.article
    whole = elements[0].text
    content, beside = [0.0], [False]
    for e in elements[1:]:
        wraps = 2 * e.text >= whole and (e.heading or e.article and not e.replies) or 5 * e.text >= 4 * whole and not e.replies
        content.append(1.0 if content[e.parent] or e.kind > 0 else 0.0)
        beside.append(beside[e.parent] or e.kind < 0 and not wraps)
    if not any(content[b.element] and not beside[b.element] for b in blocks):
        rest = [0] * len(elements)
        for b in blocks:
            rest[b.element] += 0 if beside[b.element] else sum(map(len, b.text))
        for at in range(len(elements) - 1, 0, -1):
            rest[elements[at].parent] += rest[at]
        inner = max((at for at in range(len(elements)) if 5 * rest[at] > 3 * rest[0] and rest[0] >= LEAST_TEXT), default=None)
        for at in range(len(elements)) if inner is not None else ():
            content[at] = 0.4 if at == inner or at and content[elements[at].parent] == 0.4 else content[at]
    return content, beside


def leaning(block: Block, text: str, content: float, beside: bool) -> float:
    """The log-odds that a block is content."""
    score = 5.0 * content - 12.0 * beside
    score += min(len(text), 400) / 200 - 1.0 - 3.0 * block.linked / max(len(text), 1)
    return score + (0.5 if text.endswith((".", "!", "?", ":", '"')) else 0.0)


def minimum_cut(scores: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side. Positive scores are capacities from the source,
    negative ones to the sink, and ties are capacities both ways.

    Flow is sent from one node after another to the nearest ones that can take it. What a node still reaches when
    nothing more takes its flow is on the source's side for good, and isn't searched again."""
    left = list(scores)
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in ties:
        if weight > 0:
            room[a][b] = room[a].get(b, 0.0) + weight
            room[b][a] = room[b].get(a, 0.0) + weight
    kept = [False] * len(scores)
    for start in range(len(scores)):
        while left[start] > 1e-9 and not kept[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for other, free in room[node].items():
                    if free > 1e-9 and other not in came and not kept[other]:
                        came[other] = node
                        if left[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                for node in came:
                    kept[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            flow = min(left[start], -left[end], *(room[a][b] for b, a in zip(path, path[1:])))
            left[start] -= flow
            left[end] += flow
            for b, a in zip(path, path[1:]):
                room[a][b] -= flow
                room[b][a] += flow
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, a line each, with white space in a block
    turned into single spaces. Empty for NULL, empty and text-less pages."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    blocks, elements = reader.blocks, reader.elements
    texts = [" ".join("".join(b.text).split()) for b in blocks]
    content, beside = surroundings(elements, blocks)
    scores = [leaning(b, t, content[b.element], beside[b.element]) for b, t in zip(blocks, texts)]
    ties = []
    for i, (a, b) in enumerate(zip(blocks, blocks[1:])):
        # The share of the elements around two neighbours that holds both, squared; their own elements don't count.
        both = min(b.shared, a.depth - 1, b.depth - 1)
        ties.append((i, i + 1, 1.5 * (max(both, 0) / max(a.depth, b.depth, 1)) ** 2))
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        parent = elements[block.element].parent
        if parent in last and last[parent] != i - 1:
            ties.append((last[parent], i, 0.75))
        last[parent] = i
    return "\n".join(t for t, keep in zip(texts, minimum_cut(scores, ties)) if keep and t)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the columns ``text`` (see :func:`main_text`) and ``n_chars`` added or replaced."""
    @F.pandas_udf("string")
    def article(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return pages.withColumn("text", article(F.col(html_col))).withColumn("n_chars", F.char_length("text").cast("long"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")
