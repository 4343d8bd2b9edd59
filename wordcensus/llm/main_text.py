"""Main text of web pages, by a decision tree over flat text blocks.

A page is read once into text blocks. A block is judged by its word count and link density,
those of the blocks before and after it, how much other text its container holds, and whether it stands in an
article or in a part such as a menu, a footer or the comments. The tree is trained on the labelled pages
below. The blocks it takes for text are joined in page order.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import product
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcensus.llm.columns import text_or_empty
from wordcensus.plans.tables import read_table

#: Their content is no text, whatever tags seem to be in it; without an end tag they last to the end of the page.
_RAW = "script|style|title|textarea|noscript|template|iframe"
#: Their content is no text either, but only up to an end tag: without one they hold nothing.
_CLOSED = "svg|math|select|button|object"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^>\"'/]++|\"[^\"]*\"|'[^']*'|/(?!>))*+/>"
    rf"|<(?P<raw>{_RAW})(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<closed>{_CLOSED})(?=[\s/>])[^>]*>(?:[^<]++|<(?!/?(?P=closed)[\s/>]))*+</(?P=closed)\s*>"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|</?[a-zA-Z][^>]*>|<[!?/][^>]*>",
    re.S | re.I,
)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HOLDERS = frozenset("div section nav header footer aside form article main menu dialog figure table ul ol dl head details".split())
#: Side parts that may hold articles of their own, such as teasers.
_APART = frozenset("nav footer aside menu dialog head".split())
#: Containers that belong to the block of text around them.
_PARTS = frozenset("ul ol dl table figure details header".split())
_MARKED = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ads?|advert\w*|banner\w*|promo\w*|sponsor\w*|comments?|repl(?:y|ies)|sidebar|"
    r"menu|nav|navigation|navbar|breadcrumbs?|cookies?|consent|notice|alert|newsletter|subscribe|related|share|social|footer|"
    r"header|masthead|popup|modal|complementary|contentinfo)(?![a-z])",
    re.I,
)
#: Names of parts with articles of their own, such as single comments; they begin the class or id.
_MARKED_APART = re.compile(
    r"(?:class|id|role)\s*=\s*[\"']?(?:[^\"'>]*\s)?(?:ads?|advert\w*|promo\w*|sponsor\w*|comments?|repl(?:y|ies)|related)(?![a-z])", re.I
)
#: Names that tell how a container is laid out, not what it is.
_LAYOUT = re.compile(r"(?<![\w-])(?:(?:[\w-]+-)?(?:has|with|without|no)-[\w-]+|content-sidebar[\w-]*|[\w-]+-layout)(?![\w-])", re.I)


#: Names of page parts that wrappers of the whole page bear too, as in "header-fixed" or "layout-sidebar-right".
_FRAME = re.compile(r"(?<![a-z])(?:header|masthead|sidebar|menu|nav|navigation|navbar)(?![a-z])", re.I)
_HEADER = re.compile(r"(?<![\w-])(?:[\w-]+-)?header(?![\w-])", re.I)


class Block(NamedTuple):
    """A text block: its words, those in links, whether it is in a side part or an article, and the other unlinked words of its container."""

    text: str
    words: int
    linked: int
    side: bool
    article: bool
    around: int


class _Holder(NamedTuple):
    """An open container. ``apart``: in a side part whose articles aren't the page's own; ``marks``: the marked containers it is in."""

    name: str
    apart: bool
    marks: tuple[int, ...]
    article: bool
    box: int


#: The mark of a container that is a side part however much of the page it holds.
_SURE = -1


def _open(name: str, attributes: str, outer: _Holder, number: int) -> _Holder:
    """The container that a start tag opens; ``number`` tells it from others."""
    apart = name in _APART or bool(_MARKED_APART.search(attributes))
    if name in ("article", "main"):
        return _Holder(name, name == "article" and (outer.apart or apart), (), True, number)
    marks = outer.marks
    names = _LAYOUT.sub("", _HEADER.sub("", attributes) if outer.article else attributes)
    if _MARKED.search(attributes) and _MARKED.search(names):
        marks += (_SURE if _MARKED.search(_FRAME.sub("", names)) else number,)
    elif name == "form" or name == "header" and not outer.article:
        marks += (number,)
    return _Holder(name, outer.apart or apart, marks, outer.article, outer.box if name in _PARTS else number)


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order.

    Character references are decoded and white space becomes single spaces. Tags that only
    style text, and line breaks, don't end a block. Broken or missing end tags are tolerated. In a page
    without an article, a form or a container named for a header, menu or sidebar is no side part if
    it holds over half of the text.
    """
    found: list[tuple[str, int, int, _Holder]] = []
    parts: list[str] = []
    holders = [_Holder("", False, (), False, 0)]
    linked = links = at = number = 0

    def close() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            found.append((" ".join(words), len(words), min(linked, len(words)), holders[-1]))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            if links:
                linked += len(text.split())

    for m in _MARKUP.finditer(page):
        take(page[at:m.start()])
        at = m.end()
        if not m["name"]:
            continue
        name, ends = m["name"].lower(), bool(m["end"])
        if name in _INLINE:
            if name == "a":
                links = 0 if ends else 1
            elif name == "br":
                parts.append(" ")
            continue
        close()
        links = 0
        if name not in _HOLDERS:
            continue
        if not ends:
            number += 1
            holders.append(_open(name, m["attributes"], holders[-1], number))
        elif any(h.name == name for h in holders):
            while holders.pop().name != name:
                pass
    take(page[at:])
    close()

    in_box, in_mark = Counter(), Counter()
    for _, n, in_links, holder in found:
        in_box[holder.box] += n - in_links
        if not holder.apart:
            in_mark.update(dict.fromkeys({*holder.marks, None}, n - in_links))
    wraps = set() if any(h.article and not h.apart for *_, h in found) else {m for m, n in in_mark.items() if m != _SURE and 2 * n > in_mark[None]}
    return [
        Block(text, n, in_links, h.apart or not wraps.issuperset(h.marks), h.article, in_box[h.box] - (n - in_links))
        for text, n, in_links, h in found
    ]


def block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """Side part, article, words and link density of each block, the one before and the one after it, and other words of its container."""
    sizes = [(0.0, 0.0), *((float(b.words), b.linked / b.words) for b in blocks), (0.0, 0.0)]
    return [(float(b.side), float(b.article), *sizes[i + 1], *sizes[i], *sizes[i + 2], float(b.around)) for i, b in enumerate(blocks)]


_LONG = "In the early morning the boats came back to the harbour, and the people of the town bought fish, bread and salt before the day grew hot."
_MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/a'>About us</a></li></ul>"

#: Invented pages for training: parts of a page with their label, 1 for main text and 0 for the rest.
LABELLED_PAGES: tuple[tuple[tuple[str, int], ...], ...] = (
    ((f"<nav>{_MENU}</nav>", 0), ("<article><h1>Boats at dawn</h1>", 1), (f"<p>{_LONG}</p>", 1), ("<p>It was calm.</p>", 1), (f"<p>{_LONG}</p></article>", 1), ("<footer>All rights reserved</footer>", 0)),
    (("<header><h2>The Daily Harbour</h2></header>", 0), ("<main><h1>Salt</h1>", 1), ("<p>Yes.</p>", 1), ("<p>See <a href='/x'>the whole story</a></p>", 1), (f"<aside>{_LONG}</aside>", 0), ("<p>No.</p></main>", 1)),
    ((f"<div>{_MENU}</div>", 0), (f"<div><p>{_LONG}</p>", 1), (f"<p>{_LONG} {_LONG}</p>", 1), (f"<p>{_LONG}</p></div>", 1), ("<div><a href='/next'>Next page</a></div>", 0), ("<div>Imprint</div>", 0)),
    (("<div class='ad'>Buy a new boat today and pay next year, only this week at your dealer in the town!</div>", 0), (f"<article><p>{_LONG}</p>", 1), (f"<div class='comments'><p>{_LONG}</p><p>I agree</p></div></article>", 0)),
    ((f"<div class='cookie-notice'>{_LONG}</div>", 0), ("<article><p>Short.</p>", 1), ("<p>Also <a href='/s'>short</a>.</p></article>", 1), (f"<form><p>{_LONG}</p><p>Your name</p></form>", 0), (f"<div id='sidebar'>{_LONG}</div>", 0)),
    (("<div><a href='/1'>One</a> <a href='/2'>Two</a> <a href='/3'>Three</a></div>", 0), ("<div>Login</div>", 0), (f"<div>{_LONG}</div>", 1), (f"<div>{_LONG}</div>", 1), ("<div>Contact</div>", 0), ("<div><a href='/p'>Privacy</a></div>", 0)),
    (("<div><a href='/b'>Ten boats to see this summer</a> <a href='/t'>Tides of the week</a></div>", 0), ("<div>Posted on Monday by the editor of the page</div>", 0), (f"<div><p>{_LONG}</p>", 1), ("<p>It was a calm and quiet day for everyone.</p>", 1), (f"<p>{_LONG}</p></div>", 1), ("<div><a href='/m'>More about the harbour and its boats from our archive</a></div>", 0), ("<div>All rights reserved by the harbour press since the first issue</div>", 0)),
    (("<div>Welcome back to the harbour pages, dear reader</div>", 0), ("<div><a href='/l'>Letters</a> and <a href='/o'>opinions of the people of the town</a></div>", 0), (f"<div>{_LONG} {_LONG}</div>", 1), ("<div>The bread was still warm when they sat down.</div>", 1), (f"<div>{_LONG}</div>", 1), ("<div><a href='/k'>Kitchen and garden tips for the cold season</a></div>", 0)),
    (("<div><a href='/w'>What to do in town when it rains</a></div>", 0), ("<article><h1>Rain</h1>", 1), ("<p>Wet.</p>", 1), ("<p><a href='/c'>A chart of the rain of the last ten years</a></p>", 1), ("<p>Dry.</p>", 1), ("<p>It rained until noon.</p></article>", 1), ("<div><a href='/v'>Vote for the best picture of the week</a></div>", 0)),
    (("<div><a href='/q'>Questions and answers about the ferry</a></div>", 0), ("<article><p>Late.</p>", 1), ("<p>The ferry was late again today.</p>", 1), ("<p><a href='/f'>All the ferry times for the week</a></p>", 1), ("<p>Sorry.</p>", 1), (f"<p>{_LONG}</p></article>", 1), ("<div><a href='/u'>Up to the top of the page</a></div>", 0)),
    ((f"<div><a href='/1'>{_LONG}</a></div>", 0), (f"<div>{_LONG}</div>", 1), (f"<div>{_LONG} {_LONG}</div>", 1), (f"<div><a href='/2'>{_LONG} {_LONG}</a></div>", 0), (f"<div><a href='/3'>{_LONG}</a></div>", 0)),
    ((f"<div>{_MENU}</div>", 0), ("<div><h1>Boats at dawn</h1>", 1), (f"<p>{_LONG}</p>", 1), ("<p>Yes.</p>", 1), ("<ul><li>Bread</li><li>Salt and fish</li></ul>", 1), (f"<p>{_LONG}</p></div>", 1), ("<div>Imprint</div>", 0), ("<div><p>Call us</p><p>Write to us</p></div>", 0)),
    (("<div><p>Welcome</p><p><a href='/l'>Log in</a></p></div>", 0), (f"<div><h2>Salt</h2><p>{_LONG}</p>", 1), ("<h3>Why?</h3><p>Nobody knows.</p>", 1), (f"<p>{_LONG} {_LONG}</p><p>So it ends.</p></div>", 1), (f"<div>{_MENU}</div>", 0), ("<div>All rights reserved</div>", 0)),
    (("<article><ul><li>First the bread</li>", 1), ("<li>Then the salt</li></ul>", 1), ("<p><a href='/r'>The recipe</a></p></article>", 1), (f"<footer><p>{_LONG}</p></footer>", 0)),
)


#: Blocks whose place decides, whatever stands beside them: main text in an article, none in a side part.
_CONTENTS = ("Yes.", "It rained until noon.", _LONG, f"{_LONG} {_LONG}", "<a href='/f'>All the ferry times for the week</a>", "<a href='/h'>Home</a>")
_BESIDE = ("<div>Imprint</div>", f"<div>{_LONG}</div>", f"<div>{_LONG} {_LONG}</div>", "<div><a href='/q'>Questions and answers about the ferry</a></div>", "")
_PLACES = (("<article><p>", "</p></article>", 1.0), ("<aside><p>", "</p></aside>", 0.0), ("<article><footer>", "</footer></article>", 0.0))


def _labelled_blocks() -> list[tuple[float, tuple[float, ...]]]:
    """Labels and features of the blocks of the labelled pages, and of each content in each place between all neighbours."""
    rows = []
    for before, after, content, (begin, end, label) in product(_BESIDE, _BESIDE, _CONTENTS, _PLACES):
        features = block_features(text_blocks(before + begin + content + end + after))
        rows.append((label, features[1 if before else 0]))
    for page in LABELLED_PAGES:
        blocks = text_blocks("".join(part for part, _ in page))
        labels = [float(label) for part, label in page for _ in text_blocks(part)]
        rows += zip(labels, block_features(blocks), strict=True)
    return rows


def train_tree(spark: SparkSession) -> tuple:
    """The tree as nested ``(feature, threshold, if at most, if above)``, with True for text at the leaves."""
    rows = [(label, Vectors.dense(features)) for label, features in _labelled_blocks()]
    model = DecisionTreeClassifier(maxDepth=6, maxBins=64, seed=1).fit(spark.createDataFrame(rows, ["label", "features"]).coalesce(1))

    def nested(node: object) -> object:
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        return node.split().featureIndex(), node.split().threshold(), nested(node.leftChild()), nested(node.rightChild())

    return nested(model._call_java("rootNode"))


def main_text(page: str, tree: tuple) -> str:
    """The page's text blocks in order, one a line; empty if there are none."""
    blocks = text_blocks(page)
    kept = []
    for block, features in zip(blocks, block_features(blocks)):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(id_col, url_col, text, n_chars)`` of every page; a null or empty page has the empty text."""
    tree = train_tree(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return pd.Series([main_text(p, tree) for p in column], dtype=object)

    return pages.select(id_col, url_col, extract(text_or_empty(html_col)).alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
