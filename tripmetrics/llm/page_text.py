"""Main text of web pages.

A page is cut into flat text blocks at its block-level tags.  A decision tree
judges each block by its own and its neighbours' word count and link density and
by the kind of container around it; the blocks it keeps, in order, are the text.
The tree is trained on the small labelled table below.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmetrics.llm.tables import table, with_fields
from tripmetrics.llm.words import blocks

#: Labelled blocks: words and link density (percent) of the block before, of the
#: block and of the block after; place (1 in an article, -1 in a menu, header,
#: footer, sidebar, notice, advert, form or comments, 0 neither); main text or not.
LABELLED_BLOCKS = """
0 0  9 0  40 0  1 1
9 0  40 0  65 0  1 1
40 0  1 0  30 2  1 1
30 0  12 0  3 0  1 1
80 5  120 3  0 0  1 1
0 0  3 0  0 0  1 1
15 0  2 50  15 0  1 1
20 0  6 100  18 0  1 1
1 100  1 100  1 100  -1 0
1 100  7 0  10 0  -1 0
60 0  6 20  0 0  -1 0
12 0  45 0  30 0  -1 0
30 0  90 0  20 0  -1 0
70 0  25 0  9 0  -1 0
0 0  14 0  1 0  -1 0
8 100  35 5  12 0  -1 0
1 100  2 100  1 100  0 0
0 0  1 100  1 100  0 0
3 90  12 80  4 100  0 0
2 100  20 60  2 100  0 0
1 100  3 0  1 100  0 0
0 0  4 0  2 100  0 0
2 100  5 0  0 0  0 0
45 0  5 20  0 0  0 0
3 0  6 0  4 0  0 0
0 0  7 0  55 0  0 1
5 100  8 0  70 0  0 1
6 0  38 0  44 0  0 1
44 0  52 4  61 0  0 1
61 0  33 10  3 100  0 1
50 0  14 0  47 0  0 1
47 0  18 6  36 0  0 1
3 100  64 0  2 100  0 1
28 0  25 0  27 0  0 1
"""
_BREAKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form frameset h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option "
    "p pre section summary table tbody td tfoot th thead title tr ul".split())
_CONTAINERS = frozenset(
    "article aside blockquote body details dialog div dl fieldset figure footer form head header main menu nav ol "
    "section table ul".split())
_OUTSIDE = frozenset("aside dialog footer form head menu nav".split())
_SPACES = frozenset(("br", "img", "input"))
#: Class names and ids that start with one of these words mark other matter.
_OTHER = re.compile(
    r"(?:^|\s)(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus\w*|footer|login|masthead|menu|"
    r"modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|"
    r"signup|social|sponsor\w*|subscribe|toolbar|widget)(?:[-_\s]|$)", re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Comments and raw elements first; a tag's quoted values may hold any sign.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|select|noscript|iframe|svg|object|button)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[/a-z!?][^<>]*+>""", re.I | re.S)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    place: int


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text, white space turned into single spaces."""
    found: list[Block] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    open_: list[tuple[str, int]] = []  # containers, and what each says of its content

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            place = next((p for _, p in reversed(open_) if p), 0)
            place = -1 if any(p == -2 for _, p in open_) else max(place, -1)
            found.append(Block(text, text.count(" ") + 1, linked, place))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.split())

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if tag == "a":
            in_link = not ends
        elif tag in _SPACES:
            parts.append(" ")
        elif tag in _BREAKS:
            close()
            in_link = False
            if tag in _CONTAINERS:
                if not ends:
                    open_.append((tag, _says(tag, m[4], open_)))
                elif any(t == tag for t, _ in open_):
                    while open_.pop()[0] != tag:
                        pass
    add(page[at:])
    close()
    return found


def _says(tag: str, attributes: str, around: list[tuple[str, int]]) -> int:
    """1: main text; -1: other matter, unless an article follows inside; -2: other
    matter whatever is inside; 0: nothing."""
    names = " ".join(a.strip("\"'") for a in _ATTRIBUTE.findall(attributes)) if attributes else ""
    if names and (other := _OTHER.search(names)):
        return -2 if re.match("comment|disqus|repl|respond|ad", other[1], re.I) else -1
    if tag in ("article", "main"):
        return 1
    if tag in _OUTSIDE or tag == "header" and not any(p == 1 for _, p in around):
        return -1
    return 0


def _features(found: list[Block]) -> np.ndarray:
    """A row per block: words and link density before, here and after; place."""
    own = np.array([(b.words, 100 * min(b.linked / b.words, 1)) for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.hstack([np.vstack([edge, own[:-1]]), own, np.vstack([own[1:], edge]),
                      np.array([[b.place] for b in found], float).reshape(-1, 1)])


@dataclass
class Node:
    """A question ``feature <= limit``, or at a leaf the answer."""

    answer: bool
    feature: int = -1
    limit: float = 0.0
    yes: Node | None = None
    no: Node | None = None

    def judge(self, rows: np.ndarray) -> np.ndarray:
        if self.yes is None:
            return np.full(len(rows), self.answer)
        low = rows[:, self.feature] <= self.limit
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.yes.judge(rows[low]), self.no.judge(rows[~low])
        return out


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 5) -> Node:
    """A classification tree by the least Gini impurity."""
    node = Node(bool(labels.mean() >= 0.5))
    if depth == 0 or labels.all() or not labels.any():
        return node

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean()) if len(part) else 0.0

    cuts = [(impurity(labels[rows[:, f] <= c]) + impurity(labels[rows[:, f] > c]), -f, c)
            for f in range(rows.shape[1]) for v in [np.unique(rows[:, f])] for c in (v[:-1] + v[1:]) / 2]
    if not cuts:
        return node
    _, f, node.limit = min(cuts)
    node.feature = -f
    low = rows[:, node.feature] <= node.limit
    node.yes, node.no = grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)
    return node


def trained_tree() -> Node:
    data = np.array([line.split() for line in LABELLED_BLOCKS.split("\n") if line], float)
    return grow(data[:, :-1], data[:, -1].astype(bool))


def main_text(page: str, tree: Node) -> str:
    """The kept blocks of a page, joined by single spaces."""
    found = page_blocks(page)
    return " ".join(b.text for b, kept in zip(found, tree.judge(_features(found))) if kept) if found else ""


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of ``html``.

    A null or empty page has empty text.  A column ``text`` in ``pages`` is
    replaced; every input row gives one row.
    """
    pages = pages.drop("text")
    tree = trained_tree()
    others = [c for c in pages.columns if c != "html"]

    def run(batches):
        for block in blocks(batches, "html"):
            texts = [main_text(page or "", tree) for page in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in others), pa.array(texts, pa.string())],
                                             [*others, "text"])

    return pages.mapInArrow(run, with_fields(pages.drop("html"), text="string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    return extract_pages(table(spark, folder, "pages").select("page_id", "url", "html")).selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars")
