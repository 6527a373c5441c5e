"""Extract the main text of web pages with boosted trees over the nodes of their element tree."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose text never shows as text of the page.
HIDDEN = set("script style noscript template title svg canvas iframe object select".split())
LISTS = {"ul", "ol", "table", "dl"}
HIDDEN |= {"textarea", "button", "math", "audio", "video"}
#: Elements that stand within a line; all others start a block of their own.
INLINE = set(
    """a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp
    small span strike strong sub sup time tt u var wbr br""".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of a page's head that show nothing and have no end tag.
HEAD_VOID = {"base", "link", "meta"}
#: Start tags that end an open element of the same kind, as their end tags may be left out.
CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
KINDS = [
    {"article"},
    {"main"},
    {"p"},
    {"h1", "h2", "h3", "h4", "h5", "h6"},
    {"li", "ul", "ol", "dl", "dt", "dd"},
    {"blockquote", "pre", "figure", "figcaption"},
    {"table", "tbody", "thead", "tr", "td", "th"},
    {"nav", "menu"},
    {"header"},
    {"footer"},
    {"aside", "dialog"},
    {"form", "fieldset"},
    {"div", "section"},
]
#: Parts of class, id and role values that hint at what an element holds.
HINTS = {
    "text": "article content post entry story main body text prose read",
    "menu": "nav menu breadcrumb toolbar tabs pagination pager skip",
    "edge": "header footer masthead banner copyright legal colophon top bottom",
    "side": "sidebar side aside related recommend widget rail more trending popular tags",
    "notice": "cookie consent notice alert popup modal subscribe newsletter signup login gdpr",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner",
    "reader": "comment comments reply replies discussion disqus respond review reviews",
    "share": "share social follow author byline meta",
}
_HINT_WORDS = [set(words.split()) for words in HINTS.values()]
_NAME_PART = re.compile(r"[a-z]+")


class Node:
    """An element, with the pieces of text and the elements that it holds, in order."""

    __slots__ = ("tag", "names", "parent", "items", "text", "linked", "blocks", "index")

    def __init__(self, tag: str, names: str, parent: Node | None):
        self.tag, self.names, self.parent = tag, names, parent
        self.items: list[Node | list[str]] = []
        self.text = self.linked = self.blocks = self.index = 0

    def children(self) -> list[Node]:
        return [item for item in self.items if isinstance(item, Node)]


class PageParser(HTMLParser):
    """Build the tree of a page's blocks. Elements within a line only add text to their block.

    hidden: tag and position of the open elements that hide what they hold; unclosed: positions of
    those known to lack an end tag, which hide their text up to the next block only.
    """

    def __init__(self, unclosed: frozenset[tuple[int, int]] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("body", "", None)
        self.hidden: list[tuple[str, tuple[int, int]]] = []
        self.unclosed = unclosed
        self.skipping = self.in_head = False
        self.links = self.depth = 0
        self.open_at = {}

    def handle_starttag(self, tag, attrs):
        if self.hidden:
            if tag == self.hidden[-1][0]:
                self.hidden.append((tag, self.getpos()))
            return
        if tag not in INLINE and tag not in HIDDEN and tag not in ("option", "optgroup"):
            self.skipping = False
        if tag in HIDDEN:
            if self.getpos() in self.unclosed:
                self.skipping = True
            else:
                self.hidden.append((tag, self.getpos()))
        elif tag == "head":
            self.in_head = True
        elif self.in_head and tag in HEAD_VOID or self.skipping and tag in ("option", "optgroup"):
            pass
        elif tag == "br":
            self._add(" ")
        elif tag == "a":
            self.links += 1
        elif tag in ("html", "body"):
            self.in_head = False
        elif tag not in INLINE:
            self.in_head = False
            self._close_implied(tag)
            names = " ".join(value for key, value in attrs if key in ("class", "id", "role") and value)
            node = Node(tag, names.lower(), self.at)
            self.at.items.append(node)
            if tag not in VOID:
                self._enter(node)

    def handle_endtag(self, tag):
        if self.hidden:
            if tag == self.hidden[-1][0]:
                self.hidden.pop()
        elif tag == "a":
            self.links = max(0, self.links - 1)
        elif tag == "head":
            self.in_head = self.skipping = False
        elif tag not in INLINE and not (self.skipping and tag in ("option", "optgroup")):
            self.skipping = False
            self._close(tag, {tag})

    def handle_data(self, data):
        if not self.hidden and not self.skipping:
            self._add(data)

    def _close_implied(self, tag):
        if self.at.tag == "p":
            self._leave()
        if tag in CLOSES:
            self._close(tag, CLOSES[tag])

    def _close(self, tag, tags):
        """Close the nearest open element of these kinds, unless a list or table lies between.

        The depths of open elements are kept by tag, so that an end tag without a start takes no time.
        """
        depth = self._nearest(tags)
        if depth and (tag in LISTS or tag == "div" or self._nearest(LISTS - tags) < depth):
            while self.depth >= depth:
                self._leave()

    def _nearest(self, tags):
        """Depth of the innermost open element of these kinds; 0 if there is none."""
        return max((self.open_at[tag][-1] for tag in tags if self.open_at.get(tag)), default=0)

    def _enter(self, node):
        self.at, self.depth = node, self.depth + 1
        self.open_at.setdefault(node.tag, []).append(self.depth)

    def _leave(self):
        self.open_at[self.at.tag].pop()
        self.at, self.depth = self.at.parent, self.depth - 1

    def _add(self, data):
        items = self.at.items
        if not items or isinstance(items[-1], Node):
            items.append([])
        items[-1].append(data)
        self.at.linked += len(data) if self.links else 0


def parse(html: str) -> list[Node]:
    """All elements of a page, each before those it holds."""
    unclosed: frozenset[tuple[int, int]] = frozenset()
    while True:
        parser = PageParser(unclosed)
        parser.feed(html)
        parser.close()
        # An end tag that a page lacks must not hide the rest of it. Only an open script or style
        # does, as all that follows is its code.
        found = {at for tag, at in parser.hidden if tag not in parser.CDATA_CONTENT_ELEMENTS}
        if not found:
            break
        unclosed |= found
    nodes, open_nodes = [], [parser.root]
    while open_nodes:
        node = open_nodes.pop()
        node.index = len(nodes)
        nodes.append(node)
        open_nodes.extend(reversed(node.children()))
    for node in reversed(nodes):
        own = [" ".join("".join(item).split()) for item in node.items if not isinstance(item, Node)]
        node.text += sum(map(len, own))
        node.blocks += sum(map(bool, own))
        if node.parent is not None:
            node.parent.text += node.text
            node.parent.linked += node.linked
            node.parent.blocks += node.blocks
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row for each element: its kind, hints in its names and those around it, and densities."""
    whole = max(1, nodes[0].text)
    rows, inherited = [], [None] * len(nodes)
    depth = [0] * len(nodes)
    families = [Counter(child.tag for child in node.children()) for node in nodes]
    sizes = [family.total() for family in families]
    for node in nodes:
        parts = set(_NAME_PART.findall(node.names))
        own = [float(bool(parts & words)) for words in _HINT_WORDS]
        kinds = [float(node.tag in tags) for tags in KINDS]
        above = [0.0] * (len(own) + 6)
        siblings, alike, share = 1, 1, 1.0
        if node.parent is not None:
            up = node.parent.index
            depth[node.index] = depth[up] + 1
            above = inherited[up]
            siblings, alike = sizes[up], families[up][node.tag]
            share = node.text / max(1, node.parent.text)
        marks = own + [kinds[i] for i in (0, 1, 7, 9, 10, 11)]
        inherited[node.index] = [max(a, b) for a, b in zip(above, marks)]
        rows.append(
            own
            + kinds
            + above
            + [
                math.log1p(node.text),
                node.linked / max(1, node.text),
                node.text / max(1, node.blocks),
                node.text / whole,
                share,
                min(depth[node.index], 20),
                min(siblings, 10),
                alike / siblings,
            ]
        )
    return np.array(rows)


class BoostedTrees:
    """Trees fitted one after another to what is left of the log-odds of a class.

    Each tree sees half of the features, so that the model rests on more than the few best ones.
    """

    def __init__(self, trees: int = 100, depth: int = 4, rate: float = 0.2, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.fitted: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.start = 0.0

    def fit(self, rows: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> BoostedTrees:
        steps = np.linspace(0, 1, self.bins + 1)[1:-1]
        cuts = [np.unique(np.quantile(column, steps)) for column in rows.T]
        binned = np.stack([np.searchsorted(c, x, "right") for c, x in zip(cuts, rows.T)], 1)
        mean = labels.mean()
        self.start = math.log(mean / (1 - mean))
        score = np.full(len(rows), self.start)
        draw = np.random.default_rng(3)
        for _ in range(self.trees):
            seen = draw.permutation(len(cuts))[: -(-len(cuts) // 2)]
            chance = 1 / (1 + np.exp(-score))
            slope, bend = weights * (labels - chance), weights * chance * (1 - chance)
            feature = np.zeros(2**self.depth - 1, int)
            limit = np.full(2**self.depth - 1, np.inf)
            leaf = np.zeros(len(rows), int)
            for level in range(self.depth):
                size, first = 2**level, 2**level - 1
                best = np.full(size, 1e-6)
                for f in seen:
                    cut = cuts[f]
                    cell = leaf * self.bins + binned[:, f]
                    shape = (size, self.bins)
                    g = np.bincount(cell, slope, size * self.bins).reshape(shape).cumsum(1)
                    h = np.bincount(cell, bend, size * self.bins).reshape(shape).cumsum(1)
                    whole_g, whole_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1)
                    gain = (gain - whole_g**2 / (whole_h + 1))[:, : len(cut)]
                    if gain.shape[1]:
                        at = gain.argmax(1)
                        top = gain[np.arange(size), at]
                        better = top > best
                        best[better] = top[better]
                        feature[first : first + size][better] = f
                        limit[first : first + size][better] = cut[at[better]]
                node = first + leaf
                leaf = 2 * leaf + (rows[np.arange(len(rows)), feature[node]] >= limit[node])
            leaves = 2**self.depth
            value = np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + 1) * self.rate
            score += value[leaf]
            self.fitted.append((feature, limit, value))
        return self

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        score, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, value in self.fitted:
            leaf = np.zeros(len(rows), int)
            for level in range(self.depth):
                node = 2**level - 1 + leaf
                leaf = 2 * leaf + (rows[every, feature[node]] >= limit[node])
            score += value[leaf]
        return score


def choose_blocks(nodes: list[Node], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest choice of elements in which all that hold a chosen element are chosen.

    Costs are summed from the leaves up: an element is either left out with all it holds, or kept
    with the best choice for each element in it. The page itself is always kept.
    """
    kept = np.logaddexp(0, -log_odds)
    left_out = np.logaddexp(0, log_odds)
    for node in reversed(nodes[1:]):
        up = node.parent.index
        kept[up] += min(kept[node.index], left_out[node.index])
        left_out[up] += left_out[node.index]
    chosen = np.ones(len(nodes), bool)
    for node in nodes[1:]:
        i = node.index
        chosen[i] = chosen[node.parent.index] and kept[i] <= left_out[i]
    return chosen


def block_texts(nodes: list[Node], chosen: np.ndarray) -> str:
    """Texts of the chosen elements in page order, one paragraph for each block."""
    blocks, waiting = [], [nodes[0]]
    while waiting:
        item = waiting.pop()
        if isinstance(item, list):
            blocks.append(" ".join("".join(item).split()))
        elif chosen[item.index]:
            waiting.extend(reversed(item.items))
    return "\n\n".join(filter(None, blocks))


def example_page(draw: random.Random) -> tuple[str, set[str]]:
    """A made-up page to train on, and the marks of the elements that hold its article."""
    marks: set[str] = set()
    count = iter(range(10**6))

    def words(low, high):
        made = ["".join(draw.choices("aeioustnrlmd", k=draw.randint(2, 9)))
                for _ in range(draw.randint(low, high))]
        return " ".join(made).capitalize() + draw.choice([".", ".", ".", ""])

    def element(tag, inner, names="", main=False):
        mark = f"m{next(count)}"
        if main:
            marks.add(mark)
        end = "" if tag in ("p", "li") and draw.random() < 0.2 else f"</{tag}>"
        return f'<{tag} id="{mark}" class="{names}">{inner}{end}'

    def links(low, high, tag="li"):
        return "".join(
            element(tag, f'<a href="/">{words(1, 4)}</a>') for _ in range(draw.randint(low, high))
        )

    def side_text(low=1, high=3):
        return "".join(element("p", words(5, 50)) for _ in range(draw.randint(low, high)))

    def named(tags, names):
        tag = draw.choice(tags.split())
        plain = tag != "div" and draw.random() < 0.6
        return tag, "" if plain else draw.choice(names.split())

    def extra():
        make = draw.choice([0, 0, 0, 1, 2, 3, 4, 5])
        if make == 0:
            inner = draw.choice([words(3, 30), side_text(1, 1)])
            return element("div", inner, draw.choice("ad ads advert sponsored promo".split()))
        if make == 1:
            tag, name = named("aside div", "sidebar related widget recommend")
            return element(tag, element("h3", words(1, 4)) + element("ul", links(3, 8)), name)
        if make == 2:
            name = draw.choice("cookie-notice consent newsletter subscribe alert".split())
            return element("div", words(6, 40), name)
        if make == 3:
            return element("form", f"<label>{words(1, 4)}</label><input>" + words(1, 8), "")
        if make == 4:
            return element("div", links(2, 5, "span"), draw.choice("share social tags".split()))
        tag, name = named("aside div", "sidebar side promo")
        return element(tag, side_text(), name)

    def article():
        parts = [element(draw.choice(["h1", "h2"]), words(3, 12), main=True)]
        longest = draw.choice([3, 6, 12, 20, 60, 120])
        for _ in range(draw.choice([1, 1, 1, 1, 2, 4, 8, 12, 20, 100])):
            kind = draw.random()
            if kind < 0.75:
                text = words(1, longest)
                text = f"<b>{text}<br>" if draw.random() < 0.1 else text
                parts.append(element("p", text, main=True))
            elif kind < 0.82:
                items = [element("li", words(2, 25), main=True) for _ in range(draw.randint(2, 6))]
                parts.append(element("ul", "".join(items), main=True))
            elif kind < 0.88:
                parts.append(element("blockquote", words(5, 40), main=True))
            elif kind < 0.93:
                parts.append(element(draw.choice(["h2", "h3"]), words(2, 8), main=True))
            else:
                parts.append(extra())
        tag, name = named("article article main div section", "content post-body entry article-text story")
        return element(tag, "".join(parts), name, main=True)

    def reader_comments():
        one = [element("div", side_text(1, 2), draw.choice(["comment", "reply", ""]))
               for _ in range(draw.randint(1, 8))]
        return element(draw.choice(["section", "div"]), "".join(one), draw.choice(["comments", "discussion"]))

    tag, name = named("nav nav div", "menu navbar nav")
    page = [element(tag, element("ul", links(3, 12)), name)]
    if draw.random() < 0.5:
        tag, name = named("header div", "header masthead banner")
        page.insert(draw.randint(0, 1), element(tag, words(1, 10), name))
    page += [extra() for _ in range(draw.randint(0, 2))]
    page.append(article())
    if draw.random() < 0.4:
        page.append(reader_comments())
    page += [extra() for _ in range(draw.randint(0, 2))]
    tag, name = named("footer footer div", "footer site-footer copyright")
    page.append(element(tag, words(3, 40), name))
    body = "".join(page)
    if draw.random() < 0.4:
        body = element("div", body, draw.choice(["wrapper", "page", "container", ""]), main=True)
    return f"<html><body>{body}</body></html>", marks


@lru_cache(maxsize=1)
def trained_model(pages: int = 1000, seed: int = 11) -> BoostedTrees:
    """Trees trained on made-up pages of many layouts, the same ones for the same arguments."""
    draw = random.Random(seed)
    rows, labels, weights = [], [], []
    for _ in range(pages):
        html, marks = example_page(draw)
        nodes = parse(html)
        names = [node.names.split() for node in nodes]
        for node in nodes:  # the marks themselves are no features
            node.names = " ".join(node.names.split()[1:])
        rows.append(node_features(nodes)[1:])
        labels.append([name[0] in marks for name in names[1:]])
        weights.append(np.full(len(nodes) - 1, 30 / len(nodes)))  # pages count alike
    return BoostedTrees().fit(
        np.concatenate(rows), np.concatenate(labels).astype(float), np.concatenate(weights)
    )


def main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Main text of each page."""
    trees = [parse(html) for html in pages]
    if not trees:
        return []
    odds = model.log_odds(np.concatenate([node_features(nodes) for nodes in trees]))
    texts, begin = [], 0
    for nodes in trees:
        texts.append(block_texts(nodes, choose_blocks(nodes, odds[begin : begin + len(nodes)])))
        begin += len(nodes)
    return texts


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add to pages the `text` of their articles and its length `n_chars`, from their `html`.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments. White space in a block becomes one space, and an empty line parts the blocks.
    A null or empty page, or one without an article, has an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or trained_model())

    @F.pandas_udf("string")
    def text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            html = part.fillna("").tolist()
            groups = (html[i : i + 200] for i in range(0, len(html), 200))
            yield pd.Series([t for group in groups for t in main_texts(group, shared.value)], dtype=object)

    return pages.withColumn("text", text("html")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")
