"""Main text of web pages by boosted trees over the elements of a page.

Every element is described by its text, links, place and hints in its tag and
attributes. Boosted trees judge elements one by one; a page is then decoded as a
whole, so that an element inside a rejected part of the article can't be accepted
again. Labels come from pages that mark their article. Each training page counts
three times: as it is; without any hints, so that pages without such marks work
too; and as if it stood in a part that isn't the article, where nothing counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.calibration import sigmoid

TRAINING_PAGES = 400

#: Elements without content of their own.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never show text of the page.
HIDDEN = set("head script style noscript template title svg iframe object select option textarea button".split())
#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a new one of the same kind ends; every new block ends a paragraph.
SELF_CLOSING = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
#: Tags, and words in class and id, that hint at the article.
CONTENT_HINTS = set("article main content post entry story body text articlebody".split())
#: Tags, and words in class and id, that hint at what surrounds it.
OTHER_HINTS = set(
    "nav menu header footer aside sidebar ad ads advert advertisement banner promo sponsor sponsored cookie consent notice "
    "popup modal form newsletter subscribe signup login search share social related comment comments reply replies "
    "breadcrumb breadcrumbs pagination pager widget toolbar skip".split()
)
#: Words that say nothing of what an element holds, so that "comment-list" hints as "comment" does and "social-history" not at all.
PLAIN_WORDS = set(
    "area bar block bottom box button buttons container content group inner item items left link links list main outer page panel "
    "posts right section site slot top unit wrap wrapper".split()
)
_TOKEN = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """The elements of a page in order, each after its parent, and its pieces of text with element and block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hints = ["#page"], [-1], [0]
        self.pieces: list[tuple[int, int, str]] = []
        self.open = [0]
        self.hidden = 0
        self.block = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.block += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        for ended in SELF_CLOSING.get(tag, set()) | ({"p"} if tag in BLOCKS else set()):
            self._end(ended, within={"table", "ul", "ol", "dl", "article", "div", "section", "td"} - {ended})
        names = [{tag}]
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                names += [set(_TOKEN.findall(part)) for part in value.lower().split()]
        other = any(words & OTHER_HINTS and words <= OTHER_HINTS | PLAIN_WORDS for words in names)
        hint = -1 if other else 1 if any(words & CONTENT_HINTS for words in names) else 0
        self.open.append(len(self.tags))
        self.parents.append(self.open[-2])
        self.tags.append(tag)
        self.hints.append(hint if tag != "body" else 0)
        self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def _end(self, tag: str, within: set[str] = frozenset()) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            found = self.tags[self.open[k]]
            if found == tag:
                self.hidden -= sum(self.tags[i] in HIDDEN for i in self.open[k:])
                del self.open[k:]
                return
            if found in within:
                return

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.block += 1
        self._end(tag)

    def handle_data(self, data):
        if not self.hidden:
            self.pieces.append((self.open[-1], self.block, data))


def part_of_block(page: Page) -> np.ndarray:
    """Elements inside a line of text, such as links, that aren't judged by themselves but go with what they stand in."""
    return np.array([i > 0 and tag not in BLOCKS and hint == 0 for i, (tag, hint) in enumerate(zip(page.tags, page.hints))])


FEATURES = 13
_HINTS = [0, 1]  # the features that hold the nearest hint above and an element's own


def element_features(page: Page, linked: frozenset[int] = frozenset()) -> np.ndarray:
    """One row per element of a page, as if all text of the elements ``linked`` were links."""
    n = len(page.tags)
    holder = list(range(n))
    for i in np.flatnonzero(part_of_block(page)).tolist():
        holder[i] = holder[page.parents[i]]
    parents = page.parents
    text, links, marks, below = [0] * n, [0] * n, [0] * n, [1] * n
    near, depth, inside_link = list(page.hints), [0] * n, [t == "a" or i in linked for i, t in enumerate(page.tags)]
    children, order = [0] * n, [0] * n
    for i in range(1, n):
        up = parents[i]
        near[i] = near[i] or near[up]
        depth[i] = depth[up] + 1
        inside_link[i] = inside_link[i] or inside_link[up]
        order[i] = children[up]
        children[up] += 1
    for i, _, data in page.pieces:
        size = len(data.strip())
        text[holder[i]] += size
        links[holder[i]] += size * inside_link[i]
        marks[holder[i]] += data.count(",") + data.count(".")
    own = text.copy()
    for i in range(n - 1, 0, -1):
        up = parents[i]
        text[up] += text[i]
        links[up] += links[i]
        marks[up] += marks[i]
        below[up] += below[i]
    own, text, links, marks, below = (np.array(v, dtype=float) for v in (own, text, links, marks, below))
    up = np.maximum(np.array(parents), 0)
    children = np.array(children, dtype=float)
    return np.stack(
        (
            np.array(near, dtype=float),
            np.array(page.hints, dtype=float),
            np.log1p(own),
            np.log1p(text),
            links / np.maximum(text, 1),
            marks / np.maximum(text, 1),
            text / below,
            text / max(text[0], 1),
            links[up] / np.maximum(text[up], 1),
            np.log1p(text[up] / np.maximum(children[up], 1)),
            np.array(depth, dtype=float),
            np.array(order) / np.maximum(children[up], 1),
            children,
        ),
        axis=1,
    )


@dataclass
class Trees:
    """Boosted regression trees of equal depth: per tree and inner node a feature and an edge, per leaf a value."""

    features: np.ndarray
    edges: np.ndarray
    leaves: np.ndarray

    def odds(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, edge, leaf in zip(self.features, self.edges, self.leaves):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > edge[node])
            total += leaf[node - len(feature)] if len(node) else 0
        return total


def boost(x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Trees:
    """Fit trees to the gradient of the logistic loss, splitting at quantiles of the features."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)], axis=1)
    inner = 2**depth - 1
    trees = Trees(np.zeros((rounds, inner), np.int64), np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1)))
    odds = np.zeros(len(y))
    for tree in range(rounds):
        p = sigmoid(odds)
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), dtype=np.int64)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            best = (1e-6, 0, np.inf, 0)
            total, weight = slope[here].sum(), curve[here].sum() + 1
            for f, cut in enumerate(cuts):
                a = np.cumsum(np.bincount(binned[here, f], slope[here], len(cut) + 1))[:-1]
                b = np.cumsum(np.bincount(binned[here, f], curve[here], len(cut) + 1))[:-1] + 1
                gain = a**2 / b + (total - a) ** 2 / (weight - b + 2) - total**2 / weight
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (gain[at], f, cut[at], at)
            _, trees.features[tree, k], trees.edges[tree, k], at = best
            right = binned[here, best[1]] > at if np.isfinite(best[2]) else np.zeros(len(here), bool)
            node[here] = 2 * k + 1 + right
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        trees.leaves[tree] = value
        odds += value[leaf]
    return trees


def main_elements(page: Page, odds: np.ndarray) -> list[bool]:
    """The most likely consistent choice of elements.

    The article may begin anywhere. Once inside it, an element is either part of
    it or cut off with everything below. Elements with odds of 0 go with their parent.
    """
    n = len(page.tags)
    inside, outside = odds.tolist(), [0.0] * n
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        inside[up] += max(inside[i], 0.0)
        outside[up] += max(inside[i], outside[i])
    chosen, cut = [False] * n, [False] * n
    chosen[0] = inside[0] > outside[0]
    for i in range(1, n):
        up = page.parents[i]
        cut[i] = cut[up] or (chosen[up] and inside[i] < 0)
        chosen[i] = not cut[i] and (chosen[up] or inside[i] > outside[i])
    return chosen


def text_of(page: Page, chosen: list[bool]) -> str:
    """Text of the chosen elements: white space becomes one space, blocks are apart by an empty line."""
    blocks: dict[int, list[str]] = {}
    for element, block, data in page.pieces:
        if chosen[element]:
            blocks.setdefault(block, []).append(data)
    return "\n\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def _marked_article(page: Page) -> np.ndarray | None:
    """Which elements belong to the article that the page marks by tag; None if it marks none."""
    inside = [tag in ("article", "main") for tag in page.tags]
    if not any(inside):
        return None
    for i in range(1, len(inside)):
        inside[i] = (inside[i] or inside[page.parents[i]]) and page.hints[i] >= 0
    return np.array(inside, dtype=float)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for html in batch.column("html").to_pylist():
            page = Page(html or "")
            inside = _marked_article(page)
            if inside is None:
                continue
            # Again with every third paragraph of the article as a link: in an article that is no reason to drop it.
            paragraphs = [i for i, tag in enumerate(page.tags) if tag == "p" and inside[i]]
            for linked in (frozenset(), frozenset(paragraphs[::3])):
                judged = np.concatenate((inside[:, None], element_features(page, linked)), axis=1)[~part_of_block(page)]
                rows.append(judged.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["elements"])


def train(pages: DataFrame, sample: int = TRAINING_PAGES) -> Trees:
    """Fit the trees on up to ``sample`` pages that mark their article, chosen by a hash of their text."""
    marked = pages.select("html").where(F.lower("html").rlike("<(article|main)[ >]"))
    chosen = marked.select(F.xxhash64("html").alias("h")).distinct().orderBy("h").limit(sample)
    rows = (
        marked.join(F.broadcast(chosen), F.xxhash64("html") == F.col("h"))
        .dropDuplicates(["h"])
        .select("html")
        .mapInArrow(_examples, "elements array<double>")
        .collect()
    )
    if not rows:
        x, y = np.zeros((2, FEATURES)), np.array([0.0, 1.0])
        x[1, 2] = x[1, 3] = 5.0  # without examples any element with text of its own counts
        return boost(x, y)
    elements = np.concatenate([np.array(r).reshape(-1, FEATURES + 1) for r in sorted(r.elements for r in rows)])
    y, x = elements[:, 0], elements[:, 1:]
    plain = x.copy()
    plain[:, _HINTS] = 0
    elsewhere = plain.copy()
    elsewhere[:, 0] = -1
    return boost(np.concatenate((x, plain, elsewhere)), np.concatenate((y, y, 0 * y)))


def extract_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """The main text of every page, with its length.

    Returns one row per page: page_id, url, text and n_chars. Blocks of text are
    joined by two line feeds; inside a block white space is one space and
    character references are decoded. Null and empty pages, and pages without an
    article, have an empty text. Ids may be null or repeat. An empty table gives
    no rows. Other columns are ignored.
    """

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        texts = []
        for begin in range(0, len(htmls), 500):
            parsed = [Page(html or "") for html in htmls.iloc[begin : begin + 500]]
            features = [element_features(page) for page in parsed]
            odds = trees.odds(np.concatenate(features)) * (0.5 + np.concatenate(features)[:, 2])
            odds[np.concatenate([part_of_block(page) for page in parsed])] = 0
            ends = np.cumsum([len(f) for f in features])[:-1]
            texts += [text_of(page, main_elements(page, part)) for page, part in zip(parsed, np.split(odds, ends))]
        return pd.Series(texts, dtype=object)

    found = pages.select("page_id", "url", extract("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
