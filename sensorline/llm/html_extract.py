"""Main text of web pages: gradient-boosted trees over block elements, decoded as a hierarchy.

Every block element of a page gets a score from features of its tag and
attribute words, its subtree's text and links, its depth and its siblings. The
best consistent choice follows: what is dropped takes its whole subtree along,
so no kept element lies in a dropped one.

The trees are fitted here, on pages composed from common layouts whose main
text is known (TRAINING_PAGES of them); nothing is downloaded or stored.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sensorline.llm.common import small_batches
from sensorline.llm.html_layouts import composed_page
from sensorline.session import table_path

#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("script style title template noscript iframe textarea select svg object canvas".split())
RAW = frozenset("script style title noscript iframe textarea".split())  # of these, those that a slash before the > doesn't end
#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "html body address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split())
#: An open element on the left ends where one on the right starts.
ENDED_BY = {
    "p": BLOCKS - {"body", "html"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody"},
    "th": {"td", "th", "tr", "tbody"}, "tr": {"tr", "tbody", "tfoot"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"},
}
MARKUP_START = re.compile("<(?:/?[a-zA-Z]|[!?])")
TAG = r"<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)(%s)>"
MARKUP = re.compile(TAG % r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+""")
UNQUOTED = re.compile(TAG % "[^>]*")  # for tags with an odd quotation mark
MOST_ODD = 16  # such tags, after which quotation marks no longer count: each costs a search through the rest of the page
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
MARK = re.compile(r'\bdata-text="(main|other)"')  # in training pages
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

TRAINING_PAGES = 600
TREES, DEPTH, BINS, RATE = 40, 4, 32, 0.3


def markup(source: str) -> Iterator[tuple[str, str, str, str]]:
    """(text before, slash of an end tag, name in lower case, attributes) of each tag, and the last text with an empty name.

    Comments, declarations and hidden elements are passed over. Takes time in proportion to the page,
    also where tags, quotation marks or comments never end.
    """
    at = shown = odd = 0
    last = source.rfind(">")
    while start := MARKUP_START.search(source, at):
        at = start.start()
        if source.startswith("<!--", at):
            end = source.find("-->", at + 4)
            yield source[shown:at], "", "", ""
            at = shown = end + 3 if end >= 0 else len(source)
            continue
        found = MARKUP.match(source, at) if odd < MOST_ODD and at < last else None
        if not found and at < last:
            odd += 1
            found = UNQUOTED.match(source, at)
        if not found:
            at += 1
            continue
        text, tag = source[shown:at], (found[2] or "").lower()
        at = shown = found.end()
        if not found[1] and tag in HIDDEN:
            if tag in RAW or not found[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                at = shown = end.end() if end else len(source)
            tag = ""
        yield text, found[1] or "", tag, found[3] or ""
    yield source[shown:], "", "", ""


class Page:
    """The block elements of a page, in page order, and its blocks of text."""

    def __init__(self, source: str):
        self.tag, self.names, self.parent, self.depth, self.mark = ["html"], [()], [-1], [0], ["other"]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters inside links
        self.open, self.parts, self.linked, self.in_link = [0], [], 0, False
        for text, closing, tag, attributes in markup(source):
            self.text(text)
            if tag in BLOCKS:
                self.end_block()
                self.close(tag) if closing else self.start(tag, attributes)
            elif tag == "a":
                self.in_link = not closing
            elif tag == "br":
                self.parts.append(" ")
        self.end_block()

    def text(self, raw: str) -> None:
        if raw:
            raw = html.unescape(raw)
            self.parts.append(raw)
            if self.in_link:
                self.linked += len(raw)

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                if len(self.open) == 1:  # text right in the body is a paragraph of its own
                    self.add("p", "")
                    self.blocks.append((self.open.pop(), text, min(self.linked, len(text))))
                else:
                    self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body", "hr"):
            return
        while tag in ENDED_BY.get(self.tag[self.open[-1]], ()):
            self.open.pop()
        self.add(tag, attributes)

    def add(self, tag: str, attributes: str) -> None:
        words = [w.lower() for found in NAMES.findall(attributes) for value in found for w in WORDS.findall(value)] \
            if attributes else []
        self.parent.append(self.open[-1])
        self.open.append(len(self.tag))
        self.tag.append(tag)
        self.names.append(tuple(words))
        self.depth.append(len(self.open))
        mark = MARK.search(attributes) if attributes else None
        self.mark.append(mark[1] if mark else self.mark[self.parent[-1]])

    def close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[i]] == tag:
                del self.open[i:]
                return


def features(page: Page, odds: dict[str, float]) -> np.ndarray:
    """One row for each element; odds has how far each tag and attribute word speaks for main text."""
    n = len(page.tag)
    parent = page.parent
    own, link, blocks, heads, ends, first = [0] * n, [0] * n, [0] * n, [0] * n, [0] * n, [0] * n
    total = 1
    for element, text, linked in page.blocks:
        own[element] += len(text)
        link[element] += linked
        blocks[element] += 1
        ends[element] += text.count(". ") + text.count(",") + (text[-1] in ".!?")
        total += len(text)
    size, elements, paragraphs = own[:], [1] * n, [t == "p" for t in page.tag]
    heads = [t in ("h1", "h2", "h3") for t in page.tag]
    for i in range(n - 1, 0, -1):
        for sums in (size, link, blocks, heads, ends, elements, paragraphs):
            sums[parent[i]] += sums[i]
    children, same, place, chain = [0] * n, {}, [0] * n, [0.0] * n
    rows, before = [], [0] * n
    for i in range(1, n):
        p = parent[i]
        children[p] += 1
        place[i] = children[p]
        same[p, page.tag[i]] = same.get((p, page.tag[i]), 0) + 1
        before[i], first[p] = before[p] + first[p], first[p] + size[i]
    for i in range(n):
        p = parent[i]
        of_tag = odds.get("<" + page.tag[i], 0.0)
        of_names = [odds.get(w, 0.0) for w in page.names[i]] or [0.0]
        low, high = min(of_names), max(of_names)
        chain[i] = min(of_tag, low, chain[p] if p >= 0 else 0.0)
        rows.append((
            of_tag, low, high, sum(of_names), chain[i], chain[p] if p >= 0 else 0.0, page.depth[i], size[i], size[i] / total,
            own[i], link[i] / (size[i] + 1), size[i] / elements[i], size[i] / (blocks[i] + 1), ends[i] / (size[i] + 20),
            paragraphs[i], heads[i], elements[i], place[i], children[p] if p >= 0 else 1, same.get((p, page.tag[i]), 1),
            before[i] / total, size[i] / (size[p] + 1) if p >= 0 else 1.0))
    return np.array(rows, np.float32)


def fit_trees(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, threshold, leaf value) arrays of boosted complete trees for the logistic loss."""
    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)], axis=1)
    flat, score = binned + np.arange(width) * BINS, np.zeros(n)
    inner, leaves = (1 << DEPTH) - 1, 1 << DEPTH
    feature, threshold, value = np.zeros((TREES, inner), np.int64), np.zeros((TREES, inner), np.float32), np.zeros((TREES, leaves))
    for t in range(TREES):
        p = 1 / (1 + np.exp(-score))
        slope, weight, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(DEPTH):
            base, count = (1 << level) - 1, 1 << level
            cell = (flat + ((node - base) * width * BINS)[:, None]).ravel()
            g, h = (np.bincount(cell, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(axis=2)
                    for v in (slope, weight))
            gain = g**2 / (h + 1) + (g[..., -1:] - g)**2 / (h[..., -1:] - h + 1)
            best = gain[..., :-1].reshape(count, -1).argmax(axis=1)
            chosen, cut = best // (BINS - 1), best % (BINS - 1)
            feature[t, base:base + count], threshold[t, base:base + count] = chosen, cuts[cut, chosen]
            local = node - base
            node = 2 * node + 1 + (binned[np.arange(n), chosen[local]] > cut[local])
        leaf = node - inner
        value[t] = RATE * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + 1)
        score += value[t, leaf]
    return feature, threshold, value


def scores(trees: tuple[np.ndarray, np.ndarray, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Log-odds that each row is an element of the main text."""
    total, rows = np.zeros(len(x)), np.arange(len(x))
    for feature, threshold, value in zip(*trees):
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        total += value[node - len(feature)]
    return total


def kept_elements(parent: list[int], score: list[float]) -> list[bool]:
    """The choice with the largest total score in which each kept element's parent is kept, too.

    The root always stays; dropping an element drops its subtree, which scores nothing.
    """
    best = list(score)
    for i in range(len(parent) - 1, 0, -1):
        if best[i] > 0:
            best[parent[i]] += best[i]
    kept = [True]
    for i in range(1, len(parent)):
        kept.append(kept[parent[i]] and best[i] > 0)
    return kept


def train(seed: int = 7, pages: int = TRAINING_PAGES):
    """(odds, trees) from composed pages."""
    made = [Page(composed_page(random.Random(seed * 100_003 + i))) for i in range(pages)]
    counts: dict[str, list[int]] = {}
    labels = []
    for page in made:
        label = [mark == "main" for mark in page.mark]
        for i in range(len(label) - 1, 0, -1):
            label[page.parent[i]] |= label[i]
        for tag, names, main in zip(page.tag, page.names, label):
            for word in {"<" + tag, *names}:
                counts.setdefault(word, [0, 0])[main] += 1
        labels.extend(label)
    odds = {w: float(np.log((main + 0.5) / (other + 0.5))) for w, (other, main) in counts.items() if main + other >= 5}
    return odds, fit_trees(np.concatenate([features(page, odds) for page in made]), np.array(labels, float))


def main_text(pages: list[Page], model) -> list[str]:
    """The kept blocks of each page, one line each."""
    odds, trees = model
    rows = [features(page, odds) for page in pages]
    score, start, texts = scores(trees, np.concatenate(rows)).tolist(), 0, []
    for page in pages:
        kept = kept_elements(page.parent, score[start:start + len(page.tag)])
        start += len(page.tag)
        texts.append("\n".join(text for element, text, _ in page.blocks if kept[element]))
    return texts


def extracted(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of each row of pages (page_id bigint, url, html).

    A null or empty html gives an empty text. Repeated rows each get their row.
    """
    model = train()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html", 1 << 20):
            texts = main_text([Page(source) for source in batch["html"].to_pylist()], model)
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .mapInArrow(extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extracted(spark.read.parquet(table_path(base_dir, "pages")))
