"""Main text of web pages by a graphical model on the DOM tree.

Every block element is either main text or not.  What an element looks like
(tag, class words, length and links of its own text) speaks for one state, and
a potential between parent and child says how states go together.  One pass of
messages up the tree and one down give each element's exact marginal
probability; text of elements above one half is kept.  The weights are fitted
to labelled pages by the likelihood of their labels, with the same messages.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.labelled_pages import PAGES
from tallyloom.sources.tables import read_table

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
                     r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?:\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))", re.I)
# Elements whose content is no text of the page.
_UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "iframe", "svg", "button"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track".split())
# An opening tag of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
              "pre section table ul".split())
# Tag of blocks for text that lies in no element but the page or its body.
_BARE = "#text"
_SCOPE = {"table", "ul", "ol", "dl", "td", "article", "section", "div", "body"}


class Page:
    """Block elements of a page in document order, and its text in order with the element each piece lies in."""

    def __init__(self, source: str):
        self.parent, self.tag, self.attributes = [-1], ["html"], [""]
        self.size, self.linked = [0], [0]
        self.pieces: list[tuple[int, str]] = []
        stack: list[tuple[str, int]] = [("html", 0)]  # open elements; inline ones share their block's number
        links, at, bare = 0, 0, 0

        def place(text: str = " ") -> int:
            """The block for text that comes next; bare text of the page has one of its own up to the next block."""
            nonlocal bare
            block = stack[-1][1]
            if self.tag[block] not in ("html", "body"):
                return block
            if not bare and text.strip():
                bare = self._add(block, _BARE, "")
            return bare or block

        while at <= len(source):
            start = source.find("<", at)
            found = _MARKUP.match(source, start) if start >= 0 else None
            while start >= 0 and not found:
                start = source.find("<", start + 1)
                found = _MARKUP.match(source, start) if start >= 0 else None
            text = source[at:start] if found else source[at:]
            if text:
                text = html.unescape(text) if "&" in text else text
                block = place(text)
                self.pieces.append((block, text))
                n = len(text.strip())
                self.size[block] += n
                self.linked[block] += n * (links > 0)
            if not found:
                break
            at = max(found.end(), at + 1)
            closing, name, rest = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
            if not name:
                continue
            name = name.lower()
            if closing:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
                if depth:
                    links -= sum(tag == "a" for tag, _ in stack[depth:])
                    del stack[depth:]
                if name not in _INLINE:
                    self.pieces.append((place(), " "))
                    bare = 0
                continue
            if name in _UNSEEN:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source) + 1
                continue
            if name in _EMPTY:
                if name in ("br", "hr"):
                    self.pieces.append((place(), " "))
                continue
            ends = {"p"} if name in _ENDS_P else _ENDS.get(name, ())
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in ends:
                    links -= sum(tag == "a" for tag, _ in stack[k:])
                    del stack[k:]
                    break
                if stack[k][0] in _SCOPE:
                    break
            block = stack[-1][1]
            if name not in _INLINE:
                block, bare = self._add(block, name, rest), 0
            links += name == "a"
            stack.append((name, block))

    def _add(self, parent: int, tag: str, attributes: str) -> int:
        self.parent.append(parent)
        self.tag.append(tag)
        self.attributes.append(attributes)
        self.size.append(0)
        self.linked.append(0)
        self.pieces.append((len(self.parent) - 1, " "))
        return len(self.parent) - 1

    def looks(self) -> list[tuple[str, str, int, bool]]:
        """Of every element its tag, attributes, the length class of its text, and whether that is mostly links."""
        return [(tag, attributes, (size > 0) + (size > 25) + (size > 100), 2 * linked > size)
                for tag, attributes, size, linked in zip(self.tag, self.attributes, self.size, self.linked)]


def _features(tag: str, attributes: str, length: int, linked: bool) -> list[str]:
    """The features of an element's look; of its class words the first five letters count."""
    words = {w[:5] for _, *values in _ATTRIBUTE.findall(attributes)
             for w in re.findall("[a-z]{2,}", "".join(values).lower())}
    return ["any", f"tag {tag}", f"length {length}", *["linked"] * linked, *[f"word {w}" for w in sorted(words)]]


def _marginals(parent: list[int], odds: list[float], pair: list[float]) -> tuple[list[float], list[float]]:
    """Exact odds of state 1 for each node of a tree whose parents come first, and without each node for its parent.

    ``odds`` are the nodes' own; ``pair`` the potentials for (parent, child)
    states 00, 01, 10, 11.
    """
    p00, p01, p10, p11 = pair
    up, sent = list(odds), [1.0] * len(odds)
    for k in range(len(odds) - 1, 0, -1):
        up[k] = min(max(up[k], 1e-30), 1e30)
        sent[k] = (p10 + p11 * up[k]) / (p00 + p01 * up[k])
        up[parent[k]] *= sent[k]
    full, without = up, [1.0] * len(odds)
    full[0] = min(max(full[0], 1e-30), 1e30)
    for k in range(1, len(odds)):
        without[k] = min(max(full[parent[k]] / sent[k], 1e-30), 1e30)
        full[k] = min(max(full[k] * (p01 + p11 * without[k]) / (p00 + p10 * without[k]), 1e-30), 1e30)
    return full, without


def _labelled(source: str) -> tuple[Page, list[int]]:
    page = Page(source.replace(">T<", ">" + "Words of a long paragraph. " * 8 + "<").replace(">S<", ">Short words<")
                .replace(">M<", ">One sentence of ten words, as many pages have.<"))
    labels = [0]
    for k in range(1, len(page.parent)):
        words = page.attributes[k].split()
        unlike = {"nav", "aside", "form", "footer"} & {page.tag[k]} or re.search(
            r"\b(ad|advert|share|comments?)\b", page.attributes[k])
        bare = page.tag[k] == _BARE and 2 * page.linked[k] <= page.size[k]
        labels.append(1 if "keep" in words or bare else 0 if "skip" in words or unlike else labels[page.parent[k]])
    labels[0] = max(label for parent, label in zip(page.parent, labels) if parent == 0)  # main text may lie right in the page
    return page, labels


class TreeModel:
    """Weights of element features and of parent-child states."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.pair = [0.0] * 4
        self.known: dict[tuple, float] = {}  # odds of looks met before

    def _own_odds(self, features: list[str]) -> float:
        return math.exp(min(max(sum([self.weights.get(f, 0.0) for f in features]), -30), 30))

    def fit(self, pages: list[str], rounds: int = 300, rate: float = 0.1, decay: float = 0.003) -> TreeModel:
        """Raise the likelihood of the labels: move weights by what is seen minus what the model expects.

        Steps are scaled by each weight's usual change (Adam).
        """
        steps: dict[str | int, tuple[float, float]] = defaultdict(lambda: (0.0, 0.0))

        def moved(name: str | int, weight: float, slope: float) -> float:
            slope -= decay * weight
            mean, square = steps[name]
            steps[name] = mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope * slope
            scale = math.sqrt(square / (1 - 0.99 ** turn)) + 1e-8
            return weight + rate * mean / (1 - 0.9 ** turn) / scale

        examples = [(page.parent, [_features(*look) for look in page.looks()], labels)
                    for page, labels in map(_labelled, pages)]
        for turn in range(1, rounds + 1):
            change: dict[str, float] = defaultdict(float)
            pair_change = [0.0] * 4
            p00, p01, p10, p11 = potentials = [math.exp(w) for w in self.pair]
            for parent, features, labels in examples:
                full, without = _marginals(parent, [self._own_odds(f) for f in features], potentials)
                for k, label in enumerate(labels):
                    miss = label - full[k] / (1 + full[k])
                    for f in features[k]:
                        change[f] += miss
                    if k:
                        below = full[k] * (p00 + p10 * without[k]) / (p01 + p11 * without[k])
                        joint = [p00, p01 * below, p10 * without[k], p11 * without[k] * below]
                        total = sum(joint)
                        for s in range(4):
                            pair_change[s] += (s == 2 * labels[parent[k]] + label) - joint[s] / total
            for f, c in change.items():
                self.weights[f] = moved(f, self.weights[f], c)
            self.pair = [moved(s, w, c) for s, (w, c) in enumerate(zip(self.pair, pair_change))]
        self.weights = dict(self.weights)
        return self

    def marginal_odds(self, page: Page) -> list[float]:
        """The odds that each element is main text."""
        odds = []
        for look in page.looks():
            if look not in self.known:
                if len(self.known) > 100_000:
                    self.known.clear()
                self.known[look] = self._own_odds(_features(*look))
            odds.append(self.known[look])
        return _marginals(page.parent, odds, [math.exp(w) for w in self.pair])[0]

    def extract(self, source: str | None) -> str:
        """The page's main text: white space as single spaces, blocks joined by one."""
        if not source:
            return ""
        page = Page(source)
        odds = self.marginal_odds(page)
        return " ".join("".join([text for block, text in page.pieces if odds[block] > 1]).split())


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    Learns from ``labelled`` pages, by default the library's examples.  Menus,
    headers, footers, sidebars, notices, adverts, forms, scripts and comments
    are left out.  A page that is NULL, empty or has no main text gives an
    empty text; repeated rows give a row each; other columns are ignored.
    """
    model = TreeModel().fit(labelled or PAGES)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([model.extract(h.as_py()) for h in batch.column(2)],
                                                            pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        extract, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``, with its length ``n_chars``."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
