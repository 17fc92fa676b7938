"""Main text of web pages by maximum-scoring subsequence.

A page is read as a row of words and tags. A word scores by the elements around it: what
kind they are, and which words their names have. Lists of links and tags score negative. One
linear scan finds the contiguous run of the greatest total score: the content region.

The weights come from labelled pages, those that mark their own main text with ``<article>``:
words within and outside it are counted for each kind of element and each word in names.
No name decides alone: an element that holds most of a page is searched whatever it is called.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import chain
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title|object|canvas)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements without content or end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Elements within a line: text before and after them belongs to one block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements that end when one of the given elements begins; a paragraph ends at any block.
ENDED = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}

#: Weights of elements and of words in class, id and role names, where the labelled pages have no example of them.
PRIORS = {
    **dict.fromkeys(["nav", "footer", "aside", "menu", "dialog", "button", "head", ".comment", ".comments", ".disqus", ".replies"], -4.0),
    **dict.fromkeys([
        "form", "header", ".ad", ".ads", ".advert", ".advertisement", ".adverts", ".banner", ".breadcrumb", ".breadcrumbs", ".consent",
        ".cookie", ".cookies", ".footer", ".header", ".login", ".menu", ".modal", ".nav", ".navbar", ".navigation", ".newsletter", ".notice",
        ".notices", ".pagination", ".popup", ".promo", ".related", ".reply", ".search", ".share", ".sharing", ".sidebar", ".signup",
        ".social", ".sponsor", ".sponsored", ".subscribe", ".widget"], -1.5),
    "article": 3.0, "main": 3.0,
    **dict.fromkeys([".article", ".content", ".entry", ".post", ".story"], 1.0),
}

#: What a word scores before its elements are considered, and the most that these can add.
BASE, MOST = 0.5, 0.5
#: Least and greatest weight learned from labelled pages, and the words that an element must have there.
RANGE, EXAMPLES = (-4.0, 1.0), 100

Weights = dict[str, float]


@dataclass
class _Page:
    """The elements of a page, each after the one that holds it, and its texts and tags in order."""

    parent: list[int] = field(default_factory=lambda: [0])
    features: list[list[str]] = field(default_factory=lambda: [[]])
    words: list[int] = field(default_factory=lambda: [0])  # not counting links
    pieces: list[tuple[str, int, int, float]] = field(default_factory=list)  # text, words, element, score of a word


def _features(name: str, attrs: str) -> list[str]:
    """The words of an element's class, id and role; its tag if it has none, or if the tag alone says what it is."""
    marks = {w for m in _NAMES.finditer(attrs) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower()) if w}
    return [f".{w}" for w in sorted(marks)] + [name] * (not marks or name in PRIORS)


def _read(page: str) -> _Page:
    """Read a page in one pass. End tags may be missing: a new block ends a paragraph, a new item the one before."""
    out = _Page()
    names, ids = [""], [0]  # of the open elements
    places: dict[str, list[int]] = defaultdict(list)  # where in them each kind is open
    blocks = [0]  # and where the blocks are

    def close(depth: int) -> None:
        while len(names) > depth:
            name, element = names.pop(), ids.pop()
            places[name].pop()
            if blocks[-1] == len(names):
                blocks.pop()
            out.words[out.parent[element]] += out.words[element]

    at = 0
    for tag in chain(_TOKEN.finditer(page), [None]):
        text = html.unescape(page[at : tag.start() if tag else len(page)])
        if text:
            words, block = len(text.split()), names[blocks[-1]]
            if not places["a"] or block in HEADINGS:
                score = 1.0
                out.words[ids[-1]] += words
            else:
                score = 0.1 if block == "p" else -0.5  # lists of links are menus
            out.pieces.append((text, words, ids[-1], score))
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if not name:
            continue
        if tag["end"]:
            # the end of an inline element does not end a block within it
            if places[name] and (name not in INLINE or places[name][-1] > blocks[-1]):
                close(places[name][-1])
        elif name not in INLINE:
            while names[blocks[-1]] in ENDED.get(name, {"p"}) and name not in VOID:
                close(blocks[-1])
        out.pieces.append(("" if name in INLINE else " ", 0, ids[-1], 0.0))
        if not tag["end"] and name not in VOID and not tag["attrs"].endswith("/"):
            places[name].append(len(names))
            if name not in INLINE:
                blocks.append(len(names))
            out.parent.append(ids[-1])
            out.features.append(_features(name, tag["attrs"]))
            out.words.append(0)
            names.append(name)
            ids.append(len(out.parent) - 1)
    close(1)
    return out


def _standing(page: _Page, weights: Weights) -> list[float]:
    """For each element, how surely its words are main text; below 0 if rather not.

    The weights of all elements around a word add up. The more of the page's words an element holds, the less its own weight says:
    whatever it is called, the main text must be in it.
    """
    total = max(1, page.words[0])
    out = [BASE]
    for parent, features, words in zip(page.parent[1:], page.features[1:], page.words[1:], strict=True):
        own = sum(weights.get(f, PRIORS.get(f, 0.0)) for f in features)
        out.append(min(BASE + MOST, out[parent] + own * (1 - (words / total) ** 2)))
    return out


def main_text(page: str | None, weights: Weights) -> str:
    """Main text of a page: its blocks in order, with single spaces. Null and empty pages have none.

    Words that are rather no main text are left out and score nothing, so an advert does not part the text around it.
    """
    found = _read(page or "")
    standing = _standing(found, weights)
    parts, best, total, start, region = [], 0.0, 0.0, 0, (0, 0)
    for text, words, element, score in found.pieces:
        wanted = standing[element] >= 0
        parts.append(text if wanted else " ")
        if total <= 0:
            total, start = 0.0, len(parts) - 1
        total += words * score * standing[element] if wanted and words else -0.001 * wanted
        if total > best:
            best, region = total, (start, len(parts))
    return " ".join("".join(parts[slice(*region)]).split())


def learn_weights(pages: DataFrame, column: str = "html", key: str = "page_id", sample: int = 20_000,
                  kinds: int = 2000) -> Weights:
    """Weights of tags and of words in names, from pages with one ``<article>``.

    For each, the logarithm of the words in such elements that are in the article against those that are not, links left
    aside. About ``sample`` labelled pages are used, chosen by a hash of ``key``, and the ``kinds`` kinds with the most words are kept.
    """
    page = F.col(f"`{column}`")
    labelled = pages.where(F.size(F.split(F.lower(page), "<article")) == 2).select(page.alias("page"), F.col(f"`{key}`").alias("k"))
    share = min(1.0, sample / max(1, labelled.count()))

    def count(batches):
        for batch in batches:
            found: dict[str, list[int]] = defaultdict(lambda: [0, 0])
            for page in batch.column(0).to_pylist():
                read = _read(page)
                inside, held = [False], [0] * len(read.parent)  # words of the article that an element holds
                for parent, features in zip(read.parent[1:], read.features[1:], strict=True):
                    inside.append(inside[parent] or "article" in features)
                for i in range(len(read.parent) - 1, 0, -1):
                    held[i] = read.words[i] if inside[i] else held[i]
                    if not inside[read.parent[i]]:
                        held[read.parent[i]] += held[i]
                for i, features in enumerate(read.features):
                    for kind in features:
                        found[kind][0] += held[i]
                        found[kind][1] += read.words[i] - held[i]
            yield pa.RecordBatch.from_pydict({
                "kind": pa.array(found, pa.string()), "inside": pa.array([v[0] for v in found.values()], pa.int64()),
                "outside": pa.array([v[1] for v in found.values()], pa.int64())})

    counted = (labelled.where(F.pmod(F.xxhash64("k"), F.lit(1_000_000)) < share * 1_000_000).select("page")
               .mapInArrow(count, "kind string, inside bigint, outside bigint")
               .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
               .where((F.col("inside") + F.col("outside") >= EXAMPLES) & (F.col("kind") != "article"))  # the label itself
               .orderBy(F.desc(F.col("inside") + F.col("outside")), "kind").limit(kinds))
    return {r["kind"]: min(RANGE[1], max(RANGE[0], log((r["inside"] + 1) / (r["outside"] + 1)))) for r in counted.collect()}


def extract(column: Column, weights: Weights) -> Column:
    """Main text of an HTML column; empty for null."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), weights) for p in pages], pa.string())

    return extracted(column)
