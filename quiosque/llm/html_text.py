"""The main text of HTML pages: the region with the highest score.

A page is a row of words and tags.  Words score above zero and tags below, so a stretch of prose scores high
and menus, full of tags, score low.  The region with the maximal sum comes from one linear scan.

The weights come from pages that label their text with an ``article`` or ``main`` element.  A word scores by
how often words in the same kind of element stand inside the label.  A tag costs the log-odds of standing
outside, within fixed bounds, so neither the number of pages nor a single long one raises the costs.

A page's own label adds to the score: words inside count in full and tags there cost nothing, so a short
article holds its own against long comments below it.  Words outside then score below zero and are left out.
A label that holds no more than headings, as a teaser does, says nothing about the page.  Elements that are
never text (forms, scripts, adverts, notices, reader comments) are always left out.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiosque.llm.arrays import bound_batches

# the rest of a tag after its name; a quoted value may hold ">"
_REST = r"""(?:[^>"'=]+|=\s*(?:"[^"]*"|'[^']*')|[="'])*+(?:>|\Z)"""
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)(?=[\s/>])" + _REST +
                     r"|<![^>]*>", re.S | re.I)
_TAG = re.compile(rf"(</?[a-zA-Z]{_REST})")
_NAME = re.compile(r"</?([a-zA-Z][\w-]*)")
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.I)
# elements within a line of text; all others begin a new block
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img".split())
LABELS = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
VOID = frozenset("br img hr input meta link wbr source area base col embed param track".split())
CHROME = frozenset("nav header footer aside form button select menu dialog".split())
CHROME_HINT = re.compile(r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|menu|"
                         r"nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|share|sidebar|"
                         r"social|sponsor\w*|subscribe)(?:$|[\s_-])", re.I)
TEXT_HINT = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|main|post|prose|story|text)(?:$|[\s_-])", re.I)
# kinds are told apart only among these, so that their number doesn't grow with the pages
ELEMENTS = INLINE | VOID | CHROME | LABELS | frozenset(
    "address blockquote body caption center dd details dir div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 head "
    "hgroup html label legend li math object ol optgroup option p picture pre rp rt ruby search section summary table "
    "tbody td tfoot th thead tr ul video audio canvas".split())
# in a drawing: its end, another one, a part that may hold HTML, or an element that shows that the end was left out
_DRAWING = re.compile(rf"<(?:(/svg)|(svg)|(foreignobject|desc)|/?(?:{'|'.join(ELEMENTS - set('a audio canvas font video'.split()))}))"
                      r"(?=[\s/>])[^>]*>", re.I)

# for a start tag: the open elements that it ends, as their end tags may be left out, and what it doesn't reach beyond
_CELLS, _LISTS = ("td", "th", "caption", "table", "object"), ("ul", "ol", "menu", "dir")
ENDS = dict.fromkeys(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split(), (("p",), ("button", *_CELLS)))
ENDS |= {"body": (("head",), ()), "li": (("li",), (*_LISTS, *_CELLS)), "option": (("option",), ("select",)),
         "optgroup": (("optgroup", "option"), ("select",)), "tr": (("tr", "caption"), ("table",))}
ENDS |= dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", *_CELLS)))
ENDS |= dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table")))
ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "caption", "tr"), ("table",)))
# for an end tag: what it doesn't reach beyond, by default a cell or table
WITHIN = {"li": (*_LISTS, *_CELLS), "p": ("button", *_CELLS), "body": (), "html": ()} | dict.fromkeys(
    "table thead tbody tfoot tr td th caption".split(), ("table",))

MOST_COST = 5.0     # of a tag, in words


def kind_of(name: str, hints: list[str]) -> str:
    """The element's name, and whether its class, id or role is a word usual for text or for chrome."""
    if name not in ELEMENTS:
        return "other"
    if name in INLINE or not hints:
        return name
    return name + (".chrome" if any(map(CHROME_HINT.search, hints)) else
                   ".text" if any(map(TEXT_HINT.search, hints)) else "")


def visible(page: str) -> str:
    """The page without comments and elements that are never shown.  One closed in its own start tag ends
    there, unless an end tag follows before the next such element."""
    shown, at = [], 0
    while hidden := _HIDDEN.search(page, at):
        shown.append(page[at:hidden.start()])
        at, name, closed = hidden.end(), (hidden[1] or "").lower(), hidden[0].endswith("/>")
        if name == "svg":
            at = at if closed else end_of_drawing(page, at)
        elif name:
            end = re.compile(rf"<(/{'?' if closed else ''}){name}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(page, at)
            if end and end[1]:
                at = end.end()
            elif not closed:
                at = len(page)
    return "".join([*shown, page[at:]])


def end_of_drawing(page: str, at: int) -> int:
    depth = 1
    while depth and (tag := _DRAWING.search(page, at)):
        at, closed = tag.end(), tag[0].endswith("/>")
        if tag[1]:
            depth -= 1
        elif tag[2]:
            depth += not closed
        elif not tag[3]:
            return tag.start()
        elif not closed and (end := re.compile(rf"</{tag[3]}\s*>", re.I).search(page, at)):
            at = end.end()
    return len(page) if depth else at


class OpenElements:
    """The elements open at one place of a page, outermost first."""

    def __init__(self):
        self.stack = [("", "body", 0)]              # name, and kind and place of the block
        self.places = defaultdict(list)             # of each name in the stack
        self.chrome = []                            # places of the elements that are never text

    def last(self, names: Iterable[str]) -> int:
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=0)

    def labelled(self) -> bool:
        return self.last(LABELS) > 0

    def start(self, name: str, kind: str, chrome: bool) -> None:
        if name in ENDS:
            names, within = ENDS[name]
            while (at := self.last(names)) and at > self.last(within):
                self.cut(at)
        if name in LABELS:
            self.chrome.clear()                     # an element that was never closed ends here
        if name in VOID:
            return
        at = len(self.stack)
        if chrome:
            self.chrome.append(at)
        self.places[name].append(at)
        self.stack.append((name, *self.stack[-1][1:]) if name in INLINE else (name, kind, at))

    def end(self, name: str) -> None:
        at = self.last((name,))
        if at and (name in INLINE or name == "form") and self.stack[-1][2] > at:
            self.places[name].pop()                 # blocks that began in it stay open
            self.stack[at] = ("", *self.stack[at][1:])
            k = bisect_left(self.chrome, at)
            if self.chrome[k:k + 1] == [at]:
                del self.chrome[k]
        elif at and at >= self.last(WITHIN.get(name, _CELLS)):
            self.cut(at)

    def cut(self, at: int) -> None:
        """End the element at this place and all that it holds."""
        for name, *_ in self.stack[at:]:
            if name:
                self.places[name].pop()
        del self.stack[at:]
        while self.chrome and self.chrome[-1] >= at:
            self.chrome.pop()


def read_page(page: str) -> Iterator[tuple[str | None, str, str, bool, bool]]:
    """The page's parts: (None, tag, its kind, chrome, labelled) or (text, "", kind of its element, chrome,
    labelled).  The outermost label's own tags are not labelled."""
    elements = OpenElements()
    for part in _TAG.split(visible(page)):
        if part[:1] != "<" or not (name := _NAME.match(part)):
            if part and not part.isspace():
                yield part, "", elements.stack[-1][1], bool(elements.chrome), elements.labelled()
            continue
        name = name[1].lower()
        if part[1] == "/":
            elements.end(name)
            yield None, name, kind_of(name, []), bool(elements.chrome), elements.labelled()
            continue
        hint = _HINT.findall(part) if "=" in part else []
        kind, labelled = kind_of(name, hint), elements.labelled()
        if not part.endswith("/>"):
            elements.start(name, kind, name in CHROME or any(map(CHROME_HINT.search, hint)))
        yield None, name, kind, bool(elements.chrome), labelled


def count_parts(page: str) -> Counter:
    """For a labelled page: words and tags of each kind inside and outside."""
    counts = Counter()
    for text, _, kind, chrome, inside in read_page(page):
        if text is None:
            counts["tag", kind, inside] += 1
        else:
            counts["word", kind, inside and not chrome] += len(text.split())
    return counts


class PageWeights:
    def __init__(self, counts: dict[tuple[str, str, bool], int]):
        """Without any labelled page, a tag costs as much as two words."""
        self.words, self.tags = {}, {}
        for sort, kind, _ in counts:
            inside, outside = counts.get((sort, kind, True), 0), counts.get((sort, kind, False), 0)
            if sort == "tag":
                self.tags[kind] = -min(max(math.log((outside + 0.5) / (inside + 0.5)), 0.01), MOST_COST)
            elif inside + outside:
                self.words[kind] = inside / (inside + outside) - 0.05     # long texts outside don't pay for tags

    def score(self, text: str | None, name: str, kind: str, chrome: bool, inside: bool | None) -> float:
        """``inside`` says on which side of the page's label a part stands, or None without a label."""
        if text is None:
            return 0.0 if inside else self.tags.get(kind, -0.01 if name in INLINE else -2.0)
        if chrome:
            return 0.0
        return len(text.split()) * (self.words.get(kind, 1.0) if inside is None else 1.0 if inside else -1.0)


def main_text(page: str, weights: PageWeights) -> str:
    parts = list(read_page(page))
    labelled = any(inside and not chrome and text is not None and kind.split(".")[0] not in HEADINGS
                   for text, _, kind, chrome, inside in parts)
    best, total, start, region = 0.0, 0.0, 0, (0, 0)
    for k, (text, name, kind, chrome, inside) in enumerate(parts):
        if total <= 0:
            total, start = 0.0, k
        total += weights.score(text, name, kind, chrome, inside if labelled else None)
        if total > best:
            best, region = total, (start, k + 1)
    blocks, now = [], []
    for text, name, _, chrome, inside in [*parts[region[0]:region[1]], (None, "p", "p", False, False)]:
        if text is not None:
            if not chrome and (inside or not labelled):
                now.append(text)
        elif name == "br":
            now.append(" ")
        elif name not in INLINE:
            block = " ".join(html.unescape("".join(now)).split())
            if block:
                blocks.append(block)
            now = []
    return "\n".join(blocks)


def fit_weights(pages: DataFrame) -> PageWeights:
    """Weights from all labelled pages, whose words and tags are counted where they lie."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = Counter()
            for page in batch.column("html").to_pylist():
                total.update(count_parts(page))
            rows = [(*key, n) for key, n in total.items()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                list(zip(*rows)) or [()] * 4, (pa.string(), pa.string(), pa.bool_(), pa.int64()))],
                ["sort", "kind", "inside", "n"])

    labelled = pages.where("html rlike '(?i)<(article|main)[ >]'").select("html")
    rows = (labelled.mapInArrow(count, "sort string, kind string, inside boolean, n bigint")
            .groupBy("sort", "kind", "inside").agg(F.sum("n").alias("n")).collect())
    return PageWeights({(r.sort, r.kind, r.inside): r.n for r in rows})


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each of ``pages`` (page_id, url, html), with its length; rows without one have an
    empty text, also where html is null.  Repeated rows stay."""
    bound_batches(pages.sparkSession)
    pages = pages.select("page_id", "url", "html")
    weights = fit_weights(pages)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column("html")]
            yield pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"),
                                   "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array(list(map(len, texts)), pa.int64())})
    return pages.mapInArrow(task, "page_id bigint, url string, text string, n_chars bigint")


def html_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
