"""The main text of web pages: the stretch of a page with the highest score.

Words outside boilerplate elements score positive; tags, and the words of boilerplate, score
negative, with weights learned from pages whose own markup names the article. One pass over
a page finds the stretch with the largest sum."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import table

#: Elements whose content is never text of the page.
RAW = "script style template noscript textarea select svg math iframe object canvas audio video head".split()
#: Elements of the page around an article.
FRAME = "nav header footer aside form button dialog menu".split()
#: Words that name such elements in class, id or role.
FRAME_WORDS = set("""ad ads advert adverts advertisement advertising adsbygoogle breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer nav navbar newsletter notice notification popup promo promoted
    replies share sharing sidebar signup social sponsor sponsored subscribe""".split())
#: Words that name them too, but also parts of texts: these count only where most words are links.
LINK_WORDS = set("banner form menu modal navigation related search toolbar widget widgets".split())
#: Words that say nothing of an element's content. A name made of these and the words above names
#: boilerplate; one with any other word, such as share-price, only makes it likelier.
PLAIN_WORDS = set("""area articles bar block bottom box button buttons column container content group holder icon icons inner item items
    left links list main middle outer panel post posts right section site slot top unit wrap wrapper""".split())
#: Elements within a line; all others begin a new block.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span
    strike strong sub sup time tt u var wbr""".split())
BLOCK = set("""address article aside blockquote body button caption center col colgroup dd details dialog dir div dl dt embed fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html input legend li link main menu meta nav ol optgroup option p
    pre search section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}

#: End tags that may be left out: what a start tag ends, and the elements beyond which it doesn't.
_TABLE = {"table"}
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, _TABLE), "th": ({"td", "th"}, _TABLE), "tr": ({"tr"}, _TABLE),
        **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, _TABLE)),
        "option": ({"option"}, {"datalist"}), "optgroup": ({"optgroup"}, {"datalist"})}
#: Blocks that end a paragraph, unless it lies outside one of the others.
ENDS_PARAGRAPH = BLOCK - set("body button caption col colgroup dd dt embed html input legend li link meta optgroup option tbody td tfoot th thead tr".split())
PARAGRAPH = ({"p"}, {"button", "caption", "td", "th", "table"})

#: Share of a page's words outside boilerplate under which its text is looked for within.
HARDLY_ANY = 0.1
#: Score of a word, and of one in an element whose name makes boilerplate likelier; of a tag before
#: any page was counted, and the least a tag can get.
WORD, DOUBTFUL, UNKNOWN, LOWEST = 1.0, 0.5, -1.0, -20.0

_COUNTED = (INLINE | BLOCK | VOID) - ARTICLE
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">]++)*+)>""", re.S)
_NAMES = re.compile(r"""(?:\s|["'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


class Piece:
    """A tag or a text of a page. A text has no tag name."""

    __slots__ = ("tag", "text", "n_words", "parent")

    def __init__(self, tag: str, text: str, parent: Element) -> None:
        self.tag, self.text, self.n_words, self.parent = tag, text, len(text.split()), parent

    @property
    def framed(self) -> bool:
        return self.parent.framed

    @property
    def article(self) -> bool:
        return self.parent.article


class Element:
    """``frame`` is the innermost element around it, or itself, that is named as boilerplate.
    ``marked``: an article within such an element begins here or further out. ``words`` and
    ``links`` count what a frame holds, if only its links can confirm it."""

    __slots__ = ("name", "parent", "listed", "framed", "article", "frame", "marked", "doubtful", "linked", "unsure", "words", "links")

    def __init__(self, name: str, attributes: str, parent: Element | None) -> None:
        self.name, self.parent = name, parent
        self.article = name in ARTICLE or parent is not None and parent.article
        names = [{w.lower() for w in _PARTS.findall(x)} for m in _NAMES.finditer(attributes) for x in (m[1] or m[2] or m[3] or "").split()]
        hints = [x for x in names if x & (FRAME_WORDS | LINK_WORDS)]
        whole = [x for x in hints if x <= FRAME_WORDS | LINK_WORDS | PLAIN_WORDS]
        named = set().union(*whole)
        # An article's own header holds its title.
        frame = name in FRAME and not (name == "header" and self.article)
        self.listed = name not in ARTICLE and name != "body" and (frame or bool(named))
        self.unsure = self.listed and not frame and not named & FRAME_WORDS
        self.doubtful = len(hints) > len(whole) or parent is not None and parent.doubtful
        self.linked = name in ("a", "button") or parent is not None and parent.linked
        self.words = self.links = 0
        self.framed = parent is not None and parent.framed or self.listed
        self.frame = self if self.listed else parent and parent.frame
        # Comments and teasers are often articles too, but named as what they are.
        self.marked = self.framed and not self.listed and (parent.marked or name in ARTICLE and not named)


def _frame_again(pieces: list[Piece], changed: Iterable[Element]) -> None:
    """Finds anew what lies in boilerplate, after some elements turned out to be none."""
    for x in changed:
        x.listed = False
    for piece in pieces:
        # An element's own tag comes before all that is in it.
        x = piece.parent
        x.framed = x.listed or x.parent is not None and x.parent.framed
        x.frame = x if x.listed else x.parent and x.parent.frame


def release_texts(pieces: list[Piece]) -> None:
    """Elements whose name may be one of a text count as boilerplate only if they hold more links
    than other words."""
    unsure = {}
    for piece in pieces:
        x = piece.parent
        while piece.n_words and x:
            if x.unsure:
                unsure[x] = None
                x.words += piece.n_words
                x.links += piece.n_words * piece.parent.linked
            x = x.parent
    texts = [x for x in unsure if 2 * x.links <= x.words]
    if texts:
        _frame_again(pieces, texts)


def release_wrappers(pieces: list[Piece]) -> None:
    """Elements that are named as boilerplate but wrap the page's text count as any other: those
    around an article that is longer than all text outside boilerplate, and those that hold
    most words of a page that has hardly any outside boilerplate."""
    own, marked = Counter(), Counter()
    for piece in pieces:
        if piece.n_words:
            own[piece.parent.frame] += piece.n_words
            if piece.parent.marked:
                marked[piece.parent.frame] += piece.n_words
    outside, total = own[None], own.total()
    wrappers = []
    if marked and max(marked.values()) > outside:
        wrappers.append(max(marked, key=marked.get))
    elif outside < HARDLY_ANY * total:
        # Each frame's words with those of the frames in it: inner ones begin later.
        frames = list(dict.fromkeys(x.parent.frame for x in pieces if x.parent.frame))
        held = Counter({x: own[x] for x in frames})
        for x in reversed(frames):
            if x.parent and x.parent.frame:
                held[x.parent.frame] += held[x]
        for x in frames:
            if outside >= HARDLY_ANY * total or 2 * held[x] > total and x.name in FRAME and x.name != "form":
                break
            if 2 * held[x] > total:
                wrappers.append(x)
                outside += own[x]
    around = []
    for x in wrappers:
        while x:
            around.append(x)
            x = x.parent
    if around:
        _frame_again(pieces, around)


def read_pieces(page: str) -> list[Piece]:
    """Tags and texts in page order, with the boilerplate around them known."""
    pieces = list(_pieces(page))
    release_texts(pieces)
    release_wrappers(pieces)
    return pieces


def _end_implied(open_: list[Element], name: str) -> None:
    """Ends the elements whose end tags a start tag makes needless."""
    for rule in (ENDS.get(name), PARAGRAPH if name in ENDS_PARAGRAPH else None):
        for at in range(len(open_) - 1, 0, -1) if rule else ():
            if open_[at].name in rule[0]:
                del open_[at:]
            elif open_[at].name not in rule[1]:
                continue
            break


def _pieces(page: str) -> Iterator[Piece]:
    """Tags and texts in page order. An element ends with its parent at the latest."""
    open_, at, n = [Element("", "", None)], 0, len(page)
    while at < n:
        found = _TOKEN.search(page, at)
        start = found.start() if found else n
        if start > at:
            yield Piece("", page[at:start], open_[-1])
        if not found:
            return
        at = found.end()
        if not found[2]:
            continue
        name = found[2].lower()
        if found[1]:
            if any(x.name == name for x in open_):
                yield Piece(name, "", open_[-1])
                while open_.pop().name != name:
                    pass
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else n if name != "head" else at
            continue
        _end_implied(open_, name)
        element = Element(name, found[3], open_[-1])
        yield Piece(name, "", element)
        if name == "br":
            yield Piece("", " ", open_[-1])
        if name not in VOID:
            open_.append(element)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each tag stands inside and outside the article of labelled pages."""
    counts: Counter = Counter()
    for batch in batches:
        for page in batch.column("html").to_pylist():
            if page and re.search("<(?:article|main)[ >]", page, re.I):
                counts.update((x.tag, x.article and not x.framed) for x in read_pieces(page) if x.tag in _COUNTED)
    yield pa.RecordBatch.from_pylist([{"tag": tag, "inside": inside, "n": n} for (tag, inside), n in counts.items()],
                                     pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))


def tag_weights(pages: DataFrame) -> dict[str, float]:
    """The weight of each of HTML's tags, from the pages that mark their article: how much rarer
    it is in articles, as a logarithm. Tags that are more frequent there weigh nothing."""
    counts = (pages.select("html").mapInArrow(_counts, "tag string, inside boolean, n long").groupBy("tag")
              .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")).collect())
    return {x["tag"]: max(LOWEST, min(0.0, 4 * math.log((x["inside"] + 1) / (x["n"] - x["inside"] + 1)))) for x in counts}


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best stretch, one a line; of equal stretches, the first."""
    pieces = read_pieces(page)
    best = total = 0.0
    start, region = 0, (0, 0)
    for at, piece in enumerate(pieces):
        if piece.tag:
            # Within a marked article, tags tell nothing.
            total += 0.0 if piece.article else weights.get(piece.tag, 0.0 if piece.tag in INLINE else UNKNOWN)
        elif not (piece.framed and piece.article):
            total += piece.n_words * (-WORD if piece.framed else DOUBTFUL if piece.parent.doubtful else WORD)
        if total < 0:
            total, start = 0.0, at + 1
        elif total > best:
            best, region = total, (start, at + 1)
    blocks = [[]]
    for piece in pieces[slice(*region)]:
        if piece.tag and piece.tag not in INLINE:
            blocks.append([])
        elif not piece.tag and not piece.framed:
            blocks[-1].append(piece.text)
    lines = (_SPACE.sub(" ", html.unescape("".join(x))).strip() for x in blocks)
    return "\n".join(x for x in lines if x)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages (page_id, url, html)``.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line ends. Null and empty pages, and pages without words outside
    boilerplate, have an empty text."""
    weights = tag_weights(pages)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x or "", weights).encode("utf-8", "replace").decode() for x in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return with_main_text(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
