"""The main text of web pages, found by agreement among the pages of a host.

One page alone can mislead: a short article has less text than the notices
around it.  Pages of a host share a template, so every page proposes the
container that holds most of its running text, named by a path of tags and
classes without numbers; the host's pages vote, and all of them are read by the
path that won.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.common import prepare, read_columns

# Share of a page's running text that a container must hold to be proposed.
MOST_TEXT = 0.75
# Parts that the pages of a host are dealt to.
PARTS = 64

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][a-zA-Z0-9:-]*)"""
                  r"""((?:[^<>"']|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))*)(?:>|(?=<)|\Z))""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CONTAINERS = frozenset("html head body article main section div nav aside header footer form table ul ol dl "
                        "figure details dialog fieldset menu".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr "
                    # Parts of a formula.
                    "math mfrac mi mn mo mover mrow ms mspace msqrt mstyle msub msubsup msup mtext munder semantics".split())
# Elements whose content is not text of the page.
_RAW = frozenset("script style noscript template textarea title iframe object svg select button "
                 "annotation annotation-xml".split())
_ASIDE_TAGS = frozenset("head nav aside footer form dialog menu".split())
# Classes, ids and roles are judged by their last word that says more than where something stands.
# These name an aside whatever comes before them ("post-comments", "article-sidebar") ...
_ASIDE_WORDS = frozenset(
    "ad ads adsbygoogle adsense advert adverts advertisement advertisements breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr menu nav navbar navigation newsletter pagination popup promo promos "
    "replies share sharing sidebar sidebars sponsored subscribe".split())
# ... and these only on their own or for a whole site ("site-header", but not "post-header").
_SITE_WORDS = frozenset(
    "alert alerts banner banners complementary contentinfo header login masthead modal notice notices recommended "
    "related respond social sponsor sponsors widget widgets".split())
_SITE = frozenset("site global main primary secondary top bottom left right".split())
_PLACES = frozenset(
    "area articles bar block box button buttons container form icons inner item items left link links list posts "
    "right section signup slot unit wrapper zone".split())
# "has-sidebar" and "category-social" describe what is around or inside.
_STATES = frozenset("has with without no not is hide show category tag type format".split())
_OWN_HEADER = frozenset(["header", "banner", "masthead"])


@lru_cache(1 << 14)
def _names_aside(name: str, inside_article: bool) -> bool:
    """Whether a class, id or role names something beside the article; an article's own header is part of it."""
    parts = [part for part in re.split(r"[_-]+", name.lower()) if part and not part.isdigit()]
    while len(parts) > 1 and parts[-1] in _PLACES:
        parts.pop()
    if not parts or _STATES.intersection(parts[:-1]):
        return False
    *before, last = parts
    if last in _ASIDE_WORDS:
        return True
    return (last in _SITE_WORDS and all(part in _SITE | _SITE_WORDS | _ASIDE_WORDS for part in before)
            and not (inside_article and last in _OWN_HEADER and not before))


@dataclass
class Page:
    """A page's text in pieces, each with the number of the container it stands in."""

    paths: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    asides: list[bool] = field(default_factory=lambda: [False])
    pieces: list[tuple[int, str, bool]] = field(default_factory=list)  # container, text, in a link
    titles: list[int] = field(default_factory=list)  # containers that are or hold the start of an article

    def held(self, asides: bool = False) -> list[int]:
        """Length of the running text in every container, with or without what stands in asides."""
        held = [0] * len(self.paths)
        for container, text, link in self.pieces:
            if not link and (asides or not self.asides[container]):
                held[container] += len(text.strip())
        for k in range(len(held) - 1, 0, -1):
            held[self.parents[k]] += held[k]
        return held


def _container(tag: str, attributes: str, inside_article: bool) -> tuple[str, bool]:
    """A container's step in the path, and whether it holds something beside the article."""
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    names = re.sub(r"\d+", "#", named.get("class", "")).split()
    aside = (tag in _ASIDE_TAGS or tag == "header" and not inside_article
             or tag not in ("html", "body", "article", "main")
             and any(_names_aside(name, inside_article) for value in named.values() for name in value.split()))
    return ".".join([tag, *names[:2]]), aside


def _keep_wrappers(page: Page, own: list[bool]) -> None:
    """Take back asides that are wrapped around the page: most text is in them, and the article's start."""
    if not any(own):
        return
    held = page.held(asides=True)
    starts = [False] * len(held)
    for k in page.titles:
        while not starts[k]:
            starts[k] = True
            k = page.parents[k]
    alone = not page.held()[0]
    for k in range(1, len(held)):
        if own[k] and held[k] >= MOST_TEXT * held[0] > 0 and (starts[k] or alone):
            own[k] = False
        page.asides[k] = own[k] or page.asides[page.parents[k]]


def read_page(html: str) -> Page:
    """Cut a page into text pieces; broken and unfinished markup is read as far as it goes."""
    page = Page()
    stack, link, at, own = [(0, "")], False, 0, [False]
    end = len(html)
    while at < end:
        tag = _TAG.search(html, at)
        text = html[at:tag.start() if tag else end]
        if text:
            page.pieces.append((stack[-1][0], text, link))
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _RAW:
            if not tag[1]:
                close = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(html, at)
                at = close.end() if close else end
            continue
        if name == "a":
            link = not tag[1]
        if name in _CONTAINERS:
            if tag[1]:
                if any(open_tag == name for _, open_tag in stack):
                    while stack.pop()[1] != name:
                        pass
            else:
                if name == "body":
                    del stack[2 if len(stack) > 1 and stack[1][1] == "html" else 1:]
                parent = stack[-1][0]
                step, aside = _container(name, tag[3], any(outer in ("article", "main") for _, outer in stack))
                page.paths.append(f"{page.paths[parent]}/{step}")
                page.parents.append(parent)
                page.asides.append(aside or page.asides[parent])
                own.append(aside)
                stack.append((len(page.paths) - 1, name))
                if name in ("article", "main"):
                    page.titles.append(stack[-1][0])
        if name == "h1" and not tag[1]:
            page.titles.append(stack[-1][0])
        if name not in _INLINE:
            page.pieces.append((stack[-1][0], " ", False))
    _keep_wrappers(page, own)
    return page


def _whole_article(page: Page, inner: int) -> int:
    """The container of the article whose longest part is ``inner``: heading and lead often stand outside it.

    That is the article or main element around it.  Without one, containers count as long as they add
    nothing but running text of their own.
    """
    above = [inner]
    while above[-1]:
        above.append(page.parents[above[-1]])
    steps = [page.paths[k].rsplit("/", 1)[-1].split(".")[0] for k in above]
    for tag in ("article", "main"):
        if tag in steps:
            return above[steps.index(tag)]
    own, linked, total = ([0] * len(page.paths) for _ in range(3))
    for k, text, link in page.pieces:
        if not page.asides[k]:
            (linked if link else own)[k] += len(text.strip())
            total[k] += len(text.strip())
    for k in range(len(total) - 1, 0, -1):
        total[page.parents[k]] += total[k]
    best = inner
    for k, outer, tag in zip(above, above[1:], steps[1:]):
        added = own[outer] + linked[outer]
        if tag in ("", "html", "body") or linked[outer] > own[outer] or total[outer] > total[k] + added:
            break
        if own[outer]:
            best = outer
    return best


def proposal(page: Page) -> tuple[str, int]:
    """Path of the container that holds the article with most of the running text, and how much it holds."""
    held = page.held()
    best = max((k for k, n in enumerate(held) if n >= MOST_TEXT * held[0]), default=0)
    best = _whole_article(page, best)
    return page.paths[best], held[best]


def text_under(page: Page, path: str | None) -> str:
    """Text of the containers at ``path``, or of the page's own proposal where most text is not there."""
    chosen, held = [False] * len(page.paths), page.held()
    for wanted in (path, proposal(page)[0]):
        inside = 0
        for k in range(len(chosen)):
            within = k > 0 and chosen[page.parents[k]]
            chosen[k] = page.paths[k] == wanted or within
            inside += held[k] * (chosen[k] and not within)
        if any(chosen) and 2 * inside >= held[0]:
            break
    text = "".join(t for k, t, _ in page.pieces if chosen[k] and not page.asides[k])
    return " ".join(unescape(text).split())


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [proposal(read_page(html.as_py() or "")) for html in batch["html"]]
        yield pa.RecordBatch.from_arrays(
            [batch["host"], pa.array([p for p, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
            names=["host", "path", "chars"])


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        packed = pa.array([pack((html.as_py() or "").encode()) for html in batch["html"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], batch["host"], packed],
                                         names=["page_id", "url", "host", "html"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            texts = [text_under(read_page(unpack(html.as_py()).decode()), path)
                     for html, path in zip(part["html"], part["path"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Menus, headers, footers,
    sidebars, notices, adverts, forms and comments are left out.  White space is
    one space, character references are decoded, and nothing else is dropped.
    Null and empty pages have an empty text.  Pages without a host vote together.
    """
    prepare(pages.sparkSession)
    host = F.lower(F.coalesce(F.regexp_extract("url", r"://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = (pages.select("host", "html").mapInArrow(_propose, "host string, path string, chars long")
             .where("chars > 0").groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("chars").alias("chars")))
    # Every page with text has one vote, however long it is.
    first = Window.partitionBy("host").orderBy(F.desc("pages"), F.desc("chars"), "path")
    winners = votes.withColumn("place", F.row_number().over(first)).where("place = 1").select("host", "path")
    # Pages meet their host's path in a join; they travel compressed, a large host's in several parts.
    packed = pages.mapInArrow(_compress, "page_id long, url string, host string, html binary").withColumn(
        "part", F.pmod(F.xxhash64("page_id"), F.lit(PARTS)))
    winners = winners.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return (packed.join(winners, ["host", "part"], "left")
            .select("page_id", "url", "html", "path")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def extract_texts_query(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return extract_texts(read_columns(spark, root, "pages", "page_id", "url", "html"))
