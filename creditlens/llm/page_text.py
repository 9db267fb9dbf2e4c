"""The main text of web pages, found by a vote of each host's pages.

Pages of one host share their layout. Every page rates its containers by how much of the
page's prose they hold and how little else, and names the path of the best one: tags and
classes from the top, with digits left out. Spark counts these votes per host. Each page
is then read again, and its text taken from the containers whose path has most votes
among those that the page has. A page that long comments or a short article would mislead
thus follows its neighbours."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm import text_arrays as ta

#: Paths kept per host; pages without one of these use their own best container.
PATHS = 100

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title|math|xmp|noframes)\b"
    r"""(?:[^>"']++|"[^"]*"|'[^']*')*+(?:/>|>.*?(?:</(?P=raw)\s*+[^>]*>|\Z))"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>|<(?P<bad>/?[a-z][^>]*)>""",
    re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
    strike strong sub sup time tt u var ruby rt rp picture audio video object map meter progress output""".split())
#: Elements that an opening tag ends if they are still open, and where the search for them stops.
_CLOSES = {t: ("p",) for t in """address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr main menu nav ol p pre section table ul""".split()} | {
    "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
    "th": ("td", "th"), "option": ("option",), "tbody": ("thead", "tbody", "tr"), "tfoot": ("tbody", "tr"), "body": ("head",)}
_STOPS = {"p": frozenset("table td th caption button".split()), "li": frozenset(("ul", "ol", "menu")), "dt": frozenset(("dl",)),
          "dd": frozenset(("dl",))}
_TABLE = frozenset(("table",))

_DROPPED = frozenset("head nav footer aside form button select input dialog menu datalist canvas".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words in the class or id of containers that are no part of an article.
_BOILERPLATE = frozenset("""ad ads adv advert adverts advertisement advertising adsense adslot adbox banner sponsor sponsored
    sponsors promo promotion promoted cookie cookies consent gdpr notice notification alert popup modal overlay newsletter
    subscribe subscription signup login paywall menu menubar nav navbar navigation navigator breadcrumb breadcrumbs topbar
    toolbar sidebar sidenav rail widget widgets footer foot bottombar copyright colophon masthead share sharing social
    related recommended recommendations teaser teasers comment comments commentlist reply replies respond disqus discussion
    feedback pagination pager skip search searchbox form outbrain taboola""".split())
_HEADER = frozenset(("header", "head"))
_ARTICLE = frozenset("article entry post story content page main title".split())
_TELLING = re.compile(r"class|id|role|hidden|style", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE = re.compile(r"(?:has|no|with|without|is|js)[-_]", re.I)


@dataclass
class Element:
    """An open or closed element. ``start`` and ``end`` number the blocks it holds."""

    tag: str
    path: str
    dropped: bool
    in_article: bool
    start: int = 0
    end: int = 0
    links: int = 0


@dataclass
class Page:
    """Text blocks in page order, and the containers that hold them."""

    blocks: list[str] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)
    dropped: list[bool] = field(default_factory=list)
    headline: list[bool] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)


@lru_cache(10_000)
def _kind(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """An element's step in paths, and whether it is boilerplate."""
    attrs = {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(attributes)}
    classes = ".".join(sorted({re.sub(r"\d+", "", c) for c in attrs.get("class", "").split()} - {""}))
    return f"/{tag}{'.' if classes else ''}{classes}", _boilerplate(tag, attrs, in_article)


def _boilerplate(tag: str, attrs: dict[str, str], in_article: bool) -> bool:
    if tag in _DROPPED or attrs.get("role", "").lower() in _ROLES or "hidden" in attrs \
            or attrs.get("aria-hidden", "").lower() == "true" or "display:none" in attrs.get("style", "").replace(" ", "").lower():
        return True
    if tag == "header":
        return not in_article
    if tag in ("html", "body", "main", "h1"):
        return False
    for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
        if not _STATE.match(name):
            words = {w.lower() for w in _WORDS.findall(name)}
            if words & _BOILERPLATE or (words & _HEADER and not in_article and not words & _ARTICLE):
                return True
    return False


def parse(html: str) -> Page:
    """Split a page into text blocks. Unclosed and misplaced tags are taken as browsers do."""
    stack = [Element("", "", False, False)]
    page = Page(containers=stack[:])
    text: list[str] = []
    still_open: dict[str, int] = defaultdict(int)
    linked = 0

    def flush() -> None:
        nonlocal linked
        if not text:
            return
        block = " ".join(unescape("".join(text)).split())
        text.clear()
        if block:
            page.blocks.append(block)
            page.linked.append(min(linked, len(block)))
            page.dropped.append(stack[-1].dropped)
            page.headline.append(any(e.tag == "h1" for e in stack[-3:]))
        linked = 0

    def close(at: int) -> None:
        """Close all elements from a place in the stack on."""
        if any(e.tag not in _INLINE for e in stack[at:]):
            flush()
        for e in stack[at:]:
            e.end = len(page.blocks)
            still_open[e.tag] -= 1
        del stack[at:]

    def find(tags: tuple, stops: frozenset) -> int:
        """Place of the innermost open element with one of the tags; 0 if there is none."""
        for at in range(len(stack) - 1, 0, -1) if any(still_open[t] > 0 for t in tags) else ():
            if stack[at].tag in tags:
                return at
            if stack[at].tag in stops:
                break
        return 0

    def add(piece: str) -> None:
        nonlocal linked
        # Boilerplate inside a block of text goes as well.
        if stack[-1].dropped and stack[-1].tag in _INLINE and not all(e.dropped for e in stack[-2:-1]):
            return
        text.append(piece)
        if any(e.tag == "a" for e in stack[-4:]):
            linked += len(piece)

    at = 0
    for found in _TOKEN.finditer(html):
        if found.start() > at:
            add(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or (found["bad"] or "").partition(" ")[0]).lower()
        if not tag:
            continue
        if found["end"] or tag.startswith("/"):
            tag = tag.lstrip("/")
            block = tag not in _INLINE
            here = find((tag,), _TABLE if tag not in ("table", "body", "html") else frozenset())
            if here and (block or all(e.tag in _INLINE for e in stack[here:])):
                close(here)
            elif tag == "p":
                flush()
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in _CLOSES:
            here = 0
            while here := find(_CLOSES[tag], _STOPS.get(tag, _TABLE if tag[0] == "t" else _STOPS["p"])):
                close(here)
        if tag not in _INLINE:
            flush()
        if tag in _VOID:
            continue
        above, attributes = stack[-1], found["attrs"] or ""
        step, dropped = _kind(tag, attributes if _TELLING.search(attributes) else "", above.in_article)
        element = Element(tag, above.path if tag in _INLINE else above.path + step, above.dropped or dropped,
                          above.in_article or tag in ("article", "main"), len(page.blocks))
        stack.append(element)
        still_open[tag] += 1
        if tag not in _INLINE:
            page.containers.append(element)
        elif tag == "a":
            for e in reversed(stack):
                if e.tag in ("ul", "ol", "table"):
                    e.links += 1
                    break
    add(html[at:])
    close(1)
    flush()
    stack[0].end = len(page.blocks)
    for e in page.containers:  # lists of links are menus
        if e.links >= 3 and sum(page.linked[e.start:e.end]) >= 0.9 * sum(map(len, page.blocks[e.start:e.end])):
            page.dropped[e.start:e.end] = [True] * (e.end - e.start)
    return page


def best_container(page: Page) -> tuple[Element | None, float]:
    """The innermost container with the best balance of holding all prose (text outside of links and
    boilerplate) and nothing else, and this balance from 0 to 1."""
    prose, every = [0], [0]
    for block, linked, dropped in zip(page.blocks, page.linked, page.dropped):
        prose.append(prose[-1] + (0 if dropped else len(block) - linked))
        every.append(every[-1] + len(block))
    best, score = None, 0.0
    for e in page.containers:
        held = prose[e.end] - prose[e.start]
        if not e.dropped and held:
            balance = 2 * held / (prose[-1] + every[e.end] - every[e.start])
            if balance >= score:
                best, score = e, balance
    return best, score


def _texts(page: Page, chosen: list[Element]) -> list[str]:
    inside = [False] * len(page.blocks)
    for e in chosen:
        inside[e.start:e.end] = [True] * (e.end - e.start)
    if chosen and not any(i and h for i, h in zip(inside, page.headline)):
        # The headline may stand before the container.
        for k in [k for k in range(chosen[0].start) if page.headline[k] and not page.dropped[k]][-1:]:
            inside[k] = True
    return [b for b, i, d in zip(page.blocks, inside, page.dropped) if i and not d]


def main_text(page: Page, paths: list[str]) -> str:
    """The text of the containers with the first of the paths that gives any, else of the best one."""
    by_path = defaultdict(list)
    for e in page.containers:
        if not e.dropped:
            by_path[e.path].append(e)
    best, _ = best_container(page)
    for chosen in (*(by_path[p] for p in paths if p in by_path), [best] if best else []):
        if any(not d for e in chosen for d in page.dropped[e.start:e.end]):
            return "\n".join(_texts(page, chosen))
    return ""


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple, float] = defaultdict(float)
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            best, score = best_container(parse(html))
            if best:
                votes[host, best.path] += score
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
             pa.array(list(votes.values()), pa.float64())], ["host", "path", "score"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(parse(h), p or []) for h, p in zip(batch["html"].to_pylist(), batch["paths"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_pages(spark: SparkSession, pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> DataFrame:
    """One row per page: the id, the URL and ``text``, the article without menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, markup and reader comments.

    Character references are decoded, white space inside a block is one space, and blocks
    are joined by line breaks in page order. A null page, or one without an article, has an
    empty text. Pages without a URL vote as one host; repeated rows each vote and return;
    the whole of a long page is read. Other columns are not read."""
    ta.small_batches(spark)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    votes = (rows.select("host", "html").mapInArrow(_vote, "host string, path string, score double")
             .groupBy("host", "path").agg(F.sum("score").alias("score")))
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc(F.round("score", 6)), "path"))
    winners = (votes.withColumn("place", place).where(F.col("place") <= PATHS).groupBy("host")
               .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "path"))), lambda x: x["path"]).alias("paths")))
    return (rows.join(winners, "host", "left").select("id", "url", "html", "paths")
            .mapInArrow(_extract, rows.select("id", "url", F.lit("").alias("text")).schema)
            .withColumnsRenamed({"id": id_col, "url": url_col}))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = extract_pages(spark, spark.read.parquet(f"{base_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
