"""Extracting the main text of web pages, with site templates removed.

What a page marks as navigation, advertising, comments and the like is left out by its tags and
class names. What is left is compared across the site: every block's subtree is hashed, Spark counts
on how many different pages of a host each hash occurs, and blocks that recur on many of them are
template parts and are deleted too, whatever their tags and names. Text that pages rightly share, such
as a table of sizes between the paragraphs of several articles, stays: see `read_page`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm.common import cut, table, with_python_columns

#: A block is part of a site's template when it recurs on this many different pages of a host, however large.
MIN_PAGES = 8

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never main text.
DROPPED = frozenset(
    "aside audio button canvas dialog footer form head iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
RAW = frozenset("script style textarea title noscript iframe".split())
#: Elements that read as parts of a line; all others start a block of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike "
    "strong sub sup time tt u var".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("details div dl fieldset header ol section table ul".split())
#: Words in class names, ids and roles that mark parts around the article.
MARKS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notification pagination popup promo "
    "related replies search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
PAGE_HEADS = frozenset("header masthead topbar".split())
#: An opening tag closes an open element of the named kinds, unless one of the listed ones lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none", re.I)


class _Element:
    __slots__ = ("tag", "start", "parts", "dropped", "names")

    def __init__(self, tag: str, start: int, dropped: bool, names: str):
        self.tag, self.start, self.dropped, self.names = tag, start, dropped, names
        self.parts: list[bytes] = []


def _is_mark(tag: str, attributes: str, in_article: bool) -> tuple[bool, str]:
    """Whether tag and attributes mark a part around the article, and the element's names."""
    if tag in DROPPED:
        return True, ""
    if not attributes or tag in ("html", "body", "main", "article"):
        # Comments are often articles of their own; a page's main article never bears a mark like that.
        names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
        return tag == "article" and bool({"comment", "comments", "reply"} & set(re.split(r"[^a-z]+", names))), names
    names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
    words = set(re.split(r"[^a-z]+", names))
    if words & MARKS or _HIDDEN.search(attributes):
        return True, names
    return not in_article and bool(words & PAGE_HEADS) and not words & {"article", "content", "entry", "post", "story"}, names


def read_page(html: str | None, removed: Iterable[int] = ()) -> tuple[str, list[int]]:
    """The main text of a page without the subtrees in `removed`, and the hashes of its removable blocks.

    Removable are the blocks outside the article, and inside it containers such as lists and
    divisions but never its paragraphs or headings, which pages may rightly share. Two kinds of
    blocks in `removed` stay if text of the page, headings aside, comes both before and after them:
    containers in an article, and on pages without one single paragraphs among others. Site parts
    stand at the ends of the text; what stands amid it belongs to it.
    """
    html, removed = html or "", set(removed)
    out: list[str] = []
    stack: list[_Element] = []
    roots: list[tuple[int, int, str]] = []
    blocks: list[int] = []
    headings: list[tuple[int, int]] = []
    #: Template blocks that may belong to the text: start, end and the depth of the element that decides it.
    doubtful: list[tuple[int, int, int]] = []
    articles = 0

    def settle(first: int) -> None:
        """Blank the doubtful blocks of the element just closed, except those amid its text."""
        here = [d for d in doubtful if d[2] == len(stack)]
        doubtful[:] = [d for d in doubtful if d[2] != len(stack)]
        other = {i for start, end, *_ in [*here, *headings] for i in range(start, end)}
        text = [i for i in range(first, len(out)) if i not in other and out[i].strip()]
        for start, end, _ in here:
            if not (text and text[0] < start and text[-1] >= end):
                out[start:end] = [" "] * (end - start)

    def close() -> None:
        nonlocal articles
        element = stack.pop()
        if doubtful and doubtful[-1][2] >= len(stack):
            settle(element.start)
        if element.tag in ("article", "main"):
            articles -= 1
        if element.tag not in INLINE:
            out.append(" ")
        digest = blake2b(b"\x00".join([element.tag.encode(), element.names.encode(), *element.parts]), digest_size=8).digest()
        number = int.from_bytes(digest, "big", signed=True)
        has_article = any(start >= element.start for start, *_ in roots)
        removable = element.parts and not has_article and (element.tag in CONTAINERS or not articles and element.tag not in INLINE)
        if removable and element.tag not in ("html", "body", "article", "main") and not element.dropped:
            blocks.append(number)
        template = removable and not element.dropped and number in removed
        if template and stack and (articles or element.tag not in CONTAINERS):
            frame = len(stack) - 1
            while articles and stack[frame].tag not in ("article", "main"):
                frame -= 1
            doubtful.append((element.start, len(out), frame))
        elif element.dropped or template:
            del out[element.start :]
            for spans in (roots, headings, doubtful):
                spans[:] = [s for s in spans if s[0] < element.start]
            if element.tag not in INLINE:
                out.append(" ")
        elif element.tag in ("article", "main"):
            roots.append((element.start, len(out), element.tag))
        elif removed and element.tag in HEADINGS:
            headings.append((element.start, len(out)))
        if stack and element.parts and not element.dropped:
            stack[-1].parts.append(digest)

    def write(text: str) -> None:
        if text:
            text = unescape(text)
            out.append(text)
            if stack and (words := text.split()):
                stack[-1].parts.append(" ".join(words).encode("utf-8", "replace"))

    at = 0
    while match := _TAG.search(html, at):
        write(html[at : match.start()])
        at = match.end()
        if match[2] is None:
            continue
        tag, attributes = match[2].lower(), match[3]
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                while len(stack) > depth:
                    close()
            elif tag == "p" or tag == "br":
                out.append(" ")
            continue
        if tag in VOID:
            if tag not in ("img", "wbr"):
                out.append(" ")
            continue
        closes, until = CLOSES.get(tag, (set(), set()) if tag in INLINE else ({"p"}, {"table", "td", "th", "button", "object"}))
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth].tag in closes:
                while len(stack) > depth:
                    close()
                break
            if stack[depth].tag in until:
                break
        if tag not in INLINE:
            out.append(" ")
        dropped, names = _is_mark(tag, attributes, articles > 0)
        if attributes.endswith("/") and tag in ("svg", "path"):
            continue
        stack.append(_Element(tag, len(out), dropped, names))
        if tag in ("article", "main"):
            articles += 1
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            close()
    write(html[at:])
    while stack:
        close()
    for kind in ("main", "article"):
        spans = sorted((start, end) for start, end, tag in roots if tag == kind)
        if spans:
            outer, reach = [], -1
            for start, end in spans:
                if start >= reach:
                    outer.append("".join(out[start:end]))
                    reach = end
            return " ".join(" ".join(outer).split()), blocks
    return " ".join("".join(out).split()), blocks


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def template_blocks(pages: DataFrame, id_col: str = "page_id", min_pages: int = MIN_PAGES) -> DataFrame:
    """Per page id, the hashes (`removed`) of its blocks that belong to the template of its host.

    Pages of one host with the same main text count once, so copies of an article do not turn it
    into a template. Blocks are counted in two steps, so that no block of a large host gathers its
    pages in one task.
    """

    def prepare():
        def columns(batch: pa.RecordBatch) -> dict[str, list]:
            read = [read_page(h.as_py()) for h in batch.column(batch.schema.get_field_index("html"))]
            text = [int.from_bytes(blake2b(t.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) for t, _ in read]
            return {"__text": text, "__blocks": [sorted(set(b)) for _, b in read]}

        return columns

    light = pages.select(F.col(id_col).alias("__id"), host_of(F.col("url")).alias("__host"), "html")
    hashed = cut(with_python_columns(light, "__text long, __blocks array<long>", prepare).drop("html"))
    seen = hashed.select("__id", "__host", "__text", F.explode("__blocks").alias("__block"))
    counts = seen.select("__host", "__block", "__text").distinct().groupBy("__host", "__block").agg(F.count("*").alias("__on"))
    templates = counts.filter(F.col("__on") >= min_pages)
    found = seen.join(templates.select("__host", "__block"), ["__host", "__block"])
    return found.groupBy(F.col("__id").alias(id_col)).agg(F.collect_set("__block").alias("removed"))


def extract_text(pages: DataFrame, id_col: str = "page_id", min_pages: int = MIN_PAGES) -> DataFrame:
    """`pages` (with `url` and `html`) with the main text of each page as `text`, replacing such a column.

    A page with a main part or articles consists of those alone. White space within a block becomes
    one space, and blocks are joined by one. Blocks that recur on `min_pages` different pages of a
    host are its template. NULL or empty pages have empty text; repeated pages are
    read alike; pages with a NULL id keep their site's template blocks.
    """
    removed = template_blocks(pages, id_col, min_pages).withColumnRenamed("removed", "__removed")
    joined = pages.drop("text").join(removed, id_col, "left")

    def prepare():
        def columns(batch: pa.RecordBatch) -> dict[str, list]:
            html, gone = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("html", "__removed"))
            return {"text": [read_page(h, g or ())[0] for h, g in zip(html, gone)]}

        return columns

    return with_python_columns(joined, "text string", prepare).drop("__removed")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
