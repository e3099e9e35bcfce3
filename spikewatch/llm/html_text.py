"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of a page is one line, and site
furniture leaves nothing.  The lengths of text outside links, summed over a
sliding window of lines, surge where prose begins and dive where it ends.  Where
the longest text between such points lies in an article or main element, the text
of all these elements is the result.  Elsewhere it is everything from the first
surge to the last dive, so that only runs of links before and after are left out.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

WINDOW = 3          # lines summed for the distribution; as many without prose end a text

#: Elements whose whole content is never main text.
FURNITURE = frozenset("nav footer aside form button select textarea noscript template svg iframe object canvas "
                      "dialog menu audio video head title".split())
#: Words that mark menus, headers, footers, sidebars, notices, adverts and comments in names such as ``cookie-banner``.
MARKS = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies "
                  "consent gdpr notice notices alert nav navbar navigation menu menus breadcrumb breadcrumbs sidebar side widget "
                  "widgets footer comment comments disqus respond responses share sharing social related recommended "
                  "recommendations subscribe newsletter signup login popup modal overlay pagination pager skip complementary "
                  "contentinfo search".split())
#: Such words of page headers; inside an article they mark its headline.
HEADERS = frozenset(("header", "masthead"))
#: Words that may stand beside them.  Any other word tells of a topic or of the page, as in ``related-work`` and ``no-sidebar``.
BESIDE = frozenset("site page main top bottom left right area list box block wrap wrapper container section bar inner outer content "
                   "link links item items post posts article articles form primary secondary global group panel module region slot "
                   "unit button buttons".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr img".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SECTIONS = frozenset(("article", "main", "body"))
FORMATS = frozenset("a b big code em font i s small strike strong tt u".split())  # their end tags reach over blocks
HEAD = frozenset("base link meta noscript script style template title".split())

#: Start tags that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
#: The open elements that a start tag ends, where their own end tags are left out.
CELLS, ROWS = frozenset(("td", "th")), frozenset(("td", "th", "tr"))
GROUPS = ROWS | {"thead", "tbody", "tfoot", "caption", "colgroup"}
ENDS = {"li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")), "option": frozenset(("option",)),
        "optgroup": frozenset(("option", "optgroup")), "td": CELLS, "th": CELLS, "tr": ROWS,
        "thead": GROUPS, "tbody": GROUPS, "tfoot": GROUPS}

#: Comments, scripts and tags.  A tag that is never closed ends at the next one, so no part of a page is searched again and again.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*+>|\Z)|<!\[CDATA\[|<[!?][^>]*+(?:>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|(?=<)|\Z)", re.S | re.I)
NAMED = re.compile(r"""\b(class|id|role|aria-label)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"(?<![^\W_])[^\W\d_]+")


@lru_cache(100_000)
def marks_furniture(name: str, in_article: bool) -> bool:
    """Whether a whole class name, id, role or label stands for furniture."""
    words = set(WORD.findall(name.lower()))
    marks = MARKS if in_article else MARKS | HEADERS
    return not words.isdisjoint(marks) and words <= MARKS | HEADERS | BESIDE


def is_marked(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is called furniture.  Headings never are, and ids of an article's sections are link targets."""
    if "=" not in attributes or name in HEADINGS:
        return False
    for kind, *values in NAMED.findall(attributes):
        kind, value = kind.lower(), "".join(values)
        if kind == "id" and name == "section" and in_article:
            continue
        if any(marks_furniture(x, in_article) for x in (value.split() if kind == "class" else [value])):
            return True
    return False


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    if name in FURNITURE or name == "header" and not in_article:
        return True
    return name not in ("main", "body") and name not in EMPTY and is_marked(name, attributes, in_article)


def ends_of(tokens: list[re.Match], size: int) -> dict[int, int]:
    """Where the element of each start tag ends in a page of ``size`` characters, by the tag's position.

    Elements without an end tag end where HTML closes them: at the next tag that
    cannot lie inside them, or with the element around them.
    """
    ends: dict[int, int] = {}
    names: list[str] = []
    starts: list[int] = []
    held: Counter[str] = Counter()

    def close(k: int, at: int) -> None:
        ends.update(dict.fromkeys(starts[k:], at))
        held.subtract(names[k:])
        del names[k:], starts[k:]

    for token in tokens:
        name = (token[3] or "").lower()
        if not name or name in EMPTY and name != "hr":
            continue
        k = len(names) - 1
        if token[2]:
            if not held[name]:
                continue
            while k >= 0 and names[k] != name:
                if (name in INLINE and name not in FORMATS and names[k] not in INLINE
                        or names[k] == "table" and name not in SECTIONS and name != "html"):
                    k = 0  # the tag has no open element within reach
                k -= 1
            if k >= 0:
                own = starts[k]
                close(k, token.start())
                ends[own] = token.end()
            continue
        if names and names[-1] == "head" and name not in HEAD:
            close(k, token.start())
        if name in ENDS_P and held["p"]:
            k = len(names) - 1
            while k >= 0 and names[k] in INLINE:
                k -= 1
            if k >= 0 and names[k] == "p":
                close(k, token.start())
        ended = ENDS.get(name, frozenset())
        if any(held[other] for other in ended):
            k, first = len(names) - 1, None
            while k >= 0 and (names[k] in ended or names[k] != "table" and (
                    ended & CELLS or names[k] in INLINE or names[k] in ("p", "div", "address"))):
                first = k if names[k] in ended else first
                k -= 1
            if first is not None:
                close(first, token.start())
        if name not in EMPTY:
            if token[4].endswith("/"):
                ends[token.start()] = token.end()
            else:
                held[name] += 1
                names.append(name)
                starts.append(token.start())
    close(0, size)
    return ends


def headings_of(tokens: list[re.Match], ends: dict[int, int]) -> list[int]:
    """Where main and h1 elements and the largest article start; comments and teasers may be articles too."""
    found, articles = [], []
    for token in tokens:
        name = (token[3] or "").lower()
        if name in ("main", "h1") and not token[2]:
            found.append(token.start())
        elif name == "article" and not token[2] and not is_marked(name, token[4], True):
            articles.append((ends[token.start()] - token.start(), -token.start()))
    return sorted(found + [-start for _, start in [max(articles)]]) if articles else found


def lines_of(page: str) -> list[tuple[str, int, bool]]:
    """The page's blocks as lines of decoded text, each with the length of its text outside links.

    The last value tells whether the line lies in an article or main element.
    Empty lines stand where such an element begins or ends.
    """
    lines: list[tuple[str, int, bool]] = []
    line: list[str] = []
    at, article, prose, link_end = 0, 0, 0, 0
    tokens = list(TOKEN.finditer(page))
    ends = ends_of(tokens, len(page))
    headings = headings_of(tokens, ends)

    def wraps(start: int) -> bool:
        """Whether the element holds a heading or the article, so that it is no furniture whatever it is called."""
        k = bisect_left(headings, start)
        return k < len(headings) and headings[k] < ends[start]

    def add(text: str) -> None:
        nonlocal prose
        line.append(text)
        if at >= link_end:
            prose += len(text.strip())

    def close(gap: int = 0) -> None:
        nonlocal prose
        if text := " ".join(unescape("".join(line)).split()):
            lines.append((text, prose, article > 0))
        line.clear()
        prose = 0
        lines.extend([("", 0, False)] * gap)

    for token in tokens:
        if token.start() < at:
            continue  # inside furniture
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if not token[2] and name not in EMPTY and is_furniture(name, token[4], article > 0) and (
                name in FURNITURE - {"form"} or not wraps(token.start())):
            at = max(at, ends[token.start()])
            if name not in INLINE:
                close()
        elif name in SECTIONS:
            close(WINDOW)
            if name != "body":
                article = max(0, article + (-1 if token[2] else 1))
        elif name not in INLINE:
            close()
        elif name == "a" and not token[2] and "href" in token[4].lower():
            link_end = max(link_end, ends[token.start()])
    add(page[at:])
    close()
    return lines


def main_text(page: str) -> str:
    """The text between surge and dive points, its blocks joined by one space."""
    lines = lines_of(page)
    sizes = [size for _, size, _ in lines]
    spans, start = [], None
    for i, size in enumerate(sizes):
        if start is None and size:
            start = i                                   # the window sum surges from nothing
        elif start is not None and not sum(sizes[i:i + WINDOW]):
            spans.append((sum(sizes[start:i]), start, i))  # it has dived: no prose in the whole window
            start = None
    if start is not None:
        spans.append((sum(sizes[start:]), start, len(lines)))
    if spans:
        _, start, _ = max(spans, key=lambda span: span[0])
        lines = [x for x in lines if x[2]] if lines[start][2] else lines[spans[0][1]:spans[-1][2]]
    return " ".join(text for text, _, _ in lines if text)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            texts = [main_text(x.as_py() or "") for x in part.column(0)]
            yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(texts, pa.string())],
                                             [*part.schema.names[1:], "__text"])


def extract_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
                 name: str = "text") -> DataFrame:
    """``keep``'s columns and the main text of every page as ``name``, in place of a kept column of that name.

    Null, empty and textless pages give an empty text, and repeated pages a row each.
    """
    rows = pages.select(F.col(html_col).cast("string").alias("__html"), *[c for c in keep if c != name])
    schema = T.StructType(rows.schema.fields[1:]).add("__text", "string")
    return rows.mapInArrow(_extract, schema).withColumnRenamed("__text", name)


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
            .withColumn("n_chars", F.length("text").cast("long")))
