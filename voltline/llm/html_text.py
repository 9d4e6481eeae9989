"""Extracts the main text of web pages by tag-path ratios.

A tag path is the chain of elements from the root to a block of text.  Articles
put much text and punctuation on few paths; menus and notices put little on
many.  Per page, text length and punctuation are summed by path and set against
the number of blocks there, smoothed with the neighbouring paths in page order,
and fused into one score, which counts for more inside an article or main element.
Paths that reach a share of the highest score hold the content.  The article is
the smallest element with the title and nearly all of that content; all of its
blocks are kept, however low their score.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.common import on_executors, record_batch

#: Share of the highest score from which on a path holds content.
THRESHOLD = 0.25
#: Share of the content that the article holds at least.
NEARLY_ALL = 0.95
#: Weight of paths that the page itself marks as its article.
MARKED = 4

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|xmp)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z][^>]*+(?:>|\Z)|<[!?][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMED = re.compile(r"""\b(class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]++))""", re.IGNORECASE)

#: Elements inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements by which a page marks its article.
ARTICLE = frozenset({"article", "main"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
#: Elements that are part of an article, however much of its text they hold.
PARTS = HEADINGS | frozenset("blockquote details dl figure ol pre table ul".split())
#: Elements that never hold the article's own text.
ASIDE = frozenset("nav footer aside form button select dialog menu fieldset object".split())
#: Names in class, id or role that mark such elements.  Each word counts: a sidebar and a
#: site-footer are asides, but has-sidebar is a page's layout and social-history a subject.
ASIDE_WORD = (
    r"(?:ads?|advert[^\W_]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo[^\W_]*|related|replies|"
    r"search|share|sharing|sidebar|social|sponsor[^\W_]*|subscribe|toolbar|widgets?|contentinfo|"
    r"complementary)")
ASIDE_NAME = re.compile(
    r"(?<!\S)(?:(?:site|page|global|main|primary|secondary|top|bottom)[_-]+)?" + ASIDE_WORD
    + r"(?:[_-]+(?:" + ASIDE_WORD + r"|section|block|box|form|list|links?|buttons?|icons?|posts?|"
    r"articles?|\d+))*(?!\S)", re.IGNORECASE)
#: An element that starts inside another of the same set ends it.
SIBLINGS = {name: names for names in (
    frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"tr"}), frozenset({"td", "th"}),
    frozenset({"option"})) for name in names}
#: What an open element's text is, besides the page's own (0).
ASIDE_TEXT, INSIDE_ARTICLE = 1, 2
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،]")

TEXT = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])


class Block(NamedTuple):
    path: tuple[str, ...]
    #: Where each element on the path starts: siblings share a path, not a place.
    elements: tuple[int, ...]
    text: str
    #: Characters outside links.
    size: int


def blocks(page: str) -> list[Block]:
    """Blocks of text in page order, without asides.

    An article inside an aside is a comment or a teaser, unless it is the page's own.
    """
    out: list[Block] = []
    inside: list[bool] = []
    path: list[str] = []
    elements: list[int] = []
    aside: list[int] = []
    line: list[str] = []
    links: list[str] = []
    linked = False

    def close(depth: int) -> None:
        flush()
        del path[depth:], elements[depth:], aside[depth:]

    def flush() -> None:
        if line:
            text = " ".join(html.unescape("".join(line)).split())
            if text and (not aside or aside[-1] != ASIDE_TEXT):
                link = " ".join(html.unescape("".join(links)).split())
                out.append(Block(tuple(path), tuple(elements), text, len(text) - len(link)))
                inside.append(bool(aside and aside[-1]))
            line.clear()
            links.clear()

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            line.append(page[at:tag.start()])
            if linked:
                links.append(line[-1])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            linked = not tag[2]
        if not name or name in INLINE or name == "head":  # text after a head's tag is the body's
            continue
        if name in EMPTY:
            line.append(" ") if name != "hr" else flush()
            continue
        if tag[2]:
            if name in path:
                close(len(path) - path[::-1].index(name) - 1)
            else:
                flush()
            continue
        if "p" in path:  # a block ends an open paragraph
            close(len(path) - path[::-1].index("p") - 1)
        if name in SIBLINGS and path and path[-1] in SIBLINGS[name]:
            close(len(path) - 1)
        flush()
        # Headings and paragraphs often have ids made from their text.
        names = " ".join(a or b or c for kind, a, b, c in NAMED.findall(tag[4])
                         if kind.lower() != "id" or name not in HEADINGS and name != "p")
        own = not ARTICLE & {*path}
        state = aside[-1] if aside else 0
        # An article's own header holds its title.
        if (name in ASIDE or name == "header" and own
                or name not in ("html", "body", "article", "main") and ASIDE_NAME.search(names)):
            state = ASIDE_TEXT
        elif own and state and name in ARTICLE:  # no aside holds a page's main element
            state = INSIDE_ARTICLE if name == "article" else 0
        aside.append(state)
        path.append(name)
        elements.append(at)
    line.append(page[at:])
    flush()
    if any(inside):
        sizes: dict[int, int] = {}
        for b, hidden in zip(out, inside, strict=True):
            place = b.elements[b.path.index("article")] if hidden else -1
            sizes[place] = sizes.get(place, 0) + b.size
        marked = any(ARTICLE & {*b.path} for b, hidden in zip(out, inside, strict=True) if not hidden)
        if marked or max(sizes, key=sizes.get) == -1:
            out = [b for b, hidden in zip(out, inside, strict=True) if not hidden]
    return out


def path_scores(found: list[Block]) -> dict[tuple[str, ...], float]:
    """Each path's ratios, text length and punctuation a block, smoothed with the
    neighbouring paths' and fused; paths that the page marks as its article weigh more."""
    sums: dict[tuple[str, ...], list[int]] = {}
    for b in found:
        entry = sums.setdefault(b.path, [0, 0, 0])
        entry[0] += weight(b)
        entry[1] += len(PUNCTUATION.findall(b.text))
        entry[2] += 1
    ratios = [(length / count, marks / count) for length, marks, count in sums.values()]
    scores = {}
    for i, path in enumerate(sums):
        near = ratios[max(0, i - 1):i + 2]
        text, marks = (0.75 * ratios[i][k] + 0.25 * sum(r[k] for r in near) / len(near) for k in (0, 1))
        scores[path] = text ** 0.5 * (1 + min(marks, 1)) * (MARKED if ARTICLE & {*path} else 1)
    return scores


def weight(b: Block) -> int:
    """Characters that count as text: links do in a marked article only."""
    return len(b.text) if ARTICLE & {*b.path} else b.size


def content_paths(found: list[Block], threshold: float) -> set[tuple[str, ...]]:
    """The paths that hold running text: those that reach a share of the highest score."""
    scores = path_scores(found)
    least = threshold * max(scores.values(), default=0)
    return {path for path, score in scores.items() if score >= least}


def article(found: list[Block], threshold: float) -> list[Block]:
    """The blocks of the smallest element that holds the title and nearly all text on
    content paths; what the page marks as its article isn't narrowed further."""
    paths = content_paths(found, threshold)
    marked = any(ARTICLE & {*path} for path in paths)
    # The title is the first heading of the highest rank.
    title = min((b for b in found if b.path and b.path[-1] in HEADINGS
                 and (not marked or ARTICLE & {*b.path})), key=lambda b: b.path[-1], default=None)
    depth, least = 0, max(1, NEARLY_ALL * sum(weight(b) for b in found if b.path in paths))

    def place(b: Block) -> int | str:
        """An element of a block's path; marked ones side by side are one article."""
        return b.path[depth] if b.path[depth] in ARTICLE else b.elements[depth]

    while True:
        inner: dict[int | str, int] = {}
        for b in found:
            if b.path in paths and len(b.path) > depth and b.path[depth] not in PARTS and (
                    len(b.path) > depth + 1 or b.path[depth] in ARTICLE):
                inner[place(b)] = inner.get(place(b), 0) + weight(b)
        best = max(inner, key=inner.get, default=None)
        if best is None or inner[best] < least or title and place(title) != best:
            return found
        found = [b for b in found if len(b.path) > depth and place(b) == best]
        if best in ARTICLE:
            return found
        depth += 1


def main_text(page: str, threshold: float = THRESHOLD) -> str:
    """The article's blocks, one a line."""
    return "\n".join(b.text for b in article(blocks(page), threshold))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), 200):
            part = batch.slice(row, 200)
            yield record_batch(TEXT, page_id=part.column("page_id"), url=part.column("url"),
                               text=[main_text(p.as_py()) for p in part.column("html")])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``page_id, url, text`` for every page; null and empty pages have empty text."""
    on_executors(pages.sparkSession)
    return (pages.select(pages[id_col].cast("long").alias("page_id"),
                         pages[url_col].cast("string").alias("url"),
                         F.coalesce(pages[html_col].cast("string"), F.lit("")).alias("html"))
            .mapInArrow(_texts, "page_id long, url string, text string"))


def page_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
            .withColumn("n_chars", F.length("text").cast("long")))
