"""Main text of web pages by deducing the template that a host's pages share.

Tokens are the containers of a page, known by their tags, and the blocks of
text in them. Tokens that occur on exactly the same pages of a host form a
class. A class of both containers and texts is a part of the page template:
the text comes with the markup, whatever the page is about. Classes nest as
their containers do, so parts that only some pages have lie within those of
all. What is left of a page are the slots that the template leaves open, and
their text in page order is the main text. Text within an article is never
taken for a template, however many pages repeat it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.text import or_empty
from reelstats.session import load, scratch_dir

#: Elements that hold no article text.
NOT_TEXT = set("head title nav footer aside menu dialog button select textarea iframe svg canvas object".split())
#: Their content isn't markup.
RAW = "script|style|noscript|template"
#: Elements that stand within a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements that divide text into blocks but aren't part of the page's frame.
BLOCKS = set(
    "p br hr h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr td th caption figure figcaption"
    " address center picture source".split()
)
EMPTY = set("br hr img input wbr source meta link area base col embed track param".split())
#: Words in an element's class, id or role that mark it as no part of an article, unless it holds most of the text.
ASIDE = set(
    "ad ads advert adverts advertisement advertisements banner sponsor sponsored promo promotion sidebar menu nav navbar"
    " navigation breadcrumb breadcrumbs footer masthead comment comments respond disqus notice notices cookie cookies consent"
    " gdpr newsletter subscribe subscription share sharing social related popup modal login signup search toolbar pagination"
    " pager complementary contentinfo dialog alert".split()
)
#: What tells the pages of a token: how many they are, and which.
VECTOR = ("pages", "which")
#: A class is a part of the template from so many pages on, and if its text is on so large a share of those with its container.
MIN_PAGES = 3
TEMPLATE_SHARE = 0.8

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>", re.S | re.I
)
_NAMED = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _token(tag: str, attributes: str) -> str:
    """The element and the words that name it; numbers, which differ from page to page, are left out."""
    names = {w.lower() for _, value in _NAMED.findall(attributes) for w in _WORD.findall(value)} if "=" in attributes else ()
    return " ".join([tag, *sorted(names)])


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """(open containers, text) of each block of text, and once for each container without text as it opens."""
    open_tags: list[str] = []
    path: tuple[str, ...] = ()
    held: list[str] = []
    end = 0

    def block() -> str:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        return text

    for found in _MARKUP.finditer(page):
        held.append(page[end : found.start()])
        end = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in BLOCKS:
            if tag == "br":
                held.append(" ")
            elif text := block():
                yield path, text
            continue
        if text := block():
            yield path, text
        if found[2]:
            if tag in open_tags:
                keep = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del open_tags[keep:]
                path = path[:keep]
        elif tag not in EMPTY:
            open_tags.append(tag)
            path = (*path, _token(tag, found[4]))
            yield path, ""
    held.append(page[end:])
    if text := block():
        yield path, text


def _tag(token: str) -> str:
    return token.partition(" ")[0]


def _key(path: Sequence[str], text: str = "") -> int:
    """A signed 64-bit hash of a text and the tags around it, or of the tags alone."""
    return xxhash.xxh64_intdigest("\n".join([*map(_tag, path), "", text])) - 2**63


def _in_text(path: Sequence[str]) -> bool:
    return NOT_TEXT.isdisjoint(map(_tag, path))


def _in_article(path: Sequence[str]) -> bool:
    return any(_tag(token) == "article" for token in path)


def host_of(url: str | None) -> str:
    """The host in a URL, empty without one."""
    return re.sub(r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?|[/?#:].*$", "", (url or "").strip().lower(), flags=re.S)


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``repeated``, the keys of its template's texts, for each host that has any.

    The pages of a token are known by their number and the exclusive or of
    their hashes, so classes are found without bringing pages together.
    """

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int, int | None], list[int]] = {}
            for page_id, url, page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html"))):
                host, every = host_of(url), [(path, text) for path, text in blocks(page) if _in_text(path)]
                content, name = _key((), "\n".join(text for _, text in every if text)), _key((), f"{page_id} {url}")
                own = [(path, text) for path, text in every if not _in_article(path)]
                tokens = {(_key(path[:n]), None) for path in {path for path, _ in own} for n in range(len(path) + 1)}
                tokens |= {(_key(path), _key(path, text)) for path, text in own if text}
                for token in tokens:
                    entry = found.setdefault((host, *token), [0, 0, content, content])
                    entry[:] = entry[0] + 1, entry[1] ^ name, min(entry[2], content), max(entry[3], content)
            columns = [*(list(c) for c in zip(*found)), *(list(c) for c in zip(*found.values()))] or [[]] * 7
            types = [pa.string(), *[pa.int64()] * 6]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["host", "container", "text", *VECTOR, "low", "high"])

    spark = pages.sparkSession
    found = pages.mapInArrow(occurrences, "host string, container long, text long, pages long, which long, low long, high long")
    vector = [F.sum("pages").alias("pages"), F.bit_xor("which").alias("which")]
    counted = found.groupBy("host", "container", "text").agg(*vector, F.min("low").alias("low"), F.max("high").alias("high"))
    path = f"{scratch_dir(spark, 'tokens')}/tokens.parquet"
    # Where all pages are copies of one page, its own text and the template's can't be told apart.
    counted.filter((F.col("pages") >= MIN_PAGES) & (F.col("low") < F.col("high"))).write.parquet(path)
    tokens = spark.read.parquet(path)
    containers = tokens.filter("text is null").select("host", "container", *VECTOR)
    texts = tokens.filter("text is not null").join(containers.select("host", "container", F.col("pages").alias("with_container")), ["host", "container"])
    # A text on few of the pages that have its container belongs to those pages, even if they have a container of their own.
    nested = texts.filter(F.col("pages") >= TEMPLATE_SHARE * F.col("with_container"))
    classes = nested.join(containers.select("host", *VECTOR).distinct(), ["host", *VECTOR], "left_semi")
    return classes.groupBy("host").agg(F.collect_list("text").alias("repeated"))


def article(page: str, repeated: Collection[int] | None) -> str:
    """The page's text without the ``repeated`` texts of its template, blocks two line ends apart.

    Containers whose names mark them as no part of an article are left out,
    but for those that hold at least half of the text: of the article they
    are in or, outside of one, of the page's articles, or of the page if it
    has none. Headers outside of an article are left out in the same way.
    """
    opened = [(path, text) for path, text in blocks(page) if _in_text(path)]
    articles = any(_in_article(path) for path, _ in opened)
    template = set(repeated or ())
    parts = [(path, text) for path, text in opened if text and (_in_article(path) or _key(path, text) not in template)]

    def marked(path: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], str]]:
        """(the article around it, container) of each container on the path that its names mark."""
        around: tuple[str, ...] = ()
        for i, token in enumerate(path):
            tag, *names = token.split(" ")
            if tag == "article":
                around = around or path[: i + 1]
            elif tag not in ("html", "body"):
                header = not around and "header" in (tag, *names)
                if header or tag == "form" or not ASIDE.isdisjoint(names):
                    yield around, token

    total: Counter = Counter()
    held: Counter = Counter()
    marks = {path: set(marked(path)) for path, _ in parts}
    for path, text in parts:
        inside = next((path[: i + 1] for i, token in enumerate(path) if _tag(token) == "article"), ())
        total[inside] += len(text) if inside else 0
        total[()] += len(text) if inside or not articles else 0
        for around, token in marks[path]:
            held[around, token] += len(text) if around or inside or not articles else 0
    aside = {mark for found in marks.values() for mark in found if not held[mark] or 2 * held[mark] < total[mark[0]]}
    return "\n\n".join(text for path, text in parts if aside.isdisjoint(marks[path]))


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the article's ``text`` for every row of ``pages``.

    Text that the host's template repeats, menus, footers and scripts are left
    out, and so are sidebars, notices, adverts, forms and comments that hold
    less than half of the text. Character references are decoded and white
    space within a block becomes one space. NULL pages and pages without text
    of their own have the empty text; pages without a URL share one template.
    Repeated rows are extracted each.
    """
    spark = pages.sparkSession
    whole = pages.select("page_id", "url", or_empty("html").alias("html"))
    path = f"{scratch_dir(spark, 'templates')}/templates.parquet"
    templates(whole).write.parquet(path)
    # As a written table its size is known, so Spark sends it to all tasks only while it is small.
    by_host = spark.read.parquet(path)
    host = F.pandas_udf(lambda urls: pd.Series([host_of(u) for u in urls], dtype="str"), "string")
    rows = whole.withColumn("_host", host("url")).join(by_host, F.col("_host") == F.col("host"), "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [article(p, r) for p, r in zip(batch.column("html").to_pylist(), batch.column("repeated").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return rows.select("page_id", "url", "html", "repeated").mapInArrow(extract, "page_id long, url string, text string")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every row of ``pages``."""
    return main_text(load(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
