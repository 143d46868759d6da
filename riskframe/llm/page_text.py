"""Take the main text out of web pages.

A page's markup says for most blocks of text what they are: part of the article
(``article``, ``main``), or menu, footer, advert, form, comment and the like.
Blocks that the markup leaves open are decided by the other pages of the host.
The words of all blocks outside articles, menus and adverts too, are laid end to
end and all suffixes of that stream are sorted; passages that come again on
another page then stand side by side. Such passages are boilerplate and are cut
out, and what is unique to a page stays, unless the markup says that it isn't
part of the article. A marked article stays whole, even if other pages repeat
parts of it.

Only repeats of at least ``LONG_WORDS`` words count, so suffixes need sorting by
so many words only. That takes a few rounds of doubling: the order by the first
2k words follows from the order by k words here and k words on. The suffixes of
a large host are spread over all tasks by their first words, so that equal ones
still meet.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import saved, whole_units
from riskframe.operators.cumulative import small_side

LONG_WORDS = 8
# Pages of one host whose words one task sorts; those of a larger host are spread over all tasks.
STREAM_PAGES = 2000
# So many pages' own text outside articles is sent to all tasks at most.
SMALL_PAGES = 1000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|textarea|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|</?[a-z!?][^>]*>", re.I | re.S)
# Elements inside a line of text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
MAIN = {"article", "main"}
ASIDE = set("head title nav footer aside form button menu dialog".split())
# Class names, ids and roles that mark what isn't the article. They count as whole names, alone or with a word for a part of a page:
# "site-footer" and "ad-slot" are marks, "has-sidebar" and "share-price" are not.
ASIDE_NAMES = re.compile(
    r"(?:(?:site|page|global|top|bottom|left|right|main|post|article|cookie|primary|secondary)[-_])?"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|sidebar|side-bar|menu|nav|navbar|navigation|"
    r"breadcrumbs?|footer|comments?|discussion|replies|related|share|sharing|social|widget|complementary|contentinfo|search)"
    r"(?:[-_](?:area|bar|block|box|buttons?|container|form|inner|links?|list|posts?|section|slot|unit|wrapper|\d+))?", re.I)
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string())]))
LEFT = "row string, left array<struct<place: int, text: string>>"
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)"


def _marked_aside(attributes: str) -> bool:
    return "=" in attributes and any(ASIDE_NAMES.fullmatch(name) for found in NAMES.findall(attributes) for name in "".join(found).split())


def page_blocks(source: str) -> tuple[list[str], list[str]]:
    """The blocks of text inside the page's article, and those that no mark-up tells what they are."""
    blocks = marked_blocks(source)
    return [text for kind, text in blocks if kind == "article"], [text for kind, text in blocks if kind == "open"]


def marked_blocks(source: str) -> list[tuple[str, str]]:
    """All blocks of text in page order, each with what the mark-up says of it: "article", "aside" or "open".

    A class name alone doesn't hide the page's first article, as themes name wrappers of whole pages freely.
    """
    blocks: list[tuple[str, str]] = []
    stack: list[tuple[str, bool, int]] = []  # name, in the article, aside: 1 by a class name, 2 by the element
    parts: list[str] = []
    inside, aside = False, 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            blocks.append(("aside" if aside else "article" if inside else "open", text))

    at = 0
    for tag in MARKUP.finditer(source):
        parts.append(source[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue  # comments, scripts and the like leave no text and end no block
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            end_block()
        if tag["close"]:
            if any(x[0] == name for x in stack):
                if name in INLINE:
                    end_block()
                while stack.pop()[0] != name:
                    pass
                _, inside, aside = stack[-1] if stack else ("", False, 0)
        elif name not in VOID and not tag["rest"].endswith("/"):
            if name in ASIDE or name == "header" and not inside:
                off = 2
            else:
                off = int(name not in MAIN and name not in ("html", "body") and _marked_aside(tag["rest"]))
            if name in MAIN and aside == 1 and not inside and all(kind != "article" for kind, _ in blocks):
                aside = 0
            if name in MAIN or off or name in ("div", "section", "header", "table", "ul", "ol", "body"):
                if off and name in INLINE:
                    end_block()
                stack.append((name, inside or name in MAIN, max(aside, off)))
                _, inside, aside = stack[-1]
    parts.append(source[at:])
    end_block()
    return blocks


def repeated_words(streams: Sequence[Sequence[Sequence[str]]], long_words: int = LONG_WORDS) -> list[list[np.ndarray]]:
    """For the blocks of each page, which of their words lie in a passage that another page has too.

    ``streams`` are pages of blocks of words. A passage is ``long_words`` words
    within a block, or a whole shorter block.
    """
    sizes = [[len(b) for b in page] for page in streams]
    words = [w for page in streams for block in page for w in [*block, *[""] * long_words]]
    if not words:
        return [[np.zeros(0, bool) for _ in page] for page in streams]
    _, order = np.unique(np.array(words, object), return_inverse=True)
    n, reach = len(order), 1
    while reach < long_words:
        step = min(reach, long_words - reach)  # the two halves may overlap
        ahead = np.concatenate((order[step:], np.zeros(step, order.dtype)))
        _, order = np.unique(order.astype(np.int64) * (n + 1) + ahead, return_inverse=True)
        reach += step
    starts, ends, page_of = [], [], []
    at = 0
    for page, blocks in enumerate(sizes):
        for size in blocks:
            for s in range(max(1, size - long_words + 1) if size else 0):
                starts.append(at + s)
                ends.append(at + min(size, s + long_words))
                page_of.append(page)
            at += size + long_words
    starts, ends, page_of = map(np.array, (starts, ends, page_of))
    suffixes = np.argsort(order[starts], kind="stable")  # equal beginnings side by side
    rank, page = order[starts][suffixes], page_of[suffixes]
    first = np.flatnonzero(np.concatenate(([True], rank[1:] != rank[:-1])))
    shared = np.minimum.reduceat(page, first) != np.maximum.reduceat(page, first)
    again = suffixes[np.repeat(shared, np.diff(np.append(first, len(rank))))]
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts[again], 1)
    np.add.at(change, ends[again], -1)
    covered = np.cumsum(change)[:-1] > 0
    out, at = [], 0
    for blocks in sizes:
        out.append([])
        for size in blocks:
            out[-1].append(covered[at : at + size])
            at += size + long_words
    return out


def _left(texts: list[str], places: list[int | None]) -> list[dict]:
    """The texts that have a place in the page's text and aren't empty."""
    return [{"place": place, "text": text} for place, text in zip(places, texts) if text and place is not None]


def _unique_text(rows: DataFrame) -> DataFrame:
    """(row, left): what other pages of the unit don't repeat of the open blocks of ``rows`` (unit, row, blocks, places)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in whole_units(batches):
            streams = [[b.split(" ") for b in blocks] for blocks in unit.column("blocks").to_pylist()]
            left = [_left([" ".join(w for w, again in zip(b, f) if not again) for b, f in zip(blocks, flags)], places)
                    for blocks, flags, places in zip(streams, repeated_words(streams), unit.column("places").to_pylist())]
            yield pa.RecordBatch.from_arrays([unit.column("row").combine_chunks(), pa.array(left, BLOCKS)], ["row", "left"])

    return rows.repartition("unit").sortWithinPartitions("unit", "row").mapInArrow(cut, LEFT)


def _passages(rows: DataFrame) -> DataFrame:
    """(page, at, passage): where each passage of ``rows`` (page, host, blocks) begins, and a digest of it and the host."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, host, blocks in zip(*[c.to_pylist() for c in batch.columns]):
                starts, digests, at = [], [], 0
                for words in (b.split(" ") for b in blocks):
                    for s in range(max(1, len(words) - LONG_WORDS + 1)):
                        starts.append(at + s)
                        digests.append(blake2b(" ".join([host, *words[s : s + LONG_WORDS]]).encode(), digest_size=16).digest())
                    at += len(words)
                yield pa.RecordBatch.from_arrays([pa.array([page] * len(starts), pa.int64()), pa.array(starts, pa.int64()), pa.array(digests, pa.binary())], ["page", "at", "passage"])

    return rows.select("page", "host", "blocks").mapInArrow(cut, "page long, at long, passage binary")


def _unique_text_of_large_hosts(rows: DataFrame) -> DataFrame:
    """(row, left), as :func:`_unique_text`, for ``rows`` (page, row, host, blocks, places), with no host in one task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for blocks, places, starts in zip(*[c.to_pylist() for c in batch.columns[1:]]):
                again, left, at = set(starts or ()), [], 0
                for words in (b.split(" ") for b in blocks):
                    own, end = [], 0
                    for i, word in enumerate(words):
                        if at + i in again:
                            end = i + LONG_WORDS
                        if i >= end:
                            own.append(word)
                    left.append(" ".join(own))
                    at += len(words)
                found.append(_left(left, places))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, BLOCKS)], ["row", "left"])

    passages = _passages(rows)
    shared = saved(passages.groupBy("passage").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last").select("passage"), "repeated-passages")
    again = passages.join(small_side(shared), "passage").groupBy("page").agg(F.collect_list("at").alias("again"))
    return rows.join(again, "page", "left").select("row", "blocks", "places", "again").mapInArrow(cut, LEFT)


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Per row of ``pages``: key, url, text and n_chars.

    Blocks of text are joined by blank lines. Null and empty pages, and pages
    without an article or a passage of their own, have an empty text. Pages
    without a host are compared with each other. Repeated rows give repeated
    results; equal rows count as one page. Other columns are left out.

    Pages are parsed twice, for what surrounds the articles and for the articles,
    so that only the first, which is short, needs storing.
    """
    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, places = [], []
            for page in batch.column(2):
                outside = [(text, place if kind == "open" else None) for place, (kind, text) in enumerate(marked_blocks(page.as_py() or "")) if kind != "article"]
                blocks.append([text for text, _ in outside])
                places.append([place for _, place in outside])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(blocks, pa.list_(pa.string())), pa.array(places, pa.list_(pa.int32()))], ["row", "host", "blocks", "places"])

    def articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"place": place, "text": text} for place, (kind, text) in enumerate(marked_blocks(page.as_py() or "")) if kind == "article"] for page in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, BLOCKS)], [key, url, "row", "article"])

    kind = pages.schema[key].dataType.simpleString()
    named = pages.select(key, F.col(url).cast("string").alias(url), F.col(source).cast("string").alias("html"))
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (key, url, "html")]
    named = named.select(key, url, F.sha2(F.concat_ws("\n", *texts), 256).alias("row"), "html")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1))
    around = named.select("row", host.alias("host"), "html").mapInArrow(surroundings, "row string, host string, blocks array<string>, places array<int>")
    around = saved(around.where(F.size("blocks") > 0).withColumn("page", F.monotonically_increasing_id()), "surroundings")
    once = around.groupBy("row").agg(F.min("page").alias("page"))
    if once.count() < around.count():
        around = saved(around.join(once, ["row", "page"], "left_semi"), "surroundings")
    large = saved(around.groupBy("host").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > STREAM_PAGES).select("host"), "large-hosts")
    unique = _unique_text(around.join(small_side(large), "host", "left_anti").select(F.xxhash64("host").alias("unit"), "row", "blocks", "places"))
    if not large.isEmpty():
        unique = unique.union(_unique_text_of_large_hosts(around.join(small_side(large), "host", "left_semi")))
    unique = saved(unique.where(F.size("left") > 0), "unique-blocks")
    parsed = named.mapInArrow(articles, f"`{key}` {kind}, `{url}` string, row string, article array<struct<place: int, text: string>>")
    # In page order: structs sort by place.
    blocks = F.when(F.col("left").isNull(), F.col("article")).otherwise(F.array_sort(F.concat("article", "left")))
    text = F.array_join(F.transform(blocks, lambda b: b["text"]), "\n\n")
    return parsed.join(small_side(unique, SMALL_PAGES), "row", "left").select(key, url, text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
