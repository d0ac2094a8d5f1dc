"""The main text of web pages.

A page is cut into blocks: those inside the article, those of menus, footers,
adverts and the like, which are never text, and others. What no tag or name
tells is told by the other pages of the host, whose blocks are laid out as
streams of words and their suffixes sorted.

Inside articles, the suffixes that begin with a block are compared. A block
that most articles of the host have is a notice of the site and left out. One
that fewer have may be a quote or a lasting story, and stays.

Pages without a marked article are judged by all suffixes outside articles. A
long run of words that stands on several pages of the host is boilerplate.
Blocks made of such runs alone are left out; all others are kept whole.
"""

from __future__ import annotations

import html as html_parser
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlake.llm.storage import stored
from kwlake.llm.suffixes import SORTED, in_several, merge_equal_neighbours
from kwlake.llm.words import Words, mix, pieces, split_words

# Words that must repeat in a row on another page of the host.
RUN_WORDS = 8
# Different articles of a host that must have a block before it can be a notice: fewer may quote each other.
NOTICE_ARTICLES = 5

# Elements whose content is not markup and never text of the page.
RAW = ("script", "style", "textarea", "template", "noscript", "iframe", "svg", "title")
# Elements that frame a page's text.
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
ARTICLE = {"article", "main"}
# Elements that hold others and must be closed to leave them.
CONTAINERS = BOILERPLATE | ARTICLE | {"div", "section", "ul", "ol", "dl", "table", "blockquote", "figure", "details"}
BLOCKS = CONTAINERS | {
    "address", "body", "caption", "dd", "dt", "fieldset", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html", "li", "p", "pre",
    "summary", "tbody", "td", "tfoot", "th", "thead", "tr",
}
# Words in class, id and role attributes of elements that are not the page's text.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "dialog", "disclaimer", "footer", "form", "header", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "notification", "popup", "promo", "promotion", "related", "replies", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}

# The words that also mark a single paragraph, item or phrase: others, like "header", are common on parts of an article.
ADVERT_NAMES = {
    "ad", "ads", "advert", "advertisement", "consent", "cookie", "cookies", "newsletter", "notice", "popup", "promo", "promotion", "sponsor", "sponsored",
    "subscribe",
}
# Elements that have no content and are never closed.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_RAW = "|".join(RAW)
# Every part but the raw elements' content is possessive: a page is read in one pass, whatever it leaves open.
# A value without quotes ends at white space or at the tag's end, and a quote elsewhere means nothing.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)"
    rf"|<svg\b[^>]*+(?<=/)>"
    rf"|<(?P<raw>{_RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)>"
    r"|<[!?/a-z][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class PageBlocks:
    """Blocks in page order: of the article, of boilerplate, and of neither."""

    article: list[str] = field(default_factory=list)
    marked: list[str] = field(default_factory=list)
    open: list[str] = field(default_factory=list)


def _named(attributes: str, names: set[str]) -> bool:
    """Whether a class, id or role has one of the words."""
    if "=" not in attributes:
        return False
    named = " ".join("".join(found) for found in _NAMING.findall(attributes))
    return not names.isdisjoint(re.split(r"[\W_]+", named.lower()))


@dataclass
class _Element:
    """An open element that matters for the text inside: why it is boilerplate, if it is."""

    name: str
    by_tag: bool = False
    by_name: bool = False


class _PageReader:
    """Follows a page's elements and hands its blocks to where they belong.

    The page's first article is never boilerplate by a class name, nor is what
    it stands in; menus and footers are, whatever they hold. An advert inside a
    line leaves the line's other text together.
    """

    def __init__(self):
        self.blocks = PageBlocks()
        self.target = self.blocks.open
        self.inside: list[_Element] = []
        self.line: list[str] = []
        self.aside: list[str] = []
        self.phrases = 0
        self.found_article = False

    def text(self, text: str) -> None:
        (self.aside if self.phrases else self.line).append(text)

    def end_block(self) -> None:
        for parts, target in ((self.line, self.target), (self.aside, self.blocks.marked)):
            text = " ".join(html_parser.unescape("".join(parts)).split())
            if text:
                target.append(text)
            parts.clear()

    def open(self, name: str, attributes: str) -> None:
        top = self.inside[-1] if self.inside else None
        if name not in BLOCKS:
            # Inside a phrase that is left out, elements of its kind are counted, to know its end.
            nested = self.phrases and top.name == name
            if nested or (name not in EMPTY and _named(attributes, ADVERT_NAMES)):
                self.inside.append(_Element(name, by_name=True))
                self.phrases += 1
            return
        if top and top.name not in CONTAINERS and top.name in ("p", name):
            self.inside.pop()
        if name in ARTICLE and not self.found_article:
            self.found_article = True
            for element in self.inside:
                element.by_name = False
            self.inside.append(_Element(name))
        elif name in CONTAINERS:
            self.inside.append(_Element(name, name in BOILERPLATE, name != "main" and _named(attributes, BOILERPLATE_NAMES)))
        elif name not in EMPTY and name not in ("html", "body"):
            by_name = _named(attributes, ADVERT_NAMES)
            if by_name or self.phrases:
                self.inside.append(_Element(name, by_name=by_name))

    def close(self, name: str) -> None:
        if not self.inside:
            return
        if name not in BLOCKS:
            if self.phrases and self.inside[-1].name == name:
                self.inside.pop()
                self.phrases -= 1
            return
        opened = next((i for i in range(len(self.inside) - 1, -1, -1) if self.inside[i].name == name), None)
        if opened is not None:
            del self.inside[opened:]
        else:
            # The end of a paragraph that began before the phrase ends the phrase, too.
            while self.inside and self.inside[-1].name not in BLOCKS:
                self.inside.pop()
        self.phrases = sum(element.name not in BLOCKS for element in self.inside)

    def choose_target(self) -> None:
        if any(element.by_tag or element.by_name for element in self.inside):
            self.target = self.blocks.marked
        else:
            self.target = self.blocks.article if any(element.name in ARTICLE for element in self.inside) else self.blocks.open


def split_page(page: str | None) -> PageBlocks:
    """The page's blocks, with references decoded and white space made single spaces."""
    reader = _PageReader()
    for token in _TOKEN.finditer(page or ""):
        if token["text"]:
            reader.text(token["text"])
            continue
        name, attributes = (token["name"] or "").lower(), token["attributes"] or ""
        if name == "br":
            reader.text(" ")
        if name in BLOCKS:
            reader.end_block()
        if token["close"]:
            reader.close(name)
        elif name and not attributes.endswith("/"):
            reader.open(name, attributes)
        if name in BLOCKS or token["close"]:
            reader.choose_target()
    reader.end_block()
    return reader.blocks


_BLOCKS = pa.struct([(name, pa.list_(pa.string())) for name in ("article", "marked", "open")])


def _split_pages(pages: pa.Array) -> pa.Array:
    return pa.array([vars(split_page(page.as_py())) for page in pages], _BLOCKS)


def page_blocks(html: Column | str) -> Column:
    return F.arrow_udf(_split_pages, "article array<string>, marked array<string>, open array<string>").asNondeterministic()(html)


def _streams(batch: pa.RecordBatch, run_words: int) -> Iterator[tuple[Words, int, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of a piece of streams, its first row, and each suffix's row, place and hashed beginning within its host."""
    hosts, row = batch.column("host").to_numpy(zero_copy_only=False).astype(np.uint64), 0
    for data, offsets in pieces(batch.column("stream")):
        words = split_words(data, offsets)
        start, hashes = words.runs(run_words)
        text = words.text_of_word()[start]
        yield words, row, text + row, start - words.first[text], mix(hashes ^ mix(hosts[text + row]))
        row += words.texts


def _suffixes(run_words: int):
    """Sort the suffixes of a task's streams by their first words and give each beginning once, with the least and greatest page."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column("page").to_numpy()
            found = [(hashes, pages[rows]) for _, _, rows, _, hashes in _streams(batch, run_words)]
            if not found:
                continue
            beginning, page = (np.concatenate(part) for part in zip(*found))
            yield merge_equal_neighbours(beginning, page)

    return sort


def _places(run_words: int):
    """Every suffix of the streams: its beginning, page and place."""

    def list_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.column("page").to_numpy()
            for _, _, rows, place, hashes in _streams(batch, run_words):
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(pages[rows]), pa.array(place)], names=["beginning", "page", "place"])

    return list_suffixes


def unique_text(blocks: list[str], repeated: list[int] | None, run_words: int = RUN_WORDS) -> str:
    """The blocks that repeated runs, given by the place of their first word, do not cover whole."""
    covered = {place + i for place in repeated or () for i in range(run_words)}
    kept, at = [], 0
    for block in blocks:
        end = at + block.count(" ") + 1
        if any(place not in covered for place in range(at, end)):
            kept.append(block)
        at = end
    return "\n".join(kept)


def _unique_texts(blocks: pa.Array, repeated: pa.Array) -> pa.Array:
    return pa.array([unique_text(b, r) for b, r in zip(blocks.to_pylist(), repeated.to_pylist())], pa.string())


def _block_suffixes(words: Words, hosts: np.ndarray, run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes that begin with a block, for articles with a block a line: article, words of the block, and hashed beginning within the host.

    The beginning is made of whole blocks with ``run_words`` words at least:
    short blocks are compared together with those after them, or at the article's
    end with those before them. Articles of fewer words have only themselves.
    """
    opens = words.data[np.maximum(words.start - 1, 0)] == ord("\n")
    opens[words.first[:-1][words.counts() > 0]] = True
    bounds = np.append(np.flatnonzero(opens), len(words.hash))
    start = bounds[:-1]
    article = words.text_of_word()[start]
    first, last = words.first[article], words.first[article + 1]
    end = np.minimum(bounds[np.minimum(np.searchsorted(bounds, start + run_words), len(start))], last)
    begin = bounds[np.maximum(np.searchsorted(bounds, last - run_words, side="right") - 1, 0)]
    hashes = words.hash_words(np.maximum(np.minimum(start, begin), first), end)
    return article, np.diff(bounds), mix(hashes ^ mix(hosts[article]))


def _article_suffixes(run_words: int):
    """Sort the suffixes that begin with a block and give each beginning once for an article."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, articles, row = batch.column("host").to_numpy(), batch.column("article").to_numpy(), 0
            for data, offsets in pieces(batch.column("stream")):
                words = split_words(data, offsets)
                here = slice(row, row + words.texts)
                text, _, beginning = _block_suffixes(words, hosts[here].astype(np.uint64), run_words)
                owner, host = articles[here][text], hosts[here][text]
                order = np.lexsort((owner, beginning))
                beginning, owner, host = beginning[order], owner[order], host[order]
                new = np.ones(len(order), dtype=bool)
                new[1:] = (beginning[1:] != beginning[:-1]) | (owner[1:] != owner[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(host[new]), pa.array(beginning[new].view(np.int64)), pa.array(owner[new])], names=["host", "beginning", "article"])
                row += words.texts

    return sort


def _blocks_among(articles: pa.Array, hosts: pa.Array, known: pa.Array, run_words: int) -> Iterator[tuple[int, Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """A piece of articles at a time: its first row and words, and each block's article, words, beginning and whether that is a known one."""
    hosts, known, row = hosts.to_numpy(zero_copy_only=False).astype(np.uint64), np.unique(known.flatten().to_numpy(zero_copy_only=False)).astype(np.int64), 0
    for data, offsets in pieces(articles):
        words = split_words(data, offsets)
        article, size, beginning = _block_suffixes(words, hosts[row : row + words.texts], run_words)
        beginning = beginning.view(np.int64)
        yield row, words, article, size, beginning, np.isin(beginning, known)
        row += words.texts


def _lesser_parts(run_words: int):
    """The common blocks of each article that is mostly other text."""

    def find(articles: pa.Array, hosts: pa.Array, common: pa.Array) -> pa.Array:
        found = []
        for _, words, article, size, beginning, known in _blocks_among(articles, hosts, common, run_words):
            lesser = np.bincount(article, size * known, words.texts) * 2 < words.counts()
            first = np.searchsorted(article, np.arange(words.texts + 1))
            known &= lesser[article]
            found += [beginning[a:b][known[a:b]] for a, b in zip(first, first[1:])]
        return pa.array(found, pa.list_(pa.int64()))

    return find


def _without_notices(run_words: int):
    def clean(articles: pa.Array, hosts: pa.Array, notices: pa.Array) -> pa.Array:
        texts = articles.to_pylist()
        for row, words, article, _, _, notice in _blocks_among(articles, hosts, notices, run_words):
            first = np.searchsorted(article, np.arange(words.texts + 1))
            for i in np.unique(article[notice]):
                blocks = texts[row + i].split("\n")
                texts[row + i] = "\n".join(block for block, left_out in zip(blocks, notice[first[i] : first[i + 1]]) if not left_out)
        return pa.array(texts, pa.string())

    return clean


def site_notices(articles: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Each host's ``notices``, as hashed beginnings of blocks.

    ``articles`` has host (a hash) and stream, the article with a block a line.
    Over half of the host's different articles have a notice, and
    ``NOTICE_ARTICLES`` at least. Most of these are mostly other text: where
    common blocks are the greater part, articles are versions of one story.
    """
    articles = articles.select("host", "stream", F.xxhash64("host", "stream").alias("article"))
    suffixes = articles.mapInArrow(_article_suffixes(run_words), "host long, beginning long, article long")
    having = suffixes.groupBy("host", "beginning").agg(F.count_distinct("article").alias("having")).filter(F.col("having") >= NOTICE_ARTICLES)
    hosts = articles.groupBy("host").agg(F.count_distinct("article").alias("articles"))
    # Stored, common blocks are known to be few and go to the articles, not the articles to them.
    common = stored(having.join(hosts, "host").filter(F.col("having") * 2 > F.col("articles")).drop("articles"), "common-blocks")
    of_host = common.groupBy("host").agg(F.collect_list("beginning").alias("common"))
    lesser = articles.join(of_host, "host").select("host", "article", F.arrow_udf(_lesser_parts(run_words), "array<long>")("stream", "host", "common").alias("lesser"))
    lesser = lesser.select("host", "article", F.explode("lesser").alias("beginning")).groupBy("host", "beginning").agg(F.count_distinct("article").alias("lesser"))
    notices = common.join(lesser, ["host", "beginning"]).filter(F.col("lesser") * 2 > F.col("having"))
    return stored(notices.groupBy("host").agg(F.collect_list("beginning").alias("notices")), "site-notices")


def main_text(pages: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """Each page's main text: page_id, url, text and n_chars.

    ``pages`` has page_id, url and html. Blocks are joined by line ends. An
    article gives its blocks, less the notices that most articles of the host
    have; a headline that stands in many menus is no notice, as only articles
    count. A page without an article gives its unmarked blocks, less those made
    of runs of ``run_words`` or more words that a different page of the host
    also has outside its article. A null or empty html gives an empty text.
    Pages with the same article, or the same unmarked blocks, are no evidence
    against each other, whatever menus and adverts surround them.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#]*)", 1))
    split = stored(pages.select("page_id", "url", F.xxhash64(host).alias("host"), page_blocks("html").alias("blocks")), "page-blocks")
    has_article = F.size("blocks.article") > 0
    open_text = F.concat_ws(" ", "blocks.open")
    outside = split.withColumn("stream", F.concat_ws(" ", F.when(has_article, F.lit(None)).otherwise(F.col("blocks.open")), "blocks.marked"))
    outside = outside.withColumn("page", F.xxhash64("host", F.when(has_article, F.col("stream")).otherwise(open_text)))
    streams = outside.select("host", "stream", "page")
    beginnings = streams.mapInArrow(_suffixes(run_words), SORTED)
    repeated = in_several(beginnings).select("beginning")
    unmarked = outside.filter(~has_article).select("host", open_text.alias("stream"), "page").distinct()
    places = unmarked.mapInArrow(_places(run_words), "beginning long, page long, place long")
    covered = places.join(repeated, "beginning").groupBy("page").agg(F.collect_set("place").alias("places"))

    articles = split.filter(has_article).select("page_id", "url", "host", F.concat_ws("\n", "blocks.article").alias("stream"))
    noticed = articles.join(site_notices(articles, run_words), "host", "left")
    cleaned_article = F.arrow_udf(_without_notices(run_words), "string")(F.when(F.col("notices").isNotNull(), F.col("stream")), "host", "notices")
    whole = noticed.select("page_id", "url", F.coalesce(cleaned_article, "stream").alias("text"))
    rest = outside.filter(~has_article).join(covered, "page", "left")
    cleaned = rest.select("page_id", "url", F.arrow_udf(_unique_texts, "string")("blocks.open", "places").alias("text"))
    return whole.unionByName(cleaned).withColumn("n_chars", F.length("text").cast("long"))
