"""The main text of web pages, with a style tree for each site.

A page is a tree of tags. Laid over each other, the pages of one site form a
style tree. The entropy of what a branch holds over the site's pages, and of
how it is built, measures its importance: a branch that says the same on every
page is part of the site's frame; one that differs is content.

Names are a hint. Menus and adverts change from page to page, but are built
alike everywhere and hold little of the text. So a branch that its tag, class,
id or role calls a menu, a footer, an advert and so on only counts as content
if it is built differently on each page and holds much of the site's text, or
if it holds the page's article. Forms, scripts and reader comments always go:
comments are as varied as articles, so no statistics tell them apart.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.storage import saved

#: Branches that are never read.
UNREAD_TAGS = frozenset("head title script style noscript template form button select option textarea input iframe object svg canvas dialog".split())
#: Tags that hint at frame, as does a header outside the article.
FRAME_TAGS = frozenset("nav footer aside menu".split())
#: Names of reader comments.
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
#: Classes, ids and roles that hint at frame hold one of these words, and nothing else but words of place or shape.
FRAME_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb breadcrumbs sidebar footer masthead "
    "cookie cookies consent gdpr notice notices notification popup modal overlay newsletter subscribe signup login share sharing social related recommended "
    "pagination pager search toolbar widget widgets contentinfo complementary dialog".split()
)
PLACE_WORDS = frozenset(
    "site page post article entry user users reader readers main primary secondary global left right top bottom upper lower slot box area section container wrapper wrap "
    "block bar inner outer list item items unit group holder panel zone thread links buttons".split()
)
#: Tags that hold the article; a header inside is part of it.
MAIN_TAGS = frozenset(("article", "main"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags inside a line of text: they don't separate words and aren't branches of their own.
INLINE_TAGS = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var".split())
#: An open tag of the first kind ends where one of the second begins.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())

#: A branch below this importance, from 0 to 1, belongs to the frame.
LOW_IMPORTANCE = 0.3
#: What a branch's name suggests weighs as much as so many pages.
NAME_WEIGHT = 2
#: A branch named as frame that has so many times the text outside it holds the article, even without a tag that says so.
MOST_TEXT = 10
#: Parts of a page: text outside branches that hint at frame, and text that is never read. The branches that hint at frame count from 1.
OUTSIDE, UNREAD = 0, -1


class Part:
    """What a page holds in one branch that hints at frame, or outside them all."""

    def __init__(self, parent: int, in_article: bool, name: str = "", by_tag: bool = False, comments: bool = False) -> None:
        self.parent, self.in_article, self.by_tag, self.comments = parent, in_article, by_tag, comments
        self.branch = _branch(0, name)
        self.own = self.all = 0  # characters without and with the parts inside
        self.article_text = False
        self.tags: set[str] = set()  # outermost tags of an article
        self.style: list[str] = []  # all tags in page order


class Open(NamedTuple):
    """An open tag, and what it means for the text in it."""

    tag: str
    branch: int
    part: int
    in_article: bool
    content: bool  # an article or main part, or right in one without a name that hints at frame


class Block(NamedTuple):
    """A stretch of text between two tags that aren't inline, in pieces with the part each lies in."""

    branch: int
    content: bool
    pieces: list[tuple[int, str]]

    def text(self, kept: set[int]) -> str:
        return " ".join("".join([text for part, text in self.pieces if part in kept]).split())


def _branch(above: int, name: str) -> int:
    """A number for the branch ``name`` below the branch ``above``."""
    return int.from_bytes(blake2b(f"{above}/{name}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


class PageParser(HTMLParser):
    """Collects the blocks of a page; the time it takes grows with the page's length alone."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts = [Part(UNREAD, False)]
        self.open = [Open("", 0, OUTSIDE, False, False)]
        self.levels = [0]  # where in ``open`` the tags stand that aren't inline
        self.places: dict[str, list[int]] = {}  # where each tag stands
        self.text: list[tuple[int, str]] = []
        self.blocks: list[Block] = []
        self.inside_main = 0

    def flush(self) -> None:
        if self.text:
            self.blocks.append(Block(self.open[-1].branch, self.open[-1].content, self.text))
            self.text = []

    def pop(self, position: int) -> None:
        if self.levels[-1] >= position:
            self.flush()
        while len(self.open) > position:
            tag = self.open.pop().tag
            self.places[tag].pop()
            self.inside_main -= tag in MAIN_TAGS
            if self.levels[-1] == len(self.open):
                self.levels.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self.text.append((self.open[-1].part, " "))
            return
        was = self.open[self.levels[-1]].tag
        if tag in CLOSED_BY.get(was, ()) or (was == "p" and tag in ENDS_PARAGRAPH) or (was == "head" and tag == "body"):
            self.pop(self.levels[-1])
        above = self.open[-1]
        known, names = dict(attrs), []
        if not known.keys().isdisjoint(("class", "id", "role")):
            names = [_words(x) for k in ("class", "id", "role") for x in (known.get(k) or "").split()]
        hints = {w for x in names if _hints_at_frame(x) for w in x if w in FRAME_WORDS}
        by_tag = tag in FRAME_TAGS or (tag == "header" and not self.inside_main)
        part = above.part
        if tag in UNREAD_TAGS or "hidden" in known:
            part = UNREAD
        elif part != UNREAD and not self.parts[part].by_tag and tag not in ("html", "body", "main") and (by_tag or hints):
            self.parts.append(Part(part, self.inside_main > 0, ".".join([tag, *sorted(hints)]), by_tag, not hints.isdisjoint(COMMENT_WORDS)))
            part = len(self.parts) - 1
        if tag not in INLINE_TAGS:
            self.flush()
        if part != UNREAD:
            self.parts[part].style.append(tag)
        if tag in MAIN_TAGS:
            if part != UNREAD and not self.inside_main:
                self.parts[part].tags.add(tag)
            self.inside_main += 1
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in INLINE_TAGS:
            self.open.append(above._replace(tag=tag, part=part))
            return
        self.levels.append(len(self.open))
        words = sorted({w for x in names for w in x if not w.isdigit()})
        branch = above.branch if tag in ("html", "body") else _branch(above.branch, ".".join([tag, *words]))
        content = tag in MAIN_TAGS or (self.open[self.levels[-2]].tag in MAIN_TAGS and FRAME_WORDS.isdisjoint(words))
        self.open.append(Open(tag, branch, part, above.in_article or tag == "article", content))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Only void tags may close themselves; on others the slash means nothing.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        places = self.places.get(tag)
        # A stray inline end tag doesn't reach out of its block.
        if places and (places[-1] >= self.levels[-1] or tag not in INLINE_TAGS | {"p", "li"}):
            self.pop(places[-1])

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        if at.part != UNREAD:
            self.text.append((at.part, data))
            if size := len(data.strip()):
                part = self.parts[at.part]
                part.own += size
                part.article_text = part.article_text or at.in_article


def _words(name: str) -> list[str]:
    return re.findall(r"[a-z]+|[0-9]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())


def _hints_at_frame(name: list[str]) -> bool:
    """Whether a name says frame: ``left-sidebar`` and ``ad-300`` do, ``has-sidebar`` and ``search-results`` don't."""
    return not FRAME_WORDS.isdisjoint(name) and all(w in FRAME_WORDS or w in PLACE_WORDS or w.isdigit() for w in name)


def _article_parts(parts: list[Part]) -> set[int]:
    """The text outside, and the branches named as frame around the page's article."""
    inside: dict[int, list[int]] = {}
    for i in range(len(parts) - 1, 0, -1):
        part, parent = parts[i], parts[parts[i].parent]
        if not part.by_tag and (part.tags or not part.comments):
            part.all += part.own
            parent.all += part.all
            parent.tags |= part.tags
            inside.setdefault(part.parent, []).append(i)
    at, found, outside, article_text = OUTSIDE, {OUTSIDE}, parts[OUTSIDE].own, parts[OUTSIDE].article_text
    while at in inside:
        at = max(inside[at], key=lambda i: ("main" in parts[i].tags, parts[i].all))
        part = parts[at]
        if "main" not in part.tags:
            # Beside an article with text stand comments and the like, however long.
            elsewhere = article_text and not part.in_article
            if elsewhere or part.all <= outside * (1 if part.tags else MOST_TEXT):
                break
        found.add(at)
        outside += part.own
        article_text = article_text or part.article_text
    return found


def _parsed(html: str | None) -> tuple[list[Block], list[Part], set[int]]:
    """The blocks and parts of a page, and which parts hold its article."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks, parser.parts, _article_parts(parser.parts)


def main_text(html: str | None, frame: set[int]) -> str:
    """The page's text without the branches in ``frame``; if nothing were left, those that don't hint at frame stay."""
    blocks, parts, article = _parsed(html)
    kept = set(article)
    for i, part in enumerate(parts):
        if part.parent in kept and not part.comments and part.branch not in frame:
            kept.add(i)
    texts = [(block.content or block.branch not in frame, block.text(kept)) for block in blocks]
    return " ".join([x for content, x in texts if x and content]) or " ".join([x for x in (block.text(article) for block in blocks) if x])


SEEN = "site string, page long, branch long, hinted boolean, content long, style long, share double"


def _branches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page holds in each branch, how it is built, its share of the text, and a hash that copies of the page have in common."""
    for batch in batches:
        rows: list[tuple] = []
        for site, html in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist(), strict=True):
            blocks, parts, article = _parsed(html)
            held: dict[int, list[str]] = {}
            page = 0
            for block in blocks:
                if text := block.text(article):
                    page = _branch(page, text)
                    # What stands right in an article or main part is content whatever it says.
                    if not block.content:
                        held.setdefault(block.branch, []).append(text)
            rows += [(site, page, branch, False, _branch(0, "\n".join(texts)), len(texts), 0.0) for branch, texts in held.items()]
            whole = sum(part.own for part in parts)
            rows += [(site, page, part.branch, True, 0, _branch(0, " ".join(part.style)), part.own / whole) for i, part in enumerate(parts) if part.own and i not in article]
        schema = pa.schema([("site", pa.string()), ("page", pa.int64()), ("branch", pa.int64()), ("hinted", pa.bool_()), ("content", pa.int64()), ("style", pa.int64()), ("share", pa.float64())])
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def frame_branches(pages: DataFrame) -> DataFrame:
    """Branches of low importance per site of ``pages`` (site, html): site, frame.

    The importance is the entropy of a branch over the site's pages, from 0
    (the same everywhere) to 1 (different everywhere), and for branches that
    hint at frame, that of their build times their share of the text. What the
    name suggests counts like a few more pages, so that a branch seen once or
    twice follows its name. Copies of a page count once, or an article with
    many copies would look like frame. Equal contents are counted before they
    meet, so a site with most of all pages is no burden.
    """
    key = ["site", "branch", "hinted"]
    seen = pages.select("site", "html").mapInArrow(_branches, SEEN)
    once = seen.groupBy(*key, "page", "content", "style").agg(F.max("share").alias("share"))
    counted = saved(once.groupBy(*key, "content", "style").agg(F.count("*").alias("n"), F.sum("share").alias("share")), "style-tree")

    def entropy(what: str) -> DataFrame:
        each = counted.groupBy(*key, what).agg(F.sum("n").alias("n"), F.sum("share").alias("share"))
        both = each.groupBy(*key).agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("weighted"), F.sum("share").alias("share"))
        spread = F.when(F.col("pages") > 1, (F.log("pages") - F.col("weighted") / F.col("pages")) / F.log("pages")).otherwise(0.0)
        return both.select(*key, spread.alias(what), "pages", (F.col("share") / F.col("pages")).alias("share"))

    both = entropy("style").join(entropy("content").select(*key, "content"), key)
    measured = F.when(F.col("hinted"), F.col("style") * F.col("share")).otherwise(F.greatest("content", "style"))
    importance = (F.col("pages") * measured + NAME_WEIGHT * (~F.col("hinted")).cast("int")) / (F.col("pages") + NAME_WEIGHT)
    return both.where(importance < LOW_IMPORTANCE).groupBy("site").agg(F.collect_set("branch").alias("frame"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html): page_id, url, text.

    Blocks follow in page order, joined by single spaces; white space inside
    a block is one space; character references are decoded. A null or empty
    page, or one that is all frame, gives an empty text. Pages without url
    form one site. Repeated rows each give a result. Other columns are ignored.
    """
    site = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1), F.lit(""))
    rows = pages.select("page_id", "url", "html", site.alias("site"))
    frames = saved(frame_branches(rows), "site-frames")

    def extracted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, set(frame or ())) for html, frame in zip(batch.column("html").to_pylist(), batch.column("frame").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return rows.withColumn("page_id", F.col("page_id").cast("long")).join(frames, "site", "left").select("page_id", "url", "html", "frame").mapInArrow(extracted, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
