"""Extract the main text of web pages.

Markup settles most of a page: text inside an article is its content, and
menus, headers, footers, adverts, forms, comments and the like outside or
inside it are not. What no markup settles, the pages of the same host do.
Their token streams outside articles are put into one suffix array per
host; where suffixes of many different pages begin alike for several
tokens, the site repeats itself. Blocks that such tokens cover as a whole,
and long runs of them, are boilerplate. Other unmarked text stays, ordinary
phrases included. Many is three different pages, however large the host is;
the same page under several addresses is one page.
Text inside an article stays even if other pages repeat it.

Only equal beginnings of a set length matter, so the suffix array is never
sorted deeper: suffixes are grouped by host and first tokens, each group
counts its pages, and a host with a third of all pages is
spread over as many tasks as any other rows.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.llm.common import column, stored

SHARED_TOKENS = 8
SHARING_PAGES = 3
# Repeated tokens in a row that are boilerplate even inside a block with text of its own.
LONG_RUN = 40
# Elements without text of their own, or whose text is never part of an article.
DROPPED = set("head title script style noscript template svg math iframe object canvas nav footer aside form "
              "button select textarea dialog menu".split())
CONTENT = {"article", "main"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu form".split())
# Class names and ids that mark text as not part of an article.
MARKS = set("ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent "
            "gdpr notice popup modal overlay newsletter subscribe signup sidebar menu nav navbar navigation "
            "breadcrumb breadcrumbs footer comment comments disqus replies related share sharing social "
            "ad-banner ad-container ad-slot ad-unit adsbygoogle comment-list comments-area cookie-banner cookie-consent "
            "cookie-notice disqus_thread main-menu main-nav nav-menu newsletter-signup related-posts share-buttons "
            "site-footer site-nav social-links social-share".split())
# Those of them that an article also uses for parts of its own.
WORDS_OF_ARTICLES = {"menu", "notice", "banner", "overlay", "footer"}
HEADERS = {"header", "site-header", "page-header"}
SPACE = re.compile(r"[ \t-\r]+")
UNFINISHED_TAG = re.compile("<[A-Za-z/!?]")


class _Page(HTMLParser):
    """Collects the blocks of a page as (kind, mark, text); kinds are content, buried, dropped and open.

    Buried is an article inside a dropped element, such as a form around the
    whole page or a menu that was never closed. It is the page's content if
    there is no other, else a teaser.

    A mark is the innermost element around the text whose class or id says
    that it is no content. That is void if an article turns up inside.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, int]]] = []
        self.blocks: list[tuple[str, int, str]] = []
        self.run: list[str] = []
        self.outer = [0]  # the mark around each mark; 0 stands for none
        self.void: set[int] = set()
        self.state = ("open", 0)
        self.opened: Counter[str] = Counter()

    def flush(self) -> None:
        text = SPACE.sub(" ", "".join(self.run)).strip(" ")
        if text:
            self.blocks.append((*self.state, text))
        self.run = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.run.append(" ")
        elif tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        if tag == "p" and self.stack and self.stack[-1][0] == "p":
            self._leave(len(self.stack) - 1)
        state = self._state_of(tag, attrs)
        self.stack.append((tag, self.state))
        self.opened[tag] += 1
        if state != self.state:
            self.flush()
            self.state = state

    def _state_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[str, int]:
        kind, mark = self.state
        if kind == "dropped" and tag in CONTENT and not self.opened["article"]:
            return "buried", 0
        if kind == "dropped" or tag in ("html", "body"):
            return self.state
        given = dict(attrs)
        if (tag in DROPPED or (given.get("role") or "").lower() in ROLES or "hidden" in given
                or (kind == "open" and tag == "header")):
            return "dropped", mark
        # An article inside another is a comment on it, so it is no reason to keep a marked element.
        if tag in CONTENT and kind != "buried" and not self.opened["article"]:
            while mark > 0:
                self.void.add(mark)
                mark = self.outer[mark]
            return "content", 0
        own = kind in ("content", "buried")
        names = set(f"{given.get('class') or ''} {given.get('id') or ''}".lower().split())
        if names & (MARKS - WORDS_OF_ARTICLES if own else MARKS) or (kind == "open" and names & HEADERS):
            self.outer.append(mark)
            return kind, len(self.outer) - 1
        return self.state

    def settled(self) -> list[tuple[str, str]]:
        """The blocks as (kind, text), once the whole page is read."""
        dropped = [False]
        for mark in range(1, len(self.outer)):
            dropped.append(mark not in self.void or dropped[self.outer[mark]])
        blocks = [("dropped" if dropped[mark] else kind, text) for kind, mark, text in self.blocks]
        buried = "dropped" if any(kind == "content" for kind, _ in blocks) else "content"
        return [(buried if kind == "buried" else kind, text) for kind, text in blocks]

    def _leave(self, depth: int) -> None:
        state = self.stack[depth][1]
        self.opened.subtract(tag for tag, _ in self.stack[depth:])
        del self.stack[depth:]
        if state != self.state:
            self.flush()
            self.state = state

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if self.opened[tag] > 0:
            self._leave(next(i for i in range(len(self.stack) - 1, -1, -1) if self.stack[i][0] == tag))

    def handle_data(self, data: str) -> None:
        self.run.append(data)


def without_loose_ends(html: str) -> str:
    """The page without marks that open a comment or section which never ends; what follows them stays.

    The parser would search the rest of the page for each of them. A tag that
    the end of the page cuts off is no text.
    """
    for opening, closing in (("<!--", "-->"), ("<![", "]>")):
        last = html.rfind(closing) + 1
        html = html[:last] + html[last:].replace(opening, " ")
    cut = UNFINISHED_TAG.search(html, html.rfind(">") + 1)
    return html[:cut.start()] if cut else html


def page_blocks(html: str) -> list[tuple[str, str]]:
    page = _Page()
    page.feed(without_loose_ends(html))
    page.close()
    page.flush()
    return page.settled()


def _host(url: str | None) -> str:
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def _number(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _suffix_keys(tokens: list[str]) -> list[int]:
    """A number for the first tokens of each suffix that is long enough."""
    return [_number(" ".join(tokens[i:i + SHARED_TOKENS])) for i in range(len(tokens) - SHARED_TOKENS + 1)]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's host, text in blocks, and suffixes outside articles.

    ``places`` has the place of a block's first token in the tokens outside
    articles, and null for blocks that stay. ``content`` is the same for
    pages that say the same apart from dropped text.
    """
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            hosts, contents, texts, places, keys = [], [], [], [], []
            for url, html in zip(part.column("url").to_pylist(), part.column("html").to_pylist()):
                blocks = page_blocks(html or "")
                said, starts, outside = [], [], []
                for kind, text in blocks:
                    if kind != "dropped":
                        said.append(text)
                        starts.append(None if kind == "content" else len(outside))
                    if kind != "content":
                        outside += text.split(" ")
                hosts.append(_host(url))
                contents.append(_number("\n".join(said)))
                texts.append(said)
                places.append(starts)
                keys.append(_suffix_keys(outside))
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(hosts, pa.string()), pa.array(contents, pa.int64()),
                 pa.array(texts, pa.list_(pa.string())), pa.array(places, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64()))],
                ["page_id", "url", "host", "content", "blocks", "places", "suffixes"])


def _own_text(text: str, start: int, covered: set[int]) -> str:
    """A block without what the site repeats: all of it, or its long runs."""
    tokens = text.split(" ")
    kept: list[str] = []
    for repeated, run in itertools.groupby(enumerate(tokens, start), lambda token: token[0] in covered):
        said = [token for _, token in run]
        if not repeated or len(said) < min(LONG_RUN, len(tokens)):
            kept += said
    return " ".join(kept)


def _unique_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for blocks, places, shared in zip(*(batch.column(c).to_pylist() for c in ("blocks", "places", "shared"))):
            covered = {i + k for i in shared or [] for k in range(SHARED_TOKENS)}
            own = [text if start is None else _own_text(text, start, covered) for text, start in zip(blocks, places)]
            texts.append(" ".join(text for text in own if text))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Every page's ``page_id``, ``url`` and ``text``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space in page order. A null page and
    one without main text give an empty text; a null url is a host of its
    own. Repeated rows give a row each, and an empty table an empty result.
    """
    slim = pages.select(column("page_id").cast("long").alias("page_id"), column("url").alias("url"),
                        column("html").alias("html"))
    parsed = stored(slim.mapInArrow(_parsed, "page_id long, url string, host string, content long, blocks array<string>, "
                                             "places array<int>, suffixes array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "parsed-pages")
    is_open = F.exists("places", lambda place: place.isNotNull())
    settled, unsettled = parsed.where(~is_open), parsed.where(is_open)
    different = parsed.groupBy("host", "content").agg(F.min("row").alias("row"))
    recurring = (parsed.join(different.select("row"), "row", "left_semi")
                 .select("host", F.explode(F.array_distinct("suffixes")).alias("suffix"))
                 .groupBy("host", "suffix").agg(F.count("*").alias("pages")).where(F.col("pages") >= SHARING_PAGES))
    shared = (unsettled.select("row", "host", F.posexplode("suffixes").alias("at", "suffix"))
              .join(recurring, ["host", "suffix"])
              .groupBy("row").agg(F.collect_list("at").alias("shared")))
    own = (unsettled.join(shared, "row", "left").select("page_id", "url", "blocks", "places", "shared")
           .mapInArrow(_unique_text, "page_id long, url string, text string"))
    return settled.select("page_id", "url", F.array_join("blocks", " ").alias("text")).unionByName(own)
