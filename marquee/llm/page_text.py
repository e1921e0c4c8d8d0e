"""The main text of web pages, without the parts that a site repeats on every page.

Elements whose name, role or class marks them as navigation, advertising, comments and
the like are left out. What is not marked is found by repetition: the subtrees of every
page are hashed and counted for each host, and subtrees that recur on many different
pages of a host are removed as its template. Paragraphs and headings inside an article
are never counted, so articles that a site publishes several times keep their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.distribution import materialize

#: A subtree is part of a host's template if it is on so many different pages of it,
LEAST_PAGES = 5
#: and on this share of them.
LEAST_SHARE = 0.3

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_LEFT_OUT = set("head title script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split())
_FLOW = set("p h1 h2 h3 h4 h5 h6 blockquote pre li ol ul dl dt dd table thead tbody tfoot tr td th figure figcaption".split())
_BLOCK = _FLOW | set("html body div section article main header address details summary hr center".split()) | _LEFT_OUT
_ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
_MARKS = set(
    "ad ads advert adverts advertisement advertisements sponsor sponsored promo banner cookie cookies consent gdpr notice notices newsletter subscribe popup modal "
    "comment comments disqus replies sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share sharing social related".split()
)
_HEADERS = {"header", "masthead"}
#: Parts of a class name that tell what is around an element or missing, not what it is.
_ABOUT = set("no not without with has is show hide".split())
#: A comment, a tag (closing mark, name, attributes) or a declaration; an unclosed one runs to the end.
#: Quotes count only where a value begins.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements whose content is not markup.
_RAW = {tag: re.compile(f"</{tag}[\\s/>]", re.IGNORECASE) for tag in ("script", "style", "textarea", "title", "iframe", "noscript")}
#: Open elements that a new one of the same kind ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


def _named(names: str, marks: set[str], whole: bool) -> bool:
    """Whether a class or id is one of ``marks`` or, unless ``whole``, has one as a part (``menu-left``, not ``no-menu``)."""
    for name in names.lower().split():
        parts = set(re.split(r"[_-]+", name))
        if name in marks or (not whole and parts & marks and not parts & _ABOUT):
            return True
    return False


class _Element:
    __slots__ = ("tag", "left_out", "level", "digest", "blocks", "filled")

    def __init__(self, tag: str, left_out: bool, level: int, blocks: int):
        self.tag, self.left_out, self.level, self.blocks, self.filled = tag, left_out, level, blocks, False
        self.digest = blake2b(tag.encode(), digest_size=8)


class Page:
    """The blocks of text of a page, and its subtrees as (hash, first block, block after the last)."""

    def __init__(self, html: str):
        self.blocks: list[tuple[int, str]] = []  # level: 2 in an article, 1 in the main part, 0 elsewhere
        self.subtrees: list[tuple[int, int, int]] = []
        self._open, self._text = [_Element("", False, 0, 0)], []
        self._read(html)
        self._flush()
        while len(self._open) > 1:
            self._end()

    def _read(self, html: str) -> None:
        place = 0
        while markup := _MARKUP.search(html, place):
            self._add(html[place : markup.start()])
            place = markup.end()
            closing, tag, attributes = markup.groups()
            if tag:
                tag = tag.lower()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
                    if tag in _RAW:
                        end = _RAW[tag].search(html, place)
                        place = end.start() if end else len(html)
        self._add(html[place:])

    def _add(self, text: str) -> None:
        if text and not self._open[-1].left_out:
            self._text.append(unescape(text) if "&" in text else text)

    def _flush(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            self._text = []
            if text:
                self.blocks.append((self._open[-1].level, text))
                self._open[-1].digest.update(text.encode("utf-8", "replace"))
                self._open[-1].filled = True

    def _end(self) -> None:
        element = self._open.pop()
        above = self._open[-1]
        if element.filled:
            digest = element.digest.digest()
            above.digest.update(digest)
            above.filled = True
            inside = element.tag in _FLOW if element.level == 2 else element.tag in ("html", "body", "main")
            if element.tag in _BLOCK and element.tag != "article" and not inside:
                self.subtrees.append((int.from_bytes(digest, "little", signed=True), element.blocks, len(self.blocks)))

    def _close_until(self, tags: set[str], within: set[str]) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            tag = self._open[k].tag
            if tag in tags:
                self._flush()
                while len(self._open) > k:
                    self._end()
                return
            if tag in within:
                return

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK:
            self._close_until({"p"}, _BLOCK - {"p"})
            if tag in _ENDS:
                self._close_until(_ENDS[tag], {"ul", "ol", "dl", "table"})
            self._flush()
        if tag in _VOID:
            if tag == "br":
                self._text.append(" ")
            return
        above = self._open[-1]
        level = 2 if tag == "article" else max(above.level, 1) if tag == "main" else above.level
        left_out = above.left_out or tag in _LEFT_OUT or (tag == "header" and level == 0)
        if len(attributes) > 3 and not left_out and tag not in ("html", "body", "main"):
            own = {name.lower(): a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes)}
            names = f"{own.get('class', '')} {own.get('id', '')}"
            left_out = (
                "hidden" in own or own.get("role", "").lower() in _ROLES
                or _named(names, _MARKS, tag == "article") or (level == 0 and _named(names, _HEADERS, False))
                or "display:none" in own.get("style", "").replace(" ", "").lower()
            )
        if left_out and not above.left_out and tag not in _BLOCK:
            self._text.append(" ")
        self._open.append(_Element(tag, left_out, level, len(self.blocks)))

    def _close(self, tag: str) -> None:
        if tag in _BLOCK:
            self._flush()
        if any(e.tag == tag for e in self._open):
            while self._open[-1].tag != tag:
                self._end()
            self._end()

    def text(self, template: set[int] = frozenset()) -> str:
        """The blocks of the main part, or else of the articles, less the template.

        Where these hold less than half of the text, as with a teaser in an article
        element, it is the blocks of the whole page.
        """
        gone: set[int] = set()
        for digest, begin, end in self.subtrees:
            if digest in template:
                gone.update(range(begin, end))
        left = [b for k, b in enumerate(self.blocks) if k not in gone]
        least = 1 if any(level == 1 for level, _ in left) else 2
        inner = [text for level, text in left if level >= least]
        if 2 * sum(map(len, inner)) < sum(len(text) for _, text in left):
            inner = [text for _, text in left]
        return "\n\n".join(inner)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hosts, pages, digests = [], [], []
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            page = Page(html or "")
            key = int.from_bytes(blake2b(page.text().encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
            found = {0, *(digest for digest, _, _ in page.subtrees)}  # 0 counts the pages themselves
            hosts += [host] * len(found)
            pages += [key] * len(found)
            digests += found
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(digests, pa.int64())], ["host", "page", "subtree"])


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the hashes of the subtrees that recur on many different pages of a host.

    ``pages`` has the columns host and html. Pages with the same text count once. As every
    listed subtree is on a fixed share of a host's pages, the lists are no longer than a few pages'.
    """
    found = pages.filter("host IS NOT NULL").mapInArrow(_subtrees, "host string, page long, subtree long").distinct()
    counts = materialize(found.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages")))
    total = counts.filter("subtree = 0").select("host", F.col("pages").alias("all"))
    often = counts.filter(f"subtree <> 0 AND pages >= {LEAST_PAGES}").join(total, "host").filter(F.col("pages") >= LEAST_SHARE * F.col("all"))
    return often.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates = batch.column("template").to_pylist()
        texts = [Page(html or "").text(set(t or ())) for html, t in zip(batch.column("html").to_pylist(), templates, strict=True)]
        texts = [t.encode("utf-8", "replace").decode() for t in texts]
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url, text (blocks joined by empty lines), n_chars.

    A NULL or empty page has an empty text. A page without a host has no template.
    Other columns are ignored.
    """
    host = F.lower(F.nullif(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = materialize(site_templates(pages.select("host", "html")))
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        _texts, "page_id long, url string, text string, n_chars long"
    )
