"""The main text of web pages: what is left when the furniture of a site is taken away.

Pages are read into trees of elements.  Three things tell furniture:

* The site.  Each block's subtree gets a digest of its names and words; one that at
  least half of a host's different pages hold is part of the site's template.
  Copies of a page count once, so an article that was published many times is no
  template.  A host has few such subtrees: twice the blocks of a mean page at most.
* The element.  Menus, footers, forms, scripts and the like have tags, classes, ids or
  roles that say so, and a list of nothing but links is a menu.
* The article.  If a page marks it, everything around it goes.

The page's text is that of the blocks left over.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator, Set
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.texts import chunks, frozen
from tillroll.sources.tables import read_table

#: A subtree is part of a template if this share of a host's different pages hold it, and so many at least.
SHARE = 0.5
LEAST_PAGES = 5
#: The pages of a host meet its template under so many keys.
_SALTS = 32

# Elements whose content is no markup; it is read up to their end tag and dropped.
_RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
# Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that stand on lines of their own.
_BLOCKS = _HEADINGS | frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form head header hgroup hr html legend li main menu nav ol optgroup option p pre search
    section select summary table tbody tfoot thead tr ul""".split())
# Which open elements a start tag ends, and the elements beyond which it ends none.
_ENDS = {"li": ("li", "ul ol menu dir"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
         "td": ("td th", "tr table"), "th": ("td th", "tr table"), "tbody": ("thead tbody", "table"),
         "tfoot": ("thead tbody", "table"), "option": ("option", "select")}
_ENDS = {tag: (frozenset(ended.split()), frozenset(beyond.split())) for tag, (ended, beyond) in _ENDS.items()}
_ENDS |= {tag: (frozenset({"p"}), _BLOCKS - {"p"} | {"button", "object", "td", "th"}) for tag in _BLOCKS - _ENDS.keys()}
# Elements that are furniture, and words in a class, an id or a role that say so.
_FURNITURE = frozenset("aside audio button canvas dialog fieldset footer form head menu nav object search select svg video".split())
_NAMES = frozenset("""ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu menubar modal nav navbar
    navigation newsletter notice notification outbrain pagination paywall popup promo promotion related respond search
    share sharing sidebar social sponsor sponsored subscribe subscription taboola toolbar widget""".split())
# Words that turn such a name round, as in "has-sidebar" and "ad-free".
_TURNED = frozenset("free has no with without".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]*[a-z]+|[A-Z]+")


class Page:
    """The tree of a page: tag, names, parent and content of each element, in document order.

    The content of an element is a list of texts and of the numbers of its child elements.
    """

    def __init__(self, source: str):
        self.tags, self.names, self.parents = ["html"], [frozenset()], [-1]
        self.content: list[list[str | int]] = [[]]
        self._open = [0]
        at = 0
        while token := _TOKEN.search(source, at):
            self._text(source[at:token.start()])
            at = token.end()
            tag = (token[2] or "").lower()
            if token[1]:
                self._close(tag)
            elif tag in _RAW:
                end = re.compile(rf"</{tag}(?![^\s/>])[^>]*(?:>|\Z)", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag == "br":
                self._text(" ")
            elif tag and tag not in _VOID:
                self._start(tag, token[3])
        self._text(source[at:])

    def _text(self, text: str) -> None:
        if text:
            self.content[self._open[-1]].append(html.unescape(text))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _ENDS:
            ended, beyond = _ENDS[tag]
            self._close_first(ended, beyond)
        self.content[self._open[-1]].append(len(self.tags))
        self.parents.append(self._open[-1])
        self._open.append(len(self.tags))
        self.tags.append(tag)
        self.names.append(frozenset(w.lower() for value in _NAMED.findall(attributes) for w in _WORD.findall(value)))
        self.content.append([])

    def _close(self, tag: str) -> None:
        self._close_first({tag}, _BLOCKS if tag not in _BLOCKS else frozenset())

    def _close_first(self, tags: Set[str], beyond: Set[str]) -> None:
        """End the innermost open element of these tags, unless one of ``beyond`` is open within it."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                del self._open[depth:]
                return
            if tag in beyond:
                return

    def digests(self) -> list[int]:
        """A 64-bit digest of the tags, names and words in each element's subtree, 0 where there are no words."""
        found = [0] * len(self.tags)
        for i in range(len(self.tags) - 1, -1, -1):
            parts = [found[part] if isinstance(part, int) else " ".join(part.split()) for part in self.content[i]]
            if any(parts):
                label = (self.tags[i], *sorted(self.names[i]), *(p for p in parts if p))
                found[i] = int.from_bytes(blake2b(repr(label).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
        return found

    def blocks(self) -> list[int]:
        """Digests of the subtrees that a template may consist of: blocks with words, but for headings."""
        return [d for tag, d in zip(self.tags, self.digests()) if d and tag in _BLOCKS and tag not in _HEADINGS]

    def _is_menu(self, i: int) -> bool:
        """Whether an element's words are all in links, of which there are three or more."""
        links, todo = 0, [i]
        while todo:
            for part in self.content[todo.pop()]:
                if isinstance(part, str):
                    if part.strip():
                        return False
                elif self.tags[part] == "a":
                    links += 1
                else:
                    todo.append(part)
        return links >= 3

    def _furniture(self, template: Set[int]) -> list[bool]:
        """Which elements are furniture by template, tag or names."""
        digests = self.digests() if template else [0] * len(self.tags)
        heading = [tag == "h1" for tag in self.tags]
        for i in range(len(self.tags) - 1, 0, -1):
            heading[self.parents[i]] |= heading[i]
        return [i > 0 and tag != "body" and (
            (digest in template and tag in _BLOCKS and tag not in _HEADINGS)
            or (tag in _FURNITURE and not (tag == "form" and heading[i]))
            or (not names.isdisjoint(_NAMES) and names.isdisjoint(_TURNED)))
            for i, (tag, names, digest) in enumerate(zip(self.tags, self.names, digests))]

    def main_text(self, template: Set[int] = frozenset()) -> str:
        """The text of the article without furniture: blocks in order, one per line, with single spaces inside."""
        drop = self._furniture(template)
        for i in range(1, len(drop)):
            drop[i] |= drop[self.parents[i]]
        kinds = [tag == "article" or {"article", "body"} <= names for tag, names in zip(self.tags, self.names)]
        if not any(k and not d for k, d in zip(kinds, drop)):
            kinds = [tag == "main" or "main" in names for tag, names in zip(self.tags, self.names)]
        roots = [i for i, (k, d) in enumerate(zip(kinds, drop)) if k and not d]
        if not roots:
            roots = [0]
            drop = [d or tag == "header" or "header" in names or (tag in ("ul", "ol", "div", "table", "p") and self._is_menu(i))
                    for i, (d, tag, names) in enumerate(zip(drop, self.tags, self.names))]
        lines: list[str] = []
        line: list[str] = []
        done = -1

        def end_line() -> None:
            if words := " ".join("".join(line).split()):
                lines.append(words)
            line.clear()

        for root in roots:
            if root <= done:
                continue
            todo: list[str | int | None] = [root]
            while todo:
                part = todo.pop()
                if part is None:
                    end_line()
                elif isinstance(part, str):
                    line.append(part)
                elif not drop[part]:
                    done = max(done, part)
                    if self.tags[part] in _BLOCKS:
                        end_line()
                        todo.append(None)
                    elif self.tags[part] in ("td", "th"):
                        line.append(" ")
                    todo += reversed(self.content[part])
            end_line()
        return "\n".join(lines)


def host(url: Column) -> Column:
    """The host that a URL names, in lower case; null if there is none."""
    found = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", found)


def site_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``, the digests of the subtrees that recur across its pages."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found = []
                for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist()):
                    found.append(sorted(set(Page(chunk.data[a:b].tobytes().decode()).blocks())))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.n), pa.array(found, pa.list_(pa.int64()))], ["host", "blocks"])

    named = pages.select(host(F.col("url")).alias("host"), "html").filter("host is not null")
    blocks = named.mapInArrow(read, "host string, blocks array<long>").filter("size(blocks) > 0")
    # One row for all copies of a page.
    different = frozen(blocks.groupBy("host", F.xxhash64("blocks").alias("page")).agg(F.first("blocks").alias("blocks"))
                       .select("host", "blocks"), "page-blocks")
    sizes = different.groupBy("host").agg(F.count("*").alias("pages")).filter(F.col("pages") >= LEAST_PAGES)
    counts = (different.select("host", F.explode("blocks").alias("block")).groupBy("host", "block").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= LEAST_PAGES))
    return (counts.join(sizes, "host").filter(F.col("n") >= SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list("block").alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: page_id, url and ``text``, the page's main text.

    Blocks of text are joined by a line feed; white space inside them, line
    breaks included, is one space, and character references are decoded.  A
    null or empty page, or one that is all furniture, has an empty text.  Pages whose url
    is null or names no host belong to no site, so only their elements and
    article marks count.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                part = batch.slice(chunk.first, chunk.n)
                texts = [Page(chunk.data[a:b].tobytes().decode()).main_text(frozenset(template or ())) for a, b, template in
                         zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), part.column(3).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    templates = frozen(site_templates(pages), "site-templates").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host(F.col("url")).alias("host"),
                        F.pmod(F.xxhash64("page_id"), F.lit(_SALTS)).cast("int").alias("salt"))
    return (rows.join(templates, ["host", "salt"], "left").select("page_id", "url", "html", "template")
            .mapInArrow(read, "page_id long, url string, text string"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
