"""Main text of web pages, without the templates of their sites.

What a site repeats, its menus, notices and footers, recurs as the same piece of
markup on page after page.  Every container element's subtree is hashed and
counted per host, and subtrees that recur on several pages of a host are deleted
wherever they stand.  Boilerplate that is new on each page, or whose host has few
pages, is told by what the markup calls it.  Paragraphs and headings are never
counted: that two articles have one in common doesn't make it a template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<(?P<cut>/?[a-z!?][^>]*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
CONTAINERS = frozenset("address article aside dialog div fieldset figure footer form header main menu nav ol section table ul".split())
BLOCKS = CONTAINERS | frozenset(
    "blockquote body caption dd details dl dt figcaption h1 h2 h3 h4 h5 h6 head hr html li p pre select summary tbody tfoot thead tr".split()
)
SPACES = frozenset("br td th".split())
#: Elements that never hold the article's text, and names that sites give to such elements.
APART = frozenset("aside dialog footer form menu nav".split())
APART_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer login menu modal nav "
    "navbar navigation newsletter notice popup promo recommended related share sharing sidebar signup social sponsored subscribe widget".split()
)
#: What such names are compounded with; "no-sidebar" or "comments-open" tell of a layout or a state instead.
COMPOUNDS = APART_NAMES | frozenset(
    "area bar block bottom box buttons container form global inner left links list main outer page panel posts primary right secondary "
    "section site top wrap wrapper".split()
)
#: Buttons and the like, which hold no text of the article wherever they stand.
CONTROLS = frozenset("button datalist label option select".split())
#: Names that sites give to the element around the article.
MAIN_NAMES = frozenset(
    "main main-content main_content maincontent content-main article article-body article-content entry-content post-body post-content story-body".split()
)
MAIN_SHARE = 0.2  # of a page's text, from which the part that is marked as main is believed
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


def _names_apart(name: str) -> bool:
    """Whether a class or id is a name of parts that never hold the article's text, alone or in a compound."""
    parts = set(re.split(r"[_-]+", name.rstrip("0123456789_-")))
    return not APART_NAMES.isdisjoint(parts) and all(p in COMPOUNDS or p.isdigit() for p in parts)


class Element:
    """A container of a page: what surrounds it, its subtree's hash, and what its markup says of it."""

    __slots__ = ("parent", "name", "apart", "main", "hasher", "hash")

    def __init__(self, parent: Element | None, name: str, apart: int, main: bool):
        self.parent, self.name, self.apart, self.main = parent, name, apart, main
        self.hasher, self.hash = xxhash.xxh64(), None


def read_page(html: str) -> tuple[list[tuple[str, Element]], list[Element]]:
    """The page's blocks that the markup doesn't set apart, each with the element around it, and all elements in page order.

    Time and memory grow with the page's length, however its elements are nested.
    """
    root = Element(None, "", 0, False)
    blocks, elements, text = [], [root], []
    around, open_names = [root], Counter()
    control = False  # inside a button or the like, up to its end or the next block

    def end_block() -> None:
        words = " ".join(unescape("".join(text)).split()) if text else ""
        text.clear()
        if words and not around[-1].apart:
            blocks.append((words, around[-1]))

    def close() -> None:
        element = around.pop()
        open_names[element.name] -= 1
        digest = element.hasher.digest()
        around[-1].hasher.update(digest)
        if element.name not in ("article", "main"):
            element.hash = int.from_bytes(digest, "big", signed=True)

    at = hashed = 0
    for tag in TAG.finditer(html):
        if tag.start() > at and not control:
            text.append(html[at : tag.start()])
        at, name = tag.end(), (tag["name"] or "").lower()
        if name in SPACES:
            text.append(" ")
        if name in CONTROLS:
            control = not tag["end"]
        if name not in BLOCKS:
            continue
        control = False
        end_block()
        if name not in CONTAINERS:
            continue
        if tag["end"]:
            around[-1].hasher.update(html[hashed:at].encode("utf-8", "replace"))
            hashed = at
            while open_names[name]:
                if around[-1].name == name:
                    close()
                    break
                close()
            continue
        around[-1].hasher.update(html[hashed : tag.start()].encode("utf-8", "replace"))
        hashed = tag.start()
        apart, main = around[-1].apart, around[-1].main
        named = {w for groups in NAMES.findall(tag["rest"]) for g in groups for w in g.lower().split()}
        if apart == 1 and not main and name in ("article", "main"):
            apart = 0  # the name around it was one of the layout
        main = main or name in ("article", "main") or (name not in APART and name != "header" and not MAIN_NAMES.isdisjoint(named))
        if name in APART or (name == "header" and not main):
            apart = 2
        elif name != "main" and any(map(_names_apart, named)):
            apart = max(apart, 1)
        around.append(Element(around[-1], name, apart, main))
        elements.append(around[-1])
        open_names[name] += 1
    if not control:
        text.append(html[at:])
    end_block()
    around[-1].hasher.update(html[hashed:].encode("utf-8", "replace"))
    while len(around) > 1:
        close()
    return blocks, elements


def main_blocks(html: str, templates: Collection[int] = ()) -> list[str]:
    """The blocks of a page's main part, without subtrees whose hash is among ``templates``.

    That is what the markup calls the main part, or all the rest if that has the text: a
    short article beside a far longer text is a teaser.
    """
    blocks, elements = read_page(html)
    deleted = set()
    for element in elements if templates else ():
        if element.hash in templates or element.parent in deleted:
            deleted.add(element)
    blocks = [(words, element.main) for words, element in blocks if element not in deleted]
    size = sum(len(words) for words, _ in blocks)
    main = sum(len(words) for words, is_main in blocks if is_main) >= MAIN_SHARE * size
    return [words for words, is_main in blocks if is_main == main]


def main_texts(pages: DataFrame, min_pages: int = 5, min_share: float = 0.05) -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    White space inside a block becomes one space and blocks are joined by line
    breaks.  Bytes that aren't UTF-8 become replacement characters.  A subtree is a template if it recurs on ``min_pages`` pages of one
    host and on ``min_share`` of them; pages with the same text count as one.  A page without main text, a NULL one too, gives an empty text; repeated
    rows are answered one by one; other columns of ``pages`` are ignored.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), host.alias("host"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, html in enumerate(batch["html"]):
                blocks, elements = read_page((html.as_py() or b"").decode("utf-8", "replace"))
                holders = {element for _, element in blocks}
                for element in reversed(elements):
                    if element in holders:
                        holders.add(element.parent)
                content = xxhash.xxh64_intdigest("\n".join(t for t, _ in blocks)) - (1 << 63)
                matters = {e.hash for e in holders if e is not None}
                rows += [(i, h, h in matters, content) for h in {e.hash for e in elements} - {None}]
                rows.append((i, None, False, content))  # counts the host's pages
            index, subtree, matters, content = zip(*rows, strict=True) if rows else ((), (), (), ())
            index = pa.array(index, pa.int64())
            columns = [batch["page_id"].take(index), batch["host"].take(index), pa.array(subtree, pa.int64()), pa.array(matters, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(content, pa.int64())], ["page_id", "host", "subtree", "matters", "content"])

    found = pages.mapInArrow(subtrees, f"page_id {kind}, host string, subtree long, matters boolean, content long")
    counts = found.groupBy("host", "subtree").agg(F.count_distinct("content").alias("pages"), F.max("matters").alias("matters"))
    hosts = counts.where("subtree is null").select("host", F.col("pages").alias("all_pages"))
    templates = (
        counts.where((F.col("pages") >= min_pages) & F.col("matters")).join(hosts, "host")
        .where(F.col("pages") >= min_share * F.col("all_pages")).select("host", "subtree")
    )
    on_page = found.where("matters").join(templates, ["host", "subtree"]).groupBy("page_id").agg(F.collect_set("subtree").alias("templates"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, templates in zip(batch["html"], batch["templates"], strict=True):
                page = (html.as_py() or b"").decode("utf-8", "replace")
                texts.append("\n".join(main_blocks(page, frozenset(templates.as_py() or ()))))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.join(on_page, "page_id", "left").select("page_id", "url", "html", "templates").mapInArrow(
        extract, f"page_id {kind}, url string, text string"
    )
