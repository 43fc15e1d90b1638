"""Extract the main text of web pages by rules on their blocks, in two passes.

The page is cut into blocks at block-level tags. Parts that state their own
purpose (menus, footers, asides, forms, adverts, notices, reader comments) are
left out by tag, role or class name, and scripts and styles are never text.

The first pass classifies each block by link density, length and stop-word
density; inside an ``article`` or ``main`` element only links speak against a
block, and where a page has such an element, text outside it is not its
article. Blocks too short to tell remain open, and in the second pass take the
label of their nearest decided neighbours; where those differ, a heading
follows the text below it and any other block is left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicstat.llm.quality import COMMON_WORDS
from civicstat.sources.tables import load

MAX_LINK_DENSITY = 0.2
MAX_ARTICLE_LINK_DENSITY = 0.5
SHORT_CHARS = 70
LONG_CHARS = 200
STOP_LOW, STOP_HIGH = 0.15, 0.25
STOP_KNOWN = 0.08  # share in a page's unlinked text from which its language is one with known stop words
STOP_WORDS = frozenset(" ".join(COMMON_WORDS.values()).split())

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*+>(?:.*?</(?P=raw)\s*>)?"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9:-]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?(?P<broken>[a-z][a-z0-9:-]*+)[^>]*+>"
    r"|<[!?/][^>]*+>",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead "
    "title tr ul".split()
)
LEFT_OUT = frozenset(
    "aside button canvas dialog fieldset footer form head iframe menu nav noscript object option select svg template "
    "textarea title".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices pagination pager popup "
    "promo promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget widgets".split()
)
STATES = frozenset("has is no not with without".split())
BOXES = frozenset("widget widgets".split())
NAME_PARTS = re.compile(r"[a-z]+")


WHOLE_PAGE = ("html", "body", "article", "main")


class Block(NamedTuple):
    text: str
    linked: int  # characters inside links
    heading: bool
    in_article: bool


def _left_out(name: str, rest: str, in_article: bool) -> bool:
    if name in LEFT_OUT or (name == "header" and not in_article):
        return True
    if not rest or name in WHOLE_PAGE:
        return False
    for key, value in ATTRIBUTE.findall(rest):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return True
        if key == "role" and value in LEFT_OUT_ROLES:
            return True
        if key == "style" and "display:none" in value.replace(" ", ""):
            return True
    return False


def _named_left_out(rest: str) -> bool:
    """Whether a class or id names a part that is left out.

    Names such as ``has-sidebar`` tell what else a page has, and page builders
    call every box a widget of theirs; neither says what the element is.
    """
    for key, value in ATTRIBUTE.findall(rest):
        if key.lower() in ("class", "id"):
            for name in value.strip("\"'").lower().split():
                first, *others = NAME_PARTS.findall(name) or [""]
                if first in LEFT_OUT_NAMES or (first not in STATES and not (LEFT_OUT_NAMES - BOXES).isdisjoint(others)):
                    return True
    return False


def _ends(tags: list[re.Match]) -> dict[int, int]:
    """Index of the end tag of each element that has one."""
    open_tags: dict[str, list[int]] = {}
    ends = {}
    for k, tag in enumerate(tags):
        name = (tag["name"] or "").lower()
        if tag["end"]:
            if open_tags.get(name):
                ends[open_tags[name].pop()] = k
        elif name and name not in VOID:
            open_tags.setdefault(name, []).append(k)
    return ends


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page outside the parts that are left out, in page order."""
    tags = list(MARKUP.finditer(html))
    ends = _ends(tags)
    blocks: list[Block] = []
    parts: list[str] = []
    linked = 0
    links = articles = 0
    heading = False
    place = 0

    def holds_article(k: int) -> bool:
        """Whether an element has the page's article or most of its markup inside, whatever its name says."""
        end = ends.get(k, k)
        inside = any((t["name"] or "").lower() in ("article", "main") for t in tags[k + 1 : end])
        return inside or tags[end].start() - tags[k].end() > len(html) / 2

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(Block(text, linked, heading, articles > 0))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = unescape(raw) if "&" in raw else raw
            parts.append(text)
            linked += len(text) if links else 0

    k = 0
    while k < len(tags):
        tag = tags[k]
        add(html[place : tag.start()])
        place = tag.end()
        name = (tag["name"] or tag["broken"] or "").lower()
        if name in BLOCKS:
            close()
            links = 0
            heading = name[0] == "h" and name[1:].isdigit() and not tag["end"]
        if name == "br":
            parts.append(" ")
        elif name == "a":
            links = 0 if tag["end"] else 1
        elif name in ("article", "main"):
            articles = max(articles + (-1 if tag["end"] else 1), 0)
        elif name and not tag["end"] and name not in VOID and (
            _left_out(name, tag["rest"] or "", articles > 0)
            or (name not in WHOLE_PAGE and tag["rest"] and _named_left_out(tag["rest"]) and not holds_article(k))
        ):
            # An element that is never closed is taken to end at the next tag.
            if k in ends:
                k = ends[k]
                place = tags[k].end()
            elif k + 1 < len(tags):
                place = tags[k + 1].start()
        k += 1
    add(html[place:])
    close()
    return blocks


def _stop_share(blocks: list[Block]) -> float:
    words = [w for b in blocks for w in b.text.lower().split()]
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def _first_pass(block: Block, has_stop_words: bool) -> bool | None:
    """Main text, not main text, or None for too short to tell.

    In a language whose stop words are not known, length and links decide.
    """
    density = block.linked / len(block.text)
    if block.in_article:
        return True if density <= MAX_ARTICLE_LINK_DENSITY else None
    if density > MAX_LINK_DENSITY:
        return False
    # Scripts that set no blanks between words say as much in half the characters.
    spaced = block.text.count(" ") * 15 > len(block.text)
    if len(block.text) < (SHORT_CHARS if spaced else SHORT_CHARS // 2):
        return None
    if not has_stop_words:
        return True
    stops = _stop_share([block])
    if stops >= STOP_HIGH or (stops >= STOP_LOW and len(block.text) >= LONG_CHARS):
        return True
    return None if stops >= STOP_LOW else False


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    blocks = blocks_of(html or "")
    if any(b.in_article for b in blocks):
        blocks = [b for b in blocks if b.in_article]
    prose = [b for b in blocks if b.linked <= MAX_LINK_DENSITY * len(b.text)]
    has_stop_words = any(b.in_article for b in blocks) or _stop_share(prose) >= STOP_KNOWN
    labels = [_first_pass(b, has_stop_words) for b in blocks]
    before, last = [], False
    for label in labels:
        before.append(last)
        last = last if label is None else label
    after, last = [], False
    for label in reversed(labels):
        after.append(last)
        last = last if label is None else label
    after.reverse()
    kept = [
        block.text
        for block, label, b, a in zip(blocks, labels, before, after)
        if (label if label is not None else (a if block.heading else a and b))
    ]
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` in a new string column.

    Character references are decoded once, white space inside a block becomes
    one blank, and blocks are joined by a line break. A null or empty page, or
    one without main text, gives an empty string. Rows and other columns stay
    as they are.
    """
    place = pages.columns.index(html)
    schema = T.StructType([*pages.schema.fields, T.StructField(text, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text])

    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
