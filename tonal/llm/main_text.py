"""Main text of web pages by tag-path ratios.

Blocks of running text that a site renders alike share the path of tags from the root to the block.
Per path, the text length and the punctuation per block are high for an article's paragraphs and low
for menus, buttons and captions. Both ratios are smoothed over neighbouring blocks in page order,
multiplied and compared with their spread over the page, which selects the content blocks.

The article is what lies around them: the smallest element that holds nearly all their text, or the marked-up
article around that, with headings and paragraphs that stand beside it. Navigation, forms and hidden elements
never count. Class names and ids that speak of adverts, notices and the like are a hint: such elements go unless
their paths hold most of the selected text.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A comment, an element whose content is not text, a declaration, or a tag with its attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|object|title)\b[^<>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<[!?][^<>]*+>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)(?P<attributes>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(?P<odd>/?[a-z][^\s/<>]*+)[^<>]*+>",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>\"']++))", re.I)
ATTRIBUTE = re.compile(r"([^\s\"'=/]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"']++)))?+")
NOT_SHOWN = re.compile(r"(?<![\w-])display\s*+:\s*+none\b", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Elements that start a block inside a container, as opposed to containers of blocks.
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th tr".split())
NOT_ARTICLE = frozenset("nav footer aside form button select dialog menu head".split())
#: Words in class names, ids and roles of elements that are not part of an article.
NOT_ARTICLE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adslot banner breadcrumb breadcrumbs consent "
    "contentinfo cookie cookies footer gdpr login menu modal nav navbar navigation newsletter notice notices "
    "notification overlay pagination pager popup promo promoted related search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
PAGE_HEADER_NAMES = frozenset("header masthead topbar".split())
#: Tags that an opening tag closes when they are still open, without an end tag of their own.
CLOSES = {
    **dict.fromkeys("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split(), {"p"}),
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "tr": {"p", "td", "th", "tr"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "option": {"option"},
}
PUNCTUATION = re.compile(r"[,.;:!?،。、，；：！？…]")
#: Share of the selected text that an element must hold for the article to be around it.
ARTICLE_SHARE = 0.85
#: Share of the selected text that paths must hold to belong to the article in spite of their names.
NAMED_SHARE = 0.5
HEADINGS = frozenset("h1 h2".split())
#: Elements that may stand beside the main part of an article.
BESIDE = LEAVES | frozenset("ul ol dl table figure".split())


@dataclass
class Element:
    tag: str
    parent: int
    path: int
    block: int
    skipped: bool
    in_article: bool
    named: int


@dataclass
class Block:
    element: int
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def _hidden(attributes: str) -> bool:
    """Whether attributes hide their element; words in class names, ids and titles do not."""
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).strip()
        if name == "hidden" and value.lower() != "false" or name == "aria-hidden" and value.lower() == "true":
            return True
        if name == "style" and NOT_SHOWN.search(value):
            return True
    return False


def _named(names: list[str], in_article: bool) -> int:
    """Whether class names, ids and roles speak of something other than an article: 2 for readers' comments, else 1."""
    for name in names:
        words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", name).lower())
        if {"with", "has", "no", "open"}.isdisjoint(words):
            if not COMMENT_NAMES.isdisjoint(words):
                return 2
            if not NOT_ARTICLE_NAMES.isdisjoint(words) or (not in_article and not PAGE_HEADER_NAMES.isdisjoint(words)):
                return 1
    return 0


def read_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Elements of a page and its blocks of text in page order, without skipped elements."""
    elements = [Element("", -1, 0, 0, False, False, 0)]
    stack, blocks = [0], [Block(0)]
    paths, opened = {}, Counter()
    at = links = 0

    def add(text: str) -> None:
        if text and not elements[stack[-1]].skipped:
            blocks[-1].pieces.append(text)
            if links and not text.isspace():
                blocks[-1].link_chars += len(text)

    def new_block() -> None:
        holder = elements[stack[-1]].block
        if blocks[-1].pieces:
            blocks.append(Block(holder))
        else:
            blocks[-1].element = holder

    def close(depth: int) -> int:
        tags = [elements[element].tag for element in stack[depth:]]
        del stack[depth:]
        opened.subtract(tags)
        return tags.count("a")

    for found in MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or (found["odd"] or "").lstrip("/")).lower()
        if not tag:
            continue
        if found["end"] or (found["odd"] or "").startswith("/"):
            if opened[tag]:
                links -= close(next(depth for depth in range(len(stack) - 1, 0, -1) if elements[stack[depth]].tag == tag))
            if tag not in INLINE:
                new_block()
            continue
        if tag == "br":
            add(" ")
        if tag in VOID:
            if tag == "hr":
                new_block()
            continue
        closes = CLOSES.get(tag)
        if closes and any(opened[other] for other in closes):
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = elements[stack[depth]].tag
                if open_tag in closes:
                    links -= close(depth)
                elif open_tag not in INLINE and open_tag not in LEAVES:
                    break
        up = elements[stack[-1]]
        attributes = found["attributes"] or ""
        names = [name for groups in NAMED.findall(attributes) for value in groups for name in value.split()] if attributes else []
        in_article = up.in_article or tag in ("article", "main")
        plain = tag in ("html", "body", "main", "article")
        skipped = up.skipped or tag in NOT_ARTICLE or (tag == "header" and not in_article) or (not plain and bool(attributes) and _hidden(attributes))
        path, block = up.path, up.block
        if tag not in INLINE:
            path = paths.setdefault((path, tag, *names[:1]), len(paths) + 1)
            block = len(elements)
        elements.append(Element(tag, stack[-1], path, block, skipped, in_article, 0 if plain else _named(names, in_article)))
        stack.append(len(elements) - 1)
        opened[tag] += 1
        links += tag == "a"
        if tag not in INLINE:
            new_block()
    add(page[at:])
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    return elements, [block for block in blocks if block.text]


def smooth(values: np.ndarray) -> np.ndarray:
    """A weighted mean of each value and its two neighbours."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def content_scores(elements: list[Element], blocks: list[Block]) -> np.ndarray:
    """Fused tag-path ratios of text length and punctuation, per block."""
    totals = defaultdict(lambda: [0, 0, 0])
    for block in blocks:
        path = totals[elements[block.element].path]
        path[0] += 1
        path[1] += max(len(block.text) - block.link_chars, 0)
        path[2] += len(PUNCTUATION.findall(block.text))
    ratios = np.array([totals[elements[block.element].path] for block in blocks], float)
    return smooth(ratios[:, 1] / ratios[:, 0]) * smooth((ratios[:, 2] + 1) / ratios[:, 0])


def selected_text(elements: list[Element], blocks: list[Block]) -> np.ndarray:
    """For each element, the characters of content blocks in it; a block's own element counts as its parent."""
    scores = content_scores(elements, blocks)
    held = np.zeros(len(elements))
    for block, chosen in zip(blocks, scores >= scores.std(), strict=True):
        if chosen:
            holder = block.element
            held[elements[holder].parent if elements[holder].tag in LEAVES else holder] += len(block.text)
    for element in range(len(elements) - 1, 0, -1):
        held[elements[element].parent] += held[element]
    return held


def without_named(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks outside elements that their names mark as something else than the article.

    Names are overruled for elements around a marked-up article, and for paths that hold most of the
    selected text, unless an article is marked up elsewhere. All blocks stay if there would be none.
    """
    if not any(element.named for element in elements):
        return blocks
    held, shares, around = selected_text(elements, blocks), defaultdict(float), set()
    marked = any(elements[block.element].in_article for block in blocks)
    for n, element in enumerate(elements):
        if element.named:
            shares[element.path] += held[n]
        if element.tag in ("article", "main"):
            up = element.parent
            while up > 0 and up not in around:
                around.add(up)
                up = elements[up].parent
    gone = [False] * len(elements)
    for n, element in enumerate(elements[1:], 1):
        overruled = n in around or element.named == 1 and (element.in_article or not marked) and shares[element.path] >= NAMED_SHARE * max(held[0], 1)
        gone[n] = gone[element.parent] or (element.named and not overruled)
    return [block for block in blocks if not gone[block.element]] or blocks


def article_elements(elements: list[Element], blocks: list[Block], dense: int) -> set[int]:
    """The elements that make up the article around its ``dense`` part.

    That is the ``article`` element around it if there is one. Beside it count, up to ``main`` or the whole page:
    elements of the same path, paragraphs, lists and tables that are not mostly links, and headings while there is none.
    """
    chars, links = np.zeros((2, len(elements)))
    headings = np.zeros(len(elements), int)
    others = np.zeros(len(elements), int)
    for block in blocks:
        chars[block.element] += len(block.text)
        links[block.element] += block.link_chars * (elements[block.element].tag not in HEADINGS)
        (headings if elements[block.element].tag in HEADINGS else others)[block.element] += 1
    children = defaultdict(list)
    for element in range(len(elements) - 1, 0, -1):
        up = elements[element].parent
        children[up].append(element)
        for sums in (chars, links, headings, others):
            sums[up] += sums[element]
    outermost, element = {}, dense
    while element:
        outermost[elements[element].tag] = element
        element = elements[element].parent
    inner = outermost.get("article", dense)
    top = outermost.get("main", outermost.get("article", 0))
    found, titled = {inner}, headings[inner] > 0
    while inner > top:
        around = elements[inner].parent
        for other in children[around]:
            if other == inner or 2 * links[other] > chars[other]:
                continue
            title = headings[other] > 0 and not others[other] and not titled
            if title or elements[other].path == elements[inner].path or (elements[other].tag in BESIDE - HEADINGS):
                found.add(other)
                titled |= title
        inner = around
    return found


def main_text(page: str | None) -> str:
    """The article's blocks, one per line; empty if the page has no text outside navigation."""
    elements, blocks = read_blocks(page or "")
    if not blocks:
        return ""
    blocks = without_named(elements, blocks)
    held = selected_text(elements, blocks)
    article = article_elements(elements, blocks, int(max(np.flatnonzero(held >= ARTICLE_SHARE * held[0]))))
    inside = [0 in article] * len(elements)
    for element in range(1, len(elements)):
        inside[element] = element in article or inside[elements[element].parent]
    return "\n".join(block.text for block in blocks if inside[block.element])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py()) for page in batch["html"]]
        columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages (page_id, url, html)``.

    ``text`` is the whole article: character references decoded, white space inside a block turned
    into one space, blocks joined by line feeds in page order. It is empty for a null or empty page
    and for one that is all markup. ``n_chars`` counts code points. Repeated rows and rows with a null
    ``page_id`` or ``url`` stay as they are; other columns are ignored.
    """
    types = {f.name: f.dataType.simpleString() for f in pages.schema}
    rows = pages.selectExpr("page_id", "url", "cast(html AS string) AS html")
    return rows.mapInArrow(_extract, f"page_id {types['page_id']}, url {types['url']}, text string, n_chars long")
