"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root to it. Article text sits under few paths that
carry long, punctuated blocks; menus and link lists sit under paths with many short ones. For each
path the text length and the punctuation per block are aggregated, both are smoothed over
neighbouring paths in page order and multiplied, and paths above a share of the page's best
score are content. Short blocks beside content, such as headings and table cells, come with it.

Elements that never hold article text (navigation, forms, scripts and so on), and those whose class
or id names them as such, are left out before the ratios are formed. A name does not count against an
element that holds most of the page's text. Time grows in proportion to the page's length, however
broken or deeply nested its markup is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A path is content if its fused score reaches this share of the page's best.
THRESHOLD = 0.1
#: Weights of a path and its neighbours in page order.
SMOOTHING = np.array([0.25, 0.5, 0.25])



def _tokens(attributes: str) -> re.Pattern[str]:
    """Comments, tags (slash, name, attributes) and text."""
    return re.compile(
        rf"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:{attributes})*+)>|[^<]+|<", re.DOTALL
    )


#: Quotes only count after an equals sign.
_TOKEN = _tokens(r"""=\s*+(?:"[^"]*+"|'[^']*+')|[^>]""")
#: For pages with a quote that never ends: every tag ends at the next bracket.
_LOOSE_TOKEN = _tokens("[^>]")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)""")
_HIDDEN_ALONE = re.compile(r"(?<!\S)hidden(?![^\s=/])", re.IGNORECASE)
#: A class such as has-sidebar speaks of what is inside or beside the element.
_MENTIONS = re.compile(r"(?<!\S)(?:has|with|no)[-_]\S+", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")

#: Their content is not text for readers; it ends only at the element's own end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "select"}
#: Controls inside a line of text; without an end tag they hide nothing.
CONTROLS = {"button", "canvas", "object"}
#: Elements that begin and end a block; all others, unknown ones too, are part of a line of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "frameset", "h1", "h2", "h3", "h4", "h5", "h6",
    "head", "header", "hgroup", "hr", "html", "legend", "li", "listing", "main", "menu", "nav", "ol", "optgroup",
    "option", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Elements that never hold article text.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head"}
#: Words in a class, id or role that mark such an element.
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "header", "login",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promoted",
    "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
#: Those that can be longer than the article and still are none.
REPLIES = {"comment", "comments", "disqus", "replies"}
#: A start tag of the key ends an open element of these names.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements by which a page marks its article.
ARTICLE = {"article", "main"}


@dataclass(slots=True)
class Block:
    """One block of text: its tag path and the element that holds it, as numbers."""

    text: str
    path: int
    holder: int
    link_chars: int


@dataclass(slots=True)
class Page:
    """A page's block elements in order, parents before their children, and its text."""

    tags: list[str]
    parents: list[int]
    in_article: list[bool]
    blocks: list[Block]

    def totals(self, own: dict[int, int]) -> list[int]:
        """Sums of the elements' own values over everything inside them."""
        sums = [own.get(k, 0) for k in range(len(self.tags))]
        for k in range(len(sums) - 1, 0, -1):
            sums[self.parents[k]] += sums[k]
        return sums


def _is_aside(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in ASIDE:
        # An article's own header holds its headline.
        return not (tag == "header" and inside_article)
    if not attributes or tag in ("body", "html", "article", "main"):
        return False
    hidden = _HIDDEN.search(attributes) or _HIDDEN_ALONE.search(_QUOTED.sub("= ", attributes))
    return bool(hidden or REPLIES & _names(attributes))


def _names(attributes: str) -> set[str]:
    """Words in an element's class, id and role."""
    found: set[str] = set()
    for values in _NAMES.findall(attributes):
        value = re.sub(r"([a-z])([A-Z])", r"\1 \2", _MENTIONS.sub(" ", "".join(values)))
        found.update(re.split(r"[^a-z]+", value.lower()))
    return found


def _without_named_asides(page: Page, named: set[int]) -> list[Block]:
    """Leave out the blocks of elements named as asides, except those that hold most of the page's text.

    Where the page marks its article, only text in there counts: an advert can be longer than the article.
    """
    if not named:
        return page.blocks
    own: Counter[int] = Counter()
    for block in [b for b in page.blocks if page.in_article[b.holder]] or page.blocks:
        own[block.holder] += len(block.text) - block.link_chars
    sizes = page.totals(own)
    left_out = [False] * len(sizes)
    for k in range(1, len(sizes)):
        left_out[k] = left_out[page.parents[k]] or (k in named and 2 * sizes[k] <= sizes[0])
    return [b for b in page.blocks if not left_out[b.holder]]


def read_page(html: str) -> Page:
    """The page's elements and text blocks, without the text of elements that hold no article."""
    page = Page([""], [0], [False], [])
    paths: dict[tuple[int, str], int] = {}
    stack = [(0, 0, False)]  # open block elements: number, path, holds no article text
    depth_of: Counter[str] = Counter()  # how many elements of a tag are open
    parts: list[str] = []
    link_chars = links = 0
    named: set[int] = set()
    endless: set[str] = set()
    pattern = _TOKEN

    def close_block() -> None:
        nonlocal link_chars
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        holder, path, hidden = stack[-1]
        if text and not hidden:
            page.blocks.append(Block(text, path, holder, min(link_chars, len(text))))
        parts.clear()
        link_chars = 0

    def leave() -> str:
        tag = page.tags[stack.pop()[0]]
        depth_of[tag] -= 1
        return tag

    def skip(tag: str, at: int) -> int:
        """Where the content of a script or control ends."""
        # What looks like a tag in a script is none.
        end = None if tag in endless else re.compile(rf"</{re.escape(tag)}(?![^\s/>])[^>]*>", re.I).search(html, at, last)
        if end:
            return end.end()
        endless.add(tag)
        return at if tag in CONTROLS else len(html)

    at, last = 0, html.rfind(">") + 1
    while at < len(html):
        if at >= last:
            # No tag can end any more.
            parts.append(html[at:])
            link_chars += len(html) - at if links else 0
            break
        token = pattern.match(html, at)
        if token[0] == "<" and pattern is _TOKEN:
            loose = _LOOSE_TOKEN.match(html, at)
            if loose[2]:
                token, pattern = loose, _LOOSE_TOKEN
        at = token.end()
        tag = token[2]
        if tag is None:
            text = token[0]
            if text[:2] not in ("<!", "<?"):
                parts.append(text)
                link_chars += len(text) if links else 0
            continue
        tag = tag.lower()
        if tag in RAW or tag in CONTROLS:
            if not token[1] and not token[3].endswith("/"):
                at = skip(tag, at)
        elif tag not in BLOCKS:
            if tag == "a":
                links = 0 if token[1] else 1
            elif tag == "br":
                parts.append(" ")
        elif tag == "hr":
            close_block()
        elif token[1]:
            close_block()
            while depth_of[tag] and leave() != tag:
                pass
        else:
            close_block()
            # A paragraph ends where any other block begins; list and table parts end their like.
            ends = CLOSES.get(tag, set()) | {"p"}
            while page.tags[stack[-1][0]] in ends:
                leave()
            parent, path, hidden = stack[-1]
            number = len(page.tags)
            inside = page.in_article[parent]
            page.tags.append(tag)
            page.parents.append(parent)
            page.in_article.append(inside or tag in ARTICLE)
            depth_of[tag] += 1
            hidden = hidden or _is_aside(tag, token[3], inside)
            stack.append((number, paths.setdefault((path, tag), len(paths) + 1), hidden))
            if tag not in ("body", "html", "article", "main") and ASIDE_NAMES & _names(token[3]):
                named.add(number)
    close_block()
    page.blocks = _without_named_asides(page, named)
    return page


def path_scores(found: list[Block]) -> dict[int, float]:
    """The fused text and punctuation ratio of every tag path, smoothed in page order."""
    totals: dict[int, np.ndarray] = {}
    for block in found:
        own = totals.setdefault(block.path, np.zeros(3))
        own += (len(block.text) - block.link_chars, len(_PUNCTUATION.findall(block.text)), 1)
    table = np.array(list(totals.values()))
    ratios = table[:, :2] / table[:, 2:]
    if len(ratios) > 2:
        padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
        smooth = sum(w * padded[k : k + len(ratios)] for k, w in enumerate(SMOOTHING))
        # Smoothing lifts gaps between content paths, never a path without text of its own.
        ratios = np.where(ratios > 0, smooth, 0)
    return dict(zip(totals, ratios[:, 0] * (1 + ratios[:, 1]), strict=True))


def _beside_content(page: Page, content: list[Block]) -> list[Block]:
    """The content blocks and the short blocks that belong to them, in page order.

    A part of the page without content of its own, such as a heading, a table or a menu, is judged as a
    whole. In a marked article it belongs to the text unless it is a list of links. Elsewhere it must also
    stand directly beside content, or be a heading.
    """
    holds = page.totals(Counter(b.holder for b in content))
    columns = {page.parents[b.holder] for b in content} | {b.holder for b in content}
    # The outermost element without content around each element; 0 if it has content.
    part = [0] * len(holds)
    for k in range(1, len(holds)):
        part[k] = 0 if holds[k] else part[page.parents[k]] or k
    text: Counter[int] = Counter()
    linked: Counter[int] = Counter()
    for block in page.blocks:
        if page.tags[block.holder] not in HEADINGS:
            text[part[block.holder]] += len(block.text)
            linked[part[block.holder]] += block.link_chars
    chosen = {id(b) for b in content}

    def belongs(block: Block) -> bool:
        root = part[block.holder]
        if id(block) in chosen:
            return True
        if not root:
            return page.in_article[block.holder] or block.holder in columns
        around = page.parents[root]
        if page.tags[root] in HEADINGS | {"p"} and (page.in_article[around] or around in columns):
            return True
        if page.in_article[around] or around in columns:
            return 2 * linked[root] <= text[root]
        return not text[root] and not block.link_chars

    return [b for b in page.blocks if belongs(b)]


def main_text(html: str | None) -> str:
    """The page's article: its blocks in order, joined by an empty line; empty if there is none."""
    page = read_page(html) if html else None
    if not page or not page.blocks:
        return ""
    scores = path_scores(page.blocks)
    least = THRESHOLD * max(scores.values())
    content = [b for b in page.blocks if scores[b.path] >= least and 2 * b.link_chars <= len(b.text)]
    marked = [b for b in content if page.in_article[b.holder]]
    if 2 * sum(len(b.text) for b in marked) >= sum(len(b.text) for b in content):
        content = marked
    return "\n\n".join(b.text for b in _beside_content(page, content)) if content else ""


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace ``html_col`` by the page's main text in ``text_col``; other columns stay.

    Null or empty markup, and pages without an article, give an empty text. If ``text_col``
    already exists, the main text takes its place.
    """
    names = [c for c in pages.columns if c not in (html_col, text_col)]
    source = pages.select(*[F.col(f"`{c}`") for c in names], F.col(html_col).cast("string").alias("_html"))
    schema = ", ".join([*(f"`{c}` {t}" for c, t in source.dtypes[:-1]), f"`{text_col}` string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(len(names))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], texts], [*names, text_col])

    return source.mapInArrow(run, schema)
