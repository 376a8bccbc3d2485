"""Main text of web pages by tag-path ratios.

A page is read as text blocks, each with the path of tags from the root to
it.  For every path the text length and punctuation of its blocks are added
up and divided by the number of blocks.  Articles have paths of long,
punctuated blocks; menus and lists have paths of short, bare ones.  Both
ratios are smoothed over neighbouring blocks, multiplied, and paths above a
threshold mark the content.  The content node is the innermost element that
holds all of them, widened to the article element or to the headings and
paragraphs around it.  All its blocks are kept, short ones too.

Elements that never hold article text (navigation, scripts, reader comments
and the like, by tag, role, class or id) are left out before anything is
counted.  So are forms and elements named after adverts, sidebars and such,
unless they wrap the article itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

#: Share of the page's mean ratio that a path needs to count as content.
THRESHOLD = 0.5

#: A quote opens a value only after "=".  A tag that is never closed ends before the next one, so reading takes linear time.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|
    <(/?)([a-zA-Z][^\s/><]*+)((?:[^><=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?+""")
_TELLING = {"class", "id", "role", "hidden", "aria-hidden"}
#: Elements nested deeper than this become siblings; browsers do the same, at a greater depth.
_MAX_DEPTH = 100
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "noframes", "xmp", "template"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark",
           "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
#: Elements that never hold article text.
_SKIP = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "object", "svg", "canvas", "audio", "video", "head", "math"}
_SKIP_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar"}
#: Names that say what an element is; the names below may also stand in that of a wrapper, such as "has-sidebar".
_COMMENTS = re.compile(r"(?:^|\s)(?:comments?|commentlist|disqus|disqus_thread|replies|respond)(?=$|\s)", re.I)
_SKIP_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|newsletter|subscri\w*|popup|modal|overlay|"
    r"nav\w*|menu|breadcrumbs?|sidebar|side|widget|footer|masthead|share|sharing|social|related|recommend\w*|"
    r"comments?|commentlist|disqus|replies|respond|login|signup|paywall|toolbar|pagination|pager|skip)(?=$|[\s_-])", re.I)
#: Start tags that end an open paragraph, and those that end an open element of their own kind.
_ENDS_P = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
           "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
_ENDS_OWN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDERS = {"ul", "ol", "dl", "table", "menu"}
#: Elements of running text, and elements that are only ever part of an article.
_RUNNING = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_PARTS = _RUNNING | _HOLDERS | {"li", "dt", "dd", "thead", "tbody", "tfoot", "tr", "blockquote", "pre", "figure"}
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،·]")
_WHITE = re.compile(r"\s+")


@dataclass
class Block:
    """Text between block borders and the elements around it, as (tag, number) pairs."""

    path: tuple[tuple[str, int], ...]
    parts: list[str] = field(default_factory=list)
    text: str = ""


def _skipped(tag: str, attributes: str, inside_article: bool) -> str:
    """``always`` for an element that never holds article text, ``beside`` for one left out unless it wraps the article, or nothing."""
    if tag in _SKIP or (tag == "header" and not inside_article):
        return "always"
    found = "beside" if tag == "form" else ""
    if not attributes or tag in ("html", "body", "article", "main"):
        return found
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name not in _TELLING:
            continue
        if tag in _INLINE:  # part of a sentence, whatever its name
            if name == "hidden":
                return "always"
            continue
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return "always"
        if name == "role" and value.lower() in _SKIP_ROLES or name in ("class", "id") and _COMMENTS.search(value):
            return "always"
        if name == "role" and value.lower() == "form" or name in ("class", "id") and _SKIP_NAMES.search(value):
            found = "beside"
    return found


def _without_asides(blocks: list[Block], asides: set[int]) -> list[Block]:
    """Blocks outside the elements numbered in ``asides``, except those elements that wrap the article.

    While no article is in sight, the outermost of these elements is opened
    if it holds the main element, the only article, or more text than is left
    without it.
    """
    while True:
        seen, hidden = [], {}
        for block in blocks:
            outermost = next((number for _, number in block.path if number in asides), None)
            (seen if outermost is None else hidden.setdefault(outermost, [])).append(block)
        if not hidden or any(tag in ("article", "main") for block in seen for tag, _ in block.path):
            return seen
        articles = {node for block in blocks for node in block.path if node[0] == "article"}
        left = sum(len(block.text) for block in seen)

        def weight(number: int) -> tuple[bool, bool, int]:
            nodes = {node for block in hidden[number] for node in block.path}
            return any(tag == "main" for tag, _ in nodes), len(articles) == 1 and articles <= nodes, sum(len(block.text) for block in hidden[number])

        best = max(hidden, key=weight)
        has_main, has_article, size = weight(best)
        if not has_main and not has_article and size <= left:
            return seen
        asides = asides - {best}


def read_blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without the elements that never hold article text."""
    blocks: list[Block] = []
    stack: list[tuple[str, int]] = []
    asides: set[int] = set()  # numbers of elements left out unless they wrap the article
    skip = 0  # depth of the stack at which a left-out element began
    number, at, length = 0, 0, len(page)
    endless: set[str] = set()  # inline elements without a further end tag
    current: Block | None = None

    def text(part: str) -> None:
        nonlocal current
        if skip or not part:
            return
        if current is None:
            current = Block(tuple(stack))
            blocks.append(current)
        current.parts.append(part)

    def close(depth: int) -> None:
        nonlocal skip, current
        del stack[depth:]
        current = None
        if skip > depth:
            skip = 0

    while at < length:
        found = _TOKEN.search(page, at)
        if found is None:
            text(html.unescape(page[at:]))
            break
        text(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag in _INLINE:
                continue
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    close(depth)
                    break
            else:
                current = None
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else length
            continue
        if tag == "br":
            text(" ")
            continue
        inside_article = any(name in ("article", "main") for name, _ in stack)
        if tag in _INLINE:
            # An inline element that is left out ends with its own end tag.
            if tag not in _VOID and tag not in endless and not skip and _skipped(tag, found[3], inside_article):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else at
                if not end:
                    endless.add(tag)
            continue
        ended = _ENDS_OWN.get(tag, ())
        if tag in _ENDS_P:
            ended = {"p"}
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in ended:
                close(depth)
                break
            if stack[depth][0] in _HOLDERS or "p" in ended and stack[depth][0] in ("td", "th", "li", "div", "article", "section", "body"):
                break
        current = None
        if tag in _VOID:
            continue
        number += 1
        if len(stack) == _MAX_DEPTH:
            close(_MAX_DEPTH - 1)
        stack.append((tag, number))
        left_out = "" if skip else _skipped(tag, found[3], inside_article)
        if left_out == "always":
            skip = len(stack)
        elif left_out:
            asides.add(number)
    for block in blocks:
        block.text = _WHITE.sub(" ", "".join(block.parts)).strip()
    return _without_asides([block for block in blocks if block.text], asides)


def _smooth(values: list[float]) -> list[float]:
    """Weighted mean with both neighbours."""
    out = []
    for k, value in enumerate(values):
        near = [(value, 2.0)] + [(values[i], 1.0) for i in (k - 1, k + 1) if 0 <= i < len(values)]
        out.append(sum(v * w for v, w in near) / sum(w for _, w in near))
    return out


def _content_node(chosen: list[tuple[tuple[str, int], ...]], paths: set[tuple[tuple[str, int], ...]]) -> tuple[tuple[str, int], ...]:
    """Path of the innermost element that holds all chosen blocks and the text they belong to."""
    first, last = min(chosen), max(chosen)
    depth = next((k for k, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
    around = first[:depth]
    for name in ("article", "main"):
        for k, (tag, _) in enumerate(around):
            if tag == name:
                return around[:k + 1]
    # Headings and paragraphs beside an element continue its text, and lists, tables and quotes are never a whole article.
    beside = {path[:-1] for path in paths if path and path[-1][0] in _RUNNING}
    depth = min((k for k in range(1, len(around)) if around[:k] in beside), default=len(around))
    while depth and around[depth - 1][0] in _PARTS:
        depth -= 1
    return around[:depth]


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty for NULL and for pages without text."""
    blocks = read_blocks(page or "")
    if not blocks:
        return ""
    totals: dict[tuple[str, ...], list[float]] = {}
    paths = [tuple(tag for tag, _ in block.path) for block in blocks]
    for path, block in zip(paths, blocks):
        total = totals.setdefault(path, [0, 0, 0])
        total[0] += len(block.text)
        total[1] += len(_PUNCTUATION.findall(block.text))
        total[2] += 1
    lengths = _smooth([totals[path][0] / totals[path][2] for path in paths])
    points = _smooth([1 + totals[path][1] / totals[path][2] for path in paths])
    fused = [a * b for a, b in zip(lengths, points)]
    score: dict[tuple[str, ...], float] = {}
    for path, value in zip(paths, fused):
        score[path] = max(score.get(path, 0), value)
    least = THRESHOLD * sum(fused) / len(fused)
    chosen = [block.path for path, block in zip(paths, blocks) if score[path] >= least]
    around = _content_node(chosen, {block.path for block in blocks})
    return "\n".join(block.text for block in blocks if block.path[:len(around)] == around)


def extract_main_text(pages: DataFrame, column: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``column`` in ``name`` (replaced if it exists).

    A NULL or empty page has an empty text.  Every page is handled whole and
    alone, so no rows move between tasks.
    """
    pages = pages.drop(name) if name != column else pages
    at, out = pages.columns.index(column), StructType([*pages.schema.fields, StructField(name, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], out.names)

    return pages.mapInArrow(run, out)
