"""Main text of web pages by line-block distribution.

Each block element of a page is a line. Menus, adverts and other parts that can't belong to
an article are left out and part the lines around them. Lengths of text outside links are
summed over sliding windows of lines, across such gaps: the main text begins with the part in
which the first window surges, ends with the part that the last such window reaches, and is
whole in between. An ``article`` element only says where to look.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lines in a window, and the characters outside links in one window that mark the main text.
WINDOW = 3
SURGE = 80

# Elements that never hold article text.
ASIDE = set(
    "head nav footer aside form button select textarea dialog menu iframe object canvas audio video map noscript".split()
)
# Those of them that don't hold it either where they have most of the text of a page.
NEVER = ASIDE - {"form"}
# Words in class, id or role that mark such parts: every word of the name has to be one of
# them or a word for a place or a box.
ASIDE_WORDS = set(
    """ad ads advert adverts advertisement advertising adbox adslot sponsor sponsored promo promotion banner cookie
    cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login share
    sharing social sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus respond
    replies related recommended recommendations pagination pager widget toolbar contentinfo complementary search
    paywall tracking""".split()
)
PLACE_WORDS = set(
    """area bar block bottom box button buttons container desktop global group inner item items left link links list main
    mobile outer page panel primary right row secondary section site slot top unit wrap wrapper""".split()
)
# The same for parts that are headers of the page, but may be headings inside an article.
HEADER_WORDS = {"header", "masthead", "topbar"}
# Inside a line of text, only these names mark what doesn't belong to it.
INLINE_WORDS = set("ad ads advert adverts advertisement sponsor sponsored promo share sharing".split())
BLOCKS = set(
    """address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2
    h3 h4 h5 h6 header hgroup hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul title
    aside head option dialog menu""".split()
)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|svg|annotation-xml|annotation)\b(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_aside(tag: str, rest: str, in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not rest or tag in ("html", "body", "article", "main"):
        return False
    marks = INLINE_WORDS if tag not in BLOCKS else ASIDE_WORDS if in_article else ASIDE_WORDS | HEADER_WORDS
    # ids of headings and of an article's sections are link targets made of their titles
    titled = tag in HEADINGS or tag == "section" and in_article
    for kind, *names in _NAMES.findall(rest):
        if titled and kind.lower() == "id":
            continue
        for name in "".join(names).split():
            words = {w.lower() for w in _WORD.findall(name)}
            if words & marks and words <= marks | PLACE_WORDS:
                return True
    return False


def _holders(page: str, found: list[re.Match]) -> set[int]:
    """Places in ``found`` of the elements that hold the article, or most of its text. On
    pages that don't name an article, that is most of the text of the page."""
    size, at, before = 0, 0, []
    opened: dict[str, list[int]] = {}
    spans: dict[int, int] = {}
    for k, m in enumerate(found):
        size += len(page[at : m.start()].strip())
        at = m.end()
        before.append(size)
        if not m["tag"] or (tag := m["tag"].lower()) in VOID:
            continue
        if tag in BLOCKS and opened.get("p"):
            spans[opened["p"].pop()] = k
        if not m["end"]:
            opened.setdefault(tag, []).append(k)
        elif opened.get(tag):
            spans[opened[tag].pop()] = k
    before.append(size + len(page[at:].strip()))
    for k in (k for places in opened.values() for k in places):
        spans[k] = len(found)
    named = {t: [k for k in spans if found[k]["tag"].lower() == t] for t in ("article", "main")}
    first, last = 0, len(found)
    if names := named["article"] or named["main"]:
        first = max(names, key=lambda k: (before[spans[k]] - before[k], -k))
        last = spans[first]
    half = (before[last] - (before[first] if names else 0)) / 2
    return {
        k
        for k, end in spans.items()
        if names and k < first and end >= last or (not names or first < k < last) and before[end] - before[k] > half
    }


@dataclass
class Line:
    """One block of text: the number of the article that it lies in, or 0, the number of the
    part, and its characters outside links. Headings count in full, as many link to their page."""

    text: str
    article: int
    part: int
    own: int


def page_lines(page: str) -> list[Line]:
    """Lines of text of a page. A new part begins wherever a block was left out."""
    lines: list[Line] = []
    text: list[str] = []
    articles, inside, part, at = 0, 0, 0, 0
    links, linked, heading = 0, 0, False
    skipped, depth, blocks = "", 0, 0

    def read(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if links:
            linked += len(piece.strip())

    def end_line() -> None:
        nonlocal linked
        if line := " ".join(html.unescape("".join(text)).split()):
            own = len(line) if heading else max(0, len(line) - linked)
            lines.append(Line(line, articles if inside else 0, part, own))
        text.clear()
        linked = 0

    found = list(_MARKUP.finditer(page))
    holders = _holders(page, found)
    for k, m in enumerate(found):
        if not skipped:
            read(page[at : m.start()])
        at = m.end()
        if not m["tag"]:
            continue
        tag, ends = m["tag"].lower(), bool(m["end"])
        if skipped:
            if skipped not in BLOCKS and tag in BLOCKS - VOID:
                # an inline element ends with the block around it at the latest
                blocks += -1 if ends else 1
                depth = 0 if blocks < 0 else depth
            elif tag == skipped:
                depth += -1 if ends else tag not in ("p", "li")
            elif skipped == "p" and tag in BLOCKS or tag in ("article", "main") and skipped in ("head", "p", "li"):
                depth = 0
            if depth > 0:
                continue
            closed, skipped = skipped == tag, ""
            if closed and ends or tag not in BLOCKS:
                continue
        aside = not ends and tag not in VOID and _is_aside(tag, m["rest"], inside > 0)
        if aside and (k not in holders or tag in NEVER):
            if tag in BLOCKS:
                end_line()
                part += 1
            skipped, depth, blocks = tag, 1, 0
        elif tag in ("article", "main"):
            end_line()
            part += 1
            articles += not ends and not inside
            inside = max(0, inside + (-1 if ends else 1))
        elif tag in BLOCKS:
            end_line()
            heading, links = tag in HEADINGS and not ends, 0 if ends else links
        elif tag == "a":
            links = int(not ends)
        elif tag in ("br", "td", "th"):
            text.append(" ")
    if not skipped:
        read(page[at:])
    end_line()
    return lines


def main_text(page: str | None) -> str:
    """The main text of one page: its blocks in order, joined by newlines.

    Where the page names its articles, windows are formed over their lines, and an article
    is one part, whatever was left out inside it.
    """
    lines = page_lines(page or "")
    named = any(x.article for x in lines)
    if named:
        lines = [x for x in lines if x.article]
    parts = [x.article if named else x.part for x in lines]
    windows = [
        sum(x.own for x, p in zip(lines[i : i + WINDOW], parts[i : i + WINDOW]) if not named or p == parts[i])
        for i in range(len(lines))
    ]
    enough = min(SURGE, max(windows, default=0))
    surges = [i for i, w in enumerate(windows) if w >= enough]
    if not surges:
        return ""
    first, last = parts[surges[0]], parts[min(surges[-1] + (0 if named else WINDOW - 1), len(lines) - 1)]
    kept = [x for x, p in zip(lines, parts) if first <= p <= last]
    if not named:
        # menus that no name gives away are lines of links around the text
        told = [i for i, x in enumerate(kept) if 2 * x.own > len(x.text)]
        kept = kept[told[0] : told[-1] + 1] if told else []
    return "\n".join(x.text for x in kept)


def _extract(at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(x.as_py()) for x in batch.column(at)]
            columns = [c for k, c in enumerate(batch.columns) if k != at]
            names = [n for k, n in enumerate(batch.schema.names) if k != at]
            extra = [pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, *extra], [*names, "text", "n_chars"])

    return run


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the column ``html`` of ``pages`` by ``text`` and ``n_chars``, its main text and length.

    Null and empty pages, and pages without an article, have an empty text; pages of any
    length are read whole. Other columns stay, except any named like the two new ones.
    Repeated rows stay, and an empty table gives an empty table.
    """
    kept = [c for c in pages.columns if c not in ("text", "n_chars")]
    schema = pages.select(*[c for c in kept if c != "html"]).schema.add("text", "string").add("n_chars", "long")
    return pages.select(*kept).withColumn("html", F.col("html").cast("string")).mapInArrow(_extract(kept.index("html")), schema)
