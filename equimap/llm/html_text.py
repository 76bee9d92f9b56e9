"""Visible text of HTML pages, laid out much as a browser shows it.

A tree builder follows the tags, with the ones that HTML lets authors leave
out. An element is laid out when it closes and its text joins its parent's,
so pages may nest as deep as they like. Paragraphs stand apart, list items
get bullets or numbers, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, groupby, zip_longest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import pages

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
UNSEEN = {"datalist", "head", "noscript", "script", "style", "template", "title"}
SPACED = {"blockquote", "dl", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "ol", "p", "pre", "table", "ul"}
BLOCKS = SPACED | {"address", "article", "aside", "body", "caption", "dd", "details", "div", "dt", "fieldset", "figcaption",
                   "footer", "form", "header", "html", "li", "main", "nav", "section", "summary"}
SECTIONS = {"tbody", "tfoot", "thead"}
NEVER_SHOWN = {"noscript", "template"}
#: For a start tag, the open elements that it ends, and the ones beyond which it does not look.
ENDS = {
    "li": ({"li"}, {"ol", "ul"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table", "tr"} | NEVER_SHOWN)),
    "tr": ({"tr"}, {"table"} | NEVER_SHOWN),
    **dict.fromkeys(SECTIONS, ({"tr"} | SECTIONS, {"table"} | NEVER_SHOWN)),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, {"select"})),
}
#: For a part of a table, the elements it may stand in; its start tag ends all others (a caption, a form) inside the nearest one.
STANDS_IN = {
    **dict.fromkeys(SECTIONS, {"table"}),
    "tr": {"table"} | SECTIONS,
    **dict.fromkeys(("td", "th"), {"table", "tr"} | SECTIONS),
}
CELL_WIDTH = 60
REMOVED = re.compile(r"display\s*:\s*none", re.I)
VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
LINE, GAP, BREAK = "line", "gap", "break"
Cell = tuple[list[str], int, int]  # lines, columns spanned, rows spanned


class Preformatted(str):
    """Text whose white space is kept."""


def number(text: str | None, otherwise: int) -> int:
    """An attribute that should be a whole number."""
    digits = re.match(r"\s*([+-]?[0-9]{1,9})", text or "")
    return int(digits[1]) if digits else otherwise


@dataclass
class Element:
    """An open element. ``content`` holds texts, marks as one-item tuples, and lists of finished lines.

    The text of a ``transparent`` element is not shown, but that of elements in it may be.
    """

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    content: list = field(default_factory=list)
    rows: list[list[Cell]] = field(default_factory=list)
    items: int = 0
    transparent: bool = False

    @property
    def hidden(self) -> bool:
        return (self.tag in UNSEEN or "hidden" in self.attributes
                or bool(REMOVED.search(self.attributes.get("style") or "")))


def lay_out(content: list) -> list[str]:
    """Lines of an element's content, with white space collapsed and gaps of one empty line."""
    lines: list[str] = []
    words: list[str] = []
    gap = False

    def put(more: list[str]) -> None:
        nonlocal gap
        if lines and gap:
            lines.append("")
        lines.extend(more)
        gap = False

    def finish(always: bool = False) -> None:
        text = ""
        for kind, run in groupby(words, type):
            part = "".join(run)
            if kind is str:
                part = SPACE.sub(" ", part)
                part = part.lstrip(" ") if not text or text[-1] == " " else part
            text += part
        text = text.rstrip()
        words.clear()
        if text or always and lines:
            put([text])

    for part in content:
        if isinstance(part, str):
            words.append(part)
            continue
        finish(always=part == (BREAK,))
        if isinstance(part, list):
            put(part)
        gap = gap or part == (GAP,)
    finish()
    return lines


def align(rows: list[list[Cell]]) -> list[str]:
    """Lines of a table whose cells start at the same place in every row.

    A cell that spans rows keeps its columns free in the rows below. A cell
    wider than 60 characters is shown whole but does not widen its column.
    """
    placed, held, widths, wide = [], {}, {}, []
    for row in rows:
        at, cells = 0, []
        taken = set(held)
        held = {column: left - 1 for column, left in held.items() if left > 1}
        for lines, span, down in row:
            while at in taken:
                at += 1
            cells.append((at, lines))
            width = max((len(x) for x in lines if len(x) <= CELL_WIDTH), default=0)
            widths[at] = max(widths.get(at, 0), width if span == 1 else 0)
            if span > 1:
                wide.append((at, span, width))
            if down > 1:
                held.update(dict.fromkeys(range(at, at + span), down - 1))
            at += span
        placed.append(cells)

    for at, span, width in wide:  # what the columns below do not offer goes to the last of them
        below = [c for c in range(at, at + span) if c in widths]
        widths[below[-1]] += max(0, width - sum(widths[c] + 2 for c in below) + 2)
    columns = sorted(widths)
    starts = dict(zip(columns, accumulate((widths[c] + 2 for c in columns), initial=0)))
    shown = []
    for cells in placed:
        for parts in zip_longest(*(lines for _, lines in cells), fillvalue=""):
            line = ""
            for (at, _), part in zip(cells, parts):
                line = f"{line}  " if len(line) > starts[at] - 2 and line else line.ljust(starts[at])
                line += part
            shown.append(line.rstrip())
    return shown


def indent(lines: list[str], first: str) -> list[str]:
    return [((" " * len(first) if k else first) + line).rstrip() for k, line in enumerate(lines)]


class PageText(HTMLParser):
    """Builds the tree of one page and lays out each element as it closes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("")]
        self.depth: Counter[str] = Counter()  # open elements of each tag, so that most look-ups need no search

    def close_through(self, tags: set[str], stop: set[str]) -> None:
        """Close the elements up to and with the outermost of ``tags`` inside the nearest ``stop``."""
        found = 0
        if not any(self.depth[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in stop:
                break
            if self.open[depth].tag in tags:
                found = depth
        while found and len(self.open) > found:
            self.end_element()

    def close_inside(self, holders: set[str]) -> None:
        """Close the elements opened inside the nearest of ``holders``, but none from within markup that is never shown."""
        if not any(self.depth[tag] for tag in holders):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in NEVER_SHOWN:
                return
            if self.open[depth].tag in holders:
                while len(self.open) > depth + 1:
                    self.end_element()
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD and tag not in ("head", "html"):
            self.close_through({"head"}, {"body", "template"})
        if tag in STANDS_IN:
            self.close_inside(STANDS_IN[tag])
        if tag in ENDS:
            self.close_through(*ENDS[tag])
        if tag in BLOCKS or tag == "hr":
            self.close_through({"p"}, {"button", "caption", "object", "table", "td", "th"})
        if tag in ("td", "th") and self.open[-1].tag in STANDS_IN["tr"]:
            self.begin_element(Element("tr"))
        if tag == "br":
            self.open[-1].content.append((BREAK,))
        elif tag == "hr":
            self.open[-1].content.append((GAP,))
        elif tag not in VOID:
            self.begin_element(Element(tag, dict(attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a closing slash means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        if not self.depth[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                while len(self.open) > depth:
                    self.end_element()
                return
            if self.open[depth].tag in ("td", "th", "table") and tag not in {"table", "tr", "body", "html"} | SECTIONS | NEVER_SHOWN:
                return

    def handle_data(self, data: str) -> None:
        inner = self.open[-1]
        if inner.transparent:
            return
        if not self.depth["pre"]:
            inner.content.append(data)
            return
        first, *more = (data.removeprefix("\n") if inner.tag == "pre" and not inner.content else data).split("\n")
        inner.content.append(Preformatted(first))
        for line in more:
            inner.content.extend([(BREAK,), Preformatted(line)])

    def begin_element(self, element: Element) -> None:
        set_here = VISIBILITY.search(element.attributes.get("style") or "")
        element.transparent = set_here[1].lower() != "visible" if set_here else self.open[-1].transparent
        element.items = number(element.attributes.get("start"), 1) - 1 if element.tag == "ol" else 0
        self.open.append(element)
        self.depth[element.tag] += 1

    def end_element(self) -> None:
        ended = self.open.pop()
        self.depth[ended.tag] -= 1
        parent = self.open[-1]
        if ended.hidden:
            return
        if ended.tag == "details" and "open" not in ended.attributes:
            ended.content = ended.attributes.get("_summary") or []
        if ended.tag == "summary":
            parent.attributes["_summary"] = list(ended.content)
        if ended.tag in ("td", "th") and parent.tag == "tr":
            across, down = (min(max(number(ended.attributes.get(k), 1), 1), 1000) for k in ("colspan", "rowspan"))
            parent.rows.append([(lay_out(ended.content), across, down)])
        elif ended.tag == "tr" or ended.tag in SECTIONS:
            rows = [[cell for row in ended.rows for cell in row]] if ended.tag == "tr" else ended.rows
            parent.content.extend([(LINE,), *ended.content] if ended.tag == "tr" else ended.content)
            if parent.tag in STANDS_IN[ended.tag]:
                parent.rows.extend(rows)
            else:  # no table around them
                parent.content.extend([(LINE,), *([line] for line in align(rows)), (LINE,)])
        elif ended.tag == "table":
            parent.content.extend([(GAP,), *ended.content, (LINE,), align(ended.rows), (GAP,)])
        elif ended.tag == "li":
            numbered = parent.tag == "ol"
            parent.items = number(ended.attributes.get("value"), parent.items + 1)
            lines = indent(lay_out(ended.content), f"{parent.items}. " if numbered else "- ")
            parent.content.extend([(LINE,), lines, (LINE,)])
        elif ended.tag in ("blockquote", "dd"):
            mark = (GAP,) if ended.tag == "blockquote" else (LINE,)
            parent.content.extend([mark, indent(lay_out(ended.content), "  "), mark])
        elif ended.tag in BLOCKS:
            nested_list = ended.tag in ("ol", "ul") and parent.tag == "li"
            mark = (GAP,) if ended.tag in SPACED and not nested_list else (LINE,)
            parent.content.extend([mark, *ended.content, mark])
        else:
            parent.content.extend(ended.content)


def visible_text(html: str | None) -> str | None:
    """The page's visible text; null stays null, and a page without any gives an empty text."""
    if html is None:
        return None
    page = PageText()
    page.feed(html)
    page.close()
    while len(page.open) > 1:
        page.end_element()
    return "\n".join(lay_out(page.open[0].content))


def page_text(html: Column | str) -> Column:
    """Visible text of a column of HTML pages."""
    @F.arrow_udf("string")
    def of_pages(column: pa.Array) -> pa.Array:
        return pa.array(map(visible_text, column.to_pylist()), pa.string())

    return of_pages(html)


def page_texts_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page."""
    return pages(spark, data_dir).select("page_id", "url", page_text("html").alias("text"))
