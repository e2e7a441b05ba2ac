"""Turning web pages into text the way a browser lays them out.

A tree is built from the page's tags, closing the elements whose end tags authors leave out.
Everything a reader would see is then written in order: blocks on lines of their own with a blank line
around paragraphs, list items with their marker and depth, tables with aligned columns.

Pages are handled one at a time in a vectorized function, without shuffling.  Defined cases: null
gives null, an empty page gives empty text; unclosed and stray tags are repaired; comments and
declarations that never end hide the rest of the page, as in a browser; nesting beyond
``MAX_DEPTH`` is flattened without losing text; repeated rows are treated alike.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Also what describes a drawing or a formula to programs.
INVISIBLE = frozenset("head script style template noscript title datalist object iframe audio video canvas "
                      "desc defs metadata annotation annotation-xml".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure hr".split())
LINES = frozenset("html body div article section nav aside header footer main address form fieldset li dt dd "
                  "tr caption thead tbody tfoot figcaption details summary center legend".split())
BLOCKS = PARAGRAPHS | LINES
# Choices, fields and labels in drawings stand apart, but do not end a paragraph.
APART = frozenset("select option optgroup textarea svg text".split())
# What an opening tag closes when still open, and the elements that stop the search for it.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "body": ({"head"}, set()),
} | {tag: ({"p"}, {"table", "td", "th", "li", "button"}) for tag in BLOCKS - {"li", "dt", "dd", "tr", "html", "body",
                                                                           "thead", "tbody", "tfoot", "caption"}}
HIDING_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
VISIBILITY = re.compile(r"visibility\s*:\s*(hidden|collapse|visible)", re.IGNORECASE)
COMMENT_END = re.compile(r"--!?>")
# A cell covers no more columns than this.
MAX_SPAN = 1000
SPACES = re.compile(r"[ \t\n\r\f]+")
MAX_DEPTH = 200


@dataclass
class Element:
    tag: str
    hidden: bool = False
    seen: bool = True
    start: int = 1
    span: int = 1
    children: list[Element | str] = field(default_factory=list)


def _number(text: str | None, otherwise: int = 1) -> int:
    return int(text) if text and re.fullmatch(r"-?\d{1,9}", text, re.ASCII) else otherwise


class TreeBuilder(HTMLParser):
    """Builds the tree of a page; ``root`` holds what stands outside any element.

    An element that is not displayed is ``hidden`` with all it holds.  One that is only invisible (not
    ``seen``) loses its own text, but elements in it can be visible again.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closes, borders = IMPLIED_ENDS.get(tag, ((), ()))
        self._close(closes, borders)
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.handle_starttag("tr", [])
        given = dict(attrs)
        hidden = tag in INVISIBLE or "hidden" in given or bool(HIDING_STYLE.search(given.get("style") or ""))
        visibility = VISIBILITY.search(given.get("style") or "")
        seen = visibility[1].lower() == "visible" if visibility else self.open[-1].seen
        element = Element(tag, hidden, seen, _number(given.get("start")),
                          min(max(_number(given.get("colspan")), 1), MAX_SPAN))
        self.open[-1].children.append(element)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, {"table"} if tag not in ("table", "body", "html") else ())

    def handle_data(self, data: str) -> None:
        if self.open[-1].seen:
            self.open[-1].children.append(data)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """Where the comment at ``i`` ends."""
        for empty in ("<!-->", "<!--->"):
            if self.rawdata.startswith(empty, i):
                return i + len(empty)
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Where ``<![`` ... ends: a comment up to the next ``>``, but text in drawings and formulas."""
        if self.rawdata.startswith("<![CDATA[", i) and any(element.tag in ("svg", "math") for element in self.open):
            end = self.rawdata.find("]]>", i)
            self.handle_data(self.rawdata[i + 9:end if end >= 0 else None])
            return end + 3 if end >= 0 else len(self.rawdata)
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def _close(self, tags, borders) -> None:
        """Close the outermost run of open elements down to the nearest of ``tags``."""
        nearest = 0
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in tags:
                nearest = place
                if len(tags) == 1:
                    break
            if self.open[place].tag in borders:
                break
        if nearest:
            del self.open[nearest:]


class Layout:
    """Collects finished lines; ``gap`` is the number of line breaks due before more text."""

    def __init__(self) -> None:
        self.out: list[str] = []
        self.gap = 0
        self.space = False
        self.indent = ""

    def need(self, breaks: int) -> None:
        self.gap = max(self.gap, breaks)
        self.space = False

    def write(self, text: str) -> None:
        """Write text without surrounding white space, after any breaks or space due."""
        if self.gap:
            if self.out:
                self.out.append("\n" * self.gap)
            self.out.append(self.indent)
        elif self.space:
            self.out.append(" ")
        elif not self.out:
            self.out.append(self.indent)
        self.gap, self.space = 0, False
        self.out.append(text)

    def flow(self, text: str) -> None:
        """Write running text, folding white space."""
        words = SPACES.sub(" ", text)
        if words.startswith(" "):
            self.space = not self.gap and bool(self.out)
        if words.strip(" "):
            self.write(words.strip(" "))
            self.space = words.endswith(" ")


def _rows(table: Element) -> list[list[Element]]:
    """Rows of cells of a table, also inside its sections.  Cells over several columns are followed by empty ones."""
    rows = []
    for child in table.children:
        if isinstance(child, Element) and not child.hidden:
            if child.tag == "tr":
                cells = [c for c in child.children if isinstance(c, Element) and c.tag in ("td", "th") and not c.hidden]
                rows.append([part for cell in cells for part in [cell] + [Element("td")] * (cell.span - 1)])
            elif child.tag in ("thead", "tbody", "tfoot"):
                rows.extend(_rows(child))
    return rows


def _table(table: Element, layout: Layout) -> None:
    """Text outside cells first, such as the caption; then one line per row, columns aligned."""
    def outside(element: Element) -> None:
        for child in element.children:
            if isinstance(child, str):
                layout.flow(child)
            elif child.tag in ("tr", "thead", "tbody", "tfoot") and not child.hidden:
                outside(child)
            elif child.tag not in ("td", "th"):
                _render(child, layout)
    outside(table)
    cells = [[SPACES.sub(" ", _text(cell)) for cell in row] for row in _rows(table)]
    widths = [max(len(row[n]) for row in cells if n < len(row)) for n in range(max(map(len, cells), default=0))]
    for row in cells:
        layout.need(1)
        line = "  ".join(cell.ljust(width) for cell, width in zip(row, widths, strict=False)).rstrip(" ")
        if line:
            layout.write(line)


def _render(element: Element, layout: Layout, marker: str = "") -> None:
    if element.hidden:
        return
    tag = element.tag
    if tag == "br":
        layout.gap, layout.space = min(layout.gap + 1, 2), False
        return
    around = 2 if tag in PARAGRAPHS else 1 if tag in LINES or tag in APART else 0
    if tag in ("ul", "ol") and layout.indent:
        around = 1
    indent = layout.indent
    if around:
        layout.need(around)
    if marker and element.seen:
        layout.write(marker)
        layout.space, layout.indent = True, indent + " " * (len(marker) + 1)
    if tag == "table":
        _table(element, layout)
    elif tag == "mfrac":
        layout.flow("/".join(_text(Element("", children=[part])) for part in element.children
                             if isinstance(part, Element)))
    elif tag in ("pre", "textarea"):
        text = _plain(element).strip("\n")
        if text:
            layout.write(text.replace("\n", "\n" + layout.indent))
    else:
        number = element.start
        for child in element.children:
            if isinstance(child, str):
                layout.flow(child)
            elif child.tag == "li" and not child.hidden:
                _render(child, layout, f"{number}." if tag == "ol" else "-")
                number += 1
            else:
                _render(child, layout)
    layout.indent = indent
    if around:
        layout.need(around)


def _plain(element: Element) -> str:
    return "".join(child if isinstance(child, str) else "\n" if child.tag == "br" else _plain(child)
                   for child in element.children if isinstance(child, str) or not child.hidden)


def _text(element: Element) -> str:
    layout = Layout()
    _render(Element("", children=element.children), layout)
    return "".join(layout.out)


def page_text(html: str) -> str:
    """The visible text of one page."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return _text(builder.root)


@F.pandas_udf(StringType())
def visible_text(pages: pd.Series) -> pd.Series:
    """A column of pages as text."""
    return pages.map(lambda html: None if html is None else page_text(html))


def extract_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return read_table(spark, tables_dir, "pages").select("page_id", "url", visible_text("html").alias("text"))
