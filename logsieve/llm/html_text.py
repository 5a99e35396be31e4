"""Visible text of web pages, laid out as a browser would read.

A tree builder opens and closes elements as browsers do: paragraphs, list
items, table rows and cells end where the next one begins, and stray end tags
are ignored. Elements are rendered when they close, so depth costs no
recursion. Blocks begin new lines, paragraphs stand apart, lists are marked
and indented, and the cells of a table are padded to common columns. Formulas
are written in one line, with a slash for fractions, and drawings give their
labels. Nothing visible is left out, but for labels that a drawing only
defines and shows by reference.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|(?P<endless>\Z)))|<[!?][^>]*+>"
    # A quote delimits a value right after the equals sign only.
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+|(?=>)))*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*+)(?P<attrs2>[^>]*+)>", re.DOTALL)
HIDDEN_STYLE = re.compile(r"(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.IGNORECASE)
HIDDEN_ATTR = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.IGNORECASE)
STYLE = re.compile(r"(?:^|\s)style\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
NUMBER = {k: re.compile(rf"(?:^|\s){k}\s*=\s*[\"']?\s*(\d+)", re.IGNORECASE) for k in ("start", "colspan", "rowspan")}
INPUT_HIDDEN = re.compile(r"\"[^\"]*\"|'[^']*'")

VOID = frozenset("area base basefont bgsound br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style template noscript title object iframe audio video canvas datalist".split())
#: What is not shown of drawings and formulas.
UNSEEN_PARTS = {"svg": frozenset("desc metadata defs symbol clippath mask pattern marker".split()),
                "math": frozenset("annotation annotation-xml mphantom".split())}
PART_HIDDEN = re.compile(r"(?:^|\s)(?:display\s*=\s*[\"']?none|visibility\s*=\s*[\"']?(?:hidden|collapse))", re.IGNORECASE)
#: Parts of drawings and formulas that hold ordinary page content, and page elements that end a drawing or formula elsewhere.
HOLDS_PAGE = frozenset("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
ENDS_PART = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta nobr "
                      "ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
#: What may stand in a page's head; anything else ends it.
IN_HEAD = frozenset("title meta link base basefont bgsound style script noscript noframes template".split())
RAW = frozenset("script style textarea title iframe noscript template".split())
APART = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure fieldset".split())
BLOCKS = APART | frozenset("address article aside body center dd details dialog div dt figcaption footer form header hgroup html "
                           "legend li main menu nav option search section summary tr td th thead tbody tfoot caption".split())
#: What an opening tag closes, and how far up.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    **{t: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for t in ("thead", "tbody", "tfoot")},
    "body": ({"head"}, {"html"}),
}
#: Longer lines of a column that others follow are folded at spaces.
WIDEST_COLUMN = 40
FOLDED = re.compile(rf"\S(?:.{{0,{WIDEST_COLUMN - 1}}}(?=\s|$)|\S*)")
ROW_GROUPS = ("thead", "tbody", "tfoot")
MOST_ROWS = 65534  # that a cell can span
GAP = None  # an empty line between blocks, however many ask for it


class Box:
    """An open element; inline elements write into the nearest block above them."""

    __slots__ = ("after", "cells", "down", "held", "inline", "lines", "mute", "number", "part", "pre", "rows", "seen", "span", "tag", "target")

    def __init__(self, tag: str, parent: Box | None, seen: bool, attrs: str = ""):
        self.tag, self.seen = tag, seen
        self.target = self if parent is None or tag in BLOCKS else parent.target
        self.pre = tag == "pre" or tag == "textarea" or parent is not None and parent.pre
        around = parent.part if parent is not None else ""
        self.part = tag if tag in UNSEEN_PARTS else "" if tag in HOLDS_PAGE else around  # the drawing or formula around its content
        self.mute = self.part == "svg" and tag != "text" and (tag == "svg" or parent.mute)  # drawings show text in labels only
        self.after = ""
        self.lines: list[str | None] = []
        self.inline: list[str] = []
        self.rows: list[list[list[str]]] = []
        self.cells: list[list[str]] = []
        number = NUMBER["start"].search(attrs) if tag == "ol" else NUMBER["colspan"].search(attrs) if tag in ("td", "th") else None
        self.number = int(number[1][:9]) if number else 1
        self.span = min(self.number, 100) if tag in ("td", "th") else 1
        down = NUMBER["rowspan"].search(attrs) if tag in ("td", "th") else None
        self.down = (min(int(down[1][:9]), MOST_ROWS) or MOST_ROWS) if down else 1
        self.held: dict[int, int] = {}  # of a table: columns that cells from above take up, and for how many rows; of a row: those it adds

    def end_line(self, force: bool = False) -> None:
        if self.inline or force:
            text = "".join(self.inline)
            self.inline.clear()
            if self.pre:
                self.lines.extend(text.split("\n"))
            elif (text := " ".join(text.split())) or force:
                self.lines.append(text)


class Stack(list):
    """The open elements, outermost first; knows where each kind lies, so that a page's depth costs no time."""

    def __init__(self, root: Box):
        super().__init__([root])
        self.places: dict[str, list[int]] = defaultdict(list)
        self.blocks = [0]

    def push(self, box: Box) -> None:
        self.places[box.tag].append(len(self))
        if box.tag in BLOCKS:
            self.blocks.append(len(self))
        self.append(box)

    def take(self) -> Box:
        box = self.pop()
        self.places[box.tag].pop()
        if box.tag in BLOCKS:
            self.blocks.pop()
        return box

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost of these elements, or 0."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def first_above(self, low: int, tags: Iterable[str]) -> int | None:
        """The place of the outermost of these elements inside the one at `low`."""
        after = [(p, bisect_right(p, low)) for p in (self.places[t] for t in tags)]
        return min((p[i] for p, i in after if i < len(p)), default=None)


def _trim(lines: list[str | None]) -> list[str]:
    """Gaps become single empty lines, none at the ends."""
    out: list[str] = []
    gap = False
    for line in lines:
        if line is GAP:
            gap = True
        else:
            if gap and out:
                out.append("")
            out.append(line)
            gap = False
    return out


def _fold(line: str) -> list[str]:
    return FOLDED.findall(line) if len(line) > WIDEST_COLUMN else [line]


def _table(rows: list[list[list[str]]]) -> Iterator[str]:
    widths: dict[int, int] = {}
    rows = [[[x for line in cell for x in _fold(line)] for cell in row[:-1]] + row[-1:] for row in rows]
    for row in rows:
        for k, cell in enumerate(row[:-1]):
            widths[k] = max([widths.get(k, 0), *(len(x) for x in cell if len(x) <= WIDEST_COLUMN)])
    for row in rows:
        for i in range(max((len(c) for c in row), default=0)):
            parts = [(c[i] if i < len(c) else "").ljust(widths.get(k, 0) if k < len(row) - 1 else 0) for k, c in enumerate(row)]
            yield "  ".join(parts).rstrip()


def _end_row(table: Box, row: Box) -> None:
    """Add a row to its table; cells that go on below keep their columns."""
    table.rows.append(row.cells)
    table.held = {k: n - 1 for k, n in table.held.items() if n > 1} | row.held
    row.cells, row.held = [], {}


def _close(stack: Stack) -> None:
    """Render the innermost element into the one around it."""
    box = stack.take()
    if box.after:
        box.target.inline.append(box.after)
    if box.target is not box:
        return
    box.end_line()
    around = stack[-1].target
    if not box.seen:
        return
    tag = box.tag
    if tag in ("td", "th"):
        row, table = stack[stack.last(("tr", "table"))], stack[stack.last(("table",))]
        if row is not stack[0]:
            while len(row.cells) in table.held:
                row.cells.append([])
            if box.down > 1:
                row.held |= dict.fromkeys(range(len(row.cells), len(row.cells) + box.span), box.down - 1)
            row.cells += [_trim(box.lines)] + [[]] * (box.span - 1)
            return
    if tag == "tr" or tag == "table" and box.cells:
        table = box if tag == "table" else stack[stack.last(("table",))]
        if table is not stack[0] and box.cells:
            _end_row(table, box)
    elif tag in ROW_GROUPS:
        stack[stack.last(("table",))].held = {}
    lines = [*box.lines, *(x for cell in box.cells for x in cell)] if tag == "tr" else box.lines
    if tag == "table":
        lines = [*lines, *_table(box.rows)]
    elif tag == "li":
        parent = stack[stack.last(("ol", "ul", "menu"))]
        mark = "- "
        if parent.tag == "ol":
            mark, parent.number = f"{parent.number}. ", parent.number + 1
        lines = [(" " * len(mark) if i else mark) + x if x or not i else x for i, x in enumerate(_trim(lines))]
        lines = [x.rstrip() for x in lines] or [mark.rstrip()]
    elif tag in ("blockquote", "dd"):
        lines = [f"  {x}" if x else x for x in _trim(lines)]
    if lines:
        around.end_line()
        nested = tag in ("ul", "ol") and around.tag == "li"
        gap = [GAP] if tag in APART and not nested else []
        around.lines += gap + lines + gap


def _hidden(tag: str, attrs: str, part: str) -> bool:
    if tag in UNSEEN or part and tag in UNSEEN_PARTS[part]:
        return True
    if not attrs:
        return False
    if part == "svg" and PART_HIDDEN.search(attrs):
        return True
    style = STYLE.search(attrs)
    return bool(style and HIDDEN_STYLE.search(style[1]) or "hidden" in attrs.lower() and HIDDEN_ATTR.search(INPUT_HIDDEN.sub("''", attrs)))


def _self_closed(attrs: str) -> bool:
    """Whether a slash ends the tag; one at the end of a value without quotes belongs to the value."""
    if not attrs.endswith("/"):
        return False
    *before, last = INPUT_HIDDEN.sub("'' ", attrs).split()
    return "=" not in last and not (before and before[-1].endswith("="))


def _open_part(stack: Stack, tag: str) -> str:
    """Set an element of a drawing or formula apart from what stands before it; returns what to write after it."""
    around = stack[-1]
    if around.tag == "mfrac":
        around.number += 1
        if around.number == 3:
            around.target.inline.append("/")
        if tag == "mrow":
            around.target.inline.append("(")
            return ")"
    if tag in ("text", "mtd"):
        around.target.inline.append(" ")
        return " "
    return ""


def visible_text(page: str) -> str:
    """The text that a reader of the page sees."""
    stack = Stack(Box("#page", None, True))
    at, size = 0, len(page)
    last = page.rfind(">") + 1  # no tag ends after it

    def write(text: str) -> None:
        if stack[-1].tag == "head" and (html.unescape(text) if "&" in text else text).strip(" \t\n\f\r"):
            _close(stack)
        if text and stack[-1].seen and not stack[-1].mute:
            stack[-1].target.inline.append(html.unescape(text) if "&" in text else text)

    while at < size:
        found = MARKUP.search(page, at, last) if at < last else None
        if found is None:
            comment = page.find("<!--", max(at, last - 3))
            write(page[at:comment if comment >= 0 else size])
            break
        write(page[at:found.start()])
        at = found.end()
        if found["endless"] is not None:  # a comment up to the end of the page
            break
        tag = found["tag"] or found["tag2"]
        if not tag:
            continue
        tag, attrs = tag.lower(), found["attrs"] or found["attrs2"] or ""
        top = stack[-1]
        if found["end"] or found["end2"]:
            if tag == "br":
                top.target.end_line(force=True)
            k = stack.last((tag,))
            stops = () if tag in ("table", "body", "html") else ("table",) if tag in ("tr", "tbody", "thead", "tfoot") else ("table", "td", "th")
            if k and stack.last(stops) <= k and (tag in BLOCKS or not stack[k].seen or stack.blocks[-1] <= k):
                while len(stack) > k:
                    _close(stack)
            continue
        if top.tag == "head" and tag not in IN_HEAD:
            _close(stack)
            top = stack[-1]
        if top.part and tag in ENDS_PART:
            while stack[-1].part:
                _close(stack)
            top = stack[-1]
        if tag in ("br", "hr"):
            if top.seen:
                top.target.end_line(force=tag == "br")
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS:
            if tag in CLOSES:
                closed, limit = CLOSES[tag]
                first = stack.first_above(stack.last(limit), closed)
            else:
                first = stack.blocks[-1] if stack[stack.blocks[-1]].tag == "p" else None
            while first is not None and len(stack) > first:
                _close(stack)
            stack[-1].target.end_line()
        part = stack[-1].part
        seen = stack[-1].seen and not _hidden(tag, attrs, part)
        after = _open_part(stack, tag) if part and seen else ""
        if (part or tag in UNSEEN_PARTS) and _self_closed(attrs):
            if after:
                stack[-1].target.inline.append(after)
            continue
        stack.push(Box(tag, stack[-1], seen, attrs))
        stack[-1].after = after
        if tag in ROW_GROUPS:
            stack[stack.last(("table",))].held = {}
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(page, at)
            write(page[at:end.start() if end else size])
            at = end.start() if end else size
    while len(stack) > 1:
        _close(stack)
    stack[0].end_line()
    return "\n".join(_trim(stack[0].lines)).strip("\n")


def render_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """The visible text of every page: `page` (all other input columns) and `text`; null for a null page."""
    rest = [c for c in pages.columns if c != html_col]
    schema = T.StructType([T.StructField("page", T.StructType([pages.schema[c] for c in rest])), T.StructField("text", T.StringType())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if h.as_py() is None else visible_text(h.as_py()) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], names=["page", "text"])

    return pages.select(F.struct(*rest).alias("page"), F.col(html_col).alias("html")).mapInArrow(render, schema)
