"""Extract the visible text from HTML pages, using a text-browser layout.

Blocks start on a new line, paragraphs are separated by a blank line, list items get markers and
indentation, and table cells are aligned in columns. Rendering is map-only and needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple
from unicodedata import combining, east_asian_width

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.documents import decode_utf8, map_texts, with_struct_fields
from ledgersieve.llm.html_styles import AncestorMatches, Cascade
from ledgersieve.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Element,
    parse_html,
)

_INVISIBLE_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video".split()
)
_PARAGRAPH_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
    "xmp",
}
_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option"}
_PREFORMATTED_TAGS = frozenset("pre textarea xmp".split())
_FORM_CONTROL_TAGS = frozenset("button select textarea".split())
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-caption table-cell table-row".split()
)
# Children of flex and grid containers get their own box regardless of their display value.
_CONTAINER_DISPLAYS = frozenset("flex grid inline-flex inline-grid".split())
# Maps the display value of a div or span to the equivalent table tag.
_TABLE_ROLES = {"table": "table", "table-row": "tr", "table-cell": "td"}
_ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)

# Limit the padding that layout can add for a malicious page. Text is never truncated.
_MAX_INDENT = 80
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMN_START = 400
_MAX_SPAN = 100
_COLUMN_GAP = "  "
# Each table copies the text of its nested tables, so deeper ones fall back to one line per cell.
_MAX_TABLE_DEPTH = 8

_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add ``title`` and visible ``text`` columns extracted from each row's ``html``.

    Excludes scripts, comments, closed dialog and details elements, and content hidden by an
    attribute or by the page's own CSS (see ``Cascade``), unless the entire body is hidden.
    Malformed, truncated and deeply nested pages are rendered best-effort. Null or empty HTML yields
    empty strings, and each row is rendered independently, including duplicates. Existing ``title``
    and ``text`` columns are replaced, and empty input produces empty output.
    """

    def render(html: bytes) -> tuple[str, str]:
        return render_html(decode_utf8(html))

    return with_struct_fields(
        pages_df, map_texts(F.col("html"), lambda: render, "title string, text string")
    )


def render_html(html: str) -> tuple[str, str]:
    """Return the title and visible text of a single page."""
    cleaned = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    page = parse_html(cleaned.replace("\0", ""))
    buffer = _TextBuffer()
    cascade = Cascade(page.styles)
    # Traverse with an explicit stack of generators so deep nesting cannot hit the recursion limit.
    stack = [_render_element(page.root, _LayoutContext(buffer), cascade)]
    while stack:
        child = next(stack[-1], None)
        if child is None:
            stack.pop()
        else:
            stack.append(_render_element(*child, cascade))
    return " ".join(page.title.split()), "\n".join(buffer.finish())


class _TextBuffer:
    """Line buffer for rendered text.

    Blank lines and list markers are deferred until text is written, so empty elements emit nothing.
    """

    def __init__(self):
        self.lines, self.parts = [], []
        self.indent = 0
        self.marker = ""
        self.wants_blank_line = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            first_line, *remaining_lines = text.split("\n")
            self._add(first_line)
            for line in remaining_lines:
                self.break_line()
                self._add(line)
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            self._add(
                text if self.parts and self.parts[-1][-1] != " " else text.lstrip(" ")
            )

    def break_line(self) -> None:
        if self.parts:
            self.end_block()
        elif self.lines:
            self.lines.append("")

    def end_block(self, blank_line: bool = False) -> None:
        if self.parts:
            self.lines[-1] = (
                (self.lines[-1] + "".join(self.parts)).replace("\xa0", " ").rstrip()
            )
            self.parts = []
        self.wants_blank_line |= blank_line

    def finish(self) -> list[str]:
        self.end_block()
        text = "\n".join(self.lines).strip("\n")
        return text.split("\n") if text else []

    def _add(self, text: str) -> None:
        if text and not self.parts:
            if self.wants_blank_line and self.lines and self.lines[-1]:
                self.lines.append("")
            self.lines.append(self.marker.rjust(min(self.indent, _MAX_INDENT)))
            self.marker, self.wants_blank_line = "", False
        if text:
            self.parts.append(text)


class _Cell(NamedTuple):
    canvas: _TextBuffer
    columns: int
    rows: int
    align: str


@dataclass
class _ListCounter:
    """Numbering state of an ordered list: the next number, the step and the marker ``type``."""

    number: int
    step: int
    type: str

    def take(self) -> str:
        number, label = self.number, ""
        self.number += self.step
        if self.type.lower() == "a":
            while number > 0:
                number, letter_index = divmod(number - 1, 26)
                label = chr(ord("a") + letter_index) + label
        elif self.type.lower() == "i" and 0 < number < 4000:
            for numeral, value in _ROMAN_NUMERALS.items():
                count, number = divmod(number, value)
                label += numeral * count
        return (label.upper() if self.type.isupper() else label) or str(number)


class _LayoutContext(NamedTuple):
    """Inherited layout state. ``is_item`` is true if the parent is a flex or grid container."""

    canvas: _TextBuffer
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    is_item: bool = False
    numbering: _ListCounter | None = None
    table: list[list[_Cell]] | None = None
    table_depth: int = 0
    ancestry: AncestorMatches = AncestorMatches()


def _render_element(
    element: Element, ctx: _LayoutContext, cascade: Cascade
) -> Iterator[tuple[Element, _LayoutContext]]:
    """Write an element's text nodes and yield its child elements, in document order."""
    style, ancestry = cascade.style(element, ctx.ancestry)
    if element.tag in ("body", "html"):
        # Ignore page-level hiding, which only lasts until the page's scripts have run.
        style.pop("visibility", None)
    elif _is_hidden(element, style):
        return
    if element.tag in ("div", "span") and style.get("display") in _TABLE_ROLES:
        element = element._replace(tag=_TABLE_ROLES[style["display"]])
    tag, attributes, children = element
    if ancestry is not ctx.ancestry:
        ctx = ctx._replace(ancestry=ancestry)
    buffer = ctx.canvas
    child_ctx = _build_child_context(element, style, ctx)
    display = _resolve_display(tag, style, ctx)
    is_block = display in _BLOCK_DISPLAYS
    is_paragraph = tag in _PARAGRAPH_TAGS or (tag in LIST_TAGS and not ctx.in_list)
    if is_block:
        buffer.end_block(is_paragraph)
    indent = 2 if tag in ("blockquote", "dd") else 0
    if tag == "br":
        buffer.break_line()
    elif tag == "li" and is_block:
        buffer.marker = _next_list_marker(attributes, ctx.numbering)
        indent = len(buffer.marker)
    elif tag == "details" and "open" not in attributes:
        children = [node for node in children if getattr(node, "tag", "") == "summary"][
            :1
        ]
    elif tag == "input" and attributes.get("type", "").lower() in (
        "button",
        "reset",
        "submit",
    ):
        children = [f" {attributes.get('value', '')} "]
    if display.startswith("inline-") and not child_ctx.preformatted:
        children = [" ", *children, " "]
    buffer.indent += indent
    for child in children:
        if not isinstance(child, str):
            yield child, child_ctx
        elif child_ctx.visible:
            child_ctx.canvas.write(child, child_ctx.preformatted)
    buffer.indent -= indent
    if tag == "table" and child_ctx.table:
        buffer.end_block()
        buffer.write("\n".join(_render_table_lines(child_ctx.table)), preformatted=True)
    elif tag == "li":
        buffer.marker = ""
    if is_block:
        buffer.end_block(is_paragraph)


def _resolve_display(tag: str, style: dict[str, str], ctx: _LayoutContext) -> str:
    """Return the effective display value. Text in ``inline-*`` boxes never joins adjacent words."""
    if tag == "table":
        return "table"
    is_block_by_default = tag in _LINE_BREAK_TAGS or (
        tag in CELL_TAGS and ctx.table is None
    )
    display = style.get("display", "block" if is_block_by_default else "inline")
    needs_own_box = ctx.is_item or tag in _FORM_CONTROL_TAGS
    return "inline-block" if display == "inline" and needs_own_box else display


def _is_hidden(element: Element, style: dict[str, str]) -> bool:
    tag, attributes, _ = element
    is_hidden_by_default = "hidden" in attributes or (
        tag == "dialog" and "open" not in attributes
    )
    return (
        tag in _INVISIBLE_TAGS
        or style.get("display", "none" if is_hidden_by_default else "") == "none"
    )


def _build_child_context(
    element: Element, style: dict[str, str], ctx: _LayoutContext
) -> _LayoutContext:
    """Build the context for an element's children. Also appends rows and cells to their table."""
    tag, attributes, _ = element
    if style.get("visibility") in ("collapse", "hidden", "visible"):
        ctx = ctx._replace(visible=style["visibility"] == "visible")
    if tag in _PREFORMATTED_TAGS or "white-space" in style:
        ctx = ctx._replace(
            preformatted=style.get("white-space", "pre").startswith("pre")
        )
    if ctx.is_item != (style.get("display") in _CONTAINER_DISPLAYS):
        ctx = ctx._replace(is_item=not ctx.is_item)
    if tag in LIST_TAGS:
        return ctx._replace(
            in_list=True,
            numbering=_build_list_counter(element) if tag == "ol" else None,
        )
    if tag == "table":
        depth = ctx.table_depth + 1
        return ctx._replace(
            table=[] if depth <= _MAX_TABLE_DEPTH else None, table_depth=depth
        )
    if ctx.table is None:
        return ctx
    if tag == "tr" or (tag in CELL_TAGS and not ctx.table):
        ctx.table.append([])
    if tag in CELL_TAGS:
        spans = (
            _parse_int_attribute(attributes, name, 1) for name in ("colspan", "rowspan")
        )
        align = style.get("text-align", attributes.get("align", "").lower())
        cell = _Cell(
            _TextBuffer(), *(min(max(span, 1), _MAX_SPAN) for span in spans), align
        )
        ctx.table[-1].append(cell)
        return ctx._replace(canvas=cell.canvas, table=None)
    return ctx


def _build_list_counter(ordered_list: Element) -> _ListCounter:
    _, attributes, children = ordered_list
    item_count = sum(getattr(child, "tag", "") == "li" for child in children)
    default_start, step = (item_count, -1) if "reversed" in attributes else (1, 1)
    return _ListCounter(
        _parse_int_attribute(attributes, "start", default_start),
        step,
        attributes.get("type", "1"),
    )


def _next_list_marker(attributes: dict[str, str], counter: _ListCounter | None) -> str:
    if counter is None:
        return "* "
    counter.number = _parse_int_attribute(attributes, "value", counter.number)
    return f"{counter.take()}. "


def _parse_int_attribute(attributes: dict[str, str], name: str, default: int) -> int:
    match = _NUMBER.match(attributes.get(name, ""))
    return int(match[1]) if match else default


def _render_table_lines(table: Sequence[Sequence[_Cell]]) -> Iterator[str]:
    """Lay out cells on a grid and yield its lines, sizing each column to fit its widest cell."""
    grid = []
    next_free_row = defaultdict(int)
    spans_by_col = defaultdict(list)
    for row_index, row in enumerate(table):
        grid.append([])
        col = 0
        for cell in row:
            while next_free_row[col] > row_index:
                col += 1
            lines, end_col = cell.canvas.finish(), col + cell.columns
            next_free_row.update(
                dict.fromkeys(range(col, end_col), row_index + cell.rows)
            )
            content_width = min(
                max(map(_display_width, lines), default=0), _MAX_COLUMN_WIDTH
            )
            width = content_width + len(_COLUMN_GAP) if lines else 0
            spans_by_col[col].append((end_col, width))
            if lines:
                grid[-1].append((col, end_col, cell.align, lines))
            col = end_col
    offsets = defaultdict(int)
    for col in range(len(next_free_row)):
        for end_col, width in [(col + 1, 0), *spans_by_col[col]]:
            offsets[end_col] = max(
                offsets[end_col], min(offsets[col] + width, _MAX_COLUMN_START)
            )
    for row in grid:
        for cell_lines in zip_longest(*(lines for *_, lines in row)):
            parts, line_width = [], 0
            for (col, end_col, align, _), cell_line in zip(row, cell_lines):
                if cell_line:
                    width = _display_width(cell_line) + len(_COLUMN_GAP)
                    free_width = max(0, offsets[end_col] - offsets[col] - width)
                    align_offset = {"right": free_width, "center": free_width // 2}.get(
                        align, 0
                    )
                    padding = max(0, offsets[col] + align_offset - line_width)
                    parts += [" " * padding, cell_line, _COLUMN_GAP]
                    line_width += padding + width
            yield "".join(parts)


def _display_width(text: str) -> int:
    """Return the monospace display width, counting wide characters as 2 and combining ones as 0."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in text if not combining(char)
    )
