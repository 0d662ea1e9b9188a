"""Renders HTML as plain text while preserving its layout.

All visible text is extracted, including navigation and footers. Blocks start on a new line,
paragraphs are separated by a blank line, list items get indented markers, and table columns are
aligned.
"""

from __future__ import annotations

import re
from collections.abc import Generator, Iterator, Set
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kithlink.llm.batches import make_text_udf
from kithlink.llm.html_layout import Cell, Flow, Layout
from kithlink.llm.html_styles import Styles
from kithlink.llm.html_tree import BLOCKS, HEADINGS, LISTS, Element, Tree, tags

# Element defaults from the browser's user-agent style sheet.
_HIDDEN_TAGS = tags(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style "
    "template title video"
)
_DISPLAYS = {
    **dict.fromkeys(BLOCKS | tags("legend optgroup option textarea"), "block"),
    "li": "list-item",
    "caption": "table-caption",
    "thead": "table-header-group",
    "tbody": "table-row-group",
    "tfoot": "table-footer-group",
    "tr": "table-row",
    "td": "table-cell",
    "th": "table-cell",
}
_PARAGRAPHS = HEADINGS | LISTS | tags("blockquote dl figure hr listing p pre table xmp")
_PREFORMATTED = tags("listing pre textarea xmp")
_INDENTED = tags("blockquote dd")
# Table sections in rendering order, and all ``display`` values that belong inside a table.
_SECTIONS = [
    "table-caption",
    "table-header-group",
    "table-row-group",
    "table-footer-group",
]
_IN_TABLE = frozenset([*_SECTIONS, "table-row", "table-cell"])
# Maps values of the ``type`` attribute to CSS list styles.
_LIST_TYPES = {
    "a": "lower-alpha",
    "A": "upper-alpha",
    "i": "lower-roman",
    "I": "upper-roman",
}
# Roman numerals for the ones place. Higher places substitute their own symbols for i, v and x.
_ROMAN_DIGITS = ["", "i", "ii", "iii", "iv", "v", "vi", "vii", "viii", "ix"]
# Input types that render no text, and default button labels.
_TEXTLESS_INPUTS = tags("checkbox color file hidden radio range")
_BUTTON_LABELS = {"submit": "Submit", "reset": "Reset"}

# Number of padding spaces allowed for every page, however short.
_MIN_PADDING_BUDGET = 1 << 18

# Generator that renders an element. Each child generator it yields runs fully before it resumes.
_Steps = Generator["_Steps", None, None]


def render_html(
    html: Column, wrap_width: int = 80, max_padding_ratio: int = 8
) -> Column:
    """Render HTML to a struct of the page's ``title`` (null if missing) and visible ``text``.

    Text can be hidden at any depth by its element type, the ``hidden`` attribute, a closed
    ``dialog`` or ``details``, or by ``display`` and ``visibility``, set inline or in the page's CSS
    rules for a desktop screen. Any string is valid input: malformed markup is repaired as in a
    browser, and null or empty HTML renders as "". Each row is rendered independently and in full,
    so duplicate rows are preserved and an empty DataFrame stays empty.

    Text in an HTML table wraps within its column at ``wrap_width``. Indentation and padding could
    grow quadratically with page size, so together they are capped at ``max_padding_ratio`` times
    the page length, plus 262,144. A table or list item that exceeds the remaining budget is
    rendered without them. No text is lost.
    """

    def render_batch(pages: list[str]) -> pa.Array:
        rendered = (render_page(page, wrap_width, max_padding_ratio) for page in pages)
        return pa.array(
            rendered, pa.struct({"title": pa.string(), "text": pa.string()})
        )

    render_udf = make_text_udf(lambda: render_batch, "title string, text string")
    return render_udf(F.coalesce(html, F.lit("")))


def render_page(
    page: str, wrap_width: int = 80, max_padding_ratio: int = 8
) -> dict[str, str | None]:
    tree, flow = Tree(page), Flow()
    layout = Layout(_MIN_PADDING_BUDGET + max_padding_ratio * len(page), wrap_width)
    root_box = _Box(Element("", children=[tree.root]), "block", _Context())
    stack = [_Renderer(Styles(tree), layout).content(root_box, flow)]
    while stack:
        if child_steps := next(stack[-1], None):
            stack.append(child_steps)
        else:
            stack.pop()
    return {"title": tree.title, "text": "\n".join(flow.finish().lines())}


class _ListCounter:
    """Tracks item numbering for a single list."""

    def __init__(self, element: Element):
        is_reversed = "reversed" in element.attributes
        n_items = sum(getattr(child, "tag", None) == "li" for child in element.children)
        self._step = -1 if is_reversed else 1
        self._number = (
            _get_int_attribute(element, "start", n_items if is_reversed else 1)
            - self._step
        )

    def next(self, item: Element) -> int:
        self._number = _get_int_attribute(item, "value", self._number + self._step)
        return self._number


class _Context(NamedTuple):
    """Rendering state that an element inherits from its parent."""

    visible: bool = True
    preformatted: bool = False
    counter: _ListCounter | None = None
    list_style: str = "disc"


class _Box(NamedTuple):
    """A displayed element and its context. Anonymous boxes store their children in ``wrapped``."""

    element: Element
    display: str
    context: _Context
    wrapped: list[_Box | str] | None = None


class _Renderer:
    def __init__(self, styles: Styles, layout: Layout):
        self._styles, self._layout = styles, layout

    def content(self, box: _Box, flow: Flow) -> _Steps:
        """Render a box's children. Consecutive table parts form one table, regardless of parent."""
        table_parts: list[_Box] = []
        for child in self._children(box):
            is_text = isinstance(child, str)
            if not is_text and child.display in _IN_TABLE:
                table_parts.append(child)
                continue
            if table_parts and is_text and child.isspace():
                continue
            if table_parts:
                yield self._table(table_parts, box.context, flow)
                table_parts = []
            if not is_text:
                yield self._element(
                    child, flow, is_nested=box.context.counter is not None
                )
            elif box.context.visible:
                (flow.verbatim if box.context.preformatted else flow.words)(child)
        if table_parts:
            yield self._table(table_parts, box.context, flow)

    def _children(self, box: _Box) -> list[_Box | str]:
        if box.wrapped is not None:
            return box.wrapped
        tag, children = box.element.tag, box.element.children
        if tag == "details" and "open" not in box.element.attributes:
            children = [
                child for child in children if getattr(child, "tag", None) == "summary"
            ]
        elif tag in _PREFORMATTED and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
        resolved = (
            c if isinstance(c, str) else self._enter(c, box.context) for c in children
        )
        return [child for child in resolved if child]

    def _enter(self, element: Element, context: _Context) -> _Box | None:
        """Build the element's box, or return None if it is not displayed."""
        tag = element.tag
        attributes = element.attributes
        style = self._styles.of(element)
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        display = style.get(
            "display", "none" if is_hidden else _DISPLAYS.get(tag, "inline")
        )
        if display == "none" or tag in _HIDDEN_TAGS:
            return None
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            context = context._replace(visible=style["visibility"] == "visible")
        if tag in _PREFORMATTED or "white-space" in style:
            preserve_whitespace = style.get("white-space", "pre").startswith("pre")
            context = context._replace(preformatted=preserve_whitespace)
        if tag in LISTS:
            default_style = "decimal" if tag == "ol" else "disc"
            context = context._replace(
                counter=_ListCounter(element), list_style=default_style
            )
        style_from_type = (
            _LIST_TYPES.get(attributes.get("type")) if tag in ("ol", "li") else None
        )
        if list_style := style.get("list-style", style_from_type):
            context = context._replace(list_style=list_style)
        return _Box(element, display, context)

    def _element(self, box: _Box, flow: Flow, is_nested: bool) -> _Steps:
        tag = box.element.tag
        context = box.context
        margin = 0
        if not box.display.startswith(("inline", "contents")):
            margin = 2 if tag in _PARAGRAPHS and not (tag in LISTS and is_nested) else 1
        flow.margin(margin)
        if tag == "br":
            flow.line_break()
        elif tag == "input":
            if context.visible and (text := _input_text(box.element.attributes)):
                flow.words(f" {text} ")
        elif box.display == "list-item" or margin and tag in _INDENTED:
            marker, inner_flow = "  ", Flow()
            if box.display == "list-item":
                number = context.counter.next(box.element) if context.counter else 1
                marker = _format_list_marker(context.list_style, number)
            yield self.content(box, inner_flow)
            flow.block(self._layout.indented(marker, inner_flow.finish()))
        else:
            yield self.content(box, flow)
        flow.margin(margin)

    def _table(self, parts: list[_Box], context: _Context, flow: Flow) -> _Steps:
        sections = _wrap_in_anonymous_boxes(
            parts, set(_SECTIONS), "table-row-group", context
        )
        rows: list[list[Cell]] = []
        flow.margin(1)
        for section in sorted(
            sections, key=lambda section: _SECTIONS.index(section.display)
        ):
            if section.display == "table-caption":
                yield self._element(section, flow, is_nested=False)
            else:
                yield self._rows(section, rows)
        flow.block(self._layout.grid(rows))

    def _rows(self, row_group: _Box, rows: list[list[Cell]]) -> _Steps:
        """Assign columns to each cell, skipping those occupied by a rowspan from an earlier row."""
        spans: dict[int, tuple[int, int]] = {}
        row_boxes = list(self._parts(row_group, "table-row"))
        for row_no, row in enumerate(row_boxes):
            cells, start = [], 0
            for cell in self._parts(row, "table-cell"):
                while (
                    start in spans and spans[start][1] > row_no and self._layout.take(1)
                ):
                    start = spans[start][0]
                stop = start + min(
                    max(_get_int_attribute(cell.element, "colspan", 1), 1), 1000
                )
                if (
                    rowspan := _get_int_attribute(cell.element, "rowspan", 1)
                    or len(row_boxes)
                ) > 1:
                    spans[start] = stop, row_no + rowspan
                is_right_aligned = (
                    cell.element.attributes.get("align", "").lower() == "right"
                )
                cell_flow = Flow()
                yield self.content(cell, cell_flow)
                cells.append(Cell(start, stop, cell_flow.finish(), is_right_aligned))
                start = stop
            rows.append(cells)

    def _parts(self, box: _Box, display: str) -> Iterator[_Box]:
        return _wrap_in_anonymous_boxes(
            self._children(box), {display}, display, box.context
        )


def _wrap_in_anonymous_boxes(
    children: list[_Box | str],
    allowed_displays: Set[str],
    wrapper_display: str,
    context: _Context,
) -> Iterator[_Box]:
    """Yield children with an allowed display, and wrap each run of others in an anonymous box."""
    for is_allowed, group in groupby(
        children, lambda child: getattr(child, "display", None) in allowed_displays
    ):
        group = list(group)
        if is_allowed:
            yield from group
        elif not all(isinstance(child, str) and child.isspace() for child in group):
            yield _Box(Element(""), wrapper_display, context, group)


def _format_list_marker(list_style: str, number: int) -> str:
    case, _, numeral_system = list_style.partition("-")
    if case not in ("decimal", "lower", "upper"):
        return "" if list_style == "none" else "- "
    text = str(number)
    if numeral_system in ("alpha", "latin") and number > 0:
        text = ""
        while number:
            number, letter_index = divmod(number - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif numeral_system == "roman" and 0 < number < 4000:
        places = zip(f"{number:04}", ("m??", "cdm", "xlc", "ivx"))
        text = "".join(
            _ROMAN_DIGITS[int(d)].translate(str.maketrans("ivx", s)) for d, s in places
        )
    return f"{text.upper() if case == 'upper' else text}. "


def _input_text(attributes: dict[str, str]) -> str:
    """Return an input's button label or displayed value, falling back to its placeholder."""
    input_type = attributes.get("type", "").lower()
    value = attributes.get("value", "")
    if input_type in _TEXTLESS_INPUTS:
        return ""
    text_by_type = {
        "image": attributes.get("alt", ""),
        "password": "\N{BULLET}" * len(value),
    }
    return (
        text_by_type.get(input_type, value)
        or _BUTTON_LABELS.get(input_type)
        or attributes.get("placeholder", "")
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    int_match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(int_match[1]) if int_match else default
