"""Lays out rendered text as lines, indented blocks and aligned tables."""

from __future__ import annotations

import re
import textwrap
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

_COLUMN_GAP = 2
_WHITESPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_WRAP_OPTIONS = {
    "break_long_words": False,
    "break_on_hyphens": False,
    "expand_tabs": False,
}
# Laying out this many characters costs as much of the padding budget as adding one space.
_CHARACTERS_PER_BLANK = 16


class Block(NamedTuple):
    """Rendered lines of ``size`` characters in total, counting newlines. Nested blocks are not copied."""

    parts: list[str | Block]
    size: int
    n_lines: int

    @classmethod
    def of(cls, parts: list[str | Block]) -> Block:
        size = sum(
            len(part) + 1 if isinstance(part, str) else part.size for part in parts
        )
        return cls(
            parts,
            size,
            sum(1 if isinstance(part, str) else part.n_lines for part in parts),
        )

    def lines(self) -> Iterator[str]:
        stack = self.parts[::-1]
        while stack:
            part = stack.pop()
            if isinstance(part, str):
                yield part
            else:
                stack += reversed(part.parts)


class Flow:
    """Block builder. Adjacent margins collapse to the larger; leading and trailing ones are dropped."""

    def __init__(self):
        self._parts: list[str | Block] = []
        self._line: list[str] = []
        self._margin = 0

    def margin(self, size: int) -> None:
        """Start the next text on a new line (1) or after a blank line (2)."""
        self._margin = max(self._margin, size)

    def words(self, text: str) -> None:
        text = _WHITESPACE.sub(" ", text)
        if self._margin or not self._line or self._line[-1].endswith(" "):
            text = text.lstrip(" ")
        self._write(text)

    def verbatim(self, text: str) -> None:
        first, *rest = text.split("\n")
        self._write(first)
        for line in rest:
            self.line_break()
            self._write(line)

    def line_break(self) -> None:
        self._settle()
        self._end_line()

    def block(self, block: Block) -> None:
        if block.parts:
            self.margin(1)
            self._settle()
            self._parts.append(block)

    def finish(self) -> Block:
        self._end_line()
        while self._parts and self._parts[-1] == "":
            self._parts.pop()
        return Block.of(self._parts)

    def _write(self, text: str) -> None:
        if text:
            self._settle()
            self._line.append(text)

    def _settle(self) -> None:
        if self._margin and self._line:
            self._end_line()
        if self._margin == 2 and self._parts and self._parts[-1] != "":
            self._parts.append("")
        self._margin = 0

    def _end_line(self) -> None:
        line = (
            "".join(self._line)
            .replace("\N{NO-BREAK SPACE}", " ")
            .replace("\N{SOFT HYPHEN}", "")
        )
        if (line := line.rstrip(" ")) or self._parts:
            self._parts.append(line)
        self._line = []


class Cell(NamedTuple):
    """A table cell spanning the columns from ``start`` to ``stop`` (exclusive)."""

    start: int
    stop: int
    content: Block
    to_right: bool


class Layout:
    """Indents and aligns one page's blocks, limiting added spaces to ``padding_budget``.

    A block that exceeds the remaining budget keeps all its text, in order, but is not padded.
    """

    def __init__(self, padding_budget: int, wrap_width: int):
        self._room = padding_budget
        self._wrap_width = wrap_width

    def take(self, n_spaces: int, n_chars: int = 0) -> bool:
        """Deduct the cost of padding text from the budget if it fits, and return whether it did."""
        cost = n_spaces + n_chars // _CHARACTERS_PER_BLANK
        within_budget = cost <= self._room
        self._room -= cost * within_budget
        return within_budget

    def indented(self, marker: str, block: Block) -> Block:
        """Prefix the block with a marker and indent subsequent lines by the marker's width."""
        if not block.parts:
            return block
        if not self.take(len(marker) * block.n_lines, block.size):
            return Block.of([*marker.split(), block])
        first, *rest = block.lines()
        return Block.of(
            [marker + first, *(line and " " * len(marker) + line for line in rest)]
        )

    def grid(self, rows: list[list[Cell]]) -> Block:
        """Render table rows as lines with aligned columns."""
        rows = [[cell for cell in row if cell.content.parts] for row in rows]
        if self.take(0, sum(cell.content.size for row in rows for cell in row)):
            last_column = max((row[-1].start for row in rows if row), default=0)
            wrapped_rows = [
                [(cell, self._cell_lines(cell, last_column)) for cell in row]
                for row in rows
            ]
            padded = list(_padded_lines(wrapped_rows))
            if self.take(sum(padding for line in padded for padding, _ in line)):
                return Block.of(
                    ["".join(" " * n + text for n, text in line) for line in padded]
                )
        return Block.of([part for row in rows for part in _render_unpadded_row(row)])

    def _cell_lines(self, cell: Cell, last_column: int) -> list[str]:
        """Wrap cell text if a column follows. Words and lines with repeated inner spaces stay intact."""
        lines = []
        for line in cell.content.lines():
            text = line.lstrip(" ")
            if len(line) <= self._wrap_width or cell.stop > last_column or "  " in text:
                lines.append(line)
            else:
                indent = line[: len(line) - len(text)]
                first, *rest = textwrap.wrap(
                    text, self._wrap_width, **_WRAP_OPTIONS
                ) or [""]
                lines += [indent + first, *rest]
        return lines


def _padded_lines(
    rows: list[list[tuple[Cell, list[str]]]],
) -> Iterator[list[tuple[int, str]]]:
    """Yield each line of a table as a list of (left padding, text) pairs."""
    spans_by_stop: dict[int, list[tuple[int, int]]] = {}
    for cell, cell_lines in (entry for row in rows for entry in row):
        spans_by_stop.setdefault(cell.start, [])
        spans_by_stop.setdefault(cell.stop, []).append(
            (cell.start, max(map(_width, cell_lines)))
        )
    offsets, offset = {}, 0
    for column in sorted(spans_by_stop):
        min_offsets = (
            offsets[start] + width + _COLUMN_GAP
            for start, width in spans_by_stop[column]
        )
        offsets[column] = offset = max([offset, *min_offsets])

    for row in rows:
        lines = [
            []
            for _ in range(max((len(cell_lines) for _, cell_lines in row), default=0))
        ]
        line_widths = [0] * len(lines)
        for cell, cell_lines in row:
            for line_no, text in (
                (n, text) for n, text in enumerate(cell_lines) if text
            ):
                right_aligned_offset = offsets[cell.stop] - _COLUMN_GAP - _width(text)
                text_offset = (
                    right_aligned_offset if cell.to_right else offsets[cell.start]
                )
                lines[line_no].append((text_offset - line_widths[line_no], text))
                line_widths[line_no] = text_offset + _width(text)
        yield from lines


def _render_unpadded_row(row: list[Cell]) -> list[str | Block]:
    """Join a row's cells with a fixed gap, or stack them vertically if any has multiple lines."""
    if row and all(cell.content.n_lines == 1 for cell in row):
        return [(" " * _COLUMN_GAP).join(next(cell.content.lines()) for cell in row)]
    return [cell.content for cell in row]


def _width(text: str) -> int:
    """Return the display width of the text in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (c for c in text if not unicodedata.combining(c))
    return sum(2 if unicodedata.east_asian_width(c) in "WF" else 1 for c in base_chars)
