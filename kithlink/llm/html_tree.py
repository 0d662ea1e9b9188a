"""Parse real-world HTML into an element tree, inferring omitted optional tags."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Set
from dataclasses import dataclass, field
from typing import NamedTuple


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories used by the HTML standard's tree construction algorithm.
HEADINGS = tags("h1 h2 h3 h4 h5 h6")
LISTS = tags("dir menu ol ul")
BLOCKS = (
    HEADINGS
    | LISTS
    | tags(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
        "figure footer form header hgroup hr li listing main nav p pre search section summary table xmp"
    )
)
CELLS = tags("td th")
ROW_GROUPS = tags("tbody tfoot thead")
_TABLE_FRAME = ROW_GROUPS | tags("table tr")
_TABLE_PARTS = ROW_GROUPS | CELLS | tags("caption tr")
_VOID = tags("area base br embed hr img input link meta param source track wbr")
_RAW_TEXT = tags("iframe noembed noframes noscript script style textarea title xmp")
_SCOPES = CELLS | tags("applet button caption marquee object table template")
_FOREIGN = tags("math svg")
# Head content is either hidden or implicitly starts the body, so these tags never affect the stack.
_IGNORED = tags("body col colgroup head html")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_ITEM_BOUNDS = _SCOPES | BLOCKS - tags("address div p")
_IMPLIED_ENDS = {
    "li": (tags("li"), _ITEM_BOUNDS),
    "a": (tags("a"), _SCOPES | BLOCKS),
    "option": (tags("option"), tags("select datalist")),
    "optgroup": (tags("optgroup"), tags("select")),
    **dict.fromkeys(["dd", "dt"], (tags("dd dt"), _ITEM_BOUNDS)),
    **dict.fromkeys(["rp", "rt"], (tags("rp rt"), tags("ruby"))),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPES | BLOCKS)),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class StyleSheet(NamedTuple):
    media: str
    text: str


class _OpenElements:
    """Stack of open elements, indexed by tag so lookup time is independent of nesting depth."""

    _ENDED = Element("")

    def __init__(self, body: Element):
        self.top, self._stack = body, [body]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._inline_places: list[int] = []

    def at(self, index: int) -> Element:
        return self._stack[index] if index < len(self._stack) else self._ENDED

    def push(self, element: Element) -> None:
        self._places[element.tag].append(len(self._stack))
        if element.tag not in BLOCKS:
            self._inline_places.append(len(self._stack))
        self._stack.append(element)
        self.top = element

    def find(self, target_tags: Set[str], boundary_tags: Set[str] = frozenset()) -> int:
        """Return the stack index of the innermost matching element, or 0 if none is in scope."""
        index = self._innermost(target_tags)
        out_of_scope = (
            0 < index < len(self._stack) - 1 and self._innermost(boundary_tags) > index
        )
        return 0 if out_of_scope else index

    def close(
        self, target_tags: Set[str], boundary_tags: Set[str] = frozenset()
    ) -> bool:
        if index := self.find(target_tags, boundary_tags):
            self.close_from(index)
        return bool(index)

    def close_from(self, index: int) -> None:
        stack = self._stack
        inline_indices = self._inline_places
        while len(stack) > index or stack[-1] is self._ENDED:
            if tag := stack.pop().tag:
                self._places[tag].pop()
        while inline_indices and inline_indices[-1] >= index:
            inline_indices.pop()
        self.top = stack[-1]

    def close_inline_from(self, index: int) -> None:
        """Close inline elements at or above ``index``, leaving nested block elements open."""
        while self._inline_places and self._inline_places[-1] >= index:
            closed_index = self._inline_places.pop()
            self._places[self._stack[closed_index].tag].pop()
            self._stack[closed_index] = self._ENDED
        self.close_from(len(self._stack))

    def _innermost(self, target_tags: Set[str]) -> int:
        innermost = 0
        for indices in map(self._places.get, target_tags):
            if indices and indices[-1] > innermost:
                innermost = indices[-1]
        return innermost


class Tree:
    """A parsed page with its ``root``, ``body``, first ``title`` and style ``sheets``."""

    def __init__(self, page: str):
        self.body = Element("body")
        self.title = None
        self.sheets = []
        self.root, self._open = Element("html", children=[self.body]), _OpenElements(
            self.body
        )
        self._siblings_of_table: dict[Element, list[Element | str]] = {}
        page = page.removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
        page, pos = page.replace("\0", ""), 0
        while markup := _MARKUP.search(page, pos):
            self._add_text(_unescape(page[pos : markup.start()]))
            tag = (markup["tag"] or "").lower()
            pos = markup.end()
            if tag in ("html", "body") and not markup["end"]:
                element = self.root if tag == "html" else self.body
                for name, value in _parse_attributes(markup["rest"]).items():
                    element.attributes.setdefault(name, value)
            if not tag or tag in _IGNORED:
                continue
            if markup["end"]:
                self._end(tag)
                continue
            self._start(tag, markup["rest"])
            if tag in _RAW_TEXT and self._open.top.tag == tag:
                end = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII).search(
                    page, pos
                )
                self._add_raw_text(tag, page[pos : end.start()])
                pos = end.start()
        self._add_text(_unescape(page[pos:]))

    def _start(self, tag: str, raw_attributes: str) -> None:
        element = Element(tag, _parse_attributes(raw_attributes))
        if tag in _TABLE_PARTS:
            self._start_table_part(element)
            return
        if tag in BLOCKS:
            self._open.close({"p"}, _SCOPES)
        if tag in _IMPLIED_ENDS:
            self._open.close(*_IMPLIED_ENDS[tag])
        if tag == "table" and self._open.top.tag in _TABLE_FRAME:
            self._open.close({"table"})
        self._attach(element)
        if tag == "table":
            self._siblings_of_table[element] = self._open.top.children
        if not (
            tag in _VOID or raw_attributes.endswith("/") and self._open.find(_FOREIGN)
        ):
            self._open.push(element)

    def _start_table_part(self, element: Element) -> None:
        """Open a table part, closing elements that cannot contain it and adding implied parents."""
        index = self._open.find({"table"}, {"template"})
        if not index:
            self._add_text(" ")
            return
        required_ancestors = {
            "tr": ["tbody"],
            "td": ["tbody", "tr"],
            "th": ["tbody", "tr"],
        }
        for tag in required_ancestors.get(element.tag, []):
            index += 1
            allowed_tags = ROW_GROUPS if tag == "tbody" else {tag}
            if self._open.at(index).tag not in allowed_tags:
                self._open_at(index, Element(tag))
        self._open_at(index + 1, element)

    def _open_at(self, index: int, element: Element) -> None:
        self._open.at(index - 1).children.append(element)
        self._open.close_from(index)
        self._open.push(element)

    def _end(self, tag: str) -> None:
        if tag in _TABLE_PARTS or tag == "table":
            self._open.close({tag}, {"table", "template"})
        elif tag == "template":
            self._open.close({tag})
        elif tag == "br":
            self._attach(Element("br"))
        elif tag in BLOCKS or tag in _SCOPES:
            was_open = self._open.close(HEADINGS if tag in HEADINGS else {tag}, _SCOPES)
            if tag == "p" and not was_open:
                self._attach(Element("p"))
        elif index := self._open.find({tag}, _SCOPES):
            self._open.close_inline_from(index)

    def _add_raw_text(self, tag: str, text: str) -> None:
        if tag == "style":
            if not self._open.find({"template"}):
                self.sheets.append(
                    StyleSheet(self._open.top.attributes.get("media", ""), text)
                )
        elif tag == "title":
            if self.title is None and not self._open.find(_FOREIGN):
                self.title = " ".join(_unescape(text).split())
        else:
            self._add_text(_unescape(text) if tag == "textarea" else text)

    def _add_text(self, text: str) -> None:
        if text and not (text.isspace() and self._open.top.tag in _TABLE_FRAME):
            self._attach(text)

    def _attach(self, node: Element | str) -> None:
        """Add a node. Table content outside any cell goes before the table (foster parenting)."""
        if self._open.top.tag in _TABLE_FRAME:
            self._siblings_of_table[self._open.at(self._open.find({"table"}))].insert(
                -1, node
            )
        else:
            self._open.top.children.append(node)


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value of any duplicate."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _unescape(text: str) -> str:
    """Decode character references.

    Decimal references are truncated to eight significant digits, which is already beyond the
    largest code point.
    """
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
