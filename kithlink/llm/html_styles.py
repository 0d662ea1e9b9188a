"""Resolves the CSS cascade for the few properties that control text visibility and layout."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Set
from dataclasses import dataclass, field
from typing import NamedTuple

from kithlink.llm.html_tree import Element, StyleSheet, Tree

_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|list-style|visibility|white-space)(?:(?<=style)-type)?"
    r"\s*:\s*([a-z-]+)[^;!]*(!\s*important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
# Matches a simple selector (tag, class, ID or attribute) or a combinator.
_SELECTOR_PART = re.compile(
    r"""([.#]?[\w-]+|\*|\[[\w-]+(?:=(?:[\w-]+|"[^"]*"|'[^']*'))?\])|(\s*[>+~]\s*|\s+)"""
)
_INLINE_RANK = (math.inf,)

# Media queries are evaluated for a desktop screen of this width, with the default em size.
_SCREEN_PIXELS, _EM_PIXELS = 1280, 16
_SCREEN_TYPES = frozenset(["", "all", "not print", "only all", "only screen", "screen"])
_WIDTH = re.compile(r"\(\s*(min|max)-width\s*:\s*([0-9]+(?:\.[0-9]+)?)(px|r?em)?\s*\)")


class _Declaration(NamedTuple):
    """A CSS declaration that sorts by ascending precedence. ``rank`` is specificity, then source order."""

    important: bool
    rank: tuple[float, ...]
    name: str
    value: str


@dataclass(eq=False)
class _SelectorStep:
    """A selector prefix: the compound selector ``names``, linked to ``earlier`` by a combinator."""

    earlier: _SelectorStep | None
    combinator: str
    names: frozenset[str]
    declared: dict[tuple[str, bool], _Declaration] = field(default_factory=dict)


class Styles:
    """A page's CSS rules, supporting tag, class, ID and attribute selectors with any combinators.

    Rules are matched in a single top-down traversal. Tracking the steps matched by each element's
    ancestors and preceding siblings avoids backtracking.
    """

    def __init__(self, tree: Tree):
        self._by_name: dict[str, dict[tuple, _SelectorStep]] = {}
        self._reached: dict[Element, set[_SelectorStep]] = {}
        for order, (selector, declarations) in enumerate(_iter_rules(tree.sheets)):
            step, compounds = None, _parse_selector(selector)
            for combinator, names in compounds:
                key = step, combinator, frozenset(names)
                step = self._by_name.setdefault(names[-1], {}).setdefault(
                    key, _SelectorStep(*key)
                )
            if step:
                step.declared.update(
                    _rank_declarations(declarations, (*_specificity(compounds), order))
                )
        stack = [([tree.root], frozenset(), frozenset())] if self._by_name else []
        while stack:
            stack += self._match(*stack.pop())

    def of(self, element: Element) -> dict[str, str]:
        """Return the element's cascaded values by property, from CSS rules and inline ``style``."""
        if "style" not in element.attributes and not self._reached.get(element):
            return {}
        declarations = list(
            _rank_declarations(
                _parse_declarations(element.attributes.get("style", "")), _INLINE_RANK
            ).values()
        )
        for step in self._reached.get(element, ()):
            declarations += step.declared.values()
        return {
            declaration.name: declaration.value for declaration in sorted(declarations)
        }

    def _match(
        self,
        siblings: list,
        parent_steps: Set[_SelectorStep],
        ancestor_steps: Set[_SelectorStep],
    ) -> Iterator[tuple[list, Set[_SelectorStep], Set[_SelectorStep]]]:
        """Match selectors against siblings and yield the arguments for matching their children."""
        steps_by_combinator = {
            "": {None},
            " ": ancestor_steps,
            ">": parent_steps,
            "+": set(),
            "~": set(),
        }
        for element in (node for node in siblings if isinstance(node, Element)):
            names = _get_simple_selectors(element)
            self._reached[element] = matched = {
                step
                for name in names & self._by_name.keys()
                for step in self._by_name[name].values()
                if step.earlier in steps_by_combinator[step.combinator]
                and step.names <= names
            }
            child_ancestor_steps = (
                ancestor_steps
                if matched <= ancestor_steps
                else ancestor_steps | matched
            )
            yield element.children, matched, child_ancestor_steps
            steps_by_combinator["+"] = matched
            steps_by_combinator["~"] |= matched


def _get_simple_selectors(element: Element) -> set[str]:
    """Return all simple selectors matching the element, formatted as in :func:`_parse_selector`."""
    attributes = element.attributes
    return {
        "*",
        element.tag,
        f"#{attributes.get('id', '')}",
        *(f".{name}" for name in attributes.get("class", "").split()),
        *(f"[{name}]" for name in attributes),
        *(f"[{name}={value}]" for name, value in attributes.items()),
    }


def _parse_selector(selector: str) -> list[tuple[str, list[str]]]:
    """Parse a selector into (combinator, simple selectors) pairs, or ``[]`` if it is unsupported."""
    tokens = _SELECTOR_PART.findall(selector)
    compounds = [("", [])]
    for name, combinator in tokens:
        if combinator:
            compounds.append((combinator.strip() or " ", []))
        elif name[0] == "[":
            attribute, operator, value = name[1:-1].partition("=")
            value = value.strip("\"'")
            compounds[-1][1].append(f"[{attribute.lower()}{operator}{value}]")
        else:
            compounds[-1][1].append(name if name[0] in ".#" else name.lower())
    is_fully_parsed = (
        "".join(name + combinator for name, combinator in tokens) == selector
    )
    return compounds if is_fully_parsed and all(names for _, names in compounds) else []


def _specificity(compounds: list[tuple[str, list[str]]]) -> tuple[int, int, int]:
    prefixes = [name[0] for _, names in compounds for name in names if name != "*"]
    return prefixes.count("#"), prefixes.count(".") + prefixes.count("["), len(prefixes)


def _iter_rules(sheets: list[StyleSheet]) -> Iterator[tuple[str, list]]:
    """Yield (selector, declarations) for rules that apply to the screen and set a supported property."""
    for sheet in sheets:
        tokens = re.split(r"([{}])", _COMMENT.sub("", sheet.text))
        active_stack = [_matches_media(sheet.media)]
        for preceding_text, brace, block in zip(
            tokens[::2], tokens[1::2], tokens[2::2]
        ):
            if brace == "}":
                del active_stack[max(len(active_stack) - 1, 1) :]
                continue
            prelude = preceding_text.rpartition(";")[2].strip()
            if active_stack[-1] and (declarations := _parse_declarations(block)):
                yield from (
                    (selector.strip(), declarations) for selector in prelude.split(",")
                )
            is_media = prelude[:6].lower() == "@media"
            active_stack.append(
                active_stack[-1] and is_media and _matches_media(prelude[6:])
            )


def _matches_media(media: str) -> bool:
    """Return whether the screen meets all conditions of any query in a media query list."""
    queries = (re.split(r"\band\b", query) for query in media.lower().split(","))
    return any(
        all(_matches_condition(condition.strip()) for condition in query)
        for query in queries
    )


def _matches_condition(condition: str) -> bool:
    if not (width_match := _WIDTH.fullmatch(condition)):
        return condition in _SCREEN_TYPES
    pixels = float(width_match[2]) * (1 if width_match[3] == "px" else _EM_PIXELS)
    return (
        pixels <= _SCREEN_PIXELS
        if width_match[1] == "min"
        else pixels >= _SCREEN_PIXELS
    )


def _parse_declarations(block: str) -> list[tuple[str, str, str]]:
    return _DECLARATION.findall(block.lower())


def _rank_declarations(
    declarations: list, rank: tuple[float, ...]
) -> dict[tuple[str, bool], _Declaration]:
    """Rank declarations, keyed by (property, importance) so repeated rules overwrite earlier ones."""
    ranked = (
        _Declaration(bool(important), rank, name, value)
        for name, value, important in declarations
    )
    return {
        (declaration.name, declaration.important): declaration for declaration in ranked
    }
