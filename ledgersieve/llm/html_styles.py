"""CSS cascade resolution for the few properties that affect text visibility and layout.

Supports tag, class, id and attribute selectors with descendant and child combinators. Rules with
other selectors, and conditional rules that do not apply to every screen, are ignored.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from ledgersieve.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([a-z-]+)(\s*!\s*important)?"
)
_UNCONDITIONAL_AT_RULE = re.compile(
    r"(?i)\s*+@(?:media\s++(?:only\s++)?(?:all|screen)|layer[\s\w.-]*+)\s*"
)
_SIMPLE_SELECTOR = re.compile(r"[#.]?[\w-]++|\[[\w-]++(?:=[\w-]*+)?\]|\*")
_COMPOUND_SELECTOR = re.compile(rf"\s*+(>?)\s*+((?:{_SIMPLE_SELECTOR.pattern})++)")
_SELECTOR = re.compile(rf"(?:{_COMPOUND_SELECTOR.pattern})++\s*")


class AncestorMatches(NamedTuple):
    """Ids of the selector steps matched by an element's parent and by any of its ancestors."""

    parent: frozenset[int] = frozenset()
    ancestors: frozenset[int] = frozenset()


class _CompoundSelector(NamedTuple):
    """One step of a selector.

    Matches an element that satisfies all simple selectors in ``marks`` and is nested under a match
    for the step with id ``after``, if set.
    """

    marks: frozenset[str]
    after: int | None
    is_child: bool


class Cascade:
    """A page's CSS rules. Selectors are matched top-down to avoid traversing ancestors."""

    def __init__(self, stylesheets: Sequence[str]):
        step_ids = {}
        self.steps = defaultdict(dict)
        self.declared = defaultdict(dict)
        for order, (selector, declarations) in enumerate(_parse_rules(stylesheets)):
            step_id = None
            for combinator, compound in _COMPOUND_SELECTOR.findall(selector):
                tokens = _SIMPLE_SELECTOR.findall(compound)
                simple_selectors = [
                    token if token[0] in "#.[" else token.lower() for token in tokens
                ]
                step = _CompoundSelector(
                    frozenset(simple_selectors), step_id, bool(combinator)
                )
                step_id = self.steps[simple_selectors[-1]][step] = step_ids.setdefault(
                    step, len(step_ids)
                )
            specificity = _specificity(selector)
            for name, value, important in declarations:
                self.declared[step_id][bool(important), name] = (
                    specificity,
                    order,
                    value,
                )

    def style(
        self, element: Element, ancestry: AncestorMatches
    ) -> tuple[dict[str, str], AncestorMatches]:
        """Return an element's cascaded properties and the ancestor matches for its children."""
        matched_ids = (
            frozenset(self._matches(element, ancestry))
            if self.steps
            else ancestry.parent
        )
        style = {}
        if matched_ids or "style" in element.attributes:
            # Precedence: !important, then inline styles, then specificity, then source order.
            candidates = [
                (important, False, *precedence, name, value)
                for step_id in matched_ids
                for (important, name), (*precedence, value) in self.declared[
                    step_id
                ].items()
            ]
            inline_declarations = _DECLARATION.findall(
                element.attributes.get("style", "").lower()
            )
            for order, (name, value, important) in enumerate(inline_declarations):
                candidates.append((bool(important), True, order, name, value))
            style = {name: value for *_, name, value in sorted(candidates)}
        if matched_ids != ancestry.parent:
            ancestry = AncestorMatches(matched_ids, ancestry.ancestors | matched_ids)
        return style, ancestry

    def _matches(self, element: Element, ancestry: AncestorMatches) -> Iterator[int]:
        tag, attributes, _ = element
        simple_selectors = {"*", tag, f"#{attributes.get('id', '')}"}
        simple_selectors.update(
            f".{name}" for name in attributes.get("class", "").split()
        )
        for name, value in attributes.items():
            simple_selectors.update((f"[{name}]", f"[{name}={value}]"))
        for selector in simple_selectors & self.steps.keys():
            for step, step_id in self.steps[selector].items():
                matched_ids = ancestry.parent if step.is_child else ancestry.ancestors
                if step.marks <= simple_selectors and (
                    step.after is None or step.after in matched_ids
                ):
                    yield step_id


def _parse_rules(
    stylesheets: Sequence[str],
) -> Iterator[tuple[str, list[tuple[str, str, str]]]]:
    """Yield each supported selector, with quotes stripped, and its text-related declarations."""
    for stylesheet in stylesheets:
        tokens = re.split(r"([{}])", _COMMENT.sub("", stylesheet))
        preludes, conditional_depth = [], 0
        for text, brace in zip(tokens[::2], tokens[1::2]):
            if brace == "{":
                preludes.append(re.sub("[\"']", "", text.rpartition(";")[2]))
                conditional_depth += not _UNCONDITIONAL_AT_RULE.fullmatch(preludes[-1])
            elif preludes:
                conditional_depth -= not _UNCONDITIONAL_AT_RULE.fullmatch(preludes[-1])
                selectors, declarations = preludes.pop().split(
                    ","
                ), _DECLARATION.findall(text.lower())
                if declarations and not conditional_depth:
                    yield from (
                        (selector, declarations)
                        for selector in selectors
                        if _SELECTOR.fullmatch(selector)
                    )


def _specificity(selector: str) -> tuple[int, int, int]:
    """Return a selector's specificity as counts of (ids, classes and attributes, tags)."""
    prefixes = [token[0] for token in _SIMPLE_SELECTOR.findall(selector)]
    return (
        prefixes.count("#"),
        prefixes.count(".") + prefixes.count("["),
        sum(map(str.isalpha, prefixes)),
    )
