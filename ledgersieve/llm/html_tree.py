"""A lenient HTML tree builder that inserts omitted tags.

It follows the parts of the HTML standard that affect text placement or visibility, and runs in
linear time regardless of how badly the page is nested.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS).union(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li main nav p pre section summary table xmp".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
# These elements exist even if their tags are omitted. Head content is hidden wherever it appears.
_IMPLIED_TAGS = frozenset("body head html".split())
_TABLE_SECTION_TAGS = frozenset("caption colgroup tbody tfoot thead".split())
_TABLE_PART_TAGS = CELL_TAGS | _TABLE_SECTION_TAGS | {"tr"}
# Scope boundaries: a tag inside one of these cannot close an element outside it.
_SCOPE_TAGS = CELL_TAGS | {"caption", "object", "table", "template"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# As in browsers, a formatting end tag is ignored if it is misnested deeper than this.
_MAX_MISNESTING = 8

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, _SCOPE_TAGS | BLOCK_TAGS),
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "table": ({"table"}, _SCOPE_TAGS - {"table"}),
    "tr": (CELL_TAGS | {"caption", "colgroup", "tr"}, {"table"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("optgroup", "option"), ({"option"}, _SCOPE_TAGS | {"select"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(
        HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | (BLOCK_TAGS - HEADING_TAGS))
    ),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table"})),
    **dict.fromkeys(_TABLE_SECTION_TAGS, (_TABLE_PART_TAGS, {"table"})),
}

# Every alternative accepts markup truncated by the end of the input, so a match never backtracks.
_MARKUP = re.compile(
    r"""<(?: (?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*)
             (?P<attributes>(?: =\s*"[^"]*"? | =\s*'[^']*'? | [^>=]+ | = )*) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))["']?)?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")


class Element(NamedTuple):
    """A node whose children are elements and strings."""

    tag: str
    attributes: dict[str, str]
    children: list


class Page(NamedTuple):
    """A parsed page: its element tree, first title and stylesheet contents."""

    root: Element
    title: str
    styles: list[str]


def parse_html(html: str) -> Page:
    """Parse any string as HTML. Truncated markup at the end of the input is dropped."""
    builder = _TreeBuilder()
    title = None
    styles = []
    implied_attributes = defaultdict(dict)
    for token_type, tag, content in _tokenize_html(html):
        if tag in _IMPLIED_TAGS:
            if token_type == "start":
                implied_attributes[tag] = implied_attributes[tag] or _parse_attributes(
                    content
                )
        elif token_type == "start":
            builder.start(tag, content)
        elif token_type == "end":
            builder.end(tag)
        else:
            builder.open[-1].children.append(content)
            if tag == "style" and "print" not in builder.open[-1].attributes.get(
                "media", ""
            ):
                styles.append(content)
            elif tag == "title" and title is None and not builder.depths["svg"]:
                title = content
    body = builder.open[0]._replace(attributes=implied_attributes["body"])
    return Page(
        Element("html", implied_attributes["html"], [body]), title or "", styles
    )


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(token_type, tag, content)`` for each start tag, end tag and text run.

    A start tag's content is its raw attribute string. A text token's tag is the enclosing raw-text
    tag, if any.
    """
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", "", _unescape_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag:
            yield "end" if markup["slash"] else "start", tag, markup["attributes"]
        if tag in _RAW_TEXT_TAGS and markup["attributes"].endswith("/"):
            yield "end", tag, ""
        elif tag in _RAW_TEXT_TAGS and not markup["slash"]:
            end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(
                html, position
            )
            end = end_tag.start() if end_tag else len(html)
            text, position = html[position:end], end
            yield "text", tag, (
                _unescape_text(text) if tag in ("textarea", "title") else text
            )
    yield "text", "", _unescape_text(html[position:])


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes, keeping the first value of a duplicated name."""
    pairs = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {name.lower(): _unescape_text("".join(value)) for name, *value in pairs}


def _unescape_text(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text))


class _TreeBuilder:
    """Tracks the stack of open elements, with depths indexed by tag to avoid scanning the stack."""

    def __init__(self):
        self.open = [Element("body", {}, [])]
        self.depths = defaultdict(list)

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TABLE_PART_TAGS and not self.depths["table"]:
            self.start("table", "")
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in CELL_TAGS and self._innermost({"tr"}) < self._innermost({"table"}):
            self.start("tr", "")
        element = Element(tag, _parse_attributes(attributes), [])
        self.open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self.depths[tag].append(len(self.open))
            self.open.append(element)
            # Self-closing syntax only applies in foreign content (MathML and SVG).
            if attributes.endswith("/") and self._innermost({"math", "svg"}):
                self.depths[self.open.pop().tag].pop()

    def end(self, tag: str) -> None:
        if tag == "br" or (
            tag == "p" and self._innermost({"p"}) <= self._innermost(_SCOPE_TAGS)
        ):
            self.start(tag, "")
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        if depth and (
            depth == len(self.open) - 1
            or depth >= self._innermost(_get_scope_boundaries(tag))
        ):
            self._close_from(depth)
        elif tag in _FORMATTING_TAGS and depth > self._innermost(_SCOPE_TAGS):
            self._end_formatting(depth)

    def _end_formatting(self, depth: int) -> None:
        """Close a misnested formatting element by cloning it around each open block's content."""
        if len(self.open) - depth > _MAX_MISNESTING:
            return
        formatting = self.open[depth]
        for element in self.open[depth:]:
            closed = slice(None if element is self.open[-1] else -1)
            element.children[closed] = [
                formatting._replace(children=element.children[closed])
            ]
        self.open[depth] = self.open[depth - 1].children[-1] = Element(
            "", {}, formatting.children
        )
        self.depths[""].append(self.depths[formatting.tag].pop())

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self.depths.get(tag))), default=0
        )

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> None:
        while (depth := self._innermost(tags)) and depth > self._innermost(
            boundary_tags
        ):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()


def _get_scope_boundaries(tag: str) -> Iterable[str]:
    """Return the tags that stop the search for an end tag's matching open element."""
    if tag == "table" or tag in _TABLE_PART_TAGS:
        return {"table"}
    if tag == "li":
        return _SCOPE_TAGS | LIST_TAGS
    if tag in BLOCK_TAGS or tag in (
        "audio",
        "button",
        "canvas",
        "object",
        "select",
        "svg",
        "video",
    ):
        return _SCOPE_TAGS
    return () if tag == "template" else _SCOPE_TAGS | BLOCK_TAGS
