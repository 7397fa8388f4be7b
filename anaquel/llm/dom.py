"""A lenient HTML parser that builds a tree of block elements and text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import takewhile
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, void elements, and elements skipped because they render no prose.
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search"
    " section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template"
    " textarea title video".split()
)
# The open elements, besides <p>, that each start tag implicitly closes when end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADINGS, HEADINGS)
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
# Tokens after these qualifiers, as in "has-ads", describe the context rather than the element.
_QUALIFIERS = frozenset({"has", "no", "with", "without"})
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, tag or declaration, even if it is never closed, so that parsing takes
# linear time. The standard library's parser is quadratic on unclosed tags.
_MARKUP = re.compile(
    r"""< (?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
            | (?P<slash> /? ) (?P<tag> [a-zA-Z] [^\s/>]*+ )
              (?P<attributes> (?: [^>=]++ | = \s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
            | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
# Inside raw text elements, only the matching end tag is treated as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Numeric references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Node:
    """A block element, or a text block if ``tag`` is empty. Nodes are listed in document order."""

    tag: str
    # The root is its own parent.
    parent: int
    # Tokens from class, id and role, including those of inline elements wrapping the whole node.
    tokens: frozenset[str]
    # Exclusive end index of the node's subtree.
    end: int = 0
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes, root first, skipping scripts, styles, controls and hidden elements.

    In text nodes, character references are decoded and whitespace is collapsed to single spaces.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["slash"]:
            builder.end_element(tag)
        elif tag:
            builder.begin_element(tag, _ATTRIBUTE.findall(markup["attributes"]))
            if tag in _SKIPPED_TAGS and markup["attributes"].endswith("/"):
                builder.end_element(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
    builder.add_text(html[position:])
    return builder.finish()


def _name_tokens(names: str) -> set[str]:
    split_names = (map(str.lower, _NAME_PART.findall(name)) for name in names.split())
    return {
        part for parts in split_names for part in takewhile(_is_not_qualifier, parts)
    }


def _is_not_qualifier(part: str) -> bool:
    return part not in _QUALIFIERS


class _OpenElement(NamedTuple):
    """An entry in the stack of open elements, with the state its children inherit."""

    tag: str
    node: int
    hidden: bool
    in_link: bool
    inline_tokens: frozenset[str]


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node("body", 0, frozenset())]
        self._open = [_OpenElement("body", 0, False, False, frozenset())]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[str, _OpenElement]] = []

    def finish(self) -> list[Node]:
        self._close_from(1)
        self._end_text()
        self._nodes[0].end = len(self._nodes)
        return self._nodes

    def begin_element(self, tag: str, attributes: list[tuple[str, str]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._begin_block(tag)
        if tag in _VOID_TAGS:
            self.add_text(" " if tag == "br" else "")
            return
        parent = self._open[-1]
        hidden = parent.hidden or tag in _SKIPPED_TAGS
        tokens = frozenset()
        # A heading's id is usually a slug of its text, so it says nothing about page structure.
        naming_attributes = (
            _NAMING_ATTRIBUTES - {"id"} if tag in HEADINGS else _NAMING_ATTRIBUTES
        )
        for name, value in attributes:
            if name.lower() in naming_attributes:
                tokens |= _name_tokens(value)
            elif (
                name.lower() == "hidden"
                or name.lower() == "style"
                and _HIDDEN_STYLE.search(value)
            ):
                hidden = True
        node = parent.node
        inline_tokens = tokens or parent.inline_tokens
        if tag in _BLOCK_TAGS and not parent.hidden:
            node = len(self._nodes)
            inline_tokens = frozenset()
            self._nodes.append(Node(tag, parent.node, tokens | parent.inline_tokens))
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, node, hidden, parent.in_link or tag == "a", inline_tokens)
        )

    def end_element(self, tag: str) -> None:
        if self._depths[tag]:
            depth = self._depths[tag][-1]
            # An inline element's end tag cannot close a block that was opened inside it.
            if tag in _BLOCK_TAGS or self._open[depth].node == self._open[-1].node:
                self._close_from(depth)
        elif tag == "p" and not self._open[-1].hidden:
            self._end_text()

    def add_text(self, data: str) -> None:
        if data and not self._open[-1].hidden:
            decoded = unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", data)
            )
            self._pieces.append((decoded, self._open[-1]))

    def _begin_block(self, tag: str) -> None:
        if self._open[-1].hidden and any(
            self._depths[skipped] for skipped in _SKIPPED_TAGS
        ):
            return
        self._end_text()
        while True:
            current_tag = self._nodes[self._open[-1].node].tag
            if current_tag != "p" and current_tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self._close_from(self._depths[current_tag][-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            if element.node != self._open[-2].node:
                self._end_text()
                self._nodes[element.node].end = len(self._nodes)
            self._depths[self._open.pop().tag].pop()

    def _end_text(self) -> None:
        pieces, self._pieces = self._pieces, []
        if not pieces or not (
            text := " ".join("".join([data for data, _ in pieces]).split())
        ):
            return
        non_blank = [(data, element) for data, element in pieces if data.strip()]
        tokens = frozenset.intersection(
            *[element.inline_tokens for _, element in non_blank]
        )
        link_chars = min(
            sum([len(data) for data, element in non_blank if element.in_link]),
            len(text),
        )
        parent = self._open[-1].node
        end = len(self._nodes) + 1
        self._nodes.append(Node("", parent, tokens, end, text, link_chars))
