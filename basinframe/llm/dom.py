"""Parse possibly malformed HTML into a simplified DOM of layout containers and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

TEXT = "#text"

# Matches text, a comment, a raw text element, a tag or a declaration. As in browsers, an unclosed
# token extends to the end of the page, so no input is scanned twice.
_TOKEN_PATTERN = r"""(?aisx)
    (?P<text> [^<]++ | <(?![a-z!?/]) )
  | <!(?=--) .*? (?: --> | \Z )
  | <(?P<raw> script|style|textarea|title )(?=[\s/>]) .*? (?: </(?P=raw)[^>]*+>? | \Z )
  | <(?P<closing> /? )(?P<tag> [a-z][^\s/>]*+ )
    (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
  | <[^>]*+>?
"""
_ATTRIBUTE_PATTERN = r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
_OVERSIZED_CHAR_REF_PATTERN = r"&#[0-9]{20,};?"

# Other elements whose content is not rendered as text.
_IGNORED_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
# Elements with no content or end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block-level prose elements. They get their own node only if they have a class, id or role.
PROSE_TAGS = set(
    "address blockquote caption dd dt figcaption h2 h3 h4 h5 h6 legend li p pre summary".split()
)
# Block-level layout elements.
_CONTAINER_TAGS = set(
    "article aside center details dialog div dl fieldset figure footer form h1 header hgroup main "
    "menu nav ol section table td th tr ul".split()
)
# Maps each element with an optional end tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# As in browsers, containers nested deeper than this are flattened. Their text is kept.
_MAX_CONTAINER_DEPTH = 100


class Node(NamedTuple):
    """A container with ``children``, or a ``TEXT`` leaf with (text, link text length) ``blocks``.

    ``names`` holds the words in the element's class, id and role, with serial numbers removed.
    """

    tag: str
    names: str
    children: list[Node]
    blocks: list[tuple[str, int]]

    def all_names(self) -> set[str]:
        """Return the ``names`` of this node and all its descendants."""
        return {self.names}.union(*(child.all_names() for child in self.children))

    @staticmethod
    def from_lists(fields: list) -> Node:
        """Deserialise a tree from the nested lists written by ``json.dumps``."""
        tag, names, children, blocks = fields
        return Node(tag, names, list(map(Node.from_lists, children)), blocks)


def parse_page(markup: str) -> Node:
    """Parse HTML into a tree, decoding character references and collapsing whitespace in blocks."""
    builder = _TreeBuilder()
    for token in re.finditer(
        _TOKEN_PATTERN, markup.removeprefix("\N{BYTE ORDER MARK}")
    ):
        text, closing, tag, attributes = token.group(
            "text", "closing", "tag", "attributes"
        )
        if text:
            builder.add_text(text)
        elif closing:
            builder.end_tag(tag.lower())
        elif tag:
            builder.start_tag(tag.lower(), attributes)
    builder.end_block()
    return builder.open[0][1]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [("body", Node("body", "", [], []))]
        self.open_tags: Counter[str] = Counter()
        # Open tag counts inside a hidden or ignored element. The first key is that element's tag.
        self.unseen: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link, self.linked = False, 0

    def start_tag(self, tag: str, raw_attributes: str) -> None:
        matches = (
            re.findall(_ATTRIBUTE_PATTERN, raw_attributes) if raw_attributes else []
        )
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        if self.unseen:
            self.unseen[tag] += 1
        elif tag in PROSE_TAGS or tag in _CONTAINER_TAGS:
            self._open_block(tag, _extract_names(attributes) if attributes else "")
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _IGNORED_TAGS or _is_hidden(attributes):
            if tag not in _VOID_TAGS and not raw_attributes.endswith("/"):
                self.unseen[tag] = 1
        elif tag == "a":
            self.in_link = "href" in attributes

    def end_tag(self, tag: str) -> None:
        if self.unseen[tag]:
            self.unseen[tag] -= 1
            if not next(iter(self.unseen.values())):
                self.unseen.clear()
        elif tag == "a":
            self.in_link = False
        elif self.open_tags[tag] or tag == "p" and not self.unseen:
            self.unseen.clear()
            self.end_block()
            self.in_link = False
            target_depth = self.open_tags[tag] - 1
            while self.open_tags[tag] > max(target_depth, 0):
                self._close_innermost()

    def add_text(self, text: str) -> None:
        if not self.unseen:
            if "&" in text:
                text = html.unescape(
                    re.sub(
                        _OVERSIZED_CHAR_REF_PATTERN, "\N{REPLACEMENT CHARACTER}", text
                    )
                )
            self.pieces.append(text)
            self.linked += len(text.strip()) if self.in_link else 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            siblings = self.open[-1][1].children
            if not siblings or siblings[-1].tag != TEXT:
                siblings.append(Node(TEXT, "", [], []))
            siblings[-1].blocks.append((text, min(self.linked, len(text))))
        self.pieces, self.linked = [], 0

    def _open_block(self, tag: str, names: str) -> None:
        self.end_block()
        while self.open[-1][0] in ("p", "h1", *_IMPLIED_END_TAGS.get(tag, ())):
            self._close_innermost()
        container = self.open[-1][1]
        if (tag in _CONTAINER_TAGS or names) and len(self.open) < _MAX_CONTAINER_DEPTH:
            container.children.append(Node(tag, names, [], []))
            container = container.children[-1]
        self.open.append((tag, container))
        self.open_tags[tag] += 1

    def _close_innermost(self) -> None:
        self.open_tags[self.open.pop()[0]] -= 1


def _extract_names(attributes: dict[str, str]) -> str:
    if _is_hidden(attributes):
        return "hidden"
    raw_names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    # Classes such as "tag-ads" or "has-sidebar" describe a page's topic or state, not the element.
    filtered_names = re.sub(
        r"(?<!\S)(author|category|has|is|no|tag|with)-\S+", "", raw_names
    )
    return " ".join(
        re.findall(r"[A-Z]?[a-z]+|[A-Z]+|(?<=[a-z])\d\d?(?!\d)", filtered_names)
    ).lower()


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style
