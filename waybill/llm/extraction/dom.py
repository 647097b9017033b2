"""Parse an HTML page into a tree of containers and their text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their effect on text extraction.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav"
    " ol section table td ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address blockquote br caption dd dt figcaption hr li p pre summary th tr".split(),
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# The open elements that a start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Class, id or role tokens that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies share sidebar"
    " social sponsor sponsored subscribe toolbar".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" don't identify the element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_ATTRIBUTE_TOKEN_PATTERN = re.compile(r"[0-9]*(?:[A-Z]?[a-z][a-z0-9]*|[A-Z]+[0-9]*)")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"[0-9]+\b")
# Python raises on parsing an integer with thousands of digits, so truncate long character
# references. Eight digits are already outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

PARSED_PAGE_SCHEMA = (
    "nodes array<struct<path: long, label: long, parent: int, role: int, style: long,"
    " content: long, chars: long, link_chars: long, has_title: boolean>>,"
    " blocks array<struct<node: int, text: string>>"
)


class Role(IntEnum):
    """A container's semantic role according to its markup. ``FURNITURE`` means boilerplate."""

    PLAIN = 0
    FURNITURE = 1
    MAIN = 2
    ARTICLE = 3


class Container(NamedTuple):
    """A node in a single page's tree."""

    path: int
    label: int
    parent: int
    role: int
    style: int
    content: int | None
    chars: int
    link_chars: int
    has_title: bool


def parse_page(html: str | None) -> tuple[list[Container], list[tuple[int, str]]]:
    """Parse HTML into the nodes and blocks of ``PARSED_PAGE_SCHEMA``.

    Parents precede their children, and blocks are in document order. ``path`` hashes the labels
    from the root down, so it identifies the same container across a site's pages. ``style`` hashes
    the labels of its children, and ``content`` its own text, if it has any.
    """
    parser = _DomParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html or ""))
    parser.close()
    parser.end_block()
    return [node.row() for node in parser.nodes], parser.blocks


def _hash(*parts: object) -> int:
    return xxh3_64_intdigest("\n".join(map(str, parts))) >> 1


@dataclass
class _Node:
    path: int
    label: str
    parent: int
    role: Role
    in_article: bool
    layout: list[str] = field(default_factory=list)
    siblings: dict[str, int] = field(default_factory=dict)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0

    def row(self) -> Container:
        content_hash = _hash(*self.texts) if self.texts else None
        chars = sum(map(len, self.texts))
        node_fields = self.path, _hash(self.label), self.parent, int(self.role)
        link_chars = min(self.link_chars, chars)
        return Container(
            *node_fields,
            _hash(*self.layout),
            content_hash,
            chars,
            link_chars,
            "h1" in self.layout,
        )


class _Element(NamedTuple):
    """An open element with its nearest container, nearest block and inherited flags."""

    tag: str
    node: int
    block: str
    unseen: bool
    linked: bool


class _DomParser(HTMLParser):
    """Builds the container tree, implicitly closing unclosed elements as a browser would."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [_Node(0, "", -1, Role.PLAIN, False)]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [_Element("", 0, "", False, False)]
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag != "br" and self._stack[-1].block in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._stack[-1].block)
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, node_index, block, hidden, in_link = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        tokens = (
            _extract_attribute_tokens(attributes)
            if attributes and tag not in _HEADING_TAGS
            else []
        )
        hidden = hidden or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        if tag not in _BLOCK_TAGS:
            hidden = hidden or (block != "pre" and _has_boilerplate_keyword(tokens))
        else:
            block = tag
            node_index = (
                node_index if hidden else self._add_child(node_index, tag, tokens)
            )
        self._stack.append(
            _Element(tag, node_index, block, hidden, in_link or "href" in attributes)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._parts.append(data)
            if element.linked:
                self.nodes[element.node].link_chars += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` like a browser; the inherited method raises on most of them."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            node_index = self._stack[-1].node
            self.nodes[node_index].texts.append(text)
            self.blocks.append((node_index, text))
        self._parts.clear()

    def _close(self, tag: str) -> None:
        while True:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _add_child(self, parent_index: int, tag: str, tokens: list[str]) -> int:
        """Record a block in its parent's layout and return the index of the node for its text.

        Only containers and blocks with attribute tokens get a new node.
        """
        parent = self.nodes[parent_index]
        label = " ".join([tag, *tokens])
        if parent.layout[-1:] != [label]:
            parent.layout.append(label)
        if tag not in _CONTAINER_TAGS and not tokens:
            return parent_index
        parent.siblings[label] = ordinal = parent.siblings.get(label, 0) + 1
        role = _infer_role(tag, tokens, parent.in_article)
        in_article = parent.in_article or role >= Role.MAIN
        self.nodes.append(
            _Node(
                _hash(parent.path, label, ordinal),
                label,
                parent_index,
                role,
                in_article,
            )
        )
        return len(self.nodes) - 1


def _extract_attribute_tokens(attributes: dict[str, str]) -> list[str]:
    """Tokenize an element's class, role and id, dropping numeric id suffixes that vary by page."""
    element_id = _NUMERIC_SUFFIX_PATTERN.sub("", attributes.get("id", ""))
    names = f"{attributes.get('class', '')} {attributes.get('role', '')} {element_id}"
    return [
        token.lower()
        for token in _ATTRIBUTE_TOKEN_PATTERN.findall(
            _MODIFIER_CLASS_PATTERN.sub("", names)
        )
    ]


def _has_boilerplate_keyword(tokens: list[str]) -> bool:
    return any(token.rstrip("0123456789") in _BOILERPLATE_KEYWORDS for token in tokens)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")


def _infer_role(tag: str, tokens: list[str], in_article: bool) -> Role:
    if tag == "main":
        return Role.MAIN
    is_page_header = "header" in (tag, *tokens) and not in_article
    if tag in _BOILERPLATE_TAGS or is_page_header or _has_boilerplate_keyword(tokens):
        return Role.FURNITURE
    return Role.ARTICLE if tag == "article" else Role.PLAIN
