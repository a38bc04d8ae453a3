"""Parse HTML, including malformed markup, into a tree of block elements.

Only block elements become nodes. Inline markup is flattened into the surrounding text, and adjacent text-only
blocks with the same label, such as the paragraphs of an article, are merged into one node. Pages that share a
template therefore have the same tree structure regardless of article length.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Deeper elements are flattened into their ancestor, which bounds all recursion over a tree.
MAX_DEPTH = 100

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
_CONTENTLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Each start tag implicitly closes the innermost open block while that block's tag is in the mapped set.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(_HEADING_TAGS, {"p", *_HEADING_TAGS}),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_PATTERN = re.compile("[a-z]+")
# Modifier classes, such as "has-sidebar", describe an element's features or topic rather than its role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)[-_]\S*")
# Overlong character references can exceed Python's integer conversion limit and are not valid characters anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A block's normalised ``text`` and the number of its characters that are inside links."""

    text: str
    link_chars: int


class Node:
    """An element with either ``children`` or text ``blocks``.

    Only nodes with the same ``label`` can be aligned. ``furniture`` flags the element as boilerplate.
    """

    def __init__(self, tag: str, label: str, is_boilerplate: bool = False):
        self.tag = tag
        self.label = label
        self.furniture = is_boilerplate
        self.children: list[Node] = []
        self.blocks: list[Block] = []

    def walk(self) -> list[Node]:
        """Return this node and its descendants in document order."""
        return [self, *(node for child in self.children for node in child.walk())]


def parse(html: str) -> Node:
    """Parse a page into a tree, dropping comments, scripts, styles and the title."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            builder.end(markup["tag"].lower())
        elif markup["tag"]:
            builder.start(markup["tag"].lower(), markup["attributes"])
    builder.text(html[position:])
    return builder.finish()


class _OpenElement(NamedTuple):
    """An unclosed element, with the ``node`` that receives its text and the state inherited from its ancestors."""

    tag: str
    node: Node
    depth: int
    in_link: bool
    muted: bool


class _TreeBuilder:
    def __init__(self):
        self._stack = [_OpenElement("", Node("", ""), 0, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        if not self._stack[-1].muted:
            self._pieces.append(
                unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw_text))
            )
            self._link_chars += len(self._pieces[-1]) * self._stack[-1].in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end_block()
            while (innermost_tag := self._stack[-1].node.tag) in _IMPLIED_END_TAGS.get(
                tag, {"p"}
            ):
                self.end(innermost_tag)
        if tag in _CONTENTLESS_TAGS:
            self._pieces.append(" " * (tag == "br"))
            return
        label, is_boilerplate = _classify_element(tag, attributes)
        _, node, depth, in_link, skip_text = self._stack[-1]
        if tag in _BLOCK_TAGS and depth < MAX_DEPTH:
            node = Node(tag, label, is_boilerplate)
            depth = depth + 1
        elif (
            is_boilerplate
            and not attributes.endswith("/")
            and not self._is_highlighting(tag)
        ):
            skip_text = True
        self._stack.append(
            _OpenElement(tag, node, depth, in_link or tag == "a", skip_text)
        )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        # An inline end tag never closes a block.
        while self._open_tags[tag] and (
            tag in _BLOCK_TAGS or self._stack[-1].tag not in _BLOCK_TAGS
        ):
            if self._close() == tag:
                break

    def finish(self) -> Node:
        self._end_block()
        while len(self._stack) > 1:
            self._close()
        return self._stack[0].node

    def _is_highlighting(self, tag: str) -> bool:
        """Check for a syntax-highlighting span, where a class such as ``comment`` does not indicate boilerplate."""
        return tag == "span" and self._open_tags["pre"] + self._open_tags["code"] > 0

    def _close(self) -> str:
        tag, node, *_ = self._stack.pop()
        self._open_tags[tag] -= 1
        if node is not self._stack[-1].node and node.children:
            if len(node.children) == 1 and not node.children[0].tag:
                node.blocks = node.children.pop().blocks
            self._append(node)
        return tag

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            text_node = Node("", "")
            text_node.blocks.append(Block(text, min(self._link_chars, len(text))))
            self._append(text_node)
        self._pieces, self._link_chars = [], 0

    def _append(self, node: Node) -> None:
        siblings = self._stack[-1].node.children
        if (
            node.blocks
            and siblings
            and siblings[-1].blocks
            and siblings[-1].label == node.label
        ):
            siblings[-1].blocks += node.blocks
        else:
            siblings.append(node)


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label (its tag plus its first class or id, without digits) and whether it is boilerplate."""
    if not attributes or tag in _BOILERPLATE_TAGS:
        return tag, tag in _BOILERPLATE_TAGS
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if tag in _HEADING_TAGS and values.get("id") not in _BOILERPLATE_KEYWORDS:
        # A heading's id usually repeats its text, as in "market-share".
        values.pop("id", None)
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(
        _WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", names))
    )
    return (
        ".".join([tag, *_WORD_PATTERN.findall(names.strip().partition(" ")[0])])
        + "!" * is_boilerplate,
        is_boilerplate,
    )
