"""Wrapper induction for main content extraction.

A wrapper is a template tree built by aligning pages from one host, with text statistics for each slot. Pages are
aligned with simple tree matching. Each page yields a single-page wrapper and any two wrappers can be merged, so a
host's wrapper can be reduced from any number of partial results.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from typing import NamedTuple

from tillhouse.llm.dom import Node
from tillhouse.llm.tree_matching import Matching, simple_tree_matching

# Template text must appear on at least TEMPLATE_RATIO of a slot's pages, across at least MIN_SUPPORT distinct articles.
# The ratio is below 1 because a large host always has a few outliers, such as error pages.
TEMPLATE_RATIO = 0.9
MIN_SUPPORT = 4
# Minimum fraction of its parent's variable text that a child needs to be treated as the article container.
DOMINANT_RATIO = 0.6
MAX_LINK_DENSITY = 0.6

_ARTICLE_TAGS = frozenset(["article", "main"])
_CONTAINER_TAGS = frozenset("article center div form main section table td tr".split())
_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())


class TextStats(NamedTuple):
    """A text's ``length``, the number of ``pages`` known to contain it, and their lowest article hashes (``witnesses``).

    As in the Boyer-Moore majority vote, a text is evicted once pages without it exhaust its ``lead`` counter. A slot
    therefore stores little more than one page's texts and never overcounts a text.
    """

    length: int
    pages: int
    lead: int
    witnesses: list[str]


class TemplateSlot:
    """A template tree node, with totals over the ``pages`` aligned to it and its ``texts`` keyed by hash."""

    def __init__(
        self,
        label: str,
        pages: int,
        chars: int,
        link_chars: int,
        texts: dict[str, TextStats],
        children: list[TemplateSlot],
    ):
        self.label = label
        self.pages = pages
        self.chars = chars
        self.link_chars = link_chars
        self.texts, self.children = texts, children

    def template(self) -> dict[str, int]:
        """Return the length of each template text in this slot, keyed by hash."""
        return {
            digest: stats.length
            for digest, stats in self.texts.items()
            if stats.pages >= TEMPLATE_RATIO * self.pages
            and len(stats.witnesses) >= MIN_SUPPORT
        }

    def walk(self) -> list[TemplateSlot]:
        """Return this slot and its descendants in pre-order."""
        return [self, *(slot for child in self.children for slot in child.walk())]


def wrapper_of(page: Node) -> TemplateSlot:
    """Build a single-page wrapper. The article is identified by a hash of its longest heading, paragraph and block."""
    content_blocks = [
        (node.tag, block.text)
        for node in _collect_content_nodes(page)
        for block in node.blocks
    ]
    text_groups = (
        [text for tag, text in content_blocks if tag.startswith(prefix)]
        for prefix in ("h", "p", "")
    )
    longest_texts = (max(texts, key=len, default="") for texts in text_groups)
    article_hash = _digest("\n".join(longest_texts))

    def build_slot(node: Node) -> TemplateSlot:
        chars = sum(len(block.text) for block in node.blocks)
        link_chars = sum(block.link_chars for block in node.blocks)
        texts = {
            _digest(block.text): TextStats(len(block.text), 1, 1, [article_hash])
            for block in node.blocks
        }
        return TemplateSlot(
            node.label,
            1,
            chars,
            link_chars,
            texts,
            list(map(build_slot, node.children)),
        )

    return build_slot(page)


def merged(wrapper: TemplateSlot | None, other: TemplateSlot) -> TemplateSlot:
    """Merge two wrappers, keeping the slots of both. The merge is in place, so do not reuse either argument."""
    if wrapper is None:
        return other
    _merge_slot(wrapper, other, simple_tree_matching(wrapper, other)[1])
    return wrapper


def finished(wrapper: TemplateSlot) -> TemplateSlot:
    """Finalize a host's fully merged wrapper by pruning slots that can align with only one node of one page.

    Such a slot adds no information beyond the node itself. The wrapper is modified in place.
    """
    label_counts = Counter(child.label for child in wrapper.children)
    # Siblings with the same label are matched to nodes by their subtrees, so they are left unpruned.
    retained_children = (
        child
        for child in wrapper.children
        if child.pages > 1 or label_counts[child.label] > 1
    )
    wrapper.children = [
        child if label_counts[child.label] > 1 else finished(child)
        for child in retained_children
    ]
    return wrapper


def to_json(wrapper: TemplateSlot) -> str:
    """Serialize a wrapper to JSON for shuffling and storage."""
    return json.dumps(
        wrapper, default=lambda slot: list(vars(slot).values()), separators=(",", ":")
    )


def from_json(text: str) -> TemplateSlot:
    """Deserialize a wrapper written by ``to_json``."""

    def parse_slot(fields: list) -> TemplateSlot:
        *scalars, texts, children = fields
        return TemplateSlot(
            *scalars,
            {digest: TextStats(*stats) for digest, stats in texts.items()},
            list(map(parse_slot, children)),
        )

    return parse_slot(json.loads(text))


def main_blocks(page: Node, wrapper: TemplateSlot) -> list[str]:
    """Extract the page's non-template text blocks from the region where its template has most of its variable text."""
    return _AlignedPage(page, wrapper).main_blocks()


class _AlignedPage:
    """A page aligned to a wrapper, mapping each node to its slot and its average amount of variable text per page."""

    def __init__(self, page: Node, wrapper: TemplateSlot):
        self._page = page
        self._slots: dict[Node, TemplateSlot] = {}
        self._mass: dict[Node, float] = {}
        self._assign(page, wrapper, simple_tree_matching(page, wrapper)[1])

    def main_blocks(self) -> list[str]:
        region, titles, in_article = self._page, [], False
        while dominant := self._dominant_child(region):
            preceding_siblings = region.children[: region.children.index(dominant)]
            titles += [
                node
                for child in preceding_siblings
                for node in _collect_content_nodes(child)
                if node.tag == "h1"
            ]
            region, in_article = dominant, in_article or dominant.tag in _ARTICLE_TAGS
        return [
            text
            for node in [*titles, region]
            for text in self._content(node, in_article)
        ]

    def _assign(self, node: Node, slot: TemplateSlot, matching: Matching) -> None:
        matches_by_index = {
            i: (slot.children[j], child_matching) for i, j, child_matching in matching
        }
        for index, child in enumerate(node.children):
            self._assign(
                child,
                *(
                    matches_by_index.get(index)
                    or (wrapper_of(child), _identity_matching(child))
                ),
            )
        self._slots[node] = slot
        variable_chars = (slot.chars - slot.link_chars) / slot.pages - sum(
            slot.template().values()
        )
        subtree_chars = max(variable_chars, 0) + sum(
            self._mass[child] for child in node.children
        )
        self._mass[node] = 0 if self._is_furniture(node) else subtree_chars

    def _is_furniture(self, node: Node) -> bool:
        """Check for boilerplate: a non-prose slot with high link density, or a flagged node that contains no article."""
        slot = self._slots[node]
        if (
            node.tag not in _PROSE_TAGS
            and slot.link_chars > MAX_LINK_DENSITY * slot.chars
        ):
            return True
        return node.furniture and not _contains_article(node)

    def _dominant_child(self, node: Node) -> Node | None:
        """Return the child that contains the article, or ``None`` if ``node`` is the article itself."""
        candidates = [child for child in node.children if self._mass[child]]
        if node.tag == "article" or not candidates:
            return None
        article_children = [
            child
            for child in candidates
            if any(descendant.tag in _ARTICLE_TAGS for descendant in child.walk())
        ]
        largest = max(candidates, key=self._mass.get)
        if len(article_children) == 1 and (
            article_children[0] is largest or _contains_article(article_children[0])
        ):
            return article_children[0]
        has_prose = node is not self._page and any(
            child.tag in _PROSE_TAGS - {"h1"} for child in candidates
        )
        is_dominant = self._mass[largest] >= DOMINANT_RATIO * self._mass[node]
        is_repeated = (
            largest.label != "div"
            and sum(child.label == largest.label for child in candidates) > 1
        )
        return (
            largest
            if largest.tag in _CONTAINER_TAGS
            and is_dominant
            and not has_prose
            and not is_repeated
            else None
        )

    def _content(self, node: Node, in_article: bool) -> list[str]:
        """Collect the subtree's non-boilerplate text, keeping only the title from an article's header."""
        if node.tag == "header" and in_article:
            return [
                text
                for descendant in node.walk()
                if descendant.tag == "h1"
                for text in self._content(descendant, True)
            ]
        if self._is_furniture(node):
            return []
        template = self._slots[node].template()
        node_texts = [
            block.text
            for block in node.blocks
            if not template or _digest(block.text) not in template
        ]
        in_article = in_article or node.tag in _ARTICLE_TAGS
        return node_texts + [
            text for child in node.children for text in self._content(child, in_article)
        ]


def _merge_slot(slot: TemplateSlot, other: TemplateSlot, matching: Matching) -> None:
    slot.pages += other.pages
    slot.chars += other.chars
    slot.link_chars += other.link_chars
    slot.texts = _merge_text_stats(slot.texts, other)
    children, start, other_start = [], 0, 0
    for i, j, child_matching in matching:
        _merge_slot(slot.children[i], other.children[j], child_matching)
        children += [
            *slot.children[start:i],
            *other.children[other_start:j],
            slot.children[i],
        ]
        start, other_start = i + 1, j + 1
    slot.children = children + slot.children[start:] + other.children[other_start:]


def _merge_text_stats(
    texts: dict[str, TextStats], other: TemplateSlot
) -> dict[str, TextStats]:
    combined = dict(other.texts)
    for digest, stats in texts.items():
        if other_stats := combined.get(digest):
            article_hashes = sorted({*stats.witnesses, *other_stats.witnesses})[
                :MIN_SUPPORT
            ]
            combined[digest] = TextStats(
                stats.length,
                stats.pages + other_stats.pages,
                stats.lead + other_stats.lead,
                article_hashes,
            )
        elif stats.lead > other.pages:
            combined[digest] = stats._replace(lead=stats.lead - other.pages)
    return combined


def _identity_matching(node: Node) -> Matching:
    return [
        (index, index, _identity_matching(child))
        for index, child in enumerate(node.children)
    ]


def _contains_article(node: Node) -> bool:
    tags = {descendant.tag for descendant in node.walk()}
    return node.tag in _CONTAINER_TAGS and (
        "main" in tags or {"article", "h1"} <= tags or {"h1", "p"} <= tags
    )


def _collect_content_nodes(node: Node) -> list[Node]:
    if node.furniture and not _contains_article(node):
        return []
    return [
        node,
        *(
            descendant
            for child in node.children
            for descendant in _collect_content_nodes(child)
        ),
    ]


def _digest(text: str) -> str:
    return f"{zlib.crc32(text.encode()):08x}{len(text):x}"
