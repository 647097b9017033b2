"""Prune boilerplate subtrees from a page using its site's style tree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from waybill.llm.extraction.dom import Container, Role

# The more layouts a container has across the site, the more weight their entropy gets.
_ATTENUATION = 0.9
# Lets text length determine the main node when every node has zero importance.
_MIN_WEIGHT = 0.05


class Node(NamedTuple):
    """A container on a page, with the site-wide statistics for its path."""

    parent: int
    label: int
    role: int
    chars: int
    link_chars: int
    has_title: bool
    pages: int
    usual_chars: float
    styles: int
    style_entropy: float
    content_entropy: float

    @property
    def content_importance(self) -> float:
        """A score from 0 to 1, where 0 means the text repeats on every page or is all links."""
        return (
            self.content_entropy * (1 - self.link_chars / self.chars)
            if self.chars
            else 0.0
        )


Tree = Sequence[Container] | Sequence[Node]


def flag_pruned_nodes(nodes: Sequence[Node], threshold: float) -> list[bool]:
    """Flag the nodes whose own text passes the markup filter but is not part of the article.

    Importance is relative to that of the main text, so an article that the site publishes many
    times is still kept. Within the main text, only paths present on most of the site's pages can
    be treated as boilerplate.
    """
    eligible = allowed_by_markup(nodes)
    chars = [
        node.chars * allowed for node, allowed in zip(nodes, eligible, strict=True)
    ]
    weights = [
        node.usual_chars * (node.content_importance + _MIN_WEIGHT) if size else 0
        for node, size in zip(nodes, chars, strict=True)
    ]
    main_index = weights.index(max(weights))
    min_importance = threshold * nodes[main_index].content_importance
    page_cutoff = nodes[main_index].pages / 2
    contains_main = _sum_subtrees(
        nodes, (index == main_index for index in range(len(nodes)))
    )
    in_main = _subtree_mask(nodes, main_index)
    in_article = _subtree_mask(
        nodes, _find_article_root(nodes, main_index, min_importance)
    )
    exempt = [
        inside and node.pages <= page_cutoff
        for node, inside in zip(nodes, in_main, strict=True)
    ]

    subtrees = zip(
        _composite_importance(nodes, chars), contains_main, exempt, strict=True
    )
    removed = _propagate_flags_down(
        nodes,
        (
            score < min_importance and not (has_main or is_exempt)
            for score, has_main, is_exempt in subtrees
        ),
    )
    important = (
        node.content_importance >= min_importance or is_exempt
        for node, is_exempt in zip(nodes, exempt)
    )
    return [
        size > 0 and (is_removed or not inside or not is_important)
        for size, is_removed, inside, is_important in zip(
            chars, removed, in_article, important
        )
    ]


def _find_article_root(
    nodes: Sequence[Node], main_index: int, min_importance: float
) -> int:
    """Return the root of the smallest subtree with the main text and a page-specific title.

    Falls back to the page root. A subtree with a sibling of the same label may be one section of
    several, and one inside an ``<article>`` is only a part of it, so both are skipped.
    """
    title_counts = _sum_subtrees(
        nodes,
        (
            node.has_title and node.content_importance >= min_importance
            for node in nodes
        ),
    )
    label_counts = Counter((node.parent, node.label) for node in nodes)
    in_article = _propagate_flags_down(
        nodes, (node.role == Role.ARTICLE for node in nodes)
    )
    index = main_index
    while index:
        parent = nodes[index].parent
        if (
            title_counts[index]
            and label_counts[parent, nodes[index].label] == 1
            and not in_article[parent]
        ):
            break
        index = parent
    return index


def _composite_importance(nodes: Sequence[Node], chars: Sequence[int]) -> list[float]:
    """Score each subtree by its length-weighted mean importance, boosted if its layout varies."""
    sizes = _sum_subtrees(nodes, chars)
    weighted_sums = [
        size * node.content_importance for node, size in zip(nodes, chars, strict=True)
    ]
    importance = [0.0] * len(nodes)
    for index, node in reversed(list(enumerate(nodes))):
        style_importance = (1 - _ATTENUATION**node.styles) * node.style_entropy
        importance[index] = 1 - (1 - weighted_sums[index] / max(sizes[index], 1)) * (
            1 - style_importance
        )
        if index:
            weighted_sums[node.parent] += importance[index] * sizes[index]
    return importance


def allowed_by_markup(nodes: Tree) -> list[bool]:
    """Return whether each node is eligible as content based on its markup.

    This catches what entropy can't: ads and comments differ on every page, as articles do. A
    boilerplate role is ignored on a wrapper of the main element, or of the title and most text.
    If the page marks up its article or main section, only that section is eligible.
    """
    sizes = _sum_subtrees(nodes, (node.chars - node.link_chars for node in nodes))
    title_counts = _sum_subtrees(nodes, (node.has_title for node in nodes))
    main_counts = _sum_subtrees(nodes, (node.role == Role.MAIN for node in nodes))
    boilerplate = _propagate_flags_down(
        nodes,
        (
            node.role == Role.FURNITURE
            and not (main_count or (title_count and 2 * size > sizes[0]))
            for node, size, title_count, main_count in zip(
                nodes, sizes, title_counts, main_counts, strict=True
            )
        ),
    )
    for role in (Role.ARTICLE, Role.MAIN):
        role_mask = _propagate_flags_down(nodes, (node.role == role for node in nodes))
        allowed = [
            inside and not is_boilerplate
            for inside, is_boilerplate in zip(role_mask, boilerplate)
        ]
        if any(
            is_allowed and node.chars > node.link_chars
            for node, is_allowed in zip(nodes, allowed)
        ):
            return allowed
    return [not is_boilerplate for is_boilerplate in boilerplate]


def _subtree_mask(nodes: Sequence[Node], root_index: int) -> list[bool]:
    """Return whether each node is in the subtree rooted at ``root_index``."""
    return _propagate_flags_down(
        nodes, (index == root_index for index in range(len(nodes)))
    )


def _sum_subtrees(nodes: Tree, values: Iterable[int]) -> list[int]:
    """Return each node's value plus those of all its descendants."""
    totals = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        totals[nodes[index].parent] += totals[index]
    return totals


def _propagate_flags_down(nodes: Tree, flags: Iterable[bool]) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    inherited = list(flags)
    for index in range(1, len(nodes)):
        inherited[index] = inherited[index] or inherited[nodes[index].parent]
    return inherited
