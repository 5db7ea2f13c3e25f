"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links. Each element gets a density score that measures this, and a density
sum over its children; the container with the highest sum is the main container. The minimum density on the path from
there to the body is the threshold that additional article parts must reach.

Density alone cannot distinguish a long notice or comment from an article, so sums are penalised inside likely
boilerplate and boosted next to a title. The main container and its ancestors are kept regardless of their names.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.markup import tokenize
from firmsift.llm import furniture
from firmsift.llm.dom import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    build_tree,
    find_elements_containing,
    prune_subtrees,
)
from firmsift.llm.tasks import sanitize_utf8

_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_LIST_TAGS = frozenset("dl ol ul".split())
_LINK_CONTAINER_TAGS = _LIST_TAGS | frozenset("div section table td".split())
# Menus are almost entirely links, and their link text is shorter than the titles in a reference list.
_MENU_LINK_SHARE, _MENU_LINK_CHARS = 0.8, 25
# Additional article parts need at least this fraction of the main container's density and density sum.
_MIN_PART_RATIO = 0.5
# Density sum multipliers for containers within <article> or <main>, and for containers with a title.
_WEIGHT_IF_MARKED, _WEIGHT_IF_TITLED = 2, 4


@dataclass
class DensityStats:
    """Text, tag and link statistics for an element's subtree."""

    chars: int = 0
    own_chars: int = 0  # direct text only, excluding child elements
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    composite: float = 0.0
    children_sum: float = 0.0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page's full `html` into `text`, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document order
    with a blank line. A single line break counts as whitespace; two in a row end a block. Rows are processed
    independently, with no length or depth limit and no shuffle, so duplicates are preserved and empty input gives empty
    output. Null, empty and boilerplate-only pages give ''. Ties for the main container are broken by document order.
    """

    def extract(token_lists: pd.Series) -> pd.Series:
        return token_lists.map(
            lambda tokens: _extract_article_text(build_tree(tokens.tolist()))
        )

    return pages.withColumn(
        "text", F.pandas_udf(extract, "string")(tokenize(sanitize_utf8("html")))
    )


def compute_densities(elements: list[Element]) -> dict[Element, DensityStats]:
    """Compute densities for `elements`, given in document order with the body first. Unlisted elements are ignored."""
    densities = {element: DensityStats() for element in elements}
    for element, stats in reversed(densities.items()):
        stats.own_chars = sum(
            len(child.strip()) for child in element.children if isinstance(child, str)
        )
        stats.chars += stats.own_chars
        is_link = element.is_link()
        if is_link:
            stats.link_chars = stats.chars
        if parent_stats := densities.get(element.parent):
            parent_stats.chars += stats.chars
            parent_stats.link_chars += stats.link_chars
            parent_stats.tags += stats.tags + 1
            parent_stats.link_tags += stats.link_tags + is_link

    body_stats = densities[elements[0]]
    page_link_ratio = max(body_stats.link_chars, 1) / max(body_stats.chars, 1)
    for element, stats in densities.items():
        stats.composite = _composite_density(stats, page_link_ratio)
        # Treat the element's direct text as an additional child.
        stats.children_sum += _composite_density(
            DensityStats(stats.own_chars), page_link_ratio
        )
        if element.parent:
            densities[element.parent].children_sum += stats.composite
    return densities


def _composite_density(stats: DensityStats, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor that penalises links. Zero denominators are treated as 1."""
    if not stats.chars:
        return 0.0
    tags = max(stats.tags, 1)
    plain_chars = max(stats.chars - stats.link_chars, 1)
    base = math.log(
        stats.chars / plain_chars * stats.link_chars
        + max(page_link_ratio * stats.chars, 1)
        + math.e
    )
    return (
        stats.chars
        / tags
        * math.log(
            stats.chars / max(stats.link_chars, 1) * tags / max(stats.link_tags, 1),
            base,
        )
    )


def _extract_article_text(elements: list[Element]) -> str:
    visible = prune_subtrees(elements, furniture.is_never_text)
    densities, penalties = compute_densities(
        visible
    ), furniture.find_boilerplate_candidates(visible)
    main = _find_main_container(densities, penalties)
    min_density = _MIN_PART_RATIO * densities[main].composite
    if boilerplate := furniture.select_boilerplate(
        main,
        penalties,
        visible,
        lambda element: densities[element].composite >= min_density,
    ):
        densities = compute_densities(prune_subtrees(visible, boilerplate.__contains__))
    return "\n\n".join(
        block
        for part in _select_article_parts(main, densities)
        for block in _extract_text_blocks(part, densities)
    )


def _find_main_container(
    densities: dict[Element, DensityStats], penalties: dict[Element, float]
) -> Element:
    """Return the container with the highest density sum, weighted by boilerplate penalties, semantic tags and title."""
    penalty, in_article = {None: 1.0}, {None: False}
    for element in densities:
        penalty[element] = min(penalty[element.parent], penalties.get(element, 1.0))
        in_article[element] = in_article[element.parent] or element.tag in (
            "article",
            "main",
        )

    def score_container(element: Element) -> float:
        children = [child for child in element.children if child in densities]
        # Top-level containers are page layout, so the body is scored only on content outside them.
        layout_mask = (
            not element.parent
            and child.tag in _CONTAINER_TAGS
            and densities[child].tags
            for child in children
        )
        excluded = (
            child
            for child, is_layout in zip(children, layout_mask)
            if is_layout or child in penalties
        )
        total = round(
            densities[element].children_sum
            - sum(densities[child].composite for child in excluded),
            6,
        )
        has_title = {"h1", "p"} <= {child.tag for child in children}
        return (
            total
            * penalty[element]
            * _WEIGHT_IF_MARKED ** in_article[element]
            * _WEIGHT_IF_TITLED**has_title
        )

    return max(
        (element for element in densities if element.tag in _CONTAINER_TAGS),
        key=score_container,
    )


def _select_article_parts(
    main: Element, densities: dict[Element, DensityStats]
) -> list[Element]:
    """Return the subtrees that make up the article, in document order."""
    path = main.path()
    threshold = min(densities[element].composite for element in path)
    min_density = max(threshold, _MIN_PART_RATIO * densities[main].composite)
    min_sum = _MIN_PART_RATIO * densities[main].children_sum
    # A section is only part of its enclosing <article>, so expand to that element if there is one.
    main = next((element for element in path if element.tag == "article"), main)
    is_complete = main.tag == "article" or any(
        getattr(child, "tag", "") == "h1" for child in main.children
    )
    is_nested_part = not is_complete and len(path) > 2
    title = _find_preceding_title(main, densities)

    def is_article_part(element: Element) -> bool:
        if element is main:
            return True
        if element in ancestors:
            return False
        if element.parent is main.parent and main.tag != "article":
            is_similar = element.tag == main.tag and (
                main.tag == "section" or element.markup == main.markup != ""
            )
            if (
                is_similar
                or element is title
                or (is_nested_part and element.tag in BLOCK_TAGS - _CONTAINER_TAGS)
            ):
                return True
        stats = densities[element]
        is_dense = (
            element.tag in _CONTAINER_TAGS
            and stats.composite >= min_density
            and stats.children_sum >= min_sum
        )
        return is_dense and (
            not is_complete or (element.tag, element.markup) == ("article", main.markup)
        )

    ancestors = set(path[1:])
    parts = []
    expanded = {None}
    for element, stats in densities.items():
        if element.parent in expanded:
            if is_article_part(element):
                parts.append(element)
            elif stats.composite >= threshold:
                expanded.add(element)
    return parts


def _find_preceding_title(
    main: Element, densities: dict[Element, DensityStats]
) -> Element | None:
    """Return the nearest preceding sibling that is an <h1>, or contains one and is not part of the page layout."""
    if not main.parent:
        return None
    with_title = find_elements_containing(list(densities), {"h1"})
    siblings = main.parent.children
    for sibling in reversed(siblings[: siblings.index(main)]):
        if sibling in with_title and (
            sibling.tag == "h1"
            or main.parent.parent
            or furniture.has_article_name(sibling)
        ):
            return sibling
    return None


def _extract_text_blocks(
    root: Element, densities: dict[Element, DensityStats]
) -> list[str]:
    """Return the text of each block in a subtree, skipping boilerplate and menus."""
    blocks, stack, after_break = [[]], [root], False
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            blocks[-1].append(node)
            after_break = after_break and node.isspace()
            continue
        if node is None or node.tag in BLOCK_TAGS or (node.tag == "br" and after_break):
            blocks.append([])
        if node not in densities or _is_menu(node, densities[node]):
            continue
        if node.tag == "br":
            blocks[-1].append(" ")
            after_break = True
        elif node.tag in BLOCK_TAGS:
            stack.append(None)  # end-of-block sentinel
        stack += reversed(node.children)
    return [text for block in blocks if (text := " ".join("".join(block).split()))]


def _is_menu(element: Element, stats: DensityStats) -> bool:
    """Check whether a container is nearly all short links. Lists with a paragraph or heading sibling are content."""
    if (
        element.tag not in _LINK_CONTAINER_TAGS
        or stats.link_tags < 2
        or stats.link_chars > _MENU_LINK_CHARS * stats.link_tags
    ):
        return False
    if stats.link_chars <= _MENU_LINK_SHARE * (stats.chars - stats.link_tags):
        return False
    container = element.parent if element.tag in _LIST_TAGS else element
    return container.child_tags.isdisjoint(
        HEADING_TAGS | {"p"} if element.tag in _LIST_TAGS else HEADING_TAGS
    )
