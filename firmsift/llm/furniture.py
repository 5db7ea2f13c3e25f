"""Heuristics for distinguishing page boilerplate from article content."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from firmsift.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, find_elements_containing

# Elements and ARIA roles that are never part of an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Keywords in class names and IDs: those that indicate boilerplate anywhere, ambiguous ones that also appear inside
# articles, and those that indicate an article.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising anzeige banner breadcrumb breadcrumbs comentario comentarios "
    "comment commentaire commentaires commenti comments consent cookie cookies copyright footer gdpr kommentar "
    "kommentare login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "publicidad related replies reply share sharing sidebar signup sponsor sponsored subscribe toolbar topbar "
    "werbung".split()
)
_WEAK_BOILERPLATE_WORDS = frozenset(
    "alert aside discussion foot rail side social widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Modifier classes that describe an element's features, state or category rather than what it is.
_QUALIFIED_NAME = re.compile(
    r"(?:has|with|no|tag|category)[-_].*|.*[-_](?:open|closed|enabled|disabled)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MIN_COMMENTS = 3
# Density sum weights for ambiguously named blocks, possible page wrappers, and other boilerplate candidates.
_VAGUE = 1 / 4
_WRAPPER = 1 / 8
_FURNITURE = 1 / 64


def is_never_text(element: Element) -> bool:
    """Return whether the element is hidden or has a boilerplate tag or ARIA role."""
    attributes = element.attributes() if element.markup else {}
    return (
        element.tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role", "").lower() in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


def find_boilerplate_candidates(elements: Sequence[Element]) -> dict[Element, float]:
    """Map each block that looks like boilerplate to the weight applied to density sums within it.

    A form or a block with a strong boilerplate keyword may wrap the whole page, in which case it is penalized less.
    It gets zero weight only if it lacks a heading or paragraphs. Inline elements are part of a sentence and are
    never candidates.
    """
    weights = {}
    strong_candidates = []
    in_article = {None: False}
    for element in elements:
        in_article[element] = in_article[element.parent] or element.tag in (
            "article",
            "main",
        )
        if element.tag not in BLOCK_TAGS or not element.parent:
            continue
        names = _names(element)
        words = set().union(*names)
        is_page_header = (
            "header" in (element.tag, *words)
            and not in_article[element]
            and not words & _ARTICLE_WORDS
        )
        if _is_comment_thread(element):
            weights[element] = _FURNITURE
        elif (
            element.tag == "form" or is_page_header or words & _STRONG_BOILERPLATE_WORDS
        ):
            strong_candidates.append(element)
        elif words & _WEAK_BOILERPLATE_WORDS and not any(
            name <= _ARTICLE_WORDS for name in names
        ):
            weights[element] = _VAGUE
    if strong_candidates:
        with_main, with_h1, with_heading, with_paragraph = (
            find_elements_containing(elements, tags)
            for tags in ({"main"}, {"h1"}, HEADING_TAGS, {"p"})
        )
        for element in strong_candidates:
            wraps_page = element in with_main or (
                element in with_h1
                and element in with_paragraph
                and element.tag != "header"
            )
            weights[element] = (
                _WRAPPER
                if wraps_page
                else _FURNITURE
                * (element in with_heading and element in with_paragraph)
            )
    return weights


def select_boilerplate(
    main_content: Element,
    candidates: dict[Element, float],
    elements: Sequence[Element],
    is_dense: Callable[[Element], bool],
) -> set[Element]:
    """Return the candidate blocks to remove, given the article's main content element.

    Its ancestors are kept, as are blocks with the same tag and attributes. Inside the article, an ambiguously named
    block is removed only if it is a low-density div or ul.
    """
    path = main_content.path()
    article_elements = {
        next((element for element in path if element.tag == "article"), main_content)
    }
    for element in elements:
        if element.parent in article_elements:
            article_elements.add(element)
    path_signatures = {
        (element.tag, element.markup) for element in path if element.markup
    }
    removable = (
        element
        for element in candidates.keys() - path
        if (element.tag, element.markup) not in path_signatures
    )
    ambiguous = (
        element
        for element in candidates.keys() & article_elements
        if candidates[element] == _VAGUE
    )
    return set(removable) - {
        element
        for element in ambiguous
        if element.tag not in ("div", "ul") or is_dense(element)
    }


def has_article_name(element: Element) -> bool:
    return any(name & _ARTICLE_WORDS for name in _names(element))


def _names(element: Element) -> list[set[str]]:
    """Tokenize each class name and the ID into a set of words. A heading's ID is skipped, as it repeats its text."""
    attributes = element.attributes() if element.markup else {}
    names = [
        *attributes.get("class", "").split(),
        "" if element.tag in HEADING_TAGS else attributes.get("id", ""),
    ]
    word_lists = (
        _NAME_WORD.findall(name)
        for name in names
        if name and not _QUALIFIED_NAME.fullmatch(name)
    )
    return [set(map(str.lower, words)) for words in word_lists if words]


def _is_comment_thread(element: Element) -> bool:
    """Return whether the element contains only headings and comments (blocks with an author link and a paragraph)."""

    def is_comment(node: Element | str) -> bool:
        if (
            isinstance(node, str)
            or node.tag not in ("article", "div")
            or "p" not in node.child_tags
        ):
            return False
        first_child = _non_blank_children(node)[0]
        return isinstance(first_child, Element) and first_child.is_link()

    if len(element.children) < _MIN_COMMENTS:
        return False
    nodes = [
        child
        for child in _non_blank_children(element)
        if getattr(child, "tag", "") not in HEADING_TAGS
    ]
    return len(nodes) >= _MIN_COMMENTS and all(map(is_comment, nodes))


def _non_blank_children(element: Element) -> list[Element | str]:
    return [
        child
        for child in element.children
        if not isinstance(child, str) or child.strip()
    ]
