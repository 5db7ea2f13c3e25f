"""Build a page's DOM tree from the tokens produced by `firmsift.functions.markup.tokenize`."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start a new block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# HTML void elements, plus script and style, whose content the tokenizer drops.
_CHILDLESS_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)
# Optional end tags: maps a start tag to the open elements it implicitly closes and the tags that limit its scope.
_CELLS, _TERMS = ("td", "th"), ("dt", "dd")
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(_CELLS, (_CELLS, ("table",))),
    **dict.fromkeys(_TERMS, (_TERMS, ("dl",))),
    **dict.fromkeys([*HEADING_TAGS, "p"], (HEADING_TAGS, ())),
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(eq=False, repr=False)
class Element:
    tag: str
    markup: str
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(self.markup))
        }

    @cached_property
    def child_tags(self) -> set[str]:
        return {child.tag for child in self.children if isinstance(child, Element)}

    def is_link(self) -> bool:
        return self.tag == "a" and "href" in self.markup.lower()

    def path(self) -> list[Element]:
        """Return this element and its ancestors, ending with the body."""
        path = [self]
        while path[-1].parent:
            path.append(path[-1].parent)
        return path


def build_tree(tokens: Sequence[str]) -> list[Element]:
    """Build the tree and return its elements in document order, starting with a root body even if the page has none.

    An end tag closes the innermost open element with that name and everything still open inside it. Paragraphs,
    headings, links, list items and cells also close when the next one starts, and any block closes a paragraph.
    """
    body = Element("body", "", None)
    elements = [body]
    stack = [body]
    depths_by_tag = {}

    def get_innermost_depth(tags: Sequence[str]) -> int:
        return max(
            (depths_by_tag[tag][-1] for tag in tags if depths_by_tag.get(tag)),
            default=0,
        )

    def pop_to_depth(depth: int) -> None:
        while len(stack) > depth:
            depths_by_tag[stack.pop().tag].pop()

    for text, token in zip(tokens[0::2], [*tokens[1::2], ""]):
        if text:
            stack[-1].children.append(_decode_entities(text))
        name, _, markup = token.partition(" ")
        tag = name.strip("/").lower()
        if tag in ("", "html", "head", "body"):
            continue
        if name[0] == "/":
            if depths_by_tag.get(tag):
                pop_to_depth(depths_by_tag[tag][-1])
            continue
        if tag in BLOCK_TAGS and depths_by_tag.get("p"):
            pop_to_depth(depths_by_tag["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (
                depth := get_innermost_depth(tags_to_close)
            ) and depth > get_innermost_depth(scope_tags):
                pop_to_depth(depth)
        element = Element(tag, markup, stack[-1])
        stack[-1].children.append(element)
        elements.append(element)
        if tag not in _CHILDLESS_TAGS and name[-1] != "/":
            depths_by_tag.setdefault(tag, []).append(len(stack))
            stack.append(element)
    return elements


def prune_subtrees(
    elements: Sequence[Element], should_prune: Callable[[Element], bool]
) -> list[Element]:
    """Filter out the elements that match `should_prune`, along with their descendants. The body is always retained."""
    retained = {elements[0]: None}
    for element in elements[1:]:
        if element.parent in retained and not should_prune(element):
            retained[element] = None
    return list(retained)


def find_elements_containing(
    elements: Sequence[Element], tags: Collection[str]
) -> set[Element]:
    """Return the elements that match one of `tags` or have a descendant that does."""
    containers = set()
    for element in reversed(elements):
        if element.tag in tags or element in containers:
            containers |= {element, element.parent}
    return containers - {None}


def _decode_entities(text: str) -> str:
    """Decode character references. Long numbers are truncated first, as Python rejects thousands of digits."""
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
