"""DOM traversal over the columns added by `firmsift.operators.pages.parse_pages`.

An element is an item of the `elements` array, which is in document order. Its descendants and text nodes are
therefore contiguous slices of `elements` and `pieces`, so access cost is proportional to the size of the slice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions import markup
from firmsift.functions.expressions import head, let, named_struct
from firmsift.functions.text import normalize_space, strip_space


def find_all(*tags: str, inside: Column | None = None) -> Column:
    """Find elements with any of the given lowercase tag names, in the whole page or among descendants of `inside`."""
    scope = "elements" if inside is None else _descendants(inside)
    return F.filter(scope, lambda element: element["tag"].isin(*tags))


def parent_of(element: Column) -> Column:
    """Return the parent element. For a top-level element this is the document root, which has a null `tag`."""
    return F.get("elements", element["parent"])


def text_node_parent(node_index: Column) -> Column:
    """Return the parent element of the text node at the given index."""
    return F.get("elements", F.get("holders", node_index))


def next_sibling(element: Column) -> Column:
    """Return the next sibling element, or null if there is none."""
    return let(
        F.try_element_at("elements", _subtree_end(element)),
        lambda candidate: F.when(candidate["parent"] == element["parent"], candidate),
    )


def later_siblings(element: Column, tag: str) -> Column:
    """Return all following siblings with the given tag name."""
    start = _subtree_end(element)
    candidates = F.slice("elements", start, _subtree_end(parent_of(element)) - start)
    return F.filter(
        candidates,
        lambda candidate: (candidate["parent"] == element["parent"])
        & (candidate["tag"] == tag),
    )


def attribute(element: Column, name: str) -> Column:
    """Return the decoded attribute value, or null if the attribute is missing."""
    return markup.attribute(F.get("tokens", element["token"]), name)


def anchors() -> Column:
    """Return the links that have an href, as structs of the decoded `href` and the `element`."""
    links = F.transform(
        find_all("a"),
        lambda link: named_struct(href=attribute(link, "href"), element=link),
    )
    return F.filter(links, lambda link: F.isnotnull(link["href"]))


def text_of(element: Column, separator: str = " ") -> Column:
    """Join the element's text nodes with `separator` and normalize whitespace."""
    return normalize_space(F.array_join(_text_nodes(element), separator))


def verbatim_text_of(element: Column) -> Column:
    """Trim the element's non-blank text nodes and join them with spaces, preserving whitespace within each node."""
    return F.array_join(
        F.array_remove(
            F.transform(F.array_remove(_text_nodes(element), ""), strip_space), ""
        ),
        " ",
    )


def first_text(tag: str) -> Column:
    """Return the text of the first element with the given tag name; null only if there is no such element."""
    return head(
        F.transform(F.slice(find_all(tag), 1, 1), lambda element: text_of(element))
    )


def page_text() -> Column:
    """Return all visible text, with text nodes separated by newlines."""
    return F.array_join(F.array_remove("pieces", ""), "\n")


def _text_nodes(element: Column) -> Column:
    return F.slice("pieces", element["first_piece"], element["n_pieces"])


def _descendants(element: Column) -> Column:
    return F.slice("elements", element["first_descendant"], element["n_descendants"])


def _subtree_end(element: Column) -> Column:
    return element["first_descendant"] + element["n_descendants"]
