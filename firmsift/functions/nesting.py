"""Build HTML element trees by matching start and end tags.

This is the only parsing step that Spark's built-in functions cannot express, because it needs a stack.
Only tag names are sent to Python and only positions are returned; text and attributes stay in the JVM.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML void elements, plus script and style, whose content is skipped during tokenization.
_CHILDLESS_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr script style".split()
)
_POSITION_FIELDS = (
    "token",
    "parent",
    "first_piece",
    "n_pieces",
    "first_descendant",
    "n_descendants",
)
_ELEMENT_TYPE = pa.struct(
    [("tag", pa.string()), *((name, pa.int32()) for name in _POSITION_FIELDS)]
)
_TREE_TYPE = pa.struct(
    [("elements", pa.list_(_ELEMENT_TYPE)), ("holders", pa.list_(pa.int32()))]
)
_PAGES_PER_BATCH = 32


def element_tree(skeleton: Column) -> Column:
    """Apply `build_element_tree` to a page's tag skeleton and return the result as a struct."""
    return F.arrow_udf(_build_element_trees, from_arrow_type(_TREE_TYPE))(skeleton)


def nearest_ancestors(elements: Column, candidates: Column) -> Column:
    """Return the 1-based index of each element's nearest ancestor in `candidates`, or null if there is none."""

    def find_ancestors_batch(*positions: pa.Array) -> pa.Array:
        pages = zip(*(column.fill_null([]).to_pylist() for column in positions))
        return pa.array(
            [list(_find_nearest_ancestors(*page)) for page in pages],
            pa.list_(pa.int32()),
        )

    positions = (
        elements["first_descendant"],
        candidates["first_descendant"],
        candidates["n_descendants"],
    )
    return F.arrow_udf(find_ancestors_batch, "array<int>")(*positions)


def build_element_tree(tag_names: list[str]) -> tuple[list, list]:
    """Parse a page's tag names into its `elements` and the parent of each text segment (the `holders` field).

    Element 0 is the document root. An end tag closes the nearest open element with the same name and all of its
    open descendants; unmatched end tags are ignored. `token`, `parent` and `holders` are 0-based, while the
    `first_...` fields are 1-based to match `slice`. Text inside a `<template>` element has a null parent.
    """
    elements, text_parents = [None], [0]
    # Open elements as (tag, index in `elements`, start tag index in `tag_names`, parent index).
    stack = [(None, 0, -1, None)]
    open_counts = defaultdict(int)

    def close_element() -> str | None:
        tag, element_index, start, parent = stack.pop()
        n_pieces = len(text_parents) - start - 1
        n_descendants = len(elements) - element_index - 1
        elements[element_index] = (
            tag,
            2 * start + 1,
            parent,
            start + 2,
            n_pieces,
            element_index + 2,
            n_descendants,
        )
        open_counts[tag] -= 1
        return tag

    for index, name in enumerate(tag_names):
        tag = name.strip("/")
        if name.startswith("/"):
            while open_counts[tag] and close_element() != tag:
                pass
        elif tag:
            stack.append((tag, len(elements), index, stack[-1][1]))
            elements.append(None)
            open_counts[tag] += 1
            if name.endswith("/") or tag in _CHILDLESS_TAGS:
                close_element()
        text_parents.append(None if open_counts["template"] else stack[-1][1])
    while stack:
        close_element()
    return elements, text_parents


def _build_element_trees(skeletons: pa.Array) -> pa.Array:
    """Build a tree per page. Pages from the same template share a skeleton, which is parsed only once."""
    encoded = skeletons.dictionary_encode()
    trees = [pa.array([], _TREE_TYPE)]
    # Convert in small batches, since Python objects use ten times as much memory as Arrow data.
    for start in range(0, len(encoded.dictionary), _PAGES_PER_BATCH):
        batch = encoded.dictionary[start : start + _PAGES_PER_BATCH].to_pylist()
        trees.append(
            pa.array(
                [
                    build_element_tree(skeleton.lower().split(" ")[:-1])
                    for skeleton in batch
                ],
                _TREE_TYPE,
            )
        )
    return pa.concat_arrays(trees).take(encoded.indices)


def _find_nearest_ancestors(
    positions: list[int], starts: list[int], sizes: list[int]
) -> Iterator[int | None]:
    stack, n_opened = [], 0
    for position in positions:
        while n_opened < len(starts) and starts[n_opened] < position:
            stack.append(n_opened)
            n_opened += 1
        while stack and starts[stack[-1]] + sizes[stack[-1]] < position:
            stack.pop()
        yield stack[-1] + 1 if stack else None
