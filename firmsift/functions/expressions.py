"""Helpers for building array and struct expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct from the given fields. Structs are compared field by field, in argument order."""
    return F.named_struct(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def typed_lit(value: Any, data_type: str) -> Column:
    """Convert nested Python lists and dicts to a single literal of the given array, map or struct type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark does no subexpression elimination in or across lambdas."""
    return head(F.transform(F.array(value), body))


def head(items: ColumnOrName) -> Column:
    """Return the first item of an array, or null if it is empty."""
    return F.get(items, 0)


def group_items(items: ColumnOrName, field: str) -> Column:
    """Group an array of structs by `field`, which must be their first field. Each group is a sorted array."""

    def split_into_groups(sorted_items: Column) -> Column:
        def is_group_boundary(index: Column) -> Column:
            return ~F.equal_null(
                F.get(sorted_items, index)[field], F.get(sorted_items, index - 1)[field]
            )

        def slice_groups(bounds: Column) -> Column:
            return F.transform(
                bounds,
                lambda start, i: F.slice(
                    sorted_items, start + 1, F.get(bounds, i + 1) - start
                ),
            )

        return F.array_compact(
            let(
                F.filter(
                    F.sequence(F.lit(0), F.array_size(sorted_items)), is_group_boundary
                ),
                slice_groups,
            )
        )

    return let(F.sort_array(items), split_into_groups)


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
