"""Strict JSON parsing, canonical serialization, and JSON Schema validation."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction
from graphlib import CycleError, TopologicalSorter
from typing import Any
from urllib.parse import unquote

Schema = Mapping | bool

_TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
# Maps each validation keyword to the JSON type it applies to (None for any type) and its predicate.
_VALIDATION_RULES = {
    "type": (
        None,
        lambda value, rule: _TYPE_NAMES[type(value)]
        & ({rule} if isinstance(rule, str) else set(rule)),
    ),
    "enum": (None, lambda value, rule: canonical(value) in map(canonical, rule)),
    "const": (None, lambda value, rule: canonical(value) == canonical(rule)),
    "minimum": ("number", lambda value, rule: value >= rule),
    "maximum": ("number", lambda value, rule: value <= rule),
    "exclusiveMinimum": ("number", lambda value, rule: value > rule),
    "exclusiveMaximum": ("number", lambda value, rule: value < rule),
    "multipleOf": (
        "number",
        lambda value, rule: Fraction(str(value)) % Fraction(str(rule)) == 0,
    ),
    "minLength": ("string", lambda value, rule: len(value) >= rule),
    "maxLength": ("string", lambda value, rule: len(value) <= rule),
    "pattern": ("string", lambda value, rule: re.search(rule, value)),
    "minItems": ("array", lambda value, rule: len(value) >= rule),
    "maxItems": ("array", lambda value, rule: len(value) <= rule),
    "uniqueItems": (
        "array",
        lambda value, rule: not rule or len(set(map(canonical, value))) == len(value),
    ),
    "minProperties": ("object", lambda value, rule: len(value) >= rule),
    "maxProperties": ("object", lambda value, rule: len(value) <= rule),
    "required": ("object", lambda value, rule: value.keys() >= set(rule)),
    "dependentRequired": (
        "object",
        lambda value, rule: all(
            value.keys() >= set(rule.get(key, ())) for key in value
        ),
    ),
}
# Keywords that contain subschemas: as a mapping, as a list, or as a single schema.
_SCHEMA_MAP_KEYWORDS = "properties", "patternProperties", "$defs", "definitions"
_SCHEMA_LIST_KEYWORDS = "allOf", "anyOf", "oneOf", "prefixItems"
_SINGLE_SCHEMA_KEYWORDS = (
    "additionalProperties",
    "items",
    "contains",
    "propertyNames",
    "not",
    "if",
    "then",
    "else",
)
_IN_PLACE_APPLICATORS = {"$ref", "allOf", "anyOf", "oneOf", "not", "if", "then", "else"}
_ANNOTATIONS = "$schema $comment title description default examples format deprecated readOnly writeOnly discriminator"
_SUPPORTED_KEYWORDS = {
    *_VALIDATION_RULES,
    *_SCHEMA_MAP_KEYWORDS,
    *_SCHEMA_LIST_KEYWORDS,
    *_SINGLE_SCHEMA_KEYWORDS,
    "$ref",
    *_ANNOTATIONS.split(),
}


def parse(text: str) -> Any:
    """Parse JSON, converting whole numbers to integers. Raise `ValueError` if the result cannot be reserialized."""
    try:
        value = json.loads(text, parse_float=_parse_number)
        canonical(value).encode()
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def canonical(value: Any) -> str:
    """Serialize to JSON with sorted keys, no whitespace and minimal escaping, so equal values give equal strings."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def placeholder_id(value: Any) -> str | None:
    """Return the ID from a call-result placeholder such as {"$ref": "call_1"}, or None for any other value."""
    is_placeholder = (
        isinstance(value, dict)
        and value.keys() == {"$ref"}
        and isinstance(value["$ref"], str)
    )
    return value["$ref"] if is_placeholder else None


def placeholder_ids(value: Any) -> tuple[str, ...]:
    """Return the sorted, distinct IDs of the placeholders at any depth in a value."""
    call_ids, stack = set(), [value]
    while stack:
        value = stack.pop()
        if (call_id := placeholder_id(value)) is not None:
            call_ids.add(call_id)
        elif isinstance(value, dict | list):
            stack += value.values() if isinstance(value, dict) else value
    return tuple(sorted(call_ids))


def check_schema(root: Schema) -> None:
    """Reject keywords that `find_violations` would silently ignore, and any unresolvable or circular `$ref`."""
    in_place_graph, stack = {}, [root]
    while stack:
        schema = stack.pop()
        if isinstance(schema, bool) or id(schema) in in_place_graph:
            continue
        if not isinstance(schema, Mapping):
            raise ValueError(f"not a schema: {schema!r}")
        if unknown := schema.keys() - _SUPPORTED_KEYWORDS:
            raise ValueError(
                f"unsupported schema keywords: {', '.join(sorted(unknown))}"
            )
        subschemas = list(_iter_subschemas(schema, root))
        in_place_graph[id(schema)] = [
            id(subschema)
            for keyword, subschema in subschemas
            if keyword in _IN_PLACE_APPLICATORS
        ]
        stack += (subschema for _, subschema in subschemas)
    try:
        TopologicalSorter(in_place_graph).prepare()
    except CycleError:
        raise ValueError("$ref leads in a circle without entering the value") from None


def find_violations(value: Any, schema: Schema) -> list[str]:
    """Return the path and keyword of each schema violation, or '$ depth' if the value is too deeply nested to validate.

    A placeholder is valid wherever a value is allowed. Its resolved value is unknown, so `not`, `if` and the upper
    bound of `oneOf` are skipped for a value that contains one.
    """
    try:
        return list(dict.fromkeys(_iter_violations(value, schema, schema, "$")))
    except RecursionError:
        return ["$ depth"]


def _iter_violations(
    value: Any, schema: Schema, root: Schema, path: str
) -> Iterator[str]:
    def is_valid(instance: Any, subschema: Schema) -> bool:
        return not any(_iter_violations(instance, subschema, root, path))

    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or placeholder_id(value) is not None:
        return
    for keyword in filter(schema.__contains__, _VALIDATION_RULES):
        json_type, predicate = _VALIDATION_RULES[keyword]
        if json_type in (None, *_TYPE_NAMES[type(value)]) and not predicate(
            value, schema[keyword]
        ):
            yield f"{path} {keyword}"

    if (
        "contains" in schema
        and isinstance(value, list)
        and not any(is_valid(item, schema["contains"]) for item in value)
    ):
        yield f"{path} contains"
    if "anyOf" in schema and not any(
        is_valid(value, subschema) for subschema in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    if "oneOf" in schema:
        n_matches = sum(is_valid(value, subschema) for subschema in schema["oneOf"])
        if not n_matches or (n_matches > 1 and not placeholder_ids(value)):
            yield f"{path} oneOf"
    if (
        "not" in schema
        and is_valid(value, schema["not"])
        and not placeholder_ids(value)
    ):
        yield f"{path} not"

    subschemas = list(schema.get("allOf", ()))
    if "$ref" in schema:
        subschemas.append(_resolve_ref(schema["$ref"], root))
    if "if" in schema and not placeholder_ids(value):
        subschemas.append(
            schema.get("then" if is_valid(value, schema["if"]) else "else", True)
        )
    for subschema in subschemas:
        yield from _iter_violations(value, subschema, root, path)
    for segment, child, subschema in _iter_children(value, schema):
        yield from _iter_violations(child, subschema, root, path + segment)


def _iter_children(value: Any, schema: Mapping) -> Iterator[tuple[str, Any, Schema]]:
    """Yield (path segment, child, applicable subschema) for each property name, property value and array item."""
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        patterns = schema.get("patternProperties", {})
        for name in sorted(value):
            if "propertyNames" in schema:
                yield f".{name} name", name, schema["propertyNames"]
            matching = [properties[name]] if name in properties else []
            matching += (
                subschema
                for pattern, subschema in patterns.items()
                if re.search(pattern, name)
            )
            for subschema in matching or [schema.get("additionalProperties", True)]:
                yield f".{name}", value[name], subschema
    elif isinstance(value, list):
        prefix_items = schema.get("prefixItems", ())
        for index, item in enumerate(value):
            yield f"[{index}]", item, (
                prefix_items[index]
                if index < len(prefix_items)
                else schema.get("items", True)
            )


def _iter_subschemas(schema: Mapping, root: Schema) -> Iterator[tuple[str, Schema]]:
    for keyword, rule in schema.items():
        if keyword == "$ref":
            yield keyword, _resolve_ref(rule, root)
        elif keyword in _SINGLE_SCHEMA_KEYWORDS:
            yield keyword, rule
        elif keyword in _SCHEMA_MAP_KEYWORDS + _SCHEMA_LIST_KEYWORDS:
            yield from (
                (keyword, subschema)
                for subschema in (
                    rule.values() if keyword in _SCHEMA_MAP_KEYWORDS else rule
                )
            )


def _resolve_ref(pointer: str, root: Schema) -> Schema:
    """Resolve a JSON Pointer such as '#/$defs/address' against the root schema. Remote references are never fetched."""
    prefix, *segments = unquote(pointer).split("/")
    try:
        node = {"#": root}[prefix]
        for segment in segments:
            node = node[
                (
                    int(segment)
                    if isinstance(node, list)
                    else segment.replace("~1", "/").replace("~0", "~")
                )
            ]
    except (LookupError, TypeError, ValueError):
        raise ValueError(f"$ref {pointer} names no part of the schema") from None
    return node


def _parse_number(text: str) -> int | float:
    value = float(text)
    return int(value) if value.is_integer() and abs(value) <= 2**53 else value
