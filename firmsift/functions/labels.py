"""Extract 'label: value' fields from the lines of a page."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions.expressions import typed_lit, let, named_struct

Labels = Mapping[str, Sequence[str]]


def extract_labelled_values(
    lines_col: str, labels: Labels, colon_required: bool = True
) -> Column:
    """Return a struct of `field`, `label`, `line_no` and `value`, or null, for each field of `labels` in order.

    Labels match case-insensitively anywhere in a line. The value is the rest of the line after the colon or, if that
    is empty, the next line unless it also contains a colon. The first line with a value is used, with ties broken
    by label order. `lines_col` names a column of whitespace-normalized lines.
    """
    label_lookup = typed_lit(
        [
            {"field": field, "label": label, "folded": label.lower()}
            for field in labels
            for label in labels[field]
        ],
        "array<struct<field:string,label:string,folded:string>>",
    )
    suffixes = (":", " :") if colon_required else ("",)

    def find_line_matches(line: Column, index: Column) -> Column:
        line_no = index + 1

        def build_match(lowercase_line: Column, label: Column) -> Column:
            value = _resolve_value(
                _text_after(line, lowercase_line, label["folded"], suffixes),
                F.get(lines_col, line_no),
            )
            return named_struct(
                field=label["field"], label=label["label"], line_no=line_no, value=value
            )

        def match_labels(lowercase_line: Column) -> Column:
            matched_labels = F.filter(
                label_lookup, lambda label: F.contains(lowercase_line, label["folded"])
            )
            return F.transform(
                matched_labels, lambda label: build_match(lowercase_line, label)
            )

        line_matches = let(_fold_case(line), match_labels)
        return (
            F.when(_has_colon(line), line_matches) if colon_required else line_matches
        )

    def get_first_match_per_field(matches: Column) -> Column:
        fields = typed_lit(list(labels), "array<string>")
        return F.transform(
            fields,
            lambda field: F.get(
                matches, F.array_position(matches["field"], field).cast("int") - 1
            ),
        )

    page_matches = F.flatten(F.array_compact(F.transform(lines_col, find_line_matches)))
    return let(
        F.filter(page_matches, lambda match: F.isnotnull(match["value"])),
        get_first_match_per_field,
    )


def _fold_case(line: Column) -> Column:
    """Lowercase the line, preserving character offsets. Only U+0130 would otherwise expand to two characters."""
    return F.lower(F.replace(line, F.lit("\u0130"), F.lit("i")))


def _has_colon(line: Column) -> Column:
    return F.contains(line, F.lit(":"))


def _text_after(
    line: Column, lowercase_line: Column, label: Column, suffixes: Sequence[str]
) -> Column:
    """Return the text after the first occurrence of the label followed by one of `suffixes`, or null if not found."""
    positions = F.array(
        *(
            F.position(F.concat(label, F.lit(suffix)), lowercase_line)
            for suffix in suffixes
        )
    )
    tail = F.substr(line, F.array_min(F.array_remove(positions, 0)) + F.length(label))
    return F.regexp_replace(tail, r"\A ?:? ?", "")


def _resolve_value(rest_of_line: Column, next_line: Column) -> Column:
    return let(
        rest_of_line,
        lambda rest: F.when(
            rest == "", F.when(~_has_colon(next_line), next_line)
        ).otherwise(rest),
    )
