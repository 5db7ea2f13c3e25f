"""Extract form inputs and their values from lookup site pages, and identify the tax code search box."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions import elements, markup
from firmsift.functions.expressions import named_struct
from firmsift.functions.nesting import nearest_ancestors
from firmsift.functions.text import SPACE, null_to_empty
from firmsift.operators.pages import parse_pages
from firmsift.operators.rows import compute_once, deduplicate_fetches

# The (attribute, value) selectors that identify each site's search box, in priority order.
SEARCH_BOX_SELECTORS = {
    "lookup": (
        ("name", "q"),
        ("type", "search"),
        ("class", "form-control"),
        ("type", "text"),
    ),
    "portal": (
        ("name", "keyword"),
        ("name", "q"),
        ("type", "search"),
        ("type", "text"),
    ),
}


def read_forms(
    pages: DataFrame,
    selectors: Mapping[str, Sequence[tuple[str, str]]] = SEARCH_BOX_SELECTORS,
) -> DataFrame:
    """Return one row per `site` and `fetch_id` with its `inputs` and its `search_box`, if any.

    The search box is the visible input matching the highest-priority selector, with ties broken by document order.
    """

    def extract_attributes(element: Column, form_no: Column) -> Column:
        values = {
            name: null_to_empty(elements.attribute(element, name))
            for name in ("name", "value", "type", "class")
        }
        return named_struct(**values, form_no=form_no)

    def build_input_struct(input_attrs: Column, index: Column) -> Column:
        attribute_values = {
            "name": F.array(input_attrs["name"]),
            "type": F.array(F.lower(input_attrs["type"])),
            "class": F.split(input_attrs["class"], SPACE),
        }
        selector_rank = F.when(F.lower(input_attrs["type"]) == "hidden", None)
        for site, site_selectors in selectors.items():
            for rank, (name, expected_value) in enumerate(site_selectors):
                is_match = (F.col("site") == site) & F.array_contains(
                    attribute_values[name], expected_value
                )
                selector_rank = selector_rank.when(is_match, rank)
        values = {
            "input_name": input_attrs["name"],
            "value": input_attrs["value"],
            "form_no": input_attrs["form_no"],
        }
        return named_struct(test_no=selector_rank, input_no=index + 1, **values)

    parsed = parse_pages(
        pages, F.when(markup.may_contain_tag("html", "input"), F.col("html"))
    )
    input_elements = elements.find_all("input")
    with_form_numbers = compute_once(
        parsed,
        form_numbers=nearest_ancestors(input_elements, elements.find_all("form")),
    )
    with_inputs = compute_once(
        with_form_numbers,
        inputs=F.transform(
            F.zip_with(input_elements, "form_numbers", extract_attributes),
            build_input_struct,
        ),
    )
    search_box = F.expr(
        "array_min(filter(inputs, input -> input.test_no IS NOT NULL)) AS search_box"
    )
    return deduplicate_fetches(
        with_inputs.select("site", "fetch_id", "inputs", search_box)
    )


def explode_form_inputs(parsed_forms: DataFrame) -> DataFrame:
    """Explode the output of `read_forms` into one row per input."""
    return parsed_forms.selectExpr(
        "site", "fetch_id", "search_box", "inline(inputs)"
    ).selectExpr(
        *("site", "fetch_id", "input_no", "input_name", "value", "form_no"),
        "input_no <=> search_box.input_no AS is_search_box",
    )
