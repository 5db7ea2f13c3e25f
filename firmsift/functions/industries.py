"""Extract industries from the lookup site's parsed company pages, and format and parse 'code - name; ...' lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions import elements
from firmsift.functions.expressions import (
    ColumnOrName,
    typed_lit,
    group_items,
    head,
    let,
    named_struct,
)
from firmsift.functions.text import SPACE, matches, normalize_space, null_to_empty

_MAIN_INDUSTRY_LABEL = f"(?iu)Ngành{SPACE}++nghề{SPACE}++chính"
_TAX_TABLE_CLASS = r"(?<!\S)table-taxinfo(?!\S)"
# Header keywords that identify the registered industries table.
_CODE_TABLE_HEADERS = ("Mã", "Ngành")


def main_industry() -> Column:
    """Return a struct of the main `industry` and the extraction `rule` that matched: sibling, colon, table or none."""
    no_match = named_struct(industry=F.lit(""), rule=F.lit("none"))
    return F.coalesce(
        _null_if_blank(_find_industry_by_label()),
        _null_if_blank(_find_industry_in_tax_table()),
        no_match,
    )


def extract_registered_industries() -> Column:
    """Extract `code` and `name` from each complete row of the page's first industry table, skipping the first row."""

    def is_industry_table(table: Column) -> Column:
        headers = F.array_join(
            F.transform(elements.find_all("th", inside=table), _cell_text), "\n"
        )
        keywords = typed_lit(_CODE_TABLE_HEADERS, "array<string>")
        return let(
            headers,
            lambda text: F.forall(keywords, lambda keyword: F.contains(text, keyword)),
        )

    def extract_code_and_name(row: Column) -> Column:
        return F.array_remove(
            F.transform(F.slice(elements.find_all("td", inside=row), 1, 2), _cell_text),
            "",
        )

    rows = let(
        head(F.filter(elements.find_all("table"), is_industry_table)),
        lambda table: F.filter(
            elements.find_all("tr", inside=table), lambda _, index: index > 0
        ),
    )
    complete_rows = F.filter(
        F.transform(rows, extract_code_and_name), lambda cells: F.array_size(cells) == 2
    )
    return F.transform(
        complete_rows,
        lambda cells: named_struct(code=F.get(cells, 0), name=F.get(cells, 1)),
    )


def format_industries(industries: ColumnOrName) -> Column:
    """Format industries as 'code - name' entries joined by '; '. Return '' if there are none."""
    entries = F.transform(
        industries,
        lambda industry: F.concat_ws(" - ", industry["code"], industry["name"]),
    )
    return null_to_empty(F.array_join(entries, "; "))


def industry_codes(formatted: ColumnOrName) -> Column:
    """Extract distinct codes from a formatted list. Names may contain '; ', so only 'digits - ' starts an entry."""
    return F.array_distinct(
        F.regexp_extract_all(
            null_to_empty(formatted), F.lit(r"(?:\A|; )([0-9]+) - "), 1
        )
    )


def parse_industry_entries(formatted: ColumnOrName) -> Column:
    """Parse a formatted list into structs of `code` and raw `name`, keeping the first entry per code in list order."""

    def parse_entry(text: Column, position: Column) -> Column:
        code, name = (
            F.regexp_extract(text, r"(?s)\A([0-9]+) - (.*)", group) for group in (1, 2)
        )
        return named_struct(code=code, place=position, name=name)

    entries = F.transform(
        F.split(null_to_empty(formatted), "; (?=[0-9]+ - )"), parse_entry
    )
    entries_by_code = group_items(
        F.filter(entries, lambda entry: entry["code"] != ""), "code"
    )
    first_entries = F.transform(
        entries_by_code,
        lambda group: named_struct(
            place=head(group)["place"], entry=head(group).dropFields("place")
        ),
    )
    return F.sort_array(first_entries)["entry"]


def _find_industry_by_label() -> Column:
    """Return the first match from a labelled text node: its parent's next sibling, or else its text after a colon."""

    def extract_candidate(text_node: Column, index: Column) -> Column:
        from_sibling = let(
            let(elements.text_node_parent(index), elements.next_sibling),
            lambda sibling: F.when(
                F.isnotnull(sibling),
                named_struct(industry=_cell_text(sibling), rule=F.lit("sibling")),
            ),
        )
        after_colon = named_struct(
            industry=normalize_space(F.regexp_extract(text_node, "(?s):(.*)", 1)),
            rule=F.lit("colon"),
        )
        has_label = (text_node != "") & matches(text_node, _MAIN_INDUSTRY_LABEL)
        return F.when(has_label, F.coalesce(from_sibling, _null_if_blank(after_colon)))

    return head(F.array_compact(F.transform("pieces", extract_candidate)))


def _find_industry_in_tax_table() -> Column:
    """Extract the industry from the first tax table cell that follows a label cell. Handles labels split by markup."""

    def find_value_cell(cell: Column) -> Column:
        return F.when(
            matches(_cell_text(cell), _MAIN_INDUSTRY_LABEL),
            head(elements.later_siblings(cell, "td")),
        )

    tables = F.filter(
        elements.find_all("table"),
        lambda table: matches(elements.attribute(table, "class"), _TAX_TABLE_CLASS),
    )
    cells = F.flatten(
        F.transform(tables, lambda table: elements.find_all("td", inside=table))
    )
    value_cells = F.array_compact(F.transform(cells, find_value_cell))
    return head(
        F.transform(
            value_cells,
            lambda cell: named_struct(industry=_cell_text(cell), rule=F.lit("table")),
        )
    )


def _null_if_blank(result: Column) -> Column:
    return head(
        F.filter(F.array(result), lambda candidate: candidate["industry"] != "")
    )


def _cell_text(element: Column) -> Column:
    return elements.text_of(element, separator="")
