"""Extract company links, their enclosing cards and the reported totals from listing pages.

All parsing happens within each page's row, so only the extracted fields are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions import elements, markup
from firmsift.functions.expressions import (
    ColumnOrName,
    group_items,
    head,
    let,
    named_struct,
)
from firmsift.functions.text import SPACE, null_to_empty
from firmsift.functions.urls import resolve_url
from firmsift.operators.pages import parse_pages
from firmsift.operators.rows import compute_once, deduplicate_fetches
from firmsift.settings import DEFAULT_DIRECTORY, Directory

# Patterns matching the directory site's card labels and reported total.
_CARD_ADDRESS_PATTERN = r"(?ius)Địa chỉ ?:(.*?)Mã số thuế ?:"
_CARD_TAX_CODE_PATTERN = r"(?iu)Mã số thuế ?: ?([0-9-]+)"
_REPORTED_TOTAL_PATTERN = rf"(?iu)TÌM THẤY{SPACE}*+([0-9.,]++){SPACE}*+HỒ SƠ CÔNG TY"
_TAX_CODE_ONLY_PATTERN = r"\A[0-9-]+\z"


def extract_company_links(
    fetches: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Return one row per company link, with its absolute URL and anchor text."""
    links = F.transform(
        _parse_company_links(directory), lambda link: link.dropFields("element")
    )
    pages = deduplicate_fetches(
        parse_pages(fetches).select("fetch_id", "page_no", links.alias("links"))
    )
    return pages.select("*", F.inline("links")).select(
        "fetch_id", "link_no", "page_no", "detail_url", "anchor_text"
    )


def extract_company_cards(
    fetches: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Return one row per company link, with its parent element's text and the address and tax code parsed from it."""
    pages = deduplicate_fetches(
        parse_pages(fetches).select("fetch_id", _parse_cards(directory).alias("cards"))
    )
    return pages.select("fetch_id", F.inline("cards")).withColumns(
        {
            "dia_chi": _extract_card_address("card_text"),
            "ma_so_thue": _extract_card_tax_code("card_text"),
        }
    )


def with_entries(
    parsed_pages: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Add an `entries` array with one entry per named company, in page order, merged from all of its links."""
    merged = F.transform(
        group_items(_extract_link_fields(directory), "url"), _merge_link_fields
    )
    sorted_entries = F.sort_array(merged)["entry"]
    return compute_once(
        parsed_pages,
        entries=F.filter(sorted_entries, lambda entry: entry["ten_tieng_viet"] != ""),
    )


def parse_reported_totals(
    tokens: ColumnOrName, directory: Directory = DEFAULT_DIRECTORY
) -> Column:
    """Return a struct of the highest page number in the pagination links and the company count reported in `html`."""
    page_pattern = re.escape(f"{directory.list_path}/page-") + "([0-9]+)"
    page_numbers = F.transform(
        markup.hrefs(tokens),
        lambda href: F.regexp_extract(href, page_pattern, 1).try_cast("bigint"),
    )
    return named_struct(
        total_pages=F.greatest(F.array_max(page_numbers), F.lit(1)),
        total_records=F.translate(
            F.regexp_extract("html", _REPORTED_TOTAL_PATTERN, 1), ".,", ""
        ).try_cast("bigint"),
    )


def extract_listing_totals(
    fetches: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Return the reported page and record totals for each fetch with non-null `html`."""
    totals = parse_reported_totals(markup.tokenize("html"), directory)
    with_totals = compute_once(fetches.filter("html IS NOT NULL"), totals=totals)
    return deduplicate_fetches(with_totals.select("fetch_id", "page_no", "totals.*"))


def _parse_company_links(directory: Directory) -> Column:
    def resolve_link(link: Column, index: Column) -> Column:
        return named_struct(
            link_no=index + 1,
            url=resolve_url(link["href"], directory.site_root),
            element=link["element"],
        )

    def is_company_link(link: Column) -> Column:
        url = link["url"]
        return (
            F.endswith(url, F.lit(".htm"))
            & F.contains(url, F.lit("-com-"))
            & F.contains(url, F.lit(directory.host))
        )

    def with_anchor_text(link: Column) -> Column:
        element = link["element"]
        text = elements.text_of(element)
        return named_struct(
            link_no=link["link_no"],
            detail_url=link["url"],
            anchor_text=text,
            element=element,
        )

    return F.transform(
        F.filter(F.transform(elements.anchors(), resolve_link), is_company_link),
        with_anchor_text,
    )


def _parse_cards(directory: Directory) -> Column:
    def to_card(link: Column) -> Column:
        return link.withField(
            "card_text", elements.text_of(elements.parent_of(link["element"]))
        ).dropFields("element")

    return F.transform(_parse_company_links(directory), to_card)


def _extract_link_fields(directory: Directory) -> Column:
    """Extract the name, address and tax code for each company link. Each card is parsed once for all of its links."""

    def build_link_fields(link: Column, card: Column) -> Column:
        text = link["anchor_text"]
        return let(
            F.regexp_extract(text, _TAX_CODE_ONLY_PATTERN, 0),
            lambda anchor_tax_code: named_struct(
                url=link["detail_url"],
                link_no=link["link_no"],
                name=F.when(anchor_tax_code == "", text),
                address=card["address"],
                code=_first_non_empty(F.array(card["code"], anchor_tax_code)),
            ),
        )

    def parse_card_links(siblings: Column) -> Column:
        links = siblings["link"]
        card_text = let(
            elements.parent_of(head(links)["element"]),
            lambda parent: elements.text_of(parent),
        )
        card_fields = let(
            card_text,
            lambda text: named_struct(
                address=_extract_card_address(text), code=_extract_card_tax_code(text)
            ),
        )
        return let(
            card_fields,
            lambda card: F.transform(links, lambda link: build_link_fields(link, card)),
        )

    keyed_links = F.transform(
        _parse_company_links(directory),
        lambda link: named_struct(parent=link["element"]["parent"], link=link),
    )
    return F.flatten(F.transform(group_items(keyed_links, "parent"), parse_card_links))


def _merge_link_fields(offers: Column) -> Column:
    """Merge one company's links into a struct of its first `link_no` and its `entry`.

    The entry takes the longest name and the first non-empty address and tax code.
    """

    def pick_longer(longest: Column, name: Column) -> Column:
        return F.when(F.length(name) > F.length(longest), name).otherwise(longest)

    first_link = head(offers)
    entry = named_struct(
        detail_url=first_link["url"],
        ten_tieng_viet=F.aggregate(offers["name"], F.lit(""), pick_longer),
        dia_chi_listing=_first_non_empty(offers["address"]),
        ma_so_thue_listing=_first_non_empty(offers["code"]),
    )
    return named_struct(link_no=first_link["link_no"], entry=entry)


def _first_non_empty(texts: Column) -> Column:
    return null_to_empty(head(F.array_remove(texts, "")))


def _extract_card_address(card_text: ColumnOrName) -> Column:
    return F.trim(F.regexp_extract(card_text, _CARD_ADDRESS_PATTERN, 1))


def _extract_card_tax_code(card_text: ColumnOrName) -> Column:
    return F.regexp_extract(card_text, _CARD_TAX_CODE_PATTERN, 1)
