"""Parse the portal fetch log: follow tax code searches to company pages and extract industry and charter capital."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import head
from firmsift.functions.industries import main_industry
from firmsift.functions.labels import Labels, extract_labelled_values
from firmsift.functions.text import SPACE, comparable, escape_regex
from firmsift.operators.lookups import (
    get_latest_link_fetches,
    newest_searches,
    with_followed_page,
)
from firmsift.operators.pages import parse_pages, parse_text, with_lines
from firmsift.operators.rows import compute_once, explode_numbered, deduplicate_fetches
from firmsift.settings import PORTAL_SITE

# Labels for the industry and charter capital fields, in order of preference.
LOOSE_LABELS = {
    "industry": ("Ngành nghề chính", "Ngành nghề kinh doanh", "Ngành nghề"),
    "capital": ("Vốn điều lệ",),
}

_PATH_PREFIX = "/ma-so-thue/"
_PATH_CHAR_PATTERN = f'[^">{SPACE}]'


def extract_detail_links(fetches: DataFrame) -> DataFrame:
    """Return one row per search result path containing the tax code; `strict` flags an exact suffix match."""
    searches = fetches.filter("stage = 'search' AND html IS NOT NULL")
    paths = deduplicate_fetches(
        searches.select("fetch_id", "mst", _extract_company_paths().alias("path"))
    )
    return explode_numbered(paths, "path", "link_no").selectExpr(
        "fetch_id",
        "link_no",
        "mst",
        "path",
        "endswith(lower(path), lower(concat('-mst-', mst, '.html'))) AS strict",
    )


def loose_fields(fetches: DataFrame, labels: Labels = LOOSE_LABELS) -> DataFrame:
    """Extract labelled fields from each successfully fetched page. The colon after a label is optional."""
    extracted = _with_fields(parse_text(fetches.filter("html IS NOT NULL")), labels)
    return deduplicate_fetches(extracted.select("fetch_id", "mst", *labels))


def cross_check_fields(lookup_fetches: DataFrame) -> DataFrame:
    """Return the `loose_fields` columns for lookup pages, plus `layout_industry` from the site-specific rules.

    `agree` is true if the two industries match, ignoring case, Unicode form and whitespace.
    """
    extracted = _with_fields(
        parse_pages(lookup_fetches.filter("html IS NOT NULL")), LOOSE_LABELS
    )
    combined = extracted.select(
        "fetch_id",
        "mst",
        *LOOSE_LABELS,
        main_industry()["industry"].alias("layout_industry"),
    )
    return deduplicate_fetches(combined).withColumn(
        "agree", comparable("industry") == comparable("layout_industry")
    )


def build_capital_results(fetches: DataFrame, site: str = PORTAL_SITE) -> DataFrame:
    """Return the industry and capital for each tax code, following the first link in its latest search."""
    searches = newest_searches(fetches).select(
        "mst",
        F.expr("html IS NULL AS search_failed"),
        F.concat(F.lit(site), head(_extract_company_paths())).alias("detail_url"),
    )
    pages = with_followed_page(searches, get_latest_link_fetches(fetches), "detail_url")
    return _with_fields(parse_text(pages), LOOSE_LABELS).selectExpr(
        "mst",
        """CASE WHEN detail_url IS NULL AND NOT search_failed THEN 'not_found'
                WHEN html IS NULL THEN 'error'
                WHEN industry = '' AND capital = '' THEN 'ok_but_empty'
                ELSE 'ok' END AS status""",
        "detail_url",
        *LOOSE_LABELS,
    )


def _extract_company_paths() -> Column:
    """Extract company paths in linear time: each run of path characters yields one path or is skipped entirely."""
    prefix = f"(?iu)({_PATH_PREFIX}(?>{_PATH_CHAR_PATTERN}*?"
    suffix = rf"){_PATH_CHAR_PATTERN}*\.html)|{_PATH_PREFIX}{_PATH_CHAR_PATTERN}*+"
    pattern = F.concat(F.lit(prefix), escape_regex("mst"), F.lit(suffix))
    return F.array_remove(F.regexp_extract_all("html", pattern, 1), "")


def _with_fields(parsed: DataFrame, labels: Labels) -> DataFrame:
    extracted = compute_once(
        with_lines(parsed),
        fields=extract_labelled_values("lines", labels, colon_required=False),
    )
    return extracted.withColumns(
        {
            name: F.expr(f"coalesce(fields[{index}].value, '')")
            for index, name in enumerate(labels)
        }
    )
