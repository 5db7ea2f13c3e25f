"""Process the lookup site's fetch log: resolve tax code searches to company pages and extract their industries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions import industries, markup
from firmsift.functions.expressions import ColumnOrName, head, let, named_struct
from firmsift.functions.urls import prepend_site
from firmsift.operators.joins import KeyFilter, without_broadcast
from firmsift.operators.pages import parse_pages
from firmsift.operators.rows import (
    FETCH_ORDER,
    top_row_per_key,
    compute_once,
    explode_numbered,
    deduplicate_fetches,
)
from firmsift.settings import LOOKUP_SITE

RESULT_COLUMNS = ("status", "industry", "industry_codes")

_IS_COMPANY_PAGE = "contains(url, mst) IS TRUE"


def newest_searches(fetches: DataFrame) -> DataFrame:
    """Return the latest search for each tax code, whether or not it loaded."""
    return top_row_per_key(
        fetches.filter("stage = 'search'").drop("stage"), ["mst"], FETCH_ORDER
    )


def get_latest_link_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each tax code and followed link."""
    return top_row_per_key(
        fetches.filter("stage = 'follow'").drop("stage"), ["mst", "url"], FETCH_ORDER
    )


def deciding_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches that results depend on: the union of `newest_searches` and `get_latest_link_fetches`."""
    searches = newest_searches(fetches).withColumn("stage", F.lit("search"))
    return searches.unionByName(
        get_latest_link_fetches(fetches).withColumn("stage", F.lit("follow"))
    )


def with_followed_page(
    searches: DataFrame, link_fetches: DataFrame, link_col: str
) -> DataFrame:
    """Add `html` and `error` from the fetch of the URL in `link_col`; both are null if it was never fetched."""
    pages = link_fetches.selectExpr("mst", f"url AS {link_col}", "error", "html")
    return searches.join(without_broadcast(pages), ["mst", link_col], "left")


def resolve_search_routes(fetches: DataFrame, site: str = LOOKUP_SITE) -> DataFrame:
    """Return each loaded search's route to the company page (direct, link or not_found) and its target URL."""
    searches = fetches.filter("stage = 'search' AND html IS NOT NULL")
    routes = compute_once(
        searches, link=_extract_result_link(markup.tokenize("html"), site)
    ).selectExpr(
        "fetch_id",
        "mst",
        f"CASE WHEN {_IS_COMPANY_PAGE} THEN 'direct' WHEN link IS NULL THEN 'not_found' ELSE 'link' END AS route",
        f"if({_IS_COMPANY_PAGE}, url, link) AS target_url",
    )
    return deduplicate_fetches(routes)


def extract_main_industries(fetches: DataFrame) -> DataFrame:
    """Return the main industry of each loaded page and the extraction rule that matched."""
    pages = compute_once(
        parse_pages(fetches.filter("html IS NOT NULL")), main=industries.main_industry()
    )
    return deduplicate_fetches(pages.select("fetch_id", "mst", "main.*"))


def registered_industries(fetches: DataFrame) -> DataFrame:
    """Return one row per page and registered industry, with its position in the page's table."""
    pages = parse_pages(fetches.filter(markup.may_contain_tag("html", "table")))
    industries_df = deduplicate_fetches(
        pages.select(
            "fetch_id",
            "mst",
            industries.extract_registered_industries().alias("listed"),
        )
    )
    return explode_numbered(industries_df, "listed", "position").select(
        "fetch_id", "position", "mst", "listed.*"
    )


def lookup_results(
    fetches: DataFrame, keys: DataFrame | None = None, site: str = LOOKUP_SITE
) -> DataFrame:
    """Return the `RESULT_COLUMNS` for each searched tax code, optionally restricted to the distinct `keys`.

    The latest search determines the result, even if it failed. Only pages needed for the requested codes are parsed.
    """
    industry_fields = named_struct(
        industry=industries.main_industry()["industry"],
        industry_codes=industries.format_industries(
            industries.extract_registered_industries()
        ),
    )
    if keys is None:
        searches = newest_searches(fetches)
        link_fetches = get_latest_link_fetches(fetches)
    else:
        key_filter = KeyFilter(keys, "mst")
        searches = key_filter.keep_grouped(fetches, newest_searches)
        link_fetches = get_latest_link_fetches(key_filter.narrow(fetches))
    search_results = compute_once(
        parse_pages(searches),
        link=_extract_result_link("tokens", site),
        on_landing=F.when(
            F.expr(f"html IS NOT NULL AND {_IS_COMPANY_PAGE}"), industry_fields
        ),
    ).selectExpr(
        "mst",
        "link",
        "on_landing",
        "html IS NULL AS search_failed",
        "error AS search_error",
    )
    linked_pages = parse_pages(with_followed_page(search_results, link_fetches, "link"))
    return compute_once(
        linked_pages,
        page=F.coalesce("on_landing", F.when(F.isnotnull("html"), industry_fields)),
    ).selectExpr(
        "mst",
        """CASE WHEN search_failed THEN concat('error:', coalesce(search_error, 'NotFetched'))
                WHEN page.industry != '' OR page.industry_codes != '' THEN 'ok'
                WHEN page IS NOT NULL THEN 'ok_but_empty'
                WHEN link IS NULL THEN 'not_found'
                ELSE concat('error:', coalesce(error, 'NotFetched')) END AS status""",
        "coalesce(page.industry, '') AS industry",
        "coalesce(page.industry_codes, '') AS industry_codes",
    )


def _extract_result_link(tokens: ColumnOrName, site: str) -> Column:
    """Return the first link containing '/<tax code>' on a search results page, or null on a company page."""
    link = head(
        F.filter(
            markup.hrefs(tokens),
            lambda href: F.contains(href, F.concat(F.lit("/"), "mst")),
        )
    )
    return F.when(
        F.expr(f"NOT ({_IS_COMPANY_PAGE})"),
        let(link, lambda href: prepend_site(href, site)),
    )
