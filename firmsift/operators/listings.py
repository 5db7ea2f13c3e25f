"""Validate listing fetches, select the accepted fetch per page and decide which companies need a detail fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.text import null_to_empty
from firmsift.functions.zones import is_zone_address
from firmsift.operators.cards import parse_reported_totals, with_entries
from firmsift.operators.gaps import open_runs
from firmsift.operators.numbering import number_rows
from firmsift.operators.pages import parse_pages
from firmsift.operators.rows import (
    FETCH_ORDER,
    top_row_per_key,
    explode_numbered,
    deduplicate_fetches,
)
from firmsift.settings import ALL_PAGES, DEFAULT_DIRECTORY, Directory, PageRange
from firmsift.sources.scratch import materialize

MIN_ENTRIES = 5
ENTRY_VALUES = ("ten_tieng_viet", "dia_chi_listing", "ma_so_thue_listing")
# Fetch priority within a page: valid, then loaded but invalid, then failed. Ties go to the latest fetch.
ACCEPTANCE_RANK = ("valid", "loaded", *FETCH_ORDER)


def parse_listing_pages(
    fetches: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Replace each fetch's HTML with its `entries` and validation results; a loaded page 1 also gets `totals`.

    A fetch is valid if it has the month's heading and enough entries, which rules out blocked, truncated and wrong
    pages. There is no shuffle, so duplicate fetches remain and the input may be a streaming DataFrame.
    """
    parsed_df = with_entries(parse_pages(fetches), directory).withColumns(
        {
            "totals": F.when(
                F.expr("page_no = 1 AND html IS NOT NULL"),
                parse_reported_totals("tokens", directory),
            ),
            "loaded": F.isnotnull("html"),
            "heading_ok": F.contains(null_to_empty("html"), F.lit(directory.heading)),
            "n_entries": F.expr("CAST(coalesce(array_size(entries), 0) AS bigint)"),
        }
    )
    return parsed_df.selectExpr(
        *(
            "fetch_id",
            "page_no",
            "fetched_at",
            "entries",
            "totals",
            "loaded",
            "heading_ok",
            "n_entries",
        ),
        f"heading_ok AND n_entries >= {MIN_ENTRIES} AS valid",
        f"""CASE WHEN NOT loaded THEN 'not_loaded'
                 WHEN NOT heading_ok THEN 'no_heading'
                 WHEN n_entries < {MIN_ENTRIES} THEN 'too_few_entries' END AS reason""",
    )


def get_fetch_checks(listing_pages: DataFrame) -> DataFrame:
    """Return one row per fetch with its validation results and, if invalid, the first failure reason."""
    return deduplicate_fetches(
        listing_pages.select(
            "fetch_id", "page_no", "heading_ok", "n_entries", "valid", "reason"
        )
    )


def get_entries_per_fetch(listing_pages: DataFrame) -> DataFrame:
    """Return one row per fetch and company, including invalid fetches."""
    entries = explode_entries(
        deduplicate_fetches(listing_pages.select("fetch_id", "page_no", "entries")),
        "fetch_id",
    )
    return entries.select(
        "fetch_id", "detail_url", "page_no", "entry_no", *ENTRY_VALUES
    )


def explode_entries(listing_pages: DataFrame, *kept: str) -> DataFrame:
    """Return one row per entry with its `page_no`, its `entry_no` on that page and the `kept` passthrough columns."""
    entries = explode_numbered(
        listing_pages.select(*kept, "page_no", "entries"), "entries", "entry_no"
    )
    return entries.select(*kept, "page_no", "entry_no", "entries.*")


def accepted_pages(listing_pages: DataFrame) -> DataFrame:
    """Return the fetch that exports use for each page, with the page's `state`: valid, invalid or failed."""
    return _with_state(top_row_per_key(listing_pages, ["page_no"], ACCEPTANCE_RANK))


def summarize_acceptance(listing_pages: DataFrame) -> DataFrame:
    """Return each page's state, accepted fetch and fetch count."""
    fetches = deduplicate_fetches(
        listing_pages.select("page_no", "n_entries", *ACCEPTANCE_RANK)
    )
    pages = fetches.groupBy("page_no").agg(
        F.max(F.struct(*ACCEPTANCE_RANK, "n_entries")).alias("best"),
        F.expr("count(*) AS n_fetches"),
    )
    return _with_state(pages.select("*", "best.*")).selectExpr(
        "page_no",
        "state",
        "if(loaded, fetch_id, NULL) AS fetch_id",
        "if(loaded, fetched_at, NULL) AS fetched_at",
        "n_fetches",
        "n_entries",
    )


def unique_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate by company, keeping the values from its highest page (`listing_page`) and its first position."""
    companies = entries.groupBy("detail_url").agg(
        F.max_by(F.struct(*ENTRY_VALUES), "page_no").alias("last"),
        F.expr("max(page_no) AS listing_page"),
        F.expr("min(struct(page_no AS first_page, entry_no AS first_entry)) AS first"),
        F.expr("count(*) AS n_pages"),
    )
    return companies.select(
        "detail_url", "last.*", "listing_page", "first.*", "n_pages"
    )


def with_position(companies: DataFrame) -> DataFrame:
    """Add `position` to the output of `unique_entries`, in order of first appearance."""
    numbered_df = number_rows(companies, ["first_page", "first_entry"], "position")
    return numbered_df.select(
        "detail_url", "position", *ENTRY_VALUES, "listing_page", "first_page", "n_pages"
    )


def prefilter(
    entries: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Add `decision` and `needs_detail`. An entry is skipped only if its address is known and outside all zones."""
    decision = (
        F.when(F.expr("dia_chi_listing = ''"), "unknown")
        .when(is_zone_address("dia_chi_listing", directory.zone_pattern), "zone")
        .otherwise("skip")
    )
    return entries.withColumn("decision", decision).selectExpr(
        "*", "decision != 'skip' AS needs_detail"
    )


def get_listed_companies(
    accepted: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Return the deduplicated companies on the accepted pages, with their prefilter decision."""
    return prefilter(unique_entries(explode_entries(accepted)), directory)


def read_companies(
    fetches: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Parse the raw listing fetch log and apply `get_listed_companies` to its accepted pages."""
    pages = parse_listing_pages(fetches, directory).select(
        "page_no", *ACCEPTANCE_RANK, "entries"
    )
    return get_listed_companies(accepted_pages(pages), directory)


def find_displaced_entries(listing_pages: DataFrame) -> DataFrame:
    """Return the latest entry for each company that appears in a valid fetch but in no accepted fetch.

    Pagination shifts during the crawl, so a company can move from a page that is refetched to one that is not.
    """
    fetches = materialize(listing_pages.select("page_no", *ACCEPTANCE_RANK, "entries"))
    valid_entries = explode_entries(
        deduplicate_fetches(fetches.filter("valid")), *FETCH_ORDER
    )
    values = F.struct(
        F.col("page_no").alias("listing_page"),
        F.col("fetched_at").alias("last_seen_at"),
        *ENTRY_VALUES,
    )
    latest_entries = valid_entries.groupBy("detail_url").agg(
        F.max_by(values, F.struct(*FETCH_ORDER)).alias("last"),
        F.expr("count(*) AS n_sightings"),
    )
    accepted_urls = (
        explode_entries(accepted_pages(fetches)).select("detail_url").distinct()
    )
    return latest_entries.join(accepted_urls, "detail_url", "left_anti").select(
        "detail_url", "last.*", "n_sightings"
    )


def find_page_gaps(
    listing_pages: DataFrame,
    directory: Directory = DEFAULT_DIRECTORY,
    pages: PageRange = ALL_PAGES,
) -> DataFrame:
    """Return the contiguous ranges of requested pages with no valid fetch yet, up to the total reported on page 1."""
    page_status = materialize(
        listing_pages.groupBy("page_no").agg(
            F.expr("any(valid) AS done"), F.expr("max(totals.total_pages) AS total")
        )
    )
    reported_total = page_status.agg(F.max("total")).first()[0] or 0
    last_page = (
        reported_total if pages.last is None else min(reported_total, pages.last)
    )
    sentinel_df = page_status.sparkSession.range(
        pages.first - 1, pages.first
    ).selectExpr("id AS page_no", "true AS done")
    requested_df = (
        page_status.filter(F.col("page_no").between(pages.first, last_page))
        .select("page_no", "done")
        .unionByName(sentinel_df)
    )
    url_suffix = F.expr(
        "if(first_page = 1, '', concat('/page-', CAST(first_page AS string)))"
    )
    return (
        open_runs(requested_df.withColumn("last_wanted", F.lit(last_page)), group=[])
        .withColumnRenamed("n_absent", "n_never_fetched")
        .withColumn("first_url", F.concat(F.lit(directory.list_url), url_suffix))
    )


def _with_state(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "*",
        "CASE WHEN valid THEN 'valid' WHEN loaded THEN 'invalid' ELSE 'failed' END AS state",
    )
