"""Export the month's potential industrial zone companies from stored listing and detail pages as a sorted CSV."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.operators import accounting, completion, listings
from firmsift.operators.joins import KeyFilter
from firmsift.operators.numbering import number_rows
from firmsift.operators.sheet_columns import select_export_columns, with_display_names
from firmsift.plans.job import (
    JobResult,
    finish_job,
    save,
    run_concurrently,
    collect_aggregates,
)
from firmsift.settings import ALL_PAGES, DEFAULT_DIRECTORY, Directory, PageRange
from firmsift.sources.scratch import materialize


def build_month_stages(
    listing_fetches: DataFrame,
    detail_fetches: DataFrame,
    directory: Directory = DEFAULT_DIRECTORY,
    pages: PageRange = ALL_PAGES,
) -> accounting.MonthStages:
    """Build the export's intermediate DataFrames, up to the join with the detail pages."""
    # Page 1 contains the site's totals, so read it even when it is outside the page range.
    required_fetches = listing_fetches.filter(pages.covers() | F.expr("page_no = 1"))
    parsed_pages = materialize(
        listings.accepted_pages(
            listings.parse_listing_pages(required_fetches, directory)
        )
    )
    accepted_pages = parsed_pages.filter(pages.covers())
    companies = materialize(listings.get_listed_companies(accepted_pages, directory))
    candidates = companies.filter("needs_detail")
    return accounting.MonthStages(
        announced=parsed_pages.filter("page_no = 1").select("totals.*"),
        accepted=accepted_pages,
        companies=companies,
        verified=completion.complete_entries(
            candidates,
            KeyFilter(candidates, "detail_url").narrow(detail_fetches),
            directory,
        ),
    )


def export_month(
    listing_fetches: DataFrame,
    detail_fetches: DataFrame,
    output: str,
    directory: Directory = DEFAULT_DIRECTORY,
    pages: PageRange = ALL_PAGES,
) -> JobResult:
    """Export companies with an issue date in the target month whose listing address is in a zone or unknown.

    Overwrites three tables in `output`: `companies` (CSV, sorted by tax code and name), `failed_details`
    (candidates whose detail page never loaded) and `rejected_pages` (listing pages without a valid fetch).
    """
    stages = build_month_stages(listing_fetches, detail_fetches, directory, pages)
    verified = materialize(select_export_columns(stages.verified, "in_month"))
    rejected_pages = stages.accepted.filter("NOT valid").select(
        "page_no", "state", "reason", "fetch_id", "n_entries"
    )
    export_df = number_rows(
        verified.filter("in_month").drop("in_month"), completion.EXPORT_ORDER
    )
    report = run_concurrently(
        lambda: accounting.build_month_funnel(replace(stages, verified=verified))
        .first()
        .asDict(),
        lambda: collect_aggregates(rejected_pages, **accounting.PAGE_ERROR_AGGREGATES),
        lambda: save(
            with_display_names(export_df.drop("row_no")), output, "companies", "csv"
        ),
        lambda: save(
            verified.filter("in_month IS NULL").drop("in_month"),
            output,
            "failed_details",
        ),
        lambda: save(rejected_pages, output, "rejected_pages"),
    )
    return finish_job("month export", export_df, report)
