"""Small jobs that write a derived table or quarantine rows that fail validation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmsift.operators import (
    companies,
    completion,
    details,
    forms,
    listings,
    market,
    portal,
    sheets,
)
from firmsift.plans.job import (
    JobResult,
    finish_job,
    save,
    run_concurrently,
    collect_aggregates,
)
from firmsift.settings import DEFAULT_DIRECTORY, PORTAL_SITE, Directory
from firmsift.sources.scratch import materialize
from firmsift.sources.sinks import write_and_read_back, read_table, write_table


def check_listing_fetches(
    fetches: DataFrame, quarantine_path: str, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Return validation results for all listing fetches, writing failures and their reasons to `quarantine_path`."""
    checks = materialize(
        listings.get_fetch_checks(listings.parse_listing_pages(fetches, directory))
    )
    write_table(checks.filter("NOT valid"), quarantine_path)
    return checks


def check_sheets(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Return validation results for all stored sheets, writing failures and their reasons to `quarantine_path`."""
    checks = materialize(sheets.file_checks(sheets.parse_sheets(files)))
    write_table(checks.filter("NOT passed"), quarantine_path)
    return checks


def read_sheets(files: DataFrame, output: str) -> JobResult:
    """The records of all readable sheets. The others are skipped and listed in `output/unreadable_files`."""
    parsed = materialize(sheets.parse_sheets(files).drop("content", "written"))
    report = run_concurrently(
        lambda: collect_aggregates(
            parsed, n_files="count(*)", n_unreadable="count(problem)"
        ),
        lambda: save(sheets.unreadable_files(parsed), output, "unreadable_files"),
    )
    return finish_job("sheet reading", sheets.sheet_records(parsed, "file_id"), report)


def compact_detail_log(fetches: DataFrame, path: str) -> DataFrame:
    """Write the latest loaded page per company URL, with its body unchanged, and return the written table."""
    return write_and_read_back(details.get_latest_pages(fetches), path)


def complete_listed_companies(
    listing_fetches: DataFrame,
    detail_fetches: DataFrame,
    failures_path: str,
    directory: Directory = DEFAULT_DIRECTORY,
) -> DataFrame:
    """Join all listed companies with their detail pages, without filtering.

    Companies whose detail page never loaded are also written to `failures_path`.
    """
    joined = completion.complete_entries(
        listings.read_companies(listing_fetches, directory), detail_fetches, directory
    )
    completed = materialize(joined.select(*completion.COMPLETED_COLUMNS))
    write_table(completed.filter("in_month IS NULL"), failures_path)
    return completed


def build_company_master(company_rows: DataFrame, output: str) -> DataFrame:
    """Write one record per tax code to `output/companies`, and the rows without a code to `output/without_code`."""
    master_df = companies.build_master_records(company_rows)
    output_paths = run_concurrently(
        lambda: save(master_df, output, "companies"),
        lambda: save(
            companies.find_rows_without_key(company_rows), output, "without_code"
        ),
    )
    return read_table(
        company_rows.sparkSession, output_paths["companies"], master_df.schema
    )


def summarize_months(company_rows: DataFrame, path: str) -> DataFrame:
    """Write per-month sketches. `market.estimate_monthly_companies` accepts sketches from one or more runs."""
    return write_and_read_back(market.build_month_sketches(company_rows), path)


def look_up_capital(
    portal_fetches: DataFrame, path: str, site: str = PORTAL_SITE
) -> JobResult:
    """Write the portal's industry and charter capital, one row per tax code, and count the unresolved codes."""
    results = write_and_read_back(
        portal.build_capital_results(portal_fetches, site), path
    )
    report = collect_aggregates(
        results,
        n_codes="count(*)",
        n_without_link="count_if(detail_url IS NULL)",
        n_not_found="count_if(status = 'not_found')",
        n_errors="count_if(status = 'error')",
    )
    return finish_job("portal lookup", results, report)


def read_search_forms(site_pages: DataFrame, output: str) -> JobResult:
    """Extract the form inputs of every page.

    Pages whose search box is missing or outside a form are listed in `output/unusable_pages`.
    """
    parsed = materialize(forms.read_forms(site_pages))
    unusable_pages = parsed.filter("search_box.form_no IS NULL").selectExpr(
        "site",
        "fetch_id",
        "if(search_box IS NULL, 'no_search_box', 'search_box_in_no_form') AS reason",
    )
    report = run_concurrently(
        lambda: save(unusable_pages, output, "unusable_pages"),
        lambda: collect_aggregates(
            unusable_pages,
            n_without_search_box="count_if(reason = 'no_search_box')",
            n_search_box_in_no_form="count_if(reason = 'search_box_in_no_form')",
        ),
    )
    return finish_job("search forms", forms.explode_form_inputs(parsed), report)
