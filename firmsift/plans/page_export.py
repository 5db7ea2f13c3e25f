"""Export confirmed industrial zone companies per listing page, so that pages can be reprocessed independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import accounting, completion, listings, sheets
from firmsift.operators.sheet_columns import (
    DISPLAY_NAMES,
    require_columns,
    string_schema,
    with_display_names,
    with_internal_names,
)
from firmsift.plans.job import JobResult, finish_job, collect_aggregates
from firmsift.settings import ALL_PAGES, DEFAULT_DIRECTORY, Directory, PageRange
from firmsift.sources.files import join_path, write_text_files
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.scratch import materialize

_ROWS_SCHEMA = f"page_no int, output_name string, row_no int, {string_schema(DISPLAY_NAMES.values())}"
_LEDGER_SCHEMA = (
    "page_no int, state string, n_entries bigint, n_to_verify bigint, n_in_month bigint, n_kept bigint, "
    "keep_ratio double, valid boolean, loaded boolean, fetched_at timestamp, fetch_id bigint"
)


class PageOutputs:
    """Output tables of a per-page export.

    `pages` holds the exported rows and `ledger` holds the fetch metadata and counts of each completed page. Both
    are keyed by page, because one file per page would not scale to millions of pages. If `with_sheets` is set,
    `sheets/page_NNN.csv` is also kept up to date.
    """

    def __init__(
        self, spark: SparkSession, folder: str, with_sheets: bool = False
    ) -> None:
        self.pages = KeyedTable(
            spark, join_path(folder, "pages"), "page_no", _ROWS_SCHEMA
        )
        self.ledger = KeyedTable(
            spark, join_path(folder, "ledger"), "page_no", _LEDGER_SCHEMA
        )
        self.sheet_folder = join_path(folder, "sheets") if with_sheets else None

    def rows(self) -> DataFrame:
        """Return the current rows of all pages with internal column names."""
        return with_internal_names(self.pages.read())

    def redo(
        self, accepted_pages: DataFrame, detail_fetches: DataFrame, directory: Directory
    ) -> None:
        """Reprocess the materialized `accepted_pages` and overwrite each page's output, even if it is now empty."""
        candidates = materialize(
            completion.get_page_candidates(accepted_pages, directory)
        )
        self.replace(
            accepted_pages,
            candidates,
            completion.complete_by_page(candidates, detail_fetches, directory),
        )

    def replace(
        self, accepted_pages: DataFrame, candidates: DataFrame, completed: DataFrame
    ) -> None:
        """Overwrite page outputs like `redo`, given the materialized candidates and their completed records."""
        completed = materialize(completed)
        output_df = completion.build_page_outputs(completed)
        self.pages.replace(
            require_columns(with_display_names(output_df)), keys=accepted_pages
        )
        if self.sheet_folder:
            write_text_files(
                sheets.render_page_sheets(output_df, accepted_pages), self.sheet_folder
            )
        # Write the ledger last, so that a ledger entry guarantees the page's output is complete.
        counts = accounting.build_page_funnel(accepted_pages, candidates, completed)
        self.ledger.replace(
            counts.join(
                accepted_pages.select("page_no", *listings.ACCEPTANCE_RANK), "page_no"
            )
        )


def export_pages(
    listing_fetches: DataFrame,
    detail_fetches: DataFrame,
    output: str,
    directory: Directory = DEFAULT_DIRECTORY,
    pages: PageRange = ALL_PAGES,
    resume: bool = False,
    with_sheets: bool = False,
) -> JobResult:
    """Export the pages in the range, leaving all others unchanged. See `PageOutputs` for the output layout.

    A company is included if its issue date is in the target month and its completed address is in a zone. With
    `resume`, a completed page is reprocessed only if a higher-ranked or newer fetch is available.
    """
    outputs = PageOutputs(listing_fetches.sparkSession, output, with_sheets)
    parsed_pages = listings.parse_listing_pages(
        listing_fetches.filter(pages.covers()), directory
    )
    accepted_pages = materialize(listings.accepted_pages(parsed_pages))
    if resume:
        accepted_pages = materialize(
            outputs.ledger.beaten_by(accepted_pages, listings.ACCEPTANCE_RANK)
        )
    outputs.redo(accepted_pages, detail_fetches, directory)
    report = collect_aggregates(
        outputs.ledger.read().filter(pages.covers()),
        n_pages_completed="count_if(loaded)",
        **accounting.PAGE_ERROR_AGGREGATES,
        n_before_zone_filter="coalesce(sum(n_in_month), 0)",
        n_after_zone_filter="coalesce(sum(n_kept), 0)",
    )
    return finish_job(
        "page export",
        outputs.rows().filter(pages.covers()),
        report | {"per_page": outputs.ledger.path},
    )
