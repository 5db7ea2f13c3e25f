"""Incremental per-page export that handles late, retried and updated company pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import completion, listings
from firmsift.operators.rows import upsert_by_key, union_by_name
from firmsift.plans.job import run_concurrently
from firmsift.plans.page_export import PageOutputs
from firmsift.settings import DEFAULT_DIRECTORY, Directory
from firmsift.sources.files import join_path
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.scratch import materialize
from firmsift.sources.tables import repartition_small_scan
from firmsift.streaming.crawl import (
    find_changed_companies,
    parse_newer_records,
    open_record_table,
)
from firmsift.streaming.exports import ACCEPTED_SCHEMA
from firmsift.streaming.runner import run_stream, upsert_if_nonempty

_PAGE_SCHEMA = f"{ACCEPTED_SCHEMA}, state string, n_entries bigint"
_CANDIDATE_SCHEMA = "detail_url string, page_no int"


class IncrementalPageExport:
    """Maintains `PageOutputs` equivalent to a batch export of all fetches ingested so far.

    State tables hold each page's accepted entries, the pages on which each company is a candidate (`wanted`), and each
    company's latest record. A page is recomputed when its accepted fetch or a candidate's record changes. Refetching an
    unchanged company page triggers no recomputation, which matters for sponsored companies that appear on every page.
    """

    def __init__(
        self, spark: SparkSession, folder: str, directory: Directory, with_sheets: bool
    ) -> None:
        self.outputs = PageOutputs(spark, folder, with_sheets)
        self.directory = directory
        self.accepted = KeyedTable(
            spark, join_path(folder, "accepted_pages"), "page_no", _PAGE_SCHEMA
        )
        self.wanted = KeyedTable(
            spark,
            join_path(folder, "wanted"),
            "detail_url",
            _CANDIDATE_SCHEMA,
            subkey="page_no",
        )
        self.records = open_record_table(spark, folder)

    def take_in(self, listing_fetches: DataFrame, detail_fetches: DataFrame) -> None:
        """Recompute the pages affected by these fetches. All reads are keyed, and earlier fetches are not reparsed."""
        parsed_pages = listings.parse_listing_pages(
            repartition_small_scan(listing_fetches), self.directory
        )
        accepted_pages = listings.accepted_pages(
            parsed_pages.select(
                "page_no", *listings.ACCEPTANCE_RANK, "entries", "n_entries"
            )
        )
        new_pages = materialize(
            self.accepted.beaten_by(
                materialize(accepted_pages), listings.ACCEPTANCE_RANK
            )
        )
        new_records = materialize(
            parse_newer_records(detail_fetches, self.records, self.directory)
        )

        changed_urls = materialize(find_changed_companies(self.records, new_records))
        stale_page_keys = materialize(
            self.wanted.read(keys=changed_urls).select("page_no").distinct()
        )
        affected_pages = materialize(
            upsert_by_key(
                self.accepted.read(keys=stale_page_keys), new_pages, "page_no"
            )
        )
        if not affected_pages.isEmpty():
            run_concurrently(
                lambda: self._redo(affected_pages, new_records),
                lambda: self._note_wanted(new_pages),
            )
        upsert_if_nonempty(self.accepted, new_pages)
        upsert_if_nonempty(self.records, new_records)

    def _redo(self, pages: DataFrame, new_records: DataFrame) -> None:
        candidates = materialize(completion.get_page_candidates(pages, self.directory))
        stored_records = self.records.read(
            keys=materialize(candidates.select("detail_url").distinct())
        )
        records = upsert_by_key(stored_records, new_records, "detail_url")
        self.outputs.replace(
            pages,
            candidates,
            completion.complete_from_records(candidates, records, self.directory),
        )

    def _note_wanted(self, new_pages: DataFrame) -> None:
        def get_candidate_keys(pages: DataFrame) -> DataFrame:
            return completion.get_page_candidates(pages, self.directory).select(
                "detail_url", "page_no"
            )

        if not new_pages.isEmpty():
            self.wanted.replace(
                get_candidate_keys(new_pages),
                keys=get_candidate_keys(self.accepted.read(keys=new_pages)),
            )


def run_live_page_export_stream(
    listing_stream: DataFrame,
    detail_stream: DataFrame,
    output_dir: str,
    directory: Directory = DEFAULT_DIRECTORY,
    with_sheets: bool = False,
    trigger_interval: str | None = None,
) -> PageOutputs:
    """Maintain an `IncrementalPageExport` in `output_dir`, whatever order listing and detail fetches arrive in."""
    page_export = IncrementalPageExport(
        listing_stream.sparkSession, output_dir, directory, with_sheets
    )

    def process_batch(batch_df: DataFrame) -> None:
        page_export.take_in(
            batch_df.filter("page_no IS NOT NULL"),
            batch_df.filter("detail_url IS NOT NULL"),
        )

    run_stream(
        union_by_name(listing_stream, detail_stream),
        output_dir,
        process_batch,
        trigger_interval,
    )
    return page_export.outputs
