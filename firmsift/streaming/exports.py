"""Streaming jobs that update the page and month exports as fetches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.operators import completion, details, listings
from firmsift.operators.rows import upsert_by_key, union_by_name
from firmsift.operators.sheet_columns import (
    EXPORT_COLUMNS,
    select_export_columns,
    string_schema,
)
from firmsift.plans.job import run_concurrently
from firmsift.plans.page_export import PageOutputs
from firmsift.settings import DEFAULT_DIRECTORY, Directory
from firmsift.sources.files import join_path
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.scratch import materialize
from firmsift.sources.tables import repartition_small_scan
from firmsift.streaming.crawl import (
    find_changed_companies,
    find_changed_urls,
    parse_newer_records,
    open_record_table,
)
from firmsift.streaming.runner import KeyedLog, run_stream

_REJECTED_SCHEMA = "fetch_id bigint, page_no int, heading_ok boolean, n_entries bigint, valid boolean, reason string"
ACCEPTED_SCHEMA = (
    "page_no int, valid boolean, loaded boolean, fetched_at timestamp, fetch_id bigint, "
    f"entries array<struct<{string_schema(['detail_url', *listings.ENTRY_VALUES])}>>"
)
_OCCURRENCE_SCHEMA = f"page_no int, entry_no int, {string_schema(['detail_url', *listings.ENTRY_VALUES])}"


def run_page_export_stream(
    listing_stream: DataFrame,
    detail_fetches: DataFrame,
    output_dir: str,
    directory: Directory = DEFAULT_DIRECTORY,
    with_sheets: bool = False,
    trigger_interval: str | None = None,
) -> PageOutputs:
    """Recompute a page's output when its accepted fetch changes. Rejected fetches go to `output_dir/rejected_fetches`.

    Each micro-batch makes two keyed reads: the ledger for its pages, and the detail log for their candidate companies.
    """
    spark = listing_stream.sparkSession
    outputs = PageOutputs(spark, output_dir, with_sheets)
    rejected_table = KeyedTable(
        spark, join_path(output_dir, "rejected_fetches"), "fetch_id", _REJECTED_SCHEMA
    )
    detail_log = KeyedLog(
        details.filter_loaded(detail_fetches), "detail_url", details.latest_fetches
    )

    def recompute_pages(pages: DataFrame) -> None:
        if not pages.isEmpty():
            candidate_urls = materialize(
                completion.get_page_candidates(pages, directory)
                .select("detail_url")
                .distinct()
            )
            outputs.redo(pages, detail_log.rows(candidate_urls), directory)

    def process_batch(batch_df: DataFrame) -> None:
        parsed_pages = materialize(
            listings.parse_listing_pages(
                repartition_small_scan(batch_df), directory
            ).drop("totals")
        )
        changed_pages = materialize(
            outputs.ledger.beaten_by(
                listings.accepted_pages(parsed_pages), listings.ACCEPTANCE_RANK
            )
        )
        run_concurrently(
            lambda: rejected_table.replace(
                listings.get_fetch_checks(parsed_pages.filter("NOT valid"))
            ),
            lambda: recompute_pages(changed_pages),
        )

    run_stream(listing_stream, output_dir, process_batch, trigger_interval)
    return outputs


def run_month_export_stream(
    listing_stream: DataFrame,
    detail_stream: DataFrame,
    output_dir: str,
    directory: Directory = DEFAULT_DIRECTORY,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Maintain the month export in `output_dir/companies`, whatever order listing and detail fetches arrive in.

    State tables hold the accepted entries, keyed both by page and by URL, and each URL's latest record. A micro-batch
    reads and recomputes only the companies whose listing entry or record changed, which may also delete rows.
    Refetching an unchanged page does not recompute any company.
    """
    spark = listing_stream.sparkSession
    page_table = KeyedTable(
        spark, join_path(output_dir, "accepted_pages"), "page_no", ACCEPTED_SCHEMA
    )
    occurrence_table = KeyedTable(
        spark,
        join_path(output_dir, "sightings"),
        "detail_url",
        _OCCURRENCE_SCHEMA,
        subkey="page_no",
    )
    record_table = open_record_table(spark, output_dir)
    company_table = KeyedTable(
        spark,
        join_path(output_dir, "companies"),
        "detail_url",
        string_schema(EXPORT_COLUMNS),
    )
    if page_table.exists() and not occurrence_table.exists():
        occurrence_table.replace(listings.explode_entries(page_table.read()))

    def process_batch(batch_df: DataFrame) -> None:
        parsed_pages = listings.parse_listing_pages(
            repartition_small_scan(batch_df.filter("page_no IS NOT NULL")), directory
        )
        accepted_pages = listings.accepted_pages(
            parsed_pages.select("page_no", *listings.ACCEPTANCE_RANK, "entries")
        ).drop("state")
        new_pages = materialize(
            page_table.beaten_by(materialize(accepted_pages), listings.ACCEPTANCE_RANK)
        )
        new_records = materialize(
            parse_newer_records(batch_df, record_table, directory)
        )

        changed_urls = find_changed_companies(record_table, new_records)
        new_entries = listings.explode_entries(new_pages)
        if has_new_pages := not new_pages.isEmpty():
            old_entries = listings.explode_entries(page_table.read(keys=new_pages))
            occurrence_table.replace(new_entries, keys=old_entries)
            changed_urls = union_by_name(
                changed_urls,
                find_changed_urls(
                    old_entries, new_entries, ["page_no", *listings.ENTRY_VALUES]
                ),
            )
        changed_urls = materialize(changed_urls.distinct())
        unique_entries = listings.unique_entries(
            _get_candidate_occurrences(occurrence_table, changed_urls, new_entries)
        )
        month_records = upsert_by_key(
            record_table.read(keys=changed_urls), new_records, "detail_url"
        ).filter("in_month")
        matched_companies = (
            listings.prefilter(unique_entries, directory)
            .filter("needs_detail")
            .join(month_records, "detail_url")
        )

        company_table.replace(
            select_export_columns(completion.with_listing_fallbacks(matched_companies)),
            keys=changed_urls,
        )
        if has_new_pages:
            page_table.replace(new_pages)
        record_table.replace(new_records)

    run_stream(
        listing_stream.unionByName(detail_stream, allowMissingColumns=True),
        output_dir,
        process_batch,
        trigger_interval,
    )
    return company_table


def _get_candidate_occurrences(
    occurrence_table: KeyedTable, company_urls: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Return occurrences of these companies, including at least the one on each company's highest-numbered page.

    Lower pages are irrelevant for companies on the highest new page. Filtering them out avoids processing the
    ever-growing occurrence list of a sponsored company, which appears on every page, as the crawl advances.
    """
    max_page_no = new_entries.select(F.max("page_no")).first()[0]
    if max_page_no is None:
        return occurrence_table.read(keys=company_urls)
    page_filter = F.col("page_no") >= max_page_no
    max_page_urls = new_entries.filter(page_filter).select("detail_url")
    matched_urls, unmatched_urls = (
        materialize(company_urls.join(max_page_urls, "detail_url", how))
        for how in ("left_semi", "left_anti")
    )
    return union_by_name(
        occurrence_table.read(keys=matched_urls).filter(page_filter),
        occurrence_table.read(keys=unmatched_urls),
    )
