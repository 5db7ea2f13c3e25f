"""Queries that run the export jobs and report how many rows they keep and drop."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import accounting, completion, enrichment, listings, pacing
from firmsift.plans import delivery
from firmsift.plans.month_export import export_month, build_month_stages
from firmsift.plans.page_export import export_pages
from firmsift.plans.refresh import redeliver, parse_run_number
from firmsift.plans.store import open_plain_store, open_store
from firmsift.plans.workflow import run_workflow
from firmsift.sources.scratch import materialize, new_scratch_path
from firmsift.sources.tables import (
    COMPANY_ROWS,
    DETAIL_FETCHES,
    LISTING_FETCHES,
    LOOKUP_FETCHES,
    LOOKUP_STORE,
)

# The first delivery is one week after month end, while the crawl is still running.
FIRST_DELIVERY = datetime(2026, 3, 8, tzinfo=UTC)


def month_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a sorted table of the month's new companies that may be in industrial zones."""
    return export_month(
        *_read_fetch_logs(spark, data_dir), new_scratch_path(spark, "month-export")
    ).rows


def page_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export confirmed zone companies per listing page, so that pages can be reprocessed independently."""
    return export_pages(
        *_read_fetch_logs(spark, data_dir), new_scratch_path(spark, "page-export")
    ).rows


def crawl_to_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page export, merge and enrichment, and return the month's zone companies with their industries."""
    store = open_store(
        spark, new_scratch_path(spark, "store"), LOOKUP_STORE.read(spark, data_dir)
    )
    lookup_fetches = LOOKUP_FETCHES.read_spread(spark, data_dir, "mst")
    return run_workflow(
        *_read_fetch_logs(spark, data_dir),
        lookup_fetches,
        new_scratch_path(spark, "workflow"),
        store,
    ).rows


def refresh_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the month's first and latest enriched deliveries, and report which run looked up each company."""
    store = open_plain_store(
        spark, new_scratch_path(spark, "store"), LOOKUP_STORE.read(spark, data_dir)
    )
    logs = *_read_fetch_logs(spark, data_dir), LOOKUP_FETCHES.read_spread(
        spark, data_dir, "mst"
    )
    output = new_scratch_path(spark, "delivery")
    redeliver(*logs, output, store, FIRST_DELIVERY)
    enriched_df = enrichment.attach_results(
        redeliver(*logs, output, store).rows, store.read()
    )
    return enriched_df.withColumn(
        "looked_up_in", parse_run_number("enrichment.source")
    ).drop("enrichment")


def export_company_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company table as sorted CSV files and read it back."""
    folder = new_scratch_path(spark, "company-sheet")
    delivery.write_company_sheet(COMPANY_ROWS.read(spark, data_dir), folder)
    return delivery.read_company_sheet(spark, folder)


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts at each stage of the month export, from the site's reported totals to the exported rows."""
    return accounting.build_month_funnel(
        build_month_stages(*_read_fetch_logs(spark, data_dir))
    )


def page_keep_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies on each listing page that pass each filter of the per-page export."""
    listing_fetches, detail_fetches = _read_fetch_logs(spark, data_dir)
    accepted_pages = materialize(
        listings.accepted_pages(
            listings.parse_listing_pages(listing_fetches).drop("totals")
        )
    )
    candidates = materialize(completion.get_page_candidates(accepted_pages))
    return accounting.build_page_funnel(
        accepted_pages,
        candidates,
        completion.complete_by_page(candidates, detail_fetches),
    )


def request_pacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directory requests per hour that violated the minimum request interval, and those that were throttled."""
    return pacing.summarize_hourly_pacing(
        LISTING_FETCHES.read(spark, data_dir), DETAIL_FETCHES.read(spark, data_dir)
    )


def _read_fetch_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return LISTING_FETCHES.read_spread(spark, data_dir), DETAIL_FETCHES.read_spread(
        spark, data_dir, "detail_url"
    )
