"""Query wrappers for the streaming jobs: each processes all available input files and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmsift.plans.store import open_store
from firmsift.sources.scratch import new_scratch_path
from firmsift.sources.tables import (
    CHECKPOINT_FILES,
    COMPANY_ROWS,
    DETAIL_FETCHES,
    LISTING_FETCHES,
    LOOKUP_FETCHES,
    LOOKUP_STORE,
    PAGE_FILES,
)
from firmsift.streaming import companies, crawl, exports, pages, results


def stream_link_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawl frontier of company pages to fetch as listing pages arrive."""
    return crawl.run_link_frontier_stream(
        LISTING_FETCHES.stream(spark, data_dir), new_scratch_path(spark, "frontier")
    ).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly failure and throttling metrics as detail fetches arrive."""
    return crawl.run_fetch_health_stream(
        DETAIL_FETCHES.stream(spark, data_dir), new_scratch_path(spark, "health")
    ).read()


def stream_company_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest record for each company as its pages arrive."""
    return crawl.run_company_details_stream(
        DETAIL_FETCHES.stream(spark, data_dir), new_scratch_path(spark, "details")
    ).read()


def stream_page_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-page exports, overwriting each page as its listing fetches arrive."""
    listing_stream = LISTING_FETCHES.stream(spark, data_dir)
    detail_fetches = DETAIL_FETCHES.read_spread(spark, data_dir, "detail_url")
    return exports.run_page_export_stream(
        listing_stream, detail_fetches, new_scratch_path(spark, "page-export")
    ).rows()


def stream_live_page_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-page exports, also recomputing a page when one of its detail pages arrives late or changes."""
    input_streams = LISTING_FETCHES.stream(spark, data_dir), DETAIL_FETCHES.stream(
        spark, data_dir
    )
    return pages.run_live_page_export_stream(
        *input_streams, new_scratch_path(spark, "live-pages")
    ).rows()


def stream_month_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly company table as listing and detail fetches arrive in any order."""
    listing_stream = LISTING_FETCHES.stream(spark, data_dir)
    detail_stream = DETAIL_FETCHES.stream(spark, data_dir)
    return exports.run_month_export_stream(
        listing_stream, detail_stream, new_scratch_path(spark, "month-export")
    ).read()


def stream_merge_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the merged company table, replacing a page's rows whenever a newer sheet for it arrives."""
    return companies.run_merge_stream(
        PAGE_FILES.stream(spark, data_dir), new_scratch_path(spark, "merge")
    ).read()


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich company rows as they arrive, and return the store with the enriched row count per tax code."""
    store = open_store(
        spark, new_scratch_path(spark, "store"), LOOKUP_STORE.read(spark, data_dir)
    )
    row_stream = COMPANY_ROWS.stream(spark, data_dir)
    lookup_fetches = LOOKUP_FETCHES.read_spread(spark, data_dir, "mst")
    enriched = companies.run_enrichment_stream(
        row_stream, lookup_fetches, new_scratch_path(spark, "enriched"), store
    )
    row_counts = enriched.read().groupBy("mst").agg(F.expr("count(*) AS n_rows"))
    return store.read().join(row_counts, "mst", "left").fillna(0, "n_rows")


def stream_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert checkpoints as they arrive, and return the store with each tax code's source checkpoint (null if none)."""
    store = open_store(
        spark, new_scratch_path(spark, "store"), LOOKUP_STORE.read(spark, data_dir)
    )
    file_stream = CHECKPOINT_FILES.stream(spark, data_dir)
    provenance = results.run_checkpoint_import_stream(
        file_stream, new_scratch_path(spark, "upsert"), store
    )
    return store.read().drop("source").join(provenance.read(), "mst", "left")


def stream_live_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every company row with its industries as rows and lookup fetches arrive in any order."""
    store = open_store(
        spark, new_scratch_path(spark, "store"), LOOKUP_STORE.read(spark, data_dir)
    )
    input_streams = COMPANY_ROWS.stream(spark, data_dir), LOOKUP_FETCHES.stream(
        spark, data_dir
    )
    enriched = results.run_live_enrichment_stream(
        *input_streams, new_scratch_path(spark, "live-enrichment"), store
    ).read()
    return enriched.select(
        "row_id",
        "ten_tieng_viet",
        "ma_so_thue",
        "source",
        "status",
        "industry",
        "industry_codes",
    )
