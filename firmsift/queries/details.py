"""Queries over the directory's company detail pages, on their own or joined with the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import completion, details, history, layouts, listings
from firmsift.plans import snapshots
from firmsift.sources.scratch import materialize, new_scratch_path
from firmsift.sources.tables import DETAIL_FETCHES, LISTING_FETCHES


def current_detail_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the detail fetch log to the latest loaded page per company URL."""
    fetches = DETAIL_FETCHES.read(spark, data_dir)
    return snapshots.compact_detail_log(
        fetches, new_scratch_path(spark, "detail-pages")
    ).drop("body")


def decode_detail_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each detail page body as UTF-8, dropping invalid bytes."""
    return details.decode_bodies(DETAIL_FETCHES.read(spark, data_dir))


def detail_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each detail page as numbered lines."""
    return details.extract_text_lines(DETAIL_FETCHES.read_spread(spark, data_dir))


def detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the labelled fields of each detail page, with the source label and line of each value."""
    return details.extract_field_matches(DETAIL_FETCHES.read_spread(spark, data_dir))


def detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each detail page into a record: its heading, nine fields and whether the issue date is in the month."""
    return details.records(DETAIL_FETCHES.read_spread(spark, data_dir))


def detail_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes to each company's address, representative, contacts and status between fetches."""
    return history.build_change_history(detail_records(spark, data_dir))


def label_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label matches and misses per field and day, as an early indicator of layout changes."""
    return details.summarize_label_usage(DETAIL_FETCHES.read_spread(spark, data_dir))


def page_layout_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster detail pages by markup similarity, reporting extraction failures and an example per cluster."""
    shapes = materialize(
        layouts.extract_page_shapes(DETAIL_FETCHES.read_spread(spark, data_dir))
    )
    return layouts.describe_clusters(layouts.cluster_shapes(shapes))


def complete_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed company with its detail page, falling back to listing values and recording failures."""
    return snapshots.complete_listed_companies(
        LISTING_FETCHES.read_spread(spark, data_dir),
        _read_detail_fetches(spark, data_dir),
        new_scratch_path(spark, "failed-details"),
    )


def detail_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required detail pages that never loaded and should be retried."""
    return completion.build_retry_queue(
        _read_listed_companies(spark, data_dir), DETAIL_FETCHES.read(spark, data_dir)
    )


def prefilter_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month's zone companies that are missing from the exports because of a stale listing address."""
    return completion.find_prefilter_misses(
        _read_listed_companies(spark, data_dir), _read_detail_fetches(spark, data_dir)
    )


def displaced_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies missing from the exports because pagination shifted before their listing page was refetched."""
    listing_pages = listings.parse_listing_pages(
        LISTING_FETCHES.read_spread(spark, data_dir)
    )
    return completion.recover_displaced(
        listing_pages, _read_detail_fetches(spark, data_dir)
    )


def listing_detail_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name, address and tax code conflicts between a company's listing entry and its detail page."""
    return completion.find_field_conflicts(
        completion.complete_entries(
            _read_listed_companies(spark, data_dir),
            _read_detail_fetches(spark, data_dir),
        )
    )


def _read_detail_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return DETAIL_FETCHES.read_spread(spark, data_dir, "detail_url")


def _read_listed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.read_companies(LISTING_FETCHES.read_spread(spark, data_dir))
