"""Queries over the stored pages of the directory's monthly listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import cards, listings
from firmsift.plans import snapshots
from firmsift.sources.scratch import new_scratch_path
from firmsift.sources.tables import LISTING_FETCHES


def company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract absolute company page URLs from every stored listing page."""
    return cards.extract_company_links(LISTING_FETCHES.read_spread(spark, data_dir))


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the address and tax code next to each company link."""
    return cards.extract_company_cards(LISTING_FETCHES.read_spread(spark, data_dir))


def listing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the total page and company counts reported by each listing page."""
    return cards.extract_listing_totals(LISTING_FETCHES.read_spread(spark, data_dir))


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one entry (name, address and tax code) per company per listing fetch."""
    return listings.get_entries_per_fetch(_read_listing_pages(spark, data_dir))


def listing_page_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing fetch as valid, blocked, truncated or the wrong page."""
    fetches = LISTING_FETCHES.read_spread(spark, data_dir)
    return snapshots.check_listing_fetches(
        fetches, new_scratch_path(spark, "rejected-fetches")
    )


def accepted_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted fetch for each listing page, chosen from its retries and reloads."""
    return listings.summarize_acceptance(_read_listing_pages(spark, data_dir))


def unique_listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate companies, keeping the values from their last page and the position of their first occurrence."""
    return listings.with_position(
        listings.read_companies(LISTING_FETCHES.read_spread(spark, data_dir))
    )


def listing_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the listed companies that need a detail fetch: those whose address is in a zone or unknown."""
    companies = listings.read_companies(LISTING_FETCHES.read_spread(spark, data_dir))
    return companies.select(
        "detail_url", "listing_page", "dia_chi_listing", "decision", "needs_detail"
    )


def listing_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the page ranges without a valid fetch, and the URL to resume each from."""
    return listings.find_page_gaps(_read_listing_pages(spark, data_dir))


def _read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.parse_listing_pages(LISTING_FETCHES.read_spread(spark, data_dir))
