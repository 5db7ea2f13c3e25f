"""Queries over the stored searches and company pages of the lookup site and the portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import enrichment, lookups, portal
from firmsift.plans import snapshots
from firmsift.sources.scratch import new_scratch_path
from firmsift.sources.tables import LOOKUP_FETCHES, LOOKUP_STORE, PORTAL_FETCHES


def search_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each search to a direct hit on the company page or the result link that points to it."""
    return lookups.resolve_search_routes(LOOKUP_FETCHES.read_spread(spark, data_dir))


def main_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main industry from each lookup page, regardless of layout."""
    return lookups.extract_main_industries(LOOKUP_FETCHES.read_spread(spark, data_dir))


def registered_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the registered industry codes and names from each lookup page."""
    return lookups.registered_industries(LOOKUP_FETCHES.read_spread(spark, data_dir))


def lookup_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one result with a status for each tax code searched on the lookup site."""
    return lookups.lookup_results(LOOKUP_FETCHES.read_spread(spark, data_dir, "mst"))


def lookup_loose_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract industry and capital from lookup pages by label alone, and cross-check with the layout-based rules."""
    return portal.cross_check_fields(LOOKUP_FETCHES.read_spread(spark, data_dir))


def portal_detail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the paths containing the searched tax code from the portal's result pages."""
    return portal.extract_detail_links(PORTAL_FETCHES.read(spark, data_dir))


def loose_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract industry and charter capital from each portal page, allowing labels without a colon."""
    return portal.loose_fields(PORTAL_FETCHES.read_spread(spark, data_dir))


def portal_capital_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the industry and charter capital for each tax code searched on the portal."""
    return snapshots.look_up_capital(
        PORTAL_FETCHES.read(spark, data_dir), new_scratch_path(spark, "portal-results")
    ).rows


def industry_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tax code's main industry across the store, the lookup site and the portal."""
    return enrichment.compare_industries(
        store=LOOKUP_STORE.read(spark, data_dir),
        lookup=lookup_results(spark, data_dir),
        portal=portal.build_capital_results(PORTAL_FETCHES.read(spark, data_dir)),
    )
