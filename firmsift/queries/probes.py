"""Queries that profile the structure and size of stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import health, pages, probes
from firmsift.plans import snapshots
from firmsift.sources.scratch import new_scratch_path
from firmsift.sources.tables import (
    DETAIL_FETCHES,
    LISTING_FETCHES,
    LOOKUP_FETCHES,
    PAGES,
    PORTAL_FETCHES,
    repartition_small_scan,
)


def page_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each stored page into tags, comments and text, in document order."""
    return pages.tokenize_source(PAGES.read_spread(spark, data_dir))


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link from each stored page, with its text and enclosing element."""
    return pages.extract_page_links(PAGES.read_spread(spark, data_dir))


def page_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each search returned a page for the requested tax code."""
    return probes.summarize_pages(_read_site_pages(spark, data_dir))


def candidate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links on the lookup sites' pages that may point to the searched company, with the match reason."""
    return probes.find_candidate_links(_read_site_pages(spark, data_dir))


def element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the HTML elements used in the lookup sites' pages."""
    return probes.count_elements(_read_site_pages(spark, data_dir))


def class_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first elements on each page whose CSS class suggests company data or search results."""
    return probes.find_class_matches(_read_site_pages(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows of the first tables on each lookup page as plain text."""
    return probes.table_preview(
        probes.union_site_pages(lookup=LOOKUP_FETCHES.read_spread(spark, data_dir))
    ).drop("site")


def definition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract term-value pairs from the definition lists on the lookup sites' pages."""
    return probes.extract_definition_pairs(_read_site_pages(spark, data_dir))


def form_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the form fields used by the lookup sites and when each was seen."""
    return probes.summarize_form_inputs(_read_site_pages(spark, data_dir))


def search_form_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every input on the lookup sites' pages with its value and form, and flag the tax code input."""
    return snapshots.read_search_forms(
        _read_site_pages(spark, data_dir), new_scratch_path(spark, "search-forms")
    ).rows


def keyword_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lines around the first occurrence of each field keyword on every page."""
    return probes.keyword_context(_read_site_pages(spark, data_dir))


def approx_page_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page size percentiles per fetch log and day to help spot blocked, truncated and oversized pages."""
    return health.summarize_page_sizes(
        listing=LISTING_FETCHES.read(spark, data_dir),
        detail=DETAIL_FETCHES.read(spark, data_dir),
        lookup=LOOKUP_FETCHES.read(spark, data_dir),
        portal=PORTAL_FETCHES.read(spark, data_dir),
    )


def _read_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    fetch_logs = {
        "lookup": LOOKUP_FETCHES.read(spark, data_dir),
        "portal": PORTAL_FETCHES.read(spark, data_dir),
    }
    return repartition_small_scan(probes.union_site_pages(**fetch_logs))
