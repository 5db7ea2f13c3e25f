"""Funnel metrics: company counts at each stage of the two exports, computed with a union and a single aggregation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.operators.rows import union_by_name

# Error counts over accepted pages, reported by every export.
PAGE_ERROR_AGGREGATES = {
    "n_invalid_pages": "count_if(state = 'invalid')",
    "n_unloaded_pages": "count_if(state = 'failed')",
}


@dataclass(frozen=True)
class MonthStages:
    """Intermediate DataFrames of the month export.

    Holds the totals reported on page 1, the accepted pages, the companies listed on them, and the enriched companies
    that passed the prefilter.
    """

    announced: DataFrame
    accepted: DataFrame
    companies: DataFrame
    verified: DataFrame


def build_month_funnel(stages: MonthStages) -> DataFrame:
    """Return one row of funnel counts for the month export, from the totals reported on page 1 to the exported rows."""
    combined = union_by_name(
        stages.announced,
        stages.accepted.select("loaded", "n_entries"),
        stages.companies.select("needs_detail"),
        stages.verified.selectExpr("in_month", "in_month IS NULL AS detail_failed"),
    )
    return combined.selectExpr(
        "max(total_pages) AS total_pages",
        "max(total_records) AS total_records",
        "count_if(loaded) AS n_pages",
        "coalesce(sum(n_entries), 0) AS n_entries",
        "count(needs_detail) AS n_links",
        "count_if(NOT needs_detail) AS n_skipped",
        "count_if(needs_detail) AS n_to_verify",
        "count_if(detail_failed) AS n_detail_failed",
        "count_if(NOT in_month) AS n_other_month",
        "count_if(in_month) AS n_exported",
    )


def build_page_funnel(
    accepted_pages: DataFrame, candidates: DataFrame, enriched_by_page: DataFrame
) -> DataFrame:
    """Return funnel counts per page, including failed and empty pages.

    `keep_ratio` is the fraction of the page's in-month companies that are in an industrial zone.
    """
    combined = union_by_name(
        accepted_pages.select("page_no", "state", "n_entries"),
        candidates.selectExpr("page_no", "true AS to_verify"),
        enriched_by_page.select("page_no", "in_zone"),
    )
    counts = combined.groupBy("page_no").agg(
        F.expr("max(state) AS state"),
        F.expr("max(n_entries) AS n_entries"),
        F.expr("count(to_verify) AS n_to_verify"),
        F.expr("count(in_zone) AS n_in_month"),
        F.expr("count_if(in_zone) AS n_kept"),
    )
    return counts.withColumn("keep_ratio", F.try_divide("n_kept", "n_in_month"))
