"""Complete listing entries with detail page data, and audit the listing against that data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmsift.functions.text import normalize_nfc, remove_space
from firmsift.functions.zones import is_zone_address
from firmsift.operators import details, listings
from firmsift.operators.joins import KeyFilter, without_broadcast, lookup_join
from firmsift.operators.sheet_columns import select_export_columns
from firmsift.settings import DEFAULT_DIRECTORY, Directory
from firmsift.sources.scratch import materialize

EXPORT_ORDER = ("ma_so_thue", "ten_tieng_viet", "detail_url")
COMPLETED_COLUMNS = (
    "detail_url",
    "listing_page",
    "ten_tieng_viet",
    *details.DETAIL_LABELS,
    "in_month",
    "ghi_chu",
)
MAX_DETAIL_ATTEMPTS = 3


def complete_entries(
    companies: DataFrame,
    detail_fetches: DataFrame,
    directory: Directory = DEFAULT_DIRECTORY,
) -> DataFrame:
    """Complete entries, one per URL, from their latest loaded detail page.

    If no page loaded, `in_month` is null and `ghi_chu` holds the reason. Pages are parsed after the join because
    parsing costs far more than shuffling a page, and most fetches are superseded, skipped or not listed.
    """
    pages = companies.join(
        without_broadcast(details.latest_fetches(detail_fetches)), "detail_url", "left"
    ).selectExpr(
        *companies.columns,
        "nvl2(body, '', concat('detail_error:', coalesce(error, 'NotFetched'))) AS ghi_chu",
        "body",
    )
    parsed = details.with_record(pages, directory).withColumn(
        "in_month", F.expr("if(ghi_chu = '', in_month, NULL)")
    )
    return with_listing_fallbacks(parsed)


def with_listing_fallbacks(entries_and_records: DataFrame) -> DataFrame:
    """Fill a missing name, tax code or address from the listing. Keep the listing name as `ten_tieng_viet_listing`."""
    return entries_and_records.withColumnRenamed(
        "ten_tieng_viet", "ten_tieng_viet_listing"
    ).withColumns(
        {
            "ten_tieng_viet": F.coalesce("heading", "ten_tieng_viet_listing"),
            "ma_so_thue": F.expr("if(ma_so_thue = '', ma_so_thue_listing, ma_so_thue)"),
            "dia_chi": F.expr("if(dia_chi = '', dia_chi_listing, dia_chi)"),
        }
    )


def get_page_candidates(
    accepted_pages: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Return each page's entries that pass the prefilter. Companies are not deduplicated across pages."""
    entries = listings.prefilter(listings.explode_entries(accepted_pages), directory)
    return entries.filter("needs_detail").select(
        "page_no", "detail_url", *listings.ENTRY_VALUES
    )


def complete_by_page(
    candidates: DataFrame,
    detail_fetches: DataFrame,
    directory: Directory = DEFAULT_DIRECTORY,
) -> DataFrame:
    """Complete the `get_page_candidates` rows issued in the target month, adding `in_zone` for the final address.

    Each detail page is parsed once, even if the company is on several listing pages. Materialize `candidates` first.
    """
    url_filter = KeyFilter(candidates.select("detail_url").distinct(), "detail_url")
    pages = url_filter.keep_grouped(
        details.filter_loaded(detail_fetches), details.latest_fetches
    ).select("detail_url", "body")
    return complete_from_records(
        candidates, details.with_record(pages, directory), directory
    )


def complete_from_records(
    candidates: DataFrame, records: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Complete candidates as in `complete_by_page`, using pages already parsed into one record per URL."""
    completed = with_listing_fallbacks(
        lookup_join(candidates, records.filter("in_month"), "detail_url", "inner")
    )
    return select_export_columns(
        completed.withColumn("listing_page", F.col("page_no")), "page_no"
    ).withColumn("in_zone", is_zone_address("dia_chi", directory.zone_pattern))


def build_page_outputs(completed_by_page: DataFrame) -> DataFrame:
    """Return in-zone companies, numbered within each page. Each window partition is bounded by one stored page."""
    numbered = completed_by_page.filter("in_zone").withColumns(
        {
            "output_name": F.format_string("page_%03d", "page_no"),
            "row_no": F.row_number().over(
                Window.partitionBy("page_no").orderBy(*EXPORT_ORDER)
            ),
        }
    )
    return select_export_columns(numbered, "page_no", "output_name", "row_no")


def build_retry_queue(
    companies: DataFrame,
    detail_fetches: DataFrame,
    max_attempts: int = MAX_DETAIL_ATTEMPTS,
) -> DataFrame:
    """Return companies whose required detail page never loaded, with the outcome of the latest attempt."""
    attempts = companies.filter("needs_detail").join(
        without_broadcast(details.summarize_attempts(detail_fetches)),
        "detail_url",
        "left",
    )
    return attempts.filter("n_failed <=> n_fetches").selectExpr(
        "detail_url",
        "listing_page",
        "coalesce(n_fetches, 0) AS n_attempts",
        "newest.fetched_at AS last_fetched_at",
        "newest.http_status AS last_http_status",
        "newest.error AS last_error",
        f"coalesce(n_fetches, 0) >= {max_attempts:d} AS exhausted",
    )


def find_prefilter_misses(
    companies: DataFrame,
    detail_fetches: DataFrame,
    directory: Directory = DEFAULT_DIRECTORY,
) -> DataFrame:
    """Find companies rejected by the listing address prefilter whose detail page passes the month and zone filters."""
    skipped = materialize(companies.filter("NOT needs_detail"))
    return (
        complete_entries(
            skipped, KeyFilter(skipped, "detail_url").narrow(detail_fetches), directory
        )
        .filter("in_month")
        .filter(is_zone_address("dia_chi", directory.zone_pattern))
        .select(
            "detail_url",
            "listing_page",
            "ten_tieng_viet",
            "ma_so_thue",
            "dia_chi_listing",
            "dia_chi",
        )
    )


def recover_displaced(
    listing_pages: DataFrame,
    detail_fetches: DataFrame,
    directory: Directory = DEFAULT_DIRECTORY,
) -> DataFrame:
    """Complete the `find_displaced_entries` rows. `exportable` flags those the month export would have included."""
    displaced = materialize(
        listings.prefilter(listings.find_displaced_entries(listing_pages), directory)
    )
    return complete_entries(
        displaced, KeyFilter(displaced, "detail_url").narrow(detail_fetches), directory
    ).selectExpr(
        *("detail_url", "listing_page", "last_seen_at", "n_sightings"),
        *("ten_tieng_viet", "ma_so_thue", "dia_chi", "ngay_cap", "ghi_chu"),
        "needs_detail AND in_month IS TRUE AS exportable",
    )


def find_field_conflicts(completed: DataFrame) -> DataFrame:
    """Return one row per company and field where the listing and detail values differ after normalization."""
    stack_args = ", ".join(
        f"'{name}', {name}_listing, {name}"
        for name in ("ten_tieng_viet", "dia_chi", "ma_so_thue")
    )
    unpivoted = completed.selectExpr(
        "detail_url", f"stack(3, {stack_args}) AS (field, listing_value, detail_value)"
    )
    normalized_listing, normalized_detail = (
        F.when(F.expr("field = 'ma_so_thue'"), remove_space(column)).otherwise(
            F.lower(normalize_nfc(column))
        )
        for column in ("listing_value", "detail_value")
    )
    return unpivoted.filter(
        "'' NOT IN (listing_value, detail_value) AND listing_value != detail_value"
    ).filter(normalized_listing != normalized_detail)
