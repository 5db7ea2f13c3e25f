"""Queries for company enrichment and the lookup result store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import checkpoints, companies, enrichment
from firmsift.operators.numbering import number_rows
from firmsift.plans import catalogues, publish, store
from firmsift.plans.enrich import enrich_table
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.scratch import new_scratch_path
from firmsift.sources.tables import (
    CHECKPOINT_FILES,
    COMPANY_ROWS,
    LOOKUP_FETCHES,
    LOOKUP_STORE,
    PORTAL_FETCHES,
)


def distinct_tax_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct usable tax codes in the company table, in first-seen order."""
    keys = companies.get_distinct_keys(COMPANY_ROWS.read(spark, data_dir))
    return number_rows(keys, ["first_row_id"], "position").select(
        "mst", "position", "first_row_id", "n_rows"
    )


def remaining_tax_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tax codes pending lookup, in processing order and in batches of ten."""
    return enrichment.get_pending_keys(
        COMPANY_ROWS.read(spark, data_dir), LOOKUP_STORE.read(spark, data_dir)
    )


def enrich_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each company row with the industries already stored for its tax code."""
    df = COMPANY_ROWS.read(spark, data_dir)
    enriched_df = enrichment.attach_results(
        df, enrichment.with_source(LOOKUP_STORE.read(spark, data_dir), "store")
    )
    return enriched_df.select(
        *df.columns, "enrichment.industry", "enrichment.industry_codes"
    )


def enrich_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each company row with industries from the store, falling back to a lookup, and record the source."""
    result = enrich_table(
        COMPANY_ROWS.read(spark, data_dir),
        LOOKUP_FETCHES.read_spread(spark, data_dir, "mst"),
        new_scratch_path(spark, "enriched"),
        _open_scratch_store(spark, data_dir),
    )
    return result.rows.select(
        "row_id", "ten_tieng_viet", "ma_so_thue", "enrichment.*"
    ).drop("mst")


def enrichment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and tax codes by enrichment status: stored, newly looked up, pending or without a usable code."""
    company_rows = COMPANY_ROWS.read(spark, data_dir)
    store_df = LOOKUP_STORE.read(spark, data_dir)
    return enrichment.summarize_progress(
        company_rows, store_df, LOOKUP_FETCHES.read_spread(spark, data_dir, "mst")
    )


def retry_failed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the store's failed lookups against newer fetches and return the outcomes."""
    return store.retry_lookups(
        _open_scratch_store(spark, data_dir), LOOKUP_FETCHES.read(spark, data_dir)
    ).rows


def checkpoint_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the lookup results from all readable JSON checkpoints."""
    return store.import_checkpoints(
        CHECKPOINT_FILES.read(spark, data_dir), new_scratch_path(spark, "import")
    ).rows


def checkpoint_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the store through JSON checkpoints and return each entry as JSON."""
    folder = new_scratch_path(spark, "checkpoints")
    store.export_checkpoint(LOOKUP_STORE.read(spark, data_dir), folder)
    return checkpoints.entries_as_json(store.load_checkpoint(spark, folder))


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert other workers' checkpoints into the store, keeping the latest saved result per tax code."""
    files = CHECKPOINT_FILES.read(spark, data_dir)
    return store.upsert_checkpoints(
        _open_scratch_store(spark, data_dir), files, new_scratch_path(spark, "upsert")
    ).rows


def checkpoint_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax codes whose store and checkpoint results conflict, flagging merges that would lose a valid result."""
    parsed = checkpoints.parse_checkpoints(CHECKPOINT_FILES.read(spark, data_dir))
    entries = checkpoints.explode_checkpoint_entries(
        parsed, "file_path", *enrichment.SAVE_ORDER
    )
    return enrichment.find_conflicting_results(
        LOOKUP_STORE.read(spark, data_dir), entries
    )


def publish_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply checkpoints, retries and new lookups to the store, publish it as a plain table and read it back."""
    inputs = (
        table.read(spark, data_dir)
        for table in (CHECKPOINT_FILES, COMPANY_ROWS, LOOKUP_FETCHES)
    )
    output = new_scratch_path(spark, "published-store")
    return publish.refresh_and_publish_store(
        _open_scratch_store(spark, data_dir), *inputs, output, keep_superseded=0
    ).rows


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build company profiles with the main industry from either lookup site, its source and the charter capital."""
    inputs = (
        table.read(spark, data_dir)
        for table in (COMPANY_ROWS, LOOKUP_FETCHES, PORTAL_FETCHES)
    )
    return publish.build_profiles(
        *inputs,
        _open_scratch_store(spark, data_dir),
        new_scratch_path(spark, "profiles"),
    ).rows


def company_industry_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and registered industry, with the code's canonical name and a main industry flag."""
    inputs = COMPANY_ROWS.read(spark, data_dir), LOOKUP_FETCHES.read_spread(
        spark, data_dir, "mst"
    )
    output = new_scratch_path(spark, "industries")
    return catalogues.build_industry_tables(
        *inputs, _open_scratch_store(spark, data_dir), output
    ).rows


def _open_scratch_store(spark: SparkSession, data_dir: str) -> KeyedTable:
    return store.open_store(
        spark, new_scratch_path(spark, "store"), LOOKUP_STORE.read(spark, data_dir)
    )
