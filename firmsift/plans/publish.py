"""Publish keyed table snapshots, the lookup store and company profiles as plain tables for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmsift.operators import companies, portal, profiles
from firmsift.plans.enrich import look_up_missing
from firmsift.plans.job import JobResult, finish_job, collect_aggregates
from firmsift.plans.store import retry_lookups, upsert_checkpoints
from firmsift.sources.files import join_path
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.plain_table import PlainTable


def publish_rows(df: DataFrame, path: str, file_format: str = "parquet") -> JobResult:
    """Overwrite `path` with `df`, as plain files that any tool can read directly from it, and read them back.

    Pass the result of `KeyedTable.read()` to publish the store, the per-page output or a stream's output.
    """
    table = PlainTable(df.sparkSession, path, df.schema, file_format)
    table.overwrite(df)
    published = table.read()
    return finish_job(
        "publication", published, {"files": path, "n_rows": published.count()}
    )


def refresh_and_publish_store(
    store: KeyedTable,
    checkpoint_files: DataFrame,
    company_rows: DataFrame,
    lookup_fetches: DataFrame,
    output: str,
    file_format: str = "parquet",
    keep_superseded: int | None = None,
) -> JobResult:
    """Refresh and compact the store, then publish its entries to `output/results`.

    The refresh runs three writes in order: other workers' checkpoints, retries of failed lookups, and lookups of
    the companies' tax codes that are still missing.
    """
    report = {
        "checkpoints": upsert_checkpoints(store, checkpoint_files, output).report,
        "retries": retry_lookups(store, lookup_fetches).report,
        "lookups": look_up_missing(company_rows, lookup_fetches, store).report,
    }
    store.compact(keep_superseded)
    published = publish_rows(
        store.read().drop("source"), join_path(output, "results"), file_format
    )
    # CSV does not distinguish '' from null. The store has no nulls, so restore them to ''.
    return finish_job(
        "store publication", published.rows.fillna(""), report | published.report
    )


def build_profiles(
    company_rows: DataFrame,
    lookup_fetches: DataFrame,
    portal_fetches: DataFrame,
    store: KeyedTable,
    path: str,
) -> JobResult:
    """Look up tax codes missing from the store, then overwrite the table at `path` with one profile per company."""
    lookup_results = look_up_missing(company_rows, lookup_fetches, store).rows
    master_df = companies.build_master_records(
        company_rows, ["ten_tieng_viet", "dia_chi"]
    )
    profiles_df = profiles.build_company_profiles(
        master_df, lookup_results, portal.build_capital_results(portal_fetches)
    )
    published = publish_rows(profiles_df, path)
    counts = collect_aggregates(
        published.rows,
        **{
            f"n_industry_from_{name}": f"count_if(industry_source = '{name}')"
            for name in profiles.INDUSTRY_SOURCES
        },
        n_capital_without_amount="count_if(capital != '' AND capital_dong IS NULL)",
    )
    return finish_job("company profiles", published.rows, published.report | counts)
