"""Streaming jobs that update the lookup result store as checkpoints, lookups and company rows arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from firmsift.operators import checkpoints, enrichment, lookups
from firmsift.operators.companies import with_tax_code_key
from firmsift.operators.rows import union_by_name
from firmsift.plans.job import run_concurrently
from firmsift.sources.files import join_path
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.scratch import materialize
from firmsift.sources.tables import COMPANY_ROWS, LOOKUP_FETCHES, repartition_small_scan
from firmsift.streaming.runner import run_stream, upsert_if_nonempty

_LATEST_CHECKPOINT_SCHEMA = "mst string, checkpoint_id bigint, saved_at timestamp"
_UNREADABLE_SCHEMA = "checkpoint_id bigint, file_path string, saved_at timestamp, content string, reason string"


def run_checkpoint_import_stream(
    file_stream: DataFrame,
    output_dir: str,
    store: KeyedTable,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Upsert each tax code's latest entry into the store. Corrupt files go to `output_dir/unreadable_checkpoints`.

    Returns `output_dir/winners`, which tracks each code's latest checkpoint so a late-arriving older one cannot
    overwrite it. Every checkpoint repeats its worker's earlier entries, so only changed entries are written to the store.
    """
    spark = file_stream.sparkSession
    latest_checkpoint_table = KeyedTable(
        spark, join_path(output_dir, "winners"), "mst", _LATEST_CHECKPOINT_SCHEMA
    )
    unreadable_table = KeyedTable(
        spark,
        join_path(output_dir, "unreadable_checkpoints"),
        "checkpoint_id",
        _UNREADABLE_SCHEMA,
    )

    def process_batch(batch_df: DataFrame) -> None:
        parsed_files = materialize(
            checkpoints.read_checkpoints(repartition_small_scan(batch_df))
        )
        latest_entries = materialize(
            enrichment.get_latest_checkpoint_entries(
                checkpoints.explode_checkpoint_entries(
                    parsed_files, *enrichment.SAVE_ORDER
                )
            )
        )
        newer_entries = materialize(
            latest_checkpoint_table.beaten_by(latest_entries, enrichment.SAVE_ORDER)
        )
        run_concurrently(
            lambda: _upsert_changed_results(
                store, store.read(keys=newer_entries), newer_entries, "checkpoint"
            ),
            lambda: upsert_if_nonempty(
                unreadable_table, checkpoints.unreadable_checkpoints(parsed_files)
            ),
        )
        upsert_if_nonempty(latest_checkpoint_table, newer_entries)

    run_stream(file_stream, output_dir, process_batch, trigger_interval)
    return latest_checkpoint_table


class IncrementalEnrichment:
    """Enriches rows while lookups are still being fetched, always matching a batch run over the data received so far.

    A row may arrive before its tax code's search, and a search before or after the page it links to. Results from
    lookups are therefore updated from the latest fetches, while results from other sources are preserved. The folder
    holds the company `rows`, their distinct tax `codes`, and the `fetches` that determine each code's result.

    Rows are joined to their results at read time, so a new result never rewrites the rows that share its code.
    """

    def __init__(self, folder: str, store: KeyedTable) -> None:
        self.store = store
        self.rows = KeyedTable(
            store.spark, join_path(folder, "rows"), "row_id", COMPANY_ROWS.schema
        )
        self.codes = KeyedTable(
            store.spark, join_path(folder, "codes"), "mst", "mst string"
        )
        self.fetches = KeyedTable(
            store.spark, join_path(folder, "fetches"), "mst", LOOKUP_FETCHES.schema
        )

    def read(self) -> DataFrame:
        """Return every row with its join key `mst` and its result's `source` and values. Results may be 'pending'."""
        company_rows = self.rows.read()
        return enrichment.attach_results(company_rows, self.store.read()).select(
            *company_rows.columns, "enrichment.*"
        )

    def take_in(self, company_rows: DataFrame, fetches: DataFrame) -> None:
        """Process only the tax codes that are new or have new fetches. Each table is read once, for those keys only."""
        row_codes = materialize(
            with_tax_code_key(company_rows).select("mst").dropna().distinct()
        )
        new_fetches = materialize(lookups.deciding_fetches(fetches))
        existing_codes = materialize(
            self.codes.read(
                keys=materialize(_get_distinct_tax_codes(row_codes, new_fetches))
            )
        )
        new_codes = materialize(row_codes.join(existing_codes, "mst", "left_anti"))
        affected_codes = materialize(_get_distinct_tax_codes(new_codes, new_fetches))
        merged_fetches = materialize(
            lookups.deciding_fetches(
                union_by_name(self.fetches.read(keys=affected_codes), new_fetches)
            )
        )

        candidate_codes = materialize(
            union_by_name(existing_codes, new_codes).join(
                affected_codes, "mst", "left_semi"
            )
        )
        stored_results = materialize(self.store.read(keys=candidate_codes))
        codes_to_refresh = materialize(
            candidate_codes.join(
                stored_results.filter("source != 'lookup'"), "mst", "left_anti"
            )
        )
        run_concurrently(
            lambda: _upsert_changed_results(
                self.store,
                stored_results,
                lookups.lookup_results(merged_fetches, codes_to_refresh),
                "lookup",
            ),
            lambda: upsert_if_nonempty(self.fetches, merged_fetches),
            lambda: upsert_if_nonempty(self.rows, company_rows),
        )
        upsert_if_nonempty(self.codes, new_codes)


def run_live_enrichment_stream(
    row_stream: DataFrame,
    fetch_stream: DataFrame,
    output_dir: str,
    store: KeyedTable,
    trigger_interval: str | None = None,
) -> IncrementalEnrichment:
    """Maintain an `IncrementalEnrichment` in `output_dir`. Only tax codes that appear in a row are added to the store."""
    enricher = IncrementalEnrichment(output_dir, store)

    def process_batch(batch_df: DataFrame) -> None:
        company_rows = batch_df.filter("row_id IS NOT NULL").select(row_stream.columns)
        enricher.take_in(
            company_rows,
            batch_df.filter("fetch_id IS NOT NULL").select(fetch_stream.columns),
        )

    run_stream(
        union_by_name(row_stream, fetch_stream),
        output_dir,
        process_batch,
        trigger_interval,
    )
    return enricher


def _get_distinct_tax_codes(*dfs: DataFrame) -> DataFrame:
    return union_by_name(*dfs).select("mst").distinct()


def _upsert_changed_results(
    store: KeyedTable, stored_results: DataFrame, new_results: DataFrame, source: str
) -> None:
    changed_results = enrichment.upsert_results(stored_results, new_results).filter(
        "action IN ('inserted', 'updated')"
    )
    upsert_if_nonempty(
        store, materialize(enrichment.with_source(changed_results, source))
    )
