"""Streaming jobs that update the merged and enriched company tables as sheets and company rows arrive."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame

from firmsift.operators import enrichment, lookups, sheets
from firmsift.operators.sheet_columns import EXPORT_COLUMNS, string_schema
from firmsift.plans.enrich import look_up_missing
from firmsift.plans.job import run_concurrently
from firmsift.sources.files import join_path
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.scratch import materialize
from firmsift.sources.tables import COMPANY_ROWS, repartition_small_scan
from firmsift.streaming.runner import KeyedLog, run_stream

_FILE_SCHEMA = "file_id bigint, source_dir string, file_name string"
_LATEST_FILE_SCHEMA = f"page_no int, {_FILE_SCHEMA}, modified_at timestamp"
_MERGED_SCHEMA = (
    f"page_source int, record_no int, file_id bigint, {string_schema(EXPORT_COLUMNS)}"
)
_ENRICHED_SCHEMA = f"{COMPANY_ROWS.schema}, {string_schema(['mst', 'source', *lookups.RESULT_COLUMNS])}"


def run_merge_stream(
    file_stream: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> KeyedTable:
    """Keep `output/companies`, in which a page's newest file replaces its rows, and `output/unreadable_files`.

    The winning files are listed in a table of their own, because one that gives no rows still blocks older ones.
    """
    spark = file_stream.sparkSession
    merged_table = KeyedTable(
        spark, join_path(output_dir, "companies"), "page_source", _MERGED_SCHEMA
    )
    latest_file_table = KeyedTable(
        spark, join_path(output_dir, "winners"), "page_no", _LATEST_FILE_SCHEMA
    )
    unreadable_table = KeyedTable(
        spark,
        join_path(output_dir, "unreadable_files"),
        "file_id",
        f"{_FILE_SCHEMA}, reason string",
    )

    def process_batch(batch_df: DataFrame) -> None:
        parsed_files = materialize(
            sheets.parse_sheets(repartition_small_scan(batch_df)).drop(
                "content", "written"
            )
        )
        latest_files = sheets.newest_files(sheets.page_files(parsed_files))
        changed_files = materialize(
            latest_file_table.beaten_by(latest_files, sheets.FILE_ORDER, operator.lt)
        )
        files_by_source = changed_files.withColumnRenamed("page_no", "page_source")
        run_concurrently(
            lambda: merged_table.replace(
                sheets.sheet_records(files_by_source, "page_source", "file_id").drop(
                    "extras"
                ),
                files_by_source,
            ),
            lambda: unreadable_table.replace(sheets.unreadable_files(parsed_files)),
        )
        latest_file_table.replace(
            changed_files.select(
                "page_no", "file_id", "source_dir", "file_name", "modified_at"
            )
        )

    run_stream(file_stream, output_dir, process_batch, trigger_interval)
    return merged_table


def run_enrichment_stream(
    row_stream: DataFrame,
    lookup_fetches: DataFrame,
    output_dir: str,
    store: KeyedTable,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Upsert enriched rows into `output_dir/companies` and add the results for new tax codes to the store.

    Each micro-batch reads the store once, pruned to its tax codes' buckets, and writes to it only if it has new results.
    """
    enriched_table = KeyedTable(
        row_stream.sparkSession,
        join_path(output_dir, "companies"),
        "row_id",
        _ENRICHED_SCHEMA,
    )
    lookup_log = KeyedLog(lookup_fetches, "mst", lookups.deciding_fetches)

    def process_batch(batch_df: DataFrame) -> None:
        results = look_up_missing(batch_df, lookup_log.rows, store).rows
        enriched_table.replace(
            enrichment.attach_results(batch_df, results).select(
                *batch_df.columns, "enrichment.*"
            )
        )

    run_stream(row_stream, output_dir, process_batch, trigger_interval)
    return enriched_table
