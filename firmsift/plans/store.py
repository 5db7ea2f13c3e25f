"""The lookup result store and its maintenance jobs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import checkpoints, enrichment
from firmsift.operators.lookups import RESULT_COLUMNS
from firmsift.plans.job import (
    JobResult,
    finish_job,
    save,
    run_concurrently,
    collect_aggregates,
)
from firmsift.sources.files import exists, join_path, read_text_files
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.plain_table import MANIFEST_FILE, PlainTable
from firmsift.sources.scratch import materialize
from firmsift.sources.versions import get_latest_version, write_version

DOCUMENT_BYTES = 8 * 1024**2

_STORE_SCHEMA = (
    "mst string, source string, status string, industry string, industry_codes string"
)
_JSON_BYTES_PER_ENTRY = 52


def open_store(
    spark: SparkSession, path: str, start_from: DataFrame | None = None
) -> KeyedTable:
    """Open the store at `path`, keyed by tax code. A new store is seeded from `start_from` if given.

    Each entry records its `source`, so a restarted run produces the same report as an uninterrupted one.
    """
    if exists(spark, join_path(path, MANIFEST_FILE)):
        raise ValueError(
            f"{path} holds a plain table; start a new store from it instead"
        )
    store = KeyedTable(spark, path, "mst", _STORE_SCHEMA)
    if start_from is not None and not store.exists():
        store.replace(enrichment.with_source(start_from, "store"))
    return store


def open_plain_store(
    spark: SparkSession, path: str, start_from: DataFrame | None = None
) -> PlainTable:
    """Open a store like `open_store`, for append-only jobs: plain files with no duplicates or version history."""
    if get_latest_version(spark, path):
        raise ValueError(
            f"{path} holds a keyed table; publish it and start a new store from that instead"
        )
    store = PlainTable(spark, path, _STORE_SCHEMA, key="mst")
    if start_from is not None and not store.n_saves():
        store.overwrite(enrichment.with_source(start_from, "store"))
    return store


def read_checkpoint_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read each folder's JSON files or latest exported checkpoint into the `checkpoint_files` schema."""
    paths = [get_latest_version(spark, folder) or folder for folder in folders]
    return read_text_files(spark, paths, r"\.json\z|\Apart-").selectExpr(
        "file_id AS checkpoint_id",
        "concat(source_dir, '/', file_name) AS file_path",
        "modified_at AS saved_at",
        "content",
    )


def import_checkpoints(files: DataFrame, output: str) -> JobResult:
    """Read all checkpoint entries. Unreadable files are skipped and listed in `output/unreadable_checkpoints`."""
    parsed = materialize(checkpoints.read_checkpoints(files))
    report = run_concurrently(
        lambda: save(
            checkpoints.unreadable_checkpoints(parsed), output, "unreadable_checkpoints"
        ),
        lambda: collect_aggregates(
            parsed,
            n_readable="count(entries)",
            n_unreadable="count_if(entries IS NULL)",
        ),
    )
    entries = checkpoints.explode_checkpoint_entries(
        parsed, "checkpoint_id", "saved_at"
    )
    return finish_job(
        "checkpoint import",
        entries.select("checkpoint_id", "mst", "saved_at", *RESULT_COLUMNS),
        report,
    )


def upsert_checkpoints(store: KeyedTable, files: DataFrame, output: str) -> JobResult:
    """Atomically upsert the latest checkpoint entry for each tax code into the store."""
    imported = import_checkpoints(files, output)
    merged = materialize(
        enrichment.merge_checkpoint_entries(store.read(), imported.rows)
    )
    report = run_concurrently(
        lambda: store.replace(
            enrichment.with_source(
                merged.filter("action IN ('inserted', 'updated')"), "checkpoint"
            )
        ),
        lambda: _count_by_value(
            merged, "action", ("inserted", "updated", "unchanged", "kept")
        ),
    )
    return finish_job("store upsert", merged, imported.report | report)


def retry_lookups(
    store: KeyedTable,
    lookup_fetches: DataFrame,
    reopen: Sequence[str] = (enrichment.FAILED_STATUS,),
) -> JobResult:
    """Update entries whose status starts with a prefix in `reopen` with the results from `lookup_fetches`."""
    outcomes = materialize(
        enrichment.get_retry_results(store.read(), lookup_fetches, reopen)
    )
    report = run_concurrently(
        lambda: store.replace(
            enrichment.with_source(
                outcomes.filter("outcome != 'not_retried'"), "lookup"
            )
        ),
        lambda: _count_by_value(
            outcomes, "outcome", ("resolved", "failed_again", "not_retried")
        ),
    )
    return finish_job("lookup retry", outcomes, report)


def export_checkpoint(
    results: DataFrame, folder: str, document_bytes: int = DOCUMENT_BYTES
) -> str:
    """Write the results to a new subfolder as JSON files of about `document_bytes` each, and return its path.

    Earlier checkpoints in `folder` are not modified, so the latest completed one is always readable.
    """
    entry_size_expr = f"octet_length(concat_ws('', mst, {', '.join(RESULT_COLUMNS)})) + {_JSON_BYTES_PER_ENTRY}"
    n_bytes = collect_aggregates(
        results, n_bytes=f"coalesce(sum({entry_size_expr}), 0)"
    )["n_bytes"]
    if n_bytes:
        documents = checkpoints.build_checkpoint_documents(
            results, math.ceil(n_bytes / document_bytes)
        )
    else:
        documents = results.sparkSession.sql("SELECT '{}' AS content")
    return write_version(
        documents, folder, "checkpoint", "text", maxRecordsPerFile=1, compression="none"
    )


def load_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Load the results from the latest completed checkpoint that `export_checkpoint` wrote to `folder`."""
    latest_path = get_latest_version(spark, folder)
    if latest_path is None:
        raise FileNotFoundError(f"no finished checkpoint in {folder}")
    documents = spark.read.text(latest_path, wholetext=True).toDF("content")
    return checkpoints.explode_checkpoint_entries(
        checkpoints.parse_checkpoints(documents)
    )


def _count_by_value(
    df: DataFrame, column: str, values: Sequence[str]
) -> dict[str, int]:
    return collect_aggregates(
        df, **{f"n_{value}": f"count_if({column} = '{value}')" for value in values}
    )
