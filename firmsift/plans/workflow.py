"""End-to-end workflow with three stages: per-page export, merge and enrichment."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmsift.operators.numbering import number_rows
from firmsift.operators.sheet_columns import (
    DISPLAY_NAMES,
    ENRICHED_NAMES,
    require_columns,
    string_schema,
    with_internal_names,
)
from firmsift.plans.enrich import DEFAULT_SAVE_EVERY, enrich_table
from firmsift.plans.job import JobResult, finish_job, save
from firmsift.plans.page_export import PageOutputs, export_pages
from firmsift.settings import ALL_PAGES, DEFAULT_DIRECTORY, Directory, PageRange
from firmsift.sources.files import join_path
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.sinks import read_table, write_table
from firmsift.sources.versions import get_latest_version

_MERGED_SCHEMA = (
    f"row_no bigint, page_source int, {string_schema(DISPLAY_NAMES.values())}"
)
_ENRICHED_SCHEMA = f"{_MERGED_SCHEMA}, {string_schema(ENRICHED_NAMES.values())}"


def run_workflow(
    listing_fetches: DataFrame,
    detail_fetches: DataFrame,
    lookup_fetches: DataFrame,
    output: str,
    store: KeyedTable,
    directory: Directory = DEFAULT_DIRECTORY,
    pages: PageRange = ALL_PAGES,
    save_every: int = DEFAULT_SAVE_EVERY,
) -> JobResult:
    """Write `by_page`, `merged` and `enriched` to `output`, with each stage reading the previous stage's output.

    The output folder identifies the run. Calling again with the same folder resumes at the first incomplete stage,
    or raises `ValueError` if the month, site, zone pattern or page range differs. The report has an entry for each
    stage that ran.
    """
    spark = listing_fetches.sparkSession
    by_page_path, merged_path, enriched_path = (
        join_path(output, stage) for stage in ("by_page", "merged", "enriched")
    )
    page_outputs = PageOutputs(spark, by_page_path)
    _register_run_settings(
        spark,
        join_path(output, "settings"),
        asdict(directory) | {"first": pages.first, "last": pages.last},
    )
    report = {}

    if not page_outputs.ledger.exists():
        report["by_page"] = export_pages(
            listing_fetches, detail_fetches, by_page_path, directory, pages
        ).report

    if report or not get_latest_version(spark, merged_path):
        _validate_written_columns(spark, page_outputs.pages.path)
        page_rows = page_outputs.pages.read().drop("output_name")
        renamed_df = page_rows.withColumnsRenamed(
            {"page_no": "page_source", "row_no": "row_in_page"}
        )
        report |= save(
            number_rows(renamed_df, ["page_source", "row_in_page"]).drop("row_in_page"),
            output,
            "merged",
        )

    if report or not get_latest_version(spark, join_path(enriched_path, "companies")):
        _validate_written_columns(spark, merged_path)
        merged_df = read_table(spark, merged_path, _MERGED_SCHEMA)
        report["enriched"] = enrich_table(
            merged_df, lookup_fetches, enriched_path, store, save_every
        ).report

    enriched_df = read_table(
        spark, join_path(enriched_path, "companies"), _ENRICHED_SCHEMA
    )
    return finish_job("workflow", with_internal_names(enriched_df), report)


def _register_run_settings(spark: SparkSession, path: str, settings: dict) -> None:
    """Save the settings of a new run, or validate that a resumed run's settings match the saved ones."""
    if not get_latest_version(spark, path):
        write_table(
            spark.range(0, 1, numPartitions=1).select(
                F.lit(json.dumps(settings)).alias("settings")
            ),
            path,
        )
        return
    saved = json.loads(read_table(spark, path, "settings string").first().settings)
    if mismatches := [
        f"{name} {saved.get(name)!r}"
        for name, value in settings.items()
        if saved.get(name) != value
    ]:
        raise ValueError(
            f"the output folder belongs to a run with {', '.join(mismatches)}; use another folder"
        )


def _validate_written_columns(spark: SparkSession, path: str) -> None:
    """Check required columns against the files' schema, as an explicit schema would fill missing ones with nulls."""
    require_columns(read_table(spark, path))
