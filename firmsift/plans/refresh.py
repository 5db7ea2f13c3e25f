"""Refresh the month's enriched company export at a fixed path as the crawl progresses."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName
from firmsift.operators import changes, completion, enrichment
from firmsift.operators.sheet_columns import (
    DISPLAY_NAMES,
    ENRICHED_NAMES,
    select_export_columns,
    string_schema,
    with_internal_names,
)
from firmsift.plans.enrich import look_up_missing
from firmsift.plans.job import (
    JobResult,
    finish_job,
    run_concurrently,
    collect_aggregates,
)
from firmsift.plans.month_export import build_month_stages
from firmsift.settings import ALL_PAGES, DEFAULT_DIRECTORY, Directory, PageRange
from firmsift.sources.files import join_path
from firmsift.sources.plain_table import PlainTable
from firmsift.sources.scratch import materialize

_HEADERS = DISPLAY_NAMES | ENRICHED_NAMES
_RUN_SOURCE_PREFIX = "run "


def redeliver(
    listing_fetches: DataFrame,
    detail_fetches: DataFrame,
    lookup_fetches: DataFrame,
    output: str,
    store: PlainTable,
    cutoff: datetime | None = None,
    directory: Directory = DEFAULT_DIRECTORY,
    pages: PageRange = ALL_PAGES,
    file_format: str = "parquet",
    changes_folder: str | None = None,
) -> JobResult:
    """Overwrite `output` in place with the sorted, industry-enriched month export, retaining no earlier delivery.

    Only fetches before `cutoff` are used; a naive datetime is treated as UTC. Exported tax codes missing from the
    store are looked up and saved with the run number. Existing results are kept, including errors. Added, changed
    and removed companies are written to `run-<number>` in `changes_folder` (default: `<output>_changes`).

    All state between runs lives in `output` and the store, so an interrupted run can simply be restarted.
    Returns every company in the current or previous delivery with its `change`; removed ones keep their old values.
    """
    spark, logs = listing_fetches.sparkSession, [
        listing_fetches,
        detail_fetches,
        lookup_fetches,
    ]
    if cutoff:
        logs = [
            log.filter(
                F.col("fetched_at") < cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
            )
            for log in logs
        ]
    *crawl_logs, lookup_log = logs
    output_table = PlainTable(
        spark, output, string_schema(_HEADERS.values()), file_format
    )
    run_no = output_table.n_saves() + 1

    companies = materialize(
        select_export_columns(
            build_month_stages(*crawl_logs, directory, pages).verified.filter(
                "in_month"
            )
        )
    )
    lookup_result = look_up_missing(
        companies, lookup_log, store, source=f"{_RUN_SOURCE_PREFIX}{run_no}"
    )
    enriched_df = enrichment.attach_results(companies, lookup_result.rows).select(
        *companies.columns, "enrichment.*"
    )
    # CSV does not distinguish '' from null. A delivery has no nulls, so restore them to ''.
    previous_df = with_internal_names(output_table.read()).fillna("")
    diff_df = materialize(
        changes.compare_tables(previous_df, enriched_df.select(*_HEADERS), "detail_url")
    )

    changes_df = (
        diff_df.filter("change != 'unchanged'")
        .select("change", *_HEADERS)
        .withColumnsRenamed(_HEADERS)
    )
    changes_path = join_path(
        changes_folder or f"{join_path(output)}_changes", f"run-{run_no:06d}"
    )
    counts = run_concurrently(
        lambda: PlainTable(
            spark, changes_path, changes_df.schema, file_format
        ).overwrite(changes_df),
        lambda: collect_aggregates(
            diff_df,
            **{
                f"n_{change}": f"count_if(change = '{change}')"
                for change in changes.CHANGE_TYPES
            },
        ),
    )
    # Write the delivery last, so that the run number advances only after the lookup results and changes are saved.
    current_df = diff_df.filter("change != 'removed'").orderBy(*completion.EXPORT_ORDER)
    output_table.overwrite(current_df.select(*_HEADERS).withColumnsRenamed(_HEADERS))
    return finish_job(
        "delivery",
        diff_df,
        {"run": run_no, "companies": output, "changes": changes_path}
        | counts
        | lookup_result.report,
    )


def parse_run_number(source: ColumnOrName) -> Column:
    """Extract the run number from a store entry's `source`, or null for entries the store was seeded with."""
    return F.regexp_extract(source, rf"\A{_RUN_SOURCE_PREFIX}([0-9]+)", 1).try_cast(
        "int"
    )
