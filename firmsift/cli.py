"""The command line: one subcommand per job. Each prints its report as JSON."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import completion, listings, pacing
from firmsift.operators.enrichment import FAILED_STATUS
from firmsift.plans import (
    catalogues,
    delivery,
    merge,
    publish,
    refilter,
    snapshots,
    store,
)
from firmsift.plans.enrich import DEFAULT_SAVE_EVERY, enrich_table
from firmsift.plans.month_export import export_month
from firmsift.plans.page_export import export_pages
from firmsift.plans.refresh import redeliver
from firmsift.plans.workflow import run_workflow
from firmsift.queries import QUERIES
from firmsift.session import build_session
from firmsift.settings import DEFAULT_DIRECTORY, Directory, PageRange
from firmsift.sources import tables
from firmsift.sources.files import join_path
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.sinks import FORMATS, read_table, write_table
from firmsift.streaming import companies, crawl, exports
from firmsift.streaming.pages import run_live_page_export_stream
from firmsift.streaming.results import (
    run_checkpoint_import_stream,
    run_live_enrichment_stream,
)

Report = dict[str, Any]
Handler = Callable[[SparkSession, Namespace], Report]

_OPTIONS: dict[str, dict[str, Any]] = {
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of: " + ", ".join(QUERIES),
    },
    "folder": {"help": "folder of page_NNN.csv files"},
    "table": {
        "help": "folder of a keyed table: the store, a run's pages, or what a stream maintains"
    },
    "folders": {"nargs": "+", "help": "folders to read"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--input": {"required": True, "help": "company table or sheet"},
    "--output": {"required": True, "help": "folder for the results"},
    "--report": {
        "help": "folder for the tables of outcomes (default: _report in the folder)"
    },
    "--store": {
        "required": True,
        "help": "folder of the working store of lookup results; made if absent",
    },
    "--start-from": {"help": "Parquet table of results with which a new store starts"},
    "--cutoff": {
        "type": datetime.fromisoformat,
        "help": "use only fetches before this time, in UTC unless it says",
    },
    "--changes": {
        "help": "folder for each run's changes (default: the output's path with _changes added)"
    },
    "--source-dirs": {"nargs": "+", "help": "run folders to use (default: all)"},
    "--month": {
        "default": DEFAULT_DIRECTORY.month,
        "help": "MM/YYYY (default: %(default)s)",
    },
    "--site-root": {
        "default": DEFAULT_DIRECTORY.site_root,
        "help": "the directory's URL (default: %(default)s)",
    },
    "--zone-pattern": {
        "default": DEFAULT_DIRECTORY.zone_pattern,
        "help": "regular expression for zone addresses",
    },
    "--start-page": {"type": int, "help": "first listing page"},
    "--end-page": {"type": int, "help": "last listing page"},
    "--max-pages": {"type": int, "help": "highest listing page allowed"},
    "--save-every": {
        "type": int,
        "default": DEFAULT_SAVE_EVERY,
        "help": "lookups between two saves of the store",
    },
    "--reopen": {
        "nargs": "+",
        "default": [FAILED_STATUS],
        "help": "how the statuses to retry start",
    },
    "--keep": {
        "type": int,
        "help": "how many of this run's superseded saves to keep (default: all)",
    },
    "--compact": {
        "action": "store_true",
        "help": "first merge the table's saves into one",
    },
    "--rate": {
        "type": float,
        "default": pacing.REQUESTS_PER_SECOND,
        "help": "allowed requests per second",
    },
    "--min-interval": {
        "type": float,
        "default": pacing.MIN_INTERVAL_SECONDS,
        "help": "least seconds between requests",
    },
    "--input-format": {"choices": FORMATS, "default": "parquet"},
    "--format": {"choices": FORMATS, "default": "parquet"},
    "--resume": {
        "action": "store_true",
        "help": "skip the finished pages that have no better fetch",
    },
    "--sheets": {
        "action": "store_true",
        "help": "also write page_NNN.csv for each page",
    },
    "--batch-bytes": {
        "type": int,
        "default": tables.DEFAULT_BATCH_BYTES,
        "help": "size of a batch's input files",
    },
    "--every": {
        "help": "keep running with this interval, such as '5 minutes' (default: stop when up to date)"
    },
}
_DIRECTORY_OPTIONS = ("--month", "--site-root", "--zone-pattern")
_PAGE_OPTIONS = ("--start-page", "--end-page", "--max-pages")
_STORE_OPTIONS = ("--store", "--start-from")
_STREAM_OPTIONS = ("--data", "--output", "--every", "--batch-bytes")
_COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="firmsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    try:
        report = args.handler(build_session(), args)
    except (ValueError, FileNotFoundError, PySparkException) as error:
        parser.exit(1, f"firmsift: {error}\n")
    print(json.dumps(report, ensure_ascii=False, indent=2))


def _command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _build_directory(args: Namespace) -> Directory:
    return Directory(args.month, args.site_root, args.zone_pattern)


def _build_page_range(args: Namespace) -> PageRange:
    return PageRange(args.start_page, args.end_page, args.max_pages)


def _open_store(spark: SparkSession, args: Namespace) -> KeyedTable:
    return store.open_store(spark, args.store, _read_initial_results(spark, args))


def _read_initial_results(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        read_table(spark, args.start_from, tables.LOOKUP_STORE.schema)
        if args.start_from
        else None
    )


def _read_fetch_logs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    listing_fetches = tables.LISTING_FETCHES.read_spread(spark, args.data)
    return listing_fetches, tables.DETAIL_FETCHES.read_spread(
        spark, args.data, "detail_url"
    )


def _read_stream(
    table: tables.Table, spark: SparkSession, args: Namespace
) -> DataFrame:
    return table.stream(spark, args.data, args.batch_bytes)


@_command("month-export", "--data", "--output", *_DIRECTORY_OPTIONS, *_PAGE_OPTIONS)
def _run_month_export(spark: SparkSession, args: Namespace) -> Report:
    """Export the month's companies that may lie in industrial zones as one sorted sheet."""
    return export_month(
        *_read_fetch_logs(spark, args),
        args.output,
        _build_directory(args),
        _build_page_range(args),
    ).report


@_command(
    "page-export",
    "--data",
    "--output",
    *_DIRECTORY_OPTIONS,
    *_PAGE_OPTIONS,
    "--resume",
    "--sheets",
)
def _run_page_export(spark: SparkSession, args: Namespace) -> Report:
    """Export each listing page's confirmed zone companies, replacing only the pages in the range."""
    fetch_logs = _read_fetch_logs(spark, args)
    return export_pages(
        *fetch_logs,
        args.output,
        _build_directory(args),
        _build_page_range(args),
        args.resume,
        args.sheets,
    ).report


@_command("merge", "folders", "--output", "--format")
def _merge(spark: SparkSession, args: Namespace) -> Report:
    """Merge folders of page_NNN.csv files, using the newest file of each page."""
    return merge.merge_folders(spark, args.folders, args.output, args.format).report


@_command("merge-stored", "--data", "--source-dirs", "--output", "--format")
def _merge_stored_sheets(spark: SparkSession, args: Namespace) -> Report:
    """Merge the sheets stored in the page_files table, using the newest file of each page."""
    files = tables.PAGE_FILES.read(spark, args.data)
    return merge.merge_sheets(files, args.output, args.source_dirs, args.format).report


@_command("refilter", "folder", *_PAGE_OPTIONS, "--zone-pattern", "--report")
def _refilter(spark: SparkSession, args: Namespace) -> Report:
    """Rewrite a folder's page_NNN.csv files in place, keeping only companies in industrial zones."""
    report_dir = args.report or join_path(args.folder, "_report")
    return refilter.refilter_folder(
        spark, args.folder, report_dir, _build_page_range(args), args.zone_pattern
    ).report


@_command(
    "enrich",
    "--input",
    "--input-format",
    "--data",
    *_STORE_OPTIONS,
    "--save-every",
    "--output",
    "--format",
)
def _enrich(spark: SparkSession, args: Namespace) -> Report:
    """Add main and registered industries to a company table, resuming from the store."""
    company_rows = read_table(spark, args.input, file_format=args.input_format)
    fetches = tables.LOOKUP_FETCHES.read(spark, args.data)
    return enrich_table(
        company_rows,
        fetches,
        args.output,
        _open_store(spark, args),
        args.save_every,
        args.format,
    ).report


@_command(
    "workflow",
    "--data",
    "--output",
    *_STORE_OPTIONS,
    *_DIRECTORY_OPTIONS,
    *_PAGE_OPTIONS,
    "--save-every",
)
def _run_workflow(spark: SparkSession, args: Namespace) -> Report:
    """Export page by page, merge and enrich, going on at the first unfinished stage."""
    fetch_logs = *_read_fetch_logs(spark, args), tables.LOOKUP_FETCHES.read(
        spark, args.data
    )
    return run_workflow(
        *fetch_logs,
        args.output,
        _open_store(spark, args),
        _build_directory(args),
        _build_page_range(args),
        args.save_every,
    ).report


@_command(
    "deliver",
    "--data",
    "--output",
    *_STORE_OPTIONS,
    "--cutoff",
    "--changes",
    *_DIRECTORY_OPTIONS,
    *_PAGE_OPTIONS,
    "--format",
)
def _deliver(spark: SparkSession, args: Namespace) -> Report:
    """Deliver the month's enriched companies at the same path as last time, and list what has changed since."""
    fetch_logs = *_read_fetch_logs(spark, args), tables.LOOKUP_FETCHES.read(
        spark, args.data
    )
    lookup_store = store.open_plain_store(
        spark, args.store, _read_initial_results(spark, args)
    )
    settings = (
        args.cutoff,
        _build_directory(args),
        _build_page_range(args),
        args.format,
        args.changes,
    )
    return redeliver(*fetch_logs, args.output, lookup_store, *settings).report


@_command("displaced", "--data", "--output", *_DIRECTORY_OPTIONS, "--format")
def _recover_displaced_companies(spark: SparkSession, args: Namespace) -> Report:
    """Recover the companies that dropped off the accepted pages because the list shifted."""
    listing_fetches, detail_fetches = _read_fetch_logs(spark, args)
    listing_pages = listings.parse_listing_pages(
        listing_fetches, _build_directory(args)
    )
    displaced_companies = completion.recover_displaced(
        listing_pages, detail_fetches, _build_directory(args)
    )
    return {"companies": write_table(displaced_companies, args.output, args.format)}


@_command("zones", "--data", "--output", "--zone-pattern")
def _export_zones(spark: SparkSession, args: Namespace) -> Report:
    """Write the directory of named industrial zones with their companies."""
    company_rows = tables.COMPANY_ROWS.read(spark, args.data)
    return catalogues.build_zone_directory(
        company_rows, args.output, args.zone_pattern
    ).report


@_command("industries", "--data", *_STORE_OPTIONS, "--output")
def _export_industries(spark: SparkSession, args: Namespace) -> Report:
    """Write one row per company and registered industry, and the catalogue of industry codes."""
    inputs = (
        table.read(spark, args.data)
        for table in (tables.COMPANY_ROWS, tables.LOOKUP_FETCHES)
    )
    return catalogues.build_industry_tables(
        *inputs, _open_store(spark, args), args.output
    ).report


@_command("sheet", "--input", "--input-format", "--output")
def _export_sheet(spark: SparkSession, args: Namespace) -> Report:
    """Write a company table as sorted CSV files with the eleven display columns."""
    company_rows = read_table(spark, args.input, file_format=args.input_format)
    return {"companies": delivery.write_company_sheet(company_rows, args.output)}


@_command("capital", "--data", "--output")
def _extract_capital(spark: SparkSession, args: Namespace) -> Report:
    """Read industry and charter capital for each tax code searched on the portal."""
    return snapshots.look_up_capital(
        tables.PORTAL_FETCHES.read(spark, args.data), args.output
    ).report


@_command("import-checkpoints", "folders", *_STORE_OPTIONS, "--output")
def _import_checkpoints(spark: SparkSession, args: Namespace) -> Report:
    """Merge folders of JSON checkpoints into the store."""
    files = store.read_checkpoint_folders(spark, args.folders)
    return store.upsert_checkpoints(_open_store(spark, args), files, args.output).report


@_command("export-checkpoint", *_STORE_OPTIONS, "--output")
def _export_checkpoint(spark: SparkSession, args: Namespace) -> Report:
    """Save the store as JSON checkpoints."""
    return {
        "checkpoint": store.export_checkpoint(
            _open_store(spark, args).read(), args.output
        )
    }


@_command("retry", "--data", *_STORE_OPTIONS, "--reopen")
def _retry_failed_lookups(spark: SparkSession, args: Namespace) -> Report:
    """Replace the store's failed lookups by the results of newer pages."""
    return store.retry_lookups(
        _open_store(spark, args),
        tables.LOOKUP_FETCHES.read(spark, args.data),
        args.reopen,
    ).report


@_command("publish", "table", "--output", "--format", "--compact")
def _publish_table(spark: SparkSession, args: Namespace) -> Report:
    """Write the current rows of any keyed table as plain files."""
    table = KeyedTable.open(spark, args.table)
    if args.compact:
        table.compact()
    return publish.publish_rows(table.read(), args.output, args.format).report


@_command("publish-store", "--data", *_STORE_OPTIONS, "--output", "--format", "--keep")
def _publish_store(spark: SparkSession, args: Namespace) -> Report:
    """Bring the store up to date with checkpoints and lookups, compact it and write it as plain files."""
    input_tables = tables.CHECKPOINT_FILES, tables.COMPANY_ROWS, tables.LOOKUP_FETCHES
    inputs = (table.read(spark, args.data) for table in input_tables)
    return publish.refresh_and_publish_store(
        _open_store(spark, args), *inputs, args.output, args.format, args.keep
    ).report


@_command("profiles", "--data", *_STORE_OPTIONS, "--output")
def _export_profiles(spark: SparkSession, args: Namespace) -> Report:
    """Write one profile per company, with its industry and charter capital from both lookup sites."""
    input_tables = tables.COMPANY_ROWS, tables.LOOKUP_FETCHES, tables.PORTAL_FETCHES
    inputs = (table.read(spark, args.data) for table in input_tables)
    return publish.build_profiles(*inputs, _open_store(spark, args), args.output).report


@_command("pacing", "--data", "--output", "--format", "--rate", "--min-interval")
def _report_rate_violations(spark: SparkSession, args: Namespace) -> Report:
    """Count hour by hour the requests to the directory that came too soon."""
    fetch_logs = (
        table.read(spark, args.data)
        for table in (tables.LISTING_FETCHES, tables.DETAIL_FETCHES)
    )
    return {
        "hours": write_table(
            pacing.summarize_hourly_pacing(*fetch_logs, args.rate, args.min_interval),
            args.output,
            args.format,
        )
    }


@_command("query", "name", "--data", "--output", "--format")
def _run_query(spark: SparkSession, args: Namespace) -> Report:
    """Run one of the ready-made queries and write its result."""
    return {
        args.name: write_table(
            QUERIES[args.name](spark, args.data), args.output, args.format
        )
    }


@_command("follow-month-export", *_STREAM_OPTIONS, *_DIRECTORY_OPTIONS)
def _stream_month_export(spark: SparkSession, args: Namespace) -> Report:
    """Keep the month's company table current while fetches arrive."""
    fetch_logs = _read_stream(tables.LISTING_FETCHES, spark, args), _read_stream(
        tables.DETAIL_FETCHES, spark, args
    )
    return {
        "companies": exports.run_month_export_stream(
            *fetch_logs, args.output, _build_directory(args), args.every
        ).path
    }


@_command("follow-page-export", *_STREAM_OPTIONS, *_DIRECTORY_OPTIONS, "--sheets")
def _stream_page_export(spark: SparkSession, args: Namespace) -> Report:
    """Keep the per-page outputs current while listing fetches arrive."""
    fetch_logs = _read_stream(
        tables.LISTING_FETCHES, spark, args
    ), tables.DETAIL_FETCHES.read(spark, args.data)
    outputs = exports.run_page_export_stream(
        *fetch_logs, args.output, _build_directory(args), args.sheets, args.every
    )
    return {"pages": outputs.pages.path}


@_command("follow-pages", *_STREAM_OPTIONS, *_DIRECTORY_OPTIONS, "--sheets")
def _stream_pages(spark: SparkSession, args: Namespace) -> Report:
    """Keep the per-page outputs current while both listing and detail fetches arrive."""
    fetch_logs = _read_stream(tables.LISTING_FETCHES, spark, args), _read_stream(
        tables.DETAIL_FETCHES, spark, args
    )
    return {
        "pages": run_live_page_export_stream(
            *fetch_logs, args.output, _build_directory(args), args.sheets, args.every
        ).pages.path
    }


@_command("follow-merge", *_STREAM_OPTIONS)
def _stream_merge(spark: SparkSession, args: Namespace) -> Report:
    """Keep the merged table current while sheets arrive."""
    files = _read_stream(tables.PAGE_FILES, spark, args)
    return {
        "companies": companies.run_merge_stream(files, args.output, args.every).path
    }


@_command("follow-enrich", *_STREAM_OPTIONS, *_STORE_OPTIONS)
def _stream_enrich(spark: SparkSession, args: Namespace) -> Report:
    """Enrich company rows as they arrive."""
    company_rows = _read_stream(tables.COMPANY_ROWS, spark, args)
    fetches = tables.LOOKUP_FETCHES.read(spark, args.data)
    return {
        "companies": companies.run_enrichment_stream(
            company_rows, fetches, args.output, _open_store(spark, args), args.every
        ).path
    }


@_command("follow-lookups", *_STREAM_OPTIONS, *_STORE_OPTIONS, "--format")
def _stream_lookups(spark: SparkSession, args: Namespace) -> Report:
    """Keep the store current while company rows and lookups arrive; once up to date, write the enriched table."""
    input_streams = _read_stream(tables.COMPANY_ROWS, spark, args), _read_stream(
        tables.LOOKUP_FETCHES, spark, args
    )
    enriched_view = run_live_enrichment_stream(
        *input_streams, args.output, _open_store(spark, args), args.every
    )
    return {
        "companies": write_table(
            enriched_view.read(), join_path(args.output, "companies"), args.format
        )
    }


@_command("follow-checkpoints", *_STREAM_OPTIONS, *_STORE_OPTIONS)
def _stream_checkpoints(spark: SparkSession, args: Namespace) -> Report:
    """Merge other workers' checkpoints into the store as they arrive."""
    files = _read_stream(tables.CHECKPOINT_FILES, spark, args)
    return {
        "winners": run_checkpoint_import_stream(
            files, args.output, _open_store(spark, args), args.every
        ).path
    }


@_command("follow-details", *_STREAM_OPTIONS, *_DIRECTORY_OPTIONS)
def _stream_details(spark: SparkSession, args: Namespace) -> Report:
    """Keep the latest record of each company while its pages arrive."""
    fetches = _read_stream(tables.DETAIL_FETCHES, spark, args)
    return {
        "records": crawl.run_company_details_stream(
            fetches, args.output, _build_directory(args), args.every
        ).path
    }


@_command("follow-frontier", *_STREAM_OPTIONS, *_DIRECTORY_OPTIONS)
def _stream_frontier(spark: SparkSession, args: Namespace) -> Report:
    """Queue the company pages worth fetching while listing pages arrive."""
    fetches = _read_stream(tables.LISTING_FETCHES, spark, args)
    return {
        "queue": crawl.run_link_frontier_stream(
            fetches, args.output, _build_directory(args), args.every
        ).path
    }


@_command("follow-health", *_STREAM_OPTIONS)
def _stream_health(spark: SparkSession, args: Namespace) -> Report:
    """Count failures and throttling per hour while detail fetches arrive."""
    fetches = _read_stream(tables.DETAIL_FETCHES, spark, args)
    return {
        "hours": crawl.run_fetch_health_stream(fetches, args.output, args.every).path
    }
