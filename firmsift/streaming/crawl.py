"""Streaming tables for a running crawl: the link frontier, the latest company records and fetch health metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmsift.operators import details, health, listings
from firmsift.operators.rows import FETCH_ORDER, union_by_name, deduplicate_stream
from firmsift.operators.sheet_columns import string_schema
from firmsift.plans.job import run_concurrently
from firmsift.settings import DEFAULT_DIRECTORY, Directory
from firmsift.sources.files import join_path
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.tables import repartition_small_scan
from firmsift.streaming.runner import run_stream

_FETCH_SCHEMA = "detail_url string, fetch_id bigint, fetched_at timestamp"
_RECORD_SCHEMA = f"{_FETCH_SCHEMA}, {string_schema(['heading', *details.DETAIL_LABELS])}, in_month boolean"
_FAILURE_SCHEMA = f"{_FETCH_SCHEMA}, http_status int, error string"


def run_link_frontier_stream(
    listing_stream: DataFrame,
    output_dir: str,
    directory: Directory = DEFAULT_DIRECTORY,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Maintain `output_dir/queue`: one row per company URL, added once a listing shows it may be in a zone."""
    entries = listings.explode_entries(
        listings.parse_listing_pages(listing_stream, directory), *FETCH_ORDER
    )
    candidates = listings.prefilter(entries, directory).filter("needs_detail")
    queue = (
        deduplicate_stream(
            candidates.select("detail_url", "page_no", *FETCH_ORDER),
            ["fetch_id", "detail_url"],
        )
        .groupBy("detail_url")
        .agg(
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
            F.expr("min(page_no) AS first_page"),
            F.expr("count(*) AS n_sightings"),
        )
    )
    return _sync_aggregate_to_table(
        queue, output_dir, "queue", "detail_url", trigger_interval
    )


def run_fetch_health_stream(
    detail_stream: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> KeyedTable:
    """Maintain `output_dir/hours`: failure and throttling metrics for detail fetches per UTC hour."""
    return _sync_aggregate_to_table(
        health.summarize_hourly_health(detail_stream),
        output_dir,
        "hours",
        "hour_start",
        trigger_interval,
    )


def run_company_details_stream(
    detail_stream: DataFrame,
    output_dir: str,
    directory: Directory = DEFAULT_DIRECTORY,
    trigger_interval: str | None = None,
) -> KeyedTable:
    """Maintain `output_dir/records` from each URL's latest loaded page. Failures go to `output_dir/failed_fetches`."""
    spark = detail_stream.sparkSession
    record_table = open_record_table(spark, output_dir)
    failure_table = KeyedTable(
        spark, join_path(output_dir, "failed_fetches"), "fetch_id", _FAILURE_SCHEMA
    )

    def process_batch(batch_df: DataFrame) -> None:
        run_concurrently(
            lambda: record_table.replace(
                parse_newer_records(batch_df, record_table, directory)
            ),
            lambda: failure_table.replace(
                batch_df.filter("body IS NULL").drop("body").distinct()
            ),
        )

    run_stream(detail_stream, output_dir, process_batch, trigger_interval)
    return record_table


def open_record_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the table in a job's output directory that holds the latest record for each company URL."""
    return KeyedTable(
        spark, join_path(output_dir, "records"), "detail_url", _RECORD_SCHEMA
    )


def parse_newer_records(
    detail_fetches: DataFrame, record_table: KeyedTable, directory: Directory
) -> DataFrame:
    """Parse only the pages in a batch that are newer than their stored records."""
    pages = repartition_small_scan(
        details.filter_loaded(detail_fetches).select(
            "detail_url", "fetch_id", "fetched_at", "body"
        ),
        "detail_url",
    )
    return details.with_record(
        record_table.beaten_by(details.latest_fetches(pages), FETCH_ORDER), directory
    )


def find_changed_companies(
    record_table: KeyedTable, new_records: DataFrame
) -> DataFrame:
    """Return the URLs of companies that enter or leave the target month, or remain in it with changed values."""
    before_df, after_df = (
        df.filter("in_month")
        for df in (record_table.read(keys=new_records), new_records)
    )
    return find_changed_urls(before_df, after_df, details.RECORD_COLUMNS)


def find_changed_urls(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct URLs in the symmetric difference on `columns`. Each input must be free of duplicates."""
    unmatched_df = (
        union_by_name(before_df, after_df)
        .groupBy("detail_url", *columns)
        .count()
        .filter("count = 1")
    )
    return unmatched_df.select("detail_url").distinct()


def _sync_aggregate_to_table(
    aggregate_df: DataFrame,
    output_dir: str,
    table_name: str,
    key: str,
    trigger_interval: str | None,
) -> KeyedTable:
    """Upsert a streaming aggregate into a table. Spark manages the state and emits only updated rows."""
    table = KeyedTable(
        aggregate_df.sparkSession,
        join_path(output_dir, table_name),
        key,
        aggregate_df.schema.toNullable().toDDL(),
    )
    run_stream(aggregate_df, output_dir, table.replace, trigger_interval)
    return table
