"""Enrich company rows with industries by tax code, looking up each code once and resuming from the store."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.operators import enrichment, lookups
from firmsift.operators.companies import with_tax_code_key
from firmsift.operators.joins import lookup_join
from firmsift.operators.rows import union_by_name
from firmsift.operators.sheet_columns import ENRICHED_NAMES
from firmsift.plans.job import JobResult, finish_job, save, collect_aggregates
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.plain_table import PlainTable
from firmsift.sources.scratch import materialize, new_scratch_path

# Each save triggers a Spark job, so the interval should be large enough to keep a cluster busy.
DEFAULT_SAVE_EVERY = 50_000_000


def enrich_table(
    rows: DataFrame,
    lookup_fetches: DataFrame,
    output: str,
    store: KeyedTable,
    save_every: int = DEFAULT_SAVE_EVERY,
    file_format: str = "parquet",
) -> JobResult:
    """Overwrite `output/companies` with all input rows and columns plus the two industry columns.

    Stored results are reused, including errors. Other tax codes are looked up in the logged searches and saved to
    the store in batches of `save_every`, so a restart reprocesses at most one batch. CSV output preserves the row
    order of the input files. The returned rows include an `enrichment` struct with their source and status.
    """
    lookup_result = look_up_missing(rows, lookup_fetches, store, save_every)
    join_results = (
        _join_preserving_order if file_format == "csv" else enrichment.attach_results
    )
    enriched = materialize(join_results(rows, lookup_result.rows))
    industry_cols = {
        display: F.col(f"enrichment.{name}") for name, display in ENRICHED_NAMES.items()
    }
    report = lookup_result.report | save(
        enriched.withColumns(industry_cols).drop("enrichment"),
        output,
        "companies",
        file_format,
    )
    return finish_job("enrichment", enriched, report)


def look_up_missing(
    rows: DataFrame,
    lookup_fetches: DataFrame | Callable[[DataFrame], DataFrame],
    store: KeyedTable | PlainTable,
    save_every: int = DEFAULT_SAVE_EVERY,
    source: str = "lookup",
) -> JobResult:
    """Look up tax codes missing from the store, save the results tagged with `source`, and report the code counts.

    Returns one row per code with its result, marked 'pending' if it was never searched. The store is read once, for
    these codes only. `lookup_fetches` is either a fetch log or a function that returns the fetches for given codes.
    """
    enrichment.validate_save_interval(save_every)
    codes = materialize(
        with_tax_code_key(rows, "_key")
        .filter("_key IS NOT NULL")
        .selectExpr("_key AS mst")
        .distinct()
    )
    with_stored = materialize(codes.join(store.read(codes), "mst", "left"))
    counts = collect_aggregates(
        with_stored,
        n_distinct="count(*)",
        n_stored="count(source)",
        n_remaining="count_if(source IS NULL)",
    )
    if not counts["n_remaining"]:
        return JobResult(with_stored, counts)
    missing_codes = with_stored.filter("source IS NULL").select("mst")
    saved_batches = []
    fetches = (
        lookup_fetches
        if isinstance(lookup_fetches, DataFrame)
        else lookup_fetches(missing_codes)
    )
    for results in _iter_lookup_batches(
        missing_codes, counts["n_remaining"], fetches, save_every
    ):
        saved_batches.append(materialize(enrichment.with_source(results, source)))
        if not saved_batches[-1].isEmpty():
            store.add(saved_batches[-1])
    new_results = (
        missing_codes.join(union_by_name(*saved_batches), "mst", "left")
        .fillna({"source": "pending"})
        .fillna("")
    )
    return JobResult(
        with_stored.filter("source IS NOT NULL").unionByName(new_results), counts
    )


def _join_preserving_order(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Join the results and restore input file order. Row order matters to readers of a sheet, which justifies the sort."""
    position = F.struct(
        F.input_file_name(), F.input_file_block_start(), F.monotonically_increasing_id()
    )
    with_position = rows.withColumn("_place", position)
    return (
        enrichment.attach_results(with_position, results)
        .orderBy("_place")
        .drop("_place")
    )


def _iter_lookup_batches(
    keys: DataFrame, n_keys: int, fetches: DataFrame, save_every: int
) -> Iterator[DataFrame]:
    if n_keys <= save_every:
        yield lookups.lookup_results(fetches, keys)
        return
    # Partition the log by batch once to avoid a full scan for every batch.
    spark = keys.sparkSession
    batched_keys = enrichment.assign_save_batches(keys, "mst", save_every).select(
        "mst", "batch_no"
    )
    batched_fetches = lookup_join(fetches, batched_keys, "mst", "inner")
    scratch_path = new_scratch_path(spark, "queued-lookups")
    batched_fetches.hint("rebalance", "batch_no").write.partitionBy("batch_no").parquet(
        scratch_path
    )
    partitioned_fetches = spark.read.schema(batched_fetches.schema).parquet(
        scratch_path
    )
    for batch_no in range(1, math.ceil(n_keys / save_every) + 1):
        yield lookups.lookup_results(
            partitioned_fetches.filter(F.col("batch_no") == batch_no)
        )
