"""Company rows and the store of lookup results: what is known, what remains, and how the store changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import quoted
from firmsift.functions.text import comparable, has_text, normalize_space
from firmsift.operators.companies import get_distinct_keys, with_tax_code_key
from firmsift.operators.joins import lookup_join
from firmsift.operators.lookups import RESULT_COLUMNS, lookup_results
from firmsift.operators.numbering import number_rows
from firmsift.operators.rows import top_row_per_key, union_by_name

FAILED_STATUS = "error"
SAVE_ORDER = ("saved_at", "checkpoint_id")


def with_source(results: DataFrame, source: str) -> DataFrame:
    """Results as the working store keeps them: with where they came from, and '' for null."""
    return results.select("mst", F.lit(source).alias("source"), *RESULT_COLUMNS).fillna(
        "", list(RESULT_COLUMNS)
    )


def attach_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Add the struct `enrichment` to every row: its key `mst`, and the `source` and values of that key's result.

    Without a result the values are '' and the source is 'pending', or 'invalid' if the row has no usable code.
    """
    answers = results.select(
        F.col("mst").alias("_key"), F.struct("source", *RESULT_COLUMNS).alias("_result")
    )
    values = ", ".join(
        f"coalesce(_result.{name}, '') AS {name}" for name in RESULT_COLUMNS
    )
    source = "coalesce(_result.source, nvl2(_key, 'pending', 'invalid')) AS source"
    return lookup_join(with_tax_code_key(rows, "_key"), answers, "_key").selectExpr(
        *map(quoted, rows.columns),
        f"struct(_key AS mst, {source}, {values}) AS enrichment",
    )


def get_pending_keys(
    rows: DataFrame, store: DataFrame, save_every: int = 10
) -> DataFrame:
    """The tax codes that the store lacks, numbered in first-seen order and by the batch that will save them."""
    missing = (
        get_distinct_keys(rows)
        .select("mst", "first_row_id")
        .join(store, "mst", "left_anti")
    )
    return assign_save_batches(missing, "first_row_id", save_every).select(
        "mst", "first_row_id", "queue_no", "batch_no"
    )


def assign_save_batches(keys: DataFrame, order: str, save_every: int) -> DataFrame:
    """Add `queue_no` and `batch_no`, both from 1, with `save_every` keys to a batch."""
    validate_save_interval(save_every)
    return number_rows(keys, [order], "queue_no").selectExpr(
        "*", f"(queue_no - 1) div {save_every:d} + 1 AS batch_no"
    )


def validate_save_interval(save_every: int) -> None:
    if save_every <= 0:
        raise ValueError(f"the save interval must be positive, not {save_every}")


def summarize_progress(
    rows: DataFrame, store: DataFrame, lookup_fetches: DataFrame
) -> DataFrame:
    """Rows and tax codes by where their result comes from and by its status, as an enrichment would find them."""
    keys = with_tax_code_key(rows).groupBy("mst").count()
    looked_up = lookup_results(lookup_fetches, keys.join(store, "mst", "left_anti"))
    results = with_source(store, "store").unionByName(with_source(looked_up, "lookup"))
    outcomes = results.select(
        "mst", "source", "status", has_text("industry").alias("has_industry")
    )
    return (
        keys.join(outcomes, "mst", "left")
        .groupBy(
            F.expr("coalesce(source, nvl2(mst, 'pending', 'invalid')) AS source"),
            F.expr("coalesce(status, '') AS status"),
        )
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(mst) AS n_keys"),
            F.expr("count_if(has_industry) AS n_keys_with_industry"),
        )
    )


def get_retry_results(
    store: DataFrame,
    lookup_fetches: DataFrame,
    reopen: Sequence[str] = (FAILED_STATUS,),
) -> DataFrame:
    """The stored entries whose status starts with one of `reopen`, with what the newer pages say instead."""
    reopened = store.filter(
        reduce(or_, map(F.col("status").startswith, reopen), F.lit(False))
    )
    fresh = _pack_result_struct(lookup_results(lookup_fetches, reopened), "new")
    return reopened.join(fresh, "mst", "left").selectExpr(
        "mst",
        "status AS old_status",
        *(f"coalesce(new.{name}, {name}, '') AS {name}" for name in RESULT_COLUMNS),
        f"""CASE WHEN new IS NULL THEN 'not_retried'
                 WHEN startswith(new.status, '{FAILED_STATUS}') THEN 'failed_again'
                 ELSE 'resolved' END AS outcome""",
    )


def get_latest_checkpoint_entries(checkpoint_entries: DataFrame) -> DataFrame:
    """Each code's entry in the checkpoint that was saved last; of equal times, that with the greatest id."""
    return top_row_per_key(checkpoint_entries, ["mst"], SAVE_ORDER)


def merge_checkpoint_entries(
    store: DataFrame, checkpoint_entries: DataFrame
) -> DataFrame:
    """The store after each code's last saved entry has replaced the stored one, with the `action` that this took."""
    return upsert_results(store, get_latest_checkpoint_entries(checkpoint_entries))


def upsert_results(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """The store after taking in at most one result per code, with the `action` that this took."""
    both = _pack_result_struct(store, "old").join(
        _pack_result_struct(incoming, "new"), "mst", "full"
    )
    return both.withColumn("result", F.coalesce("new", "old")).selectExpr(
        "mst",
        "result.*",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'kept'
                WHEN new = old THEN 'unchanged'
                ELSE 'updated' END AS action""",
    )


def find_conflicting_results(
    store: DataFrame, checkpoint_entries: DataFrame
) -> DataFrame:
    """The codes for which the store and the workers hold more than one result, and which of them a merge would keep.

    A worker is a `file_path`, and only its last entry for a code counts. `stored_status` is null for a code that the
    store lacks. `loses_result` warns that someone holds an 'ok' result but the last saved one is not.
    """
    held = union_by_name(
        store, top_row_per_key(checkpoint_entries, ["mst", "file_path"], SAVE_ORDER)
    )
    by_result = (
        held.fillna("", list(RESULT_COLUMNS))
        .groupBy("mst", *RESULT_COLUMNS)
        .agg(
            F.count("file_path").alias("n_workers"),
            F.bool_or(F.isnull("file_path")).alias("is_stored"),
            F.max(F.struct(*SAVE_ORDER, "file_path", "status")).alias("last"),
        )
    )
    by_code = by_result.groupBy("mst").agg(
        F.expr("sum(n_workers) AS n_workers"),
        F.expr("count(*) AS n_results"),
        F.expr("max(status) FILTER (WHERE is_stored) AS stored_status"),
        F.expr("max(last).status AS winning_status"),
        F.expr("max(last).file_path AS winning_file"),
        F.expr("bool_or(status = 'ok') AND max(last).status != 'ok' AS loses_result"),
    )
    return by_code.filter("n_results > 1")


def compare_industries(**sources: DataFrame) -> DataFrame:
    """For each tax code that two or more sources give a main industry for, their values and whether they agree."""
    columns = [f"{source}_industry" for source in sources]
    offers = (
        results.select("mst", normalize_space("industry").alias(column))
        for column, results in zip(columns, sources.values(), strict=True)
    )
    values = (F.expr(f"nullif(max({column}), '') AS {column}") for column in columns)
    side_by_side = union_by_name(*offers).groupBy("mst").agg(*values)
    given = F.array_compact(F.array(*columns))
    return (
        side_by_side.withColumn("n_sources", F.array_size(given))
        .filter("n_sources >= 2")
        .withColumn(
            "agree", F.array_size(F.array_distinct(F.transform(given, comparable))) == 1
        )
    )


def _pack_result_struct(results: DataFrame, name: str) -> DataFrame:
    values = ", ".join(
        f"coalesce({column}, '') AS {column}" for column in RESULT_COLUMNS
    )
    return results.selectExpr("mst", f"struct({values}) AS {name}")
