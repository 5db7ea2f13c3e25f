"""Row-level DataFrame utilities shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName, named_struct

FETCH_ORDER = ("fetched_at", "fetch_id")


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst inlines projected expressions into the filters and lambdas that use them, which would re-parse a whole
    page for every link or line. It does not inline generator output, even when the generator yields a single row.
    """
    return df.select("*", F.inline(F.array(named_struct(**columns))))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def upsert_by_key(existing: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return all rows of `updates`, plus the rows of `existing` whose key is not in `updates`."""
    return existing.join(updates, key, "left_anti").unionByName(updates)


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key.

    Partial aggregation leaves one row per key and task before the shuffle, so hot keys do not cause skew.
    """
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, F.struct(*order_by)).alias("best"))
        .select(*keys, "best.*")
    )


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of a fetch. Call this after extraction to avoid shuffling page HTML."""
    return df.dropDuplicates(
        [name for name in ("site", "fetch_id") if name in df.columns]
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`. Rows with the same keys must be identical in all columns.

    Streaming deduplication shuffles every duplicate to one task, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def explode_numbered(df: DataFrame, array_col: str, position_col: str) -> DataFrame:
    """Explode `array_col` under the same column name, adding each element's 1-based position as `position_col`."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.selectExpr(
        *other_cols, f"posexplode({array_col}) AS (_index, {array_col})"
    )
    return exploded.selectExpr(*other_cols, f"_index + 1 AS {position_col}", array_col)
