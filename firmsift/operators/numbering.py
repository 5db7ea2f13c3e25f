"""Assign consecutive global row numbers without moving all data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName, typed_lit, quoted
from firmsift.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "row_no"
) -> DataFrame:
    """Prepend a 1-based row number column in the given sort order. The output partitions follow the same order.

    The sorted rows are materialized, so the numbers are stable after executor loss. The sort samples its input
    first, so materialize `df` beforehand if its last stage is expensive.
    """
    return number_blocks(
        materialize(df.orderBy(*order_by)), F.spark_partition_id(), output_col
    )


def number_blocks(
    df: DataFrame, block_id: Column, output_col: str = "row_no"
) -> DataFrame:
    """Number materialized rows that are already sorted into blocks, such as partitions or files.

    `block_id` is a small 0-based integer that orders the blocks; each block must be contiguous within one partition.
    Only one count per block is collected, and the input rows are not shuffled.
    """
    indexed_df = df.withColumns(
        {"_block": block_id, "_serial": F.monotonically_increasing_id()}
    )
    block_stats = sorted(
        indexed_df.groupBy("_block").agg(F.min("_serial"), F.count("_serial")).collect()
    )
    offsets = [0] * (block_stats[-1][0] + 1 if block_stats else 0)
    next_number = 1
    for block_no, first_serial, n_rows in block_stats:
        offsets[block_no] = next_number - first_serial
        next_number += n_rows
    row_number = F.get(typed_lit(offsets, "array<bigint>"), "_block") + F.col("_serial")
    return indexed_df.select(row_number.alias(output_col), *map(quoted, df.columns))
