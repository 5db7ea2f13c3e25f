"""Helpers for running NumPy code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from firmsift.functions.expressions import ColumnOrName
from firmsift.functions.text import null_to_empty
from firmsift.llm.arrays import batch_slices

BATCH_BYTES = 2 * 1024**2
_ROWS_PER_BATCH = 256
_CELLS_PER_ROW = 32


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Make text safe for Python UDFs by replacing null with '' and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply a vectorized function to a text column in batches of about `BATCH_BYTES`. Nulls are passed as ''."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in _slice_by_bytes(texts, BATCH_BYTES)]
        )

    return F.arrow_udf(apply, return_type)(sanitize_utf8(text))


def row_udf(
    func: Callable[..., Any], return_type: pa.DataType, *columns: ColumnOrName
) -> Column:
    """Apply a Python function row by row, converting results to Arrow in small batches to limit memory use."""

    def apply(*arrays: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*arrays))
        n_batches = -(-len(arrays[0]) // _ROWS_PER_BATCH)
        return pa.concat_arrays(
            [
                pa.array(islice(results, _ROWS_PER_BATCH), return_type)
                for _ in range(n_batches)
            ]
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))(*columns)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds about `target_bytes` of `column`, which must be a non-null string or binary column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _slice_by_bytes(batch[column], target_bytes)
    )


def sum_partition_arrays(
    df: DataFrame,
    partition_func: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Return the element-wise sum of the arrays that `partition_func` produces across all partitions.

    Partial sums are combined in a Spark aggregation, so the driver collects one array regardless of partition count.
    """
    n_cells = math.prod(shape)
    cell_cols = [f"cell_{i}" for i in range(_CELLS_PER_ROW)]
    table_shape = -(-n_cells // _CELLS_PER_ROW), _CELLS_PER_ROW

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(table_shape)
        for array in partition_func(batches):
            partial_sum.ravel()[:n_cells] += array.ravel()
        row_idx = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch([row_idx, *partial_sum[row_idx].T], ["row", *cell_cols])

    schema = ", ".join(["row bigint", *(f"{name} double" for name in cell_cols)])
    row_idx, *cell_sums = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("row")
        .sum(*cell_cols)
        .toArrow()
        .columns
    )
    total = np.zeros(table_shape)
    total[row_idx.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in cell_sums]
    )
    return total.ravel()[:n_cells].reshape(shape)


def _slice_by_bytes(values: pa.Array, target_bytes: int) -> list[slice]:
    return batch_slices(pc.binary_length(values).to_numpy(), target_bytes)
