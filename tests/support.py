"""Helpers for moving small tables between Python, Parquet and Spark, and for comparing rows."""

import csv
import io
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import JavaMember

from firmsift.sources import files, tables
from tests.plain import expected_rows

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def to_arrow(name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema; missing values become null."""
    columns = (column.split() for column in TABLES[name].schema.split(", "))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, ARROW_TYPES[data_type]) for column, data_type in columns]),
    )


def make_df(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(to_arrow(name, rows))


def save_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name in TABLES:
        pq.write_table(
            to_arrow(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_sheet(folder):
    """Return the header and records of a CSV export, read in file name order with Python's csv module."""
    headers, records = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, strict=True)
        headers.add(tuple(header))
        records += map(tuple, rows)
    [header] = headers
    return list(header), records


@dataclass
class Dataset:
    """A folder of input tables."""

    folder: str

    @cached_property
    def tables(self) -> dict[str, list[dict]]:
        return {
            name: pq.read_table(table.path(self.folder)).to_pylist()
            for name, table in TABLES.items()
        }

    def read(self, spark, *names: str) -> list:
        return [TABLES[name].read(spark, self.folder) for name in names]

    def expected(self, query: str, **table_overrides: list[dict]) -> list[tuple]:
        return expected_rows(query, self.tables | table_overrides)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(owner, name: str, when):
    """Patch `owner.name` to raise `Stop` if `when(*args)` is true, and assert that the block crashes."""
    original = getattr(owner, name)

    def crash_or_call(*args, **kwargs):
        if when(*args):
            raise Stop("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, crash_or_call), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def counting_calls():
    """Count the library's file system path lookups and all JVM method calls."""
    calls = Counter()

    def wrap_with_counter(name, function):
        return lambda *args: calls.update([name]) or function(*args)

    with (
        mock.patch.object(
            files, "_locate", wrap_with_counter("file system", files._locate)
        ),
        mock.patch.object(
            JavaMember, "__call__", wrap_with_counter("JVM", JavaMember.__call__)
        ),
    ):
        yield calls


def get_scanned_files(df) -> list[str]:
    """Return the paths of the files a DataFrame scans after pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    paths = []
    for scan in map(leaves.apply, range(leaves.size())):
        if scan.getClass().getSimpleName() == "FileSourceScanExec":
            paths += [
                file.toPath().toString()
                for partition in scan.inputRDD().partitions()
                for file in partition.files()
            ]
    return paths


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def largest_partition_share(df) -> float:
    sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(sizes.values()) / sizes.total()


def comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. `actual` may be a DataFrame."""
    actual_rows = actual.collect() if hasattr(actual, "collect") else actual
    actual_counts, expected_counts = (
        Counter(tuple(map(comparable, row)) for row in rows)
        for rows in (actual_rows, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]!r}\nmissing: {missing[:3]!r}"
