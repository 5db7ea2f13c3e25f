"""The shared job result type and helpers for running a job's independent final steps concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from firmsift.sources.files import join_path
from firmsift.sources.sinks import write_table

logger = logging.getLogger("firmsift")


@dataclass(frozen=True)
class JobResult:
    """A job's main DataFrame and a report of its run metrics and output paths."""

    rows: DataFrame
    report: dict[str, Any]


def finish_job(job_name: str, df: DataFrame, report: dict[str, Any]) -> JobResult:
    """Log the job's report and return its result."""
    logger.info("%s: %s", job_name, report)
    return JobResult(df, report)


def collect_aggregates(df: DataFrame, **aggregates: str) -> dict[str, Any]:
    """Evaluate SQL aggregates over the whole DataFrame and return their values by name."""
    return (
        df.selectExpr(
            *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items())
        )
        .first()
        .asDict()
    )


def save(
    df: DataFrame, output: str, name: str, file_format: str = "parquet"
) -> dict[str, str]:
    """Overwrite the table `name` in a job's output folder and return a report entry mapping `name` to its path."""
    return {name: write_table(df, join_path(output, name), file_format)}


def run_concurrently(*steps: Callable[[], dict[str, Any] | None]) -> dict[str, Any]:
    """Run independent writes and aggregations concurrently and merge their report entries."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return {
        name: value
        for future in futures
        for name, value in (future.result() or {}).items()
    }
