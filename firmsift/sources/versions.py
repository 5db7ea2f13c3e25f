"""Directories of numbered versions, in which only committed versions are visible to readers.

Writes never modify earlier versions, so existing data stays readable if a job is interrupted at any point.
Each directory supports only one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from fnmatch import fnmatchcase
from functools import partial
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from firmsift.sources.files import ManagedFolder, list_child_names, exists, join_path

KEEP_SUPERSEDED = "spark.firmsift.keepSuperseded"

_VERSION_DIGITS = 10
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS + "-*"
# A version is committed once it has a _SUCCESS marker, which some clusters disable by default.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_written_by_this_run: dict[str, list[ManagedFolder]] = defaultdict(list)


def write_version(
    df: DataFrame, folder: str, kind: str, file_format: str = "parquet", **options: Any
) -> str:
    """Write to `folder/<number>-<kind>` and return the path. Numbering follows the last version, committed or not."""
    version_names = list_child_names(df.sparkSession, folder, _VERSION_GLOB)
    next_version = int(version_names[-1][:_VERSION_DIGITS]) + 1 if version_names else 1
    path = join_path(folder, f"{next_version:0{_VERSION_DIGITS}d}-{kind}")
    write = partial(
        df.write.save, format=file_format, **_SUCCESS_MARKER_OPTIONS, **options
    )
    _written_by_this_run[join_path(folder)].append(
        ManagedFolder(df.sparkSession, path, write)
    )
    return path


def delete_superseded_versions(
    spark: SparkSession,
    folder: str,
    active_paths: Collection[str],
    n_retained: int | None = None,
) -> None:
    """Delete versions written by this run that are not in `active_paths`, except the latest `n_retained` of them.

    `n_retained` defaults to the `KEEP_SUPERSEDED` session config; if neither is set, nothing is deleted. Versions from
    earlier runs are always retained. A DataFrame read from a deleted version can no longer be computed.
    """
    n_retained = (
        spark.conf.get(KEEP_SUPERSEDED, None) if n_retained is None else n_retained
    )
    if n_retained is None:
        return
    if int(n_retained) < 0:
        raise ValueError(
            f"the number of superseded versions to keep cannot be {n_retained}"
        )
    written_versions = _written_by_this_run[join_path(folder)]
    for version in [
        version
        for version in reversed(written_versions)
        if version.path not in active_paths
    ][int(n_retained) :]:
        version.remove(spark)
        written_versions.remove(version)


def list_all_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all versions, including uncommitted ones, newest first."""
    return [
        join_path(folder, name)
        for name in reversed(list_child_names(spark, folder, _VERSION_GLOB))
    ]


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, join_path(path, "_SUCCESS"))


def get_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or None."""
    return next(
        (
            path
            for path in list_all_versions(spark, folder)
            if is_committed(spark, path)
        ),
        None,
    )


def is_version(path: str) -> bool:
    return fnmatchcase(PurePosixPath(path).name, _VERSION_GLOB)
