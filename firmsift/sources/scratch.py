"""Scratch space that outlives any executor: the shared folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmsift.session import is_local, overridden
from firmsift.sources.files import ManagedFolder, join_path, is_direct_child

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_intermediate_tables: ContextVar[list[ManagedFolder]] = ContextVar(
    "intermediate_tables"
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. `spark.checkpoint.dir` is required except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark creates a subdirectory per application. The config may also have been set after startup.
        if not current_dir or not is_direct_child(spark, current_dir, configured_dir):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(_get_local_temp_dir())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return join_path(get_scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to scratch storage. Use for expensive results that are read repeatedly."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as compressed Parquet, retained until the application exits.

    Shuffle files produced while computing it are cleaned up immediately.
    """
    spark = df.sparkSession
    with overridden(spark, _SHUFFLE_CLEANUP_SETTINGS):
        table = ManagedFolder(
            spark,
            new_scratch_path(spark, "staged"),
            partial(df.write.parquet, compression="zstd"),
        )
    table.remove_at_exit(spark)
    _intermediate_tables.get([]).append(table)
    return spark.read.schema(df.schema).parquet(table.path)


def stage_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute()` to Parquet, then delete the intermediate tables that `compute` staged."""
    token = _intermediate_tables.set(tables := [])
    try:
        df = compute()
    finally:
        _intermediate_tables.reset(token)
    staged_df = stage_to_parquet(df)
    for table in tables:
        table.remove(df.sparkSession)
    return staged_df


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="firmsift-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name
