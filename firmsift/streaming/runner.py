"""Shared utilities for the streaming jobs.

Spark replays interrupted micro-batches. Every job is idempotent: it only replaces rows by key and commits its state
after its output, so a replay neither loses nor duplicates data. No job sets a watermark, so late rows are never
dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from firmsift.session import STATE_STORE_SETTINGS, overridden, get_unset_settings
from firmsift.sources.files import join_path
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.scratch import new_scratch_path


def run_stream(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame], None],
    trigger_interval: str | None = None,
) -> None:
    """Call `process_batch` on each micro-batch of new or updated rows, resuming from the checkpoint in `output_dir`.

    Returns once all available data is processed, or runs indefinitely with a `trigger_interval` such as '5 minutes'.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", join_path(output_dir, "checkpoint")
    )
    with overridden(
        stream.sparkSession,
        get_unset_settings(stream.sparkSession, STATE_STORE_SETTINGS),
    ):
        query = (
            writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_if_nonempty(table: KeyedTable, df: DataFrame) -> None:
    """Upsert rows by key, dropping columns that are not in the table schema. Skip the write if `df` is empty."""
    if not df.isEmpty():
        table.replace(df.select(StructType.fromDDL(table.schema).names))


class KeyedLog:
    """A static log that each micro-batch queries by key.

    The first batch, often the only one, scans the full log. The second writes the relevant fetches to a keyed
    snapshot for the rest of the run, so from then on each batch reads only the buckets it needs.
    """

    def __init__(
        self,
        log_df: DataFrame,
        key: str,
        filter_relevant: Callable[[DataFrame], DataFrame],
    ) -> None:
        spark = log_df.sparkSession
        self._log = log_df
        self._counting = filter_relevant
        self._was_scanned = False
        self._snapshot = KeyedTable(
            spark,
            new_scratch_path(spark, "log"),
            key,
            log_df.schema.toNullable().toDDL(),
        )

    def rows(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the relevant fetches for the given distinct keys."""
        if not self._was_scanned:
            self._was_scanned = True
            return self._log
        if not self._snapshot.exists():
            self._snapshot.replace(self._counting(self._log))
        return self._snapshot.read(keys)
