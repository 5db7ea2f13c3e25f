"""A table that stores only its current rows, as plain files that any tool can read from a fixed path."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmsift.operators.joins import KeyFilter
from firmsift.sources.files import (
    ManagedFolder,
    list_child_names,
    join_path,
    put_in_place,
    read_small_file,
    write_small_file,
)
from firmsift.sources.sinks import FORMATS

FILE_BYTES = 512 * 1024**2  # before compression
MANIFEST_FILE = "_table.json"


@dataclass(frozen=True)
class PlainTable:
    """A table of numbered files with stable names, so each save replaces the last and old files do not accumulate.

    Spark writes to a hidden staging folder, `MANIFEST_FILE` records the pending commit, and each file is then replaced
    atomically. The next access completes an interrupted commit, so it always sees either the old or the new rows. An
    external reader may see a mix of both during a commit. If the new rows need fewer files, the rest are left empty.

    File names include a random table ID, and nothing else in the folder is read or modified. A DataFrame from `read`
    is valid only until the next save, and only one job may use the table at a time.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    file_format: str = "parquet"
    key: str | None = None

    def n_saves(self) -> int:
        return self._settled()["n_saves"]

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all rows, or only those whose `key` is in the given distinct `keys`."""
        mark = self._settled()["mark"]
        if mark is None:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self._load(self._name("*", mark))
        return df if keys is None else KeyFilter(keys, self.key).keep(df)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows with `df`. Row order is preserved when the files are read in name order."""
        self._save(df, n_kept_files=0)

    def add(self, df: DataFrame) -> None:
        """Append materialized rows, merging them into the last file so that saves do not accumulate small files."""
        file_names = self._names(self._settled()["mark"])
        if file_names:
            df = self._load(file_names.pop()).unionByName(df)
        estimated_bytes = (
            df.select(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0]
            or 0
        )
        self._save(df.repartition(estimated_bytes // FILE_BYTES + 1), len(file_names))

    def _save(self, df: DataFrame, n_kept_files: int) -> None:
        def write(output_df: DataFrame, path: str) -> None:
            output_df.write.save(
                path, self.file_format, maxRecordsPerFile=0, **FORMATS[self.file_format]
            )

        def list_part_files(folder: str) -> list[str]:
            return [
                join_path(folder, name)
                for name in list_child_names(
                    self.spark, join_path(self.path, folder), "part-*"
                )
            ]

        state = self._settled()
        staging_name = f"_draft-{uuid.uuid4().hex}"
        mark = state["mark"] or uuid.uuid4().hex[:12]
        staging_folder = ManagedFolder(
            self.spark, join_path(self.path, staging_name), partial(write, df)
        )
        sources, empty_file = list_part_files(staging_name), None
        if (
            n_surplus_files := len(self._names(mark)) - n_kept_files - len(sources)
        ) > 0:
            write(df.limit(0), join_path(staging_folder.path, "blank"))
            [empty_file] = list_part_files(join_path(staging_name, "blank"))
            sources += [empty_file] * n_surplus_files
        pending_moves = {
            self._name(f"{number:06d}", mark): source
            for number, source in enumerate(sources, n_kept_files)
        }
        self._record(
            state
            | {
                "mark": mark,
                "n_saves": state["n_saves"] + 1,
                "pending": pending_moves,
                "blank": empty_file,
            }
        )
        self._settled()
        staging_folder.remove(self.spark)

    def _settled(self) -> dict[str, Any]:
        """Load the table state from the manifest, completing any pending commit."""
        manifest_json = read_small_file(self.spark, join_path(self.path, MANIFEST_FILE))
        state = (
            json.loads(manifest_json)
            if manifest_json
            else {"format": self.file_format, "mark": None, "n_saves": 0}
        )
        if state["format"] != self.file_format:
            raise ValueError(
                f"{self.path} holds a {state['format']} table, not a {self.file_format} one"
            )
        if "pending" in state:
            put_in_place(
                self.spark,
                self.path,
                state.pop("pending"),
                shared_source=state.pop("blank"),
            )
            self._record(state)
        return state

    def _record(self, state: dict[str, Any]) -> None:
        write_small_file(
            self.spark, join_path(self.path, MANIFEST_FILE), json.dumps(state)
        )

    def _name(self, number: str, mark: str) -> str:
        return f"part-{number}-{mark}.{self.file_format}"

    def _names(self, mark: str | None) -> list[str]:
        return (
            list_child_names(self.spark, self.path, self._name("*", mark))
            if mark
            else []
        )

    def _load(self, name: str) -> DataFrame:
        options = FORMATS[self.file_format]
        return self.spark.read.load(
            join_path(self.path, name), self.file_format, self.schema, **options
        )
