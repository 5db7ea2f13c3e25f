"""A merge-on-read Parquet table that supports lookups and upserts by key without a full scan or rewrite."""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from firmsift.functions.expressions import quoted
from firmsift.operators.joins import KeyFilter
from firmsift.operators.rows import union_by_name
from firmsift.sources.buckets import BucketFileLayout, compute_bucket_id
from firmsift.sources.files import get_total_bytes
from firmsift.sources.versions import (
    list_all_versions,
    delete_superseded_versions,
    is_committed,
    get_latest_version,
    write_version,
)

BUCKET_BYTES = 128 * 1024**2

# Releases before 0.3 wrote "-in16" for buckets in subfolders. Those versions are scanned in full until compacted.
_VERSION_PATTERN = (
    r"([0-9]+)-(full|changes)(?:-since([0-9]+))?(?:-by([0-9]+)(-split)?|-in[0-9]+)?"
)


class _Version(NamedTuple):
    """A version folder, such as 0000000040-changes-since9-by16, which covers versions 9 to 40 and has 16 buckets."""

    path: str
    number: int
    since: int  # 0 for a full snapshot
    n_buckets: int
    is_split: bool  # whether any bucket spans multiple files

    @classmethod
    def at(cls, path: str) -> _Version:
        if not (match := re.search(rf"/{_VERSION_PATTERN}\Z", path)):
            raise ValueError(f"{path} is not part of a keyed table")
        number, kind, since, n_buckets, split = match.groups()
        return cls(
            path,
            int(number),
            0 if kind == "full" else int(since or number),
            int(n_buckets or 1),
            bool(split),
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table where each write adds a Parquet version folder, and a key is read from the latest version containing it.

    Writes are therefore incremental, atomic and idempotent. Beyond `compact_after` versions, size-tiered compaction
    merges the newest ones, including older versions only while they are of similar size, so each row is rewritten a
    logarithmic number of times.

    A large version is hash-partitioned by key into buckets of `BUCKET_BYTES`. Each is one sorted file whose part number
    is the bucket ID. A key lookup lists each folder once, and Spark then prunes the other buckets' files by name. A
    bucket with a hot key spans extra files, which requires a second listing to read the layout from a Parquet footer.

    With a `subkey`, rows are still read by key but upserted by key and subkey. Set one if a single key can have too
    many rows for one task.
    """

    spark: SparkSession
    path: str
    key: str
    schema: str
    compact_after: int = 16
    subkey: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table, reading its schema and key from the file metadata."""
        if not (versions := _list_current_versions(spark, path)):
            raise FileNotFoundError(f"no finished table in {path}")
        stored = spark.read.parquet(
            *(version.path for version in versions), recursiveFileLookup=True
        ).drop("_cleared")
        key_cols_by_role = {
            field.metadata["role"]: field.name
            for field in stored.schema
            if "role" in field.metadata
        }
        if not key_cols_by_role:
            raise ValueError(f"the files in {path} do not name their key")
        return cls(spark, path, schema=stored.schema.toDDL(), **key_cols_by_role)

    def exists(self) -> bool:
        return get_latest_version(self.spark, self.path) is not None

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the current rows, optionally filtered to distinct `keys`. Later writes do not affect it."""
        return _drop_tombstones(
            self._newest(_list_current_versions(self.spark, self.path), keys)
        )

    def beaten_by(
        self,
        candidates: DataFrame,
        rank_exprs: Sequence[str],
        comparator: Callable[[Column, Column], Column] = operator.gt,
    ) -> DataFrame:
        """Filter candidates (one per key) to those that have a new key or outrank the stored row on `rank_exprs`."""
        if not self.exists():
            return candidates
        ranking = F.struct(*map(F.expr, rank_exprs))
        stored = self.read(keys=candidates).select(self.key, ranking.alias("_stored"))
        should_upsert = F.isnull("_stored") | comparator(ranking, F.col("_stored"))
        return (
            candidates.join(stored, self.key, "left")
            .filter(should_upsert)
            .drop("_stored")
        )

    def replace(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert `df`, replacing the existing rows for its keys. Any of `keys` with no rows in `df` is deleted."""
        existing_versions = _list_current_versions(self.spark, self.path)
        if existing_versions and keys is not None:
            tombstones = keys.selectExpr(*self._roles().values(), "true AS _cleared")
            df = df.unionByName(tombstones, allowMissingColumns=True)
        versions_to_merge = [
            self._write(df, "changes" if existing_versions else "full")
        ]
        total_bytes = get_total_bytes(self.spark, versions_to_merge[0].path)
        for version in (
            existing_versions if len(existing_versions) >= self.compact_after else ()
        ):
            version_bytes = get_total_bytes(self.spark, version.path)
            if version_bytes > 2 * max(total_bytes, BUCKET_BYTES):
                break
            versions_to_merge.append(version)
            total_bytes += version_bytes
        if len(versions_to_merge) > 1 or total_bytes > 2 * BUCKET_BYTES:
            self._merge(versions_to_merge)

    def add(self, df: DataFrame) -> None:
        """Insert rows whose keys are not yet in the table."""
        self.replace(df)

    def compact(self, keep_superseded: int | None = None) -> None:
        """Rewrite the current rows as one version. See `delete_superseded_versions` for retention of older versions."""
        self._merge(_list_current_versions(self.spark, self.path), keep_superseded)

    def _merge(
        self, versions: list[_Version], keep_superseded: int | None = None
    ) -> None:
        df = self._newest(versions)
        since = versions[-1].since if versions else 0
        kind = f"changes-since{since}" if since else "full"
        if not since:
            df = _drop_tombstones(df)
        total_bytes = sum(
            get_total_bytes(self.spark, version.path) for version in versions
        )
        n_buckets = 1 << (total_bytes // BUCKET_BYTES).bit_length()
        if n_buckets == 1:
            self._write(df, kind)
        else:
            # Include superseded rows in the bucket counts, so that counting only requires a scan of the key column.
            layout = BucketFileLayout.fitting(
                union_by_name(*map(self._scan, versions)), self._typed_key(), n_buckets
            )
            bucketed_df = layout.deal(df, self._typed_key()).sortWithinPartitions(
                *self._roles().values()
            )
            if layout.crowded:
                self._write(
                    bucketed_df, f"{kind}-by{n_buckets}-split", files=asdict(layout)
                )
            else:
                self._write(bucketed_df, f"{kind}-by{n_buckets}")
        current_paths = [
            version.path for version in _list_current_versions(self.spark, self.path)
        ]
        delete_superseded_versions(
            self.spark, self.path, current_paths, keep_superseded
        )

    def _write(self, df: DataFrame, kind: str, **key_metadata: Any) -> _Version:
        for role, name in self._roles().items():
            df = df.withMetadata(
                name, {"role": role} | (key_metadata if name == self.key else {})
            )
        return _Version.at(write_version(df, self.path, kind))

    def _scan(self, version: _Version) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _cleared boolean").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(version.path).selectExpr(
            "*", f"{version.number}L AS _version"
        )

    def _files(self, version: _Version) -> BucketFileLayout:
        if not version.is_split:
            return BucketFileLayout(version.n_buckets)
        stored = self.spark.read.parquet(version.path, mergeSchema=False).select(
            self.key
        )
        return BucketFileLayout(**stored.schema[0].metadata["files"])

    def _newest(
        self, versions: list[_Version], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's rows from the latest of `versions` that contains it, including `_cleared` tombstones."""
        if not versions:
            return self.spark.createDataFrame(
                [], f"{self.schema}, _cleared boolean"
            ).limit(0)
        scans = list(map(self._scan, versions))
        columns = [quoted(name) for name in scans[0].columns[:-1]]
        unchanged_dfs = []
        if keys is not None:
            scans = [
                KeyFilter(keys, self.key).keep(
                    union_by_name(*self._in_buckets_of(keys, versions, scans))
                )
            ]
        elif len(versions) > 1 and versions[-1].n_buckets > 1 and not self.subkey:
            # Unchanged rows of a large base version need no ranking, and no shuffle if few keys have changed.
            *scans, base_scan = scans
            changed_keys = KeyFilter(
                union_by_name(*scans).select(self.key).distinct(), self.key
            )
            unchanged_dfs.append(
                changed_keys.others(base_scan.filter(F.isnotnull(self.key)))
            )
            scans.append(base_scan.filter(F.isnull(self.key)))
        df = union_by_name(*scans)
        if len(versions) > 1:
            newest_first = Window.partitionBy(*self._roles().values()).orderBy(
                F.desc("_version")
            )
            df = df.withColumn("_age", F.rank().over(newest_first)).filter("_age = 1")
        return union_by_name(df, *unchanged_dfs).select(*columns)

    def _in_buckets_of(
        self, keys: DataFrame, versions: list[_Version], scans: list[DataFrame]
    ) -> list[DataFrame]:
        """Prune each version's scan to the files that may contain `keys`. Collects one ID per bucket."""
        max_buckets = max(version.n_buckets for version in versions)
        if max_buckets == 1:
            return scans
        bucket_ids = (
            keys.select(compute_bucket_id(self._typed_key(), max_buckets))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )
        # Bucket counts are powers of two, so each divides the largest evenly.
        return [
            (
                self._files(version).narrow(scan, bucket_ids % version.n_buckets)
                if version.n_buckets > 1
                else scan
            )
            for version, scan in zip(versions, scans, strict=True)
        ]

    def _typed_key(self) -> Column:
        return F.col(self.key).cast(StructType.fromDDL(self.schema)[self.key].dataType)

    def _roles(self) -> dict[str, str]:
        return {"key": self.key} | ({"subkey": self.subkey} if self.subkey else {})


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter("_cleared IS NULL").drop("_cleared")


def _list_current_versions(spark: SparkSession, folder: str) -> list[_Version]:
    """List the committed versions that have not been superseded, newest first."""
    versions = []
    for version in map(_Version.at, list_all_versions(spark, folder)):
        if (not versions or version.number < versions[-1].since) and is_committed(
            spark, version.path
        ):
            versions.append(version)
            if not version.since:
                break
    return versions
