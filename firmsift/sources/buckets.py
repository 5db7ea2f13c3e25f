"""Hash bucketing of rows into files, with salting to bound file size when keys are skewed."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import typed_lit, quoted

# Below this row count, a bucket can reach twice the average size by chance rather than through skew.
_MIN_FILE_ROWS = 256


@dataclass(frozen=True)
class BucketFileLayout:
    """A mapping of buckets to files, in which each bucket has a file whose part number is its bucket ID.

    Skewed buckets (`crowded`) get `n_extra` more files, numbered in order after those and at most `n_buckets` in total.
    """

    n_buckets: int
    crowded: list[int] = field(default_factory=list)
    n_extra: list[int] = field(default_factory=list)

    @classmethod
    def fitting(cls, df: DataFrame, key: Column, n_buckets: int) -> BucketFileLayout:
        """Compute a layout that keeps each file under twice the average bucket size. Collects one count per bucket."""
        bucket_counts = (
            df.groupBy(compute_bucket_id(key, n_buckets).alias("bucket"))
            .count()
            .toArrow()
            .sort_by("bucket")
        )
        bucket_ids, counts = (column.to_numpy() for column in bucket_counts.columns)
        n_extra = counts // max(-(-counts.sum() // n_buckets), _MIN_FILE_ROWS) - 1
        return cls(
            n_buckets, bucket_ids[n_extra > 0].tolist(), n_extra[n_extra > 0].tolist()
        )

    def deal(self, df: DataFrame, key: Column) -> DataFrame:
        """Repartition into one partition per file. Assignment ignores row order, so it is stable across task retries."""
        partition_id = bucket_id = compute_bucket_id(key, self.n_buckets)
        if self.crowded:
            n_extra = np.zeros(self.n_buckets, int)
            n_extra[self.crowded] = self.n_extra
            lookup_tables = n_extra + 1, self.n_buckets + n_extra.cumsum()
            n_files, end_offset = (
                F.get(typed_lit(table.tolist(), "array<int>"), bucket_id)
                for table in lookup_tables
            )
            hashable_cols = (
                quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
            )
            salt = F.pmod(
                F.xxhash64(F.spark_partition_id(), *hashable_cols), n_files
            ).cast("int")
            partition_id = F.coalesce(end_offset - F.nullif(salt, F.lit(0)), bucket_id)
        return (
            df.withColumn("_part", partition_id)
            .repartitionById(self.n_buckets + sum(self.n_extra), "_part")
            .drop("_part")
        )

    def narrow(self, scan: DataFrame, bucket_ids: np.ndarray) -> DataFrame:
        """Prune a scan to the files of the given buckets by filtering on file name."""
        bucket_mask = np.bincount(bucket_ids, minlength=self.n_buckets) > 0
        file_mask = np.append(
            bucket_mask, bucket_mask[self.crowded].repeat(self.n_extra)
        )
        part_number_expr = "int(split_part(_metadata.file_name, '-', 2))"
        return scan.filter(
            f"substring(X'{file_mask.tobytes().hex()}', {part_number_expr} + 1, 1) = X'01'"
        )


def compute_bucket_id(key: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")
