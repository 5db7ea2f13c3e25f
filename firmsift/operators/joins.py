"""Skew-resistant joins, and key filters that minimize shuffle when only a few keys are needed."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import quoted
from firmsift.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 1024**2
_BYTES_PER_BROADCAST_ROW = 48
_MIN_BLOOM_KEYS = 100
_KEYS_PER_BLOOM_WORD = 32
_SALTS_PER_PARTITION = 8


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left, inner, semi or anti join a possibly skewed `df` to a `lookup_df` that has few rows per key.

    Key frequencies are counted first, so `df` should be cheap to scan. Each hot key is salted in proportion to its
    frequency, and only the lookup rows for hot keys are replicated. The result is the same as an unsalted join.
    """
    df, lookup_df, salt_cols = _add_salt(
        df, lookup_df, key, _find_hot_keys(df, key), "_salt"
    )
    return df.join(lookup_df, [key, *salt_cols], how).drop(*salt_cols)


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on either or both sides, spreading hot keys over a 2D grid of salts."""
    left_hot_keys = _find_hot_keys(left, key)
    right_hot_keys = _find_hot_keys(right, key)
    left, right, left_salt_cols = _add_salt(
        left, right, key, left_hot_keys, "_row_salt"
    )
    right, left, right_salt_cols = _add_salt(
        right, left, key, right_hot_keys, "_column_salt"
    )
    return left.join(right, [key, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )


def without_broadcast(grouped_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Data just grouped by the join key is already partitioned, so a broadcast saves nothing."""
    return grouped_df.hint("merge")


class KeyFilter:
    """Filters rows by a set of distinct string or numeric keys, measuring the set up front to choose a strategy.

    A small key set is broadcast, so an incremental update scans a large table but shuffles only the rows it needs.
    For larger sets, a Bloom filter within the same size limit is broadcast instead.
    """

    def __init__(self, keys: DataFrame, key: str) -> None:
        self._key, self._keys = key, keys.select(key)
        size_sql = f"coalesce(sum(octet_length(CAST({key} AS string)) + {_BYTES_PER_BROADCAST_ROW}), 0)"
        n_bytes, n_keys, min_key, max_key = self._keys.selectExpr(
            size_sql, "count(*)", f"min({key})", f"max({key})"
        ).first()
        self._are_few = n_bytes <= MAX_BROADCAST_BYTES
        n_words = MAX_BROADCAST_BYTES // _BYTES_PER_BROADCAST_ROW
        self._n_bloom_words = (
            n_words
            if _MIN_BLOOM_KEYS <= n_keys <= _KEYS_PER_BLOOM_WORD * n_words
            else 0
        )
        # The range predicate is pushed down, so the scan skips out-of-range files, such as those of earlier pages.
        self._in_range = F.col(key).between(min_key, max_key)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter `df` without shuffling it. Exact for a small key set; otherwise false positives may remain."""
        in_range_df = df.filter(self._in_range)
        if self._are_few:
            return in_range_df.join(F.broadcast(self._keys), self._key, "left_semi")
        if not self._n_bloom_words:
            return in_range_df
        # Each key sets two bits in one 64-bit word.
        key_hash = f"xxhash64(string({self._key}))"
        word_index = F.expr(f"pmod(shiftright({key_hash}, 12), {self._n_bloom_words})")
        bitmask = F.expr(
            f"shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63))"
        )
        bloom_filter = self._keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
        might_contain = (word_index == F.col("_word")) & (
            bitmask.bitwiseAND(F.col("_bits")) == bitmask
        )
        return in_range_df.join(F.broadcast(bloom_filter), might_contain, "left_semi")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the key set (semi join)."""
        prefiltered_df = self.narrow(df)
        return (
            prefiltered_df
            if self._are_few
            else lookup_join(prefiltered_df, self._keys, self._key, "left_semi")
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the key set (anti join)."""
        if self._are_few:
            return df.join(F.broadcast(self._keys), self._key, "left_anti")
        return lookup_join(df, self._keys, self._key, "left_anti")

    def keep_grouped(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `aggregate`, which must group by the key, to matching keys only. The rows are shuffled only once."""
        grouped_df = aggregate(self.narrow(df))
        return (
            grouped_df
            if self._are_few
            else without_broadcast(grouped_df).join(self._keys, self._key, "left_semi")
        )


def _add_salt(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    hot_keys: dict[int, list[int]],
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt `df` and replicate `other_df` once per salt of each key. Return both and the salt column name, if added."""
    if not hot_keys:
        return df, other_df, []
    key_hash = F.xxhash64(F.col(key).try_cast(df.schema[key].dataType))
    n_salts = F.coalesce(
        *(F.when(key_hash.isin(hashes), count) for count, hashes in hot_keys.items()),
        F.lit(1),
    )
    # The salt is independent of row order, so a retried task sends each row to the same partition.
    row_hash = F.xxhash64(
        F.spark_partition_id(),
        *(quoted(name) for name, dtype in df.dtypes if "map<" not in dtype),
    )
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        df.withColumn(salt_col, F.pmod(row_hash, n_salts).cast("int")),
        other_df.withColumn(salt_col, all_salts),
        [salt_col],
    )


def _find_hot_keys(df: DataFrame, key: str) -> dict[int, list[int]]:
    """Return the hashes of keys larger than half a shuffle partition, grouped by salt count (a power of two).

    There are at most two such keys per partition, and nothing else is collected to the driver.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(F.xxhash64(key)).count()
    key_shares = key_counts.withColumn(
        "share", F.col("count") / key_counts.select(F.sum("count")).scalar()
    )
    hot_keys = defaultdict(list)
    for key_hash, _, share in sorted(
        key_shares.filter(f"count > 1 AND share * {2 * n_partitions} > 1").collect()
    ):
        min_salts = math.ceil(share * n_partitions * _SALTS_PER_PARTITION)
        hot_keys[1 << (min_salts - 1).bit_length()].append(key_hash)
    return hot_keys
