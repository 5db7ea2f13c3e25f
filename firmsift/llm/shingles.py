"""Word shingle sets, MinHash signatures, and exact and approximate Jaccard similarity checks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from firmsift.llm.arrays import mix64

Numbers = TypeVar("Numbers", np.ndarray, Column)

MINHASH_DTYPE = np.dtype("<u2")
_SHINGLES_PER_BATCH = 256
_CELLS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH scheme for finding texts whose shingle sets have a Jaccard similarity of at least `min_percent`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace with A-Z lowercased. The number of bands
    of `band_rows` hashes is chosen so that a pair exactly at the threshold matches no band with probability at most
    `miss_chance`. The same false negative rate applies to the full signature comparison. It is much lower for more
    similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 5
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        all_positive = (
            min(self.shingle_words, self.min_percent, self.band_rows, self.miss_chance)
            > 0
        )
        if not all_positive or self.min_percent > 100 or self.miss_chance >= 1:
            raise ValueError(f"a value is out of range in {self}")

    @cached_property
    def n_bands(self) -> int:
        band_match_prob = (self.min_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance) / math.log1p(-band_match_prob))
            if band_match_prob < 1
            else 1
        )

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_rows

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes.

        A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
        """
        words = text.lower().split()
        ngrams = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        hashes = np.sort(
            np.fromiter(map(xxh3_64_intdigest, map(b" ".join, ngrams)), np.uint64)
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature with universal hashes `(a * x + b) mod 2^64`, rehashing minima to 16 bits."""
        multipliers, increments = self._hash_functions
        min_hashes = np.full(self.n_hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            hashes = shingles[start : start + _SHINGLES_PER_BATCH, None] * multipliers
            hashes += increments
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return mix64(min_hashes).astype(MINHASH_DTYPE)

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compare two signature matrices row by row, flagging pairs with enough matching hashes to be candidates."""
        return (a == b).sum(axis=1, dtype=np.uint32) >= self._min_agreement

    def are_alike(self, overlap: Numbers, size_a: Numbers, size_b: Numbers) -> Numbers:
        """Check the Jaccard threshold exactly, given the sizes of two sets and of their intersection."""
        return 100 * overlap >= self.min_percent * (size_a + size_b - overlap)

    def alike_pairs(
        self, shingle_sets: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of similar sets, computing all intersection sizes as an incidence matrix product."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, col_idx, doc_freq = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freq > 1
        row_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared[col_idx]]
        col_idx = col_idx[is_shared[col_idx]]
        col_idx = (np.cumsum(is_shared) - 1)[col_idx]
        n_columns = is_shared.sum()
        batch_width = _CELLS_PER_BATCH // len(shingle_sets)
        overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        for start in range(0, n_columns, batch_width):
            incidence = np.zeros(
                (len(shingle_sets), min(batch_width, n_columns - start)), np.float32
            )
            in_batch = (start <= col_idx) & (col_idx < start + batch_width)
            incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
            overlaps += (incidence @ incidence.T).astype(np.int64)
        return np.nonzero(np.triu(self.are_alike(overlaps, sizes[:, None], sizes), 1))

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        multipliers, increments = mix64(
            np.arange(1, 2 * self.n_hashes + 1, dtype=np.uint64)
        ).reshape(2, -1)
        return multipliers | np.uint64(1), increments

    @cached_property
    def _min_agreement(self) -> int:
        """Minimum number of matching hashes: the binomial `miss_chance` quantile for a pair at the threshold."""
        n, p = self.n_hashes, self.min_percent / 100
        if p == 1:
            return n
        log_ratios = np.log(np.arange(n, 0, -1) / np.arange(1, n + 1) * p / (1 - p))
        pmf = np.exp(n * math.log1p(-p) + np.append(0, np.cumsum(log_ratios)))
        return int(np.searchsorted(np.cumsum(pmf), self.miss_chance))
