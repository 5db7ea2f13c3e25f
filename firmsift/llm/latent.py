"""Passage TF-IDF vectors and latent semantic analysis using a distributed randomised SVD (Halko et al., 2011).

Input texts are integer-encoded: each word is its vocabulary index, or -1 if it is out of vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from firmsift.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    raw_bytes,
    run_slices,
)
from firmsift.llm.tasks import rebatch_by_bytes, sum_partition_arrays

_ROWS_PER_BATCH = 256
_OVERSAMPLING = 16
# Larger vocabularies are reduced to this many columns by signed feature hashing, to bound the size of the SVD.
MAX_COLUMNS = 1 << 14


class SparseMatrix(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def rows(self, indices: np.ndarray) -> SparseMatrix:
        lengths = np.diff(self.offsets)[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseMatrix(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def folded(self) -> SparseMatrix:
        """Hash features into at most `MAX_COLUMNS` columns, preserving row dot products in expectation."""
        is_negated = (self.columns >= MAX_COLUMNS) & (
            mix64(self.columns.astype(np.uint64)) & 1 == 1
        )
        return SparseMatrix(
            self.offsets,
            self.columns % MAX_COLUMNS,
            np.where(is_negated, -self.values, self.values),
        )

    def row_products(self, other: SparseMatrix) -> np.ndarray:
        """Return the dot product of each row with the corresponding row of `other`."""
        keys = (
            parent_indices(matrix.offsets) << 32 | matrix.columns
            for matrix in (self, other)
        )
        shared_keys, self_idx, other_idx = np.intersect1d(
            *keys, assume_unique=True, return_indices=True
        )
        return np.bincount(
            shared_keys >> 32,
            self.values[self_idx] * other.values[other_idx],
            len(self.offsets) - 1,
        )

    def transposed(self, n_columns: int) -> SparseMatrix:
        order = np.argsort(self.columns)
        offsets = lengths_to_offsets(np.bincount(self.columns, minlength=n_columns))
        return SparseMatrix(
            offsets, parent_indices(self.offsets)[order], self.values[order]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of entries."""
        lengths = np.diff(self.offsets)
        product = np.zeros((len(lengths), dense.shape[1]), np.float32)
        by_length = np.argsort(lengths)
        for rows in (by_length[run] for run in run_slices(lengths[by_length])):
            for batch in (
                batch_slices(lengths[rows], 4 * _ROWS_PER_BATCH)
                if lengths[rows[0]]
                else ()
            ):
                entries = self.offsets[rows[batch], None] + np.arange(lengths[rows[0]])
                product[rows[batch]] = (
                    self.values[entries][:, None]
                    @ dense.take(self.columns[entries], axis=0)
                )[:, 0]
        return product

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        return self.transposed(len(dense)).times(self.times(dense))


class Passages(NamedTuple):
    """Windows over encoded texts, whose term IDs are concatenated in `terms`."""

    terms: np.ndarray
    bounds: np.ndarray  # text offsets into `terms`
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def cut(cls, encoded_texts: pa.Array, length: int, stride: int) -> Passages:
        """Split each text into passages of `length` words, starting every `stride` words until the text is covered."""
        data, bounds = raw_bytes(encoded_texts)
        terms = np.frombuffer(data.tobytes(), np.int32)
        bounds = bounds // 4
        n_words = np.diff(bounds)
        n_passages = np.where(
            n_words > 0, 1 + np.maximum(0, -((length - n_words) // stride)), 0
        )
        text_idx = np.repeat(np.arange(len(n_passages)), n_passages)
        starts = bounds[text_idx] + stride * concat_ranges(0, n_passages)
        return cls(
            terms,
            bounds,
            text_idx,
            starts,
            np.minimum(starts + length, bounds[text_idx + 1]),
        )

    def counts(self, term_mask: np.ndarray) -> SparseMatrix:
        """Return per-passage term frequencies for the vocabulary terms selected by `term_mask`."""
        positions = np.flatnonzero(np.append(term_mask, False).take(self.terms))
        start = np.searchsorted(positions, self.starts)
        end = np.searchsorted(positions, self.ends)
        row_offsets = np.arange(len(start) + 1) * len(term_mask)
        flat_idx = (
            np.repeat(row_offsets[:-1], end - start)
            + self.terms[positions[concat_ranges(start, end - start)]]
        )
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        return SparseMatrix(
            np.searchsorted(flat_idx, row_offsets), flat_idx % len(term_mask), counts
        )


@dataclass(frozen=True)
class TfidfVectorizer:
    idf: np.ndarray  # 0 for ignored terms
    unknown_idf: float

    def vectors(self, passages: Passages) -> SparseMatrix:
        """Return L2-normalised TF-IDF vectors. Out-of-vocabulary words have no column but contribute to the norm."""
        offsets, terms, counts = passages.counts(self.idf > 0)
        values = (1 + np.log(counts)) * self.idf[terms]
        row_idx = parent_indices(offsets)
        unknown_cumsum = lengths_to_offsets(passages.terms < 0)
        n_unknown = unknown_cumsum[passages.ends] - unknown_cumsum[passages.starts]
        norms = np.sqrt(
            np.bincount(row_idx, values**2, len(n_unknown))
            + n_unknown * self.unknown_idf**2
        )
        return SparseMatrix(
            offsets, terms, (values / norms[row_idx]).astype(np.float32)
        )


def count_passage_frequencies(
    corpus: DataFrame, n_terms: int, passage_length: int
) -> tuple[np.ndarray, int]:
    """Return the number of passages in the `terms` column that contain each term, and the total passage count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(batches, "terms"):
            passages = Passages.cut(batch["terms"], passage_length, passage_length)
            term_ids = passages.counts(np.ones(n_terms, bool)).columns
            yield np.append(
                np.bincount(term_ids, minlength=n_terms), len(passages.text)
            )

    totals = sum_partition_arrays(
        corpus.select("terms"), count_partition, (n_terms + 1,)
    )
    return totals[:-1], int(totals[-1])


def fit_latent_basis(
    corpus: DataFrame,
    vectorizer: TfidfVectorizer,
    passage_length: int,
    extra_rows: SparseMatrix,
    rank: int,
) -> np.ndarray:
    """Return, as columns, the top right singular vectors of the matrix of all corpus passages and `extra_rows`.

    The first pass multiplies random vectors by the Gram matrix to find the subspace, and the second projects the matrix
    onto it. Executors return only vocabulary-by-rank partial sums.
    """

    def partial_products(
        dense: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        for batch in rebatch_by_bytes(batches, "terms"):
            yield vectorizer.vectors(
                Passages.cut(batch["terms"], passage_length, passage_length)
            ).folded().gram_times(dense)

    def multiply_by_gram(dense: np.ndarray) -> np.ndarray:
        dense = np.ascontiguousarray(dense, np.float32)
        return sum_partition_arrays(
            corpus.select("terms"), partial(partial_products, dense), dense.shape
        ) + extra_rows.gram_times(dense)

    n_columns, extra_rows = min(len(vectorizer.idf), MAX_COLUMNS), extra_rows.folded()
    random_vectors = np.random.default_rng(0).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns))
    )
    subspace = np.linalg.qr(multiply_by_gram(random_vectors)).Q
    eigenvectors = np.linalg.eigh(subspace.T @ multiply_by_gram(subspace)).eigenvectors[
        :, ::-1
    ]
    return np.ascontiguousarray(subspace @ eigenvectors[:, :rank], np.float32)
