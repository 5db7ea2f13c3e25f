"""PCA whitening of embeddings: centre, project onto the principal components, and scale to unit variance.

Each partition computes the spectrum (eigendecomposition) of its rows with rank-one updates, and a tree reduction merges
the spectra the same way. A second pass projects all rows onto the leading eigenvectors and solves the resulting small
eigenproblem (Rayleigh-Ritz) to remove accumulated rounding error. Embeddings are never shuffled or collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.llm.spectrum import Spectrum
from firmsift.llm.tasks import sum_partition_arrays

_SPECTRUM_SCHEMA = (
    "count bigint, mean array<double>, values array<double>, vectors array<double>"
)
_CELLS_PER_BLOCK = 1 << 21
# Components below this fraction of the largest variance are treated as rounding error.
_MIN_VARIANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted on `count` vectors. Uses population covariance (divided by `count`)."""

    count: int
    mean: np.ndarray
    components: (
        np.ndarray
    )  # unit-norm columns, each with its largest-magnitude entry positive
    variances: np.ndarray  # in descending order
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean) @ self.components / np.sqrt(self.variances)


def is_finite(column: str) -> Column:
    """Check that an array is non-empty and has no null, NaN or infinite elements."""
    values = F.col(column).cast("array<double>")
    # Unlike higher-order functions, these support codegen. Spark orders NaN above all other numbers, and
    # array_contains returns null when there is no match and the array contains a null.
    return (
        (F.array_max(values) < np.inf) & ~F.array_contains(values, -np.inf)
    ).eqNullSafe(True)


def fit_whitening(
    embeddings: DataFrame,
    column: str = "embedding",
    n_components: int = 16,
    fan_in: int = 16,
) -> Whitening:
    """Fit up to `n_components` principal components on all vectors in a numeric array column.

    Only vectors that pass `is_finite` and have the most common length are used; ties go to the greatest length. Rows
    are not deduplicated. Zero-variance directions are dropped, so input with fewer than two distinct vectors has no
    components. Components of equal variance form an arbitrary orthonormal basis of their subspace. Each task merges at
    most `fan_in` spectra; this setting does not affect the result.
    """
    if n_components < 1 or fan_in < 2:
        raise ValueError("n_components must be positive and fan_in at least 2")
    finite_vectors = embeddings.select(
        F.col(column).cast("array<double>").alias("vector")
    ).filter(is_finite("vector"))
    length_counts = finite_vectors.groupBy(
        F.array_size("vector").alias("length")
    ).count()
    dimension = length_counts.selectExpr("max(struct(count, length)).length").first()[0]
    if dimension is None:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = finite_vectors.filter(F.array_size("vector") == dimension)
    return _refine_components(
        vectors, _compute_spectrum(vectors, dimension, fan_in), n_components
    )


def whiten(
    embeddings: DataFrame, model: Whitening, column: str = "embedding"
) -> DataFrame:
    """Add or replace the `whitened` array column, with one value per component. Does not shuffle.

    The result is null if the vector is null, fails `is_finite`, or does not match the model's input dimension.
    Duplicates are preserved, and empty input gives empty output.
    """

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        values = model.apply(
            vectors.flatten().to_numpy().reshape(is_valid.sum(), len(model.mean))
        )
        offsets = np.append(0, np.cumsum(is_valid)) * len(model.variances)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), values.ravel(), mask=vectors.is_null()
        )

    is_valid_input = is_finite(column) & (F.array_size(column) == len(model.mean))
    return embeddings.withColumn(
        "whitened", project(F.when(is_valid_input, F.col(column).cast("array<double>")))
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the max absolute difference between the `whitened` covariance and the identity, or 0 with no vectors."""
    if not n_components:
        return 0.0

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in _iter_blocks(batches, n_components):
            augmented = np.column_stack([np.ones(len(block)), block])
            yield augmented.T @ augmented

    sums = sum_partition_arrays(
        whitened.selectExpr("whitened AS vector"),
        compute_moments,
        (n_components + 1, n_components + 1),
    )
    if not sums[0, 0]:
        return 0.0
    mean = sums[0, 1:] / sums[0, 0]
    second_moments = sums[1:, 1:] / sums[0, 0]
    return float(
        np.abs(second_moments - np.outer(mean, mean) - np.eye(n_components)).max()
    )


def _compute_spectrum(vectors: DataFrame, dimension: int, fan_in: int) -> Spectrum:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_spectrum(
            reduce(
                Spectrum.with_rows,
                _iter_blocks(batches, dimension),
                Spectrum.empty(dimension),
            )
        )

    def merge_spectra(group: pa.Table) -> pa.Table:
        merged = reduce(Spectrum.merged, _deserialize_spectra(group.sort_by("slot")))
        return pa.table(_serialize_spectrum(merged)).append_column(
            "slot", [[group["slot"][0].as_py() // fan_in]]
        )

    spectra = vectors.mapInArrow(aggregate_partition, _SPECTRUM_SCHEMA).withColumn(
        "slot", F.spark_partition_id()
    )
    n_spectra = vectors.rdd.getNumPartitions()
    while n_spectra > 1:
        n_spectra = -(-n_spectra // fan_in)
        repartitioned = spectra.withColumn(
            "parent", F.expr(f"slot div {fan_in:d}")
        ).repartition(n_spectra, "parent")
        spectra = repartitioned.groupBy("parent").applyInArrow(
            merge_spectra, f"{_SPECTRUM_SCHEMA}, slot bigint"
        )
    return next(_deserialize_spectra(spectra.toArrow()))


def _refine_components(
    vectors: DataFrame, spectrum: Spectrum, n_components: int
) -> Whitening:
    """Apply Rayleigh-Ritz refinement over the top `2 * n_components` eigenvectors, and correct the mean."""
    basis = np.linalg.qr(spectrum.vectors[:, ::-1][:, : 2 * n_components]).Q
    mean, (dimension, rank) = spectrum.mean, basis.shape

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in _iter_blocks(batches, dimension):
            centred = block - mean
            projected = centred @ basis
            yield np.append(centred.sum(axis=0), projected.T @ projected)

    mean_delta, second_moments = np.split(
        sum_partition_arrays(vectors, compute_moments, (dimension + rank**2,))
        / spectrum.count,
        [dimension],
    )
    variances, rotation = np.linalg.eigh(
        second_moments.reshape(rank, rank)
        - np.outer(mean_delta @ basis, mean_delta @ basis)
    )
    top_indices = np.flatnonzero(variances > max(_MIN_VARIANCE * variances[-1], 0))[
        ::-1
    ][:n_components]
    components = basis @ rotation[:, top_indices]
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(top_indices))]
    )
    total_variance = spectrum.values.sum() / spectrum.count
    return Whitening(
        spectrum.count,
        mean + mean_delta,
        components,
        variances[top_indices],
        total_variance,
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[np.ndarray]:
    """Yield matrices of about `_CELLS_PER_BLOCK` elements, with one row per non-null vector."""
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch["vector"].flatten().to_numpy())
        n_cells += len(buffer[-1])
        if n_cells >= _CELLS_PER_BLOCK:
            yield np.concatenate(buffer).reshape(-1, dimension)
            buffer, n_cells = [], 0
    if n_cells:
        yield np.concatenate(buffer).reshape(-1, dimension)


def _serialize_spectrum(spectrum: Spectrum) -> pa.RecordBatch:
    count, *arrays = spectrum
    return pa.record_batch(
        [[count], *([array.ravel()] for array in arrays)], list(Spectrum._fields)
    )


def _deserialize_spectra(table: pa.Table) -> Iterator[Spectrum]:
    for count, *arrays in zip(*(table[name] for name in Spectrum._fields)):
        mean, values, vectors = (array.values.to_numpy() for array in arrays)
        yield Spectrum(count.as_py(), mean, values, vectors.reshape(len(mean), -1))
