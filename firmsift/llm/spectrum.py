"""Incremental eigendecomposition of a scatter matrix using rank-one updates (Bunch, Nielsen and Sorensen, 1978).

In the current eigenbasis, the updated matrix is `diag(d) + z z'`. Its eigenvalues are the roots of the secular equation
`1 + sum(z_j^2 / (d_j - x)) = 0`, with one root after each pole `d_j`. The scatter matrix is never materialized.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_TOLERANCE = 8 * np.finfo(float).eps
# Interpolation converges in about five iterations; this limit leaves enough for the bisection fallback to converge.
_MAX_ITERATIONS = 200


class Spectrum(NamedTuple):
    """The `count`, `mean` and scatter matrix eigenpairs of a set of vectors."""

    count: int
    mean: np.ndarray
    values: np.ndarray  # eigenvalues in ascending order
    vectors: np.ndarray  # eigenvectors as columns

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum updated with one or more row vectors.

        The rows are centered and reduced by QR decomposition to at most one row per dimension, which preserves their
        scatter matrix. Each resulting row is applied as a rank-one update.
        """
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        return self._joined(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merged(self, other: Spectrum) -> Spectrum:
        """Merge with another spectrum, applying one rank-one update per eigenpair."""
        return (
            self._joined(
                other.count, other.mean, (other.vectors * np.sqrt(other.values)).T
            )
            if other.count
            else self
        )

    def _joined(
        self, count: int, mean: np.ndarray, centered_rows: np.ndarray
    ) -> Spectrum:
        total_count = self.count + count
        mean_delta = mean - self.mean
        eigvals, eigvecs = self.values, self.vectors
        # The final update recenters both parts on the combined mean.
        for row in (
            *centered_rows,
            mean_delta * np.sqrt(self.count * count / total_count),
        ):
            eigvals, eigvecs = rank_one_update(eigvals, eigvecs, row)
        return Spectrum(
            total_count,
            self.mean + mean_delta * (count / total_count),
            eigvals,
            eigvecs,
        )


def rank_one_update(
    eigvals: np.ndarray, eigvecs: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and eigenvectors of a positive semidefinite matrix after adding `row row'`."""
    scale = max(eigvals[-1], row @ row)
    if not scale:
        return eigvals, eigvecs
    eigvals, eigvecs, weights = (
        eigvals.copy(),
        eigvecs.copy(),
        row @ eigvecs / np.sqrt(scale),
    )
    active_idx = _deflate(eigvals / scale, eigvecs, weights)
    if len(active_idx):
        poles = eigvals[active_idx] / scale
        distances = _solve_secular_equation(poles, weights[active_idx] ** 2)
        # Recompute the weights so the roots are exact, keeping the eigenvectors orthogonal (Gu and Eisenstat, 1994).
        corrected_weights = np.sqrt(
            np.prod(distances / (poles - poles[:, None] - np.eye(len(poles))), axis=0)
        )
        rotation = np.copysign(corrected_weights, weights[active_idx]) / distances
        eigvecs[:, active_idx] = eigvecs[:, active_idx] @ (
            rotation.T / np.linalg.norm(rotation, axis=1)
        )
        eigvals[active_idx] -= scale * distances.diagonal()
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order], eigvecs[:, order]


def _deflate(poles: np.ndarray, eigvecs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the indices of eigenpairs to update: those with non-negligible weight, one per run of equal eigenvalues.

    Rotates `eigvecs` and `weights` in place so that the last eigenpair of each run carries all of its weight.
    """
    nonzero_idx = np.flatnonzero(np.abs(weights) * np.linalg.norm(weights) > _TOLERANCE)
    tied_idx = np.flatnonzero(np.diff(poles[nonzero_idx]) <= _TOLERANCE)
    for pair in np.column_stack([nonzero_idx[tied_idx], nonzero_idx[tied_idx + 1]]):
        norm = np.hypot(*weights[pair])
        sine, cosine = weights[pair] / norm
        eigvecs[:, pair] = eigvecs[:, pair] @ [[cosine, sine], [-sine, cosine]]
        weights[pair] = 0, norm
    return np.delete(nonzero_idx, tied_idx)


def _solve_secular_equation(
    poles: np.ndarray, squared_weights: np.ndarray
) -> np.ndarray:
    """Solve for all roots at once and return the matrix of `poles[j] - roots[i]`.

    Each root is computed as an offset from its nearest pole to keep very small distances accurate. Each iteration fixes
    the two poles that bracket the root and fits their weights to the function's value and derivatives (Li, 1993).
    """
    gaps = np.append(np.diff(poles), 4 * squared_weights.sum())
    in_left_half = (
        1 + (squared_weights / (poles - poles[:, None] - gaps[:, None] / 2)).sum(axis=1)
        >= 0
    )
    shifted_poles = poles - np.where(in_left_half, poles, np.roll(poles, -1))[:, None]
    left = np.where(in_left_half, 0, -gaps)
    right = np.where(in_left_half, gaps, 0)
    low = left
    high = right
    offsets = (left + right) / 2
    left_pole_mask = np.tri(len(poles))
    for _ in range(_MAX_ITERATIONS):
        distances = shifted_poles - offsets[:, None]
        terms = squared_weights / distances
        residual = 1 + terms.sum(axis=1)
        derivatives = terms / distances
        converged = np.abs(residual) <= _TOLERANCE * (1 + np.abs(terms).sum(axis=1))
        if converged.all():
            break
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual < 0, high, offsets)
        term_left = (derivatives * left_pole_mask).sum(axis=1) * (left - offsets)
        term_right = (derivatives * (1 - left_pole_mask)).sum(axis=1) * (
            right - offsets
        )
        weight_left = term_left * (left - offsets)
        weight_right = term_right * (right - offsets)
        # The fitted equation is the quadratic `c x^2 - a x + b = 0`.
        c = residual - term_left - term_right
        a = c * (left + right) + weight_left + weight_right
        b = weight_left * right + weight_right * left
        with np.errstate(divide="ignore", invalid="ignore"):
            sqrt_discriminant = np.sqrt(np.abs(a * a - 4 * b * c))
            fitted = np.where(
                a > 0,
                2 * b / (a + sqrt_discriminant),
                (a - sqrt_discriminant) / (2 * c),
            )
        offsets = np.where(
            converged,
            offsets,
            np.where((low < fitted) & (fitted < high), fitted, (low + high) / 2),
        )
    return distances
