"""A linear-chain conditional random field (CRF) with binary labels, 0 and 1."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_START_STATE = 2  # Transition matrix row used for the first item of a sequence.
_N_TRANSITIONS = 6
_MAX_SCORE = 50.0


class SequenceBatch(NamedTuple):
    """Concatenated item sequences, delimited by `offsets`. Items of the same kind share their features."""

    features: np.ndarray  # Feature indices with shape (n_templates, n_kinds).
    kinds: np.ndarray
    offsets: np.ndarray

    @property
    def firsts(self) -> np.ndarray:
        return self.offsets[:-1][np.diff(self.offsets) > 0]


@dataclass(frozen=True)
class Crf:
    transitions: (
        np.ndarray
    )  # Scores from label 0, label 1 and the start state (rows) to each label (columns).
    weights: np.ndarray  # Each feature's contribution to the score of label 1.

    def marginals(self, batch: SequenceBatch) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        return (
            self._forward_backward(batch)[0][:, 1].sum(axis=0).clip(0, 1)
            if len(batch.kinds)
            else np.zeros(0)
        )

    def loss(
        self, batch: SequenceBatch, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the transitions, then the weights."""
        pair_marginals, log_partition = self._forward_backward(batch)
        prev_labels = np.roll(labels, 1).astype(np.int64)
        prev_labels[batch.firsts] = _START_STATE
        observed = np.bincount(2 * prev_labels + labels, minlength=_N_TRANSITIONS)
        start_counts = pair_marginals[..., batch.firsts].sum(axis=2)
        expected = np.append(
            pair_marginals.sum(axis=2) - start_counts, start_counts.sum(axis=0)
        )
        residuals = np.bincount(
            batch.kinds,
            pair_marginals[:, 1].sum(axis=0) - labels,
            batch.features.shape[1],
        )
        weight_gradient = np.bincount(
            batch.features.ravel(),
            np.tile(residuals, len(batch.features)),
            len(self.weights),
        )
        score = (
            observed @ self.transitions.ravel()
            + self._scores(batch)[batch.kinds] @ labels
        )
        return log_partition - score, np.append(expected - observed, weight_gradient)

    def _scores(self, batch: SequenceBatch) -> np.ndarray:
        return self.weights[batch.features].sum(axis=0).clip(-_MAX_SCORE, _MAX_SCORE)

    def _forward_backward(self, batch: SequenceBatch) -> tuple[np.ndarray, float]:
        """Return each item's pairwise marginals over (previous, current) labels, and the log partition function."""
        transition_potentials = np.exp(self.transitions)
        potentials = np.repeat(
            transition_potentials[:_START_STATE, :, None], len(batch.kinds), axis=2
        )
        # The first item of a sequence ignores the previous label, so the batch can be treated as a single chain.
        potentials[..., batch.firsts] = transition_potentials[_START_STATE, :, None]
        potentials[:, 1] *= np.exp(self._scores(batch))[batch.kinds]
        forward, backward, log_partition = _compute_messages(potentials)
        potentials *= forward[:, None]
        potentials *= backward
        potentials /= potentials.sum(axis=(0, 1))
        return potentials, log_partition


def fit_crf(
    examples: Sequence[tuple[SequenceBatch, np.ndarray]],
    n_features: int,
    l2: float,
    n_iterations: int = 40,
) -> Crf:
    """Fit a CRF to labeled sequences by maximum likelihood, with L2 regularization on all parameters."""

    def build_crf(parameters: np.ndarray) -> Crf:
        return Crf(
            parameters[:_N_TRANSITIONS].reshape(-1, 2), parameters[_N_TRANSITIONS:]
        )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        total_loss = l2 / 2 * parameters @ parameters
        gradient = l2 * parameters
        for loss, batch_gradient in (
            build_crf(parameters).loss(batch, labels)
            for batch, labels in examples
            if len(labels)
        ):
            total_loss = total_loss + loss
            gradient = gradient + batch_gradient
        return total_loss, gradient

    # Frequent features have much larger gradients than rare ones. Preconditioning by count saves most iterations.
    counts = np.ones(_N_TRANSITIONS + n_features)
    for batch, labels in examples:
        counts[:_N_TRANSITIONS] += len(labels)
        counts[_N_TRANSITIONS:] += np.bincount(
            batch.features[:, batch.kinds].ravel(), minlength=n_features
        )
    return build_crf(minimize(objective, counts**-0.5, n_iterations))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    preconditioner: np.ndarray,
    n_iterations: int,
) -> np.ndarray:
    """Minimize `objective` with L-BFGS from zero, using `preconditioner` as the initial inverse Hessian diagonal."""
    point = np.zeros(len(preconditioner))
    history = deque(maxlen=8)
    value, gradient = objective(point)
    for _ in range(n_iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction = direction - alphas[-1] * gradient_delta
        direction = direction * preconditioner
        if history:
            step, gradient_delta = history[-1]
            direction *= (
                step
                @ gradient_delta
                / (gradient_delta @ (preconditioner * gradient_delta))
            )
        for step, gradient_delta in history:
            direction = (
                direction
                + (alphas.pop() - gradient_delta @ direction / (step @ gradient_delta))
                * step
            )

        step = direction / max(1.0, np.abs(direction).max() / 2)
        new_value, new_gradient = objective(point + step)
        while (
            new_value > value + 1e-4 * (step @ gradient) and np.abs(step).max() > 1e-8
        ):
            step = step / 4
            new_value, new_gradient = objective(point + step)
        if new_value >= value:
            break
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _compute_messages(potentials: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the forward and backward messages into each 2x2 potential, and the log partition function.

    Adjacent potentials are multiplied pairwise and the shorter chain is solved recursively, so the number of array
    operations is logarithmic in the sequence length.
    """
    n_steps = potentials.shape[2]
    if n_steps == 1:
        return np.full((2, 1), 0.5), np.ones((2, 1)), np.log(potentials.sum() / 2)
    if n_steps % 2:
        potentials = np.concatenate([potentials, np.eye(2)[..., None]], axis=2)
    left = potentials[..., 0::2]
    right = potentials[..., 1::2]
    products = left[:, :1] * right[0] + left[:, 1:] * right[1]
    scales = products.sum(axis=(0, 1))
    outer_forward, outer_backward, log_partition = _compute_messages(products / scales)

    forward, backward = np.empty((2, 2, potentials.shape[2]))
    inner_forward = outer_forward[0] * left[0] + outer_forward[1] * left[1]
    inner_backward = right[:, 0] * outer_backward[0] + right[:, 1] * outer_backward[1]
    forward[:, 0::2], forward[:, 1::2] = (
        outer_forward,
        inner_forward / inner_forward.sum(axis=0),
    )
    backward[:, 0::2], backward[:, 1::2] = (
        inner_backward / inner_backward.sum(axis=0),
        outer_backward,
    )
    return (
        forward[:, :n_steps],
        backward[:, :n_steps],
        log_partition + np.log(scales).sum(),
    )
