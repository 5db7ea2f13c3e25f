"""Word segmentation lattices over a fixed byte-level vocabulary, with forward-backward inference."""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from firmsift.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    raw_bytes,
    run_slices,
)

# Rescale a word's forward values at this byte interval, so even the least likely segmentation cannot underflow.
_RESCALING_BYTES = 32


class Vocabulary:
    """A trie of byte-level tokens. All 256 single bytes are included, so any input can be segmented."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        pieces = list(dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))]))
        nodes = {b"": 0}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        self.size = len(pieces)
        # Entry `n` is the transition into node `n + 1`, packed as its parent ID and last byte.
        self._steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in pieces]] = np.arange(self.size)

    @classmethod
    def from_ranks(cls, path: str) -> Vocabulary:
        """Read a tiktoken file, in which each line holds a Base64-encoded token and its rank."""
        return cls(
            [
                base64.b64decode(line.split()[0])
                for line in Path(path).read_bytes().splitlines()
                if line
            ]
        )

    def occurrences(self, data: np.ndarray, limits: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and token ID of every match in `data` that ends at or before `limits[start]`."""
        start = end = np.arange(len(data))
        node, matches = np.zeros(len(data), np.int64), []
        while len(start):
            node = self._steps.get_indexer(node << 8 | data[end]) + 1
            end = end + 1
            hits = np.flatnonzero(self._piece_at[node] >= 0)
            matches.append((start[hits], end[hits], self._piece_at[node[hits]]))
            active = np.flatnonzero((node > 0) & (end < limits[start]))
            start = start[active]
            end = end[active]
            node = node[active]
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """A lattice over one or more non-empty words, with a state per byte boundary and an edge per token match."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = raw_bytes(words)
        word_idx = parent_indices(offsets)
        start, end, token_ids = vocabulary.occurrences(data, offsets[1:][word_idx])

        # Edges with the same length and in-word start position share no state, so they form one vectorised step.
        self._longest = (end - start).max()
        step = (start - offsets[word_idx[start]]) * self._longest + end - start
        order = np.argsort(step.astype(np.min_scalar_type(step.max())), kind="stable")
        start = start[order]
        end = end[order]
        self._piece = token_ids[order]
        self._steps = run_slices(step[order])
        self._word = word_idx[start]
        self._source, self._target = start + self._word, end + self._word
        self._states = offsets + np.arange(len(offsets))

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each model, marginalised over segmentations.

        `probabilities` has shape (n_tokens, n_models).
        """
        forward, log_scales = self._forward(probabilities.take(self._piece, axis=0))
        return np.log(forward[self._states[1:] - 1]) + np.add.reduceat(
            log_scales, self._states[:-1]
        )

    def expected_counts(
        self, probabilities: np.ndarray, model_ids: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return expected token counts per model (the E-step), given each word's model ID and count."""
        flat_idx = self._piece * probabilities.shape[1] + model_ids[self._word]
        weights = probabilities.ravel()[flat_idx]
        (forward, log_scales), final_states = (
            self._forward(weights),
            self._states[1:] - 1,
        )
        exponents = log_scales.cumsum()
        weights = weights * np.exp(exponents[self._source] - exponents[self._target])
        backward = np.zeros_like(forward)
        edge_scores = np.empty_like(weights)
        backward[final_states] = 1
        for step in reversed(self._steps):
            outgoing = weights[step] * backward[self._target[step]]
            backward[self._source[step]] += outgoing
            edge_scores[step] = forward[self._source[step]] * outgoing
        edge_counts = (
            edge_scores / forward[final_states][self._word] * word_counts[self._word]
        )
        return np.bincount(flat_idx, edge_counts, probabilities.size).reshape(
            probabilities.shape
        )

    def _forward(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each state's forward value and log scaling factor.

        Each factor divides the forward values of its own state and all later states in the same word.
        """
        forward, log_scales = np.zeros((2, self._states[-1], *weights.shape[1:]))
        forward[self._states[:-1]], rescaled_at = 1, 0
        for step in self._steps:
            sources = self._source[step]
            words = self._word[step]
            if (
                position := sources[0] - self._states[words[0]]
            ) == rescaled_at + _RESCALING_BYTES:
                # The first step at a position holds the single-byte edges, so it covers every word that is this long.
                window_sizes = np.minimum(
                    self._states[words + 1] - sources, self._longest
                )
                rescaled_at = position
                window_states = concat_ranges(sources, window_sizes)
                scales = np.add.reduceat(
                    forward[window_states], lengths_to_offsets(window_sizes)[:-1]
                )
                forward[window_states] /= scales.repeat(window_sizes, axis=0)
                log_scales[sources] = np.log(scales)
            incoming = forward.take(sources, axis=0) * weights[step]
            forward[self._target[step]] = (
                forward.take(self._target[step], axis=0) + incoming
            )
        return forward, log_scales
