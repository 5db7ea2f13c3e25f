"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's features are surface metrics of the line itself and of the previous and next lines. All metrics are
language-independent. During training, unlabeled lines inherit their document's label.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import quoted
from firmsift.llm.arrays import (
    to_list_array,
    parent_indices,
    batch_slices,
    raw_bytes,
    run_starts,
    segment_sums,
)
from firmsift.llm.crf import SequenceBatch, Crf, fit_crf
from firmsift.llm.examples import sample_examples
from firmsift.llm.tasks import BATCH_BYTES, text_udf
from firmsift.llm.words import split_words

# ASCII symbols that are rare in prose, and sentence-ending punctuation.
_SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
_SENTENCE_ENDS = ".?!\"'…”»。"
_N_MEASURES, _N_LEVELS = 10, 12
_N_FEATURES = 3 * _N_MEASURES * (_N_LEVELS + 1)
_L2_PENALTY = 1.0
_RESULT_TYPE = (
    "struct<score: double, lines: array<struct<line_no: int, p_good: float>>>"
)


class _LineFeatures(NamedTuple):
    chains: SequenceBatch
    numbers: np.ndarray
    lengths: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    bytes_per_label: int = 8 * 1024**2,
    bad_lines: str | None = None,
) -> Crf:
    """Fit a CRF on up to `bytes_per_label` bytes of `text` per class, joined on `doc_id`; see `sample_examples`.

    A `label_col` value of 1 means good. `bad_lines` optionally names a column of `labels` with the 1-based numbers of
    each document's bad lines. If that array is non-null, all other lines are labeled good; numbers that match no line
    are ignored. With no training examples, the model predicts 0.5 for every line.
    """
    bad_lines_col = F.array_compact(quoted(bad_lines)) if bad_lines else None
    texts, is_good, annotations = sample_examples(
        documents, labels, label_col, bytes_per_label, bad_lines_col
    )
    examples = []
    for batch_slice in batch_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
        sequences, line_nos, _ = _extract_line_features(texts[batch_slice])
        line_labels = np.repeat(is_good[batch_slice], np.diff(sequences.offsets))
        for (start, end), bad_line_nos in zip(
            pairwise(sequences.offsets), annotations[batch_slice]
        ):
            if bad_line_nos is not None:
                line_labels[start:end] = ~np.isin(line_nos[start:end], bad_line_nos)
        examples.append((sequences, line_labels))
    return fit_crf(examples, _N_FEATURES, _L2_PENALTY)


def score_quality(documents: DataFrame, field: Crf) -> DataFrame:
    """Score the full `text` with the CRF `field`, adding or replacing the `score` and `lines` columns.

    `lines` holds the 1-based `line_no` and marginal probability `p_good` of each non-blank line. `score` is the
    length-weighted mean of `p_good`. Rows are scored independently, without truncation or a shuffle, so duplicates are
    preserved and empty input returns no rows. A null or blank text has no lines and scores 0.
    """
    result = text_udf(partial(_score_texts, field), _RESULT_TYPE)
    return documents.withColumns({name: result[name] for name in ("score", "lines")})


def _score_texts(field: Crf, texts: pa.Array) -> pa.Array:
    sequences, line_nos, lengths = _extract_line_features(texts)
    p_good = field.marginals(sequences)
    scores = segment_sums(p_good * lengths, sequences.offsets) / np.maximum(
        segment_sums(lengths, sequences.offsets), 1
    )
    lines = pa.StructArray.from_arrays(
        [line_nos.astype(np.int32), p_good.astype(np.float32)], ["line_no", "p_good"]
    )
    return pa.StructArray.from_arrays(
        [scores.clip(0, 1), to_list_array(lines, sequences.offsets)], ["score", "lines"]
    )


def _extract_line_features(texts: pa.Array) -> _LineFeatures:
    """Extract features for non-blank lines: one per bucketed metric of the line and of its two neighbours."""
    split_lines = pc.split_pattern(texts, "\n")
    trimmed = pc.utf8_trim_whitespace(split_lines.flatten())
    raw_offsets = split_lines.offsets.to_numpy()
    non_blank_idx = np.flatnonzero(pc.binary_length(trimmed))
    lines = trimmed.take(non_blank_idx)
    offsets = np.searchsorted(non_blank_idx, raw_offsets)
    doc_idx = parent_indices(offsets)

    buckets = (
        (_compute_line_metrics(lines, doc_idx) * _N_LEVELS)
        .astype(np.int16)
        .clip(0, _N_LEVELS - 1)
    )
    line_idx = np.arange(len(lines))
    prev_buckets = np.where(
        line_idx > offsets[doc_idx], np.roll(buckets, 1, axis=1), _N_LEVELS
    )
    next_buckets = np.where(
        line_idx + 1 < offsets[doc_idx + 1], np.roll(buckets, -1, axis=1), _N_LEVELS
    )
    features = (
        np.vstack([buckets, prev_buckets, next_buckets])
        + np.arange(0, _N_FEATURES, _N_LEVELS + 1, dtype=np.int16)[:, None]
    )
    return _LineFeatures(
        SequenceBatch(features, line_idx, offsets),
        non_blank_idx - raw_offsets[doc_idx] + 1,
        pc.utf8_length(lines).to_numpy(),
    )


def _compute_line_metrics(lines: pa.Array, doc_idx: np.ndarray) -> np.ndarray:
    """Return a (metrics, lines) matrix scaled to roughly [0, 1]. Square roots spread small ratios over more buckets."""
    data, offsets = raw_bytes(lines)
    words = split_words(lines)
    n_bytes = np.diff(offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)
    word_bytes = words.ends - words.starts

    def compute_byte_ratio(characters: bytes | range) -> np.ndarray:
        mask = np.frombuffer(
            data.tobytes().translate(bytes(byte in characters for byte in range(256))),
            bool,
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)) / n_bytes

    def count_runs_per_line(values: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(run_starts(values), words.offsets))

    line_word_keys = parent_indices(words.offsets) * len(words.distinct) + words.codes
    doc_line_keys = doc_idx * len(lines) + lines.dictionary_encode().indices.to_numpy()
    last_characters = pc.utf8_slice_codeunits(lines, -1)
    metrics = {
        "length": np.log2(n_bytes) / 12,
        "capitals": np.sqrt(compute_byte_ratio(range(ord("A"), ord("Z") + 1))),
        "digits": np.sqrt(compute_byte_ratio(b"0123456789")),
        "symbols": np.sqrt(compute_byte_ratio(_SYMBOLS)),
        "word length": segment_sums(word_bytes, words.offsets) / n_words / 15,
        "short words": segment_sums(word_bytes <= 3, words.offsets) / n_words,
        "distinct words": count_runs_per_line(np.sort(line_word_keys)) / n_words,
        "stutter": np.sqrt(1 - count_runs_per_line(line_word_keys) / n_words),
        "ends a sentence": pc.is_in(
            last_characters, pa.array(list(_SENTENCE_ENDS))
        ).to_numpy(zero_copy_only=False),
        "repeated in its text": pd.Series(doc_line_keys)
        .duplicated(keep=False)
        .to_numpy(),
    }
    return np.array(list(metrics.values()))
