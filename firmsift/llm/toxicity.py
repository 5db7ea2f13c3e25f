"""Toxic span tagging with a word-level linear-chain conditional random field (CRF).

The CRF is trained on word labels. When only document labels are available, word labels are inferred first: a word in a
toxic document is toxic if it matches a cue, meaning a word form or stem that is significantly overrepresented in toxic
documents. A word's features are its form, prefixes and suffix, so unseen inflections of a toxic stem are tagged too.

A document's score is a logistic function of its words' marginal probabilities. One high-confidence toxic word is enough
for a high score, while an ambiguous word needs supporting evidence, especially in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import quoted
from firmsift.llm.arrays import (
    RangeHasher,
    to_list_array,
    mix64,
    parent_indices,
    batch_slices,
    raw_bytes,
    run_starts,
    segment_sums,
)
from firmsift.llm.crf import SequenceBatch, Crf, fit_crf, minimize
from firmsift.llm.examples import sample_examples
from firmsift.llm.tasks import text_udf
from firmsift.llm.words import Words, split_words

_STEM_BYTES = 4, 5, 6, 7, 8
_OTHER_PREFIX_BYTES = (3,)
_SUFFIX_BYTES = (4,)
_CUE_PRECISION = 0.95
_EXPECTED_CUES = 30
_L2_PENALTY = 0.3
# Prior log-odds weight of each text feature. The fitted weights are regularized toward these values.
_PRIOR_WEIGHTS = {
    "highest marginal": 0.0,
    "certainty": 3.0,
    "toxic words": 5.0,
    "length": 0.0,
    "constant": -5.0,
}
_SCORE_L2_PENALTY = 0.2
_TYPICAL_WORD_COUNT = 300
_WORDS_PER_SEGMENT = 8
_WORDS_PER_EXAMPLE = 50_000
_RESULT_TYPE = "struct<score: double, spans: array<struct<start: bigint, end: bigint, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    features: (
        pd.Index
    )  # feature hashes; all unknown features share one extra weight at the end
    field: Crf
    score_weights: np.ndarray | None = (
        None  # for `_compute_text_features`; if None, the score is the max marginal
    )

    def marginals(self, words: Words) -> np.ndarray:
        feature_indices = _get_feature_indices(
            _hash_features(words.distinct), self.features
        )
        return self.field.marginals(
            SequenceBatch(feature_indices, words.codes, words.offsets)
        )

    def tag(self, texts: pa.Array, threshold: float) -> pa.Array:
        words = split_words(texts)
        marginals = self.marginals(words)
        text_indices = parent_indices(words.offsets)
        text_features = _compute_text_features(words, marginals)
        max_probs = text_features[0].round(15)
        scores = (
            max_probs
            if self.score_weights is None
            else _sigmoid(self.score_weights @ text_features) * (max_probs > 0)
        )

        tagged = np.flatnonzero(marginals >= threshold)
        run_offsets = run_starts(text_indices[tagged], tagged - np.arange(len(tagged)))
        first = tagged[run_offsets]
        last = tagged[run_offsets + np.diff(run_offsets, append=len(tagged)) - 1]
        data, text_offsets = raw_bytes(texts)
        text_starts, starts, ends = _to_code_point_offsets(
            data,
            [text_offsets[text_indices[first]], words.starts[first], words.ends[last]],
        )
        span_scores = np.maximum.reduceat(marginals[tagged], run_offsets)
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts, span_scores],
            ["start", "end", "score"],
        )
        spans_by_text = to_list_array(spans, np.searchsorted(first, words.offsets))
        return pa.StructArray.from_arrays([scores, spans_by_text], ["score", "spans"])


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    bytes_per_label: int = 4 * 1024**2,
    spans: str | None = None,
    plain_stride: int = 8,
    skip_near_copies: bool = True,
) -> ToxicityModel:
    """Fit a model on at most `bytes_per_label` of `text` per label, joined on `doc_id`; see `sample_examples`.

    `spans` optionally names a column of `labels` with each text's toxic spans, in the `tag_toxicity` format. Only words
    that overlap a span are then labelled toxic; null or reversed spans are ignored. Where the array is null, word
    labels are inferred. If no word is toxic, as in an empty sample, the model tags nothing.

    Two parameters downsample further; set them to 1 and False to train on the full sample. One in every `plain_stride`
    word segments without a toxic stem is kept. `skip_near_copies` drops near-duplicates of earlier texts, whose words
    would all look like cues, unless they have span annotations.
    """
    spans_expr = (
        F.expr(f"transform({quoted(spans)}, span -> struct(span.start, span.end))")
        if spans
        else None
    )
    examples = sample_examples(
        documents, labels, label_col, bytes_per_label, spans_expr
    )
    always_keep = np.array(
        [
            text_spans is not None or not skip_near_copies
            for text_spans in examples.places
        ],
        bool,
    )
    keep_mask = always_keep | _non_duplicate_mask(split_words(examples.texts))
    texts = examples.texts.filter(keep_mask)
    is_toxic = examples.labels[keep_mask]
    words = split_words(texts)
    word_labels = _label_words(words, is_toxic)
    for i, text_spans in enumerate(compress(examples.places, keep_mask)):
        if text_spans is not None:
            word_labels[words.offsets[i] : words.offsets[i + 1]] = _span_overlap_mask(
                texts.slice(i, 1), text_spans
            )
    model = fit_word_labels(words, word_labels, plain_stride)
    if model.features.empty:
        return model
    return replace(
        model,
        score_weights=_fit_logistic(
            _compute_text_features(words, model.marginals(words)), is_toxic
        ),
    )


def fit_word_labels(
    words: Words, is_toxic: np.ndarray, plain_stride: int = 8
) -> ToxicityModel:
    """Fit a model on texts with a label for every word.

    Nearly all words are clearly non-toxic, so segments without a toxic stem are downsampled to one in `plain_stride`.
    """
    if plain_stride < 1:
        raise ValueError("plain_stride must be positive")
    if not is_toxic.any():
        return ToxicityModel(
            pd.Index([], np.uint64), Crf(np.zeros((3, 2)), np.array([-np.inf]))
        )
    hashes = _hash_features(words.distinct)
    segment_ids = np.arange(len(is_toxic)) // _WORDS_PER_SEGMENT
    has_toxic_stem = np.isin(hashes[1], hashes[1][words.codes[is_toxic]])[words.codes]
    sampled = np.flatnonzero(
        np.isin(segment_ids, segment_ids[has_toxic_stem])
        | (segment_ids % plain_stride == 0)
    )
    codes = words.codes[sampled]
    labels = is_toxic[sampled]
    sequence_offsets = np.append(
        run_starts(
            parent_indices(words.offsets)[sampled], sampled - np.arange(len(sampled))
        ),
        len(sampled),
    )

    # Features seen only once, on a non-toxic word, stay out of vocabulary so the model learns to handle unseen words.
    unique_hashes, counts = np.unique(
        hashes[:, np.append(codes, codes[labels])], return_counts=True
    )
    features = pd.Index(unique_hashes[counts > 1])
    feature_indices = _get_feature_indices(hashes, features)
    examples = []
    for batch in batch_slices(np.diff(sequence_offsets), _WORDS_PER_EXAMPLE):
        offsets = sequence_offsets[batch.start : batch.stop + 1]
        unique_codes, local_codes = np.unique(
            codes[offsets[0] : offsets[-1]], return_inverse=True
        )
        examples.append(
            (
                SequenceBatch(
                    feature_indices[:, unique_codes], local_codes, offsets - offsets[0]
                ),
                labels[offsets[0] : offsets[-1]],
            )
        )
    return ToxicityModel(features, fit_crf(examples, len(features) + 1, _L2_PENALTY))


def tag_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add or replace the toxicity `score` and `spans` columns, computed over the full `text`.

    A span is a run of words whose marginal probability is at least `threshold`. It has code point offsets `start` and
    `end` (exclusive), and its maximum marginal as `score`. Rows of any length are scored independently, without a
    shuffle, so duplicates are preserved and empty input gives empty output. A text that is null or has no words
    scores 0.
    """
    result = text_udf(partial(model.tag, threshold=threshold), _RESULT_TYPE)
    return documents.withColumns({name: result[name] for name in ("score", "spans")})


def _to_code_point_offsets(
    data: np.ndarray, byte_offsets: list[np.ndarray]
) -> np.ndarray:
    continuation_offsets = np.flatnonzero(data >> 6 == 0b10)
    return np.array(byte_offsets) - np.searchsorted(continuation_offsets, byte_offsets)


def _span_overlap_mask(
    text: pa.Array, spans: list[tuple[int | None, int | None]]
) -> np.ndarray:
    """Return a mask of the words in a single text that overlap any span, given in code point offsets."""
    words = split_words(text)
    starts, ends = _to_code_point_offsets(
        raw_bytes(text)[0], [words.starts, words.ends]
    )
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        if None not in (start, end) and start < end:
            mask[
                np.searchsorted(ends, start, side="right") : np.searchsorted(
                    starts, end
                )
            ] = True
    return mask


def _compute_text_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return an (n_features, n_texts) matrix with rows in `_PRIOR_WEIGHTS` order.

    A word repeated within a text counts once, with its maximum marginal.
    """
    pair_codes, unique_pairs = pd.factorize(
        parent_indices(words.offsets) * len(words.distinct) + words.codes
    )
    word_probs = np.zeros(len(unique_pairs))
    text_indices = unique_pairs // max(len(words.distinct), 1)
    np.maximum.at(word_probs, pair_codes, marginals)
    max_probs = np.zeros(len(words.offsets) - 1)
    np.maximum.at(max_probs, text_indices, word_probs)
    # Squaring keeps the tiny marginals of non-toxic words from adding up in long texts.
    n_toxic_words = np.bincount(text_indices, word_probs**2, len(max_probs))
    # Length only discounts uncertain words, and is clipped to the range the training data is likely to cover.
    certainty = max_probs**16
    log_length = np.log((np.diff(words.offsets) + 1) / _TYPICAL_WORD_COUNT).clip(-2, 2)
    return np.array(
        [
            max_probs,
            certainty,
            np.log1p(n_toxic_words),
            (max_probs - certainty) * log_length,
            np.ones(len(log_length)),
        ]
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    prior = np.array(list(_PRIOR_WEIGHTS.values()))

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (prior + delta) @ features
        loss = (
            np.logaddexp(0, logits) - logits * labels
        ).sum() + _SCORE_L2_PENALTY / 2 * delta @ delta
        return loss, features @ (_sigmoid(logits) - labels) + _SCORE_L2_PENALTY * delta

    return prior + minimize(objective, np.ones(len(prior)), 200)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _hash_features(vocabulary: pa.Array) -> np.ndarray:
    """Return an (n_templates, n_words) matrix of feature hashes. Cue candidates (word form and stems) come first."""
    data, offsets = raw_bytes(vocabulary)
    hasher = RangeHasher(data)
    starts = offsets[:-1]
    ends = offsets[1:]
    prefixes = [
        hasher.of(starts, np.minimum(starts + size, ends))
        for size in _STEM_BYTES + _OTHER_PREFIX_BYTES
    ]
    suffixes = [
        hasher.of(np.maximum(ends - size, starts), ends) for size in _SUFFIX_BYTES
    ]
    rows = hasher.of(starts, ends), *prefixes, *suffixes
    return np.array([mix64(row + template_id) for template_id, row in enumerate(rows)])


def _get_feature_indices(hashes: np.ndarray, features: pd.Index) -> np.ndarray:
    return features.get_indexer(hashes.ravel()).reshape(hashes.shape) % (
        len(features) + 1
    )


def _non_duplicate_mask(words: Words, shingle_size: int = 4) -> np.ndarray:
    """Return a mask that is False for near-duplicates of earlier texts, whose words would all look like cues."""
    text_indices = parent_indices(words.offsets)
    starts = np.arange(len(words.codes))
    shingles = RangeHasher(words.codes).of(
        starts, np.minimum(starts + shingle_size, words.offsets[1:][text_indices])
    )
    _, first_seen, inverse = np.unique(shingles, return_index=True, return_inverse=True)
    return 2 * segment_sums(
        text_indices[first_seen][inverse] == text_indices, words.offsets
    ) >= np.diff(words.offsets)


def _label_words(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Infer word labels from text labels: a word is toxic if it is in a toxic text and matches a cue.

    Cues are selected greedily: each iteration picks the feature with the strongest evidence and removes its words. When
    no feature passes the threshold, texts that already have a cue are removed entirely, so that rarer cues can be
    detected in the remaining texts.
    """
    if not len(words.codes):
        return np.zeros(0, bool)
    hashes = _hash_features(words.distinct)[: 1 + len(_STEM_BYTES)]
    features, unique_hashes = pd.factorize(hashes.ravel())
    features = features.reshape(hashes.shape)
    text_indices = parent_indices(words.offsets)
    pair_texts, pair_words = np.divmod(
        pd.unique(text_indices * len(words.distinct) + words.codes), len(words.distinct)
    )
    clean_counts = np.bincount(
        features[:, pair_words[~is_toxic[pair_texts]]].ravel(),
        minlength=len(unique_hashes),
    )
    pair_texts, candidates = (
        pair_texts[is_toxic[pair_texts]],
        features[:, pair_words[is_toxic[pair_texts]]],
    )

    is_cue = np.zeros(len(unique_hashes), bool)
    text_has_cue = np.zeros(len(is_toxic), bool)
    while len(pair_texts) and clean_counts.any():
        # Log-likelihood ratio of being a cue versus occurring in toxic and clean texts in proportion to their sizes.
        base_rate = candidates.size / (candidates.size + clean_counts.sum())
        llr = np.bincount(candidates.ravel(), minlength=len(unique_hashes)) * np.log(
            _CUE_PRECISION / base_rate
        )
        llr += clean_counts * min(0.0, np.log((1 - _CUE_PRECISION) / (1 - base_rate)))
        best = llr.argmax()
        if llr[best] > np.log1p(len(unique_hashes) / _EXPECTED_CUES):
            drop_mask = (candidates == best).any(axis=0)
            is_cue[best] = text_has_cue[pair_texts[drop_mask]] = True
        elif not (drop_mask := text_has_cue[pair_texts]).any():
            break
        pair_texts = pair_texts[~drop_mask]
        candidates = candidates[:, ~drop_mask]
    return is_cue[features].any(axis=0)[words.codes] & is_toxic[text_indices]
