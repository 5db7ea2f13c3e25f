"""Language identification using subword unigram models, marginalised over segmentations.

All languages share one fixed public vocabulary and differ only in their token probabilities. Each text is split into
lower-cased, space-prefixed runs of letters, and the forward algorithm sums their probability over all segmentations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.llm.arrays import batch_slices, segment_sums
from firmsift.llm.lattice import Lattice, Vocabulary
from firmsift.llm.tables import get_tokenizer_path
from firmsift.llm.tasks import (
    rebatch_by_bytes,
    sanitize_utf8,
    sum_partition_arrays,
    text_udf,
)
from firmsift.llm.words import split_words
from firmsift.sources.scratch import stage_to_parquet

UNDETERMINED = "und"
_LANGUAGES_PER_BATCH = 64
_PREDICTION_FIELDS = {"lang_pred": "string", "score": "double", "is_known": "boolean"}
_LETTER_CATEGORIES = "LM"
_SMOOTHING_WEIGHT = 0.01
_STATES_PER_BATCH = 200_000


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray  # shape (n_tokens, n_languages)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's most likely language and its posterior probability under a uniform prior."""
        best_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        is_known = np.zeros(len(texts), bool)
        valid_idx = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.languages and len(valid_idx):
            log_probs, background = np.split(
                self.log_likelihoods(texts.take(valid_idx)), [-1], axis=1
            )
            max_log_prob = log_probs.max(axis=1, keepdims=True)
            best_idx[valid_idx], is_known[valid_idx] = (
                log_probs.argmax(axis=1),
                (max_log_prob > background)[:, 0],
            )
            score[valid_idx] = 1 / np.exp(log_probs - max_log_prob).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, score, is_known], list(_PREDICTION_FIELDS)
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods of shape (n_texts, n_languages + 1).

        The last column is a uniform background model. Every text must contain a letter.
        """
        words = split_words(texts, _LETTER_CATEGORIES)
        columns = []
        prefixed = _prepend_space(words.distinct)
        uniform = np.full(self.vocabulary.size, 1 / self.vocabulary.size)
        for start in range(0, len(self.languages), _LANGUAGES_PER_BATCH):
            probs = np.column_stack(
                [self.probabilities[:, start : start + _LANGUAGES_PER_BATCH], uniform]
            )
            slices = batch_slices(
                pc.binary_length(prefixed).to_numpy(),
                _STATES_PER_BATCH // probs.shape[1],
            )
            word_scores = np.concatenate(
                [
                    Lattice(self.vocabulary, prefixed[s]).log_likelihoods(probs)
                    for s in slices
                ]
            )
            columns[start:] = (
                segment_sums(scores.take(words.codes), words.offsets)
                for scores in word_scores.T
            )
        return np.column_stack(columns)


def fit_language_model(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    n_iterations: int = 3,
    max_bytes: int = 512 * 1024**2,
) -> LanguageModel:
    """Fit token probabilities for each `lang` on all of its `text` using expectation maximisation.

    The input is scanned once to count words per language; each iteration is one pass over those counts, batched by
    language. Rows with no language or no letters are ignored, and duplicate rows are counted every time.

    The model takes four bytes per token per language and is sent to every task. Raises ValueError if it would exceed
    `max_bytes` (about 2,600 languages by default), which most likely means `lang` does not hold language labels.
    """
    vocabulary = Vocabulary.from_ranks(
        vocabulary_path or get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    texts = documents.filter("lang IS NOT NULL").select(
        sanitize_utf8("lang").alias("lang"), sanitize_utf8("text").alias("text")
    )
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, word string, n bigint"
    )
    word_counts = stage_to_parquet(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    max_languages = max_bytes // (4 * vocabulary.size)
    languages = sorted(
        row.lang
        for row in word_counts.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"lang has more than the {max_languages} values that fit into max_bytes"
        )

    probabilities = np.full(
        (vocabulary.size, len(languages)), 1 / vocabulary.size, np.float32
    )
    for start, _ in product(
        range(0, len(languages), _LANGUAGES_PER_BATCH), range(n_iterations)
    ):
        batch = slice(start, start + _LANGUAGES_PER_BATCH)
        model = LanguageModel(
            vocabulary, languages[batch], probabilities[:, batch].astype(float)
        )
        batch_counts = word_counts.filter(
            F.col("lang").between(model.languages[0], model.languages[-1])
        )
        token_counts = sum_partition_arrays(
            batch_counts, partial(_expected_counts, model), model.probabilities.shape
        )
        probabilities[:, batch] = (
            1 - _SMOOTHING_WEIGHT
        ) * token_counts / token_counts.sum(
            axis=0
        ) + _SMOOTHING_WEIGHT / vocabulary.size
    return LanguageModel(vocabulary, languages, probabilities)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `lang_pred`, `score` (its probability among the model's languages) and `is_known`.

    `is_known` is true if `text` is more likely under the predicted language than under a uniform token distribution.
    It is false for junk and unseen languages, which still get the closest language and often a high score.

    Rows are scored independently, without truncation or a shuffle, so duplicates are preserved and empty input gives
    empty output. The result is 'und' with score 0 if the text is null or has no letters, or the model has no languages.
    Ties are broken by language name in ascending order.
    """
    prediction = text_udf(
        model.predict, ", ".join(map(" ".join, _PREDICTION_FIELDS.items()))
    )
    return documents.withColumns(
        {name: prediction[name] for name in _PREDICTION_FIELDS}
    )


def _prepend_space(words: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(words, 0, 0, " ")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Texts in the same language share more words, so sorting by language leaves fewer rows to aggregate.
    for batch in rebatch_by_bytes((batch.sort_by("lang") for batch in batches), "text"):
        words = split_words(batch["text"], _LETTER_CATEGORIES)
        languages = batch["lang"].dictionary_encode()
        n_languages = len(languages.dictionary)
        pair_keys = words.codes * n_languages + np.repeat(
            languages.indices.to_numpy(), np.diff(words.offsets)
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        word_ids, language_ids = np.divmod(pair_keys, n_languages)
        columns = [
            languages.dictionary.take(language_ids),
            words.distinct.take(word_ids),
            counts,
        ]
        yield pa.record_batch(columns, ["lang", "word", "n"])


def _expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_bytes(batches, "word", _STATES_PER_BATCH):
        language_ids = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
        lattice = Lattice(model.vocabulary, _prepend_space(batch["word"]))
        yield lattice.expected_counts(
            model.probabilities, language_ids, batch["n"].to_numpy()
        )
