"""Tests for language identification: the forward algorithm against brute force, and held-out accuracy."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations
from string import ascii_lowercase
from unittest.mock import ANY

import numpy as np
import pyarrow as pa
import pytest

from firmsift.llm import queries
from firmsift.llm.language import fit_language_model, identify_languages
from firmsift.llm.lattice import Lattice, Vocabulary
from tests.llm.plain import SYLLABLES, generate_sentence
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_dataset_rows,
)

PIECES = [
    b"a",
    b"b",
    b"\xc3",
    b"\xa9",
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    "é".encode(),
    b"\xa9a",
]


def segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_lattice_sums_over_all_segmentations():
    words = ["a", "ababab", "béaba", "éé"]
    model_ids = np.array([0, 1, 0, 1])
    counts = np.array([1, 2, 3, 4])
    vocabulary = Vocabulary(PIECES)
    probabilities = np.random.default_rng(0).random((vocabulary.size, 2)) / 10
    lattice = Lattice(vocabulary, pa.array(words))
    expected_counts = np.zeros_like(probabilities)
    for word, actual, model_id, count in zip(
        words, lattice.log_likelihoods(probabilities), model_ids, counts
    ):
        paths = [
            (path, probabilities[path].prod(axis=0))
            for path in segmentations(word.encode())
        ]
        total = sum(probability for _, probability in paths)
        assert actual == pytest.approx(np.log(total))
        for path, probability in paths:
            np.add.at(
                expected_counts[:, model_id],
                path,
                count * probability[model_id] / total[model_id],
            )
    assert lattice.expected_counts(probabilities, model_ids, counts) == pytest.approx(
        expected_counts
    )


def test_pieces_can_span_any_position_in_long_words():
    def forward(word_bytes):
        log_alphas = [np.zeros(2)]
        for end in range(1, len(word_bytes) + 1):
            suffixes = [
                (piece_id, piece)
                for piece_id, piece in enumerate(PIECES)
                if word_bytes[:end].endswith(piece)
            ]
            log_probs = [
                log_alphas[end - len(piece)] + np.log(probabilities[piece_id])
                for piece_id, piece in suffixes
            ]
            log_alphas.append(np.logaddexp.reduce(log_probs))
        return log_alphas[-1]

    words = ["ab" * 100, "b", "a" + "ba" * 16, "éab" * 16]
    vocabulary = Vocabulary(PIECES)
    probabilities = np.random.default_rng(0).random((vocabulary.size, 2)) * [0.1, 1e-6]
    lattice = Lattice(vocabulary, pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(
        np.array([forward(word.encode()) for word in words])
    )
    piece_counts = lattice.expected_counts(
        probabilities, np.array([1, 0, 0, 1]), np.ones(4)
    )
    assert list(map(len, PIECES)) @ piece_counts[: len(PIECES)] == pytest.approx(
        [1 + 33, 200 + 64]
    )


def test_long_low_probability_word_does_not_underflow():
    vocabulary = Vocabulary([])
    [[log_likelihood]] = Lattice(vocabulary, pa.array(["z" * 100_000])).log_likelihoods(
        np.full((vocabulary.size, 1), 1e-7)
    )
    assert log_likelihood == pytest.approx(100_000 * math.log(1e-7))


def test_predicts_language_of_held_out_documents(spark, sample):
    predictions = collect_by_id(
        queries.document_languages(spark, sample.folder),
        "held_out",
        "lang_pred",
        "score",
    )
    outcomes = Counter()
    for row in read_dataset_rows(sample, "documents"):
        held_out, language, score = predictions.pop(row["doc_id"])
        assert (
            held_out == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) and 0 <= score <= 1
        )
        outcomes[language == row["lang"]] += held_out
    assert not predictions and outcomes[True] >= 0.98 * outcomes.total()


def test_handles_edge_case_texts_and_empty_model(spark):
    languages = [*SYLLABLES] * 5
    texts = [
        generate_sentence(seed, 100, language)
        for seed, language in enumerate(languages)
    ]
    model = fit_language_model(
        make_documents(
            spark,
            [*texts, None, "12", "unlabelled"],
            langs=[*languages, "xx", "yy", None],
        )
    )
    assert model.languages == sorted(SYLLABLES)

    test_df = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            generate_sentence(77, 400_000, "de"),
            generate_sentence(78, 8, "fr").upper(),
        ],
    )
    predictions = collect_by_id(
        identify_languages(test_df.union(test_df), model), "lang_pred", "score"
    )
    assert [
        doc_id for doc_id in sorted(predictions) if predictions[doc_id] == ("und", 0)
    ] == [0, 1, 2, 4, 5]
    *_, long_text_pred, uppercase_pred = (
        predictions[doc_id] for doc_id in sorted(predictions)
    )
    assert (long_text_pred[0], uppercase_pred[0]) == ("de", "fr")
    tied_model = replace(model, probabilities=model.probabilities[:, [0, 0, 0]])
    tied_score = pytest.approx(1 / 3)
    assert tied_model.predict(pa.array(["tie"])).to_pylist() == [
        {"lang_pred": "de", "score": tied_score, "is_known": ANY}
    ]

    empty_df = make_documents(spark, [])
    assert identify_languages(empty_df, model).collect() == []
    assert collect_by_id(
        identify_languages(
            make_documents(spark, ["word"]), fit_language_model(empty_df)
        ),
        "lang_pred",
    ) == {0: "und"}


def test_distinguishes_300_languages_and_rejects_oversized_model(spark, tmp_path):
    (empty_vocab_path := tmp_path / "empty.tiktoken").touch()
    languages = ["".join(letters) for letters in combinations(ascii_lowercase[:25], 2)]
    docs_df = make_documents(
        spark, [language * 9 for language in languages], langs=languages
    )
    model = fit_language_model(docs_df, str(empty_vocab_path), n_iterations=1)
    assert (
        collect_by_id(identify_languages(docs_df, model), "lang_pred")
        == dict(enumerate(languages))
        and len(languages) == 300
    )
    with pytest.raises(ValueError, match="max_bytes"):
        fit_language_model(docs_df, str(empty_vocab_path), max_bytes=299 * 1024)
