"""Tests comparing the suffix array with a naive sort, and repeat removal with brute-force window counts."""

import hashlib
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmsift.llm import queries
from firmsift.llm.repeats import remove_repeats
from firmsift.llm.suffix_array import build_suffix_array
from tests.llm.plain import generate_sentence, replace_words, remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_dataset_rows,
)
from tests.support import assert_same_rows


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(st.integers(0, 3), max_size=40), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, n_copies):
    text = symbols * n_copies
    assert build_suffix_array(np.array(text, np.int64)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def assert_matches_reference(spark, texts, width, ids=None, **options):
    actual = (
        remove_repeats(make_documents(spark, texts, ids), width, **options)
        .select("text", "spans", "kept")
        .collect()
    )
    expected = [
        (text, tuple(spans), kept)
        for text, (spans, kept) in zip(texts, remove_repeated_spans(texts, width))
    ]
    assert_same_rows(
        [(text, tuple(spans), bytes(kept)) for text, spans, kept in actual], expected
    )


def test_removed_repeats_matches_reference_on_sample(spark, sample):
    rows = read_dataset_rows(sample, "documents")
    expected = []
    reference_results = (
        remove_repeated_spans([row["text"] for row in rows], width)
        for width in (400, 250)
    )
    for row, (spans, without_spans), (passages, without_passages) in zip(
        rows, *reference_results
    ):
        n_bytes = len(row["text"].encode())
        removal_stats = (
            n_bytes - len(without_spans),
            len(spans),
            hashlib.sha256(without_spans).hexdigest(),
        )
        expected.append(
            (
                row["doc_id"],
                n_bytes,
                *removal_stats,
                bool(passages),
                n_bytes - len(without_passages),
                tuple(passages),
            )
        )
    actual = queries.removed_repeats(spark, sample.folder).collect()
    assert_same_rows([(*row[:-1], tuple(row.passages)) for row in actual], expected)


def test_handles_edge_case_periodic_and_long_texts_with_duplicate_ids(spark):
    long_text = generate_sentence(0, 20_000)
    passage = generate_sentence(1, 200)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 200,
        "cd" * 201,
        long_text,
        replace_words(long_text, 90),
        f"<{passage[:400]}>",
        f"[{passage[:400]}]",
    ]
    texts += [
        passage[500:899],
        passage[500:899],
        passage[:200],
        passage[200:400],
        generate_sentence(2, 99),
        generate_sentence(2, 99),
    ]
    assert_matches_reference(spark, texts, 400, ids=[None, 7, 7] * 7)


@pytest.mark.parametrize("width, max_group", [(1, 4096), (13, 4096), (70, 2)])
def test_handles_small_alphabet_and_skewed_anchors(spark, width, max_group):
    rng = random.Random(width)
    source_text = "".join(rng.choices("ab\0é", k=width * 6))

    def generate_text():
        starts = rng.choices(range(len(source_text)), k=3)
        return rng.choice("xyz").join(
            source_text[start : start + rng.randrange(2 * width)] for start in starts
        )

    assert_matches_reference(
        spark, [*(generate_text() for _ in range(60)), "q"], width, max_group=max_group
    )


def test_crc32_collision_with_same_id_does_not_mix_spans(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    assert_matches_reference(
        spark, ["plumless", "buckeroo", "plumless!"], 8, ids=[None, None, 1]
    )


def test_spans_expand_to_character_boundaries(spark):
    result_df = remove_repeats(
        make_documents(spark, ["1é0123456789é2", "3ũ0123456789è4"]),
        8,
        whole_characters=True,
    )
    assert collect_by_id(result_df, "kept") == {0: b"12", 1: b"34"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
