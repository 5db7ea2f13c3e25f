"""Tests for MinHash groups and star-based connected components against brute force. All texts are synthetic."""

import random

import numpy as np
import pytest

from firmsift.llm import minhash, queries
from firmsift.llm.minhash import minhash_groups
from firmsift.llm.shingles import MinHashScheme
from firmsift.llm.stars import star_components
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    inject_task_failure,
    read_dataset_rows,
)
from tests.support import assert_same_rows


def brute_force_groups(texts, shingle_words=5):
    shingle_sets = {
        doc_id: plain.shingle_set(text, shingle_words) for doc_id, text in texts.items()
    }

    def are_near_duplicates(a, b):
        return (
            a
            and 100 * min(len(a), len(b)) >= 80 * max(len(a), len(b))
            and 100 * len(a & b) >= 80 * len(a | b)
        )

    component_ids = plain.components(shingle_sets, are_near_duplicates)
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingle_sets
    }


def collect_groups(groups_df):
    return collect_by_id(groups_df, "n_shingles", "component_id", "kept")


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"w{rng.randrange(3)}"
    return " ".join(words)


def test_groups_match_brute_force_on_sample(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_dataset_rows(sample, "documents")
    }
    expected = brute_force_groups(texts, 4)
    assert collect_groups(queries.minhash_duplicates(spark, sample.folder)) == expected
    assert sum(not is_kept for _, _, is_kept in expected.values()) > len(texts) - len(
        set(texts.values())
    )


def test_large_clusters_chains_and_threshold_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "_BLOCK_SHINGLES", 8000)
    rng = random.Random(1)
    numbers = [str(number) for number in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[plain.generate_sentence(1, 60)] * 80,
        *(
            apply_random_edits(
                plain.generate_sentence(2, 150), rng.choice([1, 3, 4, 4, 5]), rng
            )
            for _ in range(150)
        ),
        *(
            f"{plain.generate_sentence(3, 80)} {plain.generate_sentence(seed, rng.randint(8, 40))}"
            for seed in range(100, 220)
        ),
        *(" ".join(numbers[start : start + 49]) for start in range(0, 200, 5)),
        *(" ".join(numbers[start : start + 48]) for start in (300, 305)),
        *("One  TWO\tthree", "one two three", "one two thrÉe", "one two thrée"),
        *(plain.generate_sentence(4, 30_000), plain.generate_sentence(4, 29_000)),
    ]
    rng.shuffle(texts)
    expected = brute_force_groups(dict(enumerate(texts)))
    assert (
        collect_groups(
            minhash_groups(
                inject_task_failure(make_documents(spark, texts).drop("a.b")),
                tile_size=16,
            )
        )
        == expected
    )


def test_handles_null_ids_shared_ids_and_duplicate_rows(spark):
    first, second, third = (plain.generate_sentence(seed, 24) for seed in range(3))
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (7, second),
        (3, second),
        (None, third),
        (None, None),
        (9, ""),
    ]
    ids, texts = zip(*rows)
    expected = [
        (None, 20, 7, False),
        (7, 20, 7, True),
        (7, 20, 7, True),
        (7, 20, 3, False),
        (3, 20, 3, True),
    ]
    singletons = [(None, 20, None, True), (None, 0, None, True), (9, 0, 9, True)]
    assert_same_rows(
        minhash_groups(make_documents(spark, texts, ids)), expected + singletons
    )


def test_empty_input_returns_no_rows(spark):
    assert minhash_groups(make_documents(spark, [])).collect() == []


def test_signatures_estimate_jaccard_similarity_and_find_threshold_pairs():
    scheme, estimates = MinHashScheme(), []
    for seed in range(300):
        hashes = np.random.default_rng(seed).integers(2**64, size=100, dtype=np.uint64)
        a = scheme.signature(hashes[:90])
        b = scheme.signature(hashes[10:])
        assert (
            scheme.agree(a[None], b[None])
            and (a == b).reshape(scheme.n_bands, -1).all(axis=1).any()
        )
        assert not scheme.agree(a[None], scheme.signature(hashes[60:])[None])
        estimates.append((a == b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) == pytest.approx(
        (0.8 * 0.2 / scheme.n_hashes) ** 0.5, rel=0.2
    )


@pytest.mark.parametrize(
    "values",
    [
        {"shingle_words": 0},
        {"min_percent": 0},
        {"min_percent": 101},
        {"miss_chance": 0},
    ],
)
def test_scheme_rejects_out_of_range_parameters(values):
    with pytest.raises(ValueError, match="out of range"):
        MinHashScheme(**values)


def test_star_components_label_chain_and_hubs_with_min_node_id(spark):
    chain = random.Random(2).sample(range(100), 100)
    hub_edges = [(999, node) for node in range(200, 300)] + [
        (300, node) for node in range(301, 400)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        *hub_edges[:5],
        (500, 500),
        (501, None),
    ]
    expected = [
        (node, node // 100 * 100)
        for node in [*range(100), *range(200, 400)]
        if node % 100
    ] + [(999, 200)]
    assert_same_rows(
        star_components(spark.createDataFrame(edges, "a bigint, b bigint")), expected
    )
