"""Tests for SimHash and SpotSigs near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from firmsift.llm import queries
from firmsift.llm.linking import build_tiles
from firmsift.llm.simhash import cluster_fingerprints, find_near_duplicate_groups
from firmsift.llm.spotsigs import (
    SpotSigsConfig,
    signatures_to_hex,
    fingerprint_documents,
    jaccard_similarity,
    find_similar_groups,
    spot_signatures,
)
from tests.llm import plain
from tests.llm.plain import generate_sentence, replace_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    list_staged_files,
    read_dataset_rows,
)
from tests.support import assert_same_rows


def within_hamming_distance(max_distance):
    return lambda a, b: (a ^ b).bit_count() <= max_distance


def expected_groups(texts_by_id):
    fingerprints = {doc_id: plain.simhash(text) for doc_id, text in texts_by_id.items()}
    component_ids = plain.components(fingerprints, within_hamming_distance(4))
    return [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_simhash_groups_match_brute_force_on_sample(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_dataset_rows(sample, "documents")
    }
    assert_same_rows(
        queries.simhash_groups(spark, sample.folder), expected_groups(texts)
    )


def test_simhash_handles_edge_cases_duplicates_and_empty_input(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A\x0bb  C",
        "a b c",
        "a b c d e",
        generate_sentence(0, 70_000),
        replace_words(generate_sentence(0, 70_000), 5000),
    ]
    expected = expected_groups(dict(enumerate(texts)))
    actual_df = find_near_duplicate_groups(
        make_documents(spark, [*texts, "x", "x"], [*range(len(texts)), 3, None])
    )
    assert_same_rows(actual_df, [*expected, expected[3], (None, *expected[3][1:])])
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize("distance, tile_size", [(4, 16), (0, 512), (5, 512)])
def test_clustering_finds_all_pairs_regardless_of_which_bits_differ(
    spark, distance, tile_size
):
    def flip_bits(fingerprint, n_bits, positions):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    rng, fingerprints = random.Random(distance), []
    for positions in [
        range(64),
        range(32),
        range(32, 64),
        [0, 1, 30, 31, 32, 33, 62, 63],
    ] * 60:
        fingerprints.append(rng.getrandbits(64))
        fingerprints.append(
            flip_bits(fingerprints[-1], distance + (rng.random() < 0.3), positions)
        )
    fingerprints += [
        flip_bits(fingerprints[0], rng.randrange(7), range(0, 64, 3))
        for _ in range(300)
    ]
    fingerprints_df = spark.createDataFrame(
        [
            (doc_id, f"{fingerprint:016x}")
            for doc_id, fingerprint in enumerate(fingerprints)
        ],
        ["doc_id", "fingerprint"],
    )
    actual = collect_by_id(
        cluster_fingerprints(fingerprints_df, distance, tile_size), "component_id"
    )
    assert actual == plain.components(
        dict(enumerate(fingerprints)), within_hamming_distance(distance)
    )


def test_splits_large_group_into_small_tiles_covering_all_pairs(spark):
    members_df = spark.range(300).selectExpr(
        "0 AS group", "id AS member", "id < 100 AS is_host", "1 AS weight"
    )
    tiles = build_tiles(members_df, 25).collect()
    assert max(len(tile.hosts) + len(tile.guests) for tile in tiles) < 90
    pairs = [
        (left, right) for tile in tiles for left in tile.hosts for right in tile.guests
    ]
    assert sorted(pairs) == [
        (left, right) for left in range(100) for right in range(300)
    ]


@pytest.mark.parametrize(
    "spotting",
    [SpotSigsConfig(), SpotSigsConfig(chain_length=2, distance=2, max_gap=3)],
)
def test_spot_signature_jaccard_similarity_matches_reference(spark, spotting):
    table_text = " | ".join(f"cell{i}" for i in range(60))
    texts = [
        None,
        "",
        "x",
        "the",
        generate_sentence(0, 300),
        replace_words(generate_sentence(0, 300), 20),
        generate_sentence(1, 300, "fr"),
        table_text,
        table_text[:400],
    ]
    pairs_df = spark.createDataFrame(
        [*combinations(texts, 2), (table_text, table_text.upper())],
        "a string, b string",
    )
    pairs_df = pairs_df.withColumns(
        {"x": spot_signatures("a", spotting), "y": spot_signatures("b", spotting)}
    )
    similarities_df = pairs_df.select(
        "a",
        "b",
        jaccard_similarity("x", "y"),
        jaccard_similarity("x", "y", 0.7),
        signatures_to_hex("x"),
    )
    for a, b, exact, pruned, signatures_hex in similarities_df.collect():
        signatures_a = plain.spot_signatures(a, spotting)
        signatures_b = plain.spot_signatures(b, spotting)
        assert exact == pytest.approx(
            plain.jaccard(signatures_a, signatures_b)
        ) and len(signatures_hex) == 16 * len(signatures_a)
        assert pruned == exact or (pruned == 0 and exact < 0.7)


@pytest.mark.parametrize(
    "threshold, tile_size", [(0.8, 200), (0.44, 50_000), (1.0, 50_000)]
)
def test_length_partitioning_and_pruning_preserve_components(
    spark, threshold, tile_size
):
    originals = [generate_sentence(seed, 20 + 15 * seed) for seed in range(14)]
    texts = [
        replace_words(text, stride, stride)
        for text in originals
        for stride in (7, 15, 40, 90)
    ]
    texts += [
        text[: len(text) * tenths // 10]
        for text in originals
        for tenths in (4, 6, 8, 9, 10, 10)
    ] + [None, "", "!"]
    signature_sets = {
        doc_id: plain.spot_signatures(text, SpotSigsConfig())
        for doc_id, text in enumerate(texts)
    }
    actual = collect_by_id(
        find_similar_groups(
            make_documents(spark, texts), threshold, tile_size=tile_size
        ),
        "component_id",
    )
    assert actual == plain.components(
        signature_sets, lambda a, b: plain.jaccard(a, b) >= threshold
    )


@pytest.mark.parametrize("tile_size", [100, 50_000])
def test_links_similar_sets_that_differ_from_group_representative(spark, tile_size):
    # Each word is a signature and occurs in a third of the texts, so no group's representative is similar to its members.
    rng = random.Random(0)
    words = [f"w{i}" for i in range(24)]
    config = SpotSigsConfig(anchors=frozenset(words), chain_length=0)
    signature_sets = {
        doc_id: set(rng.sample(words, rng.randint(7, 9))) for doc_id in range(250)
    }
    docs_df = make_documents(
        spark, [" ".join(signatures) for signatures in signature_sets.values()]
    )
    expected = plain.components(signature_sets, lambda a, b: plain.jaccard(a, b) >= 0.6)
    assert (
        collect_by_id(
            find_similar_groups(docs_df, 0.6, config, tile_size), "component_id"
        )
        == expected
    )
    assert 50 < len(set(expected.values())) < 200


def test_long_near_duplicates_are_not_replicated_per_shared_signature(spark):
    long_text = generate_sentence(0, 150_000)
    texts = [
        long_text,
        replace_words(long_text, 500),
        replace_words(long_text, 300, 1),
        generate_sentence(1, 150_000),
    ]
    files_before = list_staged_files(spark)
    assert collect_by_id(
        find_similar_groups(make_documents(spark, texts)), "component_id"
    ) == {0: 0, 1: 0, 2: 0, 3: 3}
    assert sum(
        file.stat().st_size for file in list_staged_files(spark) - files_before
    ) < 2 * sum(map(len, texts))


def test_spot_signatures_handle_edge_cases_duplicates_and_empty_input(spark):
    docs_df = make_documents(spark, [*EDGE_CASE_TEXTS, generate_sentence(0, 400_000)])
    grouped = fingerprint_documents(docs_df.union(docs_df), SpotSigsConfig()).groupBy(
        "doc_id", F.hash("signatures")
    )
    actual = sorted(
        grouped.agg(F.count("*"), F.max(F.array_size("signatures"))).collect()
    )
    assert [row[2:] for row in actual[:-1]] == [
        (2, size) for size in (0, 0, 0, 1, 1, 1, 1, 1, 1)
    ]
    assert actual[-1][3] > 50_000
    assert find_similar_groups(make_documents(spark, [])).collect() == []
