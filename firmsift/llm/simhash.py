"""SimHash near-duplicate detection using an anchor-point Hamming distance join (Afrati et al., 2014).

Anchors are the codewords of a covering code. Each fingerprint has a home anchor within the covering radius and is
replicated to every anchor within that radius plus the distance threshold. By the triangle inequality, this includes
the home anchors of all fingerprints within the threshold.

A code over all 64 bits would need either hundreds of thousands of replicas or very large groups. Instead, the perfect
31-bit Hamming code (radius 1) is applied to each half of the fingerprint, with the threshold split between the halves:
at distance 4, the low halves differ in at most 2 bits or the high halves in at most 1. This needs at most 172 replicas,
spread over 2^27 anchors, and has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from firmsift.functions.expressions import ColumnOrName
from firmsift.llm.arrays import lengths_to_offsets, batch_slices, concat_ranges
from firmsift.llm.linking import spanning_forest, build_tiles, with_connected_components
from firmsift.llm.tasks import text_udf
from firmsift.sources.scratch import stage_to_parquet

MAX_DISTANCE = 7
_SEED = 42
_COVERING_RADIUS = 1
_CODE_BITS, _CHECK_BITS = 31, 5
_ANCHORS_PER_HALF = 1 << (_CODE_BITS - _CHECK_BITS)
# Columns of the parity-check matrix. Unit columns come first, so a codeword is identified by its upper bits.
_PARITY_COLUMNS = sorted(range(1, _CODE_BITS + 1), key=int.bit_count)
_VALUES_PER_BATCH = 1 << 19


def simhash(text: ColumnOrName, shingle_words: int = 4) -> Column:
    """Compute the text's 64-bit SimHash fingerprint as 16 hex digits.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on ASCII whitespace with
    A-Z lowercased. A text with fewer than `shingle_words` words is a single shingle. The fingerprint is zero if the
    text is null or has no words.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(data, shingle_words)
                for data in texts.cast(pa.large_binary()).to_pylist()
            ]
        )

    return text_udf(fingerprint_batch, "string", text)


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, the `fingerprint` of its `text`, and its `component_id` from `cluster_fingerprints`.

    Null and empty texts get a zero fingerprint, long texts are not truncated, and a bit set in exactly half the hashes
    is 0. Duplicate rows are preserved. A null `doc_id` is never the id of a component that has a non-null one. Empty
    input returns no rows, and other columns are ignored.
    """
    fingerprints_df = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(stage_to_parquet(fingerprints_df), max_distance)


def cluster_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Cluster fingerprints into connected components, linking pairs within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint` and `component_id`, the smallest `doc_id` in the component. Fingerprints are
    deduplicated before replication. Skewed anchors are split into tiles of `tile_size` fingerprints per side, and each
    tile emits only the edges needed to connect its members.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    distinct_df = stage_to_parquet(fingerprints_df.select("fingerprint").distinct())
    # A pair that exceeds the thresholds of both halves differs in at least `max_distance + 1` bits.
    thresholds = [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]
    occupied_anchors = _broadcast_occupied_anchors(
        _assign_to_anchors(distinct_df, [0] * len(thresholds))
    )
    assignments_df = stage_to_parquet(
        _assign_to_anchors(distinct_df, thresholds, occupied_anchors)
    ).withColumn("weight", F.lit(1))
    tiles_df = stage_to_parquet(
        build_tiles(assignments_df, tile_size).select("hosts", "guests")
    )
    edges_df = tiles_df.mapInArrow(
        partial(_find_close_pairs, max_distance), "a string, b string"
    )
    return with_connected_components(
        fingerprints_df.select("doc_id", "fingerprint"), "fingerprint", edges_df
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> str:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[start : start + (1 << 15)].view(np.uint8)).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes().hex()


def _assign_to_anchors(
    distinct_df: DataFrame,
    thresholds: list[int],
    occupied_anchors: Broadcast | None = None,
) -> DataFrame:
    """Replicate each fingerprint (`member`) to every anchor (`group`) in range of either half.

    `is_host` is true at the fingerprint's home anchors.
    """
    masks_by_half = [
        _flip_masks_by_syndrome(_COVERING_RADIUS + threshold)
        for threshold in thresholds
    ]

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = np.frombuffer(
                bytes.fromhex("".join(batch["fingerprint"].to_pylist())), ">i8"
            ).astype(np.int64)
            for half, (masks, offsets) in enumerate(masks_by_half):
                words = fingerprints >> 32 * half & (1 << _CODE_BITS) - 1
                syndromes = _compute_syndromes(words)
                counts = np.diff(offsets)[syndromes]
                for chunk in batch_slices(counts, _VALUES_PER_BATCH):
                    # XOR with a mask yields a codeword exactly when the mask and the word have the same syndrome.
                    chunk_masks = masks[
                        concat_ranges(offsets[syndromes[chunk]], counts[chunk])
                    ]
                    anchors = (
                        (words[chunk].repeat(counts[chunk]) ^ chunk_masks)
                        >> _CHECK_BITS
                    ) + half * _ANCHORS_PER_HALF
                    columns = (
                        anchors,
                        fingerprints[chunk].repeat(counts[chunk]),
                        np.bitwise_count(chunk_masks) <= _COVERING_RADIUS,
                    )
                    rows = pa.record_batch(
                        list(columns), ["group", "member", "is_host"]
                    )
                    yield (
                        rows.filter(
                            occupied_anchors.value[anchors >> 6] >> (anchors & 63) & 1
                            == 1
                        )
                        if occupied_anchors
                        else rows
                    )

    return distinct_df.mapInArrow(
        replicate, "group bigint, member bigint, is_host boolean"
    )


def _broadcast_occupied_anchors(home_anchors_df: DataFrame) -> Broadcast:
    """Broadcast a bitmap of home anchors so replication can skip all others. It is 16 MiB regardless of corpus size."""
    bitmap_df = home_anchors_df.groupBy(F.shiftright("group", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(group & 63)))")
    )
    indices, bits = bitmap_df.toArrow().columns
    bitmap = np.zeros(2 * _ANCHORS_PER_HALF // 64, np.int64)
    bitmap[indices.to_numpy()] = bits.to_numpy()
    return home_anchors_df.sparkSession.sparkContext.broadcast(bitmap)


def _flip_masks_by_syndrome(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all masks with at most `radius` bits set, sorted by syndrome, and the offsets of each syndrome's masks."""
    bits = [1 << bit for bit in range(_CODE_BITS)]
    masks = np.array(
        [
            sum(set_bits)
            for weight in range(radius + 1)
            for set_bits in combinations(bits, weight)
        ]
    )
    syndromes = _compute_syndromes(masks)
    return masks[np.argsort(syndromes)], lengths_to_offsets(np.bincount(syndromes))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [(words >> bit & 1) * column for bit, column in enumerate(_PARITY_COLUMNS)]
    )


def _find_close_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_hosts, n_guests = (
            batch[side].value_lengths().to_numpy().astype(np.int64)
            for side in ("hosts", "guests")
        )
        for chunk in batch_slices(n_hosts * n_guests, _VALUES_PER_BATCH):
            hosts, guests = (
                batch[side][chunk].flatten().to_numpy().view(np.uint64)
                for side in ("hosts", "guests")
            )
            pairs_per_host = n_guests[chunk].repeat(n_hosts[chunk])
            a, b = (
                hosts.repeat(pairs_per_host),
                guests[
                    concat_ranges(
                        lengths_to_offsets(n_guests[chunk])[:-1].repeat(n_hosts[chunk]),
                        pairs_per_host,
                    )
                ],
            )
            is_match = (a < b) & (np.bitwise_count(a ^ b) <= max_distance)
            endpoints = [
                [f"{value:016x}" for value in side.tolist()]
                for side in spanning_forest(a[is_match], b[is_match])
            ]
            yield pa.record_batch(
                [pa.array(side, pa.string()) for side in endpoints], ["a", "b"]
            )
