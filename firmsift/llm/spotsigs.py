"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

A spot signature is a common word (the anchor) plus the chain of content words that follows it. Anchors are frequent in
prose and rare in navigation and ads, so signatures capture a page's main content. A document's fingerprint is its set
of signatures.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName
from firmsift.llm.arrays import (
    RangeHasher,
    to_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    raw_bytes,
    run_starts,
)
from firmsift.llm.linking import build_tiles, with_connected_components
from firmsift.llm.tasks import text_udf
from firmsift.llm.words import split_words
from firmsift.operators.components import connected_components
from firmsift.operators.joins import KeyFilter, lookup_join
from firmsift.sources.scratch import stage_to_parquet

# Articles and auxiliary verbs of English, French, German and Spanish.
ANCHORS = frozenset(
    "a an the is are was were be been has have had can will do does did "
    "le la les un une des du est sont été ont "
    "der die das den dem ein eine einen ist sind war hat haben wird "
    "el los las una es son fue ha han".split()
)
# The most common prepositions, conjunctions and pronouns of the same languages.
STOP_WORDS = frozenset(
    "of and to in that for it with as on at by from or this not but he she they we you "
    "de et en que qui pour dans sur par pas au avec ou il elle ce se ne "
    "und zu von mit sich auf für im nicht als auch er sie "
    "y del por con no para al lo su como".split()
)
# Prevents floating-point error from pushing products such as 0.8 * 15 across an integer boundary.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature extraction settings. A chain takes every `distance`-th content word and stops at the end of the text.

    The first word of a text is also an anchor, as is any word more than `max_gap` positions past the last common word
    (or the first word). Otherwise short texts, tables and other languages would have no signatures and would all match.
    """

    anchors: frozenset[str] = ANCHORS
    stop_words: frozenset[str] = STOP_WORDS
    chain_length: int = 3
    distance: int = 1
    max_gap: int = 16

    def spot(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        data, byte_offsets = raw_bytes(words.distinct)
        hashes = RangeHasher(data).of(byte_offsets[:-1], byte_offsets[1:])
        word_to_text = parent_indices(words.offsets)

        def is_in(vocabulary: frozenset[str]) -> np.ndarray:
            return np.asarray(
                pc.is_in(words.distinct, pa.array(list(vocabulary), pa.string()))
            )[words.codes]

        positions = np.arange(len(word_to_text))
        is_common = is_in(self.anchors | self.stop_words)
        is_first = positions == words.offsets[word_to_text]
        gap = positions - np.maximum.accumulate(
            np.where(is_common | is_first, positions, 0)
        )
        anchor_idx = np.flatnonzero(
            is_in(self.anchors) | is_first | (gap > self.max_gap)
        )

        content_hashes = np.append(hashes[words.codes[~is_common]], np.uint64(0))
        content_offsets = lengths_to_offsets(~is_common)
        signatures = hashes[words.codes[anchor_idx]]
        text_idx = word_to_text[anchor_idx]
        for step in range(1, self.chain_length + 1):
            next_idx = content_offsets[anchor_idx + 1] + step * self.distance - 1
            signatures = (
                mix64(signatures)
                + content_hashes[
                    np.where(
                        next_idx < content_offsets[words.offsets[text_idx + 1]],
                        next_idx,
                        -1,
                    )
                ]
            )

        order = np.lexsort((signatures.view(np.int64), text_idx))
        unique_idx = order[run_starts(text_idx[order], signatures[order])]
        return to_list_array(
            signatures[unique_idx].view(np.int64),
            np.searchsorted(text_idx[unique_idx], np.arange(len(texts) + 1)),
        )


def spot_signatures(
    text: ColumnOrName, config: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return the full text's sorted, distinct 64-bit signature hashes; empty if the text is null or has no words."""
    return text_udf(config.spot, "array<bigint>", text)


def signatures_to_hex(signatures: ColumnOrName) -> Column:
    """Encode a fingerprint as a string with 16 hex digits per signature."""
    return F.lower(
        F.array_join(
            F.transform(signatures, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def length_partition(n_signatures: Column, threshold: float) -> Column:
    """Bucket set sizes so that sets with Jaccard similarity >= `threshold` fall in the same or adjacent partitions."""
    return F.floor(
        F.log(F.greatest(n_signatures, F.lit(1)))
        / -math.log(threshold - _ROUNDING_TOLERANCE)
    )


def jaccard_similarity(
    a: ColumnOrName, b: ColumnOrName, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty.

    If `threshold` is set, pairs whose length partitions are too far apart to reach it skip the comparison and score 0.
    """
    size_a = F.array_size(a)
    size_b = F.array_size(b)
    overlap = F.array_size(F.array_intersect(a, b))
    jaccard = F.coalesce(F.try_divide(overlap, size_a + size_b - overlap), F.lit(1.0))
    if not threshold:
        return jaccard
    partition_distance = F.abs(
        length_partition(size_a, threshold) - length_partition(size_b, threshold)
    )
    return F.when(partition_distance <= 1, jaccard).otherwise(0.0)


def fingerprint_documents(
    documents: DataFrame, config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Add or replace the `signatures` column, computed from `text`.

    Rows are processed independently, without truncation or a shuffle, so identical texts get identical signatures and
    empty input returns no rows. A text that is null or has no words gets an empty array.
    """
    return documents.withColumn("signatures", spot_signatures("text", config))


def find_similar_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    config: SpotSigsConfig = SpotSigsConfig(),
    tile_size: int = 50_000,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with Jaccard similarity >= `threshold`.

    Returns each row's `doc_id` and `component_id`, the smallest `doc_id` in the component.

    Fingerprints are deduplicated first. Candidate pairs must be in the same or adjacent length partitions and share one
    of their rarest signatures, as any two similar sets do (prefix filtering). The index stores only set sizes.
    Signatures are joined back for the candidates that survive pruning, in tiles of `tile_size` signatures per side.

    Texts that are null or have no words form one component, and long texts are not truncated. Duplicate rows are
    preserved, empty input returns no rows, and other columns are ignored.
    """
    if not 0.01 <= threshold <= 1:
        raise ValueError("threshold must be from 0.01 to 1")
    fingerprints_df = fingerprint_documents(documents.select("doc_id", "text"), config)
    sets_df = stage_to_parquet(
        fingerprints_df.select(
            "doc_id", F.md5(signatures_to_hex("signatures")).alias("node"), "signatures"
        )
    )
    distinct_df = sets_df.select("node", "signatures").dropDuplicates(["node"])
    distinct_df = stage_to_parquet(
        distinct_df.withColumn("number", F.monotonically_increasing_id())
    )

    index_df = stage_to_parquet(_build_prefix_index(distinct_df, threshold))
    leader_edges_df = stage_to_parquet(
        _link_to_group_leaders(index_df, distinct_df, threshold)
    )
    tiles_df = _build_candidate_tiles(
        index_df, connected_components(leader_edges_df), threshold, tile_size
    )
    tile_edges_df = _with_signatures(tiles_df, distinct_df).mapInArrow(
        partial(_find_similar_pairs, threshold), "a string, b string"
    )
    return with_connected_components(
        sets_df.select("doc_id", "node"),
        "node",
        leader_edges_df.unionByName(tile_edges_df),
    ).drop("node")


def _build_prefix_index(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index that assigns each set to a `group` for each of its rarest shared signatures.

    `n` is the set size, and `n_left` counts the signatures from the indexed one onward, ordered rarest first. Each set
    is indexed in its own length partition and the one below, so it shares a group with every potential match. Exploded
    signatures are keyed by `number`, which is much smaller to shuffle than `node`.
    """
    postings_df = sets_df.select("number", F.explode("signatures").alias("signature"))
    shared_df = stage_to_parquet(
        postings_df.groupBy("signature")
        .agg(F.count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    sorted_by_freq = F.sort_array(F.collect_list(F.struct("n_sets", "signature")))[
        "signature"
    ].alias("shared")
    with_freq_df = lookup_join(
        KeyFilter(shared_df, "signature").narrow(postings_df),
        shared_df,
        "signature",
        "inner",
    )
    sizes_df = sets_df.select("number", "node", F.array_size("signatures").alias("n"))
    with_size_df = (
        with_freq_df.groupBy("number").agg(sorted_by_freq).join(sizes_df, "number")
    )
    entries_df = with_size_df.selectExpr(
        "node", "n", "inline(transform(shared, (x, i) -> struct(x, size(shared) - i)))"
    )
    prefix_df = entries_df.toDF("node", "n", "signature", "n_left").filter(
        f"n_left >= n * {threshold - _ROUNDING_TOLERANCE}"
    )
    group_key = F.xxhash64(
        "signature", length_partition(F.col("n"), threshold) - F.col("below")
    )
    return prefix_df.withColumn("below", F.explode(F.lit([0, 1]))).select(
        group_key.alias("group"), "node", "n", "n_left"
    )


def _passes_positional_filter(a: Column, b: Column, threshold: float) -> Column:
    """Check if two sets can reach the minimum overlap, which `n_left` bounds at their rarest shared signature."""
    return F.least(a["n_left"], b["n_left"]) >= _min_overlap(a["n"] + b["n"], threshold)


def _min_overlap(combined_size: Column | int, threshold: float) -> Column | float:
    """Return the number of signatures that two sets must share to reach `threshold`."""
    return combined_size * threshold / (1 + threshold) - _ROUNDING_TOLERANCE


def _link_to_group_leaders(
    index_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Link each set to the smallest node in each of its groups, if similar. This connects most near-duplicates."""
    member = F.struct("node", "n", "n_left")
    with_leader_df = lookup_join(
        index_df,
        index_df.groupBy("group").agg(F.min(member).alias("leader")),
        "group",
        "inner",
    )
    candidates_df = with_leader_df.filter("node != leader.node").filter(
        _passes_positional_filter(member, F.col("leader"), threshold)
    )
    pairs_df = stage_to_parquet(
        candidates_df.selectExpr("leader.node AS a", "node AS b").distinct()
    )
    with_leader_set_df = lookup_join(
        pairs_df, sets_df.selectExpr("node AS a", "signatures AS of_a"), "a", "inner"
    )
    with_both_sets_df = with_leader_set_df.join(
        sets_df.selectExpr("node AS b", "signatures AS of_b"), "b"
    )
    return with_both_sets_df.filter(
        jaccard_similarity("of_a", "of_b") >= threshold - _ROUNDING_TOLERANCE
    ).select("a", "b")


def _build_candidate_tiles(
    index_df: DataFrame, components_df: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Build distinct tiles of `hosts` and `guests`, keeping sets with a candidate match in a different `component`."""
    labeled_df = stage_to_parquet(
        index_df.join(components_df, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    sizes_df = labeled_df.groupBy("group", "component").count()
    largest_df = sizes_df.groupBy("group").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    # Every cross-component pair has a set outside the group's largest component, so only those sets need to be hosts.
    members_df = lookup_join(labeled_df, largest_df, "group", "inner").selectExpr(
        "group",
        "struct(node, component, n, n_left) AS member",
        "component != largest AS is_host",
        "n AS weight",
    )

    def filter_candidates(side: str, other_side: str) -> Column:
        def has_candidate(a: Column) -> Column:
            return F.exists(
                other_side,
                lambda b: (a["component"] != b["component"])
                & _passes_positional_filter(a, b, threshold),
            )

        return F.sort_array(
            F.transform(
                F.filter(side, has_candidate), lambda a: a.dropFields("n", "n_left")
            )
        )

    pruned_df = build_tiles(stage_to_parquet(members_df), tile_size).select(
        filter_candidates("hosts", "guests"), filter_candidates("guests", "hosts")
    )
    return pruned_df.toDF("hosts", "guests").distinct()


def _with_signatures(tiles_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    tile_id = F.md5(F.to_json(F.struct("hosts", "guests"))).alias("tile")
    sides_df = tiles_df.select(
        tile_id, F.posexplode(F.array("hosts", "guests")).alias("side", "members")
    )
    members_df = lookup_join(
        stage_to_parquet(sides_df.select("tile", "side", F.inline("members"))),
        sets_df,
        "node",
        "inner",
    )
    member = F.struct("component", "signatures")
    hosts, guests = (
        F.collect_list(F.when(F.col("side") == side, member)) for side in (0, 1)
    )
    return members_df.groupBy("tile").agg(hosts.alias("hosts"), guests.alias("guests"))


def _find_similar_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.struct({"a": pa.string(), "b": pa.string()})
    for batch in batches:
        tiles = zip(batch["hosts"], batch["guests"])
        edges = [
            edge
            for hosts, guests in tiles
            for edge in _link_tile_components(hosts.as_py(), guests.as_py(), threshold)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(edges, schema))


def _link_tile_components(
    hosts: list[dict], guests: list[dict], threshold: float
) -> Iterator[tuple[str, str]]:
    """Yield spanning forest edges between the components that have similar sets in a tile, using union-find."""
    parent = {member["component"]: member["component"] for member in hosts + guests}

    def find_root(member: dict) -> str:
        node = member["component"]
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for host in hosts:
        host_sigs = set(host["signatures"])
        for guest in guests:
            guest_sigs = guest["signatures"]
            if find_root(host) != find_root(guest) and len(
                host_sigs.intersection(guest_sigs)
            ) >= _min_overlap(len(host_sigs) + len(guest_sigs), threshold):
                parent[find_root(guest)] = find_root(host)
                yield host["component"], guest["component"]
