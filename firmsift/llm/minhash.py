"""Near-duplicate detection using MinHash (Broder, 1997).

LSH bands generate candidates, signatures filter them, and full shingle sets verify each edge. Identical sets are
deduplicated into one node. A bucket holds the nodes that match in one band, and its pairs are never materialised:

1. Each node is compared with one leader: the most central node in its buckets with a matching signature. This resolves
   a near-duplicate cluster of any size with one comparison per member.
2. Nodes with the same leader form a leader group and share most buckets. Nodes that are not similar to their leader are
   therefore compared with that group once, leaving only cross-group pairs in each bucket.
3. Both comparisons run on signatures, in tiles. Nodes with matching signatures are then verified by block pair, so each
   full set is shuffled once per block of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from firmsift.functions.text import null_to_empty
from firmsift.llm.arrays import (
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    raw_bytes,
)
from firmsift.llm.linking import spanning_forest, build_tiles
from firmsift.llm.shingles import MINHASH_DTYPE, MinHashScheme
from firmsift.llm.stars import star_components
from firmsift.llm.tasks import row_udf
from firmsift.operators.joins import KeyFilter, lookup_join
from firmsift.sources.scratch import stage_to_parquet

_SIGNATURE_TYPE = pa.struct(
    {"digest": pa.binary(), "n_shingles": pa.int64(), "signature": pa.binary()}
)
_SHINGLE_SET_TYPE = pa.struct({"digest": pa.binary(), "shingles": pa.list_(pa.int64())})
# Target number of shingles per block, and the minimum weight that a set contributes towards it.
_BLOCK_SHINGLES, _MIN_WEIGHT = 1 << 17, 512
_PAIRS_PER_BATCH = 1 << 12


def minhash_groups(
    documents: DataFrame, scheme: MinHashScheme = MinHashScheme(), tile_size: int = 256
) -> DataFrame:
    """Cluster rows by near-duplicate `text`, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each.

    `component_id` is the minimum ID reachable through texts that are similar under `scheme`, and the row with that ID
    is marked `kept`. The threshold is inclusive. Every edge is verified on the full shingle sets, stored as 64-bit
    hashes. Buckets are compared in tiles of `tile_size` nodes per side; the tile size does not affect the result.

    Texts that are null or have no words match nothing, and long texts are not truncated. Rows that share an ID are
    evaluated on their own text, and duplicate rows are preserved. A null `doc_id` becomes the component ID, and is
    kept, only if its component has no other ID. Empty input gives empty output, and other columns are ignored.
    """
    texts = documents.select(
        "doc_id", null_to_empty("text").cast("binary").alias("data")
    )
    texts = texts.withColumn("key", F.xxhash64("doc_id", "data"))
    signatures = texts.withColumn(
        "signed", row_udf(partial(_compute_signature, scheme), _SIGNATURE_TYPE, "data")
    )
    signatures = stage_to_parquet(signatures.select("doc_id", "key", "signed.*"))
    nodes = signatures.filter("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    nodes = nodes.agg(F.min("doc_id").alias("first_id"), F.min("key").alias("key"))
    nodes = stage_to_parquet(nodes.withColumn("node", F.monotonically_increasing_id()))

    candidates = _find_lsh_candidates(nodes, scheme)
    shingle_sets = _build_shingle_sets(candidates, texts, scheme)
    leader_pairs = _compare_to_leaders(candidates, shingle_sets, scheme)
    edges = leader_pairs.filter("is_alike").selectExpr("node AS a", "leader AS b")
    edges = edges.union(
        _find_cross_class_edges(
            _assign_classes_and_blocks(candidates, leader_pairs),
            shingle_sets,
            scheme,
            tile_size,
        )
    )

    components = nodes.join(star_components(edges), "node", "left")
    components = stage_to_parquet(
        components.selectExpr(
            "digest", "first_id", "coalesce(component, node) AS component"
        )
    )
    component_ids = components.groupBy("component").agg(
        F.min("first_id").alias("smallest")
    )
    labels = lookup_join(components, component_ids, "component").select(
        "digest", "smallest"
    )
    labelled = lookup_join(
        signatures.select("doc_id", "n_shingles", "digest"), labels, "digest"
    )
    groups = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(smallest, doc_id) AS component_id"
    )
    return groups.withColumn("kept", F.equal_null("doc_id", "component_id"))


def _compute_signature(scheme: MinHashScheme, text: bytes) -> tuple[bytes, int, bytes]:
    shingles = scheme.shingles(text)
    return (
        xxh3_128_digest(shingles),
        len(shingles),
        scheme.signature(shingles).tobytes(),
    )


def _compute_shingles(scheme: MinHashScheme, text: bytes) -> tuple[bytes, np.ndarray]:
    shingles = scheme.shingles(text)
    return xxh3_128_digest(shingles), shingles.view(np.int64)


def _find_lsh_candidates(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return nodes that collide in at least one band, with those `buckets` and their total size as `centrality`."""
    width = scheme.band_rows * MINHASH_DTYPE.itemsize
    bands = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(scheme.n_bands - 1)))
    )
    bands = bands.selectExpr(
        "node",
        f"xxhash64(band, substring(signature, band * {width} + 1, {width})) AS bucket",
    )
    shared_buckets = stage_to_parquet(
        bands.groupBy("bucket").count().filter("count > 1")
    )
    members = lookup_join(
        KeyFilter(shared_buckets, "bucket").narrow(bands),
        shared_buckets,
        "bucket",
        "inner",
    )
    by_node = members.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )
    return stage_to_parquet(nodes.join(by_node, "node"))


def _build_shingle_sets(
    candidates: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Compute `shingles` for each candidate `node`. Sets are larger than their text, so no others are stored."""
    candidate_texts = KeyFilter(candidates, "key").keep(texts)
    shingle_sets = candidate_texts.select(
        F.inline(
            F.array(
                row_udf(partial(_compute_shingles, scheme), _SHINGLE_SET_TYPE, "data")
            )
        )
    )
    return stage_to_parquet(
        shingle_sets.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("node", "shingles")
    )


def _compare_to_leaders(
    candidates: DataFrame, shingle_sets: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return each `node` that has a `leader`, with `is_alike` set if their full shingle sets are similar."""

    def join_both_sides(
        pairs: DataFrame, node_values: DataFrame, column: str
    ) -> DataFrame:
        leader_values = node_values.selectExpr("node AS leader", f"{column} AS other")
        return lookup_join(
            stage_to_parquet(pairs), leader_values, "leader", "inner"
        ).join(node_values.select("node", column), "node")

    @F.arrow_udf("boolean")
    def signatures_match(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(
            scheme.agree(_decode_signatures(a, scheme), _decode_signatures(b, scheme))
        )

    members = candidates.selectExpr("node", "centrality", "explode(buckets) AS bucket")
    leaders = members.groupBy("bucket").agg(
        F.expr("max(struct(centrality, node AS leader)) AS head")
    )
    pairs = (
        lookup_join(members, leaders, "bucket")
        .select("node", "head.*")
        .filter("node != leader")
        .distinct()
    )
    matches = join_both_sides(pairs, candidates, "signature").filter(
        signatures_match("signature", "other")
    )
    leader_pairs = matches.groupBy("node").agg(
        F.expr("max(struct(centrality, leader)).leader AS leader")
    )
    overlap = F.array_intersect("shingles", "other")
    is_similar = scheme.are_alike(
        *(
            F.size(shingles).cast("bigint")
            for shingles in (overlap, "shingles", "other")
        )
    )
    return stage_to_parquet(
        join_both_sides(leader_pairs, shingle_sets, "shingles").select(
            "node", "leader", is_similar.alias("is_alike")
        )
    )


def _assign_classes_and_blocks(
    candidates: DataFrame, leader_pairs: DataFrame
) -> DataFrame:
    """Add each node's `leader`, its `class` (nodes known to be connected) and its `block` within the leader group."""
    nodes = candidates.join(leader_pairs, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    nodes = nodes.withColumn("side", F.xxhash64("leader", "is_alike"))
    n_blocks = F.ceil(
        F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT))) / _BLOCK_SHINGLES
    )
    return stage_to_parquet(
        lookup_join(
            nodes, nodes.groupBy("side").agg(n_blocks.alias("n_blocks")), "side"
        ).selectExpr(
            *("node", "n_shingles", "signature", "buckets", "centrality", "leader"),
            "if(is_alike, leader, node) AS class",
            "xxhash64(side, pmod(xxhash64(node), n_blocks)) AS block",
        )
    )


def _find_cross_class_edges(
    nodes: DataFrame, shingle_sets: DataFrame, scheme: MinHashScheme, tile_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all similar nodes that share a bucket but belong to different classes."""
    bucket_members = nodes.selectExpr(
        "node", "leader AS class", "centrality", "explode(buckets) AS group"
    )
    members = bucket_members.union(
        nodes.select("node", "class", "centrality", F.xxhash64("leader"))
    )
    groups = members.groupBy("group").agg(
        F.expr("min(class) < max(class) AS is_open"),
        F.expr("max(struct(centrality, class)).class AS main_class"),
        (F.count("*") > tile_size).alias("is_crowded"),
    )
    members = stage_to_parquet(
        lookup_join(members, groups.filter("is_open"), "group", "inner")
    )
    large_group_nodes = members.filter("is_crowded").select("node")
    if not large_group_nodes.isEmpty():
        isolated = _find_isolated_nodes(
            shingle_sets.join(large_group_nodes, "node", "left_semi"), scheme
        ).withColumn("is_crowded", F.lit(True))
        members = members.join(isolated, ["node", "is_crowded"], "left_anti")
    node_structs = nodes.selectExpr(
        "node", "struct(node, class, block, n_shingles, signature) AS member"
    )
    members = members.join(node_structs, "node").selectExpr(
        "group", "member", "class != main_class AS is_host"
    )

    tiles = build_tiles(
        stage_to_parquet(members).withColumn("weight", F.lit(1)),
        tile_size,
        together="member.block",
    )
    candidates = tiles.mapInArrow(
        partial(_find_block_pair_candidates, scheme),
        "low bigint, high bigint, node bigint",
    ).distinct()
    sets_agg = F.collect_list(F.struct("node", "shingles")).alias("sets")
    block_pairs = (
        candidates.join(shingle_sets, "node").groupBy("low", "high").agg(sets_agg)
    )
    return block_pairs.mapInArrow(
        partial(_verify_candidates, scheme), "a bigint, b bigint"
    )


def _find_isolated_nodes(shingle_sets: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return nodes with too many unique shingles to be similar to any other node in `shingle_sets`.

    Texts that share only boilerplate inflate a bucket without being near-duplicates; this prunes them in linear time.
    """
    by_shingle = shingle_sets.selectExpr(
        "node", "size(shingles) AS size", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.count("*").alias("n_uses"),
        F.min("node").alias("node"),
        F.min("size").alias("size"),
    )
    unique_counts = shingle_stats.filter("n_uses = 1").groupBy("node", "size").count()
    n_shared = F.expr("size - count")
    return unique_counts.filter(
        ~scheme.are_alike(n_shared, n_shared, F.col("size"))
    ).select("node")


def _decode_signatures(values: pa.Array, scheme: MinHashScheme) -> np.ndarray:
    return raw_bytes(values)[0].view(MINHASH_DTYPE).reshape(-1, scheme.n_hashes)


def _find_block_pair_candidates(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block pair, yield the nodes whose signature matches a node from the other block in some tile."""
    for batch in batches:
        n_hosts, n_guests = (
            batch[side].value_lengths().to_numpy().astype(np.int64)
            for side in ("hosts", "guests")
        )
        *int_columns, signature = pa.concat_arrays(
            [batch["hosts"].flatten(), batch["guests"].flatten()]
        ).flatten()
        (node, class_id, block, size), signature = (
            column.to_numpy() for column in int_columns
        ), _decode_signatures(signature, scheme)
        n_pairs = n_guests.repeat(n_hosts)
        guest_starts = n_hosts.sum() + lengths_to_offsets(n_guests)[:-1].repeat(n_hosts)
        for host_slice in batch_slices(n_pairs, 64 * _PAIRS_PER_BATCH):
            a = np.arange(host_slice.start, host_slice.stop).repeat(n_pairs[host_slice])
            b = concat_ranges(guest_starts[host_slice], n_pairs[host_slice])
            is_candidate = (class_id[a] != class_id[b]) & scheme.are_alike(
                np.minimum(size[a], size[b]), size[a], size[b]
            )
            a = a[is_candidate]
            b = b[is_candidate]
            is_match = np.zeros(is_candidate.sum(), bool)
            for pair_slice in batch_slices(np.ones(len(a), int), _PAIRS_PER_BATCH):
                is_match[pair_slice] = scheme.agree(
                    signature[a[pair_slice]], signature[b[pair_slice]]
                )
            src = np.append(a[is_match], b[is_match])
            dst = np.append(b[is_match], a[is_match])
            low = np.minimum(block[src], block[dst])
            high = np.maximum(block[src], block[dst])
            candidates = pa.table({"low": low, "high": high, "node": node[src]})
            yield from candidates.group_by(
                candidates.column_names, use_threads=False
            ).aggregate([]).to_batches()


def _verify_candidates(
    scheme: MinHashScheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the full shingle sets in each block pair and yield a spanning forest of the similar nodes."""
    for batch in batches:
        edges = []
        for block_pair in batch["sets"]:
            nodes, shingle_sets = block_pair.values.flatten()
            a, b = scheme.alike_pairs(
                [shingles.values.to_numpy() for shingles in shingle_sets]
            )
            edges.append(spanning_forest(nodes.to_numpy()[a], nodes.to_numpy()[b]))
        yield pa.record_batch(
            [np.concatenate(endpoints) for endpoints in zip(*edges)], ["a", "b"]
        )
