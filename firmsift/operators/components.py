"""Distributed connected components for graphs of any size and shape.

Each iteration contracts the locally connected nodes in every task into one root, so the graph shrinks
geometrically: chains take a logarithmic number of iterations, and a high-degree node yields one row per edge chunk.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmsift.sources.scratch import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 500_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` in the string columns `a` and `b` with its `component`, identified by one member node."""
    labels_by_iteration = []
    for seed in itertools.count():
        assignments = materialize(_assign_chunk_roots(edges, seed, edges_per_chunk))
        labels_by_iteration.append(
            assignments.filter("is_first").selectExpr("node", "leader AS component")
        )
        # A node assigned different roots in different chunks connects those roots in the next iteration.
        edges = assignments.filter("root != leader").selectExpr(
            "leader AS a", "root AS b"
        )
        if edges.isEmpty():
            break

    labels = labels_by_iteration.pop()
    for previous_labels in reversed(labels_by_iteration):
        label_mapping = labels.selectExpr("node AS component", "component AS merged")
        relabelled = previous_labels.join(label_mapping, "component", "left")
        labels = relabelled.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node ID reachable from each node over undirected edges `(src[i], dst[i])`. IDs are 0-based."""
    root = np.arange(n_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _assign_chunk_roots(edges: DataFrame, seed: int, edges_per_chunk: int) -> DataFrame:
    """Assign each node a `root` in every chunk that contains it, and pick the lowest-ranked root as its `leader`."""
    distinct_edges = materialize(edges.select("a", "b").distinct())
    # Full chunks merge the most nodes, so coalesce to fewer partitions as the graph shrinks. Sorting makes the chunks
    # deterministic across task retries and keeps a node's edges together.
    ranked_edges = (
        distinct_edges.coalesce(distinct_edges.count() // edges_per_chunk + 1)
        .sortWithinPartitions("a", "b")
        .selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
        )
    )
    assignments = ranked_edges.mapInArrow(
        partial(_find_roots_in_chunks, edges_per_chunk=edges_per_chunk),
        "node string, root string",
    )
    rank_window = Window.partitionBy("node").orderBy(
        F.expr(f"xxhash64({seed}, root)"), "root"
    )
    return assignments.withColumns(
        {
            "leader": F.first("root").over(rank_window),
            "is_first": F.row_number().over(rank_window) == 1,
        }
    )


def _find_roots_in_chunks(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [batch] if buffer is None else [*buffer.to_batches(), batch]
        )
        while len(buffer) >= edges_per_chunk:
            yield _find_roots(buffer[:edges_per_chunk])
            buffer = buffer[edges_per_chunk:]
    if buffer:
        yield _find_roots(buffer)


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node reachable from it within this chunk of edges."""
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([edges["a_rank"], edges["b_rank"]])
    rank_order = np.argsort(ranks, kind="stable")
    src, dst = np.split(np.argsort(rank_order)[endpoints.indices], 2)
    root = min_reachable_nodes(src, dst, len(rank_order))
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})
