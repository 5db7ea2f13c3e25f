"""Tile groups for bounded-size pairwise comparison, and cluster matched documents into connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.operators.components import connected_components, min_reachable_nodes
from firmsift.operators.joins import lookup_join
from firmsift.sources.scratch import materialize


def build_tiles(
    members: DataFrame, tile_size: int, together: str = "member"
) -> DataFrame:
    """Build `hosts` and `guests` arrays so that every (host, member) pair in a `group` appears in exactly one row.

    `members` has one row per distinct `member` of a group, with its `weight` and an `is_host` flag marking the left
    side of the comparison. A group whose total weight exceeds `tile_size` is split into a grid of tiles with about that
    weight per side, spread across tasks. Members with the same value of the expression `together` are co-located.
    """
    grids = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("is_host"), F.col("weight"))) / tile_size).alias(
            "n_rows"
        ),
        F.ceil(F.sum("weight") / tile_size).alias("n_columns"),
        F.count("*").alias("n_members"),
    )
    with_grid = lookup_join(
        members, grids.filter("n_rows > 0 AND n_members > 1"), "group", "inner"
    )
    row_expr = f"pmod(xxhash64({together}), n_rows) AS i"
    column_expr = f"pmod(xxhash64({together}), n_columns) AS j"
    host_expr = f"transform(sequence(0, n_columns - 1), j -> struct({row_expr}, j AS j, true AS hosting))"
    guest_expr = f"transform(sequence(0, n_rows - 1), i -> struct(i AS i, {column_expr}, false AS hosting))"
    assignments = with_grid.selectExpr(
        "group",
        "member",
        f"inline(concat(if(is_host, {host_expr}, array()), {guest_expr}))",
    )
    return assignments.groupBy("group", "i", "j").agg(
        F.collect_list(F.when(F.col("hosting"), F.col("member"))).alias("hosts"),
        F.collect_list(F.when(~F.col("hosting"), F.col("member"))).alias("guests"),
    )


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges `(src[i], dst[i])` to a forest with the same connected components."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[min_reachable_nodes(*np.split(endpoints, 2), len(nodes))]
    return [roots[roots != nodes], nodes[roots != nodes]]


def with_connected_components(
    documents: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add `component_id`: the minimum `doc_id` among rows whose `node_col` is equal or connected by edges (`a`, `b`).

    `documents` is scanned several times. Tolerates any skew in documents per node and in nodes per component.
    """
    components = connected_components(edges).withColumnRenamed("node", node_col)
    nodes = (
        documents.groupBy(node_col)
        .agg(F.min("doc_id").alias("first_id"))
        .join(components, node_col, "left")
    )
    nodes = materialize(
        nodes.withColumn("component", F.coalesce("component", node_col))
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labels = lookup_join(nodes, component_ids, "component").select(
        node_col, "component_id"
    )
    return lookup_join(documents, labels, node_col).select(
        *documents.columns, "component_id"
    )
