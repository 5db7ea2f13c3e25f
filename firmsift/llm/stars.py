"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Both steps reconnect nodes to smaller ones while preserving connectivity, until every component is a star centered on
its smallest node. They need only each node's minimum neighbor, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.operators.joins import lookup_join
from firmsift.sources.scratch import stage_to_parquet


def star_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each `node` in the edges (`a`, `b`) to its `component`, the smallest reachable node. Root nodes are omitted.

    Duplicate edges, self-loops and edges with a null endpoint are dropped. Node degrees may be arbitrarily skewed.
    Every step is staged to scratch storage, so losing an executor does not recompute earlier steps.
    """
    edges_df = stage_to_parquet(
        raw_edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = stage_to_parquet(small_star(stage_to_parquet(large_star(edges_df))))
    return edges_df.selectExpr("high AS node", "low AS component")


def large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbor_df = edges_df.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined_df = lookup_join(
        edges_df.withColumnRenamed("low", "node"), min_neighbor_df, "node"
    )
    return joined_df.selectExpr("high", "coalesce(smallest, node) AS low").distinct()


def small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    joined_df = lookup_join(
        edges_df,
        edges_df.groupBy("high").agg(F.min("low").alias("smallest")),
        "high",
        "inner",
    )
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("bool_or(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
