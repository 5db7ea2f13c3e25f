"""Cluster company pages by HTML structure to find the layouts on which extraction fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmsift.functions import elements
from firmsift.functions.expressions import typed_lit
from firmsift.operators import details
from firmsift.operators.joins import lookup_join
from firmsift.operators.numbering import number_rows
from firmsift.operators.rows import compute_once, deduplicate_fetches
from firmsift.sources.scratch import materialize

# Fields required for export; a page missing any of them counts as an extraction failure.
KEY_FIELDS = ("ma_so_thue", "dia_chi", "ngay_cap")
MIN_SIMILARITY = 0.6

# Tag pairs that occur at least this often (e.g. field list rows) are more informative than a header or sidebar.
_REPEATS = 4
_REPEAT_EXTRA_WEIGHT = 3
_ROUNDING_TOLERANCE = 1e-9
_N_TOP_SHAPES = 64


def extract_page_shapes(detail_fetches: DataFrame) -> DataFrame:
    """Return one row per distinct shape among the loaded pages, with its page count and extraction metrics.

    A shape consists of a page's parent-child tag `pairs` (e.g. 'tr>td') and the subset that is `repeated`.
    """
    tag_pairs = F.transform(
        F.slice("elements", 2, F.array_size("elements")),
        lambda element: F.concat_ws(
            ">", elements.parent_of(element)["tag"], element["tag"]
        ),
    )
    parsed_df = details.with_fields(details.filter_loaded(detail_fetches))
    pages = compute_once(
        parsed_df, pairs=F.sort_array(tag_pairs), found=F.array_compact("fields.field")
    ).select(
        "fetch_id",
        "fetched_at",
        "detail_url",
        F.expr("array_distinct(pairs) AS pairs"),
        F.expr(
            f"array_distinct(filter(pairs, (pair, i) -> pair = get(pairs, i + {_REPEATS - 1}))) AS repeated"
        ),
        F.expr("array_size(found) AS n_fields"),
        (
            F.array_size(
                F.array_except(typed_lit(KEY_FIELDS, "array<string>"), "found")
            )
            > 0
        ).alias("failed"),
    )
    return (
        deduplicate_fetches(pages)
        .groupBy("pairs", "repeated")
        .agg(
            F.expr("count(*) AS n_pages"),
            F.expr("count_if(failed) AS n_failed"),
            F.expr("sum(n_fields) AS n_fields"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
            F.expr("min(struct(fetch_id, detail_url)) AS example"),
        )
    )


def cluster_shapes(
    shapes: DataFrame, min_likeness: float = MIN_SIMILARITY
) -> DataFrame:
    """Add `cluster_id` to materialized shapes using leader clustering. The number of clusters is unbounded.

    A shape becomes a leader if no more frequent leader is similar to it, so a rare layout still gets its own cluster.
    Each shape is assigned to its most similar leader, with a weighted Jaccard similarity of at least `min_likeness`.

    Candidates are found by prefix filtering: similar shapes share one of their rarest tokens. Each iteration compares
    the most frequent unassigned shapes per token with each other, so a shape is deferred only by shapes that are
    actually similar, and large groups avoid an all-pairs comparison.
    """
    if not 0 < min_likeness <= 1:
        raise ValueError(
            f"the least likeness must be above 0 and at most 1, not {min_likeness}"
        )
    extra_tokens_sql = f"transform(sequence(1, {_REPEAT_EXTRA_WEIGHT}), n -> transform(repeated, pair -> xxhash64(pair, n)))"
    tokens_sql = f"if(pairs = array(), array(0L), concat(transform(pairs, pair -> xxhash64(pair)), flatten({extra_tokens_sql})))"
    ranked = number_rows(
        shapes.withColumn("tokens", F.expr(tokens_sql)),
        [F.desc("n_pages"), "example"],
        "rank",
    )
    prefix_tokens = materialize(_select_prefix_tokens(ranked, min_likeness))

    undecided, matches = prefix_tokens, None
    while matches is None or not undecided.isEmpty():
        leaders = _sure_leaders(undecided, ranked, min_likeness)
        new_matches = _match_leaders(
            lookup_join(prefix_tokens, leaders, "token", "inner"), ranked, min_likeness
        )
        matches = new_matches if matches is None else matches.union(new_matches)
        matches = materialize(
            matches.groupBy("rank").agg(F.max("offer").alias("offer"))
        )
        undecided = prefix_tokens.join(matches, "rank", "left_anti")

    assignments = matches.selectExpr("rank", "-offer.precedence AS leader")
    clusters = number_rows(
        assignments.filter("rank = leader").select("leader"), ["leader"], "cluster_id"
    )
    return ranked.join(lookup_join(assignments, clusters, "leader"), "rank").select(
        *shapes.columns, "cluster_id"
    )


def describe_clusters(clustered_shapes: DataFrame) -> DataFrame:
    """Return each cluster's size, first and last seen times, extraction metrics and most frequent shape."""
    clusters = clustered_shapes.groupBy("cluster_id").agg(
        F.expr("sum(n_pages) AS n_pages"),
        F.expr("count(*) AS n_shapes"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("sum(n_fields) / sum(n_pages) AS mean_fields"),
        F.expr("sum(n_failed) / sum(n_pages) AS failure_rate"),
        F.expr("max(struct(n_pages, example, repeated, pairs)) AS typical"),
    )
    return clusters.selectExpr(
        "* EXCEPT (typical)",
        "array_join(typical.repeated, ' ') AS repeated_markup",
        "array_join(typical.pairs, ' ') AS typical_markup",
        "typical.example.fetch_id AS example_fetch_id",
        "typical.example.detail_url AS example_url",
    )


def _select_prefix_tokens(ranked: DataFrame, min_likeness: float) -> DataFrame:
    """Return each shape's `n_rarest` rarest tokens, enough that any similar shape must share at least one."""
    shape_tokens = ranked.selectExpr("rank", "explode(tokens) AS token")
    counted_tokens = lookup_join(
        shape_tokens, shape_tokens.groupBy("token").count(), "token"
    )
    sorted_tokens = counted_tokens.groupBy("rank").agg(
        F.expr("sort_array(collect_list(struct(count, token))).token AS tokens")
    )
    prefix_length = (
        F.floor(F.array_size("tokens") * (1 - min_likeness + _ROUNDING_TOLERANCE)).cast(
            "int"
        )
        + 1
    )
    prefixes = sorted_tokens.withColumn("tokens", F.slice("tokens", 1, prefix_length))
    return prefixes.selectExpr(
        "rank", "array_size(tokens) AS n_rarest", "explode(tokens) AS token"
    )


def _sure_leaders(
    undecided: DataFrame, ranked: DataFrame, min_likeness: float
) -> DataFrame:
    """Return one row per confirmed `leader` and prefix token.

    A leader is among the top shapes for all of its prefix tokens and is not similar to any higher-ranked one of them.
    """
    row_number = F.row_number().over(Window.partitionBy("token").orderBy("rank"))
    top_shapes = materialize(
        undecided.withColumn("place", row_number).filter(
            F.col("place") <= _N_TOP_SHAPES
        )
    )
    candidate_pairs = top_shapes.join(
        top_shapes.selectExpr("token", "rank AS leader"), "token"
    ).filter("leader < rank")
    prefixes = top_shapes.groupBy("rank", "n_rarest").agg(
        F.collect_list("token").alias("tokens")
    )
    leaders = prefixes.filter("size(tokens) = n_rarest").join(
        _match_leaders(candidate_pairs, ranked, min_likeness), "rank", "left_anti"
    )
    return leaders.selectExpr("rank AS leader", "explode(tokens) AS token")


def _match_leaders(
    candidate_pairs: DataFrame, ranked: DataFrame, min_likeness: float
) -> DataFrame:
    """Score (`rank`, `leader`) pairs and keep those that meet the similarity threshold. The best `offer` sorts last."""
    distinct_pairs = candidate_pairs.select("rank", "leader").distinct()
    pairs_with_tokens = distinct_pairs.join(
        ranked.select("rank", "tokens"), "rank"
    ).join(ranked.selectExpr("rank AS leader", "tokens AS other"), "leader")
    jaccard_sql = "array_size(array_intersect(tokens, other)) / array_size(array_union(tokens, other))"
    scored_pairs = pairs_with_tokens.selectExpr(
        "rank", f"struct({jaccard_sql} AS likeness, -leader AS precedence) AS offer"
    )
    return scored_pairs.filter(F.col("offer.likeness") >= min_likeness)
