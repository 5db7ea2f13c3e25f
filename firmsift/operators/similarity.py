"""Fuzzy name matching with no false negatives and no all-pairs comparison.

Names are represented as trigram sets. Similar sets differ in few trigrams, so when trigrams are hashed into enough
buckets, some bucket holds at most `radius` of the differences. Covering signatures (Pagh, "Locality-sensitive hashing
without false negatives", 2016) then give each bucket a family of random halves, one of which is guaranteed to exclude
all of these differences. Similar names therefore share a signature, while dissimilar names rarely do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions.text import comparable
from firmsift.operators.companies import build_master_records, find_rows_without_key
from firmsift.operators.joins import grid_join, lookup_join
from firmsift.operators.rows import compute_once, union_by_name
from firmsift.session import get_shuffle_partitions
from firmsift.sources.scratch import materialize

MIN_SIMILARITY = 0.85

_ROUNDING_TOLERANCE = 1e-9
# Bucket counts are rounded up to powers of this value to limit how many a long name has to probe.
_PART_COUNT_STEP = 1.25


def propose_tax_codes(df: DataFrame, threshold: float = MIN_SIMILARITY) -> DataFrame:
    """For each row without a usable tax code, return the codes of all companies with a similar name."""
    name = comparable("ten_tieng_viet").alias("name")
    masters = build_master_records(df, ["ten_tieng_viet"])
    names = materialize(
        union_by_name(
            find_rows_without_key(df).select("row_id", name),
            masters.select("mst", name),
        )
    )
    without_code = names.filter("mst IS NULL").select("row_id", "name")
    with_code = names.filter("mst IS NOT NULL").select("mst", "name")

    pairs = match_similar_names(without_code, with_code, threshold)
    proposals = lookup_join(
        with_code.withColumnRenamed("name", "match"), pairs, "match", "inner"
    ).drop("match")
    return lookup_join(without_code, proposals, "name", "inner").select(
        "row_id", "mst", "similarity"
    )


def match_similar_names(
    queries: DataFrame,
    targets: DataFrame,
    threshold: float = MIN_SIMILARITY,
    radius: int = 4,
) -> DataFrame:
    """Return distinct pairs of query `name` and target `match` with trigram Jaccard `similarity` >= `threshold`.

    `radius` does not affect the result: increasing it by one doubles the signatures and reduces random collisions.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    tagged = union_by_name(
        queries.selectExpr("name", "true AS is_wanted"),
        targets.selectExpr("name", "false AS is_wanted"),
    )
    distinct = (
        tagged.filter("length(name) >= 3")
        .distinct()
        .repartition(get_shuffle_partitions(tagged.sparkSession), "name")
    )
    names = materialize(distinct.withColumn("id", F.monotonically_increasing_id()))
    query_names = names.filter("is_wanted")
    target_names = names.filter("NOT is_wanted")

    candidates = (
        _find_candidate_pairs(
            _hash_trigram_sets(query_names),
            _hash_trigram_sets(target_names),
            threshold,
            radius,
        )
        .join(query_names, "id")
        .join(target_names.selectExpr("id AS match_id", "name AS match"), "match_id")
    )
    trigram_sets = compute_once(candidates, a=_trigrams("name"), b=_trigrams("match"))
    scored = compute_once(
        trigram_sets,
        similarity=F.expr(
            "array_size(array_intersect(a, b)) / array_size(array_union(a, b))"
        ),
    )
    return scored.filter(F.col("similarity") >= threshold).select(
        "name", "match", "similarity"
    )


def _trigrams(text_col: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text_col, F.lit("(?s)(?=(...))."), 1))


def _hash_trigram_sets(names: DataFrame) -> DataFrame:
    """Add hashed trigrams (`grams`) and a `sketch`: id, trigram count and a 128-bit bitmap with one bit flip per trigram."""
    hashed = compute_once(
        names, grams=F.transform(_trigrams("name"), lambda gram: F.xxhash64(gram))
    )
    bitmap = "aggregate(grams, 0L, (bits, gram) -> if({}, bits ^ shiftleft(1L, hash(gram)), bits))"
    low = bitmap.format("gram < 0")
    high = bitmap.format("gram >= 0")
    return compute_once(
        hashed,
        sketch=F.expr(
            f"struct(id, array_size(grams) AS size, {low} AS low, {high} AS high)"
        ),
    )


def _find_candidate_pairs(
    queries: DataFrame, targets: DataFrame, threshold: float, radius: int
) -> DataFrame:
    """Return the `id` and `match_id` of all pairs of similar sets, possibly with a few false positives."""

    def get_max_distance(size: Column) -> Column:
        return F.floor(size * ((1 - threshold) / threshold + _ROUNDING_TOLERANCE))

    def get_bucket_count(size: Column) -> Column:
        min_buckets = F.floor(get_max_distance(size) / (radius + 1)) + 1
        return F.greatest(
            min_buckets,
            F.floor(
                F.pow(_PART_COUNT_STEP, F.ceil(F.log(_PART_COUNT_STEP, min_buckets)))
            ),
        )

    # The target set's size determines the bucket count, so each query probes every size that could match it.
    size = F.col("sketch.size")
    possible_sizes = F.sequence(F.floor(size * threshold), F.ceil(size / threshold))
    query_signatures = _generate_signatures(
        queries, F.array_distinct(F.transform(possible_sizes, get_bucket_count)), radius
    )
    target_signatures = _generate_signatures(
        targets, F.array(get_bucket_count(size)), radius
    )
    joined = grid_join(
        query_signatures.toDF("a", "signature"),
        target_signatures.toDF("b", "signature").hint("merge"),
        "signature",
    )
    # Bitmap Hamming distance is a lower bound on the differing trigrams, so it prunes random collisions within the join.
    hamming_distance = F.expr("bit_count(a.low ^ b.low) + bit_count(a.high ^ b.high)")
    candidates = joined.filter(
        hamming_distance <= get_max_distance(F.least("a.size", "b.size"))
    )
    return candidates.selectExpr("a.id AS id", "b.id AS match_id").distinct()


def _generate_signatures(
    trigram_sets: DataFrame, bucket_counts: Column, radius: int
) -> DataFrame:
    """Return one row per `signature` of each trigram set, along with the set's `sketch`.

    A mask of radius + 1 bits selects the trigrams whose hash has an odd number of those bits set, and its signature
    is their XOR. For any `radius` trigrams, some nonzero mask selects none of them. A mask's XOR can be derived from
    the XORs for its individual bits, so only those are computed from the trigrams.
    """
    bucket_grams = "filter(grams, gram -> pmod(shiftright(gram, 16), n_parts) = part)"
    bit_xor = "aggregate(own, 0L, (kept, gram) -> if(getbit(gram, bit) = 1, kept ^ gram, kept))"
    xors_by_bit = f"transform(array({bucket_grams}), own -> transform(sequence(0, {radius}), bit -> {bit_xor}))[0]"
    doubled = "concat(found, transform(found, signature -> signature ^ added))"
    xors_by_mask = f"aggregate({xors_by_bit}, array(xxhash64(n_parts, part)), (found, added) -> {doubled})"
    signatures = f"transform(sequence(0, n_parts - 1), part -> slice({xors_by_mask}, 2, {2 ** (radius + 1) - 1}))"
    exploded = trigram_sets.select(
        "sketch", "grams", F.explode(bucket_counts).alias("n_parts")
    )
    return exploded.selectExpr(
        "sketch", f"explode(array_distinct(flatten({signatures}))) AS signature"
    )
