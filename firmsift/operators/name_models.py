"""Predict a company's industry or zone membership from its name alone.

A model is a table with one row per phrase (unigram or bigram), trained by counting and applied with a join, so
neither the vocabulary nor the set of industries has to fit on one node. Every name also includes the empty phrase,
whose row holds the prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions.text import comparable, has_text, normalize_space
from firmsift.functions.zones import ZONE_PATTERN, is_zone_address
from firmsift.operators.companies import build_master_records
from firmsift.operators.joins import lookup_join
from firmsift.operators.numbering import number_rows
from firmsift.operators.rows import compute_once

# Smoothing pseudocounts that reduce the weight of rare phrases.
_INDUSTRY_SMOOTHING = 2
_ZONE_SMOOTHING = 20
# A name's unigrams and bigrams are correlated, so they overcount the evidence by roughly this factor.
_PHRASE_OVERLAP = 4


def build_industry_examples(df: DataFrame, store: DataFrame) -> DataFrame:
    """Return one row per company with its name, its stored main industry as `label`, and its `split`."""
    labels = store.filter(has_text("industry")).select(
        "mst", normalize_space("industry").alias("label")
    )
    return _with_split(
        build_master_records(df, ["ten_tieng_viet"]).join(labels, "mst", "left")
    )


def build_zone_examples(df: DataFrame, zone_pattern: str = ZONE_PATTERN) -> DataFrame:
    """Return each company's name, `split` and `label`: whether its address is in a zone, or null if unknown."""
    label = F.when(F.expr("dia_chi != ''"), is_zone_address("dia_chi", zone_pattern))
    return _with_split(
        build_master_records(df, ["ten_tieng_viet", "dia_chi"]).withColumn(
            "label", label
        )
    )


def fit_industry_rules(train_df: DataFrame) -> DataFrame:
    """Fit a decision list that maps each phrase to its most frequent industry, with confidence and support."""
    counts = _explode_phrases(train_df, "label").groupBy("phrase", "label").count()
    rules = counts.groupBy("phrase").agg(
        F.expr("min_by(label, struct(-count, label)) AS predicted"),
        F.expr(f"max(count) / (sum(count) + {_INDUSTRY_SMOOTHING}) AS confidence"),
        F.expr("max(count) AS support"),
    )
    return rules.filter("support > 1 OR phrase = ''")


def apply_industry_rules(companies: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `predicted` and `confidence` from the highest-confidence rule matching the name. Rows must be distinct."""
    predictions = _aggregate_per_company(
        companies, rules, F.expr("max(struct(confidence, predicted)) AS best")
    )
    return predictions.select(*companies.columns, "best.predicted", "best.confidence")


def fit_zone_weights(train_df: DataFrame) -> DataFrame:
    """Fit each phrase's `weight`: the change in the log-odds of a zone address relative to the `prior`."""
    base_rate = train_df.selectExpr("(count_if(label) + 1) / (count(*) + 2)").scalar()
    counts = (
        _explode_phrases(train_df, "label")
        .groupBy("phrase")
        .agg(F.expr("count_if(label) AS hits"), F.expr("count(*) AS n"))
    )
    odds = f"(hits + {_ZONE_SMOOTHING} * rate) / (n - hits + {_ZONE_SMOOTHING} * (1 - rate))"
    return (
        counts.filter("n > 1 OR phrase = ''")
        .withColumn("rate", base_rate)
        .withColumn("prior", F.expr("ln(rate / (1 - rate))"))
        .selectExpr("phrase", "prior", f"ln({odds}) - prior AS weight")
    )


def apply_zone_weights(companies: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `score`, the estimated probability of a zone address. Rows must be distinct."""
    # Decimal sums are order-independent, so identical names get identical scores.
    log_odds = f"max(prior) + sum(CAST(weight AS decimal(12, 9))) / {_PHRASE_OVERLAP}"
    return _aggregate_per_company(
        companies, weights, F.expr(f"1 / (1 + exp(-({log_odds}))) AS score")
    )


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Compute ROC AUC from the rank sum of the positives (Mann-Whitney U). Return None if either class is missing."""
    ranked_df = number_rows(
        scored_df.filter("score IS NOT NULL AND label IS NOT NULL"),
        ["score", "mst"],
        "rank",
    )
    score_groups = ranked_df.groupBy("score").agg(
        F.expr("avg(rank) AS rank"),
        F.expr("count_if(label) AS n_true"),
        F.expr("count_if(NOT label) AS n_false"),
    )
    rank_sum, n_pos, n_neg = score_groups.selectExpr(
        "sum(rank * n_true)", "sum(n_true)", "sum(n_false)"
    ).first()
    return (
        (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
        if n_pos and n_neg
        else None
    )


def _with_split(examples: DataFrame) -> DataFrame:
    """Add a deterministic train/test `split`, holding out 20% of labelled companies by the tax code's last digit."""
    split_sql = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN right(mst, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"
    return examples.selectExpr(
        "mst", "ten_tieng_viet", f"{split_sql} AS split", "label"
    )


def _explode_phrases(companies: DataFrame, *passthrough_cols: str) -> DataFrame:
    words = F.regexp_extract_all(
        comparable("ten_tieng_viet"), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    bigrams_sql = "transform(words, (word, i) -> concat(word, ' ', get(words, i + 1)))"
    return compute_once(companies, words=words).selectExpr(
        *passthrough_cols,
        f"explode(array_distinct(concat(array(''), words, array_compact({bigrams_sql})))) AS phrase",
    )


def _aggregate_per_company(
    companies: DataFrame, model: DataFrame, agg_expr: Column
) -> DataFrame:
    joined_df = lookup_join(
        _explode_phrases(companies, *companies.columns), model, "phrase"
    )
    return joined_df.groupBy(*companies.columns).agg(agg_expr)
