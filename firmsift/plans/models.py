"""Train and save the company name models, and evaluate them on the held-out test set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.operators import name_models
from firmsift.plans.job import JobResult, finish_job, collect_aggregates
from firmsift.sources.scratch import materialize
from firmsift.sources.sinks import write_and_read_back


def train_industry_model(df: DataFrame, store: DataFrame, model_path: str) -> JobResult:
    """Train a model that predicts the main industry from a company's name, and score every company.

    The model is saved as a Parquet table; use `name_models.apply_industry_rules` to score new companies.
    """
    examples = materialize(name_models.build_industry_examples(df, store))
    rules = write_and_read_back(
        name_models.fit_industry_rules(examples.filter("split = 'train'")), model_path
    )
    scored = materialize(
        name_models.apply_industry_rules(examples, rules).drop("ten_tieng_viet")
    )
    most_common_label = rules.filter("phrase = ''").select("predicted").scalar()
    report = collect_aggregates(
        scored.filter("split = 'test'").withColumn(
            "is_most_common", F.col("label") == most_common_label
        ),
        n_test="count(*)",
        test_accuracy="avg(CAST(label = predicted AS int))",
        most_common_label_accuracy="avg(CAST(is_most_common AS int))",
    )
    return finish_job("industry model", scored, report)


def train_zone_model(df: DataFrame, model_path: str) -> JobResult:
    """Train a model that predicts from a company's name whether it is in an industrial zone, and score every company.

    The model is saved as a Parquet table; use `name_models.apply_zone_weights` to score new companies.
    """
    examples = materialize(name_models.build_zone_examples(df))
    weights = write_and_read_back(
        name_models.fit_zone_weights(examples.filter("split = 'train'")), model_path
    )
    scored = materialize(
        name_models.apply_zone_weights(examples, weights).drop("ten_tieng_viet")
    )
    auc = name_models.area_under_roc(scored.filter("split = 'test'"))
    return finish_job("zone model", scored, {"test_area_under_roc": auc})
