"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from firmsift.operators import listings
from firmsift.plans.month_export import build_month_stages
from firmsift.queries import QUERIES
from firmsift.settings import PageRange
from tests.support import get_query_plan


@pytest.mark.parametrize(
    "query",
    [
        "listing_entries",
        "detail_records",
        "main_industry",
        "class_probe",
        "keyword_context",
        "table_preview",
    ],
)
def test_tokenization_and_tree_building_run_once_per_page(spark, sample, query):
    plan = get_query_plan(QUERIES[query](spark, sample.folder))
    assert plan.count("$1$2$4$6") == 1
    assert len(re.findall(r"\) ArrowEvalPython", plan)) == 1


@pytest.mark.parametrize(
    "query", ["zone_filter", "normalize_company_rows", "issue_month_check"]
)
def test_cleaning_queries_avoid_python_udfs_and_shuffles(spark, sample, query):
    assert not re.search(
        "Python|Exchange", get_query_plan(QUERIES[query](spark, sample.folder))
    )


@pytest.mark.parametrize(
    "query, unused", [("zone_keyword_hits", "ghi_chu"), ("tax_code_audit", "dia_chi")]
)
def test_unused_columns_are_pruned(spark, sample, query, unused):
    assert unused not in "".join(
        re.findall("ReadSchema.*", get_query_plan(QUERIES[query](spark, sample.folder)))
    )


def test_page_range_filter_is_pushed_down(spark, sample):
    [fetches_df] = sample.read(spark, "listing_fetches")
    plan = get_query_plan(
        listings.parse_listing_pages(fetches_df.filter(PageRange(3, 7).covers()))
    )
    assert "GreaterThanOrEqual(page_no,3), LessThanOrEqual(page_no,7)" in plan
    assert "Exchange" not in plan


def test_detail_pages_are_filtered_before_shuffle(spark, sample):
    stages = build_month_stages(
        *sample.read(spark, "listing_fetches", "detail_fetches")
    )
    plan_tree = get_query_plan(stages.verified).split("\n\n")[0]
    assert re.search(
        r"Exchange.*Aggregate.*BroadcastHashJoin LeftSemi.*Scan parquet",
        plan_tree,
        re.DOTALL,
    )
    assert "Aggregate" not in get_query_plan(stages.companies)


@pytest.mark.parametrize(
    "query", ["detail_text_lines", "detail_fields", "loose_fields", "keyword_context"]
)
def test_line_extraction_builds_trees_only_for_pages_with_a_template(
    spark, sample, query
):
    assert "_nest_all(CASE WHEN has_template" in get_query_plan(
        QUERIES[query](spark, sample.folder)
    )
