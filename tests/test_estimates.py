"""Tests that validate sketches, models and clusters against exact counts and held-out companies."""

import random
import re
from bisect import bisect_left, bisect_right
from unittest import mock

import pytest

from firmsift.operators import layouts, market, name_models
from firmsift.plans import models
from firmsift.queries import QUERIES
from firmsift.sources.scratch import materialize
from firmsift.sources.sinks import read_table
from tests.made_up import to_nfd, detail_fetch
from tests.plain.companies import get_latest_nonempty, rows_by_key
from tests.plain.text import (
    group_rows,
    in_zone,
    normalize_tax_code,
    get_loaded_fetches,
    squeeze,
)
from tests.support import assert_same_rows, make_df


def day_of(fetch):
    return fetch["fetched_at"].date()


def assign_split(key, label):
    return "unlabelled" if label is None else "test" if key[-1] in "05" else "train"


def assert_close_to_true_counts(estimates, tables):
    def get_issue_month(row):
        return (
            "".join(re.findall(r"[0-9]{2}/[0-9]{4}\Z", squeeze(row["ngay_cap"])))
            or "unknown"
        )

    rows = [
        row for row in tables["company_rows"] if normalize_tax_code(row["ma_so_thue"])
    ]
    rows_by_month = {**group_rows(rows, get_issue_month), "all": rows}
    assert {estimate.month: estimate.n_rows for estimate in estimates} == {
        month: len(rows_by_month[month]) for month in rows_by_month
    }
    for month, _, total_estimate, zone_estimate in estimates:
        zone_rows = [row for row in rows_by_month[month] if in_zone(row["dia_chi"])]
        for estimate, source_rows in (total_estimate, rows_by_month[month]), (
            zone_estimate,
            zone_rows,
        ):
            true_count = len(
                {normalize_tax_code(row["ma_so_thue"]) for row in source_rows}
            )
            assert estimate == pytest.approx(
                true_count, rel=0.05, abs=2 if true_count else 0
            )


def test_monthly_company_estimates_are_close_to_exact_counts(spark, large_sample):
    estimates = QUERIES["approx_companies_by_month"](
        spark, large_sample.folder
    ).collect()
    assert_close_to_true_counts(estimates, large_sample.tables)


def test_month_sketches_merge_without_double_counting(spark, hostile):
    [companies_df] = hostile.read(spark, "company_rows")
    first_df, second_df = (
        market.build_month_sketches(companies_df.filter(condition))
        for condition in ("row_id < 500", "row_id >= 500")
    )
    assert_close_to_true_counts(
        market.estimate_monthly_companies(first_df.union(second_df)).collect(),
        hostile.tables,
    )


@pytest.mark.parametrize("name", ["large_sample", "hostile"])
def test_page_size_percentiles_are_within_rank_tolerance(request, spark, name):
    dataset = request.getfixturevalue(name)
    sizes = {
        (source, day): sorted(
            len(fetch["body"] if "body" in fetch else fetch["html"].encode())
            for fetch in fetches
        )
        for source in ("listing", "detail", "lookup", "portal")
        for day, fetches in group_rows(
            get_loaded_fetches(dataset.tables[f"{source}_fetches"]), day_of
        ).items()
    }
    rows = QUERIES["approx_page_sizes"](spark, dataset.folder).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (*group, len(page_sizes), page_sizes[-1])
            for group, page_sizes in sizes.items()
        ],
    )
    for source, day, n_pages, _, *percentiles in rows:
        assert percentiles == sorted(percentiles)
        for quantile, size in zip((0.05, 0.5, 0.99), percentiles, strict=True):
            ranks = range(
                bisect_left(sizes[source, day], size) + 1,
                bisect_right(sizes[source, day], size) + 1,
            )
            assert any(
                abs(rank - quantile * n_pages) <= 0.005 * n_pages + 1 for rank in ranks
            )


def test_industry_model_beats_majority_baseline_and_predicts_after_reload(
    spark, large_sample, tmp_path
):
    result = models.train_industry_model(
        *large_sample.read(spark, "company_rows", "lookup_store"), str(tmp_path)
    )
    rows = result.rows.collect()
    labels = {
        entry["mst"]: squeeze(entry["industry"]) or None
        for entry in large_sample.tables["lookup_store"]
    }
    rows_by_tax_code = rows_by_key(large_sample.tables)
    expected = [
        (key, assign_split(key, labels.get(key)), labels.get(key))
        for key in rows_by_tax_code
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    assert all(0 <= row.confidence <= 1 for row in rows)

    is_correct = [row.label == row.predicted for row in rows if row.split == "test"]
    assert result.report["test_accuracy"] == pytest.approx(
        sum(is_correct) / len(is_correct)
    )
    assert (
        result.report["test_accuracy"]
        >= 1.5 * result.report["most_common_label_accuracy"]
        > 0
    )

    company_name = get_latest_nonempty(rows_by_tax_code[rows[0].mst], "ten_tieng_viet")
    inference_df = spark.createDataFrame(
        [(to_nfd(company_name).lower(),)], "ten_tieng_viet string"
    )
    assert (
        name_models.apply_industry_rules(
            inference_df, read_table(spark, tmp_path)
        ).first()[1:]
        == rows[0][3:]
    )


def test_zone_model_beats_random_auc_on_test_split(spark, large_sample, tmp_path):
    result = models.train_zone_model(
        *large_sample.read(spark, "company_rows"), str(tmp_path)
    )
    rows = result.rows.collect()
    addresses = {
        key: get_latest_nonempty(company_rows, "dia_chi")
        for key, company_rows in rows_by_key(large_sample.tables).items()
    }
    labels = {
        key: in_zone(address) if address else None for key, address in addresses.items()
    }
    assert_same_rows(
        [row[:3] for row in rows],
        [(key, assign_split(key, label), label) for key, label in labels.items()],
    )
    assert all(0 < row.score < 1 for row in rows)

    test_rows_by_label = group_rows(
        [row for row in rows if row.split == "test"], "label"
    )
    positive_scores, negative_scores = (
        [row.score for row in test_rows_by_label[label]] for label in (True, False)
    )
    auc = sum(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
    assert auc >= 0.6
    assert result.report["test_area_under_roc"] == pytest.approx(auc, abs=1e-12)


@pytest.mark.parametrize("labelled_code, has_model", [("11", True), ("15", False)])
def test_models_predict_for_blank_names_but_not_without_training_rows(
    spark, tmp_path, labelled_code, has_model
):
    labelled_row = {"row_id": 1, "ma_so_thue": labelled_code, "dia_chi": "KCN 1"}
    companies_df = make_df(
        spark,
        "company_rows",
        [labelled_row, {"row_id": 2, "ma_so_thue": "22", "ten_tieng_viet": " "}],
    )
    store_df = make_df(
        spark,
        "lookup_store",
        [{"mst": labelled_code, "status": "ok", "industry": " May"}],
    )
    industry_predictions = models.train_industry_model(
        companies_df, store_df, str(tmp_path / "industry")
    ).rows.collect()
    zone_predictions = models.train_zone_model(
        companies_df, str(tmp_path / "zone")
    ).rows.collect()
    assert [row.predicted for row in industry_predictions] == [
        "May" if has_model else None
    ] * 2
    assert [row.score is not None for row in zone_predictions] == [has_model] * 2


def test_rare_layout_with_extraction_failures_gets_separate_cluster(spark):
    def make_page(field_template, extra_html):
        labels = "Mã số thuế", "Địa chỉ", "Ngày cấp", "Email"
        return f"<body>{extra_html}<div>{''.join(map(field_template.format, labels))}</div></body>".encode()

    templates = (
        ["<tr><td>{}:</td><td>1</td></tr>"] * 60
        + ["<li><i>{}: 1</i></li>"] * 40
        + ["<p><b>{}</b>: x</p>"] * 2
    )
    fetches = [
        detail_fetch(n, n, make_page(template, "<aside></aside>" * (n % 2)))
        for n, template in enumerate(templates)
    ]
    shapes_df = materialize(
        layouts.extract_page_shapes(
            make_df(spark, "detail_fetches", fetches + fetches[:5])
        )
    )
    clusters_df = layouts.describe_clusters(layouts.cluster_shapes(shapes_df))
    assert_same_rows(
        clusters_df.select("n_pages", "failure_rate", "repeated_markup"),
        [(60, 0.0, "div>tr tr>td"), (40, 0.0, "div>li li>i"), (2, 1.0, "div>p p>b")],
    )


def test_dissimilar_layouts_are_clustered_in_one_pass(spark):
    fields = "Mã số thuế: 1<br>Địa chỉ: 1<br>Ngày cấp: 1"
    pages = [f"<body><x{n}><y{n}>{fields}</y{n}></x{n}></body>" for n in range(60)] * 2
    pages.append("<body><p><b>new</b></p></body>")
    fetches_df = make_df(
        spark,
        "detail_fetches",
        [detail_fetch(n, n, page.encode()) for n, page in enumerate(pages)],
    )
    with mock.patch.object(
        layouts, "_sure_leaders", wraps=layouts._sure_leaders
    ) as leaders_spy:
        clusters_df = layouts.describe_clusters(
            layouts.cluster_shapes(materialize(layouts.extract_page_shapes(fetches_df)))
        )
    expected = [*((cluster_id, 2, 0.0) for cluster_id in range(1, 61)), (61, 1, 1.0)]
    assert_same_rows(
        clusters_df.select("cluster_id", "n_pages", "failure_rate"), expected
    )
    assert leaders_spy.call_count == 1


@pytest.mark.parametrize(
    ("n_pairs", "sizes", "n_shapes"), [(9, [0, 5, 6, 7], 60), (100, [30], 200)]
)
def test_clustering_matches_sequential_leader_algorithm_in_few_passes(
    spark, n_pairs, sizes, n_shapes
):
    def jaccard_similarity(a, b):
        return len(a & b) / len(a | b) if a | b else 1

    rng = random.Random(0)
    shapes = list(
        {
            frozenset(rng.sample(range(n_pairs), rng.choice(sizes)))
            for _ in range(n_shapes)
        }
    )
    leaders = []
    for shape in shapes:
        leaders += [shape] * all(
            jaccard_similarity(shape, leader) < 0.6 for leader in leaders
        )
    nearest_leaders = [
        max(leaders, key=lambda leader: jaccard_similarity(shape, leader))
        for shape in shapes
    ]
    rows = [
        (shape_id, 1000 - shape_id, sorted(map(str, shape)), [])
        for shape_id, shape in enumerate(shapes)
    ]
    shapes_df = spark.createDataFrame(
        rows, "example int, n_pages int, pairs array<string>, repeated array<string>"
    )
    expected = [
        (shape_id, leaders.index(leader) + 1)
        for shape_id, leader in enumerate(nearest_leaders)
    ]
    with mock.patch.object(
        layouts, "_sure_leaders", wraps=layouts._sure_leaders
    ) as leaders_spy:
        assert_same_rows(
            layouts.cluster_shapes(materialize(shapes_df)).select(
                "example", "cluster_id"
            ),
            expected,
        )
    assert leaders_spy.call_count < 10
