"""Tests for distributed operators on skewed keys and long graph chains, and for operator parameters."""

import random
import re
import time
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from firmsift.operators import (
    companies,
    details,
    forms,
    listings,
    pacing,
    pages,
    portal,
    probes,
)
from firmsift.operators.components import connected_components
from firmsift.operators.history import build_change_history
from firmsift.operators.joins import KeyFilter, grid_join, lookup_join
from firmsift.operators.numbering import number_rows
from firmsift.operators.sheet_columns import MissingColumnsError, require_columns
from firmsift.operators.similarity import match_similar_names
from firmsift.queries import QUERIES
from firmsift.settings import PageRange
from tests.made_up import HEADING, START, card, detail_fetch, listing_fetch
from tests.plain import expected_rows
from tests.plain.companies import find_connected_components, trigrams
from tests.plain.text import group_rows
from tests.support import (
    assert_same_rows,
    make_df,
    largest_partition_share,
    get_query_plan,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_plain_join_and_balances_hot_and_null_keys(spark, how):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS code"
    )
    lookup_df = spark.range(1, 9000, 2).selectExpr("id AS code", "-id AS value")
    joined_df = lookup_join(df, lookup_df, "code", how)
    assert_same_rows(joined_df, df.join(lookup_df, "code", how).collect())
    assert (
        largest_partition_share(joined_df)
        < 0.25
        < largest_partition_share(df.join(lookup_df, "code", how))
    )


def test_lookup_join_scales_replication_per_hot_key(spark):
    df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 7000 THEN -1 WHEN id < 7700 THEN -2 ELSE id END AS code"
    )
    plan = get_query_plan(lookup_join(df, spark.range(-2, 5).toDF("code"), "code"))
    assert set(re.findall(r"THEN (\d+) END", plan)) == {"64", "8"}


def test_grid_join_handles_skew_on_either_side(spark):
    small_df = spark.range(40).selectExpr("id AS a", "id AS code")
    large_df = spark.range(3000).selectExpr("id AS b", "if(id % 2 = 0, 7, id) AS code")
    for left, right in (
        (small_df, large_df),
        (large_df, small_df),
        (large_df.filter("b < 20").toDF("a", "code"), large_df),
    ):
        joined_df = grid_join(left, right, "code")
        assert_same_rows(joined_df, left.join(right, "code").collect())
        assert largest_partition_share(joined_df) < 0.35


def test_bloom_filter_drops_most_rows_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("firmsift.operators.joins.MAX_BROADCAST_BYTES", 10_000)
    candidate_ids = {
        row.id
        for row in KeyFilter(spark.range(0, 20_000, 20), "id")
        .narrow(spark.range(20_000))
        .collect()
    }
    assert set(range(0, 20_000, 20)) < candidate_ids and len(candidate_ids) < 2000


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (100, False)])
def test_keys_are_broadcast_only_below_the_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("firmsift.operators.joins.MAX_BROADCAST_BYTES", limit)
    input_df = spark.range(200).selectExpr("id % 100 AS id")
    key_filter = KeyFilter(spark.range(96, 110, 2), "id")
    matched_df = key_filter.keep(input_df)
    counts_df = key_filter.keep_grouped(input_df, lambda df: df.groupBy("id").count())
    assert (
        ("Broadcast" in get_query_plan(matched_df))
        == ("Broadcast" in get_query_plan(counts_df))
        == is_broadcast
    )
    assert_same_rows(matched_df, [(96,), (98,)] * 2)
    assert_same_rows(counts_df, [(96, 2), (98, 2)])
    assert_same_rows(key_filter.others(input_df).union(matched_df), input_df.collect())


@pytest.mark.parametrize("query", ["page_keep_ratio", "enrichment_progress"])
def test_results_are_unchanged_when_keys_exceed_broadcast_limit(
    spark, monkeypatch, hostile, query
):
    monkeypatch.setattr("firmsift.operators.joins.MAX_BROADCAST_BYTES", 0)
    assert_same_rows(QUERIES[query](spark, hostile.folder), hostile.expected(query))


def test_row_numbers_are_consecutive_across_partitions_even_if_every_task_fails_once(
    spark,
):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost by the test")

    df = spark.range(0, 5000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    numbered_df = number_rows(df, [F.desc("id")])
    assert [tuple(row) for row in numbered_df.collect()] == [
        (number, 5000 - number) for number in range(1, 5001)
    ]
    assert largest_partition_share(numbered_df) < 0.25


def test_row_numbers_are_stable_when_all_shuffle_output_is_lost(spark):
    df = spark.range(2000).withColumn(
        "drawn", F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID"))
    )
    numbered_df = number_rows(df, ["drawn"])
    original_rows = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert numbered_df.select("*").collect() == original_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(300)] + [
        ("hub", f"leaf {n}") for n in range(300)
    ]
    edges += [
        (str(rng.randrange(500)), str(rng.randrange(500))) for _ in range(300)
    ] + [("alone", "alone")]
    result = connected_components(
        spark.createDataFrame(edges, "a string, b string"), edges_per_chunk=40
    ).collect()
    edges_by_node = {
        node: [edge for edge in edges if node in edge]
        for edge in edges
        for node in edge
    }
    components = [
        [row.node for row in rows] for rows in group_rows(result, "component").values()
    ]
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, find_connected_components(edges_by_node))
    )


@pytest.mark.parametrize("n_slices", [1, 7, 60])
def test_change_history_is_independent_of_slice_boundaries(spark, n_slices):
    rng = random.Random(n_slices)
    values = [
        value
        for _ in range(60)
        for value in rng.choice("abc") * rng.choice([1, 1, 2, 25])
    ]
    urls = rng.choices(["hot", "hot", "hot", "x", "y"], k=len(values))
    records = [
        (urls[n], START + timedelta(seconds=n // 4), n, "1", value)
        for n, value in enumerate(values)
    ]
    expected = []
    for url, url_records in group_rows(records, lambda record: record[0]).items():
        runs = [list(run) for _, run in groupby(url_records, lambda record: record[4])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (url, n + 1, starts[n], starts[n + 1], len(run), run[0][4])
            for n, run in enumerate(runs)
        ]
    schema = "detail_url string, fetched_at timestamp, fetch_id bigint, ma_so_thue string, email string"
    assert_same_rows(
        build_change_history(
            spark.createDataFrame(records, schema), ["email"], n_slices
        ),
        expected,
    )


@pytest.mark.parametrize("threshold, radius", [(0.85, 3), (0.6, 1), (1.0, 4)])
def test_similar_names_match_brute_force_comparison(spark, threshold, radius):
    rng = random.Random(1)
    candidates = [
        "".join(rng.choices("abcdeêfg ", k=rng.choice([3, 20, 40, 60, 400])))
        for _ in range(120)
    ]
    queries = {
        name[:pos] + "x" * (pos % 3) + name[pos + pos % 5 :]
        for name in candidates
        for pos in range(0, 60, 7)
    }
    ngrams = {name: trigrams(name) for name in [*candidates, *queries]}
    scores = [
        (a, b, len(ngrams[a] & ngrams[b]) / len(ngrams[a] | ngrams[b]))
        for a in queries
        for b in set(candidates)
    ]
    input_dfs = (
        spark.createDataFrame([(name,) for name in names], "name string")
        for names in (queries, candidates)
    )
    assert_same_rows(
        match_similar_names(*input_dfs, threshold, radius),
        [pair for pair in scores if pair[2] >= threshold],
    )


@pytest.mark.parametrize(
    "limits, expected",
    [
        (
            PageRange(start_page=3, end_page=8, max_pages=6),
            [(3, 3, 1, 0), (5, 6, 2, 2)],
        ),
        (PageRange(start_page=-2, end_page=50), [(2, 3, 2, 1), (5, 9, 5, 5)]),
        (PageRange(start_page=7, end_page=6), []),
    ],
)
def test_page_gaps_respect_page_range(spark, limits, expected):
    valid_html = (
        HEADING + "".join(map(card, range(5))) + "<a href='/thang-02/2026/page-9'>"
    )
    fetches = [
        listing_fetch(1, 1, valid_html),
        listing_fetch(2, 3, "blocked"),
        listing_fetch(3, 4, valid_html),
    ]
    parsed_df = listings.parse_listing_pages(make_df(spark, "listing_fetches", fetches))
    assert_same_rows(
        listings.find_page_gaps(parsed_df, pages=limits).drop("first_url"), expected
    )


def test_no_page_gaps_are_reported_until_first_page_loads(spark):
    fetches_df = make_df(
        spark,
        "listing_fetches",
        [listing_fetch(1, 1, None), listing_fetch(2, 2, "blocked")],
    )
    assert (
        listings.find_page_gaps(listings.parse_listing_pages(fetches_df)).collect()
        == []
    )


def test_zone_filter_accepts_custom_pattern_and_is_noop_without_address_column(spark):
    sheet_df = spark.createDataFrame([("KCN 1",), ("Bến  CẢNG",)], ["Địa chỉ"])
    assert_same_rows(companies.filter_zone_rows(sheet_df, "bến cảng"), [("Bến  CẢNG",)])
    assert companies.filter_zone_rows(sheet_df.toDF("note")).count() == 2


def test_field_extraction_accepts_custom_labels(spark):
    fetches_df = make_df(
        spark,
        "detail_fetches",
        [detail_fetch(1, 1, b"<p>Email: a</p><p>FAX (x): 12</p>")],
    )
    assert_same_rows(
        details.extract_field_matches(fetches_df, {"fax": ["Fax (x)"]}),
        [(1, "fax", "Fax (x)", 2, "12")],
    )


def test_keyword_context_accepts_keywords_lines_after_and_length_limit(spark):
    fetches_df = make_df(
        spark,
        "lookup_fetches",
        [{"fetch_id": 1, "html": "a long line on vốn<br>b<br>VỐN<br>c<br>d"}],
    )
    context_df = probes.keyword_context(
        probes.union_site_pages(lookup=fetches_df),
        ["Vốn"],
        lines_after=1,
        shorter_than=10,
    )
    assert_same_rows(context_df, [("lookup", 1, "Vốn", 3, "b\nVỐN\nc")])


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="Tên Tiếng Việt, Link chi tiết$"):
        require_columns(spark.range(1).toDF("Mã số thuế"))


def collect_timed(df):
    start = time.perf_counter()
    return [
        tuple(row.values()) for row in df.toArrow().to_pylist()
    ], time.perf_counter() - start


def test_unclosed_markup_is_tokenized_in_linear_time(spark):
    # These synthetic pages are deliberately malformed.
    rng = random.Random(0)
    fragments = [
        "<!-- x >",
        "-->",
        "<!-->",
        "<Script>",
        "</script >",
        "<style",
        "</style",
        *">é\x01\x02\x03",
    ]
    sources = (
        "".join(rng.choices(fragments[n % 4 :] + fragments[:1] * 9, k=90))
        for n in range(80)
    )
    malformed_pages = [
        {"page_id": page_id, "html": source} for page_id, source in enumerate(sources)
    ]
    assert_same_rows(
        pages.tokenize_source(make_df(spark, "pages", malformed_pages)),
        expected_rows("page_tokens", {"pages": malformed_pages}),
    )

    large_page_df = make_df(
        spark,
        "pages",
        [{"page_id": 1, "html": "<!-- x >" * 160_000 + "<script>" * 40_000}],
    )
    kind_counts, seconds = collect_timed(
        pages.tokenize_source(large_page_df).groupBy("kind").count()
    )
    assert sorted(kind_counts) == [("decl", 160_000), ("open", 40_000)] and seconds < 20


def test_unterminated_link_paths_are_skipped_in_linear_time(spark):
    html = (
        ",".join(["/ma-so-thue/a-0312345678"] * 4000)
        + " /ma-so-thue/b-mst-0312345678.html"
    )
    fetches_df = make_df(
        spark,
        "portal_fetches",
        [{"fetch_id": 1, "mst": "0312345678", "stage": "search", "html": html}],
    )
    links, seconds = collect_timed(portal.extract_detail_links(fetches_df))
    assert (
        links == [(1, 1, "0312345678", "/ma-so-thue/b-mst-0312345678.html", True)]
        and seconds < 20
    )


def test_cross_check_reports_whether_label_and_layout_values_agree(spark):
    html_pages = (
        "<p>Ngành nghề chính: May</p>",
        "<p>Ngành nghề: Dệt</p><p>Ngành nghề chính: May</p>",
    )
    fetches_df = make_df(
        spark,
        "lookup_fetches",
        [{"fetch_id": n, "html": html} for n, html in enumerate(html_pages)],
    )
    result_df = portal.cross_check_fields(fetches_df).select(
        "industry", "layout_industry", "agree"
    )
    assert_same_rows(result_df, [("May", "May", True), ("Dệt", "May", False)])


@pytest.mark.parametrize(
    "rate, min_interval, n_too_soon", [(0.2, 0.7, 3), (0, 0.1, 2), (100, 0.5, 1)]
)
def test_pacing_accepts_rate_limits_and_measures_gaps_across_days(
    spark, rate, min_interval, n_too_soon
):
    offset_seconds = [-86_400 * 3, 0, 0, 0.5, 2, 7]
    fetches = [
        detail_fetch(n, n, None, minute=offset / 60, http_status=429)
        for n, offset in enumerate(offset_seconds)
    ]
    fetch_dfs = make_df(spark, "listing_fetches", []), make_df(
        spark, "detail_fetches", fetches * 2
    )
    hourly_df = pacing.summarize_hourly_pacing(*fetch_dfs, rate, min_interval).drop(
        "hour_start"
    )
    assert_same_rows(
        hourly_df, [(1, 0, 0, None), (5, n_too_soon, n_too_soon, 86_400 * 3.0)]
    )


@pytest.mark.parametrize("nested", [False, True])
def test_inputs_are_matched_to_enclosing_forms_in_linear_time(spark, nested):
    html = (
        "<form>" * 16_000 + "<input></form>" * 16_000
        if nested
        else "<form><input></form>" * 16_000
    )
    page_df = spark.createDataFrame(
        [("lookup", 1, html + "<input>")], "site string, fetch_id bigint, html string"
    )
    start = time.monotonic()
    [(form_numbers,)] = forms.read_forms(page_df).select("inputs.form_no").collect()
    assert time.monotonic() - start < 10
    assert form_numbers == [*sorted(range(1, 16_001), reverse=nested), None]
