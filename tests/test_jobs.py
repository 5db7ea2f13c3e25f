"""Tests for batch job outputs and reports, covering custom settings, reruns and crash recovery."""

import itertools
import json
import os
from pathlib import Path

import pytest

from firmsift.operators.probes import union_site_pages
from firmsift.plans import delivery, merge, publish, snapshots, store, workflow
from firmsift.plans.enrich import enrich_table
from firmsift.plans.month_export import export_month
from firmsift.plans.page_export import PageOutputs, export_pages
from firmsift.plans.snapshots import (
    build_company_master,
    check_listing_fetches,
    compact_detail_log,
)
from firmsift.settings import PORTAL_SITE, Directory, PageRange
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.sinks import read_table
from tests.made_up import (
    HEADING,
    card,
    company_url,
    detail_fetch,
    listing_fetch,
    page_file,
)
from tests.plain.sheets import HEADERS
from tests.support import (
    assert_same_rows,
    make_df,
    get_query_plan,
    read_sheet,
    stopping_at,
)

HEADER = list(HEADERS.values())


def make_valid_listing_fetch(fetch_id, page_no, company_ids, address="KCN 1"):
    return listing_fetch(
        fetch_id,
        page_no,
        HEADING + "".join(card(company_id, address) for company_id in company_ids),
    )


def make_detail_fetches(spark, company_ids, month="02/2026"):
    return make_df(
        spark,
        "detail_fetches",
        [detail_fetch(n, n, f"Ngày cấp: 01/{month}".encode()) for n in company_ids],
    )


@pytest.mark.usefixtures("many_partitions")
def test_month_export_writes_sorted_sheet_and_quarantines_failures(
    spark, sample, tmp_path
):
    report = export_month(
        *sample.read(spark, "listing_fetches", "detail_fetches"), str(tmp_path)
    ).report
    assert read_sheet(report["companies"]) == (
        HEADER,
        [row[1:] for row in sample.expected("month_export")],
    )
    assert [tuple(report.values())[:10]] == sample.expected("crawl_funnel")

    failed_df = read_table(spark, tmp_path / "failed_details").filter(
        "ghi_chu LIKE 'detail_error:%'"
    )
    assert_same_rows(
        failed_df.select("detail_url"),
        [row[:1] for row in sample.expected("detail_retry_queue")],
    )
    rejected_pages = [
        row[:2]
        for row in sample.expected("accepted_listing_pages")
        if row[1] != "valid"
    ]
    assert_same_rows(
        read_table(spark, tmp_path / "rejected_pages").select("page_no", "state"),
        rejected_pages,
    )
    assert (
        report["n_invalid_pages"] + report["n_unloaded_pages"]
        == len(rejected_pages)
        > 0
    )


def test_month_export_respects_month_site_and_page_range_and_writes_header_when_empty(
    spark, tmp_path
):
    pages = [
        make_valid_listing_fetch(
            page_no, page_no, range(10 * page_no, 10 * page_no + 5)
        )
        for page_no in (1, 2, 3)
    ]
    for page in pages:
        page["html"] = (
            page["html"].replace("02/2026", "03/2027")
            + "<a href=/thang-03/2027/page-3>"
        )
    details_df = make_detail_fetches(spark, range(40), "03/2027").selectExpr(
        "* EXCEPT (detail_url)", "replace(detail_url, 'danhba', 'other') AS detail_url"
    )
    directory = Directory("03/2027", "https://other.example")
    inputs = (
        make_df(spark, "listing_fetches", pages),
        details_df,
        str(tmp_path),
        directory,
    )

    result = export_month(*inputs, PageRange(start_page=2, end_page=3, max_pages=2))
    urls = [row.detail_url for row in result.rows.collect()]
    assert urls == [
        f"https://other.example/a-com-{company_id}.htm" for company_id in range(20, 25)
    ]
    assert (
        result.report["total_pages"],
        result.report["n_pages"],
        result.report["n_invalid_pages"],
    ) == (3, 1, 0)

    assert read_sheet(
        export_month(*inputs, PageRange(start_page=9)).report["companies"]
    ) == (HEADER, [])
    assert delivery.read_company_sheet(spark, tmp_path / "companies").count() == 0


def test_page_export_resumes_after_crash_and_overwrites_single_page_even_if_empty(
    spark, tmp_path
):
    def run_export(fetches, **options):
        listing_df = make_df(spark, "listing_fetches", fetches)
        return export_pages(
            listing_df,
            make_detail_fetches(spark, range(10)),
            str(tmp_path),
            with_sheets=True,
            **options,
        )

    def count_rows_per_page():
        return dict(
            PageOutputs(spark, str(tmp_path))
            .rows()
            .groupBy("page_no")
            .count()
            .collect()
        )

    initial_fetches = [
        make_valid_listing_fetch(1, 1, range(5)),
        make_valid_listing_fetch(2, 2, range(4, 10)),
        listing_fetch(3, 3, None),
    ]
    with stopping_at(
        KeyedTable, "replace", lambda table, _: table.path.endswith("ledger")
    ):
        run_export(initial_fetches)
    report = run_export(initial_fetches, resume=True).report
    assert count_rows_per_page() == {1: 5, 2: 6}
    assert (
        report["n_pages_completed"],
        report["n_unloaded_pages"],
        report["n_after_zone_filter"],
    ) == (2, 1, 11)

    updated_fetches = [
        *initial_fetches,
        make_valid_listing_fetch(4, 1, range(5), "Phố"),
        make_valid_listing_fetch(5, 2, range(5), "Phố"),
        make_valid_listing_fetch(6, 3, range(5)),
    ]
    run_export(updated_fetches, pages=PageRange(2, 2))
    assert count_rows_per_page() == {1: 5}
    header, records = read_sheet(tmp_path / "sheets")
    assert header == HEADER
    assert [(record[2], record[9]) for record in records] == [
        (f"{n:010d}", company_url(n)) for n in range(5)
    ]

    run_export(updated_fetches[:3] + updated_fetches[4:], resume=True)
    assert count_rows_per_page() == {1: 5, 3: 5}
    assert_same_rows(
        spark.read.parquet(str(max((tmp_path / "ledger").iterdir()))).select("page_no"),
        [(3,)],
    )
    run_export(updated_fetches, resume=True)
    assert count_rows_per_page() == {3: 5}


def test_merge_folders_keeps_extra_columns_and_uses_latest_file_even_if_empty(
    spark, tmp_path
):
    files = [
        ("a/page_010.csv", 1, "Mã số thuế,Phụ trách,EMAIL,Phụ trách,\n007,An,x,y,w\n"),
        ("a/page_002.csv", 1, "Mã số thuế\nold\n"),
        ("b/page_0002.csv", 2, "ma_so_thue,a.b`\n002,z\n001,\n"),
        ("a/page_003.csv", 1, "Mã số thuế\nold\n"),
        ("b/page_003.csv", 2, ""),
    ]
    for name, mtime, content in files:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(content, encoding="utf-8")
        os.utime(tmp_path / name, (mtime, mtime))

    report = merge.merge_folders(
        spark, [tmp_path / name for name in "abc"], str(tmp_path / "out"), "csv"
    ).report
    header, records = read_sheet(report["companies"])
    assert header == [
        *HEADER,
        "(2)",
        "EMAIL (2)",
        "Phụ trách",
        "Phụ trách (4)",
        "a.b`",
        "page_source",
    ]
    assert [(record[2], *record[11:]) for record in records] == [
        ("002", "", "", "", "", "z", "2"),
        ("001", "", "", "", "", "", "2"),
        ("007", "w", "x", "An", "y", "", "10"),
    ]
    assert (report["n_pages_found"], report["n_pages_with_data"], report["n_rows"]) == (
        3,
        2,
        3,
    )
    assert report["missing_folders"] == [str(tmp_path / "c")]
    assert (
        read_table(spark, tmp_path / "out/unreadable_files").first().reason
        == "no_header"
    )


def test_merge_preserves_all_extra_columns(spark, tmp_path):
    extra_columns = [f"extra {index:03d}" for index in range(250)]
    files_df = make_df(
        spark,
        "page_files",
        [page_file(1, "page_001.csv", "\n".join([",".join(extra_columns)] * 2))],
    )
    actual = read_sheet(
        merge.merge_sheets(files_df, str(tmp_path), file_format="csv").report[
            "companies"
        ]
    )
    assert actual == (
        [*HEADER, *extra_columns, "page_source"],
        [(*[""] * len(HEADER), *extra_columns, "1")],
    )


def test_merge_writes_empty_table_when_selected_folders_have_no_data(spark, tmp_path):
    versions = [
        page_file(1, "page_001.csv", "Email\nx", "a"),
        page_file(2, "page_001.csv", "Email", "b"),
    ]
    files_df = make_df(spark, "page_files", versions)
    report = merge.merge_sheets(files_df, str(tmp_path), source_dirs=["b", "c"]).report
    merged_df = read_table(spark, tmp_path / "companies")
    assert (merged_df.columns, merged_df.count(), report["missing_folders"]) == (
        [*HEADER, "page_source"],
        0,
        ["c"],
    )
    assert (
        merge.merge_folders(spark, [tmp_path / "absent"], str(tmp_path)).report[
            "n_pages_found"
        ]
        == 0
    )


@pytest.mark.usefixtures("many_partitions")
def test_company_sheet_round_trips_and_fills_missing_columns(spark, hostile, tmp_path):
    [companies_df] = hostile.read(spark, "company_rows")
    rows_without_email = [
        row | {"email": None} for row in hostile.tables["company_rows"]
    ]
    expected = hostile.expected("export_company_sheet", company_rows=rows_without_email)
    sheet_path = delivery.write_company_sheet(companies_df.drop("email"), str(tmp_path))
    assert read_sheet(sheet_path) == (HEADER, [row[1:] for row in expected])
    assert_same_rows(delivery.read_company_sheet(spark, str(tmp_path)), expected)


def test_resumed_enrichment_keeps_committed_batches_and_matches_uninterrupted_run(
    spark, sample, tmp_path
):
    companies_df, fetches_df, entries_df = sample.read(
        spark, "company_rows", "lookup_fetches", "lookup_store"
    )
    lookup_store = store.open_store(spark, str(tmp_path / "store"), entries_df)
    write_counter = itertools.count()
    with stopping_at(KeyedTable, "replace", lambda *_: next(write_counter) == 1):
        enrich_table(
            companies_df, fetches_df, str(tmp_path), lookup_store, save_every=150
        )
    n_committed = lookup_store.read().count() - entries_df.count()
    assert 0 < n_committed <= 150

    result = enrich_table(
        companies_df,
        fetches_df,
        str(tmp_path),
        store.open_store(spark, lookup_store.path, entries_df),
        save_every=150,
    )
    assert (
        result.report["n_remaining"]
        == len(sample.expected("remaining_tax_codes")) - n_committed
    )
    assert "Join" not in get_query_plan(result.rows)
    enriched_df = result.rows.select(
        "row_id", "ten_tieng_viet", "ma_so_thue", "enrichment.*"
    ).drop("mst")
    assert_same_rows(enriched_df, sample.expected("enrich_companies"))
    assert_same_rows(
        lookup_store.read(), [row[:-1] for row in sample.expected("stream_enrich")]
    )


def test_enrichment_prefers_display_column_and_runs_without_existing_store(
    spark, tmp_path
):
    sheet_df = spark.createDataFrame(
        [("0 7", "8", "x")], ["Mã số thuế", "ma_so_thue", "a.b"]
    )
    search_fetch = {
        "fetch_id": 1,
        "mst": "07",
        "stage": "search",
        "url": "/07",
        "html": "Ngành nghề chính: May",
    }
    lookup_store = store.open_store(spark, str(tmp_path / "store"))
    inputs = (
        sheet_df,
        make_df(spark, "lookup_fetches", [search_fetch]),
        str(tmp_path),
        lookup_store,
    )
    with pytest.raises(ValueError, match="must be positive"):
        enrich_table(*inputs, save_every=0)
    actual = read_sheet(enrich_table(*inputs, file_format="csv").report["companies"])
    added_columns = ["Ngành nghề chính (enrich)", "Ngành nghề đăng ký (enrich)"]
    assert actual == (sheet_df.columns + added_columns, [("0 7", "8", "x", "May", "")])


def test_workflow_resumes_from_first_incomplete_stage(spark, hostile, tmp_path):
    *fetch_logs, entries_df = hostile.read(
        spark, "listing_fetches", "detail_fetches", "lookup_fetches", "lookup_store"
    )
    inputs = (
        *fetch_logs,
        str(tmp_path),
        store.open_store(spark, str(tmp_path / "store"), entries_df),
    )
    with stopping_at(workflow, "enrich_table", lambda *_: True):
        workflow.run_workflow(*inputs)
    result = workflow.run_workflow(*inputs)
    assert list(result.report) == ["enriched"]
    assert_same_rows(result.rows, hostile.expected("crawl_to_enriched"))
    assert workflow.run_workflow(*inputs).report == {}
    with pytest.raises(ValueError, match="a run with month '02/2026'"):
        workflow.run_workflow(*inputs, directory=Directory("03/2026"))
    with pytest.raises(ValueError, match="a run with last None"):
        workflow.run_workflow(*inputs, pages=PageRange(1, 2))


def test_checkpoint_upsert_is_idempotent_and_quarantines_unreadable_files(
    spark, hostile, tmp_path
):
    files_df, entries_df = hostile.read(spark, "checkpoint_files", "lookup_store")
    lookup_store = store.open_store(spark, str(tmp_path / "store"), entries_df)
    store.upsert_checkpoints(lookup_store, files_df, str(tmp_path))
    rerun_report = store.upsert_checkpoints(
        lookup_store, files_df, str(tmp_path)
    ).report
    assert_same_rows(
        lookup_store.read().drop("source"),
        [row[:-1] for row in hostile.expected("store_upsert")],
    )
    assert rerun_report["n_inserted"] == rerun_report["n_updated"] == 0
    assert (
        read_table(spark, tmp_path / "unreadable_checkpoints").count()
        == rerun_report["n_unreadable"]
        > 0
    )


def test_retries_only_selected_statuses(spark, hostile, tmp_path):
    fetches_df, entries_df = hostile.read(spark, "lookup_fetches", "lookup_store")
    lookup_store = store.open_store(spark, str(tmp_path), entries_df)
    store.retry_lookups(lookup_store, fetches_df, reopen=["ok", "not_found"])
    lookup_statuses = {row[0]: row[1] for row in hostile.expected("lookup_results")}
    initial_statuses = {
        entry["mst"]: entry["status"] for entry in hostile.tables["lookup_store"]
    }
    expected_statuses = {
        key: (
            lookup_statuses.get(key, status)
            if status.startswith(("ok", "not_found"))
            else status
        )
        for key, status in initial_statuses.items()
    }
    assert expected_statuses != initial_statuses
    assert_same_rows(
        lookup_store.read().select("mst", "status"), expected_statuses.items()
    )


def test_exported_checkpoint_is_valid_json_and_survives_later_failed_export(
    spark, hostile, tmp_path
):
    [entries_df] = hostile.read(spark, "lookup_store")
    checkpoint_path = store.export_checkpoint(
        entries_df, str(tmp_path), document_bytes=400
    )
    documents = [
        json.loads(path.read_bytes()) for path in Path(checkpoint_path).glob("part-*")
    ]
    assert len(documents) > 1
    assert_same_rows(
        entries_df.select("mst"), [(key,) for document in documents for key in document]
    )

    (tmp_path / "0000000002-checkpoint").mkdir()
    (tmp_path / "0000000002-checkpoint/part-00000.txt").write_text('{"cut off')
    assert_same_rows(
        store.load_checkpoint(spark, str(tmp_path)), entries_df.fillna("").collect()
    )
    imported = store.import_checkpoints(
        store.read_checkpoint_folders(spark, [tmp_path]), str(tmp_path / "import")
    )
    assert_same_rows(
        imported.rows.drop("checkpoint_id", "saved_at"), entries_df.fillna("").collect()
    )


def test_publish_store_writes_csv_and_prunes_superseded_versions(
    spark, hostile, tmp_path
):
    entries_df, *inputs = hostile.read(
        spark, "lookup_store", "checkpoint_files", "company_rows", "lookup_fetches"
    )
    lookup_store = store.open_store(spark, str(tmp_path / "store"), entries_df)
    result = publish.refresh_and_publish_store(
        lookup_store, *inputs, str(tmp_path), "csv", keep_superseded=1
    )
    header, records = read_sheet(result.report["files"])
    assert header == entries_df.columns
    assert_same_rows(records, hostile.expected("publish_result_store"))
    assert_same_rows(result.rows, records)
    # The checkpoints already contain every searched tax code, so the final lookup step writes no new version.
    assert sorted(path.name for path in (tmp_path / "store").iterdir()) == [
        "0000000003-changes",
        "0000000004-full",
    ]


def test_profiles_fall_back_to_portal_and_count_unparseable_capital(spark, tmp_path):
    capital_by_tax_code = {
        "1": "1.500.000 ĐỒNG",
        "2": "1.50 đồng",
        "3": "9" * 19,
        "4": "007",
    }
    portal_fetches = []
    for tax_code, capital in capital_by_tax_code.items():
        path = f"/ma-so-thue/{tax_code}.html"
        page = f"<p>Ngành nghề: Dệt</p><p>Vốn điều lệ: {capital}</p>"
        portal_fetches.append(
            {
                "fetch_id": len(portal_fetches),
                "mst": tax_code,
                "stage": "search",
                "html": path,
            }
        )
        portal_fetches.append(
            {
                "fetch_id": len(portal_fetches),
                "mst": tax_code,
                "stage": "follow",
                "url": PORTAL_SITE + path,
                "html": page,
            }
        )
    companies_df = make_df(
        spark,
        "company_rows",
        [{"row_id": row_id, "ma_so_thue": str(row_id)} for row_id in range(1, 6)],
    )
    entries_df = make_df(
        spark,
        "lookup_store",
        [{"mst": "1", "industry": " May"}, {"mst": "2", "industry": " "}],
    )
    fetch_logs = make_df(spark, "lookup_fetches", []), make_df(
        spark, "portal_fetches", portal_fetches
    )
    lookup_store = store.open_store(spark, str(tmp_path / "store"), entries_df)

    result = publish.build_profiles(
        companies_df, *fetch_logs, lookup_store, str(tmp_path / "profiles")
    )
    portal_rows = [
        (tax_code, "Dệt", "portal", amount)
        for tax_code, amount in [("2", None), ("3", None), ("4", 7)]
    ]
    expected = [("1", "May", "store", 1_500_000), *portal_rows, ("5", "", "none", None)]
    assert_same_rows(
        result.rows.select("mst", "industry", "industry_source", "capital_dong"),
        expected,
    )
    assert (
        result.report["n_industry_from_portal"],
        result.report["n_capital_without_amount"],
    ) == (3, 2)


def test_search_forms_report_pages_without_usable_search_box(spark, tmp_path):
    pages = [
        "<form><input name=q type=HIDDEN value=' a&amp;b'><form><input type=Text></form><input class='x form-control'>",
        "<form></form><input type=search>",
        "<input name=Q>",
        "no input",
    ]
    fetches_df = make_df(
        spark,
        "lookup_fetches",
        [{"fetch_id": fetch_id, "html": page} for fetch_id, page in enumerate(pages)],
    )
    result = snapshots.read_search_forms(
        union_site_pages(lookup=fetches_df), str(tmp_path)
    )
    first_page_rows = [
        (0, 1, "q", " a&b", 1, False),
        (0, 2, "", "", 2, False),
        (0, 3, "", "", 1, True),
    ]
    assert_same_rows(
        result.rows.drop("site"),
        [*first_page_rows, (1, 1, "", "", None, True), (2, 1, "Q", "", None, False)],
    )
    assert (
        result.report["n_without_search_box"],
        result.report["n_search_box_in_no_form"],
    ) == (2, 1)
