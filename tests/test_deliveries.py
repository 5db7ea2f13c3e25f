"""Tests for fixed-path tables, repeated deliveries, the zone directory and the industry catalogue."""

from datetime import timedelta

import duckdb
import pyarrow.parquet as pq
import pytest

from firmsift.plans.catalogues import build_industry_tables, build_zone_directory
from firmsift.plans.refresh import redeliver
from firmsift.plans.store import open_plain_store, open_store
from firmsift.queries.sql import load_statement
from firmsift.sources import plain_table
from firmsift.sources.plain_table import PlainTable
from firmsift.sources.sinks import read_table
from tests.made_up import (
    HEADING,
    START,
    card,
    company_url,
    to_nfd,
    detail_fetch,
    listing_fetch,
)
from tests.plain.sheets import HEADERS
from tests.support import (
    TABLES,
    Stop,
    assert_same_rows,
    make_df,
    read_sheet,
    stopping_at,
)


def list_visible_names(folder):
    return sorted(
        path.name for path in folder.iterdir() if not path.name.startswith("_")
    )


def test_plain_table_overwrite_replaces_rows_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "part-000000-mine.csv").write_text("id\n99\n")
    table = PlainTable(spark, str(tmp_path), "id bigint", "csv")
    assert table.read().collect() == []
    table.overwrite(spark.range(0, 9, numPartitions=3))
    file_names = list_visible_names(tmp_path)
    table.overwrite(table.read().filter("id < 2").coalesce(1))

    assert_same_rows(table.read(), [(0,), (1,)])
    assert sorted(read_sheet(tmp_path)[1]) == [("0",), ("1",), ("99",)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_table.json",
        *file_names,
    ]
    with pytest.raises(ValueError, match="holds a csv table"):
        PlainTable(spark, str(tmp_path), "id bigint").read()


def test_interrupted_overwrite_keeps_old_rows_or_completes_on_next_read(
    spark, tmp_path, monkeypatch
):
    def crash_mid_commit(spark, folder, sources, shared_source):
        original_put_in_place(
            spark, folder, dict([next(iter(sources.items()))]), shared_source
        )
        raise Stop

    table = PlainTable(spark, str(tmp_path / "lần 1"), "id bigint")
    original_put_in_place = plain_table.put_in_place
    table.overwrite(spark.range(0, 3, numPartitions=3))
    with pytest.raises(Exception, match="stopped"):
        table.overwrite(
            spark.range(2).selectExpr("if(id = 0, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(plain_table, "put_in_place", crash_mid_commit)
        table.overwrite(spark.range(7, 9, numPartitions=2))
    assert_same_rows(table.read(), [(7,), (8,)])
    assert pq.read_table(table.path)["id"].to_pylist() == [7, 8]


def test_plain_table_file_count_depends_on_size_not_write_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(plain_table, "FILE_BYTES", 1000)
    table = PlainTable(spark, str(tmp_path), "id bigint", key="id")
    for row_id in range(3):
        table.add(spark.range(row_id, row_id + 1))
    assert len(list_visible_names(tmp_path)) == 1
    table.add(spark.range(3, 500))
    full_file_mtimes = {
        name: (tmp_path / name).stat().st_mtime_ns
        for name in list_visible_names(tmp_path)[:-1]
    }
    table.add(spark.range(500, 501))
    assert len(list_visible_names(tmp_path)) == 3 and all(
        (tmp_path / name).stat().st_mtime_ns == mtime
        for name, mtime in full_file_mtimes.items()
    )
    assert sorted(pq.read_table(tmp_path)["id"].to_pylist()) == list(range(501))
    assert_same_rows(table.read(spark.range(499, 600)), [(499,), (500,)])


def test_opening_store_as_wrong_type_raises(spark, tmp_path):
    entries_df = make_df(spark, "lookup_store", [{"mst": "1", "status": "ok"}])
    for create_store, open_wrong_type in (open_store, open_plain_store), (
        open_plain_store,
        open_store,
    ):
        create_store(spark, str(tmp_path / create_store.__name__), entries_df)
        with pytest.raises(ValueError, match="holds a"):
            open_wrong_type(spark, str(tmp_path / create_store.__name__))


def test_redelivery_reuses_output_path_and_retains_no_old_store_versions(
    spark, tmp_path
):
    def make_listing_fetch(fetch_id, company_ids, minute):
        return listing_fetch(
            fetch_id,
            1,
            HEADING + "".join(card(company_id, "KCN 1") for company_id in company_ids),
            minute,
        )

    def make_search_fetch(company_id, minute, html):
        tax_code = f"{company_id:010d}"
        return listing_fetch(company_id + minute, None, html, minute) | {
            "mst": tax_code,
            "stage": "search",
            "url": tax_code,
        }

    def run_delivery(cutoff=None):
        store = open_plain_store(
            spark,
            str(tmp_path / "store"),
            make_df(spark, "lookup_store", [{"mst": "0000000002"}]),
        )
        return redeliver(
            *fetch_logs, str(output), store, cutoff, file_format="csv"
        ).report

    def read_store_entries():
        return {
            row["mst"][-1]: (row["source"], row["status"])
            for row in pq.read_table(tmp_path / "store").to_pylist()
        }

    issue_date_text = "Ngày cấp: 01/02/2026"
    industry_html = "<p>Ngành nghề chính: May</p>"
    output = tmp_path / "february"
    details = [
        detail_fetch(company_id, company_id, issue_date_text.encode())
        for company_id in range(6)
    ]
    details.append(
        detail_fetch(9, 3, f"<p>Email: a@b.example</p>{issue_date_text}".encode(), 60)
    )
    fetch_logs = (
        make_df(
            spark,
            "listing_fetches",
            [
                make_listing_fetch(1, range(5), 0),
                make_listing_fetch(2, range(1, 6), 60),
            ],
        ),
        make_df(spark, "detail_fetches", details),
        make_df(
            spark,
            "lookup_fetches",
            [
                make_search_fetch(1, 0, None),
                *(
                    make_search_fetch(company_id, 60, industry_html)
                    for company_id in (1, 2, 4, 7)
                ),
            ],
        ),
    )
    assert (
        run_delivery((START + timedelta(minutes=60)).replace(tzinfo=None))["n_added"]
        == 5
    )
    (output / "notes.txt").write_text("mine")
    with stopping_at(
        PlainTable, "overwrite", lambda table, _: table.path == str(output)
    ):
        run_delivery()
    report = run_delivery()

    changes = {(row[0], row[10]) for row in read_sheet(report["changes"])[1]}
    expected = {"removed": [0], "changed": [3, 4], "added": [5]}
    assert changes == {
        (change, company_url(company_id))
        for change, company_ids in expected.items()
        for company_id in company_ids
    }
    assert (report["run"], report["n_unchanged"]) == (2, 2)
    header, records = read_sheet(output)
    assert header[:11] == list(HEADERS.values()) and [row[2] for row in records] == [
        f"{n:010d}" for n in range(1, 6)
    ]
    expected_entries = {
        "1": ("run 1", "error:NotFetched"),
        "2": ("store", ""),
        "4": ("run 2", "ok"),
    }
    assert read_store_entries() == expected_entries

    assert (
        run_delivery()["n_unchanged"] == 5
        and read_sheet(output)[1] == records
        and read_store_entries() == expected_entries
    )
    assert (
        len(list((tmp_path / "store").iterdir())) == 2
        and (output / "notes.txt").read_text() == "mine"
    )


def test_zone_directory_merges_spelling_variants_and_reports_missing_zone_names(
    spark, tmp_path
):
    addresses = [
        "Lô 1, KCN Đình Vũ, Hải Phòng",
        to_nfd("KHU CÔNG NGHIỆP (ĐÌNH VŨ) ,hải phòng"),
        "Khu công nghệ cao: Hòa Lạc, KCN 2, Hà Nội",
        "Khu công nghệ caosu",
        "Đường Công Nghiệp 3, Hà Nội",
        "Phố Huế, Hà Nội",
    ]
    rows = [
        {"row_id": row_id, "ma_so_thue": str(row_id), "dia_chi": address}
        for row_id, address in enumerate(addresses)
    ]
    report = build_zone_directory(
        make_df(spark, "company_rows", rows), str(tmp_path)
    ).report
    expected_zones = [
        ("hai phong", "kcn", "dinh vu", 2),
        ("ha noi", "kcnc", "hoa lac", 1),
        ("", "kcnc", "caosu", 1),
    ]
    assert_same_rows(read_table(spark, report["zones"]), expected_zones)
    assert_same_rows(
        read_table(spark, report["without_zone_name"]).select("mst"), [("4",)]
    )
    assert (
        report["n_zones"],
        report["n_companies"],
        report["n_without_zone_name"],
    ) == (3, 5, 1)


def test_industry_tables_match_sql_and_report_unmatched_companies(
    spark, sample, tmp_path
):
    companies_df, entries_df = sample.read(spark, "company_rows", "lookup_store")
    store = open_store(spark, str(tmp_path / "store"), entries_df)
    result = build_industry_tables(
        companies_df, make_df(spark, "lookup_fetches", []), store, str(tmp_path)
    )
    with duckdb.connect() as connection:
        for name in "company_rows", "lookup_store":
            connection.read_parquet(TABLES[name].path(sample.folder)).create_view(name)
        expected = connection.sql(
            load_statement("stored_company_industries")
        ).fetchall()
    assert_same_rows(result.rows, expected)
    assert_same_rows(
        read_table(spark, result.report["catalogue"]),
        {(row[1], *row[4:6]) for row in expected},
    )

    keys_with_entries, keys_with_main = (
        {row[0] for row in expected if row[column]} for column in (1, 6)
    )
    keys_with_industry = {
        entry["mst"]
        for entry in sample.tables["lookup_store"]
        if (entry["industry"] or "").strip()
    }
    unmatched = [
        (key, "main_industry_unmatched")
        for key in keys_with_entries & keys_with_industry - keys_with_main
    ]
    without_entries = [
        (row[0], "no_entries")
        for row in sample.expected("distinct_tax_codes")
        if row[0] not in keys_with_entries
    ]
    unmatched_df = read_table(spark, result.report["unmatched_companies"])
    assert_same_rows(unmatched_df.select("mst", "reason"), unmatched + without_entries)
    assert result.report["n_without_entries"] == len(without_entries)
