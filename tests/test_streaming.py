"""Streaming jobs produce the same results regardless of micro-batch boundaries or mid-batch failures."""

import json
from collections import namedtuple
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from firmsift.operators import listings, lookups
from firmsift.operators.listings import ACCEPTANCE_RANK
from firmsift.plans.store import open_store
from firmsift.session import STATE_STORE_SETTINGS, overridden
from firmsift.sources.keyed_table import KeyedTable
from firmsift.sources.scratch import materialize
from firmsift.streaming import companies, crawl, exports, results
from firmsift.streaming.pages import run_live_page_export_stream
from firmsift.streaming.runner import KeyedLog
from tests.made_up import (
    HEADING,
    card,
    company_url,
    detail_fetch,
    listing_fetch,
    page_file,
)
from tests.support import (
    TABLES,
    assert_same_rows,
    counting_calls,
    make_df,
    get_scanned_files,
    stopping_at,
    to_arrow,
)

Feed = namedtuple("Feed", "deliver stream output")


@pytest.fixture
def feed(spark, tmp_path):
    """Provide source tables that gain one file per `deliver` call and stream one file per micro-batch."""

    def append_file(table_name, rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            to_arrow(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    return Feed(
        append_file,
        lambda name: TABLES[name].stream(spark, str(tmp_path), batch_bytes=1),
        str(tmp_path / "out"),
    )


def run_in_three_batches(feed, dataset, table_names, run_stream, last_table):
    """Stream the shuffled tables in three batches, interrupting the second just before its last write."""

    def append_batch(batch_index):
        for name in table_names:
            feed.deliver(name, dataset.tables[name][batch_index::3])

    append_batch(0)
    run_stream(*map(feed.stream, table_names))
    append_batch(1)
    with stopping_at(
        KeyedTable, "replace", lambda table, *_: table.path.endswith(last_table)
    ):
        run_stream(*map(feed.stream, table_names))
    append_batch(2)
    return run_stream(*map(feed.stream, table_names))


def read_side_table(spark, feed, table_name, key):
    return KeyedTable(spark, f"{feed.output}/{table_name}", key, f"{key} bigint").read()


def test_link_frontier(feed, hostile):
    def run_stream(fetches_df):
        return crawl.run_link_frontier_stream(fetches_df, feed.output)

    queue = run_in_three_batches(
        feed, hostile, ["listing_fetches"], run_stream, "queue"
    )
    assert_same_rows(queue.read(), hostile.expected("stream_link_frontier"))


def test_fetch_health(feed, hostile):
    def run_stream(fetches_df):
        return crawl.run_fetch_health_stream(fetches_df, feed.output)

    hourly_stats = run_in_three_batches(
        feed, hostile, ["detail_fetches"], run_stream, "hours"
    )
    assert_same_rows(hourly_stats.read(), hostile.expected("stream_fetch_health"))


def test_company_details(spark, feed, hostile):
    def run_stream(fetches_df):
        return crawl.run_company_details_stream(fetches_df, feed.output)

    records = run_in_three_batches(
        feed, hostile, ["detail_fetches"], run_stream, "failed_fetches"
    )
    assert_same_rows(records.read(), hostile.expected("stream_company_details"))
    failed_ids = {
        (fetch["fetch_id"],)
        for fetch in hostile.tables["detail_fetches"]
        if fetch["body"] is None
    }
    assert_same_rows(
        read_side_table(spark, feed, "failed_fetches", "fetch_id"), failed_ids
    )


def test_page_export(spark, feed, hostile):
    def run_stream(fetches_df):
        return exports.run_page_export_stream(
            fetches_df, *hostile.read(spark, "detail_fetches"), feed.output
        )

    outputs = run_in_three_batches(
        feed, hostile, ["listing_fetches"], run_stream, "ledger"
    )
    assert_same_rows(outputs.rows(), hostile.expected("stream_page_export"))
    rejected_ids = [
        row[:1] for row in hostile.expected("listing_page_checks") if not row[4]
    ]
    assert_same_rows(
        read_side_table(spark, feed, "rejected_fetches", "fetch_id"), rejected_ids
    )


def test_live_page_export(feed, sample):
    def run_stream(listing_fetches_df, detail_fetches_df):
        return run_live_page_export_stream(
            listing_fetches_df, detail_fetches_df, feed.output
        )

    outputs = run_in_three_batches(
        feed, sample, ["listing_fetches", "detail_fetches"], run_stream, "records"
    )
    assert_same_rows(outputs.rows(), sample.expected("stream_page_export"))
    assert_same_rows(
        outputs.ledger.read().drop(*ACCEPTANCE_RANK), sample.expected("page_keep_ratio")
    )


def test_month_export(feed, hostile):
    def run_stream(listing_fetches_df, detail_fetches_df):
        return exports.run_month_export_stream(
            listing_fetches_df, detail_fetches_df, feed.output
        )

    table = run_in_three_batches(
        feed, hostile, ["listing_fetches", "detail_fetches"], run_stream, "records"
    )
    assert_same_rows(table.read(), hostile.expected("stream_month_export"))


def test_enrichment(spark, feed, hostile):
    fetches_df, stored_df = hostile.read(spark, "lookup_fetches", "lookup_store")
    store = open_store(spark, f"{feed.output}/store", stored_df)

    def run_stream(companies_df):
        return companies.run_enrichment_stream(
            companies_df, fetches_df, feed.output, store
        )

    enriched_df = run_in_three_batches(
        feed, hostile, ["company_rows"], run_stream, "companies"
    ).read()
    columns = (
        "row_id",
        "ten_tieng_viet",
        "ma_so_thue",
        "source",
        "status",
        "industry",
        "industry_codes",
    )
    assert_same_rows(enriched_df.select(*columns), hostile.expected("enrich_companies"))
    assert_same_rows(
        store.read(), [row[:-1] for row in hostile.expected("stream_enrich")]
    )


def test_checkpoint_import(spark, feed, sample):
    store = open_store(
        spark, f"{feed.output}/store", *sample.read(spark, "lookup_store")
    )

    def run_stream(files_df):
        return results.run_checkpoint_import_stream(files_df, feed.output, store)

    latest_checkpoints = run_in_three_batches(
        feed, sample, ["checkpoint_files"], run_stream, "winners"
    )
    merged_df = (
        store.read().drop("source").join(latest_checkpoints.read(), "mst", "left")
    )
    assert_same_rows(merged_df, sample.expected("stream_store_upsert"))


def test_late_duplicate_and_corrupt_checkpoints_do_not_modify_store(spark, feed):
    # Synthetic checkpoints for one tax code: a result, an older error, a duplicate result, and a truncated file.
    ok_json, error_json = (
        json.dumps({"01": {"status": status}}) for status in ("ok", "error:Timeout")
    )
    for checkpoint_id, (day, content) in enumerate(
        [(5, ok_json), (4, error_json), (6, ok_json), (7, error_json[:-1])]
    ):
        file = {
            "checkpoint_id": checkpoint_id,
            "file_path": "a.json",
            "saved_at": datetime(2026, 3, day, tzinfo=UTC),
        }
        feed.deliver("checkpoint_files", [file | {"content": content}])
        store = open_store(spark, f"{feed.output}/store")
        latest_checkpoints = results.run_checkpoint_import_stream(
            feed.stream("checkpoint_files"), feed.output, store
        )
    assert store.read().collect() == [("01", "checkpoint", "ok", "", "")]
    assert len(list(Path(store.path).iterdir())) == 1
    assert latest_checkpoints.read().first().checkpoint_id == 2
    assert read_side_table(
        spark, feed, "unreadable_checkpoints", "checkpoint_id"
    ).collect() == [(3,)]


def test_live_enrichment(spark, feed, sample):
    store = open_store(
        spark, f"{feed.output}/store", *sample.read(spark, "lookup_store")
    )

    def run_stream(companies_df, fetches_df):
        return results.run_live_enrichment_stream(
            companies_df, fetches_df, feed.output, store
        )

    enriched_df = run_in_three_batches(
        feed, sample, ["company_rows", "lookup_fetches"], run_stream, "store"
    ).read()
    columns = (
        "row_id",
        "ten_tieng_viet",
        "ma_so_thue",
        "source",
        "status",
        "industry",
        "industry_codes",
    )
    assert_same_rows(enriched_df.select(*columns), sample.expected("enrich_companies"))
    assert_same_rows(
        store.read(), [row[:-1] for row in sample.expected("stream_enrich")]
    )


def make_zone_page(company_ids):
    return HEADING + "".join(card(company_id, "KCN 1") for company_id in company_ids)


def test_company_is_inserted_reassigned_to_lower_page_and_deleted(feed):
    def export_pages_by_url():
        table = exports.run_month_export_stream(
            feed.stream("listing_fetches"), feed.stream("detail_fetches"), feed.output
        )
        return dict(table.read().select("detail_url", "listing_page").collect())

    pages = [
        listing_fetch(1, 1, make_zone_page(range(5))),
        listing_fetch(2, 2, make_zone_page(range(4, 9))),
    ]
    feed.deliver("listing_fetches", pages)
    feed.deliver(
        "detail_fetches",
        [detail_fetch(n, n, "Ngày cấp: 01/02/2026".encode()) for n in (4, 8)],
    )
    assert export_pages_by_url() == {company_url(4): "2", company_url(8): "2"}
    feed.deliver(
        "listing_fetches", [listing_fetch(3, 2, make_zone_page(range(10, 15)))]
    )
    assert export_pages_by_url() == {company_url(4): "1"}
    feed.deliver("detail_fetches", [detail_fetch(9, 4, b"")])
    assert export_pages_by_url() == {}


def test_company_listed_on_every_page_is_processed_incrementally(feed, monkeypatch):
    def run_batch(*pages, details=()):
        """Run a batch and return the sponsored company's page and name, and the number of listing entries read."""
        feed.deliver("listing_fetches", list(pages))
        feed.deliver(
            "detail_fetches",
            [detail_fetch(n, 0, "Ngày cấp: 01/02/2026".encode()) for n in details],
        )
        reads.clear()
        table = exports.run_month_export_stream(
            feed.stream("listing_fetches"), feed.stream("detail_fetches"), feed.output
        )
        [company] = table.read().collect()
        return (
            company.listing_page,
            company.ten_tieng_viet,
            sum(df.count() for df in reads),
        )

    def spy_unique_entries(entries_df):
        reads.append(entries_df)
        return original_unique_entries(entries_df)

    def make_fetch(fetch_id, page_no, name="Old"):
        base_html = make_zone_page(range(5 * page_no, 5 * page_no + 5))
        return listing_fetch(
            fetch_id, page_no, base_html + (card(0, "KCN 1", name) if name else "")
        )

    original_unique_entries = listings.unique_entries
    reads = []
    monkeypatch.setattr(listings, "unique_entries", spy_unique_entries)
    assert run_batch(*(make_fetch(n, n) for n in range(1, 41)), details=[1]) == (
        "40",
        "Old",
        201,
    )
    assert run_batch(make_fetch(41, 1), make_fetch(42, 41, "New"), details=[2]) == (
        "41",
        "New",
        6,
    )
    assert run_batch(make_fetch(43, 39, "Lower")) == ("41", "New", 3)
    assert run_batch(make_fetch(44, 41, None)) == ("40", "Old", 40)


def test_late_detail_fetch_rewrites_only_affected_pages_and_is_noop_if_unchanged(feed):
    def export_page_numbers():
        outputs = run_live_page_export_stream(
            feed.stream("listing_fetches"), feed.stream("detail_fetches"), feed.output
        )
        return sorted(row.page_no for row in outputs.rows().collect())

    feed.deliver(
        "listing_fetches",
        [
            listing_fetch(n, n + 1, make_zone_page(range(4 * n, 4 * n + 5)))
            for n in range(3)
        ],
    )
    valid_body = "Ngày cấp: 01/02/2026".encode()
    for fetch_id, (body, expected) in enumerate(
        [(None, []), (valid_body, [1, 2]), (valid_body, [1, 2]), (b"", [])]
    ):
        feed.deliver("detail_fetches", [detail_fetch(fetch_id, 4, body)])
        assert export_page_numbers() == expected
    version_dirs = sorted(Path(feed.output, "ledger").iterdir())
    assert [
        sorted(pq.read_table(path)["page_no"].to_pylist()) for path in version_dirs
    ] == [[1, 2, 3], [1, 2], [1, 2]]


def test_blocked_refetch_does_not_rewrite_page(spark, feed, tmp_path):
    details_df = make_df(
        spark, "detail_fetches", [detail_fetch(1, 1, "Ngày cấp: 01/02/2026".encode())]
    )
    for fetch in listing_fetch(1, 1, make_zone_page(range(5))), listing_fetch(
        2, 1, "blocked", minute=5
    ):
        feed.deliver("listing_fetches", [fetch])
        outputs = exports.run_page_export_stream(
            feed.stream("listing_fetches"), details_df, feed.output
        )
    assert outputs.rows().count() == 1
    assert len(list((tmp_path / "out/pages").iterdir())) == 1


def test_unreadable_latest_file_supersedes_late_arriving_older_file(feed):
    for file in page_file(1, "page_001.csv", None, minute=5), page_file(
        2, "page_001.csv", "Email\nx", "run_b"
    ):
        feed.deliver("page_files", [file])
        merged_table = companies.run_merge_stream(
            feed.stream("page_files"), feed.output
        )
    assert merged_table.read().count() == 0


def test_single_row_batch_reads_only_matching_keys_and_buckets(feed, monkeypatch):
    def run_stream():
        return exports.run_month_export_stream(
            feed.stream("listing_fetches"), feed.stream("detail_fetches"), feed.output
        )

    def spy_read(table, keys=None):
        reads.append(original_read(table, keys))
        return reads[-1]

    monkeypatch.setattr("firmsift.sources.keyed_table.BUCKET_BYTES", 2000)
    feed.deliver(
        "listing_fetches",
        [
            listing_fetch(n, n + 1, make_zone_page(range(5 * n, 5 * n + 5)))
            for n in range(60)
        ],
    )
    feed.deliver(
        "detail_fetches",
        [detail_fetch(n, n, "Ngày cấp: 01/02/2026".encode()) for n in range(1, 300)],
    )
    run_stream()
    original_read, reads = KeyedTable.read, []
    monkeypatch.setattr(KeyedTable, "read", spy_read)
    feed.deliver(
        "detail_fetches", [detail_fetch(300, 0, "Ngày cấp: 01/02/2026".encode())]
    )

    assert original_read(run_stream()).count() == 300
    assert sum(df.count() for df in reads) == 1
    scanned = [get_scanned_files(df) for df in reads]
    assert any(scanned) and all(
        len(paths) <= 1 and all("-full-by" in path for path in paths)
        for paths in scanned
    )


@pytest.fixture
def keyed_reads(monkeypatch):
    """Record the table name, bucket count and number of file system calls for each keyed table read."""
    original_read, reads = KeyedTable.read, []

    def spy_read(table, keys):
        with counting_calls() as calls:
            df = original_read(table, keys)
        table_dir = Path(urlparse(table.path).path)
        n_buckets = max(
            (int(path.name.split("-by")[1]) for path in table_dir.glob("*-by*")),
            default=1,
        )
        reads.append((table_dir.name.split("-")[0], n_buckets, calls["file system"]))
        return df

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    return reads


def test_enrichment_reads_store_once_per_batch(
    spark, feed, hostile, keyed_reads, monkeypatch
):
    fetches_df, stored_df = hostile.read(spark, "lookup_fetches", "lookup_store")
    with monkeypatch.context() as patch:
        patch.setattr("firmsift.sources.keyed_table.BUCKET_BYTES", 100)
        store = open_store(spark, f"{feed.output}/store", stored_df)
    for _ in range(2):
        feed.deliver("company_rows", hostile.tables["company_rows"])
    companies.run_enrichment_stream(
        feed.stream("company_rows"), fetches_df, feed.output, store
    )
    assert keyed_reads == [("store", 32, 2), ("store", 32, 3), ("log", 1, 2)]
    assert len(list(Path(store.path).glob("*-changes"))) == 1


def test_page_batch_makes_two_keyed_reads_with_two_file_system_calls_each(
    spark, feed, keyed_reads, monkeypatch
):
    monkeypatch.setattr("firmsift.sources.keyed_table.BUCKET_BYTES", 400)
    details = [detail_fetch(n, n, "Ngày cấp: 01/02/2026".encode()) for n in range(300)]
    for minute in range(2):
        pages = [
            listing_fetch(
                60 * minute + n, n + 1, make_zone_page(range(5 * n, 5 * n + 5)), minute
            )
            for n in range(60)
        ]
        feed.deliver("listing_fetches", pages)
    exports.run_page_export_stream(
        feed.stream("listing_fetches"),
        make_df(spark, "detail_fetches", details),
        feed.output,
    )
    assert [
        (name, n_buckets >= 8, n_calls) for name, n_buckets, n_calls in keyed_reads
    ] == [
        ("ledger", True, 2),
        ("log", True, 2),
    ]


def test_later_batches_read_a_snapshot_of_the_static_log(spark, hostile):
    [fetches_df] = hostile.read(spark, "lookup_fetches")
    log = KeyedLog(fetches_df, "mst", lookups.deciding_fetches)
    keys_df = materialize(fetches_df.select("mst").distinct())
    assert log.rows(keys_df) is fetches_df
    snapshot_df = log.rows(keys_df)
    assert not set(snapshot_df.inputFiles()) & set(fetches_df.inputFiles())
    assert_same_rows(
        lookups.lookup_results(snapshot_df, keys_df), hostile.expected("lookup_results")
    )


def test_uses_rocksdb_state_store_when_session_settings_are_unset(
    spark, feed, tmp_path
):
    feed.deliver("detail_fetches", [detail_fetch(1, 1, b"")])
    with overridden(spark, STATE_STORE_SETTINGS):
        for config_key in STATE_STORE_SETTINGS:
            spark.conf.unset(config_key)
        crawl.run_fetch_health_stream(feed.stream("detail_fetches"), feed.output)
    assert "RocksDB" in (tmp_path / "out/checkpoint/offsets/0").read_text()
