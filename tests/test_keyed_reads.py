"""Keyed reads have a constant driver cost regardless of bucket count and scan only the matching bucket files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from firmsift.sources.buckets import BucketFileLayout
from firmsift.sources.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    counting_calls,
    largest_partition_share,
    get_scanned_files,
    get_query_plan,
)

SCHEMA = "page bigint, name string"


def make_bucketed_table(spark, table_dir, n_rows, n_buckets):
    """Create a table with the layout a merge writes, without running one Spark task per bucket."""
    version_dir = table_dir / f"0000000001-full-by{n_buckets}"
    version_dir.mkdir(parents=True)
    buckets_df = (
        spark.range(n_rows)
        .groupBy(F.pmod(F.xxhash64("id"), F.lit(n_buckets)))
        .agg(F.collect_list("id"))
    )
    for bucket, pages in buckets_df.collect():
        arrow_table = pa.table({"page": pages, "name": ["old"] * len(pages)})
        pq.write_table(arrow_table, version_dir / f"part-{bucket:05d}-a.parquet")
    (version_dir / "_SUCCESS").touch()
    table = KeyedTable(spark, str(table_dir), "page", SCHEMA)
    table.replace(
        spark.sql("SELECT 0L AS page, 'new' AS name"),
        keys=spark.sql("SELECT 10L AS page"),
    )
    return table


def test_call_count_and_results_are_independent_of_bucket_count(spark, tmp_path):
    keys_df = spark.range(0, 12_000, 10).toDF("page")
    calls = {}
    for n_buckets in 16, 8192:
        table = make_bucketed_table(spark, tmp_path / str(n_buckets), 10_000, n_buckets)
        with counting_calls() as calls[n_buckets]:
            result_df = table.read(keys_df)
        assert_same_rows(
            result_df, [(0, "new"), *((page, "old") for page in range(20, 10_000, 10))]
        )
    assert calls[8192]["file system"] == calls[16]["file system"] == 3
    assert calls[8192]["JVM"] <= calls[16]["JVM"]


def test_keyed_read_prunes_other_buckets(spark, tmp_path):
    table = make_bucketed_table(spark, tmp_path, 1000, 64)
    for path in tmp_path.glob("*-by64/*.parquet"):
        if 7 not in pq.read_table(path)["page"].to_pylist():
            path.write_bytes(b"deliberately broken for the test")
    assert_same_rows(table.read(spark.sql("SELECT 7 AS page")), [(7, "old")])


def test_full_read_shuffles_only_changes(spark, tmp_path):
    result_df = make_bucketed_table(spark, tmp_path, 1000, 16).read()
    large_side_plan = (
        get_query_plan(result_df)
        .split("BroadcastHashJoin LeftAnti")[1]
        .split("BroadcastExchange")[0]
    )
    assert "Scan parquet" in large_side_plan and "Exchange" not in large_side_plan
    assert_same_rows(
        result_df,
        [(0, "new"), *((page, "old") for page in range(1, 1000) if page != 10)],
    )


def test_replace_matches_null_keys(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("firmsift.sources.keyed_table.BUCKET_BYTES", 300)
    table = KeyedTable(spark, str(tmp_path), "page", SCHEMA)
    table.replace(spark.sql("SELECT explode(array(NULL, 1L)) AS page, 'old' AS name"))
    table.replace(spark.sql("SELECT bigint(NULL) AS page, 'new' AS name"))
    assert any(tmp_path.glob("*-full-by*"))
    assert_same_rows(table.read(), [(None, "new"), (1, "old")])


def test_reads_buckets_stored_in_partition_directories(spark, tmp_path):
    version_dir = tmp_path / "0000000001-full-in2"
    df = spark.range(9).selectExpr(
        "id AS page", "'old' AS name", "pmod(xxhash64(id), 2) AS _bucket"
    )
    df.write.partitionBy("_bucket").parquet(str(version_dir))
    (version_dir / "_SUCCESS").touch()
    assert_same_rows(
        KeyedTable(spark, str(tmp_path), "page", SCHEMA).read(
            spark.sql("SELECT 3 AS page")
        ),
        [(3, "old")],
    )


@pytest.fixture
def crowded(spark, tmp_path, monkeypatch):
    """Return a skewed table and its 12,000 rows: a third have the key 'hot' and a sixth the key 'warm'."""
    monkeypatch.setattr("firmsift.sources.keyed_table.BUCKET_BYTES", 10_000)
    table = KeyedTable(spark, str(tmp_path), "name", SCHEMA, subkey="page")
    name_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN 'warm' ELSE md5(string(id)) END AS name"
    df = spark.range(12_000).selectExpr("id AS page", name_expr)
    table.replace(df)
    return table, df.collect()


def test_hot_key_is_split_across_files_pruned_from_other_reads(
    spark, tmp_path, crowded
):
    table = KeyedTable.open(spark, str(tmp_path))
    rows = crowded[1]
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*-split/*.parquet")
    ]
    assert sum(rows_per_file) == 12_000 and max(rows_per_file) < 1500
    assert_same_rows(table.read(), rows)

    n_scanned = {}
    for name in "hot", "warm", *(row.name for row in rows[2:20:6]):
        result_df = table.read(spark.sql(f"SELECT '{name}' AS name"))
        assert_same_rows(result_df, [row for row in rows if row.name == name])
        n_scanned[name] = len(get_scanned_files(result_df))
    assert (
        len(rows_per_file) / 2
        > n_scanned["hot"]
        > n_scanned["warm"]
        > min(n_scanned.values())
        == 1
    )


def test_split_bucket_accepts_changes_and_is_merged_once_skew_is_gone(
    spark, tmp_path, crowded
):
    table, rows = crowded
    keys_df = spark.sql("SELECT explode(array('hot', 'warm')) AS name")
    table.replace(
        spark.sql("SELECT -1L AS page, 'hot' AS name"),
        keys=table.read(keys_df).filter("page > 3"),
    )
    remaining_rows = [(-1, "hot"), (0, "hot"), (1, "warm"), (3, "hot")]
    assert_same_rows(table.read(keys_df), remaining_rows)

    for _ in range(2):
        table.compact()
        assert_same_rows(table.read(keys_df), remaining_rows)
    assert not max(tmp_path.iterdir()).name.endswith("-split")
    assert_same_rows(
        table.read(),
        remaining_rows + [row for row in rows if row.name not in ("hot", "warm")],
    )


def test_null_keys_are_partitioned_evenly_and_empty_input_splits_no_buckets(spark):
    df = spark.range(8000).selectExpr("id AS page", "string(NULL) AS name")
    key = F.col("name")
    partitioned_df = BucketFileLayout.fitting(df, key, 8).deal(df, key)
    assert largest_partition_share(
        partitioned_df
    ) < 0.15 and "from_json" not in get_query_plan(partitioned_df)
    assert BucketFileLayout.fitting(df.limit(0), key, 8) == BucketFileLayout(8)


def test_subkey_filter_is_pushed_down(spark, crowded):
    table, _ = crowded
    table.replace(spark.sql("SELECT 12000L AS page, 'hot' AS name"))
    filtered_df = table.read(spark.sql("SELECT 'hot' AS name")).filter("page >= 11997")
    assert get_query_plan(filtered_df).count("GreaterThanOrEqual(page,11997)") == 2
    assert_same_rows(filtered_df, [(11_997, "hot"), (12_000, "hot")])
