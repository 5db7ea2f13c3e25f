"""Input tables and their explicit schemas. Nothing is inferred, so codes stay strings and keep leading zeros."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmsift.sources.files import join_path

DEFAULT_BATCH_BYTES = 64 * 1024**3


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named `<name>.parquet` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return join_path(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_spread(self, spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
        """Read with `repartition_small_scan`, for per-row work far costlier than a shuffle, such as page parsing."""
        return repartition_small_scan(self.read(spark, data_dir), *by)

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = DEFAULT_BATCH_BYTES
    ) -> DataFrame:
        """Read the table as a file stream. A micro-batch has as many files as fit in `batch_bytes`, at least one."""
        # The file source requires a directory or a glob; using a glob lets the path match a single file too.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
        pattern = join_path(escaped_dir, f"{{{self.name}.parquet}}")
        return (
            spark.readStream.schema(self.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(pattern)
        )


def repartition_small_scan(df: DataFrame, *by: str) -> DataFrame:
    """Repartition a scan with too few input splits to use every core. Large scans are returned unchanged.

    Pass the downstream grouping key as `by`, or Spark will coalesce the small partitions again.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *by)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


_SEARCH_LOG_SCHEMA = "fetch_id bigint, mst string, stage string, url string, fetched_at timestamp, error string, html string"

LISTING_FETCHES = Table(
    "listing_fetches",
    "fetch_id bigint, page_no int, url string, fetched_at timestamp, error string, html string",
)
DETAIL_FETCHES = Table(
    "detail_fetches",
    "fetch_id bigint, detail_url string, fetched_at timestamp, http_status int, error string, body binary",
)
LOOKUP_FETCHES = Table("lookup_fetches", _SEARCH_LOG_SCHEMA)
PORTAL_FETCHES = Table("portal_fetches", _SEARCH_LOG_SCHEMA)
PAGE_FILES = Table(
    "page_files",
    "file_id bigint, source_dir string, file_name string, modified_at timestamp, content string",
)
COMPANY_ROWS = Table(
    "company_rows",
    "row_id bigint, ten_tieng_viet string, ten_tieng_anh string, ma_so_thue string, dia_chi string, "
    "nguoi_dai_dien string, dien_thoai string, email string, ngay_cap string, listing_page string, "
    "detail_url string, ghi_chu string, page_source int",
)
LOOKUP_STORE = Table(
    "lookup_store", "mst string, status string, industry string, industry_codes string"
)
CHECKPOINT_FILES = Table(
    "checkpoint_files",
    "checkpoint_id bigint, file_path string, saved_at timestamp, content string",
)
PAGES = Table("pages", "page_id bigint, url string, html string")
