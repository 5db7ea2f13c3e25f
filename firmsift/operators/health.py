"""Crawl health metrics: page sizes, failures and throttling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.dates import utc_day, utc_hour
from firmsift.operators.rows import union_by_name, deduplicate_stream

# HTTP status codes indicating that the client is rate limited or blocked.
THROTTLING_STATUSES = (403, 429, 503)
_PERCENTILE_ACCURACY = 2000


def summarize_page_sizes(**logs: DataFrame) -> DataFrame:
    """Return the loaded page count, maximum size in bytes and approximate size percentiles per log and UTC day."""

    def get_page_sizes(source: str, fetch_log: DataFrame) -> DataFrame:
        content_col = "body" if "body" in fetch_log.columns else "html"
        return fetch_log.filter(F.isnotnull(content_col)).select(
            F.lit(source).alias("source"),
            "fetch_id",
            utc_day("fetched_at").alias("day"),
            F.expr(f"CAST(octet_length({content_col}) AS bigint) AS n_bytes"),
        )

    page_sizes = union_by_name(
        *(get_page_sizes(source, fetch_log) for source, fetch_log in logs.items())
    ).distinct()
    daily_stats = page_sizes.groupBy("source", "day").agg(
        F.expr("count(*) AS n_pages"),
        F.expr("max(n_bytes) AS max_bytes"),
        F.approx_percentile("n_bytes", [0.05, 0.5, 0.99], _PERCENTILE_ACCURACY).alias(
            "at"
        ),
    )
    return daily_stats.selectExpr(
        "source",
        "day",
        "n_pages",
        "max_bytes",
        "at[0] AS p05",
        "at[1] AS p50",
        "at[2] AS p99",
    )


def summarize_hourly_health(detail_fetches: DataFrame) -> DataFrame:
    """Count detail fetches, failures, throttled requests and bytes per UTC hour. Supports batch and streaming input."""
    outcomes = detail_fetches.select(
        "fetch_id",
        utc_hour("fetched_at").alias("hour_start"),
        "http_status",
        F.expr("length(body) AS size"),
    )
    return (
        deduplicate_stream(outcomes, ["fetch_id"])
        .groupBy("hour_start")
        .agg(
            F.expr("count(*) AS n_fetches"),
            F.expr("count_if(size IS NULL) AS n_failed"),
            F.count_if(F.col("http_status").isin(*THROTTLING_STATUSES)).alias(
                "n_throttled"
            ),
            F.expr("coalesce(sum(size), 0) AS n_bytes"),
        )
        .selectExpr("*", "n_failed / n_fetches AS failure_rate")
    )
