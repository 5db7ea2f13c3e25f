"""Check whether the combined requests of all crawler runs stayed within the directory's rate limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmsift.functions.dates import utc_hour
from firmsift.operators.health import THROTTLING_STATUSES
from firmsift.operators.rows import union_by_name
from firmsift.sources.scratch import materialize

REQUESTS_PER_SECOND = 0.2
MIN_INTERVAL_SECONDS = 0.7

_MICROS_PER_SECOND = 10**6
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def summarize_hourly_pacing(
    listing_fetches: DataFrame,
    detail_fetches: DataFrame,
    rate: float = REQUESTS_PER_SECOND,
    min_interval: float = MIN_INTERVAL_SECONDS,
) -> DataFrame:
    """Count requests, rate limit violations and throttled violations per UTC hour, and report the longest gap.

    A request is a violation if it follows the previous one, in either log, by less than `min_interval` or `1 / rate`
    seconds. A rate of 0 or less is treated as 1. Timestamp ties are ordered listing fetches first, then by fetch ID.
    """
    required_gap = max(min_interval, 1 / rate if rate > 0 else 1)
    requests = union_by_name(
        listing_fetches.selectExpr("fetched_at", "0 AS log_no", "fetch_id"),
        detail_fetches.selectExpr(
            "fetched_at", "1 AS log_no", "fetch_id", "http_status"
        ),
    ).distinct()
    is_throttled = F.coalesce(
        F.col("http_status").isin(*THROTTLING_STATUSES), F.lit(False)
    ).cast("int")
    hour = utc_hour("fetched_at").alias("hour_start")
    timestamp_micros = F.unix_micros("fetched_at").alias("at")
    counts_by_timestamp = requests.groupBy(hour, timestamp_micros).agg(
        F.count("*").alias("n"),
        F.sum(is_throttled).alias("n_throttled"),
        F.min_by(is_throttled, F.struct("log_no", "fetch_id")).alias("first_throttled"),
    )
    # Among requests with the same timestamp, only the first can satisfy the required gap.
    gap_seconds = (F.col("at") - F.col("previous")) / _MICROS_PER_SECOND
    is_compliant = F.coalesce(gap_seconds >= required_gap, F.lit(True)).cast("int")
    return (
        _with_previous(
            materialize(counts_by_timestamp), [_MICROS_PER_SECOND, _MICROS_PER_DAY]
        )
        .groupBy("hour_start")
        .agg(
            F.sum("n").alias("n_requests"),
            F.sum(F.col("n") - is_compliant).alias("n_too_soon"),
            F.sum(F.col("n_throttled") - is_compliant * F.col("first_throttled")).alias(
                "n_throttled_too_soon"
            ),
            F.max(F.coalesce(gap_seconds, F.when(F.col("n") > 1, 0.0))).alias(
                "longest_gap_seconds"
            ),
        )
    )


def _with_previous(df: DataFrame, bucket_sizes: Sequence[int]) -> DataFrame:
    """Add `previous`, the global lag of `at`, whose values must be distinct.

    The lag is computed within buckets of the first size, then recursively over the bucket maxima with the next size.
    No window partition holds more than one second's timestamps, one day's seconds, or one row per day.
    """
    if not bucket_sizes:
        return df.withColumn("previous", F.lag("at").over(Window.orderBy("at")))
    bucket = F.expr(f"at div {bucket_sizes[0]}").alias("block")
    bucket_maxima = _with_previous(
        df.groupBy(bucket).agg(F.max("at").alias("at")).select("at"), bucket_sizes[1:]
    )
    joined_df = df.select("*", bucket).join(
        bucket_maxima.select(bucket, "previous"), "block"
    )
    lag_in_bucket = F.lag("at").over(Window.partitionBy("block").orderBy("at"))
    return joined_df.withColumn("previous", F.coalesce(lag_in_bucket, "previous")).drop(
        "block"
    )
