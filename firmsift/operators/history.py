"""Build SCD Type 2 change history from repeated snapshots of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmsift.operators.rows import FETCH_ORDER
from firmsift.session import get_shuffle_partitions
from firmsift.sources.scratch import materialize

TRACKED_FIELDS = ("dia_chi", "nguoi_dai_dien", "dien_thoai", "email", "trang_thai")


def build_change_history(
    records: DataFrame,
    fields: Sequence[str] = TRACKED_FIELDS,
    n_slices: int | None = None,
) -> DataFrame:
    """Return one row per URL and run of consecutive detail records with equal `fields`, with its validity interval.

    Records without a tax code, mostly blocked pages, are excluded. To avoid skew from frequently fetched URLs, the
    log is range-partitioned into equal-sized slices. Runs are found per slice, and only boundary runs are merged.
    """
    snapshots = records.filter("ma_so_thue != ''").select(
        "detail_url", *FETCH_ORDER, F.struct(*fields).alias("values")
    )
    runs = materialize(_find_runs_per_slice(snapshots, n_slices))
    boundary_runs = _number_boundary_runs(runs.filter("run_no = 1 OR valid_to IS NULL"))
    merged_runs = boundary_runs.groupBy("detail_url", "version_no", "values").agg(
        F.expr("min(valid_from) AS valid_from"),
        F.expr("max_by(valid_to, slice) AS valid_to"),
        F.expr("sum(n_fetches) AS n_fetches"),
    )
    version_offsets = boundary_runs.filter("run_no > 2").selectExpr(
        "detail_url", "slice", "version_no - run_no AS shift"
    )
    interior_runs = (
        runs.filter("run_no > 1 AND valid_to IS NOT NULL")
        .join(version_offsets, ["detail_url", "slice"])
        .withColumn("version_no", F.expr("run_no + shift"))
    )
    return merged_runs.unionByName(
        interior_runs.select(merged_runs.columns)
    ).selectExpr(
        "detail_url",
        "CAST(version_no AS int) AS version_no",
        "valid_from",
        "valid_to",
        "n_fetches",
        "values.*",
    )


def _find_runs_per_slice(snapshots: DataFrame, n_slices: int | None) -> DataFrame:
    """Find runs of equal values per URL and slice. The last run in each has a null `valid_to`."""
    n_slices = n_slices or get_shuffle_partitions(snapshots.sparkSession)
    fetch_window = Window.partitionBy("detail_url", "slice").orderBy(*FETCH_ORDER)
    return (
        snapshots.repartitionByRange(n_slices, "detail_url", *FETCH_ORDER)
        .withColumn("slice", F.spark_partition_id())
        .withColumn(
            "changed", ~F.equal_null(F.lag("values").over(fetch_window), "values")
        )
        .withColumn("run_no", F.count_if("changed").over(fetch_window))
        .groupBy("detail_url", "slice", "run_no", "values")
        .agg(F.expr("min(fetched_at) AS valid_from"), F.expr("count(*) AS n_fetches"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy("detail_url", "slice").orderBy("run_no")
            ),
        )
    )


def _number_boundary_runs(boundary_runs: DataFrame) -> DataFrame:
    """Assign `version_no` to the first and last run of each slice. A URL has at most two boundary runs per slice."""
    run_window = Window.partitionBy("detail_url").orderBy("slice", "run_no")
    version_increment = F.expr(
        """CASE WHEN before.slice = slice THEN run_no - before.run_no
                WHEN before.values = values THEN 0
                ELSE 1 END"""
    )
    return boundary_runs.withColumns(
        {
            "before": F.lag(F.struct("slice", "run_no", "values")).over(run_window),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(run_window)),
        }
    ).withColumn("version_no", F.sum(version_increment).over(run_window))
