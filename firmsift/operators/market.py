"""Aggregations over the company table: industries per province, companies per month and frequent addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmsift.functions.dates import issue_month
from firmsift.functions.industries import industry_codes
from firmsift.functions.text import comparable, has_text, normalize_space
from firmsift.functions.zones import ZONE_PATTERN, is_zone_address
from firmsift.operators.companies import (
    filter_zone_rows,
    build_master_records,
    with_tax_code_key,
)

# 2^14 registers give a standard error of 0.8%.
_SKETCH_PRECISION = 14


def summarize_zone_industries(
    df: DataFrame, store: DataFrame, zone_pattern: str = ZONE_PATTERN
) -> DataFrame:
    """Count zone companies by province and registered industry code, with their share of the province's zone companies."""
    zone_companies = filter_zone_rows(
        build_master_records(df, ["dia_chi"]), zone_pattern
    )
    companies = zone_companies.select(
        "mst", comparable(F.substring_index("dia_chi", ",", -1)).alias("province")
    )
    company_codes = companies.join(
        store.select("mst", industry_codes("industry_codes").alias("codes")),
        "mst",
        "left",
    )
    counts = (
        company_codes.selectExpr("province", "posexplode_outer(codes) AS (place, code)")
        .groupBy("province", F.expr("coalesce(code, '') AS industry_code"))
        .agg(
            F.expr("count(*) AS n_companies"),
            F.expr("count_if(coalesce(place, 0) = 0) AS n_listed_first"),
        )
    )
    # Each company has exactly one first code, so these counts sum to the province's company count.
    province_total = F.sum("n_listed_first").over(Window.partitionBy("province"))
    return counts.withColumn("share", F.col("n_companies") / province_total).drop(
        "n_listed_first"
    )


def build_month_sketches(df: DataFrame, zone_pattern: str = ZONE_PATTERN) -> DataFrame:
    """Return the row count and HyperLogLog sketches of all tax codes and zone tax codes for each issue month."""
    keyed_df = with_tax_code_key(df).filter("mst IS NOT NULL")
    enriched_df = keyed_df.withColumns(
        {
            "month": F.coalesce(
                issue_month(normalize_space("ngay_cap")), F.lit("unknown")
            ),
            "zone_mst": F.when(is_zone_address("dia_chi", zone_pattern), F.col("mst")),
        }
    )
    return enriched_df.groupBy("month").agg(
        F.expr("count(*) AS n_rows"),
        F.hll_sketch_agg("mst", _SKETCH_PRECISION).alias("companies"),
        F.hll_sketch_agg("zone_mst", _SKETCH_PRECISION).alias("zone_companies"),
    )


def estimate_monthly_companies(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies per month and overall ('all') from any number of `build_month_sketches` runs."""
    return (
        sketches.withColumn("month", F.expr("explode(array(month, 'all'))"))
        .groupBy("month")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(companies)) AS approx_companies"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(zone_companies)) AS approx_zone_companies"
            ),
        )
    )


def find_frequent_addresses(
    df: DataFrame, min_share: float = 0.002, min_companies: int = 3
) -> DataFrame:
    """Return the addresses with at least `min_share` of all distinct (company, address) pairs. Counts are exact."""
    company_addresses = with_tax_code_key(df.filter(has_text("dia_chi"))).filter(
        "mst IS NOT NULL"
    )
    counts = (
        company_addresses.select("mst", comparable("dia_chi").alias("address"))
        .distinct()
        .groupBy("address")
        .count()
    )
    n_pairs = counts.agg(F.sum("count")).scalar()
    frequent_addresses = counts.filter(
        F.col("count")
        >= F.greatest(F.lit(min_companies), F.round(n_pairs * min_share, 9))
    )
    return frequent_addresses.withColumnRenamed("count", "approx_companies")
