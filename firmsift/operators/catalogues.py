"""Classify companies by industrial zone and registered industry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.industries import parse_industry_entries
from firmsift.functions.text import clean_text, fold_accents
from firmsift.functions.zones import ZONE_PATTERN, parse_zone
from firmsift.operators.companies import filter_zone_rows, build_master_records
from firmsift.operators.joins import lookup_join
from firmsift.operators.rows import compute_once, explode_numbered


def assign_zones(companies: DataFrame, zone_pattern: str = ZONE_PATTERN) -> DataFrame:
    """Return one row per tax code whose latest address is in a zone, with a `zone` struct parsed from that address."""
    zone_companies = filter_zone_rows(
        build_master_records(companies, ["ten_tieng_viet", "dia_chi"]), zone_pattern
    )
    normalized = compute_once(zone_companies, address=fold_accents("dia_chi"))
    return normalized.select(
        "mst", "ten_tieng_viet", "dia_chi", parse_zone("address").alias("zone")
    )


def count_companies_by_zone(zone_companies: DataFrame) -> DataFrame:
    return zone_companies.groupBy("zone").agg(F.count("*").alias("n_companies"))


def with_zone_sizes(zone_companies: DataFrame, zone_sizes: DataFrame) -> DataFrame:
    """Join each company to its zone's company count and flatten `zone`. The join key may be heavily skewed."""
    return lookup_join(zone_companies, zone_sizes, "zone").select(
        "mst", "ten_tieng_viet", "dia_chi", "zone.*", "n_companies"
    )


def explode_registered_industries(results: DataFrame) -> DataFrame:
    """Return one row per `mst` and industry `code`, with its `position`, `name` and the company's main `industry`."""
    companies = results.select(
        "mst", clean_text("industry").alias("industry"), "industry_codes"
    )
    entries = explode_numbered(
        companies.withColumn("entry", parse_industry_entries("industry_codes")),
        "entry",
        "position",
    )
    return entries.select(
        "mst",
        "entry.code",
        "position",
        clean_text("entry.name").alias("name"),
        "industry",
    )


def build_industry_catalogue(registrations: DataFrame) -> DataFrame:
    """Return each industry code with its most frequent name and company count. Ties go to the name that sorts first."""
    name_counts = registrations.groupBy("code", "name").count()
    most_frequent_name = F.expr("min(struct(-count, name)).name AS catalog_name")
    return name_counts.groupBy("code").agg(
        most_frequent_name, F.sum("count").alias("n_companies")
    )


def with_catalogue(registrations: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join the catalogue on `code`, setting `is_main` where the main industry matches `name` or `catalog_name`."""
    return lookup_join(registrations, catalogue, "code").selectExpr(
        *("mst", "code", "position", "name", "catalog_name", "n_companies"),
        "industry != '' AND lower(industry) IN (lower(name), lower(catalog_name)) AS is_main",
    )


def unmatched_companies(results: DataFrame, company_industries: DataFrame) -> DataFrame:
    """Return companies that have no industry entries, or whose main industry matches none of them, with a `reason`."""
    match_flags = company_industries.groupBy("mst").agg(
        F.bool_or("is_main").alias("has_main")
    )
    companies = compute_once(results, main=clean_text("industry")).join(
        match_flags, "mst", "left"
    )
    return companies.filter(
        "has_main IS NULL OR NOT has_main AND main != ''"
    ).selectExpr(
        "mst",
        "source",
        "status",
        "industry",
        "nvl2(has_main, 'main_industry_unmatched', 'no_entries') AS reason",
    )
