"""Queries over the merged company table: filtering, cleaning, grouping, market analysis and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmsift.operators import companies, groups, market, similarity
from firmsift.plans import catalogues, models, snapshots
from firmsift.sources.scratch import new_scratch_path
from firmsift.sources.tables import COMPANY_ROWS, LOOKUP_STORE


def zone_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose address is in an industrial zone, ignoring case, whitespace and diacritics."""
    company_rows = COMPANY_ROWS.read(spark, data_dir).select(
        "row_id", "ten_tieng_viet", "ma_so_thue", "dia_chi"
    )
    return companies.filter_zone_rows(company_rows)


def zone_keyword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows matched by each zone keyword, and those matched by that keyword only."""
    return companies.count_keyword_hits(COMPANY_ROWS.read(spark, data_dir))


def zone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zone companies with the province, zone type and zone name from their address, plus the zone's size."""
    return catalogues.build_zone_directory(
        COMPANY_ROWS.read(spark, data_dir), new_scratch_path(spark, "zones")
    ).rows


def normalize_company_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize names, addresses and tax codes for comparisons and joins."""
    return companies.normalize_companies(COMPANY_ROWS.read(spark, data_dir))


def issue_month_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the text-based month filter and the parsed issue date."""
    return companies.check_month_filter(COMPANY_ROWS.read(spark, data_dir))


def tax_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair tax codes corrupted by a spreadsheet and check whether the repaired codes exist in the store."""
    return companies.audit_tax_codes(
        COMPANY_ROWS.read(spark, data_dir), LOOKUP_STORE.read(spark, data_dir)
    )


def company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest record per tax code, filling missing values from earlier rows."""
    return snapshots.build_company_master(
        COMPANY_ROWS.read(spark, data_dir), new_scratch_path(spark, "company-master")
    )


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rows that refer to the same company, even if its name, URL or tax code changed or is missing."""
    return groups.group_by_identity(COMPANY_ROWS.read(spark, data_dir))


def related_company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that share a phone number or email address, so that each owner or agent is contacted once."""
    return groups.group_by_contact(COMPANY_ROWS.read(spark, data_dir))


def match_uncoded_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest tax codes for rows without one by fuzzy matching on company name."""
    return similarity.propose_tax_codes(COMPANY_ROWS.read(spark, data_dir))


def zone_companies_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate zone companies by province and registered industry."""
    return market.summarize_zone_industries(
        COMPANY_ROWS.read(spark, data_dir), LOOKUP_STORE.read(spark, data_dir)
    )


def approx_companies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies per issue month, overall and in zones, from mergeable sketches."""
    sketches = snapshots.summarize_months(
        COMPANY_ROWS.read(spark, data_dir), new_scratch_path(spark, "month-sketches")
    )
    return market.estimate_monthly_companies(sketches)


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by a large number of companies, such as virtual offices."""
    return market.find_frequent_addresses(COMPANY_ROWS.read(spark, data_dir))


def predict_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main industry from the company name where the lookup failed or is pending."""
    company_rows = COMPANY_ROWS.read(spark, data_dir)
    store_df = LOOKUP_STORE.read(spark, data_dir)
    return models.train_industry_model(
        company_rows, store_df, new_scratch_path(spark, "industry-model")
    ).rows


def predict_zone_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict zone probability from the company name, to prioritize fetches for companies without an address."""
    return models.train_zone_model(
        COMPANY_ROWS.read(spark, data_dir), new_scratch_path(spark, "zone-model")
    ).rows
