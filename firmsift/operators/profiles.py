"""Build one profile per company by combining the results from both lookup sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName
from firmsift.functions.text import normalize_nfc, normalize_space

INDUSTRY_SOURCES = ("store", "checkpoint", "lookup", "portal", "none")

_AMOUNT_PATTERN = r"(?iu)\A([0-9]++|[0-9]{1,3}(?:[.,][0-9]{3})++)(?: đồng)?\z"


def build_company_profiles(
    master: DataFrame, results: DataFrame, portal_results: DataFrame
) -> DataFrame:
    """Add industries and charter capital to each master record. A blank industry falls back to the portal's value."""
    stored_fields = results.select(
        "mst", "source", normalize_space("industry").alias("stored"), "industry_codes"
    )
    portal_fields = portal_results.select(
        "mst", normalize_space("industry").alias("shown"), "capital"
    )
    profiles = (
        master.join(stored_fields, "mst", "left")
        .join(portal_fields, "mst", "left")
        .selectExpr(
            "mst",
            "ten_tieng_viet",
            "dia_chi",
            "if(stored != '', stored, shown) AS industry",
            "CASE WHEN stored != '' THEN source WHEN shown != '' THEN 'portal' ELSE 'none' END AS industry_source",
            "industry_codes",
            "capital",
        )
    )
    return profiles.fillna("").withColumn("capital_dong", parse_dong_amount("capital"))


def parse_dong_amount(text: ColumnOrName) -> Column:
    """Parse an amount such as '1.500.000', with an optional 'đồng' suffix. Return null for any other text."""
    return F.translate(
        F.regexp_extract(normalize_nfc(text), _AMOUNT_PATTERN, 1), ".,", ""
    ).try_cast("bigint")
