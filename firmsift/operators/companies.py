"""Company table transformations: zone and month filtering, normalization, and deduplication by tax code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.dates import issued_in, parse_issue_date
from firmsift.functions.expressions import typed_lit, quoted
from firmsift.functions.tax_codes import repair_tax_key, normalize_tax_code
from firmsift.functions.text import (
    clean_text,
    comparable,
    has_text,
    matches,
    normalize_space,
)
from firmsift.functions.zones import ZONE_KEYWORDS, ZONE_PATTERN, is_zone_address
from firmsift.operators.joins import lookup_join
from firmsift.operators.rows import compute_once
from firmsift.operators.sheet_columns import (
    DISPLAY_NAMES,
    MissingColumnsError,
    find_column,
)
from firmsift.settings import DEFAULT_DIRECTORY

CLEANED_COLUMNS = ("ten_tieng_viet", "ten_tieng_anh", "dia_chi", "nguoi_dai_dien")
MASTER_COLUMNS = (*CLEANED_COLUMNS, "dien_thoai", "email", "ngay_cap", "detail_url")


def with_tax_code_key(df: DataFrame, output_col: str = "mst") -> DataFrame:
    """Add the normalized tax code, or null if invalid. The source column may use its display or internal name."""
    tax_code_col = find_column(df, "ma_so_thue")
    if tax_code_col is None:
        raise MissingColumnsError(
            f"missing required columns: {DISPLAY_NAMES['ma_so_thue']} or ma_so_thue"
        )
    return compute_once(df, **{output_col: normalize_tax_code(quoted(tax_code_col))})


def filter_zone_rows(df: DataFrame, zone_pattern: str = ZONE_PATTERN) -> DataFrame:
    """Keep rows with an industrial zone address. Return the input unchanged if it has no address column."""
    address_col = find_column(df, "dia_chi")
    return (
        df
        if address_col is None
        else df.filter(is_zone_address(quoted(address_col), zone_pattern))
    )


def count_keyword_hits(
    df: DataFrame, keywords: Mapping[str, str] = ZONE_KEYWORDS
) -> DataFrame:
    """Count the rows that each zone keyword matches, and how many of them match no other keyword."""
    addresses = df.select(comparable("dia_chi").alias("address"))
    hits_df = compute_once(
        addresses,
        hits=F.array(*(matches("address", pattern) for pattern in keywords.values())),
    )
    counts_sql = ", ".join(
        f"struct(count_if(hits[{index}]) AS n_rows, count_if(hits[{index}] AND alone) AS n_only)"
        for index in range(len(keywords))
    )
    totals = hits_df.selectExpr(
        "hits", "array_size(array_remove(hits, false)) = 1 AS alone"
    ).selectExpr(f"array({counts_sql}) AS counts")
    counts_by_keyword = F.map_from_arrays(
        typed_lit(list(keywords), "array<string>"), "counts"
    )
    return totals.select(
        F.explode(counts_by_keyword).alias("keyword", "counts")
    ).select("keyword", "counts.*")


def normalize_companies(df: DataFrame) -> DataFrame:
    """Normalize names, addresses and tax codes for comparisons and joins. Empty values become null."""
    cleaned = with_tax_code_key(df).withColumns(
        {name: clean_text(name) for name in CLEANED_COLUMNS}
    )
    return cleaned.selectExpr(
        "row_id",
        *(f"nullif({name}, '') AS {name}" for name in CLEANED_COLUMNS),
        "lower(nullif(dia_chi, '')) AS address_key",
        "mst",
    )


def check_month_filter(
    df: DataFrame, month: str = DEFAULT_DIRECTORY.month
) -> DataFrame:
    """Check whether the suffix-based month filter agrees with each row's parsed issue date."""
    dates = compute_once(df, written=normalize_space("ngay_cap")).withColumns(
        {
            "kept": issued_in("written", month),
            "issue_date": parse_issue_date("written"),
            "month": F.lit(month),
        }
    )
    return dates.selectExpr(
        "row_id",
        "kept",
        "issue_date",
        """CASE WHEN kept THEN nvl2(issue_date, 'confirmed', 'doubtful')
                WHEN format_string('%02d/%d', month(issue_date), year(issue_date)) = month THEN 'missed'
                ELSE 'other' END AS verdict""",
    )


def get_distinct_keys(df: DataFrame) -> DataFrame:
    """Return one row per valid tax code, with its first row ID and row count."""
    valid_df = with_tax_code_key(df).filter("mst IS NOT NULL")
    return valid_df.groupBy("mst").agg(
        F.expr("min(row_id) AS first_row_id"), F.expr("count(*) AS n_rows")
    )


def audit_tax_codes(df: DataFrame, store: DataFrame) -> DataFrame:
    """Return each row's tax code validation state, the repaired code, and whether that code is in the store."""
    audited = compute_once(with_tax_code_key(df), repair=repair_tax_key("mst")).select(
        "row_id", "repair.*"
    )
    joined = lookup_join(audited, store.selectExpr("mst", "true AS in_store"), "mst")
    return joined.selectExpr("row_id", "state", "mst", "in_store IS TRUE AS in_store")


def build_master_records(
    df: DataFrame, columns: Sequence[str] = MASTER_COLUMNS
) -> DataFrame:
    """Build one record per valid tax code from each column's last non-blank value, defaulting to ''."""
    latest_values = (
        F.max_by(name, F.when(has_text(name), F.col("row_id"))) for name in columns
    )
    return (
        with_tax_code_key(df)
        .filter("mst IS NOT NULL")
        .groupBy("mst")
        .agg(
            *(
                normalize_space(value).alias(name)
                for name, value in zip(columns, latest_values, strict=True)
            ),
            F.expr("count(*) AS n_rows"),
            F.expr("max(row_id) AS last_row_id"),
        )
    )


def find_rows_without_key(df: DataFrame) -> DataFrame:
    """Return rows that cannot be enriched because they have no valid tax code."""
    return with_tax_code_key(df).filter("mst IS NULL").drop("mst")
