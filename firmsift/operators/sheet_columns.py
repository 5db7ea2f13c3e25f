"""Company sheet columns and the mapping between their internal and display names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from firmsift.functions.expressions import quoted

# The eleven columns of a company sheet, in order, with their display names.
DISPLAY_NAMES = {
    "ten_tieng_viet": "Tên Tiếng Việt",
    "ten_tieng_anh": "Tên Tiếng Anh",
    "ma_so_thue": "Mã số thuế",
    "dia_chi": "Địa chỉ",
    "nguoi_dai_dien": "Người đại diện",
    "dien_thoai": "Điện thoại",
    "email": "Email",
    "ngay_cap": "Ngày cấp",
    "listing_page": "Trang listing",
    "detail_url": "Link chi tiết",
    "ghi_chu": "Ghi chú",
}
# The two columns that enrichment adds.
ENRICHED_NAMES = {
    "industry": "Ngành nghề chính (enrich)",
    "industry_codes": "Ngành nghề đăng ký (enrich)",
}
EXPORT_COLUMNS = tuple(DISPLAY_NAMES)
REQUIRED_HEADERS = tuple(
    DISPLAY_NAMES[name] for name in ("ten_tieng_viet", "ma_so_thue", "detail_url")
)


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, names: Sequence[str] = REQUIRED_HEADERS
) -> DataFrame:
    """Validate that `df` has the required columns and return it unchanged."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def find_column(df: DataFrame, name: str) -> str | None:
    """Resolve an export column in `df`, preferring its display name to its internal name. Return None if absent."""
    return next(
        (
            candidate
            for candidate in (DISPLAY_NAMES[name], name)
            if candidate in df.columns
        ),
        None,
    )


def select_export_columns(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Select `leading_cols`, then the eleven export columns as strings, using '' for nulls and missing columns."""
    sources = {name: name if name in df.columns else "NULL" for name in EXPORT_COLUMNS}
    string_exprs = (
        f"coalesce(CAST({source} AS string), '') AS {name}"
        for name, source in sources.items()
    )
    return df.selectExpr(*leading_cols, *string_exprs)


def with_display_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(DISPLAY_NAMES.get(name, name) for name in df.columns))


def with_internal_names(df: DataFrame) -> DataFrame:
    internal_names = {
        display: name for name, display in (DISPLAY_NAMES | ENRICHED_NAMES).items()
    }
    return df.toDF(*(internal_names.get(name, name) for name in df.columns))


def string_schema(names: Sequence[str]) -> str:
    """Build a DDL schema with every column typed as string."""
    return ", ".join(f"{quoted(name)} string" for name in names)
