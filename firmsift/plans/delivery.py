"""Export a company table as sorted CSV files for end users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmsift.operators.numbering import number_blocks
from firmsift.operators.sheet_columns import (
    DISPLAY_NAMES,
    EXPORT_COLUMNS,
    select_export_columns,
    string_schema,
    with_display_names,
    with_internal_names,
)
from firmsift.sources.sinks import read_table, write_table

_SHEET_ORDER = ("ma_so_thue", "ten_tieng_viet")


def write_company_sheet(df: DataFrame, folder: str) -> str:
    """Overwrite the sheet in `folder` and return the path to its files.

    The sheet has the eleven display columns and is sorted by tax code, name and then `row_id` if present.
    """
    id_cols = ["row_id"] if "row_id" in df.columns else []
    # The tiebreaker also reduces skew by letting the sort spread one company's rows across several tasks.
    ordered = select_export_columns(with_internal_names(df), *id_cols).orderBy(
        *_SHEET_ORDER, *(id_cols or EXPORT_COLUMNS)
    )
    return write_table(with_display_names(ordered.drop("row_id")), folder, "csv")


def read_company_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported sheet as strings with internal column names, numbering rows in file order as `row_no`."""
    sheet = read_table(spark, folder, string_schema(DISPLAY_NAMES.values()), "csv")
    file_no = F.regexp_extract("_metadata.file_name", "part-([0-9]+)", 1).cast("int")
    df = select_export_columns(
        with_internal_names(sheet.withColumn("file_no", file_no)), "file_no"
    )
    return number_blocks(df, F.col("file_no")).drop("file_no")
