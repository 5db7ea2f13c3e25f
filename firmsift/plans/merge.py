"""Merge per-page sheets from multiple runs into one company table, using the latest file for each page."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmsift.functions.expressions import head
from firmsift.operators import sheets
from firmsift.operators.numbering import number_rows
from firmsift.operators.sheet_columns import DISPLAY_NAMES, EXPORT_COLUMNS
from firmsift.plans.job import (
    JobResult,
    finish_job,
    logger,
    save,
    run_concurrently,
    collect_aggregates,
)
from firmsift.sources.files import exists, read_text_files
from firmsift.sources.scratch import materialize


def merge_sheets(
    files: DataFrame,
    output: str,
    source_dirs: Sequence[str] | None = None,
    file_format: str = "parquet",
) -> JobResult:
    """Merge the sheets in a DataFrame of files, optionally filtered to `source_dirs`.

    A page whose latest file is unreadable or empty yields no rows; there is no fallback to older files. Overwrites
    two tables in `output`: `companies`, in page and record order, and `unreadable_files`.
    """
    if source_dirs is None:
        return _merge(files, output, [], file_format)
    selected_files = files.filter(F.col("source_dir").isin(list(source_dirs)))
    found_dirs = {
        row.source_dir
        for row in selected_files.select("source_dir").distinct().collect()
    }
    return _merge(
        selected_files,
        output,
        [folder for folder in source_dirs if folder not in found_dirs],
        file_format,
    )


def merge_folders(
    spark: SparkSession,
    folders: Sequence[str],
    output: str,
    file_format: str = "parquet",
) -> JobResult:
    """Like `merge_sheets`, but read the CSV files, their names and modification times from the file system."""
    missing = [str(folder) for folder in folders if not exists(spark, folder)]
    files = read_text_files(
        spark,
        [folder for folder in folders if str(folder) not in missing],
        sheets.PAGE_FILE_NAME,
    )
    return _merge(files, output, missing, file_format)


def _merge(
    files: DataFrame, output: str, missing_folders: list[str], file_format: str
) -> JobResult:
    for folder in missing_folders:
        logger.warning("skipping source folder %s, which does not exist", folder)
    latest_sheets = materialize(
        sheets.parse_sheets(sheets.newest_files(sheets.page_files(files))).drop(
            "content", "written"
        )
    )
    records = sheets.sheet_records(
        latest_sheets, "page_no", "file_id"
    ).withColumnRenamed("page_no", "page_source")
    numbered = number_rows(records, ["page_source", "record_no"])
    report = run_concurrently(
        lambda: save(_build_merged_sheet(numbered), output, "companies", file_format),
        lambda: save(
            sheets.unreadable_files(latest_sheets), output, "unreadable_files"
        ),
        lambda: collect_aggregates(
            latest_sheets,
            n_pages_found="count(*)",
            n_pages_with_data="count_if(array_size(records) > 0)",
            n_unreadable_files="count(problem)",
            n_rows="coalesce(sum(array_size(records)), 0)",
        ),
    )
    merged = numbered.select("row_no", "page_source", "file_id", *EXPORT_COLUMNS)
    return finish_job("merge", merged, report | {"missing_folders": missing_folders})


def _build_merged_sheet(df: DataFrame) -> DataFrame:
    """Select the export columns under their display names, the sheets' extra columns, and `page_source`.

    An extra header gets a numeric suffix if it is blank or collides case-insensitively with another column.
    """
    headers = sorted(
        row.name
        for row in df.select(F.explode("extras.name").alias("name"))
        .distinct()
        .collect()
    )
    used_names = {"", "page_source", *(name.lower() for name in DISPLAY_NAMES.values())}
    aliases = {}
    lowercase_headers = {header.lower() for header in headers}
    for header in headers:
        candidates = (f"{header} ({number})".strip() for number in itertools.count(2))
        available = (
            name
            for name in candidates
            if name.lower() not in used_names and name.lower() not in lowercase_headers
        )
        aliases[header] = (
            next(available)
            if header.lower() in used_names or header.isspace()
            else header
        )
        used_names.add(aliases[header].lower())

    def get_extra_value(header: str) -> Column:
        return head(
            F.array_remove(
                F.filter("extras", lambda extra: extra["name"] == header)["value"], ""
            )
        )

    export_cols = (
        F.col(name).alias(display) for name, display in DISPLAY_NAMES.items()
    )
    return df.select(
        *export_cols,
        *(get_extra_value(header).alias(name) for header, name in aliases.items()),
        "page_source",
    )
