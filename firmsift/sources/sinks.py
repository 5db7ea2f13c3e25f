"""Write result tables as Parquet or CSV and read them back losslessly.

A table is a directory of numbered versions, and readers use the latest committed one. Overwrites are therefore
atomic and safe while the previous version is being read. Old versions are retained by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmsift.sources.versions import (
    delete_superseded_versions,
    is_version,
    get_latest_version,
    write_version,
)

# RFC 4180 with every field quoted, so surrounding whitespace, quotes, backslashes and newlines survive a round trip.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMATS = {"parquet": {}, "csv": _CSV_OPTIONS}


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> str:
    """Overwrite the table at `path` and return the new version's path. File name order preserves row order."""
    version_path = write_version(
        df, path, file_format, file_format, maxRecordsPerFile=0, **FORMATS[file_format]
    )
    delete_superseded_versions(df.sparkSession, path, [version_path])
    return version_path


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a versioned table, or a plain file or directory. Without a schema, all CSV columns are strings."""
    data_path = get_latest_version(spark, path) or str(path)
    options = dict(FORMATS[file_format])
    if not is_version(data_path):
        # External CSV files may use CRLF line endings, which Spark only auto-detects when lineSep is unset.
        options.pop("lineSep", None)
    return spark.read.load(data_path, format=file_format, schema=schema, **options)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))
