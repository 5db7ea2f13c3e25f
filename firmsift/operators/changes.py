"""Row-level change detection between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmsift.functions.expressions import quoted

CHANGE_TYPES = "added", "changed", "removed", "unchanged"


def compare_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the `change` type and latest values for each `key` in either table.

    Keys must be unique within each table. Values are compared for exact equality.
    """
    values = F.struct(*(quoted(name) for name in new_df.columns if name != key))
    joined = old_df.select(key, values.alias("_old")).join(
        new_df.select(key, values.alias("_new")), key, "full"
    )
    return joined.withColumn("_latest", F.coalesce("_new", "_old")).selectExpr(
        key,
        """CASE WHEN _old IS NULL THEN 'added'
                WHEN _new IS NULL THEN 'removed'
                WHEN _new = _old THEN 'unchanged'
                ELSE 'changed' END AS change""",
        "_latest.*",
    )
