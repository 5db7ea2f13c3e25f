"""Normalize and repair tax codes.

Tax codes are always strings: ten zero-padded digits, with a suffix such as '-001' for a branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName, named_struct
from firmsift.functions.text import matches, remove_space

_VALID_CODE_PATTERN = r"\A[0-9]{10}(?:-[0-9]{3})?\z"
_NUMERIC_CODE_PATTERN = r"\A[0-9]{1,10}(?:\.0)?\z"


def normalize_tax_code(code: ColumnOrName) -> Column:
    """Remove whitespace, returning null if the result is empty or 'nan' (an empty spreadsheet cell)."""
    return F.regexp_substr(remove_space(code), F.lit(r"(?is)\A(?!nan\z).+"))


def repair_tax_key(key: ColumnOrName) -> Column:
    """Return a struct of the key's validation `state` and its tax code `mst` (null if missing or malformed).

    Spreadsheets that parse the code as a number drop leading zeros and may append '.0'. Both are repaired.
    """
    null_code = F.lit(None).cast("string")
    repaired_code = F.lpad(F.substring_index(key, ".", 1), 10, "0")
    return (
        F.when(F.isnull(key), named_struct(state=F.lit("missing"), mst=null_code))
        .when(
            matches(key, _VALID_CODE_PATTERN),
            named_struct(state=F.lit("intact"), mst=key),
        )
        .when(
            matches(key, _NUMERIC_CODE_PATTERN),
            named_struct(state=F.lit("repaired"), mst=repaired_code),
        )
        .otherwise(named_struct(state=F.lit("malformed"), mst=null_code))
    )
