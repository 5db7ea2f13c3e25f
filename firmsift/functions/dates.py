"""Issue date parsing, and UTC day and hour truncation that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName

_DAY_FIRST_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/((?:19|[2-9][0-9])[0-9]{2})\z"
_ISO_DATE_PATTERN = r"\A(?:19|[2-9][0-9])[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def parse_issue_date(text: ColumnOrName) -> Column:
    """Parse the entire string as a day/month/year or year-month-day date. Return null if invalid or before 1900."""
    date_text = F.regexp_extract(text, f"{_DAY_FIRST_PATTERN}|{_ISO_DATE_PATTERN}", 0)
    return F.regexp_replace(date_text, _DAY_FIRST_PATTERN, "$3-$2-$1").try_cast("date")


def issue_month(text: ColumnOrName) -> Column:
    """Extract the trailing MM/YYYY, or return null if there is none."""
    return F.regexp_substr(text, F.lit(r"[0-9]{2}/[0-9]{4}\z"))


def issued_in(text: ColumnOrName, month: str) -> Column:
    """Check whether the issue date string ends with `month` (MM/YYYY). Used to filter exports by month."""
    return F.endswith(text, F.lit(month))


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)
