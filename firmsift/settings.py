"""Run configuration: the directory and month to process, the page range, and the two lookup sites."""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import urljoin, urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions.zones import ZONE_PATTERN

LOOKUP_SITE = "https://tracuu.example"
PORTAL_SITE = "https://congtin.example"


@dataclass(frozen=True)
class Directory:
    """The directory's listing of companies registered in one month, and the pattern used to filter their addresses."""

    month: str = "02/2026"
    site_root: str = "https://danhba.example/"
    zone_pattern: str = ZONE_PATTERN

    def __post_init__(self) -> None:
        if not re.fullmatch(r"(0[1-9]|1[0-2])/[0-9]{4}", self.month):
            raise ValueError(f"month must be written as MM/YYYY, not {self.month!r}")
        if not (urlsplit(self.site_root).scheme and self.host):
            raise ValueError(
                f"site root must be an absolute URL, not {self.site_root!r}"
            )

    @property
    def host(self) -> str:
        return urlsplit(self.site_root).netloc

    @property
    def heading(self) -> str:
        """The heading that appears on every valid listing page for the month."""
        return f"Danh sách công ty thành lập tháng {self.month}"

    @property
    def list_path(self) -> str:
        return f"/thang-{self.month}"

    @property
    def list_url(self) -> str:
        return urljoin(self.site_root, self.list_path)


@dataclass(frozen=True)
class PageRange:
    """Optional inclusive bounds on listing page numbers. `max_pages` is the highest page number allowed."""

    start_page: int | None = None
    end_page: int | None = None
    max_pages: int | None = None

    @property
    def first(self) -> int:
        return max(1, self.start_page or 1)

    @property
    def last(self) -> int | None:
        return min(
            (limit for limit in (self.end_page, self.max_pages) if limit is not None),
            default=None,
        )

    def covers(self, page_col: str = "page_no") -> Column:
        """Build a page number filter that is simple enough for predicate pushdown."""
        condition = F.lit(True)
        if self.start_page is not None:
            condition &= F.col(page_col) >= self.first
        if self.last is not None:
            condition &= F.col(page_col) <= self.last
        return condition


DEFAULT_DIRECTORY = Directory()
ALL_PAGES = PageRange()
