"""Spark jobs that turn stored pages of a company directory into clean, enriched company tables."""

from firmsift.settings import Directory, PageRange

__all__ = ["Directory", "PageRange"]
