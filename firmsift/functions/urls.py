"""Resolve links to absolute URLs."""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName, let
from firmsift.functions.text import matches

# Groups of an absolute URL: (1) scheme and authority, (2) path without the leading slash, (3) query and fragment.
_URL_PARTS = r"(?s)\A([^:]*+:(?://[^/?#]*+)?+)/([^?#]*)(.*)"
_HAS_DOT_SEGMENT = r"\A[^:]*+:(?://[^/?#]*+)?+(?=/)[^?#]*?/\.\.?(?:[/?#]|\z)"


def resolve_url(href: ColumnOrName, base_url: str) -> Column:
    """Resolve `href` against `base_url` per RFC 3986, preserving case and percent-encoding."""
    base_parts = urlsplit(base_url)
    origin = f"{base_parts.scheme}://{base_parts.netloc}"
    page_url = origin + (base_parts.path or "/")
    prefix = (
        F.when(F.startswith(href, F.lit("//")), f"{base_parts.scheme}:")
        .when(F.startswith(href, F.lit("/")), origin)
        .when(matches(href, r"\A[A-Za-z][A-Za-z0-9+.-]*+:"), "")
        .when(matches(href, r"\A(?:[?#]|\z)"), page_url)
        .otherwise(urljoin(page_url, "."))
    )
    return let(F.concat(prefix, href), _remove_dot_segments)


def prepend_site(href: ColumnOrName, site_url: str) -> Column:
    """Prefix `href` with `site_url` unless it already starts with 'http'."""
    return F.concat(
        F.when(F.startswith(href, F.lit("http")), "").otherwise(site_url), href
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(path, r"/[^/]*\z", ""))
            .when(segment == ".", path)
            .otherwise(F.concat_ws("/", path, segment))
        )

    origin, path, suffix = (
        F.regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    segments = F.split(F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    has_dot_segment = F.contains(url, F.lit("/.")) & matches(url, _HAS_DOT_SEGMENT)
    return F.coalesce(
        F.when(
            has_dot_segment,
            F.concat(origin, F.aggregate(segments, F.lit(""), apply_segment), suffix),
        ),
        url,
    )
