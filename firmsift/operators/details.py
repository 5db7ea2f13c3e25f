"""Extract text and labelled fields from company detail pages, and select the latest fetch for each URL."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmsift.functions import elements
from firmsift.functions.dates import issued_in, utc_day
from firmsift.functions.expressions import typed_lit
from firmsift.functions.labels import Labels, extract_labelled_values
from firmsift.functions.text import SPACE, decode_utf8
from firmsift.operators.joins import without_broadcast
from firmsift.operators.pages import parse_pages, parse_text, with_lines
from firmsift.operators.rows import (
    FETCH_ORDER,
    top_row_per_key,
    compute_once,
    explode_numbered,
    deduplicate_fetches,
)
from firmsift.settings import DEFAULT_DIRECTORY, Directory

# Detail page fields and the labels that identify them, in priority order.
DETAIL_LABELS = {
    "ten_tieng_anh": ("Tên tiếng Anh", "Tên quốc tế", "Tên giao dịch", "Tên viết tắt"),
    "ma_so_thue": ("Mã số thuế", "MST"),
    "dia_chi": ("Địa chỉ thuế", "Địa chỉ"),
    "nguoi_dai_dien": ("Đại diện pháp luật", "Người đại diện"),
    "dien_thoai": ("Điện thoại", "Số điện thoại"),
    "email": ("Email",),
    "nganh_nghe": ("Ngành nghề chính", "Ngành nghề kinh doanh", "Ngành nghề"),
    "ngay_cap": ("Ngày cấp", "Ngày hoạt động"),
    "trang_thai": ("Trạng thái",),
}
RECORD_COLUMNS = ("heading", *DETAIL_LABELS, "in_month")

# Fallback pattern for a tax code separated from its label by a dash, a line break or no delimiter.
_LOOSE_TAX_CODE_PATTERN = rf"(?iu)Mã số thuế{SPACE}*+[:-]?{SPACE}*+([0-9-]+)"


def filter_loaded(fetches: DataFrame) -> DataFrame:
    """Keep fetches with a non-null body, including empty bodies and interstitial pages."""
    return fetches.filter("body IS NOT NULL")


def decode_bodies(fetches: DataFrame) -> DataFrame:
    """Decode each loaded body as UTF-8, reporting its size and the number of undecodable bytes dropped."""
    bodies = deduplicate_fetches(filter_loaded(fetches).select("fetch_id", "body"))
    return bodies.withColumn("html", decode_utf8("body")).selectExpr(
        "fetch_id",
        "html",
        "CAST(length(body) AS bigint) AS n_bytes",
        "CAST(length(body) - octet_length(html) AS bigint) AS n_dropped",
    )


def extract_text_lines(fetches: DataFrame) -> DataFrame:
    """Return one row per line of visible text."""
    pages = deduplicate_fetches(
        _parse(filter_loaded(fetches), with_elements=False).selectExpr(
            "fetch_id", "lines AS line"
        )
    )
    return explode_numbered(pages, "line", "line_no")


def with_fields(
    pages: DataFrame, labels: Labels = DETAIL_LABELS, with_elements: bool = True
) -> DataFrame:
    """Parse `body` and add a `fields` array holding each field's label, line and value, or null if unmatched."""
    return compute_once(
        _parse(pages, with_elements), fields=extract_labelled_values("lines", labels)
    )


def extract_field_matches(
    fetches: DataFrame, labels: Labels = DETAIL_LABELS
) -> DataFrame:
    """Return one row per fetch and populated field, with the matching label and line."""
    pages = deduplicate_fetches(
        with_fields(filter_loaded(fetches), labels, with_elements=False).select(
            "fetch_id", "fields"
        )
    )
    return pages.selectExpr("fetch_id", "inline(array_compact(fields))")


def with_record(
    pages: DataFrame, directory: Directory = DEFAULT_DIRECTORY
) -> DataFrame:
    """Replace `body` with the parsed `RECORD_COLUMNS`. Missing fields are ''; `heading` is null without an h1."""
    field_sources = {
        field: [F.expr(f"fields[{index}].value")]
        for index, field in enumerate(DETAIL_LABELS)
    }
    field_sources["ma_so_thue"].append(
        F.regexp_extract(elements.page_text(), _LOOSE_TAX_CODE_PATTERN, 1)
    )
    parsed = with_fields(pages).withColumns(
        {"heading": elements.first_text("h1")}
        | {
            field: F.coalesce(*sources, F.lit(""))
            for field, sources in field_sources.items()
        }
    )
    passthrough_cols = (name for name in pages.columns if name != "body")
    return parsed.withColumn("in_month", issued_in("ngay_cap", directory.month)).select(
        *passthrough_cols, *RECORD_COLUMNS
    )


def records(fetches: DataFrame, directory: Directory = DEFAULT_DIRECTORY) -> DataFrame:
    """Return one record per loaded fetch, including blocked and empty pages."""
    pages = filter_loaded(fetches).select(
        "fetch_id", "detail_url", "fetched_at", "body"
    )
    return deduplicate_fetches(with_record(pages, directory))


def latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest loaded fetch for each URL, or the latest failure if it never loaded."""
    return top_row_per_key(fetches, ["detail_url"], [F.isnotnull("body"), *FETCH_ORDER])


def summarize_attempts(fetches: DataFrame) -> DataFrame:
    """Return the fetch count, failure count and latest fetch outcome for each URL."""
    outcomes = fetches.selectExpr(
        "detail_url", *FETCH_ORDER, "http_status", "error", "body IS NULL AS failed"
    )
    return (
        outcomes.distinct()
        .groupBy("detail_url")
        .agg(
            F.expr("count(*) AS n_fetches"),
            F.expr("count_if(failed) AS n_failed"),
            F.max(F.struct(*FETCH_ORDER, "http_status", "error")).alias("newest"),
        )
    )


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return each URL's latest loaded `body` (null if it never loaded) and its fetch counts."""
    pages = latest_fetches(fetches.select("detail_url", *FETCH_ORDER, "body"))
    return (
        without_broadcast(pages)
        .join(summarize_attempts(fetches), "detail_url")
        .selectExpr(
            "detail_url",
            "nvl2(body, fetch_id, NULL) AS fetch_id",
            "nvl2(body, fetched_at, NULL) AS fetched_at",
            "CAST(length(body) AS bigint) AS n_bytes",
            "n_fetches",
            "n_failed",
            "body",
        )
    )


def summarize_label_usage(
    fetches: DataFrame, labels: Labels = DETAIL_LABELS
) -> DataFrame:
    """Compute the share of pages matched by each label, per UTC day and field. Label '' counts missing values."""
    parsed = with_fields(filter_loaded(fetches), labels, with_elements=False)
    pages = parsed.select(
        "fetch_id", utc_day("fetched_at").alias("day"), "fields.label"
    )
    # Label combinations have low cardinality, so aggregate them before exploding into fields.
    combination_counts = pages.distinct().groupBy("day", "label").count()
    exploded = combination_counts.select(
        "day", "count", F.posexplode("label").alias("index", "label")
    ).withColumns(
        {
            "field": F.get(typed_lit(list(labels), "array<string>"), "index"),
            "label": F.expr("coalesce(label, '')"),
        }
    )
    counts = exploded.groupBy("day", "field", "label").agg(
        F.expr("sum(count) AS n_pages")
    )
    return counts.withColumn(
        "share",
        F.col("n_pages") / F.sum("n_pages").over(Window.partitionBy("day", "field")),
    )


def _parse(pages: DataFrame, with_elements: bool) -> DataFrame:
    parse = parse_pages if with_elements else parse_text
    return with_lines(parse(pages, decode_utf8("body")))
