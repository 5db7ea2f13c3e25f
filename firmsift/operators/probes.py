"""Profile the lookup sites' pages to help write extraction rules and detect layout changes.

The input is one or more search logs with a `site` column, as returned by `union_site_pages`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmsift.functions import elements, markup
from firmsift.functions.expressions import typed_lit, head, named_struct
from firmsift.functions.text import normalize_space, null_to_empty
from firmsift.operators.pages import parse_pages, parse_text, with_lines
from firmsift.operators.rows import compute_once, deduplicate_fetches, union_by_name

# Keywords that label the fields of interest on a company page.
FIELD_KEYWORDS = (
    "Vốn điều lệ",
    "Ngành nghề",
    "Email",
    "Loại hình",
    "Đại diện",
    "Ngày cấp",
    "Trạng thái",
)


@dataclass(frozen=True)
class ClassProbes:
    """CSS class substrings to search for on a site, and the maximum length of the text preview."""

    parts: Sequence[str]
    preview_length: int


CLASS_PROBES = {
    "lookup": ClassProbes(
        ("company-info", "tax-info", "detail", "info", "content"), 200
    ),
    "portal": ClassProbes(("result", "item", "company", "search"), 120),
}


def union_site_pages(**logs: DataFrame) -> DataFrame:
    """Union the successful fetches from all logs, setting `site` to each log's keyword argument name."""
    tagged = (
        log.filter("html IS NOT NULL").withColumn("site", F.lit(site))
        for site, log in logs.items()
    )
    return union_by_name(*tagged)


def summarize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's size, title and heading, and where the searched tax code appears."""
    with_hrefs = compute_once(parse_pages(pages), hrefs=elements.anchors()["href"])
    with_titles = with_hrefs.withColumns(
        {"title": elements.first_text("title"), "heading": elements.first_text("h1")}
    )
    return deduplicate_fetches(
        with_titles.selectExpr(
            "site",
            "fetch_id",
            "mst",
            "CAST(length(html) AS bigint) AS n_chars",
            "contains(html, mst) AS key_in_html",
            "contains(url, mst) IS TRUE AS key_in_url",
            "title",
            "heading",
            "CAST(array_size(hrefs) AS bigint) AS n_links",
            "CAST(array_size(filter(hrefs, href -> contains(href, mst))) AS bigint) AS n_key_links",
        )
    )


def find_candidate_links(pages: DataFrame, path_hint: str = "ma-so-thue") -> DataFrame:
    """Return candidate company links: those with the tax code in the href or text, or `path_hint` in the href."""

    def build_link_struct(link: Column, index: Column) -> Column:
        return named_struct(
            link_no=index + 1,
            href=link["href"],
            anchor_text=elements.text_of(link["element"]),
        )

    links = parse_pages(pages).select(
        "site",
        "fetch_id",
        "mst",
        F.inline(F.transform(elements.anchors(), build_link_struct)),
    )
    flagged = links.withColumns(
        {
            "key_in_href": F.contains("href", "mst"),
            "key_in_text": F.contains("anchor_text", "mst"),
            "hint_in_href": F.contains(F.lower("href"), F.lit(path_hint.lower())),
        }
    )
    return flagged.filter("key_in_href OR key_in_text OR hint_in_href").distinct()


def count_elements(pages: DataFrame) -> DataFrame:
    """Return the element count, page count and maximum elements per page for each site, stage and tag."""
    tags = F.transform(markup.start_tags(markup.tokenize("html")), markup.tag_name)
    counts_per_page = (
        deduplicate_fetches(
            pages.select("site", "fetch_id", "stage", tags.alias("tags"))
        )
        .selectExpr("site", "fetch_id", "stage", "explode(tags) AS tag")
        .groupBy("site", "fetch_id", "stage", "tag")
        .count()
    )
    return counts_per_page.groupBy("site", "stage", "tag").agg(
        F.expr("sum(count) AS n_elements"),
        F.expr("count(*) AS n_pages"),
        F.expr("max(count) AS max_per_page"),
    )


def summarize_form_inputs(pages: DataFrame) -> DataFrame:
    """Return each site's distinct form inputs, with page counts and first and last seen timestamps."""
    attributes = {
        "input_name": "name",
        "input_type": "type",
        "placeholder": "placeholder",
    }
    inputs = F.transform(
        markup.start_tags(markup.tokenize("html"), "input"),
        lambda tag: named_struct(
            **{
                column: null_to_empty(markup.attribute(tag, name))
                for column, name in attributes.items()
            }
        ),
    )
    occurrences = pages.select(
        "site", "fetch_id", "fetched_at", F.inline(inputs)
    ).distinct()
    return occurrences.groupBy("site", *attributes).agg(
        F.expr("count(*) AS n_pages"),
        F.expr("min(fetched_at) AS first_seen"),
        F.expr("max(fetched_at) AS last_seen"),
    )


def find_class_matches(
    pages: DataFrame,
    probes: Mapping[str, ClassProbes] = CLASS_PROBES,
    max_matches: int = 3,
) -> DataFrame:
    """For each page and probe, return the first elements whose class contains the probe and the total match count."""
    probes_by_site = typed_lit(
        {site: asdict(probe) for site, probe in probes.items()},
        "map<string, struct<parts: array<string>, preview_length: int>>",
    )
    classes = F.transform(
        "elements",
        lambda element: named_struct(
            name=elements.attribute(element, "class"), element=element
        ),
    )
    with_classes = compute_once(
        parse_pages(pages),
        probes=F.try_element_at(probes_by_site, "site"),
        classed=F.filter(classes, lambda item: F.isnotnull(item["name"])),
    )

    def match_probe(probe: Column) -> Column:
        return named_struct(
            probe=probe,
            matches=F.filter("classed", lambda item: F.contains(item["name"], probe)),
        )

    def preview_matches(probe_result: Column) -> Column:
        return F.transform(
            F.slice(probe_result["matches"], 1, max_matches),
            lambda item, index: named_struct(
                probe=probe_result["probe"],
                match_no=index + 1,
                n_matches=F.array_size(probe_result["matches"]).cast("bigint"),
                tag=item["element"]["tag"],
                class_name=normalize_space(item["name"]),
                preview=F.substr(
                    elements.verbatim_text_of(item["element"]),
                    F.lit(1),
                    "probes.preview_length",
                ),
            ),
        )

    return _explode_findings(
        with_classes,
        F.flatten(
            F.transform(F.transform("probes.parts", match_probe), preview_matches)
        ),
    )


def table_preview(
    pages: DataFrame, max_tables: int = 5, max_rows: int = 10, max_cell_length: int = 80
) -> DataFrame:
    """Preview the first rows of each page's first tables as text. Rows without cells are dropped, leaving gaps in `row_no`."""

    def format_row(row: Column) -> Column:
        cell_texts = F.transform(
            elements.find_all("td", "th", inside=row),
            lambda cell: F.substring(
                elements.verbatim_text_of(cell), 1, max_cell_length
            ),
        )
        non_empty = F.filter(
            F.array(cell_texts), lambda cells: F.isnotnull(head(cells))
        )
        return F.array_join(head(non_empty), " | ")

    def preview_rows(rows: Column, table_index: Column) -> Column:
        return F.transform(
            F.slice(rows, 1, max_rows),
            lambda row, index: named_struct(
                table_no=table_index + 1,
                row_no=index + 1,
                n_rows=F.array_size(rows).cast("bigint"),
                row_text=format_row(row),
            ),
        )

    tables = F.slice(elements.find_all("table"), 1, max_tables)
    rows_by_table = F.transform(
        tables, lambda table: elements.find_all("tr", inside=table)
    )
    previews = F.flatten(F.transform(rows_by_table, preview_rows))
    with_tables = pages.filter(markup.may_contain_tag("html", "table"))
    return _explode_findings(parse_pages(with_tables), previews).filter(
        "row_text IS NOT NULL"
    )


def extract_definition_pairs(pages: DataFrame) -> DataFrame:
    """Pair each `<dt>` term with its next sibling `<dd>` value, or 'N/A' if there is none."""
    items = F.transform(
        elements.find_all("dt", "dd"),
        lambda item, index: named_struct(
            place=index,
            parent=item["parent"],
            tag=item["tag"],
            text=elements.verbatim_text_of(item),
        ),
    )
    with_terms = pages.filter(markup.may_contain_tag("html", "dt"))
    page_keys = ("site", "fetch_id")
    reverse_window = Window.partitionBy(*page_keys, "parent").orderBy(F.desc("place"))
    next_value = F.last(F.expr("if(tag = 'dd', text, NULL)"), ignorenulls=True).over(
        reverse_window
    )
    return (
        _explode_findings(parse_pages(with_terms), items)
        .withColumn("value", F.coalesce(next_value, F.lit("N/A")))
        .filter("tag = 'dt'")
        .withColumn(
            "term_no",
            F.row_number().over(Window.partitionBy(*page_keys).orderBy("place")),
        )
        .selectExpr(*page_keys, "term_no", "text AS term", "value")
    )


def keyword_context(
    pages: DataFrame,
    keywords: Sequence[str] = FIELD_KEYWORDS,
    lines_after: int = 2,
    shorter_than: int | None = None,
    preview_length: int = 150,
) -> DataFrame:
    """Return the first line matching each keyword per page, with one preceding and `lines_after` following lines.

    Matching is case-insensitive. If `shorter_than` is set, only lines below that length match, which excludes prose.
    """

    def normalize_line(line: Column) -> Column:
        return (
            F.lower(line)
            if shorter_than is None
            else F.when(F.length(line) < shorter_than, F.lower(line))
        )

    def find_first_match(keyword: Column) -> Column:
        match_flags = F.transform(
            "folded", lambda line: F.contains(line, keyword["folded"])
        )
        return named_struct(
            keyword=keyword["spelled"],
            line_no=F.array_position(match_flags, True).cast("int"),
        )

    def with_context(match: Column) -> Column:
        start = F.greatest(match["line_no"] - 1, F.lit(1))
        context_lines = F.slice(
            "lines", start, match["line_no"] + (lines_after + 1) - start
        )
        truncated = F.transform(
            context_lines, lambda line: F.substring(line, 1, preview_length)
        )
        return match.withField("context", F.array_join(truncated, "\n"))

    search_terms = typed_lit(
        [
            {"spelled": keyword, "folded": keyword.lower()}
            for keyword in dict.fromkeys(keywords)
        ],
        "array<struct<spelled: string, folded: string>>",
    )
    page_lines = compute_once(
        with_lines(parse_text(pages)), folded=F.transform("lines", normalize_line)
    )
    matches = F.filter(
        F.transform(search_terms, find_first_match), lambda match: match["line_no"] > 0
    )
    return _explode_findings(page_lines, F.transform(matches, with_context))


def _explode_findings(pages: DataFrame, findings: Column) -> DataFrame:
    """Deduplicate fetches and explode each page's `findings` array into one row per struct."""
    deduplicated = deduplicate_fetches(
        pages.select("site", "fetch_id", findings.alias("findings"))
    )
    return deduplicated.select("site", "fetch_id", F.inline("findings"))
