"""Plain-Python reference implementations for profiling HTML structure and content."""

import re
from collections import Counter
from itertools import groupby

from tests.plain.text import group_rows, get_loaded_fetches, squeeze
from tests.plain.tree import parse

PROBES = {
    "lookup": (["company-info", "tax-info", "detail", "info", "content"], 200),
    "portal": (["result", "item", "company", "search"], 120),
}
KEYWORDS = [
    "Vốn điều lệ",
    "Ngành nghề",
    "Email",
    "Loại hình",
    "Đại diện",
    "Ngày cấp",
    "Trạng thái",
]
INPUT_ATTRIBUTES = ["name", "type", "placeholder"]
TOKEN = re.compile(
    r"(?P<comment><!--.*?-->)|(?P<raw><(script|style)(?![a-z0-9-])[^>]*>.*?</\3(?![a-z0-9-])[^>]*>)"
    r"|(?P<decl><[!?][^>]*>)|(?P<close></[a-z][^>]*>)|(?P<open><[a-z][^>]*>)|(?P<text>.[^<]*)",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)


def site_pages(tables):
    return [
        (site, fetch, parse(fetch["html"]))
        for site in PROBES
        for fetch in get_loaded_fetches(tables[f"{site}_fetches"])
    ]


def page_tokens(tables):
    for page in tables["pages"]:
        tokens = []
        for kind, matches in groupby(
            TOKEN.finditer(page["html"] or ""), lambda match: match.lastgroup
        ):
            sources = [match[0] for match in matches]
            tokens += [
                (kind, source)
                for source in (["".join(sources)] if kind == "text" else sources)
            ]
        for pos, (kind, source) in enumerate(tokens, 1):
            tag = (
                re.search("[A-Za-z0-9-]+", source)[0].lower()
                if kind in ("open", "close", "raw")
                else None
            )
            yield page["page_id"], pos, kind, tag, source


def page_anchors(tables):
    for page in tables["pages"]:
        for link_no, link in enumerate(parse(page["html"] or "").links(), 1):
            yield page["page_id"], link_no, link.attributes[
                "href"
            ], link.text(), link.parent.tag


def page_facts(tables):
    for site, fetch, page in site_pages(tables):
        tax_code, hrefs = fetch["mst"], [
            link.attributes["href"] for link in page.links()
        ]
        match_flags = (
            tax_code in fetch["html"],
            fetch["url"] is not None and tax_code in fetch["url"],
        )
        headings = page.first_text("title"), page.first_text("h1")
        link_counts = len(hrefs), sum(tax_code in href for href in hrefs)
        yield site, fetch["fetch_id"], tax_code, len(
            fetch["html"]
        ), *match_flags, *headings, *link_counts


def candidate_links(tables):
    for site, fetch, page in site_pages(tables):
        for link_no, link in enumerate(page.links(), 1):
            href = link.attributes["href"]
            match_flags = (
                fetch["mst"] in href,
                fetch["mst"] in link.text(),
                "ma-so-thue" in href.lower(),
            )
            if any(match_flags):
                yield site, fetch["fetch_id"], fetch[
                    "mst"
                ], link_no, href, link.text(), *match_flags


def element_counts(tables):
    counts = [
        (site, fetch["stage"], *tag_count)
        for site, fetch, page in site_pages(tables)
        for tag_count in Counter(element.tag for element in page.find_all()).items()
    ]
    for group_key, rows in group_rows(counts, lambda row: row[:3]).items():
        yield *group_key, sum(row[3] for row in rows), len(rows), max(
            row[3] for row in rows
        )


def form_inputs(tables):
    occurrences = {
        (
            site,
            *(field.attributes.get(name, "") for name in INPUT_ATTRIBUTES),
            fetch["fetched_at"],
            fetch["fetch_id"],
        )
        for site, fetch, page in site_pages(tables)
        for field in page.find_all("input")
    }
    for group_key, rows in group_rows(occurrences, lambda row: row[:4]).items():
        yield *group_key, len(rows), min(rows)[4], max(rows)[4]


def class_probe(tables):
    for site, fetch, page in site_pages(tables):
        class_substrings, max_length = PROBES[site]
        for substring in class_substrings:
            matches = [
                element
                for element in page.find_all()
                if substring in element.attributes.get("class", "")
            ]
            for position, element in enumerate(matches[:3], 1):
                preview = (
                    element.tag,
                    squeeze(element.attributes["class"]),
                    element.verbatim()[:max_length],
                )
                yield site, fetch["fetch_id"], substring, position, len(
                    matches
                ), *preview


def table_preview(tables):
    for fetch in get_loaded_fetches(tables["lookup_fetches"]):
        for table_no, table in enumerate(parse(fetch["html"]).find_all("table")[:5], 1):
            for row_no, row in enumerate(table.find_all("tr")[:10], 1):
                if texts := [cell.verbatim()[:80] for cell in row.find_all("td", "th")]:
                    yield fetch["fetch_id"], table_no, row_no, len(
                        table.find_all("tr")
                    ), " | ".join(texts)


def definition_pairs(tables):
    for site, fetch, page in site_pages(tables):
        for position, term in enumerate(page.find_all("dt"), 1):
            value = next(
                (
                    sibling.verbatim()
                    for sibling in term.later_siblings()
                    if sibling.tag == "dd"
                ),
                "N/A",
            )
            yield site, fetch["fetch_id"], position, term.verbatim(), value


def keyword_context(tables):
    for site, fetch, page in site_pages(tables):
        lines = list(enumerate(page.lines(), 1))
        for keyword in KEYWORDS:
            if match_line_no := next(
                (line_no for line_no, line in lines if keyword.lower() in line.lower()),
                None,
            ):
                context = "\n".join(
                    line[:150]
                    for line_no, line in lines
                    if -1 <= line_no - match_line_no <= 2
                )
                yield site, fetch["fetch_id"], keyword, match_line_no, context


def search_form_values(tables):
    selectors = {
        "lookup": "name=q type=search class=form-control type=text",
        "portal": "name=keyword name=q type=search type=text",
    }

    def get_selectors(field):
        name, input_type, classes = (
            field.attributes.get(attribute, "")
            for attribute in ("name", "type", "class")
        )
        return {
            f"name={name}",
            f"type={input_type.lower()}",
            *(f"class={token}" for token in classes.split()),
        }

    for site, fetch, page in site_pages(tables):
        fields, forms = page.find_all("input"), page.find_all("form")
        visible = [
            field for field in fields if "type=hidden" not in get_selectors(field)
        ]
        search_input = next(
            (
                field
                for selector in selectors[site].split()
                for field in visible
                if selector in get_selectors(field)
            ),
            None,
        )
        for position, field in enumerate(fields, 1):
            form = field.parent
            while form and form.tag != "form":
                form = form.parent
            values = (
                field.attributes.get(attribute, "") for attribute in ("name", "value")
            )
            yield site, fetch["fetch_id"], position, *values, form and forms.index(
                form
            ) + 1, field is search_input
