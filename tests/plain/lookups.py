"""Plain-Python reference implementations for both lookup sites, the result store, checkpoints and enrichment."""

import json
import re
from datetime import UTC, datetime

from tests.plain.companies import get_latest_nonempty, rows_by_key
from tests.plain.crawl import month_export, page_batch_export
from tests.plain.text import (
    WHITE_SPACE,
    WS,
    clean_text,
    fold,
    group_rows,
    normalize_tax_code,
    find_labelled_value,
    get_loaded_fetches,
    newest,
    add_row_numbers,
    squeeze,
)
from tests.plain.tree import parse

RESULT_FIELDS = ("status", "industry", "industry_codes")
INDUSTRY_LABEL = re.compile(f"Ngành{WS}+nghề{WS}+chính", re.IGNORECASE)


def resolve_search_route(search):
    if search["url"] is not None and search["mst"] in search["url"]:
        return "direct", search["url"]
    for link in parse(search["html"]).links():
        href = link.attributes["href"]
        if "/" + search["mst"] in href:
            return (
                "link",
                "https://tracuu.example" * (not href.startswith("http")) + href,
            )
    return "not_found", None


def find_label_candidates(page):
    for parent, node_text in page.held_pieces():
        if INDUSTRY_LABEL.search(node_text):
            yield from (
                (sibling.text(""), "sibling") for sibling in parent.later_siblings()
            )
            yield from (
                (text, "colon")
                for text in [squeeze(node_text.partition(":")[2])]
                if text
            )


def find_table_candidates(page):
    tables = [
        table
        for table in page.find_all("table")
        if "table-taxinfo" in table.attributes.get("class", "").split()
    ]
    for cell in page.find_all("td"):
        if INDUSTRY_LABEL.search(cell.text("")) and any(
            cell in table.find_all("td") for table in tables
        ):
            yield from (
                (sibling.text(""), "table")
                for sibling in cell.later_siblings()
                if sibling.tag == "td"
            )


def extract_industry(fetch):
    page = parse(fetch["html"])
    candidates = [
        next(find_label_candidates(page), None),
        next(find_table_candidates(page), None),
    ]
    return next(
        (candidate for candidate in candidates if candidate and candidate[0]),
        ("", "none"),
    )


def extract_industry_codes(fetch):
    def has_header(table, keyword):
        return any(keyword in header.text("") for header in table.find_all("th"))

    tables = [
        t
        for t in parse(fetch["html"]).find_all("table")
        if has_header(t, "Mã") and has_header(t, "Ngành")
    ]
    body = tables[0].find_all("tr")[1:] if tables else []
    rows = [[cell.text("") for cell in row.find_all("td")[:2]] for row in body]
    return [texts for texts in rows if len(texts) == 2 and all(texts)]


def get_latest_searches_and_follows(fetches):
    """Yield each tax code's latest search fetch with its latest follow-up fetch per URL."""
    for code_fetches in group_rows(fetches, "mst").values():
        by_stage = group_rows(code_fetches, "stage")
        if by_stage["search"]:
            follows = group_rows(by_stage["follow"], "url")
            yield newest(by_stage["search"]), {
                url: newest(url_fetches) for url, url_fetches in follows.items()
            }


def build_lookup_result(search, follows):
    route, url = (
        ("direct", None) if search["html"] is None else resolve_search_route(search)
    )
    if route == "not_found":
        return route, "", ""
    fetch = search if route == "direct" else follows.get(url, {})
    if fetch.get("html") is None:
        return (
            "error:" + ("NotFetched" if fetch.get("error") is None else fetch["error"]),
            "",
            "",
        )
    values = extract_industry(fetch)[0], "; ".join(
        map(" - ".join, extract_industry_codes(fetch))
    )
    return "ok" if any(values) else "ok_but_empty", *values


def get_fetched_results(tables):
    searches = get_latest_searches_and_follows(tables["lookup_fetches"])
    return {
        search["mst"]: build_lookup_result(search, follows)
        for search, follows in searches
    }


def stored(tables):
    return {
        entry["mst"]: tuple(entry[name] or "" for name in RESULT_FIELDS)
        for entry in tables["lookup_store"]
    }


def get_known_results(tables):
    results = {
        key: ("lookup", *result) for key, result in get_fetched_results(tables).items()
    }
    return results | {key: ("store", *result) for key, result in stored(tables).items()}


def search_result_links(tables):
    searches = [
        fetch
        for fetch in get_loaded_fetches(tables["lookup_fetches"])
        if fetch["stage"] == "search"
    ]
    return [
        (search["fetch_id"], search["mst"], *resolve_search_route(search))
        for search in searches
    ]


def main_industry(tables):
    return [
        (fetch["fetch_id"], fetch["mst"], *extract_industry(fetch))
        for fetch in get_loaded_fetches(tables["lookup_fetches"])
    ]


def registered_industries(tables):
    for fetch in get_loaded_fetches(tables["lookup_fetches"]):
        yield from (
            (fetch["fetch_id"], position, fetch["mst"], *pair)
            for position, pair in enumerate(extract_industry_codes(fetch), 1)
        )


def lookup_results(tables):
    return [(key, *result) for key, result in get_fetched_results(tables).items()]


def enrich_companies(tables):
    results = get_known_results(tables)
    for row in tables["company_rows"]:
        key = normalize_tax_code(row["ma_so_thue"])
        result = results.get(key, ("pending" if key else "invalid", "", "", ""))
        yield row["row_id"], row["ten_tieng_viet"], row["ma_so_thue"], *result


def enrich_from_store(tables):
    results = stored(tables)
    return [
        (
            *row.values(),
            *results.get(normalize_tax_code(row["ma_so_thue"]), [""] * 3)[1:],
        )
        for row in tables["company_rows"]
    ]


def enrichment_progress(tables):
    for outcome, rows in group_rows(
        enrich_companies(tables), lambda row: row[3:5]
    ).items():
        industries = {
            normalize_tax_code(row[2]): squeeze(row[5])
            for row in rows
            if normalize_tax_code(row[2])
        }
        yield *outcome, len(rows), len(industries), sum(map(bool, industries.values()))


def stream_enrich(tables):
    companies_by_key = group_rows(
        tables["company_rows"], lambda row: normalize_tax_code(row["ma_so_thue"])
    )
    for key, (source, *values) in get_known_results(tables).items():
        if source == "store" or companies_by_key[key]:
            yield key, source, *values, len(companies_by_key[key])


def crawl_to_enriched(tables):
    results = get_known_results(tables)
    rows = page_batch_export(tables)
    return add_row_numbers(
        (page, *cells, *results.get(normalize_tax_code(cells[2]), [""] * 4)[2:])
        for page, _, _, *cells in rows
    )


def retry_failed_lookups(tables):
    fetched = get_fetched_results(tables)
    for key, old in stored(tables).items():
        new = fetched.get(key)
        outcome = (
            "not_retried"
            if not new
            else "failed_again" if new[0].startswith("error") else "resolved"
        )
        if old[0].startswith("error"):
            yield key, old[0], *(new or old), outcome


def compact_json(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def member_text(value):
    return (
        ""
        if value is None
        else value if isinstance(value, str) else compact_json(value)
    )


def checkpoint_import(tables):
    for file in tables["checkpoint_files"]:
        try:
            document = json.loads(file["content"] or "", parse_constant=int)
        except ValueError:
            continue
        if isinstance(document, dict) and all(
            isinstance(entry, dict) for entry in document.values()
        ):
            for key, entry in document.items():
                values = map(entry.get, RESULT_FIELDS)
                texts = map(member_text, values)
                yield file["checkpoint_id"], key, file["saved_at"], *texts


def checkpoint_export(tables):
    return [
        (key, compact_json(dict(zip(RESULT_FIELDS, values, strict=True))))
        for key, values in stored(tables).items()
    ]


def store_upsert(tables):
    existing = stored(tables)
    updates = {
        row[1]: row[3:]
        for row in sorted(checkpoint_import(tables), key=lambda row: (row[2], row[0]))
    }
    for key, values in (existing | updates).items():
        actions = {
            "inserted": key not in existing,
            "kept": key not in updates,
            "unchanged": existing.get(key) == values,
        }
        yield key, *values, next(filter(actions.get, actions), "updated")


def save_order(entry):
    return entry[2], entry[0]


def stream_store_upsert(tables):
    latest_checkpoints = {
        entry[1]: (entry[0], entry[2])
        for entry in sorted(checkpoint_import(tables), key=save_order)
    }
    return [
        (*row[:-1], *latest_checkpoints.get(row[0], (None, None)))
        for row in store_upsert(tables)
    ]


def stream_live_enrich(tables):
    return enrich_companies(tables)


def checkpoint_conflicts(tables):
    existing = stored(tables)
    paths = {
        file["checkpoint_id"]: file["file_path"] for file in tables["checkpoint_files"]
    }
    for key, entries in group_rows(
        sorted(checkpoint_import(tables), key=save_order), lambda entry: entry[1]
    ).items():
        by_worker = {paths[entry[0]]: entry[3:] for entry in entries}
        distinct_results = {*by_worker.values(), existing.get(key)} - {None}
        checkpoint_id, _, _, status, *_ = entries[-1]
        overwrites_ok = status != "ok" and any(
            result[0] == "ok" for result in distinct_results
        )
        if len(distinct_results) > 1:
            yield key, len(by_worker), len(distinct_results), existing.get(key, [None])[
                0
            ], status, paths[checkpoint_id], overwrites_ok


def extract_detail_paths(search):
    path_chars = f'[^">{WHITE_SPACE}]*'
    return re.findall(
        rf"(?i)/ma-so-thue/{path_chars}{re.escape(search['mst'])}{path_chars}\.html",
        search["html"],
    )


def extract_loose_values(fetch):
    lines = parse(fetch["html"]).lines()
    field_labels = ["Ngành nghề chính", "Ngành nghề kinh doanh", "Ngành nghề"], [
        "Vốn điều lệ"
    ]
    return [
        (find_labelled_value(lines, labels, ":?") or [""])[-1]
        for labels in field_labels
    ]


def portal_detail_links(tables):
    for search in get_loaded_fetches(tables["portal_fetches"]):
        for position, path in enumerate(
            extract_detail_paths(search) if search["stage"] == "search" else [], 1
        ):
            is_strict_match = path.lower().endswith(
                f"-mst-{search['mst']}.html".lower()
            )
            yield search["fetch_id"], position, search["mst"], path, is_strict_match


def loose_fields(tables):
    return [
        (fetch["fetch_id"], fetch["mst"], *extract_loose_values(fetch))
        for fetch in get_loaded_fetches(tables["portal_fetches"])
    ]


def lookup_loose_fields(tables):
    for fetch in get_loaded_fetches(tables["lookup_fetches"]):
        (industry, capital), layout_industry = (
            extract_loose_values(fetch),
            extract_industry(fetch)[0],
        )
        yield fetch["fetch_id"], fetch["mst"], industry, capital, layout_industry, fold(
            industry
        ) == fold(layout_industry)


def portal_capital_lookup(tables):
    for search, follows in get_latest_searches_and_follows(tables["portal_fetches"]):
        if search["html"] is None or not extract_detail_paths(search):
            yield search["mst"], (
                "error" if search["html"] is None else "not_found"
            ), None, "", ""
            continue
        url = "https://congtin.example" + extract_detail_paths(search)[0]
        if follows.get(url, {}).get("html") is None:
            yield search["mst"], "error", url, "", ""
        else:
            values = extract_loose_values(follows[url])
            yield search["mst"], "ok" if any(values) else "ok_but_empty", url, *values


def industry_source_comparison(tables):
    sources = [
        {key: result[1] for key, result in results.items()}
        for results in (stored(tables), get_fetched_results(tables))
    ]
    sources.append({row[0]: row[3] for row in portal_capital_lookup(tables)})
    for key in set().union(*sources):
        values = [squeeze(source.get(key)) or None for source in sources]
        nonempty_values = list(filter(None, values))
        if len(nonempty_values) >= 2:
            yield key, *values, len(nonempty_values), len(
                set(map(fold, nonempty_values))
            ) == 1


def publish_result_store(tables):
    entries, fetched = {
        row[0]: row[1:4] for row in store_upsert(tables)
    }, get_fetched_results(tables)
    entries |= {
        key: fetched[key]
        for key, entry in entries.items()
        if entry[0].startswith("error") and key in fetched
    }
    entries |= {
        key: fetched[key]
        for key in rows_by_key(tables)
        if key not in entries and key in fetched
    }
    return [(key, *entry) for key, entry in entries.items()]


def company_profiles(tables):
    results = get_known_results(tables)
    portal_results = {row[0]: row[3:] for row in portal_capital_lookup(tables)}
    for key, rows in rows_by_key(tables).items():
        source, _, industry, codes = results.get(key, [""] * 4)
        portal_industry, capital = portal_results.get(key, ["", ""])
        candidates = [(squeeze(industry), source), (squeeze(portal_industry), "portal")]
        amount_match = re.fullmatch(
            "([0-9]+|[0-9]{1,3}([.,][0-9]{3})+)( đồng)?", fold(capital)
        )
        amount = amount_match and int(re.sub("[.,]", "", amount_match[1]))
        name_and_address = get_latest_nonempty(
            rows, "ten_tieng_viet"
        ), get_latest_nonempty(rows, "dia_chi")
        industry_and_source = next(
            (candidate for candidate in candidates if candidate[0]), ("", "none")
        )
        yield key, *name_and_address, *industry_and_source, codes, capital, (
            amount if amount_match and amount < 2**63 else None
        )


def refresh_delivery(tables):
    store = stored(tables)
    insert_run_by_key = {}
    deliveries = []
    for run, cutoff in enumerate(
        [datetime(2026, 3, 8, tzinfo=UTC), datetime(9999, 1, 1, tzinfo=UTC)], 1
    ):
        logs = ("listing_fetches", "detail_fetches", "lookup_fetches")
        snapshot = {
            log: [fetch for fetch in tables[log] if fetch["fetched_at"] < cutoff]
            for log in logs
        }
        rows, results = [
            row[1:] for row in month_export(snapshot)
        ], get_fetched_results(snapshot)
        for key in {
            normalize_tax_code(row[2]) for row in rows
        } & results.keys() - store.keys():
            store[key], insert_run_by_key[key] = results[key], run
        deliveries.append(
            {
                row[9]: (
                    *row[:9],
                    row[10],
                    *store.get(normalize_tax_code(row[2]), [""] * 3)[1:],
                )
                for row in rows
            }
        )
    previous, current = deliveries
    for url, values in (previous | current).items():
        change_if_matched = "unchanged" if previous.get(url) == values else "changed"
        change = (
            "added"
            if url not in previous
            else "removed" if url not in current else change_if_matched
        )
        yield url, change, *values, insert_run_by_key.get(normalize_tax_code(values[2]))


def company_industry_tables(tables):
    results, rows = get_known_results(tables), []
    for key in rows_by_key(tables).keys() & results.keys():
        names_by_code = {}
        for item in re.split("; (?=[0-9]+ - )", results[key][3]):
            if match := re.match("([0-9]+) - ", item):
                names_by_code.setdefault(match[1], clean_text(item[match.end() :]))
        rows += [
            (key, code, position, name)
            for position, (code, name) in enumerate(names_by_code.items(), 1)
        ]
    for industry_rows in group_rows(rows, 1).values():
        name_variants = sorted(row[3] for row in industry_rows)
        canonical_name = max(name_variants, key=name_variants.count)
        for row in industry_rows:
            main_name = fold(results[row[0]][2])
            yield *row, canonical_name, len(
                industry_rows
            ), main_name != "" and main_name in (row[3].lower(), canonical_name.lower())
