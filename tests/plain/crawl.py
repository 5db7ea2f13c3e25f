"""Plain-Python reference implementations for listing parsing, detail parsing and exports."""

import re
from collections import Counter, namedtuple
from itertools import groupby
from operator import attrgetter

from tests.plain.text import (
    MONTH,
    WS,
    deduplicate_fetches,
    fold,
    group_rows,
    in_zone,
    find_labelled_value,
    get_loaded_fetches,
    newest,
    add_row_numbers,
)
from tests.plain.tree import parse

LABELS = {
    "ten_tieng_anh": ["Tên tiếng Anh", "Tên quốc tế", "Tên giao dịch", "Tên viết tắt"],
    "ma_so_thue": ["Mã số thuế", "MST"],
    "dia_chi": ["Địa chỉ thuế", "Địa chỉ"],
    "nguoi_dai_dien": ["Đại diện pháp luật", "Người đại diện"],
    "dien_thoai": ["Điện thoại", "Số điện thoại"],
    "email": ["Email"],
    "nganh_nghe": ["Ngành nghề chính", "Ngành nghề kinh doanh", "Ngành nghề"],
    "ngay_cap": ["Ngày cấp", "Ngày hoạt động"],
    "trang_thai": ["Trạng thái"],
}
get_tracked_fields = attrgetter(
    "dia_chi", "nguoi_dai_dien", "dien_thoai", "email", "trang_thai"
)
Card = namedtuple("Card", "link_no url text card_text address code")
Entry = namedtuple("Entry", "url page entry_no name address code")
Record = namedtuple("Record", ["heading", *LABELS, "in_month"])
Company = namedtuple("Company", ["url", "page", "name", *LABELS, "in_month", "note"])


def resolve_url(href):
    parts = re.fullmatch(
        r"(?s)([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(.*)", href
    )
    scheme, authority, path, suffix = parts.groups()
    if not scheme and not authority:
        authority = "//danhba.example"
        path = path if path.startswith("/") else "/" + path
    if path.startswith("/"):
        segments, resolved = path.split("/")[1:], []
        for segment in segments + [""] * (segments[-1] in (".", "..")):
            resolved = (
                resolved[:-1]
                if segment == ".."
                else resolved + [segment] * (segment != ".")
            )
        path = "/" + "/".join(resolved)
    return (scheme or "https:") + (authority or "") + path + suffix


def first_group(pattern, text):
    return next(iter(re.findall(pattern, text, re.IGNORECASE | re.DOTALL)), "")


def extract_cards(fetch):
    for link_no, link in enumerate(parse(fetch["html"] or "").links(), 1):
        url = resolve_url(link.attributes["href"])
        if url.endswith(".htm") and "-com-" in url and "danhba.example" in url:
            text = link.parent.text()
            address = first_group("Địa chỉ ?:(.*?)Mã số thuế ?:", text).strip(" ")
            yield Card(
                link_no,
                url,
                link.text(),
                text,
                address,
                first_group("Mã số thuế ?: ?([0-9-]+)", text),
            )


def extract_entries(fetch):
    entries = []
    for url, cards in group_rows(extract_cards(fetch), lambda card: card.url).items():
        names = [card.text for card in cards if card.text.strip("0123456789-")]
        address = next(filter(None, (card.address for card in cards)), "")
        tax_code = next(
            filter(
                None,
                (card.code or card.text * (card.text not in names) for card in cards),
            ),
            "",
        )
        if names:
            entries.append(
                Entry(
                    url,
                    fetch["page_no"],
                    len(entries) + 1,
                    max(names, key=len),
                    address,
                    tax_code,
                )
            )
    return entries


def validate_listing(fetch):
    heading_ok = f"Danh sách công ty thành lập tháng {MONTH}" in (fetch["html"] or "")
    n_entries = len(extract_entries(fetch))
    reasons = {
        "not_loaded": fetch["html"] is None,
        "no_heading": not heading_ok,
        "too_few_entries": n_entries < 5,
    }
    reason = next(filter(reasons.get, reasons), None)
    return heading_ok, n_entries, reason is None, reason


def extract_totals(fetch):
    def parse_long(digits):
        return int(digits) if digits and int(digits) < 2**63 else None

    hrefs = [link.attributes["href"] for link in parse(fetch["html"]).links()]
    pages = [
        parse_long(match[1]) or 1
        for href in hrefs
        if (match := re.search(f"/thang-{MONTH}/page-([0-9]+)", href))
    ]
    reported_total = first_group(
        f"TÌM THẤY{WS}*([0-9.,]+){WS}*HỒ SƠ CÔNG TY", fetch["html"]
    )
    return max([1, *pages]), parse_long(re.sub("[.,]", "", reported_total))


def accepted(tables):
    """Map each page number, in ascending order, to its state and accepted fetch.

    Prefer the latest valid fetch, then the latest loaded fetch. The fetch is None if none loaded.
    """
    pages = {}
    for page, fetches in sorted(
        group_rows(tables["listing_fetches"], "page_no").items()
    ):
        latest_valid = newest(fetch for fetch in fetches if validate_listing(fetch)[2])
        fetch = latest_valid or newest(get_loaded_fetches(fetches))
        pages[page] = (
            "valid" if latest_valid else "invalid" if fetch else "failed"
        ), fetch
    return pages


def accepted_entries(tables):
    return [
        entry
        for _, fetch in accepted(tables).values()
        if fetch
        for entry in extract_entries(fetch)
    ]


def deduplicate_entries(tables):
    return [
        entries[-1]
        for entries in group_rows(
            accepted_entries(tables), lambda entry: entry.url
        ).values()
    ]


def wanted(entry):
    return not entry.address or in_zone(entry.address)


def parse_detail_page(fetch):
    return parse(fetch["body"].decode(errors="ignore"))


def hits_of(fetch):
    lines = parse_detail_page(fetch).lines()
    return {
        field: match
        for field, labels in LABELS.items()
        if (match := find_labelled_value(lines, labels))
    }


def extract_record(fetch):
    values = dict.fromkeys(LABELS, "")
    values["ma_so_thue"] = first_group(
        f"Mã số thuế{WS}*[:-]?{WS}*([0-9-]+)",
        "\n".join(parse_detail_page(fetch).pieces()),
    )
    values |= {field: value for field, (_, _, value) in hits_of(fetch).items()}
    return Record(
        parse_detail_page(fetch).first_text("h1"),
        **values,
        in_month=values["ngay_cap"].endswith(MONTH),
    )


def join_details(tables, entries):
    fetches_by_url = group_rows(tables["detail_fetches"], "detail_url")
    for entry in entries:
        if latest_fetch := newest(get_loaded_fetches(fetches_by_url[entry.url])):
            record, note = extract_record(latest_fetch), ""
        else:
            error = (newest(fetches_by_url[entry.url]) or {}).get("error")
            record = Record(None, *[""] * 9, None)
            note = "detail_error:" + ("NotFetched" if error is None else error)
        record = record._replace(
            ma_so_thue=record.ma_so_thue or entry.code,
            dia_chi=record.dia_chi or entry.address,
        )
        name = entry.name if record.heading is None else record.heading
        yield Company(entry.url, entry.page, name, *record[1:], note)


def export_rows(companies):
    for c in sorted(
        companies, key=lambda company: (company.ma_so_thue, company.name, company.url)
    ):
        contact = c.nguoi_dai_dien, c.dien_thoai, c.email
        yield c.name, c.ten_tieng_anh, c.ma_so_thue, c.dia_chi, *contact, c.ngay_cap, str(
            c.page
        ), c.url, c.note


def get_month_companies(tables, entries):
    return [
        company
        for company in join_details(tables, filter(wanted, entries))
        if company.in_month
    ]


def company_links(tables):
    for fetch in get_loaded_fetches(tables["listing_fetches"]):
        for card in extract_cards(fetch):
            yield fetch["fetch_id"], card.link_no, fetch["page_no"], card.url, card.text


def listing_cards(tables):
    return [
        (fetch["fetch_id"], *card)
        for fetch in get_loaded_fetches(tables["listing_fetches"])
        for card in extract_cards(fetch)
    ]


def listing_entries(tables):
    return [
        (fetch["fetch_id"], *entry)
        for fetch in get_loaded_fetches(tables["listing_fetches"])
        for entry in extract_entries(fetch)
    ]


def listing_page_checks(tables):
    fetches = deduplicate_fetches(tables["listing_fetches"])
    return [
        (fetch["fetch_id"], fetch["page_no"], *validate_listing(fetch))
        for fetch in fetches
    ]


def listing_totals(tables):
    return [
        (fetch["fetch_id"], fetch["page_no"], *extract_totals(fetch))
        for fetch in get_loaded_fetches(tables["listing_fetches"])
    ]


def accepted_listing_pages(tables):
    n_fetches = Counter(
        fetch["page_no"] for fetch in deduplicate_fetches(tables["listing_fetches"])
    )
    for page, (state, fetch) in accepted(tables).items():
        fetch_metadata = (
            (fetch["fetch_id"], fetch["fetched_at"]) if fetch else (None, None)
        )
        yield page, state, *fetch_metadata, n_fetches[page], (
            len(extract_entries(fetch)) if fetch else 0
        )


def unique_listing_entries(tables):
    for position, entries in enumerate(
        group_rows(accepted_entries(tables), lambda entry: entry.url).values(), 1
    ):
        last = entries[-1]
        yield last.url, position, last.name, last.address, last.code, last.page, entries[
            0
        ].page, len(
            entries
        )


def listing_prefilter(tables):
    for entry in deduplicate_entries(tables):
        decision = (
            "unknown" if not entry.address else "zone" if wanted(entry) else "skip"
        )
        yield entry.url, entry.page, entry.address, decision, wanted(entry)


def listing_page_gaps(tables):
    total_pages = max(
        (row[2] for row in listing_totals(tables) if row[1] == 1), default=0
    )
    states = {page: state for page, (state, _) in accepted(tables).items()}
    for is_valid, run in groupby(
        range(1, total_pages + 1), lambda page: states.get(page) == "valid"
    ):
        pages = list(run)
        url = f"https://danhba.example/thang-{MONTH}" + f"/page-{pages[0]}" * (
            pages[0] > 1
        )
        if not is_valid:
            yield pages[0], pages[-1], len(pages), sum(
                page not in states for page in pages
            ), url


def stream_link_frontier(tables):
    fetches = get_loaded_fetches(tables["listing_fetches"])
    occurrences = [
        fetch | {"seen": entry.url}
        for fetch in fetches
        for entry in extract_entries(fetch)
        if wanted(entry)
    ]
    for url, url_occurrences in group_rows(occurrences, "seen").items():
        timestamps = [fetch["fetched_at"] for fetch in url_occurrences]
        yield url, min(timestamps), max(timestamps), min(
            fetch["page_no"] for fetch in url_occurrences
        ), len(url_occurrences)


def current_detail_pages(tables):
    for url, fetches in group_rows(
        deduplicate_fetches(tables["detail_fetches"]), "detail_url"
    ).items():
        latest = newest(get_loaded_fetches(fetches))
        fetch_metadata = (
            (latest["fetch_id"], latest["fetched_at"], len(latest["body"]))
            if latest
            else (None, None, None)
        )
        yield url, *fetch_metadata, len(fetches), len(fetches) - len(
            get_loaded_fetches(fetches)
        )


def decode_detail_bodies(tables):
    for fetch in get_loaded_fetches(tables["detail_fetches"]):
        html = fetch["body"].decode(errors="ignore")
        yield fetch["fetch_id"], html, len(fetch["body"]), len(fetch["body"]) - len(
            html.encode()
        )


def detail_text_lines(tables):
    fetches = get_loaded_fetches(tables["detail_fetches"])
    return [
        (fetch["fetch_id"], *line)
        for fetch in fetches
        for line in enumerate(parse_detail_page(fetch).lines(), 1)
    ]


def detail_fields(tables):
    fetches = get_loaded_fetches(tables["detail_fetches"])
    return [
        (fetch["fetch_id"], field, *match)
        for fetch in fetches
        for field, match in hits_of(fetch).items()
    ]


def detail_records(tables):
    fetches = get_loaded_fetches(tables["detail_fetches"])
    return [
        (
            fetch["fetch_id"],
            fetch["detail_url"],
            fetch["fetched_at"],
            *extract_record(fetch),
        )
        for fetch in fetches
    ]


def stream_company_details(tables):
    for fetch in map(
        newest,
        group_rows(get_loaded_fetches(tables["detail_fetches"]), "detail_url").values(),
    ):
        yield fetch["detail_url"], fetch["fetch_id"], fetch[
            "fetched_at"
        ], *extract_record(fetch)


def detail_change_history(tables):
    for url, fetches in group_rows(
        get_loaded_fetches(tables["detail_fetches"]), "detail_url"
    ).items():
        snapshots = sorted(
            (fetch["fetched_at"], fetch["fetch_id"], extract_record(fetch))
            for fetch in fetches
        )
        states = [
            (fetched_at, get_tracked_fields(record))
            for fetched_at, _, record in snapshots
            if record.ma_so_thue
        ]
        runs = [list(run) for _, run in groupby(states, lambda state: state[1])]
        start_times = [run[0][0] for run in runs] + [None]
        for index, run in enumerate(runs):
            yield url, index + 1, start_times[index], start_times[index + 1], len(
                run
            ), *run[0][1]


def label_usage_by_day(tables):
    for day, fetches in group_rows(
        get_loaded_fetches(tables["detail_fetches"]),
        lambda fetch: fetch["fetched_at"].date(),
    ).items():
        label_counts = Counter(
            (field, matches.get(field, [""])[0])
            for matches in map(hits_of, fetches)
            for field in LABELS
        )
        yield from (
            (day, *field_label, count, count / len(fetches))
            for field_label, count in label_counts.items()
        )


def stream_fetch_health(tables):
    def get_fetch_hour(fetch):
        return fetch["fetched_at"].replace(minute=0, second=0, microsecond=0)

    for window_start, fetches in group_rows(
        deduplicate_fetches(tables["detail_fetches"]), get_fetch_hour
    ).items():
        n_failed = len(fetches) - len(get_loaded_fetches(fetches))
        n_throttled = sum(fetch["http_status"] in (403, 429, 503) for fetch in fetches)
        n_bytes = sum(len(fetch["body"]) for fetch in get_loaded_fetches(fetches))
        yield window_start, len(
            fetches
        ), n_failed, n_throttled, n_bytes, n_failed / len(fetches)


def complete_companies(tables):
    return join_details(tables, deduplicate_entries(tables))


def detail_retry_queue(tables):
    fetches_by_url = group_rows(
        deduplicate_fetches(tables["detail_fetches"]), "detail_url"
    )
    for entry in filter(wanted, deduplicate_entries(tables)):
        fetches = fetches_by_url[entry.url]
        last_attempt = map(
            (newest(fetches) or {}).get, ("fetched_at", "http_status", "error")
        )
        if not get_loaded_fetches(fetches):
            yield entry.url, entry.page, len(fetches), *last_attempt, len(fetches) >= 3


def prefilter_misses(tables):
    skipped = [entry for entry in deduplicate_entries(tables) if not wanted(entry)]
    for entry, company in zip(skipped, join_details(tables, skipped), strict=True):
        if company.in_month and in_zone(company.dia_chi):
            yield entry.url, entry.page, company.name, company.ma_so_thue, entry.address, company.dia_chi


def listing_detail_conflicts(tables):
    entries = deduplicate_entries(tables)
    for entry, company in zip(entries, join_details(tables, entries), strict=True):
        for field, listing_value, detail_value, normalize in (
            ("ten_tieng_viet", entry.name, company.name, fold),
            ("dia_chi", entry.address, company.dia_chi, fold),
            (
                "ma_so_thue",
                entry.code,
                company.ma_so_thue,
                lambda code: re.sub(WS, "", code),
            ),
        ):
            if (
                listing_value
                and detail_value
                and normalize(listing_value) != normalize(detail_value)
            ):
                yield entry.url, field, listing_value, detail_value


def stream_month_export(tables):
    return export_rows(get_month_companies(tables, deduplicate_entries(tables)))


def month_export(tables):
    return add_row_numbers(stream_month_export(tables))


def page_batch_export(tables):
    zone_companies = [
        company
        for company in get_month_companies(tables, accepted_entries(tables))
        if in_zone(company.dia_chi)
    ]
    for page, companies in group_rows(
        zone_companies, lambda company: company.page
    ).items():
        yield from (
            (page, f"page_{page:03d}", *row)
            for row in add_row_numbers(export_rows(companies))
        )


stream_page_export = page_batch_export


def crawl_funnel(tables):
    fetches = {page: fetch for page, (_, fetch) in accepted(tables).items() if fetch}
    entries = deduplicate_entries(tables)
    in_month_counts = Counter(
        company.in_month for company in join_details(tables, filter(wanted, entries))
    )
    totals = extract_totals(fetches[1]) if 1 in fetches else (None, None)
    counts = (
        len(fetches),
        len(accepted_entries(tables)),
        len(entries),
        len(entries) - in_month_counts.total(),
        in_month_counts.total(),
    )
    return [
        (
            *totals,
            *counts,
            in_month_counts[None],
            in_month_counts[False],
            in_month_counts[True],
        )
    ]


def page_keep_ratio(tables):
    entries = group_rows(accepted_entries(tables), lambda entry: entry.page)
    in_month = group_rows(
        get_month_companies(tables, accepted_entries(tables)),
        lambda company: company.page,
    )
    for page, (state, _) in accepted(tables).items():
        n_in_month = len(in_month[page])
        n_in_zone = sum(in_zone(company.dia_chi) for company in in_month[page])
        ratio = n_in_zone / n_in_month if n_in_month else None
        yield page, state, len(entries[page]), sum(
            map(wanted, entries[page])
        ), n_in_month, n_in_zone, ratio


def request_pacing_audit(tables):
    requests = sorted(
        (
            fetch["fetched_at"],
            log_no,
            fetch["fetch_id"],
            fetch.get("http_status") in (403, 429, 503),
        )
        for log_no, log in enumerate(["listing_fetches", "detail_fetches"])
        for fetch in deduplicate_fetches(tables[log])
    )
    gaps = [
        None,
        *(
            (current[0] - previous[0]).total_seconds()
            for previous, current in zip(requests, requests[1:])
        ),
    ]
    by_hour = group_rows(
        zip(requests, gaps),
        lambda pair: pair[0][0].replace(minute=0, second=0, microsecond=0),
    )
    for hour, request_gaps in by_hour.items():
        known_gaps = [
            (gap, request[3]) for request, gap in request_gaps if gap is not None
        ]
        short_gap_throttle_flags = [
            throttled for gap, throttled in known_gaps if gap < 5
        ]
        yield hour, len(request_gaps), len(short_gap_throttle_flags), sum(
            short_gap_throttle_flags
        ), (max(known_gaps)[0] if known_gaps else None)


def displaced_companies(tables):
    listed_urls = {entry.url for entry in accepted_entries(tables)}
    valid_fetches = [
        fetch
        for fetch in get_loaded_fetches(tables["listing_fetches"])
        if validate_listing(fetch)[2]
    ]
    occurrences = [
        fetch | {"entry": entry}
        for fetch in valid_fetches
        for entry in extract_entries(fetch)
        if entry.url not in listed_urls
    ]
    for url, url_occurrences in group_rows(
        occurrences, lambda occurrence: occurrence["entry"].url
    ).items():
        latest = newest(url_occurrences)
        [c] = join_details(tables, [latest["entry"]])
        values = c.name, c.ma_so_thue, c.dia_chi, c.ngay_cap, c.note
        yield url, c.page, latest["fetched_at"], len(url_occurrences), *values, wanted(
            latest["entry"]
        ) and bool(c.in_month)


def stream_live_page_export(tables):
    return stream_page_export(tables)
