"""Reference implementations of the queries on the merged company table."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date

from tests.plain.text import (
    MONTH,
    ZONE_KEYWORDS,
    clean_text,
    fold,
    group_rows,
    in_zone,
    normalize_tax_code,
    squeeze,
    zone_keywords,
)

CLEANED_COLUMNS = ["ten_tieng_viet", "ten_tieng_anh", "dia_chi", "nguoi_dai_dien"]
ZONE_MARKERS = {
    "kcn": ["khu cong nghiep", "khu cn", "kcn", "industrial park"],
    "ccn": ["cum cong nghiep", "ccn"],
    "kcx": ["khu che xuat", "kcx"],
    "kkt": ["khu kinh te"],
    "kcnc": ["khu cong nghe cao", "khu cong nghe", "kcnc"],
}


def rows_by_key(tables):
    sorted_rows = sorted(tables["company_rows"], key=lambda row: row["row_id"])
    groups = group_rows(sorted_rows, lambda row: normalize_tax_code(row["ma_so_thue"]))
    return {key: rows for key, rows in groups.items() if key}


def get_latest_nonempty(rows, column):
    return next(filter(None, (squeeze(row[column]) for row in reversed(rows))), "")


def find_connected_components(links_by_node):
    """Yield groups of nodes connected by shared links, using breadth-first search."""
    nodes_by_link = defaultdict(list)
    for node, links in links_by_node.items():
        for link in links:
            nodes_by_link[link].append(node)
    unvisited = set(links_by_node)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                neighbor
                for link in links_by_node[node]
                for neighbor in nodes_by_link.pop(link, ())
            } & unvisited
            unvisited -= neighbors
            component += neighbors
        yield component


def trigrams(name):
    return {name[start : start + 3] for start in range(len(name) - 2)}


def zone_filter(tables):
    columns = "row_id", "ten_tieng_viet", "ma_so_thue", "dia_chi"
    return [
        map(row.get, columns)
        for row in tables["company_rows"]
        if in_zone(row["dia_chi"])
    ]


def zone_keyword_hits(tables):
    hits = [zone_keywords(row["dia_chi"]) for row in tables["company_rows"]]
    return [
        (name, sum(name in keywords for keywords in hits), hits.count([name]))
        for name in ZONE_KEYWORDS
    ]


def normalize_company_rows(tables):
    for row in tables["company_rows"]:
        texts = [clean_text(row[name]) for name in CLEANED_COLUMNS] + [
            fold(row["dia_chi"])
        ]
        yield row["row_id"], *(text or None for text in texts), normalize_tax_code(
            row["ma_so_thue"]
        )


def parse_date(text):
    patterns = [
        "(?P<day>[0-9]{1,2})/(?P<month>[0-9]{1,2})/(?P<year>[0-9]{4})",
        "(?P<year>[0-9]{4})-(?P<month>[0-9]{2})-(?P<day>[0-9]{2})",
    ]
    for match in filter(None, (re.fullmatch(pattern, text) for pattern in patterns)):
        try:
            parsed_date = date(
                **{part: int(digits) for part, digits in match.groupdict().items()}
            )
        except ValueError:
            return None
        return parsed_date if parsed_date.year >= 1900 else None
    return None


def issue_month_check(tables):
    for row in tables["company_rows"]:
        suffix_matches = squeeze(row["ngay_cap"]).endswith(MONTH)
        issue_date = parse_date(squeeze(row["ngay_cap"]))
        verdicts = {
            "confirmed": suffix_matches and issue_date,
            "doubtful": suffix_matches,
            "missed": issue_date and f"{issue_date:%m/%Y}" == MONTH,
        }
        yield row["row_id"], suffix_matches, issue_date, next(
            filter(verdicts.get, verdicts), "other"
        )


def tax_code_audit(tables):
    stored_codes = {entry["mst"] for entry in tables["lookup_store"]}
    for row in tables["company_rows"]:
        key = normalize_tax_code(row["ma_so_thue"])
        status = "malformed" if key else "missing"
        tax_code = None
        if re.fullmatch("[0-9]{10}(-[0-9]{3})?", key or ""):
            status, tax_code = "intact", key
        elif re.fullmatch(r"[0-9]{1,10}(\.0)?", key or ""):
            status = "repaired"
            tax_code = key.split(".")[0].zfill(10)
        yield row["row_id"], status, tax_code, tax_code in stored_codes


def distinct_tax_codes(tables):
    for position, (key, rows) in enumerate(rows_by_key(tables).items(), 1):
        yield key, position, rows[0]["row_id"], len(rows)


def remaining_tax_codes(tables):
    stored_codes = {entry["mst"] for entry in tables["lookup_store"]}
    remaining = [
        (key, first_row_id)
        for key, _, first_row_id, _ in distinct_tax_codes(tables)
        if key not in stored_codes
    ]
    return [
        (*entry, index + 1, index // 10 + 1) for index, entry in enumerate(remaining)
    ]


def company_master(tables):
    columns = [*CLEANED_COLUMNS, "dien_thoai", "email", "ngay_cap", "detail_url"]
    for key, rows in rows_by_key(tables).items():
        yield key, *(get_latest_nonempty(rows, name) for name in columns), len(
            rows
        ), rows[-1]["row_id"]


def zone_companies_by_industry(tables):
    industries_by_key = {
        entry["mst"]: entry["industry_codes"] or "" for entry in tables["lookup_store"]
    }
    addresses = {
        key: get_latest_nonempty(rows, "dia_chi")
        for key, rows in rows_by_key(tables).items()
    }
    in_zone_keys = [key for key in addresses if in_zone(addresses[key])]
    for province, keys in group_rows(
        in_zone_keys, lambda key: fold(addresses[key].split(",")[-1])
    ).items():
        counts = Counter()
        for key in keys:
            matches = (
                re.match("([0-9]+) - ", entry)
                for entry in industries_by_key.get(key, "").split("; ")
            )
            counts.update({match[1] for match in matches if match} or {""})
        yield from (
            (province, code, count, count / len(keys)) for code, count in counts.items()
        )


def frequent_addresses(tables):
    pairs = {
        (key, fold(row["dia_chi"]))
        for key, rows in rows_by_key(tables).items()
        for row in rows
    }
    counts = Counter(address for _, address in pairs if address)
    return [
        (address, count)
        for address, count in counts.items()
        if count >= 3 and 500 * count >= counts.total()
    ]


def company_identity_groups(tables):
    keys = {
        row["row_id"]: normalize_tax_code(row["ma_so_thue"])
        for row in tables["company_rows"]
    }
    urls = {row["row_id"]: squeeze(row["detail_url"]) for row in tables["company_rows"]}
    links = {
        row_id: [link for link in enumerate((keys[row_id], urls[row_id])) if link[1]]
        for row_id in keys
    }
    for component in find_connected_components(links):
        summary = (
            min(component),
            len(component),
            len({keys[row_id] for row_id in component} - {None}),
        )
        yield from ((row_id, *summary) for row_id in component)


def related_company_groups(tables):
    contacts = {}
    for key, rows in rows_by_key(tables).items():
        phones = [re.sub("[^0-9]", "", row["dien_thoai"] or "") for row in rows]
        emails = [squeeze(row["email"]).lower() for row in rows]
        contacts[key] = {phone for phone in phones if len(phone) >= 8} | {
            email for email in emails if "@" in email
        }
    for component in find_connected_components(contacts):
        summary = min(component), len(component)
        yield from ((key, *summary) for key in component)


def match_uncoded_companies(tables):
    trigrams_by_key = {
        key: trigrams(fold(get_latest_nonempty(rows, "ten_tieng_viet")))
        for key, rows in rows_by_key(tables).items()
    }
    for row in tables["company_rows"]:
        row_trigrams = trigrams(fold(row["ten_tieng_viet"]))
        if row_trigrams and not normalize_tax_code(row["ma_so_thue"]):
            scores = (
                (key, len(row_trigrams & candidate) / len(row_trigrams | candidate))
                for key, candidate in trigrams_by_key.items()
            )
            yield from (
                (row["row_id"], key, score) for key, score in scores if score >= 0.85
            )


def parse_zone(address):
    normalized = re.sub(
        "[\u0300-\u036f]", "", unicodedata.normalize("NFD", address.lower())
    ).replace("đ", "d")
    hits = [
        (
            match.start(),
            -match.end(),
            zone_type,
            normalized[match.end() :].split(",")[0].strip(" ().:-"),
        )
        for zone_type, markers in ZONE_MARKERS.items()
        for marker in markers
        if (match := re.search(rf"\b{marker.replace(' ', ' ?')}\b", normalized))
    ]
    return (
        normalized.split(",")[-1].strip(" ") * ("," in normalized),
        *min(hits, default=(0, 0, "", ""))[2:],
    )


def zone_directory(tables):
    records = [
        (
            key,
            get_latest_nonempty(rows, CLEANED_COLUMNS[0]),
            get_latest_nonempty(rows, "dia_chi"),
        )
        for key, rows in rows_by_key(tables).items()
    ]
    records_by_zone = group_rows(
        [record for record in records if in_zone(record[2])],
        lambda record: parse_zone(record[2]),
    )
    return [
        (*record, *zone, len(members))
        for zone, members in records_by_zone.items()
        for record in members
    ]
