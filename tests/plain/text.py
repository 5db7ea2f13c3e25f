"""Text normalization, pattern matching and row helpers for the reference implementations."""

import re
import unicodedata
from collections import defaultdict

WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
WS = f"[{WHITE_SPACE}]"
MONTH = "02/2026"
ZONE_KEYWORDS = {
    "cong_nghiep": r"c[oô]ng ?nghi[ẹeệ]p",
    "khu_che_xuat": r"khu ?ch[ếe] ?xu[ấa]t",
    "khu_kinh_te": r"khu ?kinh ?t[ếe]",
    "khu_cong_nghe": r"khu ?c[oô]ng ?ngh[eệ]",
    "kcn": r"\bkcn\b",
    "kcnc": r"\bkcnc\b",
    "ccn": r"\bccn\b",
    "kcx": r"\bkcx\b",
    "cn": r"\bcn\b",
    "khu_cn": r"\bkhu ?cn\b",
    "industrial_park": r"\bindustrial ?park\b",
}


def squeeze(text):
    return re.sub(f"{WS}+", " ", text or "").strip(" ")


def clean_text(text):
    return squeeze(unicodedata.normalize("NFC", text or ""))


def fold(text):
    return clean_text(text).lower()


def zone_keywords(address):
    return [
        name
        for name, pattern in ZONE_KEYWORDS.items()
        if re.search(pattern, fold(address))
    ]


def in_zone(address):
    return bool(zone_keywords(address))


def normalize_tax_code(code):
    normalized = re.sub(WS, "", code or "")
    return None if normalized.lower() in ("", "nan") else normalized


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def deduplicate_fetches(fetches):
    return list({fetch["fetch_id"]: fetch for fetch in fetches}.values())


def get_loaded_fetches(fetches):
    return [
        fetch
        for fetch in deduplicate_fetches(fetches)
        if fetch.get("html", fetch.get("body")) is not None
    ]


def newest(fetches):
    return max(
        fetches,
        key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"]),
        default=None,
    )


def add_row_numbers(rows):
    return [(row_no, *row) for row_no, row in enumerate(rows, 1)]


def find_labelled_value(lines, labels, separator_pattern=":"):
    """Return (label, line number, value) for the first label match with a value, or None."""
    for line_no, (line, next_line) in enumerate(
        zip(lines, [*lines[1:], ":"], strict=False), 1
    ):
        for label in labels:
            parts = re.split(
                f"(?i){re.escape(label)} ?{separator_pattern}", line, maxsplit=1
            )
            value = parts[1:] and (
                parts[1].strip(" ") or (":" not in next_line and next_line)
            )
            if value:
                return label, line_no, value
    return None
