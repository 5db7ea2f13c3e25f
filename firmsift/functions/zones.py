"""Detect industrial zone addresses and extract the zone details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName, typed_lit, named_struct
from firmsift.functions.text import (
    comparable,
    has_text,
    matches,
    null_to_empty,
    remove_space,
)

# Patterns for industrial, export-processing, economic and technology zones, with or without accents.
ZONE_PHRASES = {
    "cong_nghiep": r"c[oô]ng\s*nghi[ẹeệ]p",
    "khu_che_xuat": r"khu\s*ch[ếe]\s*xu[ấa]t",
    "khu_kinh_te": r"khu\s*kinh\s*t[ếe]",
    "khu_cong_nghe": r"khu\s*c[oô]ng\s*ngh[eệ]",
}
# Abbreviations and the English term, matched only as whole words.
ZONE_WORDS = {
    "kcn": r"kcn",
    "kcnc": r"kcnc",
    "ccn": r"ccn",
    "kcx": r"kcx",
    "cn": r"cn",
    "khu_cn": r"khu\s*cn",
    "industrial_park": r"industrial\s*park",
}
# Maps each zone kind to the unaccented markers that precede a zone name.
ZONE_MARKERS = {
    "kcn": ("khu cong nghiep", "khu cn", "kcn", "industrial park"),
    "ccn": ("cum cong nghiep", "ccn"),
    "kcx": ("khu che xuat", "kcx"),
    "kkt": ("khu kinh te",),
    "kcnc": ("khu cong nghe cao", "khu cong nghe", "kcnc"),
}
_NAME_TRIM_CHARS = " ().:-"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def whole_word(pattern: str) -> str:
    r"""Build a zero-width regex that matches where `pattern` has no adjacent letter, digit or underscore.

    Avoids \b, whose behavior depends on the Java version.
    """
    # Running the lookahead first skips the more expensive lookbehind at nearly every position.
    return f"(?=(?:{pattern})(?!{_WORD_CHARACTER}))(?<!{_WORD_CHARACTER})"


ZONE_KEYWORDS = ZONE_PHRASES | {
    name: whole_word(pattern) for name, pattern in ZONE_WORDS.items()
}
ZONE_PATTERN = "|".join(
    [*ZONE_PHRASES.values(), whole_word("|".join(ZONE_WORDS.values()))]
)


def is_zone_address(address: ColumnOrName, pattern: str = ZONE_PATTERN) -> Column:
    """Return whether the address, normalized with `comparable`, contains the pattern. False for blank addresses."""
    return has_text(address) & matches(comparable(address), pattern)


def parse_zone(address: ColumnOrName) -> Column:
    """Extract `province`, `zone_kind` and `zone_name` from an address already normalized with `fold_accents`.

    The province is the text after the last comma. The leftmost-longest marker determines the kind; markers match as
    whole words, with or without internal spaces. The name runs from the marker to the next comma. Missing fields
    are returned as ''.
    """
    kind_by_marker = {
        marker: kind for kind, markers in ZONE_MARKERS.items() for marker in markers
    }
    marker_pattern = "|".join(sorted(kind_by_marker, key=len, reverse=True)).replace(
        " ", " ?"
    )
    pattern = f"(?<!{_WORD_CHARACTER})({marker_pattern})(?!{_WORD_CHARACTER})([^,]*)"
    kind_lookup = typed_lit(
        {marker.replace(" ", ""): kind for marker, kind in kind_by_marker.items()},
        "map<string, string>",
    )
    return named_struct(
        province=F.trim(F.regexp_extract(address, r",([^,]*+)\z", 1)),
        zone_kind=null_to_empty(
            F.try_element_at(
                kind_lookup, remove_space(F.regexp_extract(address, pattern, 1))
            )
        ),
        zone_name=F.btrim(
            F.regexp_extract(address, pattern, 2), F.lit(_NAME_TRIM_CHARS)
        ),
    )
