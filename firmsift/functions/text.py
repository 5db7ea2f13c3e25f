"""Text cleaning functions. Whitespace always means Unicode whitespace, including the no-break space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions.expressions import ColumnOrName

SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
_INLINE_SPACE = r"[\t\p{Zs}]"
# LF, VT, FF, CR, U+0085, U+2028, U+2029 (all matched by \v) and the separators U+001C to U+001E.
_LINE_BREAK = r"[\v\x1c-\x1e]"
# Matches any character outside the Latin ranges, which include precomposed letters and common symbols.
_NFC_CANDIDATE_PATTERN = r"[^\x00-\u02ff\u1e00-\u1eff]"
_NORMALIZER = "com.ibm.icu.text.Normalizer"
_REPLACEMENT_CHARACTER = "\ufffd"


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the Java regex matches anywhere in the text."""
    return F.rlike(text, F.lit(pattern))


def has_text(text: ColumnOrName) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return matches(null_to_empty(text), _NOT_SPACE)


def normalize_space(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result. Null becomes ''."""
    return F.trim(_collapse_whitespace(null_to_empty(text), SPACE))


def strip_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.regexp_extract(text, f"(?s){_NOT_SPACE}(?:.*{_NOT_SPACE})?", 0)


def remove_space(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, f"{SPACE}+", "")


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize the text to Unicode NFC. Null becomes ''.

    Spark has no built-in for this but bundles ICU, so normalization runs in the JVM. Spark allows `java_method` in
    a projection or filter but not inside an aggregate, so add the result as a column before aggregating.
    """
    composed = F.java_method(F.lit(_NORMALIZER), F.lit("compose"), text, F.lit(False))
    return F.when(matches(text, _NFC_CANDIDATE_PATTERN), composed).otherwise(
        null_to_empty(text)
    )


def clean_text(text: ColumnOrName) -> Column:
    """Apply NFC and whitespace normalization, preserving case."""
    return normalize_space(normalize_nfc(text))


def comparable(text: ColumnOrName) -> Column:
    """Return a comparison key with case, Unicode form and whitespace normalized."""
    return F.lower(clean_text(text))


def fold_accents(text: ColumnOrName) -> Column:
    """Lowercase, strip NFD combining marks (U+0300 to U+036F) and replace 'đ' with 'd'. Null becomes ''."""
    decomposed = F.java_method(
        F.lit(_NORMALIZER),
        F.lit("decompose"),
        F.lower(null_to_empty(text)),
        F.lit(False),
    )
    return _replace(F.regexp_replace(decomposed, r"[\u0300-\u036f]+", ""), "đ", "d")


def split_lines(text: ColumnOrName) -> Column:
    """Split the text into non-empty, whitespace-normalized lines."""
    lines = F.split(_collapse_whitespace(text, _INLINE_SPACE), _LINE_BREAK)
    return F.array_remove(F.transform(lines, lambda line: F.trim(line)), "")


def escape_regex(text: ColumnOrName) -> Column:
    """Escape the text so that it matches literally in a regex."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, dropping invalid byte sequences.

    Spark replaces invalid bytes with U+FFFD, which is then removed. Any U+FFFD already in the input is escaped
    first to preserve it.
    """
    raw = (F.col(data) if isinstance(data, str) else data).cast("string")
    escaped = _replace(_replace(raw, "~", "~0"), _REPLACEMENT_CHARACTER, "~1")
    valid = _replace(F.make_valid_utf8(escaped), _REPLACEMENT_CHARACTER, "")
    restored = _replace(_replace(valid, "~1", _REPLACEMENT_CHARACTER), "~0", "~")
    return F.coalesce(F.try_validate_utf8(raw), restored)


def _collapse_whitespace(text: ColumnOrName, space_pattern: str) -> Column:
    """Collapse each run of `space_pattern` to one space. Skipping single plain spaces avoids most replacements."""
    return F.regexp_replace(text, f"{space_pattern}(?:{space_pattern}+|(?<! ))", " ")


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
