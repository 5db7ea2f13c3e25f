"""HTML tokenization and attribute extraction. These functions do not depend on element nesting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions.entities import decode_entities
from firmsift.functions.expressions import ColumnOrName, head, let
from firmsift.functions.text import matches

# All repeated groups use possessive quantifiers; Java would otherwise recurse per repetition and overflow the stack.
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=/]++|=\s*+{_ATTRIBUTE_VALUE}|/(?!>))*+"
_BARE_TAG = r"(/\p{Alpha}\w*|(?!(?i:script|style))\p{Alpha}\w*)>"  # Fast path for most tags; skips the next two patterns
_RAW_ELEMENT = (
    rf"(?i:(script|style)(?=[\s/>])({_ATTRIBUTES})>.*?(?:</\2(?=[\s/>])[^>]*+>?|\z))"
)
_TAG = rf"(/?\p{{Alpha}}[^\s/>]*+)({_ATTRIBUTES})(/?)>"
_IGNORED = r"!--.*?(?:-->|\z)|[!?][^>]*+>?|/?\p{Alpha}.*"  # Comments, declarations and a truncated final tag
_MARKUP = f"(?s)<(?:{_BARE_TAG}|{_RAW_ELEMENT}|{_TAG}|{_IGNORED})"
# Capture groups: tag name (1, 2 or 4), attributes (3 or 5) and self-closing slash (6).
_NAME_AND_ATTRIBUTES = "$1$2$4$6 $3$5"

# Delimiter for splitting a page into tokens. Existing occurrences in the page are first escaped as entities.
_TOKEN_DELIMITER = "\x01"


def may_contain_tag(html: ColumnOrName, name: str) -> Column:
    """Check whether the page may contain the tag. A cheap prefilter with no false negatives, used to skip parsing."""
    return matches(html, f"<(?i:{re.escape(name)})")


def tokenize(html: ColumnOrName) -> Column:
    """Split HTML into alternating text and markup tokens, starting and ending with a possibly empty text token.

    A start tag is encoded as 'name attributes', with a slash after the name if it is self-closing, an end tag as
    '/name ' and a comment as ' '. A script or style element becomes a single token without its content.
    """
    delimiter, entity = F.lit(_TOKEN_DELIMITER), F.lit(f"&#{ord(_TOKEN_DELIMITER)};")
    escaped = let(
        html,
        lambda page: F.when(
            F.contains(page, delimiter), F.replace(page, delimiter, entity)
        ).otherwise(page),
    )
    return F.split(
        F.regexp_replace(
            escaped,
            _MARKUP,
            f"{_TOKEN_DELIMITER}{_NAME_AND_ATTRIBUTES}{_TOKEN_DELIMITER}",
        ),
        _TOKEN_DELIMITER,
    )


def tag_sequence(tokens_col: str) -> Column:
    """Concatenate the tag names in a token array into one string, with a space after each name."""
    # The final index is deliberately out of bounds, which adds the trailing space after the last name.
    names_expr = f"transform(sequence(1, array_size({tokens_col}), 2), i -> substring_index(get({tokens_col}, i), ' ', 1))"
    return F.array_join(F.expr(names_expr), " ", null_replacement="")


def start_tags(tokens: ColumnOrName, name: str | None = None) -> Column:
    """Return the start tag tokens in document order, optionally filtered by tag name."""
    pattern = rf"(?i)\A{re.escape(name)}/? " if name else r"\A\p{Alpha}"
    return F.filter(tokens, lambda token, i: (i % 2 == 1) & matches(token, pattern))


def tag_name(start_tag: Column) -> Column:
    """Return the lowercase tag name."""
    return F.lower(F.rtrim(F.substring_index(start_tag, " ", 1), F.lit("/")))


def attribute(start_tag: Column, name: str) -> Column:
    """Return the decoded value of the first attribute with this name: '' if it has no value, null if it is missing."""
    name_pattern = rf"{re.escape(name)}(?![^\s/=])"
    # Consume preceding attributes in full so the name cannot match inside one of their values.
    skip_pattern = rf"(?:[\s/]*+(?!{name_pattern})[^\s/][^\s/=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+)*+"
    value_pattern = r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|\S*+)"""
    pattern = (
        rf"(?i)\A\S++{skip_pattern}[\s/]*+{name_pattern}(?:\s*+=\s*+{value_pattern})?"
    )
    return head(
        F.transform(F.regexp_extract_all(start_tag, F.lit(pattern), 1), decode_entities)
    )


def hrefs(tokens: ColumnOrName) -> Column:
    """Return the href of each link that has one, in document order."""
    return F.array_compact(
        F.transform(start_tags(tokens, "a"), lambda tag: attribute(tag, "href"))
    )
