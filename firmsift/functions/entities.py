"""Decoding of HTML character entities such as &amp;, &#7879; and &#x1EC7;."""

from __future__ import annotations

import html
from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmsift.functions.expressions import typed_lit, let

_ENTITY_PATTERN = r"&(?:#[0-9]++|#[xX]\p{XDigit}++|\p{Alnum}++);"
_NAMED_ENTITIES = {f"&{name};": chr(code) for name, code in name2codepoint.items()}
# Browsers interpret code points 128 to 159 as Windows-1252, and 0 as U+FFFD.
_REMAPPED_CODE_POINTS = {
    str(code): html.unescape(f"&#{code};") for code in (0, *range(128, 160))
}


def decode_entities(text: Column) -> Column:
    """Decode decimal, hexadecimal and HTML 4 named entities in a single pass. Unknown names are left unchanged.

    `text` is evaluated several times, so it should be a column reference or a lambda argument.
    """
    segments = F.split(text, _ENTITY_PATTERN)
    characters = F.transform(
        F.regexp_extract_all(text, F.lit(_ENTITY_PATTERN), 0), _decode_entity
    )
    decoded = F.array_join(
        F.zip_with(
            segments, characters, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )
    return F.coalesce(F.when(F.contains(text, F.lit("&")), decoded), text)


def _decode_entity(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, r"#0*([0-9]{1,7});", 1)
    hexadecimal = F.conv(
        F.regexp_extract(entity, r"#[xX]0*(\p{XDigit}{1,6});", 1), 16, 10
    )
    decoded_numeric = let(F.coalesce(hexadecimal, decimal), _decode_numeric_entity)
    return F.coalesce(
        F.when(F.startswith(entity, F.lit("&#")), decoded_numeric),
        F.try_element_at(typed_lit(_NAMED_ENTITIES, "map<string,string>"), entity),
        entity,
    )


def _decode_numeric_entity(number: Column) -> Column:
    code_point = number.try_cast("int")
    is_valid = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte order mark so the decoder does not consume a literal U+FEFF as the BOM.
    character = F.decode(F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32")
    remapped = F.try_element_at(
        typed_lit(_REMAPPED_CODE_POINTS, "map<string,string>"), number
    )
    return F.coalesce(remapped, F.when(is_valid, character), F.lit("\ufffd"))
