"""Parse stored HTML pages into tokens, elements, text lines and links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmsift.functions import elements, markup
from firmsift.functions.entities import decode_entities
from firmsift.functions.expressions import ColumnOrName, let, named_struct
from firmsift.functions.nesting import element_tree
from firmsift.functions.text import matches, split_lines
from firmsift.operators.rows import compute_once

PARSED_COLUMNS = ("tokens", "elements", "holders", "pieces")

_TAG_NAME_END = r"(?![A-Za-z0-9-])"
# Markup token patterns in match priority order. Anything that matches none of them is text.
_SOURCE_TOKEN_PATTERNS = {
    "comment": r"<!--.*?-->",
    "raw": "|".join(
        f"(?i:<{name}{_TAG_NAME_END}[^>]*+>.*?</{name}{_TAG_NAME_END}[^>]*+>)"
        for name in ("script", "style")
    ),
    "decl": r"<[!?][^>]*+>",
    "close": r"</[A-Za-z][^>]*+>",
    "open": r"<[A-Za-z][^>]*+>",
}
_SOURCE_TEXT_PATTERN = r"(?:[^<]++|<(?![!?]|/?[A-Za-z])|<[^>]*+\z)++"
# For tokens that may be very long: maps a zero-width match inside the opening delimiter to the closing pattern.
_CLOSERS_BY_OPENER = {"(?<=<!)(?=--)": "-->"} | {
    f"(?i)(?<=<s)(?={name[1:]})": f"(?i:</{name}{_TAG_NAME_END})"
    for name in ("script", "style")
}
_MAX_UNCHECKED_OPENERS = 16
_ESCAPE = "\x01"
_ESCAPED = "\x01\x02"
_BREAK = "\x01\x03"


def parse_pages(pages: DataFrame, html: ColumnOrName = "html") -> DataFrame:
    """Add the `PARSED_COLUMNS` used by `firmsift.functions.elements`. They are null when the HTML is null.

    `pieces` holds the decoded text between tags, with '' for hidden text. Each page is parsed within its own row,
    so there is no shuffle.
    """
    tree = element_tree(markup.tag_sequence("tokens"))
    return compute_once(
        compute_once(pages, tokens=markup.tokenize(html)),
        elements=tree["elements"],
        holders=tree["holders"],
        pieces=F.transform(_extract_text_pieces(tree["holders"]), decode_entities),
    )


def parse_text(pages: DataFrame, html: ColumnOrName = "html") -> DataFrame:
    """Add only the `tokens` and `pieces` columns of `parse_pages`.

    The element tree is built only for pages with a <template>, whose text is hidden.
    """
    tokenized_df = compute_once(
        pages,
        tokens=markup.tokenize(html),
        has_template=markup.may_contain_tag(html, "template"),
    )
    text_parents = element_tree(
        F.when(F.col("has_template"), markup.tag_sequence("tokens"))
    )["holders"]
    visible_text = F.coalesce(
        _extract_text_pieces(text_parents),
        F.filter("tokens", lambda _, index: index % 2 == 0),
    )
    return compute_once(
        tokenized_df, pieces=F.transform(visible_text, decode_entities)
    ).drop("has_template")


def with_lines(parsed_df: DataFrame) -> DataFrame:
    """Add `lines` to parsed pages: the visible text, with a new line at every tag."""
    return compute_once(parsed_df, lines=split_lines(elements.page_text()))


def tokenize_source(pages: DataFrame, page_id: str = "page_id") -> DataFrame:
    """Return one row per tag, comment or text span. Lossless: concatenating tokens by `pos` reconstructs the page."""
    pattern = F.lit(
        "(?s)" + "|".join([_SOURCE_TEXT_PATTERN, *_SOURCE_TOKEN_PATTERNS.values()])
    )
    escaped_tokens = F.regexp_extract_all(_escape_unclosed_openers("html"), pattern, 0)
    unescaped_token = F.replace(
        F.replace("token", F.lit(_BREAK)), F.lit(_ESCAPED), F.lit(_ESCAPE)
    )
    tokens = pages.select(
        page_id, F.posexplode(escaped_tokens).alias("index", "token")
    ).withColumn("token", unescaped_token)
    kind = F.when(~F.startswith("token", F.lit("<")), "text")
    for name, pattern in _SOURCE_TOKEN_PATTERNS.items():
        kind = kind.when(matches("token", rf"(?s)\A(?:{pattern})"), name)
    return tokens.withColumn("kind", kind.otherwise("text")).selectExpr(
        page_id,
        "index + 1 AS pos",
        "kind",
        "if(kind IN ('open', 'close', 'raw'), lower(regexp_extract(token, '[A-Za-z0-9-]+', 0)), NULL) AS tag",
        "token",
    )


def extract_page_links(pages: DataFrame, page_id: str = "page_id") -> DataFrame:
    """Return one row per link that has an href, with its anchor text and parent tag."""
    links = F.transform(
        elements.anchors(),
        lambda link, index: named_struct(
            link_no=index + 1,
            href=link["href"],
            anchor_text=elements.text_of(link["element"]),
            parent_tag=elements.parent_of(link["element"])["tag"],
        ),
    )
    return parse_pages(pages).select(page_id, F.inline(links))


def _extract_text_pieces(text_parents: Column) -> Column:
    return F.transform(
        text_parents,
        lambda parent, index: F.nvl2(parent, F.get("tokens", 2 * index), F.lit("")),
    )


def _escape_unclosed_openers(html: ColumnOrName) -> Column:
    """Escape the HTML and insert `_BREAK` into each opening delimiter after the last closing delimiter of its type.

    Otherwise, each one would make the regex scan to the end of the page. Pages with few opening delimiters are only
    escaped, since the check is not worth its cost.
    """

    def escape_openers(page: Column, open_pattern: str, close_pattern: str) -> Column:
        def escape_suffix(prefix: Column, source: Column) -> Column:
            return F.concat(
                prefix,
                F.regexp_replace(
                    F.substr(source, F.length(prefix) + 1), open_pattern, _BREAK
                ),
            )

        def extract_closed_prefix(source: Column) -> Column:
            return F.regexp_extract(
                F.regexp_extract(source, r"(?s)\A.*>", 0),
                rf"(?s)\A.*{close_pattern}",
                0,
            )

        return let(
            page,
            lambda source: let(
                extract_closed_prefix(source),
                lambda prefix: escape_suffix(prefix, source),
            ),
        )

    page = escaped = F.replace(html, F.lit(_ESCAPE), F.lit(_ESCAPED))
    for open_pattern, close_pattern in _CLOSERS_BY_OPENER.items():
        page = escape_openers(page, open_pattern, close_pattern)
    return F.when(
        F.regexp_count(html, F.lit("<(?i:!--|script|style)")) > _MAX_UNCHECKED_OPENERS,
        page,
    ).otherwise(escaped)
