"""A character-by-character HTML parser that builds an element tree."""

import html
import re
import string
from dataclasses import dataclass, field
from functools import cache
from html.entities import name2codepoint

from tests.plain.text import WHITE_SPACE, squeeze

VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
ASCII_WHITESPACE = " \t\n\v\f\r"


@dataclass(eq=False)
class Element:
    tag: str | None
    attributes: dict
    parent: "Element | None"
    children: list = field(default_factory=list)

    def find_all(self, *tags):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                matches += [child] * (not tags or child.tag in tags) + child.find_all(
                    *tags
                )
        return matches

    def held_pieces(self):
        for child in self.children:
            yield from (
                child.held_pieces() if isinstance(child, Element) else [(self, child)]
            )

    def pieces(self):
        return [text_node for _, text_node in self.held_pieces()]

    def text(self, separator=" "):
        return squeeze(separator.join(self.pieces()))

    def verbatim(self):
        return " ".join(
            filter(None, (text_node.strip(WHITE_SPACE) for text_node in self.pieces()))
        )

    def first_text(self, tag):
        return next((element.text() for element in self.find_all(tag)), None)

    def later_siblings(self):
        siblings = (
            [child for child in self.parent.children if isinstance(child, Element)]
            if self.parent
            else [self]
        )
        return siblings[siblings.index(self) + 1 :]

    def links(self):
        return [link for link in self.find_all("a") if "href" in link.attributes]

    def lines(self):
        raw_lines = (
            line for text_node in self.pieces() for line in text_node.splitlines()
        )
        return list(filter(None, map(squeeze, raw_lines)))


def unescape(text):
    def decode_entity(match):
        decimal, hexadecimal, name = match.groups()
        if name:
            return chr(name2codepoint[name]) if name in name2codepoint else match[0]
        codepoint = int(decimal) if decimal else int(hexadecimal, 16)
        is_special = (
            codepoint == 0
            or 128 <= codepoint < 160
            or 0xD800 <= codepoint <= 0xDFFF
            or codepoint > 0x10FFFF
        )
        return html.unescape(match[0]) if is_special else chr(codepoint)

    return re.sub(
        r"&(?:#([0-9]+)|#[xX]([0-9a-fA-F]+)|([A-Za-z0-9]+));", decode_entity, text
    )


def skip_while(source, pos, predicate):
    """Return the first index from `pos` whose character fails `predicate`. Raises IndexError at end of input."""
    while predicate(source[pos]):
        pos += 1
    return pos


def read_tag(source, pos):
    """Parse the tag whose name starts at `pos` into (name, attributes, self-closing flag, end offset)."""
    end = skip_while(source, pos, lambda char: char not in ASCII_WHITESPACE + "/>")
    name = source[pos:end].lower()
    attributes = {}
    pos = end
    while True:
        start = skip_while(source, pos, lambda char: char in ASCII_WHITESPACE + "/")
        if source[start] == ">":
            return name, attributes, start > pos and source[start - 1] == "/", start + 1
        pos = skip_while(
            source, start, lambda char: char not in ASCII_WHITESPACE + "/>="
        )
        attribute, value = source[start:pos].lower(), ""
        equals_pos = skip_while(source, pos, ASCII_WHITESPACE.__contains__)
        if source[equals_pos] == "=":
            start = skip_while(source, equals_pos + 1, ASCII_WHITESPACE.__contains__)
            if source[start] in "'\"":
                pos = skip_while(source, start + 1, source[start].__ne__) + 1
                value = source[start + 1 : pos - 1]
            else:
                pos = skip_while(
                    source, start, lambda char: char not in ASCII_WHITESPACE + ">"
                )
                value = source[start:pos]
        attributes.setdefault(attribute, unescape(value))


def iter_parse_events(source):
    text, pos = "", 0
    try:
        while pos < len(source):
            is_end = source.startswith("</", pos)
            is_tag = source[pos] == "<" and source[pos + 1 + is_end :][:1] in tuple(
                string.ascii_letters
            )
            if not is_tag and not source.startswith(("<!", "<?"), pos):
                text, pos = text + source[pos], pos + 1
                continue
            yield "text", text
            text = ""
            if not is_tag:
                opening, closing = (
                    ("<!--", "-->") if source.startswith("<!--", pos) else ("<", ">")
                )
                pos = source.index(closing, pos + len(opening)) + len(closing)
                continue
            name, attributes, self_closing, pos = read_tag(source, pos + 1 + is_end)
            is_raw = name in ("script", "style") and not self_closing and not is_end
            yield (
                ("end", name)
                if is_end
                else (
                    "start",
                    (name, attributes, self_closing or is_raw or name in VOID_ELEMENTS),
                )
            )
            if is_raw:
                closing_tag = re.compile(
                    f"</{name}[{ASCII_WHITESPACE}/>]", re.IGNORECASE
                ).search(source, pos)
                pos = (
                    source.index(">", closing_tag.start()) + 1
                    if closing_tag
                    else len(source)
                )
    except (IndexError, ValueError):
        return
    yield "text", text


@cache
def parse(source):
    stack = [Element(None, {}, None)]
    for event_type, value in iter_parse_events(source):
        open_tags = [element.tag for element in stack]
        if event_type == "start":
            name, attributes, is_leaf = value
            stack[-1].children.append(Element(name, attributes, stack[-1]))
            stack += [] if is_leaf else stack[-1].children[-1:]
        elif event_type == "end" and value in open_tags:
            del stack[len(stack) - 1 - open_tags[::-1].index(value) :]
        elif event_type == "text" and value and "template" not in open_tags:
            stack[-1].children.append(unescape(value))
    return stack[0]
