"""Scraping HTML with column expressions.

The case of tag and attribute names, the kind of quotes and the order of attributes do not matter, and
broken markup gives fewer matches rather than an error. Repeats in the patterns are possessive, which
keeps Java's regular expressions from recursing once per character on long pages, and a tag that is never
finished ends at the next `<`, so that a page full of them is not searched to its end for each.
"""

from __future__ import annotations

import json
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.text import bind

_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = r"""[\s/]*+[^\s/<>][^\s/<>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s<>]*+))?+"""
_TAG_END = rf"(?:{_ATTRIBUTE})*+[\s/]*+>"
_ENTITY = r"&(?:#[0-9]++|#[xX]\p{XDigit}++|[A-Za-z][A-Za-z0-9]*+);"
_LIST_PARSER_STATE_TYPE = (
    "struct<stack: array<int>, spans: array<struct<first: int, length: int>>>"
)

# The entities that nearly all pages use. A map is searched from its start, so they come first.
_COMMON_ENTITIES = ("amp;", "quot;", "lt;", "gt;", "nbsp;", "apos;")


def _attribute_prefix_pattern(attribute_name: str) -> str:
    """From the end of a tag's name to the start of the value of its first attribute of this name."""
    return rf"(?:(?![\s/]*+{attribute_name}[\s/>=]){_ATTRIBUTE})*+[\s/]*+{attribute_name}\s*+=\s*+"


def _attribute_value_pattern(attribute_name: str) -> str:
    """Like `_before_value`, and on through the value, which is captured without its quotes."""
    return (
        _attribute_prefix_pattern(attribute_name)
        + r"""["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    )


def _opening_tag_pattern(tag: str, css_class: str | None = None) -> str:
    if css_class is None:
        return f"<{tag}{_NAME_END}{_TAG_END}"
    word = rf"(?-i:\Q{css_class}\E)"
    classes = rf"""(?:"(?:[^"]*\s)?{word}[\s"]|'(?:[^']*\s)?{word}[\s']|{word}[\s>])"""
    return (
        f"<{tag}{_NAME_END}(?={_attribute_prefix_pattern('class')}{classes}){_TAG_END}"
    )


def _first_match(text: Column, pattern: str) -> Column:
    """The first group of the first match. Unlike `regexp_extract`, no match gives null."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def strip_comments_and_scripts(page: Column) -> Column:
    """A page without its comments and scripts. One that is never closed runs to the end of the page."""
    return F.regexp_replace(
        page, rf"(?is)<(?:!--.*?(?:-->|\z)|script{_NAME_END}.*?(?:</script\s*>|\z))", ""
    )


def inner_html(markup: Column, tag: str, css_class: str | None = None) -> Column:
    """The content of the first element with this tag and class; null if there is none or it is never closed.

    Elements of the same tag may nest in it to any depth. If they leave it no closing tag, it ends at the first.
    """
    element = F.regexp_extract(
        markup, rf"(?is){_opening_tag_pattern(tag, css_class)}.*+", 0
    )

    def take_part(walk: Column, part: Column) -> Column:
        n_open = (
            walk["n_open"] + F.regexp_count(part, F.lit(rf"(?i)<{tag}{_NAME_END}")) - 1
        )
        taken = F.struct(n_open.alias("n_open"), (walk["n_parts"] + 1).alias("n_parts"))
        return F.when((walk["n_open"] > 0) | (walk["n_parts"] == 0), taken).otherwise(
            walk
        )

    def content(parts: Column) -> Column:
        """Every part but the first starts with a closing tag."""
        start = F.expr("struct(0 AS n_open, 0 AS n_parts)")
        n_parts = F.aggregate(
            parts,
            start,
            take_part,
            lambda walk: F.nullif(walk["n_parts"], F.size(parts)),
        )
        own = F.array_join(F.slice(parts, 1, F.coalesce(n_parts, F.lit(1))), "")
        return F.when(
            F.size(parts) > 1,
            F.regexp_replace(own, rf"(?i)\A{_opening_tag_pattern(tag)}", ""),
        )

    return bind(F.split(element, rf"(?i)(?=</{tag}\s*>)"), content)


def extract_list_items(markup: Column, css_class: str) -> Column:
    """The `li` elements of a class that have their own closing tag, each with its opening tag and content.

    An item may hold lists of other items to any depth. One that runs into its next sibling or the end of its list
    was never closed. The page is split at its list tags once, and a stack holds what is open, innermost first: -1
    for a list, the number of its piece for a wanted item and 0 for any other.
    """

    def read_piece(walk: Column, piece: Column) -> Column:
        stack = walk["stack"]
        number = piece["number"]
        text = piece["text"]
        item_at = F.array_position(F.transform(stack, lambda entry: entry >= 0), True)
        list_at = F.array_position(stack, -1)
        innermost = F.get(stack, item_at.cast("int") - 1)
        is_item_end = text.rlike(r"(?i)\A</li")
        entry = F.when(
            text.rlike(rf"(?i)\A{_opening_tag_pattern('li', css_class)}"), number
        ).otherwise(0)

        def below(position: Column) -> Column:
            return F.slice(stack, position.cast("int") + 1, F.size(stack))

        stack_after = (
            F.when(is_item_end, below(item_at))
            .when(
                text.startswith("</"),
                below(F.when(list_at > 0, list_at).otherwise(F.size(stack))),
            )
            .when(text.rlike(r"(?i)\A<li"), F.array_prepend(below(item_at == 1), entry))
            .otherwise(F.array_prepend(stack, -1))
        )
        span = F.struct(innermost.alias("first"), (number - innermost).alias("length"))
        spans = F.when(
            is_item_end & (innermost > 0), F.array_append(walk["spans"], span)
        ).otherwise(walk["spans"])
        return F.struct(stack_after.alias("stack"), spans.alias("spans"))

    def items(pieces: Column) -> Column:
        numbered = F.transform(
            pieces,
            lambda text, index: F.struct(
                text.alias("text"), (index + 1).alias("number")
            ),
        )
        start = F.struct(F.array(), F.array()).cast(_LIST_PARSER_STATE_TYPE)
        spans = F.sort_array(F.aggregate(numbered, start, read_piece)["spans"])
        return F.transform(
            spans,
            lambda span: F.array_join(
                F.slice(pieces, span["first"], span["length"]), ""
            ),
        )

    return bind(F.split(markup, rf"(?i)(?=</?(?:li|[uo]l){_NAME_END})"), items)


def extract_attribute(element: Column, name: str) -> Column:
    """An attribute of the tag with which `element` starts, entities not yet decoded; null if absent."""
    return _first_match(element, rf"(?i)\A<[^\s/>]++{_attribute_value_pattern(name)}")


def links(markup: Column) -> Column:
    """The decoded `href` of every opening `a` tag, in order and with repeats."""
    written = F.regexp_extract_all(
        markup,
        F.lit(rf"(?i)<a{_NAME_END}(?={_attribute_value_pattern('href')}){_TAG_END}"),
        1,
    )
    return F.transform(written, decode_entities)


def strip_tags(markup: Column) -> Column:
    return F.regexp_replace(markup, rf"</?[A-Za-z][^\s/<>]*+{_TAG_END}", "")


def collapse_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def decode_entities(text: Column) -> Column:
    """`text` with each named or numeric entity replaced, once, by its character. Unknown names stay."""

    def decode(piece: Column) -> Column:
        named = F.coalesce(
            F.from_json(F.lit(_build_entity_lookup_json()), "map<string,string>")[
                piece
            ],
            piece,
        )
        entity = F.when(
            piece.startswith("&#"), _decode_numeric_entity(piece)
        ).otherwise(named)
        return F.when(piece.startswith("&") & piece.endswith(";"), entity).otherwise(
            piece
        )

    def decode_all(whole: Column) -> Column:
        pieces = F.regexp_extract_all(whole, F.lit(f"{_ENTITY}|[^&]++|&"), 0)
        return F.when(
            whole.contains("&"), F.array_join(F.transform(pieces, decode), "")
        ).otherwise(whole)

    return bind(text, decode_all)


@cache
def _build_entity_lookup_json() -> str:
    names = [*_COMMON_ENTITIES, *(name for name in html5 if name.endswith(";"))]
    return json.dumps(
        {f"&{name}": html5[name] for name in names}, separators=(",", ":")
    )


def _decode_numeric_entity(entity: Column) -> Column:
    def character(code: Column) -> Column:
        is_character = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        # Browsers read the control codes 128 to 159 as the Windows characters with those numbers.
        windows = "".join(
            bytes([byte]).decode("cp1252", "ignore") or chr(byte)
            for byte in range(128, 160)
        )
        return (
            F.when(code.between(128, 159), F.substring(F.lit(windows), code - 127, 1))
            .when(
                is_character, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
            )
            .otherwise("\ufffd")
        )

    decimal = F.regexp_extract(entity, r"#0*([0-9]{1,7});", 1).try_cast("int")
    hexadecimal = F.conv(
        F.regexp_extract(entity, r"#[xX]0*(\p{XDigit}{1,6});", 1), 16, 10
    ).try_cast("int")
    return bind(F.coalesce(decimal, hexadecimal), character)
