"""Pretty-print JSON strings.

Spark only supports its own two-space indentation, and parsing and reserializing would alter long numbers
and drop duplicate keys. This module uses a small Arrow UDF that changes only whitespace.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

INDENT = " " * 4

_NAME_OR_SCALAR = re.compile(r'("[^"\\]*+(?:\\.[^"\\]*+)*+"|[^\s{}\[\],:"]++)')
_PUNCTUATION = re.compile(r"\{\s*\}|\[\s*\]|\S")


def pretty_print_json(text: Column) -> Column:
    """Pretty-print a column of valid, non-null JSON strings with four-space indentation."""

    @F.arrow_udf(StringType())
    def indent_json(json_strings: pa.Array) -> pa.Array:
        return pa.array(indent_json_strings(json_strings.to_pylist()), pa.string())

    return indent_json(text)


def indent_json_strings(json_strings: Iterable[str]) -> Iterator[str]:
    """Yield each valid JSON string with one member or element per line, preserving values verbatim."""
    # Documents from the same API share a few structures, so cache the formatting for each structure.
    format_separators = cache(_format_separators)
    for text in json_strings:
        tokens = _NAME_OR_SCALAR.split(text)
        tokens[::2] = format_separators(tuple(tokens[::2]))
        yield "".join(tokens)


def _format_separators(gaps: tuple[str, ...]) -> list[str]:
    """Add line breaks and indentation to the punctuation between a document's keys and scalar values."""
    depth = 0

    def format_token(token: str) -> str:
        nonlocal depth
        if token in ("}", "]"):
            depth -= 1
            return f"\n{INDENT * depth}{token}"
        if token in ("{", "[", ","):
            depth += token != ","
            return f"{token}\n{INDENT * depth}"
        return ": " if token == ":" else token[0] + token[-1]

    return ["".join(map(format_token, _PUNCTUATION.findall(gap))) for gap in gaps]
