"""Helpers for strings and column names."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote `name` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Return the top-level column with exactly this name, even if it contains dots."""
    return F.col(quote_name(name))


def distinct_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Make column names unique by appending underscores. Like Spark, this compares names case-insensitively."""
    seen = {name.lower() for name in taken}
    unique_names = []
    for name in names:
        while not name or name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def label(text: Column) -> Column:
    """Normalize a free-text label for comparison by trimming and lowercasing it."""
    return F.lower(F.trim(text))


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes, stripping one leading byte order mark (BOM). Invalid sequences become U+FFFD."""
    has_bom = F.substring(content, 1, len(BOM_UTF8)) == F.lit(BOM_UTF8)
    without_bom = F.when(
        has_bom, F.substr(content, F.lit(len(BOM_UTF8) + 1))
    ).otherwise(content)
    return F.make_valid_utf8(without_bom.cast("string"))
