"""Regex-based URL parsing. `parse_url` fails on the spaces and accented characters found in real-world links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.text import empty_as_null, is_full_match

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*://"
_ORIGIN = rf"{_SCHEME}[^/?#]+"
_HOST = rf"\A{_SCHEME}(?:[^/?#]*@)?\[?+((?<=\[)[^\]/?#]*|[^/?#:]*)"


def host(url: Column) -> Column:
    """Return the lowercase host without user info, port or IPv6 brackets, or null if the URL has no host."""
    return empty_as_null(F.lower(F.regexp_extract(url, _HOST, 1)))


def strip_fragment(url: Column) -> Column:
    return F.substring_index(url, "#", 1)


def is_http_url(url: Column) -> Column:
    return url.rlike(r"\Ahttps?://")


def is_home_page(url: Column) -> Column:
    """Check whether the URL consists of an origin followed by a single slash."""
    return is_full_match(url, f"{_ORIGIN}/")


def resolve_url(link: Column, page_url: Column) -> Column:
    """Resolve a root-relative link against the page's origin, leaving other links unchanged."""
    origin = F.regexp_extract(page_url, rf"\A{_ORIGIN}", 0)
    return F.when(link.rlike(r"\A/(?!/)"), F.concat(origin, link)).otherwise(link)
