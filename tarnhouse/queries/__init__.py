"""Predefined queries. Each takes a session and `sf_dir`, a folder of source tables, and returns a DataFrame.

Queries that ingest or promote data use an isolated scratch lake, so they are safe to run at any time.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingest",
    "promote",
    "files",
    "documents",
    "web",
    "catalog",
    "research",
    "streams",
    "sql",
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions from all topic modules, keyed by name."""
    return {
        name: function
        for topic in TOPICS
        for name, function in inspect.getmembers(
            import_module(f"{__name__}.{topic}"), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
