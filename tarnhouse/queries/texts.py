"""Loaders for the SQL files packaged with the queries."""

from __future__ import annotations

from importlib import resources
from string import Template

from tarnhouse.functions.text import quote_name


def _read_sql_resource(folder: str, name: str) -> str:
    return (resources.files(__package__) / folder / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def statement(name: str, **databases: str) -> str:
    """Load Spark SQL from `statements`, replacing each `$name` placeholder in `databases` with a quoted identifier."""
    quoted_names = {
        placeholder: quote_name(database) for placeholder, database in databases.items()
    }
    return Template(_read_sql_resource("statements", name)).safe_substitute(
        quoted_names
    )


def read_expected_sql(name: str) -> str:
    """Load the reference DuckDB SQL from `expected`. Tests run it on the source tables to verify a query's result."""
    return _read_sql_resource("expected", name)
