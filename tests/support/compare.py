"""Compare results as multisets of rows. Floats use a small relative tolerance; other values must match exactly."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path
from types import SimpleNamespace

import duckdb
from pyarrow import parquet
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet source tables that can be read as Python rows or queried with DuckDB."""

    folder: str

    def rows(self, name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in parquet.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def sql(self, text: str) -> tuple[list[str], list[tuple]]:
        with duckdb.connect() as connection:
            for path in Path(self.folder).glob("*.parquet"):
                if path.stem in text:
                    files = f"{path}/*.parquet" if path.is_dir() else path
                    connection.execute(
                        f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                    )
            result = connection.sql(text)
            return list(result.columns), result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    row_counts = f"{len(actual)} and {len(expected)} rows"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"found {actual_row!r:.600}\nwanted {expected_row!r:.600}\n{row_counts}"
    assert len(actual) == len(
        expected
    ), f"left over: {(actual[len(expected):] or expected[len(actual):])[:3]}"


def assert_matches_sql(result: DataFrame, tables: Tables, sql: str) -> None:
    columns, rows = tables.sql(sql)
    assert result.columns == columns
    assert_same_rows(result, rows)


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "float" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(
        (math.isnan(value), value) for value in row if isinstance(value, float)
    )


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, tuple | list) and isinstance(wanted, tuple | list):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
