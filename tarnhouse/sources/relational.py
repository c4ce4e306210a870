"""Parallel, partitioned reads of query results from a relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.catalog.tables import run_sql


class Database(Protocol):
    def read(self, query: str, partitioning: RangePartitioning | None) -> DataFrame:
        """Return the result of `query`. Connection-based databases open one connection per partition."""


@dataclass(frozen=True)
class JdbcDatabase:
    """A database accessed over JDBC. `properties` are Spark's JDBC options, such as `user` and `password`.

    Each partition is read in a separate transaction, so use a static replica or snapshot for consistent results.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, query: str, partitioning: RangePartitioning | None) -> DataFrame:
        predicates = ["1 = 1"]
        if partitioning:
            bounds_query = f"SELECT MIN({partitioning.column}) AS lowest, MAX({partitioning.column}) AS highest FROM ({query}\n) r"
            lower, upper = partitioning.bounds or self.read(bounds_query, None).first()
            predicates = partitioning.conditions(int(lower or 0), int(upper or 0))
        # Without a fetch size, some databases return an entire partition at once.
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, f"({query}\n) q", predicates=predicates, properties=properties
        )


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the Spark catalog, such as a mounted snapshot of an operational database.

    Spark already reads its files in parallel, so the query runs once and range partitioning is ignored.
    """

    spark: SparkSession
    name: str

    def read(self, query: str, partitioning: RangePartitioning | None) -> DataFrame:
        return run_sql(self.spark, self.name, query)


@dataclass(frozen=True)
class RangePartitioning:
    """Partitioning of a query result into `n_ranges` equal-width ranges of an integer `column`.

    `bounds` only determine the partition boundaries, so nulls and out-of-range values are still read. If omitted,
    the bounds are queried from the database. For skewed data, `split_by` names an integer column whose value
    modulo `n_splits` divides each range into subpartitions.
    """

    column: str
    n_ranges: int
    bounds: tuple[int, int] | None = None
    split_by: str | None = None
    n_splits: int = 1

    def conditions(self, lower: int, upper: int) -> list[str]:
        """Return one SQL predicate per partition. Every row matches exactly one."""
        boundaries = sorted(
            {
                lower + (upper - lower + 1) * i // self.n_ranges
                for i in range(self.n_ranges)
            }
            - {lower}
        )
        ranges = ["1 = 1"]
        if boundaries:
            inner_ranges = [
                f"{self.column} >= {start} AND {self.column} < {end}"
                for start, end in pairwise(boundaries)
            ]
            ranges = [
                f"({self.column} < {boundaries[0]} OR {self.column} IS NULL)",
                *inner_ranges,
                f"{self.column} >= {boundaries[-1]}",
            ]
        if self.split_by is None:
            return ranges
        remainder = f"ABS(MOD(COALESCE({self.split_by}, 0), {self.n_splits}))"
        return [
            f"{predicate} AND {remainder} = {split}"
            for predicate in ranges
            for split in range(self.n_splits)
        ]


def read_query(
    database: Database, query: str, partitioning: RangePartitioning | None = None
) -> DataFrame:
    """Return the full result of `query`. Connection and query errors propagate unchanged."""
    return database.read(query, partitioning)
