"""Register and query external tables in the Spark catalog."""

from __future__ import annotations

import hashlib
import json
import re
import threading
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import batched
from typing import Any, Literal
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.functions.keys import NULL_PARTITION
from tarnhouse.functions.text import quote_name
from tarnhouse.session import run_concurrently
from tarnhouse.storage import folders
from tarnhouse.storage.datasets import Dataset
from tarnhouse.storage.versions import VERSIONS, Snapshot, version_number

OnDrift = Literal["keep", "replace"]

MANAGED_DIR = "_managed"

# Table property keys for the dataset URI, the last synced change number and the digest of the data files.
_DATASET = "tarnhouse.dataset"
_CHANGE = "tarnhouse.change"
_FILES = "tarnhouse.files"
_PARTITIONS_PER_STATEMENT = 500

# The default database is session-wide state, so threads must hold this lock to change it.
_default_database_lock = threading.RLock()


class InvalidLocationError(ValueError):
    """Raised when a table location contains glob characters (brackets, braces, asterisks or question marks)."""


def qualified_table_name(database: str, table: str) -> str:
    return f"{quote_name(database)}.{quote_name(table)}"


def candidate_table_names(dataset: str) -> tuple[str, str]:
    """Return a sanitized table name for the dataset and a hash-suffixed fallback for name collisions."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", dataset.lower())
    return sanitized, f"{sanitized}_{hashlib.sha256(dataset.encode()).hexdigest()[:8]}"


def create_database(spark: SparkSession, database: str, zone: str) -> None:
    """Create the database if it does not exist. Managed tables are stored under `_managed` in `zone`.

    The database location is never the zone root, because dropping a database deletes its directory.
    """
    location = _quote_literal(
        folders.qualify_uri(spark, f"{zone.rstrip('/')}/{MANAGED_DIR}/{database}")
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {location}"
    )


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    uri: str,
    on_drift: OnDrift = "keep",
    schema: StructType | None = None,
    files: str = "",
) -> str:
    """Register the current snapshot of the Parquet dataset at `uri` as an external table and return the outcome.

    A new table is `registered`. An existing table is pointed at the current files and is `unchanged` if the schemas
    still match; otherwise it is `drifted`, or `replaced` when `on_drift="replace"`. If the name belongs to any other
    relation, the outcome is `taken` and nothing is modified. Passing `schema` avoids a schema inference job. Unless
    the table has drifted, the `files` digest is stored in its properties for `list_registered_tables`.
    """
    if on_drift not in ("keep", "replace"):
        raise ValueError(f"on_drift must be 'keep' or 'replace', not {on_drift!r}")
    if folders.literal_path(uri) != uri:
        raise InvalidLocationError(
            f"Spark would read {uri} as a pattern that matches other folders, or none."
        )
    name = qualified_table_name(database, table)
    snapshot = Snapshot.current(spark, folders.qualify_uri(spark, uri))
    metadata = describe_table(spark, name) if spark.catalog.tableExists(name) else None
    if metadata and not _is_external_table_for(metadata, snapshot):
        return "taken"
    snapshot_df = snapshot.read(schema)
    has_drifted = (
        metadata is not None and snapshot_df.dtypes != spark.table(name).dtypes
    )
    if has_drifted and on_drift == "replace":
        spark.sql(f"DROP TABLE {name}")
    elif metadata:
        _update_table_location(name, metadata, snapshot, "" if has_drifted else files)
        return "drifted" if has_drifted else "unchanged"
    create_external_table(name, snapshot, snapshot_df.schema, files)
    return "replaced" if metadata else "registered"


def create_external_table(
    name: str,
    snapshot: Snapshot,
    schema: StructType,
    files: str = "",
    file_format: str = "parquet",
) -> None:
    """Create an external table over a snapshot if it does not exist. `schema` includes the partition columns."""
    partition_columns = ", ".join(map(quote_name, snapshot.partition_by))
    snapshot.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING {quote_name(file_format)} "
        f"{partition_columns and f'PARTITIONED BY ({partition_columns})'} LOCATION {_quote_literal(snapshot.location)} "
        f"TBLPROPERTIES ({_format_table_properties(snapshot, '' if partition_columns else files)})"
    )
    if partition_columns:
        _update_table_location(
            name, describe_table(snapshot.spark, name), snapshot, files
        )


def follow_dataset(database: str, dataset: Dataset) -> None:
    """Point the dataset's table in `database`, if any, at the current snapshot without changing its schema."""
    spark = dataset.spark
    for name in (
        qualified_table_name(database, table)
        for table in candidate_table_names(dataset.name)
    ):
        if spark.catalog.tableExists(name):
            metadata = describe_table(spark, name)
            snapshot = Snapshot.current(spark, folders.qualify_uri(spark, dataset.uri))
            if _is_external_table_for(metadata, snapshot):
                _update_table_location(name, metadata, snapshot)


def list_registered_tables(spark: SparkSession, database: str) -> DataFrame:
    """List each registered table's name (`registered_as`), dataset `uri` and `files` digest in one catalog call."""

    def extract_property(name: str) -> Column:
        return F.regexp_extract(
            "information",
            rf"(?m)^Table Properties: .*{re.escape(name)}=(\p{{XDigit}}*)",
            1,
        )

    tables_df = spark.sql(f"SHOW TABLE EXTENDED IN {quote_name(database)} LIKE '*'")
    properties_df = tables_df.select(
        "tableName",
        F.unhex(extract_property(_DATASET)).cast("string"),
        extract_property(_FILES),
    )
    return properties_df.toDF("registered_as", "uri", "files").where("uri <> ''")


def describe_table(spark: SparkSession, name: str) -> dict[str, Any]:
    """Return the catalog metadata for a table or view."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()[0][0])


def attach_tables(
    spark: SparkSession, database: str, zone: str, tables: Mapping[str, str]
) -> None:
    """Register existing Parquet datasets as external tables, creating the database in `zone` if needed."""
    create_database(spark, database, zone)
    tasks = {
        table: partial(register_table, spark, database, table, uri, "replace")
        for table, uri in tables.items()
    }
    run_concurrently(spark, tasks)


def run_sql(
    spark: SparkSession,
    database: str,
    statement: str,
    values: Mapping[str, Any] | None = None,
    **relations: DataFrame,
) -> DataFrame:
    """Run a SQL statement with unqualified table names resolved in `database`, then restore the session's default.

    `values` are bound to `:name` parameters, never interpolated as SQL. `relations` fill `{name}` placeholders.
    Spark evaluates `current_database()` lazily, so that function returns the session's default database.
    """
    with _default_database_lock:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(quote_name(database))
        try:
            return spark.sql(statement, dict(values) if values else None, **relations)
        finally:
            spark.catalog.setCurrentDatabase(quote_name(previous_database))


def create_table_as(
    spark: SparkSession, database: str, table: str, query: str, file_format: str = "orc"
) -> DataFrame:
    """Create a managed table from `query` (CTAS) and return it as a DataFrame."""
    run_sql(
        spark,
        database,
        f"CREATE TABLE {quote_name(table)} USING {quote_name(file_format)} AS\n{query}",
    )
    return spark.table(qualified_table_name(database, table))


def list_relation_names(
    spark: SparkSession, database: str, kind: Literal["TABLES", "VIEWS"] = "TABLES"
) -> list[str]:
    rows = spark.sql(f"SHOW {kind} IN {quote_name(database)}").collect()
    return [name for _, name, is_temporary in rows if not is_temporary]


def list_columns(spark: SparkSession, database: str) -> DataFrame:
    """Return one row per column of each table and view in a database. Spark has no built-in information schema."""
    views = set(list_relation_names(spark, database, "VIEWS"))
    tasks = {
        name: partial(spark.table, qualified_table_name(database, name))
        for name in list_relation_names(spark, database)
    }
    rows = [
        (name, "view" if name in views else "table", position, *column)
        for name, df in run_concurrently(spark, tasks).items()
        for position, column in enumerate(df.dtypes, 1)
    ]
    column_names = ("relation_name", "relation_kind", "col_no", "col_name", "data_type")
    schema = pa.schema(
        {name: pa.int32() if name == "col_no" else pa.string() for name in column_names}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows], schema)
    )


def count_rows(
    spark: SparkSession, database: str, relations: Sequence[str]
) -> DataFrame:
    """Return `relation_name` and `n_rows` for the given tables or views, read through the catalog."""
    count_dfs = (
        spark.table(qualified_table_name(database, name)).agg(
            F.lit(name).alias("relation_name"), F.count("*").alias("n_rows")
        )
        for name in relations
    )
    return reduce(DataFrame.union, count_dfs)


def _is_external_table_for(metadata: Mapping[str, Any], snapshot: Snapshot) -> bool:
    """Check whether a relation is an external table over the dataset. Dropping a managed table deletes its files."""
    location = (
        folders.qualify_uri(snapshot.spark, metadata["location"])
        if metadata["type"] == "EXTERNAL"
        else ""
    )
    return location == snapshot.uri or location.startswith(
        f"{snapshot.uri}/{VERSIONS}/"
    )


def _update_table_location(
    name: str, metadata: Mapping[str, Any], snapshot: Snapshot, files: str = ""
) -> None:
    """Point a table at a snapshot. This takes one SET LOCATION statement, plus one per changed partition.

    If the partition columns differ, the table cannot read the snapshot and keeps its existing location.
    """
    spark = snapshot.spark
    if metadata.get("partition_columns", []) == list(snapshot.partition_by):
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION {_quote_literal(snapshot.location)}"
        )
        if snapshot.partition_by:
            _sync_partition_locations(
                name,
                snapshot,
                int(metadata.get("table_properties", {}).get(_CHANGE, 0)),
            )
        spark.sql(
            f"ALTER TABLE {name} SET TBLPROPERTIES ({_format_table_properties(snapshot, files)})"
        )
    spark.catalog.refreshTable(name)


def _sync_partition_locations(
    name: str, snapshot: Snapshot, last_seen_change: int
) -> None:
    spark = snapshot.spark
    snapshot_partitions = snapshot.partitions(len(snapshot.partition_by))
    catalog_partitions = {
        _partition_clause(row.partition)
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    new_partitions = []
    for path, version in snapshot_partitions.items():
        clause = _partition_clause(path)
        location = _quote_literal(f"{snapshot.folder(version)}/{path}")
        if clause not in catalog_partitions:
            new_partitions.append(f"{clause} LOCATION {location}")
        elif version_number(version) > last_seen_change:
            spark.sql(f"ALTER TABLE {name} {clause} SET LOCATION {location}")
    for clauses in batched(new_partitions, _PARTITIONS_PER_STATEMENT):
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
    for clauses in batched(
        catalog_partitions - set(map(_partition_clause, snapshot_partitions)),
        _PARTITIONS_PER_STATEMENT,
    ):
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(clauses)}")


def _partition_clause(path: str) -> str:
    pairs = (map(unquote, segment.split("=", 1)) for segment in path.split("/"))
    assignments = (
        f"{quote_name(name)} = {'NULL' if value == NULL_PARTITION else _quote_literal(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def _format_table_properties(snapshot: Snapshot, files: str) -> str:
    return f"'{_DATASET}' = '{snapshot.uri.encode().hex()}', '{_CHANGE}' = '{snapshot.number}', '{_FILES}' = '{files}'"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
