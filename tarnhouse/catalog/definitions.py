"""Persist table and view definitions across sessions, using lake storage instead of a metastore."""

from __future__ import annotations

import json
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Row
from pyspark.sql.types import StructType

from tarnhouse.catalog import tables
from tarnhouse.functions.text import quote_name
from tarnhouse.lake import Lake
from tarnhouse.session import run_concurrently
from tarnhouse.storage.versions import VERSIONS, Snapshot

DEFINITIONS_DATASET = "catalog_definitions"

_DEFINITION_SCHEMA = pa.schema(
    dict.fromkeys(("name", "columns", "uri", "file_format", "query"), pa.string())
)


def save_catalog(lake: Lake) -> None:
    """Save all table and view definitions in the lake's database to silver, skipping the write if none changed."""
    spark = lake.spark

    def get_definition(name: str) -> dict[str, str | None]:
        relation = tables.qualified_table_name(lake.database, name)
        details = tables.describe_table(spark, relation)
        return {
            "name": name,
            "columns": spark.table(relation).schema.json(),
            "uri": details.get("location", "").partition(f"/{VERSIONS}/")[0],
            "file_format": details.get("provider"),
            "query": details.get("view_text"),
        }

    tasks = {
        name: partial(get_definition, name)
        for name in tables.list_relation_names(spark, lake.database)
    }
    definitions = run_concurrently(spark, tasks)
    dataset = lake.in_silver(DEFINITIONS_DATASET)
    if not dataset.exists() or definitions != {
        row.name: row.asDict() for row in dataset.read().collect()
    }:
        dataset.overwrite(
            spark.createDataFrame(
                pa.Table.from_pylist(list(definitions.values()), _DEFINITION_SCHEMA)
            ).coalesce(1)
        )


def restore_catalog(lake: Lake) -> None:
    """Recreate saved tables and views that are missing from the lake's database, without crawling or copying data.

    Each table uses its saved schema and points to the current snapshot of its dataset.
    """
    spark = lake.spark
    tables.create_database(spark, lake.database, lake.gold)

    def create_table(definition: Row) -> None:
        name = tables.qualified_table_name(lake.database, definition.name)
        schema = StructType.fromJson(json.loads(definition.columns))
        tables.create_external_table(
            name,
            Snapshot.current(spark, definition.uri),
            schema,
            file_format=definition.file_format,
        )

    existing_names = set(tables.list_relation_names(spark, lake.database))
    missing_relations = [
        row
        for row in lake.in_silver(DEFINITIONS_DATASET).read().collect()
        if row.name not in existing_names
    ]
    run_concurrently(
        spark,
        {
            row.name: partial(create_table, row)
            for row in missing_relations
            if not row.query
        },
    )
    _create_views(lake, [row for row in missing_relations if row.query])


def _create_views(lake: Lake, views: list[Row]) -> None:
    """Create views, retrying failures while each pass makes progress, since views may depend on other views."""
    while views:
        errors = {}
        for view in views:
            columns = ", ".join(
                map(quote_name, StructType.fromJson(json.loads(view.columns)).names)
            )
            try:
                statement = (
                    f"CREATE VIEW {quote_name(view.name)} ({columns}) AS {view.query}"
                )
                tables.run_sql(lake.spark, lake.database, statement)
            except AnalysisException as error:
                errors[view] = error
        if len(errors) == len(views):
            raise errors[views[0]]
        views = list(errors)
