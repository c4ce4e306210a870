"""Publish gold datasets to a SQL server's persistent metastore so other engines can query them.

Planning a sync requires no server connection, so the plan can be reviewed before it is applied. The generated
SQL targets servers with a Hive connector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.catalog import schemas
from tarnhouse.catalog.footers import scan_footers
from tarnhouse.catalog.tables import OnDrift
from tarnhouse.functions import keys
from tarnhouse.functions.sql_types import sql_string
from tarnhouse.lake import Lake
from tarnhouse.session import materialize

INTERNAL_COLUMNS = ("footer_columns", "placement")

_CATALOG_SCHEMA = (
    "dataset string, col_no int, col_name string, spark_type string, placement bigint"
)


def publish(
    lake: Lake,
    namespace: str,
    connect: Callable[[], Any] | None,
    on_drift: OnDrift = "keep",
) -> DataFrame:
    """Register the gold datasets on a server and return the sync plan with an `error` for each failed table.

    Successful registrations are recorded in silver, so the next run only registers new, changed or failed tables.
    If `connect` is None, this is a dry run that only returns the plan.
    """
    sync_state = lake.in_silver(f"published_as_{namespace}")
    catalog_df = (
        sync_state.read(_CATALOG_SCHEMA)
        if sync_state.exists()
        else lake.spark.createDataFrame([], _CATALOG_SCHEMA)
    )
    plan_df = materialize(
        plan_catalog_sync(
            catalog_df,
            scan_footers(lake.spark, lake.gold),
            namespace,
            lake.gold,
            on_drift,
        )
    )
    if connect is None:
        return plan_df.drop(*INTERNAL_COLUMNS).withColumn(
            "error", F.lit(None).cast("string")
        )
    with closing(connect()) as connection:
        _execute(connection, f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    report_df = plan_df.join(
        apply_catalog_sync(plan_df, connect).drop("action"), "dataset", "left"
    )
    synced_df = report_df.where(
        "action IN ('create', 'replace', 'move') AND error IS NULL"
    )
    sync_state.overwrite(
        catalog_df.join(synced_df, "dataset", "left_anti").union(
            schemas.explode_schema_columns(synced_df, "placement")
        )
    )
    return report_df.drop(*INTERNAL_COLUMNS)


def plan_catalog_sync(
    catalog_df: DataFrame,
    footers_df: DataFrame,
    namespace: str,
    zone: str,
    on_drift: OnDrift = "keep",
) -> DataFrame:
    """Plan the `action` and SQL `statements` that sync the server's catalog with each dataset's files.

    `namespace` has the form `catalog.schema`. Actions are `create`, `replace`, `move` (recreate the table with the
    same schema over a new dataset version) and `keep` (only discover new partitions). Three more emit no SQL:
    `drifted` (kept despite schema drift), `unsupported` (see `bad_column`) and `orphaned` (registered, but has
    no readable files). Partition columns missing from a table do not count as drift.
    """
    file_schemas_df = schemas.infer_dataset_schemas(footers_df).withColumn(
        "file_columns", F.col("footer_columns")
    )
    sorted_columns = F.sort_array(
        F.collect_list(
            F.struct("col_no", F.struct("col_name", "spark_type").alias("column"))
        )
    )
    registered = _with_default_column(
        catalog_df, "placement", F.lit(None).cast("bigint")
    ).groupBy("dataset")
    registered = registered.agg(
        sorted_columns["column"].alias("registered_columns"),
        F.max("placement").alias("placed_as"),
    )
    location = F.concat_ws("", schemas.dataset_location(zone), "version")
    datasets_df = schemas.with_partition_columns(file_schemas_df).join(
        _plan_versioned_locations(footers_df, namespace, zone), "dataset", "left"
    )
    ddl_df = schemas.with_ddl(datasets_df, namespace, location)

    schema_matches = F.expr("registered_columns IN (footer_columns, file_columns)")
    action = (
        F.when(F.expr("footer_columns IS NULL"), "orphaned")
        .when(schema_matches, F.expr("IF(placement <=> placed_as, 'keep', 'move')"))
        .when(F.expr("ddl IS NULL"), "unsupported")
        .when(F.expr("registered_columns IS NULL"), "create")
        .otherwise("replace" if on_drift == "replace" else "drifted")
    )
    # The tables are external, so DROP TABLE removes only the metadata and leaves the data files intact.
    drop_statement = F.concat(
        F.lit("DROP TABLE IF EXISTS "), schemas.external_table_name(namespace)
    )
    sync_partitions_call = _build_procedure_call(
        namespace, "sync_partition_metadata", F.lit("'FULL'")
    )
    needs_create = F.expr("action IN ('create', 'replace', 'move')")
    has_partitions = (needs_create | F.expr("registered_columns = footer_columns")) & (
        F.size("partition_by") > 0
    )
    statements = F.array(
        F.when(F.expr("action IN ('replace', 'move')"), F.array(drop_statement)),
        F.when(needs_create, F.array("ddl")),
        F.when(needs_create, F.col("registrations")),
        F.when(has_partitions & F.isnull("version"), F.array(sync_partitions_call)),
    )
    return (
        ddl_df.join(registered, "dataset", "full")
        .withColumn("action", action)
        .withColumns(
            {"location": location, "statements": F.flatten(F.array_compact(statements))}
        )
        .select(
            "dataset",
            "action",
            "location",
            "statements",
            "bad_column",
            *INTERNAL_COLUMNS,
        )
    )


def _plan_versioned_locations(
    footers_df: DataFrame, namespace: str, zone: str
) -> DataFrame:
    """Return a `version` path, a folder fingerprint and the `register_partition` calls for each versioned dataset."""
    folder = F.col("folder")
    versioned_files_df = _with_default_column(
        footers_df, "stored_key", F.lit(None).cast("string")
    ).where("stored_key <> object_key")
    partition_names, partition_values = (
        F.transform(
            F.regexp_extract_all("object_folder", F.lit("/([^/=]++)=([^/]*+)"), group),
            _partition_value_literal,
        )
        for group in (1, 2)
    )
    array_literals = (
        F.format_string("ARRAY[%s]", F.array_join(literals, ", "))
        for literals in (partition_names, partition_values)
    )
    location = sql_string(F.concat(F.lit(f"{zone.rstrip('/')}/"), folder))
    register_partition_call = _build_procedure_call(
        namespace, "register_partition", *array_literals, location
    )
    return (
        versioned_files_df.select(
            *(keys.parent_prefix(F.col(key)) for key in ("stored_key", "object_key"))
        )
        .toDF("folder", "object_folder")
        .distinct()
        .withColumn("dataset", keys.top_name(folder))
        .groupBy("dataset")
        .agg(
            F.regexp_extract(F.min(folder), "/([^/]++/[^/]++/)", 1).alias("version"),
            F.bit_xor(F.xxhash64(folder)).alias("placement"),
            F.sort_array(
                F.collect_list(
                    F.when(F.size(partition_names) > 0, register_partition_call)
                )
            ).alias("registrations"),
        )
    )


def _partition_value_literal(written: Column) -> Column:
    return sql_string(F.coalesce(keys.decode_partition_value(written), written))


def _build_procedure_call(namespace: str, procedure: str, *arguments: Column) -> Column:
    server_catalog, _, schema = namespace.partition(".")
    arguments_sql = F.concat_ws(
        ", ", sql_string(F.lit(schema)), sql_string(F.col("dataset")), *arguments
    )
    return F.format_string(
        f"CALL {server_catalog}.system.{procedure}(%s)", arguments_sql
    )


def _with_default_column(df: DataFrame, name: str, default: Column) -> DataFrame:
    return df if name in df.columns else df.withColumn(name, default)


def apply_catalog_sync(
    plan_df: DataFrame, connect: Callable[[], Any], n_connections: int = 8
) -> DataFrame:
    """Run a sync plan's statements from the executors, using DB-API connections opened by `connect`.

    Returns `dataset`, `action` and `error` for each table that had statements. A failed table does not stop
    the others. The statements are idempotent, so a task or the whole sync can be retried.
    """

    def execute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as connection:
            for batch in batches:
                errors = [
                    _execute_until_error(connection, statements)
                    for statements in batch["statements"].to_pylist()
                ]
                yield batch.drop_columns("statements").append_column(
                    "error", pa.array(errors, pa.string())
                )

    pending_df = plan_df.where("size(statements) > 0").select(
        "dataset", "action", "statements"
    )
    results_df = pending_df.repartition(n_connections, "dataset").mapInArrow(
        execute_batches, "dataset string, action string, error string"
    )
    return materialize(results_df)


def _execute_until_error(connection: Any, statements: list[str]) -> str | None:
    try:
        for statement in statements:
            _execute(connection, statement)
    except Exception as error:
        return repr(error)
    return None


def _execute(connection: Any, statement: str) -> None:
    with closing(connection.cursor()) as cursor:
        cursor.execute(statement)
        # Some clients only wait for a statement to complete when its result is fetched.
        cursor.fetchall()
