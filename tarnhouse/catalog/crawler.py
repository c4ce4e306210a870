"""Crawler that discovers the datasets in a zone and registers each as an external table."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.catalog import schemas, tables
from tarnhouse.catalog.footers import with_footers
from tarnhouse.catalog.inventory import discover_tables
from tarnhouse.functions.keys import is_data_file
from tarnhouse.session import materialize, run_concurrently
from tarnhouse.storage import folders
from tarnhouse.storage.stored_files import list_stored_files

_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("table_name", "outcome", "registered_as", "column_list", "reason"), pa.string()
    )
)


def crawl(
    spark: SparkSession, zone: str, database: str, on_drift: tables.OnDrift = "keep"
) -> DataFrame:
    """Register every dataset of `zone` in `database` and return a report with one row per top-level name.

    `outcome` is the result of `register_table`, `skipped` (a root-level object, a folder without data, or a write
    in progress) or `failed` (unreadable files). A failed dataset does not stop the others.

    Executors list the zone, read one footer per dataset and compare each dataset's file fingerprint with the one
    stored on its table. Only new and changed datasets are collected to the driver, since catalog calls are per table.
    """
    zone = folders.qualify_uri(spark, zone)
    tables.create_database(spark, database, zone)
    registered_df = tables.list_registered_tables(spark, database)
    discovered_df = _scan_datasets(spark, zone).withColumn(
        "uri", F.concat(F.lit(f"{zone}/"), "table_name")
    )
    fingerprints_df = registered_df.groupBy("uri").agg(
        F.min("registered_as").alias("registered_as"), F.max("files").alias("seen")
    )
    discovered_df = materialize(discovered_df.join(fingerprints_df, "uri", "left"))
    changed_datasets = (
        discovered_df.where("is_ready AND files IS DISTINCT FROM seen")
        .drop("footer_columns")
        .collect()
    )
    table_names = _assign_table_names(changed_datasets, registered_df)

    def register_dataset(dataset: Row) -> dict[str, str]:
        table = table_names[dataset.table_name]
        report_row = {"table_name": dataset.table_name}
        schema = dataset.spark_schema and StructType.fromJson(
            json.loads(dataset.spark_schema)
        )
        try:
            outcome = tables.register_table(
                spark, database, table, dataset.uri, on_drift, schema, dataset.files
            )
        except (PySparkException, Py4JJavaError, tables.InvalidLocationError) as error:
            return {**report_row, "outcome": "failed", "reason": _first_line(error)}
        columns = ",".join(
            spark.table(tables.qualified_table_name(database, table)).columns
        )
        return {
            **report_row,
            "outcome": outcome,
            "registered_as": table,
            "column_list": columns,
        }

    outcomes = run_concurrently(
        spark,
        {
            dataset.table_name: partial(register_dataset, dataset)
            for dataset in changed_datasets
        },
    )
    skipped_or_unchanged_df = discovered_df.where(
        "NOT is_ready OR files = seen"
    ).selectExpr(
        "table_name",
        "IF(is_ready, 'unchanged', 'skipped') AS outcome",
        "IF(is_ready, registered_as, NULL) AS registered_as",
        "IF(is_ready, array_join(footer_columns.col_name, ','), NULL) AS column_list",
        "CASE WHEN is_ready THEN NULL WHEN kind = 'dataset' THEN 'being written' ELSE kind END AS reason",
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(outcomes.values()), _REPORT_SCHEMA)
    ).union(skipped_or_unchanged_df)


def _scan_datasets(spark: SparkSession, zone: str) -> DataFrame:
    """Return `is_ready`, a fingerprint of the current data `files` and the first file's footer per top-level name."""
    key = F.when(F.col("is_current"), F.col("object_key")).otherwise(
        F.expr("split_part(stored_key, '/', 1) || '/'")
    )
    listing_df = list_stored_files(
        spark, zone, without=[tables.MANAGED_DIR]
    ).withColumn("object_key", key)
    is_data = is_data_file(F.col("object_key"))
    datasets_df = discover_tables(
        listing_df,
        F.hex(
            F.bit_xor(
                F.when(is_data, F.xxhash64("stored_key", "size_bytes", "modified_at"))
            )
        ).alias("files"),
        F.min(
            F.when(
                is_data, F.struct(F.col("object_key").alias("source_key"), "stored_key")
            )
        ).alias("first"),
    ).selectExpr(
        "table_name",
        "kind",
        "kind = 'dataset' AND NOT is_being_written AS is_ready",
        "files",
        "first.*",
    )
    return schemas.with_partition_columns(with_footers(datasets_df, zone))


def _assign_table_names(
    datasets: list[Row], registered_df: DataFrame
) -> Mapping[str, str]:
    """Map datasets to table names, preserving existing names and disambiguating new ones on collision."""
    table_names = {dataset.table_name: dataset.registered_as for dataset in datasets}
    candidates = {
        name: tables.candidate_table_names(name)
        for name, table in table_names.items()
        if table is None
    }
    used_names = (
        {row.registered_as for row in registered_df.select("registered_as").collect()}
        if candidates
        else set()
    )
    for name in sorted(
        candidates, key=lambda name: (name not in candidates[name], name)
    ):
        preferred_name, fallback_name = candidates[name]
        table_names[name] = (
            fallback_name if preferred_name in used_names else preferred_name
        )
        used_names.add(table_names[name])
    return table_names


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
