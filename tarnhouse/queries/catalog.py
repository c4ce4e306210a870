"""Queries that catalog a large lake from its object listing, file schemas and registered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.catalog import inventory, publishing, schemas
from tarnhouse.functions import keys
from tarnhouse.lake import Lake
from tarnhouse.sources.tables import load_table

# Location of the cataloged gold zone, and its catalog and schema on the SQL server.
GOLD_ZONE = "s3a://gold"
SERVER_NAMESPACE = "minio.gold"


def _load_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "lake_objects")


def _load_gold_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _load_listing(spark, sf_dir).where("zone_name = 'gold'")


def _load_footers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "gold_footers")


def _load_catalog_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "catalog_columns")


def summarize_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the contents of each lake zone."""
    return inventory.summarize_zones(_load_listing(spark, sf_dir))


def summarize_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize storage usage per prefix, including small and leftover files."""
    return inventory.summarize_prefixes(_load_listing(spark, sf_dir))


def find_stale_datasets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify datasets whose bronze input is newer than their gold output."""
    return inventory.find_stale_datasets(_load_listing(spark, sf_dir))


def plan_compactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the gold folders that would benefit from compaction, with the expected resulting file count."""
    return inventory.plan_compactions(
        _load_gold_listing(spark, sf_dir).where(keys.is_data_file(F.col("object_key")))
    )


def find_duplicate_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find objects with duplicate content and report the wasted bytes."""
    return inventory.find_duplicates(_load_listing(spark, sf_dir))


def approx_object_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail object sizes per zone and file type."""
    return inventory.size_quantiles(_load_listing(spark, sf_dir))


def discover_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify the top-level entries in gold as datasets, empty folders or standalone objects."""
    return inventory.discover_tables(_load_gold_listing(spark, sf_dir)).drop(
        "is_being_written"
    )


def discover_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the partitions of the gold datasets, parsing their columns and values from object keys."""
    return inventory.discover_partitions(_load_gold_listing(spark, sf_dir))


def describe_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered columns of each gold dataset."""
    return schemas.describe_tables(_load_footers(spark, sf_dir))


def map_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each column type found in gold to a portable SQL type."""
    return schemas.map_column_types(_load_footers(spark, sf_dir))


def generate_ddl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate external table DDL for each gold dataset, or report the column that prevents it."""
    schemas_df = schemas.infer_dataset_schemas(_load_footers(spark, sf_dir))
    ddl_df = schemas.with_ddl(
        schemas_df, SERVER_NAMESPACE, schemas.dataset_location(GOLD_ZONE)
    )
    return ddl_df.selectExpr(
        "dataset", "size(footer_columns) AS n_columns", "ddl", "bad_column"
    )


def register_new_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add all newly discovered datasets to the catalog in a single write and return the stored result."""
    catalog_df = schemas.with_new_tables(
        _load_catalog_columns(spark, sf_dir), _load_footers(spark, sf_dir), GOLD_ZONE
    )
    return Lake.scratch(spark).in_silver("catalog_columns").overwrite(catalog_df)


def report_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift between registered tables and their files."""
    return schemas.detect_schema_drift(
        _load_catalog_columns(spark, sf_dir), _load_footers(spark, sf_dir)
    )


def merge_file_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each dataset's file schemas, reporting type conflicts and columns missing from some files."""
    return schemas.merge_file_schemas(_load_footers(spark, sf_dir))


def publish_shared_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a plan to sync a shared metastore with gold, with an action and its SQL statements per dataset.

    Tables with schema drift are reported and left unchanged.
    This only builds and stores the plan. Applying it requires passing a server to `publishing.publish`.
    """
    sync_plan_df = publishing.plan_catalog_sync(
        _load_catalog_columns(spark, sf_dir),
        _load_footers(spark, sf_dir),
        SERVER_NAMESPACE,
        GOLD_ZONE,
    )
    return (
        Lake.scratch(spark)
        .in_silver("catalog_release")
        .overwrite(sync_plan_df.drop(*publishing.INTERNAL_COLUMNS))
    )
