"""Adapters that expose the source tables in a folder as the lake's five ingestion sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.lake import Lake
from tarnhouse.plans import promote
from tarnhouse.plans.ingest import (
    ApiSource,
    CollectionSource,
    FileSource,
    PageSource,
    Source,
    SqlSource,
)
from tarnhouse.sources.tables import load_for_parsing, load_table


def as_files(local_files: DataFrame) -> DataFrame:
    return local_files.withColumnRenamed("file_bytes", "content")


def load_local_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return as_files(load_table(spark, sf_dir, "local_files"))


def color_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the colors table with its columns renamed to the collection's field names."""
    return load_table(spark, sf_dir, "colors").selectExpr(
        "oid AS _id",
        "color",
        "hex_value AS value",
        "tag_list AS tags",
        "swatch",
        "uses",
        "added_at AS added",
    )


def file_source(spark: SparkSession, sf_dir: str) -> FileSource:
    return FileSource(load_local_files(spark, sf_dir))


def sql_source(spark: SparkSession, sf_dir: str) -> SqlSource:
    return SqlSource(
        load_for_parsing(spark, sf_dir, "research", "research_id"),
        promote.RESEARCH_EXTRACT,
    )


def page_source(spark: SparkSession, sf_dir: str) -> PageSource:
    return PageSource(load_table(spark, sf_dir, "page_responses"))


def api_source(spark: SparkSession, sf_dir: str) -> ApiSource:
    return ApiSource(load_for_parsing(spark, sf_dir, "api_responses"))


def collection_source(spark: SparkSession, sf_dir: str) -> CollectionSource:
    return CollectionSource.from_rows(
        color_documents(spark, sf_dir), promote.COLOR_EXPORT
    )


def store_dumps(lake: Lake, sf_dir: str) -> None:
    """Write the historical collection dumps to bronze."""
    dumps = load_for_parsing(lake.spark, sf_dir, "color_dumps")
    lake.objects(promote.COLOR_DUMPS).put(
        dumps.selectExpr("object_key", "binary(dump_json) AS content")
    )


def build_all_sources(spark: SparkSession, sf_dir: str) -> list[Source]:
    return [
        factory(spark, sf_dir)
        for factory in (
            file_source,
            sql_source,
            page_source,
            api_source,
            collection_source,
        )
    ]
