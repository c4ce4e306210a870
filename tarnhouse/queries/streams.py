"""Queries that replay a source table through a streaming job and read the final state from gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.lake import Lake
from tarnhouse.queries import inputs
from tarnhouse.sources.tables import table_uri
from tarnhouse.streaming.colors import ColorUpsertSink
from tarnhouse.streaming.enterprises import EnterpriseRecordSink
from tarnhouse.streaming.fetch_health import FetchHealthSink
from tarnhouse.streaming.rates import RateHistorySink
from tarnhouse.streaming.replay import replay
from tarnhouse.subjects import enterprises


def stream_survey_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream enterprise files to gold, keeping the latest version of each, and return totals per year and variable."""
    sink = EnterpriseRecordSink(Lake.scratch(spark))
    sink.start(
        inputs.as_files(replay(spark, table_uri(sf_dir, "local_files"), "file_path"))
    ).awaitTermination()
    grouped = sink.read().groupBy(
        F.col("Year").alias("year"), F.col("Variable").alias("variable")
    )
    return grouped.agg(*enterprises.value_aggregates())


def stream_api_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new quotes from streamed API responses to the rate history and return the full history."""
    sink = RateHistorySink(Lake.scratch(spark))
    sink.start(
        replay(spark, table_uri(sf_dir, "api_responses"), "response_id")
    ).awaitTermination()
    return sink.read().drop("quote_day")


def stream_hourly_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate streamed page responses into hourly fetch counts per host and return the final counts."""
    sink = FetchHealthSink(Lake.scratch(spark))
    sink.start(
        replay(spark, table_uri(sf_dir, "page_responses"), "response_id")
    ).awaitTermination()
    return sink.read().drop("fetch_day")


def stream_collection_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert documents from streamed collection dumps and return the current row for each document."""
    sink = ColorUpsertSink(Lake.scratch(spark))
    sink.start(
        replay(spark, table_uri(sf_dir, "color_dumps"), "object_key")
    ).awaitTermination()
    sink.fold()
    return sink.read()
