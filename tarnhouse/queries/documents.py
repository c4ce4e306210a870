"""Queries over JSON documents from the API and the color collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.lake import Lake
from tarnhouse.operators import json_schema
from tarnhouse.plans import promote
from tarnhouse.queries import inputs
from tarnhouse.sources.tables import load_for_parsing, load_table
from tarnhouse.subjects import colors, rates


def _load_api_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_for_parsing(spark, sf_dir, "api_responses")


def _load_dumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_for_parsing(spark, sf_dir, "color_dumps")


def validate_api_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation result for each API response, quarantining invalid ones with their bodies."""
    return promote.validate_api_responses(
        Lake.scratch(spark), _load_api_responses(spark, sf_dir)
    )


def read_json_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each API snapshot's envelope, age at fetch time and QAX rate."""
    return rates.extract_envelopes(
        _load_api_responses(spark, sf_dir), "QAX"
    ).withColumnRenamed("rate", "qax_rate")


def object_to_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode API snapshots into one row per currency entry and field, discovering the keys dynamically."""
    return rates.explode_entry_fields(_load_api_responses(spark, sf_dir))


def daily_rate_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) rates per chart and currency."""
    return rates.compute_daily_candles(
        rates.extract_quotes(_load_api_responses(spark, sf_dir))
    )


def infer_json_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each field path in the collection dumps with its frequency and observed types."""
    return json_schema.infer_json_schema(
        colors.explode_documents(colors.parse_dumps(_load_dumps(spark, sf_dir)))
    )


def unwrap_extended_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each dumped document's ID, usage count and dates as typed columns."""
    return colors.unwrap_documents(
        colors.explode_documents(colors.parse_dumps(_load_dumps(spark, sf_dir)))
    )


def reconcile_collection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the next export's changes: colors added, removed or updated since they were last dumped."""
    return colors.reconcile(
        inputs.color_documents(spark, sf_dir), _load_dumps(spark, sf_dir)
    )


def cluster_color_palette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each valid color to the nearest of eight palette colors found by k-means."""
    rgb_df = colors.with_rgb_channels(load_table(spark, sf_dir, "colors"))
    return colors.with_palette(rgb_df.select("oid", *colors.CHANNELS))
