"""Queries over the files in the drop folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions import keys
from tarnhouse.lake import Lake
from tarnhouse.operators import text_files
from tarnhouse.queries import inputs
from tarnhouse.sources.tables import load_for_parsing
from tarnhouse.storage import objects
from tarnhouse.subjects import enterprises


def _load_files_for_parsing(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inputs.as_files(load_for_parsing(spark, sf_dir, "local_files"))


def list_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the files to a scratch zone keyed by full path, then list each object's size, depth and extension."""
    zone = Lake.scratch(spark).bronze
    key = F.col("object_key")
    files_df = _load_files_for_parsing(spark, sf_dir).selectExpr(
        "file_path AS object_key", "content"
    )
    objects.put_objects(files_df.where(keys.is_safe_relative_key(key)), zone)
    return objects.list_objects(spark, zone).select(
        key,
        "size_bytes",
        F.regexp_count(key, F.lit("/")).alias("depth"),
        keys.extension(key).alias("extension"),
    )


def read_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode each .txt and .csv file and report its size, UTF-8 validity, and character and line counts."""
    text_files_df = inputs.load_local_files(spark, sf_dir).where(
        F.col("file_path").rlike(r"(?i)\.(?:txt|csv)\z")
    )
    return text_files.describe_text(
        text_files_df.selectExpr("file_path AS object_key", "content")
    )


def infer_csv_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each CSV file's column names and types using all of its records."""
    return text_files.infer_csv_schemas(
        _load_files_for_parsing(spark, sf_dir).where(
            F.col("file_path").endswith(".csv")
        )
    )


def audit_value_casts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values that the float cast preserves, changes or nulls out, per variable in the enterprise files."""
    return enterprises.audit_value_casts(
        enterprises.parse_latest_records(inputs.load_local_files(spark, sf_dir))
    )


def survey_yearly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum each variable in the enterprise files by industry and year, and compute its year-over-year ratio."""
    records_df = enterprises.parse_latest_records(
        inputs.load_local_files(spark, sf_dir)
    )
    return enterprises.compute_yearly_growth(enterprises.cast_records(records_df))
