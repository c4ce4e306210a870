"""Read schemas from a zone's Parquet footers on the executors, as input for `tarnhouse.catalog.schemas`."""

from __future__ import annotations

import json

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tarnhouse.functions.keys import is_data_file
from tarnhouse.storage.objects import inspect_objects
from tarnhouse.storage.stored_files import list_stored_files

# Parquet footer metadata key under which Spark stores its schema.
_SPARK_SCHEMA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_FOOTER_SCHEMA = "footer_columns array<struct<col_name: string, spark_type: string>>, spark_schema string"


def scan_footers(spark: SparkSession, zone: str) -> DataFrame:
    """Return `object_key`, `stored_key` and `footer_columns` for each current data file, reading only footers."""
    files_df = list_stored_files(spark, zone).where(
        F.col("is_current") & is_data_file(F.col("object_key"))
    )
    return with_footers(files_df.select("object_key", "stored_key"), zone).drop(
        "spark_schema"
    )


def with_footers(files_df: DataFrame, zone: str) -> DataFrame:
    """Add `footer_columns` (null unless Parquet) and `spark_schema` (null unless written by Spark) per `stored_key`."""
    footer = F.from_json(F.col("content").cast("string"), _FOOTER_SCHEMA)
    return inspect_objects(files_df, zone, _read_footer_json, "stored_key").select(
        *files_df.columns, F.inline_outer(F.array(footer))
    )


def _read_footer_json(stream: pa.NativeFile) -> bytes:
    try:
        arrow_schema = parquet.read_schema(stream)
    except pa.ArrowInvalid:
        return b"{}"
    spark_schema_json = (arrow_schema.metadata or {}).get(
        _SPARK_SCHEMA_KEY, b""
    ).decode() or None
    if spark_schema_json:
        columns = [
            (field.name, field.dataType.simpleString())
            for field in StructType.fromJson(json.loads(spark_schema_json))
        ]
    else:
        columns = [(field.name, _to_spark_type(field.type)) for field in arrow_schema]
    footer_columns = [
        {"col_name": name, "spark_type": spark_type} for name, spark_type in columns
    ]
    return json.dumps(
        {"footer_columns": footer_columns, "spark_schema": spark_schema_json}
    ).encode()


def _to_spark_type(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
    except TypeError:
        return str(arrow_type)
