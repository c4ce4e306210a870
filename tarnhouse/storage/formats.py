"""CSV and JSON readers and writers for the bronze zone. All timestamps are UTC."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tarnhouse.functions.text import column_named
from tarnhouse.functions.times import as_utc

# Match database CSV exports: quotes are escaped by doubling, and quoted fields may contain line breaks.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "timeZone": "UTC",
}

# Limit file size because multiline CSV is not splittable: a single task reads each file.
RECORDS_PER_CSV_FILE = 1_000_000

# Empty padding column for single-column data. Without it, a null becomes a blank line, which CSV readers skip.
_END_OF_RECORD_COLUMN = "_end_of_record"


def write_csv(rows: DataFrame, uri: str) -> None:
    """Write lossless CSV, encoding nulls as empty fields and empty strings as quoted empty fields."""
    padded_df = (
        rows.withColumn(_END_OF_RECORD_COLUMN, F.lit(None).cast("string"))
        if len(rows.columns) == 1
        else rows
    )
    padded_df.write.options(
        **_CSV_DIALECT,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=RECORDS_PER_CSV_FILE,
    ).csv(uri)


def read_written_csv(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, preserving all values exactly."""
    file_schema = (
        StructType([*schema, StructField(_END_OF_RECORD_COLUMN, StringType())])
        if len(schema) == 1
        else schema
    )
    # Spark applies `nullValue` to quoted fields too, so use a value that does not occur in the data.
    options = {**_CSV_DIALECT, "multiLine": True, "nullValue": uuid.uuid4().hex}
    return (
        spark.read.schema(file_schema)
        .options(**options)
        .csv(uri)
        .drop(_END_OF_RECORD_COLUMN)
    )


def read_csv(
    spark: SparkSession,
    uri: str,
    schema: StructType | str | None = None,
    text_columns: Collection[str] = (),
    multiline: bool = True,
) -> DataFrame:
    """Read CSV with a header row. Empty fields become null, and a header mismatch fails the job.

    If `schema` is omitted, it is inferred in an extra pass over all records, with `text_columns` kept as strings
    to preserve leading zeros in codes. Disabling `multiline` makes files splittable across tasks, but fields
    must not contain line breaks.
    """
    options = {**_CSV_DIALECT, "multiLine": multiline, "enforceSchema": False}
    if schema is None:
        inferred = spark.read.options(**options, inferSchema=True).csv(uri).schema
        schema = StructType(
            [
                StructField(f.name, StringType()) if f.name in text_columns else f
                for f in inferred
            ]
        )
    df = (
        spark.read.schema(schema)
        .options(**options)
        .csv(uri)
        .drop(_END_OF_RECORD_COLUMN)
    )
    utc_columns = {
        f.name: as_utc(column_named(f.name))
        for f in df.schema
        if f.dataType == TimestampType()
    }
    return df.withColumns(utc_columns) if utc_columns else df


def write_lines(texts: DataFrame, uri: str) -> None:
    """Write a column of single-line documents as JSON Lines, which can be read in parallel."""
    texts.write.text(uri)


def read_json(
    spark: SparkSession,
    uri: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read JSON into nested columns, inferring the schema if none is given. Malformed records fail the job.

    Expects one document or array of documents per line. With `multiline`, expects one per file, which may be
    pretty-printed.
    """
    options = {
        "multiLine": multiline,
        "recursiveFileLookup": True,
        "mode": "FAILFAST",
        "timeZone": "UTC",
    }
    return spark.read.options(**options).json(uri, schema=schema)
