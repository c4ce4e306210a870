"""Read and write MongoDB Extended JSON type wrappers for ObjectIds, longs, dates and binary data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tarnhouse.functions import variants
from tarnhouse.functions.numbers import parse_integer
from tarnhouse.functions.text import bind, column_named
from tarnhouse.functions.times import from_epoch_millis, parse_iso_time

# Output format for `$date` values.
DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def document_id(document: Column) -> Column:
    """Extract `_id.$oid`, falling back to `_id` if it is a string."""
    return F.coalesce(
        variants.string(document, "$._id.$oid"), variants.string(document, "$._id")
    )


def creation_time(document: Column) -> Column:
    """Extract the creation timestamp from the ObjectId, whose first eight hex digits are epoch seconds."""
    hex_seconds = F.regexp_extract(
        variants.string(document, "$._id.$oid"), r"\A(\p{XDigit}{8})\p{XDigit}{16}\z", 1
    )
    return bind(
        F.conv(hex_seconds, 16, 10).try_cast("bigint") * 1000, from_epoch_millis
    )


def extract_long(document: Column, path: str) -> Column:
    """Extract a long from a JSON integer or a `$numberLong` string."""
    return F.coalesce(
        variants.extract_integer(document, path),
        parse_integer(variants.string(document, f"{path}.$numberLong")),
    )


def extract_double(document: Column, path: str) -> Column:
    """Extract a double from a JSON number, a `$numberDouble`, or the string `NaN`, `Infinity` or `-Infinity`."""
    text = variants.string(document, path)
    number_text = F.when(text.isin("NaN", "Infinity", "-Infinity"), text)
    number_text = number_text.otherwise(
        variants.string(document, f"{path}.$numberDouble")
    )
    return F.coalesce(variants.number(document, path), number_text.try_cast("double"))


def extract_date(document: Column, path: str) -> Column:
    """Parse a `$date` given as an ISO 8601 string ending in Z, or as epoch milliseconds (plain or `$numberLong`)."""
    path = f"{path}.$date"
    iso_timestamp = bind(
        variants.string(document, path),
        lambda text: F.when(text.endswith("Z"), parse_iso_time(text)),
    )
    return F.coalesce(
        iso_timestamp, bind(extract_long(document, path), from_epoch_millis)
    )


def to_extended_json(schema: StructType) -> Column:
    """Serialize a row with `schema` as an Extended JSON document. A string `_id` column is written as an ObjectId."""

    def encode_field(field: StructField) -> Column:
        value = column_named(field.name)
        if field.name == "_id" and isinstance(field.dataType, StringType):
            return F.struct(value.alias("$oid"))
        return _wrap_extended_type(value, field.dataType)

    json_options = {
        "timestampFormat": DATE_FORMAT,
        "timestampNTZFormat": DATE_FORMAT,
        "timeZone": "UTC",
    }
    document = F.struct(*(encode_field(field).alias(field.name) for field in schema))
    return F.to_json(document, {**json_options, "ignoreNullFields": "false"})


def _wrap_extended_type(value: Column, data_type: DataType) -> Column:
    match data_type:
        case TimestampType() | TimestampNTZType():
            wrapped = F.struct(value.alias("$date"))
        case DateType():
            wrapped = F.struct(value.cast("timestamp_ntz").alias("$date"))
        case BinaryType():
            wrapped = F.struct(
                F.struct(value.alias("base64"), F.lit("00").alias("subType")).alias(
                    "$binary"
                )
            )
        case DecimalType():
            wrapped = F.struct(value.cast("string").alias("$numberDecimal"))
        case StructType():
            wrapped = F.struct(
                *(
                    _wrap_extended_type(value[field.name], field.dataType).alias(
                        field.name
                    )
                    for field in data_type
                )
            )
        case ArrayType():
            wrapped = F.transform(
                value,
                lambda element: _wrap_extended_type(element, data_type.elementType),
            )
        case MapType():
            wrapped = F.transform_values(
                value, lambda _, entry: _wrap_extended_type(entry, data_type.valueType)
            )
        case _:
            return value
    return F.when(value.isNotNull(), wrapped)
