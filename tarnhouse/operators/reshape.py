"""Building blocks for transforming raw data: lenient casts, unwrapping fields and exploding JSON into rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from tarnhouse.functions import variants
from tarnhouse.functions.text import bind, column_named, distinct_names

# A table with more columns than this is too wide for Parquet writers and query plans.
MAX_COLUMNS = 2_000


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, but cannot push it below
    a generator. Exploding a single-element array adds a generator without changing the rows.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Values that cannot be cast become null; no rows are dropped."""
    casts = {
        name: column_named(name).try_cast(data_type)
        for name, data_type in types.items()
    }
    return df.withColumns(casts) if casts else df


def unwrap_field(df: DataFrame, col_name: str, field: str) -> DataFrame:
    """Replace a column of wrapper objects such as `{"$oid": "..."}` with the string value of `field`.

    The column may have any type, including JSON strings. Other values are preserved as strings, with objects
    and arrays serialized to JSON, so no data is lost.
    """
    value = column_named(col_name)
    is_nested = isinstance(
        df.schema[col_name].dataType, StructType | ArrayType | MapType
    )
    text = F.to_json(value) if is_nested else value.cast("string")
    return df.withColumn(
        col_name,
        bind(
            text, lambda raw: F.coalesce(F.get_json_object(raw, f"$['{field}']"), raw)
        ),
    )


def expand_map_to_columns(
    df: DataFrame, col_name: str, types: Mapping[str, str], max_columns: int
) -> DataFrame:
    """Replace a map column with one column for each of the first `max_columns` keys of `types`, sorted by name.

    If `types` has more keys, all remaining entries are kept as strings in the `other_fields` map column.
    """
    other_cols = [name for name in df.columns if name != col_name]
    keys = sorted(list(types)[:max_columns])
    values = [F.col(col_name)[key].cast(types[key]) for key in keys]
    if len(types) > max_columns:
        values.append(
            F.map_filter(col_name, lambda key, _: ~key.isin(keys)).cast(
                "map<string,string>"
            )
        )
    aliased = (
        value.alias(alias)
        for value, alias in zip(
            values, distinct_names([*keys, "other_fields"], other_cols)
        )
    )
    return df.select(*map(column_named, other_cols), *aliased)


def with_parsed_json(
    df: DataFrame, text: Column, col_name: str = "document"
) -> DataFrame:
    """Parse `text` into a variant column, which is null unless the text is exactly one valid JSON value."""
    variants.allow_duplicate_keys(df.sparkSession)
    return with_pushdown_barrier(df, col_name, variants.parse_strict_json(text))


def select_json_path(df: DataFrame, path: str, col_name: str = "document") -> DataFrame:
    """Replace each document with its value at `path`, dropping the envelope and any rows where the path is missing."""
    extracted = F.try_variant_get(col_name, path, "variant")
    return with_pushdown_barrier(df, col_name, extracted).where(
        F.col(col_name).isNotNull()
    )


def object_to_rows(
    df: DataFrame, col_name: str, key_as: str, value_as: str, path: str | None = None
) -> DataFrame:
    """Explode the object in variant column `col_name`, or at `path` within it, into one row per key-value pair.

    Keys become row values rather than columns, so there is no limit on the number of distinct keys.
    """
    return df.select(
        "*", F.explode(variants.members(F.col(col_name), path)).alias(key_as, value_as)
    ).drop(col_name)
