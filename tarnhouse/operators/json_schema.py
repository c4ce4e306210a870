"""JSON schema inference as a table, exposing the rare fields and type conflicts that a merged schema would hide."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tarnhouse.functions import variants
from tarnhouse.functions.text import column_named, distinct_names
from tarnhouse.operators.reshape import (
    MAX_COLUMNS,
    with_pushdown_barrier,
    expand_map_to_columns,
)

_EMPTY_NODES_SQL = "CAST(array() AS array<struct<path: string, value: variant>>)"
_EMPTY_VALUES_SQL = "CAST(array() AS array<struct<path: string, kind: string>>)"

# Type names for JSON values, in alphabetical order.
JSON_TYPES = ("array", "bigint", "boolean", "double", "string", "struct")
_MERGED_TYPE_SQL = "CASE WHEN kinds = 'bigint,double' THEN 'double' WHEN kinds RLIKE '^$|,' THEN 'string' ELSE kinds END"


def infer_json_schema(documents: DataFrame, col_name: str = "document") -> DataFrame:
    """Return one row per `field_path`, such as `mix[].base`, found at any depth in a variant column of objects.

    Each row has the number of documents containing the path (`n_documents`), its non-null count (`n_values`),
    the observed types (`kinds`), and the column type needed to hold them all (`merged_type`).
    """

    def flag_first_per_path(values: Column) -> Column:
        def add_flag(value: Column, index: Column) -> Column:
            return value.withField(
                "is_first", ~value["path"].eqNullSafe(F.get(values, index - 1)["path"])
            )

        return F.transform(values, add_flag)

    flattened = with_pushdown_barrier(
        documents, "values", F.sort_array(_flatten_document(F.col(col_name)))
    )
    return (
        flattened.select(F.inline(flag_first_per_path(F.col("values"))))
        .groupBy(F.col("path").alias("field_path"))
        .agg(
            F.count_if("is_first").alias("n_documents"),
            F.count("kind").alias("n_values"),
            _observed_types(),
        )
        .withColumn("merged_type", F.expr(_MERGED_TYPE_SQL))
    )


def expand_top_level_fields(
    df: DataFrame, col_name: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Replace a variant column of objects with one column per top-level field, inferring types from all values.

    Nested values remain JSON strings, and column names are made unique with `distinct_names`. Only the `max_columns`
    most frequent fields are expanded; the rest are kept as strings in the `other_fields` map column.
    """
    members = variants.members(F.col(col_name))
    field_stats = (
        df.select(F.explode(members).alias("field", "value"))
        .withColumn("kind", variants.column_kind(F.col("value")))
        .groupBy("field")
        .agg(_observed_types(), F.count("*").alias("n_rows"))
    )
    top_fields = (
        field_stats.orderBy(F.desc("n_rows"), "field")
        .selectExpr("field", _MERGED_TYPE_SQL)
        .take(max_columns + 1)
    )
    types = {
        field: "string" if dtype in ("array", "struct") else dtype
        for field, dtype in top_fields
    }
    return expand_map_to_columns(
        with_pushdown_barrier(df, col_name, members), col_name, types, max_columns
    )


def expand_nested_fields(
    df: DataFrame, col_name: str, schema: StructType | None = None
) -> DataFrame:
    """Replace a variant column of objects with nested columns, using `schema` or one inferred from all rows.

    Fields with conflicting types become strings. A field whose name exactly matches another column of `df` is dropped,
    and the remaining names are made unique at every depth with `distinct_names`.
    """
    other_cols = [name for name in df.columns if name != col_name]
    if not (has_schema := schema is not None):
        merged_schema = df.agg(F.schema_of_variant_agg(col_name)).first()[0]
        ddl = re.sub(
            r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", merged_schema
        )
        schema = StructType() if merged_schema == "VOID" else DataType.fromDDL(ddl)
    fields = [field for field in schema if field.name not in other_cols]
    field_cols = []
    for field, alias in zip(
        fields, distinct_names((field.name for field in fields), other_cols)
    ):
        source_type, renamed_type = (
            _to_storable_type(field.dataType, rename)
            for rename in (list, distinct_names)
        )
        value = F.col(col_name)[field.name]
        field_cols.append(
            (
                value.cast(field.dataType)
                if has_schema
                else value.cast(source_type).cast(renamed_type)
            ).alias(alias)
        )
    return with_pushdown_barrier(
        df, col_name, variants.members(F.col(col_name))
    ).select(*map(column_named, other_cols), *field_cols)


def _to_storable_type(
    data_type: DataType, rename: Callable[[list[str]], list[str]]
) -> DataType:
    match data_type:
        case StructType(fields=[_, *_]):
            types = (_to_storable_type(field.dataType, rename) for field in data_type)
            return StructType(list(map(StructField, rename(data_type.names), types)))
        case ArrayType():
            return ArrayType(_to_storable_type(data_type.elementType, rename))
        # Keep the decimal type only for integers that exceed 64 bits.
        case DecimalType() if data_type.scale or data_type.precision < 19:
            return DoubleType()
        case StructType() | VariantType() | NullType():
            return StringType()
    return data_type


def _observed_types() -> Column:
    type_checks = ", ".join(
        f"IF(any(kind = '{json_type}'), '{json_type}', NULL)"
        for json_type in JSON_TYPES
    )
    return F.expr(f"concat_ws(',', {type_checks}) AS kinds")


def _make_node(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _fields(value: Column, prefix: Column) -> Column:
    entries = F.map_entries(variants.members(value))
    return F.transform(
        entries,
        lambda entry: _make_node(F.concat(prefix, entry["key"]), entry["value"]),
    )


def _child_nodes(node: Column) -> Column:
    path, value = node["path"], node["value"]
    items = F.transform(
        variants.elements(value),
        lambda item: _make_node(F.concat(path, F.lit("[]")), item),
    )
    return F.coalesce(
        _fields(value, F.concat(path, F.lit("."))), items, F.expr(_EMPTY_NODES_SQL)
    )


def _path_and_type(node: Column) -> Column:
    return F.struct(node["path"], variants.column_kind(node["value"]).alias("kind"))


def _flatten_document(document: Column) -> Column:
    """Return the path and type of every value in a document, traversing it breadth-first within its own row."""

    def visit_level(acc: Column, _: Column) -> Column:
        level = acc["level"]
        path_types = F.transform(level, _path_and_type)
        next_state = F.struct(
            F.flatten(F.transform(level, _child_nodes)).alias("level"),
            F.concat(acc["found"], path_types).alias("found"),
        )
        return F.when(F.size(level) > 0, next_state).otherwise(acc)

    # The number of opening brackets is an upper bound on the nesting depth.
    opening_brackets = F.regexp_extract_all(F.to_json(document), F.lit(r"[\[{]"), 0)
    initial_state = F.struct(
        _fields(document, F.lit("")).alias("level"),
        F.expr(_EMPTY_VALUES_SQL).alias("found"),
    )
    return F.aggregate(
        opening_brackets, initial_state, visit_level, lambda acc: acc["found"]
    )
