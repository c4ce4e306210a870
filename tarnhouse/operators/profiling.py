"""Data profiling: exact column statistics, approximate distinct counts and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from tarnhouse.functions.text import column_named, quote_name

# HyperLogLog sketches with 2^14 buckets have a standard error of about 0.8%.
SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: `n_rows`, `n_null`, exact `n_distinct`, `min_number`, `max_number` and `max_length`.

    All columns are unpivoted in one scan and counted per value, so frequent values are aggregated before the shuffle.
    """
    structs_sql = ", ".join(
        _unpivot_value_sql(position, field) for position, field in enumerate(df.schema)
    )
    value_counts = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .groupBy("position", "text", "number", "other")
        .count()
    )
    profile = value_counts.groupBy("position").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr(
            "sum(count) FILTER (WHERE text IS NULL AND number IS NULL AND other IS NULL) AS n_null"
        ),
        F.expr(
            "count_if(text IS NOT NULL OR number IS NOT NULL OR other IS NOT NULL) AS n_distinct"
        ),
        F.expr("min(nanvl(number, NULL)) AS min_number"),
        F.expr("max(nanvl(number, NULL)) AS max_number"),
        F.expr("max(length(text)) AS max_length"),
    )
    col_names = df.sparkSession.tvf.posexplode(F.lit(df.columns)).toDF(
        "position", "col_name"
    )
    return (
        col_names.join(profile, "position", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .drop("position")
    )


def count_values(df: DataFrame) -> DataFrame:
    """Return each column's `col_name`, `col_type` and non-null count (`n_values`), computed in one scan."""
    col_stats = (
        F.struct(
            F.lit(name).alias("col_name"),
            F.lit(dtype).alias("col_type"),
            F.count(column_named(name)).alias("n"),
        )
        for name, dtype in df.dtypes
    )
    return (
        df.agg(F.array(*col_stats).alias("all"))
        .select(F.inline("all"))
        .withColumnRenamed("n", "n_values")
    )


def count_values_per_group(df: DataFrame, group_col: str) -> DataFrame:
    """Return `col_name`, `col_type`, `n_values` and `n_distinct` per group for each other column with values in it."""
    fields = [field for field in df.schema if field.name != group_col]
    struct_exprs = [
        _unpivot_value_sql(position, field)
        for position, field in enumerate([*fields, df.schema[group_col]])
    ]
    col_name, col_type = (
        F.lit(labels).cast("array<string>")[F.col("position")]
        for labels in (
            [field.name for field in fields],
            [field.dataType.simpleString() for field in fields],
        )
    )
    return (
        df.selectExpr(group_col, f"inline(array({', '.join(struct_exprs)}))")
        .where(
            f"position < {len(fields)} AND (text IS NOT NULL OR number IS NOT NULL OR other IS NOT NULL)"
        )
        .groupBy(group_col, "position", "text", "number", "other")
        .count()
        .groupBy(group_col, col_name.alias("col_name"), col_type.alias("col_type"))
        .agg(F.sum("count").alias("n_values"), F.count("*").alias("n_distinct"))
    )


def _unpivot_value_sql(position: int, field: StructField) -> str:
    """Build SQL that wraps a value in a struct common to all columns. `other` distinguishes values a double cannot."""
    name = quote_name(field.name)
    text = "NULL"
    number = "NULL"
    other = "NULL"
    match field.dataType:
        case StringType():
            text = name
        case FloatType() | DoubleType():
            number = name
        case NumericType():
            number = other = name
        case TimestampType():
            other = f"unix_micros({name})"
        case ArrayType() | MapType() | StructType() | VariantType():
            other = f"to_json({name})"
        case _:
            other = name
    values_sql = (
        f"string({text}) AS text, double({number}) AS number, string({other}) AS other"
    )
    return f"struct({position} AS position, {values_sql})"


def estimate_distinct(
    df: DataFrame, group_col: str, total_label: str, **estimates: str
) -> DataFrame:
    """Return `n_rows` and an approximate distinct count for each `name=column`, per group and overall.

    `group_col` must be a string column. The total row merges the per-group sketches, so the table is read once.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that the sketch accepts any type and counts empty strings, which it would otherwise skip.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
        )

    groups = df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"),
        *(build_sketch(column).alias(name) for name, column in estimates.items()),
    )
    total = groups.agg(
        F.lit(total_label),
        F.coalesce(F.sum("n_rows"), F.lit(0)),
        *(F.hll_union_agg(name) for name in estimates),
    )
    return groups.union(total).withColumns(
        {name: F.hll_sketch_estimate(name) for name in estimates}
    )


def sample_by_key(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = 0
) -> DataFrame:
    """Sample each key with probability `fraction`, regardless of order or partitioning (unlike `DataFrame.sample`)."""
    hash_range = 1 << 40
    return df.where(
        F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(hash_range))
        < int(fraction * hash_range)
    )
