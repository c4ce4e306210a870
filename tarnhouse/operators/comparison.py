"""Source-to-target reconciliation and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compare_copy(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Report each `source` column's type in both tables and how many values `target` kept, lost or changed.

    A value is kept if casting it back to the source type gives the source value, and lost if it became null.
    `n_unmatched` counts keys present on only one side. Uses a single join on `key`, which must be unique and non-null.
    """
    joined = source.select(key, F.struct("*").alias("was")).join(
        target.select(
            F.col(key).try_cast(source.schema[key].dataType).alias(key),
            F.struct("*").alias("now"),
        ),
        key,
        "full",
    )
    is_matched = F.expr("was IS NOT NULL AND now IS NOT NULL")

    def compare_column(name: str) -> Column:
        source_type = source.schema[name].dataType
        target_type = target.schema[name].dataType
        source_col = F.col("was")[name]
        target_col = F.col("now")[name]
        is_equal = source_col.eqNullSafe(target_col.try_cast(source_type)) & (
            source_col.isNull() == target_col.isNull()
        )
        return F.struct(
            F.lit(name).alias("col_name"),
            F.lit(source_type.simpleString()).alias("source_type"),
            F.lit(target_type.simpleString()).alias("copy_type"),
            F.count_if(is_matched & is_equal).alias("n_kept"),
            F.count_if(is_matched & ~is_equal & target_col.isNull()).alias("n_lost"),
            F.count_if(is_matched & ~is_equal & target_col.isNotNull()).alias(
                "n_changed"
            ),
            F.count_if(~is_matched).alias("n_unmatched"),
        )

    return joined.agg(
        F.array(*map(compare_column, source.columns)).alias("accounts")
    ).select(F.inline("accounts"))


def find_orphan_keys(df: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Return `col_name`, `value` and `n_rows` for non-null foreign keys missing from their one-column reference table.

    All columns are pre-aggregated by value in one scan, so a hot key enters the join as a single row.
    """

    def build_key(name: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("col_name"), value.cast("string").alias("value")
        )

    foreign_keys = df.select(
        F.inline(F.array(*(build_key(name, df[name]) for name in references)))
    ).dropna()
    valid_keys = reduce(
        DataFrame.union,
        (keys.select(build_key(name, keys[0])) for name, keys in references.items()),
    )
    key_counts = foreign_keys.groupBy("col_name", "value").agg(
        F.count("*").alias("n_rows")
    )
    return key_counts.join(
        valid_keys.toDF("key").select("key.*").distinct(),
        ["col_name", "value"],
        "left_anti",
    )
