"""Skew-resistant per-key operations that avoid shuffling all rows of a key to one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.session import get_parallelism


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with nulls sorting lowest.

    This uses an aggregation, so each task shuffles one row per key regardless of how often the key occurs.
    If given, `count_as` names an extra column holding the key's input row count.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    count_exprs = [F.count("*").alias(count_as)] if count_as else []
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_chosen"),
        *count_exprs,
    )
    return latest.select(*keys, "_chosen.*", *([count_as] if count_as else []))


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it back to rows with a hot key.

    Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregation on the
    join key does not. The extra shuffle lets AQE measure this side, then broadcast it or split the hot key.
    """
    return aggregated.hint("rebalance")


def with_group_totals(
    rows: DataFrame,
    key: str,
    row_id: str,
    combine: Callable[[str], Column] = F.sum,
    **totals: str,
) -> DataFrame:
    """For each `name=column` in `totals`, add `name` as the aggregate of `column` over rows sharing a non-null `key`.

    `combine` must be able to merge its own partial results, as `sum` and `max` can. Rows are aggregated and joined
    on a salted key, so only the partial aggregates of a key are shuffled to a single task.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(row_id), F.lit(get_parallelism(rows.sparkSession)))
    )
    subtotals = salted.groupBy(key, "_salt").agg(
        *(combine(column).alias(name) for name, column in totals.items())
    )
    group_totals = subtotals.withColumns(
        {name: combine(name).over(Window.partitionBy(key)) for name in totals}
    )
    return salted.join(group_totals, [key, "_salt"]).drop("_salt")
