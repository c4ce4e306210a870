"""Ordered per-key operations for keys that may have more rows than one task can sort.

A window partitioned by key would send all of those rows to one task. Instead, rows are split into range buckets
of roughly equal size, windows run per key and bucket, and a few rows per bucket carry results across boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tarnhouse.operators.reshape import with_pushdown_barrier
from tarnhouse.session import materialize_with_count, get_parallelism

MAX_RANGE_BUCKETS = 10_000
SAMPLES_PER_BUCKET = 5

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def ordered_sample(
    df: DataFrame, sort_col: str, sample_size: int, n_rows: int
) -> DataFrame:
    """Return a uniform sample of about `sample_size` rows (at most twice that), sorted by `sort_col`.

    Taking the top rows by hash would not need the input count `n_rows`, but would send `sample_size` rows from
    every task to a single task.
    """
    return (
        df.sample(min(1.0, sample_size / max(n_rows, 1)), seed=0)
        .orderBy(sort_col)
        .limit(2 * sample_size)
    )


def with_range_buckets(
    df: DataFrame,
    order_by: Sequence[Column | str],
    n_buckets: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add a range bucket ID, `slice`, that is non-decreasing in `order_by`, which should uniquely identify each row.

    Boundaries are sampled and fixed at call time, so unlike `repartitionByRange` partitions they are identical
    in every branch of a plan and after any retry. Pass `n_rows` to avoid a count.
    Also adds `is_cut`. Where it is false, all rows with that value of the first `order_by` column share one bucket.
    """
    n_buckets = n_buckets or min(
        4 * get_parallelism(df.sparkSession), MAX_RANGE_BUCKETS
    )
    sort_cols = (F.col(col) if isinstance(col, str) else col for col in order_by)
    keyed = df.withColumn(
        "_place",
        F.struct(*(col.alias(f"_{index}") for index, col in enumerate(sort_cols))),
    )
    n_rows = df.count() if n_rows is None else n_rows
    sample = ordered_sample(
        keyed.select("_place"), "_place", SAMPLES_PER_BUCKET * n_buckets, n_rows
    )
    sampled_keys = [
        row[0]
        for row in sample.select(
            F.to_json("_place", _MICROSECOND_TIMESTAMP_OPTIONS)
        ).collect()
    ]
    bounds = [
        sampled_keys[len(sampled_keys) * bucket // n_buckets]
        for bucket in range(1, n_buckets)
        if sampled_keys
    ]
    bounds_type = ArrayType(sample.schema["_place"].dataType)

    def to_literal(json_bounds: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(json_bounds)}]"),
            bounds_type,
            {**_MICROSECOND_TIMESTAMP_OPTIONS, "mode": "FAILFAST"},
        )

    # Binary search, unrolled into one projection per step so that Spark can compile it. Each step receives only
    # the boundaries it might compare against, and appends one bit to the bucket ID.
    bucketed = keyed.withColumn("slice", F.lit(0))
    for step in reversed(range(len(bounds).bit_length())):
        in_upper_half = F.get(
            to_literal(bounds[2**step - 1 :: 2 ** (step + 1)]), "slice"
        ) <= F.col("_place")
        bucketed = bucketed.withColumn(
            "slice",
            F.when(in_upper_half, F.expr("2 * slice + 1")).otherwise(
                F.expr("2 * slice")
            ),
        )
    lower_bound, upper_bound = (
        F.get(to_literal(bounds)["_0"], F.col("slice") - offset) for offset in (1, 0)
    )
    on_boundary = F.col("_place._0").eqNullSafe(lower_bound) | F.col(
        "_place._0"
    ).eqNullSafe(upper_bound)
    # Block predicate pushdown: a filter expression would triple in size at each search step.
    result = with_pushdown_barrier(
        bucketed, "_found", F.struct("slice", on_boundary.alias("is_cut"))
    )
    return result.select(*df.columns, "_found.*")


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    n_buckets: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Find each key's maximal runs of consecutive rows with equal `value_cols` (gaps and islands).

    Returns the keys, the values, `length`, and two structs of the `order_by` columns: `start` for the run's
    first row and `next_start` for the next run's, or null if there is none. `order_by` must be unique within a key.
    """
    bucketed = with_range_buckets(df, [*keys, *order_by], n_buckets, n_rows).select(
        *keys,
        "slice",
        F.struct(*order_by).alias("start"),
        F.struct(*value_cols).alias("_value"),
    )
    bucket_window = Window.partitionBy(*keys, "slice").orderBy("start")
    run_starts = bucketed.withColumns(
        {
            "_row_no": F.row_number().over(bucket_window),
            "_end": F.count("*").over(Window.partitionBy(*keys, "slice")) + 1,
            "_previous": F.lag("_value").over(bucket_window),
        }
    ).where("_value IS DISTINCT FROM _previous")
    partial_runs = run_starts.withColumns(
        {
            "length": F.coalesce(F.lead("_row_no").over(bucket_window), "_end")
            - F.col("_row_no"),
            "next_start": F.lead("start").over(bucket_window),
        }
    )

    # Only a bucket's first and last runs can cross a boundary, so move them to bucket -1 of their key to be merged.
    partial_runs = partial_runs.withColumn(
        "slice", F.expr("IF(_row_no = 1 OR next_start IS NULL, -1, slice)")
    )
    is_continuation = (F.col("_row_no") == 1) & F.col("_value").eqNullSafe(
        F.lag("_value").over(bucket_window)
    )
    numbered_runs = partial_runs.withColumns(
        {
            "_opens": ~is_continuation,
            "next_start": F.coalesce("next_start", F.lead("start").over(bucket_window)),
        }
    ).withColumn("_run_no", F.count_if("_opens").over(bucket_window))
    return (
        numbered_runs.groupBy(*keys, "slice", "_run_no", "_value")
        .agg(
            F.sum("length").alias("length"),
            F.min("start").alias("start"),
            F.max_by("next_start", "start").alias("next_start"),
        )
        .select(*keys, "_value.*", "length", "start", "next_start")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys and an equal or earlier `time_col`.

    The right columns are null if there is no match. `right` must have one row per key and time. Both sides are
    unioned into one timeline and the right rows are forward-filled, so no candidate row pairs are generated.
    """
    join_cols = [*keys, time_col]
    left_row = F.struct(*left.columns)
    right_row = F.struct(*(name for name in right.columns if name not in join_cols))
    left_events = left.select(
        *join_cols, F.xxhash64(left_row).alias("_turn"), left_row.alias("_left")
    )
    right_events = right.dropna(subset=join_cols).select(
        *join_cols, right_row.alias("_right")
    )
    # Right rows have a null `_turn`, so they sort before left rows with the same time.
    timeline, n_rows = materialize_with_count(
        left_events.unionByName(right_events, allowMissingColumns=True)
    )
    timeline = with_range_buckets(timeline, [*join_cols, "_turn"], n_buckets, n_rows)

    right_time = F.when(F.col("_right").isNotNull(), F.col(time_col))
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_rows = (
        timeline.groupBy(*keys, "slice")
        .agg(F.max_by("_right", right_time).alias("_right"))
        .withColumn(
            "_right", F.last("_right", ignorenulls=True).over(preceding_buckets)
        )
        .where("_right IS NOT NULL")
    )
    fill_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(time_col, "_turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumn("_right", F.last("_right", ignorenulls=True).over(fill_window))
        .where("_left IS NOT NULL")
        .select("_left.*", "_right.*")
    )
