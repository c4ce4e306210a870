"""Helpers for running vectorized code over a text column in Spark tasks with bounded memory."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Value = TypeVar("Value")

# Approximate bytes a task processes at a time; a longer text is processed whole. Each row adds a fixed overhead.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TREE_FAN_IN = 32


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at twice `SLICE_BYTES`, unless the session already sets a byte limit.

    Spark defaults to batches of up to 64 MiB, and an executor and its workers hold several off-heap copies of each.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def slice_by_bytes(texts: pa.Array) -> list[slice]:
    """Return consecutive row slices of about `SLICE_BYTES` each, or one empty slice for empty input."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying `slice_by_bytes` to its `text` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. It receives one slice at a time, with no nulls."""

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts)]
        )

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return text_udf.asNondeterministic()(sanitize_text(column))


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "record")
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({name: F.col(temp_col)[name] for name in field_names})
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def broadcast_to_workers(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast `value` for text-processing tasks and apply `limit_arrow_batch_size`.

    Returns a getter that tasks call to access the worker-local copy of the value, which is cached across tasks.
    """
    limit_arrow_batch_size(spark)
    # Use cloudpickle because Spark pickles a broadcast's classes by reference, and executors may fail to import them.
    broadcast_var = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get_value() -> Value:
        cache = broadcast_var.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]

    return get_value


def tree_sum_vectors(
    docs: DataFrame,
    column: str,
    compute_vector: Callable[[Iterator[pa.Array]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Apply `compute_vector` to each partition's texts and sum the resulting vectors of length `size`.

    Uses tree aggregation so no process receives more than a few dozen vectors, regardless of the partition count.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batch["text"] for batch in split_batches(batches))
        yield pa.record_batch({"vector": [vector.astype(np.float64).tobytes()]})

    vectors_rdd = (
        docs.select(sanitize_text(column))
        .mapInArrow(aggregate_partition, "vector binary")
        .rdd
    )
    depth = math.ceil(math.log(max(vectors_rdd.getNumPartitions(), 2), _TREE_FAN_IN))
    total = vectors_rdd.map(lambda row: np.frombuffer(row.vector)).treeAggregate(
        0.0, operator.add, operator.add, depth
    )
    return np.zeros(size) + total
