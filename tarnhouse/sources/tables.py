"""Readers for source tables stored in one folder as `<name>.parquet` files or directories."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.storage import folders

# The minimum compressed input size per task, and the size at which Spark splits files automatically.
_MIN_TASK_BYTES = 64 << 10
_SPLIT_BYTES = 128 << 20


def table_uri(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_uri(folder, name))


def load_for_parsing(
    spark: SparkSession, folder: str, name: str, *unique_key: str
) -> DataFrame:
    """Load a table for expensive per-row processing, repartitioning if it has too few files to use all cores.

    Hash partitioning by `unique_key` avoids the sort Spark adds to make round-robin partitioning deterministic.
    """
    df = load_table(spark, folder, name)
    usage = folders.get_usage(spark, table_uri(folder, name))
    n_tasks = get_parsing_parallelism(spark, usage.n_bytes)
    has_enough_partitions = n_tasks <= max(
        usage.n_files, math.ceil(usage.n_bytes / _SPLIT_BYTES)
    )
    return df if has_enough_partitions else df.repartition(n_tasks, *unique_key)


def get_parsing_parallelism(spark: SparkSession, n_bytes: float) -> int:
    """Return the number of tasks to use for parsing `n_bytes` of compressed text."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, int(n_bytes // _MIN_TASK_BYTES)
    )
    return max(1, usable_cores, math.ceil(n_bytes / _SPLIT_BYTES))
