"""Gold dataset maintenance: CDC merges, partition overwrites and small-file compaction.

Each job rewrites only the affected partitions, or the whole dataset if it is unpartitioned. Readers, including
those using a registered table, see the previous data until the write completes.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarnhouse.catalog.inventory import (
    TARGET_FILE_BYTES,
    is_compaction_candidate,
    plan_compactions,
)
from tarnhouse.functions import keys
from tarnhouse.lake import Lake
from tarnhouse.operators.changes import apply_changes
from tarnhouse.storage.datasets import parquet_writer
from tarnhouse.storage.folders import StorageUsage
from tarnhouse.storage.objects import copy_objects
from tarnhouse.storage.stored_files import list_current_files
from tarnhouse.storage.versions import Snapshot


class CompactionResult(NamedTuple):
    before: StorageUsage
    after: StorageUsage


def merge_changes(
    lake: Lake, name: str, changes_df: DataFrame, key: str, version: str
) -> DataFrame:
    """Merge a change log into a gold dataset using `apply_changes`, and return the stored result.

    Deletes are persisted as tombstones in silver, so a late-arriving older update cannot restore a deleted row.
    """
    dataset = lake.in_gold(name)
    tombstones = lake.in_silver(f"{name}_deletes")
    deletes_df = (
        changes_df.where("is_deleted")
        .select(key, version, "change_id", "is_deleted")
        .distinct()
    )
    if tombstones.exists():
        prior_deletes_df = tombstones.read(deletes_df.schema).join(
            changes_df, key, "left_semi"
        )
        changes_df, deletes_df = changes_df.unionByName(
            prior_deletes_df, allowMissingColumns=True
        ), deletes_df.subtract(prior_deletes_df)
    tombstones.append(deletes_df)

    # Use the change log's types for partition columns, which would otherwise be inferred from folder names.
    stored_schema = dataset.read().schema
    partition_by = dataset.snapshot().partition_by
    schema = StructType(
        [
            changes_df.schema[field.name] if field.name in partition_by else field
            for field in stored_schema
        ]
    )
    dataset.update(
        changes_df.select(key).distinct(),
        lambda df: apply_changes(df, changes_df, key, version),
        schema,
    )
    return dataset.read(schema)


def replace_partitions(
    lake: Lake, name: str, batch_df: DataFrame, partition_column: str
) -> None:
    """Overwrite the gold dataset partitions present in `batch_df`, leaving the others untouched."""
    lake.in_gold(name).overwrite_partitions(batch_df, partition_column)


def compact(
    lake: Lake, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact a gold dataset's files that are smaller than a quarter of `target_bytes`, regardless of file count.

    Partitions with nothing to compact are untouched. In the others, tasks copy the large files unchanged.
    Unpartitioned datasets need no shuffle. For partitioned ones, Spark's advisory partition size sets the file size.
    """
    dataset = lake.in_gold(name)
    snapshot = dataset.snapshot()
    files_df = list_current_files(snapshot)
    usage_before = _compute_usage(files_df)
    # Treat an unpartitioned dataset as a single partition named "".
    get_partition = keys.top_name if snapshot.partition_by else lambda path: F.lit("")
    plan_df = (
        plan_compactions(files_df, target_bytes)
        .groupBy(get_partition(F.col("folder")))
        .agg(F.sum("small_bytes"))
    )
    if not (small_file_bytes := dict(plan_df.collect())):
        return CompactionResult(usage_before, usage_before)

    compaction_df = _read_small_files(
        snapshot,
        list(small_file_bytes) if snapshot.partition_by else None,
        target_bytes // 4,
    )
    if not snapshot.partition_by:
        compaction_df = compaction_df.coalesce(
            max(1, math.ceil(small_file_bytes[""] / target_bytes))
        )
    large_files_df = files_df.where(
        ~is_compaction_candidate(target_bytes)
        & get_partition(F.col("object_key")).isin(*small_file_bytes)
    )

    def write_compacted(folder: str) -> None:
        parquet_writer(compaction_df, snapshot.partition_by).save(folder)
        if usage_before.n_bytes > sum(small_file_bytes.values()):
            copy_objects(
                large_files_df.withColumnRenamed("stored_key", "source_key"),
                dataset.uri,
                folder,
            )

    (
        dataset.replace_partitions_with
        if snapshot.partition_by
        else dataset.replace_with
    )(write_compacted, snapshot.partition_by)
    usage_after = _compute_usage(list_current_files(dataset.snapshot()))
    # Compacted files compress better than their inputs, so they may still be small enough for another pass.
    if not snapshot.partition_by and 1 < usage_after.n_files < usage_before.n_files:
        usage_after = compact(lake, name, target_bytes).after
    return CompactionResult(usage_before, usage_after)


def _compute_usage(files_df: DataFrame) -> StorageUsage:
    return StorageUsage(
        *files_df.selectExpr("count(*)", "coalesce(sum(size_bytes), 0)").first()
    )


def _read_small_files(
    snapshot: Snapshot, partitions: list[str] | None, threshold_bytes: int
) -> DataFrame:
    """Read the small files with schema merging. Partition columns stay strings to preserve values like `007`."""
    merged_schema = snapshot.read(partitions=partitions, mergeSchema=True).schema
    schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in snapshot.partition_by else f
            for f in merged_schema
        ]
    )
    df = snapshot.read(
        schema, partitions, adding={"_file_size": F.col("_metadata.file_size")}
    )
    return df.where(F.col("_file_size") < threshold_bytes).drop("_file_size")
