"""Distinguish the current files of a zone's datasets from superseded versions and uncommitted writes."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions import keys
from tarnhouse.functions.text import is_full_match
from tarnhouse.storage.objects import get_objects, list_objects
from tarnhouse.storage.versions import NOTES, VERSIONS, Snapshot

_COMMIT_SCHEMA = "base string, replaced map<string, string>"
_VERSION_AND_PATH_PATTERN = rf"(?s)\A(?:({VERSIONS}/[^/]++)/)?+(.*)"


def list_stored_files(
    spark: SparkSession, zone: str, without: Collection[str] = ()
) -> DataFrame:
    """List a zone's objects with an `is_current` flag based on each dataset's latest commit, read on the executors.

    `stored_key` is the key from `list_objects`, and `object_key` is that key without its version folder.
    """
    key = F.col("object_key")
    listing_df = list_objects(spark, zone, without).withColumn(
        "dataset", keys.top_name(key)
    )
    latest_key = F.max_by(key, keys.base_name(key).cast("bigint")).alias("object_key")
    commit_keys_df = (
        listing_df.where(is_full_match(key, rf"[^/]++/{NOTES}/\d++"))
        .groupBy("dataset")
        .agg(latest_key)
    )
    commits_df = get_objects(commit_keys_df, zone).select(
        "dataset", F.from_json(F.expr("string(content)"), _COMMIT_SCHEMA).alias("note")
    )

    path, is_current = _place(F.substr(key, F.length("dataset") + 2), F.col("note"))
    logical_key = F.concat(F.left(key, F.length("dataset") + 1), path)
    output_columns = {
        "stored_key": key,
        "is_current": is_current,
        "object_key": logical_key,
    }
    return (
        listing_df.join(commits_df, "dataset", "left")
        .withColumns(output_columns)
        .drop("dataset", "note")
    )


def list_current_files(snapshot: Snapshot) -> DataFrame:
    """List a dataset's current Parquet files, with `stored_key` and `object_key` relative to the dataset root."""
    commit_json = F.lit(
        json.dumps({"base": snapshot.base, "replaced": snapshot.replaced})
    )
    path, is_current = _place(
        F.col("object_key"), F.from_json(commit_json, _COMMIT_SCHEMA)
    )
    is_data_file = path.endswith(".parquet") & ~keys.is_hidden(path)
    files_df = list_objects(snapshot.spark, snapshot.uri).where(
        is_current & is_data_file
    )
    return files_df.withColumns({"stored_key": F.col("object_key"), "object_key": path})


def find_orphan_files(spark: SparkSession, zone: str) -> DataFrame:
    """Return the key, size and modification time of unreferenced version files in `zone`, so they can be expired.

    Files from in-progress writes are also reported, so call this only when no writer is running.
    """
    orphans_df = list_stored_files(spark, zone).where(
        "NOT is_current AND stored_key <> object_key"
    )
    return orphans_df.select("stored_key", "size_bytes", "modified_at")


def _place(key: Column, commit: Column) -> tuple[Column, Column]:
    """Return a dataset-relative key's path within its version, and whether the file is current as of `commit`."""
    version, path = (
        F.regexp_extract(key, _VERSION_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    partition = keys.top_name(path)
    replaced = commit["replaced"]
    partition_version = F.when(
        F.map_contains_key(replaced, partition), replaced[partition]
    )
    return path, version.eqNullSafe(
        partition_version.otherwise(F.coalesce(commit["base"], F.lit("")))
    )
