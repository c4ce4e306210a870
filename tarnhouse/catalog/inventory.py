"""Lake inventory reports built from object listings.

A listing has the columns `object_key`, `size_bytes` and `modified_at`. Multi-zone listings also have `zone_name`,
and listings from an object store's inventory report have `etag`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions import keys
from tarnhouse.functions.text import is_full_match
from tarnhouse.operators.groups import with_group_totals

SMALL_OBJECT_BYTES = 1 << 20
TARGET_FILE_BYTES = 128 << 20

# Accuracy for percentile_approx: the rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 2_000

_TEMPORARY_PATH_PATTERN = r"(?:\A|/)_temporary(?:/|\z)"


def summarize_zones(
    listing_df: DataFrame, expected_zones: Sequence[str] = ("bronze", "silver", "gold")
) -> DataFrame:
    """Count objects, bytes and top-level names per zone. Zones in `expected_zones` are included even when empty."""
    top_level_totals_df = listing_df.groupBy(
        "zone_name", keys.top_name(F.col("object_key"))
    ).agg(
        F.count("*").alias("n_objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.expr("count_if(size_bytes = 0) AS n_empty"),
        F.lit(1).alias("n_top_names"),
        F.max("modified_at").alias("last_modified"),
    )
    expected_zones_df = listing_df.sparkSession.tvf.explode(
        F.lit(list(expected_zones))
    ).toDF("zone_name")
    sum_columns = ("n_objects", "total_bytes", "n_empty", "n_top_names")
    return (
        top_level_totals_df.unionByName(expected_zones_df, allowMissingColumns=True)
        .groupBy("zone_name")
        .agg(
            *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns),
            F.max("last_modified").alias("last_modified"),
        )
    )


def discover_tables(listing_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Classify each top-level name in a zone by `kind`: `dataset`, `empty` (no data) or `stray` (root-level object).

    `is_being_written` flags folders where a Spark job has started the first write but not committed it.
    `extra_aggs` are additional aggregations over the objects under each name.
    """
    key = F.col("object_key")
    is_data = keys.is_data_file(key)
    kind = (
        F.when(F.bool_or(is_data), "dataset")
        .when(F.bool_or(key.contains("/")), "empty")
        .otherwise("stray")
    )
    return listing_df.groupBy(keys.top_name(key).alias("table_name")).agg(
        kind.alias("kind"),
        F.count("*").alias("n_objects"),
        F.count_if(is_data).alias("n_data_files"),
        F.sum(F.when(is_data, F.col("size_bytes")).otherwise(0)).alias("data_bytes"),
        (
            F.bool_or(key.contains("/_temporary/"))
            & ~F.bool_or(key.endswith("/_SUCCESS"))
        ).alias("is_being_written"),
        *extra_aggs,
    )


def discover_partitions(listing_df: DataFrame) -> DataFrame:
    """Return one row per level of each Hive-style partition path that has data files, with the decoded value."""
    key = F.col("object_key")
    segment = F.col("segment")
    partitions_df = (
        listing_df.where(
            keys.is_data_file(key)
            & is_full_match(key, r"[^/]*+/(?:[^/=]++=[^/]*+/)++[^/]*+")
        )
        .groupBy(
            keys.top_name(key).alias("dataset"),
            F.regexp_extract(key, r"(?s)/(.*)/", 1).alias("partition_path"),
        )
        .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
    )
    name_and_value = F.split(segment, "=", 2)
    return partitions_df.select(
        "*", F.posexplode(F.split("partition_path", "/")).alias("position", "segment")
    ).select(
        "dataset",
        "partition_path",
        (F.col("position") + 1).alias("level"),
        name_and_value[0].alias("col_name"),
        keys.decode_partition_value(name_and_value[1]).alias("col_value"),
        "n_files",
        "total_bytes",
    )


def find_stale_datasets(listing_df: DataFrame) -> DataFrame:
    """Report each bronze dataset's freshness and the data pending promotion since its last gold write."""
    key = F.col("object_key")
    is_content = key.contains("/") & ~key.endswith("/") & ~keys.is_hidden(key)
    is_gold = (F.col("zone_name") == "gold") & key.endswith(".parquet")
    objects_df = listing_df.where(
        is_content
        & F.col("modified_at").isNotNull()
        & (is_gold | F.expr("zone_name = 'bronze'"))
    )
    objects_df = objects_df.withColumns(
        {
            "dataset": keys.top_name(key),
            "written": F.when(is_gold, F.col("modified_at")),
        }
    )
    is_pending = "gold_at IS NULL OR modified_at > gold_at"
    freshness_expr = "CASE WHEN gold_at IS NULL THEN 'never_promoted' WHEN n_pending > 0 THEN 'stale' ELSE 'current' END"
    return (
        with_group_totals(objects_df, "dataset", "object_key", F.max, gold_at="written")
        .where("zone_name = 'bronze'")
        .groupBy("dataset")
        .agg(
            F.max("modified_at").alias("bronze_at"),
            F.max("gold_at").alias("gold_at"),
            F.expr(f"count_if({is_pending}) AS n_pending"),
            F.expr(f"sum(IF({is_pending}, size_bytes, 0)) AS pending_bytes"),
        )
        .withColumn("freshness", F.expr(freshness_expr))
    )


def summarize_prefixes(listing_df: DataFrame) -> DataFrame:
    """Compute recursive storage usage per zone and prefix, including small objects and leftover temporary files.

    Objects are pre-aggregated by parent folder, so only the folder totals are exploded to ancestor prefixes.
    """
    key = F.col("object_key")
    size = F.col("size_bytes")
    metrics = {
        "n_objects": F.lit(1),
        "total_bytes": size,
        "n_small": size.between(1, SMALL_OBJECT_BYTES - 1).cast("int"),
        "leftover_bytes": F.when(key.rlike(_TEMPORARY_PATH_PATTERN), size).otherwise(0),
    }
    folder_totals_df = (
        listing_df.where(key.contains("/"))
        .groupBy("zone_name", keys.parent_prefix(key).alias("folder"))
        .agg(
            *(F.sum(value).alias(name) for name, value in metrics.items()),
            F.max("modified_at").alias("last_modified"),
        )
    )
    return (
        folder_totals_df.withColumn(
            "level", F.expr("explode(sequence(1, regexp_count(folder, '/')))")
        )
        .groupBy(
            "zone_name", F.expr("substring_index(folder, '/', level) || '/' AS prefix")
        )
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.max("last_modified").alias("last_modified"),
        )
    )


def plan_compactions(
    files_df: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Find folders with multiple files under a quarter of `target_bytes` and estimate their compacted file count."""
    is_small = is_compaction_candidate(target_bytes)
    n_compacted_files = F.greatest(
        F.ceil(F.col("small_bytes") / target_bytes), F.lit(1)
    )
    return (
        files_df.groupBy(keys.parent_prefix(F.col("object_key")).alias("folder"))
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(is_small).alias("n_small"),
            F.sum(F.when(is_small, F.col("size_bytes"))).alias("small_bytes"),
        )
        .where("n_small > 1")
        .withColumn(
            "files_after", F.col("n_files") - F.col("n_small") + n_compacted_files
        )
    )


def is_compaction_candidate(target_bytes: int) -> Column:
    return F.col("size_bytes") < target_bytes // 4


def find_duplicates(listing_df: DataFrame) -> DataFrame:
    """Find duplicate objects by ETag and size, reporting copy and zone counts, wasted bytes and the oldest copy."""
    sort_key = "struct(modified_at IS NULL, modified_at, zone_name, object_key)"
    return (
        listing_df.where("etag IS NOT NULL AND size_bytes > 0")
        .groupBy("etag", "size_bytes")
        .agg(
            F.count("*").alias("n_copies"),
            F.collect_set("zone_name").alias("zones"),
            F.expr(f"min({sort_key}) AS first"),
        )
        .where("n_copies > 1")
        .selectExpr(
            "etag",
            "size_bytes",
            "n_copies",
            "size(zones) AS n_zones",
            "size_bytes * (n_copies - 1) AS wasted_bytes",
            "first.zone_name AS first_zone",
            "first.object_key AS first_key",
        )
    )


def size_quantiles(listing_df: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 object size per zone and file extension."""
    quantiles = F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return listing_df.groupBy(
        "zone_name", keys.extension(F.col("object_key")).alias("extension")
    ).agg(
        F.count("*").alias("n_objects"),
        F.max("size_bytes").alias("max_bytes"),
        *(
            quantiles[index].alias(f"p{percentile}_bytes")
            for index, percentile in enumerate((50, 90, 99))
        ),
    )
