"""Compare the buckets in an object store with the lake's expected zones."""

from __future__ import annotations

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions import keys
from tarnhouse.storage import folders
from tarnhouse.storage.objects import list_objects

_TOTAL_COLUMNS = ("n_objects", "total_bytes")


def list_buckets(spark: SparkSession, root: str, zones: Collection[str]) -> DataFrame:
    """Return `status`, `n_objects` and `total_bytes` for each bucket found under `root` or listed in `zones`.

    The status is `zone` for an expected bucket that exists, `other` for an unexpected bucket, and `missing`
    (with null totals) for an expected bucket that does not exist. No buckets are created.
    """
    key = F.col("object_key")
    existing_buckets = set(folders.list_subfolders(spark, root))
    statuses = dict.fromkeys(zones, "missing") | {
        name: "zone" if name in zones else "other" for name in existing_buckets
    }
    columns = (
        pa.array(column, pa.string()) for column in (statuses, statuses.values())
    )
    buckets_df = spark.createDataFrame(
        pa.table(list(columns), ["bucket_name", "status"])
    )
    objects_df = (
        list_objects(spark, root)
        .where(key.contains("/"))
        .withColumn("bucket_name", keys.top_name(key))
    )
    totals_df = (
        objects_df.groupBy("bucket_name")
        .agg(F.count("*"), F.sum("size_bytes"))
        .toDF("bucket_name", *_TOTAL_COLUMNS)
    )
    zero_fill_exprs = {
        name: F.expr(f"IF(status = 'missing', NULL, coalesce({name}, 0))")
        for name in _TOTAL_COLUMNS
    }
    return buckets_df.join(totals_df, "bucket_name", "left").withColumns(
        zero_fill_exprs
    )
