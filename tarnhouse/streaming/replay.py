"""Replay a stored table as a stream, so backfills run the same code as the live streaming job."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.session import create_scratch_folder
from tarnhouse.sources.tables import get_parsing_parallelism
from tarnhouse.storage import folders


def replay(
    spark: SparkSession, uri: str, order_column: str, n_batches: int = 3
) -> DataFrame:
    """Read the Parquet table at `uri` as a stream of about `n_batches` micro-batches.

    A table with enough files is streamed in place. Otherwise it is first range-partitioned by `order_column`
    into a scratch folder, with one file per task in each batch.
    """
    df = spark.read.parquet(uri)
    n_files, n_bytes = folders.get_usage(spark, uri)
    if n_files <= n_batches:
        n_files = n_batches * get_parsing_parallelism(spark, n_bytes / n_batches)
        uri = f"{create_scratch_folder(spark, 'replay')}/rows"
        df.repartitionByRange(n_files, order_column).write.parquet(uri)
    reader = spark.readStream.schema(df.schema)
    return reader.option("maxFilesPerTrigger", math.ceil(n_files / n_batches)).parquet(
        uri
    )
