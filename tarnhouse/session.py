"""Helpers for SparkSession creation, shared scratch storage, lineage truncation and concurrent jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarnhouse.storage import folders

Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Default format for tables created in SQL without a USING clause. Gold datasets are always Parquet.
    "spark.sql.sources.default": "orc",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed text is expensive to process per byte, so even small shuffles benefit from multiple tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Applications are single-tenant. A shared class loader lets streaming and iterative jobs reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one with the lake's defaults. Settings in `options` take precedence."""
    defaults = (
        {}
        if SparkSession.getActiveSession()
        else {"spark.app.name": "tarnhouse", **SESSION_DEFAULTS}
    )
    return SparkSession.builder.config(
        map={**defaults, **(options or {})}
    ).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the greater of default parallelism and the configured shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 1))


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(
            checkpoint_dir
            or _create_unique_folder(
                spark, f"file:{tempfile.gettempdir()}", "tarnhouse"
            )
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named folder in shared storage that is deleted when the application exits."""
    return _create_unique_folder(spark, get_shared_folder(spark), prefix)


def _create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    return folders.create_temp_folder(spark, parent, f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage so that they survive executor loss and are never recomputed."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back. Use instead of `materialize` for iterative self-joins.

    A checkpoint inherits Spark's size estimate, which each self-join squares until planning takes longer
    than execution. A Parquet table reports its actual size.
    """
    uri = f"{create_scratch_folder(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(uri)


def materialize_with_metrics(
    rows: DataFrame,
    materializer: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materializer(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    return materialized_df, metrics["n_rows"]


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]], max_workers: int = 8
) -> dict[str, Result]:
    """Run independent steps as concurrent Spark jobs and return their results by name.

    A failing step does not stop the others. Once all steps finish, a single error is re-raised and multiple
    errors are raised as an exception group. Each error is annotated with the name of its step.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception() is not None
    }
    for name, error in errors.items():
        error.add_note(f"Failed step: {name}")
    if len(errors) > 1:
        raise BaseExceptionGroup(
            f"Failed steps: {', '.join(errors)}", list(errors.values())
        )
    return {name: future.result() for name, future in futures.items()}
