"""Promote enterprise records incrementally as their files arrive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.lake import Lake
from tarnhouse.session import materialize_with_metrics, run_concurrently
from tarnhouse.streaming import batches
from tarnhouse.subjects import enterprises

_VERSION_SCHEMA = (
    "source_file string, modified_at timestamp_ntz, file_path string, batch_id bigint"
)
_RECORD_SCHEMA = """
    Year int, Firm_id bigint, Industry_code string, Area string, Variable string, Units string, Value float,
    source_file string, batch_id bigint
"""


@dataclass(frozen=True)
class EnterpriseRecordSink:
    """Maintains typed records from the latest version of each file in gold, even if versions arrive out of order.

    Gold is partitioned by ingestion batch, and silver logs the batch ID of each ingested file version.
    A file is ingested unless a newer version is logged. New file names only add a partition; a redelivered file
    also rewrites the one partition that held it. A replayed batch overwrites its own partition.
    """

    ARRIVING = "file_path string, modified_at timestamp_ntz, content binary"

    lake: Lake
    name: str = "arrived_enterprise_records"

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return batches.start(self.lake, self.name, files_df, self.apply_batch, every)

    def apply_batch(self, files_df: DataFrame, batch_id: int) -> None:
        ingest_log = self.lake.in_silver(self.name)
        gold = self.lake.in_gold(self.name)
        accepted_df = enterprises.get_latest_files(files_df)
        previous_batch = F.lit(None).cast("bigint")
        if ingest_log.exists():
            version = F.struct(*enterprises.VERSION_COLUMNS)
            previous_batch = F.col("earlier_batch")
            ingested = (
                ingest_log.read(_VERSION_SCHEMA)
                .where(F.col("batch_id") < batch_id)
                .groupBy("source_file")
            )
            ingested = ingested.agg(
                F.max(version).alias("logged"), F.max("batch_id").alias("earlier_batch")
            )
            is_current = F.isnull("logged") | (version >= F.col("logged"))
            accepted_df = accepted_df.join(ingested, "source_file", "left").where(
                is_current
            )
        accepted_df = accepted_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        accepted_df, metrics = materialize_with_metrics(
            accepted_df, outdated=F.collect_set(previous_batch)
        )

        existing_df = gold.read_partitions(
            "batch_id", metrics["outdated"], _RECORD_SCHEMA
        )
        unchanged_df = existing_df.join(accepted_df, "source_file", "left_anti")
        records_df = enterprises.cast_records(enterprises.parse_records(accepted_df))
        records_df = records_df.select(
            *enterprises.FIELDS, "source_file", "batch_id"
        ).unionByName(unchanged_df)
        stale_partitions = [
            f"batch_id={stale_batch_id}" for stale_batch_id in metrics["outdated"]
        ]
        writes = {
            "records": partial(
                gold.overwrite_partitions, records_df, "batch_id", stale_partitions
            ),
            "log": partial(
                ingest_log.append,
                accepted_df.select(
                    "source_file", *enterprises.VERSION_COLUMNS, "batch_id"
                ),
            ),
        }
        run_concurrently(files_df.sparkSession, writes)

    def read(self) -> DataFrame:
        return self.lake.in_gold(self.name).read(_RECORD_SCHEMA).drop("batch_id")
