"""Maintain the current state of a collection from a stream of its dumps."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.lake import Lake
from tarnhouse.session import materialize, run_concurrently
from tarnhouse.storage import folders
from tarnhouse.streaming import batches
from tarnhouse.subjects import colors

_STORED_SCHEMA = """
    _id string, color string, value string, dumped_at timestamp_ntz, object_key string, doc_no int, n_versions bigint,
    batch_id bigint
"""


@dataclass(frozen=True)
class ColorUpsertSink:
    """Upserts documents by `_id` into a gold dataset and quarantines the keys of malformed dumps.

    Each batch is written to silver as a delta, without reading existing rows. Deltas are compacted into gold once they
    reach `fold_share` of its size, which bounds write amplification. `read` merges on read and is always current,
    while the gold table reflects the last compaction (`fold`). A replayed batch overwrites its own delta.
    """

    ARRIVING = "object_key string, dumped_at timestamp_ntz, dump_json string"

    lake: Lake
    name: str = "current_colors"
    fold_share: float = 0.5

    def start(self, dumps_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return batches.start(self.lake, self.name, dumps_df, self.apply_batch, every)

    def apply_batch(self, dumps_df: DataFrame, batch_id: int) -> None:
        spark = self.lake.spark
        deltas = self.lake.in_silver(self.name)
        gold = self.lake.in_gold(self.name)
        parsed_df = materialize(colors.parse_dumps(dumps_df))
        delta_df, malformed_df = (
            df.withColumn("batch_id", F.lit(batch_id))
            for df in (
                colors.get_latest_documents(parsed_df),
                colors.find_malformed_dumps(parsed_df),
            )
        )
        writes = {
            "delta": partial(deltas.overwrite_partitions, delta_df, "batch_id"),
            "report": partial(
                self.lake.quarantine(self.name).overwrite_partitions,
                malformed_df,
                "batch_id",
            ),
        }
        run_concurrently(dumps_df.sparkSession, writes)
        gold_bytes = (
            folders.get_usage(spark, gold.location()).n_bytes if gold.exists() else 0
        )
        if deltas.snapshot().n_partition_bytes() >= self.fold_share * gold_bytes:
            self.fold()

    def fold(self) -> None:
        """Compact the deltas into the gold table. Call only from a batch or while the stream is stopped."""
        deltas = self.lake.in_silver(self.name)
        if deltas.snapshot().partitions() or not self.lake.in_gold(self.name).exists():
            self.lake.in_gold(self.name).overwrite(self._merged())
            deltas.replace_with(partial(folders.make, self.lake.spark), ["batch_id"])

    def read(self) -> DataFrame:
        return self._merged().drop("doc_no", "batch_id")

    def _merged(self) -> DataFrame:
        gold = self.lake.in_gold(self.name)
        deltas = self.lake.in_silver(self.name).snapshot()
        versions_df = deltas.read(_STORED_SCHEMA)
        if gold.exists():
            compacted_df = gold.read(_STORED_SCHEMA)
            if not deltas.partitions():
                return compacted_df
            # An interrupted compaction may leave deltas that have already been merged into gold.
            last_compacted_batch = compacted_df.selectExpr(
                "coalesce(max(batch_id), -1)"
            ).scalar()
            versions_df = compacted_df.union(
                versions_df.where(F.col("batch_id") > last_compacted_batch)
            )
        merged_df = versions_df.groupBy("_id").agg(
            F.max_by(
                F.struct("color", "value", *colors.VERSION_COLUMNS),
                F.struct(*colors.VERSION_COLUMNS),
            ).alias("current"),
            F.sum("n_versions").alias("n_versions"),
            F.max("batch_id").alias("batch_id"),
        )
        return merged_df.select("_id", "current.*", "n_versions", "batch_id")
