"""Hourly counts of successful and failed fetches per host."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.lake import Lake
from tarnhouse.session import materialize, materialize_with_metrics, run_concurrently
from tarnhouse.streaming import batches
from tarnhouse.subjects import fetches


@dataclass(frozen=True)
class FetchHealthSink:
    """Maintains hourly fetch counts in a gold dataset partitioned by `fetch_day`.

    Silver stores one small fact row per distinct response. Each batch reads the affected hours once and
    recomputes their counts, so duplicates are ignored and a late response updates its event-time hour.
    """

    ARRIVING = batches.RESPONSE_SCHEMA

    lake: Lake
    name: str = "fetch_health"

    def start(
        self, responses_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return batches.start(
            self.lake, self.name, responses_df, self.apply_batch, every
        )

    def apply_batch(self, responses_df: DataFrame, batch_id: int) -> None:
        hour = F.col("hour_start")
        silver = self.lake.in_silver(self.name)
        gold = self.lake.in_gold(self.name)
        facts_df = fetches.extract_health_facts(responses_df).withColumn(
            "fetch_day", hour.cast("date")
        )
        facts_df, metrics = materialize_with_metrics(
            facts_df, hours=F.collect_set(hour.cast("string"))
        )
        days = {timestamp.partition(" ")[0] for timestamp in metrics["hours"]}
        hour_literals = ", ".join(
            f"TIMESTAMP_NTZ '{timestamp}'" for timestamp in metrics["hours"]
        )
        is_affected_hour = F.expr(f"hour_start IN ({hour_literals or 'NULL'})")

        existing_df = silver.read_partitions("fetch_day", days, facts_df.schema).where(
            is_affected_hour
        )
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            facts_df.withColumn("is_new", F.lit(True))
        )
        deduplicated_df = materialize(
            combined_df.groupBy(*facts_df.columns).agg(
                F.bool_and("is_new").alias("is_new")
            )
        )
        counts_df = fetches.aggregate_hourly_health(deduplicated_df).withColumn(
            "fetch_day", hour.cast("date")
        )
        unchanged_df = gold.read_partitions("fetch_day", days, counts_df.schema).where(
            ~is_affected_hour
        )
        writes = {
            "responses": partial(
                silver.append,
                deduplicated_df.where("is_new").drop("is_new"),
                ["fetch_day"],
            ),
            "counts": partial(
                gold.overwrite_partitions, counts_df.union(unchanged_df), "fetch_day"
            ),
        }
        run_concurrently(responses_df.sparkSession, writes)

    def read(self) -> DataFrame:
        counts_ddl = (
            "n_responses bigint, n_good bigint, n_no_answer bigint, good_bytes bigint"
        )
        return self.lake.in_gold(self.name).read(
            f"host string, hour_start timestamp_ntz, {counts_ddl}, fetch_day date"
        )
