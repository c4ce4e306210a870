"""Maintain a deduplicated history of rate quotes from the polled API."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.lake import Lake
from tarnhouse.session import materialize_with_metrics
from tarnhouse.streaming import batches
from tarnhouse.subjects import rates

_QUOTE_COLUMNS = ("chart", "currency", "quoted_at", "rate")


@dataclass(frozen=True)
class RateHistorySink:
    """Appends quotes to a gold dataset partitioned by `quote_day`.

    A duplicate has the same day as the original, however late it arrives, so deduplication reads only that partition.
    """

    ARRIVING = batches.RESPONSE_SCHEMA

    lake: Lake
    name: str = "rate_history"

    def start(
        self, responses_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return batches.start(
            self.lake, self.name, responses_df, self.apply_batch, every
        )

    def apply_batch(self, responses_df: DataFrame, batch_id: int) -> None:
        quotes_df = rates.extract_quotes(responses_df).select(
            *_QUOTE_COLUMNS, F.col("quoted_at").cast("date").alias("quote_day")
        )
        quotes_df, metrics = materialize_with_metrics(
            quotes_df.distinct(), days=F.collect_set(F.expr("string(quote_day)"))
        )
        history = self.lake.in_gold(self.name)
        existing_df = history.read_partitions(
            "quote_day", metrics["days"], quotes_df.schema
        )
        history.append(
            quotes_df.join(existing_df, list(_QUOTE_COLUMNS), "left_anti"),
            ["quote_day"],
        )

    def read(self) -> DataFrame:
        schema = "chart string, currency string, quoted_at timestamp_ntz, rate double, quote_day date"
        return self.lake.in_gold(self.name).read(schema)
