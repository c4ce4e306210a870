"""Shared micro-batch setup for the streaming sinks.

Late rows must never be dropped, so no watermark could evict keys and a state store would grow without bound.
The sinks deduplicate against the stored dataset instead, and each micro-batch updates only the affected
partitions. Spark may replay a batch after a restart, so applying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.lake import Lake

RESPONSE_SCHEMA = "response_id bigint, url string, fetched_at timestamp_ntz, http_status int, body string"


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start the stream `name`, resuming from its checkpoint if one exists.

    `every` is the trigger interval, such as "1 minute". If None, the query processes the available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = f"{lake.silver.rstrip('/')}/_streams/{name}"
    return (
        stream_df.writeStream.foreachBatch(apply_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_path)
    )
