"""Parallel reads of a full document collection, partitioned by ID range."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, pairwise
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarnhouse.session import get_parallelism

_DOCUMENTS_PER_BATCH = 2_000
_SAMPLES_PER_RANGE = 20


class Collection(Protocol):
    """A document collection. Instances are serialized to executors, so they must open connections lazily."""

    def sample_ids(self, n_ids: int) -> list[Any]:
        """Return a uniform sample of about `n_ids` IDs in the collection's sort order."""

    def scan(self, start: Any, end: Any) -> Iterator[str]:
        """Yield each document with an ID in [`start`, `end`) as Extended JSON. None means unbounded."""


@dataclass(frozen=True)
class MongoCollection:
    """A MongoDB collection. Requires `pymongo` on the driver and all executors."""

    uri: str = field(repr=False)
    database: str
    name: str

    def sample_ids(self, n_ids: int) -> list[Any]:
        from pymongo import MongoClient

        pipeline = [
            {"$sample": {"size": n_ids}},
            {"$project": {"_id": 1}},
            {"$sort": {"_id": 1}},
        ]
        with MongoClient(self.uri) as client:
            return [
                document["_id"]
                for document in client[self.database][self.name].aggregate(pipeline)
            ]

    def scan(self, start: Any, end: Any) -> Iterator[str]:
        from bson import json_util
        from pymongo import MongoClient

        # Index bounds cover IDs of every BSON type, whereas `$gte` and `$lt` only match IDs of the bound's type.
        bounds = {
            name: [("_id", value)]
            for name, value in (("min", start), ("max", end))
            if value is not None
        }
        with MongoClient(self.uri) as client:
            yield from map(
                json_util.dumps,
                client[self.database][self.name].find(hint=[("_id", 1)], **bounds),
            )


def read_collection(
    spark: SparkSession, collection: Collection, n_ranges: int | None = None
) -> DataFrame:
    """Read each document once into a `document` column of Extended JSON strings.

    Range boundaries come from sampled IDs, so partitions stay roughly balanced even when the IDs are skewed.
    """
    n_ranges = n_ranges or get_parallelism(spark)
    sample = [
        doc_id
        for doc_id in collection.sample_ids(n_ranges * _SAMPLES_PER_RANGE)
        if doc_id is not None
    ]
    quantiles = [
        sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample
    ]
    boundaries = [
        current
        for previous, current in pairwise([None, *quantiles])
        if current != previous
    ]
    ranges = list(pairwise([None, *boundaries, None]))

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            for documents in batched(
                collection.scan(*ranges[index]), _DOCUMENTS_PER_BATCH
            ):
                yield pa.record_batch({"document": pa.array(documents, pa.string())})

    return spark.range(len(ranges), numPartitions=len(ranges)).mapInArrow(
        scan_ranges, "document string"
    )
