"""Exact counts of hashed words over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.tasks import split_batches, sanitize_text
from tarnhouse.llm.words import split_terms

# Number of keys a task buffers before emitting a partial count for each distinct key.
_MAX_BUFFERED_KEYS = 1 << 22


def count_keys(
    docs: DataFrame, column: str, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return each 64-bit `key` that `extract_keys` produces from the texts, with its `count`."""

    def count_buffered_keys(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"key": keys.view(np.int64), "count": counts})

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            buffer.append(extract_keys(batch["text"]))
            if sum(map(len, buffer)) >= _MAX_BUFFERED_KEYS:
                yield count_buffered_keys(buffer)
                buffer = []
        if buffer:
            yield count_buffered_keys(buffer)

    partial_counts = docs.select(sanitize_text(column)).mapInArrow(
        count_partition_keys, "key bigint, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def hashes_to_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a slot in a table of `2 ** bits` entries."""
    return (hashes >> (64 - bits)).view(np.int64)


def document_frequencies(docs: DataFrame, column: str, bits: int) -> DataFrame:
    """Return the document frequency (`count`) of each slot (`key`) in a hashed vocabulary.

    The result has at most `2 ** bits` rows, regardless of the number of terms in the corpus.
    """

    def extract_distinct_slots(texts: pa.Array) -> np.ndarray:
        terms = split_terms(texts).hashes()
        return terms.with_values(hashes_to_slots(terms.values, bits)).distinct().values

    return count_keys(docs, column, extract_distinct_slots)
