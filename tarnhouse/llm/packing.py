"""Pack documents into fixed-length training sequences by solving a cutting-stock problem.

Only documents longer than a sequence are split. The solver derives packing patterns and their counts from a
histogram of chunk lengths. Each chunk is then assigned to a sequence by its rank within its size bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import sizes_to_offsets, concat_ranges
from tarnhouse.llm.cutting_stock import plan_patterns
from tarnhouse.llm.tasks import broadcast_to_workers, split_batches, sanitize_text
from tarnhouse.llm.tokens import TokenLookup
from tarnhouse.session import materialize_as_table, get_parallelism

ID_BYTES = 4

# Maximum number of hash ranges ("lanes") used to rank the chunks of one size bucket in parallel.
_MAX_LANES = 4_096


def tokenize_and_chunk(
    docs: DataFrame, lookup: TokenLookup, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split the ids into chunks of at most `max_tokens`.

    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and `ids`, encoded as
    little-endian unsigned 32-bit integers. A null or empty text yields one chunk containing only `end_id`. Every row
    is treated as a document, even if its id is null or duplicated. Other columns are ignored.
    """
    get_lookup = broadcast_to_workers(docs.sparkSession, lookup)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoded = get_lookup().ids(batch["text"])
            ids = np.insert(encoded.values, encoded.bounds[1:], end_id)
            doc_tokens = encoded.sizes + 1
            n_chunks = -(-doc_tokens // max_tokens)
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            start = concat_ranges(0, n_chunks) * max_tokens
            length = np.minimum(doc_tokens[doc_idx] - start, max_tokens)
            buffers = map(
                pa.py_buffer,
                (
                    (sizes_to_offsets(length) * ID_BYTES).astype(np.int32),
                    ids.astype("<u4"),
                ),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(length), [None, *buffers]
                    ),
                }
            )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text("text")
    )
    return texts_df.mapInArrow(
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(
    chunks_df: DataFrame, max_tokens: int, n_buckets: int = 256
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and a token `offset` within that sequence.

    Raises ValueError if any `length` is null or outside 1 to `max_tokens`. Existing `sequence_id` and `offset` columns
    are replaced, other columns are preserved, and duplicate rows are placed separately. For planning, lengths are
    rounded up into `n_buckets` size buckets, which costs half a bucket width of padding per chunk. Offsets use the
    actual lengths and leave no gaps. Empty input returns no rows.
    """
    spark = chunks_df.sparkSession
    n_buckets = min(n_buckets, max_tokens)
    n_lanes = min(get_parallelism(spark), _MAX_LANES)
    materialized_df = materialize_as_table(chunks_df.drop("sequence_id", "offset"))
    size_bucket = F.when(
        F.col("length").between(1, max_tokens),
        F.expr(f"(length * {n_buckets}L - 1) DIV {max_tokens}"),
    )
    bucketed_df = materialized_df.select(
        F.struct("*").alias("piece"), size_bucket.alias("size")
    )
    # Chunks that tie on this hash are identical, so tie-breaking does not matter. Lanes are contiguous
    # hash ranges, so the ranks do not depend on the number of lanes.
    lane = F.shiftright(F.shiftright("turn", 32) * n_lanes, 32)
    bucketed_df = bucketed_df.withColumn("turn", F.xxhash64("piece")).withColumn(
        "lane", lane
    )

    histogram = (
        bucketed_df.groupBy("size", "lane")
        .count()
        .toArrow()
        .sort_by([("size", "ascending"), ("lane", "ascending")])
    )
    if histogram["size"].null_count:
        raise ValueError(f"Every piece needs a length from 1 to {max_tokens}.")
    counts = histogram["count"].to_numpy()
    demand = np.bincount(histogram["size"].to_numpy(), counts, n_buckets).astype(
        np.int64
    )
    lane_offsets = histogram.drop_columns("count").append_column(
        "first_rank", [sizes_to_offsets(counts)[:-1]]
    )

    rank_in_lane = (
        F.row_number().over(Window.partitionBy("size", "lane").orderBy("turn")) - 1
    )
    ranked_df = bucketed_df.withColumn("in_lane", rank_in_lane).join(
        F.broadcast(spark.createDataFrame(lane_offsets)), ["size", "lane"]
    )
    assigned_df = (
        ranked_df.withColumn("rank", F.expr("first_rank + in_lane"))
        .join(F.broadcast(_build_pattern_slots(spark, *plan_patterns(demand))), "size")
        .where("rank >= from_rank AND rank < to_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - from_rank) DIV per_sequence"),
        )
    )
    cumulative_length = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    return assigned_df.select(
        "piece.*",
        "sequence_id",
        (cumulative_length - F.col("piece.length")).alias("offset"),
    )


def assemble_sequences(
    packed_df: DataFrame, max_tokens: int, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens` and its chunks' `ids` concatenated in offset order.

    Sequences are padded to `max_tokens` unless their length is a power of two, which a trainer can batch as is.
    """
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(
        F.rpad(ids, max_tokens * ID_BYTES, padding)
    )
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    return sequences_df.select("sequence_id", "n_tokens", padded_ids.alias("ids"))


def _build_pattern_slots(
    spark: SparkSession, patterns: np.ndarray, counts: np.ndarray
) -> DataFrame:
    """Return the range of chunk ranks assigned to each pattern's sequences, per size bucket in that pattern."""
    size_bucket, pattern_idx = np.nonzero(patterns.T)
    per_sequence = patterns[pattern_idx, size_bucket]
    rank_offsets = sizes_to_offsets(per_sequence * counts[pattern_idx])
    columns = {
        "size": size_bucket,
        "from_rank": rank_offsets[:-1],
        "to_rank": rank_offsets[1:],
        "first_sequence": sizes_to_offsets(counts)[pattern_idx],
        "per_sequence": per_sequence,
    }
    return spark.createDataFrame(pa.table(columns))
