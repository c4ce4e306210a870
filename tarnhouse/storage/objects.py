"""Distributed object I/O: write, list and read opaque bytes by key on the executors.

Spark's `binaryFile` source cannot write, and it skips empty files and names that start with an underscore
or a dot, so these transfers run inside tasks. A key is a path relative to a folder, and the `key` argument
names the column that holds it. A key that would escape its folder fails the job, as does any storage error.
"""

from __future__ import annotations

import re
import shutil
from codecs import BOM_UTF8
from collections import deque
from collections.abc import Callable, Collection, Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tarnhouse.functions.keys import is_safe_relative_key
from tarnhouse.session import materialize, materialize_with_metrics, get_parallelism
from tarnhouse.storage import folders
from tarnhouse.storage.clients import REQUESTS_PER_TASK, FolderClient

BLOCK_BYTES = 4 << 20

# A listing task stops after this many entries. Each folder it opens counts as FOLDER_LISTING_COST entries.
INITIAL_LISTING_BUDGET = 20_000
FOLDER_LISTING_COST = 20

_PEEK_BYTES = 64 << 10
_EMPTY_LINES_PATTERN = re.compile(rb"(?:\r?\n)*+")

_LISTING_SCHEMA = (
    "object_key string, size_bytes long, modified_at timestamp_ntz, unlisted boolean"
)
_LISTING_ARROW_TYPE = pa.struct(
    {
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "unlisted": pa.bool_(),
    }
)

Batches = Iterator[pa.RecordBatch]


def put_objects(df: DataFrame, folder: str, key: str = "object_key") -> DataFrame:
    """Write each row's `content` to its key, overwriting any existing object. Keys must be unique.

    Runs eagerly and returns the input without `content`, one row per written object.
    Task retries are idempotent: they write the same bytes to the same keys.
    """
    folders.make(df.sparkSession, folder)
    client = FolderClient.at(df.sparkSession, folder)

    def put_batches(batches: Batches) -> Batches:
        for batch in batches:
            client.each(
                client.put, batch[key].to_pylist(), batch["content"].to_pylist()
            )
            yield batch.drop_columns("content")

    validated_df = _with_validated_key(df, key)
    return materialize(
        validated_df.mapInArrow(put_batches, validated_df.drop("content").schema)
    )


def copy_objects(
    df: DataFrame, source_folder: str, folder: str, key: str = "object_key"
) -> DataFrame:
    """Like `put_objects`, but stream each object from `source_key` in `source_folder`, so it can be any size."""
    folders.make(df.sparkSession, folder)
    source = FolderClient.at(df.sparkSession, source_folder)
    target = FolderClient.at(df.sparkSession, folder)

    def copy_object(source_key: str, target_key: str) -> None:
        with source.open(source_key) as source_stream, target.create(
            target_key
        ) as target_stream:
            shutil.copyfileobj(source_stream, target_stream, 1 << 20)

    def copy_batches(batches: Batches) -> Batches:
        for batch in batches:
            target.each(
                copy_object, batch["source_key"].to_pylist(), batch[key].to_pylist()
            )
            yield batch

    validated_df = _with_validated_key(_repartition_requests(df, key), key)
    return materialize(validated_df.mapInArrow(copy_batches, validated_df.schema))


def get_objects(df: DataFrame, folder: str, key: str = "object_key") -> DataFrame:
    """Read the object at each row's key into a `content` column."""
    return inspect_objects(df, folder, lambda stream: stream.read(), key)


def get_line_blocks(
    listing_df: DataFrame,
    folder: str,
    key: str = "object_key",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the listed text objects in line-aligned blocks, so tasks can read a large object in parallel.

    Adds a zero-based `block_no` and `content`. A line belongs to the block in which it starts, except that the
    first non-empty line, which may be a header, always belongs to block 0.
    """

    def read_block(stream: pa.NativeFile, block_no: int) -> bytes:
        min_split_offset = _find_text_start(stream) + 1
        start = (
            _find_next_line_start(stream, max(block_no * block_bytes, min_split_offset))
            if block_no
            else 0
        )
        end = _find_next_line_start(
            stream, max((block_no + 1) * block_bytes, min_split_offset)
        )
        return stream.read_at(end - start, start) if end > start else b""

    last_block = F.expr(f"int(greatest(size_bytes - 1, 0) div {int(block_bytes)})")
    blocks_df = listing_df.withColumn(
        "block_no", F.explode(F.sequence(F.lit(0), last_block))
    )
    return inspect_objects(blocks_df, folder, read_block, key, "block_no")


def inspect_objects(
    df: DataFrame,
    folder: str,
    read_fn: Callable[..., bytes],
    key: str = "object_key",
    *arg_columns: str,
) -> DataFrame:
    """Open each row's object, pass it to `read_fn` and add the result as `content`. Partial reads are allowed.

    `read_fn` receives the stream followed by the row's values for `arg_columns`. A null key yields null content.
    """
    client = FolderClient.at(df.sparkSession, folder)

    def read_object(object_key: str | None, *values: object) -> bytes | None:
        if object_key is None:
            return None
        with client.open(object_key) as stream:
            return read_fn(stream, *values)

    def fetch_batches(batches: Batches) -> Batches:
        for batch in batches:
            columns = [batch[name].to_pylist() for name in (key, *arg_columns)]
            offset, contents, n_bytes = 0, [], 0
            for start in range(0, len(batch), REQUESTS_PER_TASK):
                fetched = client.each(
                    read_object,
                    *(column[start : start + REQUESTS_PER_TASK] for column in columns),
                )
                contents += fetched
                n_bytes += sum(map(len, filter(None, fetched)))
                if n_bytes >= BLOCK_BYTES or offset + len(contents) == len(batch):
                    yield batch.slice(offset, len(contents)).append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    offset = offset + len(contents)
                    contents = []
                    n_bytes = 0

    validated_df = _with_validated_key(
        _repartition_requests(df, key, *arg_columns), key
    )
    return validated_df.mapInArrow(
        fetch_batches,
        StructType([*validated_df.schema, StructField("content", BinaryType())]),
    )


def list_objects(
    spark: SparkSession,
    folder: str,
    without: Collection[str] = (),
    budget: int = INITIAL_LISTING_BUDGET,
    descend: bool = True,
) -> DataFrame:
    """Return a snapshot of the objects under `folder`, which must exist: `object_key`, `size_bytes`, `modified_at`.

    Each task lists folders until its budget is exhausted and returns the unvisited prefixes, which the next
    pass redistributes across the cluster with a larger budget. A small tree takes one pass, and a skewed
    subtree is parallelized like any other. Subfolders named in `without` are skipped, and all subfolders
    are skipped if `descend` is false.
    """
    if not folders.exists(spark, folder):
        raise FileNotFoundError(folder)
    client = FolderClient.at(spark, folder)
    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("object_key"))
    listings = []
    while True:
        entries_df = pending_df.mapInArrow(
            partial(_list_prefixes, client, without, budget if descend else 1),
            _LISTING_SCHEMA,
        )
        listing_df, metrics = materialize_with_metrics(
            entries_df, unlisted=F.count_if("unlisted")
        )
        listings.append(listing_df)
        if not (descend and metrics["unlisted"]):
            return (
                reduce(DataFrame.union, listings).where("NOT unlisted").drop("unlisted")
            )
        pending_df = _repartition_requests(
            listing_df.where("unlisted").select("object_key"), "object_key"
        )
        budget *= 8


def _list_prefixes(
    client: FolderClient, without: Collection[str], budget: int, batches: Batches
) -> Batches:
    prefixes = deque(
        prefix for batch in batches for prefix in batch["object_key"].to_pylist()
    )
    for rows in batched(_walk(client, without, budget, prefixes), 10_000):
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _LISTING_ARROW_TYPE))


def _walk(
    client: FolderClient, without: Collection[str], budget: int, prefixes: deque[str]
) -> Iterator[tuple]:
    while prefixes and budget > 0:
        prefix = prefixes.popleft()
        budget -= FOLDER_LISTING_COST
        for entry in client.entries(prefix):
            budget -= 1
            if entry.is_file:
                yield prefix + entry.base_name, entry.size, entry.mtime_ns // 1000, False
            elif (
                entry.type == arrow_fs.FileType.Directory
                and prefix + entry.base_name not in without
            ):
                prefixes.append(f"{prefix}{entry.base_name}/")
    for prefix in prefixes:
        yield prefix, None, None, True


def _find_text_start(stream: pa.NativeFile) -> int:
    """Return the offset of the first non-empty line, skipping any byte order mark."""
    offset = len(BOM_UTF8) if stream.read_at(len(BOM_UTF8), 0) == BOM_UTF8 else 0
    while n_blank_bytes := _EMPTY_LINES_PATTERN.match(
        stream.read_at(_PEEK_BYTES, offset)
    ).end():
        offset += n_blank_bytes
    return offset


def _find_next_line_start(stream: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line starting at or after `position` (must be > 0), or the stream size if none."""
    for offset in range(position - 1, stream.size(), _PEEK_BYTES):
        newline_index = stream.read_at(_PEEK_BYTES, offset).find(b"\n")
        if newline_index >= 0:
            return offset + newline_index + 1
    return stream.size()


def _repartition_requests(requests_df: DataFrame, *columns: str) -> DataFrame:
    """Balance requests by row count. Rows are tiny but expensive, which size-based partitioning would miss."""
    return requests_df.repartition(get_parallelism(requests_df.sparkSession), *columns)


def _with_validated_key(df: DataFrame, key: str) -> DataFrame:
    unsafe_key_error = F.raise_error(
        F.format_string("The key '%s' does not stay inside its folder", key)
    )
    return df.withColumn(
        key,
        F.when(~is_safe_relative_key(F.col(key)), unsafe_key_error).otherwise(
            F.col(key)
        ),
    )
