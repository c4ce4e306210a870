"""Parallel reads and writes for files that contain a single JSON array of any size.

These files cannot be split on line breaks, and a block alone does not show whether it starts inside a string, so
reading takes two passes. The first computes each block's quote parity and its nesting depth change for both cases.
A cumulative sum over these summaries gives the parser state at the start of each block. The second pass uses that
state to split the blocks at the commas between top-level elements.
"""

from __future__ import annotations

import json
import shutil
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.session import create_scratch_folder, get_parallelism
from tarnhouse.storage import folders
from tarnhouse.storage.clients import FolderClient
from tarnhouse.storage.objects import BLOCK_BYTES, inspect_objects

_WHITE_SPACE = b" \t\r\n"
# Safe as an element delimiter because valid JSON contains no raw control characters other than whitespace.
_SEPARATOR = "\x1e"
_INVALID_JSON_SENTINEL = b"?"


def write_array(documents_df: DataFrame, folder: str, key: str) -> None:
    """Atomically write a column of single-line documents to the object `key` as a JSON array.

    Documents are first staged as part files in parallel. For a mounted folder, tasks then copy each part to its own
    byte range of the output file. Arrow only supports sequential writes to other stores, so in that case a single
    task concatenates the parts.
    """
    spark = documents_df.sparkSession
    staging_uri = f"{create_scratch_folder(spark, 'array')}/lines"
    documents_df.write.option("lineSep", ",").option("compression", "none").text(
        staging_uri
    )
    folders.make(spark, folder)
    source = FolderClient.at(spark, staging_uri)
    target = FolderClient.at(spark, folder)
    parts = [
        (part.base_name, part.size)
        for part in source.entries("")
        if part.base_name.startswith("part-")
    ]
    parts = sorted((name, size) for name, size in parts if size)
    offsets = list(accumulate((size for _, size in parts), initial=0))

    def copy_part(part_id: int, output_stream: BinaryIO) -> None:
        """Copy a part, prepending a bracket or comma and dropping its trailing comma so that offsets stay valid."""
        name, size = parts[part_id]
        output_stream.write(b"," if part_id else b"[")
        with source.open(name) as input_stream:
            shutil.copyfileobj(
                input_stream.get_stream(0, size - 1), output_stream, BLOCK_BYTES
            )
        if part_id == len(parts) - 1:
            output_stream.write(b"]")

    def write_byte_ranges(
        temp_path: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with open(temp_path, "r+b") as output_stream:
            for batch in batches:
                for part_id in batch["id"].to_pylist():
                    output_stream.seek(offsets[part_id])
                    copy_part(part_id, output_stream)
        return iter(())

    def concatenate_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with target.create(key) as output_stream:
            for part_id in range(len(parts)):
                copy_part(part_id, output_stream)
        return batches

    if not parts:
        target.put(key, b"[]")
    elif target.is_mounted:
        part_ids_df = spark.range(
            len(parts), numPartitions=min(len(parts), get_parallelism(spark))
        )
        with target.create_shared(key, offsets[-1] + 1) as temp_path:
            part_ids_df.mapInArrow(
                lambda batches: write_byte_ranges(temp_path, batches), "id bigint"
            ).collect()
    else:
        spark.range(1, numPartitions=1).mapInArrow(
            concatenate_parts, "id bigint"
        ).collect()


def read_elements(
    spark: SparkSession, folder: str, key: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the JSON array in the object `key`, returning each element's raw text in the `value` column.

    The array is valid if and only if every returned value is valid JSON. Structural errors, such as a missing
    closing bracket or trailing content, produce a value that is invalid JSON.
    """

    def summarize_block(stream: pa.NativeFile, block_no: int) -> bytes:
        quoted, deltas, _ = _scan_block_structure(
            stream, block_no * block_bytes, block_bytes, in_string=False
        )
        return json.dumps(
            [
                int(quoted[-1:].sum()),
                int(deltas[~quoted].sum()),
                int(deltas[quoted].sum()),
            ]
        ).encode()

    def split_block(
        stream: pa.NativeFile, block_no: int, in_string: bool, depth: int
    ) -> bytes:
        elements = _iter_block_elements(
            stream, block_no * block_bytes, block_bytes, in_string, depth
        )
        return _SEPARATOR.encode().join(
            text.replace(_SEPARATOR.encode(), b"\0") or _INVALID_JSON_SENTINEL
            for text in elements
        )

    n_blocks = (
        folders.get_usage(spark, f"{folder.rstrip('/')}/{key}").n_bytes // block_bytes
        + 1
    )
    blocks_df = spark.range(n_blocks).select(
        F.lit(key).alias("object_key"), F.col("id").alias("block_no")
    )
    summary = F.from_json(F.col("content").cast("string"), "array<bigint>")
    preceding_window = (
        Window.partitionBy("object_key")
        .orderBy("block_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    depth_change = F.when(F.col("in_string"), summary[2]).otherwise(summary[1])
    block_states_df = (
        inspect_objects(blocks_df, folder, summarize_block, "object_key", "block_no")
        .withColumn(
            "in_string",
            F.coalesce(F.sum(summary[0]).over(preceding_window), F.lit(0)) % 2 == 1,
        )
        .withColumn(
            "depth", F.coalesce(F.sum(depth_change).over(preceding_window), F.lit(0))
        )
        .drop("content")
    )
    delimited_df = inspect_objects(
        block_states_df,
        folder,
        split_block,
        "object_key",
        "block_no",
        "in_string",
        "depth",
    )
    elements = F.split(F.col("content").cast("string"), _SEPARATOR)
    return delimited_df.select(F.explode(elements).alias("value")).where("value <> ''")


def _iter_block_elements(
    stream: pa.NativeFile, start: int, block_bytes: int, in_string: bool, depth: int
) -> Iterator[bytes]:
    """Yield each element whose preceding delimiter (the opening bracket or a top-level comma) is in this block."""
    boundaries, offset = [], start
    while offset == start or (
        boundaries and boundaries[-1] < start + block_bytes and offset < stream.size()
    ):
        quoted, deltas, is_comma = _scan_block_structure(
            stream, offset, block_bytes, in_string
        )
        depths = depth + np.cumsum(np.where(quoted, 0, deltas), dtype=np.int32)
        delimiter_offsets = offset + np.flatnonzero(
            ~quoted & (depths == 1) & (is_comma | (deltas > 0))
        )
        boundaries += delimiter_offsets[: None if offset == start else 1].tolist()
        in_string = quoted[-1:].any()
        depth = int(depths[-1:].sum())
        offset = offset + block_bytes
    if not boundaries or boundaries[-1] < start + block_bytes:
        boundaries.append(stream.size())

    if start == 0 and not _starts_with_array(stream):
        yield _INVALID_JSON_SENTINEL
    text = stream.read_at(boundaries[-1] - boundaries[0], boundaries[0])
    for left, right in pairwise(boundaries):
        element = text[left - boundaries[0] + 1 : right - boundaries[0]].strip(
            _WHITE_SPACE
        )
        if right < stream.size():
            yield element
        elif element != b"]" or text[left - boundaries[0]] != ord("["):
            yield element[:-1] if element.endswith(b"]") else _INVALID_JSON_SENTINEL


def _starts_with_array(stream: pa.NativeFile) -> bool:
    for offset in range(0, stream.size(), BLOCK_BYTES):
        if (
            text := stream.read_at(BLOCK_BYTES, offset)
            .removeprefix(b"" if offset else BOM_UTF8)
            .lstrip(_WHITE_SPACE)
        ):
            return text.startswith(b"[")
    return False


def _scan_block_structure(
    stream: pa.NativeFile, start: int, n_bytes: int, in_string: bool
) -> tuple[np.ndarray, ...]:
    """Return three per-byte arrays: the in-string state after the byte, its nesting depth delta, and a comma mask."""
    n_backslashes = 0
    while (
        n_backslashes < start and stream.read_at(1, start - n_backslashes - 1) == b"\\"
    ):
        n_backslashes += 1
    escape = b"\\" * (n_backslashes % 2)
    masked = (
        (escape + stream.read_at(n_bytes, start))
        .replace(b"\\\\", b"__")
        .replace(b'\\"', b"__")
    )
    data = np.frombuffer(masked, np.uint8)[len(escape) :]
    opens, closes = (
        (data == brackets[0]) | (data == brackets[1]) for brackets in (b"[{", b"]}")
    )
    return (
        np.logical_xor.accumulate(data == ord('"')) ^ in_string,
        opens.astype(np.int8) - closes,
        data == ord(","),
    )
