"""Folder access for Spark tasks, backed by PyArrow file systems."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from tarnhouse.storage import folders, s3

REQUESTS_PER_TASK = 16

_PAGE_ENTRIES = 1_000
_PARTIAL_UPLOAD_PATTERN = re.compile(r"\.[0-9a-f]{32}\.partial")


@dataclass
class FolderClient:
    """Client for reading and writing files under a folder. Connects lazily, so each task has its own connection."""

    uri: str
    s3_options: dict[str, str] | None = field(repr=False)
    _known_folders: set[str] = field(default_factory=set, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> FolderClient:
        uri = folders.qualify_uri(spark, folder)
        return cls(uri, s3.get_arrow_options(spark) if uri.startswith("s3") else None)

    def each(self, request_fn: Callable, *iterables: Iterable) -> list:
        """Map `request_fn` over `iterables`, using a thread pool for remote file systems."""
        fs, _ = self._connection
        if fs.type_name == "local":
            return list(map(request_fn, *iterables))
        with ThreadPoolExecutor(REQUESTS_PER_TASK) as pool:
            return list(pool.map(request_fn, *iterables))

    def entries(self, prefix: str) -> Iterator[arrow_fs.FileInfo]:
        """List the folders and files directly under `prefix`, excluding partial uploads.

        Listings of mounted folders are paginated. Arrow has no pagination for other stores and returns the full
        listing at once.
        """
        fs, root = self._connection
        folder = f"{root}/{prefix}".rstrip("/")
        if fs.type_name == "local":
            file_infos = chain.from_iterable(
                map(fs.get_file_info, batched(_iter_local_paths(folder), _PAGE_ENTRIES))
            )
        else:
            file_infos = fs.get_file_info(
                arrow_fs.FileSelector(folder, allow_not_found=True)
            )
        return (
            entry
            for entry in file_infos
            if not _PARTIAL_UPLOAD_PATTERN.fullmatch(entry.base_name)
        )

    def open(self, key: str) -> pa.NativeFile:
        fs, root = self._connection
        return fs.open_input_file(f"{root}/{key}")

    @contextmanager
    def create(self, key: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file, then rename the file to `key` on success."""
        fs, root = self._connection
        parent = f"{root}/{key}".rpartition("/")[0]
        if not self._is_object_store and parent not in self._known_folders:
            fs.create_dir(parent)
            self._known_folders.add(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.partial"
        with fs.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        fs.move(temp_path, f"{root}/{key}")

    @property
    def is_mounted(self) -> bool:
        fs, _ = self._connection
        return fs.type_name == "local"

    @contextmanager
    def create_shared(self, key: str, n_bytes: int) -> Iterator[str]:
        """Yield the path of a temporary file that tasks can write concurrently, then rename it to `key` on success.

        Only mounted folders are supported.
        """
        fs, root = self._connection
        parent = f"{root}/{key}".rpartition("/")[0]
        fs.create_dir(parent)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.partial"
        with open(temp_path, "xb") as stream:
            stream.truncate(n_bytes)
        yield temp_path
        fs.move(temp_path, f"{root}/{key}")

    def put(self, key: str, content: bytes) -> None:
        fs, root = self._connection
        if self._is_object_store:
            # Object store uploads only become visible on close, so content already in memory needs no rename.
            upload = fs.open_output_stream(f"{root}/{key}", compression=None)
        else:
            upload = self.create(key)
        with upload as stream:
            stream.write(content)

    @cached_property
    def _connection(self) -> tuple[arrow_fs.FileSystem, str]:
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            return arrow_fs.LocalFileSystem(), "/" + path.lstrip("/")
        if self.s3_options is not None:
            return arrow_fs.S3FileSystem(**self.s3_options), path.lstrip("/")
        return arrow_fs.FileSystem.from_uri(self.uri)

    @cached_property
    def _is_object_store(self) -> bool:
        fs, _ = self._connection
        return fs.type_name in ("s3", "gcs")


def _iter_local_paths(folder: str) -> Iterator[str]:
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        yield from (entry.path for entry in entries)
