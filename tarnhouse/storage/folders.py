"""Folder operations for any Spark-supported file system. These handle paths and marker files, never data contents.

PySpark has no file system API, so all calls to the Hadoop FileSystem API are confined to this module.
"""

from __future__ import annotations

import re
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    n_files: int
    n_bytes: int


def get_hadoop_conf(spark: SparkSession):
    """Return the base Hadoop configuration for the session's readers and writers."""
    return spark.sparkContext._jsc.hadoopConfiguration()


def qualify_uri(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified URI, with the scheme and authority that Spark would use."""
    fs, path = _resolve(spark, uri)
    return fs.makeQualified(path).toString().rstrip("/")


def literal_path(uri: str) -> str:
    """Escape glob metacharacters in `uri` so that readers treat it as a literal path."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", uri)


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two folders are the same or one contains the other."""
    shorter, longer = sorted(
        (qualify_uri(spark, first) + "/", qualify_uri(spark, second) + "/"), key=len
    )
    return longer.startswith(shorter)


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _resolve(spark, uri)
    return fs.exists(path)


def is_file(spark: SparkSession, uri: str) -> bool:
    fs, path = _resolve(spark, uri)
    return fs.isFile(path)


def list_subfolders(spark: SparkSession, uri: str) -> list[str]:
    """Return the names of a folder's immediate subfolders. The folder must exist."""
    fs, path = _resolve(spark, uri)
    return [
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory()
    ]


def list_children(spark: SparkSession, uri: str) -> list[str]:
    """Return the sorted names of a folder's immediate children, or an empty list if it does not exist."""
    fs, path = _resolve(spark, uri)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def find_first_matching_child(
    spark: SparkSession, uri: str, pattern: str
) -> str | None:
    """Return the name of the first child matching a glob, or None. Other matches are not fetched from the JVM."""
    return next(
        (status.getPath().getName() for status in _glob_status(spark, uri, pattern)),
        None,
    )


def glob_paths(spark: SparkSession, uri: str, pattern: str) -> list[str]:
    """Return the paths matching a glob, relative to `uri`. The pattern must have the same depth as its matches."""
    matches = (
        status.getPath().toString() for status in _glob_status(spark, uri, pattern)
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches]


def get_usage(spark: SparkSession, uri: str) -> StorageUsage:
    """Return the count and total size of the files at or under `uri`."""
    fs, path = _resolve(spark, uri)
    summary = fs.getContentSummary(path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def make(spark: SparkSession, uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _resolve(spark, uri)
    if not fs.mkdirs(path):
        raise OSError(f"Could not create {uri}")


def create_temp_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    uri = f"{parent}/{name}"
    if exists(spark, uri):
        raise FileExistsError(uri)
    make(spark, uri)
    fs, path = _resolve(spark, uri)
    fs.deleteOnExit(path)
    return uri


def mark(spark: SparkSession, uri: str) -> None:
    """Create an empty marker file."""
    fs, path = _resolve(spark, uri)
    fs.createNewFile(path)


def write_marker(spark: SparkSession, uri: str, text: str) -> None:
    """Atomically write a small marker file containing `text`."""
    fs, temp_path = _resolve(spark, f"{uri}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    move(spark, f"{uri}.draft", uri)


def read_marker(spark: SparkSession, uri: str) -> str:
    fs, path = _resolve(spark, uri)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not exist."""
    fs, source_path = _resolve(spark, source)
    _, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def _resolve(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(get_hadoop_conf(spark)), path


def _glob_status(spark: SparkSession, uri: str, pattern: str):
    fs, path = _resolve(spark, f"{literal_path(uri)}/{pattern}")
    return fs.globStatus(path) or []
