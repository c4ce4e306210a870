"""Dataset versioning: track which folders hold a dataset's current rows.

    <dataset>/_versions/_version=<number>-<id>/   data files from one write, which are never moved
    <dataset>/_current/<number>                   commit file listing the active versions; the highest is current

Changes are atomic: each writes a new version and then one commit file, so a crash leaves either all the old rows
or all the new ones. A folder without commits, such as one written by another tool, is treated as a single version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarnhouse.storage import folders

NOTES = "_current"
VERSIONS = "_versions"
VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class Snapshot:
    """The dataset at `uri` as of commit `number`: the `base` version, overridden by the `replaced` partitions.

    `replaced` maps each top-level `name=value` partition to the version that now holds it, or None if it was dropped.
    Versions are paths relative to `uri`.
    """

    spark: SparkSession
    uri: str
    number: int = 0
    base: str = ""
    partition_by: Sequence[str] = ()
    replaced: Mapping[str, str | None] = field(default_factory=dict)

    @classmethod
    def current(cls, spark: SparkSession, uri: str) -> Snapshot:
        if folders.is_file(spark, uri):
            return cls(spark, uri)
        if number := _find_latest_commit(spark, uri):
            return cls(
                spark,
                uri,
                number,
                **json.loads(folders.read_marker(spark, f"{uri}/{NOTES}/{number}")),
            )
        partition_columns, folder = [], uri
        while partition := folders.find_first_matching_child(spark, folder, "*=*"):
            partition_columns.append(unquote(partition.partition("=")[0]))
            folder = f"{folder}/{partition}"
        return cls(spark, uri, partition_by=partition_columns)

    @property
    def location(self) -> str:
        """The folder of the base version, used as the table location."""
        return self.folder(self.base)

    def folder(self, version: str) -> str:
        return f"{self.uri}/{version}".rstrip("/")

    def new_version(self) -> str:
        return f"{VERSIONS}/{VERSION_COLUMN}={self.number + 1}-v{uuid.uuid4().hex[:8]}"

    def publish(
        self, base: str, partition_by: Sequence[str], replaced: Mapping[str, str | None]
    ) -> None:
        """Commit the next snapshot. Fails if a concurrent writer has committed first."""
        commit_json = json.dumps(
            {"base": base, "partition_by": list(partition_by), "replaced": replaced}
        )
        folders.write_marker(
            self.spark, f"{self.uri}/{NOTES}/{self.number + 1}", commit_json
        )

    def partitions(self, depth: int = 1) -> dict[str, str]:
        """Map each current partition path, `depth` levels deep, to the version that holds it."""
        return {
            path: version
            for version in {self.base, *self.replaced.values()} - {None}
            for path in folders.glob_paths(
                self.spark, self.folder(version), "/".join(["*=*"] * depth)
            )
            if self.replaced.get(path.partition("/")[0], self.base) == version
        }

    def n_partition_bytes(self) -> int:
        partition_folders = (
            f"{self.folder(version)}/{name}"
            for name, version in self.partitions().items()
        )
        return sum(
            folders.get_usage(self.spark, folder).n_bytes
            for folder in partition_folders
        )

    def read(
        self,
        schema: StructType | str | None = None,
        partitions: Collection[str] | None = None,
        adding: Mapping[str, Column] | None = None,
        **options: object,
    ) -> DataFrame:
        """Read the Parquet dataset, or only the given top-level `partitions`, skipping any that do not exist.

        `adding` defines extra columns, which may reference the source file's `_metadata`.
        """
        extra_columns = [column.alias(name) for name, column in (adding or {}).items()]
        reader = (
            self.spark.read if schema is None else self.spark.read.schema(schema)
        ).options(**options)
        if partitions is None and not self.replaced:
            return reader.parquet(folders.literal_path(self.location)).select(
                "*", *extra_columns
            )
        versions = (
            self.partitions() if partitions is None else self._holders_of(partitions)
        )
        dfs = []
        for root, is_versioned in ((self.uri, False), (f"{self.uri}/{VERSIONS}", True)):
            paths = [
                f"{self.folder(version)}/{name}"
                for name, version in versions.items()
                if bool(version) == is_versioned
            ]
            if paths:
                df = reader.option("basePath", root).parquet(
                    *map(folders.literal_path, sorted(paths))
                )
                dfs.append(df.select("*", *extra_columns).drop(VERSION_COLUMN))
        if not dfs:
            return self.spark.createDataFrame([], schema or StructType()).limit(0)
        return (
            dfs[0]
            if len(dfs) == 1
            else dfs[0].unionByName(dfs[1], allowMissingColumns=True)
        )

    def _holders_of(self, partitions: Collection[str]) -> dict[str, str]:
        versions = {name: self.replaced.get(name, self.base) for name in partitions}
        return {
            name: version
            for name, version in versions.items()
            if version is not None
            and folders.exists(self.spark, f"{self.folder(version)}/{name}")
        }


def version_number(version: str) -> int:
    """Return the commit number of a version, or 0 for the unversioned dataset root."""
    return int(version.partition("=")[2].partition("-")[0] or 0)


def _find_latest_commit(spark: SparkSession, uri: str) -> int:
    """Find the latest commit number by exponential search, which relies on commits being numbered without gaps."""
    latest, step = 0, 1
    while step:
        if folders.exists(spark, f"{uri}/{NOTES}/{latest + step}"):
            latest, step = latest + step, 2 * step
        else:
            step //= 2
    return latest
