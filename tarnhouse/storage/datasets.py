"""Versioned datasets that remain intact and readable when a write fails.

Spark's built-in overwrite clears the target before writing, so a failed job loses the existing rows and a job cannot
read the data it replaces. Here changes are written to a new version folder and then committed, as described in
`versions`. Data files are never moved or deleted. Each dataset supports only one writer at a time.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnhouse.storage import folders
from tarnhouse.storage.versions import NOTES, Snapshot

WriteFn = Callable[[str], None]

# Matches data files and partition folders, excluding the hidden names that table readers skip.
_DATA_GLOB = "{[!._]*,_*=*}"


@dataclass(frozen=True)
class Dataset:
    """A dataset stored at `zone/name`. `on_change` is called with the dataset after each committed change."""

    spark: SparkSession
    zone: str
    name: str
    on_change: Callable[[Dataset], None] = field(
        default=lambda dataset: None, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not self.name or "/" in self.name or self.name[0] in "._":
            raise ValueError(f"Not a dataset name: {self.name!r}")

    @property
    def uri(self) -> str:
        return f"{self.zone.rstrip('/')}/{self.name}"

    def exists(self) -> bool:
        """Return whether the dataset has at least one completed write."""
        is_versioned = folders.exists(self.spark, f"{self.uri}/{NOTES}/1")
        return (
            is_versioned
            or folders.find_first_matching_child(self.spark, self.uri, _DATA_GLOB)
            is not None
        )

    def snapshot(self) -> Snapshot:
        return Snapshot.current(self.spark, self.uri)

    def location(self) -> str:
        """Return the folder containing the last full write and any files appended to it."""
        return self.snapshot().location

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current Parquet snapshot, isolated from later writes. Pass `schema` to skip schema inference."""
        return self.snapshot().read(schema)

    def read_partitions(
        self, column: str, values: Iterable[object], schema: StructType | str
    ) -> DataFrame:
        """Read the given integer or date partitions without listing files in other partitions."""
        return self.snapshot().read(schema, [f"{column}={value}" for value in values])

    def overwrite(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the dataset with `rows` as Parquet and return a DataFrame backed by the new files."""
        self.replace_with(parquet_writer(rows, partition_by).save, partition_by)
        return self.read(rows.schema)

    def replace_with(self, write_fn: WriteFn, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the dataset by calling `write_fn` with a new version folder and committing its output."""
        current = self.snapshot()
        version = current.new_version()
        write_fn(current.folder(version))
        current.publish(version, partition_by, {})
        self.on_change(self)

    def overwrite_partitions(
        self, rows: DataFrame, column: str, to_clear: Collection[str] = ()
    ) -> None:
        """Overwrite only the partitions present in `rows`. `column` must be the top-level partition column.

        The `name=value` partitions in `to_clear` are overwritten even if `rows` has no data for them.
        """
        partition_by = self.snapshot().partition_by if self.exists() else [column]
        if list(partition_by[:1]) != [column]:
            raise ValueError(f"{self.uri} is not partitioned by {column}.")
        self.replace_partitions_with(
            parquet_writer(rows, partition_by).save, partition_by, to_clear
        )

    def replace_partitions_with(
        self,
        write_fn: WriteFn,
        partition_by: Sequence[str],
        to_clear: Collection[str] = (),
    ) -> None:
        """Like `overwrite_partitions`, but use the partitions that `write_fn` writes to a new version folder."""
        if not self.exists():
            return self.replace_with(write_fn, partition_by)
        current = self.snapshot()
        version = current.new_version()
        write_fn(current.folder(version))
        written = dict.fromkeys(
            folders.glob_paths(self.spark, current.folder(version), "*=*"), version
        )
        if written or to_clear:
            current.publish(
                current.base,
                partition_by,
                {**current.replaced, **dict.fromkeys(to_clear), **written},
            )
            self.on_change(self)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append `rows` as new files. An interrupted job may leave a partial append but never affects existing rows."""
        if not self.exists():
            return self.replace_with(
                parquet_writer(rows, partition_by).save, partition_by
            )
        current = self.snapshot()
        if current.replaced:
            return self.replace_partitions_with(
                partial(_write_merged_partitions, rows, current), current.partition_by
            )
        # Use a unique attempt ID to avoid committing files left in the folder by a killed job.
        options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().randrange(
                1, 1 << 31
            )
        }
        parquet_writer(rows, current.partition_by).options(**options).mode(
            "append"
        ).save(current.location)
        self.on_change(self)

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType | str,
    ) -> None:
        """Rewrite the top-level partitions with rows matching `keys_df`, or the whole dataset if it is unpartitioned.

        `transform` receives the existing rows of those partitions and returns their replacements, including any
        inserts. Only key columns are read from other partitions, unless a row moves into one of them.
        """
        current = self.snapshot()
        if not current.partition_by:
            return self.replace_with(
                parquet_writer(transform(current.read(schema))).save
            )
        affected = self.partitions_holding(keys_df, schema)
        write_fn = partial(
            _write_merged_partitions,
            transform(current.read(schema, affected)),
            current,
            without=affected,
        )
        self.replace_partitions_with(write_fn, current.partition_by, affected)

    def partitions_holding(
        self, keys_df: DataFrame, schema: StructType | str
    ) -> list[str]:
        """Return the top-level `name=value` partitions that contain rows matching `keys_df`."""
        current = self.snapshot()
        folder = F.split_part(
            "_metadata.file_path", F.lit("/"), F.lit(-1 - len(current.partition_by))
        )
        matched_df = current.read(schema, adding={"_folder": folder}).join(
            keys_df, keys_df.columns, "left_semi"
        )
        return [
            unquote(row["_folder"])
            for row in matched_df.select("_folder").distinct().collect()
        ]


def parquet_writer(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    if partition_by:
        # Rebalance so that small partitions get a single file and large ones are split across tasks.
        rows = rows.hint("rebalance", *partition_by)
    return rows.write.format("parquet").partitionBy(*partition_by)


def _write_merged_partitions(
    rows: DataFrame, current: Snapshot, folder: str, without: Collection[str] = ()
) -> None:
    """Write `rows`, then append the existing rows of each written partition that is not listed in `without`."""
    parquet_writer(rows, current.partition_by).save(folder)
    if to_merge := set(folders.glob_paths(rows.sparkSession, folder, "*=*")) - set(
        without
    ):
        parquet_writer(current.read(rows.schema, to_merge), current.partition_by).mode(
            "append"
        ).save(folder)
