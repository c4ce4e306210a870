"""Object storage layouts for the bronze zone: plain files, hash-sharded files, or objects packed into Parquet.

Every layout takes rows with a unique `object_key` and binary `content`. Writing an existing key overwrites its
object. Individual files can be any size and can be opened by any tool. Packing avoids a request per object, which
is the dominant cost with millions of small objects.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions import keys
from tarnhouse.operators.text_files import split_into_line_blocks
from tarnhouse.session import materialize
from tarnhouse.storage import objects
from tarnhouse.storage.datasets import Dataset

_PACK_SCHEMA = "object_key string, content binary, pack string"
_FILES_PER_PACK = 16


class ObjectStore(Protocol):
    """Common interface for object storage layouts.

    Reading a store that was never written to raises an error, so a wrong path is not mistaken for an empty source.
    """

    def accepts(self, key: Column) -> Column:
        """Return a boolean column indicating whether `key` is valid for this store."""
        return key.isNotNull()

    def put(self, df: DataFrame) -> DataFrame:
        """Write the objects eagerly and return `df` without its `content` column."""

    def copy(self, df: DataFrame, source_folder: str) -> DataFrame:
        """Like `put`, but read each row's content from the file `source_key` in `source_folder`."""

    def get(self, df: DataFrame) -> DataFrame:
        """Add a `content` column with the stored bytes for each row's `object_key`."""

    def listing(self) -> DataFrame:
        """Return the `object_key` of every object."""

    def read(self) -> DataFrame:
        """Return the `object_key` and `content` of every object."""

    def read_line_blocks(self, key_filter: Column) -> DataFrame:
        """Read the text objects whose `object_key` satisfies `key_filter` as blocks of complete lines.

        Each row holds one block in `content` and its zero-based index in `block_no`.
        """


@dataclass(frozen=True)
class PlainObjects(ObjectStore):
    """Stores each object as a file directly in `folder`, named by its key. Keys must be valid file names."""

    spark: SparkSession
    folder: str

    def accepts(self, key: Column) -> Column:
        return keys.is_valid_file_name(key)

    def put(self, df: DataFrame) -> DataFrame:
        return objects.put_objects(self._with_path(df), self.folder, key="_path").drop(
            "_path"
        )

    def copy(self, df: DataFrame, source_folder: str) -> DataFrame:
        return objects.copy_objects(
            self._with_path(df), source_folder, self.folder, key="_path"
        ).drop("_path")

    def get(self, df: DataFrame) -> DataFrame:
        return objects.get_objects(self._with_path(df), self.folder, key="_path").drop(
            "_path"
        )

    def listing(self) -> DataFrame:
        return self._files().select("object_key")

    def read(self) -> DataFrame:
        return objects.get_objects(self._files(), self.folder, key="_path").select(
            "object_key", "content"
        )

    def read_line_blocks(self, key_filter: Column) -> DataFrame:
        blocks_df = objects.get_line_blocks(
            self._files().where(key_filter), self.folder, key="_path"
        )
        return blocks_df.select("object_key", "content", "block_no")

    def _files(self) -> DataFrame:
        return objects.list_objects(self.spark, self.folder, descend=False).withColumn(
            "_path", F.col("object_key")
        )

    def _with_path(self, df: DataFrame) -> DataFrame:
        key = F.col("object_key")
        invalid_key_error = F.raise_error(
            F.format_string("The key '%s' is not a file name", key)
        )
        return df.withColumn(
            "_path", F.when(self.accepts(key), key).otherwise(invalid_key_error)
        )


class ShardedObjects(PlainObjects):
    """Stores one file per object, sharded across subfolders for parallel listing. Any string is a valid key."""

    def accepts(self, key: Column) -> Column:
        return key.isNotNull()

    def _files(self) -> DataFrame:
        files_df = objects.list_objects(self.spark, self.folder).withColumnRenamed(
            "object_key", "_path"
        )
        return files_df.withColumn(
            "object_key", keys.key_from_sharded_path(F.col("_path"))
        )

    def _with_path(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_path", keys.sharded_path(F.col("object_key")))


@dataclass(frozen=True)
class PackedObjects(ObjectStore):
    """Stores objects as Parquet rows, partitioned into packs of a few files. Upserts rewrite only affected packs."""

    dataset: Dataset

    def put(self, df: DataFrame) -> DataFrame:
        output_df = df.select("object_key", "content")
        affected_packs = []
        if self.dataset.exists():
            df = materialize(df)
            affected_packs = self.dataset.partitions_holding(
                df.select("object_key"), _PACK_SCHEMA
            )
            retained_df = (
                self.dataset.snapshot()
                .read(_PACK_SCHEMA, affected_packs)
                .join(df, "object_key", "left_anti")
            )
            output_df = df.select("object_key", "content").union(
                retained_df.select("object_key", "content")
            )
        pack_id = F.format_string(
            f"p{uuid.uuid4().hex[:8]}-%d",
            F.expr(f"spark_partition_id() DIV {_FILES_PER_PACK}"),
        )
        writer = output_df.withColumn("pack", pack_id).write.partitionBy("pack")
        self.dataset.replace_partitions_with(writer.parquet, ["pack"], affected_packs)
        return df.drop("content")

    def copy(self, df: DataFrame, source_folder: str) -> DataFrame:
        self.put(objects.get_objects(df, source_folder, key="source_key"))
        return df

    def get(self, df: DataFrame) -> DataFrame:
        return df.join(self.read(), "object_key")

    def listing(self) -> DataFrame:
        return self.read().select("object_key")

    def read(self) -> DataFrame:
        return self.dataset.read(_PACK_SCHEMA).drop("pack")

    def read_line_blocks(self, key_filter: Column) -> DataFrame:
        return split_into_line_blocks(self.read().where(key_filter))
