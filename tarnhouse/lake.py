"""Data lake zone locations and the catalog database where gold datasets are registered."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.catalog.tables import follow_dataset
from tarnhouse.session import create_scratch_folder
from tarnhouse.storage import folders
from tarnhouse.storage.datasets import Dataset
from tarnhouse.storage.layouts import (
    ShardedObjects,
    ObjectStore,
    PackedObjects,
    PlainObjects,
)
from tarnhouse.storage.objects import list_objects
from tarnhouse.storage.s3 import S3Credentials

ZONES = ("bronze", "silver", "gold")

# Source folder name that refers to the root of the bronze zone.
ROOT_FOLDER = "."


@dataclass(frozen=True)
class Lake:
    """A data lake with three zone URIs: bronze (raw input), silver (cleaned records) and gold (curated datasets).

    With `pack_objects`, bronze stores files, pages and API documents as Parquet rows rather than as individual
    files. Enable it when there are many small objects, and do not change it for an existing lake.
    """

    spark: SparkSession
    bronze: str
    silver: str
    gold: str
    database: str = "gold"
    credentials: S3Credentials | None = None
    pack_objects: bool = False

    def __post_init__(self) -> None:
        if self.credentials is not None:
            self.credentials.apply(self.spark)

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        database: str = "gold",
        pack_objects: bool = False,
    ) -> Lake:
        """Create a lake whose zones are the bronze, silver and gold folders under `root`."""
        root = root.rstrip("/")
        return cls(
            spark,
            f"{root}/bronze",
            f"{root}/silver",
            f"{root}/gold",
            database,
            pack_objects=pack_objects,
        )

    @classmethod
    def scratch(cls, spark: SparkSession, pack_objects: bool = False) -> Lake:
        """Create an empty lake with its own database in shared scratch space, for an isolated run."""
        return cls.under(
            spark,
            create_scratch_folder(spark, "lake"),
            f"gold_{uuid.uuid4().hex[:12]}",
            pack_objects,
        )

    def objects(self, name: str) -> ObjectStore:
        """Return the store for bronze folder `name`; `ROOT_FOLDER` selects objects stored in bronze by plain name."""
        if name == ROOT_FOLDER:
            return PlainObjects(self.spark, self.bronze)
        dataset = self.in_bronze(name)
        return (
            PackedObjects(dataset)
            if self.pack_objects
            else ShardedObjects(self.spark, dataset.uri)
        )

    def listing(self, zones: Sequence[str] = ZONES) -> DataFrame:
        """Return the `list_objects` rows for `zones` with a `zone_name` column. Missing zones are created."""

        def list_zone(name: str) -> DataFrame:
            folders.make(self.spark, getattr(self, name))
            return list_objects(self.spark, getattr(self, name)).withColumn(
                "zone_name", F.lit(name)
            )

        return reduce(DataFrame.union, map(list_zone, zones))

    def in_bronze(self, name: str) -> Dataset:
        return Dataset(self.spark, self.bronze, name)

    def in_silver(self, name: str) -> Dataset:
        return Dataset(self.spark, self.silver, name)

    def in_gold(self, name: str) -> Dataset:
        """Return a gold dataset. Once it is registered, its catalog table is synced on every change."""
        return Dataset(
            self.spark, self.gold, name, partial(follow_dataset, self.database)
        )

    def quarantine(self, job_name: str) -> Dataset:
        """Return the quarantine dataset for a job's rejected input."""
        return Dataset(self.spark, self.in_silver("quarantine").uri, job_name)
