"""TOML configuration for a lake's zones, sources and derived gold datasets.

`${NAME}` in a string value is replaced with that environment variable, which keeps secrets out of the file.
See `examples/lake.toml`.
"""

from __future__ import annotations

import inspect
import os
import pkgutil
import re
import tomllib
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tarnhouse.lake import ROOT_FOLDER, Lake
from tarnhouse.plans import inferred, ingest
from tarnhouse.plans.promote import STANDARD_PROMOTIONS, PartitionedPromotion, Promotion
from tarnhouse.sources.collection import MongoCollection, read_collection
from tarnhouse.sources.relational import JdbcDatabase, RangePartitioning, read_query
from tarnhouse.sources.web import RetryPolicy, fetch_urls
from tarnhouse.storage.s3 import S3Credentials

Section = Mapping[str, Any]


class SettingsError(ValueError):
    """Raised when the settings file is invalid or does not define a requested name."""


def _open_folder(
    spark: SparkSession, key: str, *, path: str, plain_names: bool = False
) -> ingest.Source:
    return ingest.FileSource.from_folder(
        spark, path, ROOT_FOLDER if plain_names else key, name=key
    )


def _open_jdbc(
    spark: SparkSession,
    key: str,
    *,
    url: str,
    query: str,
    properties: Section | None = None,
    slicing: Section | None = None,
) -> ingest.Source:
    df = read_query(
        JdbcDatabase(spark, url, properties or {}),
        query,
        RangePartitioning(**slicing) if slicing else None,
    )
    return ingest.SqlSource(df, key, name=key)


def _open_mongodb(
    spark: SparkSession,
    key: str,
    *,
    uri: str,
    database: str,
    collection: str,
    n_ranges: int | None = None,
    as_one_array: bool = False,
) -> ingest.Source:
    documents = read_collection(
        spark, MongoCollection(uri, database, collection), n_ranges
    )
    return ingest.CollectionSource(documents, key, name=key, as_one_array=as_one_array)


def _open_web(
    source_type: type[ingest.PageSource],
    spark: SparkSession,
    key: str,
    *,
    requests: str | Mapping[str, str],
    client: str = "tarnhouse.sources.web:HttpClient",
    retries: Section | None = None,
    n_tasks: int | None = None,
) -> ingest.Source:
    """Create a web source. `requests` is a Parquet path with `object_key` and `url` columns, or a key-to-URL map."""
    if isinstance(requests, str):
        requests_df = spark.read.parquet(requests)
    else:
        requests_df = spark.createDataFrame(
            list(requests.items()), "object_key string, url string"
        )
    responses = fetch_urls(
        requests_df, pkgutil.resolve_name(client), RetryPolicy(**retries or {}), n_tasks
    )
    return source_type(responses, key, name=key)


def _resolve_python_promotion(*, function: str) -> Promotion:
    return pkgutil.resolve_name(function)


# Map each `kind` to its factory. A section's remaining entries are passed to the factory as keyword arguments.
SOURCE_FACTORIES = {
    "folder": _open_folder,
    "jdbc": _open_jdbc,
    "mongodb": _open_mongodb,
    "pages": partial(_open_web, ingest.PageSource),
    "api": partial(_open_web, ingest.ApiSource),
}
PROMOTION_FACTORIES = {
    "csv": inferred.from_csv,
    "mixed_csv": inferred.from_mixed_csv,
    "collection": inferred.from_collection,
    "keyed_records": inferred.from_keyed_records,
    "python": _resolve_python_promotion,
}


@dataclass(frozen=True, repr=False)
class Settings:
    """Parsed sections of a settings file. Environment variables are resolved only when their section is used."""

    lake: Section
    s3: Section | None = None
    spark: Section = field(default_factory=dict)
    sources: Mapping[str, Section] = field(default_factory=dict)
    promotions: Mapping[str, Section] | None = None

    @classmethod
    def load(cls, path: str | Path) -> Settings:
        try:
            sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"{path}: {error}") from error
        return _validate_and_bind(str(path), cls, sections)()

    def spark_options(self) -> dict[str, str]:
        return _substitute_variables(self.spark)

    def open_lake(self, spark: SparkSession) -> Lake:
        credentials = (
            _validate_and_bind("[s3]", S3Credentials, _substitute_variables(self.s3))()
            if self.s3
            else None
        )
        return _validate_and_bind(
            "[lake]",
            Lake,
            {**_substitute_variables(self.lake), "credentials": credentials},
            spark,
        )()

    def chosen_sources(
        self, spark: SparkSession, names: Collection[str] = ()
    ) -> list[ingest.Source]:
        """Return the named sources, or all by default. Sources do not connect until they are ingested."""
        return [
            ingest.LazySource(
                key,
                _bind_factory(
                    f"[sources.{key}]", SOURCE_FACTORIES, section, spark, key
                ),
            )
            for key, section in _chosen(self.sources, names).items()
        ]

    def chosen_promotions(self, names: Collection[str] = ()) -> dict[str, Promotion]:
        """Return the named promotions, or all by default. Use the standard ones if `[promotions]` is absent."""
        if self.promotions is None:
            return _chosen(STANDARD_PROMOTIONS, names)
        return {
            dataset: _build_promotion(dataset, section)
            for dataset, section in _chosen(self.promotions, names).items()
        }


def _build_promotion(dataset: str, section: Section) -> Promotion:
    options = dict(section)
    partition_by = options.pop("partition_by", None)
    promotion = _bind_factory(f"[promotions.{dataset}]", PROMOTION_FACTORIES, options)()
    return PartitionedPromotion(promotion, partition_by) if partition_by else promotion


def _chosen(available: Section, names: Collection[str]) -> dict[str, Any]:
    if unknown := sorted(set(names) - set(available)):
        raise SettingsError(
            f"Unknown: {', '.join(unknown)}. Known: {', '.join(available)}."
        )
    return {name: available[name] for name in names or available}


def _bind_factory(
    location: str, factories: Mapping[str, Callable], section: Section, *args: Any
) -> Callable:
    options = _substitute_variables(section)
    kind = options.pop("kind", None)
    if kind not in factories:
        raise SettingsError(f"{location}: kind must be one of {', '.join(factories)}.")
    return _validate_and_bind(location, factories[kind], options, *args)


def _validate_and_bind(
    location: str, function: Callable, options: Section, *args: Any
) -> Callable:
    """Return a partial of `function`, failing on missing or misspelled options before any job starts."""
    try:
        inspect.signature(function).bind(*args, **options)
    except TypeError as error:
        raise SettingsError(f"{location}: {error}") from None
    return partial(function, *args, **options)


def _substitute_variables(value: Any) -> Any:
    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise SettingsError(f"The environment variable {match[1]} is not set.")
        return os.environ[match[1]]

    if isinstance(value, Mapping):
        return {name: _substitute_variables(entry) for name, entry in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", resolve_env_var, value)
        if isinstance(value, str)
        else value
    )
