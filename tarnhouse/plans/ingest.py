"""Ingest files, query results, web pages, API documents and collections into the bronze zone.

Each source has its own bronze folder, so sources cannot overwrite each other's objects. Ingestion is idempotent:
the same input produces the same keys, and a failed source leaves previously ingested data intact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions import keys, variants
from tarnhouse.functions.extended_json import to_extended_json
from tarnhouse.functions.json_layout import pretty_print_json
from tarnhouse.lake import Lake
from tarnhouse.operators.groups import get_latest_per_key
from tarnhouse.operators.reshape import with_pushdown_barrier
from tarnhouse.session import materialize, run_concurrently
from tarnhouse.storage import folders, formats, json_arrays, objects
from tarnhouse.storage.datasets import Dataset


class IngestResult(NamedTuple):
    """Ingestion output: one row per item written (`stored`) and the source item count (`n_offered`)."""

    stored: DataFrame
    n_offered: Column


class Source(Protocol):
    """A data source to ingest. `name` is used in reports, and `key` is its folder in bronze."""

    name: str
    key: str

    def land(self, lake: Lake) -> IngestResult:
        """Write the source data to bronze."""

    def landed(self, lake: Lake) -> DataFrame:
        """Return one row per item found in bronze."""


@dataclass(frozen=True)
class FileSource:
    """Files, as rows of `file_path`, `modified_at` and `content`, ingested unchanged under their base names.

    Files are deduplicated by base name, keeping the latest. Paths whose base name is empty or rejected by the
    store are quarantined. With the key `lake.ROOT_FOLDER`, each file is written directly to `bronze/<name>`.
    """

    files: DataFrame
    key: str = "files"
    name: str = "file"
    drop_folder: str | None = None

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        drop_folder: str,
        key: str = "files",
        name: str = "file",
    ) -> FileSource:
        """Create a source from a folder accessible to all executors. Files are streamed, so they can be any size."""
        listing_df = objects.list_objects(spark, drop_folder).selectExpr(
            "object_key AS file_path", "modified_at"
        )
        return cls(listing_df, key, name, drop_folder)

    def land(self, lake: Lake) -> IngestResult:
        """Ingest the files, returning each `object_key` with its selected `file_path` and candidate count `n_sources`."""
        keyed_df = self.files.withColumn(
            "object_key", keys.base_name(F.col("file_path"))
        )
        has_valid_key = keys.is_safe_relative_key(F.col("object_key")) & lake.objects(
            self.key
        ).accepts(F.col("object_key"))
        latest_df = get_latest_per_key(
            keyed_df.where(has_valid_key),
            ["object_key"],
            ["modified_at", "file_path"],
            count_as="n_sources",
        )

        def write_files() -> DataFrame:
            if self.drop_folder is None:
                return lake.objects(self.key).put(latest_df)
            return lake.objects(self.key).copy(
                latest_df.withColumn("source_key", F.col("file_path")), self.drop_folder
            )

        write_quarantine = partial(
            lake.quarantine(self.name).overwrite,
            keyed_df.where(~has_valid_key).select("file_path"),
        )
        return IngestResult(
            run_concurrently(
                lake.spark, {"store": write_files, "report": write_quarantine}
            )["store"],
            _count_subquery(self.files),
        )

    def landed(self, lake: Lake) -> DataFrame:
        return lake.objects(self.key).listing()


@dataclass(frozen=True)
class PageSource:
    """A log of page fetches. The latest successful response per `object_key` is ingested as UTF-8.

    Responses have `response_id`, `url`, `object_key`, `fetched_at`, `http_status` and `body`, and may be duplicated.
    Failed responses are skipped and quarantined with their URL and status.
    """

    responses: DataFrame
    key: str = "pages"
    name: str = "html"

    # Enable when materializing is cheaper than validating bodies twice (for the bronze write and the failure report).
    is_checked_once = False

    def is_valid(self, body: Column) -> Column:
        return body.isNotNull()

    def stored_text(self, body: Column) -> Column:
        return body

    def land(self, lake: Lake) -> IngestResult:
        """Ingest the responses, returning each stored `object_key` with its `response_id`."""
        is_http_ok = F.expr("http_status <=> 200")
        validated_df = with_pushdown_barrier(
            self.responses, "succeeded", is_http_ok & self.is_valid(F.col("body"))
        )
        if self.is_checked_once:
            validated_df = materialize(validated_df)
        failure_reason = (
            F.when(is_http_ok, "invalid_body").otherwise("bad_status").alias("failure")
        )
        failures_df = validated_df.where("NOT succeeded").select(
            "response_id", "object_key", "url", "http_status", failure_reason
        )

        successes_df = validated_df.where("succeeded").select(
            "object_key", "fetched_at", "response_id", "body"
        )
        latest_df = get_latest_per_key(
            successes_df, ["object_key"], ["fetched_at", "response_id"]
        ).select(
            "object_key",
            "response_id",
            self.stored_text(F.col("body")).cast("binary").alias("content"),
        )
        steps = {
            "store": partial(lake.objects(self.key).put, latest_df),
            "report": partial(
                lake.quarantine(self.name).overwrite, failures_df.distinct()
            ),
        }
        requested_keys_df = self.responses.select("object_key").distinct()
        return IngestResult(
            run_concurrently(lake.spark, steps)["store"],
            _count_subquery(requested_keys_df),
        )

    def landed(self, lake: Lake) -> DataFrame:
        return lake.objects(self.key).listing()


@dataclass(frozen=True)
class ApiSource(PageSource):
    """A log of API fetches. Like `PageSource`, but bodies must be strictly valid JSON and are stored pretty-printed."""

    key: str = "api"
    name: str = "api"

    is_checked_once = True

    def is_valid(self, body: Column) -> Column:
        variants.allow_duplicate_keys(self.responses.sparkSession)
        return variants.parse_strict_json(body).isNotNull()

    def stored_text(self, body: Column) -> Column:
        return pretty_print_json(body)


@dataclass(frozen=True)
class SqlSource:
    """A query result, ingested as CSV files with headers. Each run overwrites the previous extract."""

    rows: DataFrame
    key: str
    name: str = "sql"

    def land(self, lake: Lake) -> IngestResult:
        read_extract = partial(
            formats.read_written_csv, lake.spark, schema=self.rows.schema
        )
        n_rows = _export_and_verify(
            self.rows, formats.write_csv, read_extract, lake.in_bronze(self.key)
        )
        return IngestResult(self.landed(lake), F.lit(n_rows).cast("bigint"))

    def landed(self, lake: Lake) -> DataFrame:
        return formats.read_written_csv(
            lake.spark, lake.in_bronze(self.key).location(), self.rows.schema
        )


@dataclass(frozen=True)
class CollectionSource:
    """A collection of Extended JSON strings in `document`, ingested as JSON Lines, overwriting the previous export.

    With `as_one_array`, it is instead written as one JSON array to the single object `bronze/<key>`, for tools
    that expect that format. Promotion reads either format in parallel.
    """

    documents: DataFrame
    key: str
    name: str = "collection"
    as_one_array: bool = False

    @classmethod
    def from_rows(
        cls, df: DataFrame, key: str, name: str = "collection"
    ) -> CollectionSource:
        """Create a source from typed rows with the ObjectId in `_id`."""
        return cls(df.select(to_extended_json(df.schema).alias("document")), key, name)

    def land(self, lake: Lake) -> IngestResult:
        documents_df = self.documents.select("document")
        if self.as_one_array:
            n_documents = _write_and_count(
                documents_df,
                lambda df: json_arrays.write_array(df, lake.bronze, self.key),
            )
        else:
            n_documents = _export_and_verify(
                documents_df,
                formats.write_lines,
                lake.spark.read.text,
                lake.in_bronze(self.key),
            )
        return IngestResult(self.landed(lake), F.lit(n_documents).cast("bigint"))

    def landed(self, lake: Lake) -> DataFrame:
        return read_exported_json(lake, self.key)


def read_exported_json(lake: Lake, key: str) -> DataFrame:
    """Read a collection export into `value`, one row per line, or per element for a single-file JSON array."""
    export = lake.in_bronze(key)
    if folders.is_file(lake.spark, export.uri):
        return json_arrays.read_elements(lake.spark, lake.bronze, key)
    return lake.spark.read.text(export.location(), recursiveFileLookup=True)


@dataclass(frozen=True)
class LazySource:
    """A source opened on first use, so a connection failure does not affect other sources."""

    key: str
    open: Callable[[], Source]

    @property
    def name(self) -> str:
        return self.key

    def land(self, lake: Lake) -> IngestResult:
        return self._opened.land(lake)

    def landed(self, lake: Lake) -> DataFrame:
        return self._opened.landed(lake)

    @cached_property
    def _opened(self) -> Source:
        return self.open()


def ingest_all(lake: Lake, sources: Sequence[Source]) -> DataFrame:
    """Ingest all sources concurrently and return the input (`n_offered`) and bronze (`n_landed`) counts per `source`.

    A failed source does not stop the others. Its error is raised with the source name after they finish.
    """
    validate_unique_sources(sources)
    if not sources:
        raise ValueError("There is no source to land.")

    def ingest_and_count(source: Source) -> DataFrame:
        n_source_items = source.land(lake).n_offered
        bronze_count_df = source.landed(lake).agg(F.count("*").alias("n_landed"))
        return bronze_count_df.select(
            F.lit(source.name).alias("source"),
            n_source_items.alias("n_offered"),
            "n_landed",
        )

    counts_by_source = run_concurrently(
        lake.spark,
        {source.name: partial(ingest_and_count, source) for source in sources},
    )
    return reduce(DataFrame.union, counts_by_source.values())


def validate_unique_sources(sources: Sequence[Source]) -> None:
    """Raise `ValueError` if any sources share a bronze key or report name."""
    if (
        not len(sources)
        == len({source.key for source in sources})
        == len({source.name for source in sources})
    ):
        raise ValueError("Every source needs a name and a bronze key of its own.")


def _count_subquery(df: DataFrame) -> Column:
    return df.select(F.count("*")).scalar()


def _write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Count rows during the write, so a live source is read only once."""
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("n_rows")))
    return observation.get["n_rows"]


def _export_and_verify(
    df: DataFrame,
    write: Callable[[DataFrame, str], None],
    read: Callable[[str], DataFrame],
    target: Dataset,
) -> int:
    """Overwrite `target` with `df` and return the row count. Abort if the read-back count does not match."""
    n_written = 0

    def write_and_verify(folder: str) -> None:
        nonlocal n_written
        n_written = _write_and_count(df, lambda observed_df: write(observed_df, folder))
        if (n_read := read(folders.literal_path(folder)).count()) != n_written:
            raise OSError(
                f"{n_written} rows were offered for {target.uri}, but {n_read} can be read back."
            )

    target.replace_with(write_and_verify)
    return n_written
