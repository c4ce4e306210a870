"""Run the jobs of a lake that a settings file describes."""

from __future__ import annotations

import argparse
import pkgutil
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tarnhouse import queries
from tarnhouse.catalog import definitions, inventory, tables
from tarnhouse.catalog.buckets import list_buckets
from tarnhouse.catalog.crawler import crawl
from tarnhouse.catalog.publishing import publish
from tarnhouse.lake import ZONES, Lake
from tarnhouse.plans import maintain
from tarnhouse.plans.ingest import ingest_all
from tarnhouse.plans.promote import promote_all
from tarnhouse.plans.refresh import refresh
from tarnhouse.session import build_session
from tarnhouse.settings import Settings, SettingsError
from tarnhouse.storage.stored_files import find_orphan_files
from tarnhouse.streaming.colors import ColorUpsertSink
from tarnhouse.streaming.enterprises import EnterpriseRecordSink
from tarnhouse.streaming.fetch_health import FetchHealthSink
from tarnhouse.streaming.rates import RateHistorySink

STREAMING_JOBS = {
    job.name: job
    for job in (EnterpriseRecordSink, RateHistorySink, FetchHealthSink, ColorUpsertSink)
}

Arguments = argparse.Namespace
Command = Callable[[Lake, Settings, Arguments], DataFrame]


def _ingest(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    return ingest_all(lake, settings.chosen_sources(lake.spark, arguments.sources))


def _promote(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    promoted = promote_all(lake, settings.chosen_promotions(arguments.datasets))
    counts = [(dataset, df.count()) for dataset, df in promoted.items()]
    return lake.spark.createDataFrame(counts, "dataset string, n_rows bigint")


def _crawl(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    with _persistent_catalog(lake):
        return crawl(lake.spark, lake.gold, lake.database, arguments.on_drift)


def _refresh(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    sources = settings.chosen_sources(lake.spark)
    promotions = settings.chosen_promotions()
    with _persistent_catalog(lake):
        return refresh(lake, sources, promotions, arguments.run_id, arguments.on_drift)


def _sql(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    with _persistent_catalog(lake):
        if not lake.spark.catalog.databaseExists(lake.database):
            crawl(lake.spark, lake.gold, lake.database)
        return tables.run_sql(
            lake.spark, lake.database, arguments.statement, dict(arguments.value)
        )


@contextmanager
def _persistent_catalog(lake: Lake) -> Iterator[None]:
    """Restore and save catalog definitions in the lake when there is no metastore to persist them across sessions."""
    is_in_memory = lake.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    if is_in_memory and lake.in_silver(definitions.DEFINITIONS_DATASET).exists():
        definitions.restore_catalog(lake)
    yield
    if is_in_memory:
        definitions.save_catalog(lake)


def _buckets(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    zones = [getattr(lake, zone).rstrip("/").rpartition("/")[2] for zone in ZONES]
    return list_buckets(lake.spark, arguments.root, zones)


def _orphans(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    return find_orphan_files(lake.spark, getattr(lake, arguments.zone))


def _zones(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    return inventory.summarize_zones(lake.listing())


def _list(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    return lake.listing([arguments.zone]).orderBy("object_key")


def _publish(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    return publish(lake, arguments.namespace, arguments.connect, arguments.on_drift)


def _merge(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    changes_df = lake.spark.read.parquet(arguments.changes)
    merged_df = maintain.merge_changes(
        lake, arguments.dataset, changes_df, arguments.key, arguments.version
    )
    return merged_df.selectExpr("count(*) AS n_rows")


def _compact(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    before, after = maintain.compact(lake, arguments.dataset)
    rows = [("before", *before), ("after", *after)]
    return lake.spark.createDataFrame(
        rows, "state string, n_files bigint, n_bytes bigint"
    )


def _stream(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    job = STREAMING_JOBS[arguments.dataset](lake)
    reader = lake.spark.readStream.schema(job.ARRIVING).option(
        "maxBytesPerTrigger", arguments.batch_bytes
    )
    job.start(reader.parquet(arguments.folder), arguments.every).awaitTermination()
    if isinstance(job, ColorUpsertSink):
        job.fold()
    return job.read()


def _query(lake: Lake, settings: Settings, arguments: Arguments) -> DataFrame:
    return queries.get_queries_by_name()[arguments.name](lake.spark, arguments.folder)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tarnhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Command,
        help_text: str,
        failure_condition: str | None = None,
    ) -> argparse.ArgumentParser:
        """Add a subcommand that exits with status 1 if any result row matches the SQL predicate `failure_condition`."""
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--settings",
            default="lake.toml",
            metavar="FILE",
            help="default: %(default)s",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="N",
            help="rows to print, default: %(default)s",
        )
        subparser.add_argument(
            "--output",
            metavar="URI",
            help="write the whole result to this new folder as Parquet",
        )
        subparser.set_defaults(run=handler, failure=failure_condition)
        return subparser

    ingest_parser = add_command("ingest", _ingest, "land sources in bronze")
    ingest_parser.add_argument("sources", nargs="*", help="default: all")

    promote_parser = add_command(
        "promote", _promote, "rebuild gold datasets from bronze"
    )
    promote_parser.add_argument("datasets", nargs="*", help="default: all")

    not_registered = "outcome IN ('failed', 'taken')"
    crawl_parser = add_command(
        "crawl", _crawl, "register every gold dataset as a table", not_registered
    )

    refresh_parser = add_command(
        "refresh", _refresh, "ingest, promote and crawl", not_registered
    )
    refresh_parser.add_argument(
        "--run-id", help="skip the steps that a stopped run with this id finished"
    )

    publish_parser = add_command(
        "publish",
        _publish,
        "declare the gold datasets to a SQL server",
        "error IS NOT NULL",
    )
    publish_parser.add_argument(
        "namespace", help="the server's catalog and schema, such as hive.gold"
    )
    publish_parser.add_argument(
        "--connect",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="opens a DB-API connection; without it the statements are only shown",
    )

    for command_parser in (crawl_parser, refresh_parser, publish_parser):
        help_text = "what to do with a table whose files have another schema now, default: %(default)s"
        command_parser.add_argument(
            "--on-drift", choices=("keep", "replace"), default="keep", help=help_text
        )

    sql_parser = add_command(
        "sql", _sql, "run a statement with gold as the default database"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--value",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="bind :NAME",
    )

    add_command("zones", _zones, "show what each zone holds")
    add_command("list", _list, "list the objects of a zone").add_argument(
        "zone", choices=ZONES
    )
    add_command(
        "buckets", _buckets, "show the buckets below a store's root beside the zones"
    ).add_argument("root")
    orphans_parser = add_command(
        "leftovers",
        _orphans,
        "list the files of replaced versions and unfinished writes",
    )
    orphans_parser.add_argument("zone", choices=ZONES)
    add_command(
        "compact", _compact, "merge the small files of a gold dataset"
    ).add_argument("dataset")

    merge_parser = add_command(
        "merge", _merge, "bring a gold dataset up to date from a change log"
    )
    merge_parser.add_argument("dataset")
    merge_parser.add_argument(
        "changes",
        help="Parquet rows of the dataset, each with a change_id and is_deleted",
    )
    merge_parser.add_argument("--key", required=True, metavar="COLUMN")
    merge_parser.add_argument(
        "--version",
        required=True,
        metavar="COLUMN",
        help="the greatest value of a key wins",
    )

    stream_parser = add_command(
        "stream",
        _stream,
        "keep a gold dataset current from Parquet files that arrive in a folder",
    )
    stream_parser.add_argument("dataset", choices=STREAMING_JOBS)
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "1 minute"; default: stop when caught up',
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, default=64 << 30, metavar="N", help="default: 64 GiB"
    )

    query_parser = add_command(
        "query", _query, "run a ready-made query on a folder of source tables"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(queries.get_queries_by_name()),
        metavar="name",
        help="one of %(choices)s",
    )
    query_parser.add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit status is 2 for invalid settings, and 1 if a job or any table failed."""
    arguments = build_parser().parse_args(argv)
    try:
        settings = Settings.load(arguments.settings)
        lake = settings.open_lake(build_session(settings.spark_options()))
        result_df = arguments.run(lake, settings, arguments)
    except SettingsError as error:
        print(f"tarnhouse: {error}", file=sys.stderr)
        return 2
    if arguments.output:
        result_df.write.parquet(arguments.output)
    elif result_df.columns:
        result_df.show(arguments.show, truncate=False)
    return int(
        arguments.failure is not None
        and not result_df.where(arguments.failure).isEmpty()
    )
