"""Tests for crawling real zones, querying the registered tables, and publishing them to a SQL server."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyarrow import parquet

from tarnhouse.catalog import publishing, schemas, tables
from tarnhouse.catalog.crawler import crawl
from tarnhouse.catalog.definitions import restore_catalog, save_catalog
from tarnhouse.catalog.footers import scan_footers
from tests.support.compare import assert_same_rows
from tests.support.standins import RecordingConnection, list_data_files, write_files


def get_crawl_outcomes(lake, on_drift="keep") -> dict[str, str]:
    return dict(
        crawl(lake.spark, lake.gold, lake.database, on_drift)
        .select("table_name", "outcome")
        .collect()
    )


def ask(lake, statement: str, **params):
    return tables.run_sql(lake.spark, lake.database, statement, params)


def test_crawl_registers_datasets_and_reports_skipped_and_failed_entries(spark, lake):
    for _ in range(2):
        lake.in_gold("plain").overwrite(spark.range(3))
    lake.in_gold("by_year").overwrite(
        spark.range(4).selectExpr("id", "2020 + id % 2 AS year"), ["year"]
    )
    junk_paths = [
        "notes.txt",
        "pending/_SUCCESS",
        "broken/a.parquet",
        "busy/a.parquet",
        "busy/_temporary/0/b.parquet",
    ]
    write_files(lake.gold, dict.fromkeys(junk_paths, b"made up, and not Parquet"))

    junk_outcomes = {
        "notes.txt": "skipped",
        "pending": "skipped",
        "busy": "skipped",
        "broken": "failed",
    }
    assert get_crawl_outcomes(lake) == {
        "plain": "registered",
        "by_year": "registered",
        **junk_outcomes,
    }
    assert get_crawl_outcomes(lake) == {
        "plain": "unchanged",
        "by_year": "unchanged",
        **junk_outcomes,
    }
    assert_same_rows(
        ask(lake, "SELECT id FROM by_year WHERE year = 2021"), [(1,), (3,)]
    )


def test_crawl_preserves_special_column_names_and_nested_types(spark, lake):
    source_df = spark.sql("""
        SELECT float(1) AS rate_float, 1.5BD AS `order`, X'00' AS `unit "price"`, TIMESTAMP_NTZ '2024-01-01' AS `a.b`,
            map('k', array(named_struct('$oid', 'x'))) AS string
    """)
    for name in ("O'Brien é.2024", "o'brien é.2024"):
        lake.in_gold(name).overwrite(source_df)
    report = crawl(spark, lake.gold, lake.database).collect()
    assert (
        len({row.registered_as for row in report if row.outcome == "registered"}) == 2
    )
    for row in report:
        table_df = ask(lake, f"SELECT * FROM {row.registered_as}")
        assert (table_df.dtypes, table_df.collect()) == (
            source_df.dtypes,
            source_df.collect(),
        )


def test_crawl_rejects_dataset_names_with_glob_characters(spark, lake):
    for name in ("sales1", "sales*", "sales[12]"):
        lake.in_gold(name).overwrite(spark.range(1))
    assert get_crawl_outcomes(lake) == {
        "sales1": "registered",
        "sales*": "failed",
        "sales[12]": "failed",
    }


def test_recrawl_detects_new_files_and_applies_schema_drift_only_on_request(
    spark, lake
):
    dataset = lake.in_gold("by_year")
    dataset.overwrite(spark.sql("SELECT 1 AS a, 2020 AS year"), ["year"])
    get_crawl_outcomes(lake)
    assert ask(lake, "SELECT * FROM by_year").count() == 1
    dataset.overwrite(spark.sql("SELECT 2 AS a, 'new' AS b, 2021 AS year"), ["year"])

    assert get_crawl_outcomes(lake) == {"by_year": "drifted"}
    assert_same_rows(ask(lake, "SELECT * FROM by_year"), [(2, 2021)])
    assert get_crawl_outcomes(lake, "replace") == {"by_year": "replaced"}
    assert_same_rows(ask(lake, "SELECT * FROM by_year"), [(2, "new", 2021)])


def test_crawl_does_not_replace_view_with_conflicting_name(spark, lake):
    lake.in_gold("sales").overwrite(spark.range(3))
    tables.create_database(spark, lake.database, lake.gold)
    ask(lake, "CREATE VIEW sales AS SELECT 'mine' AS owner")
    assert get_crawl_outcomes(lake, "replace") == {"sales": "taken"}
    assert ask(lake, "SELECT * FROM sales").first().owner == "mine"


def test_run_sql_binds_parameters_and_restores_default_database(spark, lake):
    tables.create_database(spark, lake.database, lake.gold)
    spark.sql(f"CREATE VIEW {lake.database}.one AS SELECT 1 AS n")
    result_df = ask(
        lake, "SELECT n, :text, '{braces}' FROM one", text="'; DROP TABLE x"
    )
    assert_same_rows(result_df, [(1, "'; DROP TABLE x", "{braces}")])
    with pytest.raises(Exception, match="missing"):
        ask(lake, "SELECT * FROM missing")
    assert spark.catalog.currentDatabase() == "default"


def test_sql_inserts_into_table_location_and_creates_tables_as_orc(spark, lake):
    dataset = lake.in_gold("numbers")
    dataset.overwrite(spark.range(2))
    get_crawl_outcomes(lake)
    ask(lake, "INSERT INTO numbers VALUES (7)")
    assert_same_rows(spark.read.parquet(dataset.location()), [(0,), (1,), (7,)])

    total_df = tables.create_table_as(
        spark, lake.database, "total", "SELECT sum(id) AS total FROM numbers"
    )
    assert_same_rows(total_df, [(8,)])
    ask(lake, "CREATE TABLE plain AS SELECT * FROM numbers")
    formats = {(path.parent.name, path.suffix) for path in list_data_files(lake.gold)}
    assert formats == {
        (Path(dataset.location()).name, ".parquet"),
        ("total", ".orc"),
        ("plain", ".orc"),
    }
    assert get_crawl_outcomes(lake) == {"numbers": "unchanged"}


def test_drop_database_preserves_datasets(spark, lake):
    lake.in_gold("numbers").overwrite(spark.range(2))
    get_crawl_outcomes(lake)
    spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    assert_same_rows(lake.in_gold("numbers").read(), spark.range(2))


def test_scan_footers_reads_spark_and_pyarrow_files(spark, lake):
    lake.in_gold("ours").overwrite(
        spark.sql("SELECT array(1L) AS a, parse_json('1') AS b")
    )
    write_files(
        lake.gold,
        {"theirs/0.parquet": b"made up, and not Parquet", "theirs/1.parquet": b""},
    )
    parquet.write_table(
        pa.table({"at": pa.array([0], pa.timestamp("us"))}),
        f"{lake.gold}/theirs/2.parquet",
    )
    footers_df = scan_footers(spark, lake.gold)
    assert footers_df.where("footer_columns IS NULL").count() == 2
    assert_same_rows(
        schemas.describe_tables(footers_df).select("dataset", "col_name", "spark_type"),
        [
            ("ours", "a", "array<bigint>"),
            ("ours", "b", "variant"),
            ("theirs", "at", "timestamp_ntz"),
        ],
    )


def test_publish_syncs_only_new_changed_or_previously_failed_tables(
    spark, lake, tmp_path
):
    def publish(log_path: Path) -> tuple[list, list[str]]:
        report = publishing.publish(
            lake,
            "hive.gold",
            partial(RecordingConnection, str(log_path)),
            on_drift="replace",
        )
        return (
            report.select("dataset", "action", "error").collect(),
            log_path.read_text().splitlines(),
        )

    for name in ("same", "changed", "refused"):
        lake.in_gold(name).overwrite(spark.sql("SELECT 1 AS a"))
    denied_row = ("refused", "create", "RuntimeError('access denied')")
    report, _ = publish(tmp_path / "first")
    assert_same_rows(
        report, [("same", "create", None), ("changed", "create", None), denied_row]
    )

    lake.in_gold("changed").overwrite(
        spark.sql("SELECT 'x' AS a, 2024 AS year"), ["year"]
    )
    location = lake.in_gold("changed").location()
    report, statements = publish(tmp_path / "second")
    assert_same_rows(
        report, [("same", "keep", None), ("changed", "replace", None), denied_row]
    )
    assert statements == [
        "CREATE SCHEMA IF NOT EXISTS hive.gold",
        'DROP TABLE IF EXISTS hive.gold."changed"',
        'CREATE TABLE IF NOT EXISTS hive.gold."changed" ("a" varchar, "year" varchar) '
        f"WITH (external_location = '{location}/', format = 'PARQUET', partitioned_by = ARRAY['year'])",
        "CALL hive.system.register_partition('gold', 'changed', ARRAY['year'], ARRAY['2024'], "
        f"'{location}/year=2024/')",
    ]

    lake.in_gold("same").overwrite(spark.sql("SELECT 2 AS a"))
    report, statements = publish(tmp_path / "third")
    assert_same_rows(
        report, [("same", "move", None), ("changed", "keep", None), denied_row]
    )
    assert len(statements) == 3 and lake.in_gold("same").location() in statements[-1]


def test_case_insensitive_name_collision_uses_fallback_table_name(spark, lake):
    lake.in_gold("Sales").overwrite(spark.range(1))
    get_crawl_outcomes(lake)
    lake.in_gold("SALES").overwrite(spark.range(2))
    lake.in_gold("Sales").overwrite(spark.range(3))
    assert get_crawl_outcomes(lake) == {"Sales": "unchanged", "SALES": "registered"}
    assert ask(lake, "SELECT * FROM Sales").count() == 3
    assert (
        ask(lake, f"SELECT * FROM {tables.candidate_table_names('SALES')[1]}").count()
        == 2
    )


def test_crawl_avoids_per_dataset_jobs_and_recrawl_registers_only_changed_datasets(
    spark, lake, monkeypatch
):
    lake.in_gold("first").overwrite(spark.range(1, numPartitions=1))
    [data_file] = list_data_files(lake.gold)
    write_files(
        lake.gold, {f"copy_{i}/a.parquet": data_file.read_bytes() for i in range(100)}
    )
    spark.sparkContext.setJobGroup(lake.database, "the first crawl")
    assert set(get_crawl_outcomes(lake).values()) == {"registered"}
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(lake.database)) < 25

    write_files(lake.gold, {"copy_7/b.parquet": data_file.read_bytes()})
    monkeypatch.setattr(tables, "register_table", Mock(wraps=tables.register_table))
    assert set(get_crawl_outcomes(lake).values()) == {"unchanged"}
    assert [call.args[2] for call in tables.register_table.call_args_list] == ["copy_7"]
    assert ask(lake, "SELECT * FROM copy_7").count() == 2


def test_restore_catalog_recreates_tables_and_views_from_lake(spark, lake):
    lake.in_gold("by_year").overwrite(
        spark.sql("SELECT 1 AS a, 2020 AS year"), ["year"]
    )
    get_crawl_outcomes(lake)
    ask(lake, "CREATE TABLE own AS SELECT 7 AS n")
    ask(lake, "CREATE VIEW z_inner (renamed) AS SELECT a + year AS total FROM by_year")
    ask(
        lake,
        "CREATE VIEW a_outer AS SELECT renamed FROM z_inner UNION ALL SELECT n FROM own",
    )
    save_catalog(lake)
    lake.in_gold("by_year").overwrite_partitions(
        spark.sql("SELECT 2 AS a, 'new' AS b, 2021 AS year"), "year"
    )

    restored_lake = replace(lake, database=f"{lake.database}_later")
    for _ in range(2):
        restore_catalog(restored_lake)
        assert_same_rows(
            tables.list_columns(spark, restored_lake.database),
            tables.list_columns(spark, lake.database),
        )
        assert_same_rows(
            ask(restored_lake, "SELECT * FROM a_outer"), [(2021,), (2023,), (7,)]
        )
