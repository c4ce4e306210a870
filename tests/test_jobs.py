"""Tests for the output of ingestion, promotion and maintenance jobs, with a focus on failure handling."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import Row

from tarnhouse.catalog.crawler import crawl
from tarnhouse.catalog.tables import run_sql
from tarnhouse.lake import ROOT_FOLDER
from tarnhouse.plans import inferred, ingest, maintain, promote
from tarnhouse.plans.refresh import refresh
from tarnhouse.queries import inputs
from tarnhouse.sources.tables import load_table
from tests.support.compare import Tables, assert_same_rows
from tests.support.models import documents as document_models
from tests.support.models import files as file_models
from tests.support.standins import (
    list_current_files,
    list_data_files,
    fail_first_task_attempts,
    write_files,
)
from tests.support.stops import Stopped, inject_task_failure

RESPONSE_SCHEMA = "response_id bigint, url string, object_key string, fetched_at timestamp_ntz, http_status int, body string"


def responses(spark, *outcomes: tuple):
    """Build a synthetic response log from (key, status, body) tuples in chronological order."""
    rows = [
        (i, f"test://{key}", key, datetime(2024, 1, 1 + i), *rest)
        for i, (key, *rest) in enumerate(outcomes)
    ]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def read_landed_files(lake, key: str) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in Path(lake.in_bronze(key).uri).glob("*/*")
    }


def test_drop_folder_ingests_latest_file_per_name_on_every_run(spark, lake, tmp_path):
    drop_dir = write_files(
        tmp_path / "drop", {"a/sent.csv": b"new", "b/sent.csv": b"old", "_READY": b""}
    )
    os.utime(f"{drop_dir}/b/sent.csv", (0, 0))
    for _ in range(2):
        assert_same_rows(
            ingest.ingest_all(lake, [ingest.FileSource.from_folder(spark, drop_dir)]),
            [("file", 3, 2)],
        )
        assert read_landed_files(lake, "files") == {"sent.csv": b"new", "_READY": b""}


def test_api_document_is_indented_and_not_overwritten_by_failed_responses(spark, lake):
    ingest.ApiSource(responses(spark, ("a.json", 200, '{"a":[1,{}]}'))).land(lake)
    ingest.ApiSource(
        responses(spark, ("a.json", 200, '{"cut":'), ("a.json", 503, "{}"))
    ).land(lake)
    assert read_landed_files(lake, "api") == {
        "a.json": json.dumps({"a": [1, {}]}, indent=4).encode()
    }
    assert_same_rows(
        lake.quarantine("api").read().select("url", "http_status", "failure"),
        [("test://a.json", 200, "invalid_body"), ("test://a.json", 503, "bad_status")],
    )


def test_sql_extract_uses_database_csv_dialect(spark, lake):
    df = spark.createDataFrame(
        [(1, None), (2, ""), (3, ' "a",\r\n\\N ')], "id int, text string"
    ).coalesce(1)
    ingest.SqlSource(df, "extract.csv").land(lake)
    [data_file] = list_data_files(lake.in_bronze("extract.csv").uri)
    assert data_file.read_bytes() == b'id,text\n1,\n2,""\n3," ""a"",\r\n\\N "\n'


def test_failed_source_commits_nothing_and_does_not_block_other_sources(spark, lake):
    sql_source = ingest.SqlSource(spark.range(3), "extract.csv")
    sql_source.land(lake)
    page_source = ingest.PageSource(responses(spark, ("home", 200, "é")))
    with pytest.raises(Exception, match="the source broke") as exc_info:
        ingest.ingest_all(
            lake,
            [
                replace(sql_source, rows=inject_task_failure(spark.range(9))),
                page_source,
            ],
        )
    assert exc_info.value.__notes__ == ["Failed step: sql"]
    assert_same_rows(sql_source.landed(lake), spark.range(3))
    assert read_landed_files(lake, "pages") == {"home": "é".encode()}


def test_retried_tasks_write_and_count_records_exactly_once(spark, lake):
    flaky_df = fail_first_task_attempts(spark.range(40, numPartitions=2))
    assert_same_rows(
        ingest.ingest_all(lake, [ingest.SqlSource(flaky_df, "extract.csv")]),
        [("sql", 40, 40)],
    )
    written_df = lake.objects("things").put(
        flaky_df.selectExpr("string(id) AS object_key", "X'00' AS content")
    )
    assert written_df.count() == len(read_landed_files(lake, "things")) == 40


def test_ingest_rejects_sources_with_same_target_folder(spark, lake):
    with pytest.raises(ValueError, match="of its own"):
        ingest.ingest_all(
            lake,
            [
                ingest.SqlSource(spark.range(1), "same", name)
                for name in ("first", "second")
            ],
        )


@pytest.mark.parametrize(
    "gold", ["{bronze}", "file:{bronze}/", "{bronze}/inner", "{bronze}/.."]
)
def test_promote_rejects_overlapping_source_and_target_zones(lake, gold):
    with pytest.raises(ValueError, match="must be apart"):
        promote.promote(
            replace(lake, gold=gold.format(bronze=lake.bronze)),
            "research",
            promote.research_projects,
        )


def test_each_record_appears_exactly_once_across_silver_and_quarantine(
    spark, lake, awkward_folder
):
    promote.clean_into_silver(
        lake, inputs.load_local_files(spark, awkward_folder), "records"
    )
    valid_df, rejected_df = (
        get_table("records").read().select("file_path", "line_no")
        for get_table in (lake.in_silver, lake.quarantine)
    )
    assert not rejected_df.isEmpty()
    expected = [
        (record.file.file_path, record.line_no)
        for record in file_models.records(Tables(awkward_folder))
    ]
    assert_same_rows(valid_df.union(rejected_df), expected)


def test_invalid_api_responses_are_quarantined_with_their_bodies(
    spark, lake, awkward_folder
):
    tables = Tables(awkward_folder)
    promote.validate_api_responses(
        lake, load_table(spark, awkward_folder, "api_responses"), "screened"
    )
    bodies = {
        response.response_id: response.body for response in tables.rows("api_responses")
    }
    assert_same_rows(
        lake.quarantine("screened").read().select("response_id", "verdict", "body"),
        [
            (*row[:2], bodies[row[0]])
            for row in document_models.validate_api_payloads(tables)
            if row[1] != "ok"
        ],
    )


def test_malformed_dumps_are_quarantined_and_unexpected_fields_are_preserved(
    spark, lake
):
    # The second dump is intentionally truncated.
    dumps = {
        "good": b'[{"_id": "a", "uses": {"$numberLong": "7"}, "tags": "flat", "mix": [1]}]',
        "cut": b'[{}, {"_id',
    }
    lake.objects(promote.COLOR_DUMPS).put(
        spark.createDataFrame(dumps.items(), "object_key string, content binary")
    )
    df = promote.promote(lake, "colors", promote.dumped_colors)
    assert_same_rows(
        df.select("_id", "uses", "tags", "other_fields"),
        [("a", 7, None, '{"mix":[1],"tags":"flat"}')],
    )
    assert_same_rows(lake.quarantine(promote.COLOR_DUMPS).read(), [("cut",)])


def test_individual_and_packed_objects_promote_identically(spark, lake, awkward_folder):
    for make_source in (inputs.file_source, inputs.api_source):
        make_source(spark, awkward_folder).land(lake)
    assert_same_rows(
        promote.enterprise_figures(lake),
        file_models.promote_annual_enterprise(Tables(awkward_folder)),
    )
    assert_same_rows(
        promote.api_rates(lake),
        document_models.promote_api_rates(Tables(awkward_folder)),
    )


def test_csv_promotion_infers_schema_and_applies_type_overrides(lake):
    write_files(
        lake.bronze,
        {
            "in/a.csv": b"n,code,amount\n1,007,2.5\n",
            "in/b.csv": b'n,code,amount\n2,010,"1,234"\n',
        },
    )
    df = inferred.from_csv(
        "in/*.csv", text_columns=["code"], casts={"amount": "float"}
    )(lake)
    assert df.dtypes == [("n", "int"), ("code", "string"), ("amount", "float")]
    assert_same_rows(df, [(1, "007", 2.5), (2, "010", None)])


def test_collection_accepts_mixed_object_ids_and_string_ids(lake):
    write_files(
        lake.bronze,
        {"export/a.json": b'[{"_id": {"$oid": "ab"}, "n": 1}, {"_id": "plain"}]'},
    )
    assert_same_rows(
        inferred.from_collection("export")(lake), [("ab", 1), ("plain", None)]
    )


def test_record_fields_become_typed_columns_with_unique_names(spark, lake):
    body = '{"at": {"a": {"n": 1, "N": true, "name": [1]}, "b": {"n": 2.5, "": "x", "x.y": 7}, "c": 5}}'
    ingest.ApiSource(responses(spark, ("a", 200, body), ("b", 200, "{}"))).land(lake)
    df = promote.promote(
        lake, "records", inferred.from_keyed_records("api", "$.at", key_as="name")
    )
    assert df.columns == ["name", "_", "N", "n_", "name_", "x.y"]
    assert_same_rows(
        df, [("a", None, True, 1.0, "[1]", None), ("b", "x", None, 2.5, None, 7)]
    )


def test_refresh_with_same_run_id_skips_completed_steps(spark, lake):
    executed_steps = []

    def open_source():
        executed_steps.append("land")
        return ingest.SqlSource(spark.range(3), "extract.csv")

    def make_promotion(name: str):
        def build(lake):
            executed_steps.append(name)
            if executed_steps.count("second") == 1 and name == "second":
                raise Stopped
            return inferred.from_csv("extract.csv")(lake)

        return build

    args = [ingest.LazySource("extract.csv", open_source)], {
        name: make_promotion(name) for name in ("first", "second")
    }
    with pytest.raises(Stopped):
        refresh(lake, *args, run_id="2024-03-10T02:30/a")
    assert not spark.catalog.databaseExists(lake.database)
    report = refresh(lake, *args, run_id="2024-03-10T02:30/a")
    assert sorted(executed_steps) == ["first", "land", "second", "second"]
    assert_same_rows(
        report.select("table_name", "outcome"),
        [("first", "registered"), ("second", "registered")],
    )


def test_merge_changes_is_idempotent_and_updates_registered_table(
    spark, lake, awkward_folder
):
    lake.in_gold("research").overwrite(
        load_table(spark, awkward_folder, "research").repartitionByRange(
            4, "research_id"
        )
    )
    crawl(spark, lake.gold, lake.database)
    cdc_df = load_table(spark, awkward_folder, "research_changes")
    snapshots = []
    for _ in range(2):
        snapshots.append(
            run_sql(spark, lake.database, "SELECT * FROM research").collect()
        )
        maintain.merge_changes(lake, "research", cdc_df, "research_id", "updated_at")
    assert len(snapshots[0]) != len(snapshots[1])
    assert_same_rows(
        run_sql(spark, lake.database, "SELECT * FROM research"), snapshots[1]
    )


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_compaction_merges_small_files_and_preserves_large_files(
    spark, lake, partition_by
):
    def make_df(start: int, end: int):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "xxhash64(id) AS value", "int(id % 2) AS part"
        )

    dataset = lake.in_gold("grown")
    dataset.overwrite(make_df(8, 8000), partition_by)
    large_files = {path.read_bytes() for path in list_data_files(dataset.uri)}
    for start in range(0, 8, 2):
        dataset.append(make_df(start, start + 2), partition_by)

    before, after = maintain.compact(lake, "grown", target_bytes=40_000)
    assert (before.n_files, after.n_files) == (
        5 * len(large_files),
        2 * len(large_files),
    )
    assert large_files < {
        Path(uri.removeprefix("file://")).read_bytes()
        for uri in list_current_files(dataset)
    }
    assert_same_rows(dataset.read(), make_df(0, 8000))
    compacted_files = list_data_files(dataset.uri)
    assert maintain.compact(lake, "grown", target_bytes=40_000) == (after, after)
    assert list_data_files(dataset.uri) == compacted_files


def test_compaction_merges_schemas_across_files(spark, lake):
    dataset = lake.in_gold("grown")
    for select_list in ("1 AS a", "2 AS a, 'x' AS b", "3 AS a, 'y' AS c"):
        dataset.append(spark.sql(f"SELECT {select_list}, '007' AS code"), ["code"])
    assert maintain.compact(lake, "grown").after.n_files == 1
    assert_same_rows(
        dataset.read("a int, b string, c string, code string"),
        [(1, None, None, "007"), (2, "x", None, "007"), (3, None, "y", "007")],
    )


def test_late_arriving_update_does_not_undo_newer_delete(spark, lake):
    def merge(*changes: str):
        cdc_df = spark.sql(
            f"SELECT * FROM VALUES {', '.join(changes)} AS log(id, version, change_id, is_deleted)"
        )
        return maintain.merge_changes(lake, "things", cdc_df, "id", "version")

    lake.in_gold("things").overwrite(
        spark.sql("SELECT explode(array(1, 2)) AS id, 0 AS version")
    )
    assert merge("(1, 5, 1, true)", "(2, 5, 2, true)").isEmpty()
    assert_same_rows(merge("(1, 4, 3, false)", "(2, 6, 4, false)"), [(2, 6)])


def test_single_column_extract_preserves_null_rows(spark, lake):
    source = ingest.SqlSource(
        spark.sql("SELECT explode(array('a', NULL, '', NULL)) AS note"), "notes.csv"
    )
    assert_same_rows(source.land(lake).stored, source.rows)
    assert_same_rows(
        inferred.from_csv("notes.csv")(lake), [("a",), (None,), (None,), (None,)]
    )


def test_ingestion_fails_on_row_count_mismatch(spark, lake):
    with pytest.raises(OSError, match="1 rows were offered .* but 2"):
        ingest.CollectionSource(spark.sql(r"SELECT '{\n}' AS document"), "export").land(
            lake
        )
    assert not lake.in_bronze("export").exists()


def test_files_are_ingested_by_basename_and_invalid_files_are_quarantined(spark, lake):
    contents = {"a/_x.csv": b"N,Day\n1,2024-01-02", "b/y.csv": b"n,,n\n2.5,3,4"}
    contents |= {"bad.csv": b"\xff", f"{'é' * 130}.csv": b""}
    df = spark.createDataFrame(
        contents.items(), "file_path string, content binary"
    ).selectExpr("*", "0 modified_at")
    ingest.FileSource(df, ROOT_FOLDER).land(lake)
    assert (Path(lake.bronze) / "_x.csv").read_bytes() == contents["a/_x.csv"]
    assert_same_rows(
        inferred.from_mixed_csv()(lake),
        [("_x.csv", date(2024, 1, 2), 1.0), ("y.csv", None, 2.5)],
    )
    assert_same_rows(lake.quarantine("file").read(), [(f"{'é' * 130}.csv",)])
    assert_same_rows(lake.quarantine("mixed_csv").read(), [("bad.csv",)])


@pytest.mark.parametrize("key", ["cores.json", "cores.json/a.json"])
def test_json_array_export_is_promoted_and_truncated_export_leaves_gold_unchanged(
    lake, key
):
    export = b'[{"_id": {"$oid": "ab"}, "color": "red"}, {"_id": "plain"}]'
    write_files(lake.bronze, {key: export})
    promote.promote(lake, "cores", promote.exported_colors)
    write_files(lake.bronze, {key: export[:-1]})
    with pytest.raises(Exception, match="The export cores.json is unreadable"):
        promote.promote(lake, "cores", promote.exported_colors)
    assert_same_rows(
        lake.in_gold("cores").read().select("_id", "color"),
        [("ab", "red"), ("plain", None)],
    )


@pytest.mark.parametrize(
    "ids",
    [[1, 2], [{"a": 1}, {"a": 2, "b": [3]}], [{"$oid": "ab"}, {"a": 1}, 7, "x", None]],
)
def test_collection_preserves_ids_of_any_type(lake, ids):
    write_files(
        lake.bronze,
        {"export/a.json": json.dumps([{"_id": value} for value in ids]).encode()},
    )
    serialized_ids = (json.dumps(value, separators=(",", ":")) for value in ids)
    expected = [
        ({'{"$oid":"ab"}': "ab", '"x"': "x", "null": None}.get(text, text),)
        for text in serialized_ids
    ]
    assert_same_rows(inferred.from_collection("export")(lake), expected)


def test_case_insensitive_field_name_collisions_are_resolved_at_any_depth(lake):
    json_lines = b'{"Name": "a", "name": 1, "in": [{"X": 1.5, "x": {}}], "_ID": 2}\n\n{"name": "b", "OBJECT<`": null}'
    write_files(lake.bronze, {"export/a.json": json_lines})
    df = promote.promote(lake, "documents", inferred.from_collection("export"))
    assert df.columns == ["_id", "Name", "OBJECT<`", "_ID_", "in", "name_"]
    assert_same_rows(
        df.drop("_id"),
        [("a", None, 2, [Row(X=1.5, x_="{}")], "1"), (None, None, None, None, "b")],
    )
