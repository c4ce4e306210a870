"""Tests that dataset writes lose no data, even when a job fails or is interrupted."""

from __future__ import annotations

from contextlib import suppress
from itertools import count

import pytest

from tarnhouse.catalog.crawler import crawl
from tarnhouse.catalog.tables import attach_tables
from tarnhouse.plans import maintain
from tarnhouse.storage.datasets import Dataset
from tarnhouse.storage.stored_files import find_orphan_files
from tests.support.compare import assert_same_rows
from tests.support.standins import list_current_files, list_data_files, write_files
from tests.support.stops import Stopped, inject_task_failure, stop_at_step


def numbers(spark, start: int, end: int, label: str = "old", n_files: int = 1):
    return spark.range(start, end, numPartitions=n_files).selectExpr(
        "id", f"'{label}' AS label", "int(id % 3) AS part"
    )


def test_overwrite_can_read_its_target_and_preserves_previous_version(spark, lake):
    dataset = lake.in_gold("numbers")
    previous_df = dataset.overwrite(numbers(spark, 0, 6))
    assert_same_rows(
        dataset.overwrite(dataset.read().where("id < 2")), numbers(spark, 0, 2)
    )
    assert_same_rows(previous_df, numbers(spark, 0, 6))


def test_failed_overwrite_preserves_existing_rows(spark, lake):
    dataset = lake.in_gold("numbers")
    dataset.overwrite(numbers(spark, 0, 6))
    with pytest.raises(Exception, match="the source broke"):
        dataset.overwrite(inject_task_failure(numbers(spark, 0, 9, "new")))
    assert_same_rows(dataset.read(), numbers(spark, 0, 6))


@pytest.mark.parametrize("job", ["merge", "compact"])
def test_interrupted_job_is_atomic_for_existing_and_newly_crawled_tables(
    spark, lake, job
):
    old_df = numbers(spark, 0, 8, n_files=4)
    new_df = (
        numbers(spark, 0, 2, "new").union(old_df.where("id > 1"))
        if job == "merge"
        else old_df
    )
    cdc_df = numbers(spark, 0, 2, "new").selectExpr(
        "*", "id AS change_id", "false AS is_deleted"
    )
    names = []
    for step in count(1):
        names.append(name := f"stopped_at_{step}")
        lake.in_gold(name).overwrite(old_df)
        attach_tables(spark, lake.database, lake.gold, {name: lake.in_gold(name).uri})
        with suppress(Stopped), stop_at_step(step):
            (
                maintain.merge_changes(lake, name, cdc_df, "id", "part")
                if job == "merge"
                else maintain.compact(lake, name)
            )
            break

    crawl(spark, lake.gold, f"{lake.database}_fresh")
    # The final steps write the commit marker, table location and table properties. The last run was not interrupted.
    assert len(names) > 3
    for database, n_updated in ((lake.database, 2), (f"{lake.database}_fresh", 3)):
        for name in names:
            assert_same_rows(
                spark.table(f"{database}.{name}"),
                new_df if name in names[-n_updated:] else old_df,
            )


def test_partition_overwrite_is_atomic_and_crawl_repairs_interrupted_table_update(
    spark, lake
):
    old_df = numbers(spark, 0, 6)
    updates_df = numbers(spark, 0, 2, "new")
    expected_by_step = {1: old_df, 4: updates_df.union(old_df.where("part = 2"))}
    for step, expected_df in expected_by_step.items():
        dataset = lake.in_gold(f"stopped_at_{step}")
        dataset.overwrite(old_df, ["part"])
        attach_tables(spark, lake.database, lake.gold, {dataset.name: dataset.uri})
        with pytest.raises(Stopped), stop_at_step(step):
            dataset.overwrite_partitions(updates_df, "part")
        assert_same_rows(dataset.read(), expected_df)
    crawl(spark, lake.gold, lake.database)
    for step, expected_df in expected_by_step.items():
        assert_same_rows(spark.table(f"{lake.database}.stopped_at_{step}"), expected_df)


@pytest.mark.parametrize("name", ["odd [1]*", "registered"])
def test_partition_overwrite_replaces_only_matching_partitions_with_null_or_special_values(
    spark, lake, name
):
    dataset = lake.in_gold(name)
    values = [None, "a/b=c: [x]%'", "é"]
    dataset.overwrite(
        spark.createDataFrame([(1, value) for value in values], "n int, part string"),
        ["part"],
    )
    attach_tables(
        spark,
        lake.database,
        lake.gold,
        {name: dataset.uri} if name == "registered" else {},
    )
    old_files = list_current_files(dataset)
    dataset.overwrite_partitions(
        spark.createDataFrame(
            [(2, value) for value in values[:2]], "n int, part string"
        ),
        "part",
    )
    result_df = (
        spark.table(f"{lake.database}.{name}")
        if name == "registered"
        else dataset.read()
    )
    assert_same_rows(result_df, [(2, None), (2, values[1]), (1, "é")])
    assert len(old_files & list_current_files(dataset)) == 1


def test_externally_written_dataset_supports_partition_overwrite_and_append(
    spark, lake
):
    dataset = lake.in_gold("theirs")
    numbers(spark, 0, 3).write.partitionBy("part").parquet(dataset.uri)
    crawl(spark, lake.gold, lake.database)
    dataset.overwrite_partitions(numbers(spark, 3, 4, "new"), "part")
    dataset.append(numbers(spark, 6, 8, "more"), ["part"])
    expected_df = (
        numbers(spark, 1, 3)
        .union(numbers(spark, 3, 4, "new"))
        .union(numbers(spark, 6, 8, "more"))
    )
    assert_same_rows(dataset.read(), expected_df)
    assert_same_rows(spark.table(f"{lake.database}.theirs"), expected_df)


def test_append_ignores_uncommitted_files_from_killed_job(spark, lake):
    dataset = lake.in_gold("numbers")
    dataset.overwrite(numbers(spark, 0, 3))
    [data_file] = list_data_files(dataset.uri)
    uncommitted_path = "_temporary/0/task_202401010000_0001_m_000000/part-0.parquet"
    write_files(dataset.location(), {uncommitted_path: data_file.read_bytes()})
    dataset.append(numbers(spark, 3, 5))
    assert_same_rows(dataset.read(), numbers(spark, 0, 5))


def test_find_orphan_files_returns_exactly_the_unreferenced_files(spark, lake):
    dataset = lake.in_gold("numbers")
    dataset.overwrite(numbers(spark, 0, 6), ["part"])
    dataset.overwrite_partitions(numbers(spark, 0, 1, "new"), "part")
    with pytest.raises(Stopped), stop_at_step(1):
        dataset.overwrite(numbers(spark, 0, 9))
    orphan_uris = {
        f"file://{lake.gold}/{row.stored_key}"
        for row in find_orphan_files(spark, lake.gold).collect()
    }
    assert {
        f"file://{path}" for path in list_data_files(lake.gold)
    } - orphan_uris == list_current_files(dataset)
    assert not any("/_current/" in uri for uri in orphan_uris)


def test_partition_overwrite_preserves_subpartitions_and_rejects_mismatched_partitioning(
    spark, lake
):
    dataset = lake.in_gold("numbers")
    dataset.overwrite(numbers(spark, 0, 3), ["part", "label"])
    dataset.overwrite_partitions(numbers(spark, 3, 4, "new"), "part")
    assert_same_rows(dataset.read(), [(3, 0, "new"), (1, 1, "old"), (2, 2, "old")])
    with pytest.raises(ValueError, match="not partitioned by label"):
        dataset.overwrite_partitions(numbers(spark, 0, 1), "label")


@pytest.mark.parametrize("partition_by, n_untouched", [([], 0), (["part", "label"], 1)])
def test_update_rewrites_only_affected_partitions(
    spark, lake, partition_by, n_untouched
):
    dataset = lake.in_gold("numbers")
    old_df = numbers(spark, 0, 4, "a b/c%")
    dataset.overwrite(old_df, partition_by)
    old_files = list_current_files(dataset)
    updates_df = spark.sql("SELECT 1L AS id, 'new' AS label, 0 AS part")
    dataset.update(
        updates_df.select("id"),
        lambda df: updates_df.unionByName(df.where("id <> 1")),
        old_df.schema,
    )
    assert_same_rows(
        dataset.read().select(*old_df.columns),
        old_df.where("id <> 1").union(updates_df),
    )
    assert len(old_files & list_current_files(dataset)) == n_untouched
    assert dataset.snapshot().partition_by == partition_by


@pytest.mark.parametrize("name", ["", "..", "a/b", "_managed"])
def test_dataset_name_must_be_single_non_hidden_path_segment(spark, name):
    with pytest.raises(ValueError, match="Not a dataset name"):
        Dataset(spark, "/zone", name)
