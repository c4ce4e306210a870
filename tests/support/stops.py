"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from __future__ import annotations

import sys
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from tarnhouse.storage import folders


class Stopped(Exception):
    pass


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that passes query planning but fails during task execution."""
    return df.where("assert_true(spark_partition_id() < 0, 'the source broke') IS NULL")


@contextmanager
def stop_at_step(number: int):
    """Raise `Stopped` at the given 1-based step, counting renames and ALTER statements.

    Also assert that only `.draft` files are renamed, never data files.
    """
    original_move = folders.move
    original_sql = SparkSession.sql
    step_counter = iter(range(1, sys.maxsize))

    def move_or_fail(spark, source: str, target: str) -> None:
        assert source.endswith(".draft")
        if next(step_counter) == number:
            raise Stopped(source)
        original_move(spark, source, target)

    def run_sql_or_fail(spark, statement: str, *args, **kwargs) -> DataFrame:
        if statement.startswith("ALTER") and next(step_counter) == number:
            raise Stopped(statement)
        return original_sql(spark, statement, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "move", move_or_fail)
        patch.setattr(SparkSession, "sql", run_sql_or_fail)
        yield
