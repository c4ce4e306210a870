"""Test doubles for the data lake's external systems. None of them opens a network port."""

from __future__ import annotations

import sys
import uuid
from collections import Counter
from dataclasses import dataclass
from pathlib import Path

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from tarnhouse.sources.web import HttpResponse

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DERBY_OPTIONS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def create_jdbc_table(df: DataFrame, table_name: str, column_types: str) -> str:
    """Write `df` to a new in-memory Derby database in this JVM and return its JDBC URL."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    uppercase_df = df.toDF(*map(str.upper, df.columns)).coalesce(1)
    uppercase_df.write.option("createTableColumnTypes", column_types).jdbc(
        url, table_name, properties=DERBY_OPTIONS
    )
    return url


class ScriptedWeb:
    """HTTP client that returns the responses encoded in the request URL.

    `test://503,200/text` returns 503 and then 200, with `text` as the body. A status of 0 simulates a timeout.
    """

    def __init__(self) -> None:
        self.attempts = Counter()

    def get(self, request: dict, timeout_seconds: float) -> HttpResponse:
        status_spec, _, body = request["url"].removeprefix("test://").partition("/")
        statuses = list(map(int, status_spec.split(",")))
        status = statuses[min(self.attempts[request["url"]], len(statuses) - 1)]
        self.attempts[request["url"]] += 1
        if not status:
            raise TimeoutError("no answer")
        return HttpResponse(status, body)


@dataclass(frozen=True)
class FakeCollection:
    ids: list[int]

    def sample_ids(self, n_ids: int) -> list[int]:
        return self.ids[:: max(1, len(self.ids) // n_ids)]

    def scan(self, start, end):
        return (
            str(doc_id)
            for doc_id in self.ids
            if (start is None or doc_id >= start) and (end is None or doc_id < end)
        )


@dataclass(frozen=True)
class RecordingConnection:
    """Fake DB-API connection and cursor that logs statements to a file and denies access to the `refused` table."""

    path: str

    def cursor(self):
        return self

    def execute(self, statement: str) -> None:
        if '"refused"' in statement:
            raise RuntimeError("access denied")
        with Path(self.path).open("a") as log:
            log.write(statement + "\n")

    def fetchall(self) -> list:
        return []

    def close(self) -> None:
        pass


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after its last row to simulate executor loss."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor was lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def write_files(folder: Path | str, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        path = Path(folder) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(folder)


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def list_current_files(dataset) -> set[str]:
    return set(dataset.read().inputFiles())
