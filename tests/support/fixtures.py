from __future__ import annotations

import contextlib
import os
import uuid
from pathlib import Path

import pytest

from tarnhouse.lake import Lake
from tarnhouse.session import build_session
from tests.support import awkward
from tests.support.compare import Tables

# Tests are too short-lived to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"


def pytest_addoption(parser):
    with contextlib.suppress(ValueError):
        parser.addoption(
            "--tables",
            default="awkward,sf0.01",
            help="The table sets that queries are checked on: 'awkward', 'empty' or folders of TEST_DATA_DIR.",
        )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.getoption("tables").split(","), indirect=True
        )


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={tmp_path_factory.mktemp('jdbc')}",
            # DST starts in this time zone on 10 March 2024, which exposes timezone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path), database=f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def table_set(awkward_folder, tmp_path_factory):
    """Return a factory that builds `Tables` for a named table set."""
    generated_folders = {
        "awkward": awkward_folder,
        "empty": awkward.write(tmp_path_factory.mktemp("empty"), with_rows=False),
    }
    return lambda name: Tables(generated_folders.get(name) or get_data_folder(name))


@pytest.fixture
def tables(request, table_set):
    return table_set(request.param)
