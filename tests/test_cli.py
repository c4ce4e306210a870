"""End-to-end CLI tests, from settings file to SQL query result. All sources are synthetic."""

from __future__ import annotations
from pathlib import Path

import pytest

from tarnhouse.cli import main
from tarnhouse.plans.promote import STANDARD_PROMOTIONS
from tarnhouse.settings import Settings

SOURCES_TOML = """
[sources.files]
kind = "folder"
path = "${TEST_DROP_FOLDER}"

[sources.firms]
kind = "jdbc"
url = "${TEST_DATABASE_URL}"
query = "SELECT * FROM firms"
properties = { driver = "${TEST_DATABASE_CLASS}" }
slicing = { column = "id", n_ranges = 2 }

[sources.api]
kind = "api"
client = "tests.support.standins:ScriptedWeb"
requests = { "index.json" = 'test://503,200/{"bpi": {"ZEB": {"rate": 2}}}', "gone.json" = "test://404/" }
retries = { first_wait_seconds = 0 }

[promotions]
sales = { kind = "csv", source = "files/*/sales-*.csv", casts = { amount = "float" }, partition_by = ["currency"] }
firms = { kind = "csv", source = "firms" }
rates = { kind = "keyed_records", source = "api", path = "$.bpi", key_as = "currency" }
"""


@pytest.fixture
def run(lake, tmp_path):
    def run_command(*argv: str, sections: str = "") -> int:
        lake_toml = "".join(
            f'{name} = "{getattr(lake, name)}"\n'
            for name in ("bronze", "silver", "gold", "database")
        )
        (tmp_path / "lake.toml").write_text(f"[lake]\n{lake_toml}{sections}")
        return main([*argv, "--settings", f"{tmp_path}/lake.toml"])

    return run_command


def test_example_settings_are_valid(spark, monkeypatch):
    for name in (
        "LAKE_ACCESS_KEY",
        "LAKE_SECRET_KEY",
        "RESEARCH_PASSWORD",
        "COLORS_URI",
    ):
        monkeypatch.setenv(name, "made up for the test")
    settings = Settings.load(Path(__file__).parents[1] / "examples" / "lake.toml")
    assert settings.open_lake(spark).gold == "s3a://gold"
    assert len(settings.chosen_sources(spark)) == 6
    assert settings.chosen_promotions(list(STANDARD_PROMOTIONS)) == STANDARD_PROMOTIONS
    assert len(settings.chosen_promotions()) == 8
