"""End-to-end tests for the CLI, from the settings file to the output files and tables."""

import csv
import shlex
from pathlib import Path

import pytest
from holdlog.schemas import HISTORY, HOLDS, POLLS, build_schema
from holdlog.settings import Settings
from holdlog.sources.dataset import Dataset
from tests.builders import local_epoch, make_run, version

RUN_EPOCH = local_epoch("2025-10-21")


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: Dataset(spark, str(tmp_path / "tables")).tables()[name]


def read_output_rows(folder):
    return [
        row
        for path in Path(folder).glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_loads_example_settings():
    settings = Settings.load(str(Path(__file__).parents[1] / "holdlog.example.toml"))
    assert settings.database.remote_name("holds") == "circulation.holds"
