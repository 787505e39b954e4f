"""Tests for table storage, CSV files and the shared checkpoint directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from holdlog.schemas import BIGINT, STRING, build_schema
from holdlog.storage.csv_files import read_csv, write_csv_file
from holdlog.storage.workspace import (
    checkpoint,
    materialize,
    get_checkpoint_root,
    temporary_work,
)
from tests.builders import make_df
from tests.compare import assert_rows_equal, read_csv_rows
from tests.odd_tables import TEXTS

SCHEMA = build_schema(key=BIGINT, value=STRING)


@pytest.fixture
def rows_of(spark):
    return lambda *rows: make_df(spark, SCHEMA, rows)


def files_by_key(table):
    return dict(table.read_with_files(table.commits()).select("key", "_file").collect())


def test_csv_round_trip_preserves_strings_and_distinguishes_null_from_empty(
    spark, rows_of, tmp_path
):
    rows = list(enumerate(TEXTS))
    path = write_csv_file(rows_of(*rows), str(tmp_path), "report.csv")
    assert_rows_equal(read_csv(spark, path, SCHEMA), rows)
    assert read_csv_rows(path) == [
        ["key", "value"],
        *([str(key), text or ""] for key, text in rows),
    ]
    assert {f'{TEXTS.index("")},""', f"{TEXTS.index(None)},"} <= set(
        Path(path).read_text("utf-8").split("\n")
    )


def test_failed_export_preserves_existing_file(rows_of, tmp_path):
    path = write_csv_file(rows_of((1, "earlier")), str(tmp_path), "report.csv")
    failing_df = (
        rows_of((2, "later"))
        .repartition(2)
        .withColumn("value", raise_error("value").cast(STRING))
    )
    with pytest.raises(PySparkException):
        write_csv_file(failing_df, str(tmp_path), "report.csv")
    assert read_csv_rows(path)[1:] == [["1", "earlier"]]
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["report.csv"]


@pytest.mark.parametrize("save", [checkpoint, materialize])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, rows_of, save):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    assert_rows_equal(save(rows_of((1, "a"))), [(1, "a")])
    assert set(checkpoint_dir.rglob("part-*")) - files_before


def test_temporary_work_removes_only_its_own_directories(spark, rows_of):
    existing_df = materialize(rows_of((1, "earlier")))
    entries_before = set(Path(get_checkpoint_root(spark)).iterdir())
    with temporary_work():
        assert_rows_equal(materialize(existing_df), [(1, "earlier")])
    assert set(Path(get_checkpoint_root(spark)).iterdir()) == entries_before
    assert_rows_equal(materialize(existing_df), [(1, "earlier")])


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example.org:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))
