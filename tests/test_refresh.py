"""Tests for the refresh job, standalone and within the full refresh-and-report cycle."""

import logging
import time
from hashlib import md5

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import udf

from holdlog.functions.holds import RowFormat
from holdlog.jobs.cycle import refresh_and_report
from holdlog.jobs.maintenance import compact_history
from holdlog.jobs.refresh import append_unseen, import_history, refresh_history
from holdlog.schemas import HISTORY, STRING, build_schema
from holdlog.sources.dataset import Dataset
from holdlog.storage.history import HistoryTable
from tests.builders import (
    CATALOG,
    ITEM,
    ZONE,
    make_df,
    make_hold,
    epoch_to_datetime,
    version,
    write_dataset,
    write_parquet,
)
from tests.compare import assert_rows_equal, read_csv_rows
from tests.failures import stopped_at_write


@pytest.fixture
def history_path(tmp_path):
    return str(tmp_path / "history")


@pytest.fixture
def refresh(spark, tmp_path_factory, history_path):
    def run_refresh(holds, run_epoch, **catalog_overrides):
        source_dir = write_dataset(
            tmp_path_factory.mktemp("source"),
            holds=holds,
            **CATALOG | catalog_overrides,
        )
        return refresh_history(Dataset(spark, source_dir), history_path, run_epoch)

    return run_refresh


def test_first_run_creates_history_even_without_holds(refresh):
    history_df = refresh([], 10)
    assert history_df.schema == HISTORY
    assert history_df.isEmpty()


def test_refresh_appends_only_unseen_versions(refresh):
    for run_epoch, note in enumerate("AABA"):
        history_df = refresh([make_hold(1, note=note)], run_epoch)
    assert_rows_equal(
        history_df.select("note", "modified_epoch", "is_deleted"),
        [("A", 0, 0), ("B", 2, 0)],
    )


def test_item_only_change_does_not_create_version(refresh):
    refresh([make_hold(1)], 10)
    history_df = refresh(
        [make_hold(1)], 20, item_record=[{"record_id": ITEM, "location_code": "moved"}]
    )
    assert_rows_equal(history_df.select("item_location_code"), [("stacks",)])


def test_refresh_does_not_modify_existing_files(refresh, tmp_path):
    refresh([make_hold(1)], 10)
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    assert refresh([make_hold(2)], 20).count() == 2
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )


@pytest.fixture
def writes_read(monkeypatch):
    """Return a list that records the history commits read since it was last cleared."""
    original_read = HistoryTable.read_with_files
    commits_read = []

    def record_and_read(history_table, commits):
        commits_read.extend(commits)
        return original_read(history_table, commits)

    monkeypatch.setattr(HistoryTable, "read_with_files", record_and_read)
    return commits_read


def test_refresh_reads_compacted_history_only_for_possible_matches(
    spark, tmp_path, history_path, writes_read
):
    def refresh_reads_compacted(run_epoch, *holds):
        writes_read.clear()
        source = Dataset(
            spark, write_dataset(tmp_path / str(run_epoch), holds=holds, **CATALOG)
        )
        append_unseen(source, HistoryTable(spark, history_path), run_epoch)
        return any(commit.is_merged for commit in writes_read)

    unchanged_hold = make_hold(1)
    hold_without_record = make_hold(2, record_id=None)
    refresh_reads_compacted(10, unchanged_hold, make_hold(3, note="A"))
    compact_history(spark, history_path, ZONE)
    compacted_commits = HistoryTable(spark, history_path).commits()
    assert refresh_reads_compacted(20, unchanged_hold, hold_without_record)
    assert not refresh_reads_compacted(30, unchanged_hold, hold_without_record)
    assert HistoryTable(spark, history_path).commits() == compacted_commits
    assert not refresh_reads_compacted(40, unchanged_hold, make_hold(3, note="B"))
    assert refresh_reads_compacted(50, unchanged_hold, make_hold(3, note="A"))
    history_df = (
        HistoryTable(spark, history_path)
        .read()
        .select("hold_id", "note", "modified_epoch")
    )
    assert_rows_equal(history_df, [(1, None, 10), (3, "A", 10), (3, "B", 40)])


@pytest.mark.parametrize(
    ("zone", "placed"),
    [
        (ZONE, "2025-01-01 22:04:05.25-05"),
        ("Asia/Kolkata", "2025-01-02 08:34:05.25+05:30"),
    ],
)
def test_extra_column_change_creates_version_and_hash_uses_time_zone(
    spark, tmp_path, history_path, zone, placed
):
    source = Dataset(
        spark,
        write_dataset(tmp_path, **CATALOG),
        RowFormat(build_schema(record_num=STRING), zone),
    )
    for run_epoch, value in enumerate(["x", "y z"]):
        holds = [
            make_hold(
                1, placed_gmt=epoch_to_datetime(1_735_787_045.25), record_num=value
            )
        ]
        write_parquet(tmp_path / "holds.parquet", source.row_format.columns, holds)
        history_df = refresh_history(source, history_path, run_epoch)
    serialized_rows = [
        f'(1,100,200,"{placed}",,,,,i,,,,,,,,,,{value})' for value in ("x", '"y z"')
    ]
    assert history_df.schema == HISTORY
    assert_rows_equal(
        history_df.select("hash_row", "record_num"),
        [(md5(text.encode()).hexdigest(), 2) for text in serialized_rows],
    )


def test_next_run_completes_interrupted_initial_load(spark, refresh, history_path):
    holds = [make_hold(1), make_hold(2)]
    with stopped_at_write(2):
        refresh(holds, 10)
    assert HistoryTable(spark, history_path).read().isEmpty()
    assert_rows_equal(
        refresh(holds, 20).select("hold_id", "modified_epoch"), [(1, 20), (2, 20)]
    )


def test_write_task_retries_do_not_duplicate_rows(spark, history_path):
    @udf("bigint", useArrow=False)
    def fail_first_attempt(hold_id):
        if hold_id % 250 == 249 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")
        return hold_id

    versions_df = make_df(
        spark, HISTORY, [version(hold_id, 1) for hold_id in range(1_000)]
    )
    import_history(
        versions_df.withColumn("hold_id", fail_first_attempt("hold_id")), history_path
    )
    assert_rows_equal(HistoryTable(spark, history_path).read(), versions_df.collect())


def test_refresh_defaults_to_current_time_and_logs_progress(refresh, caplog):
    start_epoch = int(time.time())
    with caplog.at_level(logging.INFO, "holdlog"):
        history_df = refresh([make_hold(1)], None)
    assert start_epoch <= history_df.first().modified_epoch <= time.time()
    assert "refresh started at" in caplog.text
    assert "1 new versions" in caplog.text
    assert "refresh finished at" in caplog.text


def test_import_raises_when_history_exists(refresh, history_path):
    with pytest.raises(FileExistsError):
        import_history(refresh([make_hold(1)], 10), history_path)


@pytest.mark.parametrize("stop", [2, 4])
def test_rerun_completes_interrupted_cycle(spark, tmp_path, history_path, stop):
    holds = [
        make_hold(1, pickup_location_code="south"),
        make_hold(2, pickup_location_code="south"),
    ]
    lines = [(1, "north\tNorth\t1"), (2, "south\tSouth, Annex\t2")]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path / "source", holds=holds, location_lines=lines, **CATALOG
        ),
    )
    args = (
        dataset,
        dataset.location_lines,
        history_path,
        str(tmp_path / "names"),
        str(tmp_path / "out"),
    )
    with stopped_at_write(stop):
        refresh_and_report(*args)
    for _ in range(2):
        assert_rows_equal(refresh_and_report(*args), [("North", "South, Annex", 2)])
    assert read_csv_rows(tmp_path / "out" / "data.csv")[1:] == [
        ["North", "South, Annex", "2"]
    ]
