"""Tests for compaction, PII erasure, soft deletes and the deletion log."""

import pyarrow.parquet as pq
import pytest

from holdlog.jobs.maintenance import (
    PII_COLUMNS,
    compact_history,
    erase_patron_data,
    merge_deletions,
    record_deletions,
)
from holdlog.schemas import HISTORY, HOLDS, POLL_RUNS, POLLS
from holdlog.storage.history import HistoryTable
from tests.builders import (
    ZONE,
    make_df,
    make_hold,
    local_epoch,
    make_poll,
    make_run,
    version,
)
from tests.compare import assert_rows_equal, get_physical_plan
from tests.failures import stopped_at_write


@pytest.fixture
def store(spark, tmp_path):
    def append_versions(*versions):
        HistoryTable(spark, str(tmp_path)).append(make_df(spark, HISTORY, versions))

    return append_versions


def test_compaction_writes_one_file_per_week_and_preserves_rows(spark, store, tmp_path):
    epochs = [local_epoch("2024-12-29 23:59"), local_epoch("2024-12-30"), None]
    for hold_id in range(3):
        store(*(version(hold_id, epoch) for epoch in epochs))
    original_rows = HistoryTable(spark, str(tmp_path)).read().collect()
    with stopped_at_write():
        compact_history(spark, str(tmp_path), ZONE)
    assert_rows_equal(HistoryTable(spark, str(tmp_path)).read(), original_rows)
    for _ in range(2):
        compacted_df = compact_history(spark, str(tmp_path), ZONE)
        assert_rows_equal(compacted_df.select(*HISTORY.names), original_rows)
    assert_rows_equal(
        compacted_df.groupBy("iso_year", "iso_week").count(),
        [(2024, 52, 3), (2025, 1, 3), (None, None, 3)],
    )
    epochs_per_file = [
        pq.read_table(path, partitioning=None)["modified_epoch"].unique()
        for path in compacted_df.inputFiles()
    ]
    assert [len(file_epochs) for file_epochs in epochs_per_file] == [1, 1, 1]


def test_incremental_compaction_rewrites_only_appends_and_supports_partition_pruning(
    spark, store, tmp_path
):
    store(version(1, local_epoch("2025-01-06")), version(2, local_epoch("2025-01-13")))
    first_files = compact_history(spark, str(tmp_path), ZONE).inputFiles()
    store(version(3, local_epoch("2025-01-14")))
    store(version(4, local_epoch("2025-01-15")))
    second_files = compact_history(spark, str(tmp_path), ZONE).inputFiles()
    assert set(first_files) < set(second_files)
    assert len(second_files) == 3
    store(version(5, local_epoch("2025-01-16")))
    week_df = (
        HistoryTable(spark, str(tmp_path)).read_by_week(ZONE).where("iso_week = 3")
    )
    assert_rows_equal(week_df.select("hold_id"), zip([2, 3, 4, 5]))
    assert "PartitionFilters: [isnotnull(iso_week" in get_physical_plan(week_df)


@pytest.mark.parametrize("is_compacted", [False, True])
def test_merge_soft_deletes_latest_versions_of_holds_no_longer_ready(
    spark, store, tmp_path, is_compacted
):
    store(
        *(
            version(*key)
            for key in [(1, 1), (1, 2), (1, 2), (2, 1), (3, 1), (None, 1), (5, None)]
        )
    )
    store(version(4, 1, is_deleted=1, deleted_epoch=3))
    if is_compacted:
        compact_history(spark, str(tmp_path), ZONE)
    runs_df = make_df(
        spark,
        POLL_RUNS,
        [make_run(10), make_run(20, finished=False), make_run(30), make_run(40)],
    )
    polls_df = make_df(
        spark,
        POLLS,
        [
            make_poll(10, 1),
            make_poll(20, 1),
            make_poll(30, 1, status="t"),
            make_poll(40, 2),
            make_poll(20, 3),
        ],
    )
    with stopped_at_write():
        merge_deletions(polls_df, runs_df, str(tmp_path), ZONE)
    deleted_rows = [(1, 2, 1, 30), (1, 2, 1, 30), (3, 1, 1, 10), (4, 1, 1, 3)]
    non_deleted_rows = [
        (1, 1, 0, None),
        (2, 1, 0, None),
        (None, 1, 0, None),
        (5, None, 0, None),
    ]
    for _ in range(2):
        history_df = merge_deletions(polls_df, runs_df, str(tmp_path), ZONE)
        assert_rows_equal(
            history_df.select(
                "hold_id", "modified_epoch", "is_deleted", "deleted_epoch"
            ),
            deleted_rows + non_deleted_rows,
        )
    partitioned, _ = HistoryTable(spark, str(tmp_path)).arranged_and_loose()
    assert bool(partitioned) == is_compacted


def test_merge_rewrites_only_affected_files_and_rerun_is_noop(spark, store, tmp_path):
    store(version(1, local_epoch("2025-01-06")), version(2, local_epoch("2025-01-13")))
    compact_history(spark, str(tmp_path), ZONE)
    file_listings = [set(tmp_path.rglob("*.parquet"))]
    for _ in range(2):
        merge_deletions(
            make_df(spark, POLLS, [make_poll(10, 1)]),
            make_df(spark, POLL_RUNS, [make_run(10)]),
            str(tmp_path),
            ZONE,
        )
        file_listings.append(set(tmp_path.rglob("*.parquet")))
    assert [path.parent.name for path in file_listings[1] - file_listings[0]] == [
        "iso_week=3"
    ]
    assert file_listings[2] == file_listings[1]
    by_week_df = HistoryTable(spark, str(tmp_path)).read_by_week(ZONE)
    assert_rows_equal(
        by_week_df.select("hold_id", "iso_week", "deleted_epoch"),
        [(1, 2, None), (2, 3, 10)],
    )


def test_erasure_purges_pii_of_old_closed_holds_from_all_files(spark, store, tmp_path):
    keys_by_note = {
        "old": (1, 99),
        "on the cut-off": (2, 100),
        "open": (3, 0),
        "unstamped": (4, None),
        "no id": (None, 0),
    }
    store(
        *(
            version(*key, note=note, patron_record_id=7, patron_record_num=8)
            for note, key in keys_by_note.items()
        )
    )
    compact_history(spark, str(tmp_path), ZONE)
    rows_without_pii = (
        HistoryTable(spark, str(tmp_path)).read().drop(*PII_COLUMNS).collect()
    )
    args = (
        make_df(spark, HOLDS, [make_hold(3, status="0")]),
        str(tmp_path),
        100 + 86_400,
        1,
        ZONE,
    )
    with stopped_at_write():
        erase_patron_data(*args)
    assert HistoryTable(spark, str(tmp_path)).read().dropna(subset="note").count() == 5
    for _ in range(2):
        assert erase_patron_data(*args) == []
        assert HistoryTable(spark, str(tmp_path)).version == 1
    history_df = HistoryTable(spark, str(tmp_path)).read()
    retained_pii = [(7, 8, "on the cut-off"), (7, 8, "open")]
    assert_rows_equal(history_df.drop(*PII_COLUMNS), rows_without_pii)
    on_disk_df = spark.read.parquet(*map(str, tmp_path.glob("v*/**/*.parquet")))
    for df in (history_df, on_disk_df):
        assert_rows_equal(
            df.select(*PII_COLUMNS), [*retained_pii, *[(None, None, None)] * 3]
        )


def test_merge_soft_deletes_nothing_without_finished_poll(spark, store, tmp_path):
    store(version(1, 1))
    runs_df = make_df(spark, POLL_RUNS, [make_run(10, finished=False)])
    assert_rows_equal(
        merge_deletions(make_df(spark, POLLS, []), runs_df, str(tmp_path), ZONE).select(
            "is_deleted"
        ),
        [(0,)],
    )


def test_deletion_is_recorded_once_with_first_timestamp(spark, tmp_path):
    history_df = make_df(
        spark,
        HISTORY,
        [version(1, 5), version(2, 5), version(3, 5), version(4, 5, is_deleted=1)],
    )
    record_deletions(
        history_df,
        make_df(spark, HOLDS, [make_hold(2, status=None), make_hold(3)]),
        str(tmp_path),
        10,
    )
    deletions_df = record_deletions(
        history_df, make_df(spark, HOLDS, []), str(tmp_path), 20
    )
    assert_rows_equal(
        deletions_df,
        [
            (1, "removed", 5, 1, 10),
            (2, "status_changed", 5, 1, 10),
            (3, "removed", 5, 1, 20),
        ],
    )


def test_compaction_raises_when_history_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        compact_history(spark, str(tmp_path / "misspelt"), ZONE)
