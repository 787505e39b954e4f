"""Tests for streaming jobs with late data, duplicates, restarts and mid-batch failures."""

import datetime as dt
from functools import partial
from itertools import count

import pytest

from holdlog.jobs.refresh import import_history
from holdlog.schemas import HISTORY, POLL_RUNS, POLLS
from holdlog.sources.dataset import Dataset
from holdlog.storage.history import HistoryTable
from holdlog.streaming import (
    current_holds,
    deletions,
    patron_batches,
    refresh,
    shelf_arrivals,
    transit_times,
    weekly_routes,
)
from tests.builders import (
    CATALOG,
    ZONE,
    make_df,
    make_hold,
    local_epoch,
    make_poll,
    make_run,
    version,
    write_dataset,
    write_parquet,
)
from tests.compare import assert_rows_equal
from tests.failures import stopped_at_write
from tests.odd_tables import expected_fingerprint

HOUR = 3_600


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(tmp_path, folder):
    """Return a function that writes rows to the inbox and runs a job, optionally injecting a write failure first."""
    file_numbers = count()

    def write_and_run(start_query, *rows, dying_at_write=None):
        schema = POLLS if "run_epoch" in rows[0] else HISTORY
        write_parquet(
            tmp_path / "inbox" / f"{next(file_numbers)}.parquet", schema, rows
        )
        restart_query = partial(
            start_query,
            inbox=str(tmp_path / "inbox"),
            folder=folder,
            interval_seconds=None,
        )
        if dying_at_write is not None:
            with stopped_at_write(dying_at_write):
                restart_query().awaitTermination()
        restart_query().awaitTermination()

    return write_and_run


@pytest.fixture
def lose_last_commit(tmp_path):
    """Return a function that deletes the last checkpoint commit to simulate a crash after that batch's writes."""

    def delete_last_commit():
        commits_dir = tmp_path / "job" / "progress" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()

    return delete_last_commit


def test_polls_are_merged_into_history_with_earliest_timestamp(
    spark, tmp_path, deliver, lose_last_commit
):
    history_path = str(tmp_path / "history")
    imported_row = version(9, 99, hash_row=expected_fingerprint(make_hold(9)))
    import_history(make_df(spark, HISTORY, [imported_row]), history_path)
    source = Dataset(spark, write_dataset(tmp_path / "source", **CATALOG))
    start_query = partial(refresh.start, source, history_path=history_path)
    deliver(
        start_query,
        make_poll(20, 1, note="A"),
        make_poll(20, 1, note="A"),
        make_poll(20, 9),
        make_poll(20, 2, status="t"),
    )
    deliver(
        start_query,
        make_poll(30, 1, note="B"),
        make_poll(40, 1, note="A"),
        make_poll(40, 3),
        dying_at_write=1,
    )
    deliver(start_query, make_poll(50, 4), make_poll(50, 5, record_id=None))
    deliver(start_query, make_poll(30, 3), make_poll(60, 6), dying_at_write=1)
    lose_last_commit()
    deliver(start_query, make_poll(70, 6))
    assert_rows_equal(
        HistoryTable(spark, history_path)
        .read()
        .select("hold_id", "note", "modified_epoch"),
        [
            (9, None, 99),
            (1, "A", 20),
            (1, "B", 30),
            (3, None, 30),
            (4, None, 50),
            (6, None, 60),
        ],
    )


def test_running_query_processes_new_files_at_trigger_interval(spark, tmp_path, folder):
    write_parquet(tmp_path / "inbox" / "0.parquet", HISTORY, [version(1, 10)])
    query = current_holds.start(
        spark, str(tmp_path / "inbox"), folder, interval_seconds=1
    )
    try:
        query.processAllAvailable()
        write_parquet(tmp_path / "draft.parquet", HISTORY, [version(1, 20)])
        (tmp_path / "draft.parquet").rename(tmp_path / "inbox" / "1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        current_holds.read(spark, folder).select("modified_epoch"), [(20,)]
    )


def test_current_holds_keep_ties_across_batches_and_ignore_older_rows(
    spark, folder, deliver, lose_last_commit
):
    start_query = partial(current_holds.start, spark)
    deliver(
        start_query,
        version(1, 20, pickup="tie 1"),
        version(2, 20),
        version(3, 20, pickup="stays"),
        version(None, 5),
    )
    deliver(
        start_query,
        version(1, 20, pickup="tie 2"),
        version(2, 30, pickup="newer"),
        dying_at_write=1,
    )
    lose_last_commit()
    deliver(start_query, version(3, 10), version(4, None))
    assert_rows_equal(
        current_holds.read(spark, folder).select("hold_id", "pickup_location_code"),
        [(1, "tie 1"), (1, "tie 2"), (2, "newer"), (3, "stays")],
    )


@pytest.mark.parametrize("dying_at_write", [1, 2])
def test_weekly_counts_are_corrected_within_their_week(
    spark, folder, deliver, lose_last_commit, dying_at_write
):
    start_query = partial(weekly_routes.start, spark, zone=ZONE)
    monday, sunday, next_monday = (
        local_epoch(day) for day in ("2025-01-06", "2025-01-12 23:59", "2025-01-13")
    )
    deliver(
        start_query,
        version(1, monday, pickup="superseded"),
        version(2, sunday),
        version(3, monday, pickup=None),
    )
    deliver(
        start_query,
        version(1, sunday),
        version(2, monday, pickup="late"),
        dying_at_write=dying_at_write,
    )
    lose_last_commit()
    deliver(start_query, version(1, next_monday))
    first_week = dt.date(2025, 1, 6)
    second_week = dt.date(2025, 1, 13)
    expected = [
        (first_week, "a", "b", 2),
        (first_week, "a", None, 0),
        (second_week, "a", "b", 1),
    ]
    assert_rows_equal(weekly_routes.read(spark, folder), expected)


def test_sliding_window_counts_include_arbitrarily_late_rows(
    spark, folder, deliver, lose_last_commit
):
    start_query = partial(shelf_arrivals.start, spark)
    deliver(start_query, version(2, 9_600 * HOUR, pickup=None), version(3, None))
    deliver(start_query, version(1, 24 * HOUR))
    lose_last_commit()
    deliver(start_query, version(4, 24 * HOUR - 1, source="b"), dying_at_write=1)
    early_windows = [(0, 1, 0), (6, 2, 1), (12, 2, 1), (18, 2, 1), (24, 1, 1)]
    expected = [(hour * HOUR, "b", *counts) for hour, *counts in early_windows]
    expected += [((9_600 - hours) * HOUR, None, 1, 0) for hours in (0, 6, 12, 18)]
    assert_rows_equal(shelf_arrivals.read(spark, folder), expected)


@pytest.mark.parametrize("dying_at_write", [1, 2])
def test_late_arrival_merges_two_patron_batches(
    spark, folder, deliver, lose_last_commit, dying_at_write
):
    start_query = partial(patron_batches.start, spark)
    gap = patron_batches.GAP_SECONDS
    make_arrival = partial(version, patron_record_id=7)
    deliver(
        start_query,
        make_arrival(1, 0),
        make_arrival(2, 2 * gap),
        make_arrival(3, 3 * gap + 1),
        make_arrival(4, 0, pickup="c"),
    )
    assert patron_batches.read(spark, folder).count() == 4
    deliver(
        start_query,
        make_arrival(1, gap),
        make_arrival(None, gap),
        version(5, gap),
        dying_at_write=dying_at_write,
    )
    lose_last_commit()
    deliver(start_query, make_arrival(6, -gap, pickup="c"))
    assert_rows_equal(
        patron_batches.read(spark, folder),
        [
            (7, "b", 0, 2 * gap, 4, 2),
            (7, "b", 3 * gap + 1, 3 * gap + 1, 1, 1),
            (7, "c", -gap, 0, 2, 2),
        ],
    )


@pytest.mark.parametrize("dying_at_write", [2, 3])
def test_late_rows_retract_deletions_and_reappearing_holds_are_reopened(
    spark, tmp_path, folder, deliver, dying_at_write
):
    runs_path = tmp_path / "runs.parquet"
    runs = [make_run(10), make_run(20), make_run(30, finished=False), make_run(40)]
    write_parquet(runs_path, POLL_RUNS, runs)
    start_query = partial(deletions.start, spark, runs_path=str(runs_path))
    deliver(
        start_query,
        make_poll(10, 1),
        make_poll(40, 1),
        make_poll(10, 2, pickup_location_code="b"),
        make_poll(20, 3),
        make_poll(40, 3),
    )
    assert_rows_equal(
        deletions.read(spark, folder), [(1, 20, 10, None, 40), (2, 20, 10, "b", None)]
    )
    deliver(
        start_query,
        make_poll(20, 1),
        make_poll(20, 1),
        make_poll(40, 1),
        dying_at_write=dying_at_write,
    )
    assert_rows_equal(deletions.read(spark, folder), [(2, 20, 10, "b", None)])
    write_parquet(runs_path, POLL_RUNS, [*runs, make_run(50), make_run(60)])
    deliver(start_query, make_poll(60, 2), make_poll(60, 3))
    assert_rows_equal(
        deletions.read(spark, folder),
        [(1, 50, 40, None, None), (2, 20, 10, "b", 60), (3, 50, 40, None, 60)],
    )


def test_out_of_order_departure_backdates_first_trip(
    spark, folder, deliver, lose_last_commit
):
    start_query = partial(transit_times.start, spark)
    deliver(
        start_query,
        make_poll(20, 1),
        make_poll(30, 1, status="t"),
        make_poll(50, 1),
        make_poll(30, 2, status="t"),
        make_poll(30, 3),
    )
    assert_rows_equal(
        transit_times.read(spark, folder),
        [(1, 30, None, 50, 20), (2, 30, None, None, None)],
    )
    lose_last_commit()
    deliver(
        start_query,
        make_poll(15, 1, status="t", pickup_location_code="b"),
        dying_at_write=1,
    )
    assert_rows_equal(
        transit_times.read(spark, folder),
        [(1, 15, "b", 20, 5), (2, 30, None, None, None)],
    )


@pytest.fixture
def rows_scanned_by(configure, monkeypatch):
    """Return a function that instruments a job step and returns a list of Parquet rows scanned per call's result."""
    configure({"spark.sql.adaptive.enabled": "false"})

    def instrument_step(job, step_name):
        original_step = getattr(job, step_name)
        row_counts = []

        def run_and_count(*args):
            result_df = original_step(*args)
            result_df.collect()
            scans = result_df._jdf.queryExecution().executedPlan().collectLeaves()
            metrics = [
                scans.apply(index).metrics().get("numOutputRows")
                for index in range(scans.size())
            ]
            row_counts.append(
                sum(metric.get().value() for metric in metrics if metric.isDefined())
            )
            return result_df

        monkeypatch.setattr(job, step_name, run_and_count)
        return row_counts

    return instrument_step


def test_open_patron_batch_is_not_rescanned(spark, folder, deliver, rows_scanned_by):
    dedup_scans = rows_scanned_by(patron_batches, "_repeats")
    recount_scans = rows_scanned_by(patron_batches, "_within")
    for hour, hold_id in enumerate([1, 2, 3, 1]):
        deliver(
            partial(patron_batches.start, spark),
            version(hold_id, hour * HOUR, patron_record_id=7),
        )
    assert 0 < dedup_scans[1] == dedup_scans[2] < dedup_scans[3] and not recount_scans
    assert_rows_equal(patron_batches.read(spark, folder), [(7, "b", 0, 3 * HOUR, 4, 3)])
