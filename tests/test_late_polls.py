"""Integration tests for late-arriving polls and far-future timestamps, with jobs chained as in production."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    isnull,
    lit,
    substring_index,
    when,
    year,
)

from holdlog.jobs.exports import backfill_weeks
from holdlog.jobs.feed import export_new_writes
from holdlog.jobs.maintenance import compact_history
from holdlog.jobs.refresh import import_history
from holdlog.jobs.route_report import update_route_report
from holdlog.reports.routes import count_routes_by_code, compute_weekly_trend
from holdlog.schemas import HISTORY, POLLS
from holdlog.sources.dataset import Dataset
from holdlog.storage.history import HistoryTable
from holdlog.streaming import (
    current_holds,
    patron_batches,
    refresh,
    service,
    shelf_arrivals,
    weekly_routes,
)
from tests.builders import (
    CATALOG,
    PATRON,
    ZONE,
    make_df,
    make_hold,
    local_epoch,
    make_poll,
    version,
    write_dataset,
    write_parquet,
)
from tests.compare import assert_rows_equal
from tests.failures import stopped_at_write
from tests.odd_tables import expected_fingerprint

SUNDAY, NINE, NOON, THREE = (
    local_epoch(f"2025-01-{time}")
    for time in ("05", "06 09:00", "06 12:00", "06 15:00")
)

# The late-arriving row puts hold 1 at "first" before "second", which also splits the patron's batch.
ON_TIME_POLLS = [
    make_poll(NINE, 1, pickup_location_code="second"),
    make_poll(NOON, 1, pickup_location_code="first"),
    make_poll(NINE, 2, pickup_location_code="first"),
    make_poll(THREE, 3, pickup_location_code="first"),
]
LATE_POLLS = [
    make_poll(SUNDAY, 1, pickup_location_code="first"),
    make_poll(SUNDAY, 4, pickup_location_code="second"),
    make_poll(SUNDAY, 9),
]


@pytest.fixture
def source(spark, tmp_path):
    return Dataset(spark, write_dataset(tmp_path / "source", **CATALOG))


@pytest.fixture
def history_path(spark, tmp_path):
    seed_version = version(9, THREE, hash_row=expected_fingerprint(make_hold(9)))
    import_history(make_df(spark, HISTORY, [seed_version]), str(tmp_path / "history"))
    return str(tmp_path / "history")


def test_late_poll_after_compaction_corrects_downstream_tables(
    spark, tmp_path, source, history_path
):
    feed_dir = str(tmp_path / "versions")
    streaming_jobs = (current_holds, weekly_routes, shelf_arrivals, patron_batches)
    job_dirs = {job: str(tmp_path / job.__name__) for job in streaming_jobs}
    for batch_index, polls in enumerate([ON_TIME_POLLS, LATE_POLLS]):
        write_parquet(tmp_path / "polls" / f"{batch_index}.parquet", POLLS, polls)
        refresh.start(
            source, str(tmp_path / "polls"), history_path, str(tmp_path / "job"), None
        ).awaitTermination()
        report_df = update_route_report(spark, history_path, str(tmp_path / "report"))
        export_new_writes(spark, history_path, feed_dir)
        for job, job_dir in job_dirs.items():
            job_kwargs = {"zone": ZONE} if job is weekly_routes else {}
            job.start(
                spark, feed_dir, job_dir, interval_seconds=None, **job_kwargs
            ).awaitTermination()
        history_df = compact_history(spark, history_path, ZONE)

    expected_current = [
        (1, "second", NINE),
        (2, "first", NINE),
        (3, "first", THREE),
        (4, "second", SUNDAY),
        (9, "b", THREE),
    ]
    columns = ("hold_id", "pickup_location_code", "modified_epoch")
    outputs = {job: job.read(spark, job_dir) for job, job_dir in job_dirs.items()}
    assert_rows_equal(
        history_df.select(*columns), [*expected_current, (1, "first", SUNDAY)]
    )
    assert_rows_equal(outputs[current_holds].select(*columns), expected_current)
    assert_rows_equal(
        report_df.drop("counted_before", "added", "retracted"),
        count_routes_by_code(history_df).collect(),
    )
    assert_rows_equal(
        outputs[shelf_arrivals],
        shelf_arrivals.compute_rolling_counts(
            history_df.withColumn("change", lit(1))
        ).collect(),
    )
    week_1 = dt.date(2024, 12, 30)
    week_2 = dt.date(2025, 1, 6)
    expected_weekly = [
        (week_1, "first", 1),
        (week_1, "second", 1),
        (week_2, "first", 2),
        (week_2, "second", 1),
        (week_2, "b", 1),
    ]
    assert_rows_equal(outputs[weekly_routes].drop("s_location_code"), expected_weekly)
    single_hold_batches = [
        ("first", SUNDAY),
        ("first", NINE),
        ("first", THREE),
        ("second", SUNDAY),
        ("second", NINE),
    ]
    assert_rows_equal(
        outputs[patron_batches],
        [(PATRON, pickup, epoch, epoch, 1, 1) for pickup, epoch in single_hold_batches],
    )


def test_service_output_is_correct_after_failure_compaction_and_cleanup(
    spark, tmp_path, source, history_path
):
    args = (
        source,
        str(tmp_path / "polls"),
        history_path,
        str(tmp_path / "job"),
        ZONE,
        None,
    )
    write_parquet(tmp_path / "polls" / "0.parquet", POLLS, ON_TIME_POLLS)
    with stopped_at_write(3):
        service.start(*args).awaitTermination()
    service.start(*args, upkeep_every=1, retention_seconds=0).awaitTermination()
    history_table = HistoryTable(spark, history_path)
    assert [commit.is_merged for commit in history_table.commits()] == [
        True
    ] and not history_table.unused_paths()
    write_parquet(tmp_path / "polls" / "1.parquet", POLLS, LATE_POLLS)
    service.start(*args).awaitTermination()
    sunday = dt.date(2025, 1, 5)
    monday = dt.date(2025, 1, 6)
    expected = [
        (sunday, "second", 1),
        (monday, "first", 2),
        (monday, "second", 1),
        (monday, "b", 1),
    ]
    assert_rows_equal(
        service.read(spark, str(tmp_path / "job")).drop("s_location_code"), expected
    )


def test_interrupted_report_update_recovers_after_history_append(
    spark, tmp_path, history_path
):
    history_table = HistoryTable(spark, history_path)
    args = (spark, history_path, str(tmp_path / "report"))
    with stopped_at_write(2):
        update_route_report(*args)
    history_table.append(
        make_df(
            spark,
            HISTORY,
            [version(9, THREE + 1, pickup="c"), version(8, SUNDAY, pickup="c")],
        )
    )
    for _ in range(2):
        assert_rows_equal(
            update_route_report(*args), [("a", "b", 1, 0, 1, 0), ("a", "c", 0, 2, 0, 2)]
        )


def test_millisecond_timestamp_causes_no_dropped_rows_or_null_weeks(spark, tmp_path):
    versions = [version(1, NOON), version(2, NOON * 1_000)]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path / "tables", hold_history=versions, locations=[("b", "B")]
        ),
    )
    write_parquet(tmp_path / "inbox" / "0.parquet", HISTORY, versions)
    weekly_routes.start(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), ZONE, None
    ).awaitTermination()
    stream_output_df = weekly_routes.read(spark, str(tmp_path / "job"))
    assert_rows_equal(
        stream_output_df.select(year("week_start"), "counted"), [(2025, 1), (56_987, 1)]
    )
    backfill_df = backfill_weeks(
        spark,
        dataset.path("hold_history"),
        dataset.path("locations"),
        str(tmp_path / "out"),
        ZONE,
    )
    assert_rows_equal(
        backfill_df.select(substring_index("week_label", "-w", 1), "counted"),
        [("2025", 1), ("56987", 1)],
    )
    first_weeks = collect_list(when(isnull("weekly_change"), col("week_start")))
    trend_df = compute_weekly_trend(dataset.history, ZONE).agg(
        F.sum("counted"), count_if(isnull("week_start")), first_weeks
    )
    assert_rows_equal(trend_df, [(2, 0, [dt.date(2025, 1, 6)])])
