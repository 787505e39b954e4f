"""Tests for epochs, local times and both week numbering schemes, using Python's datetime as the reference."""

import datetime as dt
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, lit, weekofyear

from holdlog.functions import clock, weeks
from holdlog.functions.weeks import Week
from tests.builders import ZONE, make_df, epoch_to_datetime, local_epoch
from tests.compare import assert_rows_equal


def test_epoch_seconds_rounds_half_away_from_zero(spark):
    expected = {
        0.499999: 0,
        0.5: 1,
        1.5: 2,
        2.5: 3,
        -0.4: 0,
        -0.5: -1,
        -1.6: -2,
        4_102_444_800.5: 4_102_444_801,
    }
    df = make_df(
        spark,
        "exact double, at timestamp",
        [(exact, epoch_to_datetime(exact)) for exact in expected] + [(None, None)],
    )
    assert_rows_equal(
        df.select("exact", clock.epoch_seconds(col("at"))),
        [*expected.items(), (None, None)],
    )


def test_full_days_between_truncates_toward_zero(spark):
    cases = [(-90_000, -1), (-1, 0), (0, 0), (86_399, 0), (86_400, 1), (None, None)]
    df = make_df(spark, "end bigint, days bigint", cases)
    assert_rows_equal(
        df.select("end", clock.full_days_between(lit(0), col("end"))), cases
    )


@pytest.mark.parametrize("zone", [ZONE, "Asia/Kathmandu", "Pacific/Kiritimati"])
def test_local_time_handles_dst_transitions(spark, zone):
    boundaries = [local_epoch("2025-03-09 03:00"), local_epoch("2025-11-02 01:00"), 0]
    epochs = [
        boundary + offset
        for boundary in boundaries
        for offset in range(-7_201, 7_200, 600)
    ]
    epoch = col("epoch")
    result_df = make_df(spark, "epoch bigint", zip(epochs)).select(
        clock.format_local_time(epoch, zone),
        clock.local_date(epoch, zone),
        clock.local_hour(epoch, zone),
    )
    local_times = [
        epoch_to_datetime(epoch).astimezone(ZoneInfo(zone)) for epoch in epochs
    ]
    assert_rows_equal(
        result_df,
        [(f"{time:%Y-%m-%d %H:%M:%S}", time.date(), time.hour) for time in local_times],
    )


@pytest.mark.parametrize("epoch", [2**63 - 1, -(2**63)])
def test_local_date_raises_on_timestamp_overflow(spark, epoch):
    df = make_df(spark, "epoch bigint", [(epoch,)])
    with pytest.raises(Exception, match="overflow"):
        df.select(clock.local_date(col("epoch"), ZONE)).collect()


def test_week_numbers_match_datetime_over_full_calendar_cycle(spark):
    days = [dt.date(2000, 1, 1) + dt.timedelta(offset) for offset in range(29 * 365)]
    day = col("day")
    result_df = make_df(spark, "day date", zip(days)).select(
        day,
        weeks.monday_week(day),
        weeks.week_label(weeks.iso_year(day), weekofyear(day)),
        weeks.previous_monday(day),
    )
    expected = [
        (day, int(f"{day:%W}"), f"{day:%G-w%V}", day - dt.timedelta(day.weekday() or 7))
        for day in days
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize(
    ("week", "pattern", "label"),
    [
        (Week(0), "%W", "00"),
        (Week(1), "%W", "01"),
        (Week(53), "%W", "53"),
        (Week(42, 2025), "%Y %W", "2025 42"),
        (Week(1, 2025, iso=True), "%G %V", "2025 01"),
        (Week(53, iso=True), "%V", "53"),
    ],
)
@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "Pacific/Pago_Pago"])
def test_data_skipping_ranges_keep_all_matching_epochs(
    spark, week, pattern, label, zone
):
    epochs = range(
        local_epoch("2006-01-01"), local_epoch("2043-01-01"), 7 * clock.SECONDS_PER_HOUR
    )
    epochs_df = spark.range(epochs.start, epochs.stop, epochs.step)
    expected = [
        epoch
        for epoch in epochs
        if epoch_to_datetime(epoch).astimezone(ZoneInfo(zone)).strftime(pattern)
        == label
    ]
    assert expected
    assert_rows_equal(epochs_df.where(week.contains("id", zone)), zip(expected))


@pytest.mark.parametrize(("number", "iso"), [(-1, False), (54, False), (0, True)])
def test_rejects_invalid_week_numbers(number, iso):
    with pytest.raises(ValueError, match="week number"):
        Week(number, iso=iso)
