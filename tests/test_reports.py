"""Tests for the business rules of each report, using small example inputs."""

import datetime as dt

import pytest
from pyspark.sql.functions import col

from holdlog.functions.weeks import Week
from holdlog.operators.distributions import summarize
from holdlog.reports import holds, items, outages, routes, shelves
from holdlog.schemas import HISTORY, LOCATIONS, POLL_RUNS, POLLS
from tests.builders import ZONE, make_df, local_epoch, make_poll, make_run, version
from tests.compare import assert_rows_equal


@pytest.fixture
def history_of(spark):
    return lambda *versions: make_df(spark, HISTORY, versions)


def test_route_counts_include_tied_versions_and_exclude_null_timestamps(history_of):
    history_df = history_of(
        version(1, 10, pickup="old"),
        version(1, 20, pickup="x"),
        version(1, 20, pickup="y"),
        version(1, None, pickup="unstamped"),
        version(None, 30, pickup="no id"),
        version(2, 5, source=None, pickup=None),
    )
    assert_rows_equal(
        routes.count_routes_by_code(history_df),
        [("a", "x", 1), ("a", "y", 1), (None, None, 0)],
    )


def test_route_counts_group_by_name_and_are_zero_for_unnamed_pickups(spark, history_of):
    locations_df = make_df(
        spark, LOCATIONS, [("a", "Main"), ("b", "North"), ("b2", "North"), ("c", None)]
    )
    route_pairs = [("a", "b"), ("a", "b2"), ("a", "c"), ("a", "B"), ("?", "b")]
    history_df = history_of(
        *(version(hold_id, 1, *route) for hold_id, route in enumerate(route_pairs))
    )
    assert_rows_equal(
        routes.count_routes_by_name(history_df, locations_df),
        [("Main", "North", 2), ("Main", None, 0), (None, "North", 1)],
    )


def test_week_number_filter_spans_years_and_ignores_later_versions(spark, history_of):
    locations_df = make_df(spark, LOCATIONS, [("a", "A"), ("b", "B"), ("c", "C")])
    history_df = history_of(
        version(1, local_epoch("2024-10-14 00:00")),
        version(2, local_epoch("2025-10-26 23:59")),
        version(2, local_epoch("2025-10-27 00:00"), pickup="c"),
        version(3, local_epoch("2025-10-19 23:59"), pickup="c"),
    )
    assert_rows_equal(
        routes.count_routes_for_week(history_df, locations_df, Week(42), ZONE),
        [("A", "B", 2)],
    )
    assert_rows_equal(
        routes.count_routes_for_week(
            history_df, locations_df, Week(42, 2025, iso=True), ZONE
        ),
        [("A", "C", 1)],
    )


def test_rollover_safe_count_includes_deliveries_hidden_by_id_reuse(history_of):
    history_df = history_of(
        version(1, 10, local_hold_id=51, placed_epoch=5),
        version(1, 90, pickup="c", local_hold_id=801, placed_epoch=80),
    )
    assert_rows_equal(
        routes.count_routes_rollover_safe(history_df),
        [("a", "b", 1, 0), ("a", "c", 1, 1)],
    )
    assert_rows_equal(
        holds.find_reused_ids(history_df),
        [(1, 5, 1, 1, 10, 10, True), (1, 80, 2, 1, 90, 90, False)],
    )


def test_weekly_trend_zero_fills_missing_weeks(history_of):
    timestamps = ["2025-01-06", "2025-01-12 23:00", "2025-01-27"]
    history_df = history_of(
        *(
            version(hold_id, local_epoch(timestamp))
            for hold_id, timestamp in enumerate(timestamps)
        )
    )
    expected = [
        (6, 2, None, 2.0),
        (13, 0, -2, 1.0),
        (20, 0, 0, 2 / 3),
        (27, 1, 1, 0.75),
    ]
    trend_df = routes.compute_weekly_trend(history_df, ZONE)
    assert_rows_equal(
        trend_df,
        [("a", "b", dt.date(2025, 1, day), *metrics) for day, *metrics in expected],
    )


def test_state_as_of_cutoff_is_inclusive(history_of):
    history_df = history_of(
        version(1, 10), version(1, 20), version(1, 30), version(2, 21), version(3, 5)
    )
    state_df = holds.state_as_of(history_df, 20).select(
        "hold_id", "modified_epoch", "superseded_epoch"
    )
    assert_rows_equal(state_df, [(1, 20, 30), (3, 5, None)])


def test_field_changes_distinguish_null_from_empty_string(history_of):
    history_df = history_of(
        version(1, 1), version(1, 2, note=""), version(1, 3, note="", is_ill=1)
    )
    assert_rows_equal(
        holds.detect_field_changes(history_df).drop("hash_row"),
        [("note", 1, 2, None, "")],
    )


def test_delivery_path_drops_null_and_consecutive_duplicate_stops(history_of):
    route_pairs = [("a", "b"), ("b", None), (None, "b"), ("", "a")]
    history_df = history_of(
        *(version(i, i, *route, record_id=9) for i, route in enumerate(route_pairs))
    )
    assert_rows_equal(
        items.build_delivery_paths(history_df), [(9, ["a", "b", "", "a"], 3, 4, 0, 3)]
    )
    assert_rows_equal(
        items.get_delivery_stops(history_df).select("stop_no", "code"),
        enumerate(["a", "b", "", "a"], 1),
    )


def test_location_at_request_ignores_versions_of_same_hold(history_of):
    history_df = history_of(
        version(1, 10, pickup="other hold", record_id=9),
        version(2, 20, pickup="same id", record_id=9),
        version(2, 30, pickup="same id", record_id=9),
        version(2, 50, record_id=9, placed_epoch=40),
        version(3, 60, record_id=9, placed_epoch=50),
    )
    previous_location_df = items.get_location_at_request(history_df).drop(
        "hash_row", "record_id"
    )
    assert_rows_equal(
        previous_location_df,
        [(1, None, None, None), (2, 1, "other hold", 10), (3, 2, "b", 50)],
    )


def test_shelf_stay_ends_on_empty_poll_but_not_on_interrupted_poll(spark):
    runs_df = make_df(
        spark,
        POLL_RUNS,
        [
            make_run(10),
            make_run(20, finished=False),
            make_run(30),
            make_run(40),
            make_run(50),
        ],
    )
    polls_df = make_df(
        spark,
        POLLS,
        [
            make_poll(10, 1),
            make_poll(30, 1),
            make_poll(30, 1),
            make_poll(50, 1, pickup_location_code="b"),
        ],
    )
    assert_rows_equal(
        shelves.compute_shelf_stays(polls_df, runs_df),
        [(1, 1, 10, 30, 2, 40, None), (1, 2, 50, 50, 1, None, "b")],
    )
    diff_df = shelves.poll_differences(polls_df, runs_df)
    assert_rows_equal(
        diff_df, [(40, 1, "left", 30, None, None), (50, 1, "arrived", 40, None, "b")]
    )


def test_rebuilt_change_log_includes_reversions(spark):
    polls_df = make_df(
        spark,
        POLLS,
        [make_poll(run_epoch, 1, note=note) for run_epoch, note in enumerate("AABA")],
    )
    change_log_df = holds.build_change_log_with_reversions(polls_df).select(
        "version_no", "modified_epoch", "is_reversion"
    )
    assert_rows_equal(change_log_df, [(1, 0, False), (2, 2, False), (3, 3, True)])


def test_refresh_gaps_include_backlog_counts(history_of):
    history_df = history_of(
        *(version(1, epoch) for epoch in (-5, 4, 13, 23, 23, 24, 70, None))
    )
    assert_rows_equal(
        outages.find_refresh_gaps(history_df, 10), [(13, 23, 10, 2), (24, 70, 46, 1)]
    )


def test_percentiles_are_not_interpolated(spark):
    rows = [("ten", days) for days in range(1, 11)] + [
        ("two", -4),
        ("two", 100),
        ("two", None),
        (None, None),
    ]
    assert_rows_equal(
        summarize(
            make_df(spark, "key string, days bigint", rows), ["key"], col("days")
        ),
        [
            ("ten", 10, 0, 1, 5, 9, 10, 5.5),
            ("two", 2, 1, -4, -4, 100, 100, 48.0),
            (None, 0, 1, *[None] * 5),
        ],
    )
