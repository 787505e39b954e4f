"""Tests for reports against hand-computed results. Each case covers a tie, a null or a boundary condition."""

import datetime as dt

import pytest

from holdlog.plans.catalog import queries_by_name
from holdlog.plans.defaults import RUN_EPOCH
from tests.builders import (
    CATALOG,
    ITEM,
    PATRON,
    TITLE,
    make_hold,
    epoch_to_datetime,
    local_epoch,
    make_poll,
    make_run,
    version,
    write_dataset,
)
from tests.compare import assert_rows_equal
from tests.odd_tables import expected_fingerprint

HOUR, DAY = 3_600, 86_400
GROUP_CODE_COLUMN = "checkin_statistics_group_code_num"


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: queries_by_name()[name](
        spark, write_dataset(tmp_path, **tables)
    )


def make_shelf_poll(run_epoch, hold_id, pickup, **columns):
    return make_poll(run_epoch, hold_id, pickup_location_code=pickup, **columns)


def test_tied_versions_share_version_number_and_interval(query):
    history = [
        version(1, 10),
        version(1, 10),
        version(1, 30),
        version(1, None),
        version(None, 20),
        version(2, -5),
    ]
    result_df = query("hold_version_intervals", hold_history=history)
    expected = [
        (1, 1, 10, 30, False),
        (1, 1, 10, 30, False),
        (1, 2, 30, None, True),
        (2, 1, -5, None, True),
    ]
    assert_rows_equal(result_df.select(*result_df.columns[1:6]), expected)


def test_group_enrichment_uses_first_sorted_lookup_row_with_nulls_last(query):
    groups = [
        (7, None, "A"),
        (7, "b", None),
        (7, "b", "Z"),
        (7, "c", "A"),
        (None, "b", "No code"),
        (8, "B", "Upper"),
    ]
    history = [
        version(hold_id, 1, **{GROUP_CODE_COLUMN: code})
        for hold_id, code in enumerate([7, None, 8, 9])
    ]
    history.append(
        version(4, 1, checkin_statistics_group_name="Stored", **{GROUP_CODE_COLUMN: 7})
    )
    result_df = query(
        "group_name_enrichment",
        hold_history=history,
        statistic_groups=groups,
        locations=[("b", "Bay")],
    )
    matched_rows = [
        (0, 7, "Z", "b", "Bay"),
        (2, 8, "Upper", "B", None),
        (4, 7, "Stored", "b", "Bay"),
    ]
    assert_rows_equal(
        result_df.drop("hash_row"),
        [*matched_rows, (1, None, None, None, None), (3, 9, None, None, None)],
    )


def test_return_leg_with_null_endpoint_is_dropped_not_bridged(query):
    stops = [
        (1, 0, "x", "a"),
        (2, DAY, "a", None),
        (3, 2 * DAY, "y", "b"),
        (4, 2 * DAY, "c", "a"),
        (5, 5 * DAY, "a"),
    ]
    title_versions = [
        version(hold_id, hold_id, record_id=TITLE, record_type_code="b")
        for hold_id in (6, 7)
    ]
    result_df = query(
        "item_return_legs",
        hold_history=[
            *(version(*stop, record_id=ITEM) for stop in stops),
            *title_versions,
        ],
    )
    assert_rows_equal(result_df, [("a", "a", 2, 1, 2.0), ("b", "c", 1, 1, 0.0)])


def test_rollup_distinguishes_null_keys_from_subtotals(query):
    history = [
        version(1, 1, None, None, patron_record_id=7),
        version(1, 1, None, "b", patron_record_id=7),
    ]
    history += [version(2, 1, "gone"), version(2, 2, agency_code_num=4)]
    null_agency_rows = [
        ("route", None, None, None, 1, 0, 1),
        ("route", None, None, "b", 1, 1, 1),
    ]
    null_agency_rows += [
        ("source", None, None, None, 2, 1, 1),
        ("agency", None, None, None, 2, 1, 1),
    ]
    agency_4_rows = [
        ("route", 4, "a", "b", 1, 1, 0),
        ("source", 4, "a", None, 1, 1, 0),
        ("agency", 4, None, None, 1, 1, 0),
    ]
    assert_rows_equal(
        query("route_rollup", hold_history=history),
        [*null_agency_rows, *agency_4_rows, ("total", None, None, None, 3, 2, 1)],
    )


def test_redirects_skip_null_pickups_and_stay_within_one_request(query):
    pickup_changes = [
        (0, "a"),
        (HOUR, None),
        (2 * HOUR, "A"),
        (2 * HOUR, "a"),
        (3 * HOUR, "A"),
    ]
    history = [version(1, epoch, pickup=code) for epoch, code in pickup_changes] + [
        version(1, DAY, placed_epoch=5)
    ]
    assert_rows_equal(
        query("pickup_redirects", hold_history=history),
        [("a", "A", 2, 1.5), ("A", "a", 1, 0.0)],
    )


def test_shelf_times_ignore_initial_and_incomplete_polls(query):
    runs = [
        make_run(0),
        make_run(10),
        make_run(20, finished=False),
        make_run(30),
        make_run(70),
    ]
    polls = [
        make_shelf_poll(0, 1, "a"),
        make_shelf_poll(10, 1, "a"),
        make_shelf_poll(10, 2, "a"),
        make_shelf_poll(30, 2, "b"),
    ]
    polls += [
        make_shelf_poll(10, 3, "a"),
        make_shelf_poll(10, 3, "a"),
        make_shelf_poll(70, 3, None),
    ]
    result_df = query("shelf_time_by_pickup", hold_polls=polls, poll_runs=runs)
    assert_rows_equal(
        result_df, [("a", 2, 0, 20, 60, 40.0), (None, 0, 1, None, None, None)]
    )


def test_occupancy_zero_fills_empty_shelves_and_expires_holds_only_after_deadline(
    query,
):
    polls = [
        make_shelf_poll(10, 1, "a", expires_gmt=epoch_to_datetime(10)),
        *[make_shelf_poll(10, 2, "a", expires_gmt=epoch_to_datetime(9.5))] * 2,
    ]
    polls += [
        make_shelf_poll(10, 3, None, patron_record_id=None),
        make_shelf_poll(20, 4, "broken"),
    ]
    result_df = query(
        "shelf_occupancy",
        hold_polls=polls,
        poll_runs=[make_run(10), make_run(20, finished=False), make_run(30)],
    )
    assert_rows_equal(
        result_df,
        [
            (10, "a", 2, 1, 1),
            (10, None, 1, 0, 0),
            (30, "a", 0, 0, 0),
            (30, None, 0, 0, 0),
        ],
    )


def test_expired_holds_count_full_days_and_join_history_by_request(query):
    deadlines = {1: RUN_EPOCH, 2: RUN_EPOCH - DAY + 0.5, 3: RUN_EPOCH - DAY}
    holds = [
        make_hold(hold_id, expires_gmt=epoch_to_datetime(deadline))
        for hold_id, deadline in deadlines.items()
    ] + [make_hold(4)]
    holds[2] |= {
        "placed_gmt": epoch_to_datetime(4.5),
        "pickup_location_code": "b",
        "record_id": None,
    }
    history = [
        version(2, 8),
        version(2, 7),
        version(3, 1, placed_epoch=4),
        version(3, 9, placed_epoch=5),
    ]
    result_df = query(
        "expired_on_shelf",
        holds=holds,
        hold_history=history,
        locations=[("b", "Bay")],
        **CATALOG,
    )
    assert_rows_equal(
        result_df, [(2, "i2a", None, None, 0, 7), (3, None, "b", "Bay", 1, 9)]
    )


def test_arrival_profile_uses_first_version_and_merges_repeated_dst_hour(query):
    ambiguous_epoch = local_epoch("2025-11-02 01:30")
    history = [
        version(1, ambiguous_epoch),
        version(1, ambiguous_epoch, pickup="tie"),
        version(2, ambiguous_epoch + HOUR),
    ]
    history += [
        version(3, ambiguous_epoch + 2 * HOUR),
        version(4, ambiguous_epoch - DAY, pickup=None),
        version(4, 2**31),
    ]
    result_df = query("arrival_hour_profile", hold_history=history)
    assert_rows_equal(
        result_df, [("b", 7, 1, 2, 2 / 3), ("b", 7, 2, 1, 1 / 3), (None, 6, 1, 1, 1.0)]
    )


def test_daily_volume_is_anomalous_only_beyond_threshold(query):
    monday = local_epoch("2025-01-06 12:00")
    history = [
        version(1, monday + 7 * DAY * week, pickup="shut")
        for week in range(8)
        for _ in range(10)
    ]
    history += [
        version(1, monday + 56 * DAY, pickup=code)
        for code in ["three"] * 3 + ["four"] * 4 + [None] * 9
    ]
    anomaly_date = dt.date(2025, 3, 3)
    result_df = query("pickup_volume_anomalies", hold_history=history)
    assert_rows_equal(
        result_df,
        [
            ("shut", anomaly_date, 0, 10.0, "low"),
            ("four", anomaly_date, 4, 0.0, "high"),
        ],
    )


def test_interlibrary_share_uses_local_month_and_counts_loan_with_both_flags_once(
    query,
):
    february_start = local_epoch("2025-02-01")
    history = [
        version(1, february_start - 1, is_ill=1, is_ir=1, ir_pickup_location_code="x"),
        version(3, february_start),
    ]
    history.append(
        version(
            2,
            february_start - 1,
            is_ir_converted_request=1,
            ir_pickup_location_code="x",
        )
    )
    expected = [
        (dt.date(2025, 1, 1), "b", 2, 1, 1, 1, 1, 0.5),
        (dt.date(2025, 2, 1), "b", 1, 0, 0, 0, 0, 0.0),
    ]
    assert_rows_equal(
        query("interlibrary_share_by_month", hold_history=history), expected
    )


def test_patron_pickup_pair_at_minimum_support_is_frequent(query):
    patrons = [7] * 4 + [None] * 9 + list(range(100, 4_096))
    history = [version(1, 1, patron_record_id=patron) for patron in patrons]
    history.append(version(1, 1, pickup=None, patron_record_id=7))
    assert_rows_equal(
        query("frequent_patron_pickups", hold_history=history), [(7, "b", 4, 4_000)]
    )


def test_audit_counts_row_under_every_violated_rule(query):
    valid_keys = {"record_id": ITEM, "patron_record_id": PATRON}
    history = [
        version(1, 5, placed_epoch=5, local_hold_id=51, **valid_keys),
        version(1, 5, placed_epoch=6, **valid_keys),
    ]
    history += [
        version(None, 5, status=None, record_id=ITEM),
        version(None, 5, status="I", hash_row="A" * 32, **valid_keys),
    ]
    history.append(
        version(2, None, hash_row="a" * 32 + "\n", record_id=1, patron_record_id=1)
    )
    failure_counts = {
        "hold_id_null": 2,
        "modified_null": 1,
        "not_ready": 2,
        "placed_after_modified": 1,
        "tied_version": 2,
    }
    failure_counts |= {
        "local_id_mismatch": 1,
        "record_unknown": 1,
        "patron_unknown": 2,
        "bad_hash": 2,
    }
    assert_rows_equal(
        query("history_audit", hold_history=history, **CATALOG),
        [(*check, 5) for check in failure_counts.items()],
    )


def test_polled_row_is_late_only_when_delay_exceeds_one_hour(query):
    polls = [
        *[make_poll(10, 1, received_at=epoch_to_datetime(10 + HOUR))] * 2,
        make_poll(45, 1),
    ]
    polls.append(
        make_poll(10, 2, status="t", received_at=epoch_to_datetime(10.5 + HOUR))
    )
    expected = [
        (10, "finished", 3, 2, 1, 1, None, 1),
        (20, "broken", 0, 0, 0, 0, 10, None),
    ]
    result_df = query(
        "poll_audit",
        hold_polls=polls,
        poll_runs=[make_run(10), make_run(20, finished=False)],
    )
    assert_rows_equal(result_df, [*expected, (45, "unlogged", 1, 1, 1, 0, 25, None)])


def test_unlogged_item_changes_use_null_safe_comparison(query):
    holds = [make_hold(hold_id, record_id=hold_id) for hold_id in (1, 2, 3, 4)]
    history = [
        version(
            row["id"], 9, hash_row=expected_fingerprint(row), item_location_code="s"
        )
        for row in holds
    ]
    records = [(1, "i", 1), (2, "i", 2), (3, "b", 3), (4, "i", 4)]
    items = [(1, "s", 0, None), (2, "s", 0, 7), (3, "moved", 0, 7)]
    tables = {
        "holds": holds,
        "hold_history": history,
        "record_metadata": records,
        "item_record": items,
    }
    assert_rows_equal(
        query("unlogged_item_changes", **tables), [(2, 2, 9, "s", "s", None, 7)]
    )


def test_suggests_smallest_normalized_match_for_unknown_code(query):
    history = [
        version(1, 1, None, " AB"),
        version(1, 1, "nameless", " AB"),
        version(2, 1, "", "blank"),
    ]
    locations = [("ab", "Lower"), ("Ab", "Mixed"), ("nameless", None), ("blank", "")]
    expected = [
        ("source", None, "null_code", 1, None),
        ("source", "nameless", "null_name", 1, None),
    ]
    expected += [
        ("source", "", "unknown_code", 1, None),
        ("pickup", " AB", "unknown_code", 2, "Ab"),
    ]
    assert_rows_equal(
        query("unmatched_location_codes", hold_history=history, locations=locations),
        expected,
    )


def test_duplicate_group_codes_conflict_but_are_ambiguous_only_when_rows_differ(query):
    groups = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, None),
        (3, None),
        (3, None),
        (4, "a"),
        (None, "a"),
        (None, "b"),
    ]
    tables = {
        "item_record": [(1, "s", 0, 1), (2, "s", 0, 1)],
        "hold_history": [version(1, 1, **{GROUP_CODE_COLUMN: 1})],
    }
    result_df = query(
        "stat_group_conflicts",
        statistic_groups=[(*group, None) for group in groups],
        **tables,
    )
    assert_rows_equal(
        result_df,
        [
            (1, 2, ["a"], False, 2, 1),
            (2, 2, ["a"], True, 0, 0),
            (3, 2, [], False, 0, 0),
        ],
    )


def test_flow_balance_counts_local_and_unknown_sources_separately(query):
    routes = [("a", "b"), ("a", "b"), ("b", "b"), (None, "b"), ("undelivered", None)]
    history = [version(1, 1, *route) for route in routes] + [
        version(1, 0, "superseded")
    ]
    result_df = query(
        "location_flow_balance", hold_history=history, locations=[("b", "Bay")]
    )
    assert_rows_equal(
        result_df, [("a", None, 2, 0, 0, 0, -2), ("b", "Bay", 0, 2, 1, 1, 2)]
    )


def test_top_sources_break_ties_by_code_and_shares_include_omitted_sources(query):
    history = [version(1, 1, source) for source in ("z", "z", "c", "a", "Y", "b", None)]
    result_df = query("top_sources_per_pickup", hold_history=history)
    assert_rows_equal(
        result_df, [("b", 1, "z", 2, 0.4), ("b", 2, "Y", 1, 0.2), ("b", 3, "a", 1, 0.2)]
    )


def test_predicts_null_source_with_zero_confidence_without_training_data(query):
    result_df = query("infer_missing_source", hold_history=[version(1, 1, source=None)])
    assert_rows_equal(result_df.select("predicted_source", "confidence"), [(None, 0.0)])


def test_logging_gaps_distinguish_outages_from_nights_and_closed_days(query):
    monday = local_epoch("2025-01-06")
    closed_day = 9
    outage_day = 17
    open_hours = [
        monday + day * DAY + hour * HOUR
        for day in {*range(56)} - {closed_day, outage_day}
        for hour in range(9, 17)
    ]
    resumed_epoch = monday + outage_day * DAY + 20 * HOUR
    result_df = query(
        "logging_gaps",
        hold_history=[
            version(1, epoch) for epoch in open_hours * 4 + [resumed_epoch] * 32
        ],
    )
    assert_rows_equal(
        result_df.drop("expected_versions"),
        [(resumed_epoch - 28 * HOUR, resumed_epoch, 28 * HOUR, 32)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_detects_both_sample_outages_without_false_positives(spark, request, folder):
    gaps = queries_by_name()["logging_gaps"](
        spark, request.getfixturevalue(folder)
    ).collect()
    assert sorted(epoch_to_datetime(row.resumed_epoch).date() for row in gaps) == [
        dt.date(2025, 2, 17),
        dt.date(2025, 6, 21),
    ]
