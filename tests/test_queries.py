"""Compare built-in queries with their DuckDB reference SQL on realistic, edge-case and empty tables."""

import pytest

from holdlog.operators import hot_keys, timeline
from holdlog.plans import (
    audits_sql,
    holds_sql,
    network_sql,
    refresh_sql,
    routes_sql,
    shelves_sql,
)
from holdlog.plans.catalog import queries_by_name
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = queries_by_name()
REFERENCE_SQL = {
    name: vars(module)[name.upper()]
    for module in (
        audits_sql,
        holds_sql,
        network_sql,
        refresh_sql,
        routes_sql,
        shelves_sql,
    )
    for name in QUERIES
    if name.upper() in vars(module)
}

# These queries have no exact reference result, so each has dedicated tests.
QUERIES_WITHOUT_SQL = [
    "approx_patrons_per_pickup",
    "approx_wait_quantiles",
    "cluster_pickup_locations",
    "courier_tours",
    "forecast_route_volume",
    "infer_missing_source",
    "location_rank",
    "paged_source_extract",
    "predict_unclaimed_holds",
    "predict_wait_days",
    "seen_version_screen",
]


def test_every_query_has_reference_sql_or_is_exempt():
    assert sorted(QUERIES.keys() - REFERENCE_SQL.keys()) == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir", "empty_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = QUERIES[name](spark, data_dir)
    assert_matches_sql(result_df, REFERENCE_SQL[name], data_dir)
    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoop", "Python")
        if operator in plan
    ]


@pytest.mark.parametrize(
    "name",
    [
        "erase_old_patron_data",
        "expired_on_shelf",
        "group_name_enrichment",
        "hold_field_changes",
        "hold_version_intervals",
        "incremental_route_counts",
        "item_delivery_paths",
        "item_delivery_stops",
        "item_location_at_request",
        "item_return_legs",
        "logging_gaps",
        "merge_deletions_into_history",
        "pickup_redirects",
        "poll_differences",
        "quarantine_ready_holds",
        "ready_snapshot",
        "refresh_and_track_deletions",
        "refresh_preview",
        "reused_hold_ids",
        "shelf_occupancy",
        "state_as_of",
        "weekly_delivery_backfill",
    ],
)
def test_results_are_unchanged_with_broadcast_disabled_and_many_hot_keys(
    spark, configure, monkeypatch, odd_dir, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(hot_keys, "MIN_SAMPLES", 1)
    monkeypatch.setattr(timeline, "MIN_STRETCH_ROWS", 20)
    assert_matches_sql(QUERIES[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    ["row_fingerprints", "current_holds", "week_label_calendar", "expired_on_shelf"],
)
def test_results_are_independent_of_session_time_zone(spark, configure, odd_dir, name):
    configure({"spark.sql.session.timeZone": "Australia/Lord_Howe"})
    assert_matches_sql(QUERIES[name](spark, odd_dir), REFERENCE_SQL[name], odd_dir)
