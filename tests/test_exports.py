"""Tests for the CSV exports and the materialized route report."""

import datetime as dt

import pytest

from holdlog.functions.weeks import Week
from holdlog.jobs import exports
from holdlog.jobs.route_report import update_route_report
from holdlog.schemas import HISTORY
from holdlog.storage.history import HistoryTable
from tests.builders import ZONE, make_df, local_epoch, version, write_dataset
from tests.compare import assert_rows_equal, read_csv_rows
from tests.failures import stopped_at_write

HEADER = ["s_location_code", "pickup_location_code", "counted"]


@pytest.fixture
def inputs(tmp_path_factory):
    """Provide a factory that writes history (one hold per given day) and location tables and returns their paths."""

    def write_inputs(*days):
        versions = [
            version(hold_id, local_epoch(day)) for hold_id, day in enumerate(days)
        ]
        locations = [("a", "Zürich"), ("b", 'The "Annex", West')]
        input_dir = write_dataset(
            tmp_path_factory.mktemp("inputs"),
            hold_history=versions,
            locations=locations,
        )
        return f"{input_dir}/hold_history.parquet", f"{input_dir}/locations.parquet"

    return write_inputs


def test_export_overwrites_previous_output(spark, inputs, tmp_path):
    history_path, locations_path = inputs("2025-01-01", "2025-01-02")
    exports.export_route_counts(spark, history_path, str(tmp_path))
    assert read_csv_rows(tmp_path / "data.csv") == [HEADER, ["a", "b", "2"]]
    exports.export_route_counts(spark, history_path, str(tmp_path), locations_path)
    assert read_csv_rows(tmp_path / "data.csv") == [
        HEADER,
        ["Zürich", 'The "Annex", West', "2"],
    ]


@pytest.mark.parametrize(
    ("run_date", "iso", "week", "label"),
    [
        ("2025-10-27", False, Week(43), "2025-w43"),
        ("2025-10-28", False, Week(44), "2025-w44"),
        ("2024-12-31", False, Week(1), "2024-w01"),
        ("2024-12-31", True, Week(1, 2025, iso=True), "2025-w01"),
        ("2021-01-04", True, Week(53, 2020, iso=True), "2020-w53"),
    ],
)
def test_report_week_starts_on_previous_monday(run_date, iso, week, label):
    assert exports.get_report_week(dt.date.fromisoformat(run_date), iso) == (
        week,
        f"{label}-filled_holds.csv",
    )


def test_weekly_rerun_overwrites_only_its_own_file(spark, inputs, tmp_path):
    exports.export_week(
        spark, *inputs("2025-10-28"), str(tmp_path), dt.date(2025, 10, 20), ZONE
    )
    exports.export_week(
        spark, *inputs("2025-10-28"), str(tmp_path), dt.date(2025, 10, 27), ZONE
    )
    exports.export_week(
        spark,
        *inputs("2025-10-28", "2024-10-21"),
        str(tmp_path),
        dt.date(2025, 10, 27),
        ZONE,
    )
    counts = {
        path.name: [row[-1] for row in read_csv_rows(path)]
        for path in tmp_path.glob("[!.]*")
    }
    assert counts == {
        "2025-w42-filled_holds.csv": ["counted"],
        "2025-w43-filled_holds.csv": ["counted", "2"],
    }


def test_single_week_backfill_preserves_other_partitions(spark, inputs, tmp_path):
    days = ["2024-12-29", "2024-12-30"]
    exports.backfill_weeks(spark, *inputs(*days), str(tmp_path), ZONE)
    (preserved_file,) = tmp_path.glob("iso_year=2024/iso_week=52/*.csv")
    result_df = exports.backfill_weeks(
        spark, *inputs(*days, *days), str(tmp_path), ZONE, only=(2025, 1)
    )
    assert_rows_equal(
        result_df.select("week_label", "counted"), [("2024-w52", 1), ("2025-w01", 2)]
    )
    assert read_csv_rows(preserved_file)[0] == ["week_label", *HEADER]


def test_route_report_retracts_superseded_versions_exactly_once(spark, tmp_path):
    paths = str(tmp_path / "history"), str(tmp_path / "report")
    history_table = HistoryTable(spark, paths[0])
    history_table.append(
        make_df(
            spark,
            HISTORY,
            [version(1, 10), version(2, 10), version(3, 10, pickup="gone")],
        )
    )
    for _ in range(2):
        assert_rows_equal(
            update_route_report(spark, *paths),
            [("a", "b", 0, 2, 0, 2), ("a", "gone", 0, 1, 0, 1)],
        )
    history_table.append(
        make_df(
            spark,
            HISTORY,
            [version(1, 20, pickup="c"), version(3, 30, pickup=None), version(4, 30)],
        )
    )
    with stopped_at_write():
        update_route_report(spark, *paths)
    for _ in range(2):
        updated_df = update_route_report(spark, *paths)
        assert_rows_equal(
            updated_df,
            [("a", "b", 2, 1, 1, 2), ("a", "c", 0, 1, 0, 1), ("a", "gone", 1, 0, 1, 0)],
        )
