"""Tests for reloading location names from a text file."""

from holdlog.jobs.locations import reload_locations
from holdlog.plans.common_sql import LOADED_LOCATIONS
from holdlog.schemas import LINES
from holdlog.sources.dataset import Dataset
from holdlog.sources.lines import read_lines
from tests.compare import assert_matches_sql, assert_rows_equal


def test_reload_matches_reference_sql_on_edge_case_lines(spark, odd_dir, tmp_path):
    locations_df = reload_locations(
        Dataset(spark, odd_dir).location_lines, str(tmp_path / "table")
    )
    assert_matches_sql(locations_df, f"FROM {LOADED_LOCATIONS}", odd_dir)


def test_line_numbers_are_preserved_across_splits_and_files(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for filename, line_numbers in {
        "a.tsv": range(1, 30),
        "b.tsv": range(30, 2_000),
        "c.tsv": range(2_000, 2_010),
    }.items():
        (tmp_path / filename).write_text(
            "".join(f"{line_no}\n" for line_no in line_numbers)
        )
    assert_rows_equal(
        read_lines(spark, str(tmp_path)),
        [(line_no, str(line_no)) for line_no in range(1, 2_010)],
    )


def test_byte_order_mark_is_preserved_in_first_code(spark, tmp_path):
    (tmp_path / "new names.tsv").write_text(
        "\ufeffa\tMarked\na\tPlain\n", encoding="utf-8"
    )
    locations_df = reload_locations(
        read_lines(spark, str(tmp_path / "new names.tsv")), str(tmp_path / "table")
    )
    assert_rows_equal(locations_df, [("\ufeffa", "Marked"), ("a", "Plain")])
