"""Tests for row fingerprints, request keys and the lookups that convert source holds to history rows."""

from pyspark.sql.functions import col

from holdlog.functions.holds import row_fingerprint, request_key, format_postgres_row
from holdlog.operators.snapshot import new_history_rows, ready_snapshot
from holdlog.schemas import HOLDS, select_fields
from holdlog.sources.dataset import Dataset
from tests.builders import (
    CATALOG,
    TITLE,
    make_df,
    make_hold,
    epoch_to_datetime,
    write_dataset,
)
from tests.compare import assert_rows_equal
from tests.odd_tables import expected_fingerprint, generate_edge_case_tables


def test_postgres_row_format_quotes_values_only_when_required(spark):
    schema = select_fields(HOLDS, "id", "is_frozen", "placed_gmt", "note")
    expected_by_row = {
        (
            1,
            True,
            epoch_to_datetime(0),
            "plain",
        ): '(1,t,"1970-01-01 00:00:00+00",plain)',
        (
            2,
            False,
            epoch_to_datetime(61.25),
            "",
        ): '(2,f,"1970-01-01 00:01:01.25+00","")',
        (3, None, None, 'a"b\\c'): '(3,,,"a""b\\\\c")',
        (4, None, None, "no break"): "(4,,,no break)",
        (-5, None, None, None): "(-5,,,)",
    }
    assert_rows_equal(
        make_df(spark, schema, expected_by_row).select(format_postgres_row(schema)),
        zip(expected_by_row.values()),
    )


def test_fingerprints_match_expected_for_edge_case_holds(spark):
    holds = generate_edge_case_tables()["holds"]
    expected = [(row["id"], expected_fingerprint(row)) for row in holds]
    assert_rows_equal(
        make_df(spark, HOLDS, holds).select("id", row_fingerprint()), expected
    )


def test_null_empty_and_shifted_values_give_different_fingerprints(spark):
    values = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a,", None),
        (None, None),
        ("", None),
    ]
    holds = [
        make_hold(1, note=note, ir_pickup_location_code=code) for note, code in values
    ]
    assert make_df(spark, HOLDS, holds).select(
        row_fingerprint()
    ).distinct().count() == len(values)


def test_fingerprints_match_existing_history_hashes(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    matched_df = dataset.holds.select("id", row_fingerprint().alias("hash_row")).join(
        dataset.history, "hash_row"
    )
    assert matched_df.count() > 50
    assert matched_df.where(col("id") != col("hold_id")).isEmpty()


def test_request_key_is_null_unless_it_is_a_64_bit_integer(spark):
    cases = [
        (1_700_000_000, 42, 170_000_000_042),
        (1_700_000_000, 999_999_999, 1_700_000_000_999_999_999),
        (1_700_000_000, 1_000_000_000, None),
        (-2, 7, -27),
        (0, 7, 7),
        (5, -7, None),
        (None, 7, None),
    ]
    df = make_df(spark, "placed bigint, id bigint, key bigint", cases)
    assert_rows_equal(
        df.withColumn("key", request_key(col("placed"), col("id"))), cases
    )


def test_snapshot_keeps_ready_holds_with_a_known_record_and_patron(spark, tmp_path):
    holds = [
        make_hold(1),
        make_hold(2, status="b", record_id=TITLE),
        *(
            make_hold(10 + index, status=status)
            for index, status in enumerate(["I", "b ", "t", "", None])
        ),
        make_hold(20, record_id=999),
        make_hold(21, patron_record_id=None),
    ]
    item_with_title_id = CATALOG["item_record"][0] | {"record_id": TITLE}
    catalog = CATALOG | {"item_record": [*CATALOG["item_record"], item_with_title_id]}
    dataset = Dataset(spark, write_dataset(tmp_path, holds=holds, **catalog))
    snapshot_df = ready_snapshot(dataset.holds, dataset.catalog, 50)
    assert_rows_equal(
        snapshot_df.select(
            "hold_id",
            "record_num",
            "patron_record_num",
            "item_location_code",
            "s_location_code",
        ),
        [(1, 2, 1, "stacks", "north"), (2, 3, 1, None, None)],
    )


def test_duplicate_terminal_keys_fan_out_in_snapshot_but_not_in_history(
    spark, tmp_path
):
    groups = [(7, "north", None), (7, "east", None), (7, None, None)]
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, holds=[make_hold(1)], **CATALOG | {"statistic_groups": groups}
        ),
    )
    snapshot_df = ready_snapshot(dataset.holds, dataset.catalog, 50)
    assert_rows_equal(
        snapshot_df.select("s_location_code"), [("north",), ("east",), (None,)]
    )
    assert_rows_equal(
        new_history_rows(dataset.holds, dataset.catalog, dataset.history, 50).select(
            "s_location_code"
        ),
        [("east",)],
    )
