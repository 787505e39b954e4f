"""Tests that lag values and running totals are the same however keys are split into ranges."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdlog.operators.timeline import Timeline
from tests.builders import make_df
from tests.compare import assert_rows_equal, get_physical_plan

SCHEMA = "key string, at bigint, tie bigint, value bigint"


def generate_events(keys: list[str | None], num_timestamps: int) -> list[tuple]:
    rng = Random(3)
    values = [None] * 400 + [1, 2, 3]
    return [
        (
            rng.choice(keys),
            rng.randrange(num_timestamps),
            tiebreaker,
            rng.choice(values),
        )
        for tiebreaker in range(20_000)
    ]


def compute_expected_lag_and_total(rows: list[tuple]) -> list[tuple]:
    last_values = {}
    totals = defaultdict(int)
    result = []
    for key, _, tiebreaker, value in sorted(rows, key=lambda row: row[1:3]):
        result.append((tiebreaker, last_values.get(key), totals[key]))
        if value is not None:
            last_values[key] = value
            totals[key] += value
    return result


def compute_lag_and_total(timeline, df):
    return (
        df.transform(timeline.with_previous, "previous", col("value"))
        .transform(timeline.with_total_before, "total", col("value"))
        .select("tie", "previous", "total")
    )


@pytest.mark.parametrize("stamps", [1, 5_000])
def test_skewed_keys_are_split_even_with_a_single_timestamp(spark, stamps):
    rows = generate_events(
        ["hot"] * 50 + [None] * 30 + [str(index) for index in range(20)], stamps
    )
    df = make_df(spark, SCHEMA, rows)
    timeline = Timeline(df, ["key"], ["at", "tie"])
    (max_range_size,) = (
        timeline.with_stretch(df)
        .groupBy("key", "stretch")
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_range_size < len(rows) / 8
    assert_rows_equal(
        compute_lag_and_total(timeline, df), compute_expected_lag_and_total(rows)
    )


def test_values_are_forward_filled_across_empty_ranges(spark):
    sample_rows = generate_events(["hot"], 5_000)
    rows = [
        (key, timestamp, tiebreaker, timestamp)
        for key, timestamp, tiebreaker, _ in sample_rows
        if not 100 < timestamp < 4_000
    ]
    timeline = Timeline(make_df(spark, SCHEMA, sample_rows), ["key"], ["at", "tie"])
    assert_rows_equal(
        compute_lag_and_total(timeline, make_df(spark, SCHEMA, rows)),
        compute_expected_lag_and_total(rows),
    )


def test_all_rows_form_one_timeline_without_partition_keys(spark):
    rows = generate_events(["same"], 5_000)
    df = make_df(spark, SCHEMA, rows)
    timeline = Timeline(df, [], ["at", "tie"])
    result_df = compute_lag_and_total(timeline, df)
    assert timeline.cut_count > 0
    assert_rows_equal(result_df, compute_expected_lag_and_total(rows))
    assert "NestedLoop" not in get_physical_plan(result_df)


def test_uniform_keys_require_one_shuffle(spark):
    rows = generate_events([str(index) for index in range(2_000)], 5_000)
    df = make_df(spark, SCHEMA, rows)
    result_df = compute_lag_and_total(Timeline(df, ["key"], ["at", "tie"]), df)
    assert get_physical_plan(result_df).count(") Exchange") == 1
    assert_rows_equal(result_df, compute_expected_lag_and_total(rows))


def test_range_boundaries_are_deterministic(spark):
    df = make_df(
        spark, SCHEMA, generate_events(["hot", "hot", "borderline", None], 5_000)
    )
    first_df, second_df = (
        Timeline(df, ["key"], ["at", "tie"]).with_stretch(df) for _ in range(2)
    )
    assert_rows_equal(second_df, first_df.collect())
