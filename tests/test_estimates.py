"""Tests for sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from holdlog.jobs.derived import summarize_history
from holdlog.operators import bloom
from holdlog.plans.common_sql import (
    CURRENT_VERSIONS,
    FINGERPRINT,
    READY_PREDICATE,
    local_time_sql,
)
from holdlog.plans.refresh import seen_version_screen
from holdlog.plans.shelves import approx_patrons_per_pickup, approx_wait_quantiles
from holdlog.sources.dataset import Dataset
from tests.builders import make_df
from tests.compare import assert_rows_equal, fetch_sql_rows


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT pickup_location_code, coalesce(month, 'all'), count(*),
            count(DISTINCT patron_record_id), count(DISTINCT record_id)
        FROM (SELECT *, strftime({local_time_sql()}, '%Y-%m') AS month FROM hold_history)
        WHERE month IS NOT NULL AND pickup_location_code IS NOT NULL GROUP BY pickup_location_code, ROLLUP (month)"""
    estimates = {
        row[:2]: row[2:] for row in approx_patrons_per_pickup(spark, data_dir).collect()
    }
    assert estimates == {
        (code, period): (
            version_count,
            *(
                pytest.approx(count, rel=0.05, abs=2) if count else 0
                for count in distinct_counts
            ),
        )
        for code, period, version_count, *distinct_counts in fetch_sql_rows(
            exact_sql, data_dir
        )
    }


def test_quantiles_are_observed_waits_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT pickup_location_code, list_sort(list(modified_epoch - placed_epoch))
        FROM {CURRENT_VERSIONS} WHERE placed_epoch IS NOT NULL GROUP BY ALL"""
    waits_by_code = dict(fetch_sql_rows(exact_sql, data_dir))
    for code, version_count, *quantiles in approx_wait_quantiles(
        spark, data_dir
    ).collect():
        waits = waits_by_code.pop(code)
        assert version_count == len(waits)
        assert quantiles == sorted(quantiles)
        for probability, wait in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(waits, wait) + 1
            max_rank = bisect_right(waits, wait)
            tolerance = 0.005 * version_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * version_count
                <= max_rank + tolerance
            )
    assert not waits_by_code


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    exact_sql = f"""
        SELECT DISTINCT hash_row, id, hash_row IN (SELECT hash_row FROM hold_history)
        FROM (SELECT id, {FINGERPRINT} AS hash_row FROM hold_polls WHERE {READY_PREDICATE})"""
    is_logged = {row[:2]: row[2] for row in fetch_sql_rows(exact_sql, data_dir)}
    result_rows = seen_version_screen(spark, data_dir).collect()
    assert sorted(row[:2] for row in result_rows) == sorted(is_logged)
    assert {row.maybe_seen for row in result_rows if is_logged[row[:2]]} == {True}
    false_positive_flags = [
        row.maybe_seen for row in result_rows if not is_logged[row[:2]]
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags)


def test_history_summary_uses_under_three_bytes_per_version(
    spark, large_sample_dir, tmp_path
):
    history_df = Dataset(spark, large_sample_dir).history
    summarize_history(history_df, str(tmp_path))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*"))
        < 3 * history_df.count()
    )


def test_empty_bloom_filter_matches_nothing(spark):
    empty_filter = bloom.build_bloom_filter(make_df(spark, "hash_row string", []))
    assert_rows_equal(
        bloom.with_maybe_seen(
            make_df(spark, "hash_row string", [("abc",)]), empty_filter
        ),
        [("abc", False)],
    )
