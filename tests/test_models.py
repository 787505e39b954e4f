"""Model tests for holdout accuracy, valid output on edge cases and absence of target leakage."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from holdlog.models import (
    missing_source,
    pickup_clusters,
    route_volume,
    unclaimed,
    wait_days,
)
from holdlog.plans import models
from holdlog.plans.common_sql import (
    CURRENT_VERSIONS,
    FINISHED_POLLS,
    ROUTE_COLUMNS_SQL,
    READY_POLL_ROWS,
    local_time_sql,
)
from holdlog.plans.defaults import (
    FIRST_FORECAST_WEEK,
    HISTORY_TRAINING_END,
    POLL_TRAINING_END,
)
from holdlog.schemas import HISTORY, POLL_RUNS, POLLS
from holdlog.sources.dataset import Dataset
from tests.builders import (
    ZONE,
    make_df,
    epoch_to_datetime,
    local_epoch,
    make_poll,
    make_run,
    version,
)
from tests.compare import assert_rows_equal, fetch_sql_rows

IS_TRAINING = f"modified_epoch < {HISTORY_TRAINING_END}"

WAITS_SQL = f"""(
    SELECT *, (modified_epoch - placed_epoch) // 86400 AS wait_days FROM {CURRENT_VERSIONS}
    WHERE placed_epoch <= modified_epoch)"""

ROUTE_WEEKS_SQL = f"""
WITH dated AS (SELECT *, date_trunc('week', {local_time_sql()})::DATE AS week_start FROM {CURRENT_VERSIONS}),
known AS (
    SELECT {ROUTE_COLUMNS_SQL}, count(*) / 52 AS baseline FROM dated
    WHERE s_location_code IS NOT NULL AND pickup_location_code IS NOT NULL
        AND DATE '{FIRST_FORECAST_WEEK}' - week_start BETWEEN 1 AND 364 GROUP BY ALL)
SELECT {ROUTE_COLUMNS_SQL}, week_start, count(hash_row), baseline
FROM (SELECT *, DATE '{FIRST_FORECAST_WEEK}' + unnest([0, 7, 14, 21]) AS week_start FROM known)
LEFT JOIN dated USING ({ROUTE_COLUMNS_SQL}, week_start) GROUP BY ALL"""

OUTCOMES_SQL = f"""
SELECT id, EXISTS (FROM {READY_POLL_ROWS} later WHERE later.id = earliest.id AND later.run_epoch = due_epoch)
FROM (
    SELECT *, (SELECT min(f.run_epoch) FROM {FINISHED_POLLS} f WHERE to_timestamp(f.run_epoch) > expires_gmt) AS due_epoch
    FROM (SELECT DISTINCT ON (id) * FROM {READY_POLL_ROWS} ORDER BY id, run_epoch)) earliest
WHERE expires_gmt >= to_timestamp(run_epoch) AND due_epoch >= {POLL_TRAINING_END}"""


def with_later_rows_changed(history_df, **overrides):
    is_holdout = ~expr(IS_TRAINING)
    return history_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_wait_predictions_beat_median_baseline(spark, large_sample_dir):
    ((median,),) = fetch_sql_rows(
        f"SELECT median(wait_days) FROM {WAITS_SQL} WHERE {IS_TRAINING}",
        large_sample_dir,
    )
    result_pdf = models.predict_wait_days(spark, large_sample_dir).toPandas()
    log_actual = np.log1p(result_pdf.wait_days)
    assert (np.log1p(result_pdf.predicted_days) - log_actual).abs().mean() < 0.7 * (
        np.log1p(median) - log_actual
    ).abs().mean()


def test_wait_predictions_cover_holdout_without_leakage(spark, odd_dir):
    result_df = models.predict_wait_days(spark, odd_dir)
    expected = fetch_sql_rows(
        f"SELECT hash_row, wait_days FROM {WAITS_SQL} WHERE NOT {IS_TRAINING}", odd_dir
    )
    assert_rows_equal(
        result_df.where("predicted_days BETWEEN 0 AND 1e6").drop("predicted_days"),
        expected,
    )
    masked_history_df = with_later_rows_changed(
        Dataset(spark, odd_dir).history, placed_epoch=0, expires_epoch=0
    )
    masked_result_df = wait_days.predict_wait_days(
        masked_history_df, HISTORY_TRAINING_END
    ).join(result_df, "hash_row", "left_semi")
    assert_rows_equal(
        masked_result_df.drop("wait_days"), result_df.drop("wait_days").collect()
    )


def test_predicted_wait_is_zero_without_training_rows(spark):
    history_df = make_df(spark, HISTORY, [version(1, 200_000, placed_epoch=0)])
    assert_rows_equal(
        wait_days.predict_wait_days(history_df, train_before=10).drop("hash_row"),
        [(2, 0.0)],
    )


def test_forecast_beats_yearly_mean_baseline(spark, large_sample_dir):
    baselines = {
        row[:3]: row[4] for row in fetch_sql_rows(ROUTE_WEEKS_SQL, large_sample_dir)
    }
    forecasts = models.forecast_route_volume(spark, large_sample_dir).collect()
    squared_error = sum((row.actual - row.forecast) ** 2 for row in forecasts)
    assert squared_error < 0.8 * sum(
        (row.actual - baselines[row[:3]]) ** 2 for row in forecasts
    )


def test_forecast_covers_known_routes_without_leakage(spark, odd_dir):
    result_df = models.forecast_route_volume(spark, odd_dir)
    expected = [row[:4] for row in fetch_sql_rows(ROUTE_WEEKS_SQL, odd_dir)]
    assert_rows_equal(
        result_df.where("forecast BETWEEN 0 AND 1e6").drop("forecast"), expected
    )
    masked_history_df = with_later_rows_changed(
        Dataset(spark, odd_dir).history, pickup_location_code="aa"
    )
    masked_result_df = route_volume.forecast_route_volume(
        masked_history_df, FIRST_FORECAST_WEEK, ZONE
    )
    assert_rows_equal(
        masked_result_df.drop("actual"), result_df.drop("actual").collect()
    )


def test_forecast_rejects_non_monday_start(spark):
    with pytest.raises(ValueError, match="Monday"):
        route_volume.forecast_route_volume(
            make_df(spark, HISTORY, []), dt.date(2025, 9, 2), ZONE
        )


def test_unclaimed_holds_get_higher_risk_scores(spark, large_sample_dir):
    result_pdf = models.predict_unclaimed_holds(spark, large_sample_dir).toPandas()
    pairwise_diffs = np.subtract.outer(
        result_pdf.risk[result_pdf.unclaimed].values,
        result_pdf.risk[~result_pdf.unclaimed].values,
    )
    assert (pairwise_diffs > 0).mean() > 0.68


def test_risk_model_raises_when_regression_does_not_converge(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(unclaimed, "MAX_ITERATIONS", 2)
    with pytest.raises(RuntimeError, match="did not converge"):
        models.predict_unclaimed_holds(spark, sample_dir)


def test_risk_model_scores_all_holds_due_in_holdout_period(spark, odd_dir):
    result_df = models.predict_unclaimed_holds(spark, odd_dir)
    expected = fetch_sql_rows(OUTCOMES_SQL, odd_dir)
    assert len(expected) > 5
    assert_rows_equal(result_df.where("risk BETWEEN 0 AND 1").drop("risk"), expected)


@pytest.mark.parametrize("train_before", [0, 25])
def test_risk_model_scores_holds_without_positive_training_examples(
    spark, train_before
):
    polls = [
        make_poll(10, 1, expires_gmt=epoch_to_datetime(10)),
        make_poll(10, 2, expires_gmt=epoch_to_datetime(20)),
        make_poll(30, 2),
    ]
    runs_df = make_df(spark, POLL_RUNS, [make_run(10), make_run(20), make_run(30)])
    result_df = unclaimed.predict_unclaimed(
        make_df(spark, POLLS, polls), runs_df, train_before
    )
    assert_rows_equal(
        result_df.where("hold_id = 2 AND risk BETWEEN 0 AND 1").select("unclaimed"),
        [(True,)],
    )


def test_source_inference_is_accurate_and_calibrated(spark, large_sample_dir):
    result_pdf = (
        models.infer_missing_source(spark, large_sample_dir)
        .toPandas()
        .dropna(subset="s_location_code")
    )
    is_correct = result_pdf.s_location_code == result_pdf.predicted_source
    assert is_correct.mean() > 0.68
    assert result_pdf.confidence.mean() == pytest.approx(is_correct.mean(), abs=0.1)


def test_source_inference_is_complete_without_leakage_and_handles_unseen_categories(
    spark, odd_dir
):
    result_df = models.infer_missing_source(spark, odd_dir)
    expected_sql = f"SELECT hash_row, s_location_code FROM {CURRENT_VERSIONS} WHERE NOT {IS_TRAINING} OR s_location_code IS NULL"
    valid_df = result_df.where(
        "confidence BETWEEN 0 AND 1 AND predicted_source IS NOT NULL"
    )
    assert_rows_equal(
        valid_df.select("hash_row", "s_location_code"),
        fetch_sql_rows(expected_sql, odd_dir),
    )
    history_df = Dataset(spark, odd_dir).history
    masked_history_df = with_later_rows_changed(
        history_df, s_location_code="?", checkin_statistics_group_code_num=0
    )
    masked_result_df = missing_source.infer_sources(
        masked_history_df, HISTORY_TRAINING_END
    )
    assert_rows_equal(
        masked_result_df.drop("s_location_code"),
        result_df.drop("s_location_code").collect(),
    )
    unseen_category_rows = [
        version(1, 1),
        version(2, 9, None, "new", item_location_code="new", agency_code_num=9),
    ]
    assert (
        missing_source.infer_sources(make_df(spark, HISTORY, unseen_category_rows), 5)
        .first()
        .predicted_source
        == "a"
    )


@pytest.mark.parametrize(
    ("folder", "spread_left"), [("large_sample_dir", 0.3), ("odd_dir", 0.9)]
)
def test_locations_are_assigned_to_nearest_centroid(
    spark, request, folder, spread_left
):
    data_dir = request.getfixturevalue(folder)
    codes, hours = zip(
        *fetch_sql_rows(
            f"SELECT pickup_location_code, hour({local_time_sql()}) FROM {CURRENT_VERSIONS}",
            data_dir,
        )
    )
    counts = pd.crosstab(pd.Series(codes), pd.Series(hours)).loc[
        lambda pdf: pdf.sum(axis=1) >= 20
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result_pdf = (
        models.cluster_pickup_locations(spark, data_dir)
        .toPandas()
        .set_index("pickup_location_code")
    )
    assert result_pdf.versions.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(result_pdf.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2]
    for code, _, cluster_no, squared_distance in result_pdf.itertuples():
        distances = ((centroids - profiles.loc[code]) ** 2).sum(axis=1)
        assert (
            squared_distance == pytest.approx(distances[cluster_no]) == distances.min()
        )
    assert (
        result_pdf.squared_distance.sum()
        < spread_left * ((profiles - profiles.mean()) ** 2).sum().sum()
    )


@pytest.mark.parametrize(
    ("hours", "clusters"),
    [([9], 1), ([9, 9, 9], 1), ([9, 15], 2), ([9] * 20 + [12, 15], 3)],
)
def test_cluster_count_is_limited_by_distinct_profiles(spark, hours, clusters):
    epochs = [local_epoch(f"2025-01-06 {hour:02}:00") for hour in hours]
    history_df = make_df(
        spark,
        HISTORY,
        [version(code, epoch, pickup=str(code)) for code, epoch in enumerate(epochs)],
    )
    result_df = pickup_clusters.cluster_pickups(history_df, ZONE, min_versions=1)
    expected = [(cluster_no, 0.0) for cluster_no in range(clusters)]
    assert_rows_equal(
        result_df.select("cluster_no", "squared_distance").distinct(), expected
    )
