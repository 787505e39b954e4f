"""Queries for predictive models and courier tour planning."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from holdlog.models import (
    missing_source,
    pickup_clusters,
    route_volume,
    tours,
    unclaimed,
    wait_days,
)
from holdlog.plans.defaults import (
    FIRST_FORECAST_WEEK,
    HISTORY_TRAINING_END,
    POLL_TRAINING_END,
    ZONE,
)
from holdlog.sources.dataset import Dataset


def predict_wait_days(
    spark: SparkSession, data_dir: str, train_before: int = HISTORY_TRAINING_END
) -> DataFrame:
    """Return predicted and actual wait times in days for holds after the training period."""
    return wait_days.predict_wait_days(Dataset(spark, data_dir).history, train_before)


def forecast_route_volume(
    spark: SparkSession,
    data_dir: str,
    first_week: dt.date = FIRST_FORECAST_WEEK,
    zone: str = ZONE,
) -> DataFrame:
    """Forecast hold volume per route four weeks ahead."""
    return route_volume.forecast_route_volume(
        Dataset(spark, data_dir).history, first_week, zone
    )


def predict_unclaimed_holds(
    spark: SparkSession, data_dir: str, train_before: int = POLL_TRAINING_END
) -> DataFrame:
    """Predict each hold's risk of remaining unclaimed after its pickup deadline."""
    data = Dataset(spark, data_dir)
    return unclaimed.predict_unclaimed(data.polls, data.runs, train_before)


def infer_missing_source(
    spark: SparkSession, data_dir: str, train_before: int = HISTORY_TRAINING_END
) -> DataFrame:
    """Infer the source location for holds that lack one or fall after the training period."""
    return missing_source.infer_sources(Dataset(spark, data_dir).history, train_before)


def cluster_pickup_locations(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Group pickup locations into three clusters by the time of day their holds arrive."""
    return pickup_clusters.cluster_pickups(Dataset(spark, data_dir).history, zone)


def courier_tours(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Plan weekly van tours covering all logged transfers, with their stops, trip counts and drive minutes."""
    data = Dataset(spark, data_dir)
    capacity = tours.median_van_capacity(data.vans) or tours.VAN_CAPACITY
    plan = tours.plan_tours(
        data.history,
        data.locations,
        zone,
        van_capacity=capacity,
        travel_times=data.travel_times,
    )
    return tours.with_drive_minutes(plan, data.travel_times)
