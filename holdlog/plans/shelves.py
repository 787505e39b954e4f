"""Queries for pickup shelf activity and workload per pickup location."""

from pyspark.sql import DataFrame, SparkSession

from holdlog.plans.defaults import RUN_EPOCH, ZONE
from holdlog.reports import pickups, shelves
from holdlog.sources.dataset import Dataset


def poll_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holds that arrived, changed or left between consecutive polls."""
    data = Dataset(spark, data_dir)
    return shelves.poll_differences(data.polls, data.runs)


def shelf_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hold's shelf stays with their arrival and deletion times."""
    data = Dataset(spark, data_dir)
    return shelves.compute_shelf_stays(data.polls, data.runs)


def shelf_time_by_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shelf stay durations by pickup location."""
    data = Dataset(spark, data_dir)
    return shelves.summarize_shelf_time(data.polls, data.runs)


def shelf_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shelf occupancy for each pickup location and poll."""
    data = Dataset(spark, data_dir)
    return shelves.compute_occupancy(data.polls, data.runs)


def expired_on_shelf(
    spark: SparkSession, data_dir: str, run_epoch: int = RUN_EPOCH
) -> DataFrame:
    """Find expired holds that staff should clear from the shelves."""
    data = Dataset(spark, data_dir)
    return shelves.find_expired_holds(
        data.holds, data.records, data.locations, data.history, run_epoch
    )


def arrival_hour_profile(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Count hold arrivals by pickup location, weekday and hour."""
    return pickups.count_arrivals_by_hour(Dataset(spark, data_dir).history, zone)


def pickup_volume_anomalies(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Detect days with unusually high or low version counts for each pickup location."""
    return pickups.detect_volume_anomalies(Dataset(spark, data_dir).history, zone)


def interlibrary_share_by_month(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Compute the monthly share of interlibrary holds per pickup location."""
    return pickups.compute_interlibrary_share(Dataset(spark, data_dir).history, zone)


def approx_patrons_per_pickup(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Estimate distinct patron and record counts per pickup location."""
    return pickups.estimate_distinct_counts(Dataset(spark, data_dir).history, zone)


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of wait time per pickup location."""
    return pickups.estimate_wait_quantiles(Dataset(spark, data_dir).history)


def frequent_patron_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent patron and pickup location pairs (heavy hitters)."""
    return pickups.find_frequent_patrons(Dataset(spark, data_dir).history)
