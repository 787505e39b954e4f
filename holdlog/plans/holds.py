"""Queries for hold state and item movements."""

from pyspark.sql import DataFrame, SparkSession

from holdlog.plans.defaults import AS_OF_EPOCH, ZONE
from holdlog.reports import holds, items
from holdlog.sources.dataset import Dataset


def current_holds(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Return each hold's latest version with its route, local timestamps and wait time in days."""
    return holds.current_holds(Dataset(spark, data_dir).history, zone)


def hold_details(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Return each hold's latest version with its record number, item location and pickup location."""
    return holds.get_hold_details(Dataset(spark, data_dir).history, zone)


def state_as_of(
    spark: SparkSession, data_dir: str, instant: int = AS_OF_EPOCH
) -> DataFrame:
    """Return each hold's logged state as of `instant`."""
    return holds.state_as_of(Dataset(spark, data_dir).history, instant)


def hold_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validity interval of each hold version."""
    return holds.compute_version_intervals(Dataset(spark, data_dir).history)


def hold_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field that changed on a ready hold."""
    return holds.detect_field_changes(Dataset(spark, data_dir).history)


def reused_hold_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hold IDs that were used for more than one request."""
    return holds.find_reused_ids(Dataset(spark, data_dir).history)


def group_name_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each version with the names of its check-in terminal and that terminal's location."""
    data = Dataset(spark, data_dir)
    return holds.add_group_names(data.history, data.groups, data.locations)


def item_delivery_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered list of locations that each item passed through."""
    return items.build_delivery_paths(Dataset(spark, data_dir).history)


def item_delivery_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations that each item passed through, one row per stop."""
    return items.get_delivery_stops(Dataset(spark, data_dir).history)


def item_location_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known location of each hold's item at the time the hold was placed."""
    return items.get_location_at_request(Dataset(spark, data_dir).history)


def item_return_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer item movements from one hold's pickup location to the next hold's source location."""
    return items.infer_return_legs(Dataset(spark, data_dir).history)
