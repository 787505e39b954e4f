"""Data quality checks for the source, polls, history and lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from holdlog.jobs.derived import quarantine_faulty_holds
from holdlog.plans.defaults import ZONE
from holdlog.reports import audits, lookups, outages
from holdlog.sources.dataset import Dataset
from holdlog.storage.workspace import make_temp_path


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows that violate each data quality rule the reports rely on."""
    data = Dataset(spark, data_dir)
    return audits.run_history_checks(data.history, data.records)


def poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poll's completion status and how many rows were duplicated or arrived late."""
    data = Dataset(spark, data_dir)
    return audits.run_poll_checks(data.polls, data.runs)


def logging_gaps(spark: SparkSession, data_dir: str, zone: str = ZONE) -> DataFrame:
    """Find gaps in the log that suggest a refresh outage, based on the typical volume for those hours."""
    return outages.detect_likely_outages(Dataset(spark, data_dir).history, zone)


def quarantine_ready_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ready holds that a refresh would drop or log with missing values, one row per reason."""
    data = Dataset(spark, data_dir)
    quarantine_df = quarantine_faulty_holds(
        data, data.locations, make_temp_path(spark, "quarantine")
    )
    return quarantine_df.select(
        col("id").alias("hold_id"), explode("reasons").alias("reason"), "is_dropped"
    )


def unlogged_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item movements that the log will never capture."""
    data = Dataset(spark, data_dir)
    return audits.unlogged_item_changes(
        data.holds, data.records, data.items, data.history
    )


def week_label_calendar(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Compare the Monday-based week number, ISO week number and weekly file label for each date."""
    return audits.compare_week_labels(Dataset(spark, data_dir).history, zone)


def unmatched_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location codes that are missing from name-based reports because the lookup has no name for them."""
    data = Dataset(spark, data_dir)
    return lookups.find_unmatched_codes(data.history, data.locations)


def stat_group_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate terminal codes in the statistic groups lookup."""
    data = Dataset(spark, data_dir)
    return lookups.find_duplicate_group_codes(data.groups, data.items, data.history)


def location_reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that reloading the location names would make."""
    data = Dataset(spark, data_dir)
    return lookups.compute_reload_impact(
        data.location_lines, data.locations, data.history
    )
