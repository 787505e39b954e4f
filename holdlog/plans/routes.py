"""Queries for route counts, route exports and wait times."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdlog.functions.weeks import Week
from holdlog.jobs import exports
from holdlog.jobs.route_report import RouteReport
from holdlog.plans.defaults import (
    REPORT_CUT_OFF,
    RUN_DATE,
    WEEK_NUMBER,
    WEEK_YEAR,
    ZONE,
)
from holdlog.reports import routes
from holdlog.sources.dataset import Dataset
from holdlog.storage.workspace import make_temp_path


def route_counts_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holds by source and pickup location code."""
    return routes.count_routes_by_code(Dataset(spark, data_dir).history)


def route_counts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holds by source and pickup location name."""
    data = Dataset(spark, data_dir)
    return routes.count_routes_by_name(data.history, data.locations)


def route_counts_week(
    spark: SparkSession, data_dir: str, week: int = WEEK_NUMBER, zone: str = ZONE
) -> DataFrame:
    """Return route counts by location name for one Monday-based week number, across all years."""
    data = Dataset(spark, data_dir)
    return routes.count_routes_for_week(data.history, data.locations, Week(week), zone)


def route_counts_iso_week(
    spark: SparkSession,
    data_dir: str,
    year: int = WEEK_YEAR,
    week: int = WEEK_NUMBER,
    zone: str = ZONE,
) -> DataFrame:
    """Return route counts by location name for the given ISO year and week."""
    data = Dataset(spark, data_dir)
    return routes.count_routes_for_week(
        data.history, data.locations, Week(week, year, iso=True), zone
    )


def export_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export route counts by location code to CSV and return the exported rows."""
    data = Dataset(spark, data_dir)
    output_path = make_temp_path(spark, "export")
    return exports.export_route_counts(spark, data.path("hold_history"), output_path)


def export_route_counts_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export route counts by location name to CSV and return the exported rows."""
    data = Dataset(spark, data_dir)
    output_path = make_temp_path(spark, "export")
    return exports.export_route_counts(
        spark, data.path("hold_history"), output_path, data.path("locations")
    )


def weekly_route_export(
    spark: SparkSession, data_dir: str, run_date: dt.date = RUN_DATE, zone: str = ZONE
) -> DataFrame:
    """Run the weekly CSV export due on `run_date` and return the exported rows."""
    data = Dataset(spark, data_dir)
    output_path = make_temp_path(spark, "weekly")
    return exports.export_week(
        spark,
        data.path("hold_history"),
        data.path("locations"),
        output_path,
        run_date,
        zone,
    )


def weekly_delivery_backfill(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Backfill CSV route counts by location name for every ISO week and return the exported rows."""
    data = Dataset(spark, data_dir)
    output_path = make_temp_path(spark, "backfill")
    return exports.backfill_weeks(
        spark, data.path("hold_history"), data.path("locations"), output_path, zone
    )


def incremental_route_counts(
    spark: SparkSession, data_dir: str, cut_off: int = REPORT_CUT_OFF
) -> DataFrame:
    """Store a route report from versions before `cut_off`, then apply later versions incrementally."""
    history = Dataset(spark, data_dir).history
    report = RouteReport(spark, make_temp_path(spark, "route-report"))
    report.update(history.where(col("modified_epoch") < cut_off), update_no=0)
    report.update(history.where(col("modified_epoch") >= cut_off), update_no=1)
    return report.read()


def route_counts_rollover_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holds per route, treating each use of a reused hold id as a separate delivery."""
    return routes.count_routes_rollover_safe(Dataset(spark, data_dir).history)


def weekly_route_trend(
    spark: SparkSession, data_dir: str, zone: str = ZONE
) -> DataFrame:
    """Compute weekly counts per route with the week-over-week change and a four-week moving average."""
    return routes.compute_weekly_trend(Dataset(spark, data_dir).history, zone)


def route_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filled holds and patrons by region, source and pickup location, with subtotals."""
    return routes.rollup(Dataset(spark, data_dir).history)


def wait_days_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact wait time percentiles in days for each route."""
    return routes.wait_days(Dataset(spark, data_dir).history)


def pickup_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hold redirects from one pickup location to another."""
    return routes.pickup_redirects(Dataset(spark, data_dir).history)
