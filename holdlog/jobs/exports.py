"""CSV exports of the route reports. Each job reads its output back and returns it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdlog import schemas
from holdlog.functions.weeks import Week
from holdlog.jobs.runlog import logged_run
from holdlog.reports import routes
from holdlog.storage.csv_files import read_csv, write_csv_file, write_csv_partitions
from holdlog.storage.table import read_table

# Downstream report consumers expect these file names.
REPORT_FILE = "data.csv"
WEEKLY_FILE = "{year}-w{week:02d}-filled_holds.csv"


@logged_run("route export")
def export_route_counts(
    spark: SparkSession,
    history_path: str,
    output_dir: str,
    locations_path: str | None = None,
) -> DataFrame:
    """Export route counts to `data.csv`, by location name if `locations_path` is set, otherwise by code."""
    history = read_table(spark, history_path, schemas.HISTORY)
    if locations_path is None:
        report = routes.count_routes_by_code(history)
    else:
        report = routes.count_routes_by_name(
            history, read_table(spark, locations_path, schemas.LOCATIONS)
        )
    return _export_report(report, output_dir, REPORT_FILE)


def get_report_week(run_date: dt.date, iso: bool = False) -> tuple[Week, str]:
    """Return the reporting week and output file name for `run_date`.

    Both are derived from the latest Monday before that date. The default preserves the existing report's
    behavior: that Monday's ISO week number is matched against Monday week numbers in every year, and the
    file name uses the calendar year. With `iso`, the week is the single ISO week starting on that Monday.
    """
    monday = run_date - dt.timedelta(days=run_date.weekday() or 7)
    iso_year, week_number, _ = monday.isocalendar()
    if iso:
        return Week(week_number, iso_year, iso=True), WEEKLY_FILE.format(
            year=iso_year, week=week_number
        )
    return Week(week_number), WEEKLY_FILE.format(year=monday.year, week=week_number)


@logged_run("weekly export")
def export_week(
    spark: SparkSession,
    history_path: str,
    locations_path: str,
    output_dir: str,
    run_date: dt.date,
    zone: str,
    iso: bool = False,
) -> DataFrame:
    """Export the reporting week's route counts by location name, and return them with a `file_name` column."""
    week, file_name = get_report_week(run_date, iso)
    history = read_table(spark, history_path, schemas.HISTORY)
    report = routes.count_routes_for_week(
        history, read_table(spark, locations_path, schemas.LOCATIONS), week, zone
    )
    return _export_report(report, output_dir, file_name).withColumn(
        "file_name", lit(file_name)
    )


@logged_run("weekly backfill")
def backfill_weeks(
    spark: SparkSession,
    history_path: str,
    locations_path: str,
    output_dir: str,
    zone: str,
    only: tuple[int, int] | None = None,
) -> DataFrame:
    """Export route counts by location name, partitioned by ISO week. `only` limits this to one (year, week).

    Other weeks' partitions are left unchanged and are included in the returned DataFrame.
    """
    history = read_table(spark, history_path, schemas.HISTORY)
    if only is not None:
        year, week_number = only
        history = history.where(
            Week(week_number, year, iso=True).contains("modified_epoch", zone)
        )
    report = routes.count_routes_by_iso_week(
        history, read_table(spark, locations_path, schemas.LOCATIONS), zone
    )
    write_csv_partitions(report, output_dir, routes.ISO_WEEK_COLUMNS)
    return read_csv(spark, output_dir, report.schema).select(*report.columns)


def _export_report(report: DataFrame, output_dir: str, file_name: str) -> DataFrame:
    return read_csv(
        report.sparkSession,
        write_csv_file(report, output_dir, file_name),
        report.schema,
    )
