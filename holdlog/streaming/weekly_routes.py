"""Weekly route counts, computed from a stream of versions and corrected when a hold changes within a week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from holdlog.functions.weeks import week_start
from holdlog.jobs.route_report import COUNTED_VERSIONS, PeriodReport, read_period_report
from holdlog.operators.versions import latest_versions
from holdlog.streaming.runner import FIVE_MINUTES, read_inbox, start_batch_query

INPUT = COUNTED_VERSIONS


def start(
    spark: SparkSession,
    inbox: str,
    folder: str,
    zone: str,
    interval_seconds: int | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Start a query that counts the versions arriving in `inbox` and retracts those they supersede or correct."""

    def get_latest_per_week(versions: DataFrame) -> DataFrame:
        with_week = versions.withColumn(
            "week_start", week_start(col("modified_epoch"), zone)
        )
        return latest_versions(with_week, "week_start")

    report = PeriodReport(spark, folder, "week_start", get_latest_per_week)
    return start_batch_query(
        read_inbox(spark, inbox, INPUT), report.update, folder, interval_seconds
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current `counted` per `week_start` and route; it is 0 for routes without a pickup location."""
    return read_period_report(spark, folder, "week_start")
