"""Hold volume and wait time reports for each route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from holdlog.functions.clock import SECONDS_PER_HOUR
from holdlog.functions.holds import days_waited
from holdlog.functions.numbers import sum_if
from holdlog.functions.weeks import Week, iso_week_columns, week_label
from holdlog.operators.distributions import summarize
from holdlog.operators.routes import (
    PICKUP_COLUMN,
    ROUTE_COLUMNS,
    count_routes,
    resolve_route_names,
    weekly_volumes,
)
from holdlog.operators.timeline import Timeline
from holdlog.operators.versions import (
    latest_versions,
    timestamped_versions,
    filter_not_null,
)
from holdlog.reports.holds import REQUEST_KEY
from holdlog.storage.workspace import materialize

ISO_WEEK_COLUMNS = ("iso_year", "iso_week")


def count_routes_by_code(history: DataFrame) -> DataFrame:
    """Count the latest hold versions by source and pickup location code."""
    return count_routes(latest_versions(history))


def count_routes_by_name(history: DataFrame, locations: DataFrame) -> DataFrame:
    """Count the latest hold versions by source and pickup location name."""
    return resolve_route_names(count_routes_by_code(history), locations)


def count_routes_for_week(
    history: DataFrame, locations: DataFrame, week: Week, zone: str
) -> DataFrame:
    """Return route counts by location name, using each hold's latest version within `week`."""
    return count_routes_by_name(
        history.where(week.contains("modified_epoch", zone)), locations
    )


def count_routes_by_iso_week(
    history: DataFrame, locations: DataFrame, zone: str
) -> DataFrame:
    """Return route counts by location name and ISO week. A hold counts in each week in which it has a version."""
    versions = history.withColumns(iso_week_columns(col("modified_epoch"), zone))
    counts = count_routes(
        latest_versions(versions, *ISO_WEEK_COLUMNS), *ISO_WEEK_COLUMNS
    )
    label = week_label(col("iso_year"), col("iso_week")).alias("week_label")
    return resolve_route_names(counts, locations, *ISO_WEEK_COLUMNS).select(
        *ISO_WEEK_COLUMNS, label, *ROUTE_COLUMNS, "counted"
    )


def count_routes_rollover_safe(history: DataFrame) -> DataFrame:
    """Return route counts by request alongside the counts by hold id, which undercount when ids are reused."""
    # The latest versions per hold are a subset of the latest per request, so the history is scanned once.
    requests = materialize(
        latest_versions(history, "local_hold_id").select(
            "hold_id", "modified_epoch", *ROUTE_COLUMNS
        )
    )
    by_request = count_routes(requests).withColumn("by_id", lit(False))
    by_hold_id = count_routes_by_code(requests).withColumn("by_id", lit(True))
    return (
        by_request.unionByName(by_hold_id)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            sum_if(~col("by_id"), "counted").alias("counted"),
            sum_if(col("by_id"), "counted").alias("counted_by_hold_id"),
        )
    )


def compute_weekly_trend(history: DataFrame, zone: str) -> DataFrame:
    """Compute weekly volume, week-over-week change and a 4-week moving average for each route."""
    week_window = Window.partitionBy(*ROUTE_COLUMNS).orderBy("week_start")
    # Zero-fill gaps between a route's first and last week by exploding each week up to the next one with data.
    days_to_next = coalesce(
        datediff(lead("week_start").over(week_window), "week_start"), lit(7)
    )
    gap_filled = (
        weekly_volumes(history, zone)
        .withColumn("offsets", sequence(lit(0), days_to_next - 7, lit(7)))
        .withColumn("offset", explode("offsets"))
        .select(
            *ROUTE_COLUMNS,
            date_add("week_start", col("offset")).alias("week_start"),
            when(col("offset") == 0, col("counted")).otherwise(0).alias("counted"),
        )
    )
    return gap_filled.withColumns(
        {
            "weekly_change": col("counted") - lag("counted").over(week_window),
            "mean_4_weeks": avg("counted").over(week_window.rowsBetween(-3, 0)),
        }
    )


def rollup(history: DataFrame) -> DataFrame:
    """Count latest versions and distinct patrons by region, source and pickup, with all subtotals."""
    dimensions = ["agency_code_num", *ROUTE_COLUMNS]
    latest = latest_versions(history).select(
        *dimensions, "patron_record_id", lit(1).alias("version")
    )
    # A rollup of empty input returns no rows, so a zero-count placeholder guarantees a grand total.
    placeholder = history.sparkSession.range(0, 1, numPartitions=1).select(
        lit(0).alias("version")
    )
    grain = (
        when(grouping("agency_code_num") == 1, "total")
        .when(grouping("s_location_code") == 1, "agency")
        .when(grouping(PICKUP_COLUMN) == 1, "source")
        .otherwise("route")
    )
    return (
        latest.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("is_delivered", col(PICKUP_COLUMN).isNotNull())
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            F.sum("version").alias("versions"),
            count_if("is_delivered").alias("counted"),
            count_distinct("patron_record_id").alias("patrons"),
        )
        .where((col("versions") > 0) | (col("grain") == "total"))
        .select("grain", *dimensions, "versions", "counted", "patrons")
    )


def wait_days(history: DataFrame) -> DataFrame:
    """Compute exact per-route statistics for the days between a hold's placement and its latest version."""
    wait_summary = summarize(
        filter_not_null(latest_versions(history), "placed_epoch"),
        ROUTE_COLUMNS,
        days_waited(),
    )
    stat_columns = [
        col(name).alias(f"{name}_days")
        for name in ("min", "median", "p90", "max", "mean")
    ]
    return wait_summary.select(
        *ROUTE_COLUMNS, col("present").alias("versions"), *stat_columns
    )


def pickup_redirects(history: DataFrame) -> DataFrame:
    """Count the extra deliveries caused by a pickup location changing while the request was on a shelf."""
    elapsed_seconds = col("modified_epoch") - col("previous.modified_epoch")
    return (
        Timeline(history, REQUEST_KEY)
        .with_previous(
            filter_not_null(timestamped_versions(history), PICKUP_COLUMN),
            "previous",
            struct(PICKUP_COLUMN, "modified_epoch"),
        )
        .where(col("previous")[PICKUP_COLUMN] != col(PICKUP_COLUMN))
        .groupBy(
            col("previous")[PICKUP_COLUMN].alias("from_code"),
            col(PICKUP_COLUMN).alias("to_code"),
        )
        .agg(
            count("*").alias("redirects"),
            (avg(elapsed_seconds) / SECONDS_PER_HOUR).alias("mean_hours_before"),
        )
    )
