"""Count versions by route, a pair of source and pickup locations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from holdlog.functions.holds import is_transfer
from holdlog.functions.numbers import sum_if
from holdlog.functions.weeks import week_start
from holdlog.operators.locations import with_location_name
from holdlog.operators.versions import latest_versions, filter_not_null

SOURCE_COLUMN = "s_location_code"
PICKUP_COLUMN = "pickup_location_code"
ROUTE_COLUMNS = (SOURCE_COLUMN, PICKUP_COLUMN)


def count_routes(versions: DataFrame, *group_columns: str) -> DataFrame:
    """Count versions per route as `counted`. A version without a pickup location was not delivered and counts as 0."""
    return versions.groupBy(*group_columns, *ROUTE_COLUMNS).agg(
        count(PICKUP_COLUMN).alias("counted")
    )


def resolve_route_names(
    counts: DataFrame, locations: DataFrame, *group_columns: str
) -> DataFrame:
    """Replace location codes with names, merging codes that share a name. A pickup without a name counts as 0.

    Joining after aggregation limits both lookups to the number of routes rather than versions.
    """
    named = with_location_name(
        with_location_name(counts, locations, SOURCE_COLUMN, "source"),
        locations,
        PICKUP_COLUMN,
        "pickup",
    )
    return (
        named.groupBy(*group_columns, "source", "pickup")
        .agg(sum_if(col("pickup").isNotNull(), "counted").alias("counted"))
        .withColumnsRenamed({"source": SOURCE_COLUMN, "pickup": PICKUP_COLUMN})
    )


def transfer_counts(history: DataFrame) -> DataFrame:
    """Count the latest versions per route between two distinct, known locations."""
    return count_routes(latest_versions(history).where(is_transfer()))


def weekly_volumes(history: DataFrame, zone: str) -> DataFrame:
    """Count the latest versions per `week_start` and route, excluding routes with a null endpoint."""
    latest = filter_not_null(latest_versions(history), *ROUTE_COLUMNS)
    return count_routes(
        latest.withColumn("week_start", week_start(col("modified_epoch"), zone)),
        "week_start",
    )


def unpivot_route_endpoints(history: DataFrame) -> DataFrame:
    """Unpivot each route of the latest versions into two rows, one per endpoint.

    The columns are `code_role` ('source' or 'pickup'), `code`, `other_code` and `versions`.
    """
    endpoints = [
        struct(
            lit(role).alias("code_role"),
            col(code_column).alias("code"),
            col(other_column).alias("other_code"),
        )
        for role, code_column, other_column in [
            ("source", SOURCE_COLUMN, PICKUP_COLUMN),
            ("pickup", PICKUP_COLUMN, SOURCE_COLUMN),
        ]
    ]
    routes = (
        latest_versions(history)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("versions"))
    )
    return routes.select(inline(array(*endpoints)), "versions")
