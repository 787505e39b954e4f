"""Item location history, reconstructed from the holds each item filled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    flatten,
    get,
    greatest,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from holdlog.functions.clock import SECONDS_PER_DAY
from holdlog.functions.holds import is_item
from holdlog.operators.routes import PICKUP_COLUMN, ROUTE_COLUMNS, SOURCE_COLUMN
from holdlog.operators.timeline import VERSION_ORDER, Timeline
from holdlog.operators.versions import (
    latest_versions,
    timestamped_versions,
    filter_not_null,
)


def build_delivery_paths(history: DataFrame) -> DataFrame:
    """Return one row per item with `stops`, the ordered list of locations it passed through.

    To handle skew, a hot item's versions are sorted and reduced to stops per timeline segment, so only the
    partial paths are merged into its final row. For paths too long for one row, use `get_delivery_stops`.
    """
    timeline = _build_item_timeline(history)
    modified_epoch = col("modified_epoch")
    path_columns = {
        "stops": array(*ROUTE_COLUMNS),
        "versions": lit(1),
        "first_epoch": modified_epoch,
        "last_epoch": modified_epoch,
    }
    # Partial aggregation does not shrink lists, so repartition first while the rows are still narrow.
    segmented_holds = timeline.with_stretch(_get_filled_holds(history)).repartition(
        "record_id", "stretch"
    )
    paths = _concat_path_segments(
        segmented_holds.withColumns(path_columns),
        ["record_id", "stretch"],
        VERSION_ORDER,
    )
    if timeline.cut_count:
        paths = _concat_path_segments(paths, ["record_id"], ("stretch",))
    move_count = greatest(size("stops") - 1, lit(0)).alias("moves")
    return paths.select(
        "record_id", "stops", move_count, "versions", "first_epoch", "last_epoch"
    )


def _concat_path_segments(
    segments: DataFrame, keys: list[str], order_columns: tuple[str, ...]
) -> DataFrame:
    """Concatenate the segments' `stops` in order per key, removing nulls and consecutive duplicates."""
    concatenated_stops = flatten(
        sort_array(collect_list(struct(*order_columns, "stops")))["stops"]
    )
    return (
        segments.groupBy(*keys)
        .agg(
            array_compact(concatenated_stops).alias("stops"),
            F.sum("versions").alias("versions"),
            F.min("first_epoch").alias("first_epoch"),
            F.max("last_epoch").alias("last_epoch"),
        )
        .withColumn(
            "stops",
            F.filter(
                "stops", lambda stop, index: ~stop.eqNullSafe(get("stops", index - 1))
            ),
        )
    )


def get_delivery_stops(history: DataFrame) -> DataFrame:
    """Return one row per delivery path stop, numbered from 1, with the associated hold."""
    timeline = _build_item_timeline(history)
    previous_location = col("came_from")
    new_stops = [
        nullif(col(SOURCE_COLUMN), previous_location),
        nullif(col(PICKUP_COLUMN), coalesce(SOURCE_COLUMN, previous_location)),
    ]
    stop_no = (col("stops_before") + col("position") + 1).alias("stop_no")
    return (
        _get_filled_holds(history)
        .transform(
            timeline.with_previous, "came_from", coalesce(PICKUP_COLUMN, SOURCE_COLUMN)
        )
        .withColumn("reached", array_compact(array(*new_stops)))
        .transform(timeline.with_total_before, "stops_before", size("reached"))
        .select("*", posexplode("reached").alias("position", "code"))
        .select("record_id", stop_no, "code", "hold_id", "modified_epoch")
    )


def infer_return_legs(history: DataFrame) -> DataFrame:
    """Infer and summarize unlogged legs from an item's pickup location to its next hold's source location."""
    legs = (
        _build_item_timeline(history)
        .with_previous(
            _get_filled_holds(history),
            "previous",
            struct("hold_id", PICKUP_COLUMN, "modified_epoch"),
        )
        .where(col("previous.hold_id") != col("hold_id"))
        .select(
            col("previous")[PICKUP_COLUMN].alias("from_code"),
            col(SOURCE_COLUMN).alias("to_code"),
            "record_id",
            (col("modified_epoch") - col("previous.modified_epoch")).alias(
                "gap_seconds"
            ),
        )
    )
    return (
        filter_not_null(legs, "from_code", "to_code")
        .groupBy("from_code", "to_code")
        .agg(
            count("*").alias("legs"),
            count_distinct("record_id").alias("distinct_items"),
            (avg("gap_seconds") / SECONDS_PER_DAY).alias("mean_gap_days"),
        )
    )


def get_location_at_request(history: DataFrame) -> DataFrame:
    """For each filled hold, return its item's last location logged under another hold, as of placement time.

    Requests and observations are unioned into one timeline per item to avoid a pairwise join. Two
    observations are forward-filled: the latest, and the latest from a different hold than that one.
    The as-of match for any request is one of these two.
    """
    versions = filter_not_null(timestamped_versions(history), "record_id")
    timeline = Timeline(
        _union_item_events(versions, versions),
        ["record_id"],
        ["epoch", "is_request", "hash_row"],
    )
    is_observation = ~col("is_request")
    follows_other_hold = col("latest.hold_id") != col("hold_id")
    as_of_match = when(
        col("is_dated"), when(follows_other_hold, col("latest")).otherwise(col("other"))
    )
    return (
        _union_item_events(versions, _get_filled_holds(history))
        .transform(
            timeline.with_previous,
            "latest",
            when(is_observation, struct("hold_id", PICKUP_COLUMN, "epoch")),
        )
        .transform(
            timeline.with_previous,
            "other",
            when(is_observation & follows_other_hold, col("latest")),
        )
        .where("is_request")
        .select(
            "hash_row",
            "hold_id",
            "record_id",
            as_of_match["hold_id"].alias("previous_hold_id"),
            as_of_match[PICKUP_COLUMN].alias("previous_location_code"),
            as_of_match["epoch"].alias("previous_epoch"),
        )
    )


def _union_item_events(observations: DataFrame, requests: DataFrame) -> DataFrame:
    """Union item events, setting `epoch` to the logged time for observations and the placement time for requests."""

    def to_events(
        versions: DataFrame, epoch: Column, is_request: bool, extra_column: Column
    ) -> DataFrame:
        request_flag = lit(is_request).alias("is_request")
        return versions.select(
            "record_id",
            epoch.alias("epoch"),
            request_flag,
            "hash_row",
            "hold_id",
            extra_column,
        )

    # A request without a placement time is never matched, so its position in the timeline does not matter.
    request_epoch = coalesce("placed_epoch", "modified_epoch")
    has_placed_epoch = col("placed_epoch").isNotNull()
    return to_events(
        observations, col("modified_epoch"), False, col(PICKUP_COLUMN)
    ).unionByName(
        to_events(requests, request_epoch, True, has_placed_epoch.alias("is_dated")),
        allowMissingColumns=True,
    )


def _build_item_timeline(history: DataFrame) -> Timeline:
    return Timeline(history, ["record_id"])


def _get_filled_holds(history: DataFrame) -> DataFrame:
    """Return the latest versions of item-level holds with a non-null `record_id`."""
    return filter_not_null(latest_versions(history).where(is_item()), "record_id")
