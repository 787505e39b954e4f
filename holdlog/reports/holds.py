"""Reports on individual holds: current state, point-in-time state and changes between versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from holdlog.functions.clock import format_local_time
from holdlog.functions.holds import days_waited, row_fingerprint, record_number
from holdlog.operators.joins import join_by_key
from holdlog.operators.locations import with_location_name
from holdlog.operators.polls import hold_poll_window, ready_observations
from holdlog.operators.routes import PICKUP_COLUMN, ROUTE_COLUMNS
from holdlog.operators.snapshot import GROUP_CODE_COLUMN
from holdlog.operators.timeline import Timeline
from holdlog.operators.versions import (
    keep_first_per_key,
    latest_versions,
    timestamped_versions,
    filter_not_null,
)
from holdlog.storage.workspace import checkpoint, materialize

# Hold ids are reused, so a request is identified by the composite key of hold id and placement time.
REQUEST_KEY = ("hold_id", "placed_epoch")

TRACKED_FIELDS = (
    "record_id",
    "status",
    "pickup_location_code",
    "s_location_code",
    "item_location_code",
    "expires_epoch",
    "is_frozen",
    "delay_days",
    "note",
    "patron_records_display_order",
    "records_display_order",
)

_GROUP_NAME = "checkin_statistics_group_name"


def current_holds(history: DataFrame, zone: str) -> DataFrame:
    """Return each hold's latest version with its route, local times and days waited."""
    record_num = record_number().alias("record_num")
    return latest_versions(history).select(
        "hash_row", "hold_id", record_num, *ROUTE_COLUMNS, *_build_time_columns(zone)
    )


def get_hold_details(history: DataFrame, zone: str) -> DataFrame:
    """Return the staff listing: each hold's latest version with its item location and check-in terminal."""
    record_num = record_number().alias("record_num")
    location_columns = ["item_location_code", _GROUP_NAME, PICKUP_COLUMN]
    return latest_versions(history).select(
        "hold_id", record_num, *location_columns, *_build_time_columns(zone)
    )


def _build_time_columns(zone: str) -> list[Column]:
    return [
        format_local_time(col("placed_epoch"), zone).alias("placed_datetime"),
        format_local_time(col("modified_epoch"), zone).alias("modified_datetime"),
        days_waited().alias("days_from_placed"),
    ]


def state_as_of(history: DataFrame, as_of_epoch: int) -> DataFrame:
    """Return the versions that were current at `as_of_epoch`, with the time each was superseded."""
    versions = timestamped_versions(history)
    modified_epoch = col("modified_epoch")
    is_known = modified_epoch <= as_of_epoch
    changed_holds = (
        versions.groupBy("hold_id")
        .agg(
            F.min(modified_epoch).alias("first_epoch"),
            F.max(when(is_known, modified_epoch)).alias("newest_epoch"),
            F.min(when(~is_known, modified_epoch)).alias("superseded_epoch"),
        )
        .where(col("first_epoch") < coalesce("superseded_epoch", "newest_epoch"))
    )
    return (
        join_by_key(versions.where(is_known), changed_holds, ["hold_id"], "left")
        .where(modified_epoch == coalesce("newest_epoch", modified_epoch))
        .select(
            "hash_row",
            "hold_id",
            "record_id",
            "status",
            "item_location_code",
            *ROUTE_COLUMNS,
            modified_epoch,
            "superseded_epoch"
        )
    )


def compute_version_intervals(history: DataFrame) -> DataFrame:
    """Compute each version's half-open validity interval (SCD Type 2). Tied versions share an interval.

    Intervals are derived from each hold's distinct timestamps, which are split across tasks even for a hot key.
    Most holds have a single timestamp, so only the intervals of holds with several are joined back.
    """
    versions = timestamped_versions(history).withColumnRenamed(
        "modified_epoch", "valid_from_epoch"
    )
    timestamps = versions.select(
        "hold_id",
        "valid_from_epoch",
        bitwise_not("valid_from_epoch").alias("newest_first"),
    )
    forward, backward = (
        Timeline(timestamps, ["hold_id"], [order_column])
        for order_column in ("valid_from_epoch", "newest_first")
    )
    is_current = col("valid_to_epoch").isNull()
    intervals = (
        forward.with_total_before(timestamps.distinct(), "earlier", lit(1))
        .transform(backward.with_previous, "valid_to_epoch", col("valid_from_epoch"))
        .where((col("earlier") > 0) | ~is_current)
        .withColumn("version_no", col("earlier").cast("int") + 1)
    )
    return (
        join_by_key(versions, intervals, ["hold_id", "valid_from_epoch"], "left")
        .withColumns(
            {"version_no": coalesce("version_no", lit(1)), "is_current": is_current}
        )
        .select(
            "hash_row",
            "hold_id",
            "version_no",
            "valid_from_epoch",
            "valid_to_epoch",
            "is_current",
            *ROUTE_COLUMNS
        )
    )


def detect_field_changes(history: DataFrame) -> DataFrame:
    """Return one row per tracked field that changed between consecutive versions of a request."""
    comparisons = [
        struct(
            lit(field).alias("field_name"),
            col("previous")[field].cast("string").alias("old_value"),
            col(field).cast("string").alias("new_value"),
        )
        for field in TRACKED_FIELDS
    ]
    return (
        Timeline(history, REQUEST_KEY)
        .with_previous(
            timestamped_versions(history), "previous", struct(*TRACKED_FIELDS)
        )
        .where(col("previous").isNotNull())
        .select("hash_row", "hold_id", "modified_epoch", inline(array(*comparisons)))
        .where(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "hash_row",
            "field_name",
            "hold_id",
            "modified_epoch",
            "old_value",
            "new_value",
        )
    )


def find_reused_ids(history: DataFrame) -> DataFrame:
    """Return one row per request for each reused hold id. `is_hidden` flags the requests that reports miss."""
    versions = filter_not_null(timestamped_versions(history), "placed_epoch")
    reused_ids = (
        versions.groupBy("hold_id")
        .agg(
            (F.min("placed_epoch") < F.max("placed_epoch")).alias("is_reused"),
            F.max("modified_epoch").alias("newest_epoch"),
        )
        .where("is_reused")
    )
    requests = checkpoint(
        join_by_key(versions, reused_ids, ["hold_id"], "inner")
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("versions"),
            F.min("modified_epoch").alias("first_modified_epoch"),
            F.max("modified_epoch").alias("last_modified_epoch"),
            (F.max("modified_epoch") < F.max("newest_epoch")).alias("is_hidden"),
        )
    )
    return (
        Timeline(requests, ["hold_id"], ["placed_epoch"])
        .with_total_before(requests, "earlier_uses", lit(1))
        .withColumn("use_no", (col("earlier_uses") + 1).cast("int"))
        .select(
            *REQUEST_KEY,
            "use_no",
            "versions",
            "first_modified_epoch",
            "last_modified_epoch",
            "is_hidden"
        )
    )


def add_group_names(
    history: DataFrame, groups: DataFrame, locations: DataFrame
) -> DataFrame:
    """Enrich each version with its check-in terminal name and that terminal's location name."""
    dedup_order = [asc_nulls_last("location_code"), asc_nulls_last("name")]
    deduplicated_groups = keep_first_per_key(
        filter_not_null(groups, "code"), ["code"], *dedup_order
    )
    terminals = deduplicated_groups.withColumnsRenamed(
        {"code": GROUP_CODE_COLUMN, "location_code": "group_location_code"}
    )
    # Materialize the lookup: Spark cannot tell that the join result is small and would otherwise shuffle the history.
    terminal_lookup = materialize(
        with_location_name(
            terminals, locations, "group_location_code", "group_location_name"
        )
    )
    return join_by_key(history, terminal_lookup, [GROUP_CODE_COLUMN], "left").select(
        "hash_row",
        "hold_id",
        GROUP_CODE_COLUMN,
        coalesce(_GROUP_NAME, "name").alias(_GROUP_NAME),
        "group_location_code",
        "group_location_name",
    )


def build_change_log_with_reversions(polls: DataFrame) -> DataFrame:
    """Build a change log from polls that preserves reversions, so states A, B, A produce three versions.

    The history is deduplicated by fingerprint, so it cannot show a hold reverting to an earlier state.
    """
    state_window = Window.partitionBy("hold_id", "hash_row").orderBy("run_epoch")
    return (
        ready_observations(
            polls, row_fingerprint().alias("hash_row"), "status", PICKUP_COLUMN
        )
        .withColumn("previous_hash", lag("hash_row").over(hold_poll_window()))
        .where(~col("hash_row").eqNullSafe(col("previous_hash")))
        .select(
            "hold_id",
            row_number().over(hold_poll_window()).alias("version_no"),
            col("run_epoch").alias("modified_epoch"),
            "hash_row",
            "status",
            PICKUP_COLUMN,
            (row_number().over(state_window) > 1).alias("is_reversion"),
        )
    )
