"""Occupancy and dwell time reports for the pickup shelves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
    zeroifnull,
)

from holdlog.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    epoch_seconds,
    micros_after,
)
from holdlog.functions.holds import row_fingerprint, is_ready, record_number
from holdlog.functions.numbers import integer_divide
from holdlog.operators.distributions import summarize
from holdlog.operators.hot_keys import get_shuffle_partitions
from holdlog.operators.joins import semi_join, join_by_key
from holdlog.operators.polls import (
    hold_poll_window,
    finished_polls,
    ready_poll_rows,
    poll_calendar,
    ready_observations,
    compute_ready_intervals,
)
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.versions import filter_not_null
from holdlog.reports.holds import REQUEST_KEY
from holdlog.storage.workspace import materialize


def poll_differences(polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the holds that 'arrived', 'changed' or 'left' between consecutive finished polls."""
    observations = (
        ready_observations(polls, row_fingerprint().alias("hash_row"), PICKUP_COLUMN)
        .transform(join_by_key, poll_calendar(runs), ["run_epoch"], "inner")
        .withColumns(
            {
                "was_there": lag("poll_no")
                .over(hold_poll_window())
                .eqNullSafe(col("poll_no") - 1),
                "stays_on": lead("poll_no")
                .over(hold_poll_window())
                .eqNullSafe(col("poll_no") + 1),
                "old_hash": lag("hash_row").over(hold_poll_window()),
                "old_pickup": lag(PICKUP_COLUMN).over(hold_poll_window()),
            }
        )
    )
    in_previous_poll = col("was_there")
    current_poll_diff = _build_diff_struct(
        change_type=when(~in_previous_poll, "arrived").when(
            col("old_hash") != col("hash_row"), "changed"
        ),
        between=("previous_run_epoch", "run_epoch"),
        pickups=(when(in_previous_poll, col("old_pickup")), col(PICKUP_COLUMN)),
    )
    next_poll_diff = _build_diff_struct(
        change_type=when(~col("stays_on"), "left"),
        between=("run_epoch", "next_run_epoch"),
        pickups=(col(PICKUP_COLUMN), lit(None)),
    )
    diffs = observations.select(
        "hold_id", inline(array(current_poll_diff, next_poll_diff))
    )
    return filter_not_null(
        diffs, "change_type", "previous_run_epoch", "run_epoch"
    ).select(
        "run_epoch",
        "hold_id",
        "change_type",
        "previous_run_epoch",
        "old_pickup_code",
        "new_pickup_code",
    )


def _build_diff_struct(
    change_type: Column, between: tuple[str, str], pickups: tuple[Column, Column]
) -> Column:
    return struct(
        change_type.alias("change_type"),
        col(between[0]).alias("previous_run_epoch"),
        col(between[1]).alias("run_epoch"),
        pickups[0].alias("old_pickup_code"),
        pickups[1].alias("new_pickup_code"),
    )


def compute_shelf_stays(polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each hold's continuous intervals on the shelf. A hold that leaves and returns starts a new one."""
    interval_columns = ["first_seen_epoch", "last_seen_epoch", "polls", "deleted_epoch"]
    return compute_ready_intervals(
        ready_observations(polls, PICKUP_COLUMN), poll_calendar(runs)
    ).select(
        "hold_id", "stay_no", *interval_columns, col("last_pickup").alias(PICKUP_COLUMN)
    )


def summarize_shelf_time(polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize dwell time per shelf, excluding intervals open at the first poll because their start is unknown."""
    first_poll_epoch = finished_polls(runs).agg(F.min("run_epoch")).scalar()
    intervals = compute_ready_intervals(
        ready_observations(polls, PICKUP_COLUMN), poll_calendar(runs)
    )
    with_known_start = intervals.where(col("first_seen_epoch") > first_poll_epoch)
    return summarize(
        with_known_start,
        ["first_pickup"],
        col("deleted_epoch") - col("first_seen_epoch"),
    ).select(
        col("first_pickup").alias(PICKUP_COLUMN),
        col("present").alias("closed_stays"),
        col("missing").alias("open_stays"),
        *(col(name).alias(f"{name}_seconds") for name in ("median", "p90", "mean")),
    )


def compute_occupancy(polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Count holds, expired holds and distinct patrons per shelf and finished poll, including empty shelves."""
    is_expired = micros_after(col("expires_gmt"), col("run_epoch")) < 0
    shelf_counts = materialize(
        ready_observations(
            ready_poll_rows(polls, runs),
            PICKUP_COLUMN,
            "patron_record_id",
            is_expired.alias("is_expired"),
        )
        .groupBy("run_epoch", PICKUP_COLUMN)
        .agg(
            count("*").alias("on_shelf"),
            count_if("is_expired").alias("expired"),
            count_distinct("patron_record_id").alias("patrons"),
        )
    )
    # Cross join polls and shelves by hashing the polls into buckets and replicating each shelf to every bucket.
    num_buckets = get_shuffle_partitions(polls)
    bucketed_polls = finished_polls(runs).withColumn(
        "lane", pmod(F.hash("run_epoch"), lit(num_buckets))
    )
    shelves = (
        shelf_counts.select(PICKUP_COLUMN)
        .distinct()
        .withColumn("lane", explode(sequence(lit(0), lit(num_buckets - 1))))
    )
    poll_shelf_grid = (
        bucketed_polls.repartition(num_buckets, "lane")
        .join(shelves.hint("shuffle_hash"), "lane")
        .drop("lane")
    )
    return (
        shelf_counts.unionByName(poll_shelf_grid, allowMissingColumns=True)
        .groupBy("run_epoch", PICKUP_COLUMN)
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("on_shelf", "expired", "patrons")
            )
        )
    )


def find_expired_holds(
    holds: DataFrame,
    records: DataFrame,
    locations: DataFrame,
    history: DataFrame,
    run_epoch: int,
) -> DataFrame:
    """Return the expired ready holds to clear from the shelves, with pickup location and first-seen time."""
    micros_overdue = -micros_after(col("expires_gmt"), lit(run_epoch))
    expired = holds.where(
        is_ready() & (col("expires_gmt") < timestamp_seconds(lit(run_epoch)))
    ).select(
        col("id").alias("hold_id"),
        "record_id",
        PICKUP_COLUMN,
        epoch_seconds(col("placed_gmt")).alias("placed_epoch"),
        integer_divide(micros_overdue, SECONDS_PER_DAY * MICROS_PER_SECOND).alias(
            "days_overdue"
        ),
    )
    expired_history = semi_join(history, expired.select(*REQUEST_KEY))
    first_seen = expired_history.groupBy(*REQUEST_KEY).agg(
        F.min("modified_epoch").alias("first_seen_epoch")
    )
    record_numbers = records.select(
        col("id").alias("record_id"), record_number().alias("record_num")
    )
    return (
        join_by_key(
            expired,
            locations.select("code", "name").toDF(PICKUP_COLUMN, "pickup_name"),
            [PICKUP_COLUMN],
            "left",
        )
        .transform(
            join_by_key, record_numbers, ["record_id"], "left", typical_rows=expired
        )
        .transform(join_by_key, first_seen, REQUEST_KEY, "left", typical_rows=expired)
        .select(
            "hold_id",
            "record_num",
            PICKUP_COLUMN,
            "pickup_name",
            "days_overdue",
            "first_seen_epoch",
        )
    )
