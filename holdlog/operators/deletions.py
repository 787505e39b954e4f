"""Detect when logged holds left the pickup shelf."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, desc, isnotnull, lit, when

from holdlog.functions.holds import is_ready
from holdlog.operators.joins import join_by_key
from holdlog.operators.polls import finished_polls, ready_poll_rows, poll_calendar
from holdlog.operators.versions import timestamped_versions, filter_not_null


def find_departed_holds(
    history: DataFrame, holds: DataFrame, run_epoch: int
) -> DataFrame:
    """Return logged holds that are not yet marked deleted and are no longer ready in the source."""
    open_holds = (
        filter_not_null(history, "hold_id")
        .groupBy("hold_id")
        .agg(
            F.max("modified_epoch").alias("last_modified_epoch"),
            bool_and(col("is_deleted") == 0).alias("is_open"),
        )
        .where("is_open")
    )
    return (
        open_holds.join(holds, col("id") == col("hold_id"), "left")
        .where(~is_ready().eqNullSafe(True))
        .select(
            "hold_id",
            when(col("id").isNull(), "removed")
            .otherwise("status_changed")
            .alias("reason"),
            "last_modified_epoch",
            lit(1).alias("is_deleted"),
            lit(run_epoch).cast("bigint").alias("deleted_epoch"),
        )
    )


def build_deletion_markers(
    history: DataFrame, polls: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the latest versions of departed holds marked as deleted, skipping those already marked.

    The deletion time is the first finished poll after the hold was last seen ready. If it was never
    seen ready, the earliest finished poll is used.
    """
    next_polls = poll_calendar(runs).select(
        col("run_epoch").alias("last_seen_epoch"), "next_run_epoch"
    )
    first_poll_epoch = finished_polls(runs).agg(F.min("run_epoch")).scalar()
    deleted_epoch = when(col("last_seen_epoch").isNull(), first_poll_epoch).otherwise(
        col("next_run_epoch")
    )
    departures = join_by_key(
        _changed_or_polled(history, polls, runs),
        next_polls,
        ["last_seen_epoch"],
        "left",
    )
    return (
        join_by_key(
            timestamped_versions(history).where(col("is_deleted") == 0),
            departures,
            ["hold_id"],
            "left",
        )
        .where(
            (col("modified_epoch") == coalesce("newest_epoch", "modified_epoch"))
            & deleted_epoch.isNotNull()
        )
        .withColumns({"is_deleted": lit(1), "deleted_epoch": deleted_epoch})
        .select(*history.columns)
    )


def compute_shelf_events(
    on_shelf_ids: DataFrame,
    logged_ids: DataFrame,
    ready_rows: DataFrame,
    runs: DataFrame,
) -> DataFrame:
    """Return one row per hold that arrives on or leaves the shelf during `runs`, based on their `ready_rows`.

    `on_shelf_ids` are the holds previously on the shelf and `logged_ids` those logged since. `shown_epoch` is
    the last run that saw the hold and `deleted_epoch` the first finished run after that. Either may be null.
    """
    finished_run_epoch = when(col("finished_epoch").isNotNull(), col("run_epoch"))
    later_runs_window = Window.orderBy(desc("run_epoch")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    deletion_epochs = runs.select(
        col("run_epoch").alias("shown_epoch"),
        F.min(finished_run_epoch).over(later_runs_window).alias("deleted_epoch"),
    )
    unseen_fallback = runs.agg(lit(None).cast("bigint"), F.min(finished_run_epoch))
    observations = ready_rows.select(col("id").alias("hold_id"), "run_epoch")
    holds = (
        on_shelf_ids.withColumn("was_on_shelf", lit(True))
        .unionByName(logged_ids, allowMissingColumns=True)
        .unionByName(observations, allowMissingColumns=True)
        .groupBy("hold_id")
        .agg(
            F.max("run_epoch").alias("shown_epoch"),
            F.max("was_on_shelf").alias("was_on_shelf"),
        )
    )
    events = join_by_key(
        holds, deletion_epochs.union(unseen_fallback), ["shown_epoch"], "inner"
    )
    return events.where(
        col("was_on_shelf").isNull() | col("deleted_epoch").isNotNull()
    ).drop("was_on_shelf")


def with_active_deletions(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Mark versions with their hold's earliest deletion since it was last seen, preserving existing markers."""
    last_seen = events.groupBy("hold_id").agg(
        F.max("shown_epoch").alias("last_shown_epoch")
    )
    is_superseded = col("deleted_epoch") < col("last_shown_epoch")
    active_deletions = join_by_key(
        filter_not_null(events, "deleted_epoch"),
        last_seen,
        ["hold_id"],
        "left_anti",
        is_superseded,
    )
    earliest_deletions = active_deletions.groupBy("hold_id").agg(
        F.min("deleted_epoch").alias("left_epoch")
    )
    is_already_deleted = col("is_deleted") != 0
    deletion_columns = {
        "is_deleted": when(is_already_deleted, col("is_deleted")).otherwise(
            isnotnull("left_epoch").cast("int")
        ),
        "deleted_epoch": when(is_already_deleted, col("deleted_epoch")).otherwise(
            col("left_epoch")
        ),
    }
    return (
        join_by_key(versions, earliest_deletions, ["hold_id"], "left")
        .withColumns(deletion_columns)
        .select(*versions.columns)
    )


def _changed_or_polled(
    history: DataFrame, polls: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return `newest_epoch` and `last_seen_epoch` for the few holds that have multiple timestamps or were polled."""
    timestamps = timestamped_versions(history).select("hold_id", "modified_epoch")
    observations = ready_poll_rows(polls, runs).select(
        col("id").alias("hold_id"), "run_epoch"
    )
    return (
        timestamps.unionByName(observations, allowMissingColumns=True)
        .groupBy("hold_id")
        .agg(
            F.min("modified_epoch").alias("oldest_epoch"),
            F.max("modified_epoch").alias("newest_epoch"),
            F.max("run_epoch").alias("last_seen_epoch"),
        )
        .where(
            (col("oldest_epoch") < col("newest_epoch"))
            | col("last_seen_epoch").isNotNull()
        )
    )
