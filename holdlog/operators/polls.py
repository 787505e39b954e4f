"""Derive hold arrivals and departures from a series of polls.

Only a finished poll proves that a hold is absent, so incomplete polls are excluded. After
deduplication a hold has at most one row per poll, so every per-hold window partition is bounded
by the number of runs.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, max_by, min_by, row_number

from holdlog.functions.holds import is_ready
from holdlog.operators.joins import join_by_key
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.versions import filter_not_null


def finished_polls(runs: DataFrame) -> DataFrame:
    """Return the `run_epoch` of every finished run."""
    return filter_not_null(runs, "finished_epoch").select("run_epoch")


def ready_poll_rows(polls: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows for ready holds in finished polls, including duplicates."""
    return join_by_key(
        polls.where(is_ready()), finished_polls(runs), ["run_epoch"], "left_semi"
    )


def poll_calendar(runs: DataFrame) -> DataFrame:
    """Return the finished polls with a 1-based `poll_no`, `previous_run_epoch` and `next_run_epoch`.

    The window sorts in a single partition, but has only one value per run: about 105,000 a year at five-minute intervals.
    """
    run_window = Window.orderBy("run_epoch")
    return finished_polls(runs).withColumns(
        {
            "poll_no": row_number().over(run_window),
            "previous_run_epoch": lag("run_epoch").over(run_window),
            "next_run_epoch": lead("run_epoch").over(run_window),
        }
    )


def ready_observations(polls: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per poll and ready hold, with `hold_id`, `run_epoch` and the given `columns`."""
    return (
        polls.where(is_ready())
        .select(col("id").alias("hold_id"), "run_epoch", *columns)
        .distinct()
    )


def hold_poll_window() -> WindowSpec:
    """Return a window over each hold's observations, oldest first."""
    return Window.partitionBy("hold_id").orderBy("run_epoch")


def compute_ready_intervals(observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per maximal interval of consecutive finished polls in which a hold is ready.

    `deleted_epoch` is the first poll after the interval and `reopened_epoch` the start of the hold's next
    interval; either may be null. `first_pickup` and `last_pickup` are the pickup locations at its start and end.
    """
    # Gaps and islands: the cumulative number of polls without the hold is constant within an interval.
    polls_missed = col("poll_no") - row_number().over(hold_poll_window())
    interval_window = Window.partitionBy("hold_id").orderBy("first_seen_epoch")
    return (
        join_by_key(observations, calendar, ["run_epoch"], "inner")
        .withColumn("polls_missed", polls_missed)
        .groupBy("hold_id", "polls_missed")
        .agg(
            F.min("run_epoch").alias("first_seen_epoch"),
            F.max("run_epoch").alias("last_seen_epoch"),
            count("*").cast("int").alias("polls"),
            max_by("next_run_epoch", "run_epoch").alias("deleted_epoch"),
            min_by(PICKUP_COLUMN, "run_epoch").alias("first_pickup"),
            max_by(PICKUP_COLUMN, "run_epoch").alias("last_pickup"),
        )
        .withColumns(
            {
                "stay_no": row_number().over(interval_window),
                "reopened_epoch": lead("first_seen_epoch").over(interval_window),
            }
        )
        .drop("polls_missed")
    )
