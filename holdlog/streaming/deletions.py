"""Maintain a table of when holds left and returned to the shelf, from a stream of polls.

A deletion is inferred from a hold's absence in a poll, so late data can invalidate it. Each micro-batch
therefore recomputes the affected range of polls and leaves older deletions unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from holdlog.operators.polls import (
    finished_polls,
    poll_calendar,
    ready_observations,
    compute_ready_intervals,
)
from holdlog.operators.routes import PICKUP_COLUMN
from holdlog.operators.versions import filter_not_null
from holdlog.schemas import (
    BIGINT,
    POLL_RUNS,
    POLLS,
    STRING,
    build_schema,
    select_fields,
)
from holdlog.storage.keyed import KeyedTable
from holdlog.storage.table import Table, read_table
from holdlog.streaming.runner import FIVE_MINUTES, read_inbox, start_batch_query

INPUT = select_fields(POLLS, "run_epoch", "id", "status", PICKUP_COLUMN)

_SIGHTINGS = build_schema(hold_id=BIGINT, run_epoch=BIGINT, pickup_location_code=STRING)
_DELETIONS = build_schema(
    hold_id=BIGINT,
    deleted_epoch=BIGINT,
    last_seen_epoch=BIGINT,
    pickup_location_code=STRING,
    reopened_epoch=BIGINT,
)


def start(
    spark: SparkSession,
    inbox: str,
    folder: str,
    runs_path: str,
    interval_seconds: int | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Start a query that detects deletions from the polls in `inbox`. Each micro-batch reloads the runs table."""
    observations = Table(spark, f"{folder}/sightings", _SIGHTINGS)
    known_runs = Table(spark, f"{folder}/finished_runs", POLL_RUNS)
    deletions = _open_deletions_table(spark, folder)

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        observations.append_batch(ready_observations(polls, PICKUP_COLUMN), batch_id)
        finished_runs = filter_not_null(
            read_table(spark, runs_path, POLL_RUNS), "finished_epoch"
        )
        known_runs.append_batch(
            finished_runs.join(known_runs.read(), "run_epoch", "left_anti"), batch_id
        )
        affected_runs = [
            table.read_last_write().select("run_epoch")
            for table in (observations, known_runs)
        ]
        start_epoch = _find_recompute_start(
            affected_runs[0].union(affected_runs[1]), known_runs.read()
        )
        if start_epoch is None:
            return
        recent = observations.read().where(col("run_epoch") >= start_epoch)
        existing = deletions.look_up(recent.select("hold_id"), before=batch_id)
        deletions.upsert(
            _recompute_deletions(existing, recent, known_runs.read(), start_epoch),
            batch_id,
            is_removal=col("is_withdrawn"),
        )

    return start_batch_query(
        read_inbox(spark, inbox, INPUT), process_batch, folder, interval_seconds
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per deletion, with `reopened_epoch` set if the hold has since reappeared."""
    return _open_deletions_table(spark, folder).read()


def _find_recompute_start(affected_runs: DataFrame, runs: DataFrame) -> int | None:
    """Return the epoch of the last finished poll before all affected runs, or else the earliest affected epoch."""
    (min_affected_epoch,) = affected_runs.agg(F.min("run_epoch")).first()
    if min_affected_epoch is None:
        return None
    (previous_epoch,) = (
        finished_polls(runs)
        .where(col("run_epoch") < min_affected_epoch)
        .agg(F.max("run_epoch"))
        .first()
    )
    return min_affected_epoch if previous_epoch is None else previous_epoch


def _recompute_deletions(
    existing: DataFrame, recent: DataFrame, runs: DataFrame, start_epoch: int
) -> DataFrame:
    """Return deletions derived from the `recent` observations since `start_epoch`, plus existing ones to retract."""
    # A hold that was absent at `start_epoch` may have reappeared. Reconstruct its last observation
    # from the deletion record to avoid scanning older observations.
    absent = existing.where(
        (col("last_seen_epoch") < start_epoch)
        & ~(col("reopened_epoch") < start_epoch).eqNullSafe(True)
    )
    last_observations = absent.select(
        "hold_id", col("last_seen_epoch").alias("run_epoch"), PICKUP_COLUMN
    )
    closed_intervals = filter_not_null(
        compute_ready_intervals(
            recent.unionByName(last_observations).distinct(), poll_calendar(runs)
        ),
        "deleted_epoch",
    )
    deletions = closed_intervals.withColumnRenamed("last_pickup", PICKUP_COLUMN).select(
        *_DELETIONS.names
    )
    retractions = existing.where(col("last_seen_epoch") >= start_epoch).withColumn(
        "is_withdrawn", lit(True)
    )
    return deletions.withColumn("is_withdrawn", lit(False)).unionByName(retractions)


def _open_deletions_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/deletions", _DELETIONS, ["hold_id", "last_seen_epoch"]
    )
