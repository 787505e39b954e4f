"""Combined refresh and deletion tracking: each run appends new versions and records which holds left or returned.

Deletions are stored in a separate table, so they never require rewriting the history. The job also maintains
a small state table of holds believed to be on a shelf, so each run only diffs the source against that table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdlog.functions.holds import is_ready
from holdlog.jobs.refresh import log_polls
from holdlog.jobs.runlog import logged_run
from holdlog.operators.deletions import compute_shelf_events, with_active_deletions
from holdlog.operators.versions import latest_versions, filter_not_null
from holdlog.schemas import BIGINT, POLL_RUNS, build_schema
from holdlog.sources.dataset import Dataset
from holdlog.storage.history import HistoryTable
from holdlog.storage.keyed import KeyedTable
from holdlog.storage.table import Table
from holdlog.storage.workspace import materialize, temporary_work

_EVENTS_SCHEMA = build_schema(hold_id=BIGINT, shown_epoch=BIGINT, deleted_epoch=BIGINT)
_PROGRESS_SCHEMA = build_schema(run_epoch=BIGINT, history_version=BIGINT)


def refresh_and_track(
    source: Dataset, history_path: str, folder: str, run_epoch: int
) -> None:
    """Process the current snapshot of the source's holds as one finished run with timestamp `run_epoch`."""
    epoch_col = lit(run_epoch).cast("bigint")
    run = (
        source.spark.range(1, numPartitions=1)
        .select(epoch_col, epoch_col)
        .toDF(*POLL_RUNS.names)
    )
    track_polls(
        source.holds.withColumn("run_epoch", epoch_col),
        run,
        source,
        history_path,
        folder,
    )


@logged_run("refresh with deletions")
@temporary_work()
def track_polls(
    polls: DataFrame, runs: DataFrame, source: Dataset, history_path: str, folder: str
) -> None:
    """Process the runs in `polls` and `runs` that are newer than the checkpoint in `folder`.

    Any run in which a hold is ready clears its deletion. A finished run marks every other logged hold as
    deleted. All runs are processed in one pass, with the same result as processing them one at a time. The
    checkpoint is written last and the earlier steps are idempotent, so an interrupted job can simply be retried.
    """
    spark = source.spark
    epoch_col = col("run_epoch")
    history = HistoryTable(spark, history_path)
    progress = Table(spark, f"{folder}/progress", _PROGRESS_SCHEMA)
    last_run_epoch, last_history_version = (
        progress.read().agg(F.max("run_epoch"), F.max("history_version")).first()
    )
    if last_run_epoch is not None:
        polls = polls.where(epoch_col > last_run_epoch)
        runs = runs.where(epoch_col > last_run_epoch)
    runs = polls.select(epoch_col).unionByName(runs, allowMissingColumns=True)
    runs = materialize(
        runs.groupBy(epoch_col).agg(F.max("finished_epoch").alias("finished_epoch"))
    )
    if runs.isEmpty():
        return
    log_polls(polls, source, history)

    events = _events_table(spark, folder)
    on_shelf = KeyedTable(spark, f"{folder}/on_shelf", _EVENTS_SCHEMA, ["hold_id"])
    _upsert_latest_events(events, on_shelf)
    logged_ids = filter_not_null(
        history.read_after(last_history_version), "hold_id"
    ).select("hold_id")
    new_events = materialize(
        compute_shelf_events(
            on_shelf.read().select("hold_id"), logged_ids, polls.where(is_ready()), runs
        )
    )
    if not new_events.isEmpty():
        events.append_batch(new_events, events.next_version)
        _upsert_latest_events(events, on_shelf)
    checkpoint = runs.agg(F.max(epoch_col), lit(history.version).cast("bigint")).toDF(
        *_PROGRESS_SCHEMA.names
    )
    progress.append_batch(checkpoint, progress.next_version)


def current_holds_with_deletions(history: DataFrame, folder: str) -> DataFrame:
    """Return each hold's latest versions, with `is_deleted` and `deleted_epoch` as tracked in `folder`."""
    return with_active_deletions(
        latest_versions(history), _events_table(history.sparkSession, folder).read()
    )


def _events_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/events", _EVENTS_SCHEMA)


def _upsert_latest_events(events: Table, on_shelf: KeyedTable) -> None:
    if events.version is not None:
        on_shelf.upsert(
            events.read_last_write(),
            events.version,
            is_removal=col("deleted_epoch").isNotNull(),
        )
