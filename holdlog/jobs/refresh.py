"""Main ingestion job: append versions of ready holds that are not yet in the history."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdlog.jobs.runlog import log, logged_run
from holdlog.operators.snapshot import (
    build_history_rows,
    polled_versions,
    ready_versions,
)
from holdlog.sources.dataset import Catalog, Dataset
from holdlog.storage.fingerprints import FingerprintIndex
from holdlog.storage.history import HistoryTable
from holdlog.storage.workspace import materialize, temporary_work


def refresh_history(
    source: Dataset, history_path: str, run_epoch: int | None = None
) -> DataFrame:
    """Run one refresh with timestamp `run_epoch` (default: now) and return the stored history.

    The history is created on the first run. Each run is atomic and append-only, so a failed run can
    simply be retried. Nothing is committed if there are no new versions.
    """
    history = HistoryTable(source.spark, history_path)
    append_unseen(source, history, int(time.time()) if run_epoch is None else run_epoch)
    return history.read()


@logged_run("refresh")
@temporary_work()
def append_unseen(source: Dataset, history: HistoryTable, run_epoch: int) -> None:
    """Run a refresh against an already open history table."""
    history.create_if_missing()
    n_added = _append_new_versions(
        ready_versions(source.holds, lit(run_epoch), source.row_format),
        source.catalog,
        history,
    )
    log.info("%d new versions were stamped %d", n_added, run_epoch)


@temporary_work()
def log_polls(polls: DataFrame, source: Dataset, history: HistoryTable) -> None:
    """Run a refresh for every poll in a single idempotent pass.

    A late-arriving row may show that a logged version predates its stored timestamp. Files containing such
    versions are rewritten with the earlier timestamp. Only timestamps from an imported log are immutable.
    """
    history.create_if_missing()
    versions = materialize(polled_versions(polls, source.row_format))
    observations = versions.select(
        "hash_row", col("modified_epoch").alias("seen_epoch")
    )
    # Without late-arriving rows, this lower bound lets Parquet predicate pushdown skip every file.
    may_need_backdating = ~col("_imported") & (
        col("modified_epoch") > observations.agg(F.min("seen_epoch")).scalar()
    )
    candidates = history.read_with_files(history.commits()).where(may_need_backdating)
    to_backdate = candidates.join(observations, "hash_row").where(
        col("seen_epoch") < col("modified_epoch")
    )
    history.amend(
        to_backdate.select(
            "hash_row", "_file", col("seen_epoch").alias("modified_epoch")
        )
    )
    log.info(
        "%d new versions were polled",
        _append_new_versions(versions, source.catalog, history),
    )


@logged_run("history import")
def import_history(versions: DataFrame, history_path: str) -> None:
    """Bootstrap a history table from an existing log with one row per `hash_row`."""
    HistoryTable(versions.sparkSession, history_path).start_from(versions)


def _append_new_versions(
    versions: DataFrame, catalog: Catalog, history: HistoryTable
) -> int:
    """Append versions that are not yet in the history and return the number of rows added.

    Each step is materialized so that the next is planned with accurate size statistics. The catalog join
    precedes the lookup in older history; otherwise a hold with no catalog record would trigger that lookup
    on every run.
    """
    index = FingerprintIndex(history)
    unconfirmed = materialize(index.unconfirmed(versions))
    if unconfirmed.isEmpty():
        return 0
    candidates = materialize(build_history_rows(unconfirmed, catalog))
    if candidates.isEmpty():
        return 0
    new_rows = index.unseen(candidates)
    if n_added := new_rows.count():
        history.append(new_rows)
    return n_added
