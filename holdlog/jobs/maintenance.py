"""Maintenance jobs for the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdlog.functions.clock import SECONDS_PER_DAY
from holdlog.jobs.runlog import log, logged_run
from holdlog.operators.deletions import build_deletion_markers, find_departed_holds
from holdlog.operators.joins import join_by_key
from holdlog.schemas import HISTORY
from holdlog.storage.fingerprints import FingerprintIndex
from holdlog.storage.history import HistoryTable
from holdlog.storage.table import Table
from holdlog.storage.workspace import temporary_work

PII_COLUMNS = ("patron_record_id", "patron_record_num", "note")


@logged_run("compaction")
def compact_history(spark: SparkSession, history_path: str, zone: str) -> DataFrame:
    """Compact the history into fewer files, partitioned by ISO week, and return it with each row's week.

    Previously compacted data is not rewritten. Only its fingerprints are read, to build the Bloom filter
    that lets later refreshes skip that scan. Refreshes can run concurrently.
    """
    history = HistoryTable.existing(spark, history_path)
    history.arrange_loose_writes(zone)
    FingerprintIndex(history).summarize()
    return history.read_by_week(zone)


@logged_run("deletion merge")
@temporary_work()
def merge_deletions(
    polls: DataFrame, runs: DataFrame, history_path: str, zone: str
) -> DataFrame:
    """Soft-delete holds that left the shelf according to the polls, and return the stored history.

    Affected rows are identified from four columns, and only the files containing them are rewritten.
    Existing partitioning by week is preserved.
    """
    history = HistoryTable.existing(polls.sparkSession, history_path)
    deletion_markers = build_deletion_markers(
        history.read_with_files(history.commits()), polls, runs
    )
    history.amend(
        deletion_markers.select("hash_row", "_file", "is_deleted", "deleted_epoch"),
        zone,
    )
    return history.read()


@logged_run("deletion check")
def record_deletions(
    history: DataFrame, holds: DataFrame, deletions_path: str, run_epoch: int
) -> DataFrame:
    """Append logged holds that are no longer ready to the deletions table, once per hold, and return the table."""
    departed = find_departed_holds(history, holds, run_epoch)
    deletions = Table(history.sparkSession, deletions_path, departed.schema)
    deletions.append(departed.join(deletions.read(), "hold_id", "left_anti"))
    return deletions.read()


@logged_run("erasure")
@temporary_work()
def erase_patron_data(
    holds: DataFrame, history_path: str, run_epoch: int, retention_days: int, zone: str
) -> list[str]:
    """Null out `PII_COLUMNS` in versions that are past retention or have no timestamp, unless their ID is in `holds`.

    Fingerprints are preserved, so a refresh never re-ingests an erased version. Superseded files written by
    this process are deleted immediately, so no other job may use the history concurrently. Returns the
    superseded paths written by earlier runs: the erasure is only complete once their owner deletes them.
    """
    history = HistoryTable.existing(holds.sparkSession, history_path)
    modified_epoch = col("modified_epoch")
    is_expired = modified_epoch.isNull() | (
        modified_epoch < run_epoch - retention_days * SECONDS_PER_DAY
    )
    has_pii = " OR ".join(f"{name} IS NOT NULL" for name in PII_COLUMNS)
    expired = (
        history.read_with_files(history.commits()).where(is_expired).where(has_pii)
    )
    to_erase = join_by_key(
        expired,
        holds.select(col("id").alias("hold_id")).dropna(),
        ["hold_id"],
        "left_anti",
    )
    null_columns = [
        lit(None).cast(HISTORY[name].dataType).alias(name) for name in PII_COLUMNS
    ]
    history.amend(to_erase.select("hash_row", "_file", *null_columns), zone)
    if stale_paths := history.free_unused(retention_seconds=0):
        log.warning(
            "%d superseded paths of earlier runs may still hold erased values until you delete them",
            len(stale_paths),
        )
    return stale_paths
