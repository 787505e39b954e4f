"""Queries for source extraction and history table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdlog.functions.clock import epoch_seconds
from holdlog.functions.holds import row_fingerprint, request_key
from holdlog.jobs import cycle, derived, extract, maintenance, refresh, tracking
from holdlog.operators import snapshot
from holdlog.operators.routes import ROUTE_COLUMNS
from holdlog.plans.defaults import DEMO_SALT, PAGE_SIZE, RETENTION_DAYS, RUN_EPOCH, ZONE
from holdlog.sources.dataset import Dataset
from holdlog.storage.history import HistoryTable
from holdlog.storage.workspace import make_temp_path


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source hold's fingerprint, rollover-safe key and epochs as the history would store them."""
    placed_epoch = epoch_seconds(col("placed_gmt"))
    return Dataset(spark, data_dir).holds.select(
        col("id").alias("hold_id"),
        row_fingerprint().alias("hash_row"),
        request_key(placed_epoch, col("id")).alias("local_hold_id"),
        placed_epoch.alias("placed_epoch"),
        epoch_seconds(col("expires_gmt")).alias("expires_epoch"),
    )


def ready_snapshot(
    spark: SparkSession, data_dir: str, run_epoch: int = RUN_EPOCH
) -> DataFrame:
    """Return all ready holds enriched with record, patron, item and source location data."""
    data = Dataset(spark, data_dir)
    return snapshot.ready_snapshot(data.holds, data.catalog, run_epoch)


def refresh_preview(
    spark: SparkSession, data_dir: str, run_epoch: int = RUN_EPOCH
) -> DataFrame:
    """Return the rows that a refresh would insert, without writing anything."""
    data = Dataset(spark, data_dir)
    return snapshot.new_history_rows(data.holds, data.catalog, data.history, run_epoch)


def refresh_history(
    spark: SparkSession, data_dir: str, run_epoch: int = RUN_EPOCH
) -> DataFrame:
    """Run one refresh on a copy of the history and return the result."""
    data = Dataset(spark, data_dir)
    return refresh.refresh_history(data, create_history_copy(data), run_epoch)


def refresh_and_report(
    spark: SparkSession, data_dir: str, run_epoch: int = RUN_EPOCH
) -> DataFrame:
    """Reload the locations, refresh a copy of the history and return route counts by location name."""
    data = Dataset(spark, data_dir)
    work_dir = make_temp_path(spark, "cycle")
    return cycle.refresh_and_report(
        data,
        data.location_lines,
        create_history_copy(data),
        f"{work_dir}/locations",
        f"{work_dir}/export",
        run_epoch,
    )


def detect_deletions(
    spark: SparkSession, data_dir: str, run_epoch: int = RUN_EPOCH
) -> DataFrame:
    """Find logged holds that are no longer ready in the source and record them as deletions."""
    data = Dataset(spark, data_dir)
    return maintenance.record_deletions(
        data.history, data.holds, make_temp_path(spark, "deletions"), run_epoch
    )


def merge_deletions_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deletion timestamps derived from the polls into a copy of the history."""
    data = Dataset(spark, data_dir)
    return maintenance.merge_deletions(
        data.polls, data.runs, create_history_copy(data), ZONE
    )


def refresh_and_track_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived polls on a copy of the history and return current holds with deletion timestamps."""
    data = Dataset(spark, data_dir)
    folder = make_temp_path(spark, "tracking")
    history_path = create_history_copy(data)
    # Write only the versions first, to simulate a job interrupted before it records the deletions.
    refresh.log_polls(data.polls, data, HistoryTable(spark, history_path))
    tracking.track_polls(data.polls, data.runs, data, history_path, folder)
    return tracked_holds(spark, history_path, folder)


def erase_old_patron_data(
    spark: SparkSession,
    data_dir: str,
    run_epoch: int = RUN_EPOCH,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Return a copy of the history with patron data and notes erased from closed holds past the retention period."""
    data = Dataset(spark, data_dir)
    history_path = create_history_copy(data)
    maintenance.erase_patron_data(
        data.holds, history_path, run_epoch, retention_days, ZONE
    )
    return HistoryTable(spark, history_path).read()


def paged_source_extract(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Extract the source holds to staging in pages of bounded size."""
    return extract.stage_in_pages(
        Dataset(spark, data_dir).holds, make_temp_path(spark, "staging"), page_size
    )


def rebuild_log_with_reversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the log from the polls, including changes that revert a hold to an earlier state."""
    return derived.rebuild_log(
        Dataset(spark, data_dir).polls, make_temp_path(spark, "rebuilt-log")
    )


def pseudonymize_history(
    spark: SparkSession, data_dir: str, salt: str = DEMO_SALT
) -> DataFrame:
    """Return a copy of the history with pseudonymized IDs."""
    return derived.publish_pseudonymous_copy(
        Dataset(spark, data_dir).history, make_temp_path(spark, "public"), salt
    )


def seen_version_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag polled versions that may already be logged, using a compact persisted summary of the history."""
    data = Dataset(spark, data_dir)
    summary_path = make_temp_path(spark, "summary")
    derived.summarize_history(data.history, summary_path)
    return derived.flag_maybe_seen_versions(data.polls, summary_path)


def tracked_holds(spark: SparkSession, history_path: str, folder: str) -> DataFrame:
    """Return the history table's current versions with their route and the deletion status tracked in `folder`."""
    current_df = tracking.current_holds_with_deletions(
        HistoryTable(spark, history_path).read(), folder
    )
    base_columns = ["hash_row", "hold_id", "record_id", "status"]
    return current_df.select(
        *base_columns, *ROUTE_COLUMNS, "modified_epoch", "is_deleted", "deleted_epoch"
    )


def create_history_copy(data: Dataset) -> str:
    """Write a temporary copy of the dataset's history for a job to modify, and return its path."""
    path = make_temp_path(data.spark, "history")
    refresh.import_history(data.history, path)
    return path
