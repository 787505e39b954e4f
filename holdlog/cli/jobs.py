"""CLI commands for batch jobs."""

import datetime as dt

from holdlog.cli.command import CommandRegistry, Context, option
from holdlog.functions.clock import SECONDS_PER_HOUR
from holdlog.jobs import derived, exports, locations, maintenance, tracking
from holdlog.jobs.cycle import refresh_and_report
from holdlog.jobs.extract import extract_snapshot, stage_in_pages
from holdlog.jobs.feed import export_new_writes
from holdlog.jobs.polling import archive_poll
from holdlog.jobs.refresh import import_history, refresh_history
from holdlog.jobs.route_report import update_route_report
from holdlog.plans.defaults import PAGE_SIZE, RETENTION_DAYS
from holdlog.schemas import HISTORY
from holdlog.sources.database import SOURCE_TABLES
from holdlog.sources.dataset import Dataset
from holdlog.sources.lines import read_lines
from holdlog.sources.sqlite import read_sqlite_table
from holdlog.storage.table import Table, read_table
from holdlog.storage.workspace import make_temp_path

commands = CommandRegistry()

_RUN_EPOCH = option(
    "--run-epoch", "the run's stamp in epoch seconds (default: now)", type=int
)
_TRACK_DELETIONS = option(
    "--track-deletions",
    "also note which holds left the shelf or came back",
    action="store_true",
)
_LOCATION_FILE = option("file", "tab-separated codes and names, without a header")


@commands.add(_RUN_EPOCH, _TRACK_DELETIONS)
def refresh(context: Context, run_epoch: int | None, track_deletions: bool) -> None:
    """Append new versions of ready holds to the history."""
    source = _load_source(context)
    run_timestamp = context.stamp(run_epoch)
    if track_deletions:
        tracking.refresh_and_track(
            source, context.history_path, context.tracking_folder, run_timestamp
        )
    else:
        refresh_history(source, context.history_path, run_timestamp)


@commands.add(_LOCATION_FILE, _RUN_EPOCH, _TRACK_DELETIONS)
def cycle(
    context: Context, file: str, run_epoch: int | None, track_deletions: bool
) -> None:
    """Reload the location names, refresh the history and export route counts by location name."""
    paths = context.history_path, context.locations_path, context.settings.export_dir
    tracking_folder = context.tracking_folder if track_deletions else None
    refresh_and_report(
        _load_source(context),
        read_lines(context.spark, file),
        *paths,
        run_epoch,
        tracking_folder,
    )


@commands.add(_RUN_EPOCH)
def poll(context: Context, run_epoch: int | None) -> None:
    """Append a full snapshot of the hold table to hold_polls and record the run in poll_runs."""
    run_timestamp = context.stamp(run_epoch)
    paths = (context.data.path("hold_polls"), context.data.path("poll_runs"))
    archive_poll(_load_source(context, "holds").holds, *paths, run_timestamp)


@commands.add()
def extract(context: Context) -> None:
    """Overwrite the four source tables in the data directory with a snapshot of the live database."""
    database = context.settings.required_database()
    extract_snapshot(
        context.spark,
        database,
        context.settings.data_dir,
        SOURCE_TABLES,
        context.data.row_format,
    )


@commands.add(
    option(
        "--page-size",
        "the most rows in a page (default: %(default)s)",
        type=int,
        default=PAGE_SIZE,
    )
)
def stage(context: Context, page_size: int) -> None:
    """Copy the holds to the staged_holds table in numbered pages."""
    stage_in_pages(context.data.holds, context.data.path("staged_holds"), page_size)


@commands.add(
    option(
        "path",
        "a Parquet file or folder, or with --sqlite-table a SQLite file that every executor can open",
    ),
    option("--sqlite-table", "the name of the log's table in the SQLite file"),
)
def import_log(context: Context, path: str, sqlite_table: str | None) -> None:
    """Initialize the history from an existing change log."""
    if sqlite_table is None:
        import_history(read_table(context.spark, path, HISTORY), context.history_path)
    else:
        import_history(
            read_sqlite_table(context.spark, path, sqlite_table, HISTORY),
            context.history_path,
        )


@commands.add(_LOCATION_FILE)
def reload_locations(context: Context, file: str) -> None:
    """Overwrite the location lookup table from a file."""
    locations.reload_locations(read_lines(context.spark, file), context.locations_path)


@commands.add(option("--names", "show names in place of codes", action="store_true"))
def export(context: Context, names: bool) -> None:
    """Export route counts for the full history as CSV."""
    locations_path = context.locations_path if names else None
    exports.export_route_counts(
        context.spark, context.history_path, context.settings.export_dir, locations_path
    )


@commands.add(
    option(
        "--run-date", "the day to run as (default: today)", type=dt.date.fromisoformat
    ),
    option(
        "--iso",
        "report on one true ISO week, not on that Monday week number of every year",
        action="store_true",
    ),
)
def export_week(context: Context, run_date: dt.date | None, iso: bool) -> None:
    """Export route counts by location name for the reporting week as CSV."""
    paths = context.history_path, context.locations_path, context.settings.export_dir
    exports.export_week(
        context.spark, *paths, run_date or context.today(), context.settings.zone, iso
    )


@commands.add(
    option(
        "--only", "rewrite just this week", type=int, nargs=2, metavar=("YEAR", "WEEK")
    )
)
def backfill(context: Context, only: tuple[int, int] | None) -> None:
    """Export route counts by location name for every ISO week as CSV, under weeks/ in the export directory."""
    paths = (
        context.history_path,
        context.locations_path,
        f"{context.settings.export_dir}/weeks",
    )
    exports.backfill_weeks(context.spark, *paths, context.settings.zone, only)


@commands.add()
def update_report(context: Context) -> None:
    """Incrementally update the route_report table from versions logged or corrected since its last update."""
    update_route_report(
        context.spark, context.history_path, context.data.path("route_report")
    )


@commands.add(_RUN_EPOCH)
def record_deletions(context: Context, run_epoch: int | None) -> None:
    """Add logged holds that are no longer ready to the deletions table."""
    # Open the history first so that it cannot contain holds newer than the source snapshot.
    history = context.data.history
    holds = _load_source(context, "holds").holds
    maintenance.record_deletions(
        history, holds, context.data.path("deletions"), context.stamp(run_epoch)
    )


@commands.add()
def merge_deletions(context: Context) -> None:
    """Update the history with the time each hold left the shelf, derived from the archived polls."""
    maintenance.merge_deletions(
        context.data.polls,
        context.data.runs,
        context.history_path,
        context.settings.zone,
    )


@commands.add()
def compact(context: Context) -> None:
    """Compact the history into fewer files, organized by week."""
    maintenance.compact_history(
        context.spark, context.history_path, context.settings.zone
    )


@commands.add(
    option(
        "--retention-days",
        "how long versions keep them (default: %(default)s)",
        type=int,
        default=RETENTION_DAYS,
    ),
    _RUN_EPOCH,
)
def erase(context: Context, retention_days: int, run_epoch: int | None) -> None:
    """Erase patron data and notes from old versions of closed holds, and print the paths to delete manually."""
    holds = _load_source(context, "holds").holds
    run_timestamp = context.stamp(run_epoch)
    zone = context.settings.zone
    for stale_path in maintenance.erase_patron_data(
        holds, context.history_path, run_timestamp, retention_days, zone
    ):
        print(stale_path)


@commands.add(
    option("path", "a stored table (default: the history)", nargs="?"),
    option(
        "--retention-hours",
        "leave out what running jobs this old may still read",
        type=float,
        default=0,
    ),
)
def list_unused(context: Context, path: str | None, retention_hours: float) -> None:
    """Print the paths that a stored table no longer needs. Nothing is deleted."""
    for unused_path in Table(context.spark, path or context.history_path).unused_paths(
        retention_hours * SECONDS_PER_HOUR
    ):
        print(unused_path)


@commands.add()
def quarantine(context: Context) -> None:
    """Write ready holds that fail validation to the quarantine table, with the failure reasons."""
    derived.quarantine_faulty_holds(
        _load_source(context), context.data.locations, context.data.path("quarantine")
    )


@commands.add(option("path", "where to publish the copy"))
def pseudonymize(context: Context, path: str) -> None:
    """Publish a copy of the history with salted pseudonyms in place of ids."""
    salt = context.settings.required_salt()
    derived.publish_pseudonymous_copy(context.data.history, path, salt)


@commands.add()
def rebuild_log(context: Context) -> None:
    """Rebuild the change log from the archived polls, including reversions, and save it as rebuilt_log."""
    derived.rebuild_log(context.data.polls, context.data.path("rebuilt_log"))


@commands.add()
def summarize(context: Context) -> None:
    """Save a Bloom filter of the history's fingerprints as history_summary."""
    derived.summarize_history(
        context.data.history, context.data.path("history_summary")
    )


@commands.add(option("inbox", "the folder that the streams of versions read"))
def feed(context: Context, inbox: str) -> None:
    """Export the logged versions and timestamp corrections that an inbox has not yet received."""
    export_new_writes(context.spark, context.history_path, inbox)


def _load_source(context: Context, *whole: str) -> Dataset:
    """Return a fresh snapshot of the live database if one is configured, otherwise the data directory's tables."""
    if context.settings.database is None:
        return context.data
    staging_dir = make_temp_path(context.spark, "extract")
    return extract_snapshot(
        context.spark,
        context.settings.database,
        staging_dir,
        whole,
        context.data.row_format,
    )
