"""End-to-end pipeline from raw inputs to the exported report."""

import time

from pyspark.sql import DataFrame

from holdlog.jobs.exports import export_route_counts
from holdlog.jobs.locations import reload_locations
from holdlog.jobs.refresh import refresh_history
from holdlog.jobs.runlog import logged_run
from holdlog.jobs.tracking import refresh_and_track
from holdlog.sources.dataset import Dataset


@logged_run("cycle")
def refresh_and_report(
    source: Dataset,
    location_lines: DataFrame,
    history_path: str,
    locations_path: str,
    output_dir: str,
    run_epoch: int | None = None,
    tracking_folder: str | None = None,
) -> DataFrame:
    """Reload the location names, refresh the history and export route counts by location name.

    The stages are idempotent and pass data through persisted tables, so an interrupted cycle
    can be completed by rerunning it. If `tracking_folder` is set, the refresh also tracks
    deletions there.
    """
    reload_locations(location_lines, locations_path)
    run_timestamp = int(time.time()) if run_epoch is None else run_epoch
    if tracking_folder is None:
        refresh_history(source, history_path, run_timestamp)
    else:
        refresh_and_track(source, history_path, tracking_folder, run_timestamp)
    return export_route_counts(source.spark, history_path, output_dir, locations_path)
