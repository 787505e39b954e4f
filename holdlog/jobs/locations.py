"""Reload the location lookup table."""

from pyspark.sql import DataFrame

from holdlog.jobs.runlog import log, logged_run
from holdlog.operators.locations import get_valid_locations, parse_location_lines
from holdlog.operators.versions import filter_not_null
from holdlog.storage.table import save_table
from holdlog.storage.workspace import checkpoint


@logged_run("location reload")
def reload_locations(lines: DataFrame, locations_path: str) -> DataFrame:
    """Overwrite the location lookup table from numbered, tab-separated `lines` and return it.

    Rejected lines are saved with their rejection reason at `rejects_path(locations_path)`.
    """
    parsed = checkpoint(parse_location_lines(lines))
    rejects = filter_not_null(parsed, "rejection").select(
        "line_no", "line", "rejection"
    )
    if rejected_count := save_table(rejects, rejects_path(locations_path)).count():
        log.warning(
            "%d location lines were rejected; see %s",
            rejected_count,
            rejects_path(locations_path),
        )
    return save_table(get_valid_locations(parsed), locations_path)


def rejects_path(locations_path: str) -> str:
    """Return the path of the table of lines rejected by the last reload."""
    return f"{locations_path.rstrip('/')}.rejected"
