"""CLI commands for running streaming jobs and showing their output tables."""

from holdlog.cli.command import CommandRegistry, Context, option
from holdlog.cli.output import OUTPUT_OPTIONS, output_result
from holdlog.functions.clock import SECONDS_PER_HOUR
from holdlog.streaming import (
    current_holds,
    deletions,
    patron_batches,
    refresh,
    service,
    shelf_arrivals,
    transit_times,
    weekly_routes,
)
from holdlog.streaming.runner import FIVE_MINUTES

commands = CommandRegistry()

_WITH_OWN_TABLE = {
    "service": service,
    "current-holds": current_holds,
    "weekly-routes": weekly_routes,
    "shelf-arrivals": shelf_arrivals,
    "patron-batches": patron_batches,
    "deletions": deletions,
    "transit-times": transit_times,
}


@commands.add(
    option("name", "the job", choices=["refresh", *_WITH_OWN_TABLE]),
    option("inbox", "the folder in which Parquet files of polls or versions land"),
    option(
        "--interval",
        "seconds between batches (default: %(default)s)",
        type=int,
        default=FIVE_MINUTES,
    ),
    option("--once", "work off what has landed and stop", action="store_true"),
    option(
        "--retention-hours",
        "how long the service keeps superseded files (default: 24)",
        type=float,
        default=24,
    ),
)
def stream(
    context: Context,
    name: str,
    inbox: str,
    interval: int,
    once: bool,
    retention_hours: float,
) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    job_kwargs = {
        "inbox": inbox,
        "folder": _stream_dir(context, name),
        "interval_seconds": None if once else interval,
    }
    match name:
        case "refresh":
            query = refresh.start(
                context.data, history_path=context.history_path, **job_kwargs
            )
        case "service":
            job_kwargs |= {
                "zone": context.settings.zone,
                "retention_seconds": retention_hours * SECONDS_PER_HOUR,
            }
            query = service.start(
                context.data, history_path=context.history_path, **job_kwargs
            )
        case "weekly-routes":
            query = weekly_routes.start(
                context.spark, zone=context.settings.zone, **job_kwargs
            )
        case "deletions":
            query = deletions.start(
                context.spark, runs_path=context.data.path("poll_runs"), **job_kwargs
            )
        case _:
            query = _WITH_OWN_TABLE[name].start(context.spark, **job_kwargs)
    query.awaitTermination()


@commands.add(option("name", "the job", choices=list(_WITH_OWN_TABLE)), *OUTPUT_OPTIONS)
def stream_table(context: Context, name: str, output: str | None, rows: int) -> None:
    """Show a streaming job's output table."""
    output_result(
        _WITH_OWN_TABLE[name].read(context.spark, _stream_dir(context, name)),
        output,
        rows,
    )


def _stream_dir(context: Context, name: str) -> str:
    return f"{context.settings.data_dir}/streams/{name}"
