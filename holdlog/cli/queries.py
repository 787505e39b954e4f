"""CLI commands for read-only queries."""

import datetime as dt
import inspect

from holdlog.cli.command import CommandRegistry, Context, option
from holdlog.cli.output import OUTPUT_OPTIONS, output_result
from holdlog.jobs.derived import flag_maybe_seen_versions
from holdlog.operators.versions import latest_versions
from holdlog.plans.catalog import Query, get_query_parameters, queries_by_name
from holdlog.plans.refresh import tracked_holds
from holdlog.reports.lookups import compute_reload_impact
from holdlog.settings import SettingsError
from holdlog.sources.lines import read_lines

commands = CommandRegistry()

_PARSERS = {int: int, str: str, dt.date: dt.date.fromisoformat}


@commands.add()
def list_queries(context: Context) -> None:
    """List the predefined queries and their parameters."""
    for name, query_fn in queries_by_name().items():
        print(
            f"{name}({', '.join(get_query_parameters(query_fn))})\n    {inspect.getdoc(query_fn)}"
        )


@commands.add(
    option("name", "see list-queries", choices=list(queries_by_name()), metavar="NAME"),
    option(
        "assignments",
        "the query's parameters, like week=42",
        nargs="*",
        metavar="PARAMETER=VALUE",
    ),
    *OUTPUT_OPTIONS,
)
def query(
    context: Context, name: str, assignments: list[str], output: str | None, rows: int
) -> None:
    """Run a predefined query against the data directory."""
    query_fn = queries_by_name()[name]
    params = _resolve_query_params(context, query_fn, assignments)
    output_result(
        query_fn(context.spark, context.settings.data_dir, **params), output, rows
    )


@commands.add(option("statement", "a Spark SQL query"), *OUTPUT_OPTIONS)
def sql(context: Context, statement: str, output: str | None, rows: int) -> None:
    """Run SQL against the data directory's tables and the current_versions view."""
    tables = context.data.tables()
    if "current_versions" in statement.lower():
        tables["current_versions"] = latest_versions(context.data.history)
    for name, table in tables.items():
        table.createOrReplaceTempView(f"`{name}`")
    output_result(context.spark.sql(statement), output, rows)


@commands.add(
    option("file", "tab-separated codes and names, without a header"), *OUTPUT_OPTIONS
)
def preview_locations(
    context: Context, file: str, output: str | None, rows: int
) -> None:
    """Show what reload-locations would change and how many holds each change affects."""
    output_result(
        compute_reload_impact(
            read_lines(context.spark, file),
            context.data.locations,
            context.data.history,
        ),
        output,
        rows,
    )


@commands.add(*OUTPUT_OPTIONS)
def screen(context: Context, output: str | None, rows: int) -> None:
    """Show which polled versions were definitely not in the history when its Bloom filter was last built."""
    data = context.data
    output_result(
        flag_maybe_seen_versions(
            data.polls, data.path("history_summary"), data.row_format
        ),
        output,
        rows,
    )


@commands.add(*OUTPUT_OPTIONS)
def deletion_times(context: Context, output: str | None, rows: int) -> None:
    """Show the current holds with the deletion times recorded by refresh --track-deletions."""
    output_result(
        tracked_holds(context.spark, context.history_path, context.tracking_folder),
        output,
        rows,
    )


def _resolve_query_params(
    context: Context, query_fn: Query, assignments: list[str]
) -> dict[str, object]:
    """Parse query parameters, falling back to the context for the time zone, salt and current time.

    All other parameters are required, because a query's defaults are only sample values.
    """
    default_factories = {
        "zone": lambda: context.settings.zone,
        "salt": context.settings.required_salt,
        "run_epoch": context.stamp,
        "run_date": context.today,
    }
    param_types = get_query_parameters(query_fn)
    raw_values = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := raw_values.keys() - param_types.keys():
        raise SettingsError(
            f"{query_fn.__name__} has no parameter {', '.join(sorted(unknown))}"
        )
    if missing := param_types.keys() - raw_values.keys() - default_factories.keys():
        raise SettingsError(
            f"{query_fn.__name__} needs a value for {', '.join(sorted(missing))}"
        )
    try:
        parsed = {
            name: _PARSERS[param_types[name]](text) for name, text in raw_values.items()
        }
    except ValueError as error:
        raise SettingsError(str(error)) from error
    return {
        name: parsed[name] if name in parsed else default_factories[name]()
        for name in param_types
    }
