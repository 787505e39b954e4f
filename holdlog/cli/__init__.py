"""The `holdlog` CLI: maintain and report on a change log of holds on the pickup shelves."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from holdlog import __version__
from holdlog.cli import jobs, queries, streams
from holdlog.cli.command import Context
from holdlog.jobs.runlog import log
from holdlog.settings import Settings, SettingsError
from holdlog.storage.workspace import temporary_work


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="holdlog", description=__doc__)
    parser.add_argument(
        "--settings",
        default="holdlog.toml",
        help="the settings file (default: %(default)s)",
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (jobs, streams, queries):
        for handler, options in module.commands:
            subparser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
            )
            subparser.set_defaults(run=handler)
            for add_option in options:
                add_option(subparser)
    return parser
