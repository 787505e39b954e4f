"""Option definitions, registration and execution context for CLI commands."""

import datetime as dt
import time
from argparse import ArgumentParser
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from holdlog.functions.holds import RowFormat
from holdlog.session import build_session
from holdlog.settings import Settings
from holdlog.sources.dataset import Dataset

OptionAdder = Callable[[ArgumentParser], object]


def option(name: str, help_text: str, **kwargs: object) -> OptionAdder:
    """Define a command argument. `kwargs` are passed to `ArgumentParser.add_argument`."""
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


class CommandRegistry(list[tuple[Callable[..., None], tuple[OptionAdder, ...]]]):
    """Registry of command handlers, each taking a `Context` and its options.

    A handler's name and docstring become the command's name and help text.
    """

    def add(self, *options: OptionAdder) -> Callable:
        def register(handler: Callable[..., None]) -> Callable[..., None]:
            self.append((handler, options))
            return handler

        return register


@dataclass
class Context:
    """Settings and a lazily created Spark session for a command."""

    settings: Settings

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(self.settings.spark)

    @property
    def data(self) -> Dataset:
        spark = self.spark
        extra_ddl = self.settings.further_hold_columns
        row_format = RowFormat(
            StructType.fromDDL(extra_ddl) if extra_ddl else StructType(),
            self.settings.source_zone,
        )
        return Dataset(spark, self.settings.data_dir, row_format)

    @property
    def history_path(self) -> str:
        return self.data.path("hold_history")

    @property
    def locations_path(self) -> str:
        return self.data.path("locations")

    @property
    def tracking_folder(self) -> str:
        return f"{self.settings.data_dir}/tracking"

    def stamp(self, run_epoch: int | None = None) -> int:
        return int(time.time()) if run_epoch is None else run_epoch

    def today(self) -> dt.date:
        return dt.datetime.now(ZoneInfo(self.settings.zone)).date()
