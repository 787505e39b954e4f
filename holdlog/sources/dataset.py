"""Read the input tables from a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdlog import schemas
from holdlog.functions.holds import RowFormat
from holdlog.sources.database import SOURCE_TABLES
from holdlog.storage.commits import CommitLog
from holdlog.storage.files import Folder
from holdlog.storage.table import Table, read_table


@dataclass(frozen=True)
class Catalog:
    """Lookup tables for resolving a hold's foreign keys."""

    records: DataFrame
    items: DataFrame
    groups: DataFrame


@dataclass(frozen=True)
class Dataset:
    """Reader for the tables at `<folder>/<name>.parquet`: Parquet files, Parquet directories or stored tables.

    Tables are read on access, so only those that a job uses need to exist.
    """

    spark: SparkSession
    folder: str
    row_format: RowFormat = RowFormat()

    @property
    def holds(self) -> DataFrame:
        """Open holds, one row per hold."""
        return self._read("holds", self.row_format.columns)

    @property
    def polls(self) -> DataFrame:
        """Snapshots of the holds table with their run timestamp. May contain duplicate or late-arriving rows."""
        return self._read(
            "hold_polls",
            schemas.build_schema(schemas.POLLS, self.row_format.further_columns),
        )

    @property
    def runs(self) -> DataFrame:
        """Poll run metadata, one row per run."""
        return self._read("poll_runs", schemas.POLL_RUNS)

    @property
    def history(self) -> DataFrame:
        """Hold version history, one row per fingerprint."""
        return self._read("hold_history", schemas.HISTORY)

    @property
    def records(self) -> DataFrame:
        """Record type and number of every patron, item, volume and title."""
        return self._read("record_metadata", schemas.RECORDS)

    @property
    def items(self) -> DataFrame:
        """Current shelf location and last check-in terminal of every item."""
        return self._read("item_record", schemas.ITEMS)

    @property
    def groups(self) -> DataFrame:
        """Check-in terminals. May contain duplicate codes."""
        return self._read("statistic_groups", schemas.GROUPS)

    @property
    def locations(self) -> DataFrame:
        """Location names, one row per code."""
        return self._read("locations", schemas.LOCATIONS)

    @property
    def location_lines(self) -> DataFrame:
        """Raw lines, with line numbers, of a location file that has not been loaded yet."""
        return self._read("location_lines", schemas.LINES)

    @property
    def travel_times(self) -> DataFrame:
        """Driving time in minutes from one location to another. Pairs may be missing or duplicated."""
        return self._read("travel_times", schemas.TRAVEL_TIMES)

    @property
    def vans(self) -> DataFrame:
        """The courier fleet. A van without a positive capacity is out of service."""
        return self._read("vans", schemas.VANS)

    @property
    def extracts(self) -> CommitLog:
        """Commit log of extracts. Source tables are read as of its bookmark, the last completed extract."""
        return CommitLog(Folder(self.spark, f"{self.folder}/_extracts"))

    @property
    def catalog(self) -> Catalog:
        return Catalog(self.records, self.items, self.groups)

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables in the directory, including job outputs, keyed by name for ad hoc SQL."""
        entries = [
            entry
            for entry in Folder(self.spark, self.folder).names()
            if entry.endswith(".parquet")
        ]
        names = [entry.removesuffix(".parquet") for entry in entries]
        return {name: self._read(name).drop("_imported") for name in names}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    @cached_property
    def _extract_no(self) -> int | None:
        return self.extracts.bookmark()

    def _read(self, table: str, schema: StructType | None = None) -> DataFrame:
        if table in SOURCE_TABLES and self._extract_no is not None:
            return Table(self.spark, self.path(table), schema).read(
                before=self._extract_no + 1
            )
        return read_table(self.spark, self.path(table), schema)
