"""Persisted route reports that are updated incrementally instead of being recomputed.

Each report keeps a ledger of the versions it has counted and only retracts versions in that ledger. Progress
is tracked by history commit rather than by timestamp, so late-arriving versions and timestamp corrections
are supported.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when, zeroifnull

from holdlog.jobs.runlog import logged_run
from holdlog.operators.routes import PICKUP_COLUMN, ROUTE_COLUMNS
from holdlog.operators.versions import latest_versions, filter_not_null
from holdlog.schemas import BIGINT, DATE, HISTORY, build_schema, select_fields
from holdlog.storage.history import HistoryTable
from holdlog.storage.keyed import KeyedTable
from holdlog.storage.ledger import VersionLedger
from holdlog.storage.table import Table
from holdlog.storage.workspace import materialize

COUNTED_VERSIONS = select_fields(
    HISTORY, "hash_row", "hold_id", "modified_epoch", *ROUTE_COLUMNS
)
SCHEMA = build_schema(
    select_fields(HISTORY, *ROUTE_COLUMNS),
    counted_before=BIGINT,
    added=BIGINT,
    retracted=BIGINT,
    counted_after=BIGINT,
)


class _LedgerReport(ABC):
    """Base report that writes each update to the ledger, then to the counts, under the same increasing number."""

    def __init__(self, counts: Table | KeyedTable, ledger: VersionLedger) -> None:
        self.counts = counts
        self.ledger = ledger

    def follow(self, history: HistoryTable) -> None:
        """Apply the rows written to the history since the last update."""
        self.update(history.read_after(self.ledger.version), history.version)

    def update(self, versions: DataFrame, update_no: int) -> None:
        """Apply new or corrected versions. Retrying an update is idempotent and completes it if it was interrupted."""
        self._catch_up()
        self.ledger.add(versions, update_no)
        self._catch_up()

    def _catch_up(self) -> None:
        if self.ledger.version != self.counts.version:
            self._count(*self.ledger.last_change(), self.ledger.version)

    @abstractmethod
    def _count(self, before: DataFrame, after: DataFrame, update_no: int) -> None:
        """Update the counts, given all versions of the affected holds before and after the update."""


class RouteReport(_LedgerReport):
    """Delivered holds per route. `counted_after` is the current total; the other counts describe the last update."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ledger = VersionLedger(spark, f"{path.rstrip('/')}.counted", COUNTED_VERSIONS)
        super().__init__(Table(spark, path, SCHEMA), ledger)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _count(self, before: DataFrame, after: DataFrame, update_no: int) -> None:
        changes = filter_not_null(
            _build_signed_changes(latest_versions(before), latest_versions(after)),
            PICKUP_COLUMN,
        )
        deltas = (
            changes.groupBy("hash_row", *ROUTE_COLUMNS)
            .agg(F.sum("change").alias("change"))
            .where(col("change") != 0)
        )
        previous_counts = (
            self.read()
            .where(col("counted_after") > 0)
            .select(*ROUTE_COLUMNS, "counted_after")
        )
        report = (
            previous_counts.unionByName(deltas, allowMissingColumns=True)
            .groupBy(*ROUTE_COLUMNS)
            .agg(
                zeroifnull(F.sum("counted_after")).alias("counted_before"),
                count_if(col("change") > 0).alias("added"),
                count_if(col("change") < 0).alias("retracted"),
            )
            .withColumn(
                "counted_after", col("counted_before") + col("added") - col("retracted")
            )
        )
        self.counts.replace(report, update_no)


class PeriodReport(_LedgerReport):
    """Route counts per day or week. Given all versions of a set of holds, `counted` selects the versions to
    count and adds their date in the column named by `period`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: str,
        counted: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._keys = [period, *ROUTE_COLUMNS]
        self._counted = counted
        ledger = VersionLedger(spark, f"{folder}/counted_versions", COUNTED_VERSIONS)
        super().__init__(_period_counts_table(spark, folder, period), ledger)

    def _count(self, before: DataFrame, after: DataFrame, update_no: int) -> None:
        changes = _build_signed_changes(self._counted(before), self._counted(after))
        deltas = materialize(
            changes.groupBy(*self._keys)
            .agg(F.sum("change").alias("versions"))
            .where("versions != 0")
        )
        previous_counts = self.counts.look_up(
            deltas.select(*self._keys), before=update_no
        )
        totals = (
            previous_counts.unionByName(deltas)
            .groupBy(*self._keys)
            .agg(F.sum("versions").alias("versions"))
        )
        self.counts.upsert(totals, update_no, is_removal=col("versions") == 0)


def read_period_report(spark: SparkSession, folder: str, period: str) -> DataFrame:
    """Read `counted` per period and route from the `PeriodReport` in `folder`; it is 0 if the pickup location is null."""
    counted = when(col(PICKUP_COLUMN).isNotNull(), col("versions")).otherwise(0)
    return (
        _period_counts_table(spark, folder, period)
        .read()
        .select(period, *ROUTE_COLUMNS, counted.alias("counted"))
    )


@logged_run("route report update")
def update_route_report(
    spark: SparkSession, history_path: str, report_path: str
) -> DataFrame:
    """Incrementally update the `RouteReport` at `report_path` from the stored history and return it."""
    report = RouteReport(spark, report_path)
    report.follow(HistoryTable.existing(spark, history_path))
    return report.read()


def _period_counts_table(spark: SparkSession, folder: str, period: str) -> KeyedTable:
    schema = build_schema(
        select_fields(HISTORY, *ROUTE_COLUMNS), **{period: DATE}, versions=BIGINT
    )
    return KeyedTable(spark, f"{folder}/route_counts", schema, [period, *ROUTE_COLUMNS])


def _build_signed_changes(retracted: DataFrame, added: DataFrame) -> DataFrame:
    return retracted.withColumn("change", lit(-1)).unionByName(
        added.withColumn("change", lit(1))
    )
