"""Maintain a table of each hold's latest versions from a stream of versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdlog.operators.routes import ROUTE_COLUMNS
from holdlog.operators.versions import latest_versions
from holdlog.schemas import HISTORY, select_fields
from holdlog.storage.keyed import KeyedTable
from holdlog.storage.ledger import VersionLedger
from holdlog.streaming.runner import FIVE_MINUTES, read_inbox, start_batch_query

INPUT = select_fields(
    HISTORY,
    "hash_row",
    "hold_id",
    "record_id",
    "status",
    "item_location_code",
    *ROUTE_COLUMNS,
    "placed_epoch",
    "modified_epoch",
)


def start(
    spark: SparkSession,
    inbox: str,
    folder: str,
    interval_seconds: int | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Start a query that merges versions from `inbox` with the stored ones and upserts the latest per hold."""
    ledger = VersionLedger(spark, f"{folder}/versions", INPUT)
    table = _open_table(spark, folder)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.add(batch_df, batch_id)
        _, candidate_versions = ledger.last_change()
        table.upsert(latest_versions(candidate_versions), batch_id)

    return start_batch_query(
        read_inbox(spark, inbox, INPUT), upsert_batch, folder, interval_seconds
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest versions of each hold, including ties."""
    return _open_table(spark, folder).read()


def _open_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/current_holds", INPUT, ["hold_id"])
