"""End-to-end streaming service that ingests polls into the history table and updates a daily route report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from holdlog.functions.clock import SECONDS_PER_DAY, local_date
from holdlog.jobs.maintenance import compact_history
from holdlog.jobs.refresh import log_polls
from holdlog.jobs.route_report import PeriodReport, read_period_report
from holdlog.jobs.runlog import log, logged_run
from holdlog.operators.versions import latest_versions
from holdlog.sources.dataset import Dataset
from holdlog.storage.history import HistoryTable
from holdlog.storage.table import Table
from holdlog.streaming.refresh import read_ready_holds_stream
from holdlog.streaming.runner import FIVE_MINUTES, start_batch_query


def start(
    source: Dataset,
    inbox: str,
    history_path: str,
    folder: str,
    zone: str,
    interval_seconds: int | None = FIVE_MINUTES,
    upkeep_every: int = Table.merge_after,
    retention_seconds: float = SECONDS_PER_DAY,
) -> StreamingQuery:
    """Ingest polls from `inbox` into the history table and sync the report after each micro-batch.

    Every `upkeep_every` batches, compact the history and delete files that have been superseded for
    `retention_seconds`. Only files written by this process are deleted.
    """
    spark = source.spark

    def get_latest_with_local_date(versions: DataFrame) -> DataFrame:
        return latest_versions(versions).withColumn(
            "local_date", local_date(col("modified_epoch"), zone)
        )

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        history = HistoryTable(spark, history_path)
        report = PeriodReport(spark, folder, "local_date", get_latest_with_local_date)
        with logged_run(f"service batch {batch_id}"):
            log_polls(polls, source, history)
            report.follow(history)
        if (batch_id + 1) % upkeep_every == 0:
            compact_history(spark, history_path, zone)
            tables = (history, report.ledger, report.counts)
            if remaining_paths := [
                path
                for table in tables
                for path in table.free_unused(retention_seconds)
            ]:
                log.info(
                    "%d superseded paths of earlier runs are left; list-unused names them",
                    len(remaining_paths),
                )

    return start_batch_query(
        read_ready_holds_stream(source, inbox), process_batch, folder, interval_seconds
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of current versions (`counted`) per modification date (`local_date`) and route."""
    return read_period_report(spark, folder, "local_date")
