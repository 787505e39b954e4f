"""Streaming refresh job that ingests polls of the hold table into the history table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdlog.functions.holds import is_ready
from holdlog.jobs.refresh import log_polls
from holdlog.jobs.runlog import logged_run
from holdlog.schemas import HOLDS, POLLS, build_schema, select_fields
from holdlog.sources.dataset import Dataset
from holdlog.storage.history import HistoryTable
from holdlog.streaming.runner import FIVE_MINUTES, read_inbox, start_batch_query

INPUT_SCHEMA = select_fields(POLLS, "run_epoch", *HOLDS.names)


def start(
    source: Dataset,
    inbox: str,
    history_path: str,
    folder: str,
    interval_seconds: int | None = FIVE_MINUTES,
) -> StreamingQuery:
    """Start a query that ingests polls from `inbox`. Each micro-batch reloads the catalog from `source`."""

    def process_batch(polls: DataFrame, batch_id: int) -> None:
        with logged_run(f"refresh batch {batch_id}"):
            log_polls(polls, source, HistoryTable(source.spark, history_path))

    return start_batch_query(
        read_ready_holds_stream(source, inbox), process_batch, folder, interval_seconds
    )


def read_ready_holds_stream(source: Dataset, inbox: str) -> DataFrame:
    """Return a stream of the ready holds from the polls in `inbox`, with all source columns."""
    return read_inbox(
        source.spark,
        inbox,
        build_schema(INPUT_SCHEMA, source.row_format.further_columns),
    ).where(is_ready())
