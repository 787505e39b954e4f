"""Tables derived from the history, the polls or the source. Each run replaces the previous output."""

from pyspark.sql import DataFrame

from holdlog.functions.holds import RowFormat
from holdlog.jobs.runlog import log, logged_run
from holdlog.operators import bloom
from holdlog.operators.pseudonyms import pseudonymize
from holdlog.operators.snapshot import polled_versions
from holdlog.reports.audits import find_invalid_ready_holds
from holdlog.reports.holds import build_change_log_with_reversions
from holdlog.sources.dataset import Dataset
from holdlog.storage.plain import publish_parquet
from holdlog.storage.table import read_table, save_table
from holdlog.storage.workspace import materialize


@logged_run("pseudonymous copy")
def publish_pseudonymous_copy(history: DataFrame, path: str, salt: str) -> DataFrame:
    """Publish the history as plain Parquet without raw ids or notes. Reuse the salt to keep pseudonyms stable."""
    pseudonymized = pseudonymize(history, salt)
    if previous_copy_path := publish_parquet(pseudonymized, path):
        log.info("the earlier copy is now at %s, for you to delete", previous_copy_path)
    return history.sparkSession.read.schema(pseudonymized.schema).parquet(path)


@logged_run("quarantine")
def quarantine_faulty_holds(
    source: Dataset, locations: DataFrame, path: str
) -> DataFrame:
    """Save the ready holds that fail validation, with their source columns and failure reasons."""
    return save_table(
        find_invalid_ready_holds(source.holds, source.catalog, locations), path
    )


@logged_run("log rebuild")
def rebuild_log(polls: DataFrame, path: str) -> DataFrame:
    """Rebuild the change log from the archived polls, including reversions, and save it."""
    return save_table(build_change_log_with_reversions(polls), path)


@logged_run("history summary")
def summarize_history(history: DataFrame, path: str) -> None:
    """Save a Bloom filter of the history's fingerprints, using just over two bytes per fingerprint."""
    save_table(bloom.build_bloom_filter(history), path)


def flag_maybe_seen_versions(
    polls: DataFrame, summary_path: str, row_format: RowFormat = RowFormat()
) -> DataFrame:
    """Flag each polled version with `maybe_seen`. False means it is definitely not in the Bloom filter."""
    bloom_filter = read_table(polls.sparkSession, summary_path, bloom.SCHEMA)
    return bloom.with_maybe_seen(
        materialize(polled_versions(polls, row_format).select("hash_row", "hold_id")),
        bloom_filter,
    )
